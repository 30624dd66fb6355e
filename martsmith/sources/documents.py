"""Document sources, read through a connector or as raw JSON lines with schema drift."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from martsmith.connection import Connection


@dataclass(frozen=True, kw_only=True)
class ConnectorSource(Connection):
    """Any Spark data source (``parquet``, ``json``, ``mongodb``, etc.), with nested fields preserved.

    Providing a ``schema`` avoids a schema inference pass for formats that do not store one.
    """

    format: str = "parquet"
    location: str | None = None
    schema: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(
            self.location, self.format, self.schema, **self.connector_options()
        )


def with_parsed_object(
    lines_df: DataFrame, json_col: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the variant ``output_col``, which is null unless the input is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the line is wrapped in an
    array followed by its own hash: the hash is only the second element if there is no trailing content.
    """
    parse_expr = (
        f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"
    )
    # Using a generator prevents Spark from inlining the parse into every downstream filter.
    wrapped_df = lines_df.selectExpr("*", f"explode(array({parse_expr})) AS _fenced")
    is_valid = rf"try_variant_get(_fenced, '$[1]', 'bigint') = xxhash64({json_col}) AND {json_col} RLIKE r'\A[ \t\r\n]*[{{]'"
    return wrapped_df.withColumn(
        output_col, expr(f"CASE WHEN {is_valid} THEN variant_get(_fenced, '$[0]') END")
    ).drop("_fenced")


def extract_member_text(variant_col: str, json_col: str, *path_parts: str) -> Column:
    """Extract the field at ``path_parts`` as text if it is a string or an integer, otherwise return null."""
    json_path = '"$' + "".join(f"['{part}']" for part in path_parts) + '"'
    value = f"variant_get({variant_col}, {json_path})"
    raw_value = f"get_json_object({json_col}, {json_path})"
    # Parsing drops the sign of -0, so re-extract zeros from a copy of the line with -0 replaced by -1.
    signed_zero = rf"replace(get_json_object(regexp_replace({json_col}, r'-0\b', '-1'), {json_path}), '1', '0')"
    return expr(rf"""
        CASE WHEN {value} IS NULL THEN NULL
             WHEN schema_of_variant({value}) = 'STRING' THEN CAST({value} AS string)
             WHEN {raw_value} = '0' THEN {signed_zero}
             WHEN {raw_value} RLIKE r'\A-?[0-9]+\z' THEN {raw_value} END""")
