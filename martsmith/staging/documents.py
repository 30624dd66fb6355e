"""Stage a JSON Lines export of address documents with schema drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from martsmith.feeds import LOAD_DATE, read_table
from martsmith.operators.discovery import (
    MAX_FIELDS,
    discover_fields,
    profile_members_by_shape,
    extract_unmapped_values,
    with_fields,
)
from martsmith.operators.json_nodes import extract_leaf_nodes
from martsmith.operators.reshape import LOAD_DATE_COLUMN, union_all
from martsmith.sources.documents import extract_member_text, with_parsed_object
from martsmith.storage.child_tables import ChildTables
from martsmith.storage.scratch import materialize, new_scratch_path
from martsmith.storage.snapshots import StagingArea, stage_and_quarantine

FEED = "ADDR_EXPORT"
OTHER_FIELDS_COLUMN = "_other_fields"

# Maps each output column to the path of its source field.
_ADDRESS_FIELD_PATHS = {
    "doc_id": ("_id", "$oid"),
    "consumer_id": ("consumer_id",),
    "street": ("address", "street"),
    "city": ("address", "city"),
    "state": ("address", "state"),
}


def stage_known_fields(
    lines_df: DataFrame, work_dir: str, load_date: date
) -> DataFrame:
    """Stage the address fields of valid lines, quarantine malformed lines, and return one row per input line."""
    flattened_df = with_parsed_object(lines_df, "doc", "parsed").select(
        "line_id",
        expr("CASE WHEN parsed IS NULL THEN doc END AS rejected"),
        *(
            extract_member_text("parsed", "doc", *path).alias(column)
            for column, path in _ADDRESS_FIELD_PATHS.items()
        ),
    )
    flattened_df = materialize(flattened_df)
    valid_df = flattened_df.where("rejected IS NULL").drop("rejected")
    malformed_df = flattened_df.where("rejected IS NOT NULL").selectExpr(
        "line_id", "rejected AS doc"
    )
    staged_df, quarantined_df = stage_and_quarantine(
        FEED, valid_df, malformed_df, work_dir, load_date
    )
    return union_all(
        [
            staged_df.selectExpr("line_id", "true AS is_valid", *_ADDRESS_FIELD_PATHS),
            quarantined_df.selectExpr("line_id", "false AS is_valid"),
        ]
    )


def profile_fields(lines_df: DataFrame) -> DataFrame:
    """Return the document count and first line id for each dotted path and JSON type in the valid lines."""
    profile_df = profile_members_by_shape(
        with_parsed_object(lines_df, "doc", "parsed"), "parsed", "doc", "line_id"
    )
    # A key containing a dot can produce the same path twice in one line; deduplicate so the line counts once.
    paths_df = profile_df.selectExpr(
        "shape",
        "documents",
        "first_line",
        "array_join(names, '.') AS path",
        "json_type",
    )
    return (
        paths_df.distinct()
        .groupBy("path", "json_type")
        .agg(
            F.sum("documents").alias("doc_count"),
            F.min("first_line").alias("first_line_id"),
        )
    )


def stage_all_fields(
    lines_df: DataFrame, work_dir: str, load_date: date, max_fields: int = MAX_FIELDS
) -> DataFrame:
    """Stage valid lines with a typed column for every discovered field, and quarantine malformed lines.

    The schema is inferred from all lines rather than a sample, so no field is lost, however rare. A source that uses
    ids as JSON keys has more fields than a table can have columns, so only the ``max_fields`` most frequent become
    columns. The remaining values go into the ``_other_fields`` map, keyed by JSON pointer.
    """
    parsed_df = with_parsed_object(lines_df, "doc", "parsed")
    profile_df = profile_members_by_shape(parsed_df, "parsed", "doc", "line_id")
    fields, has_unmapped_fields = discover_fields(
        profile_df, [*parsed_df.columns, LOAD_DATE_COLUMN], max_fields
    )
    typed_df = with_fields(
        parsed_df.where("parsed IS NOT NULL"), "parsed", fields
    ).drop("parsed")
    if has_unmapped_fields:
        typed_df = typed_df.withColumn(
            OTHER_FIELDS_COLUMN, extract_unmapped_values("doc", fields)
        )
    malformed_df = parsed_df.where("parsed IS NULL").drop("parsed")
    return stage_and_quarantine(
        FEED, typed_df.drop("doc"), malformed_df, work_dir, load_date
    )[0]


def stage_with_child_tables(
    lines_df: DataFrame, work_dir: str, load_date: date
) -> ChildTables:
    """Stage valid lines as a parent table with one child table per array, and quarantine malformed lines."""
    staging, quarantine = (
        StagingArea(lines_df.sparkSession, f"{work_dir}/{area}")
        for area in ("staging", "quarantine")
    )
    tables = ChildTables(staging, FEED)
    tables.write_lines(lines_df, "line_id", "doc", load_date, quarantine)
    return tables


def document_export_scan(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Stage the export's ids and addresses, and report whether each line parsed successfully."""
    lines_df = read_table(spark, data_dir, "address_export")
    return stage_known_fields(
        lines_df, work_dir or new_scratch_path(spark, "documents"), load_date
    )


def document_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export's fields and types to reveal conflicts before a schema is defined."""
    return profile_fields(read_table(spark, data_dir, "address_export"))


def stage_with_discovered_schema(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Stage the export with an inferred schema that preserves every field, and return the snapshot."""
    lines_df = read_table(spark, data_dir, "address_export")
    return stage_all_fields(
        lines_df, work_dir or new_scratch_path(spark, "documents"), load_date
    )


def document_child_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Stage the export with one child table per array, reconstruct the documents, and return their leaf values."""
    lines_df = read_table(spark, data_dir, "address_export")
    tables = stage_with_child_tables(
        lines_df, work_dir or new_scratch_path(spark, "documents"), load_date
    )
    return extract_leaf_nodes(
        tables.documents().toDF("line_id", "doc"), "line_id", "doc"
    )
