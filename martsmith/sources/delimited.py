"""Read delimited files from a landing directory, resolving columns by each file's own header.

Spark's CSV reader applies one file's header to all files, silently misaligning those with a different column order.
This module reads the files as text lines, which keeps large files splittable, and maps each line's fields using its
own file's header. When quoted fields contain line breaks, the ``records`` module first reassembles the records.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    lit,
    struct,
    transform,
)

from martsmith.connection import Connection
from martsmith.functions.text import ascii_lower, quoted, split_fields, unquote_sql
from martsmith.operators.sizes import materialize_if_expensive, has_small_input
from martsmith.operators.skew import lookup_join
from martsmith.sources.records import assemble_multiline_records
from martsmith.storage.scratch import materialize


def glob_to_regex(glob: str) -> str:
    """Convert a file name glob with ``*`` and ``?`` wildcards to a regular expression."""
    return r"(?s)\A" + re.escape(glob).replace(r"\*", ".*").replace(r"\?", ".") + r"\z"


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.where("trim(line_text) <> ''")


def file_headers(
    lines: DataFrame, delimiter: str, escape: str = '"', quote: str = '"'
) -> DataFrame:
    """Return each file's first non-blank line: its position as ``header_no`` and lowercased fields as ``header``."""
    first_lines = (
        drop_blank_lines(lines)
        .groupBy("file_name")
        .agg(F.min(struct("line_no", "line_text")).alias("line"))
    )
    first_lines = first_lines.select(
        "file_name",
        expr("line.line_no AS header_no"),
        ascii_lower("line.line_text").alias("text"),
    )
    header = split_fields("text", delimiter, escape, quote)
    return materialize_if_expensive(
        first_lines.select("file_name", "header_no", header.alias("header"))
    )


def parse_lines(
    lines: DataFrame,
    delimiter: str,
    columns: Sequence[str] | None = None,
    escape: str = '"',
    quote: str = '"',
    header_candidates: DataFrame | None = None,
) -> DataFrame:
    """Parse ``(file_name, line_no, line_text)`` into one row of string ``columns`` per record.

    Blank lines are skipped and each file's first non-blank line is its header. Names match regardless of ASCII case.
    Fields that are empty or missing from the line or file are null; nothing is trimmed. If ``columns`` is omitted,
    every name in any header becomes a column. ``header_candidates`` is an optional subset of ``lines`` that must
    contain every header.
    """
    unquoted_names = expr(
        f"transform(header, name -> {unquote_sql('name', escape, quote)})"
    )
    headers = file_headers(
        lines if header_candidates is None else header_candidates,
        delimiter,
        escape,
        quote,
    ).withColumn("header", unquoted_names)
    columns = columns or _collect_column_names(headers)
    column_names = array(*map(lit, columns))
    indices = transform(
        column_names,
        lambda name: (array_position("header", ascii_lower(name)) - 1).cast("int"),
    )
    layouts = headers.select("file_name", "header_no", indices.alias("places"))
    records = lookup_join(
        drop_blank_lines(lines), layouts, ["file_name"], "inner"
    ).where("line_no > header_no")
    fields = records.select(
        "places", split_fields("line_text", delimiter, escape, quote).alias("fields")
    )
    projected = fields.selectExpr(
        *(f"get(fields, places[{i}]) AS field_{i}" for i in range(len(columns)))
    )
    select_exprs = (
        f"{unquote_sql(f'field_{i}', escape, quote)} AS {quoted(name)}"
        for i, name in enumerate(columns)
    )
    return projected.selectExpr(*select_exprs)


def _find_header_candidates(records: DataFrame) -> DataFrame:
    """Narrow materialized records to possible headers. Spark hash-aggregates a numeric min but sorts for a struct."""
    if has_small_input(records):
        return records
    first_positions = (
        drop_blank_lines(records)
        .groupBy("file_name", "line_no.block")
        .agg(expr("min(line_no.place) AS lead"))
    )
    return records.join(
        materialize(first_positions.select("lead")),
        expr("line_no.place = lead"),
        "left_semi",
    )


def _collect_column_names(headers: DataFrame) -> list[str]:
    names = headers.selectExpr("posexplode(header) AS (place, name)").where(
        "name IS NOT NULL"
    )
    rows = names.groupBy("name").min("place").orderBy("min(place)", "name").collect()
    if not rows:
        raise ValueError(
            "The files have no usable header; check the location or list the columns"
        )
    return [row.name for row in rows]


@dataclass(frozen=True, kw_only=True)
class DelimitedSource(Connection):
    """Delimited files matching ``pattern`` at ``location``, which may be any URI Spark reads (``s3a://``, ``sftp://``).

    A ``quote`` inside a quoted field is doubled, or preceded by ``escape`` (such as a backslash) if set. By default
    each line is one record, so an unbalanced quote corrupts only that record. With ``multiline``, quoted fields may
    contain line breaks, and a file is rejected if a quote is unclosed at EOF or well beyond ``max_record_bytes``.

    With ``layout = "lines"`` the location is instead a Parquet table in which a collector has archived the directory
    as ``(file_name, line_no, line_text)``.
    """

    location: str
    pattern: str = "*"
    delimiter: str = "|"
    quote: str = '"'
    escape: str | None = None
    multiline: bool = False
    max_record_bytes: int = 256 << 20
    columns: Sequence[str] | None = None
    layout: str = "files"

    def __post_init__(self) -> None:
        super().__post_init__()
        if len(self.quote) != 1:
            raise ValueError(f"The quote must be one character, not {self.quote!r}")
        if len(self.delimiter) != 1 or self.delimiter == self.quote:
            raise ValueError(
                f"The delimiter must be one character other than a quote, not {self.delimiter!r}"
            )
        if self.escape is not None and (
            len(self.escape) != 1 or self.escape == self.delimiter
        ):
            raise ValueError(
                f"The escape must be one character other than the delimiter, not {self.escape!r}"
            )
        if self.multiline and self.layout == "lines":
            raise ValueError(
                "Archived lines have lost their line breaks, so records cannot span them"
            )
        if self.layout not in ("files", "lines"):
            raise ValueError(
                f"The layout must be 'files' or 'lines', not {self.layout!r}"
            )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the matching files as ``(file_name, line_no, line_text)``; ``line_no`` orders records within a file."""
        reader = spark.read.options(**self.connector_options())
        if self.layout == "lines":
            # A filter on the pattern's literal prefix can be pushed down to Parquet statistics; a regex cannot.
            file_name = col("file_name")
            prefix = re.split(r"[*?]", self.pattern)[0]
            matches_pattern = file_name.startswith(prefix) & file_name.rlike(
                glob_to_regex(self.pattern)
            )
            return reader.parquet(self.location).where(matches_pattern)
        lines = reader.text(
            self.location,
            pathGlobFilter=self.pattern,
            lineSep="\n" if self.multiline else None,
        )
        lines = lines.selectExpr(
            "_metadata.file_path AS file_name",
            "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS place) AS line_no",
            "value AS line_text",
        )
        if self.multiline:
            return assemble_multiline_records(
                lines, self.quote, self.escape or self.quote, self.max_record_bytes
            )
        return lines

    def read(self, spark: SparkSession) -> DataFrame:
        lines = materialize(self.lines(spark)) if self.multiline else self.lines(spark)
        header_candidates = _find_header_candidates(lines) if self.multiline else None
        return parse_lines(
            lines,
            self.delimiter,
            self.columns,
            self.escape or self.quote,
            self.quote,
            header_candidates,
        )
