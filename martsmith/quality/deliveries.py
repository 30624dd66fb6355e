"""Audit file deliveries for gaps, schema drift and malformed or duplicate records."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, count_distinct, expr, lead, struct

from martsmith.feeds import read_table
from martsmith.functions.text import ascii_lower, literal, split_fields
from martsmith.plans.retail import load_retail_feeds
from martsmith.sources.delimited import DelimitedSource, glob_to_regex


def audit_files(
    lines_df: DataFrame, sources: Iterable[DelimitedSource], delimiter: str = "|"
) -> DataFrame:
    """Validate each file's header against its feed's columns and count its short, long and duplicate records.

    Lines are pre-aggregated by text and then by field count, so only a few rows per file reach the final step.
    """
    line_counts_df = lines_df.groupBy(
        "file_name", expr("if(trim(line_text) = '', NULL, line_text) AS text")
    ).agg(count("*").alias("copies"), F.min("line_no").alias("first_no"))
    widths_df = line_counts_df.groupBy(
        "file_name", array_size(split_fields("text", delimiter)).alias("width")
    ).agg(
        expr("sum(if(text IS NULL, 0, copies)) AS lines"),
        count("text").alias("texts"),
        expr("min(if(text IS NULL, NULL, struct(first_no, text, copies))) AS first"),
    )
    header = expr("min(if(first IS NULL, NULL, struct(first, width)))").over(
        Window.partitionBy("file_name")
    )
    file_stats_df = (
        widths_df.withColumn("header", header)
        .groupBy("file_name")
        .agg(
            expr("min(header.first.text) AS header_text"),
            expr("sum(lines) - if(count(header) > 0, 1, 0) AS record_count"),
            expr("sum(if(width < header.width, lines, 0)) AS short_count"),
            expr("sum(if(width > header.width, lines, 0)) AS long_count"),
            expr("sum(texts) - if(min(header.first.copies) = 1, 1, 0) AS record_texts"),
        )
    )
    expected_column_cases = " ".join(
        f"WHEN file_name RLIKE {literal(glob_to_regex(source.pattern))} "
        f"THEN array({', '.join(literal(name.lower()) for name in source.columns)})"
        for source in sources
    )
    headers_df = file_stats_df.withColumn(
        "header_text", ascii_lower("header_text")
    ).withColumns(
        {
            "found": split_fields("header_text", delimiter),
            "wanted": expr(f"CASE {expected_column_cases} END"),
        }
    )
    status_expr = """
        CASE WHEN wanted IS NULL THEN 'ignored'
             WHEN found IS NULL THEN 'missing'
             WHEN found = wanted THEN 'ok'
             WHEN sort_array(found) = sort_array(wanted) THEN 'reordered'
             ELSE 'changed' END AS header_status"""
    return headers_df.selectExpr(
        "file_name",
        status_expr,
        "record_count",
        "short_count",
        "long_count",
        "record_count - record_texts AS repeat_count",
    )


def find_delivery_gaps(lines_df: DataFrame) -> DataFrame:
    """Find date ranges with no file, from each market's first delivery to the latest delivery across all markets."""
    daily_df = lines_df.groupBy("market", "file_date").agg(
        count_distinct("file_name", "line_no").alias("lines")
    )
    next_delivery = lead(struct("file_date", "lines")).over(
        Window.partitionBy("market").orderBy("file_date")
    )
    max_date = lines_df.select(F.max("file_date")).scalar()
    gaps_df = daily_df.select(
        "market", "file_date", next_delivery.alias("next"), max_date.alias("last_day")
    ).selectExpr(
        "market",
        "date_add(file_date, 1) AS first_missing",
        "coalesce(date_sub(next.file_date, 1), last_day) AS last_missing",
        "next.lines AS lines_after",
    )
    return gaps_df.where("first_missing <= last_missing").selectExpr(
        "market",
        "first_missing",
        "last_missing",
        "datediff(last_missing, first_missing) + 1 AS missing_days",
        "lines_after",
    )


def drop_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the drop folder against the configured feeds. Unmatched files are counted but marked as ignored."""
    sources = (feed.source for feed in load_retail_feeds(data_dir).values())
    delimited_sources = [
        source for source in sources if isinstance(source, DelimitedSource)
    ]
    return audit_files(read_table(spark, data_dir, "drop_lines"), delimited_sources)


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each market's receipts, with the next delivery's size to show whether they were backfilled."""
    return find_delivery_gaps(read_table(spark, data_dir, "receipt_deltas"))
