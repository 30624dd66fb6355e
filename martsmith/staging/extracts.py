"""Read-only jobs for inspecting a source before it is staged."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_json

from martsmith.feeds import LOAD_DATE, read_table
from martsmith.operators.ranges import compute_quantile_split_points
from martsmith.operators.reshape import (
    first_rows,
    promote,
    with_load_date,
    get_session_date,
)
from martsmith.plans.retail import load_retail_feeds
from martsmith.plans.stage import feed_rows


def warehouse_query_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured extract of the warehouse's transaction fact table, fetching only the selected columns."""
    return feed_rows(spark, load_retail_feeds(data_dir)["TXN_FCT"])


def preview_rows(
    spark: SparkSession, data_dir: str, count: int = 5, load_date: date = LOAD_DATE
) -> DataFrame:
    """Return the transactions with the lowest ids as they would be staged, without truncating values."""
    return with_load_date(
        first_rows(
            read_table(spark, data_dir, "transaction_sync"),
            count,
            ["app_transaction_id"],
        ),
        load_date,
    )


def compute_key_ranges(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """Split a unique integer key into balanced ranges, and return the min id, max id and exact row count of each."""
    range_offset_sql = "".join(
        f" + if({key} > {point}L, 1, 0)"
        for point in compute_quantile_split_points(df, key, ranges)
    )
    return (
        df.selectExpr(key, f"1{range_offset_sql} AS range_no")
        .groupBy("range_no")
        .agg(
            F.min(key).alias("first_id"),
            F.max(key).alias("last_id"),
            F.count("*").alias("row_count"),
        )
    )


def balanced_key_ranges(
    spark: SparkSession, data_dir: str, ranges: int = 16
) -> DataFrame:
    """Return id ranges that balance the transactions across parallel readers, even for skewed or sparse ids."""
    return compute_key_ranges(
        read_table(spark, data_dir, "transaction_sync"), "app_transaction_id", ranges
    )


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw address collection, with the nested address serialized as JSON."""
    documents_df = load_retail_feeds(data_dir)["ADDR"].source.read(spark)
    return documents_df.withColumn(
        "address", to_json("address", {"ignoreNullFields": "false"})
    )


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened address fields with the document id, to trace a staged address to its document."""
    feed = load_retail_feeds(data_dir)["ADDR"]
    return promote(feed.source.read(spark), feed.promote).select(
        "_id", "consumer_id", *feed.promote
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses after staging has dropped the document id and the nested address."""
    return feed_rows(spark, load_retail_feeds(data_dir)["ADDR"])


def stamp_load_date(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Return the registration extract as it would be staged on ``load_date``."""
    return with_load_date(
        read_table(spark, data_dir, "registration_extract"), load_date
    )


def current_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's receipt line count for a load run today, and the age in days of its latest file."""
    receipt_lines_df = with_load_date(
        read_table(spark, data_dir, "receipt_deltas"), get_session_date(spark)
    )
    return receipt_lines_df.groupBy("market", "ins_dt").agg(
        F.count("*").alias("line_count"),
        expr("datediff(ins_dt, max(file_date)) AS days_since_last_file"),
    )
