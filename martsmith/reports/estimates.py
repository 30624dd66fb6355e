"""Approximate dashboard metrics computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from martsmith.feeds import read_table
from martsmith.functions.measures import truncate_to_month
from martsmith.storage.scratch import new_scratch_path
from martsmith.storage.tables import StoredTable

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_LOG_SIZE = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def build_buyer_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of buyers for each store and month."""
    valid_txns = transactions.where(
        "cust_id IS NOT NULL AND store_code IS NOT NULL AND create_time IS NOT NULL"
    )
    return valid_txns.groupBy(
        "store_code", truncate_to_month("create_time").alias("txn_month")
    ).agg(
        count("*").alias("txn_count"),
        expr(f"hll_sketch_agg(xxhash64(cust_id), {_HLL_LOG_SIZE}) AS buyers"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per store and month, per store, per month and overall. Null marks a rolled-up column."""
    return sketches.cube("store_code", "txn_month").agg(
        F.sum("txn_count").alias("txn_count"),
        expr("hll_sketch_estimate(hll_union_agg(buyers)) AS consumer_estimate"),
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per channel and month, without interpolation."""
    by_channel_month = transactions.where("amount IS NOT NULL").groupBy(
        "channel", truncate_to_month("create_time").alias("txn_month")
    )
    quantiles = by_channel_month.agg(
        count("*").alias("txn_count"),
        expr(
            f"percentile_approx(amount, array(0.5d, 0.9d, 0.99d), {_QUANTILE_ACCURACY}) AS points"
        ),
    )
    return quantiles.selectExpr(
        "*", "points[0] AS p50", "points[1] AS p90", "points[2] AS p99"
    ).drop("points")


def approx_active_consumers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a buyer sketch per store and month, then compute the rollups from the stored sketches alone."""
    sketch_table = StoredTable(
        spark, f"{work_dir or new_scratch_path(spark, 'sketches')}/store_month_buyers"
    )
    sketch_table.replace(
        build_buyer_sketches(read_table(spark, data_dir, "transaction_sync"))
    )
    return estimate_distinct_buyers(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction amount quantiles to monitor drift, such as a channel that starts sending amounts in cents."""
    return estimate_amount_quantiles(read_table(spark, data_dir, "transaction_sync"))
