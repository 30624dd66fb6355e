"""Profile consumer ids across feeds. Feeds are passed as ``{name: DataFrame of consumer_id}``."""

import itertools
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trim

from martsmith.concurrency import run_concurrently
from martsmith.feeds import CONSUMER_FEEDS, read_consumer_ids, read_table, table_path
from martsmith.functions.text import ascii_upper
from martsmith.operators.reshape import union_with_source_name
from martsmith.operators.sketches import build_partial_sketches
from martsmith.storage.scratch import new_scratch_path
from martsmith.storage.tables import StoredTable

_COVERAGE_FLAGS = {
    "CP": "in_registrations",
    "ADDR": "in_addresses",
    "SB": "in_transactions",
    "OL": "in_receipts",
}

# This many counters bounds the count error at about 0.02% of the feed's rows.
_MAX_TRACKED_IDS = 10_000

# 2^16 retained hashes: half a megabyte per feed, exact up to 65,536 ids, and a standard error of 0.4% beyond.
_THETA_LOG_SIZE = 16

_SAMPLE_BUCKETS = 1_000_000


def count_rows_per_id(
    feeds: Mapping[str, DataFrame], count_columns: Mapping[str, str]
) -> DataFrame:
    """Count rows per id, including null. ``count_columns`` maps each feed to count to its output column name."""
    combined_df = union_with_source_name(
        {feed: feeds[feed] for feed in count_columns}, "feed"
    )
    count_exprs = (
        expr(f"count_if(feed = '{feed}') AS {column}")
        for feed, column in count_columns.items()
    )
    return combined_df.groupBy("consumer_id").agg(*count_exprs)


def compute_join_fanout(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ids and resulting join rows for each combination of registration and address row counts."""
    counts_df = count_rows_per_id(
        feeds, {"CP": "registration_rows", "ADDR": "address_rows"}
    )
    grouped_counts = counts_df.groupBy(
        expr("consumer_id IS NULL AS null_id"), "registration_rows", "address_rows"
    )
    return grouped_counts.agg(count("*").alias("consumer_count")).selectExpr(
        "*",
        "if(null_id, 0, consumer_count * registration_rows * address_rows) AS paired_rows",
    )


def compute_id_coverage(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count ids by the feeds they appear in, and the unregistered ids that match once trimmed and uppercased."""
    flags = list(_COVERAGE_FLAGS.values())
    counts_df = count_rows_per_id(feeds, _COVERAGE_FLAGS).where(
        "consumer_id IS NOT NULL"
    )
    variants_df = counts_df.groupBy(
        ascii_upper(trim("consumer_id")).alias("tidied"),
        *(expr(f"{flag} > 0 AS {flag}") for flag in flags),
    ).count()
    # Each normalized id has at most one row per combination of flags at this point.
    variants_df = variants_df.withColumn(
        "registered", F.max("in_registrations").over(Window.partitionBy("tidied"))
    )
    return variants_df.groupBy(*flags).agg(
        F.sum("count").alias("consumer_count"),
        expr(
            "sum(if(registered AND NOT in_registrations, count, 0)) AS repairable_count"
        ),
    )


def find_frequent_ids(
    feeds: Mapping[str, DataFrame], min_fraction: float = 0.005
) -> DataFrame:
    """Find all ids, including null, that account for at least ``min_fraction`` of their feed's rows.

    The result is approximate, but never includes an id below half that threshold. Each feed is scanned once into a
    fixed-size sketch; no ids are shuffled.
    """
    top_k = int(2 / min_fraction)
    max_tracked = max(_MAX_TRACKED_IDS, 25 * top_k)
    agg_exprs = (
        "count(*) AS rows",
        f"approx_top_k_accumulate(consumer_id, {max_tracked}) AS sketch",
    )
    partials_df = union_with_source_name(
        {feed: build_partial_sketches(df, *agg_exprs) for feed, df in feeds.items()},
        "feed",
    )
    merged_df = partials_df.groupBy("feed").agg(
        F.sum("rows").alias("feed_rows"),
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    top_k_df = merged_df.selectExpr(
        "feed", "feed_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    frequent_df = top_k_df.where(f"count >= {0.75 * min_fraction!r}d * feed_rows")
    return frequent_df.selectExpr(
        "feed", "item AS consumer_id", "feed_rows", "count AS row_estimate"
    )


def build_id_sketches(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Build one theta sketch of the non-null ids per feed."""

    def build_sketch(df: DataFrame) -> DataFrame:
        partials_df = build_partial_sketches(
            df.dropna(),
            f"theta_sketch_agg(xxhash64(consumer_id), {_THETA_LOG_SIZE}) AS sketch",
        )
        return partials_df.selectExpr(
            f"theta_union_agg(sketch, {_THETA_LOG_SIZE}) AS sketch"
        )

    return union_with_source_name(
        {feed: build_sketch(df) for feed, df in feeds.items()}, "feed"
    )


def estimate_overlaps(sketches_df: DataFrame, feeds: list[str]) -> DataFrame:
    """Estimate the distinct and shared id counts for each pair of feeds, using only their sketches."""
    pivoted_df = sketches_df.selectExpr(
        *(f"max(if(feed = '{feed}', sketch, NULL)) AS `{feed}`" for feed in feeds)
    )
    pair_exprs = [
        f"'{a}', '{b}', `{a}`, `{b}`"
        for a, b in itertools.combinations(sorted(feeds), 2)
    ]
    pairs_df = pivoted_df.selectExpr(
        f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (feed_a, feed_b, a, b)"
    )
    estimates_df = pairs_df.selectExpr(
        "*",
        "theta_sketch_estimate(a) AS consumers_a",
        "theta_sketch_estimate(b) AS consumers_b",
    )
    overlap_expr = "least(theta_sketch_estimate(theta_intersection(a, b)), consumers_a, consumers_b) AS shared_consumers"
    return estimates_df.selectExpr("*", overlap_expr).drop("a", "b")


def is_sampled(id_column: str, fraction: float, seed: int) -> Column:
    """Return a hash-based sampling predicate. It depends only on the id and seed, so it is consistent across feeds."""
    bucket_expr = f"pmod(xxhash64({seed}, {id_column}), {_SAMPLE_BUCKETS})"
    return expr(
        f"{id_column} IS NOT NULL AND {bucket_expr} < {round(fraction * _SAMPLE_BUCKETS)}"
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how many registrations the address join will drop or duplicate, without running the join."""
    return compute_join_fanout(read_consumer_ids(spark, data_dir))


def feed_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity across the four feeds and count the orphan ids that normalization would fix."""
    return compute_id_coverage(read_consumer_ids(spark, data_dir))


def hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids that account for at least 0.5% of a feed's rows and would skew a regular join."""
    return find_frequent_ids(read_consumer_ids(spark, data_dir))


def feed_overlap_estimate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store a compact sketch of each feed and use the sketches to estimate pairwise consumer overlap."""
    sketch_table = StoredTable(
        spark, f"{work_dir or new_scratch_path(spark, 'sketches')}/feed_ids"
    )
    sketch_table.replace(build_id_sketches(read_consumer_ids(spark, data_dir)))
    return estimate_overlaps(sketch_table.read(), list(CONSUMER_FEEDS))


def consistent_consumer_sample(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    fraction: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Copy all rows for a random fraction of consumers from each feed, so joins on the sample still match.

    Samples are written to ``work_dir`` under the original table names, so it can serve as the ``data_dir`` of other
    jobs. Existing tables are never overwritten. Return the row counts for each sampled consumer.
    """
    work_dir = work_dir or new_scratch_path(spark, "sample")

    def write_sample(table: str, id_column: str) -> None:
        sampled_df = read_table(spark, data_dir, table).where(
            is_sampled(id_column, fraction, seed)
        )
        sampled_df.write.parquet(table_path(work_dir, table))

    run_concurrently(
        spark,
        (
            partial(write_sample, table, id_column)
            for table, id_column in CONSUMER_FEEDS.values()
        ),
    )
    return count_rows_per_id(
        read_consumer_ids(spark, work_dir),
        {feed: f"{feed.lower()}_rows" for feed in CONSUMER_FEEDS},
    )
