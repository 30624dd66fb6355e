"""Staging: copy each selected feed into a dated snapshot."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martsmith.concurrency import run_concurrently
from martsmith.operators.reshape import promote, get_session_date, union_all
from martsmith.plans.config import Config, Feed
from martsmith.plans.suppression import apply_erasure_rule
from martsmith.storage.child_tables import ChildTables
from martsmith.storage.scratch import own_scratch
from martsmith.storage.snapshots import EmptyDeliveryError, StagingArea

log = logging.getLogger(__name__)


def feed_rows(spark: SparkSession, feed: Feed) -> DataFrame:
    """Read a feed and reshape it to its staging schema, excluding the load date column."""
    return promote(feed.source.read(spark), feed.promote).drop(*feed.drop)


@own_scratch()
def stage_feed(spark: SparkSession, config: Config, name: str, load_date: date) -> None:
    feed = config.feeds[name]
    staging = StagingArea(spark, config.staging_root)
    df = apply_erasure_rule(feed_rows(spark, feed), config, name)
    if not feed.child_tables:
        staging.write(
            name,
            df,
            load_date,
            keep_history=feed.keep_history,
            allow_empty=feed.allow_empty,
        )
    elif feed.allow_empty or not df.isEmpty():
        child_spec = feed.child_tables
        quarantine = StagingArea(spark, f"{config.staging_root}/_quarantine")
        ChildTables(staging, name).write_lines(
            df, child_spec.key, child_spec.text, load_date, quarantine
        )
    else:
        raise EmptyDeliveryError(
            f"Feed {name} delivered no rows for {load_date}; its tables stay as they are"
        )
    log.info("Staged %s for %s", name, load_date)


def stage_feeds(
    spark: SparkSession, config: Config, load_date: date | None = None
) -> date:
    """Stage the selected feeds concurrently under one load date (today by default) and return that date."""
    load_date = load_date or get_session_date(spark)
    config.covering(stage=config.stage).check_secrets()
    run_concurrently(
        spark,
        (partial(stage_feed, spark, config, name, load_date) for name in config.stage),
    )
    return load_date


def build_staging_report(
    spark: SparkSession, config: Config, load_date: date
) -> DataFrame:
    """Return the row count of each selected feed's stored snapshot. Counts are read from Parquet footers."""
    if not config.stage:
        return spark.createDataFrame([], "feed string, row_count bigint, ins_dt date")
    staging = StagingArea(spark, config.staging_root)
    return union_all(
        staging.read(name, load_date).selectExpr(
            f"'{name}' AS feed",
            "count(*) AS row_count",
            f"DATE '{load_date}' AS ins_dt",
        )
        for name in config.stage
    )
