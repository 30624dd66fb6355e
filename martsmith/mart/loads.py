"""Full rebuilds of the mart's tables, from the raw feeds through staging. Each job returns the stored result."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martsmith.concurrency import run_concurrently
from martsmith.feeds import LOAD_DATE
from martsmith.plans.checks import read_check_report
from martsmith.plans.config import Config
from martsmith.plans.load import (
    build_load_report,
    load_targets,
    read_target,
    build_target_rows,
)
from martsmith.plans.refresh import refresh
from martsmith.plans.retail import load_retail_config
from martsmith.plans.stage import stage_feed, stage_feeds
from martsmith.storage.scratch import new_scratch_path


def load_mart_targets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Rebuild both dimensions and then the fact table, and report row and consumer counts for each table."""
    config = load_retail_config(spark, data_dir, work_dir, "split_extracts")
    stage_feeds(spark, config, load_date)
    load_targets(spark, config)
    return build_load_report(spark, config)


def checked_mart_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Rebuild the mart, publish it only if every table passes its data quality checks, and return the check report."""
    config = load_retail_config(
        spark, data_dir, work_dir, "split_extracts", "checked_targets"
    )
    stage_feeds(spark, config, load_date)
    load_targets(spark, config)
    return read_check_report(spark, config)


def catalog_mart_publish(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Publish the mart to the catalog from two successive extracts, then query row counts per consumer with SQL."""
    work_dir = work_dir or new_scratch_path(spark, "mart")
    initial_config = load_retail_config(
        spark, data_dir, work_dir, "split_extracts", "catalog"
    )
    next_config = load_retail_config(
        spark, data_dir, work_dir, "split_extracts", "catalog", "next_extract"
    )
    for config in (
        initial_config,
        next_config.covering(stage=["CP"], load=next_config.load),
    ):
        stage_feeds(spark, config, load_date)
        load_targets(spark, config)
    return spark.sql("""
        WITH sales AS (SELECT regis_key, count(*) AS fact_rows FROM DATAMART.RTL_TXN_FCT GROUP BY regis_key)
        SELECT cnsm_id, count(cnsm_id) AS member_rows, coalesce(sum(fact_rows), 0) AS fact_rows
        FROM DATAMART.REGIS_DIM FULL JOIN sales USING (regis_key)
        GROUP BY cnsm_id""")


def registration_dim(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Rebuild the registration dimension: one keyed row per distinct registration and address.

    Addresses are staged with the previous day's load date. The dimension uses the registrations' load date.
    """
    config = load_retail_config(spark, data_dir, work_dir, "split_extracts").covering(
        load=["REGIS_DIM"]
    )
    load_dates = {"CP": load_date, "ADDR": load_date - timedelta(days=1)}
    run_concurrently(
        spark,
        (
            partial(stage_feed, spark, config, feed, day)
            for feed, day in load_dates.items()
        ),
    )
    load_targets(spark, config)
    return read_target(spark, config, "REGIS_DIM")


def child_dim(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Rebuild the child dimension: one keyed row per consumer and child, with its earliest valid birth date."""
    config = load_retail_config(spark, data_dir, work_dir, "split_extracts")
    return _rebuild_and_read_target(
        spark, config.covering(stage=["CP"], load=["CHILD_DIM"]), load_date
    )


def store_dim(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Rebuild the store dimension: each store in either sales feed, with its market and a stable surrogate key."""
    config = load_retail_config(
        spark, data_dir, work_dir, "split_extracts", "stores_and_dates"
    )
    return _rebuild_and_read_target(
        spark, config.covering(stage=config.stage, load=["STORE_DIM"]), load_date
    )


def date_dim(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Rebuild the date dimension: one row per day for each year present in the fact table."""
    config = load_retail_config(
        spark, data_dir, work_dir, "split_extracts", "stores_and_dates"
    )
    return _rebuild_and_read_target(
        spark, config.covering(stage=config.stage, load=["DATE_DIM"]), load_date
    )


def retail_txn_fact(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Rebuild the fact table: one row per POS transaction or receipt line, with its consumer's lowest dimension key."""
    config = load_retail_config(spark, data_dir, work_dir, "split_extracts")
    return _rebuild_and_read_target(
        spark,
        config.covering(stage=config.stage, load=["REGIS_DIM", "RTL_TXN_FCT"]),
        load_date,
    )


def full_refresh_with_restart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Refresh the registration dimension from the landing directory with a partial run followed by a restart.

    The first call stops after staging the registrations. The second passes no date, like a scheduler retry after a
    failure: it resumes the open run, reuses its load date and runs only the remaining steps.
    """
    config = load_retail_config(spark, data_dir, work_dir).covering(
        stage=["CP", "ADDR"], load=["REGIS_DIM"]
    )
    refresh(spark, config, load_date, only_stage=["CP"])
    refresh(spark, config)
    return read_target(spark, config, "REGIS_DIM")


def configured_sql_target(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Publish orders and customers per market segment and year, a target defined entirely in configuration."""
    return _rebuild_and_read_target(
        spark,
        load_retail_config(spark, data_dir, work_dir, "order_segments"),
        load_date,
    )


def load_sql_target(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Publish consumers per country code and state, using configured SQL that relies on lenient casts."""
    return _rebuild_and_read_target(
        spark,
        load_retail_config(
            spark, data_dir, work_dir, "split_extracts", "consumer_places"
        ),
        load_date,
    )


def sql_over_views(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Dry-run the child dimension's SQL on the staged registrations, without surrogate keys or publishing."""
    config = load_retail_config(spark, data_dir, work_dir, "split_extracts").covering(
        stage=["CP"]
    )
    stage_feeds(spark, config, load_date)
    return build_target_rows(spark, config, "CHILD_DIM").drop("child_key")


def _rebuild_and_read_target(
    spark: SparkSession, config: Config, load_date: date
) -> DataFrame:
    stage_feeds(spark, config, load_date)
    load_targets(spark, config)
    return read_target(spark, config, config.load[-1])
