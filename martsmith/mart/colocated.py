"""Recurring reports over the co-bucketed fact table and registration dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from martsmith.feeds import LOAD_DATE
from martsmith.functions.measures import total
from martsmith.plans.colocate import (
    open_colocated_tables,
    extend_colocated,
    store_colocated,
)
from martsmith.plans.retail import load_retail_config
from martsmith.plans.stage import stage_feeds
from martsmith.storage.buckets import ColocatedTables


def aggregate_sales_by_member(tables: ColocatedTables) -> DataFrame:
    """Count rows and sum amounts per feed and member.

    Unknown consumers are grouped together. Only partial aggregates are shuffled.
    """
    grouped = tables.matched().groupBy(
        "source_feed", "cnsm_id", "regis_key", "regis_channel", "state"
    )
    return grouped.agg(
        count("*").alias("fact_rows"), total("amount").alias("amount_total")
    )


def colocated_mart_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Write the dimension and POS sales as co-bucketed tables, append receipts, and aggregate both feeds by consumer."""
    config = load_retail_config(spark, data_dir, work_dir, "split_extracts")
    stage_feeds(spark, config, load_date)
    store_colocated(spark, config, where="source_feed = 'SB'")
    extend_colocated(spark, config, where="source_feed = 'OL'")
    return aggregate_sales_by_member(open_colocated_tables(spark, config))
