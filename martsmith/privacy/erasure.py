"""Process consumer erasure requests for the retail mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from martsmith.feeds import CONSUMER_FEEDS, LOAD_DATE, read_table
from martsmith.functions.measures import total
from martsmith.operators.reshape import union_with_source_name
from martsmith.plans.config import Config
from martsmith.plans.erase import erase
from martsmith.plans.load import load_targets, read_target
from martsmith.plans.retail import load_retail_config
from martsmith.plans.stage import stage_feeds
from martsmith.storage.snapshots import StagingArea


def get_consumers_due_for_erasure(
    requests_df: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the consumer ids whose requests are due by ``as_of_date``. Undated requests are due immediately."""
    return requests_df.where(
        f"requested_on IS NULL OR requested_on <= DATE '{as_of_date}'"
    ).select("consumer_id")


def summarize_consumer_data(spark: SparkSession, config: Config) -> DataFrame:
    """Summarize the data in staging and the mart by exact consumer id, including null."""
    staging = StagingArea(spark, config.staging_root)
    sources = {
        feed: staging.read(feed).select(col(id_column))
        for feed, (_, id_column) in CONSUMER_FEEDS.items()
    }
    sources |= {
        name: read_target(spark, config, name).select("cnsm_id")
        for name in ("REGIS_DIM", "CHILD_DIM")
    }
    sources = {name: ids_df.toDF("consumer_id") for name, ids_df in sources.items()}
    sources["fact"] = read_target(spark, config, "RTL_TXN_FCT").selectExpr(
        "cust_id AS consumer_id", "amount"
    )
    return (
        union_with_source_name(sources, "place")
        .groupBy("consumer_id")
        .agg(
            *(
                expr(f"count_if(place = '{feed}') AS {feed.lower()}_rows")
                for feed in CONSUMER_FEEDS
            ),
            expr("bool_or(place = 'REGIS_DIM') AS registered"),
            expr("count_if(place = 'CHILD_DIM') AS child_rows"),
            expr("count_if(place = 'fact') AS fact_rows"),
            total("amount").alias("fact_amount"),
        )
    )


def consumer_erasure(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Load the mart, erase the consumers whose requests are due, and summarize the remaining data per id.

    Tables that this run loaded before the erasure are discarded. Erased consumers' sales are retained, with their
    id and key cleared.
    """
    config = load_retail_config(spark, data_dir, work_dir, "split_extracts")
    stage_feeds(spark, config, load_date)
    pre_erasure_loads = load_targets(spark, config)
    erase(
        spark,
        config,
        get_consumers_due_for_erasure(
            read_table(spark, data_dir, "erasure_requests"), load_date
        ),
    )
    config.warehouse.discard(spark, pre_erasure_loads)
    return summarize_consumer_data(spark, config)
