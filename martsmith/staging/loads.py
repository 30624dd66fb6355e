"""Stage the retail feeds, together or individually. Each job returns the resulting state of staging."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martsmith.feeds import LOAD_DATE, read_table
from martsmith.plans.retail import load_retail_config
from martsmith.plans.stage import stage_feeds, build_staging_report
from martsmith.storage.scratch import new_scratch_path
from martsmith.storage.snapshots import StagingArea


def stage_all_sources(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Stage every feed in the retail configuration, and report each snapshot's row count."""
    config = load_retail_config(spark, data_dir, work_dir)
    return build_staging_report(spark, config, stage_feeds(spark, config, load_date))


def stage_transactions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Stage the point-of-sale transaction table with values unchanged, reading id ranges in parallel."""
    return _stage_and_read_feed(
        spark, data_dir, work_dir, "SB", load_date, "transaction_ranges"
    )


def stage_receipts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Stage the drop folder's receipt files as strings. Corrections and voids remain separate rows."""
    return _stage_and_read_feed(spark, data_dir, work_dir, "OL", load_date)


def stage_registrations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Stage the drop folder's registration files as strings to preserve leading zeros and padding."""
    return _stage_and_read_feed(spark, data_dir, work_dir, "CP", load_date)


def stage_addresses(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Stage the address documents with street, city and state flattened into top-level columns."""
    return _stage_and_read_feed(spark, data_dir, work_dir, "ADDR", load_date)


def partitioned_snapshot_write(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Snapshot the card account activity into a load date partition, replacing any previously staged data."""
    staging = StagingArea(spark, work_dir or new_scratch_path(spark, "staging"))
    staging.write(
        "ACCOUNTS",
        read_table(spark, data_dir, "account_activity"),
        load_date,
        allow_empty=True,
    )
    return staging.read("ACCOUNTS")


def staged_parquet_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage the registration updates by file date and read the latest partition, taking its date from the path."""
    staging = StagingArea(spark, work_dir or new_scratch_path(spark, "staging"))
    updates_df = read_table(spark, data_dir, "registration_updates")
    staging.backfill("CP_UPDATES", updates_df, "file_date")
    return (
        staging.read("CP_UPDATES")
        if staging.date_in_force("CP_UPDATES")
        else _build_empty_snapshot(updates_df)
    )


def snapshot_history_read(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = date(2024, 1, 10),
) -> DataFrame:
    """Backfill one snapshot of registration updates per file date, and deduplicate the one in effect on ``as_of``.

    That snapshot is reloaded without the duplicate rows from a repeated fetch; all other partitions are unchanged.
    Return the deduplicated snapshot, with the number of snapshots in the history.
    """
    staging = StagingArea(spark, work_dir or new_scratch_path(spark, "staging"))
    updates_df = read_table(spark, data_dir, "registration_updates")
    staging.backfill("CP_UPDATES", updates_df, "file_date")
    snapshot_date = staging.date_in_force("CP_UPDATES", as_of)
    if snapshot_date is None:
        snapshot_df = _build_empty_snapshot(updates_df)
    else:
        deduplicated_df = (
            updates_df.where(f"file_date = DATE '{snapshot_date}'")
            .drop("file_date")
            .distinct()
        )
        staging.write("CP_UPDATES", deduplicated_df, snapshot_date, keep_history=True)
        snapshot_df = staging.read("CP_UPDATES", as_of)
    return snapshot_df.selectExpr(
        "*", f"{len(staging.load_dates('CP_UPDATES'))}L AS snapshot_count"
    )


def _build_empty_snapshot(updates_df: DataFrame) -> DataFrame:
    return updates_df.selectExpr("*", "file_date AS ins_dt").drop("file_date").limit(0)


def _stage_and_read_feed(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    feed: str,
    load_date: date,
    *overlays: str,
) -> DataFrame:
    config = load_retail_config(spark, data_dir, work_dir, *overlays).covering(
        stage=[feed]
    )
    stage_feeds(spark, config, load_date)
    return StagingArea(spark, config.staging_root).read(feed, load_date)
