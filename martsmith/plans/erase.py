"""Erasure job: remove consumers from all stored snapshots and published tables, and suppress them in future loads."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martsmith.concurrency import run_concurrently
from martsmith.plans.colocate import open_colocated_tables
from martsmith.plans.config import Config, ConfigError
from martsmith.plans.load import read_target
from martsmith.plans.suppression import contains_erased_consumers, apply_erasure_rule
from martsmith.storage.scratch import own_scratch
from martsmith.storage.snapshots import StagingArea
from martsmith.storage.suppression import SuppressionList
from martsmith.storage.warehouse import ConnectorWarehouse, PendingRelease

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureOutcome:
    """The rewritten snapshots and tables. Erasure is complete once a retention job has deleted ``stale_folders``."""

    snapshots: dict[str, list[date]]
    tables: list[str]
    stale_folders: list[str]


@own_scratch()
def erase(
    spark: SparkSession, config: Config, consumer_ids: DataFrame
) -> ErasureOutcome:
    """Add consumers to the suppression list, then apply the full list to every feed and target with an erasure rule.

    The list is updated first, so later loads cannot reintroduce the consumers even if this run fails. Only snapshots
    and tables that still contain a suppressed ID are rewritten, with all other rows and keys preserved, and the tables
    are published together. The job is therefore idempotent: rerunning after a failure or a success is safe.
    """
    targets = [name for name in config.erasure if name in config.targets]
    if targets and (
        config.warehouse is None or isinstance(config.warehouse, ConnectorWarehouse)
    ):
        raise ConfigError(
            "This warehouse cannot rewrite a table from itself; erase from the feeds and load it again"
        )
    suppression_list = SuppressionList.of(spark, config.staging_root)
    staging = StagingArea(spark, config.staging_root)
    suppression_list.add(consumer_ids)
    erase_from_feed = partial(suppression_list.now().remove_from_feed, staging)
    feeds = [name for name in config.erasure if name in config.feeds]
    rewritten_dates = run_concurrently(
        spark, (partial(erase_from_feed, feed, config.erasure[feed]) for feed in feeds)
    )
    stale_folders = [
        folder for feed in feeds for folder in staging.unused_folders(feed)
    ]
    tables = []
    if targets:
        with config.warehouse.drafting(spark) as draft:
            run_concurrently(
                spark,
                (
                    partial(_erase_from_target, spark, config, name, draft)
                    for name in targets
                ),
            )
        tables = sorted(draft.loads)
        stale_folders += config.warehouse.unused_folders(
            spark, (target.table for target in config.targets.values())
        )
    if config.colocation and open_colocated_tables(spark, config).exists():
        stale_folders += _erase_from_buckets(spark, config)
    log.info(
        "Erased from %d tables; %d folders of replaced loads are left to delete",
        len(tables),
        len(stale_folders),
    )
    return ErasureOutcome(
        {feed: dates for feed, dates in zip(feeds, rewritten_dates) if dates},
        tables,
        stale_folders,
    )


def _erase_from_target(
    spark: SparkSession, config: Config, name: str, draft: PendingRelease
) -> None:
    table = config.targets[name].table
    if config.warehouse.has_table(spark, table):
        df = read_target(spark, config, name)
        if contains_erased_consumers(df, config, name):
            draft.write(table, apply_erasure_rule(df, config, name))


def _erase_from_buckets(spark: SparkSession, config: Config) -> list[str]:
    """Rewrite the colocated tables if they contain a suppressed ID, and return their unused folders."""
    tables = open_colocated_tables(spark, config)
    colocation = config.colocation
    dfs_by_target = {
        colocation.dimension: tables.dimension(),
        colocation.fact: tables.facts(),
    }
    if any(
        contains_erased_consumers(df, config, name)
        for name, df in dfs_by_target.items()
    ):
        dimension, facts = (
            apply_erasure_rule(df, config, name) for name, df in dfs_by_target.items()
        )
        tables.store(
            dimension,
            facts,
            config.targets[colocation.dimension].key.column,
            colocation.buckets,
        )
    return tables.unused_folders()
