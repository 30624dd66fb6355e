"""Mart load: rebuild the selected targets from staged snapshots and publish them atomically."""

import graphlib
import logging
import pkgutil
from collections.abc import Iterator, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martsmith.concurrency import run_concurrently
from martsmith.functions.casts import register_casts
from martsmith.operators import keys
from martsmith.operators.reshape import LOAD_DATE_COLUMN, union_all
from martsmith.operators.sizes import materialize_if_expensive
from martsmith.plans.checks import enforce_checks
from martsmith.plans.config import Config, ConfigError, SurrogateKey, Target
from martsmith.plans.suppression import apply_erasure_rule
from martsmith.sessions import create_isolated_session
from martsmith.storage.history import FeedHistory
from martsmith.storage.scratch import materialize, own_scratch
from martsmith.storage.snapshots import MissingSnapshotError, StagingArea
from martsmith.storage.warehouse import PendingRelease, PreparedLoad

log = logging.getLogger(__name__)


def run_target_transform(
    spark: SparkSession, config: Config, name: str, on: date = date.max
) -> DataFrame:
    """Run a target's query or builder against the snapshots as of ``on``, without adding surrogate keys."""
    target = config.targets[name]
    if target.query is not None:
        spark = _create_query_session(spark, target)
    staging = StagingArea(spark, config.staging_root)

    def read_source(feed: str) -> DataFrame:
        staged_df = (
            FeedHistory.of(staging, feed, on).rows()
            if feed in target.with_history
            else staging.read(feed, on)
        )
        return apply_erasure_rule(staged_df, config, feed)

    sources = {feed: read_source(feed) for feed in target.sources}
    if target.query is None:
        return pkgutil.resolve_name(target.builder)(*sources.values())
    for feed, snapshot_df in sources.items():
        snapshot_df.createOrReplaceTempView(feed)
    return spark.sql(target.query)


def with_keys(
    df: DataFrame, config: Config, name: str, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a target's foreign keys from ``dimensions`` (keyed by target name), then its own surrogate key."""
    target = config.targets[name]
    for lookup in target.lookups:
        key = config.targets[lookup.dimension].key.column
        lookup_df = materialize_if_expensive(
            keys.get_min_key_per_member(
                dimensions[lookup.dimension], lookup.member, key
            )
        )
        df = keys.with_dimension_key(df, lookup_df, lookup.column, lookup.flag)
    return _with_key(df, target.key) if target.key else df


def build_target_rows(
    spark: SparkSession,
    config: Config,
    name: str,
    on: date = date.max,
    draft: PendingRelease | None = None,
) -> DataFrame:
    """Build the rows to load into a target. Dimension keys come from ``draft`` or from the published tables."""
    reader = draft or config.warehouse
    dim_targets = {
        lookup.dimension: config.targets[lookup.dimension]
        for lookup in config.targets[name].lookups
    }
    dimensions = {
        dim: reader.read(spark, target.table, target.key.column)
        for dim, target in dim_targets.items()
    }
    return with_keys(
        run_target_transform(spark, config, name, on), config, name, dimensions
    )


@own_scratch()
def prepare_target(
    spark: SparkSession, config: Config, name: str, on: date, draft: PendingRelease
) -> PreparedLoad:
    """Write a target to the pending release.

    A target with checks is materialized first, so the published rows are exactly the ones that were validated.
    """
    df = build_target_rows(spark, config, name, on, draft)
    if config.checks.get(name):
        df = materialize(df)
        enforce_checks(config, name, df)
    load = draft.write(config.targets[name].table, df)
    log.info("Prepared %s as %s", name, load.table)
    return load


def load_targets(
    spark: SparkSession, config: Config, on: date = date.max
) -> list[PreparedLoad]:
    """Rebuild the selected targets in dependency order and publish them atomically.

    If any target fails, all published tables are left unchanged. Nothing is written if a source feed is not staged.
    """
    if not config.load:
        return []
    require_staged(spark, config, on)
    config.covering(load=config.load).check_secrets()
    batches = list(resolve_load_order(config))
    require_dependants_listed(spark, config)
    with config.warehouse.drafting(spark) as draft:
        for batch in batches:
            run_concurrently(
                spark,
                (
                    partial(prepare_target, spark, config, name, on, draft)
                    for name in batch
                ),
            )
    log.info("Published %s", ", ".join(draft.loads))
    return list(draft.loads.values())


def require_dependants_listed(spark: SparkSession, config: Config) -> None:
    """Raise if rekeying a dimension would leave stale foreign keys in a published table outside this load."""
    for name, target in config.targets.items():
        rekeyed_dims = [
            lookup.dimension
            for lookup in target.lookups
            if lookup.dimension in config.load
            and config.targets[lookup.dimension].key.kind != "stable"
        ]
        if (
            rekeyed_dims
            and name not in config.load
            and config.warehouse.has_table(spark, target.table)
        ):
            raise ConfigError(
                f"{name} holds keys of {', '.join(rekeyed_dims)}, so it must be loaded in the same run"
            )


def require_staged(spark: SparkSession, config: Config, on: date) -> None:
    """Raise unless every source feed of the selected targets has a completed snapshot as of ``on``."""
    staging = StagingArea(spark, config.staging_root)
    required_feeds = {
        feed for name in config.load for feed in config.targets[name].sources
    }
    missing_feeds = sorted(
        feed for feed in required_feeds if staging.date_in_force(feed, on) is None
    )
    if missing_feeds:
        raise MissingSnapshotError(f"Not staged: {', '.join(missing_feeds)}")


def resolve_load_order(config: Config) -> Iterator[list[str]]:
    """Yield the selected targets in topologically sorted batches.

    Each batch depends only on dimensions from earlier batches or previous runs.
    """
    dependencies = {
        name: {lookup.dimension for lookup in config.targets[name].lookups}
        & set(config.load)
        for name in config.load
    }
    sorter = graphlib.TopologicalSorter(dependencies)
    try:
        sorter.prepare()
    except graphlib.CycleError as exc:
        raise ConfigError(
            f"Targets look each other up: {', '.join(exc.args[1])}"
        ) from exc
    while sorter.is_active():
        batch = list(sorter.get_ready())
        yield batch
        sorter.done(*batch)


def read_target(spark: SparkSession, config: Config, name: str) -> DataFrame:
    target = config.targets[name]
    return config.warehouse.read(
        spark, target.table, target.key.column if target.key else None
    )


def build_load_report(spark: SparkSession, config: Config) -> DataFrame:
    """Return the row count and distinct consumer count of each selected target's stored table."""
    if not config.load:
        return spark.createDataFrame(
            [],
            "target string, table_name string, row_count bigint, consumer_count bigint",
        )

    def get_target_counts(name: str) -> DataFrame:
        target = config.targets[name]
        return config.warehouse.counts(
            spark, target.table, target.consumer_column
        ).select(
            lit(name).alias("target"),
            lit(target.table).alias("table_name"),
            "row_count",
            col("distinct_count").alias("consumer_count"),
        )

    return union_all(map(get_target_counts, config.load))


def _create_query_session(spark: SparkSession, target: Target) -> SparkSession:
    """Create a session that isolates a target's temp views and ANSI mode."""
    ansi_conf = {} if target.ansi is None else {"spark.sql.ansi.enabled": target.ansi}
    session = create_isolated_session(
        spark, {"spark.sql.caseSensitive": False} | ansi_conf
    )
    register_casts(session, target.query)
    return session


def _with_key(df: DataFrame, key: SurrogateKey) -> DataFrame:
    source_columns = key.over or [
        name for name in df.columns if name.lower() != LOAD_DATE_COLUMN
    ]
    if key.kind == "dense":
        return keys.with_dense_key(df, key.column, source_columns)
    if key.kind == "stable":
        return keys.with_stable_key(df, key.column, source_columns)
    return keys.with_unique_key(df, key.column)
