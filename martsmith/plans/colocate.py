"""Load, append to and maintain the configured fact and dimension as colocated, bucketed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.keys import with_sequential_keys
from martsmith.operators.skew import null_safe_anti_join
from martsmith.plans.config import Config, ConfigError
from martsmith.plans.load import run_target_transform, build_target_rows, with_keys
from martsmith.storage.buckets import ColocatedTables
from martsmith.storage.scratch import materialize, own_scratch


def open_colocated_tables(spark: SparkSession, config: Config) -> ColocatedTables:
    if config.colocation is None:
        raise ConfigError("The configuration has no colocation")
    return ColocatedTables(spark, config.colocation.root)


@own_scratch()
def store_colocated(
    spark: SparkSession, config: Config, on: date = date.max, where: str = "true"
) -> None:
    """Rebuild the dimension, then rebuild the fact table from its staged rows that match ``where``."""
    tables = open_colocated_tables(spark, config)
    colocation = config.colocation
    dimension = materialize(build_target_rows(spark, config, colocation.dimension, on))
    facts = run_target_transform(spark, config, colocation.fact, on).where(where)
    facts = with_keys(facts, config, colocation.fact, {colocation.dimension: dimension})
    tables.store(
        dimension,
        facts,
        config.targets[colocation.dimension].key.column,
        colocation.buckets,
    )


@own_scratch()
def extend_colocated(
    spark: SparkSession,
    config: Config,
    on: date = date.max,
    where: str = "true",
    batch: int | None = None,
    *,
    with_new_members: bool = False,
) -> None:
    """Append the staged fact rows that match ``where``, looking up surrogate keys in the stored dimension.

    ``with_new_members`` inserts staged members missing from the dimension in the same step, so the appended facts can
    reference them. Existing rows are never updated: members keep their values, and earlier facts keep their key or -1.
    """
    tables = open_colocated_tables(spark, config)
    colocation = config.colocation
    if tables.holds_batch(batch):
        return
    dimension, new_members = tables.dimension(), None
    if with_new_members:
        new_members = materialize(_find_new_members(dimension, config, on))
        dimension = dimension.unionByName(new_members)
    facts = run_target_transform(spark, config, colocation.fact, on).where(where)
    tables.append(
        with_keys(facts, config, colocation.fact, {colocation.dimension: dimension}),
        batch,
        new_members,
    )


def maintain_colocated(spark: SparkSession, config: Config) -> list[str]:
    """Rebucket or compact the tables to the configured bucket count and file size, and return their unused folders."""
    tables = open_colocated_tables(spark, config)
    colocation = config.colocation
    if not tables.exists():
        return []
    if not tables.divide_into(colocation.buckets):
        tables.compact(colocation.file_bytes)
    return tables.unused_folders()


def _find_new_members(dimension: DataFrame, config: Config, on: date) -> DataFrame:
    """Return the staged rows whose natural key is missing from the dimension, with surrogate keys assigned.

    Unless the key kind is ``stable``, new keys continue from the dimension's maximum key.
    """
    colocation = config.colocation
    key = config.targets[colocation.dimension].key
    natural_key_columns = {
        lookup.member
        for lookup in config.targets[colocation.fact].lookups
        if lookup.dimension == colocation.dimension
    }
    staged_df = run_target_transform(
        dimension.sparkSession, config, colocation.dimension, on
    )
    new_members = null_safe_anti_join(
        materialize(staged_df), dimension.select(*natural_key_columns)
    )
    if key.kind == "stable":
        return with_keys(new_members, config, colocation.dimension, {})
    return with_sequential_keys(
        new_members, key.column, dimension.groupBy().max(key.column).first()[0] or 0
    )[0]
