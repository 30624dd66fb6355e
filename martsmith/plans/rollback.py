"""Roll the mart back to an earlier release while preserving erasures and referential integrity."""

from functools import partial

from pyspark.sql import SparkSession

from martsmith.concurrency import run_concurrently
from martsmith.plans.config import Config, ConfigError
from martsmith.plans.load import require_dependants_listed
from martsmith.plans.suppression import contains_erased_consumers, apply_erasure_rule
from martsmith.storage.scratch import own_scratch
from martsmith.storage.warehouse import PendingRelease, ParquetWarehouse


def require_versioned_warehouse(config: Config) -> ParquetWarehouse:
    if not isinstance(config.warehouse, ParquetWarehouse):
        raise ConfigError("Only catalog and parquet warehouses keep their releases")
    return config.warehouse


@own_scratch()
def roll_back(spark: SparkSession, config: Config, number: int) -> None:
    """Atomically republish the tables of release ``number``.

    Tables containing consumers erased since that release are first rewritten without them, preserving all other rows
    and keys. No other table is copied. The rollback is rejected if a table added later would keep the newer keys.
    """
    warehouse = require_versioned_warehouse(config)
    current_release = warehouse.open(spark)
    if not 0 < number <= current_release.number:
        raise ConfigError(
            f"There is no release {number}; the last is {current_release.number}"
        )
    old_release = warehouse.open(spark, number)
    tables = {
        name: target.table
        for name, target in config.targets.items()
        if target.table in old_release.loads
    }
    changed_targets = {
        name
        for name, table in tables.items()
        if old_release.loads[table] != current_release.loads[table]
    }
    targets_with_lookups = {name for name in tables if config.targets[name].lookups}
    require_dependants_listed(
        spark, config.covering(load=sorted(changed_targets | targets_with_lookups))
    )

    def reapply_erasures(name: str, draft: PendingRelease) -> None:
        df = old_release.read(tables[name])
        if contains_erased_consumers(df, config, name):
            draft.write(tables[name], apply_erasure_rule(df, config, name))

    def amend_release(draft: PendingRelease) -> None:
        run_concurrently(
            spark, (partial(reapply_erasures, name, draft) for name in changed_targets)
        )

    warehouse.roll_back(spark, number, amend_release)
