"""Data quality checks, run after a target is computed and before it replaces the published table."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    named_struct,
    struct,
)

from martsmith.operators.reshape import union_with_source_name
from martsmith.plans.config import QualityCheck, Config
from martsmith.storage.tables import StoredTable

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "target string, check_name string, blocks boolean, violations bigint, row_count bigint"


class FailedCheckError(ValueError):
    """A target failed a blocking check, so its published table was left unchanged."""


def count_violations(df: DataFrame, checks: Mapping[str, QualityCheck]) -> DataFrame:
    """Return ``(check_name, blocks, violations, row_count)`` for each check, computed in a single scan."""
    results = (
        named_struct(
            lit("check_name"),
            lit(name),
            lit("blocks"),
            lit(check.blocks),
            lit("violations"),
            _build_violation_count(check),
        )
        for name, check in checks.items()
    )
    counts_df = df.select(
        array(*results).alias("results"), count("*").alias("row_count")
    )
    return counts_df.select(inline("results"), "row_count")


def enforce_checks(config: Config, target: str, df: DataFrame) -> None:
    """Run a target's checks and store the results, which remain readable even if a blocking check aborts the load."""
    results_table = _get_results_table(df.sparkSession, config, target)
    results_table.replace(count_violations(df, config.checks[target]))
    failures = results_table.read().where("violations > 0").collect()
    for check in failures:
        log.warning(
            "%s fails %s by %d of %d rows",
            target,
            check.check_name,
            check.violations,
            check.row_count,
        )
    blocking_failures = [
        f"{check.check_name} ({check.violations} rows)"
        for check in failures
        if check.blocks
    ]
    if blocking_failures:
        raise FailedCheckError(
            f"{target} was not published; it failed {', '.join(blocking_failures)}"
        )


def read_check_report(spark: SparkSession, config: Config) -> DataFrame:
    """Return the latest check results for each target in ``config.load``."""
    tables = {name: _get_results_table(spark, config, name) for name in config.load}
    results = {name: table.read() for name, table in tables.items() if table.exists()}
    return (
        union_with_source_name(results, "target")
        if results
        else spark.createDataFrame([], _REPORT_SCHEMA)
    )


def _build_violation_count(check: QualityCheck) -> Column:
    if check.condition is not None:
        return count_if(~expr(check.condition).eqNullSafe(True))
    if check.unique:
        return count("*") - count_distinct(struct(*check.unique))
    return greatest(check.min_rows - count("*"), lit(0))


def _get_results_table(spark: SparkSession, config: Config, target: str) -> StoredTable:
    return StoredTable(spark, f"{config.staging_root}/_check_results/{target}")
