"""Snapshot-based change data capture for sources that only provide full extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from martsmith.feeds import read_table
from martsmith.functions.text import quoted
from martsmith.operators.reshape import union_with_source_name
from martsmith.storage.scratch import new_scratch_path
from martsmith.storage.tables import StoredTable


def diff_extracts(old_extract: DataFrame, new_extract: DataFrame) -> DataFrame:
    """Return each distinct row whose occurrence count differs between the extracts, with both counts.

    The comparison is exact and null-safe across all columns, so the feed needs no primary key. Counts are partially
    aggregated before a single shuffle, and no join is needed.
    """
    columns = [quoted(name) for name in old_extract.columns]
    counts = (
        union_with_source_name({"old": old_extract, "new": new_extract}, "_extract")
        .groupBy(*columns)
        .agg(
            *(
                expr(f"count_if(_extract = '{name}') AS {name}_count")
                for name in ("old", "new")
            )
        )
    )
    change_type_expr = "if(new_count > old_count, 'added', 'removed') AS change_type"
    return counts.where("old_count <> new_count").selectExpr(
        *columns, change_type_expr, "old_count", "new_count"
    )


def capture_snapshot_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the registration rows that were added or removed between two full extracts, for a later load to apply."""
    changes = StoredTable(
        spark,
        f"{work_dir or new_scratch_path(spark, 'incremental')}/registration_changes",
    )
    extracts = (
        read_table(spark, data_dir, name)
        for name in ("registration_extract", "registration_reextract")
    )
    changes.replace(diff_extracts(*extracts))
    return changes.read()
