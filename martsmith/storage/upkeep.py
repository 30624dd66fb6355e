"""Maintenance for staged feeds: partition retention and small-file compaction."""

import logging
import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from martsmith.operators.reshape import LOAD_DATE_COLUMN
from martsmith.storage.snapshots import StagingArea

log = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class Upkeep:
    """Retention and compaction settings.

    Partitions older than ``retention_days`` expire. Compaction targets files of about ``file_bytes`` with at least
    ``file_rows`` rows.
    """

    retention_days: int | None = None
    file_bytes: int = 128 << 20
    file_rows: int = 100_000

    def __post_init__(self) -> None:
        if min(self.file_bytes, self.file_rows) < 1 or (self.retention_days or 0) < 0:
            raise ValueError(
                "file sizes must be positive, and the retention must not be negative"
            )


@dataclass(frozen=True)
class MaintenanceResult:
    """The result of a run. ``expired_folders`` remain readable until the platform's retention job deletes them."""

    compacted: list[date]
    expired_folders: list[str]


def maintain(
    staging: StagingArea, feed: str, today: date, policy: Upkeep
) -> MaintenanceResult:
    """Compact retained partitions and report the folders of expired ones. The latest partition never expires.

    Row contents are unchanged and already compact partitions are skipped, so a second run writes nothing. A run
    interrupted at any point is safe to retry. No other job may write to the feed concurrently.
    """
    staging.recover(feed)
    load_dates = staging.load_dates(feed)
    cutoff_date = (
        date.min
        if policy.retention_days is None
        else today - timedelta(days=policy.retention_days)
    )
    expired_dates = [
        load_date for load_date in load_dates[:-1] if load_date < cutoff_date
    ]
    pending_dates, compacted_dates = load_dates[len(expired_dates) :], set()
    # Compacted files compress better, so another pass may reduce a partition's file count further.
    while pending_dates:
        plans = [
            plan_compaction(group.rows, policy)
            for group in staging.by_schema(feed, pending_dates)
        ]
        for plan in filter(None, plans):
            (fragmented_group,) = staging.by_schema(feed, plan)
            staging.rewrite(feed, fragmented_group.rows, plan)
        pending_dates = [load_date for plan in plans for load_date in plan]
        compacted_dates.update(pending_dates)
    log.info(
        "Compacted %d dates of %s; %d have expired",
        len(compacted_dates),
        feed,
        len(expired_dates),
    )
    return MaintenanceResult(
        sorted(compacted_dates),
        [staging.day_folder(feed, load_date) for load_date in expired_dates],
    )


def get_file_stats(snapshots_df: DataFrame) -> DataFrame:
    """Return ``(ins_dt, file_count, bytes, rows)`` for a scan of stored snapshots, without reading data columns."""
    per_file_df = snapshots_df.groupBy(
        LOAD_DATE_COLUMN, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return per_file_df.groupBy(LOAD_DATE_COLUMN).agg(
        count("*").alias("file_count"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
    )


def plan_compaction(snapshots_df: DataFrame, policy: Upkeep) -> dict[date, int]:
    """Return the target file count for each date whose files have too few rows or are under half the target size."""
    plan = {}
    for load_date, file_count, size_bytes, row_count in get_file_stats(
        snapshots_df
    ).collect():
        target_by_size = math.ceil(size_bytes / policy.file_bytes)
        target_by_rows = 1 + row_count // policy.file_rows
        if file_count >= 2 * target_by_size or file_count > target_by_rows:
            plan[load_date] = min(target_by_size, target_by_rows)
    return plan
