"""Date-partitioned staging: each feed is stored as Parquet under ``<root>/<feed>/ins_dt=<load date>/``."""

import itertools
import secrets
import time
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.types import StructType

from martsmith.concurrency import run_concurrently
from martsmith.operators.reshape import LOAD_DATE_COLUMN, with_load_date
from martsmith.storage import files

# Commit marker, written after the data: a partition without it is incomplete. Stores the schema, which empty snapshots need.
_MARKER_FILE = "_snapshot.json"
_SPARE_FOLDER = "_spare"
# While a staged rewrite is marked ready but not closed, it serves reads for the feed's uncommitted partitions.
_REWRITES = "_rewrites"
_READY = "_ready.json"
_CLOSED = "_closed.json"


class EmptyDeliveryError(ValueError):
    """Raised when an empty load would overwrite a snapshot."""


class MissingSnapshotError(LookupError):
    """Raised when a feed has no committed snapshot for the requested date."""


class SnapshotGroup(NamedTuple):
    """Snapshots that share a schema and are read in a single scan."""

    days: list[date]
    rows: DataFrame


class _StagedRewrite(NamedTuple):
    folder: str
    schema: StructType
    file_counts: dict[date, int]

    def rows_on(self, spark: SparkSession, days: list[date]) -> DataFrame:
        return (
            spark.read.schema(self.schema)
            .parquet(f"{self.folder}/rows")
            .where(col(LOAD_DATE_COLUMN).isin(days))
        )


@dataclass(frozen=True)
class StagingArea:
    """A store of feed snapshots. Readers only ever see a single committed load date of a feed."""

    spark: SparkSession
    root: str

    def write(
        self,
        feed: str,
        df: DataFrame,
        load_date: date,
        *,
        keep_history: bool = False,
        allow_empty: bool = False,
    ) -> None:
        """Add the load date column and write the DataFrame as the feed's snapshot.

        Overwrites the entire feed, including earlier partitions and columns, or only this date's partition if
        ``keep_history`` is set. Empty input is rejected before anything is modified, unless ``allow_empty`` is set.
        A failed load always leaves readers a complete snapshot: before anything is overwritten, the new snapshot is
        committed to a fallback folder, which serves reads until the write to the feed's main folder is committed too.
        """
        if not allow_empty and df.isEmpty():
            raise EmptyDeliveryError(
                f"Feed {feed} delivered no rows for {load_date}; its snapshot stays as it is"
            )
        self._before_writing(feed)
        # Report the row count to Spark listeners. Observing first also avoids sorting a union by the constant load date.
        dated_df = with_load_date(
            df.observe(f"staged_{feed}", F.count("*").alias("row_count")), load_date
        )
        dates_to_overwrite = [
            day for day in self.load_dates(feed) if day == load_date or not keep_history
        ]
        if not dates_to_overwrite:
            self._store(feed, dated_df, load_date, keep_history)
            return
        fallback = StagingArea(
            self.spark, f"{self.root}/{_SPARE_FOLDER}/{feed}/{time.time_ns():020d}"
        )
        fallback._store(feed, dated_df, load_date, keep_history)
        self._store(feed, fallback.read(feed), load_date, keep_history)
        file_system, fallback_path = files.resolve_hadoop_path(
            self.spark, fallback.root
        )
        file_system.delete(fallback_path, True)

    def append(self, feed: str, df: DataFrame, days: Iterable[date]) -> None:
        """Append rows to their ``ins_dt`` partitions, e.g. from a stream. ``days`` lists the dates being written."""
        self._before_writing(feed)
        # With the default attempt ID, Spark would also commit completed task output left by a crashed write.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
        )
        writer.parquet(
            f"{self.root}/{feed}", mode="append", partitionBy=LOAD_DATE_COLUMN
        )
        self._mark_all_finished(
            feed,
            [day for day in set(days) if not self.is_finished(feed, day)],
            df.schema,
        )

    def rows_on(self, feed: str, days: Iterable[date], schema: StructType) -> DataFrame:
        """Read the partitions for the given dates, committed or not, without listing any other partition."""
        folders = [
            folder
            for day in days
            if files.exists(self.spark, folder := self.day_folder(feed, day))
        ]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.root}/{feed}")
            .parquet(*folders)
        )

    def backfill(self, feed: str, df: DataFrame, date_column: str) -> None:
        """Write multiple snapshots in one pass, partitioned by ``date_column``. Dates without rows are left unchanged."""
        self._before_writing(feed)
        observation = Observation()
        load_date_expr = expr(
            f"coalesce({date_column}, raise_error('{date_column} must not be null'))"
        )
        dated_df = df.withColumn(LOAD_DATE_COLUMN, load_date_expr).drop(
            *{date_column} - {LOAD_DATE_COLUMN}
        )
        self._overwrite(
            feed,
            dated_df.observe(observation, collect_set(LOAD_DATE_COLUMN).alias("days")),
            "dynamic",
        )
        self._mark_all_finished(feed, observation.get["days"], dated_df.schema)

    def rewrite(
        self, feed: str, df: DataFrame, file_counts: Mapping[date, int]
    ) -> None:
        """Overwrite partitions in one pass with rows derived from them. ``file_counts`` sets the file count per date.

        The rows are first written to a staged copy. If the run is interrupted while overwriting a partition, readers
        fall back to that copy until the next write or ``recover`` completes the rewrite.
        """
        self._before_writing(feed)
        folders = [
            self.day_folder(feed, day)
            for day in set(file_counts) & set(self._own_dates(feed))
        ]
        reader = self.spark.read.option("basePath", f"{self.root}/{feed}").option(
            "mergeSchema", True
        )
        if folders and (
            missing_columns := set(reader.parquet(*folders).columns) - set(df.columns)
        ):
            raise ValueError(
                f"Files appended to {feed} have columns that its snapshots lack: {sorted(missing_columns)}"
            )
        staged = _StagedRewrite(
            f"{self.root}/{_REWRITES}/{feed}/{time.time_ns():020d}",
            df.schema,
            dict(file_counts),
        )
        df.write.parquet(f"{staged.folder}/rows")
        counts_by_date = {day.isoformat(): count for day, count in file_counts.items()}
        files.write_record(
            self.spark,
            f"{staged.folder}/{_READY}",
            {"schema": df.schema.jsonValue(), "files": counts_by_date},
        )
        self._restore(feed, staged, file_counts)
        file_system, staged_path = files.resolve_hadoop_path(self.spark, staged.folder)
        file_system.delete(staged_path, True)

    def recover(self, feed: str) -> None:
        """Restore the partitions left incomplete by an interrupted ``rewrite``."""
        for pending in list(self._stopped_rewrites(feed)):
            self._restore(
                feed, pending, pending.file_counts.keys() - set(self._own_dates(feed))
            )
            files.write_record(self.spark, f"{pending.folder}/{_CLOSED}", {})

    def unused_folders(self, feed: str) -> list[str]:
        """List folders orphaned by interrupted loads and rewrites, for a retention job to delete while none is running."""
        in_use = {location.root for location in self._holders(feed).values()}
        in_use |= {pending.folder for pending in self._stopped_rewrites(feed)}
        areas = [f"{self.root}/{area}/{feed}" for area in (_SPARE_FOLDER, _REWRITES)]
        temp_folders = (
            f"{area}/{name}"
            for area in areas
            for name in files.list_names(self.spark, area)
        )
        return [folder for folder in temp_folders if folder not in in_use]

    def feeds(self, prefix: str) -> list[str]:
        """List the feeds that start with ``prefix`` and have a committed snapshot."""
        names = files.list_names(self.spark, self.root)
        return [
            name for name in names if name.startswith(prefix) and self.load_dates(name)
        ]

    def load_dates(self, feed: str) -> list[date]:
        """Return the dates of the feed's committed snapshots, oldest first."""
        rewrite_dates = (
            day
            for pending in self._stopped_rewrites(feed)
            for day in pending.file_counts
        )
        return sorted({*self._holders(feed), *rewrite_dates})

    def is_finished(self, feed: str, load_date: date) -> bool:
        return files.exists(
            self.spark, f"{self.day_folder(feed, load_date)}/{_MARKER_FILE}"
        )

    def date_in_force(self, feed: str, as_of: date = date.max) -> date | None:
        """Return the latest committed load date on or before ``as_of``."""
        return max((day for day in self.load_dates(feed) if day <= as_of), default=None)

    def read(self, feed: str, as_of: date = date.max) -> DataFrame:
        """Read the snapshot as of a date, defaulting to the latest. No other partition is scanned."""
        day = self.date_in_force(feed, as_of)
        if day is None:
            raise MissingSnapshotError(
                f"Feed {feed} has no finished snapshot under {self.root}"
            )
        return self.by_schema(feed, [day])[0].rows

    def by_schema(self, feed: str, days: Iterable[date]) -> list[SnapshotGroup]:
        """Group the snapshots for the given load dates by schema, ordered by each group's earliest date."""
        locations = self._holders(feed)
        dates_by_scan = defaultdict(list)
        groups = []
        for day in sorted(set(days) & locations.keys()):
            schema = files.read_record(
                self.spark, f"{locations[day].day_folder(feed, day)}/{_MARKER_FILE}"
            )
            dates_by_scan[
                locations[day], StructType.fromJson(schema).toNullable()
            ].append(day)
        for (location, schema), scan_dates in dates_by_scan.items():
            groups.append(
                SnapshotGroup(scan_dates, location.rows_on(feed, scan_dates, schema))
            )
        for pending in self._stopped_rewrites(feed):
            if rewrite_dates := sorted(
                set(days) & pending.file_counts.keys() - locations.keys()
            ):
                groups.append(
                    SnapshotGroup(
                        rewrite_dates, pending.rows_on(self.spark, rewrite_dates)
                    )
                )
        return sorted(groups, key=lambda group: group.days)

    def _stopped_rewrites(self, feed: str) -> Iterator[_StagedRewrite]:
        for name in files.list_names(
            self.spark, area := f"{self.root}/{_REWRITES}/{feed}"
        ):
            if {_READY, _CLOSED} & set(
                files.list_names(self.spark, f"{area}/{name}")
            ) == {_READY}:
                metadata = files.read_record(self.spark, f"{area}/{name}/{_READY}")
                file_counts = {
                    date.fromisoformat(day): count
                    for day, count in metadata["files"].items()
                }
                yield _StagedRewrite(
                    f"{area}/{name}",
                    StructType.fromJson(metadata["schema"]),
                    file_counts,
                )

    def _restore(self, feed: str, staged: _StagedRewrite, days: Iterable[date]) -> None:
        """Write partitions from a staged rewrite. Each file is written by one task, and a date's files by separate tasks."""
        if not (days := sorted(days)):
            return
        file_counts = [staged.file_counts[day] for day in days]
        offsets = itertools.accumulate(file_counts, initial=0)
        ranges_sql = ", ".join(
            f"DATE '{day}', array({offset}, {count})"
            for day, offset, count in zip(days, offsets, file_counts)
        )
        df = staged.rows_on(self.spark, days).withColumn(
            "_files", expr(f"map({ranges_sql})[{LOAD_DATE_COLUMN}]")
        )
        df = df.withColumn(
            "_files", expr("int(_files[0] + monotonically_increasing_id() % _files[1])")
        )
        num_partitions = min(
            sum(file_counts),
            max(*file_counts, self.spark.sparkContext.defaultParallelism),
        )
        self._overwrite(
            feed, df.repartitionById(num_partitions, "_files").drop("_files"), "dynamic"
        )
        non_empty_dates = {
            day for (day,) in df.select(LOAD_DATE_COLUMN).distinct().collect()
        }
        self._mark_all_finished(feed, non_empty_dates, staged.schema)
        for day in set(days) - non_empty_dates:
            self._store(feed, staged.rows_on(self.spark, [day]), day, keep_history=True)

    def _own_dates(self, feed: str) -> list[date]:
        prefix = f"{LOAD_DATE_COLUMN}="
        names = files.list_names(self.spark, f"{self.root}/{feed}")
        days = (
            date.fromisoformat(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        )
        return [day for day in days if self.is_finished(feed, day)]

    def _holders(self, feed: str) -> dict[date, "StagingArea"]:
        """Map each committed load date to its staging area. A fallback is ignored if any load was committed after it."""
        locations = dict.fromkeys(self._own_dates(feed), self)
        for name in reversed(
            files.list_names(self.spark, f"{self.root}/{_SPARE_FOLDER}/{feed}")
        ):
            fallback = StagingArea(
                self.spark, f"{self.root}/{_SPARE_FOLDER}/{feed}/{name}"
            )
            for day in fallback._own_dates(feed):
                superseded = any(
                    self._finished_at(feed, load_date)
                    > fallback._finished_at(feed, day)
                    for load_date in locations
                )
                return locations if superseded else {day: fallback} | locations
        return locations

    def _finished_at(self, feed: str, day: date) -> int:
        file_system, marker_path = files.resolve_hadoop_path(
            self.spark, f"{self.day_folder(feed, day)}/{_MARKER_FILE}"
        )
        return file_system.getFileStatus(marker_path).getModificationTime()

    def _store(
        self, feed: str, dated_df: DataFrame, load_date: date, keep_history: bool
    ) -> None:
        if keep_history:
            dated_df.drop(LOAD_DATE_COLUMN).write.parquet(
                self.day_folder(feed, load_date), mode="overwrite"
            )
        else:
            self._overwrite(feed, dated_df, "static")
        self._mark_finished(feed, load_date, dated_df.schema)

    def _before_writing(self, feed: str) -> None:
        """Check that the folder holds only snapshots, in case the root is mistyped, then recover interrupted rewrites."""
        names = files.list_names(self.spark, f"{self.root}/{feed}")
        unexpected = [
            name
            for name in names
            if not name.startswith((f"{LOAD_DATE_COLUMN}=", "_SUCCESS", "_temporary"))
        ]
        if unexpected:
            raise FileExistsError(
                f"{self.root}/{feed} holds {unexpected[0]}, which is not part of a snapshot"
            )
        self.recover(feed)

    def day_folder(self, feed: str, day: date) -> str:
        return f"{self.root}/{feed}/{LOAD_DATE_COLUMN}={day.isoformat()}"

    def _overwrite(self, feed: str, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.option("partitionOverwriteMode", overwrite_mode).partitionBy(
            LOAD_DATE_COLUMN
        )
        writer.parquet(f"{self.root}/{feed}", mode="overwrite")

    def _mark_all_finished(
        self, feed: str, days: Iterable[date], schema: StructType
    ) -> None:
        run_concurrently(
            self.spark,
            (partial(self._mark_finished, feed, day, schema) for day in days),
        )

    def _mark_finished(self, feed: str, day: date, schema: StructType) -> None:
        files.write_record(
            self.spark,
            f"{self.day_folder(feed, day)}/{_MARKER_FILE}",
            schema.jsonValue(),
        )


def stage_and_quarantine(
    feed: str,
    accepted_df: DataFrame,
    rejected_df: DataFrame,
    work_dir: str,
    load_date: date,
) -> list[DataFrame]:
    """Write accepted rows to ``staging`` and rejected rows to ``quarantine``, and return both stored snapshots."""
    spark = accepted_df.sparkSession

    def write_snapshot(area: str, df: DataFrame) -> DataFrame:
        staging = StagingArea(spark, f"{work_dir}/{area}")
        staging.write(feed, df, load_date, allow_empty=True)
        return staging.read(feed)

    return run_concurrently(
        spark,
        [
            partial(write_snapshot, "staging", accepted_df),
            partial(write_snapshot, "quarantine", rejected_df),
        ],
    )
