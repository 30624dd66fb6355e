"""Parquet tables with atomic loads whose cost is proportional to the data changed.

Each load writes to its own folder under ``data/``, then adds a small record under ``commits/`` listing the folders
that make up the table. Readers see the previous version until that record exists, so an interrupted load needs no
cleanup and can simply be retried. Only one job may write to a table at a time.

Upserts are merge-on-read: a merge writes its rows, plus tombstones for the superseded keys under ``dropped/``, without
reading existing data. Once a table has more than a few loads, the most recent ones are compacted into one.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64
from pyspark.sql.types import StructType

from martsmith.functions.text import quoted
from martsmith.operators.sizes import has_small_input
from martsmith.operators.skew import null_safe_semi_join, lookup_join
from martsmith.storage import files
from martsmith.storage.scratch import materialize, own_scratch

MAX_LOADS = 8

_LOAD_FOLDER_COLUMN = "load_folder"
# The index column's value if it is an int or bigint, otherwise its hash. Each file and page covers a narrow range.
_BUCKET_COLUMN = "_slot"
_ROWS_PER_PAGE = 2000
# Lookups with more values than this fall back to a min/max range filter. The result is the same.
_MAX_FILTER_BUCKETS = 256


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    ``loads`` maps folder names, which sort chronologically, to sizes in bytes. Loads listed in ``merges`` also have
    tombstones on the ``key`` columns.
    """

    number: int = 0
    schema: dict | None = None
    loads: dict[str, int] = field(default_factory=dict)
    merges: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    index: str | None = None
    batch: int | None = None
    marks: dict = field(default_factory=dict)


@dataclass(frozen=True)
class StoredTable:
    """A table that supports overwrite, append and upsert.

    A load may carry a monotonically increasing ``batch`` ID. An already committed batch is skipped, which makes
    retries and micro-batch replays idempotent. A load may also set ``marks``: small metadata values, such as the
    maximum key, that are committed with it and save the next load a scan. A table's first load can set an ``index``
    column, which ``rows_with`` uses to skip files and pages.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()

    def version(self) -> int:
        """Return the latest commit number."""
        return self._latest().number

    def exists(self) -> bool:
        return self.version() > 0

    def holds_batch(self, batch: int | None) -> bool:
        return self._holds(self._latest(), batch)

    def marks(self) -> dict:
        return self._latest().marks

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later loads."""
        return self._resolved(self._existing())

    def rows_with(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on all of its columns, using null-safe equality."""
        return self._resolved(self._existing(), keys_df)

    def folders(self) -> list[str]:
        """Return the active load folders. ``replace`` and ``compact`` leave a single folder of plain Parquet."""
        return [self._folder("data", name) for name in self._existing().loads]

    def replace(
        self,
        rows: DataFrame,
        batch: int | None = None,
        *,
        index: str | None = None,
        marks: Mapping | None = None,
    ) -> None:
        """Overwrite the table's data and schema with ``rows``."""
        latest = self._latest()
        if not self._holds(latest, batch):
            self._load(
                Commit(latest.number, batch=latest.batch), rows, batch, index, marks
            )

    def append(
        self,
        rows: DataFrame,
        batch: int | None = None,
        *,
        index: str | None = None,
        marks: Mapping | None = None,
    ) -> None:
        latest = self._latest()
        if not self._holds(latest, batch):
            self._load(latest, rows, batch, index, marks)

    def merge(
        self,
        rows: DataFrame,
        on: Sequence[str],
        *,
        replacing: DataFrame | None = None,
        batch: int | None = None,
        marks: Mapping | None = None,
    ) -> None:
        """Upsert ``rows`` by key. If ``replacing`` is given, its keys select the existing rows to delete instead.

        Key matching is null-safe. A table created by a merge is indexed on the first key column.
        """
        latest = self._latest()
        if self._holds(latest, batch):
            return
        if latest.merges and latest.key != list(on):
            latest = self._folded(latest, list(latest.loads))
        self._load(
            replace(latest, key=list(on)),
            rows,
            batch,
            on[0],
            marks,
            merging=True,
            replacing=replacing,
        )

    def compact(self) -> None:
        """Rewrite the table as one load of well-sized files, so reads no longer need to join tombstones."""
        latest = self._existing()
        self._commit(self._folded(latest, list(latest.loads)))

    def unused_folders(self) -> list[str]:
        """Return folders of replaced or failed loads. They are safe to delete once no read or load is running."""
        active = {f"{_LOAD_FOLDER_COLUMN}={name}" for name in self._latest().loads}
        directories = [f"{self.path}/{directory}" for directory in ("data", "dropped")]
        return [
            f"{directory}/{name}"
            for directory in directories
            for name in files.list_names(self.spark, directory)
            if name not in active
        ]

    @own_scratch()
    def _load(
        self,
        commit: Commit,
        rows: DataFrame,
        batch: int | None,
        index: str | None,
        marks: Mapping | None,
        merging: bool = False,
        replacing: DataFrame | None = None,
    ) -> None:
        if commit.schema is None:
            index = None if index in self.partition_by else index
            commit = replace(commit, schema=rows.schema.jsonValue(), index=index)
        expected_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(commit.schema)
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.path} has the columns {expected_dtypes}, but the load has {dict(rows.dtypes)}"
            )
        if len(commit.loads) >= MAX_LOADS:
            commit = self._folded(commit, _select_loads_to_compact(commit.loads))

        name = _build_load_name(commit, "b")
        merges = commit.merges
        size = self._write(commit, "data", name, rows)
        if merging and commit.loads:
            keys_df = (
                self._scan(commit, "data", [name]) if replacing is None else replacing
            )
            size += self._write(
                commit, "dropped", name, keys_df.select(*map(quoted, commit.key))
            )
            merges = [*merges, name]
        marks = commit.marks | dict(marks or {})
        commit = replace(
            commit, loads=commit.loads | {name: size}, merges=merges, marks=marks
        )
        self._commit(commit if batch is None else replace(commit, batch=batch))

    @own_scratch()
    def _folded(self, commit: Commit, recent_loads: list[str]) -> Commit:
        """Compact ``recent_loads`` into a single load and return the updated commit metadata."""
        older_loads = {
            name: size
            for name, size in commit.loads.items()
            if name not in recent_loads
        }
        merges = [name for name in commit.merges if name in recent_loads]
        name = _build_load_name(commit, "a")
        df = self._resolved(
            replace(commit, loads=dict.fromkeys(recent_loads, 0), merges=merges)
        )
        size = self._write(
            commit, "data", name, df.hint("rebalance", *self.partition_by)
        )
        retained_merges = [name for name in commit.merges if name in older_loads]
        if older_loads and merges:
            keys_df = (
                self._scan(commit, "dropped", merges)
                .select(*map(quoted, commit.key))
                .distinct()
            )
            size += self._write(commit, "dropped", name, keys_df)
            retained_merges.append(name)
        return replace(commit, loads=older_loads | {name: size}, merges=retained_merges)

    def _resolved(self, commit: Commit, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the commit's loads, excluding rows whose key has a tombstone in a later load."""
        bucket_filter = (
            _build_bucket_filter(keys_df, commit.index)
            if keys_df is not None and commit.index in keys_df.columns
            else None
        )

        def scan_with_filters(
            directory: str, loads: Sequence[str], columns: Sequence[str]
        ) -> DataFrame:
            df = self._scan(commit, directory, loads)
            if bucket_filter is not None and commit.index in columns:
                df = df.where(bucket_filter)
            return (
                null_safe_semi_join(df, keys_df)
                if keys_df is not None and set(keys_df.columns) <= set(columns)
                else df
            )

        columns = StructType.fromJson(commit.schema).names
        df = scan_with_filters("data", list(commit.loads), columns)
        if commit.merges:
            merge_key = struct(*map(quoted, commit.key)).alias("_key")
            tombstones_df = (
                scan_with_filters("dropped", commit.merges, commit.key)
                .groupBy(merge_key)
                .agg(F.max(_LOAD_FOLDER_COLUMN).alias("_dropped_by"))
            )
            df = lookup_join(df.select("*", merge_key), tombstones_df, ["_key"])
            df = df.where(
                f"_dropped_by IS NULL OR _dropped_by <= {_LOAD_FOLDER_COLUMN}"
            )
        return df.select(*map(quoted, columns))

    def _scan(self, commit: Commit, directory: str, loads: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        schema = StructType(
            [
                column
                for column in schema
                if directory == "data" or column.name in commit.key
            ]
        )
        reader = self.spark.read.schema(schema.add(_BUCKET_COLUMN, "long")).option(
            "basePath", f"{self.path}/{directory}"
        )
        df = reader.parquet(*(self._folder(directory, name) for name in loads))
        # Spark cannot infer the partition column from a load folder that contains no files.
        return (
            df
            if _LOAD_FOLDER_COLUMN in df.columns
            else df.withColumn(_LOAD_FOLDER_COLUMN, lit(None).cast("string"))
        )

    def _write(self, commit: Commit, directory: str, name: str, rows: DataFrame) -> int:
        partition_columns = list(self.partition_by) if directory == "data" else []
        options = {}
        if commit.index in rows.columns:
            rows = rows.withColumn(_BUCKET_COLUMN, _slot(rows, commit.index))
            if not has_small_input(rows):
                rows = materialize(rows).repartitionByRange(
                    *partition_columns,
                    _BUCKET_COLUMN,
                    xxhash64(*map(quoted, rows.columns)),
                )
            rows = rows.sortWithinPartitions(*partition_columns, _BUCKET_COLUMN)
            options = {"parquet.page.row.count.limit": _ROWS_PER_PAGE}
        rows.write.options(**options).parquet(
            self._folder(directory, name), partitionBy=partition_columns or None
        )
        return files.get_folder_size(self.spark, self._folder(directory, name))

    def _latest(self) -> Commit:
        commit_log = self._commits()
        return Commit(**commit_log.read(commit_log.last_number()))

    def _existing(self) -> Commit:
        latest = self._latest()
        if latest.number == 0:
            raise LookupError(f"No table has been stored at {self.path}")
        return latest

    def _holds(self, latest: Commit, batch: int | None) -> bool:
        if batch is None or latest.batch is None:
            return False
        if batch < latest.batch:
            raise ValueError(
                f"{self.path} is already at batch {latest.batch}, so batch {batch} is out of order"
            )
        return batch == latest.batch

    def _commit(self, commit: Commit) -> None:
        number = commit.number + 1
        self._commits().write(number, asdict(replace(commit, number=number)))

    def _commits(self) -> files.RecordLog:
        return files.RecordLog(self.spark, f"{self.path}/commits")

    def _folder(self, directory: str, name: str) -> str:
        return f"{self.path}/{directory}/{_LOAD_FOLDER_COLUMN}={name}"


def _build_load_name(commit: Commit, step: str) -> str:
    """Build a sortable load name. Within a commit, compaction (step ``a``) precedes the new rows (step ``b``)."""
    return f"w{commit.number + 1:012d}{step}-{uuid.uuid4().hex}"


def _select_loads_to_compact(loads: dict[str, int]) -> list[str]:
    """Select the two latest loads, then add older ones while each is at most twice the total size selected so far.

    As a result, large loads are rarely rewritten.
    """
    names, sizes = list(loads), list(loads.values())
    start = len(names) - 2
    while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
        start -= 1
    return names[start:]


def _slot(rows: DataFrame, index: str) -> Column:
    if dict(rows.dtypes)[index] in ("int", "bigint"):
        return coalesce(col(quoted(index)).cast("long"), lit(0))
    return xxhash64(quoted(index))


def _build_bucket_filter(keys_df: DataFrame, index: str) -> Column:
    """Build a predicate that covers all rows with these keys and can be pushed down to Parquet statistics."""
    buckets_df = keys_df.select(_slot(keys_df, index).alias(_BUCKET_COLUMN))
    buckets = [row[0] for row in buckets_df.distinct().take(_MAX_FILTER_BUCKETS + 1)]
    if len(buckets) > _MAX_FILTER_BUCKETS:
        return col(_BUCKET_COLUMN).between(
            *buckets_df.select(F.min(_BUCKET_COLUMN), F.max(_BUCKET_COLUMN)).first()
        )
    # A long IN list is pushed down only as a min/max range, whereas Parquet evaluates each OR branch separately.
    predicates = [f"{_BUCKET_COLUMN} = {bucket}L" for bucket in buckets] or ["false"]
    while len(predicates) > 1:
        predicates = [
            f"({' OR '.join(predicates[i : i + 2])})"
            for i in range(0, len(predicates), 2)
        ]
    return expr(predicates[0])
