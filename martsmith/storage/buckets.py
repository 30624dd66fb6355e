"""Co-bucketed dimension and fact tables that can be joined without a shuffle.

Both are Spark catalog tables, bucketed by the dimension key and a salt. Most keys use only salt 0. The fact rows of a
skewed key are spread across many salts, and its dimension row is replicated once per salt. A key that becomes skewed
later gets additional salts at that point, so existing rows never move.

Each load is a partition with one file per bucket, and becomes visible only once a record under ``_layouts`` commits it.
Small loads can be compacted into one, bucket by bucket. Concurrent writers are not supported.
"""

import math
import uuid
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
)

from martsmith.concurrency import run_concurrently
from martsmith.functions.text import literal, quoted
from martsmith.sessions import create_isolated_session
from martsmith.storage import files
from martsmith.storage.scratch import materialize_counted, own_scratch

SALT_COLUMN = "key_piece"

_NAME_PREFIX = "colocated_"
_LOAD_NAME_COLUMN = "load_name"
# Salted keys are assigned to buckets by hash, so each is kept much smaller than a bucket for an even distribution.
_SALTS_PER_BUCKET = 16
# Force bucketed scans. By default, Spark splits the files by size unless a join or aggregation needs the buckets.
_BUCKETED_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": False
}


@dataclass(frozen=True)
class _BucketLayout:
    """Table metadata. ``pieces`` maps only skewed keys, as strings, to salt counts. ``columns`` holds the schemas."""

    name: str
    key: str
    buckets: int
    columns: dict[str, str]
    loads: list[str] = field(default_factory=list)
    pieces: dict[str, int] = field(default_factory=dict)
    batch: int | None = None


@dataclass(frozen=True)
class ColocatedTables:
    """The dimension and fact tables under ``root``, registered in any session's catalog on first use."""

    spark: SparkSession
    root: str

    def exists(self) -> bool:
        return self._layouts().last_number() > 0

    def store(
        self, dimension_df: DataFrame, fact_df: DataFrame, key: str, num_buckets: int
    ) -> None:
        """Atomically replace both tables. ``key`` must be a non-null integer column, unique in the dimension.

        The last committed batch number is preserved.
        """
        schemas = {
            side: df.schema.toNullable().toDDL()
            for side, df in [("dimension", dimension_df), ("fact", fact_df)]
        }
        name = f"{_NAME_PREFIX}{uuid.uuid4().hex}"
        batch = self._layout().batch if self.exists() else None
        self._add_load(
            _BucketLayout(name, key, num_buckets, schemas, batch=batch),
            dimension_df,
            fact_df,
        )

    def holds_batch(self, batch: int | None) -> bool:
        last_batch = self._layout().batch
        return batch is not None and last_batch is not None and batch <= last_batch

    def append(
        self,
        fact_df: DataFrame,
        batch: int | None = None,
        members: DataFrame | None = None,
    ) -> None:
        """Atomically append fact rows and any new dimension ``members``.

        A ``batch`` at or below the last committed one is skipped. Raise ``ValueError`` if a member's key exists.
        """
        if self.holds_batch(batch):
            return
        layout = self._layout()
        if members is None:
            members = self._members(layout).limit(0)
        elif (
            duplicate := self._members(layout)
            .join(members, layout.key, "left_semi")
            .select(layout.key)
            .first()
        ):
            raise ValueError(
                f"The dimension already has the {layout.key} {duplicate[0]}"
            )
        self._add_load(
            layout if batch is None else replace(layout, batch=batch), members, fact_df
        )

    def compact(self, file_bytes: int) -> int:
        """Compact the loads whose fact files average under half of ``file_bytes`` into one, and return their count.

        Each task merges one bucket's files, so there is no shuffle. Rows are unchanged, larger loads are not read, and
        a rerun is a no-op. The superseded loads are then listed by ``unused_folders``.
        """
        layout = self._layout()
        compacted_load = _generate_load_name()
        load_sizes = {load: self._fact_bytes(layout, load) for load in layout.loads}
        small_loads = [
            load
            for load, size in load_sizes.items()
            if 2 * size < file_bytes * layout.buckets
        ]
        if len(small_loads) < 2:
            return 0
        bucketed_tables = replace(
            self, spark=create_isolated_session(self.spark, _BUCKETED_SCAN_SETTINGS)
        )
        dfs_by_side = {
            side: bucketed_tables._table(replace(layout, loads=small_loads), side)
            for side in layout.columns
        }
        bucketed_tables._commit(
            replace(
                layout, loads=[load for load in layout.loads if load not in small_loads]
            ),
            compacted_load,
            dfs_by_side,
        )
        return len(small_loads)

    def divide_into(self, num_buckets: int) -> bool:
        """Rebucket both tables if the bucket count differs, e.g. after fact table growth. Return whether it did."""
        layout = self._layout()
        if layout.buckets != num_buckets:
            self.store(self.dimension(), self.facts(), layout.key, num_buckets)
        return layout.buckets != num_buckets

    def dimension(self) -> DataFrame:
        return self._members(self._layout())

    def facts(self) -> DataFrame:
        return self._table(self._layout(), "fact").drop(SALT_COLUMN)

    def matched(self) -> DataFrame:
        """Left join the fact table to the dimension, using a sort-merge join with one task per bucket.

        There is no shuffle or broadcast, and a bucket that does not fit in memory spills to disk during the sort.
        """
        layout = self._layout()
        fact_df, dimension_df = (
            self._table(layout, side) for side in ("fact", "dimension")
        )
        return fact_df.join(
            dimension_df.hint("merge"), [layout.key, SALT_COLUMN], "left"
        ).drop(SALT_COLUMN)

    def unused_folders(self) -> list[str]:
        """List folders of superseded data and failed loads, for a retention job to delete while nothing is running."""
        layout = self._layout()
        in_use = {self.root: [layout.name]}
        in_use |= {
            self._folder(layout, side): [
                f"{_LOAD_NAME_COLUMN}={load}" for load in layout.loads
            ]
            for side in layout.columns
        }
        entries = (
            (folder, name)
            for folder in in_use
            for name in files.list_names(self.spark, folder)
        )
        managed_entries = (
            (folder, name)
            for folder, name in entries
            if name.startswith((_NAME_PREFIX, f"{_LOAD_NAME_COLUMN}="))
        )
        return [
            f"{folder}/{name}"
            for folder, name in managed_entries
            if name not in in_use[folder]
        ]

    @own_scratch()
    def _add_load(
        self, layout: _BucketLayout, members: DataFrame, fact_df: DataFrame
    ) -> None:
        key = layout.key
        for side, df in [("dimension", members), ("fact", fact_df)]:
            expected_dtypes = dict(self._table(layout, side).drop(SALT_COLUMN).dtypes)
            if dict(df.dtypes) != expected_dtypes:
                raise ValueError(
                    f"The {side} has the columns {expected_dtypes}, but the load has {dict(df.dtypes)}"
                )
        fact_df, fact_count = materialize_counted(fact_df)
        required_salt_counts = _compute_salt_counts(
            fact_df, key, fact_count / layout.buckets
        )
        increased_salt_counts = {
            value: count
            for value, count in required_salt_counts.items()
            if count > layout.pieces.get(value, 1)
        }
        new_layout = replace(layout, pieces=layout.pieces | increased_salt_counts)

        def replicate_per_salt(df: DataFrame, first_salt: Column) -> DataFrame:
            return df.withColumn(
                SALT_COLUMN,
                explode(sequence(first_salt, _get_salt_count(new_layout) - 1)),
            )

        skewed_members_df = self._members(layout).where(
            col(key).isin([int(value) for value in increased_salt_counts])
        )
        dfs_by_side = {
            "dimension": replicate_per_salt(members, lit(0)).unionByName(
                replicate_per_salt(skewed_members_df, _get_salt_count(layout))
            ),
            "fact": fact_df.withColumn(
                SALT_COLUMN,
                (monotonically_increasing_id() % _get_salt_count(new_layout)).cast(
                    "int"
                ),
            ),
        }
        # Spark uses the same hash for repartitioning and bucketing, so each task writes one file.
        repartitioned_dfs = {
            side: df.repartition(new_layout.buckets, key, SALT_COLUMN)
            for side, df in dfs_by_side.items()
        }
        self._commit(new_layout, _generate_load_name(), repartitioned_dfs)

    def _commit(
        self, layout: _BucketLayout, load: str, dfs_by_side: dict[str, DataFrame]
    ) -> None:
        """Write one load to both tables, then commit it alongside the loads already in ``layout``."""

        def insert(side: str) -> None:
            table_name = self._registered(layout, side)
            df = dfs_by_side[side].withColumn(_LOAD_NAME_COLUMN, lit(load))
            df.select(
                *map(quoted, self.spark.table(table_name).columns)
            ).write.insertInto(table_name)

        run_concurrently(self.spark, (partial(insert, side) for side in dfs_by_side))
        layout_log = self._layouts()
        layout_log.write(
            layout_log.last_number() + 1,
            asdict(replace(layout, loads=[*layout.loads, load])),
        )

    def _members(self, layout: _BucketLayout) -> DataFrame:
        return (
            self._table(layout, "dimension")
            .where(f"{SALT_COLUMN} = 0")
            .drop(SALT_COLUMN)
        )

    def _fact_bytes(self, layout: _BucketLayout, load: str) -> int:
        folder = f"{self._folder(layout, 'fact')}/{_LOAD_NAME_COLUMN}={load}"
        return (
            files.get_folder_size(self.spark, folder)
            if files.exists(self.spark, folder)
            else 0
        )

    def _table(self, layout: _BucketLayout, side: str) -> DataFrame:
        return (
            self.spark.table(self._registered(layout, side))
            .where(col(_LOAD_NAME_COLUMN).isin(layout.loads))
            .drop(_LOAD_NAME_COLUMN)
        )

    def _registered(self, layout: _BucketLayout, side: str) -> str:
        table_name = f"{layout.name}_{side}"
        bucket_cols = f"{quoted(layout.key)}, {SALT_COLUMN}"
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({layout.columns[side]}, {SALT_COLUMN} int, {_LOAD_NAME_COLUMN} string) USING parquet
            PARTITIONED BY ({_LOAD_NAME_COLUMN}) CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {layout.buckets} BUCKETS
            LOCATION {literal(self._folder(layout, side))}""")
        if layout.loads:
            partitions = " ".join(
                f"PARTITION ({_LOAD_NAME_COLUMN} = '{load}')" for load in layout.loads
            )
            self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partitions}")
        return table_name

    def _folder(self, layout: _BucketLayout, side: str) -> str:
        return f"{self.root}/{layout.name}/{side}"

    def _layout(self) -> _BucketLayout:
        layout_log = self._layouts()
        if not (version := layout_log.last_number()):
            raise LookupError(f"No tables have been stored at {self.root}")
        return _BucketLayout(**layout_log.read(version))

    def _layouts(self) -> files.RecordLog:
        return files.RecordLog(self.spark, f"{self.root}/_layouts")


def _generate_load_name() -> str:
    return f"l{uuid.uuid4().hex}"


def _compute_salt_counts(
    fact_df: DataFrame, key: str, rows_per_bucket: float
) -> dict[str, int]:
    """Return salt counts for keys with over a quarter of a bucket's rows. At most four keys per bucket qualify."""
    skewed_keys = (
        fact_df.groupBy(key)
        .count()
        .where(col("count") > max(rows_per_bucket / 4, 1))
        .collect()
    )
    return {
        str(value): min(
            row_count, math.ceil(_SALTS_PER_BUCKET * row_count / rows_per_bucket)
        )
        for value, row_count in skewed_keys
    }


def _get_salt_count(layout: _BucketLayout) -> Column:
    map_entries = ", ".join(
        f"{value}L, {count}" for value, count in layout.pieces.items()
    )
    return expr(
        f"coalesce(try_element_at(map({map_entries}), bigint({quoted(layout.key)})), 1)"
        if map_entries
        else "1"
    )
