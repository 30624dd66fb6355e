"""Warehouse backends for publishing mart tables.

Rebuilding a dimension generates new keys, so readers must never see a fact table with a dimension from another run.
Publishing therefore has two phases: each table is first staged out of readers' view, then all are published at once.
"""

import contextlib
import hashlib
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martsmith.connection import Connection
from martsmith.functions.text import literal, quoted
from martsmith.sources.relational import JdbcSource
from martsmith.storage import files
from martsmith.storage.scratch import materialize, own_scratch


@dataclass(frozen=True)
class PreparedLoad:
    """A full load of ``table`` staged at ``place``. It is serializable, so a run can checkpoint it and resume."""

    table: str
    place: str
    schema: dict | None = None


@dataclass(frozen=True)
class PendingRelease:
    """The tables that a run has prepared so far."""

    warehouse: "Warehouse"
    loads: dict[str, PreparedLoad] = field(default_factory=dict)

    def write(self, table: str, rows: DataFrame) -> PreparedLoad:
        self.loads[table] = self.warehouse.prepare(table, rows)
        return self.loads[table]

    def read(
        self, spark: SparkSession, table: str, split_column: str | None = None
    ) -> DataFrame:
        """Read the table as it will appear once this release is published."""
        if table in self.loads:
            return self.warehouse.read_load(spark, self.loads[table], split_column)
        return self.warehouse.read(spark, table, split_column)


@dataclass(frozen=True, kw_only=True)
class Warehouse(Connection, ABC):
    """Base class for warehouses. ``max_writers`` caps concurrent write tasks without limiting upstream parallelism."""

    max_writers: int | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.max_writers is not None and self.max_writers < 1:
            raise ValueError("max_writers must be at least 1")

    @abstractmethod
    def prepare(self, table: str, rows: DataFrame) -> PreparedLoad:
        """Stage ``rows`` as the next version of the table without exposing them to readers."""

    @abstractmethod
    def publish(self, spark: SparkSession, loads: Sequence[PreparedLoad]) -> None:
        """Atomically replace the data and schemas of these tables, leaving other tables unchanged."""

    @abstractmethod
    def discard(self, spark: SparkSession, loads: Sequence[PreparedLoad]) -> None:
        """Delete unpublished loads prepared by this run."""

    @abstractmethod
    def is_intact(self, spark: SparkSession, load: PreparedLoad) -> bool:
        """Return whether a previously prepared load can still be published."""

    @abstractmethod
    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table is known to be published."""

    @abstractmethod
    def read(
        self, spark: SparkSession, table: str, split_column: str | None = None
    ) -> DataFrame:
        """Read the published table. Database reads are parallelized over ranges of the integer ``split_column``."""

    def read_load(
        self, spark: SparkSession, load: PreparedLoad, split_column: str | None = None
    ) -> DataFrame:
        return self.read(spark, load.place, split_column)

    def unused_folders(
        self, spark: SparkSession, tables: Iterable[str] = ()
    ) -> list[str]:
        """Return folders of replaced or failed loads for the published tables and any additional ``tables``.

        A retention job may delete them once no reader or load is running.
        """
        return []

    def expired_folders(
        self, spark: SparkSession, tables: Iterable[str] = ()
    ) -> list[str]:
        """Return unused folders, excluding those retained for long-running readers and rollback."""
        return self.unused_folders(spark, tables)

    @contextlib.contextmanager
    def drafting(
        self, spark: SparkSession, restoring: Iterable[PreparedLoad] = ()
    ) -> Iterator[PendingRelease]:
        """Publish all tables written in the block on exit, or none of them if it raises.

        Earlier loads in ``restoring`` are published with them, unless the block writes the same table.
        """
        pending_release = PendingRelease(self)
        try:
            yield pending_release
        except Exception:
            with contextlib.suppress(Exception):
                self.discard(spark, list(pending_release.loads.values()))
            raise
        if loads := {load.table: load for load in restoring} | pending_release.loads:
            self.publish(spark, list(loads.values()))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite a single table with ``rows`` and publish it."""
        with self.drafting(rows.sparkSession) as pending_release:
            pending_release.write(table, rows)

    def counts(
        self, spark: SparkSession, table: str, distinct_column: str | None
    ) -> DataFrame:
        """Return one row with the table's ``row_count`` and the ``distinct_count`` of ``distinct_column``, if given."""
        distinct_expr = (
            f"count(DISTINCT {distinct_column})"
            if distinct_column
            else "CAST(NULL AS bigint)"
        )
        return self.read(spark, table).selectExpr(
            "count(*) AS row_count", f"{distinct_expr} AS distinct_count"
        )

    def _for_writers(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows to a temporary folder at full parallelism, then coalesce to ``max_writers`` if set."""
        materialized_df = materialize(rows)
        return (
            materialized_df.coalesce(self.max_writers)
            if self.max_writers
            else materialized_df
        )


@dataclass(frozen=True)
class Release:
    """A published snapshot of all tables in a Parquet warehouse, unaffected by later releases."""

    spark: SparkSession
    number: int
    loads: dict[str, PreparedLoad]

    def read(self, table: str) -> DataFrame:
        if table not in self.loads:
            raise LookupError(f"No table {table} has been published")
        return _read_load(self.spark, self.loads[table])


@dataclass(frozen=True, kw_only=True)
class ParquetWarehouse(Warehouse):
    """Tables as Parquet under ``root``. Each load of ``DATAMART.REGIS_DIM`` is a folder in ``DATAMART/REGIS_DIM``.

    Publishing adds one numbered record under ``_releases``, which names the current folder of every table. One job
    publishes at a time. The folders of the last ``keep_releases`` do not expire.
    """

    root: str
    keep_releases: int = 2

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.keep_releases < 1:
            raise ValueError("keep_releases must be at least 1")

    def open(self, spark: SparkSession, release_number: int | None = None) -> Release:
        """Open the current release or an earlier one. Use a single ``Release`` for consistent reads across tables."""
        release_log = self._records(spark)
        release_number = (
            release_log.last_number() if release_number is None else release_number
        )
        return Release(
            spark,
            release_number,
            {
                table: PreparedLoad(**load)
                for table, load in release_log.read(release_number).items()
            },
        )

    @own_scratch()
    def prepare(self, table: str, rows: DataFrame) -> PreparedLoad:
        folder = f"{self._table_folder(table)}/load-{uuid.uuid4().hex}"
        (self._for_writers(rows) if self.max_writers else rows).write.parquet(folder)
        return PreparedLoad(table, folder, rows.schema.jsonValue())

    def publish(self, spark: SparkSession, loads: Sequence[PreparedLoad]) -> None:
        current = self.open(spark)
        manifest = {
            load.table: asdict(load) for load in [*current.loads.values(), *loads]
        }
        self._records(spark).write(current.number + 1, manifest)

    def roll_back(
        self,
        spark: SparkSession,
        release_number: int,
        amend: Callable[[PendingRelease], None] | None = None,
    ) -> None:
        """Atomically republish an earlier release, reusing its loads except for tables that ``amend`` writes."""
        loads = list(self.open(spark, release_number).loads.values())
        missing_tables = [
            load.table for load in loads if not self.is_intact(spark, load)
        ]
        if missing_tables:
            raise LookupError(
                f"The files of release {release_number} are gone for {', '.join(missing_tables)}"
            )
        with self.drafting(spark, restoring=loads) as pending_release:
            if amend:
                amend(pending_release)

    def discard(self, spark: SparkSession, loads: Sequence[PreparedLoad]) -> None:
        published_loads = self.open(spark).loads.values()
        for load in loads:
            if load not in published_loads:
                file_system, load_path = files.resolve_hadoop_path(spark, load.place)
                file_system.delete(load_path, True)

    def unused_folders(
        self, spark: SparkSession, tables: Iterable[str] = ()
    ) -> list[str]:
        return self._folders_outside(spark, 1, tables)

    def expired_folders(
        self, spark: SparkSession, tables: Iterable[str] = ()
    ) -> list[str]:
        return self._folders_outside(spark, self.keep_releases, tables)

    def is_intact(self, spark: SparkSession, load: PreparedLoad) -> bool:
        return files.exists(spark, load.place)

    def has_table(self, spark: SparkSession, table: str) -> bool:
        return table in self.open(spark).loads

    def read(
        self, spark: SparkSession, table: str, split_column: str | None = None
    ) -> DataFrame:
        return self.open(spark).read(table)

    def read_load(
        self, spark: SparkSession, load: PreparedLoad, split_column: str | None = None
    ) -> DataFrame:
        return _read_load(spark, load)

    def _folders_outside(
        self, spark: SparkSession, keep_releases: int, tables: Iterable[str]
    ) -> list[str]:
        release_numbers = range(1, self._records(spark).last_number() + 1)[
            -keep_releases:
        ]
        retained_loads = [
            load
            for number in release_numbers
            for load in self.open(spark, number).loads.values()
        ]
        retained_names = {load.place.rpartition("/")[2] for load in retained_loads}
        return [
            f"{self._table_folder(table)}/{name}"
            for table in sorted({*tables, *(load.table for load in retained_loads)})
            for name in files.list_names(spark, self._table_folder(table))
            if name.startswith("load-") and name not in retained_names
        ]

    def _records(self, spark: SparkSession) -> files.RecordLog:
        return files.RecordLog(spark, f"{self.root}/_releases")

    def _table_folder(self, table: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}"


@dataclass(frozen=True, kw_only=True)
class CatalogWarehouse(ParquetWarehouse):
    """A Parquet warehouse that exposes each table to SQL as a Spark catalog view over its current load.

    The catalog updates only one view at a time. To switch several tables atomically, each view is first redefined to
    select its old or new load based on the release number in a pointer view. Altering that view then switches them all.
    """

    def publish(self, spark: SparkSession, loads: Sequence[PreparedLoad]) -> None:
        super().publish(spark, loads)
        self.register(spark)

    def register(self, spark: SparkSession) -> None:
        """Point the views at the current release. Also populates a new catalog or completes an interrupted publish."""
        pointer_view = (
            f"default.release_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        )
        registered = self.open(
            spark,
            (
                spark.table(pointer_view).first().number
                if spark.catalog.tableExists(pointer_view)
                else 0
            ),
        )
        current = self.open(spark)
        changed_tables = [
            table
            for table, load in registered.loads.items()
            if load != current.loads[table]
        ]
        if len(changed_tables) > 1:
            cutover_condition = (
                f"(SELECT number FROM {pointer_view}) = {current.number}"
            )
            for table in changed_tables:
                self._define(
                    spark,
                    table,
                    _build_cutover_sql(
                        registered.loads[table], current.loads[table], cutover_condition
                    ),
                )
        self._define(spark, pointer_view, f"SELECT {current.number} AS number")
        for table, load in current.loads.items():
            self._define(spark, table, f"SELECT * FROM parquet.{quoted(load.place)}")

    def _define(self, spark: SparkSession, view: str, query: str) -> None:
        if database := view.rpartition(".")[0]:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(f'{self.root}/{database}')}"
            )
        # ALTER VIEW is atomic, whereas replacing the view would drop it first.
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
        )


@dataclass(frozen=True, kw_only=True)
class ConnectorWarehouse(Warehouse):
    """A warehouse backed by a bulk-loading Spark connector, identified by format name.

    Spark has no transactions over connectors, so unlike other backends this one overwrites each table as soon as it is
    prepared and leaves failure recovery to the connector. For databases, prefer ``JdbcWarehouse`` with ``load_format``.
    """

    format: str
    table_option: str = "dbtable"

    @own_scratch()
    def prepare(self, table: str, rows: DataFrame) -> PreparedLoad:
        output_df = self._for_writers(rows) if self.max_writers else rows
        output_df.write.save(
            format=self.format, mode="overwrite", **self._options(table)
        )
        return PreparedLoad(table, table)

    def publish(self, spark: SparkSession, loads: Sequence[PreparedLoad]) -> None:
        """No-op: ``prepare`` has already written the target tables."""

    def discard(self, spark: SparkSession, loads: Sequence[PreparedLoad]) -> None:
        """No-op: there is no staged data to delete."""

    def is_intact(self, spark: SparkSession, load: PreparedLoad) -> bool:
        return True

    def has_table(self, spark: SparkSession, table: str) -> bool:
        return False

    def read(
        self, spark: SparkSession, table: str, split_column: str | None = None
    ) -> DataFrame:
        return spark.read.load(format=self.format, **self._options(table))

    def _options(self, table: str) -> dict[str, str]:
        return self.connector_options() | {self.table_option: table}


@dataclass(frozen=True, kw_only=True)
class JdbcWarehouse(Warehouse):
    """A SQL database backend that loads staging tables, validates row counts and swaps them in within one transaction.

    ``rename`` is the SQL template for renaming ``{table}`` to ``{name}`` within its schema, and ``quote`` is the quote
    character for column names. The swap is atomic on databases with transactional DDL. MySQL lacks it, so readers
    may briefly find a table missing or not yet swapped.

    Staging tables are loaded over JDBC, or by the bulk connector named in ``load_format``, using ``load_options``.
    """

    url: str
    load_format: str = "jdbc"
    load_options: Mapping[str, str] = field(default_factory=dict)
    rename: str = "ALTER TABLE {table} RENAME TO {name}"
    quote: str = '"'
    readers: int = 8

    @own_scratch()
    def prepare(self, table: str, rows: DataFrame) -> PreparedLoad:
        spark = rows.sparkSession
        output_df = self._for_writers(rows)
        load = PreparedLoad(table, f"{table}_LOAD_{uuid.uuid4().hex[:8].upper()}")
        options = {
            **self.connector_options(),
            **self.load_options,
            "url": self.url,
            "dbtable": load.place,
        }
        with self._discarded_on_failure(spark, [load]):
            output_df.write.save(format=self.load_format, **options)
            self._check_count(spark, load.place, output_df.count())
        return load

    def publish(self, spark: SparkSession, loads: Sequence[PreparedLoad]) -> None:
        with self._discarded_on_failure(spark, loads), self._transaction(
            spark
        ) as connection:
            for load in loads:
                self._drop_if_present(connection, load.table)
                name = load.table.rpartition(".")[2]
                connection.createStatement().execute(
                    self.rename.format(table=load.place, name=name)
                )

    def discard(self, spark: SparkSession, loads: Sequence[PreparedLoad]) -> None:
        with self._transaction(spark) as connection:
            for load in loads:
                self._drop_if_present(connection, load.place)

    def is_intact(self, spark: SparkSession, load: PreparedLoad) -> bool:
        return self.has_table(spark, load.place)

    def has_table(self, spark: SparkSession, table: str) -> bool:
        with self._transaction(spark) as connection:
            return self._is_present(connection, table)

    def read(
        self, spark: SparkSession, table: str, split_column: str | None = None
    ) -> DataFrame:
        return self._query(spark, f"SELECT * FROM {table}", split_column)

    def counts(
        self, spark: SparkSession, table: str, distinct_column: str | None
    ) -> DataFrame:
        """Push the row and distinct counts down to the database."""
        distinct_sql = (
            f", COUNT(DISTINCT {self.quote}{distinct_column}{self.quote}) AS distinct_count"
            if distinct_column
            else ""
        )
        counts_df = self._query(
            spark, f"SELECT COUNT(*) AS row_count{distinct_sql} FROM {table}"
        )
        distinct_expr = "distinct_count" if distinct_column else "NULL"
        return counts_df.selectExpr(
            "bigint(row_count) AS row_count",
            f"bigint({distinct_expr}) AS distinct_count",
        )

    def _query(
        self, spark: SparkSession, query: str, split_column: str | None = None
    ) -> DataFrame:
        partition_options = {
            "split_column": split_column and f"{self.quote}{split_column}{self.quote}",
            "ranges": self.readers,
        }
        return JdbcSource(
            url=self.url,
            options=self.options,
            secrets=self.secrets,
            query=query,
            **partition_options,
        ).read(spark)

    def _check_count(
        self, spark: SparkSession, table: str, expected_count: int
    ) -> None:
        """Validate the staging table's row count, since a task retried after committing would insert duplicates."""
        actual_count = self.counts(spark, table, None).first().row_count
        if actual_count != expected_count:
            raise RuntimeError(
                f"{table} received {actual_count} rows instead of {expected_count}"
            )

    @contextlib.contextmanager
    def _discarded_on_failure(
        self, spark: SparkSession, loads: Sequence[PreparedLoad]
    ) -> Iterator[None]:
        try:
            yield
        except Exception:
            with contextlib.suppress(Exception):
                self.discard(spark, loads)
            raise

    @contextlib.contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Any]:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.connector_options().items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _drop_if_present(self, connection: Any, table: str) -> None:
        if self._is_present(connection, table):
            connection.createStatement().execute(f"DROP TABLE {table}")

    @staticmethod
    def _is_present(connection: Any, table: str) -> bool:
        metadata = connection.getMetaData()
        normalized_name = (
            table.lower() if metadata.storesLowerCaseIdentifiers() else table
        )
        normalized_name = (
            table.upper() if metadata.storesUpperCaseIdentifiers() else normalized_name
        )
        schema, _, name = normalized_name.rpartition(".")
        result_set = metadata.getTables(
            None, schema or connection.getSchema(), name, None
        )
        exists = False
        while result_set.next():
            exists = exists or result_set.getString("TABLE_NAME") == name
        result_set.close()
        return exists


def _read_load(spark: SparkSession, load: PreparedLoad) -> DataFrame:
    return spark.read.schema(StructType.fromJson(load.schema)).parquet(load.place)


def _build_cutover_sql(
    old_load: PreparedLoad, new_load: PreparedLoad, cutover_condition: str
) -> str:
    """Build SQL that reads the old load until ``cutover_condition`` holds, then the new one, both in the old schema."""
    old_dtypes, new_dtypes = (
        [
            (column.name, column.dataType.simpleString())
            for column in StructType.fromJson(load.schema)
        ]
        for load in (old_load, new_load)
    )
    columns = ", ".join(
        quoted(name) if (name, dtype) in new_dtypes else "NULL"
        for name, dtype in old_dtypes
    )
    return f"""
        SELECT * FROM parquet.{quoted(old_load.place)} WHERE NOT {cutover_condition}
        UNION ALL SELECT {columns} FROM parquet.{quoted(new_load.place)} WHERE {cutover_condition}"""
