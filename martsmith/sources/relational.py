"""Relational sources that read a query's result in parallel, partitioned by key range."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martsmith.connection import Connection
from martsmith.operators.ranges import (
    KeySpan,
    compute_quantile_split_points,
    compute_histogram_split_points,
    compute_equal_width_split_points,
    build_range_predicates,
)
from martsmith.operators.reshape import union_all


@dataclass(frozen=True, kw_only=True)
class RelationalSource(Connection, ABC):
    """A ``query`` in the source's SQL dialect, read in ``ranges`` partitions of the integer ``split_column``.

    The ranges have nearly equal row counts even for skewed or sparse ids; counting is pushed down to the source. If
    ``bounds`` is set or ``balance`` is false, they have equal widths instead. Bounds only control partitioning: rows
    outside them, and rows with a null key, are still read.
    """

    query: str
    split_column: str | None = None
    ranges: int = 8
    bounds: Sequence[int] | None = None
    balance: bool = True

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.ranges < 1:
            raise ValueError("ranges must be at least 1")

    def read(self, spark: SparkSession, predicate: str | None = None) -> DataFrame:
        """Read the query's result, pushing ``predicate`` down to the source so only matching rows are transferred."""
        query = (
            f"SELECT * FROM ({self.query}) unfiltered WHERE {predicate}"
            if predicate
            else self.query
        )
        if self.split_column is None or self.ranges == 1:
            return self._fetch(spark, query)
        should_balance = self.balance and self.bounds is None
        split_points = (
            self._balanced_split_points(spark, query)
            if should_balance
            else self._even_split_points(spark, query)
        )
        return self._fetch(
            spark, query, build_range_predicates(self.split_column, split_points)
        )

    def _even_split_points(self, spark: SparkSession, query: str) -> list[int]:
        key = self.split_column
        bounds_query = (
            f"SELECT MIN({key}) AS low_key, MAX({key}) AS high_key FROM ({query}) keyed"
        )
        low, high = self.bounds or self._fetch(spark, bounds_query).first()
        return (
            []
            if low is None
            else compute_equal_width_split_points(int(low), int(high), self.ranges)
        )

    def _balanced_split_points(self, spark: SparkSession, query: str) -> list[int]:
        """Compute split points from a key histogram, fetching only each bin's min key, max key and row count."""
        key = self.split_column

        def fetch_histogram(bins: Sequence[tuple[int, int]] | None) -> list[KeySpan]:
            indexed_bins = enumerate(bins or ())
            when_clauses = " ".join(
                f"WHEN {key} BETWEEN {low} AND {high} THEN {i}"
                for i, (low, high) in indexed_bins
            )
            key_filter = (
                f"{key} BETWEEN {bins[0][0]} AND {bins[-1][1]}"
                if bins
                else f"{key} IS NOT NULL"
            )
            bin_expr = f"CASE {when_clauses} ELSE -1 END" if bins else "0"
            binned_query = f"SELECT {bin_expr} AS part_no, {key} AS part_key FROM ({query}) keyed WHERE {key_filter}"
            aggregates = "MIN(part_key) AS low_key, MAX(part_key) AS high_key, COUNT(*) AS row_count"
            histogram_df = self._fetch(
                spark,
                f"SELECT {aggregates} FROM ({binned_query}) parts WHERE part_no >= 0 GROUP BY part_no",
            )
            return [KeySpan(*map(int, row)) for row in histogram_df.collect()]

        return compute_histogram_split_points(fetch_histogram, self.ranges)

    @abstractmethod
    def _fetch(
        self, spark: SparkSession, query: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read a query's result, with one parallel reader per predicate."""


@dataclass(frozen=True, kw_only=True)
class JdbcSource(RelationalSource):
    """A live database read over JDBC. Timestamps are read as stored, without a time zone."""

    url: str

    def _fetch(
        self, spark: SparkSession, query: str, predicates: list[str] | None = None
    ) -> DataFrame:
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        } | self.connector_options()
        return spark.read.jdbc(
            self.url, f"({query}) fetched", predicates=predicates, properties=options
        )


@dataclass(frozen=True, kw_only=True)
class ExportedDatabaseSource(RelationalSource):
    """A database exported to Parquet. ``tables`` maps each table name in the query to its location.

    Spark evaluates the query. Column selection and key range filters are pushed down to the files.
    """

    tables: Mapping[str, str]

    def _balanced_split_points(self, spark: SparkSession, query: str) -> list[int]:
        """Compute split points in one pass with a quantile sketch, as the files can already be read in parallel."""
        keys_df = self._fetch(
            spark, f"SELECT {self.split_column} AS split_key FROM ({query}) keyed"
        )
        return compute_quantile_split_points(keys_df, "split_key", self.ranges)

    def _fetch(
        self, spark: SparkSession, query: str, predicates: list[str] | None = None
    ) -> DataFrame:
        table_dfs = {
            name: spark.read.parquet(path, **self.connector_options())
            for name, path in self.tables.items()
        }
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in table_dfs)
        escaped_query = query.replace("{", "{{").replace("}", "}}")
        df = spark.sql(f"WITH {ctes} SELECT * FROM ({escaped_query})", **table_dfs)
        return (
            union_all(df.where(predicate) for predicate in predicates)
            if predicates
            else df
        )
