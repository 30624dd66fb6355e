"""Helpers for building small test inputs and comparing results against reference SQL."""

import contextlib
import os
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martsmith.feeds import SCHEMAS
from martsmith.operators.skew import ROWS_PER_KEY_SETTING

# Make small inputs behave like large, skewed tables: disable automatic broadcast joins and partition coalescing, and
# split hot keys even when they have only a few rows.
LARGE_DATA_SETTINGS = {
    ROWS_PER_KEY_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# The tests only read task metrics from the event log, and these events would make up most of it.
_EXCLUDED_LOG_EVENTS = [
    "SparkListenerTaskStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


def start_spark(shared_dir: Path) -> SparkSession:
    """Start a local session in a time zone with DST. Results must not depend on the session time zone."""
    builder = SparkSession.builder.master("local[4]").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={shared_dir}/derby.log",
            "spark.checkpoint.dir": str(shared_dir),
            "spark.sql.warehouse.dir": str(shared_dir / "warehouse"),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(shared_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(_EXCLUDED_LOG_EVENTS),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_data(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = spark.conf.getAll
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def make_arrow_table(schema: str, rows: Sequence[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls.

    ``schema`` is a DDL string or the name of a raw table.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from test rows. ``schema`` is a DDL string or the name of a raw table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Sequence[Mapping | tuple]) -> str:
    """Write every raw table to ``folder`` as Parquet and return its path. Tables not given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(query).to_arrow_table()


def to_row_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        zip(
            *(
                [_to_hashable(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def assert_results_equal(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that the rows match in any order."""
    actual = result_df.toArrow()
    assert _layout(actual) == _layout(expected)
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
