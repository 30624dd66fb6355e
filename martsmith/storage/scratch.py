"""Materialize intermediate results in shared storage so that they survive executor loss."""

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from martsmith.storage.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SMALL_BYTES_PER_CORE = 16 << 20

_step_cleanup: ContextVar[contextlib.ExitStack | None] = ContextVar(
    "step_cleanup", default=None
)


@functools.cache
def _get_local_scratch_folder() -> str:
    return tempfile.mkdtemp(prefix="martsmith-")


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a single-machine session may go without one."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _get_local_scratch_folder()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def own_scratch() -> Iterator[None]:
    """Delete scratch tables created in this context on exit. DataFrames that read them must not be used afterwards."""
    with contextlib.ExitStack() as cleanup:
        cleanup.callback(_step_cleanup.reset, _step_cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a new scratch table and read them back.

    This truncates the lineage, freezes nondeterministic values, and gives Spark accurate size statistics, so that it
    broadcasts the result only if it is small. The table is deleted when the enclosing ``own_scratch`` context exits,
    or at application shutdown if there is none.
    """
    return _written(_compact_if_small(rows))


def materialize_counted(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also count the rows matching ``condition`` during the write."""
    observation = Observation()
    materialized_df = _written(
        _compact_if_small(rows).observe(
            observation, expr(f"count_if({condition}) AS matching")
        )
    )
    return materialized_df, observation.get["matching"]


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for all of the DataFrame's inputs. Uses the JVM plan, as PySpark has no API for it."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def _compact_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small result when AQE partition coalescing is disabled, to avoid one tiny file per partition."""
    spark = rows.sparkSession
    aqe_settings = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    if all(spark.conf.get(name) == "true" for name in aqe_settings):
        return rows
    cores = spark.sparkContext.defaultParallelism
    is_small = estimate_input_bytes(rows) <= cores * _SMALL_BYTES_PER_CORE
    return (
        rows.repartition(cores)
        if is_small and int(spark.conf.get("spark.sql.shuffle.partitions")) > cores
        else rows
    )


def _written(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "scratch")
    rows.write.parquet(folder)
    file_system, scratch_path = resolve_hadoop_path(spark, folder)
    cleanup = _step_cleanup.get()
    if cleanup is None:
        file_system.deleteOnExit(scratch_path)
    else:
        cleanup.callback(file_system.delete, scratch_path, True)
    return spark.read.schema(rows.schema).parquet(folder)
