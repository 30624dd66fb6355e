"""Size-based execution heuristics. They affect how work is distributed, never the result.

PySpark does not expose Spark's size estimates, so they are read from the underlying JVM DataFrame.
"""

from pyspark.sql import DataFrame

from martsmith.storage.scratch import estimate_input_bytes, materialize


def has_small_input(df: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's input files is within the session's broadcast threshold.

    Inputs this small are not worth rebalancing. A DataFrame with row fan-out must be materialized before this check.
    """
    return estimate_input_bytes(df) <= _get_broadcast_threshold(df)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for the DataFrame is within the session's broadcast threshold."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _get_broadcast_threshold(df)
    )


def materialize_if_expensive(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless it is cheap to recompute.

    Intended for results that are reused, or whose actual size determines a join strategy.
    """
    return df if has_small_input(df) else materialize(df)


def get_task_count(df: DataFrame) -> int:
    """Return the task count for stages that Spark must not coalesce because their size understates their cost."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = spark.sparkContext.defaultParallelism
    return (
        min(shuffle_partitions, parallelism)
        if has_small_input(df)
        else max(shuffle_partitions, parallelism)
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
