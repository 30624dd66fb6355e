"""Partial aggregation for summarizing a whole table in one mergeable sketch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_MERGE_PARTITIONS = 512


def build_partial_sketches(df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Pre-aggregate ``df`` into at most 512 rows of partial sketches, ready for a final merge.

    A plain global aggregate sends every task's sketch to a single task, and a large table can have a million tasks.
    """
    grouped = df.withColumn(
        "_merger", expr(f"spark_partition_id() % {_MERGE_PARTITIONS}")
    ).groupBy("_merger")
    return grouped.agg(*map(expr, agg_exprs)).drop("_merger")
