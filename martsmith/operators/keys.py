"""Surrogate key generation for dimensions and key lookup for fact tables."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from martsmith.operators.ordered import PARTITION_ID_COLUMN, range_partition
from martsmith.operators.sizes import materialize_if_expensive
from martsmith.operators.skew import lookup_join
from martsmith.storage.scratch import materialize

UNKNOWN_KEY = -1

# monotonically_increasing_id() puts the partition ID in the upper bits and the row offset in the lower 33.
_ROWS_PER_PARTITION = 2**33


def with_unique_key(df: DataFrame, key_col: str) -> DataFrame:
    """Prepend a unique positive key column, without a shuffle.

    The keys have gaps and depend on partitioning and row order. Materialize them before anything references them.
    """
    return df.selectExpr(f"monotonically_increasing_id() + 1 AS {key_col}", "*")


def with_sequential_keys(
    df: DataFrame, key_col: str, above: int
) -> tuple[DataFrame, int]:
    """Assign consecutive keys from ``above + 1`` without a shuffle. Return the rows and the highest key now in use."""
    return _assign_row_numbers(
        df.withColumn(PARTITION_ID_COLUMN, spark_partition_id()), key_col, above
    )


def with_dense_key(df: DataFrame, key_col: str, order: Sequence[str]) -> DataFrame:
    """Number the rows from 1 in ascending ``order``, nulls first. Each task processes only its own range partition."""
    return _assign_row_numbers(
        range_partition(df, order).sortWithinPartitions(*order), key_col, 0
    )[0]


def with_stable_key(
    df: DataFrame, key_col: str, natural_key: Sequence[str]
) -> DataFrame:
    """Add a key hashed from the natural key, so that it is stable across reloads and reproducible by other systems.

    Each value is encoded as ``<length in bytes>:<text>``, or ``-`` if null, and the key is the first 60 bits of the
    MD5 digest of the concatenated values. Natural keys must be unique; a duplicate or hash collision fails the job.
    """
    string_exprs = (f"CAST({name} AS string)" for name in natural_key)
    encoded_sql = ", ".join(
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
        for expr in string_exprs
    )
    keyed = df.selectExpr(
        f"CAST(conv(substr(md5(concat({encoded_sql})), 1, 15), 16, 10) AS bigint) AS {key_col}",
        "*",
    )
    keyed = materialize_if_expensive(keyed)
    duplicate = keyed.groupBy(key_col).count().where("count > 1").first()
    if duplicate:
        raise ValueError(
            f"{duplicate['count']} members share the {key_col} {duplicate[key_col]}"
        )
    return keyed


def get_min_key_per_member(
    dimension: DataFrame, member_col: str, key_col: str
) -> DataFrame:
    """Return each member's minimum key, so that members with several dimension rows do not fan out the fact join."""
    return dimension.groupBy(member_col).agg(F.min(key_col).alias(key_col))


def with_dimension_key(
    facts: DataFrame, key_lookup: DataFrame, join_col: str, flag_col: str
) -> DataFrame:
    """Add a match flag and the dimension key by joining to the result of ``get_min_key_per_member`` on ``join_col``.

    Unmatched fact rows are kept, with ``flag_col`` set to false and the key set to -1.
    """
    _, key_col = key_lookup.columns
    joined = lookup_join(facts, key_lookup.toDF(join_col, key_col), [join_col])
    return joined.select(
        *facts.columns,
        F.expr(f"{key_col} IS NOT NULL AS {flag_col}"),
        F.expr(f"coalesce({key_col}, {UNKNOWN_KEY}) AS {key_col}"),
    )


def _assign_row_numbers(
    partitioned: DataFrame, key_col: str, above: int
) -> tuple[DataFrame, int]:
    """Number rows from ``above + 1`` by adding each row's offset in its partition to the preceding partition sizes."""
    indexed = materialize(
        partitioned.selectExpr(
            "*", f"monotonically_increasing_id() % {_ROWS_PER_PARTITION} AS _place"
        )
    )
    row_counts = dict(indexed.groupBy(PARTITION_ID_COLUMN).count().collect())
    start_keys = itertools.accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=above + 1,
    )
    start_key_sql = f"array({', '.join(f'{start}L' for start in start_keys)})[{PARTITION_ID_COLUMN}]"
    return indexed.selectExpr(f"{start_key_sql} + _place AS {key_col}", "*").drop(
        PARTITION_ID_COLUMN, "_place"
    ), above + sum(row_counts.values())
