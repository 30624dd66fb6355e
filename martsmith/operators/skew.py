"""Salted joins that distribute the rows of skewed keys across tasks.

A key is skewed when its row count exceeds half the average per task. Skewed keys are detected by sampling. Their rows
are salted, and matching rows on the other side are replicated for every salt value. Sampling only affects how work is
distributed: the result equals that of a plain join, whichever keys are detected.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from martsmith.functions.text import quoted
from martsmith.operators.sizes import has_small_input, get_task_count, is_broadcastable

# Keys with fewer rows than this are not treated as skewed.
ROWS_PER_KEY_SETTING = "spark.martsmith.rowsPerKey"
_DEFAULT_ROWS_PER_KEY = 5000

# The sampling fraction is chosen so that a key at that threshold yields about this many sampled rows.
_SAMPLED_ROWS_PER_KEY = 50

# Keys outside the top 1,000 each hold under 0.1% of the rows and are joined without salting.
_MAX_SKEWED_KEYS = 1000

# Salt buckets are hashed to tasks, so they are made smaller than a task's share to balance the load.
_SALTS_PER_SHARE = 4


def detect_skewed_keys(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Return a mapping from the hash of each skewed key, including null keys, to its number of salts."""
    if has_small_input(df):
        return {}
    rows_per_key = int(
        df.sparkSession.conf.get(ROWS_PER_KEY_SETTING, str(_DEFAULT_ROWS_PER_KEY))
    )
    min_count = min(rows_per_key, _SAMPLED_ROWS_PER_KEY)
    sample = (
        df.select(*on)
        .sample(min_count / rows_per_key, seed=0)
        .selectExpr(f"{_build_key_hash_sql(on)} AS key")
    )
    # Hashes are never null, so the rollup row with a null key holds the total sample size, and it sorts first.
    counts = (
        sample.rollup("key")
        .count()
        .where(f"count > {min_count}")
        .orderBy(desc("count"), "key")
    )
    top_counts = dict(counts.take(_MAX_SKEWED_KEYS + 1))
    threshold = max(min_count, top_counts.pop(None, 0) / (2 * get_task_count(df)))
    return {
        key: math.ceil(_SALTS_PER_SHARE * count / threshold)
        for key, count in top_counts.items()
        if count > threshold
    }


def is_skewed_key(skewed_keys: dict[int, int], on: Sequence[str]) -> Column:
    return expr(
        f"{_build_key_hash_sql(on)} IN ({', '.join(f'{key}L' for key in skewed_keys)})"
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key. ``how`` is left, inner, left_semi or left_anti."""
    skewed_keys = (
        {}
        if has_small_input(df) or is_broadcastable(lookup_df)
        else detect_skewed_keys(df, on)
    )
    if not skewed_keys:
        return df.join(lookup_df, list(on), how)
    df = _add_salt(df, on, skewed_keys, "_piece")
    lookup_df = _replicate_for_salts(lookup_df, on, skewed_keys, "_piece")
    return df.join(lookup_df, [*on, "_piece"], how).drop("_piece")


def stream_lookup_join(
    stream_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    num_salts: int = 32,
) -> DataFrame:
    """Streaming ``lookup_join``. Streams cannot be sampled, so all keys are salted unless the lookup is small."""
    if is_broadcastable(lookup_df):
        return stream_df.join(lookup_df, list(on), how)
    salted_df = stream_df.withColumn("_piece", spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_piece", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, [*on, "_piece"], how).drop("_piece")


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all of its columns, treating nulls as equal."""
    return _null_safe_join(df, keys_df, "left_semi")


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``, treating nulls as equal."""
    return _null_safe_join(df, keys_df, "left_anti")


def intersect_keys(large_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``keys_df`` that also occur in a much larger table, treating nulls as equal.

    If ``keys_df`` can be broadcast, Spark filters the table first. Otherwise, it deduplicates the table's keys first.
    """
    existing_keys = large_df.select(_pack_key_columns(keys_df.columns)).distinct()
    return existing_keys.join(_prepare_join_keys(keys_df), "_key", "left_semi").select(
        "_key.*"
    )


def anti_join_large_table(
    df: DataFrame, large_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti-join against a much larger table, which is filtered by the keys of ``df`` instead of being shuffled."""
    return null_safe_anti_join(df, intersect_keys(large_df, df.select(*on)))


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join where either side may have many rows per key. Keys skewed on both sides are salted in a 2D grid."""
    if (
        (has_small_input(left) and has_small_input(right))
        or is_broadcastable(right)
        or is_broadcastable(left)
    ):
        return left.join(right, list(on))
    left_skewed_keys = detect_skewed_keys(left, on)
    right_skewed_keys = detect_skewed_keys(right, on)
    if left_skewed_keys:
        left, right = _add_salt(
            left, on, left_skewed_keys, "_row"
        ), _replicate_for_salts(right, on, left_skewed_keys, "_row")
    if right_skewed_keys:
        left, right = _replicate_for_salts(
            left, on, right_skewed_keys, "_column"
        ), _add_salt(right, on, right_skewed_keys, "_column")
    salt_columns = [name for name in ("_row", "_column") if name in left.columns]
    return left.join(right, [*on, *salt_columns]).drop(*salt_columns)


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        df.select("*", _pack_key_columns(keys_df.columns)),
        _prepare_join_keys(keys_df),
        ["_key"],
        how,
    ).drop("_key")


def _pack_key_columns(columns: Sequence[str]) -> Column:
    """Pack the columns into a single struct so that nulls compare as equal."""
    return struct(*map(quoted, columns)).alias("_key")


def _prepare_join_keys(keys_df: DataFrame) -> DataFrame:
    packed_df = keys_df.select(_pack_key_columns(keys_df.columns))
    return packed_df if is_broadcastable(packed_df) else packed_df.distinct()


def _build_key_hash_sql(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, on))})"


def _get_salt_count(on: Sequence[str], skewed_keys: dict[int, int]) -> Column:
    map_entries = ", ".join(
        f"{key}L, {num_salts}" for key, num_salts in skewed_keys.items()
    )
    return expr(f"map({map_entries})[{_build_key_hash_sql(on)}]")


def _add_salt(
    df: DataFrame, on: Sequence[str], skewed_keys: dict[int, int], salt_column: str
) -> DataFrame:
    """Add a salt derived from each row's values and partition ID, so a retried task assigns the same salts."""
    hashable_columns = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = pmod(
        xxhash64(spark_partition_id(), *hashable_columns),
        _get_salt_count(on, skewed_keys),
    ).cast("int")
    return df.withColumn(
        salt_column, when(is_skewed_key(skewed_keys, on), salt).otherwise(0)
    )


def _replicate_for_salts(
    df: DataFrame, on: Sequence[str], skewed_keys: dict[int, int], salt_column: str
) -> DataFrame:
    max_salt = when(
        is_skewed_key(skewed_keys, on), _get_salt_count(on, skewed_keys) - 1
    ).otherwise(0)
    return df.withColumn(salt_column, explode(sequence(lit(0), max_salt)))
