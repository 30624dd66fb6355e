"""Test that skew-aware joins match regular joins and distribute skewed keys across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from martsmith.operators.skew import (
    null_safe_semi_join,
    detect_skewed_keys,
    join_many_to_many,
    null_safe_anti_join,
    lookup_join,
    anti_join_large_table,
    intersect_keys,
)
from tests.support import make_df, to_row_multiset

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, num_rows: int, value_col: str):
    """Build a DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id END AS key"
    )
    return spark.range(num_rows, numPartitions=4).selectExpr(
        key_expr, f"id AS {value_col}"
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_detects_only_skewed_keys(spark):
    assert len(detect_skewed_keys(make_skewed_df(spark, 300, "value"), ["key"])) == 2


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, how):
    df = make_skewed_df(spark, 300, "value")
    lookup_df = (
        make_skewed_df(spark, 100, "found").dropDuplicates(["key"]).drop("found")
    )
    lookup_df = lookup_df.selectExpr("key", "key * 2 AS found")
    assert to_row_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_row_multiset(
        df.join(lookup_df, "key", how)
    )


def test_many_to_many_join_matches_regular_join_when_both_sides_are_skewed(spark):
    left_df = make_skewed_df(spark, 120, "a")
    right_df = make_skewed_df(spark, 90, "b")
    assert to_row_multiset(
        join_many_to_many(left_df, right_df, ["key"])
    ) == to_row_multiset(left_df.join(right_df, "key"))


def test_lookup_join_distributes_single_key_across_partitions(spark):
    df = spark.range(2000, numPartitions=4).selectExpr("id div 5000 AS key", "id")
    lookup_df = spark.range(5).selectExpr("id AS key")
    assert largest_task_share(df.join(lookup_df, "key")) == 1
    assert largest_task_share(lookup_join(df, lookup_df, ["key"])) < 0.8


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(2000, numPartitions=32).selectExpr("id div 5000 AS key")
    assert (
        largest_task_share(
            lookup_join(duplicates_df, spark.range(5).selectExpr("id AS key"), ["key"])
        )
        < 0.8
    )


def test_key_filters_are_null_safe(spark):
    df = make_df(
        spark,
        "a int, b string",
        [(1, None)] * 20 + [(None, None), (None, "x"), (1, "x")],
    )
    keys_df = make_df(spark, "a int, b string", [(1, None), (None, None), (None, None)])
    assert to_row_multiset(null_safe_semi_join(df, keys_df)) == {
        (1, None): 20,
        (None, None): 1,
    }
    assert to_row_multiset(null_safe_anti_join(df, keys_df)) == {
        (None, "x"): 1,
        (1, "x"): 1,
    }
    assert to_row_multiset(intersect_keys(df, keys_df)) == {
        (1, None): 1,
        (None, None): 1,
    }
    assert to_row_multiset(anti_join_large_table(df, keys_df, ["a", "b"])) == {
        (None, "x"): 1,
        (1, "x"): 1,
    }
