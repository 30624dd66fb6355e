import hashlib

import pytest

from martsmith.operators import keys
from martsmith.operators.ranges import (
    compute_equal_width_split_points,
    build_range_predicates,
)
from martsmith.staging.extracts import compute_key_ranges
from tests.support import make_df, to_row_multiset


@pytest.mark.parametrize("partitions", [1, 7])
def test_dense_keys_follow_sort_order_regardless_of_partitioning(
    spark, as_if_large, partitions
):
    names = [
        None,
        "",
        "A",
        "a",
        "é",
        "～",
        "😀",
        *(f"n{number:03d}" for number in range(100)),
    ]
    df = make_df(
        spark, "name string", [(name,) for name in reversed(names)]
    ).repartition(partitions)
    sorted_names = [None, *sorted(names[1:])]
    assert sorted(keys.with_dense_key(df, "key", ["name"]).collect()) == list(
        enumerate(sorted_names, 1)
    )


def test_dense_keys_handle_empty_input(spark):
    assert (
        keys.with_dense_key(
            make_df(spark, "name string", []), "key", ["name"]
        ).collect()
        == []
    )


def test_sequential_keys_continue_from_offset_without_gaps(spark):
    keyed_df, max_key = keys.with_sequential_keys(
        spark.range(50, numPartitions=7).where("id % 10 > 1"), "key", above=2**40
    )
    assert (
        sorted(row.key for row in keyed_df.collect())
        == list(range(2**40 + 1, 2**40 + 41))
        and max_key == 2**40 + 40
    )


def test_stable_keys_are_reproducible_outside_spark_and_distinguish_similar_values(
    spark,
):
    members = [("C1", "23"), ("C12", "3"), ("é", ""), ("é", None), (None, "é")]
    keyed_df = keys.with_stable_key(
        make_df(spark, "a string, b string", members), "key", ["a", "b"]
    )
    key_by_member = {(row.a, row.b): row.key for row in keyed_df.collect()}
    assert len(set(key_by_member.values())) == len(members)
    assert key_by_member["C1", "23"] == int(
        hashlib.md5(b"2:C12:23").hexdigest()[:15], 16
    )
    assert key_by_member["é", ""] == int(
        hashlib.md5("2:é0:".encode()).hexdigest()[:15], 16
    )


def test_stable_key_collision_raises_error(spark):
    with pytest.raises(ValueError, match="2 members share"):
        keys.with_stable_key(
            make_df(spark, "a string, b int", [("x", 1), ("x", 2)]), "key", ["a"]
        )


def test_dimension_lookup_assigns_min_or_unknown_key_without_duplicating_facts(spark):
    dimension_df = make_df(
        spark, "key long, member string", [(5, "a"), (3, "a"), (4, "b")]
    )
    fact_df = make_df(spark, "buyer string", [("a",), ("a",), ("b",), ("A",), (None,)])
    keyed_df = keys.with_dimension_key(
        fact_df,
        keys.get_min_key_per_member(dimension_df, "member", "key"),
        "buyer",
        "known",
    )
    assert to_row_multiset(keyed_df) == {
        ("a", True, 3): 2,
        ("b", True, 4): 1,
        ("A", False, -1): 1,
        (None, False, -1): 1,
    }


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [5],
        [-(2**63), -1, 0, 2**63 - 2, 2**63 - 1],
        list(range(17)),
        [2**62 + n for n in range(30_000)] + list(range(-40_000, 0, 2)),
    ],
    ids=["none", "one", "extremes", "seventeen", "two dense runs far apart"],
)
def test_key_ranges_cover_all_ids_and_are_balanced(spark, ids):
    ranges = sorted(
        compute_key_ranges(
            make_df(spark, "id long", [(n,) for n in ids]).repartition(3), "id", 16
        ).collect()
    )
    assert [row.range_no for row in ranges] == list(range(1, min(len(ids), 16) + 1))
    remaining_ids = sorted(ids)
    for row in ranges:
        assert (
            abs(row.row_count - len(ids) / len(ranges))
            <= 0.05 * len(ids) / len(ranges) + 1
        )
        assert (row.first_id, row.last_id) == (
            remaining_ids[0],
            remaining_ids[row.row_count - 1],
        )
        remaining_ids = remaining_ids[row.row_count :]
    assert not remaining_ids


@pytest.mark.parametrize("bounds", [(1, 100), (7, 7), (-(2**63), 2**63 - 1)])
def test_every_row_matches_exactly_one_range_predicate(spark, bounds):
    ids_df = make_df(
        spark,
        "id long",
        [(n,) for n in (None, -(2**63), 0, 1, 7, 25, 26, 100, 101, 2**63 - 1)],
    )
    match_count_expr = " + ".join(
        f"if({predicate}, 1, 0)"
        for predicate in build_range_predicates(
            "id", compute_equal_width_split_points(*bounds, 4)
        )
    )
    assert to_row_multiset(ids_df.selectExpr(match_count_expr)) == {(1,): 10}
