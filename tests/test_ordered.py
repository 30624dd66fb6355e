import random

import pytest

from martsmith.operators.ordered import (
    PARTITION_ID_COLUMN,
    PrecedingLastValue,
    OrderedGroups,
    PrecedingSum,
)
from tests.support import make_df, to_row_multiset

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_sparse_rows() -> list[tuple]:
    """Generate rows with mostly null values, so non-null values must carry forward across entire partitions."""
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None] * 3 + [f"g{n}" for n in range(3)]
    return [
        (
            rng.choice(groups) if position % 9 else f"own{position}",
            position,
            position if rng.random() < 0.04 else None,
        )
        for position in rng.sample(range(300), 300)
    ]


@pytest.mark.parametrize("by", [["grp"], []])
def test_running_aggregates_match_sequential_reference(spark, by):
    rows = make_sparse_rows()
    expected, last_values, totals = set(), {}, {}
    for group, position, value in sorted(rows, key=lambda row: row[1]):
        key = group if by else None
        expected.add((group, position, value, last_values.get(key), totals.get(key, 0)))
        if value is not None:
            last_values[key], totals[key] = value, totals.get(key, 0) + value

    groups = OrderedGroups.of(
        make_df(spark, "grp string, place int, value int", rows), by, ["place"]
    )
    result_df = (
        groups.add(last=PrecedingLastValue("value"))
        .add(total=PrecedingSum("value"))
        .rows()
    )
    assert to_row_multiset(result_df) == dict.fromkeys(expected, 1)


def test_skewed_group_is_split_across_partitions(spark):
    groups = OrderedGroups.of(
        make_df(spark, "grp string, place int, value int", make_sparse_rows()),
        ["grp"],
        ["place"],
    )
    assert (
        groups.sliced.where("grp = 'hot'")
        .select(PARTITION_ID_COLUMN)
        .distinct()
        .count()
        > 1
    )
    assert groups.whole.where("grp = 'hot'").isEmpty()
