"""Test that estimates match the exact results within their documented error bounds."""

import itertools

import pytest

from martsmith.definitions import load_definition
from martsmith.feeds import CONSUMER_FEEDS, read_table
from martsmith.quality import consumer_ids
from martsmith.reports import estimates
from tests.support import to_row_multiset, run_sql, sample_data, write_tables


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_data) -> str:
    return odd_data if request.param == "odd" else sample_data("sf0.1")


def rows_per_consumer(data_dir: str) -> dict[str, dict]:
    rows = run_sql(data_dir, load_definition("rows_per_consumer")).to_pylist()
    return {
        feed: {
            row["consumer_id"]: count
            for row in rows
            if (count := row[f"{feed.lower()}_rows"])
        }
        for feed in CONSUMER_FEEDS
    }


def test_approx_distinct_consumers_are_within_tolerance(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT store_code, CAST(date_trunc('month', create_time) AS DATE) AS month, count(*), count(DISTINCT cust_id)
           FROM transaction_sync WHERE cust_id IS NOT NULL AND store_code IS NOT NULL AND create_time IS NOT NULL
           GROUP BY CUBE (store_code, month)""",
    )
    expected = {row[:3]: row[3] for row in to_row_multiset(exact_counts)}
    actual = {
        row[:3]: row[3]
        for row in to_row_multiset(estimates.approx_active_consumers(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[group] - count) <= max(0.05 * count, 2)
        for group, count in expected.items()
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = run_sql(
        data_dir,
        """SELECT channel, CAST(date_trunc('month', create_time) AS DATE), list(amount ORDER BY amount)
           FROM transaction_sync WHERE amount IS NOT NULL GROUP BY ALL""",
    )
    amounts_by_group = {row[:2]: row[2] for row in to_row_multiset(groups)}
    for channel, month, count, *quantiles in to_row_multiset(
        estimates.approx_amount_quantiles(spark, data_dir)
    ):
        sorted_amounts = amounts_by_group.pop((channel, month))
        assert count == len(sorted_amounts) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, amount in enumerate(sorted_amounts, 1)
                if amount == quantile
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )
    assert not amounts_by_group


def test_detects_hot_keys_within_tolerance(spark, data_dir):
    actual = to_row_multiset(consumer_ids.hot_join_keys(spark, data_dir))
    for feed, counts in rows_per_consumer(data_dir).items():
        total_rows = sum(counts.values())
        reported = {
            row[1]: row[3] for row in actual if row[0] == feed and row[2] == total_rows
        }
        assert {
            key for key, count in counts.items() if count >= 0.005 * total_rows
        } <= reported.keys()
        assert all(
            counts[key] >= 0.0025 * total_rows >= abs(counts[key] - estimate)
            for key, estimate in reported.items()
        )


def test_overlap_estimates_are_exact_for_small_feeds(spark, data_dir):
    ids = {
        feed: counts.keys() - {None}
        for feed, counts in rows_per_consumer(data_dir).items()
    }
    pairs = itertools.combinations(sorted(ids), 2)
    expected = {
        (a, b, len(ids[a]), len(ids[b]), len(ids[a] & ids[b])): 1 for a, b in pairs
    }
    assert (
        to_row_multiset(consumer_ids.feed_overlap_estimate(spark, data_dir)) == expected
    )


def test_overlap_estimates_beyond_sketch_capacity(spark):
    id_ranges = {"A": (0, 900_000), "B": (600_000, 1_200_000), "NONE": (0, 0)}
    feeds = {
        feed: spark.range(*bounds).selectExpr("string(id) AS consumer_id")
        for feed, bounds in id_ranges.items()
    }
    actual = {
        row[:2]: row[2:]
        for row in to_row_multiset(
            consumer_ids.estimate_overlaps(
                consumer_ids.build_id_sketches(feeds), list(feeds)
            )
        )
    }
    assert actual["A", "B"] == pytest.approx((900_000, 600_000, 300_000), rel=0.03)
    assert actual["A", "NONE"] == (actual["A", "B"][0], 0, 0)


def test_sample_contains_all_rows_for_five_percent_of_consumers(spark, tmp_path):
    data_dir = sample_data("sf0.01")
    sample = to_row_multiset(
        consumer_ids.consistent_consumer_sample(spark, data_dir, str(tmp_path))
    )
    population = to_row_multiset(
        run_sql(data_dir, load_definition("rows_per_consumer"))
    )
    assert (
        sample <= population
        and abs(len(sample) - 0.05 * len(population)) <= len(population) ** 0.5
    )
    sampled_ids = [row[0] for row in sample]
    source_df, sampled_df = (
        read_table(spark, directory, "transaction_sync")
        for directory in (data_dir, str(tmp_path))
    )
    assert to_row_multiset(sampled_df) == to_row_multiset(
        source_df.where(source_df.cust_id.isin(sampled_ids))
    )


def test_empty_feeds_have_no_hot_keys_or_overlap(spark, tmp_path):
    data_dir = write_tables(tmp_path, receipt_deltas=[{"cust_id": "a"}])
    assert to_row_multiset(consumer_ids.hot_join_keys(spark, data_dir)) == {
        ("OL", "a", 1, 1): 1
    }
    assert to_row_multiset(
        consumer_ids.feed_overlap_estimate(spark, data_dir).select("shared_consumers")
    ) == {(0,): 6}
