"""Evaluate models on held-out data and against simple baselines."""

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from martsmith.feeds import LOAD_DATE, read_table
from martsmith.identity.persons import link_duplicate_consumers
from martsmith.learning import segments
from martsmith.learning.repeat_purchases import predict_repeat_purchases
from martsmith.learning.store_volumes import (
    detect_load_volume_anomalies,
    forecast_store_volumes,
)
from martsmith.storage.tables import StoredTable
from tests.support import make_df, to_row_multiset, run_sql, sample_data, write_tables


@pytest.fixture(scope="module")
def data_without_the_future(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("past")
    transactions = pq.read_table(f"{sample_data('sf0.01')}/transaction_sync.parquet")
    before_cutoff = transactions.filter(
        pc.field("create_time") < pd.Timestamp("2024-01-01")
    )
    pq.write_table(before_cutoff, data_dir / "transaction_sync.parquet")
    return str(data_dir)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def reference_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(20):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(40):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_segments_are_near_optimal_and_reproducible_from_saved_model(spark, tmp_path):
    data_dir = sample_data("sf0.01")
    segments_df = segments.consumer_segments(spark, data_dir, str(tmp_path))
    pdf = segments_df.toPandas()
    mean_amount = pdf.amount_total.astype(float) / pdf.purchase_count
    points = np.log(
        np.column_stack([pdf.purchase_count, mean_amount, pdf.recency_days])
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = squared_distances(
        points, np.array([points[pdf.segment == n].mean(axis=0) for n in range(4)])
    )
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.97
    assert distances[
        np.arange(len(pdf)), pdf.segment
    ].sum() <= 1.05 * reference_kmeans_cost(points)

    rfm_df = segments.compute_rfm_features(
        read_table(spark, data_dir, "transaction_sync"), LOAD_DATE
    )
    model_df = StoredTable(spark, f"{tmp_path}/consumer_segments").read()
    assert to_row_multiset(
        segments.assign_segments(rfm_df, model_df)
    ) == to_row_multiset(segments_df)


def test_two_tight_clusters_yield_four_near_optimal_segments(spark):
    rows = [
        (f"c{n}", 1 + n % 2, (10_000 + n) * (1 + n % 2 * 99), 1 + n % 2)
        for n in range(300)
    ]
    rfm_df = make_df(
        spark,
        "cust_id string, purchase_count long, amount_total long, recency_days int",
        rows,
    )
    pdf = segments.assign_segments(rfm_df, segments.fit_segments(rfm_df)).toPandas()
    mean_amount = pdf.amount_total / pdf.purchase_count
    points = np.log(
        np.column_stack([pdf.purchase_count, mean_amount, pdf.recency_days])
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = [points[pdf.segment == segment] for segment in range(4)]
    assert all(len(cluster) for cluster in clusters)
    assert sum(
        len(cluster) * cluster.var(axis=0).sum() for cluster in clusters
    ) <= 1.1 * reference_kmeans_cost(points)


@pytest.mark.parametrize("consumers", [0, 1, 3])
def test_segmentation_handles_fewer_consumers_than_segments(spark, consumers):
    rows = [(f"c{n}", 2, 10, 1 + n // 2) for n in range(consumers)]
    rfm_df = make_df(
        spark,
        "cust_id string, purchase_count long, amount_total long, recency_days int",
        rows,
    )
    segments_df = segments.assign_segments(rfm_df, segments.fit_segments(rfm_df))
    assert [row.segment for row in segments_df.orderBy("cust_id").collect()] == [
        0,
        0,
        1,
    ][:consumers]


def test_repeat_purchase_scores_beat_baselines_without_data_leakage(
    spark, data_without_the_future
):
    data_dir = sample_data("sf0.01")
    pdf = (
        predict_repeat_purchases(spark, data_dir)
        .toPandas()
        .set_index("cust_id")
        .sort_index()
    )
    expected = run_sql(
        data_dir,
        """SELECT cust_id,
                  DATE '2024-01-01' - max(create_time::DATE) FILTER (create_time < '2024-01-01') AS recency_days,
                  bool_or(create_time >= '2024-01-01' AND create_time < '2024-02-01')
           FROM transaction_sync WHERE cust_id IS NOT NULL AND amount > 0 GROUP BY 1 HAVING recency_days IS NOT NULL""",
    )
    assert set(pdf[["recency_days", "bought"]].itertuples(name=None)) == set(
        to_row_multiset(expected)
    )
    assert area_under_curve(pdf.score, pdf.bought) > area_under_curve(
        -pdf.recency_days, pdf.bought
    )
    assert ((pdf.score - pdf.bought) ** 2).mean() < pdf.bought.var(ddof=0)

    cutoff_pdf = (
        predict_repeat_purchases(spark, data_without_the_future)
        .toPandas()
        .set_index("cust_id")
        .sort_index()
    )
    assert np.allclose(cutoff_pdf.score, pdf.score, atol=1e-9)


def test_repeat_purchase_scores_stay_in_range_with_little_training_data(
    spark, odd_data
):
    assert all(
        0 <= row.score <= 1
        for row in predict_repeat_purchases(spark, odd_data).collect()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, scale):
    daily_volumes = run_sql(
        sample_data(scale),
        """SELECT store_code, create_time::DATE, count(*) FROM transaction_sync
           WHERE store_code IS NOT NULL AND create_time IS NOT NULL AND amount > 0 GROUP BY ALL""",
    )
    counts = {row[:2]: row[2] for row in to_row_multiset(daily_volumes)}
    rows = forecast_store_volumes(spark, sample_data(scale)).collect()
    stores = {store for store, day in counts if day < date(2024, 1, 1)}
    assert sorted(row[:2] for row in rows) == sorted(
        (s, date(2024, 1, n)) for s in stores for n in range(1, 29)
    )
    assert all(
        row.actual_count == counts.get(row[:2], 0) and row.forecast_count >= 0
        for row in rows
    )

    def predict_seasonal_naive(row) -> int:
        return counts.get(
            (
                row.store_code,
                date(2023, 12, 25) + timedelta(days=row.txn_date.weekday()),
            ),
            0,
        )

    squared_error = sum((row.forecast_count - row.actual_count) ** 2 for row in rows)
    assert squared_error <= 0.7 * sum(
        (predict_seasonal_naive(row) - row.actual_count) ** 2 for row in rows
    )


def test_forecast_has_no_data_leakage(spark, data_without_the_future):
    full_df, cutoff_df = (
        forecast_store_volumes(spark, path)
        for path in (sample_data("sf0.01"), data_without_the_future)
    )
    assert to_row_multiset(full_df.drop("actual_count")) == to_row_multiset(
        cutoff_df.drop("actual_count")
    )


def test_volume_alerts_flag_only_missing_and_duplicated_loads(spark, tmp_path):
    rng, rows = random.Random(5), []
    volume_multipliers = {("big", date(2024, 1, 9)): 0, ("big", date(2024, 1, 20)): 2}
    for day in (date(2023, 10, 2) + timedelta(days=n) for n in range(119)):
        for store, visitors in {"big": 400, "tiny": 4}.items():
            buyers = sum(
                rng.random() < (0.4 if day.weekday() == 5 else 0.25)
                for _ in range(visitors)
            )
            purchase = {
                "store_code": store,
                "create_time": datetime(*day.timetuple()[:3]),
                "amount": Decimal(1),
            }
            rows += [purchase] * buyers * volume_multipliers.get((store, day), 1)
    rows += [
        {"store_code": "big"},
        {"create_time": datetime(2024, 1, 9), "amount": Decimal(1)},
    ]

    alerts_df = detect_load_volume_anomalies(
        spark, write_tables(tmp_path, transaction_sync=rows)
    ).where("status <> 'usual'")
    assert to_row_multiset(alerts_df.select("store_code", "txn_date", "status")) == {
        ("big", date(2024, 1, 9), "low"): 1,
        ("big", date(2024, 1, 20), "high"): 1,
    }


def test_linkage_matches_duplicate_registrations_but_not_relatives_or_placeholders(
    spark, tmp_path
):
    """All people and addresses in this test are synthetic."""
    rng = random.Random(11)
    registrations = []
    documents = []
    person_by_consumer = {}

    def register(
        consumer: str, person: int, loyalty_id: str, street: str, dob: str
    ) -> None:
        person_by_consumer[consumer] = person
        registrations.append(
            {
                "regis_cnsm_id": consumer,
                "regis_id": str(len(registrations)),
                "regis_lty_id": loyalty_id,
                "child_dob": dob,
            }
        )
        documents.append(
            {
                "_id": consumer,
                "consumer_id": consumer,
                "address": {"street": street, "postcode": "Z1"},
            }
        )

    for person in range(1500):
        dob = date(2015, 1, 1) + timedelta(days=rng.randrange(3000))
        household = person // 2 if person < 400 else person
        loyalty_id, street = f"L{household}", f"{household} Elm St"
        if person >= 1000:
            register(f"C{person}", person, "LSTORE", street, "1900-01-01")
            continue
        register(f"C{person}", person, loyalty_id, street, dob.isoformat())
        if person % 20 == 0:
            register(
                f"D{person}",
                person,
                loyalty_id.lower(),
                f"{person} New Rd",
                dob.strftime("%d/%m/%Y"),
            )
        elif person % 20 == 1:
            register(
                f"D{person}", person, f"M{person}", street.upper(), dob.isoformat()
            )
        elif person % 20 == 2:
            register(f" c{person}\xa0", person, None, None, None)
        elif person % 20 == 3:
            register(
                f"D{person}",
                person,
                None,
                street.replace("Elm", "Eml"),
                dob.strftime("%Y%m%d"),
            )

    data_dir = write_tables(
        tmp_path, registration_extract=registrations, address_docs=documents
    )
    rows = link_duplicate_consumers(spark, data_dir).collect()
    assert sorted(row.cnsm_id for row in rows) == sorted(person_by_consumer)
    assert {row.cnsm_id: row.member_id for row in rows} == {
        consumer: f"C{person}" for consumer, person in person_by_consumer.items()
    }
    assert len({row.member_key for row in rows}) == 1500
    assert {row.linked_by for row in rows if row.cnsm_id[0] == "D"} == {"clues"}


def test_linkage_precision_and_recall_on_noisy_duplicates(spark, tmp_path):
    """Synthetic duplicates have a new consumer ID and may have a new loyalty ID, no registration ID or a street typo."""
    rng = random.Random(5)
    data_dir = sample_data("sf0.1")
    registrations, documents = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("registration_extract", "address_docs")
    )
    ids_with_address = {row["consumer_id"] for row in documents}
    valid_ids = {
        row["regis_cnsm_id"]
        for row in registrations
        if re.fullmatch(r"C0*[1-9]\d*", row["regis_cnsm_id"] or "")
    }
    sampled_ids = rng.sample(sorted(valid_ids & ids_with_address), 600)
    noise = {
        consumer: rng.choice(["card", "number", "street"]) for consumer in sampled_ids
    }
    for row in [row for row in registrations if row["regis_cnsm_id"] in noise]:
        consumer = row["regis_cnsm_id"]
        overrides = {
            "card": {"regis_lty_id": f"M{consumer}"},
            "number": {"regis_id": None},
        }.get(noise[consumer], {})
        registrations.append(row | overrides | {"regis_cnsm_id": f"D{consumer}"})
    for row in [
        row for row in documents if row["consumer_id"] in noise and row["address"]
    ]:
        street = row["address"]["street"]
        street = (
            street[:-1] if street and noise[row["consumer_id"]] == "street" else street
        )
        doc_overrides = {
            "_id": f"D{row['_id']}",
            "consumer_id": f"D{row['consumer_id']}",
        }
        doc_overrides["address"] = row["address"] | {"street": street}
        documents.append(row | doc_overrides)

    augmented_dir = write_tables(
        tmp_path, registration_extract=registrations, address_docs=documents
    )
    rows = link_duplicate_consumers(spark, augmented_dir).collect()
    linked = [row for row in rows if row.linked_by == "clues"]
    true_positives = [row for row in linked if row.cnsm_id == f"D{row.member_id}"]
    assert len(true_positives) >= 0.98 * len(linked) and len(
        true_positives
    ) >= 0.85 * len(noise)
