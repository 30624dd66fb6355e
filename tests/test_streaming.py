"""Test that streaming jobs match a single batch over all rows, regardless of arrival order or failure point."""

import os
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from martsmith.definitions import load_definition, expand_definitions
from martsmith.feeds import WALK_IN_CONSUMER, read_table
from martsmith.incremental.dimension import build_dimension
from martsmith.storage import files
from martsmith.storage.snapshots import StagingArea
from martsmith.storage.tables import StoredTable
from martsmith.streaming.accounts import AccountDescriptions
from martsmith.streaming.dimensional import RegistrationDimension, TransactionFact
from martsmith.streaming.job import StreamJob, read_landing_stream
from martsmith.streaming.receipts import ReceiptStaging, ReceiptTotals
from martsmith.streaming.trade import ConsumerVisits, HourlyRevenue
from tests import odd_rows
from tests.support import make_arrow_table, make_df, to_row_multiset, run_sql

TRANSACTIONS = odd_rows.tables()["transaction_sync"]


def write_landing_file(job: StreamJob, rows: list[dict]) -> None:
    """Atomically add a file to the job's only source, with a later modification time than all previous files."""
    source_dir = Path(job.folder, job.reads[0])
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    pq.write_table(make_arrow_table(job.reads[0], rows), source_dir / ".upload")
    os.utime(source_dir / ".upload", (file_index + 1, file_index + 1))
    (source_dir / ".upload").rename(source_dir / f"{file_index}.parquet")


@pytest.fixture
def run_shuffled(spark, odd_data, monkeypatch):
    """Run a job on three randomly ordered chunks of input. The second run fails right after its first table commit."""

    def fail_after(func):
        def wrapper(*args, **kwargs) -> None:
            func(*args, **kwargs)
            raise ConnectionError("stopped")

        return wrapper

    def run(job: StreamJob) -> None:
        for chunk in range(3):
            for name in job.reads:
                arrow_table = pq.read_table(f"{odd_data}/{name}.parquet")
                shuffled_indices = random.Random(4).sample(
                    range(len(arrow_table)), len(arrow_table)
                )
                Path(job.folder, name).mkdir(exist_ok=True)
                pq.write_table(
                    arrow_table.take(shuffled_indices[chunk::3]),
                    Path(job.folder, name, f"{chunk}.parquet"),
                )
            streams = job.landed_in(job.folder)
            if chunk == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(files, "write_record", fail_after(files.write_record))
                    patch.setattr(StagingArea, "append", fail_after(StagingArea.append))
                    job.catch_up(*streams)
            else:
                job.catch_up(*streams)

    return run


def test_each_receipt_line_is_staged_exactly_once(
    spark, odd_data, tmp_path, run_shuffled
):
    job = ReceiptStaging(spark, str(tmp_path))
    run_shuffled(job)
    expected = run_sql(
        odd_data, "SELECT DISTINCT * EXCLUDE (file_date), file_date FROM receipt_deltas"
    )
    assert (
        to_row_multiset(job.result())
        == to_row_multiset(spark.read.parquet(f"{tmp_path}/staging/OL"))
        == to_row_multiset(expected)
    )
    latest_date = job.result().agg({"ins_dt": "max"}).first()[0]
    latest_snapshot_df = StagingArea(spark, f"{tmp_path}/staging").read("OL")
    assert to_row_multiset(latest_snapshot_df) == to_row_multiset(
        job.result().where(f"ins_dt = '{latest_date}'")
    )


def test_receipt_totals_retract_corrected_and_voided_receipts(
    spark, odd_data, tmp_path, run_shuffled
):
    job = ReceiptTotals(spark, str(tmp_path))
    run_shuffled(job)
    totals_sql = """
        SELECT store_code, receipt_date, count(*), coalesce(sum(amount), 0)
        FROM {{receipt_delta_merge}} GROUP BY ALL"""
    assert to_row_multiset(job.result()) == to_row_multiset(
        run_sql(odd_data, expand_definitions(totals_sql))
    )


def test_dimension_adds_members_from_both_input_streams(
    spark, odd_data, tmp_path, run_shuffled
):
    job = RegistrationDimension(spark, str(tmp_path))
    run_shuffled(job)
    members_sql = """
        WITH registrations AS (FROM registration_updates)
        SELECT DISTINCT * FROM {{registrations_with_addresses}}"""
    assert to_row_multiset(job.result().drop("regis_key")) == to_row_multiset(
        run_sql(odd_data, expand_definitions(members_sql))
    )
    assert set(to_row_multiset(job.result().select("regis_key")).values()) == {1}
    incompatible_job = RegistrationDimension(
        spark, str(tmp_path), shared_accounts=["C1"]
    )
    with pytest.raises(ValueError, match="is divided as"):
        incompatible_job.catch_up(*incompatible_job.landed_in(job.folder))


def test_each_transaction_is_appended_exactly_once_with_surrogate_key(
    spark, odd_data, tmp_path, run_shuffled
):
    dimension = StoredTable(spark, f"{tmp_path}/dimension")
    feeds = (
        read_table(spark, odd_data, name)
        for name in ("registration_extract", "address_docs")
    )
    build_dimension(dimension, *feeds)
    job = TransactionFact(spark, str(tmp_path), dimension)
    run_shuffled(job)
    min_key_by_consumer = dict(
        dimension.read().groupBy("cnsm_id").min("regis_key").collect()
    )
    assert to_row_multiset(job.result().select("app_transaction_id", "regis_key")) == {
        (row["app_transaction_id"], min_key_by_consumer.get(row["cust_id"], -1)): 1
        for row in TRANSACTIONS
    }


def test_fact_uses_late_arriving_members_without_updating_existing_rows(
    spark, tmp_path
):
    dimension = StoredTable(spark, f"{tmp_path}/dimension")
    job = TransactionFact(spark, str(tmp_path), dimension)
    for batch_id, member in enumerate([("other", 1), ("late", 2)]):
        dimension.append(make_df(spark, "cnsm_id string, regis_key bigint", [member]))
        sale_df = make_df(
            spark,
            "transaction_sync",
            [{"app_transaction_id": batch_id, "cust_id": "late"}],
        )
        job.apply(job.prepare(sale_df), batch_id)
    assert to_row_multiset(job.result().select("app_transaction_id", "regis_key")) == {
        (0, -1): 1,
        (1, 2): 1,
    }


def test_hourly_revenue_quarantines_late_and_null_timestamp_rows(
    spark, tmp_path, run_shuffled
):
    job = HourlyRevenue(spark, str(tmp_path))
    run_shuffled(job)
    hourly_totals = defaultdict(lambda: [0, 0, 0])
    quarantined = Counter()
    for row in TRANSACTIONS:
        if row["create_time"] is None:
            quarantined[row["app_transaction_id"], "no_time"] += 1
            continue
        totals = hourly_totals[
            row["create_time"].replace(minute=0, second=0, microsecond=0),
            row["channel"],
        ]
        if row["sync_time"] - row["create_time"] > timedelta(hours=24):
            quarantined[row["app_transaction_id"], "late"] += 1
            totals[2] += 1
        else:
            totals[0], totals[1] = totals[0] + 1, totals[1] + (row["amount"] or 0)
    assert to_row_multiset(job.result()) == {
        (*group_key, *totals): 1 for group_key, totals in hourly_totals.items()
    }
    assert (
        to_row_multiset(
            job.table("diverted").read().select("app_transaction_id", "reason")
        )
        == quarantined
    )


def test_visits_match_reference_sessionization(spark, tmp_path, run_shuffled):
    job = ConsumerVisits(spark, str(tmp_path))
    run_shuffled(job)
    valid_rows = [
        row
        for row in TRANSACTIONS
        if row["cust_id"] is not None and row["create_time"] is not None
    ]
    visits: list[tuple] = []
    for consumer, event_time, amount in sorted(
        (row["cust_id"], row["create_time"], row["amount"] or 0) for row in valid_rows
    ):
        if (
            visits
            and visits[-1][0] == consumer
            and event_time - visits[-1][2] <= timedelta(minutes=30)
        ):
            _, start, _, count, total_amount = visits.pop()
            visits.append(
                (consumer, start, event_time, count + 1, total_amount + amount)
            )
        else:
            visits.append((consumer, event_time, event_time, 1, amount))
    assert to_row_multiset(job.result()) == dict.fromkeys(visits, 1)


def test_late_event_merges_two_visits(spark, tmp_path):
    def make_timestamp(offset_minutes: int) -> datetime:
        return datetime(2023, 3, 12, 1, 45) + timedelta(minutes=offset_minutes)

    job = ConsumerVisits(spark, str(tmp_path))
    for minutes in [[0, 60, 91], [], [30]]:
        write_landing_file(
            job,
            [
                {
                    "cust_id": "a",
                    "create_time": make_timestamp(minute),
                    "amount": Decimal(1),
                }
                for minute in minutes
            ],
        )
    job.catch_up(*job.landed_in(job.folder, max_files_per_batch=1))
    assert to_row_multiset(job.result()) == {
        ("a", make_timestamp(0), make_timestamp(60), 3, 3): 1,
        ("a", make_timestamp(91), make_timestamp(91), 1, 1): 1,
    }
    assert to_row_multiset(
        job.visits_of(make_df(spark, "cust_id string", [("a",), ("b",)]))
    ) == to_row_multiset(job.result())


def test_running_job_applies_only_newer_receipt_lines(spark, tmp_path):
    def write_receipt_lines(*lines: tuple[int, str, str]) -> None:
        receipt = {
            "receipt_id": "R",
            "file_date": date(2024, 1, 1),
            "file_name": "f",
            "amount": "5",
        }
        write_landing_file(
            job,
            [
                receipt | dict(zip(["line_no", "store_code", "change_type"], line))
                for line in lines
            ],
        )

    job = ReceiptTotals(spark, str(tmp_path), state_partitions=1)
    write_receipt_lines((5, "S1", "NEW"))
    job.catch_up(*job.landed_in(job.folder))
    query = job.start(*job.landed_in(job.folder), every="0 seconds")
    steps = [
        ([(1, "S0", "NEW")], "S1"),
        ([(6, "S2", "FIX"), (7, "S3", "FIX"), (8, "S4", "FIX")], "S4"),
        ([(9, "S4", "VOID")], None),
        ([(10, "S5", "FIX"), (9, "S4", "VOID")], "S5"),
    ]
    try:
        for lines, expected_store in steps:
            write_receipt_lines(*lines)
            query.processAllAvailable()
            assert to_row_multiset(job.result()) == (
                {(expected_store, None, 1, 5): 1} if expected_store else {}
            )
    finally:
        query.stop()


def test_stateful_job_rejects_streams_from_caller_session_and_preserves_its_config(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    job = AccountDescriptions(spark, str(tmp_path))
    with pytest.raises(ValueError, match="state store"):
        job.start(read_landing_stream(spark, str(tmp_path), "account_activity"))
    assert spark.conf.getAll == original_conf


def test_account_descriptions_accumulate(spark, odd_data, tmp_path, run_shuffled):
    job = AccountDescriptions(spark, str(tmp_path))
    run_shuffled(job)
    summary = run_sql(odd_data, load_definition("account_array_summary")).drop(
        ["unique_transaction_descriptions"]
    )
    assert to_row_multiset(job.result().drop("first_movie_on")) == to_row_multiset(
        summary
    )
    first_movie_sql = """
        SELECT account_number, min(posted_on) FILTER (description = 'Movies')
        FROM account_activity GROUP BY 1"""
    assert to_row_multiset(
        job.result().select("account_number", "first_movie_on")
    ) == to_row_multiset(run_sql(odd_data, first_movie_sql))


def test_shared_account_join_matches_all_addresses_across_partitions(spark, tmp_path):
    job = RegistrationDimension(spark, str(tmp_path), state_partitions=4)
    registrations = [
        {"regis_cnsm_id": WALK_IN_CONSUMER, "regis_id": str(i)} for i in range(400)
    ]
    addresses = [
        {"consumer_id": WALK_IN_CONSUMER, "address": {"city": city}} for city in "AB"
    ]
    for table, rows in zip(job.reads, (registrations, addresses)):
        make_df(spark, table, rows).write.parquet(f"{job.folder}/{table}")
    job.catch_up(*job.landed_in(job.folder))
    rows_per_task = to_row_multiset(job.result().select(input_file_name()))
    assert rows_per_task.total() == 800 and max(rows_per_task.values()) < 320
