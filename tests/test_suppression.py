"""Test consumer erasure in incremental and streaming tables. All consumer data is synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martsmith.__main__ import main
from martsmith.feeds import read_table
from martsmith.incremental.mart import IncrementalMart, sales
from martsmith.storage import files
from martsmith.storage.suppression import (
    ErasableTable,
    Erased,
    ErasureRule,
    SuppressionList,
)
from martsmith.storage.tables import StoredTable
from martsmith.streaming.dimensional import RegistrationDimension, TransactionFact
from martsmith.streaming.receipts import ReceiptStaging
from martsmith.streaming.trade import ConsumerVisits, HourlyRevenue
from tests.support import (
    make_arrow_table,
    make_df,
    to_row_multiset,
    settings,
    write_tables,
)

NOON = datetime(2023, 5, 1, 12)
SALES = "id int, who string, amount int"


@pytest.fixture
def suppressed(spark, tmp_path) -> SuppressionList:
    return SuppressionList.of(spark, f"{tmp_path}/staging")


@pytest.fixture
def table(spark, tmp_path, suppressed) -> ErasableTable:
    rule = ErasureRule(column="who", keep_rows=True)
    return ErasableTable(spark, f"{tmp_path}/sales", suppressed=suppressed, rule=rule)


def forget(suppressed: SuppressionList, *consumer_ids: str | None) -> None:
    suppressed.add(make_df(suppressed.spark, "id string", list(zip(consumer_ids))))


def contains_erased_consumer(root_dir: str, stale_dirs: list[str]) -> bool:
    paths = [
        path
        for path in Path(root_dir).rglob("*.parquet")
        if not str(path).startswith(tuple(stale_dirs))
    ]
    assert paths
    return any(
        "LEAVER" in str(pq.ParquetFile(path).read().to_pylist()).upper()
        for path in paths
    )


def write_landing_file(landing_dir: Path, table_name: str, rows: list[dict]) -> None:
    source_dir = landing_dir / table_name
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), source_dir / ".upload")
    (source_dir / ".upload").rename(
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
    )


def make_purchases(first_id: int) -> list[dict]:
    late_purchase = {"create_time": NOON, "sync_time": NOON.replace(day=9), "amount": 5}
    return [
        late_purchase | {"app_transaction_id": txn_id, "cust_id": consumer_id}
        for txn_id, consumer_id in enumerate(["LEAVER", "STAYER"], first_id)
    ]


def test_merge_on_erased_consumer_key_does_not_duplicate_or_drop_sales(
    spark, suppressed, table, as_if_large
):
    table.merge(
        make_df(spark, SALES, [(1, "LEAVER", 5), (2, "STAYER", 7), (3, None, 9)]),
        ["who"],
        marks={"own": 1},
    )
    forget(suppressed, " leaver")
    table.merge(make_df(spark, SALES, [(1, "LEAVER", 6)]), ["who"], batch=4)
    table.merge(make_df(spark, SALES, [(4, "Leaver", 1)]), ["who"], batch=5)
    assert to_row_multiset(table.read()) == {
        (1, None, 6): 1,
        (2, "STAYER", 7): 1,
        (3, None, 9): 1,
        (4, None, 1): 1,
    }
    assert (
        table.marks()["own"] == 1
        and table.holds_batch(5)
        and not contains_erased_consumer(table.path, table.unused_folders())
    )


def test_erasure_purges_superseded_rows_and_can_be_retried_after_failure(
    spark, suppressed, table, monkeypatch
):
    def fail_write(*args, **kwargs) -> None:
        raise ConnectionError("stopped")

    for batch_id, consumer_id in enumerate(["LEAVER", "STAYER"]):
        table.merge(
            make_df(spark, SALES, [(1, consumer_id, 5)]), ["id"], batch=batch_id
        )
    forget(suppressed, "LEAVER")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_record", fail_write)
        table.erase()
    assert contains_erased_consumer(table.path, table.unused_folders())
    assert table.erase() and not contains_erased_consumer(
        table.path, table.unused_folders()
    )
    assert to_row_multiset(table.rows_with(make_df(spark, "id int", [(1,)]))) == {
        (1, "STAYER", 5): 1
    } and table.holds_batch(1)


def test_table_is_scanned_only_when_suppression_list_grows(
    spark, suppressed, table, monkeypatch
):
    assert not table.erase()
    table.append(make_df(spark, SALES, [(1, "STAYER", 5)]))
    dirs_before = table.folders()
    forget(suppressed, "LEAVER")
    assert not table.erase() and table.folders() == dirs_before
    forget(suppressed, "leaver", None, "")
    monkeypatch.delattr(Erased, "among")
    table.append(make_df(spark, SALES, [(2, "LEAVER", 5), (3, "", 5)]))
    assert not table.erase() and to_row_multiset(table.read().select("who")) == {
        ("STAYER",): 1,
        (None,): 1,
        ("",): 1,
    }


def test_data_loaded_without_suppression_list_is_scanned_once(
    spark, suppressed, table, tmp_path, monkeypatch
):
    for consumer_id in ("someone", "someone else", "LEAVER"):
        forget(suppressed, consumer_id)
    job_with_suppression = ReceiptStaging(
        spark, f"{tmp_path}/receipts", suppressed=suppressed
    )
    job_without_suppression = ReceiptStaging(spark, job_with_suppression.folder)
    for i, (target_table, job) in enumerate(
        [
            (table, job_with_suppression),
            (StoredTable(spark, table.path), job_without_suppression),
        ]
    ):
        target_table.append(make_df(spark, SALES, [(i, "LEAVER", 5)]))
        write_landing_file(
            tmp_path,
            "receipt_deltas",
            [{"line_no": i, "file_date": date(2024, 1, 1), "cust_id": "LEAVER"}],
        )
        job.catch_up(*job.landed_in(str(tmp_path)))
    assert table.erase()
    job_with_suppression.erase()
    assert (
        to_row_multiset(table.read().select("who"))
        == to_row_multiset(job_with_suppression.result().select("cust_id"))
        == {(None,): 2}
    )
    monkeypatch.delattr(Erased, "among")
    job_with_suppression.erase()


def test_incremental_mart_erases_consumer_and_preserves_revenue_and_other_keys(
    spark, suppressed, tmp_path
):
    def refresh(batch_id: int) -> None:
        data_dir = write_tables(
            tmp_path / f"raw{batch_id}",
            transaction_sync=make_purchases(2 * batch_id),
            registration_extract=[
                {"regis_cnsm_id": consumer_id, "child_id": "1"}
                for consumer_id in ("LEAVER", "STAYER")
            ],
            address_docs=[
                {"_id": consumer_id, "consumer_id": consumer_id}
                for consumer_id in ("LEAVER", "STAYER")
            ],
        )
        table_names = (
            "registration_extract",
            "address_docs",
            "transaction_sync",
            "receipt_deltas",
        )
        registrations_df, addresses_df, *sales_feeds = (
            read_table(spark, data_dir, name) for name in table_names
        )
        mart.refresh(batch_id, registrations_df, addresses_df, sales(*sales_feeds))

    mart = IncrementalMart(spark, f"{tmp_path}/mart", suppressed)
    refresh(0)
    dimensions = ("REGIS_DIM", "CHILD_DIM")
    retained_members = {
        name: to_row_multiset(mart.table(name).read().where("cnsm_id = 'STAYER'"))
        for name in dimensions
    }
    forget(suppressed, "leaver")
    refresh(1)
    ((regis_key, *_),) = retained_members["REGIS_DIM"]
    fact_df = (
        mart.table("RTL_TXN_FCT")
        .read()
        .select("cust_id", "amount", "registered", "regis_key")
    )
    assert to_row_multiset(fact_df) == {
        ("STAYER", 5, True, regis_key): 2,
        (None, 5, False, -1): 2,
    }
    assert retained_members == {
        name: to_row_multiset(mart.table(name).read()) for name in retained_members
    }
    assert mart.erase() == [] and not contains_erased_consumer(
        mart.root, mart.stale_folders()
    )


def test_restarted_streams_erase_consumer_from_existing_and_incoming_rows(
    spark, suppressed, tmp_path
):
    def ingest_batch(batch_id: int) -> None:
        consumer_ids = ["LEAVER", "STAYER"]
        receipt_line = {"file_name": str(batch_id), "file_date": date(2024, 1, 1)}
        write_landing_file(
            landing_dir,
            "registration_updates",
            [
                {"regis_cnsm_id": consumer_id, "regis_id": str(batch_id)}
                for consumer_id in consumer_ids
            ],
        )
        write_landing_file(
            landing_dir,
            "address_docs",
            [{"consumer_id": consumer_id} for consumer_id in consumer_ids],
        )
        write_landing_file(
            landing_dir, "transaction_sync", make_purchases(2 * batch_id)
        )
        write_landing_file(
            landing_dir,
            "receipt_deltas",
            [
                receipt_line | {"line_no": i, "cust_id": consumer_id}
                for i, consumer_id in enumerate(consumer_ids)
            ],
        )
        for job in jobs:
            job.catch_up(*job.landed_in(str(landing_dir)))

    landing_dir = tmp_path / "landing"
    dimension_job = RegistrationDimension(
        spark, f"{tmp_path}/members", suppressed=suppressed, state_partitions=1
    )
    fact_job = TransactionFact(
        spark,
        f"{tmp_path}/fact",
        dimension_job.table("regis_dim"),
        suppressed=suppressed,
    )
    visits_job = ConsumerVisits(
        spark, f"{tmp_path}/visits", suppressed=suppressed, state_partitions=1
    )
    receipts_job = ReceiptStaging(spark, f"{tmp_path}/receipts", suppressed=suppressed)
    jobs = [dimension_job, fact_job, visits_job, receipts_job]
    ingest_batch(0)
    regis_key = dimension_job.result().where("cnsm_id = 'STAYER'").first().regis_key
    forget(suppressed, "leaver")
    ingest_batch(1)
    assert to_row_multiset(dimension_job.result().select("cnsm_id")) == {("STAYER",): 2}
    assert to_row_multiset(
        fact_job.result().select("cust_id", "amount", "regis_key")
    ) == {("STAYER", 5, regis_key): 2, (None, 5, -1): 2}
    assert to_row_multiset(visits_job.result().select("cust_id", "txn_count")) == {
        ("STAYER", 2): 1
    }
    assert to_row_multiset(receipts_job.result().select("cust_id")) == {
        ("STAYER",): 2,
        (None,): 2,
    }
    assert not any(
        contains_erased_consumer(job.folder, job.stale_folders()) for job in jobs
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_erased_consumers_are_excluded_from_state_store(
    spark, suppressed, tmp_path, broadcast_bytes
):
    forget(suppressed, "leaver")
    write_landing_file(tmp_path, "transaction_sync", make_purchases(0))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        job = ConsumerVisits(
            spark, f"{tmp_path}/visits", suppressed=suppressed, state_partitions=2
        )
        job.catch_up(*job.landed_in(str(tmp_path)))
    state_df = job.session.read.format("statestore").load(f"{job.folder}/progress")
    assert (
        to_row_multiset(state_df.select("key.cust_id"))
        == to_row_multiset(job.result().select("cust_id"))
        == {("STAYER",): 1}
    )


def test_running_stream_applies_suppression_list_updates(spark, suppressed, tmp_path):
    job = HourlyRevenue(spark, f"{tmp_path}/work", suppressed=suppressed)
    write_landing_file(tmp_path, "transaction_sync", make_purchases(0))
    query = job.start(*job.landed_in(str(tmp_path)), every="100 milliseconds")
    try:
        query.processAllAvailable()
        forget(suppressed, "leaver")
        write_landing_file(tmp_path, "transaction_sync", make_purchases(2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_row_multiset(job.table("diverted").read().select("cust_id")) == {
        ("STAYER",): 2,
        (None,): 2,
    }
    assert job.result().first().late_count == 4


def test_stream_without_new_data_applies_erasures_and_prints_stale_directories(
    spark, suppressed, tmp_path, capsys
):
    command = ["stream", "HourlyRevenue", str(tmp_path), f"{tmp_path}/work"]
    write_landing_file(tmp_path, "transaction_sync", make_purchases(0))
    main(command)
    forget(suppressed, "leaver")
    main([*command, "--erasures-of", f"{tmp_path}/staging"])
    stale_dirs = capsys.readouterr().out.split()
    assert contains_erased_consumer(
        f"{tmp_path}/work", []
    ) and not contains_erased_consumer(f"{tmp_path}/work", stale_dirs)
