"""Test rebuilding a streaming job's state while preserving its tables. All consumer data is synthetic."""

from datetime import date
from pathlib import Path

import pytest

from martsmith.__main__ import main
from martsmith.storage.suppression import SuppressionList
from martsmith.streaming.dimensional import RegistrationDimension
from martsmith.streaming.receipts import ReceiptTotals
from martsmith.streaming.state import StatefulJob, StateRebuildError
from martsmith.streaming.trade import ConsumerVisits
from tests.support import to_row_multiset
from tests.test_suppression import forget, write_landing_file, make_purchases


def deliver(job: StatefulJob, landing_dir: Path, **tables: list[dict]) -> None:
    for name, rows in tables.items():
        write_landing_file(landing_dir, name, rows)
    job.catch_up(*job.landed_in(str(landing_dir)))


def test_rebuild_drops_erased_consumers_and_processes_files_landed_mid_rebuild_once(
    spark, tmp_path, monkeypatch
):
    def catch_up_then_land_file(*args) -> None:
        monkeypatch.undo()
        ConsumerVisits.catch_up(*args)
        write_landing_file(tmp_path, "transaction_sync", make_purchases(2))

    suppressed = SuppressionList.of(spark, f"{tmp_path}/staging")
    job = ConsumerVisits(
        spark, f"{tmp_path}/visits", suppressed=suppressed, state_partitions=1
    )
    deliver(job, tmp_path, transaction_sync=make_purchases(0))
    forget(suppressed, "leaver")
    old_checkpoint = job.progress_folder()

    monkeypatch.setattr(ConsumerVisits, "catch_up", catch_up_then_land_file)
    job = job.rebuild_state(str(tmp_path), state_partitions=2)
    deliver(job, tmp_path, transaction_sync=make_purchases(4))
    assert to_row_multiset(job.result().select("cust_id", "txn_count")) == {
        ("STAYER", 3): 1
    }
    state_df, metadata_df = (
        job.session.read.load(job.progress_folder(), source_format)
        for source_format in ("statestore", "state-metadata")
    )
    assert (
        to_row_multiset(state_df.select("key.cust_id")) == {("STAYER",): 1}
        and metadata_df.first().numPartitions == 2
    )
    assert (
        old_checkpoint in job.stale_folders()
        and job.progress_folder() not in job.stale_folders()
    )


def test_repartitioning_join_state_preserves_surrogate_keys_and_matches(
    spark, tmp_path
):
    job = RegistrationDimension(spark, f"{tmp_path}/members", state_partitions=1)
    registrations = [{"regis_cnsm_id": "C1", "regis_id": str(i)} for i in range(20)]
    deliver(
        job,
        tmp_path,
        registration_updates=registrations[:10],
        address_docs=[{"consumer_id": "C1"}],
    )
    rows_before = to_row_multiset(job.result())

    rebuilt_job = job.rebuild_state(str(tmp_path), pieces=9)
    with pytest.raises(ValueError, match="is divided as"):
        deliver(job, tmp_path)
    deliver(rebuilt_job, tmp_path, registration_updates=registrations)
    assert rows_before < to_row_multiset(rebuilt_job.result())
    assert to_row_multiset(rebuilt_job.result().select("regis_key")) == {
        (key,): 1 for key in range(1, 21)
    }


def test_corrections_apply_after_rebuild_and_rebuild_with_missing_file_preserves_state(
    spark, tmp_path
):
    def make_store_correction(store_number: int) -> list[dict]:
        receipt = {
            "receipt_id": "R",
            "file_date": date(2024, 1, 1),
            "file_name": "f",
            "amount": "5",
        }
        return [receipt | {"line_no": store_number, "store_code": f"S{store_number}"}]

    job = ReceiptTotals(spark, f"{tmp_path}/totals", state_partitions=1)
    for store_number in range(3):
        write_landing_file(
            tmp_path, "receipt_deltas", make_store_correction(store_number)
        )
    job.catch_up(*job.landed_in(str(tmp_path), max_files_per_batch=1))
    main(
        [
            "stream",
            "ReceiptTotals",
            str(tmp_path),
            job.folder,
            "--rebuild-state",
            "--state-partitions=2",
        ]
    )
    rebuilt_checkpoint = job.progress_folder()

    (tmp_path / "receipt_deltas" / "2.parquet").rename(
        tmp_path / "receipt_deltas" / ".hidden"
    )
    with pytest.raises(StateRebuildError, match="2.parquet"):
        job.rebuild_state(str(tmp_path))
    deliver(job, tmp_path, receipt_deltas=make_store_correction(3))
    assert job.progress_folder() == rebuilt_checkpoint and to_row_multiset(
        job.result()
    ) == {("S3", None, 1, 5): 1}
