"""Test that the read, shuffle and write volume of a small update scales with the update size, not the table size."""

import os
import re
import time
import uuid
from collections.abc import Callable, Iterator
from datetime import date
from pathlib import Path
from typing import TextIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from martsmith.feeds import SCHEMAS
from martsmith.incremental.dimension import (
    add_late_members,
    build_dimension,
    refresh_dimension,
)
from martsmith.incremental.history import apply_files
from martsmith.incremental.receipts import merge_receipts
from martsmith.incremental.transactions import load_changes, seed_fact
from martsmith.sources import ExportedDatabaseSource
from martsmith.storage.scratch import materialize
from martsmith.storage.tables import StoredTable
from martsmith.streaming.accounts import AccountDescriptions
from martsmith.streaming.dimensional import RegistrationDimension
from martsmith.streaming.receipts import ReceiptStaging, ReceiptTotals
from martsmith.streaming.trade import ConsumerVisits
from tests.support import to_row_multiset, settings

STORED_ROWS = 120_000
HISTORY = (0, STORED_ROWS)
UPDATE = (STORED_ROWS - 2, STORED_ROWS + 1)

# Each synthetic row has a unique, incompressible key. Columns not listed in VALUES are null.
KEY_EXPRESSION = "md5(CAST(id AS string))"
VALUES = {
    **dict.fromkeys(
        [
            "cust_id",
            "consumer_id",
            "regis_cnsm_id",
            "receipt_id",
            "description",
            "file_name",
        ],
        KEY_EXPRESSION,
    ),
    "account_number": "xxhash64(id)",
    "app_transaction_id": "id",
    "txn_id": "id",
    "sync_time": "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id)",
    "file_date": "date_add(DATE '2024-01-01', int(id div 10000))",
    "create_time": "TIMESTAMP_NTZ '2024-01-01'",
    "regis_city": "version",
    "line_no": "version",
}

METRICS = {
    "shuffled": '"Shuffle Bytes Written',
    "written": '"Output Metrics":{"Bytes Written',
    "rows_read": r'"Input Metrics":{"Bytes Read":\d+,"Records Read',
}


@pytest.fixture(autouse=True)
def only_the_update_can_be_broadcast(spark) -> Iterator[None]:
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        yield


def rows(spark, table: str, id_range: tuple[int, int]) -> DataFrame:
    base_df = spark.range(*id_range, numPartitions=1).selectExpr(
        "id", f"{id_range[0]} AS version"
    )
    column_exprs = (
        f"CAST({VALUES.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(SCHEMAS[table])
    )
    return materialize(base_df.selectExpr(*column_exprs))


def measure_io(spark, action: Callable[[], None]) -> dict[str, int]:
    with next(Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")).open(
        errors="replace"
    ) as event_log:
        event_log.seek(0, os.SEEK_END)
        read_new_events(spark, event_log)
        action()
        events = read_new_events(spark, event_log)
    return {
        name: sum(map(int, re.findall(rf'{pattern}":(\d+)', events)))
        for name, pattern in METRICS.items()
    }


def read_new_events(spark, event_log: TextIO) -> str:
    """Run a marker job and read the event log until it appears, since Spark writes the log asynchronously."""
    marker = uuid.uuid4().hex
    events = ""
    deadline = time.monotonic() + 60
    spark.sparkContext.setJobDescription(marker)
    spark.range(1).collect()
    spark.sparkContext.setJobDescription(None)
    while marker not in events:
        assert time.monotonic() < deadline
        time.sleep(0.05)
        events += event_log.read()
    return events


def assert_low_update_cost(
    spark, update: Callable[[], None], extra_rows_allowed: int = 0
) -> None:
    """Assert that the update's I/O is low. Shuffling or writing just the stored keys would exceed eight bytes per row."""
    metrics = measure_io(spark, update)
    assert metrics["shuffled"] < STORED_ROWS and metrics["written"] < STORED_ROWS
    assert metrics["rows_read"] < STORED_ROWS / 3 + extra_rows_allowed


def test_measure_io_detects_full_scan_of_stored_keys(spark):
    keys_df = rows(spark, "account_activity", HISTORY).select("account_number")
    metrics = measure_io(spark, lambda: materialize(keys_df.distinct()))
    assert (
        min(metrics["shuffled"], metrics["written"]) > 7 * STORED_ROWS
        and metrics["rows_read"] >= STORED_ROWS
    )


def test_receipt_staging_micro_batch_has_low_io_cost(spark, tmp_path):
    job = ReceiptStaging(spark, str(tmp_path))
    history_df, update_df = (
        job.prepare(*(rows(spark, table, id_range) for table in job.reads))
        for id_range in (HISTORY, UPDATE)
    )
    job.apply(history_df, 0)
    assert_low_update_cost(spark, lambda: job.apply(update_df, 1))


@pytest.mark.parametrize(
    "kind", [AccountDescriptions, ConsumerVisits, ReceiptTotals, RegistrationDimension]
)
def test_io_cost_for_scattered_keys_is_stable_with_10x_history(spark, tmp_path, kind):
    def measure_update_cost(history_size: int) -> dict[str, int]:
        job = kind(spark, f"{tmp_path}/{history_size}", state_partitions=2)
        for id_range in [(0, history_size), (history_size - 8000, history_size + 2000)]:
            for table in job.reads:
                rows(spark, table, id_range).write.parquet(
                    f"{job.folder}/{table}/{id_range[0]}"
                )
            metrics = measure_io(
                spark, lambda: job.catch_up(*job.landed_in(job.folder))
            )
        assert any(Path(job.folder, "progress", "state").rglob("*.sst"))
        return metrics

    small_history_cost = measure_update_cost(STORED_ROWS // 10)
    large_history_cost = measure_update_cost(STORED_ROWS)
    assert all(
        0 < large_history_cost[name] < 1.2 * small_history_cost[name]
        for name in METRICS
    )


@pytest.mark.parametrize(
    ("load", "table"),
    [(merge_receipts, "receipt_deltas"), (apply_files, "registration_updates")],
)
def test_file_merge_has_low_io_cost(spark, tmp_path, load, table):
    tables = [StoredTable(spark, f"{tmp_path}/{name}") for name in ("first", "second")]
    load(*tables, rows(spark, table, HISTORY))
    update_df = rows(spark, table, UPDATE)
    assert_low_update_cost(spark, lambda: load(*tables, update_df))


def test_dimension_updates_have_low_io_cost(spark, tmp_path):
    dimension = StoredTable(spark, str(tmp_path))
    addresses_df = rows(spark, "address_docs", (0, UPDATE[1]))
    build_dimension(
        dimension, rows(spark, "registration_extract", HISTORY), addresses_df
    )
    update_df = rows(spark, "registration_updates", UPDATE)
    # Addresses come from a source feed rather than a stored table, so each update scans them.
    assert_low_update_cost(
        spark,
        lambda: add_late_members(dimension, update_df, addresses_df),
        3 * STORED_ROWS,
    )
    assert_low_update_cost(
        spark,
        lambda: refresh_dimension(dimension, update_df, addresses_df, date(2024, 1, 1)),
        3 * STORED_ROWS,
    )
    assert dimension.read().where("retired_on IS NULL").count() == UPDATE[1]


def test_incremental_transaction_load_has_low_io_cost(spark, tmp_path):
    fact = StoredTable(spark, f"{tmp_path}/fact")
    seed_fact(fact, rows(spark, "txn_fct", HISTORY))
    rows(spark, "transaction_sync", UPDATE).write.parquet(f"{tmp_path}/source")
    source = ExportedDatabaseSource(
        tables={"sales": f"{tmp_path}/source"}, query="SELECT * FROM sales"
    )
    assert_low_update_cost(spark, lambda: load_changes(fact, source))
    assert to_row_multiset(fact.read().groupBy("load_no", "replaced").count()) == {
        (0, False, STORED_ROWS - 1): 1,
        (1, True, 1): 1,
        (1, False, 1): 1,
    }
