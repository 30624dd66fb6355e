"""Test that incremental updates are idempotent and order-independent, and that keys referenced by facts are stable."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from martsmith.definitions import load_definition
from martsmith.feeds import read_table
from martsmith.identity.purchases import deduplicate_purchases
from martsmith.incremental import dimension, history, mart, receipts, transactions
from martsmith.mart.loads import retail_txn_fact
from martsmith.quality.values import registration_validation
from martsmith.storage import files
from martsmith.storage.snapshots import StagingArea
from martsmith.storage.tables import StoredTable
from martsmith.storage.warehouse import ParquetWarehouse
from tests.support import (
    assert_results_equal,
    make_df,
    to_row_multiset,
    run_sql,
    write_tables,
)

# Newest files first, with one range delivered twice.
OUT_OF_ORDER_BATCH_FILTERS = [
    "file_date > '2024-01-04'",
    "file_date < '2024-01-01'",
    "file_date BETWEEN '2023-12-31' AND '2024-01-10'",
]


def test_incremental_transaction_load_is_idempotent(spark, odd_data, tmp_path):
    first_df, second_df = (
        transactions.load_incremental_transactions(spark, odd_data, str(tmp_path))
        for _ in range(2)
    )
    assert to_row_multiset(first_df.drop("outcome")) == to_row_multiset(
        second_df.drop("outcome")
    )
    assert second_df.where("outcome = 'added'").isEmpty()


def test_restatement_is_idempotent_and_skips_unaffected_partitions(
    spark, odd_data, tmp_path
):
    for _ in range(2):
        totals_df = transactions.daily_totals_restatement(
            spark, odd_data, str(tmp_path)
        )
    assert_results_equal(
        totals_df, run_sql(odd_data, load_definition("daily_totals_restatement"))
    )
    assert len(list(tmp_path.glob("daily_totals/data/*/txn_date=1970-01-01"))) == 1


def test_receipt_merge_handles_out_of_order_and_duplicate_files(
    spark, odd_data, tmp_path
):
    table = StoredTable(spark, f"{tmp_path}/receipts")
    quarantine = StoredTable(spark, f"{tmp_path}/quarantine")
    deltas_df = read_table(spark, odd_data, "receipt_deltas")
    for batch_filter in OUT_OF_ORDER_BATCH_FILTERS:
        receipts.merge_receipts(table, quarantine, deltas_df.where(batch_filter))
    assert_results_equal(
        receipts.get_current_receipts(table),
        run_sql(odd_data, load_definition("receipt_delta_merge")),
    )
    assert to_row_multiset(quarantine.read()) == to_row_multiset(
        deltas_df.where("receipt_id IS NULL").distinct()
    )


def test_registration_history_handles_out_of_order_and_duplicate_files(
    spark, odd_data, tmp_path
):
    history_table = StoredTable(spark, f"{tmp_path}/history")
    state_table = StoredTable(spark, f"{tmp_path}/states")
    for batch_filter in OUT_OF_ORDER_BATCH_FILTERS:
        history.apply_files(
            history_table,
            state_table,
            read_table(spark, odd_data, "registration_updates").where(batch_filter),
        )
    assert_results_equal(
        history_table.read(), run_sql(odd_data, load_definition("registration_history"))
    )
    assert set(
        to_row_multiset(state_table.read().select("cnsm_id", "file_date")).values()
    ) == {1}


def test_dimension_refresh_preserves_existing_keys_and_is_idempotent(
    spark, odd_data, tmp_path
):
    table = StoredTable(spark, f"{tmp_path}/regis_dim")
    source_dfs = (
        read_table(spark, odd_data, name)
        for name in ("registration_extract", "address_docs")
    )
    dimension.build_dimension(table, *source_dfs)
    initial_rows = to_row_multiset(table.read().drop("added_on", "retired_on"))

    first_df, second_df = (
        dimension.refresh_registration_dim(spark, odd_data, str(tmp_path))
        for _ in range(2)
    )
    assert to_row_multiset(first_df) == to_row_multiset(second_df)
    assert (
        to_row_multiset(
            first_df.where("status <> 'added' AND regis_key = old_key").drop(
                "old_key", "status"
            )
        )
        == initial_rows
    )
    added_keys = [
        row.regis_key
        for row in first_df.where("status = 'added' AND old_key IS NULL").collect()
    ]
    assert len(set(added_keys)) == first_df.count() - len(initial_rows) and min(
        added_keys
    ) > max(row[0] for row in initial_rows)


def test_reactivated_member_reuses_its_surrogate_key(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    addresses_df = make_df(spark, "address_docs", [{"_id": "1", "consumer_id": "a"}])

    def make_batch(city: str, day: int):
        row = {
            "regis_cnsm_id": "a",
            "regis_city": city,
            "file_date": date(2024, 1, day),
        }
        return make_df(spark, "registration_updates", [row])

    dimension.build_dimension(table, make_batch("X", 1), addresses_df)
    original_key = table.read().first().regis_key
    dimension.refresh_dimension(
        table, make_batch("Y", 2), addresses_df, date(2024, 1, 2)
    )
    dimension.refresh_dimension(
        table, make_batch("X", 3), addresses_df, date(2024, 1, 3)
    )
    assert to_row_multiset(
        table.read().where("retired_on IS NULL").select("regis_key", "regis_city")
    ) == {(original_key, "X"): 1}
    assert table.read().count() == 2


def updated_tables(spark, folder: str) -> list:
    return [
        StoredTable(spark, f"{folder}/regis_dim").read(),
        dimension.get_fact_table(spark, f"{folder}/txn_fact").read(),
    ]


def published_tables(spark, folder: str) -> list:
    release = ParquetWarehouse(root=f"{folder}/warehouse").open(spark)
    return [release.read("DATAMART.REGIS_DIM"), release.read("DATAMART.RTL_TXN_FCT")]


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (dimension.late_member_rekey, updated_tables),
        (retail_txn_fact, published_tables),
    ],
)
def test_stored_facts_reference_min_surrogate_key_per_consumer(
    spark, odd_data, tmp_path, job, tables
):
    job(spark, odd_data, str(tmp_path))
    dimension_df, fact_df = tables(spark, str(tmp_path))
    members = dimension_df.select("regis_key", "cnsm_id").collect()
    assert len(dict(members)) == len(members)
    min_key_by_consumer = {
        consumer_id: key for key, consumer_id in sorted(members, reverse=True)
    }
    facts = fact_df.select("cust_id", "regis_key").collect()
    assert len(facts) >= read_table(spark, odd_data, "transaction_sync").count()
    assert all(
        key == min_key_by_consumer.get(consumer_id, -1) for consumer_id, key in facts
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, odd_data, tmp_path):
    registration_validation(spark, odd_data, str(tmp_path))
    output_dfs = (
        StagingArea(spark, f"{tmp_path}/{area}").read("CP")
        for area in ("staging", "quarantine")
    )
    accepted, rejected = (
        to_row_multiset(df.drop("reasons", "ins_dt")) for df in output_dfs
    )
    assert accepted and accepted + rejected == to_row_multiset(
        read_table(spark, odd_data, "registration_extract")
    )


def test_repair_reloads_only_drifted_rows_and_is_idempotent(spark, tmp_path):
    def make_row(txn_id: int | None, amount: int = 1) -> dict:
        return {
            "app_transaction_id": txn_id,
            "txn_id": txn_id,
            "amount": Decimal(amount),
        }

    source_rows = [make_row(txn_id) for txn_id in (1, 2, 2000, 3000, 4000, 5000, 5001)]
    warehouse_rows = [
        make_row(None),
        make_row(1),
        make_row(2),
        make_row(2000, 9),
        make_row(3000),
        make_row(3000),
        make_row(4001),
        make_row(5000),
        make_row(9000),
    ]
    data_dir = write_tables(
        tmp_path / "data", transaction_sync=source_rows, txn_fct=warehouse_rows
    )
    expected = {(txn_id, 1, False): 1 for txn_id in (None, 1, 2, 5000)}
    expected |= {(txn_id, 1, True): 1 for txn_id in (2000, 3000, 4000, 5001)}
    for _ in range(2):
        repaired_df = transactions.repair_warehouse_ranges(
            spark, data_dir, str(tmp_path)
        )
        assert (
            to_row_multiset(repaired_df.select("txn_id", "amount", "reloaded"))
            == expected
        )


def test_as_of_join_uses_most_frequent_row_for_extract_only_consumer(spark, tmp_path):
    transaction_rows = [
        {
            "app_transaction_id": month,
            "cust_id": consumer_id,
            "create_time": datetime(2023, month, 1),
        }
        for month, consumer_id in [(10, "a"), (11, "a"), (12, "b")]
    ]
    extract_rows = [
        {"regis_cnsm_id": consumer_id, "regis_city": city}
        for consumer_id, city in ["aX", "aX", "aY", "bX"]
    ]
    update_row = {
        "regis_cnsm_id": "b",
        "regis_city": "Z",
        "file_name": "f",
        "line_no": 1,
        "file_date": date(2023, 11, 8),
    }
    registration_tables = {
        "registration_extract": extract_rows,
        "registration_updates": [update_row],
    }
    data_dir = write_tables(
        tmp_path, transaction_sync=transaction_rows, **registration_tables
    )
    result_df = history.fact_registration_as_of(spark, data_dir).select(
        "app_transaction_id", "version_no", "regis_city"
    )
    assert to_row_multiset(result_df) == {
        (10, None, None): 1,
        (11, 1, "X"): 1,
        (12, 2, "Z"): 1,
    }


def test_deduplication_drops_one_same_store_receipt_per_transaction_except_for_shared_account(
    spark,
):
    transaction_specs = [
        (1, "a", "S1", 10),
        (2, "shared", "S1", 10),
        (3, "b", "S1", 9),
        (4, "b", "S1", 11),
    ]
    consumer_by_receipt = {
        "same": "a",
        "second": "a",
        "elsewhere": "shared",
        "doubtful": "shared",
        "b1": "b",
        "b2": "b",
        "b3": "b",
    }
    transaction_rows = [
        (txn_id, consumer_id, datetime(2023, 5, day), Decimal(5), store)
        for txn_id, consumer_id, store, day in transaction_specs
    ]
    receipt_rows = [
        (
            "f",
            line_no,
            date(2023, 6, 1),
            "m",
            receipt_id,
            consumer_id,
            "2023-05-10",
            "5",
            "S2" if receipt_id == "elsewhere" else "S1",
        )
        for line_no, (receipt_id, consumer_id) in enumerate(consumer_by_receipt.items())
    ]
    result_df = deduplicate_purchases(
        make_df(spark, "transaction_sync", transaction_rows),
        make_df(spark, "receipt_deltas", receipt_rows),
        "shared",
    )
    expected_unflagged = {
        "1": False,
        "2": False,
        "3": False,
        "4": False,
        "second": False,
        "elsewhere": False,
        "b3": False,
    }
    assert dict(
        result_df.select("txn_ref", "possible_duplicate").collect()
    ) == expected_unflagged | {"doubtful": True}


@pytest.mark.parametrize("commits_before_a_stop", [6, 7])
def test_interrupted_mart_refresh_matches_full_reload_after_retry(
    spark, odd_data, tmp_path, monkeypatch, commits_before_a_stop
):
    original_commit = files.write_record
    commit_calls = []

    def commit_or_fail(*args) -> None:
        commit_calls.append(args)
        if len(commit_calls) > commits_before_a_stop:
            raise ConnectionError("stopped")
        original_commit(*args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_record", commit_or_fail)
        mart.incremental_mart_refresh(spark, odd_data, str(tmp_path))
    first_df, second_df = (
        mart.incremental_mart_refresh(spark, odd_data, str(tmp_path)) for _ in range(2)
    )
    assert to_row_multiset(first_df) == to_row_multiset(second_df)
    assert_results_equal(
        first_df.drop("old_key", "regis_key"),
        run_sql(odd_data, load_definition("incremental_mart_refresh")),
    )

    incremental_mart = mart.IncrementalMart(spark, str(tmp_path))
    registrations_df = read_table(spark, odd_data, "registration_reextract")
    addresses_df = read_table(spark, odd_data, "address_docs")
    members_df = incremental_mart.table("REGIS_DIM").read()
    assert to_row_multiset(members_df.drop("regis_key")) == to_row_multiset(
        mart.build_registration_members(registrations_df, addresses_df)
    )
    assert to_row_multiset(
        incremental_mart.table("CHILD_DIM").read().drop("child_key")
    ) == to_row_multiset(mart.extract_children(registrations_df))
    min_key_by_consumer = dict(members_df.groupBy("cnsm_id").min("regis_key").collect())
    facts = first_df.collect()
    assert all(
        row.regis_key == min_key_by_consumer.get(row.cust_id, -1) for row in facts
    )
    assert all(
        row.old_key == row.regis_key
        for row in facts
        if row.cust_id in ("C2", "C3") and row.was_registered
    )
    key_consumer_pairs = {
        (key, row.cust_id)
        for row in facts
        for key in (row.old_key, row.regis_key)
        if key != -1
    }
    assert len(key_consumer_pairs) == len(dict(key_consumer_pairs))
