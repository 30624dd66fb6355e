"""Tests for data erasure and pseudonymization. All IDs and secrets are synthetic."""

import hmac
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from martsmith.__main__ import main
from martsmith.plans.config import load_config
from martsmith.plans.erase import erase
from martsmith.plans.load import load_targets, read_target
from martsmith.plans.refresh import refresh
from martsmith.plans.retail import CONFIG_DIR, load_retail_config
from martsmith.plans.stage import stage_feeds
from martsmith.privacy.pseudonyms import (
    SECRET_VARIABLE,
    generalize_to_k_anonymity,
    pseudonym,
    pseudonymous_sales_release,
)
from martsmith.storage.history import FeedHistory
from martsmith.storage.snapshots import StagingArea
from martsmith.storage.warehouse import ParquetWarehouse
from tests.support import make_df, to_row_multiset, write_tables

DAY_1, DAY_2, DAY_3 = (date(2024, 1, day) for day in (1, 2, 3))


def read_stored_values(root: Path, excluded_dirs: list[str] = ()) -> set[str]:
    paths = [
        path
        for path in root.rglob("*.parquet")
        if not str(path).startswith(tuple(excluded_dirs))
    ]
    return {
        str(value)
        for path in paths
        for row in pq.ParquetFile(path).read().to_pylist()
        for value in row.values()
    }


def stop(*arguments) -> None:
    raise ConnectionError("stopped")


def join_sales_to_members(spark, config) -> Counter:
    sales_df, members_df = (
        read_target(spark, config, name) for name in ("RTL_TXN_FCT", "REGIS_DIM")
    )
    return to_row_multiset(
        sales_df.join(members_df, "regis_key", "full").select(
            "cust_id", "amount", "cnsm_id"
        )
    )


@pytest.fixture
def data_dir(tmp_path) -> str:
    raw_ids = ["LEAVER", " leaver\xa0", "STAYER"]
    sale = {"amount": 5, "note": "a note"}
    address = {"address": {"street": "1 Elm St"}}
    return write_tables(
        tmp_path / "raw",
        transaction_sync=[
            sale | {"app_transaction_id": 900 + n, "cust_id": raw_id}
            for n, raw_id in enumerate(raw_ids)
        ],
        registration_extract=[
            {"regis_cnsm_id": raw_id, "child_id": "1"} for raw_id in raw_ids
        ],
        address_docs=[
            address | {"_id": f"doc {raw_id}", "consumer_id": raw_id}
            for raw_id in raw_ids
        ],
    )


def test_erasure_removes_consumers_from_active_files_and_persists_after_reload(
    spark, data_dir, tmp_path, monkeypatch
):
    def read_sales() -> Counter:
        return to_row_multiset(
            read_target(spark, config, "RTL_TXN_FCT").select(
                "cust_id", "amount", "registered", "regis_key"
            )
        )

    config = load_retail_config(spark, data_dir, f"{tmp_path}/mart", "split_extracts")
    staging = StagingArea(spark, config.staging_root)
    requests_df = make_df(spark, "id string", [("Leaver ",), (None,), ("",)])
    stage_feeds(spark, config, DAY_3)
    for day, consumer_id in [(DAY_1, "LEAVER"), (DAY_2, "STAYER")]:
        staging.write(
            "CP",
            make_df(spark, "REGIS_CNSM_ID string", [(consumer_id,)]),
            day,
            keep_history=True,
        )
    load_targets(spark, config)
    (retained_row,) = (row for row in read_sales() if row[0] == "STAYER")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetWarehouse, "publish", stop)
        erase(spark, config, requests_df)
    result = erase(spark, config, requests_df)
    assert not result.snapshots and len(result.tables) == 3
    assert read_sales() == {retained_row: 1, (None, 5, False, -1): 2}
    history_df = FeedHistory.of(staging, "CP").rows().select("regis_cnsm_id", "ins_dt")
    assert (
        to_row_multiset(history_df) == {("STAYER", DAY_2): 1, ("STAYER", DAY_3): 1}
        and staging.read("CP", DAY_1).isEmpty()
    )

    stage_feeds(spark, config, DAY_3)
    load_targets(spark, config)
    assert read_sales()[None, 5, False, -1] == 2
    assert "LEAVER" in read_stored_values(tmp_path / "mart")
    assert not any(
        "LEAVER" in value.upper()
        for value in read_stored_values(tmp_path / "mart", result.stale_folders)
    )


def test_refresh_resumed_after_erasure_rebuilds_prepared_tables(
    spark, data_dir, tmp_path, monkeypatch
):
    config = load_retail_config(spark, data_dir, f"{tmp_path}/mart", "split_extracts")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetWarehouse, "publish", stop)
        refresh(spark, config, DAY_1)
    stale_dirs = erase(
        spark, config, make_df(spark, "id string", [("leaver",)])
    ).stale_folders
    refresh(spark, config)
    assert join_sales_to_members(spark, config) == {
        ("STAYER", 5, "STAYER"): 1,
        (None, 5, None): 2,
    }
    assert not any(
        "LEAVER" in value.upper()
        for value in read_stored_values(tmp_path / "mart", stale_dirs)
    )


def test_rollback_does_not_restore_erased_consumers(spark, data_dir, tmp_path):
    paths = [
        str(CONFIG_DIR / f"{name}.toml")
        for name in ("retail", "unnamed", "split_extracts")
    ]
    variables = {"data_dir": data_dir, "work_dir": f"{tmp_path}/mart"}
    config = load_config(*paths, **variables)
    refresh(spark, config, DAY_1)
    erase(spark, config, make_df(spark, "id string", [("leaver",)]))
    config.warehouse.replace("DATAMART.RTL_TXN_FCT", spark.range(1))
    common_args = [
        *(f"--config={path}" for path in paths),
        *(f"--set={name}={value}" for name, value in variables.items()),
    ]
    main(["release", "--roll-back=1", *common_args])
    assert join_sales_to_members(spark, config) == {
        ("STAYER", 5, "STAYER"): 1,
        (None, 5, None): 2,
    }
    assert config.warehouse.open(spark).number == 4


@pytest.mark.parametrize("secret", ["made-up", "é" * 32, "x" * 65])
def test_pseudonyms_match_standard_hmac_without_leaking_key_in_query_plan(
    spark, capsys, secret
):
    ids = ["", "C1", "é😀", None]
    pseudonyms_df = make_df(spark, "id string", list(zip(ids))).select(
        "id", pseudonym(spark, col("id"), secret)
    )
    expected = {
        raw_id: hmac.new(secret.encode(), raw_id.encode(), "sha256").hexdigest()
        for raw_id in ids[:-1]
    }
    assert dict(pseudonyms_df.collect()) == expected | {None: None}
    pseudonyms_df.explain(True)
    assert "0x" not in capsys.readouterr().out


def test_k_anonymity_excludes_more_specific_rows_from_coarser_group_counts(
    spark, as_if_large
):
    locations = (
        [("s", "a")] * 3
        + [("s", "b"), ("s", "c"), ("t", "a"), ("t", "b"), ("t", None)]
        + [(None, None)] * 3
    )
    result_df = generalize_to_k_anonymity(
        make_df(spark, "state string, city string", locations),
        ["state", "city"],
        3,
        "level",
    )
    assert to_row_multiset(result_df) == {
        ("s", "a", 2): 3,
        (None, None, 0): 2,
        ("t", None, 1): 3,
        (None, None, 2): 3,
    }


def test_sales_release_requires_secret_and_contains_no_identifiers(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.delenv(SECRET_VARIABLE, raising=False)
    with pytest.raises(KeyError, match=SECRET_VARIABLE):
        pseudonymous_sales_release(spark, data_dir, f"{tmp_path}/release")
    monkeypatch.setenv(SECRET_VARIABLE, "made-up")
    pseudonyms = {
        row.pseudonym
        for row in pseudonymous_sales_release(
            spark, data_dir, f"{tmp_path}/release"
        ).collect()
    }
    assert hmac.new(b"made-up", b"STAYER", "sha256").hexdigest() in pseudonyms
    assert read_stored_values(tmp_path / "release") == pseudonyms | {
        "None",
        "0",
        "5.00",
    }
