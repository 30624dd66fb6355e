"""Tests for running the built-in batch and streaming jobs by name from the CLI."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martsmith.__main__ import main
from martsmith.catalog import discover_batch_jobs, discover_stream_jobs
from martsmith.plans.colocate import open_colocated_tables
from martsmith.plans.config import load_config
from martsmith.plans.load import read_target
from martsmith.plans.retail import CONFIG_DIR
from martsmith.streaming.trade import HourlyRevenue
from tests.support import make_arrow_table, to_row_multiset, sample_data, write_tables


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys()
        == discover_batch_jobs().keys() | discover_stream_jobs().keys()
        >= {"registration_dim", "HourlyRevenue"}
    )


def test_job_accepts_date_and_directory_options(spark, tmp_path):
    dir_args = ["--work-dir", f"{tmp_path}/work", "--output", f"{tmp_path}/result"]
    main(
        [
            "job",
            "stage_addresses",
            sample_data("sf0.001"),
            "--date",
            "2025-03-04",
            *dir_args,
        ]
    )
    assert to_row_multiset(
        spark.read.parquet(f"{tmp_path}/result").select("ins_dt")
    ).keys() == {(date(2025, 3, 4),)}
    assert (tmp_path / "work" / "staging" / "ADDR" / "ins_dt=2025-03-04").is_dir()


def test_reports_unexpected_and_missing_options(spark, tmp_path):
    with pytest.raises(SystemExit, match="employee_tiers.*unexpected.*date"):
        main(["job", "employee_tiers", sample_data("sf0.001"), "--date", "2025-03-04"])
    with pytest.raises(SystemExit, match="TransactionFact.*missing.*dimension"):
        main(["stream", "TransactionFact", str(tmp_path), str(tmp_path)])


def test_readme_example_config_runs(spark, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    example_config = readme.split("```toml")[1].split("```")[0]
    (tmp_path / "mart.toml").write_text(example_config.replace("s3a:/", str(tmp_path)))
    input_files = {
        "people/1.csv": "ID|AGE\na|040\na|40.5\nb|7\n",
        "homes/1.json": '{"id":"a","address":{"city":"X"}}',
    }
    for name, text in input_files.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True)
        (tmp_path / "inbox" / name).write_text(text)
    main(["refresh", "-c", f"{tmp_path}/mart.toml"])
    main(["release", "-c", f"{tmp_path}/mart.toml", "--roll-back", "1"])
    assert "Release 2\nMART.RESIDENTS" in capsys.readouterr().out
    residents_df = read_target(spark, load_config(tmp_path / "mart.toml"), "RESIDENTS")
    assert to_row_multiset(residents_df.drop("resident_key")) == {("a", 40, "X"): 1}


def test_stream_processes_new_files_on_each_run(spark, tmp_path):
    landing_dir = tmp_path / "landing" / "transaction_sync"
    hour = datetime(2023, 5, 1, 9)
    landing_dir.mkdir(parents=True)
    for file_index in range(2):
        sale = make_arrow_table(
            "transaction_sync", [{"create_time": hour, "sync_time": hour}]
        )
        pq.write_table(sale, landing_dir / f"{file_index}.parquet")
        main(["stream", "HourlyRevenue", str(landing_dir.parent), f"{tmp_path}/work"])
    assert to_row_multiset(HourlyRevenue(spark, f"{tmp_path}/work").result()) == {
        (hour, None, 2, 0, 0): 1
    }


def test_colocate_export_and_maintenance_commands(spark, tmp_path, capsys):
    sale = {"app_transaction_id": 1, "txn_id": 1, "cust_id": "a"}
    data_dir = write_tables(
        tmp_path / "raw",
        transaction_sync=[sale],
        txn_fct=[sale],
        erasure_requests=[(1, "A")],
    )
    config_paths = [
        str(CONFIG_DIR / f"{name}.toml")
        for name in ("retail", "unnamed", "split_extracts")
    ]
    variables = {"data_dir": data_dir, "work_dir": str(tmp_path)}
    config = load_config(*config_paths, **variables)
    common_args = [
        *(f"--config={path}" for path in config_paths),
        *(f"--set={name}={value}" for name, value in variables.items()),
    ]
    requests_path = f"{data_dir}/erasure_requests.parquet"
    for command in (
        ["stage"],
        ["colocate"],
        ["colocate", "--append=1"],
        ["erase", requests_path],
        ["export"],
        ["maintain"],
    ):
        main([*command, *common_args])
    assert to_row_multiset(
        open_colocated_tables(spark, config).facts().select("txn_ref", "cust_id")
    ) == {("1", None): 2}
    assert config.exports["TXN_FCT"].records(spark).first().record_text == "1|||"
    main(["drift", "SB", *common_args])
    assert "parent_transaction_id" in capsys.readouterr().out
