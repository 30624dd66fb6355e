"""End-to-end tests for config-driven runs, from source files to published tables."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from martsmith.__main__ import main
from martsmith.plans.checks import FailedCheckError, read_check_report
from martsmith.plans.config import Config, ConfigError, load_config, parse_config
from martsmith.plans.load import (
    resolve_load_order,
    build_load_report,
    load_targets,
    read_target,
)
from martsmith.plans.refresh import refresh
from martsmith.plans.retail import CONFIG_DIR
from martsmith.plans.stage import stage_feeds, build_staging_report
from martsmith.storage.snapshots import MissingSnapshotError
from tests.support import to_row_multiset, settings

DAY_1, DAY_2 = date(2024, 1, 1), date(2024, 1, 2)

CONFIG = """
staging_root = "${home}/staging"
stage = ["PEOPLE", "HOMES"]
load = ["VISITS", "RESIDENTS"]
warehouse = { kind = "parquet", root = "${home}/warehouse" }

[feeds.PEOPLE]
source = { kind = "delimited", location = "${home}/people.csv" }

[feeds.HOMES]
source = { kind = "connector", format = "json", location = "${home}/homes.json" }
promote = { city = "address.city" }
drop = ["address"]

[targets.RESIDENTS]
table = "MART.RESIDENTS"
sources = ["PEOPLE", "HOMES"]
ansi = false
query = '''
SELECT ID AS id, CAST(age AS SMALLINT) AS age, City AS city, people.INS_DT AS ins_dt
FROM people JOIN homes USING (id)
'''
key = { column = "resident_key", kind = "dense" }
consumer_column = "id"

[targets.VISITS]
table = "MART.VISITS"
sources = ["PEOPLE"]
query = "SELECT id AS visitor, lenient_int(age) AS age FROM PEOPLE"
lookups = [{ dimension = "RESIDENTS", column = "visitor", member = "id", flag = "resident" }]
"""

CHECKS = """
[checks.RESIDENTS]
enough = { min_rows = 2 }
plausible_age = { condition = "age IS NULL OR age < 120" }
placed = { condition = "city <> ''", blocks = false }
one_home = { unique = ["id"], blocks = false }
"""


def write_homes_file(root: Path) -> None:
    homes = [
        {"id": "a", "address": {"city": "X"}},
        {"id": "a", "address": {"city": "Y"}},
        {"id": "b"},
    ]
    (root / "homes.json").write_text("\n".join(map(json.dumps, homes)))


def expected_residents(load_date: date) -> dict:
    return {
        (1, "a", 12, "X", load_date): 1,
        (2, "a", 12, "Y", load_date): 1,
        (3, "b", None, None, load_date): 1,
    }


@pytest.fixture
def config(tmp_path) -> Config:
    (tmp_path / "mart.toml").write_text(CONFIG)
    (tmp_path / "people.csv").write_text("ID|AGE\na|12.7\nb|n/a\nc|3\n")
    return load_config(tmp_path / "mart.toml", home=str(tmp_path))


def test_staging_and_loading_do_not_modify_caller_session(spark, tmp_path, config):
    write_homes_file(tmp_path)
    assert to_row_multiset(
        build_staging_report(spark, config, stage_feeds(spark, config, DAY_1))
    ) == {
        ("PEOPLE", 3, DAY_1): 1,
        ("HOMES", 3, DAY_1): 1,
    }
    with settings(spark, {"spark.sql.ansi.enabled": "true"}):
        load_targets(spark, config)
        assert spark.conf.get(
            "spark.sql.ansi.enabled"
        ) == "true" and not spark.catalog.tableExists("PEOPLE")
    assert to_row_multiset(
        read_target(spark, config, "RESIDENTS")
    ) == expected_residents(DAY_1)
    assert to_row_multiset(read_target(spark, config, "VISITS")) == {
        ("a", 12, True, 1): 1,
        ("b", None, True, 3): 1,
        ("c", 3, False, -1): 1,
    }
    assert to_row_multiset(build_load_report(spark, config)) == {
        ("VISITS", "MART.VISITS", 3, None): 1,
        ("RESIDENTS", "MART.RESIDENTS", 3, 2): 1,
    }


def test_unstaged_feed_fails_load_before_any_write(spark, tmp_path, config):
    stage_feeds(spark, config.covering(stage=["PEOPLE"]))
    with pytest.raises(MissingSnapshotError, match="HOMES"):
        load_targets(spark, config)
    assert not (tmp_path / "warehouse").exists()


def test_failed_blocking_check_preserves_published_table_and_reports_violations(
    spark, tmp_path, config
):
    (tmp_path / "checks.toml").write_text(CHECKS)
    config = load_config(
        tmp_path / "mart.toml", tmp_path / "checks.toml", home=str(tmp_path)
    )
    write_homes_file(tmp_path)
    refresh(spark, config, DAY_1)
    assert to_row_multiset(
        read_check_report(spark, config).select("check_name", "violations")
    ) == dict.fromkeys(
        [("enough", 0), ("plausible_age", 0), ("placed", 1), ("one_home", 1)], 1
    )

    (tmp_path / "people.csv").write_text("ID|AGE\nb|300\n")
    with pytest.raises(FailedCheckError, match=r"enough \(1 rows\)") as exc_info:
        refresh(spark, config, DAY_2)
    assert "plausible_age" in str(exc_info.value) and "placed" not in str(
        exc_info.value
    )
    assert to_row_multiset(
        read_target(spark, config, "RESIDENTS")
    ) == expected_residents(DAY_1)
    assert (
        read_check_report(spark, config).where("blocks AND violations > 0").count() == 2
    )

    (tmp_path / "people.csv").write_text("ID|AGE\na|12\nb|\n")
    assert refresh(spark, config, DAY_2, start_over=True).staged == ["PEOPLE", "HOMES"]
    assert to_row_multiset(
        read_target(spark, config, "RESIDENTS")
    ) == expected_residents(DAY_2)


def test_failed_refresh_resumes_only_unfinished_steps_with_original_load_date(
    spark, tmp_path, config
):
    with pytest.raises(PySparkException):
        refresh(spark, config, DAY_1)
    assert not (tmp_path / "warehouse").exists()

    write_homes_file(tmp_path)
    resumed = refresh(spark, config, DAY_2)
    assert (resumed.load_date, resumed.staged, resumed.loaded) == (
        DAY_1,
        ["HOMES"],
        ["RESIDENTS", "VISITS"],
    )
    assert to_row_multiset(
        read_target(spark, config, "RESIDENTS")
    ) == expected_residents(DAY_1)

    next_run = refresh(spark, config, DAY_2)
    assert (next_run.load_date, next_run.staged) == (DAY_2, ["PEOPLE", "HOMES"])
    assert to_row_multiset(
        read_target(spark, config, "RESIDENTS")
    ) == expected_residents(DAY_2)


def test_resumed_refresh_restages_replaced_snapshots(spark, tmp_path, config):
    write_homes_file(tmp_path)
    refresh(spark, config, DAY_1, only_stage=["PEOPLE"])
    stage_feeds(spark, config.covering(stage=["PEOPLE"]), DAY_2)
    assert refresh(spark, config).staged == ["PEOPLE", "HOMES"]


def test_empty_stage_and_load_lists_are_no_ops(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "idle.yml").write_text(
        f"staging_root: {tmp_path}/staging\nstage:\nload:\n"
    )
    config = load_config(tmp_path / "idle.yml")
    load_targets(spark, config)
    assert (
        build_staging_report(spark, config, stage_feeds(spark, config)).isEmpty()
        and build_load_report(spark, config).isEmpty()
    )
    assert not (tmp_path / "staging").exists()


def test_deployment_example_is_valid_and_requires_secrets_before_any_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delenv("TILLS_PASSWORD", raising=False)
    example_path = Path(__file__).parents[1] / "examples" / "deployment.toml"
    config = load_config(
        CONFIG_DIR / "retail.toml",
        example_path,
        data_dir="unused",
        work_dir=str(tmp_path),
    )
    for run in (stage_feeds, refresh):
        with pytest.raises(KeyError, match="TILLS_PASSWORD"):
            run(spark, config)
    assert not list(tmp_path.iterdir())


FEED_CONFIG = {"source": {"kind": "connector", "location": "x"}}
WAREHOUSE_CONFIG = {"kind": "parquet", "root": "w"}


@pytest.mark.parametrize(
    ("mistake", "message"),
    [
        ({"stage": ["A"]}, "Not defined.*A"),
        ({"load": ["T"]}, "Not defined.*T"),
        ({"stage": ["A", "A"], "feeds": {"A": FEED_CONFIG}}, "twice"),
        ({"feeds": {"../A": FEED_CONFIG}}, "plain identifier"),
        ({"feeds": {"A": {"source": {"kind": "ftp"}}}}, "kind"),
        ({"feeds": {"A": FEED_CONFIG | {"promot": {}}}}, "promot"),
        (
            {
                "feeds": {
                    "A": {
                        "source": {
                            "kind": "delimited",
                            "location": "x",
                            "delimiter": "",
                        }
                    }
                }
            },
            "delimiter",
        ),
        # Dummy password for this test.
        (
            {
                "feeds": {
                    "A": {"source": {"kind": "connector", "options": {"password": "x"}}}
                }
            },
            "secrets",
        ),
        ({"targets": {"T": {"table": "t", "sources": []}}}, "query or a builder"),
        (
            {
                "load": ["T"],
                "targets": {"T": {"table": "t", "sources": ["A"], "query": "q"}},
            },
            "sources of T",
        ),
        (
            {
                "load": ["T"],
                "targets": {"T": {"table": "t", "sources": [], "query": "q"}},
            },
            "no warehouse",
        ),
        ({"checks": {"T": {"c": {"min_rows": 1}}}}, "named in checks"),
        ({"checks": {"T": {"c": {"min_rows": 1, "unique": ["a"]}}}}, "exactly one"),
        ({"staging_root": "${nowhere}"}, "nowhere"),
    ],
)
def test_invalid_config_is_rejected_at_parse_time(mistake, message):
    with pytest.raises(ConfigError, match=message):
        parse_config({"staging_root": "s"} | mistake)


def test_circular_lookup_dependencies_are_rejected():
    def make_target(dimension: str) -> dict:
        lookup = {"dimension": dimension, "column": "c", "member": "m", "flag": "f"}
        return {
            "table": "t",
            "sources": [],
            "query": "q",
            "key": {"column": "k"},
            "lookups": [lookup],
        }

    targets = {"A": make_target("B"), "B": make_target("A")}
    config = parse_config(
        {
            "staging_root": "s",
            "warehouse": WAREHOUSE_CONFIG,
            "targets": targets,
            "load": ["A", "B"],
        }
    )
    with pytest.raises(ConfigError, match="look each other up"):
        list(resolve_load_order(config))


def test_cli_preview_stage_and_load(spark, tmp_path, config, capsys):
    write_homes_file(tmp_path)
    common_args = [
        "-c",
        str(tmp_path / "mart.toml"),
        "--set",
        f"home={tmp_path}",
        "--date",
        "2024-01-01",
    ]
    main(["preview", "PEOPLE", *common_args])
    assert "12.7" in capsys.readouterr().out and not (tmp_path / "staging").exists()
    with pytest.raises(SystemExit, match="Not staged: HOMES, PEOPLE"):
        main(["load", *common_args])
    main(["stage", *common_args])
    main(["load", "RESIDENTS", *common_args])
    assert to_row_multiset(
        read_target(spark, config, "RESIDENTS")
    ) == expected_residents(DAY_1)
