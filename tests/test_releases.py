"""Tests for atomic releases: readers see all tables from the same run, no matter where a later run fails."""

import itertools
from datetime import date

import pytest
from pyspark.errors import PySparkException

from martsmith.plans.config import Config, ConfigError, parse_config
from martsmith.plans.load import load_targets
from martsmith.plans.refresh import refresh
from martsmith.plans.rollback import roll_back
from martsmith.plans.stage import stage_feeds
from martsmith.storage.warehouse import (
    CatalogWarehouse,
    JdbcWarehouse,
    PreparedLoad,
    ParquetWarehouse,
)
from tests.support import to_row_multiset

LOAD_DAY = date(2024, 1, 1)
DERBY_CONFIG = {
    "options": {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
    "rename": "RENAME TABLE {table} TO {name}",
}
TABLES = ["MART.PEOPLE", "MART.VISITS"]


def mart(base_dir, kind: str, fact_fails: bool = False) -> Config:
    """Build a config with a dimension and a fact table that references it.

    The dimension uses dense surrogate keys, so adding a name that sorts first shifts every key.
    """
    people_spec = {
        "query": "SELECT name FROM NAMES",
        "key": {"column": "person_key", "kind": "dense"},
    }
    visits_spec = {
        "query": f"SELECT name, if({fact_fails}, raise_error('lost'), 1) AS visits FROM NAMES WHERE name = 'b'",
        "lookups": [
            {"dimension": "PEOPLE", "column": "name", "member": "name", "flag": "known"}
        ],
    }
    warehouse_configs = {
        "parquet": {"root": f"{base_dir}/warehouse"},
        "jdbc": DERBY_CONFIG | {"url": f"jdbc:derby:{base_dir}/db;create=true"},
    }
    targets = {"PEOPLE": people_spec, "VISITS": visits_spec}
    return parse_config(
        {
            "staging_root": f"{base_dir}/staging",
            "warehouse": {"kind": kind} | warehouse_configs[kind],
            "feeds": {
                "NAMES": {
                    "source": {
                        "kind": "delimited",
                        "location": f"{base_dir}/names.csv",
                        "columns": ["name"],
                    }
                }
            },
            "targets": {
                name: spec | {"table": f"MART.{name}", "sources": ["NAMES"]}
                for name, spec in targets.items()
            },
            "stage": ["NAMES"],
            "load": list(targets),
        }
    )


def get_keys_for_person_b(read_table) -> list[int]:
    return [
        key
        for table in TABLES
        for name, key in to_row_multiset(read_table(table).select("name", "person_key"))
        if name == "b"
    ]


@pytest.mark.parametrize("kind", ["parquet", "jdbc"])
def test_failed_fact_load_keeps_old_dimension_and_resume_publishes_both(
    spark, tmp_path, kind
):
    config = mart(tmp_path, kind)

    def get_published_keys() -> list[int]:
        return get_keys_for_person_b(lambda table: config.warehouse.read(spark, table))

    (tmp_path / "names.csv").write_text("name\nb\n")
    refresh(spark, config, LOAD_DAY)
    (tmp_path / "names.csv").write_text("name\na\nb\n")
    with pytest.raises(PySparkException, match="lost"):
        refresh(spark, mart(tmp_path, kind, fact_fails=True), LOAD_DAY)
    assert get_published_keys() == [1, 1]

    with pytest.raises(ConfigError, match="VISITS holds keys of PEOPLE"):
        load_targets(spark, config.covering(load=["PEOPLE"]))
    assert refresh(spark, config).loaded == ["VISITS"] and get_published_keys() == [
        2,
        2,
    ]


def test_open_release_stays_readable_after_next_publish_and_can_be_restored(
    spark, tmp_path
):
    config = mart(tmp_path, "parquet")
    (tmp_path / "names.csv").write_text("name\nb\n")
    refresh(spark, config, LOAD_DAY)
    first_release = config.warehouse.open(spark)

    (tmp_path / "names.csv").write_text("name\na\nb\n")
    stage_feeds(spark, config, LOAD_DAY)
    with pytest.raises(PySparkException, match="lost"):
        load_targets(spark, mart(tmp_path, "parquet", fact_fails=True))
    assert len(list((tmp_path / "warehouse" / "MART" / "PEOPLE").iterdir())) == 1
    load_targets(spark, config)
    assert get_keys_for_person_b(first_release.read) == [
        1,
        1,
    ] and get_keys_for_person_b(config.warehouse.open(spark).read) == [2, 2]
    assert {load.place for load in first_release.loads.values()} <= set(
        config.warehouse.unused_folders(spark)
    )

    config.warehouse.roll_back(spark, first_release.number)
    assert get_keys_for_person_b(config.warehouse.open(spark).read) == [1, 1]


def test_rollback_rejects_fact_dimension_mismatch_and_unknown_release(spark, tmp_path):
    config = mart(tmp_path, "parquet")
    (tmp_path / "names.csv").write_text("name\nb\n")
    refresh(spark, config.covering(stage=["NAMES"], load=["PEOPLE"]), LOAD_DAY)
    (tmp_path / "names.csv").write_text("name\na\nb\n")
    refresh(spark, config, LOAD_DAY)
    for release_number, expected_error in [
        (1, "VISITS holds keys of PEOPLE"),
        (3, "no release 3"),
    ]:
        with pytest.raises(ConfigError, match=expected_error):
            roll_back(spark, config, release_number)
    assert get_keys_for_person_b(config.warehouse.open(spark).read) == [2, 2]


def test_retention_keeps_latest_releases_and_expires_unpublished_loads(spark, tmp_path):
    warehouse = ParquetWarehouse(root=str(tmp_path), keep_releases=2)
    unpublished_load = warehouse.prepare("NEW", spark.range(1))
    for row_count in range(3):
        warehouse.replace("T", spark.range(row_count))
    first_path, second_path = (
        warehouse.open(spark, release_number).loads["T"].place
        for release_number in (1, 2)
    )
    assert set(warehouse.unused_folders(spark)) == {first_path, second_path}
    assert warehouse.expired_folders(spark, ["NEW"]) == [
        unpublished_load.place,
        first_path,
    ]


def test_jdbc_publish_swaps_tables_atomically(spark, tmp_path):
    warehouse = JdbcWarehouse(
        url=f"jdbc:derby:{tmp_path}/db;create=true", **DERBY_CONFIG
    )
    warehouse.replace("FIRST_TABLE", spark.range(1))
    with pytest.raises(Exception, match="does not exist"):
        warehouse.publish(
            spark,
            [
                warehouse.prepare("FIRST_TABLE", spark.range(2)),
                PreparedLoad("SECOND_TABLE", "VANISHED"),
            ],
        )
    assert to_row_multiset(warehouse.read(spark, "FIRST_TABLE")) == {(0,): 1}


def test_discard_skips_published_loads(spark, tmp_path):
    warehouse = ParquetWarehouse(root=str(tmp_path))
    warehouse.replace("T", spark.range(1))
    warehouse.discard(spark, list(warehouse.open(spark).loads.values()))
    assert to_row_multiset(warehouse.read(spark, "T")) == {(0,): 1}


def test_sql_reads_consistent_snapshot_after_each_catalog_change(
    spark, tmp_path, monkeypatch
):
    warehouse = CatalogWarehouse(root=str(tmp_path))
    original_define = CatalogWarehouse._define
    observed_runs = []

    def publish(run: int, stop_after: int | None = None) -> None:
        change_counter = itertools.count(1)

        def spy_define(*args) -> None:
            original_define(*args)
            observed_runs.append(
                tuple(
                    spark.sql(
                        "SELECT a.run, b.run FROM TOGETHER.A a JOIN TOGETHER.B b"
                    ).first()
                )
            )
            if next(change_counter) == stop_after:
                raise ConnectionError("stopped")

        with monkeypatch.context() as patch, warehouse.drafting(spark) as draft:
            patch.setattr(
                CatalogWarehouse, "_define", spy_define if run > 1 else original_define
            )
            draft.write(
                "TOGETHER.A",
                spark.sql(f"SELECT {run} AS run, 'x' AS only_in_run_{run}"),
            )
            draft.write("TOGETHER.B", spark.sql(f"SELECT {run} AS run"))

    publish(1)
    with pytest.raises(ConnectionError):
        publish(2, stop_after=1)
    with pytest.raises(ConnectionError):
        publish(3, stop_after=4)
    publish(4)
    assert [runs for runs, _ in itertools.groupby(observed_runs)] == [
        (1, 1),
        (3, 3),
        (4, 4),
    ]
    assert spark.table("TOGETHER.A").columns == ["run", "only_in_run_4"]
