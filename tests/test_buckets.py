"""Tests for colocated fact and dimension tables that share the same bucketing."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, spark_partition_id

from martsmith.definitions import load_definition
from martsmith.mart.colocated import colocated_mart_load
from martsmith.plans.colocate import (
    open_colocated_tables,
    extend_colocated,
    maintain_colocated,
    store_colocated,
)
from martsmith.plans.config import ColocationConfig, SurrogateKey
from martsmith.plans.stage import stage_feeds
from martsmith.storage import files
from martsmith.storage.buckets import ColocatedTables
from tests.support import assert_results_equal, to_row_multiset, run_sql
from tests.test_releases import mart

BUCKETS, MEMBERS, SALES = 8, 500, 24_000


def sales(spark, hot_key: int) -> DataFrame:
    """Build skewed facts: a third of the rows have ``hot_key``, and a tenth of the rest have no dimension member."""
    key_expr = f"CASE WHEN id % 3 = 0 THEN {hot_key} WHEN id % 10 = 1 THEN -1 ELSE pmod(hash(id), {MEMBERS}) END"
    return spark.range(SALES).selectExpr(
        f"bigint({key_expr}) AS member_key", "1 AS amount"
    )


def stop(*arguments) -> None:
    raise ConnectionError("stopped")


@pytest.fixture
def tables(spark, tmp_path) -> ColocatedTables:
    tables = ColocatedTables(spark, str(tmp_path / "star schema"))
    members_df = spark.range(MEMBERS).selectExpr(
        "id AS member_key", "string(id) AS name"
    )
    tables.store(members_df, sales(spark, 7), "member_key", BUCKETS)
    return tables


def test_append_preserves_existing_files_and_join_avoids_shuffle_and_skew(
    spark, tables, capsys
):
    def get_file_mtimes() -> set[tuple[Path, int]]:
        return {
            (path, path.stat().st_mtime_ns)
            for path in Path(tables.root).rglob("*.parquet")
        }

    files_before = get_file_mtimes()
    tables.append(sales(spark, 8))
    assert (
        files_before < get_file_mtimes()
        and len(tables.facts().inputFiles()) == 2 * BUCKETS
    )
    assert to_row_multiset(tables.dimension()) == {
        (n, str(n)): 1 for n in range(MEMBERS)
    }
    expected_df = (
        sales(spark, 7)
        .union(sales(spark, 8))
        .join(tables.dimension(), "member_key", "left")
    )
    assert to_row_multiset(tables.matched()) == to_row_multiset(expected_df)

    tables.matched().explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and len(re.findall("Bucketed: true", plan)) == 2
    rows_per_task = to_row_multiset(tables.matched().select(spark_partition_id()))
    assert (
        len(rows_per_task) == BUCKETS
        and max(rows_per_task.values()) < 1.5 * 2 * SALES / BUCKETS
    )


def test_append_is_atomic_and_idempotent(spark, tables, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_record", stop)
        tables.append(sales(spark, 8), batch=1)
    assert tables.matched().count() == SALES and len(tables.unused_folders()) == 2
    for _ in range(2):
        tables.append(sales(spark, 8), batch=1)
    with pytest.raises(ValueError, match="has the columns"):
        tables.append(sales(spark, 8).drop("amount"))

    # Simulate a new Spark application, which starts with an empty catalog.
    for table in spark.catalog.listTables(pattern="colocated_*"):
        spark.sql(f"DROP TABLE {table.name}")
    assert (
        ColocatedTables(spark.newSession(), tables.root).matched().count() == 2 * SALES
    )


def test_new_member_joins_all_splits_of_hot_key_and_duplicate_key_is_rejected(
    spark, tables
):
    new_member_df = spark.sql("SELECT 900L AS member_key, 'new' AS name")
    tables.append(sales(spark, 900))
    tables.append(sales(spark, 900).limit(1), members=new_member_df)
    with pytest.raises(ValueError, match="already has the member_key 900"):
        tables.append(sales(spark, 900), members=new_member_df)
    assert to_row_multiset(tables.matched().where("member_key = 900")) == {
        (900, 1, "new"): SALES // 3 + 1
    }
    assert tables.dimension().count() == MEMBERS + 1


def test_compaction_merges_small_loads_into_one_file_per_bucket_and_skips_large_loads(
    spark, tables, monkeypatch
):
    tables.append(
        spark.range(SALES).selectExpr("id AS member_key", "hash(id) AS amount")
    )
    tables.compact(file_bytes=1 << 30)
    large_files = set(tables.facts().inputFiles())
    for batch_id in range(2):
        tables.append(sales(spark, 10 + batch_id).limit(600), batch_id)
    rows_before = to_row_multiset(tables.matched())

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_record", stop)
        tables.compact(file_bytes=10_000)
    assert (
        tables.compact(file_bytes=10_000) == 2
        and tables.compact(file_bytes=10_000) == 0
    )
    assert to_row_multiset(tables.matched()) == rows_before and tables.holds_batch(1)
    active_files = set(tables.facts().inputFiles())
    assert large_files < active_files and len(active_files) == 2 * BUCKETS
    assert not any(
        Path(folder).name in path
        for folder in tables.unused_folders()
        for path in active_files
    )


@pytest.mark.parametrize("kind", ["dense", "stable"])
def test_appended_facts_join_new_members_and_rebucketing_preserves_keys(
    spark, tmp_path, kind
):
    config = mart(tmp_path, "parquet")
    colocation = ColocationConfig(
        root=f"{tmp_path}/star", dimension="PEOPLE", fact="VISITS", buckets=2
    )
    people_target = replace(
        config.targets["PEOPLE"], key=SurrogateKey(column="person_key", kind=kind)
    )
    config = replace(
        config,
        colocation=colocation,
        targets=config.targets | {"PEOPLE": people_target},
    )
    tables = open_colocated_tables(spark, config)
    (tmp_path / "names.csv").write_text("name\nc\n")
    stage_feeds(spark, config)
    store_colocated(spark, config)
    initial_members = to_row_multiset(tables.dimension())

    (tmp_path / "names.csv").write_text("name\nb\nc\n")
    stage_feeds(spark, config)
    extend_colocated(spark, config, batch=1, with_new_members=True)
    ((key, name),) = to_row_multiset(tables.dimension()) - initial_members
    assert (
        name == "b"
        and len(
            maintain_colocated(
                spark, replace(config, colocation=replace(colocation, buckets=3))
            )
        )
        == 1
    )
    assert to_row_multiset(tables.dimension()) == {**initial_members, (key, "b"): 1}
    assert to_row_multiset(tables.matched()) == {(key, "b", 1, True, "b"): 1}


def test_empty_tables_support_store_and_append(spark, tmp_path):
    tables = ColocatedTables(spark, str(tmp_path))
    empty_df = sales(spark, 7).limit(0)
    tables.store(empty_df.toDF("member_key", "size"), empty_df, "member_key", 2)
    assert tables.matched().collect() == []
    tables.append(sales(spark, 7).limit(1))
    assert to_row_multiset(tables.matched()) == {(7, 1, None): 1}


def test_retail_report_matches_reference_sql_and_uses_lowest_member_key_per_consumer(
    spark, as_if_large, odd_data, tmp_path
):
    report_df = colocated_mart_load(spark, odd_data, str(tmp_path))
    expected = run_sql(odd_data, load_definition("sales_by_feed_and_consumer"))
    assert_results_equal(report_df.select(*expected.column_names), expected)
    columns = ["cnsm_id", "regis_key", "regis_channel", "state"]
    members_df = (
        ColocatedTables(spark, f"{tmp_path}/colocated")
        .dimension()
        .select(*columns)
        .orderBy(desc("regis_key"))
    )
    min_key_members = {row.cnsm_id: tuple(row) for row in members_df.collect()} | {
        None: (None, -1, None, None)
    }
    assert set(to_row_multiset(report_df.select(*columns))) <= set(
        min_key_members.values()
    )
