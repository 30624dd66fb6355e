import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from martsmith.concurrency import run_concurrently
from martsmith.storage import files, scratch
from martsmith.storage.tables import MAX_LOADS, StoredTable
from tests.support import LARGE_DATA_SETTINGS, make_df, to_row_multiset, settings

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "a table"))


def test_failed_load_leaves_table_unchanged(spark, table):
    table.replace(make_df(spark, SCHEMA, [(1, "a")]))
    failing_expr = "if(id = 99, raise_error('x'), 'b') AS value"
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "int(id) AS key", failing_expr
    )
    for load in (table.replace, table.append, lambda df: table.merge(df, ["key"])):
        with pytest.raises(PySparkException):
            load(failing_df)
    assert to_row_multiset(table.read()) == {(1, "a"): 1}


def test_merge_upserts_and_deletes_with_null_safe_keys(spark, table):
    table.replace(
        make_df(
            spark,
            SCHEMA,
            [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (4, "d"), (4, "d")],
        )
    )
    original_df = table.read()
    changes_df = make_df(spark, SCHEMA, [(1, None), (None, "e"), (3, "f")])
    table.merge(changes_df, ["key"])
    assert to_row_multiset(table.read()) == {
        (1, None): 1,
        (2, "b"): 1,
        (None, "e"): 1,
        (3, "f"): 1,
        (4, "d"): 2,
    }
    table.merge(
        make_df(spark, SCHEMA, [(5, "g")]),
        ["key"],
        replacing=make_df(spark, "key int", [(2,), (None,)]),
    )
    assert to_row_multiset(table.read()) == {
        (1, None): 1,
        (3, "f"): 1,
        (4, "d"): 2,
        (5, "g"): 1,
    }
    assert original_df.count() == 6


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["value"])
    table.replace(
        make_df(
            spark, SCHEMA, [(1, "a/b c"), (2, "a/b c"), (3, "kept"), (4, None)]
        ).coalesce(1)
    )
    for _ in range(2):
        table.merge(make_df(spark, SCHEMA, [(1, "a/b c"), (4, "moved")]), ["key"])
    assert to_row_multiset(table.read()) == {
        (1, "a/b c"): 1,
        (2, "a/b c"): 1,
        (3, "kept"): 1,
        (4, "moved"): 1,
    }
    assert len(list(tmp_path.glob("data/*/value=kept/*.parquet"))) == 1


def test_append_is_idempotent_per_batch_and_rejects_out_of_order_batches(spark, table):
    df = make_df(spark, SCHEMA, [(1, "a")])
    for batch_id in (0, 0, 1, 1):
        table.append(df, batch_id)
    assert to_row_multiset(table.read()) == {(1, "a"): 2}
    with pytest.raises(ValueError, match="out of order"):
        table.append(df, 0)


def test_read_returns_latest_version_after_many_loads(spark, table):
    assert not table.exists()
    for load_index in range(9):
        table.replace(spark.range(load_index, load_index + 1))
        assert StoredTable(spark, table.path).read().first().id == load_index


def test_only_replace_allows_schema_changes(spark, table):
    table.replace(make_df(spark, SCHEMA, [(1, "a")]))
    with pytest.raises(ValueError, match="columns"):
        table.append(make_df(spark, "key long, value string", [(2, "b")]))
    table.replace(make_df(spark, "other long", []))
    assert table.read().dtypes == [("other", "bigint")] and table.read().isEmpty()


def test_compaction_preserves_rows_and_batch_id_and_leaves_old_directories_unused(
    spark, table
):
    for batch_id in range(3):
        table.append(make_df(spark, SCHEMA, [(batch_id, "a")]), batch_id)
    assert table.unused_folders() == []
    table.compact()
    assert (
        len(table.read().inputFiles()) == 1
        and table.read().count() == 3
        and table.holds_batch(2)
    )
    assert len(table.unused_folders()) == 3 and all(
        Path(directory).exists() for directory in table.unused_folders()
    )


def test_mixed_loads_match_reference_model_and_limit_directory_count(spark, table):
    rng, expected = random.Random(3), []
    for load_index in range(22):
        rows = [
            (rng.choice([None, *range(40)]), f"v{load_index % 5}")
            for _ in range(300 if load_index == 0 else 4)
        ]
        changes_df, key_index = make_df(spark, SCHEMA, rows), int(
            load_index in (15, 16)
        )
        if load_index % 4 == 3:
            table.append(changes_df)
        else:
            table.merge(changes_df, [changes_df.columns[key_index]])
            expected = [
                row
                for row in expected
                if row[key_index] not in {new_row[key_index] for new_row in rows}
            ]
        expected += rows
        assert len(table.folders()) <= MAX_LOADS
        if load_index % 7 == 0 or load_index == 12:
            assert to_row_multiset(table.read()) == Counter(expected)
    for keys in ([], [None, 3, 7], range(-300, 20)):
        matched_df = table.rows_with(
            make_df(spark, "key int", [(key,) for key in keys])
        )
        assert to_row_multiset(matched_df) == Counter(
            row for row in expected if row[0] in keys
        )


def test_write_record_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_record(spark, f"{tmp_path}/r.json", {"first": "é"})
    with pytest.raises(FileExistsError):
        files.write_record(spark, f"{tmp_path}/r.json", {})
    assert files.read_record(spark, f"{tmp_path}/r.json") == {"first": "é"}


def test_scratch_tables_are_written_to_shared_directory(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    materialized_df, count = scratch.materialize_counted(spark.range(10), "id > 6")
    assert count == 3 and all(
        shared_dir in path for path in materialized_df.inputFiles()
    )
    assert (
        scratch.materialize_counted(
            materialized_df.join(materialized_df.where("id < 0"), "id")
        )[1]
        == 0
    )


def test_small_scratch_table_has_few_files_without_partition_coalescing(spark):
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "50"}):
        materialized_df, count = scratch.materialize_counted(
            spark.range(1000).groupBy("id").count()
        )
        assert (
            scratch.materialize_counted(materialized_df.where("id < 0").distinct())[1]
            == 0
        )
    assert (
        count == 1000
        and len(materialized_df.inputFiles()) <= spark.sparkContext.defaultParallelism
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def create_scratch_table() -> Path:
        return Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        ).parent

    existing_dir = create_scratch_table()
    with pytest.raises(ZeroDivisionError), scratch.own_scratch():
        scoped_dirs = run_concurrently(spark, [create_scratch_table] * 2)
        assert all(directory.exists() for directory in scoped_dirs)
        raise ZeroDivisionError
    assert (
        not any(directory.exists() for directory in scoped_dirs)
        and existing_dir.exists()
        and create_scratch_table().exists()
    )
