from datetime import date

import pytest
from pyspark.errors import PySparkException

from martsmith.storage.snapshots import (
    EmptyDeliveryError,
    MissingSnapshotError,
    StagingArea,
)
from tests.support import make_df, to_row_multiset, settings

DAY_1 = date(2024, 1, 1)
DAY_2 = date(2024, 1, 2)
DAY_3 = date(2024, 1, 3)


@pytest.fixture
def staging(spark, tmp_path) -> StagingArea:
    return StagingArea(spark, str(tmp_path))


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_write_overwrites_previous_partitions_and_schema(
    spark, staging, tmp_path, session_mode
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}):
        staging.write("F", make_df(spark, "old string", [("a",)]), DAY_1)
        staging.write(
            "F",
            make_df(spark, "INS_DT string, new int", [("stale", 1), ("stale", 1)]),
            DAY_2,
        )
    assert [path.name for path in (tmp_path / "F").glob("ins_dt=*")] == [
        "ins_dt=2024-01-02"
    ]
    assert staging.read("F").columns == ["new", "ins_dt"]
    assert (
        to_row_multiset(staging.read("F"))
        == to_row_multiset(spark.read.parquet(str(tmp_path / "F")))
        == {(1, DAY_2): 2}
    )


def test_write_rejects_empty_input_unless_allowed(spark, staging):
    df = make_df(spark, "n int", [(1,)])
    staging.write("F", df, DAY_1)
    with pytest.raises(EmptyDeliveryError):
        staging.write("F", df.limit(0), DAY_2)
    assert to_row_multiset(staging.read("F")) == {(1, DAY_1): 1}

    staging.write("F", df.limit(0), DAY_2, allow_empty=True)
    assert (
        staging.read("F").dtypes == [("n", "int"), ("ins_dt", "date")]
        and staging.read("F").isEmpty()
    )


def test_keep_history_preserves_other_partitions_and_supports_as_of_reads(
    spark, staging
):
    staging.backfill(
        "F",
        make_df(spark, "n int, day date", [(1, DAY_1), (2, DAY_1), (3, DAY_3)]),
        "day",
    )
    staging.write("F", make_df(spark, "n int", [(9,)]), DAY_1, keep_history=True)
    assert staging.load_dates("F") == [DAY_1, DAY_3]
    assert to_row_multiset(staging.read("F", DAY_2)) == {(9, DAY_1): 1}
    assert to_row_multiset(staging.read("F")) == {(3, DAY_3): 1}
    assert all("ins_dt=2024-01-03" in path for path in staging.read("F").inputFiles())
    with pytest.raises(MissingSnapshotError):
        staging.read("F", date(2023, 12, 31))


def test_read_ignores_partially_written_snapshot(spark, staging):
    staging.write("F", make_df(spark, "n long", [(1,)]), DAY_1, keep_history=True)
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS n"
    )
    with pytest.raises(PySparkException):
        staging.write("F", failing_df, DAY_2, keep_history=True)
    assert to_row_multiset(staging.read("F")) == {(1, DAY_1): 1}


def test_write_does_not_overwrite_directory_with_unrelated_files(
    spark, staging, tmp_path
):
    (tmp_path / "F").mkdir()
    (tmp_path / "F" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        staging.write("F", make_df(spark, "n int", [(1,)]), DAY_1)
    assert (tmp_path / "F" / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("keep_history", [False, True])
def test_failed_write_leaves_complete_snapshot_readable(
    spark, staging, tmp_path, monkeypatch, keep_history
):
    def make_range_df(expression: str):
        return spark.range(100, numPartitions=4).selectExpr(f"{expression} AS n")

    staging.write("F", make_range_df("1L"), DAY_1)
    with pytest.raises(PySparkException):
        staging.write(
            "F",
            make_range_df("if(id = 99, raise_error('lost'), id)"),
            DAY_1,
            keep_history=keep_history,
        )
    assert to_row_multiset(staging.read("F")) == {(1, DAY_1): 100}

    def fail_after_overwrite(area: StagingArea, *args) -> None:
        if area.root == staging.root:
            raise ConnectionError("stopped")
        original_mark_finished(area, *args)

    original_mark_finished = StagingArea._mark_finished
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StagingArea, "_mark_finished", fail_after_overwrite)
        staging.write("F", make_range_df("2L"), DAY_1, keep_history=keep_history)
    assert to_row_multiset(staging.read("F")) == {(2, DAY_1): 100}

    staging.write("F", make_range_df("3L"), DAY_2)
    assert staging.load_dates("F") == [DAY_2] and to_row_multiset(
        spark.read.parquet(str(tmp_path / "F"))
    ) == {(3, DAY_2): 100}


def test_append_does_not_commit_temporary_files_from_crashed_append(
    spark, staging, tmp_path
):
    df = make_df(spark, "n int, ins_dt date", [(1, DAY_1)])
    df.write.parquet(
        f"{tmp_path}/F/_temporary/0/task_202401010000000000_0001_m_000000",
        partitionBy="ins_dt",
    )
    staging.append("F", df, [DAY_1])
    assert to_row_multiset(staging.read("F")) == {(1, DAY_1): 1}
