"""Tests that compaction rewrites files without changing rows, even when interrupted."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from martsmith.storage.history import FeedHistory
from martsmith.storage.snapshots import StagingArea
from martsmith.storage.upkeep import Upkeep, maintain
from tests.support import to_row_multiset

OLD, TIDY, SMALL, LARGE = (date(2024, 1, day) for day in (1, 20, 21, 22))
TODAY = date(2024, 1, 30)
MAINTENANCE_POLICY = Upkeep(retention_days=10, file_bytes=40_000, file_rows=10)


@pytest.fixture
def staging(spark, tmp_path) -> StagingArea:
    staging = StagingArea(spark, str(tmp_path))
    for day, num_rows, num_partitions in [
        (OLD, 4, 2),
        (TIDY, 4, 1),
        (SMALL, 6, 3),
        (LARGE, 6000, 8),
    ]:
        duplicated_df = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
            "md5(string(id DIV 2)) AS text"
        )
        staging.append(
            "F", duplicated_df.selectExpr("*", f"DATE '{day}' AS ins_dt"), [day]
        )
    return staging


def list_partition_files(
    staging: StagingArea, day: date | str = "*"
) -> set[tuple[Path, int]]:
    return {
        (path, path.stat().st_mtime_ns)
        for path in Path(staging.root).glob(f"F/ins_dt={day}/*.parquet")
    }


def read_all_rows(staging: StagingArea):
    return to_row_multiset(FeedHistory.of(staging, "F").rows())


def test_compacts_only_fragmented_retained_partitions_and_is_idempotent(spark, staging):
    expected_rows = read_all_rows(staging)
    untouched_files = list_partition_files(staging, OLD) | list_partition_files(
        staging, TIDY
    )
    result = maintain(staging, "F", TODAY, MAINTENANCE_POLICY)
    assert (result.compacted, result.expired_folders) == (
        [SMALL, LARGE],
        [staging.day_folder("F", OLD)],
    )
    assert [len(list_partition_files(staging, day)) for day in (SMALL, LARGE)] == [
        1,
        3,
    ] and untouched_files < list_partition_files(staging)
    assert (
        read_all_rows(staging)
        == to_row_multiset(spark.read.parquet(f"{staging.root}/F"))
        == expected_rows
    )

    files_after_compaction = list_partition_files(staging)
    future_result = maintain(staging, "F", date(2030, 1, 1), MAINTENANCE_POLICY)
    assert (
        not maintain(staging, "F", TODAY, MAINTENANCE_POLICY).compacted
        and list_partition_files(staging) == files_after_compaction
    )
    assert len(future_result.expired_folders) == 3 and not staging.unused_folders("F")


def test_interrupted_partition_overwrite_loses_no_data(spark, staging, monkeypatch):
    def fail_during_overwrite(area: StagingArea, *args) -> None:
        original_overwrite(area, *args)
        shutil.rmtree(area.day_folder("F", LARGE))
        raise ConnectionError("stopped")

    expected_rows = read_all_rows(staging)
    original_overwrite = StagingArea._overwrite
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StagingArea, "_overwrite", fail_during_overwrite)
        maintain(staging, "F", TODAY, MAINTENANCE_POLICY)
    assert (
        read_all_rows(staging) == expected_rows
        and staging.read("F").count() == 6000
        and not staging.unused_folders("F")
    )

    maintain(staging, "F", TODAY, MAINTENANCE_POLICY)
    assert (
        to_row_multiset(spark.read.parquet(f"{staging.root}/F")) == expected_rows
        and len(staging.unused_folders("F")) == 1
    )
    staging.write("F", spark.range(1), TODAY)
    assert staging.load_dates("F") == [TODAY]


def test_compaction_raises_instead_of_dropping_appended_columns(spark, staging):
    staging.append(
        "F",
        spark.sql(f"SELECT 'a' AS text, 1 AS extra, DATE '{SMALL}' AS ins_dt"),
        [SMALL],
    )
    with pytest.raises(ValueError, match="extra"):
        maintain(staging, "F", TODAY, MAINTENANCE_POLICY)
