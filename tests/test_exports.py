"""Test delimited file exports the way a downstream system without Spark would validate them."""

import json
import zlib
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from martsmith.definitions import load_definition
from martsmith.mart.publishing import warehouse_unload
from martsmith.storage import files
from martsmith.storage.exports import DamagedExportError, DelimitedExport, record_text
from tests.support import assert_results_equal, make_df, to_row_multiset, run_sql

SCHEMA = "id long, amount decimal(12,2), note string"
ROWS = [(n % 150, Decimal(n) / 4, "é" * (n % 40)) for n in range(200)] + [
    (None, None, None),
    (1, None, "x" * 5000),
]


def read_latest_export(destination: Path) -> tuple[list[Path], dict[str, dict]]:
    export_dir = (
        destination
        / json.loads(max((destination / "deliveries").glob("0*.json")).read_text())[
            "folder"
        ]
    )
    lines = [
        line
        for path in (export_dir / "manifest").glob("part-*")
        for line in path.read_text().splitlines()
    ]
    entries = [json.loads(line, parse_float=Decimal) for line in lines]
    return sorted((export_dir / "data").glob("part-*")), {
        entry.pop("file_name"): entry for entry in entries
    }


def test_export_respects_size_limit_and_writes_rows_exactly_once_after_retry(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*args) -> None:
        raise ConnectionError("stopped")

    export = DelimitedExport(
        destination=str(tmp_path),
        delimiter=";",
        max_file_bytes=1000,
        amount_column="amount",
    )
    export.deliver(make_df(spark, SCHEMA, []))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_record", fail_commit)
        export.deliver(make_df(spark, SCHEMA, ROWS[:3]))
    export.verify(spark)
    assert read_latest_export(tmp_path) == ([], {})

    export.deliver(make_df(spark, SCHEMA, ROWS).coalesce(2))
    (paths, manifest), exported_records = read_latest_export(tmp_path), Counter()
    for path in paths:
        header, *records = path.read_text(encoding="utf-8").splitlines()
        assert header == "id;amount;note" and (
            path.stat().st_size <= 1000 or len(records) == 1
        )
        assert manifest.pop(path.name) == {
            "file_rows": len(records),
            "file_bytes": path.stat().st_size,
            "file_amount": sum(
                Decimal(record.split(";")[1] or 0) for record in records
            ),
            "file_crc": sum(zlib.crc32(record.encode()) for record in records),
        }
        exported_records.update(records)
    expected = [
        f'{row_id};{amount:.2f};"{note}"' for row_id, amount, note in ROWS[:-2]
    ] + [";;", f'1;;"{ROWS[-1][2]}"']
    assert not manifest and exported_records == Counter(expected)


def test_verify_detects_missing_truncated_or_modified_file(spark, tmp_path):
    export = DelimitedExport(destination=str(tmp_path))
    export.deliver(make_df(spark, SCHEMA, ROWS[20:24]).coalesce(2))
    path = read_latest_export(tmp_path)[0][0]
    original = path.read_bytes()
    # Remove Hadoop's checksum sidecar, which would not be transferred with the file.
    path.with_name(f".{path.name}.crc").unlink()
    for corrupted in (
        original[:-1],
        original[:-4],
        original.replace(b"5.", b"6."),
        None,
    ):
        path.unlink()
        if corrupted:
            path.write_bytes(corrupted)
        with pytest.raises(DamagedExportError, match=path.name):
            export.verify(spark)


def test_serialization_of_all_types_is_time_zone_independent(spark):
    schema = "a timestamp_ntz, b timestamp, c decimal(12,2), d string, e string, f array<string>, g binary, h boolean"
    timestamps = datetime(2023, 3, 12, 2, 30, 0, 500), datetime(
        2023, 3, 12, 2, 30, tzinfo=UTC
    )
    df = make_df(
        spark,
        schema,
        [(*timestamps, Decimal("-0.5"), 'a"|\n', "", ["x"], b"\x01", None)],
    )
    expected = '2023-03-12 02:30:00.000500|2023-03-12 02:30:00.000000|-0.50|"a""|\n"|""|"[""x""]"|01|'
    assert df.select(record_text(df.schema, "|")).first()[0] == expected


def test_retail_extract_matches_reference_sql(spark, as_if_large, odd_data):
    result_df = warehouse_unload(spark, odd_data)
    assert_results_equal(
        result_df.select("record_text"),
        run_sql(odd_data, load_definition("exported_records")),
    )
    assert all(
        manifest_count == actual_count
        for (_, manifest_count), actual_count in to_row_multiset(
            result_df.select("file_name", "file_rows")
        ).items()
    )
