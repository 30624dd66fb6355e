"""Test parsing of raw JSON lines, using Python's json module as the reference."""

import json
import time
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from martsmith.feeds import LOAD_DATE
from martsmith.staging import documents
from martsmith.storage.snapshots import StagingArea
from tests.support import make_df, to_row_multiset, sample_data, write_tables

# Synthetic test data; most lines are deliberately malformed.
EDGE_CASE_LINES = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"consumer_id":"a"}]',
    "{}",
    ' \t{"consumer_id":"padded"}\r\n',
    '{"consumer_id":"cut',
    '{"consumer_id":"a"} x',
    '{"consumer_id":"a"}{}',
    '{"consumer_id":"a"},1',
    '{"a":1}]',
    "{'consumer_id':'a'}",
    '{"consumer_id":"a",}',
    '{"consumer_id":01}',
    '{"consumer_id":NaN}',
    '{"a":"\t"}',
    "\xa0{}",
    '{"consumer_id":-12}',
    '{"consumer_id":0}',
    '{"consumer_id":-0}',
    '{"consumer_id":0,"x":-0}',
    '{"consumer_id":1.0}',
    '{"consumer_id":1e2}',
    '{"consumer_id":' + "9" * 30 + "}",
    '{"consumer_id":' + "9" * 50 + "}",
    '{"consumer_id":true}',
    '{"consumer_id":null}',
    '{"consumer_id":["a"]}',
    '{"consumer_id":{"a":1}}',
    '{"consumer_id":"null"}',
    '{"consumer_id":" \\u00e9\\n\\"\\ud83d\\ude00"}',
    '{"consumer\\u005fid":"escaped"}',
    '{"Consumer_Id":"a"}',
    '{"_id":"plain","address":"1 Elm St"}',
    '{"_id":{"$oid":5},"address":[{"city":"a"}]}',
    '{"address":{"City":"a","city":"","state":7,"street":{"no":1}}}',
    '{"address":"{\\"city\\":\\"a\\"}"}',
    '{"a.b":1,"a":{"b":2,"c":{"d":{"e":{"f":null}}}},"":{"":[]},"${x}":1,"it\'s `q`":false}',
]


class IntegerLiteral(str):
    pass


def parse_json_object(line: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(
            line, parse_int=IntegerLiteral, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_string_at_path(value: object, *path: str) -> str | None:
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value if isinstance(value, str) else None


def members(document: dict, parent_path: tuple = ()) -> Iterator[tuple[str, str]]:
    json_types = {
        IntegerLiteral: "number",
        float: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    for name, value in document.items():
        yield ".".join((*parent_path, name)), json_types.get(type(value), "null")
        if isinstance(value, dict):
            yield from members(value, (*parent_path, name))


@pytest.fixture(params=["odd", "sample"])
def export(request, spark, tmp_path) -> tuple[str, dict[int, str]]:
    if request.param == "odd":
        data_dir = write_tables(
            tmp_path / "data", address_export=list(enumerate(EDGE_CASE_LINES * 2))
        )
    else:
        data_dir = sample_data("sf0.01")
    table = pq.read_table(f"{data_dir}/address_export.parquet")
    return data_dir, dict(zip(table["line_id"].to_pylist(), table["doc"].to_pylist()))


def test_stages_known_fields_and_quarantines_invalid_lines(spark, tmp_path, export):
    data_dir, lines = export
    paths = [
        ("_id", "$oid"),
        ("consumer_id",),
        ("address", "street"),
        ("address", "city"),
        ("address", "state"),
    ]
    expected = {
        (
            line_id,
            parse_json_object(line) is not None,
            *(get_string_at_path(parse_json_object(line), *path) for path in paths),
        ): 1
        for line_id, line in lines.items()
    }
    assert (
        to_row_multiset(documents.document_export_scan(spark, data_dir, str(tmp_path)))
        == expected
    )
    quarantined_df = StagingArea(spark, f"{tmp_path}/quarantine").read(documents.FEED)
    assert to_row_multiset(quarantined_df) == {
        (n, line, LOAD_DATE): 1
        for n, line in lines.items()
        if parse_json_object(line) is None
    }


def test_schema_profile_counts_every_field(spark, export):
    data_dir, lines = export
    line_ids_by_field = defaultdict(set)
    for line_id, line in lines.items():
        for field in members(parse_json_object(line) or {}):
            line_ids_by_field[field].add(line_id)
    expected = {
        (*field, len(line_ids), min(line_ids)): 1
        for field, line_ids in line_ids_by_field.items()
    }
    assert (
        to_row_multiset(documents.document_schema_census(spark, data_dir)) == expected
    )


def test_schema_inference_reconciles_mixed_types(spark, tmp_path):
    lines = [
        '{"n":1,"mixed":7,"price":2,"ok":true,"address":{"city":"a"},"tags":["x",1],"line_id":"own","never":null}',
        '{"n":2,"mixed":"b","price":2.25,"address":{"City":"b","city":null}}',
        '{"mixed":false,"address":"1 Elm St"}',
        "not a document",
    ]
    export_df = make_df(spark, "address_export", list(enumerate(lines)))
    staged_df = documents.stage_all_fields(export_df, str(tmp_path), LOAD_DATE)
    columns = staged_df.drop("ins_dt").orderBy("line_id").toArrow().to_pydict()
    assert columns == {
        "line_id": [0, 1, 2],
        "address": [None, None, "1 Elm St"],
        "address_city": ["a", None, None],
        "address_city_2": [None, "b", None],
        "line_id_2": ["own", None, None],
        "mixed": ["7", "b", "false"],
        "n": [1, 2, None],
        "never": [None, None, None],
        "ok": [True, None, None],
        "price": [Decimal("2"), Decimal("2.25"), None],
        "tags": ['["x",1]', None, None],
    }


def test_schema_inference_preserves_all_values(spark, tmp_path, export):
    data_dir, lines = export
    staged_df = documents.stage_with_discovered_schema(
        spark, data_dir, str(tmp_path)
    ).drop("ins_dt")
    non_null_counts = {
        row[0]: sum(value is not None for value in row[1:])
        for row in to_row_multiset(staged_df)
    }

    def count_non_null_values(document: dict) -> int:
        return sum(
            (
                count_non_null_values(value)
                if isinstance(value, dict)
                else value is not None
            )
            for value in document.values()
        )

    assert non_null_counts == {
        line_id: count_non_null_values(parse_json_object(line))
        for line_id, line in lines.items()
        if parse_json_object(line) is not None
    }


def test_flattens_many_sparse_fields_into_columns(spark, tmp_path):
    lines = [
        (n, json.dumps({"common": n} | {f"key{n}_{k}": k for k in range(300)}))
        for n in range(5)
    ]
    staged_df = documents.stage_all_fields(
        make_df(spark, "address_export", lines), str(tmp_path), LOAD_DATE
    )
    assert len(staged_df.columns) == 1503 and "doc" not in staged_df.columns
    assert to_row_multiset(staged_df.select("common", "key4_299")) == {
        (n, 299 if n == 4 else None): 1 for n in range(5)
    }


def test_dynamic_keys_beyond_max_fields_overflow_into_map(spark, tmp_path):
    lines = [
        (n, json.dumps({"common": n, "visits": {f"C{n:05d}": [n]}}))
        for n in range(10_000)
    ]
    staged_df = documents.stage_all_fields(
        make_df(spark, "address_export", lines), str(tmp_path), LOAD_DATE, max_fields=2
    )
    assert staged_df.columns == [
        "line_id",
        "common",
        "visits_c00000",
        documents.OTHER_FIELDS_COLUMN,
        "ins_dt",
    ]
    other_fields = dict(
        staged_df.select("common", documents.OTHER_FIELDS_COLUMN).collect()
    )
    assert other_fields == {0: {}} | {
        n: {f"/visits/C{n:05d}/0": ("number", str(n))} for n in range(1, 10_000)
    }


@pytest.mark.parametrize("max_fields", [0, 3, 12])
def test_every_value_is_preserved_in_column_or_overflow_map(
    spark, tmp_path, max_fields
):
    def iter_leaves(
        value: object, pointer: str = "", field_pointer: str = ""
    ) -> Iterator[tuple[str, str | None, str]]:
        """Yield (JSON pointer, text, field or outermost array pointer) for each non-null scalar or empty array."""
        if value == []:
            yield pointer, None, field_pointer
        elif isinstance(value, dict | list):
            for name, child in (
                value.items() if isinstance(value, dict) else enumerate(value)
            ):
                child_pointer = (
                    pointer + "/" + str(name).replace("~", "~0").replace("/", "~1")
                )
                yield from iter_leaves(
                    child,
                    child_pointer,
                    (
                        child_pointer
                        if field_pointer == pointer and isinstance(value, dict)
                        else field_pointer
                    ),
                )
        elif value is not None:
            yield pointer, (
                value if isinstance(value, str) else json.dumps(value)
            ), field_pointer

    lines = [*EDGE_CASE_LINES, *['{"a/b~":[[1],{"c":2.50}]}'] * 9]
    export_df = make_df(spark, "address_export", list(enumerate(lines)))
    staged_rows = (
        documents.stage_all_fields(export_df, str(tmp_path), LOAD_DATE, max_fields)
        .drop("ins_dt")
        .collect()
    )
    assert sorted(row.line_id for row in staged_rows) == [
        n for n, line in enumerate(lines) if parse_json_object(line) is not None
    ]
    for line_id, *column_values, other_fields in staged_rows:
        expected = list(
            iter_leaves(json.loads(lines[line_id], parse_int=str, parse_float=str))
        )
        expected_in_map = {
            pointer: text
            for pointer, text, _ in expected
            if pointer in other_fields and text is not None
        }
        expected_in_columns = {
            field_pointer
            for pointer, _, field_pointer in expected
            if pointer not in other_fields
        }
        assert {
            pointer: value.text
            for pointer, value in other_fields.items()
            if value.text is not None
        } == expected_in_map
        assert len(column_values) == max_fields and sum(
            value is not None for value in column_values
        ) == len(expected_in_columns)


def test_profiling_scales_to_long_arrays_wide_objects_and_deep_nesting(spark):
    wide_doc = {"list": [{"a": "}{"}] * 40_000} | {
        f"k{n}": {"v": n} for n in range(5000)
    }
    nested_json = '{"s":"\\"}}}","d":' * 60 + "1" + "}" * 60
    start_time = time.monotonic()
    profile_df = documents.profile_fields(
        make_df(spark, "address_export", [(0, json.dumps(wide_doc)), (1, nested_json)])
    )
    paths = {row.path for row in profile_df.collect()}
    assert (
        len(paths) == 1 + 2 * 5000 + 2 * 60
        and ".".join("d" * 60) in paths
        and time.monotonic() - start_time < 20
    )
