"""Round-trip tests for JSON documents staged as parent and child tables, using synthetic documents."""

import json
from collections import Counter
from collections.abc import Iterator
from datetime import date

import pyarrow.parquet as pq
import pytest

from martsmith.operators.json_nodes import extract_leaf_nodes
from martsmith.plans.config import parse_config
from martsmith.plans.load import read_target
from martsmith.plans.refresh import refresh
from martsmith.staging.documents import (
    FEED,
    document_child_tables,
    stage_with_child_tables,
)
from martsmith.storage.child_tables import ChildTables
from martsmith.storage.snapshots import StagingArea
from tests.support import make_df, to_row_multiset, sample_data

LOAD_DAY = date(2024, 2, 1)
DOCUMENTS = [
    '{"tags": ["a", "b"], "orders": [{"no": 1, "lines": [{"paid": true}, {"paid": false}]}, {"no": 2, "lines": []}]}',
    '{"tags": [], "orders": null, "home": {}}',
    '{"tags": "plain", "home": {"city": null, "City": "s", "geo": {"xy": [[1.50, -0], [], [1E+3, 1e999, null]]}}}',
    r' { "" : {"": [""]}, "a/b": 1, "a~1b": "1", "*": [{"~*": [{}]}], "`x.${y}\\": "\"[{é😀\n\\" } ',
    '{"document": 12345678901234567890123456789012345678901234567890, "position": "true", "layout": [null, "null"]}',
    '{"tags": [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, {"value": "[]"}, ["deep"]], "ins_dt": "{}"}',
    '{"deep":' * 40 + "[[[1]]]" + "}" * 40,
    "{}",
    "{}",
]
INVALID_DOCUMENTS = ["", "[1]", '{"a": 1', '{"a": 1} {"a": 2}', '{"a": 01}']


class NumberLiteral(str):
    """A JSON number preserved as its source text."""


def parse(text: str) -> object:
    return json.loads(text, parse_int=NumberLiteral, parse_float=NumberLiteral)


def reference_leaves(
    value: object,
    pointer: str = "",
    pattern: str = "",
    array_position: tuple = (None, None),
) -> Iterator[tuple]:
    if isinstance(value, dict) and (value or not pointer):
        for key, child in value.items():
            segment = "/" + key.replace("~", "~0").replace("/", "~1")
            yield from reference_leaves(
                child, pointer + segment, pattern + segment, array_position
            )
    elif isinstance(value, list) and value:
        for index, element in enumerate(value):
            yield from reference_leaves(
                element, f"{pointer}/{index}", f"{pattern}/*", (pattern, index)
            )
    else:
        json_types = {
            dict: "object",
            list: "array",
            NumberLiteral: "number",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }
        text = (
            json.dumps(value)
            if isinstance(value, bool)
            else value if isinstance(value, str) else None
        )
        yield pointer, *array_position, json_types[type(value)], text


def expected_leaves(lines) -> Counter:
    leaves = Counter()
    for line_id, text in lines:
        try:
            document = parse(text)
        except ValueError:
            continue
        leaves.update(
            (line_id, *leaf)
            for leaf in reference_leaves(document)
            if isinstance(document, dict)
        )
    return leaves


def test_edge_case_documents_round_trip_through_child_tables(
    spark, as_if_large, tmp_path
):
    lines = list(enumerate(DOCUMENTS + INVALID_DOCUMENTS))
    stage_with_child_tables(
        make_df(spark, "address_export", lines), str(tmp_path), LOAD_DAY
    )
    staging = StagingArea(spark, f"{tmp_path}/staging")
    rebuilt_docs = dict(ChildTables(staging, FEED).documents().collect())
    assert {key: parse(text) for key, text in rebuilt_docs.items()} == dict(
        enumerate(map(parse, DOCUMENTS))
    )
    leaves_df = extract_leaf_nodes(
        make_df(spark, "address_export", list(rebuilt_docs.items())), "line_id", "doc"
    )
    assert to_row_multiset(leaves_df) == expected_leaves(lines)

    order_lines_df = staging.read(f"{FEED}__orders_lines").selectExpr(
        "document", "parent_pointer AS pointer", "paid"
    )
    joined_df = staging.read(f"{FEED}__orders").join(
        order_lines_df, ["document", "pointer"]
    )
    assert to_row_multiset(joined_df.select("no", "paid")) == {
        (1, True): 1,
        (1, False): 1,
    }
    quarantined_df = StagingArea(spark, f"{tmp_path}/quarantine").read(FEED)
    assert to_row_multiset(quarantined_df.select("doc")) == Counter(
        zip(INVALID_DOCUMENTS)
    )


def test_sample_export_leaves_match_reference_traversal(spark):
    data_dir = sample_data("sf0.01")
    lines = to_row_multiset(pq.read_table(f"{data_dir}/address_export.parquet"))
    assert to_row_multiset(document_child_tables(spark, data_dir)) == expected_leaves(
        lines
    )


def test_reload_overwrites_child_tables_and_too_many_distinct_keys_are_rejected(
    spark, tmp_path
):
    tables = ChildTables(StagingArea(spark, str(tmp_path)), "DOCS")
    tables.write(
        make_df(spark, "address_export", [(1, '{"a": [1]}')]),
        "line_id",
        "doc",
        LOAD_DAY,
    )
    tables.write(make_df(spark, "address_export", []), "line_id", "doc", LOAD_DAY)
    assert (
        tables.documents().collect() == tables.staging.read("DOCS__a").collect() == []
    )
    dynamic_keys_df = make_df(
        spark, "address_export", [(n, f'{{"id{n}": 1}}') for n in range(20)]
    )
    with pytest.raises(ValueError, match="over 10 different members"):
        tables.write(dynamic_keys_df, "line_id", "doc", LOAD_DAY, max_members=10)


def test_configured_target_reads_child_table(spark, tmp_path):
    make_df(spark, "address_export", [(1, DOCUMENTS[0]), (2, "cut off")]).write.parquet(
        f"{tmp_path}/export"
    )
    source = {"kind": "connector", "location": f"{tmp_path}/export"}
    config = parse_config(
        {
            "staging_root": f"{tmp_path}/staging",
            "warehouse": {"kind": "parquet", "root": f"{tmp_path}/warehouse"},
            "feeds": {
                "DOCS": {
                    "source": source,
                    "child_tables": {"key": "line_id", "text": "doc"},
                }
            },
            "targets": {
                "T": {
                    "table": "T",
                    "sources": ["DOCS__tags"],
                    "query": "SELECT position, value FROM DOCS__tags",
                }
            },
            "stage": ["DOCS"],
            "load": ["T"],
        }
    )
    refresh(spark, config, LOAD_DAY)
    assert to_row_multiset(read_target(spark, config, "T")) == {
        (0, "a"): 1,
        (1, "b"): 1,
    }
