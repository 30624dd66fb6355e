"""Test schema evolution when reading snapshots from multiple load dates as one table."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from martsmith.operators import schemas
from martsmith.plans.config import parse_config
from martsmith.plans.load import build_target_rows
from martsmith.staging.history import read_and_audit_history, get_schema_report_table
from martsmith.storage.history import FeedHistory
from martsmith.storage.snapshots import StagingArea
from tests.support import make_df, to_row_multiset, settings

DAYS = [date(2024, 1, day) for day in (1, 2, 3, 4)]


@pytest.fixture(scope="module")
def staging(spark, tmp_path_factory) -> StagingArea:
    old_schema = "id int, at date, price decimal(5,1), code int, gone string, home struct<Town: string, zip: int>"
    new_schema = "ID long, at timestamp_ntz, price decimal(4,2), code string, home struct<zip: string, tags: array<int>>"
    snapshots = [
        make_df(
            spark,
            old_schema,
            [
                (
                    1,
                    date(2023, 3, 12),
                    Decimal("1234.5"),
                    7,
                    " x",
                    {"Town": "T", "zip": 1},
                )
            ],
        ),
        make_df(spark, old_schema, [(2,)]),
        make_df(
            spark,
            new_schema,
            [
                (
                    2**40,
                    datetime(2023, 3, 12, 2, 30),
                    Decimal("0.25"),
                    "007",
                    {"zip": "A", "tags": [1]},
                )
            ],
        ),
        make_df(spark, "id long, `new.flag` boolean", []),
    ]
    staging = StagingArea(spark, str(tmp_path_factory.mktemp("history")))
    for load_date, df in zip(DAYS, snapshots):
        staging.write("F", df, load_date, keep_history=True, allow_empty=True)
    return staging


@pytest.mark.parametrize(
    ("types", "common", "conflicts"),
    [
        (["tinyint", "bigint", "int"], "bigint", []),
        (["int", "decimal(4,2)"], "decimal(12,2)", []),
        (["float", "int"], "double", []),
        (["date", "timestamp"], "timestamp", []),
        (["void", "boolean"], "boolean", []),
        (["array<int>", "array<bigint>"], "array<bigint>", []),
        (["bigint", "double"], "string", ["x"]),
        (["decimal(38,0)", "decimal(2,1)"], "string", ["x"]),
        (["timestamp", "timestamp_ntz"], "string", ["x"]),
        (["struct<a: int>", "string"], "string", ["x"]),
        (
            ["map<int, struct<A: int>>", "map<bigint, struct<a: date>>"],
            "map<bigint,struct<a:string>>",
            ["x.a"],
        ),
    ],
)
def test_type_widening_is_lossless(spark, types, common, conflicts):
    input_schemas = [StructType.fromDDL(f"X {data_type}") for data_type in types]
    assert schemas.merge_schemas(input_schemas).simpleString() == f"struct<x:{common}>"
    assert schemas.conflicts(input_schemas) == conflicts


def test_string_conversion_preserves_nested_and_binary_values(spark):
    df = spark.sql(
        "SELECT named_struct('a', 1) AS s, X'FF' AS b, map(1, array(2)) AS m"
    )
    target_schema = StructType.fromDDL(
        "s string, b string, m map<string, array<string>>"
    )
    assert tuple(schemas.conform_to_schema(df, target_schema).first()) == (
        '{"a":1}',
        "FF",
        {"1": ["2"]},
    )


def test_history_aligns_added_dropped_recased_and_widened_columns(staging):
    history_df = read_and_audit_history(staging, "F")
    assert history_df.columns == [
        "id",
        "at",
        "price",
        "code",
        "gone",
        "home",
        "new.flag",
        "ins_dt",
        "conflicts",
    ]
    assert to_row_multiset(history_df.drop("conflicts")) == {
        (
            1,
            datetime(2023, 3, 12),
            Decimal("1234.5"),
            "7",
            " x",
            ("T", "1", None),
            None,
            DAYS[0],
        ): 1,
        (2, *[None] * 6, DAYS[1]): 1,
        (
            2**40,
            datetime(2023, 3, 12, 2, 30),
            Decimal("0.25"),
            "007",
            None,
            (None, "A", (1,)),
            None,
            DAYS[2],
        ): 1,
    }
    assert history_df.first().conflicts == "code,home.zip"
    report = to_row_multiset(get_schema_report_table(staging, "F").read())
    assert len(report) == 4 * 7
    assert (DAYS[2], "id", "ID", "bigint", "bigint", False) in report
    assert (DAYS[3], "code", None, None, "string", True) in report


def test_history_uses_one_scan_per_schema_with_filter_pushdown_and_column_pruning(
    spark, staging, capsys
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        FeedHistory.of(staging, "F").rows().where(
            "ins_dt >= '2024-01-02' AND id > 1"
        ).select("id").explain("formatted")
    plan = capsys.readouterr().out.lower()
    assert (
        plan.count("readschema: struct<id:")
        == plan.count("greaterthan(id,1)")
        == plan.count(">= 2024-01-02")
        == 3
    )
    assert "price" not in plan


def test_target_reads_history_up_to_load_date(spark, staging):
    target = {
        "table": "T",
        "sources": ["F"],
        "with_history": ["F"],
        "query": "SELECT id, ins_dt FROM F",
    }
    feeds = {"F": {"source": {"kind": "connector"}}}
    config = parse_config(
        {"staging_root": staging.root, "feeds": feeds, "targets": {"T": target}}
    )
    assert to_row_multiset(build_target_rows(spark, config, "T", DAYS[1])) == {
        (1, DAYS[0]): 1,
        (2, DAYS[1]): 1,
    }
