from datetime import date
from decimal import Decimal

import pytest

from martsmith.functions.casts import iso_date, lenient_int, money, register_casts
from martsmith.functions.measures import age_in_years
from martsmith.functions.text import literal, split_fields
from tests.support import make_df, settings

SMALLINT_CASES = {
    "44": 44,
    " 44 ": 44,
    "007": 7,
    "+7": 7,
    "12.7": 12,
    "-12.7": -12,
    "12.": 12,
    "-32768": -32768,
    "32768": None,
    "GBR": None,
    "": None,
    "1e2": None,
    "0x1A": None,
    ".5": None,
    "7\n": None,
    "７": None,
    None: None,
}
DATE_CASES = {
    "2020-02-29": date(2020, 2, 29),
    "2023-02-29": None,
    "2023-2-3": None,
    "0000-01-01": None,
    "2023-02-03 ": None,
    "2023-02-03\n": None,
    "03/02/2023": None,
    None: None,
}
AMOUNT_CASES = {
    "12.5": Decimal("12.50"),
    "-9999999999.99": Decimal("-9999999999.99"),
    "12345678901": None,
    "1.005": None,
    "12,50": None,
    "+1": None,
    " 1": None,
    "1.": None,
    None: None,
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("cast", "sql_name", "expected"),
    [
        (
            lambda column: lenient_int(column, "smallint"),
            "lenient_smallint",
            SMALLINT_CASES,
        ),
        (iso_date, "iso_date", DATE_CASES),
        (money, "money", AMOUNT_CASES),
    ],
)
def test_python_and_sql_casts_match_with_and_without_ansi_mode(
    spark, ansi, cast, sql_name, expected
):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        register_casts(spark, sql_name)
        input_df = make_df(spark, "text string", [(text,) for text in expected])
        assert dict(input_df.select("text", cast("text")).collect()) == expected
        assert (
            dict(input_df.selectExpr("text", f"{sql_name}(text)").collect()) == expected
        )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    birth_date = date(2020, 2, 29)
    expected = {
        date(2021, 2, 28): 0,
        date(2021, 3, 1): 1,
        date(2024, 2, 28): 3,
        date(2024, 2, 29): 4,
    }
    dates_df = make_df(
        spark,
        "born date, day date",
        [(birth_date, as_of_date) for as_of_date in expected],
    )
    assert (
        dict(dates_df.select("day", age_in_years("born", "day")).collect()) == expected
    )


@pytest.mark.parametrize("delimiter", ["|", "\t", "^", "]"])
def test_split_fields_ignores_quoted_delimiters(spark, delimiter):
    expected = {
        "a|b": ["a", "b"],
        "|": ["", ""],
        '"a|b"|c': ['"a|b"', "c"],
        'a"|"b|c': ['a"|"b', "c"],
        'a|"b|c': ["a", '"b|c'],
        '"x"|' + "y" * 50_000: ['"x"', "y" * 50_000],
    }
    expected = {
        line.replace("|", delimiter): [
            field.replace("|", delimiter) for field in fields
        ]
        for line, fields in expected.items()
    }
    lines_df = make_df(spark, "line string", [(line,) for line in expected])
    assert (
        dict(lines_df.select("line", split_fields("line", delimiter)).collect())
        == expected
    )


def test_sql_literal_round_trips_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        '"',
        "new\nline",
        "${spark.app.name}",
        "\\u0041",
        "%_",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
