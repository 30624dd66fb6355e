"""Safe casts for manually entered text. Invalid input becomes null regardless of the session's ANSI mode."""

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

# Accepted formats. In NUMBER, group 1 captures the integer part and group 2 the fractional part.
NUMBER = r"\A *([+-]?[0-9]+)(?:[.]([0-9]*))? *\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONEY_PATTERN = r"\A-?[0-9]{1,10}(?:[.][0-9]{1,2})?\z"

# Pattern -> replacement rules that normalize unambiguous alternative formats.
_DATE_REPAIRS = {
    r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z": "$3-$2-$1",
    r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z": "$1-$2-$3",
    r"-([0-9])(?![0-9])": "-0$1",
}
_MONEY_REPAIRS = {r"\A[¤$€£] *": "", r",([0-9]{1,2})\z": ".$1"}


def _cast_integer_sql(text: str, sql_type: str) -> str:
    return f"try_cast(nullif(regexp_extract({text}, r'{NUMBER}', 1), '') AS {sql_type})"


def _cast_if_matches_sql(text: str, pattern: str, sql_type: str) -> str:
    return (
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS {sql_type}) END"
    )


def _apply_repairs_sql(text: str, repairs: dict[str, str]) -> str:
    text = f"trim({text})"
    for pattern, replacement in repairs.items():
        text = f"regexp_replace({text}, r'{pattern}', '{replacement}')"
    return text


def lenient_int(text: str, sql_type: str = "int") -> Column:
    """Parse the integer part: ``' 007'`` is 7 and ``'-12.7'`` is -12. Non-numeric text and overflow return null."""
    return expr(_cast_integer_sql(text, sql_type))


def iso_date(text: str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, or return null if it is invalid."""
    return expr(_cast_if_matches_sql(text, ISO_DATE_PATTERN, "date"))


def money(text: str) -> Column:
    """An amount that fits ``decimal(12,2)`` without rounding or clean-up, else null."""
    return expr(_cast_if_matches_sql(text, MONEY_PATTERN, "decimal(12,2)"))


def parse_lenient_date(text: str) -> Column:
    """Like ``iso_date``, but also accept padded text, ``dd/MM/yyyy``, ``yyyyMMdd`` and ``yyyy-M-d``."""
    return iso_date(_apply_repairs_sql(text, _DATE_REPAIRS))


def parse_lenient_money(text: str) -> Column:
    """Like ``money``, but also accept padded text, a leading currency symbol and a decimal comma. Never rounds."""
    return money(_apply_repairs_sql(text, _MONEY_REPAIRS))


# The same casts for SQL queries in the config: function name -> (return type, body).
_SQL_FUNCTIONS = {
    "lenient_smallint": ("smallint", _cast_integer_sql("text", "smallint")),
    "lenient_int": ("int", _cast_integer_sql("text", "int")),
    "iso_date": ("date", _cast_if_matches_sql("text", ISO_DATE_PATTERN, "date")),
    "money": (
        "decimal(12,2)",
        _cast_if_matches_sql("text", MONEY_PATTERN, "decimal(12,2)"),
    ),
}


def register_casts(spark: SparkSession, query: str) -> None:
    """Register the casts that ``query`` references as temporary SQL functions."""
    for name, (return_type, body) in _SQL_FUNCTIONS.items():
        if re.search(rf"\b{name}\b", query, re.IGNORECASE):
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text string) RETURNS {return_type} RETURN {body}"
            )
