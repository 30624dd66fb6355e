"""String expressions for normalizing, splitting and quoting. Each affects only the characters it specifies."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
    when,
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z only, leaving accented letters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase a to z only."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def normalize_for_matching(text: str) -> Column:
    """Lowercase and remove all whitespace, for matching manually entered values. An empty result becomes null."""
    return expr(rf"nullif(regexp_replace(lower({text}), r'[\s\p{{Z}}]+', ''), '')")


def extract_house_number(street: str) -> Column:
    """Extract the leading digits of a street as a string, which is empty if there are none."""
    return regexp_extract(street, r"\A[0-9]*", 0)


def split_fields(
    line: str, delimiter: str, escape: str = '"', quote: str = '"'
) -> Column:
    """Split a line on each delimiter outside quotes. The fields keep their quotes.

    Within quotes, ``escape`` escapes the next character. If it equals ``quote``, quotes are escaped by doubling.
    """
    delimiter_re, escape_re, quote_re = map(
        _escape_regex_char, (delimiter, escape, quote)
    )
    content_re = (
        f"[^{quote_re}]*+"
        if escape == quote
        else f"(?:[^{quote_re}{escape_re}]++|{escape_re}.?)*+"
    )
    field_re = f"(?s){delimiter_re}((?:[^{quote_re}{delimiter_re}]++|{quote_re}{content_re}{quote_re}?)*+)"
    quote_aware_split = regexp_extract_all(
        concat(lit(delimiter), line), lit(field_re), 1
    )
    return when(contains(line, lit(quote)), quote_aware_split).otherwise(
        split(line, delimiter_re)
    )


def unquote_sql(field: str, escape: str = '"', quote: str = '"') -> str:
    """Build SQL that strips a field's enclosing quotes, unescapes the quoted text and maps empty strings to null."""
    content = f"substr({field}, 2, length({field}) - 2)"
    escape_re = _escape_regex_char(escape)
    quote_sql = literal(quote)
    unescaped = f"replace({content}, {literal(2 * quote)}, {quote_sql})"
    if escape != quote:
        unescaped = f"regexp_replace({content}, r'{escape_re}([{_escape_regex_char(quote)}{escape_re}])', '$1')"
    is_quoted = f"startswith({field}, {quote_sql}) AND endswith({field}, {quote_sql}) AND {field} <> {quote_sql}"
    return f"nullif(CASE WHEN {is_quoted} THEN {unescaped} ELSE {field} END, '')"


def count_quotes(line: str, escape: str = '"', quote: str = '"') -> Column:
    """Count the quotes in a line, excluding escaped quotes when ``escape`` differs from ``quote``."""
    text = (
        col(line)
        if escape == quote
        else regexp_replace(line, f"(?s){_escape_regex_char(escape)}.", "")
    )
    return length(text) - length(replace(text, lit(quote)))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote text as a SQL string literal. Dollar signs are escaped too, as Spark would substitute ``${...}``."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _escape_regex_char(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"
