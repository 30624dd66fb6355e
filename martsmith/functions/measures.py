"""Aggregate and date expressions shared by the mart's reports."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def total(amount: str) -> Column:
    """Return the exact sum of the amounts as ``decimal(22,2)``, or 0 if there are none."""
    return expr(f"CAST(coalesce(sum({amount}), 0) AS decimal(22,2))")


def truncate_to_month(timestamp: str) -> Column:
    """Return the first day of the month, without converting through the session time zone."""
    return expr(f"trunc(CAST({timestamp} AS date), 'month')")


def weighted_mode(value: str, count: str) -> Column:
    """Return the most frequent non-null value, given one row per value with its count. Ties go to the smallest."""
    return expr(
        f"min(CASE WHEN {value} IS NOT NULL THEN struct(-{count} AS rarity, {value} AS value) END).value"
    )


def age_in_years(birth_date: str, as_of_date: str) -> Column:
    """Return the age in completed years. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = f"month({as_of_date}) * 100 + day({as_of_date}) < month({birth_date}) * 100 + day({birth_date})"
    return expr(
        f"year({as_of_date}) - year({birth_date}) - CAST({before_birthday} AS int)"
    )
