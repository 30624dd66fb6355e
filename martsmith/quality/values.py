"""Profile string columns and check how the dimension load would change their values."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lower,
    when,
)

from martsmith.feeds import LOAD_DATE, read_table
from martsmith.functions.casts import (
    NUMBER,
    iso_date,
    lenient_int,
    money,
    parse_lenient_date,
    parse_lenient_money,
)
from martsmith.functions.measures import weighted_mode
from martsmith.functions.text import literal, quoted
from martsmith.operators.reshape import union_with_source_name, union_all
from martsmith.operators.sizes import materialize_if_expensive
from martsmith.operators.skew import lookup_join
from martsmith.storage.scratch import new_scratch_path
from martsmith.storage.snapshots import stage_and_quarantine

_INTEGER_COLUMNS = {"regis_cty_code": "smallint", "regis_id": "int"}
_CONSUMER_ATTRIBUTES = [
    "regis_lty_id",
    "regis_date",
    "regis_channel",
    "regis_gender",
    "regis_city",
]


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null, blank and distinct counts, length range and mode per string column, in one scan per table."""

    def count_values(df: DataFrame) -> DataFrame:
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        unpivoted = df.unpivot(
            [], list(map(quoted, string_cols)), "column_name", "value"
        )
        # Add a zero-count row per column so that an empty table's columns still appear in the report.
        placeholder_sql = f"SELECT explode(array({', '.join(map(literal, string_cols))})) AS column_name, 0L AS count"
        return union_all(
            [
                unpivoted.groupBy("column_name", "value").count(),
                df.sparkSession.sql(placeholder_sql),
            ]
        )

    value_counts = union_with_source_name(
        {name: count_values(df) for name, df in tables.items()}, "table_name"
    )
    return value_counts.groupBy(
        "table_name", lower("column_name").alias("column_name")
    ).agg(
        F.sum("count").alias("row_count"),
        expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        expr("sum(if(trim(value) = '', count, 0)) AS blank_count"),
        count("value").alias("distinct_count"),
        expr("min(length(value)) AS min_length"),
        expr("max(length(value)) AS max_length"),
        weighted_mode("value", "count").alias("top_value"),
        expr("max(if(value IS NULL, 0, count)) AS top_count"),
    )


def audit_integer_casts(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Count each column's rows and distinct strings by the outcome of a lenient cast to its target type."""
    value_counts = (
        df.unpivot([], list(target_types), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    casts = (
        when(col("column_name") == name, lenient_int("text", dtype))
        for name, dtype in target_types.items()
    )
    outcome_sql = f"""
        CASE WHEN text IS NULL THEN 'missing'
             WHEN text NOT RLIKE r'{NUMBER}' THEN 'invalid'
             WHEN value IS NULL THEN 'overflow'
             WHEN regexp_extract(text, r'{NUMBER}', 2) RLIKE '[1-9]' THEN 'truncated'
             WHEN text = CAST(value AS string) THEN 'clean'
             ELSE 'normalized' END AS outcome"""
    return (
        value_counts.withColumn("value", coalesce(*casts))
        .groupBy("column_name", expr(outcome_sql))
        .agg(
            F.sum("count").alias("row_count"),
            count("text").alias("text_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def with_rejection_reasons(registrations: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add comma-separated ``reasons`` why the dimension load would drop or corrupt the row; empty for valid rows."""
    address_keys = addresses.selectExpr(
        "consumer_id AS regis_cnsm_id", "true AS _has_address"
    ).distinct()
    joined = lookup_join(registrations, address_keys, ["regis_cnsm_id"])
    checks = {
        "no_consumer": expr("coalesce(trim(regis_cnsm_id), '') = ''"),
        "no_address": expr("trim(regis_cnsm_id) <> '' AND _has_address IS NULL"),
        "bad_cty_code": isnotnull("regis_cty_code")
        & isnull(lenient_int("regis_cty_code", "smallint")),
        "bad_regis_id": isnotnull("regis_id") & isnull(lenient_int("regis_id", "int")),
        "bad_date": isnotnull("regis_date") & isnull(iso_date("regis_date")),
    }
    reasons = concat_ws(
        ",", *(when(failed, reason) for reason, failed in checks.items())
    )
    return joined.select(*registrations.columns, reasons.alias("reasons"))


def find_conflicting_attributes(registrations: DataFrame) -> DataFrame:
    """Return each consumer's attributes that have conflicting values, with the mode as the value to keep."""
    unpivoted = registrations.where("regis_cnsm_id IS NOT NULL").unpivot(
        "regis_cnsm_id", _CONSUMER_ATTRIBUTES, "attribute", "value"
    )
    value_counts = unpivoted.groupBy(
        col("regis_cnsm_id").alias("cnsm_id"), "attribute", "value"
    ).count()
    attribute_stats = value_counts.groupBy("cnsm_id", "attribute").agg(
        count("value").alias("value_count"),
        weighted_mode("value", "count").alias("top_value"),
        expr("max(if(value IS NULL, 0, count)) AS top_count"),
        expr("sum(if(value IS NULL, count, 0)) AS null_count"),
    )
    return attribute_stats.where("value_count > 1")


def repair_receipts(receipt_lines: DataFrame) -> DataFrame:
    """Return lines whose date or amount fails the strict cast, with both parsed leniently where unambiguous."""
    invalid_date = isnotnull("receipt_date") & isnull(iso_date("receipt_date"))
    invalid_amount = isnotnull("amount") & isnull(money("amount"))
    invalid_lines = receipt_lines.where(invalid_date | invalid_amount).selectExpr(
        "file_name",
        "line_no",
        "receipt_id",
        "receipt_date AS date_text",
        "amount AS amount_text",
    )
    reparsed = invalid_lines.distinct().withColumns(
        {
            "receipt_date": parse_lenient_date("date_text"),
            "amount": parse_lenient_money("amount_text"),
        }
    )
    return reparsed.selectExpr(
        "*",
        "(date_text IS NULL) = (receipt_date IS NULL) AND (amount_text IS NULL) = (amount IS NULL) AS repaired",
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of the two delimited feeds, where upstream changes show up first."""
    return profile_text_columns(
        {
            name: read_table(spark, data_dir, name)
            for name in ("registration_extract", "receipt_deltas")
        }
    )


def integer_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the country codes and registration IDs that the dimension's casts preserve, alter or silently nullify."""
    return audit_integer_casts(
        read_table(spark, data_dir, "registration_extract"), _INTEGER_COLUMNS
    )


def registration_validation(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Stage valid registrations, quarantine rejected rows intact, and return the rejections with their reasons."""
    registrations = read_table(spark, data_dir, "registration_extract")
    validated = materialize_if_expensive(
        with_rejection_reasons(
            registrations, read_table(spark, data_dir, "address_docs")
        )
    )
    accepted = validated.where("reasons = ''").drop("reasons")
    rejected = validated.where("reasons <> ''")
    work_dir = work_dir or new_scratch_path(spark, "validation")
    _, quarantined = stage_and_quarantine("CP", accepted, rejected, work_dir, load_date)
    return quarantined.select(
        "regis_cnsm_id", "regis_cty_code", "regis_id", "regis_date", "reasons"
    )


def registration_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List consumers that get multiple dimension rows because their registrations were entered inconsistently."""
    return find_conflicting_attributes(
        read_table(spark, data_dir, "registration_extract")
    )


def receipt_value_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover receipt dates and amounts that load into the fact table as nulls only because of their formatting."""
    return repair_receipts(read_table(spark, data_dir, "receipt_deltas"))
