"""Incremental merge of daily receipt deltas into the current state of each receipt."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from martsmith.concurrency import run_concurrently
from martsmith.feeds import CUTOVER_DATE, read_table
from martsmith.functions.casts import iso_date, money
from martsmith.operators.sizes import materialize_if_expensive
from martsmith.storage.scratch import new_scratch_path, own_scratch
from martsmith.storage.tables import StoredTable

_POSITION_SQL = "struct(file_date, file_name, line_no) AS position"


def get_latest_receipt_lines(lines: DataFrame) -> DataFrame:
    """Return each receipt's latest line with typed columns. ``position`` gives the delivery order across loads."""
    line_expr = f"struct({_POSITION_SQL}, cust_id, receipt_date, amount, store_code, change_type)"
    latest = (
        lines.where("receipt_id IS NOT NULL")
        .groupBy("receipt_id")
        .agg(expr(f"max({line_expr}) AS line"))
    )
    return latest.select(
        "receipt_id",
        "line.position",
        "line.cust_id",
        iso_date("line.receipt_date").alias("receipt_date"),
        money("line.amount").alias("amount"),
        "line.store_code",
        expr("line.change_type <=> 'VOID' AS is_void"),
    )


@own_scratch()
def merge_receipts(
    receipts: StoredTable, quarantine: StoredTable, lines: DataFrame
) -> None:
    """Upsert delta lines that are newer than the stored rows, and quarantine lines without a receipt id.

    Voided receipts are kept as tombstones so that an older, late-arriving file cannot restore them.
    """
    changes = get_latest_receipt_lines(lines)
    if receipts.exists():
        changes = materialize_if_expensive(changes)
        existing = receipts.rows_with(changes.select("receipt_id"))
        compared = changes.join(
            existing.selectExpr("receipt_id", "position AS held"), "receipt_id", "left"
        )
        changes = compared.where("held IS NULL OR position > held").drop("held")
    write_quarantine = partial(
        quarantine.merge,
        lines.where("receipt_id IS NULL").distinct(),
        ["file_name", "line_no"],
    )
    run_concurrently(
        receipts.spark,
        [partial(receipts.merge, changes, ["receipt_id"]), write_quarantine],
    )


def get_current_receipts(receipts: StoredTable) -> DataFrame:
    active = receipts.read().where("NOT is_void")
    return active.select(
        "receipt_id",
        "cust_id",
        "receipt_date",
        "amount",
        "store_code",
        "position.file_date",
    )


def receipt_delta_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutover: date = CUTOVER_DATE,
) -> DataFrame:
    """Load the files delivered before the cutover, merge in the later ones, and return the non-void receipts."""
    work_dir = work_dir or new_scratch_path(spark, "incremental")
    receipts, quarantine = (
        StoredTable(spark, f"{work_dir}/{name}")
        for name in ("receipts", "receipt_quarantine")
    )
    lines = read_table(spark, data_dir, "receipt_deltas")
    for date_filter in (
        f"file_date < DATE '{cutover}'",
        f"file_date >= DATE '{cutover}'",
    ):
        merge_receipts(receipts, quarantine, lines.where(date_filter))
    return get_current_receipts(receipts)
