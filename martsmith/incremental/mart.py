"""Incremental refresh of both dimensions and the fact table in a single run.

Each run is a numbered batch applied once per table, so an interrupted or completed run is safe to rerun. The fact table
is written after the dimensions. Its changes are derived from a table of the keys it references, which is updated last.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from martsmith.concurrency import run_concurrently
from martsmith.feeds import CUTOVER_DATE, read_table
from martsmith.functions.casts import iso_date, money
from martsmith.incremental.dimension import (
    BUYER_ERASURE_RULE,
    MEMBER_ERASURE_RULE,
    assign_surrogate_keys,
)
from martsmith.mart.members import build_registration_members
from martsmith.operators.keys import (
    UNKNOWN_KEY,
    get_min_key_per_member,
    with_dimension_key,
)
from martsmith.operators.reshape import union_with_source_name, union_all
from martsmith.operators.skew import lookup_join
from martsmith.storage.scratch import materialize, new_scratch_path, own_scratch
from martsmith.storage.suppression import SuppressionList, open_table
from martsmith.storage.tables import StoredTable

# Process the fact table first, so that an interrupted erasure leaves no sale referencing a deleted member.
_ERASURE_RULES = {
    "RTL_TXN_FCT": replace(
        BUYER_ERASURE_RULE, resets={**BUYER_ERASURE_RULE.resets, "old_key": UNKNOWN_KEY}
    ),
    "REGIS_DIM": MEMBER_ERASURE_RULE,
    "CHILD_DIM": MEMBER_ERASURE_RULE,
    "keys_in_use": MEMBER_ERASURE_RULE,
}


@dataclass(frozen=True)
class IncrementalMart:
    """The mart tables under ``root``. If ``suppressed`` is set, every refresh applies that suppression list."""

    spark: SparkSession
    root: str
    suppressed: SuppressionList | None = None

    def table(self, name: str) -> StoredTable:
        return open_table(
            self.spark, f"{self.root}/{name}", self.suppressed, _ERASURE_RULES.get(name)
        )

    def erase(self) -> list[str]:
        """Erase newly suppressed consumers without waiting for a refresh, and return the affected table names."""
        return [
            name
            for name in _ERASURE_RULES
            if self.suppressed and self.table(name).erase()
        ]

    def stale_folders(self) -> list[str]:
        """List superseded folders that may contain erased consumers, for a retention job to delete between refreshes."""
        return [
            folder
            for name in _ERASURE_RULES
            for folder in self.table(name).unused_folders()
        ]

    @own_scratch()
    def refresh(
        self,
        batch: int,
        registrations: DataFrame,
        addresses: DataFrame,
        new_sales: DataFrame,
    ) -> None:
        """Refresh the mart from full registration and address snapshots and the ``sales`` rows not yet loaded.

        Missing members are deleted, new members get never-used surrogate keys, and all others keep theirs. Existing
        sales are rewritten only for consumers whose minimum key changed. Each sale records in ``old_key`` the key
        that its consumer had before the batch that wrote it.
        """
        self.erase()
        dimensions = [
            (
                self.table("REGIS_DIM"),
                build_registration_members(registrations, addresses),
                "regis_key",
            ),
            (self.table("CHILD_DIM"), extract_children(registrations), "child_key"),
        ]
        run_concurrently(
            self.spark,
            (partial(_replace_members, *dimension, batch) for dimension in dimensions),
        )
        fact = self.table("RTL_TXN_FCT")
        keys_in_use = self.table("keys_in_use")
        if keys_in_use.holds_batch(batch):
            return
        new_keys = materialize(
            get_min_key_per_member(
                self.table("REGIS_DIM").read(), "cnsm_id", "regis_key"
            )
        )
        old_keys = keys_in_use.read() if keys_in_use.exists() else new_keys.limit(0)
        changed_ids = materialize(
            _symmetric_difference(old_keys, new_keys, new_keys.columns)
            .selectExpr("cnsm_id AS cust_id")
            .distinct()
        )
        if not fact.holds_batch(batch):
            sales = (
                new_sales.union(fact.rows_with(changed_ids).select(*new_sales.columns))
                if fact.exists()
                else new_sales
            )
            sales = with_dimension_key(sales, new_keys, "cust_id", "registered")
            sales = lookup_join(
                sales, old_keys.toDF("cust_id", "old_key"), ["cust_id"]
            ).fillna(UNKNOWN_KEY, "old_key")
            fact.merge(
                sales.withColumn("batch", lit(batch)),
                ["cust_id"],
                replacing=changed_ids,
                batch=batch,
            )
        updated_keys = new_keys.join(
            changed_ids.toDF("cnsm_id"), "cnsm_id", "left_semi"
        )
        keys_in_use.merge(
            updated_keys,
            ["cnsm_id"],
            replacing=changed_ids.toDF("cnsm_id"),
            batch=batch,
        )


def extract_children(registrations: DataFrame) -> DataFrame:
    """Return one row per consumer and child, with the earliest valid birth date."""
    children = registrations.dropna(subset=["regis_cnsm_id", "child_id"])
    return children.groupBy(col("regis_cnsm_id").alias("cnsm_id"), "child_id").agg(
        F.min("child_gender").alias("child_gender"),
        F.min(iso_date("child_dob")).alias("birth_date"),
    )


def sales(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Map both feeds to the fact schema and union them, keeping duplicates and voids."""
    transaction_rows = transactions.selectExpr(
        "string(app_transaction_id) AS txn_ref",
        "cust_id",
        "date(create_time) AS txn_date",
        "amount",
    )
    typed_columns = iso_date("receipt_date").alias("txn_date"), money("amount").alias(
        "amount"
    )
    receipt_rows = receipts.select(
        col("receipt_id").alias("txn_ref"), "cust_id", *typed_columns, "change_type"
    )
    return union_with_source_name(
        {"SB": transaction_rows, "OL": receipt_rows}, "source_feed"
    )


def incremental_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutover: date = CUTOVER_DATE,
) -> DataFrame:
    """Build the mart as of the cutover, refresh it from the next extract and later rows, and return the fact table."""
    mart = IncrementalMart(spark, work_dir or new_scratch_path(spark, "incremental"))
    read = partial(read_table, spark, data_dir)
    fact = mart.table("RTL_TXN_FCT")

    def read_batch(table: str, time_column: str, post_cutover: bool) -> DataFrame:
        return read(table).where(
            f"coalesce({time_column} >= TIMESTAMP_NTZ '{cutover}', false) = {post_cutover}"
        )

    def read_sales(post_cutover: bool) -> DataFrame:
        return sales(
            read_batch("transaction_sync", "sync_time", post_cutover),
            read_batch("receipt_deltas", "file_date", post_cutover),
        )

    if not mart.table("keys_in_use").exists():
        mart.refresh(
            0,
            read("registration_extract"),
            read_batch("address_docs", "updated_at", False),
            read_sales(False),
        )
    mart.refresh(
        1, read("registration_reextract"), read("address_docs"), read_sales(True)
    )
    # Sales not written by the refresh have an unchanged key.
    fact_rows = fact.read().withColumn(
        "old_key", expr("if(batch = 1, old_key, regis_key)")
    )
    was_registered = f"old_key <> {UNKNOWN_KEY} AS was_registered"
    return fact_rows.selectExpr(
        "source_feed",
        "txn_ref",
        "cust_id",
        was_registered,
        "registered",
        "old_key",
        "regis_key",
    )


def _symmetric_difference(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return rows in exactly one of two deduplicated inputs, comparing ``on`` null-safely and keeping other columns."""
    combined = union_all([left, right])
    passthrough_columns = (
        F.max(name).alias(name) for name in combined.columns if name not in on
    )
    return (
        combined.groupBy(*on)
        .agg(count("*").alias("sides"), *passthrough_columns)
        .where("sides = 1")
        .drop("sides")
    )


def _replace_members(
    dimension: StoredTable, members: DataFrame, key: str, batch: int
) -> None:
    if dimension.holds_batch(batch):
        return
    removed_members = None
    if dimension.exists():
        diff = materialize(
            _symmetric_difference(dimension.read(), members, members.columns)
        )
        members = diff.where(f"{key} IS NULL").drop(key)
        removed_members = diff.where(f"{key} IS NOT NULL")
    keyed_members, marks = assign_surrogate_keys(members, dimension, key)
    dimension.merge(
        keyed_members, [key], replacing=removed_members, batch=batch, marks=marks
    )
