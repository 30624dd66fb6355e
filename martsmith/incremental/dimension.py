"""Incremental updates to the registration dimension that preserve the surrogate keys referenced by fact tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from martsmith.feeds import LOAD_DATE, read_table
from martsmith.mart.members import MEMBER_COLUMNS, build_registration_members
from martsmith.operators.keys import (
    UNKNOWN_KEY,
    get_min_key_per_member,
    with_dimension_key,
    with_sequential_keys,
)
from martsmith.operators.reshape import union_all
from martsmith.operators.sizes import materialize_if_expensive
from martsmith.operators.skew import null_safe_anti_join, lookup_join
from martsmith.storage.scratch import new_scratch_path, own_scratch
from martsmith.storage.suppression import ErasureRule
from martsmith.storage.tables import StoredTable

# Erasure deletes a consumer's dimension members and keeps their sales, reassigned to the unknown key.
MEMBER_ERASURE_RULE = ErasureRule(column="cnsm_id")
BUYER_ERASURE_RULE = ErasureRule(
    column="cust_id",
    keep_rows=True,
    resets={"registered": False, "regis_key": UNKNOWN_KEY},
)

_NULL_DATE_SQL = "CAST(NULL AS date)"


def assign_surrogate_keys(
    members: DataFrame, dimension: StoredTable, key_column: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return the members with never-used surrogate keys, and the high-water mark to store when writing them."""
    keyed_members, max_key = with_sequential_keys(
        members, key_column, dimension.marks().get("highest_key", 0)
    )
    return keyed_members, {"highest_key": max_key}


@own_scratch()
def build_dimension(
    dimension: StoredTable, registrations: DataFrame, addresses: DataFrame
) -> None:
    """Run the initial dimension load. ``added_on`` and ``retired_on`` stay null until an update sets them."""
    members, marks = assign_surrogate_keys(
        build_registration_members(registrations, addresses), dimension, "regis_key"
    )
    members = members.selectExpr(
        "*", f"{_NULL_DATE_SQL} AS added_on", f"{_NULL_DATE_SQL} AS retired_on"
    )
    dimension.replace(members, index="cnsm_id", marks=marks)


@own_scratch()
def refresh_dimension(
    dimension: StoredTable, updates: DataFrame, addresses: DataFrame, load_date: date
) -> None:
    """Replace the members of each consumer in ``updates`` with those from that consumer's latest file date.

    Unchanged members keep their keys. New members get keys above all existing keys. Missing members are soft-deleted
    (marked as retired) and reactivated with their original key if they reappear.
    """
    by_consumer = updates.where("regis_cnsm_id IS NOT NULL").groupBy("regis_cnsm_id")
    latest_dates = materialize_if_expensive(
        by_consumer.agg(F.max("file_date").alias("newest_date"))
    )
    latest_updates = lookup_join(
        updates, latest_dates, ["regis_cnsm_id"], "inner"
    ).where("file_date = newest_date")
    existing = dimension.rows_with(latest_dates.selectExpr("regis_cnsm_id AS cnsm_id"))
    incoming = build_registration_members(
        latest_updates, _filter_addresses_by_consumer(latest_dates, addresses)
    ).selectExpr("*", "true AS wanted")

    compared = (
        union_all([existing, incoming])
        .groupBy(*MEMBER_COLUMNS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("regis_key", "added_on", "retired_on")
            ),
            expr("count(wanted) > 0 AS wanted"),
        )
    )
    changed = compared.where("regis_key IS NULL OR wanted = (retired_on IS NOT NULL)")
    changed, marks = assign_surrogate_keys(changed, dimension, "new_key")
    upserts = changed.selectExpr(
        "coalesce(regis_key, new_key) AS regis_key",
        *MEMBER_COLUMNS,
        f"if(regis_key IS NULL, DATE '{load_date}', added_on) AS added_on",
        f"if(wanted, NULL, DATE '{load_date}') AS retired_on",
    )
    dimension.merge(upserts, ["cnsm_id", "regis_key"], marks=marks)


@own_scratch()
def add_late_members(
    dimension: StoredTable, updates: DataFrame, addresses: DataFrame
) -> None:
    """Append late-arriving consumers with their earliest file date as ``added_on``. Existing rows are unchanged."""
    existing_ids = dimension.rows_with(
        updates.selectExpr("regis_cnsm_id AS cnsm_id")
    ).selectExpr("cnsm_id AS regis_cnsm_id")
    late_updates = materialize_if_expensive(
        null_safe_anti_join(updates, existing_ids.distinct())
    )
    first_seen = late_updates.groupBy(col("regis_cnsm_id").alias("cnsm_id")).agg(
        F.min("file_date").alias("added_on")
    )
    members = lookup_join(
        build_registration_members(
            late_updates, _filter_addresses_by_consumer(late_updates, addresses)
        ),
        first_seen,
        ["cnsm_id"],
        "inner",
    )
    keyed_members, marks = assign_surrogate_keys(members, dimension, "regis_key")
    dimension.append(
        keyed_members.selectExpr("*", f"{_NULL_DATE_SQL} AS retired_on"), marks=marks
    )


def get_fact_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the fact table, partitioned by ``registered`` so that rekeying reads only unknown consumers' rows."""
    return StoredTable(spark, path, ["registered"])


def build_fact_rows(transactions: DataFrame, member_keys: DataFrame) -> DataFrame:
    """Convert transactions to fact rows, using the dimension keys from ``get_min_key_per_member``."""
    rows = transactions.selectExpr(
        "app_transaction_id",
        "cust_id",
        "CAST(create_time AS date) AS txn_date",
        "amount",
    )
    return with_dimension_key(rows, member_keys, "cust_id", "registered")


def rekey_unknown(fact: StoredTable, dimension: StoredTable) -> None:
    """Retry the key lookup for fact rows with unknown consumers, and set ``known_since`` on the rows that resolve."""
    members = dimension.read().groupBy(col("cnsm_id").alias("cust_id"))
    members = members.agg(
        F.min("regis_key").alias("regis_key"), F.min("added_on").alias("known_since")
    )
    unresolved = fact.read().where("NOT registered").drop("regis_key", "known_since")
    rekeyed = lookup_join(unresolved, members, ["cust_id"], "inner").withColumn(
        "registered", lit(True)
    )
    fact.merge(rekeyed, ["app_transaction_id"])


def refresh_registration_dim(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Build the dimension from the full extract, apply the weekly files, and return each member with its status."""
    dimension = StoredTable(
        spark, f"{work_dir or new_scratch_path(spark, 'incremental')}/regis_dim"
    )
    addresses = read_table(spark, data_dir, "address_docs")
    if not dimension.exists():
        build_dimension(
            dimension, read_table(spark, data_dir, "registration_extract"), addresses
        )
    refresh_dimension(
        dimension,
        read_table(spark, data_dir, "registration_updates"),
        addresses,
        load_date,
    )
    is_new = f"added_on = DATE '{load_date}'"
    return dimension.read().selectExpr(
        "regis_key",
        f"if({is_new}, NULL, regis_key) AS old_key",
        *MEMBER_COLUMNS,
        f"CASE WHEN retired_on IS NOT NULL THEN 'retired' WHEN {is_new} THEN 'added' ELSE 'kept' END AS status",
    )


def late_member_rekey(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load facts against the full extract, rekey them from the weekly files, and return initially unmatched rows."""
    work_dir = work_dir or new_scratch_path(spark, "incremental")
    dimension = StoredTable(spark, f"{work_dir}/regis_dim")
    fact = get_fact_table(spark, f"{work_dir}/txn_fact")
    addresses = read_table(spark, data_dir, "address_docs")
    if not fact.exists():
        build_dimension(
            dimension, read_table(spark, data_dir, "registration_extract"), addresses
        )
        member_keys = materialize_if_expensive(
            get_min_key_per_member(dimension.read(), "cnsm_id", "regis_key")
        )
        fact_rows = build_fact_rows(
            read_table(spark, data_dir, "transaction_sync"), member_keys
        )
        fact.replace(fact_rows.selectExpr("*", f"{_NULL_DATE_SQL} AS known_since"))
    add_late_members(
        dimension, read_table(spark, data_dir, "registration_updates"), addresses
    )
    rekey_unknown(fact, dimension)
    initially_unmatched = fact.read().where("NOT registered OR known_since IS NOT NULL")
    return initially_unmatched.selectExpr(
        "app_transaction_id",
        "cust_id",
        "registered AS resolved",
        "known_since",
        "regis_key",
    )


def _filter_addresses_by_consumer(
    registrations: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Filter addresses to the consumers in ``registrations``, so that the rest are scanned but not shuffled."""
    consumer_ids = registrations.selectExpr("regis_cnsm_id AS consumer_id").distinct()
    return lookup_join(addresses, consumer_ids, ["consumer_id"], "left_semi")
