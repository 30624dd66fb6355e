"""Publish pseudonymized consumer and sales tables that analysts can join without identifying consumers."""

import hashlib
import logging
import os
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    greatest,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from martsmith.concurrency import run_concurrently
from martsmith.feeds import read_table
from martsmith.functions.measures import total
from martsmith.operators.reshape import union_all
from martsmith.operators.skew import lookup_join
from martsmith.storage.scratch import materialize, new_scratch_path, own_scratch
from martsmith.storage.warehouse import ParquetWarehouse, Warehouse

log = logging.getLogger(__name__)

SECRET_VARIABLE = "MARTSMITH_PSEUDONYM_SECRET"
CONSUMER_TABLE = "RELEASE.CONSUMERS"
SALES_TABLE = "RELEASE.SALES"
# Ordered from coarsest to finest granularity.
LOCATION_COLUMNS = ("state", "city", "postcode")

_TEST_SECRET = "test-only"
# SHA-256 block size and the HMAC ipad and opad bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_MASK = 0x36
_OUTER_MASK = 0x5C


def pseudonym(spark: SparkSession, text: Column, secret: str) -> Column:
    """Return the HMAC-SHA-256 of ``text`` as lowercase hex, or null for null input.

    The key is passed to tasks as data rather than as a literal, so it never appears in query plans or event logs.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    masked_keys = tuple(
        bytes(byte ^ mask for byte in key) for mask in (_INNER_MASK, _OUTER_MASK)
    )
    keys = (
        spark.createDataFrame(
            [(masked_keys,)], "keys struct<inner: binary, outer: binary>"
        )
        .coalesce(1)
        .scalar()
    )
    inner_digest = unhex(sha2(concat(keys["inner"], text.cast("binary")), 256))
    return sha2(concat(keys["outer"], inner_digest), 256)


def generalize_to_k_anonymity(
    df: DataFrame, levels: Sequence[str], k: int, level_column: str
) -> DataFrame:
    """Null out each row's finest ``levels`` until at least ``k`` rows share the same values.

    Rows that qualify at a finer level are assigned first and do not count towards coarser groups. ``level_column``
    holds the number of levels retained. Nulls compare equal. Groups are built from pre-aggregated counts per location
    rather than from individual rows.
    """
    counts_df = (
        df.groupBy(struct(*levels).alias("_place"))
        .count()
        .withColumn(level_column, lit(0))
    )
    for depth in range(len(levels), 0, -1):
        group_key = struct(
            *(col("_place")[name].alias(name) for name in levels[:depth])
        )
        counts_df = materialize(counts_df).withColumn("_group", group_key)
        group_sizes_df = (
            counts_df.where(col(level_column) == 0)
            .groupBy("_group")
            .agg(F.sum("count").alias("_size"))
        )
        retained_depth = greatest(level_column, when(col("_size").isNotNull(), depth))
        counts_df = lookup_join(
            counts_df, group_sizes_df.where(col("_size") >= k), ["_group"]
        )
        counts_df = counts_df.select(
            "_place", "count", retained_depth.alias(level_column)
        )
    joined_df = lookup_join(
        df.withColumn("_place", struct(*levels)),
        materialize(counts_df.drop("count")),
        ["_place"],
    )
    masked_columns = {
        name: when(col(level_column) > depth, col(name))
        for depth, name in enumerate(levels)
    }
    return joined_df.withColumns(masked_columns).drop("_place")


def consumer_places(addresses: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each ``consumer_id`` in either feed with the location of its latest address, or nulls if it has none."""
    address_expr = f"if(address IS NULL, NULL, struct(updated_at, _id, {', '.join(f'address.{name}' for name in LOCATION_COLUMNS)}))"
    combined_df = union_all(
        [
            addresses.selectExpr("consumer_id", f"{address_expr} AS document"),
            transactions.selectExpr("cust_id AS consumer_id").distinct(),
        ]
    )
    latest_df = (
        combined_df.dropna(subset="consumer_id")
        .groupBy("consumer_id")
        .agg(F.max("document").alias("document"))
    )
    return latest_df.select(
        "consumer_id", *(f"document.{name}" for name in LOCATION_COLUMNS)
    )


@own_scratch()
def release_sales(
    warehouse: Warehouse,
    addresses: DataFrame,
    transactions: DataFrame,
    secret: str,
    least_group: int = 5,
) -> None:
    """Atomically publish generalized consumer locations and sales amounts, both keyed by pseudonym."""
    if not secret:
        raise ValueError("Pseudonyms under an empty secret can be reversed by anyone")
    spark = addresses.sparkSession
    locations_df = generalize_to_k_anonymity(
        materialize(consumer_places(addresses, transactions)),
        LOCATION_COLUMNS,
        least_group,
        "place_level",
    )
    tables = {
        CONSUMER_TABLE: locations_df.selectExpr(
            "consumer_id AS pseudonym", *LOCATION_COLUMNS, "place_level"
        ),
        SALES_TABLE: transactions.selectExpr("cust_id AS pseudonym", "amount"),
    }

    def write_pseudonymized(table: str) -> None:
        pseudonymized_df = tables[table].withColumn(
            "pseudonym", pseudonym(spark, col("pseudonym"), secret)
        )
        # Sort so that rows cannot be re-identified by their position in the source.
        draft.write(
            table, pseudonymized_df.sortWithinPartitions(*pseudonymized_df.columns)
        )

    with warehouse.drafting(spark) as draft:
        run_concurrently(
            spark, (partial(write_pseudonymized, table) for table in tables)
        )


def pseudonymous_sales_release(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    least_group: int = 5,
) -> DataFrame:
    """Publish pseudonymized consumers and sales, then aggregate sales per consumer from the published tables.

    The secret is read from the environment variable ``MARTSMITH_PSEUDONYM_SECRET``. It is optional only for trial
    runs without a ``work_dir``, which fall back to a publicly known test secret.
    """
    secret = os.environ.get(SECRET_VARIABLE, None if work_dir else _TEST_SECRET)
    if secret is None:
        raise KeyError(f"Environment variables are not set: {SECRET_VARIABLE}")
    if secret == _TEST_SECRET:
        log.warning(
            "This is a trial whose pseudonyms protect nobody; set %s for a real release",
            SECRET_VARIABLE,
        )
    warehouse = ParquetWarehouse(root=work_dir or new_scratch_path(spark, "release"))
    feeds = (
        read_table(spark, data_dir, table)
        for table in ("address_docs", "transaction_sync")
    )
    release_sales(warehouse, *feeds, secret, least_group)

    release = warehouse.open(spark)
    grouped_sales = release.read(SALES_TABLE).groupBy("pseudonym")
    totals_df = grouped_sales.agg(
        count("*").alias("txn_count"), total("amount").alias("amount_total")
    )
    return (
        release.read(CONSUMER_TABLE)
        .join(totals_df, "pseudonym", "left")
        .fillna(0, ["txn_count", "amount_total"])
    )
