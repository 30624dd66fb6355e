"""Reconcile point-of-sale source transactions with the warehouse fact table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_sum

from martsmith.feeds import read_table
from martsmith.operators.ordered import PrecedingLastValue, OrderedGroups
from martsmith.operators.reshape import union_all

# A power of two, so that clearing the low bits of an ID gives the start of its range.
_RANGE_WIDTH = 1024


def reconcile(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return one row per missing, extra, duplicated or mismatched ID. ``pending`` flags those the next load covers."""
    # Values are only compared for IDs with a single row, where the minimum is that row's value.
    warehouse_by_id = (
        warehouse.where("txn_id IS NOT NULL")
        .groupBy("txn_id")
        .agg(
            count("*").alias("copies"),
            F.sum("amount").alias("warehouse_amount"),
            F.min("create_time").alias("warehouse_time"),
            F.min("cust_id").alias("warehouse_cust_id"),
        )
    )
    source_txns = source.selectExpr(
        "app_transaction_id AS txn_id",
        "true AS in_source",
        "create_time",
        "amount",
        "cust_id",
        "sync_time",
    )
    finding_sql = """
        CASE WHEN in_source IS NULL THEN 'only_warehouse'
             WHEN copies IS NULL THEN 'only_source'
             WHEN copies > 1 THEN 'repeated'
             WHEN NOT (create_time <=> warehouse_time AND amount <=> warehouse_amount AND cust_id <=> warehouse_cust_id)
             THEN 'different' END AS finding"""
    findings = (
        source_txns.join(warehouse_by_id, "txn_id", "full")
        .selectExpr("*", finding_sql)
        .where("finding IS NOT NULL")
    )
    return findings.withColumn(
        "loaded_until", warehouse.select(F.max("sync_time")).scalar()
    ).selectExpr(
        "txn_id",
        "finding",
        "coalesce(copies, 0) AS warehouse_rows",
        "amount AS source_amount",
        "warehouse_amount",
        "coalesce(sync_time > loaded_until, false) AS pending",
    )


def get_range_start(id_col: str) -> Column:
    return col(id_col).bitwiseAND(-_RANGE_WIDTH)


def find_mismatched_ranges(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the ``txn_id`` ranges whose row count or checksum differs between the source and the warehouse.

    Only partial aggregates are shuffled, so this costs little more than scanning both tables.
    """
    # xxhash64 skips nulls, so include null indicators in the hash.
    checksum_sql = "shiftright(xxhash64(txn_id, create_time, isnull(create_time), amount, isnull(amount), cust_id), 16)"
    checksums = union_all(
        [
            source.selectExpr(
                "txn_id", "true AS in_source", f"{checksum_sql} AS checksum"
            ),
            warehouse.selectExpr(
                "txn_id", "false AS in_source", f"-{checksum_sql} AS checksum"
            ),
        ]
    )
    ranges = (
        checksums.where("txn_id IS NOT NULL")
        .groupBy(get_range_start("txn_id").alias("first_id"))
        .agg(
            expr("count_if(in_source) AS source_rows"),
            expr("count_if(NOT in_source) AS warehouse_rows"),
            try_sum("checksum").alias("imbalance"),
        )
    )
    return ranges.where("source_rows <> warehouse_rows OR imbalance <> 0").selectExpr(
        "first_id",
        f"first_id + {_RANGE_WIDTH - 1} AS last_id",
        "source_rows",
        "warehouse_rows",
    )


def find_id_gaps(source_ids: DataFrame, warehouse_ids: DataFrame) -> DataFrame:
    """Return the gaps in the source ID sequence, with the number of distinct warehouse IDs in each gap.

    IDs are packed into 64-bit bitmaps before the shuffle. Only the boundaries of consecutive source runs and
    warehouse-only IDs are unpacked. Each is paired with the preceding source ID, so the cost is independent of
    gap width.
    """
    bitmask_sql = "shiftleft(1L, CAST(id & 63 AS int))"
    id_bits = union_all(
        [
            source_ids.toDF("id").selectExpr(
                "shiftright(id, 6) AS word", f"{bitmask_sql} AS source"
            ),
            warehouse_ids.toDF("id")
            .dropna()
            .selectExpr("shiftright(id, 6) AS word", f"{bitmask_sql} AS warehouse"),
        ]
    )
    bitmaps = id_bits.groupBy("word").agg(
        *(expr(f"coalesce(bit_or({c}), 0) AS {c}") for c in ("source", "warehouse"))
    )
    run_interior_sql = "source & shiftleft(source, 1) & shiftrightunsigned(source, 1)"
    positions = bitmaps.selectExpr(
        "word", "source", f"(source | warehouse) & ~({run_interior_sql}) AS wanted"
    )
    positions = positions.selectExpr("*", "explode(sequence(0, 63)) AS place").where(
        "getbit(wanted, place) = 1"
    )
    unpacked_ids = positions.selectExpr(
        "shiftleft(word, 6) + place AS id",
        "getbit(source, place) = 1 AS in_source",
        "getbit(shiftleft(source, 1), place) = 1 AS continues_run",
    )
    with_prev_id = (
        OrderedGroups.of(unpacked_ids, [], ["id"])
        .add(below=PrecedingLastValue("if(in_source, id, NULL)"))
        .rows()
    )
    ends_gap_sql = "NOT continues_run AND id - 1 > below"
    gap_rows = with_prev_id.where(
        f"CASE WHEN below IS NULL THEN false ELSE NOT in_source OR ({ends_gap_sql}) END"
    )
    gaps = gap_rows.groupBy("below").agg(
        expr("max(if(in_source, id, NULL)) AS above"),
        expr("count_if(NOT in_source) AS warehouse_ids"),
    )
    return gaps.where("above IS NOT NULL").selectExpr(
        "below + 1 AS gap_start", "above - 1 AS gap_end", "warehouse_ids"
    )


def source_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every transaction that differs between the source and the warehouse."""
    return reconcile(
        read_table(spark, data_dir, "transaction_sync"),
        read_table(spark, data_dir, "txn_fct"),
    )


def warehouse_drift_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ID ranges that need reconciling or reloading. Cheap enough to run nightly."""
    source = read_table(spark, data_dir, "transaction_sync").withColumnRenamed(
        "app_transaction_id", "txn_id"
    )
    return find_mismatched_ranges(source, read_table(spark, data_dir, "txn_fct"))


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in the source IDs. Warehouse rows within a gap indicate deletes in the source."""
    return find_id_gaps(
        read_table(spark, data_dir, "transaction_sync").select("app_transaction_id"),
        read_table(spark, data_dir, "txn_fct").select("txn_id"),
    )
