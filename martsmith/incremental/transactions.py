"""Incremental sync of the warehouse transaction fact table and its daily totals from the point-of-sale source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from martsmith.feeds import CUTOVER_DATE, read_table
from martsmith.functions.measures import total
from martsmith.operators.reshape import union_all
from martsmith.operators.sizes import materialize_if_expensive
from martsmith.operators.skew import lookup_join
from martsmith.plans.retail import load_retail_feeds
from martsmith.quality.reconciliation import find_mismatched_ranges, get_range_start
from martsmith.sources.relational import RelationalSource
from martsmith.storage.scratch import materialize, new_scratch_path, own_scratch
from martsmith.storage.tables import StoredTable

_COMPARE_COLUMNS = ("txn_id", "create_time", "amount", "cust_id")
_FACT_COLUMNS = (*_COMPARE_COLUMNS, "sync_time")


def seed_fact(fact: StoredTable, snapshot: DataFrame) -> None:
    """Seed the fact table from a snapshot. Each row records its load number and whether it replaced an existing row."""
    seeded = snapshot.selectExpr(*_FACT_COLUMNS, "0 AS load_no", "false AS replaced")
    fact.replace(
        seeded, index="txn_id", marks={"sync_time": _newest(snapshot), "load_no": 0}
    )


@own_scratch()
def load_changes(fact: StoredTable, source: RelationalSource) -> int:
    """Upsert source rows at or after the fact table's ``sync_time`` watermark, and return the load number.

    The watermark is inclusive because more rows may have been written with the same timestamp. It is stored with the
    fact table, so it only advances when a load commits. The table is clustered by id range, and only ranges that
    contain fetched ids are scanned.
    """
    marks = fact.marks()
    watermark = marks["sync_time"]
    load_no = marks["load_no"] + 1
    changes = source.read(
        fact.spark, f"sync_time >= '{watermark}'" if watermark else None
    )
    changes = materialize(
        changes.withColumnRenamed("app_transaction_id", "txn_id").select(*_FACT_COLUMNS)
    )
    existing_ids = materialize_if_expensive(
        fact.rows_with(changes.select("txn_id")).select("txn_id").distinct()
    )
    flagged = changes.join(
        existing_ids.selectExpr("txn_id", "true AS known"), "txn_id", "left"
    )
    upserts = flagged.selectExpr(
        *_FACT_COLUMNS, f"{load_no} AS load_no", "known IS NOT NULL AS replaced"
    )
    fact.merge(
        upserts,
        ["txn_id"],
        replacing=existing_ids,
        marks={"sync_time": _newest(changes) or watermark, "load_no": load_no},
    )
    return load_no


@own_scratch()
def repair_drift(fact: StoredTable, source: DataFrame) -> None:
    """Reload the ids for which the fact table differs from ``source``, which must have the same columns.

    Checksums identify mismatched id ranges, and only their rows are compared. This repairs drift that incremental
    loads cannot detect: deleted, missed and duplicated rows. Rows with a null id are left unchanged.
    """
    target = fact.read()
    mismatched_ranges = materialize(
        find_mismatched_ranges(source, target).select("first_id")
    )

    def filter_to_ranges(df: DataFrame, sign: int) -> DataFrame:
        bucketed = df.select(
            *_COMPARE_COLUMNS,
            lit(sign).alias("sign"),
            get_range_start("txn_id").alias("first_id"),
        )
        return lookup_join(bucketed, mismatched_ranges, ["first_id"], "left_semi")

    count_diffs = (
        filter_to_ranges(source, 1)
        .union(filter_to_ranges(target, -1))
        .groupBy(*_COMPARE_COLUMNS)
        .sum("sign")
    )
    drifted_ids = materialize(
        count_diffs.where("`sum(sign)` <> 0").select("txn_id").distinct()
    )
    fact.merge(
        source.join(drifted_ids, "txn_id", "left_semi"),
        ["txn_id"],
        replacing=drifted_ids,
    )


@own_scratch()
def add_to_daily_totals(
    totals: StoredTable, transactions: DataFrame, batch: int
) -> None:
    """Add a numbered batch of transactions to the totals per day and store, rewriting only the affected dates."""
    if totals.holds_batch(batch):
        return
    dated = transactions.where("create_time IS NOT NULL")
    daily_totals = dated.groupBy(
        expr("CAST(create_time AS date) AS txn_date"), "store_code"
    ).agg(
        count("*").alias("txn_count"),
        total("amount").alias("amount_total"),
        count("*").alias("batch_count"),
    )
    daily_totals = materialize_if_expensive(daily_totals)
    affected_dates = daily_totals.select("txn_date")
    if totals.exists():
        existing = totals.rows_with(affected_dates).drop("batch", "batch_count")
        daily_totals = (
            union_all([daily_totals, existing])
            .groupBy("txn_date", "store_code")
            .agg(
                F.sum("txn_count").alias("txn_count"),
                total("amount_total").alias("amount_total"),
                expr("coalesce(sum(batch_count), 0) AS batch_count"),
            )
        )
    # Each date has one row per store, so repartitioning by date gives balanced tasks and one file per date.
    daily_totals = daily_totals.withColumn("batch", lit(batch)).repartition(
        totals.spark.sparkContext.defaultParallelism, "txn_date"
    )
    totals.merge(daily_totals, ["txn_date"], replacing=affected_dates, batch=batch)


def load_incremental_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load source changes into the warehouse fact table, and return it with the load outcome for each row."""
    fact = StoredTable(
        spark, f"{work_dir or new_scratch_path(spark, 'incremental')}/txn_fct"
    )
    if not fact.exists():
        seed_fact(fact, read_table(spark, data_dir, "txn_fct"))
    load_no = load_changes(fact, load_retail_feeds(data_dir)["SB"].source)
    outcome = f"CASE WHEN load_no < {load_no} THEN 'kept' WHEN replaced THEN 'replaced' ELSE 'added' END AS outcome"
    return fact.read().selectExpr(*_FACT_COLUMNS, outcome)


def repair_warehouse_ranges(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile the warehouse fact table with the source, reloading only the rows that have drifted."""
    fact = StoredTable(
        spark, f"{work_dir or new_scratch_path(spark, 'incremental')}/repaired_txn_fct"
    )
    if not fact.exists():
        fact.replace(
            read_table(spark, data_dir, "txn_fct").withColumn("reloaded", lit(False)),
            index="txn_id",
        )
    source = read_table(spark, data_dir, "transaction_sync").withColumnRenamed(
        "app_transaction_id", "txn_id"
    )
    repair_drift(fact, source.select(*_FACT_COLUMNS).withColumn("reloaded", lit(True)))
    return fact.read()


def daily_totals_restatement(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutover: date = CUTOVER_DATE,
) -> DataFrame:
    """Aggregate the transactions synced before the cutover, add the later ones, and report which totals changed.

    ``restated`` flags previously reported totals that were changed by late-arriving rows.
    """
    totals = StoredTable(
        spark,
        f"{work_dir or new_scratch_path(spark, 'incremental')}/daily_totals",
        ["txn_date"],
    )
    transactions = read_table(spark, data_dir, "transaction_sync")
    is_pre_cutover = f"sync_time < TIMESTAMP_NTZ '{cutover}'"
    if not totals.exists():
        add_to_daily_totals(totals, transactions.where(is_pre_cutover), batch=0)
    add_to_daily_totals(totals, transactions.where(f"NOT {is_pre_cutover}"), batch=1)
    return (
        totals.read()
        .selectExpr(
            "txn_date",
            "store_code",
            "txn_count",
            "amount_total",
            "if(batch = 1, batch_count, 0) AS new_count",
        )
        .selectExpr("*", "new_count > 0 AND new_count < txn_count AS restated")
    )


def _newest(df: DataFrame) -> str | None:
    return df.selectExpr("CAST(max(sync_time) AS string)").first()[0]
