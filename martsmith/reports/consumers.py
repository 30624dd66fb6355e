"""Reports on consumer profiles and purchasing behavior."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    row_number,
    trunc,
)

from martsmith.feeds import LOAD_DATE, read_table
from martsmith.functions.casts import iso_date
from martsmith.functions.measures import weighted_mode, truncate_to_month, total
from martsmith.mart.addresses import get_latest_addresses
from martsmith.operators.ordered import PrecedingLastValue, OrderedGroups, PrecedingSum
from martsmith.storage.scratch import materialize

# Maps each score column to an exact numeric SQL expression for its metric.
_RFM_METRICS = {
    "r_score": "unix_date(last_date)",
    "f_score": "purchase_count",
    "m_score": "amount_total",
}
_SCORE_BUCKETS = 5


def filter_valid_purchases(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a customer ID, a timestamp and a positive amount."""
    return transactions.where(
        "cust_id IS NOT NULL AND create_time IS NOT NULL AND amount > 0"
    )


def summarize_purchases(transactions: DataFrame, today: date) -> DataFrame:
    """Return each buyer's last purchase date, purchase count and total spend before ``today``."""
    return (
        filter_valid_purchases(transactions)
        .where(f"create_time < TIMESTAMP_NTZ '{today}'")
        .groupBy("cust_id")
        .agg(
            expr("CAST(max(create_time) AS date) AS last_date"),
            count("*").alias("purchase_count"),
            total("amount").alias("amount_total"),
        )
    )


def build_consumer_profiles(
    registrations: DataFrame,
    address_docs: DataFrame,
    transactions: DataFrame,
    receipts: DataFrame,
) -> DataFrame:
    """Build one row per registered consumer. Each feed is aggregated by consumer ID first to avoid join fan-out."""
    consumers = (
        registrations.where("regis_cnsm_id IS NOT NULL")
        .groupBy(col("regis_cnsm_id").alias("cnsm_id"))
        .agg(
            F.min(iso_date("regis_date")).alias("registered_on"),
            count_distinct("child_id").alias("child_count"),
        )
    )
    address_counts = address_docs.groupBy(col("consumer_id").alias("cnsm_id")).agg(
        count("*").alias("addresses")
    )
    store_spend = transactions.groupBy(
        col("cust_id").alias("cnsm_id"), "store_code"
    ).agg(
        count("*").alias("visits"),
        F.sum("amount").alias("amount"),
        F.min("create_time").alias("first_txn"),
        F.max("create_time").alias("last_txn"),
    )
    consumer_spend = store_spend.groupBy("cnsm_id").agg(
        F.sum("visits").alias("visits"),
        F.sum("amount").alias("amount"),
        F.min("first_txn").alias("first_txn"),
        F.max("last_txn").alias("last_txn"),
        weighted_mode("store_code", "visits").alias("home_store"),
    )
    receipts = receipts.groupBy(col("cust_id").alias("cnsm_id")).agg(
        count_distinct("receipt_id").alias("receipts")
    )
    for feed_summary in (address_counts, consumer_spend, receipts):
        consumers = consumers.join(feed_summary, "cnsm_id", "left")
    return consumers.selectExpr(
        "cnsm_id",
        "registered_on",
        "child_count",
        "coalesce(addresses, 0) AS address_count",
        "coalesce(visits, 0) AS txn_count",
        "CAST(coalesce(amount, 0) AS decimal(22,2)) AS amount_total",
        "first_txn",
        "last_txn",
        "home_store",
        "coalesce(receipts, 0) AS receipt_count",
    )


def summarize_cohorts(registrations: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute cohort size, buyers, spend and retention by month of first registration and months since."""
    by_consumer = registrations.where("regis_cnsm_id IS NOT NULL").groupBy(
        col("regis_cnsm_id").alias("cust_id")
    )
    members = by_consumer.agg(
        trunc(F.min(iso_date("regis_date")), "month").alias("cohort_month")
    ).dropna()
    cohort_sizes = members.groupBy("cohort_month").agg(
        count("cust_id").alias("cohort_size")
    )
    by_buyer_month = filter_valid_purchases(transactions).groupBy(
        "cust_id", truncate_to_month("create_time").alias("month")
    )
    activity = (
        by_buyer_month.agg(F.sum("amount").alias("amount"))
        .join(members, "cust_id")
        .where("month >= cohort_month")
    )
    month_offset_sql = "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS month_no"
    cohort_metrics = activity.groupBy("cohort_month", expr(month_offset_sql)).agg(
        count("*").alias("buyer_count"), total("amount").alias("amount_total")
    )
    return cohort_metrics.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "month_no",
        "cohort_size",
        "buyer_count",
        "amount_total",
        "buyer_count / cohort_size AS retention",
    )


def get_top_spenders(
    transactions: DataFrame, address_docs: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top consumers by net spend within their current state, breaking ties by lowest ID.

    Spark limits each task to ``top_n`` rows per state before the shuffle, so large states do not cause skew.
    """
    spend = (
        transactions.where("cust_id IS NOT NULL AND amount IS NOT NULL")
        .groupBy("cust_id")
        .agg(total("amount").alias("amount_total"), count("*").alias("txn_count"))
    )
    with_state = spend.join(
        get_latest_addresses(address_docs, "state").dropna(), "cust_id"
    )
    rank = row_number().over(
        Window.partitionBy("state").orderBy(desc("amount_total"), "cust_id")
    )
    ranked = with_state.select(
        "state", rank.alias("spend_rank"), "cust_id", "amount_total", "txn_count"
    )
    return ranked.where(f"spend_rank <= {top_n}")


def with_quintile_scores(summaries: DataFrame) -> DataFrame:
    """Score the output of ``summarize_purchases`` from 1 to 5 by the exact share of consumers with a lower value.

    This avoids ranking individual consumers. Cumulative counts over each metric's distinct values give its four
    quintile thresholds, and each consumer is compared against those.
    """
    summaries = materialize(summaries)
    consumer_count = max(summaries.count(), 1)
    metrics = summaries.selectExpr(
        *(
            f"CAST({metric} AS decimal(22,2)) AS {score_col}"
            for score_col, metric in _RFM_METRICS.items()
        )
    )
    value_counts = (
        metrics.unpivot([], list(_RFM_METRICS), "score", "value")
        .groupBy("score", "value")
        .count()
    )
    cumulative = (
        OrderedGroups.of(value_counts, ["score"], ["value"])
        .add(smaller=PrecedingSum("count"))
        .rows()
    )
    next_bucket_sql = f"least((smaller + count) * {_SCORE_BUCKETS} div {consumer_count}, {_SCORE_BUCKETS - 1})"
    increments = cumulative.selectExpr(
        "score",
        "value",
        f"{next_bucket_sql} - smaller * {_SCORE_BUCKETS} div {consumer_count} AS steps",
    )
    thresholds = increments.where("steps > 0").collect()

    def build_score_sql(score_col: str, metric: str) -> str:
        terms = (
            f" + if({metric} > {row.value}BD, {row.steps}, 0)"
            for row in thresholds
            if row.score == score_col
        )
        return f"1{''.join(terms)} AS {score_col}"

    return summaries.selectExpr(
        "*",
        *(
            build_score_sql(score_col, metric)
            for score_col, metric in _RFM_METRICS.items()
        ),
    )


def count_interstate_moves(address_docs: DataFrame) -> DataFrame:
    """Count interstate address changes by month, origin and destination. Documents without a timestamp sort first."""
    addresses = address_docs.selectExpr(
        "consumer_id", "updated_at", "_id", "address.state AS to_state"
    )
    addresses = addresses.dropna(subset=["consumer_id", "to_state"])
    history = OrderedGroups.of(addresses, ["consumer_id"], ["updated_at", "_id"]).add(
        from_state=PrecedingLastValue("to_state")
    )
    moves = history.rows().where("from_state <> to_state")
    by_route = moves.groupBy(
        truncate_to_month("updated_at").alias("move_month"), "from_state", "to_state"
    )
    return by_route.agg(count("*").alias("move_count"))


def consumer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the four feeds into one profile row per registered consumer."""
    tables = (
        "registration_extract",
        "address_docs",
        "transaction_sync",
        "receipt_deltas",
    )
    return build_consumer_profiles(
        *(read_table(spark, data_dir, table) for table in tables)
    )


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly purchase retention for each registration cohort."""
    return summarize_cohorts(
        read_table(spark, data_dir, "registration_extract"),
        read_table(spark, data_dir, "transaction_sync"),
    )


def top_consumers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten consumers in each state by spend, net of refunds."""
    return get_top_spenders(
        read_table(spark, data_dir, "transaction_sync"),
        read_table(spark, data_dir, "address_docs"),
    )


def consumer_rfm_scores(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE
) -> DataFrame:
    """Score every buyer on recency, frequency and monetary value (RFM) for campaign targeting."""
    return with_quintile_scores(
        summarize_purchases(read_table(spark, data_dir, "transaction_sync"), today)
    )


def consumer_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report interstate moves, which explain why regional revenue by current address shifts without new sales."""
    return count_interstate_moves(read_table(spark, data_dir, "address_docs"))
