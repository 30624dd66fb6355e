"""Revenue reports by region, store and age of the buyer's youngest child."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lead, row_number, unix_date

from martsmith.feeds import read_table
from martsmith.functions.casts import iso_date
from martsmith.functions.measures import age_in_years, truncate_to_month, total
from martsmith.mart.addresses import get_latest_addresses
from martsmith.operators.reshape import union_all

_TXN_DATE_SQL = "CAST(create_time AS date) AS txn_date"


def compute_regional_rollup(
    transactions: DataFrame, address_docs: DataFrame
) -> DataFrame:
    """Roll up totals from the buyer's current state, city and month (level 3) to the grand total (level 0).

    Each consumer has one current address, so distinct buyer counts are additive across regions. Across months, buyers
    are counted only in their first month. This lets the distinct counts be computed as plain sums.
    """
    monthly_spend = transactions.groupBy(
        "cust_id", truncate_to_month("create_time").alias("txn_month")
    ).agg(count("*").alias("txn_count"), F.sum("amount").alias("amount"))
    with_region = monthly_spend.join(
        get_latest_addresses(address_docs, "state", "city"), "cust_id", "left"
    )
    with_region = with_region.withColumn(
        "month_no",
        row_number().over(Window.partitionBy("cust_id").orderBy("txn_month")),
    )
    city_month_totals = with_region.groupBy("state", "city", "txn_month").agg(
        F.sum("txn_count").alias("txn_count"),
        F.sum("amount").alias("amount"),
        count("cust_id").alias("buyers"),
        expr("count_if(cust_id IS NOT NULL AND month_no = 1) AS first_buyers"),
    )
    rollup = city_month_totals.rollup("state", "city", "txn_month").agg(
        expr("3 - bit_count(grouping_id()) AS group_level"),
        F.sum("txn_count").alias("txn_count"),
        total("amount").alias("amount_total"),
        expr("if(grouping_id() = 0, sum(buyers), sum(first_buyers)) AS consumer_count"),
    )
    return rollup.select(
        "group_level",
        "state",
        "city",
        "txn_month",
        "txn_count",
        "amount_total",
        "consumer_count",
    )


def compute_trailing_store_revenue(
    transactions: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute store revenue per trading day, plus revenue and exact distinct buyers over the last ``window_days``.

    Each visit emits +1 on its date and -1 when it leaves the window or the buyer next visits, whichever comes first.
    The buyer count is a running sum of these deltas, which avoids exploding each visit across its whole window.
    """
    visits = transactions.where("store_code IS NOT NULL AND create_time IS NOT NULL")
    visits = visits.groupBy("store_code", "cust_id", expr(_TXN_DATE_SQL)).agg(
        F.sum("amount").alias("amount")
    )
    next_visit = lead("txn_date").over(
        Window.partitionBy("store_code", "cust_id").orderBy("txn_date")
    )
    deltas = visits.withColumn("next_visit", next_visit).selectExpr(
        "store_code",
        f"""stack(2, txn_date, true, amount, if(cust_id IS NULL, 0, 1),
                     least(date_add(txn_date, {window_days}), next_visit), false, NULL, if(cust_id IS NULL, 0, -1))
            AS (txn_date, traded, amount, buyers)""",
    )
    daily_totals = deltas.groupBy("store_code", "txn_date").agg(
        F.max("traded").alias("traded"),
        total("amount").alias("day_amount"),
        F.sum("buyers").alias("buyers"),
    )
    store_window = Window.partitionBy("store_code").orderBy(unix_date("txn_date"))
    trailing_totals = daily_totals.withColumns(
        {
            f"amount_{window_days}d": F.sum("day_amount")
            .over(store_window.rangeBetween(1 - window_days, 0))
            .cast("decimal(22,2)"),
            f"consumers_{window_days}d": F.sum("buyers").over(store_window),
        }
    )
    return trailing_totals.where("traded").drop("traded", "buyers")


def aggregate_spend_by_youngest_child(
    transactions: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Aggregate spend by the age of the buyer's youngest child on the purchase date; age is null if there was none."""
    by_child = registrations.dropna(subset=["regis_cnsm_id", "child_id"]).groupBy(
        "regis_cnsm_id", "child_id"
    )
    births = by_child.agg(F.min(iso_date("child_dob")).alias("born")).where(
        "born IS NOT NULL"
    )
    events = union_all(
        [
            transactions.selectExpr(
                "cust_id", _TXN_DATE_SQL, "1 AS txn_count", "amount"
            ),
            births.selectExpr("regis_cnsm_id AS cust_id", "born AS txn_date", "born"),
        ]
    )
    daily_totals = events.groupBy("cust_id", "txn_date").agg(
        count("txn_count").alias("txn_count"),
        F.sum("amount").alias("amount"),
        F.max("born").alias("born"),
    )
    daily_totals = daily_totals.withColumn(
        "youngest",
        F.max("born").over(Window.partitionBy("cust_id").orderBy("txn_date")),
    )
    buyer_spend = daily_totals.where("txn_count > 0").groupBy(
        "cust_id", age_in_years("youngest", "txn_date").alias("age_years")
    )
    buyer_spend = buyer_spend.agg(
        F.sum("txn_count").alias("txn_count"), F.sum("amount").alias("amount")
    )
    return buyer_spend.groupBy("age_years").agg(
        F.sum("txn_count").alias("txn_count"),
        count("cust_id").alias("consumer_count"),
        total("amount").alias("amount_total"),
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and distinct buyers by state, city and month. Buyers without an address have a null state."""
    return compute_regional_rollup(
        read_table(spark, data_dir, "transaction_sync"),
        read_table(spark, data_dir, "address_docs"),
    )


def rolling_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily store revenue with a trailing four-week total, which smooths out weekly seasonality."""
    return compute_trailing_store_revenue(
        read_table(spark, data_dir, "transaction_sync")
    )


def spend_by_child_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend by the youngest child's age, counting each transaction once regardless of the number of children."""
    return aggregate_spend_by_youngest_child(
        read_table(spark, data_dir, "transaction_sync"),
        read_table(spark, data_dir, "registration_extract"),
    )
