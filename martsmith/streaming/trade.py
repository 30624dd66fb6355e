"""Streaming aggregations over point-of-sale transactions. All timestamps are timezone-naive."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, when

from martsmith.concurrency import run_concurrently
from martsmith.feeds import LATE_AFTER_HOURS
from martsmith.functions.measures import total
from martsmith.operators.reshape import union_all
from martsmith.storage.suppression import ErasureRule
from martsmith.streaming.job import StreamJob
from martsmith.streaming.state import StatefulJob

VISIT_GAP_MINUTES = 30


class HourlyRevenue(StreamJob):
    """Aggregate transactions by purchase hour and channel, quarantining those synced more than a day late.

    Lateness is based on each row's ``create_time`` and ``sync_time`` rather than processing time, so replays produce
    the same totals. Late rows and rows with no purchase time are written in full to the ``diverted`` side table.
    """

    reads = ("transaction_sync",)
    erasure = {"diverted": ErasureRule(column="cust_id", keep_rows=True)}

    def prepare(self, transactions: DataFrame) -> DataFrame:
        reason_expr = f"""
            CASE WHEN create_time IS NULL THEN 'no_time'
                 WHEN sync_time > create_time + INTERVAL {LATE_AFTER_HOURS} HOURS THEN 'late' END AS reason"""
        return transactions.selectExpr("*", reason_expr)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_table = self.table("hourly_totals")
        metrics_df = batch_df.where("create_time IS NOT NULL").selectExpr(
            "CAST(CAST(create_time AS date) AS timestamp_ntz) + make_dt_interval(0, hour(create_time)) AS hour_start",
            "channel",
            "if(reason IS NULL, 1L, 0L) AS txn_count",
            "if(reason IS NULL, amount, NULL) AS amount_total",
            "if(reason IS NULL, 0L, 1L) AS late_count",
        )
        # With one row per hour and channel, the table stays small at any input volume, so overwrite it in full.
        grouped = union_all(
            [metrics_df, totals_table.read()] if totals_table.exists() else [metrics_df]
        ).groupBy("hour_start", "channel")
        totals_df = grouped.agg(
            F.sum("txn_count").alias("txn_count"),
            total("amount_total").alias("amount_total"),
            F.sum("late_count").alias("late_count"),
        )
        append_diverted = partial(
            self.table("diverted").append,
            batch_df.where("reason IS NOT NULL"),
            batch_id,
        )
        run_concurrently(
            self.spark,
            [partial(totals_table.replace, totals_df, batch_id), append_diverted],
        )

    def result(self) -> DataFrame:
        return self.table("hourly_totals").read()


class ConsumerVisits(StatefulJob):
    """Sessionize each consumer's transactions into visits that end after 30 minutes of inactivity.

    A consumer's transactions in the same 30-minute tumbling window always belong to one visit, so the state store and
    the output table hold one aggregate per consumer and window. This keeps the state per key at a fixed size, even for
    the walk-in account, whose visit never ends. Adjacent windows are merged at read time, which also allows a
    late-arriving row to merge two visits.
    """

    reads = ("transaction_sync",)
    output_mode = "update"
    consumer_columns = ("cust_id",)
    erasure = {"half_hours": ErasureRule(column="cust_id")}

    def prepare(self, transactions: DataFrame) -> DataFrame:
        epoch_minutes = "unix_date(CAST(create_time AS date)) * 1440L + hour(create_time) * 60 + minute(create_time)"
        half_hour = expr(f"floor(({epoch_minutes}) / {VISIT_GAP_MINUTES}) AS half_hour")
        return (
            transactions.dropna(subset=["cust_id", "create_time"])
            .groupBy("cust_id", half_hour)
            .agg(
                F.min("create_time").alias("first_time"),
                F.max("create_time").alias("last_time"),
                count("*").alias("txn_count"),
                total("amount").alias("amount_total"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table("half_hours").merge(
            batch_df, ["cust_id", "half_hour"], batch=batch_id
        )

    def result(self) -> DataFrame:
        return _sessionize_visits(self.table("half_hours").read())

    def visits_of(self, consumers: DataFrame) -> DataFrame:
        """Return the visits for the ``cust_id`` values in ``consumers``."""
        return _sessionize_visits(
            self.table("half_hours").rows_with(consumers.select("cust_id"))
        )


def _sessionize_visits(half_hours_df: DataFrame) -> DataFrame:
    """Merge each consumer's half-hour aggregates into visits.

    Partitioning the window by consumer is safe even for hot keys, since each has at most 48 rows per day.
    """
    consumer_window = Window.partitionBy("cust_id").orderBy("half_hour")
    session_cutoff = lag("last_time").over(consumer_window) + expr(
        f"INTERVAL {VISIT_GAP_MINUTES} MINUTES"
    )
    flagged_df = half_hours_df.withColumn(
        "opens", when(col("first_time") <= session_cutoff, 0).otherwise(1)
    )
    visits_df = (
        flagged_df.withColumn("visit", F.sum("opens").over(consumer_window))
        .groupBy("cust_id", "visit")
        .agg(
            F.min("first_time").alias("visit_start"),
            F.max("last_time").alias("visit_end"),
            F.sum("txn_count").alias("txn_count"),
            total("amount_total").alias("amount_total"),
        )
    )
    return visits_df.drop("visit")
