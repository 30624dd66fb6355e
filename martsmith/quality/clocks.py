"""Audit point-of-sale (POS) timestamps for clock errors and late-arriving transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from martsmith.feeds import LATE_AFTER_HOURS, read_table

# A POS clock that has been reset restarts at the Unix epoch.
_RESET_YEAR = 1970

_CLOCK_ANOMALY_TYPES = ("undated", "reset", "ahead", "late")


def audit_clocks(transactions_df: DataFrame) -> DataFrame:
    """Count each store's rows with a null timestamp, a reset clock, an event time after sync, or a late arrival."""
    state_expr = f"""
        CASE WHEN create_time IS NULL THEN 'undated'
             WHEN year(create_time) <= {_RESET_YEAR} THEN 'reset'
             WHEN create_time > sync_time THEN 'ahead'
             WHEN sync_time > create_time + INTERVAL {LATE_AFTER_HOURS} HOURS THEN 'late' END AS state"""
    delay_expr = "datediff(CAST(sync_time AS date), CAST(create_time AS date)) AS delay"
    return (
        transactions_df.selectExpr("store_code", state_expr, delay_expr)
        .groupBy("store_code")
        .agg(
            count("*").alias("txn_count"),
            *(
                expr(f"count_if(state = '{name}') AS {name}_count")
                for name in _CLOCK_ANOMALY_TYPES
            ),
            expr("max(if(state = 'late', delay, NULL)) AS longest_delay_days"),
        )
    )


def till_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stores' POS clocks misdate transactions, and for how long late data can change daily totals."""
    return audit_clocks(read_table(spark, data_dir, "transaction_sync"))
