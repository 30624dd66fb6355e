"""Forecast daily purchase counts per store as a baseline for validating load volumes.

Daily counts for a single store are too noisy to extrapolate, so the forecast is the product of three more stable
components: the chain's weekly volume, the store's share of it, and the store's day-of-week seasonality.
"""

import statistics
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from martsmith.feeds import CUTOVER_DATE, read_table
from martsmith.storage.scratch import materialize

_WEEKS_IN_YEAR = 52

# Prior strength: the purchase count at which a store's day-of-week pattern has the same weight as the chain's.
_PATTERN_PRIOR = 500

# A day is anomalous if it misses the forecast by both this many Poisson standard deviations and this factor.
_ALERT_DEVIATIONS = 4
_ALERT_FACTOR = 1.5


def count_daily_purchases(transactions: DataFrame) -> DataFrame:
    valid_purchases = transactions.where(
        "store_code IS NOT NULL AND create_time IS NOT NULL AND amount > 0"
    )
    return valid_purchases.groupBy(
        "store_code", expr("CAST(create_time AS date) AS txn_date")
    ).count()


def forecast_volumes(
    daily_counts: DataFrame,
    start: date,
    horizon_weeks: int = 4,
    level_weeks: int = 13,
    share_weeks: int = 26,
) -> DataFrame:
    """Return ``(store_code, txn_date, forecast_count)`` for ``horizon_weeks`` from ``start``, using only earlier data.

    The chain's baseline weekly volume is estimated from the last ``level_weeks`` and store shares from the last
    ``share_weeks``, each at most a year. A store with no sales in that window is treated as closed and forecast as 0.
    """
    history = daily_counts.where(f"txn_date < DATE '{start}'").selectExpr(
        "store_code",
        "count",
        f"(datediff(DATE '{start}', txn_date) - 1) div 7 AS weeks_back",
        f"pmod(datediff(txn_date, DATE '{start}'), 7) AS day_no",
    )
    chain_counts = (
        history.where(f"weeks_back < {_WEEKS_IN_YEAR}")
        .groupBy("weeks_back", "day_no")
        .sum("count")
        .collect()
    )
    weekly_totals = [0] * _WEEKS_IN_YEAR
    weekday_totals = [0] * 7
    for weeks_back, day_no, count in chain_counts:
        weekly_totals[weeks_back] += count
        weekday_totals[day_no] += count if weeks_back < share_weeks else 0
    chain_total = max(sum(weekday_totals), 1)

    store_counts = history.groupBy("store_code").agg(
        *(
            expr(
                f"sum(if(weeks_back < {share_weeks} AND day_no = {n}, count, 0)) AS day_{n}"
            )
            for n in range(7)
        )
    )
    store_total_sql = " + ".join(f"day_{n}" for n in range(7))
    pattern_sql = ", ".join(
        f"day_{n} + {_PATTERN_PRIOR * weekday_totals[n] / chain_total!r}d"
        for n in range(7)
    )
    store_days = store_counts.selectExpr(
        "store_code",
        f"{store_total_sql} AS own",
        f"array({pattern_sql}) AS pattern",
        f"explode(sequence(0, {7 * horizon_weeks - 1})) AS ahead",
    )
    level = _estimate_weekly_level(weekly_totals, horizon_weeks, level_weeks)
    return store_days.selectExpr(
        "store_code",
        f"date_add(DATE '{start}', ahead) AS txn_date",
        f"{level / chain_total!r}d * own * pattern[ahead % 7] / (own + {_PATTERN_PRIOR}) AS forecast_count",
    )


def with_volume_status(volumes: DataFrame) -> DataFrame:
    """Add a ``status`` column (low, high or usual) by comparing ``actual_count`` with ``forecast_count``.

    Both the deviation and ratio thresholds must be exceeded: noise alone can double a small store's daily count, while
    a large store's forecast error routinely exceeds sampling noise. The Anscombe (1948) transform stabilizes variance.
    """
    deviation_sql = (
        "2 * (sqrt(actual_count + 0.375) - sqrt(forecast_count + 0.375)) AS deviation"
    )
    status_sql = f"""
        CASE WHEN deviation < -{_ALERT_DEVIATIONS} AND actual_count * {_ALERT_FACTOR} < forecast_count THEN 'low'
             WHEN deviation > {_ALERT_DEVIATIONS} AND actual_count > forecast_count * {_ALERT_FACTOR} THEN 'high'
             ELSE 'usual' END AS status"""
    return volumes.selectExpr("*", deviation_sql).selectExpr("*", status_sql)


def forecast_store_volumes(
    spark: SparkSession,
    data_dir: str,
    start: date = CUTOVER_DATE,
    level_weeks: int = 13,
    share_weeks: int = 26,
) -> DataFrame:
    """Return four weeks of forecast and actual daily purchase counts for every store with purchase history."""
    daily_counts = materialize(
        count_daily_purchases(read_table(spark, data_dir, "transaction_sync"))
    )
    forecast = forecast_volumes(
        daily_counts, start, level_weeks=level_weeks, share_weeks=share_weeks
    )
    return forecast.join(daily_counts, ["store_code", "txn_date"], "left").selectExpr(
        "store_code", "txn_date", "coalesce(count, 0) AS actual_count", "forecast_count"
    )


def detect_load_volume_anomalies(
    spark: SparkSession, data_dir: str, start: date = CUTOVER_DATE
) -> DataFrame:
    """Check daily store volumes against the forecast. Low suggests a missing load, and high a duplicate load."""
    return with_volume_status(forecast_store_volumes(spark, data_dir, start))


def _estimate_weekly_level(
    weekly_totals: list[int], horizon_weeks: int, level_weeks: int
) -> float:
    """Return the median of three estimates: last week, the recent median, and the mean of the same weeks last year.

    A holiday, a trend or a short history can each skew one estimate, and the median is robust to that outlier.
    """
    history_weeks = (
        max(
            (weeks_back for weeks_back, count in enumerate(weekly_totals) if count),
            default=0,
        )
        + 1
    )
    recent_median = statistics.median(weekly_totals[: min(history_weeks, level_weeks)])
    prior_year_level = (
        statistics.mean(weekly_totals[-horizon_weeks:])
        if history_weeks == _WEEKS_IN_YEAR
        else recent_median
    )
    return float(statistics.median([weekly_totals[0], recent_median, prior_year_level]))
