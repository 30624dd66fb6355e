"""Logistic regression on purchase history to predict the probability of a repeat purchase in the coming month."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from martsmith.feeds import CUTOVER_DATE, read_table
from martsmith.reports.consumers import filter_valid_purchases
from martsmith.storage.scratch import materialize, new_scratch_path
from martsmith.storage.tables import StoredTable

# Features are capped at one year, which also keeps a point-of-sale clock reset from looking like a very long history.
_FEATURES = {
    "recency": "ln(least(recency_days, 365))",
    "recency_months": "least(recency_days, 365) / 30d",
    "days_in_last_30": "ln(1 + days_30)",
    "days_in_last_90": "ln(1 + days_90)",
    "days_in_last_365": "ln(1 + days_365)",
    "history_length": "ln(least(history_days, 365))",
}


def build_purchase_histories(
    transactions: DataFrame, month: date, lookback_months: int
) -> DataFrame:
    """Build each past buyer's history features and label as of the start of ``month`` and of each lookback month.

    Features use only purchases before the start of the month, and the ``bought`` label only purchases within it.
    """
    purchase_days = (
        filter_valid_purchases(transactions)
        .selectExpr("cust_id", "CAST(create_time AS date) AS day")
        .distinct()
    )
    month_starts = ", ".join(
        f"add_months(DATE '{month}', {-offset})"
        for offset in range(lookback_months + 1)
    )
    exploded = purchase_days.selectExpr(
        "*", f"explode(array({month_starts})) AS month"
    ).where("day < add_months(month, 1)")
    summaries = (
        exploded.selectExpr("cust_id", "month", "datediff(month, day) AS age")
        .groupBy("cust_id", "month")
        .agg(
            expr("min(if(age > 0, age, NULL)) AS recency_days"),
            F.max("age").alias("history_days"),
            *(
                expr(f"count_if(age BETWEEN 1 AND {window_days}) AS days_{window_days}")
                for window_days in (30, 90, 365)
            ),
            expr("min(age) <= 0 AS bought"),
        )
    )
    return summaries.where("recency_days IS NOT NULL")


def fit_weights(examples: DataFrame) -> DataFrame:
    """Fit the model and return ``(feature, weight)`` rows. With only one class, use a smoothed intercept-only model."""
    positive_count, total_count = examples.selectExpr(
        "count_if(bought)", "count(*)"
    ).first()
    weights = {
        "intercept": math.log((positive_count + 1) / (total_count - positive_count + 1))
    }
    if 0 < positive_count < total_count:
        features = array_to_vector(
            expr(f"array({', '.join(_FEATURES.values())})")
        ).alias("features")
        training_data = examples.select(
            features, expr("CAST(bought AS double) AS label")
        )
        model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-5).fit(
            training_data
        )
        weights = {
            "intercept": model.intercept,
            **dict(zip(_FEATURES, model.coefficients.toArray().tolist())),
        }
    values_sql = ", ".join(
        f"('{name}', {weight!r}d)" for name, weight in weights.items()
    )
    return examples.sparkSession.sql(f"VALUES {values_sql} AS model(feature, weight)")


def score_consumers(consumers: DataFrame, model: DataFrame) -> DataFrame:
    terms = {"intercept": "1", **_FEATURES}
    log_odds = " + ".join(
        f"{row.weight!r}d * ({terms[row.feature]})" for row in sorted(model.collect())
    )
    return consumers.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS score")


def predict_repeat_purchases(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    month: date = CUTOVER_DATE,
    training_months: int = 4,
) -> DataFrame:
    """Train on the months before ``month``, save the model, and return each past buyer's score and actual outcome.

    ``training_months`` limits the training set to one row per past buyer per training month. Using several months keeps
    an unusual one, such as December, from setting the base rate. Histories always extend back to the first purchase.
    """
    if month.day != 1:
        raise ValueError("month must be the first day of a month")
    model = StoredTable(
        spark, f"{work_dir or new_scratch_path(spark, 'models')}/repeat_purchases"
    )
    examples = materialize(
        build_purchase_histories(
            read_table(spark, data_dir, "transaction_sync"), month, training_months
        )
    )
    model.replace(fit_weights(examples.where(f"month < DATE '{month}'")))
    scored = score_consumers(examples.where(f"month = DATE '{month}'"), model.read())
    return scored.select("cust_id", "recency_days", "bought", "score")
