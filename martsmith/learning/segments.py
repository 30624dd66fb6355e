"""Consumer segmentation using k-means on purchase frequency, average order value and recency (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, rint

from martsmith.concurrency import run_concurrently
from martsmith.feeds import LOAD_DATE, read_table
from martsmith.reports.consumers import summarize_purchases
from martsmith.storage.scratch import materialize, new_scratch_path
from martsmith.storage.tables import StoredTable

_FEATURES = [
    "ln(purchase_count)",
    "ln(CAST(amount_total / purchase_count AS double))",
    "ln(recency_days)",
]
_MODEL_SCHEMA = (
    "segment int, centre array<double>, mean array<double>, deviation array<double>"
)

_INITIAL_CELL_WIDTH = 0.125
# Maximum fraction of the total cost that may come from within-cell variance, which clustering cannot reduce.
_MAX_QUANTIZATION_LOSS = 0.03
_NUM_INITIALIZATIONS = 4


def compute_rfm_features(transactions: DataFrame, today: date) -> DataFrame:
    return summarize_purchases(transactions, today).selectExpr(
        "cust_id",
        "purchase_count",
        "amount_total",
        f"datediff(DATE '{today}', last_date) AS recency_days",
    )


def fit_segments(rfm_features: DataFrame, num_segments: int = 4) -> DataFrame:
    """Fit k-means and return each segment's standardized centroid along with the scaling parameters.

    Consumers are first aggregated into grid cells 1/8 of a standard deviation wide. K-means then runs on the weighted
    cells, whose count barely grows with the number of consumers, so multiple initializations are cheap. The grid is
    refined while it is too coarse for the fitted segments, for example when consumers form a few tight clusters.
    """
    spark = rfm_features.sparkSession
    moments = rfm_features.selectExpr(
        f"array({', '.join(f'avg({x})' for x in _FEATURES)})",
        f"array({', '.join(f'if(min({x}) < max({x}), stddev_pop({x}), 0d)' for x in _FEATURES)})",
    )
    mean, stddev = moments.first()
    if mean[0] is None:
        return spark.createDataFrame([], _MODEL_SCHEMA)
    points = rfm_features.selectExpr(
        *(f"{x} AS x{n}" for n, x in enumerate(_standardize_features_sql(mean, stddev)))
    )
    cell_width = _INITIAL_CELL_WIDTH
    while True:
        cells = _aggregate_grid_cells(points, cell_width)
        cell_count, within_cell_cost = cells.select(
            count("*"), F.sum("scatter")
        ).first()
        centroids, cost = _fit_centroids(cells, cell_count, num_segments, cell_width)
        if within_cell_cost <= _MAX_QUANTIZATION_LOSS * (cost + within_cell_cost):
            break
        cell_width /= 8
    scaling_sql = f"{_array_literal_sql(mean)}, {_array_literal_sql(stddev)}"
    rows_sql = ", ".join(
        f"({i}, {_array_literal_sql(centroid)}, {scaling_sql})"
        for i, centroid in enumerate(sorted(centroids))
    )
    return spark.sql(f"VALUES {rows_sql} AS model(segment, centre, mean, deviation)")


def assign_segments(rfm_features: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each consumer to the segment with the nearest centroid, including consumers not seen in training."""
    segments = model.collect()
    if not segments:
        return rfm_features.selectExpr("*", "CAST(NULL AS int) AS segment")
    feature_exprs = _standardize_features_sql(segments[0].mean, segments[0].deviation)
    distance_exprs = (
        f"struct({' + '.join(f'pow({x} - {c!r}d, 2)' for x, c in zip(feature_exprs, row.centre))} AS distance, "
        f"{row.segment} AS segment)"
        for row in segments
    )
    return rfm_features.selectExpr(
        "*", f"array_min(array({', '.join(distance_exprs)})).segment AS segment"
    )


def consumer_segments(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    today: date = LOAD_DATE,
) -> DataFrame:
    """Fit and save a four-segment model, numbered by ascending purchase frequency, and assign every consumer."""
    model_table = StoredTable(
        spark, f"{work_dir or new_scratch_path(spark, 'models')}/consumer_segments"
    )
    rfm_features = materialize(
        compute_rfm_features(read_table(spark, data_dir, "transaction_sync"), today)
    )
    model_table.replace(fit_segments(rfm_features))
    return assign_segments(rfm_features, model_table.read())


def _standardize_features_sql(mean: list[float], stddev: list[float]) -> list[str]:
    return [
        f"({x} - {m!r}d) / {sd!r}d" if sd else "0d"
        for x, m, sd in zip(_FEATURES, mean, stddev)
    ]


def _aggregate_grid_cells(points: DataFrame, cell_width: float) -> DataFrame:
    """Return each grid cell's mean (``point``), row count (``weight``) and sum of squared errors (``scatter``)."""
    variance_sql = " + ".join(
        f"if(min({x}) < max({x}), var_pop({x}), 0d)" for x in points.columns
    )
    cells = points.groupBy(*(rint(col(x) / cell_width) for x in points.columns)).agg(
        array(*map(avg, points.columns)).alias("point"),
        count("*").cast("double").alias("weight"),
        expr(f"count(*) * ({variance_sql}) AS scatter"),
    )
    return materialize(cells.select("point", "weight", "scatter"))


def _fit_centroids(
    cells: DataFrame, cell_count: int, num_segments: int, cell_width: float
) -> tuple[list[list[float]], float]:
    """Return the centroids and cost of the best k-means run. The cost is 0 if there are no more cells than segments."""
    if cell_count <= num_segments:
        return [row.point for row in cells.collect()], 0.0
    weighted_cells = cells.select(array_to_vector("point").alias("features"), "weight")
    estimators = (
        KMeans(
            k=num_segments,
            weightCol="weight",
            seed=seed,
            maxIter=40,
            tol=cell_width / 64,
        )
        for seed in range(_NUM_INITIALIZATIONS)
    )
    models = run_concurrently(
        cells.sparkSession,
        (partial(estimator.fit, weighted_cells) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [
        centroid.tolist() for centroid in best_model.clusterCenters()
    ], best_model.summary.trainingCost


def _array_literal_sql(values: list[float]) -> str:
    return f"array({', '.join(f'{value!r}d' for value in values)})"
