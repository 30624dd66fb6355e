"""A Type 2 slowly changing dimension (SCD2) of consumers, with a validity period for each version."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number

from martsmith.feeds import CUTOVER_DATE, EXTRACT_DATE, read_table
from martsmith.operators.ordered import as_of_join
from martsmith.operators.sizes import materialize_if_expensive
from martsmith.storage.scratch import new_scratch_path, own_scratch
from martsmith.storage.tables import StoredTable

_TRACKED_ATTRIBUTES_SQL = (
    "struct(regis_lty_id AS lty_id, regis_channel, regis_gender, regis_city)"
)


def get_daily_states(updates: DataFrame) -> DataFrame:
    """Return the latest line per consumer and day as ``(cnsm_id, file_date, line)``."""
    lines = updates.where("regis_cnsm_id IS NOT NULL").selectExpr(
        "regis_cnsm_id AS cnsm_id",
        "file_date",
        f"struct(file_name, line_no, {_TRACKED_ATTRIBUTES_SQL} AS state) AS line",
    )
    return lines.groupBy("cnsm_id", "file_date").agg(F.max("line").alias("line"))


def extract_to_daily_states(extract: DataFrame, extract_date: date) -> DataFrame:
    """Convert a full extract to the ``get_daily_states`` schema, ordered before any update file of the same date.

    If a consumer has conflicting rows, the most frequent state is used, with ties broken by the greatest value.
    """
    states = extract.where("regis_cnsm_id IS NOT NULL").selectExpr(
        "regis_cnsm_id AS cnsm_id", f"{_TRACKED_ATTRIBUTES_SQL} AS state"
    )
    line_expr = "struct('' AS file_name, 0L AS line_no, max(struct(count, state)).state AS state) AS line"
    consumers = (
        states.groupBy("cnsm_id", "state")
        .count()
        .groupBy("cnsm_id")
        .agg(expr(line_expr))
    )
    return consumers.selectExpr(
        "cnsm_id", f"DATE '{extract_date}' AS file_date", "line"
    )


def build_scd2_versions(states: DataFrame) -> DataFrame:
    """Build one SCD2 version per state change from the ``get_daily_states`` output of any number of loads.

    Lines are first deduplicated by consumer and day, which limits each window partition to one row per day.
    """
    consumer_window = Window.partitionBy("cnsm_id").orderBy("file_date")
    daily_states = states.groupBy("cnsm_id", "file_date").agg(
        expr("max(line).state AS state")
    )
    changes = daily_states.withColumn(
        "before", lag("state").over(consumer_window)
    ).where("NOT state <=> before")
    versions = changes.select(
        "cnsm_id",
        row_number().over(consumer_window).alias("version_no"),
        "state.*",
        col("file_date").alias("valid_from"),
        lead("file_date").over(consumer_window).alias("valid_to"),
    )
    return versions.selectExpr("*", "valid_to IS NULL AS is_current")


@own_scratch()
def apply_files(history: StoredTable, states: StoredTable, updates: DataFrame) -> None:
    """Update the history of the consumers in ``updates``. Files may arrive out of order.

    ``states`` stores each consumer's daily state, including days without a change. A late-arriving file can make
    such a day the start of a new version, which cannot be derived from the history alone.
    """
    daily_states = materialize_if_expensive(get_daily_states(updates))
    consumer_ids = daily_states.select("cnsm_id")
    merge_keys = ["cnsm_id", "file_date"]
    if states.exists():
        existing = states.rows_with(daily_states.select(*merge_keys)).withColumnRenamed(
            "line", "held"
        )
        daily_states = (
            daily_states.join(existing, merge_keys, "left")
            .where("held IS NULL OR line > held")
            .drop("held")
        )
    states.merge(daily_states, merge_keys)
    history.merge(build_scd2_versions(states.rows_with(consumer_ids)), ["cnsm_id"])


def join_version_as_of_purchase(
    transactions: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each transaction to the consumer version valid on its date, or nulls if it predates the first version."""
    purchases = transactions.selectExpr(
        "app_transaction_id", "cust_id", "CAST(create_time AS date) AS txn_date"
    )
    versions = history.withColumnsRenamed(
        {"cnsm_id": "cust_id", "valid_from": "txn_date"}
    ).drop("valid_to", "is_current")
    return as_of_join(
        purchases,
        versions,
        on="cust_id",
        time="txn_date",
        event_id="app_transaction_id",
        version_id="version_no",
    )


def registration_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutover: date = CUTOVER_DATE,
) -> DataFrame:
    """Build the loyalty card, channel, gender and city history up to the cutover, then apply the later files."""
    work_dir = work_dir or new_scratch_path(spark, "incremental")
    history, states = (
        StoredTable(spark, f"{work_dir}/{name}")
        for name in ("consumer_history", "consumer_states")
    )
    updates = read_table(spark, data_dir, "registration_updates")
    for date_filter in (
        f"file_date < DATE '{cutover}'",
        f"file_date >= DATE '{cutover}'",
    ):
        apply_files(history, states, updates.where(date_filter))
    return history.read()


def fact_registration_as_of(
    spark: SparkSession, data_dir: str, extract_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return each buyer's loyalty card, channel and city as of the purchase date, from the extract and its updates."""
    extract_states = extract_to_daily_states(
        read_table(spark, data_dir, "registration_extract"), extract_date
    )
    update_states = get_daily_states(
        read_table(spark, data_dir, "registration_updates")
    )
    history = materialize_if_expensive(
        build_scd2_versions(extract_states.unionByName(update_states))
    )
    return join_version_as_of_purchase(
        read_table(spark, data_dir, "transaction_sync"), history
    )
