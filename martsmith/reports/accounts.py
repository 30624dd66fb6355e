"""Card account usage reports. Transactions with a null account number are grouped as one account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    sort_array,
    to_json,
)

from martsmith.feeds import read_table
from martsmith.operators.cooccurrence import find_cooccurring_pairs
from martsmith.storage.scratch import materialize

MOVIES = "Movies"

_DESCRIPTIONS_COLUMN = "unique_transaction_descriptions"


def collect_distinct_descriptions(transactions: DataFrame) -> DataFrame:
    """Collect each account's distinct non-null descriptions in ascending order, deduplicating before the shuffle."""
    return transactions.groupBy("account_number").agg(
        sort_array(collect_set("description")).alias(_DESCRIPTIONS_COLUMN)
    )


def summarize_accounts(transactions: DataFrame) -> DataFrame:
    """Extend ``collect_distinct_descriptions`` with a descending array, its size and a flag for movie purchases."""
    return collect_distinct_descriptions(transactions).withColumns(
        {
            f"ordered_{_DESCRIPTIONS_COLUMN}": sort_array(
                _DESCRIPTIONS_COLUMN, asc=False
            ),
            "count_of_unique_transaction_types": F.array_size(_DESCRIPTIONS_COLUMN),
            "went_to_movies": F.array_contains(_DESCRIPTIONS_COLUMN, MOVIES),
        }
    )


def compute_description_affinities(transactions: DataFrame) -> DataFrame:
    """Return description pairs that co-occur in at least two accounts. Lift above 1 means more often than by chance."""
    account_descriptions = materialize(
        transactions.select("account_number", "description").dropna().distinct()
    )
    total_accounts = account_descriptions.select(
        count_distinct("account_number")
    ).scalar()
    return (
        find_cooccurring_pairs(account_descriptions)
        .withColumn("accounts", total_accounts)
        .selectExpr(
            "item_a AS description_a",
            "item_b AS description_b",
            "shared AS account_count",
            "groups_a AS count_a",
            "groups_b AS count_b",
            "CAST(shared AS double) * accounts / (CAST(groups_a AS double) * groups_b) AS lift",
        )
    )


def account_array_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's transaction types as arrays and a count, with a flag for movie purchases."""
    return summarize_accounts(read_table(spark, data_dir, "account_activity"))


def account_description_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List co-occurring transaction types for cross-selling."""
    return compute_description_affinities(
        read_table(spark, data_dir, "account_activity")
    )


def collect_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's distinct descriptions as a JSON string, for tools that cannot read arrays."""
    descriptions = collect_distinct_descriptions(
        read_table(spark, data_dir, "account_activity")
    )
    return descriptions.select(
        "account_number", to_json(_DESCRIPTIONS_COLUMN).alias("descriptions")
    )


def array_sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each account's descriptions into rows, numbered from 1 in descending order of description."""
    exploded = account_array_summary(spark, data_dir).selectExpr(
        "account_number",
        f"posexplode(ordered_{_DESCRIPTIONS_COLUMN}) AS (place, description)",
    )
    return exploded.selectExpr("account_number", "place + 1 AS place", "description")


def array_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by their number of distinct descriptions."""
    by_size = account_array_summary(spark, data_dir).groupBy(
        "count_of_unique_transaction_types"
    )
    return by_size.agg(count("*").alias("account_count"))


def array_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each account has any movie purchases."""
    return account_array_summary(spark, data_dir).select(
        "account_number", "went_to_movies"
    )
