"""Streaming aggregation of card account transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from martsmith.reports.accounts import MOVIES
from martsmith.streaming.state import StatefulJob


class AccountDescriptions(StatefulJob):
    """Track each account's distinct descriptions and first movie transaction date.

    Each micro-batch upserts only the accounts it contains.
    """

    reads = ("account_activity",)
    output_mode = "update"

    def prepare(self, transactions_df: DataFrame) -> DataFrame:
        accounts_df = transactions_df.groupBy("account_number").agg(
            collect_set("description").alias("descriptions"),
            expr(
                f"min(if(description = '{MOVIES}', posted_on, NULL)) AS first_movie_on"
            ),
        )
        return accounts_df.selectExpr(
            "account_number",
            "sort_array(descriptions, false) AS descriptions",
            "size(descriptions) AS description_count",
            f"array_contains(descriptions, '{MOVIES}') AS went_to_movies",
            "first_movie_on",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table("accounts").merge(batch_df, ["account_number"], batch=batch_id)

    def result(self) -> DataFrame:
        return self.table("accounts").read()
