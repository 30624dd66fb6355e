"""Resolve one address per consumer or per purchase, so that address joins do not fan out fact rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from martsmith.feeds import read_table
from martsmith.operators.ordered import as_of_join

_VALID_ADDRESS_FILTER = "consumer_id IS NOT NULL AND address IS NOT NULL"


def get_latest_addresses(documents: DataFrame, *fields: str) -> DataFrame:
    """Return ``cust_id`` and the given address fields from each consumer's latest document with a non-null address.

    Null timestamps sort as oldest, and the highest document id breaks ties.
    """
    latest_expr = f"max(struct(updated_at, _id, {', '.join(f'address.{name} AS {name}' for name in fields)})) AS newest"
    latest = (
        documents.where(_VALID_ADDRESS_FILTER)
        .groupBy("consumer_id")
        .agg(expr(latest_expr))
    )
    return latest.selectExpr(
        "consumer_id AS cust_id", *(f"newest.{name}" for name in fields)
    )


def summarize_current_addresses(documents: DataFrame) -> DataFrame:
    """Return each consumer's latest document, as in ``get_latest_addresses``, and their distinct address count."""
    addresses = documents.where(_VALID_ADDRESS_FILTER).selectExpr(
        "consumer_id", "updated_at", "_id", "address.*"
    )
    addresses = addresses.groupBy("consumer_id", "street", "city", "state").agg(
        F.max(struct("updated_at", "_id")).alias("doc")
    )
    latest = addresses.groupBy("consumer_id").agg(
        expr("max(struct(doc, street, city, state)) AS newest"),
        count("*").alias("address_count"),
    )
    return latest.selectExpr(
        "consumer_id",
        "newest.doc._id AS doc_id",
        "newest.street",
        "newest.city",
        "newest.state",
        "newest.doc.updated_at",
        "address_count",
    )


def with_address_at_purchase(
    transactions: DataFrame, documents: DataFrame
) -> DataFrame:
    """As-of join each transaction to the address in effect at purchase time, never falling back to a later one."""
    versions = documents.where(_VALID_ADDRESS_FILTER).selectExpr(
        "consumer_id AS cust_id",
        "updated_at AS create_time",
        "_id AS doc_id",
        "address.city",
        "address.state",
    )
    purchases = transactions.select("app_transaction_id", "cust_id", "create_time")
    return as_of_join(
        purchases,
        versions,
        on="cust_id",
        time="create_time",
        event_id="app_transaction_id",
        version_id="doc_id",
    )


def current_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's current address from the address collection."""
    return summarize_current_addresses(read_table(spark, data_dir, "address_docs"))


def fact_address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's address as of purchase time, so that address changes do not alter regional history."""
    return with_address_at_purchase(
        read_table(spark, data_dir, "transaction_sync"),
        read_table(spark, data_dir, "address_docs"),
    )
