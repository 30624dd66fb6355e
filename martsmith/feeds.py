"""Schemas and Parquet readers for the retail mart's raw feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

# Default load date for the built-in jobs, which also treat it as the current date.
LOAD_DATE = date(2024, 2, 1)

# Boundary between the initial load and incremental updates; models are trained on data before this date.
CUTOVER_DATE = date(2024, 1, 1)

# Snapshot date of the full registration extract.
EXTRACT_DATE = date(2023, 11, 1)

# A transaction is late-arriving if the database wrote it more than this many hours after the purchase.
LATE_AFTER_HOURS = 24

_REGISTRATION_SCHEMA = (
    "regis_cnsm_id string, regis_cty_code string, regis_id string, regis_lty_id string, regis_date string, "
    "regis_channel string, regis_gender string, regis_city string"
)

SCHEMAS = {
    "transaction_sync": (
        "app_transaction_id bigint, cust_id string, create_time timestamp_ntz, amount decimal(12,2), "
        "store_code string, channel string, parent_transaction_id bigint, sync_time timestamp_ntz, note string"
    ),
    "txn_fct": (
        "txn_id bigint, create_time timestamp_ntz, amount decimal(12,2), cust_id string, sync_time timestamp_ntz"
    ),
    "receipt_deltas": (
        "file_name string, line_no bigint, file_date date, market string, receipt_id string, cust_id string, "
        "receipt_date string, amount string, store_code string, change_type string"
    ),
    "registration_extract": f"{_REGISTRATION_SCHEMA}, child_id string, child_gender string, child_dob string",
    "registration_reextract": f"{_REGISTRATION_SCHEMA}, child_id string, child_gender string, child_dob string",
    "registration_updates": f"file_name string, line_no bigint, file_date date, {_REGISTRATION_SCHEMA}",
    "address_docs": (
        "_id string, consumer_id string, "
        "address struct<street: string, city: string, state: string, postcode: string>, updated_at timestamp_ntz"
    ),
    "address_export": "line_id bigint, doc string",
    "drop_lines": "file_name string, line_no bigint, line_text string",
    "account_activity": "account_number bigint, posted_on date, amount decimal(12,2), description string",
    "erasure_requests": "request_id bigint, consumer_id string, requested_on date",
    "employees": "company string, employee struct<firstname: string, lastname: string, email: string>",
}

# Feed name -> (table, consumer id column).
CONSUMER_FEEDS = {
    "SB": ("transaction_sync", "cust_id"),
    "OL": ("receipt_deltas", "cust_id"),
    "CP": ("registration_extract", "regis_cnsm_id"),
    "ADDR": ("address_docs", "consumer_id"),
}

# Sentinel values that the source systems use when the real value is unknown.
PLACEHOLDER_CARD = "L000000000"
PLACEHOLDER_POSTCODE = "Z0000000"
WALK_IN_CONSUMER = "C000000000"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema, which avoids inferring the schema from the Parquet footers."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_consumer_ids(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the ``consumer_id`` column of each of the four feeds, including nulls and duplicates."""
    return {
        feed: read_table(spark, data_dir, table).selectExpr(f"{id_col} AS consumer_id")
        for feed, (table, id_col) in CONSUMER_FEEDS.items()
    }
