"""Publish individual tables outside a mart run, to a warehouse or as file exports for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from martsmith.feeds import read_table
from martsmith.functions.measures import total
from martsmith.plans.retail import load_retail_config
from martsmith.plans.unload import unload
from martsmith.storage.scratch import new_scratch_path
from martsmith.storage.warehouse import ParquetWarehouse, Warehouse

TRANSACTION_TABLE = "PUBLIC.TXN_FCT"


def publish_transactions(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Overwrite the data and schema of the warehouse's transaction fact table with the current POS transactions."""
    warehouse.replace(
        TRANSACTION_TABLE,
        transactions.selectExpr(
            "app_transaction_id AS txn_id", "create_time", "amount", "cust_id"
        ),
    )


def coalesced_write(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish totals per store and channel through one writer, for warehouses that allow a single connection.

    The aggregation still runs across the cluster; only the final write runs in a single task.
    """
    warehouse = ParquetWarehouse(
        root=work_dir or new_scratch_path(spark, "warehouse"), max_writers=1
    )
    by_store_channel = read_table(spark, data_dir, "transaction_sync").groupBy(
        "store_code", "channel"
    )
    totals = by_store_channel.agg(
        count("*").alias("txn_count"), total("amount").alias("amount_total")
    )
    warehouse.replace("DATAMART.STORE_CHANNEL_TOTALS", totals)
    return warehouse.read(spark, "DATAMART.STORE_CHANNEL_TOTALS")


def warehouse_unload(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the warehouse extract as delimited files, verify them, and return each record with its file's totals."""
    config = load_retail_config(spark, data_dir, work_dir)
    unload(spark, config, "TXN_FCT")
    export = config.exports["TXN_FCT"]
    export.verify(spark)
    records_with_manifest = export.records(spark).join(
        export.manifest(spark), "file_name"
    )
    return records_with_manifest.select(
        "record_text", "file_name", "file_rows", "file_bytes", "file_amount"
    )
