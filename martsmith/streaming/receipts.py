"""Streaming jobs that stage and aggregate receipt deltas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from martsmith.feeds import SCHEMAS
from martsmith.functions.casts import iso_date, money
from martsmith.functions.measures import total
from martsmith.operators.reshape import union_all
from martsmith.operators.sizes import materialize_if_expensive
from martsmith.operators.skew import anti_join_large_table
from martsmith.storage import files
from martsmith.storage.scratch import own_scratch
from martsmith.storage.snapshots import StagingArea
from martsmith.storage.suppression import ErasureRule
from martsmith.streaming.job import StreamJob
from martsmith.streaming.state import StatefulJob, with_previous_max

_FEED = "OL"
_LINE_KEY_COLUMNS = ["file_name", "line_no"]
_ERASURE_RULE = ErasureRule(column="cust_id", keep_rows=True)


class ReceiptStaging(StreamJob):
    """Stage receipt lines by delivery date, deduplicating redelivered files no matter how late they arrive.

    Lines are written to the ``OL`` feed of the staging area ``<folder>/staging``, readable by a mart target or any
    Parquet reader. Lines that are already staged are skipped, so replaying a micro-batch after a crash appends only
    the missing lines.
    """

    reads = ("receipt_deltas",)

    @property
    def staging(self) -> StagingArea:
        return StagingArea(self.spark, f"{self.folder}/staging")

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines.selectExpr("*", "file_date AS ins_dt").drop("file_date")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = materialize_if_expensive(batch_df.distinct())
        # A redelivered line has the same date, so only this batch's date partitions are scanned for duplicates.
        dates = [row.ins_dt for row in lines.select("ins_dt").distinct().collect()]
        lines = anti_join_large_table(
            lines, self.staging.rows_on(_FEED, dates, lines.schema), _LINE_KEY_COLUMNS
        )
        if erased := self.erased():
            lines = erased.removed_from(lines, _ERASURE_RULE)
        # Range partitioning writes few files per date but still splits a date that is too large for one task.
        num_partitions = self.spark.sparkContext.defaultParallelism
        self.staging.append(
            _FEED,
            lines.repartitionByRange(num_partitions, "ins_dt", *_LINE_KEY_COLUMNS),
            dates,
        )

    @own_scratch()
    def erase(self) -> None:
        """Clear the IDs of newly suppressed consumers from staged lines, rewriting only affected date partitions."""
        erased = self.erased()
        erasure_log = files.RecordLog(self.spark, f"{self.folder}/erasures")
        version = erased.version if erased else None
        last_record_number = erasure_log.last_number()
        # Log runs without a suppression list too, so that the next run with one scans the lines they staged.
        if erasure_log.read(last_record_number).get("version") != version:
            if erased:
                erased.remove_from_feed(self.staging, _FEED, _ERASURE_RULE)
            erasure_log.write(last_record_number + 1, {"version": version})

    def stale_folders(self) -> list[str]:
        return self.staging.unused_folders(_FEED)

    def result(self) -> DataFrame:
        schema = self.prepare(
            self.spark.createDataFrame([], SCHEMAS["receipt_deltas"])
        ).schema
        return self.staging.rows_on(_FEED, self.staging.load_dates(_FEED), schema)


class ReceiptTotals(StatefulJob):
    """Maintain the count and sum of active receipts per store and day, retracting corrected and voided values.

    The state holds each receipt's latest line and the one it replaced. Each micro-batch subtracts changed receipts
    from their old totals and adds them to their new ones. The totals table has only one row per store and day, so it
    is fully overwritten.
    """

    reads = ("receipt_deltas",)
    output_mode = "update"

    def prepare(self, lines: DataFrame) -> DataFrame:
        line = struct(
            struct("file_date", "file_name", "line_no").alias("position"),
            expr("change_type <=> 'VOID' AS is_void"),
            "store_code",
            iso_date("receipt_date").alias("receipt_date"),
            money("amount").alias("amount"),
        )
        latest_lines = (
            lines.where("receipt_id IS NOT NULL")
            .groupBy("receipt_id")
            .agg(F.max(line).alias("line"))
        )
        return with_previous_max(latest_lines, "receipt_id", "line")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        totals = self.table("totals")
        signed_df = batch_df.selectExpr(
            "inline(array(struct(-1L AS sign, old AS state), struct(1L AS sign, new AS state)))"
        )
        deltas = signed_df.where("NOT state.is_void").selectExpr(
            "state.store_code",
            "state.receipt_date AS txn_date",
            "sign AS receipt_count",
            "if(sign > 0, state.amount, -state.amount) AS amount_total",
        )
        agg_df = union_all(
            [deltas, totals.read()] if totals.exists() else [deltas]
        ).groupBy("store_code", "txn_date")
        agg_df = agg_df.agg(
            F.sum("receipt_count").alias("receipt_count"),
            total("amount_total").alias("amount_total"),
        )
        totals.replace(agg_df.where("receipt_count > 0"), batch_id)

    def result(self) -> DataFrame:
        return self.table("totals").read()
