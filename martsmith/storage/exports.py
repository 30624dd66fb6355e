"""Export rows to another system as size-limited delimited files, with a manifest for verification.

Each delivery is a new folder with the files under ``data`` and their control totals, in JSON Lines format, under
``manifest``. Once the files have been read back and validated, a numbered record under ``deliveries`` commits that
folder. Consumers follow the latest record, so they never see a partial or duplicated delivery.
"""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    expr,
    get,
    lit,
    replace,
    rpad,
    split,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    MapType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from martsmith.functions.text import quoted, split_fields
from martsmith.operators.reshape import union_all
from martsmith.sources.delimited import DelimitedSource
from martsmith.sources.records import UnclosedQuoteError
from martsmith.storage import files
from martsmith.storage.scratch import materialize, own_scratch

_MANIFEST_SCHEMA = "file_name string, file_rows bigint, file_bytes bigint, file_amount decimal(22,2), file_crc decimal(30,0)"
_CRC_SUM_SQL = "sum(CAST(crc32(record_text) AS decimal(20,0)))"
# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
_PARTITION_ROW_INDEX_SQL = f"monotonically_increasing_id() % {2**33}"


class DamagedExportError(ValueError):
    """Raised when exported files are missing or do not match their manifest."""


def record_text(schema: StructType, delimiter: str) -> Column:
    """Serialize a row as a delimited record. Nulls are empty fields; strings are double-quoted with inner quotes doubled.

    Timestamps have microsecond precision and use UTC if timezone-aware. Nested values are quoted JSON and binary is hex.
    """
    return concat_ws(
        delimiter, *(coalesce(_serialize_field(field), lit("")) for field in schema)
    )


@own_scratch()
def write_files(
    rows: DataFrame, folder: str, delimiter: str, max_file_bytes: int
) -> tuple[int, int]:
    """Write UTF-8 files with headers to a new folder and return the record count and the sum of their CRC-32 checksums.

    No file exceeds the size limit unless it holds a single record. Records are grouped into size buckets in which lengths
    differ by at most a factor of two. A per-file record count can then enforce the limit while using at least half of
    it, without a shuffle or a running total.
    """
    spark = rows.sparkSession
    header = delimiter.join(rows.columns) + "\n"
    if not all(re.fullmatch(r"[A-Za-z_]\w*", name) for name in rows.columns):
        raise ValueError(f"A header can only hold plain names, not {rows.columns}")
    file_system, output_path = files.resolve_hadoop_path(spark, folder)
    if file_system.exists(output_path) or not file_system.mkdirs(output_path):
        raise FileExistsError(f"{folder} is not a new folder")

    records_df = rows.select(record_text(rows.schema, delimiter).alias("record_text"))
    records_df = materialize(
        records_df.withColumn(
            "size_class", expr("length(bin(octet_length(record_text)))")
        )
    )
    size_buckets = (
        records_df.groupBy("size_class")
        .agg(
            count("*").alias("rows"),
            expr(f"{_CRC_SUM_SQL} AS crc"),
            expr("max(octet_length(record_text)) AS size"),
        )
        .collect()
    )
    for bucket in size_buckets:
        records_per_file = max(
            1, (max_file_bytes - len(header.encode())) // (bucket.size + 1)
        )
        header_prefix = when(
            expr(f"{_PARTITION_ROW_INDEX_SQL} % {records_per_file} = 0"), header
        ).otherwise("")
        lines_df = records_df.where(col("size_class") == bucket.size_class).select(
            concat(header_prefix, "record_text")
        )
        lines_df.write.options(
            maxRecordsPerFile=records_per_file, compression="none", lineSep="\n"
        ).mode("append").text(folder)
    # The first task of a write creates a file even if its partition is empty.
    for file_status in file_system.globStatus(
        files.resolve_hadoop_path(spark, f"{folder}/part-00000-*")[1]
    ):
        if not file_status.getLen():
            file_system.delete(file_status.getPath(), False)
    return sum(bucket.rows for bucket in size_buckets), int(
        sum(bucket.crc for bucket in size_buckets)
    )


@dataclass(frozen=True, kw_only=True)
class DelimitedExport:
    """A delimited export to ``destination``. If ``amount_column`` is set, the manifest includes its monetary totals."""

    destination: str
    delimiter: str = "|"
    max_file_bytes: int = 1 << 30
    amount_column: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r'[^\w"+\-.: \r\n]', self.delimiter):
            raise ValueError(
                f"The delimiter must be one character that no number or time has, not {self.delimiter!r}"
            )

    @own_scratch()
    def deliver(self, rows: DataFrame) -> None:
        """Write the files and manifest, then commit the delivery if the row count and checksum match the input."""
        spark = rows.sparkSession
        delivery = {
            "folder": f"delivery-{uuid.uuid4().hex}",
            "columns": rows.columns,
            "delimiter": self.delimiter,
        }
        if self.amount_column not in (None, *rows.columns):
            raise ValueError(f"The export has no column {self.amount_column}")
        expected_totals = write_files(
            rows, self._path(delivery, "data"), self.delimiter, self.max_file_bytes
        )
        self._measured(spark, delivery).write.json(self._path(delivery, "manifest"))
        totals_df = self._manifest(spark, delivery).selectExpr(
            "coalesce(sum(file_rows), 0)", "coalesce(sum(file_crc), 0)"
        )
        if (actual_totals := tuple(totals_df.first())) != expected_totals:
            raise DamagedExportError(
                f"The files' records and checksum are {actual_totals} instead of {expected_totals}"
            )
        delivery_log = self._deliveries(spark)
        delivery_log.write(
            delivery_log.last_number() + 1, delivery | {"rows": expected_totals[0]}
        )

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return the record count, byte size, total amount and CRC-32 sum for each file in the latest delivery."""
        return self._manifest(spark, self._newest(spark))

    def records(self, spark: SparkSession) -> DataFrame:
        """Return ``(file_name, record_text)`` for each record in the latest delivery."""
        return self._records(spark, self._newest(spark))

    @own_scratch()
    def verify(self, spark: SparkSession) -> None:
        """Re-read the latest delivery and raise if any file is missing, unexpected, truncated or modified."""
        delivery = self._newest(spark)
        try:
            combined_df = union_all(
                [self._manifest(spark, delivery), self._measured(spark, delivery)]
            )
        except UnclosedQuoteError as error:
            raise DamagedExportError(str(error)) from error
        unmatched_df = (
            combined_df.groupBy(*combined_df.columns).count().where("count <> 2")
        )
        mismatch_count, example_file = unmatched_df.select(
            count_distinct("file_name"), F.min("file_name")
        ).first()
        if mismatch_count:
            raise DamagedExportError(
                f"{mismatch_count} files do not match the manifest, among them {example_file}"
            )

    def _measured(self, spark: SparkSession, delivery: dict) -> DataFrame:
        amount = lit(None)
        if self.amount_column:
            fields = split_fields("record_text", delivery["delimiter"])
            amount = get(fields, delivery["columns"].index(self.amount_column))
        records_df = self._records(spark, delivery).withColumn(
            "amount", amount.try_cast("decimal(22,2)")
        )
        sizes_df = spark.read.format("binaryFile").load(self._path(delivery, "data"))
        sizes_df = sizes_df.selectExpr(
            "substring_index(path, '/', -1) AS file_name", "length"
        )
        return (
            union_all([records_df, sizes_df])
            .groupBy("file_name")
            .agg(
                count("record_text").alias("file_rows"),
                F.max("length").alias("file_bytes"),
                expr("CAST(coalesce(sum(amount), 0) AS decimal(22,2)) AS file_amount"),
                expr(f"{_CRC_SUM_SQL} AS file_crc"),
            )
        )

    def _records(self, spark: SparkSession, delivery: dict) -> DataFrame:
        lines_df = DelimitedSource(
            location=self._path(delivery, "data"), multiline=True
        ).lines(spark)
        records_df = lines_df.where(
            col("line_text") != delivery["delimiter"].join(delivery["columns"])
        )
        return records_df.selectExpr(
            "substring_index(file_name, '/', -1) AS file_name",
            "line_text AS record_text",
        )

    def _manifest(self, spark: SparkSession, delivery: dict) -> DataFrame:
        return spark.read.schema(_MANIFEST_SCHEMA).json(
            self._path(delivery, "manifest")
        )

    def _newest(self, spark: SparkSession) -> dict:
        delivery_log = self._deliveries(spark)
        if not (number := delivery_log.last_number()):
            raise LookupError(f"Nothing has been delivered to {self.destination}")
        return delivery_log.read(number)

    def _deliveries(self, spark: SparkSession) -> files.RecordLog:
        return files.RecordLog(spark, f"{self.destination}/deliveries")

    def _path(self, delivery: dict, subfolder: str) -> str:
        return f"{self.destination}/{delivery['folder']}/{subfolder}"


def _serialize_field(field: StructField) -> Column:
    value = col(quoted(field.name))
    data_type = field.dataType
    if isinstance(data_type, TimestampType):
        since_epoch = unix_micros(value) * expr("INTERVAL '0.000001' SECOND")
        value = expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch
        data_type = TimestampNTZType()
    if isinstance(data_type, TimestampNTZType):
        # Spark's date formatting uses the session time zone and would shift timestamps that fall in a DST transition.
        parts = split(value.cast("string"), "[.]")
        return concat(
            parts[0], lit("."), rpad(coalesce(get(parts, 1), lit("")), 6, "0")
        )
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, NumericType | BooleanType | DateType):
        return value.cast("string")
    text = (
        to_json(value)
        if isinstance(data_type, StructType | ArrayType | MapType)
        else value.cast("string")
    )
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
