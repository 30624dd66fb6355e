"""Shared base for streaming jobs: landing directory sources, checkpointing and exactly-once table updates."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martsmith.concurrency import run_concurrently
from martsmith.feeds import SCHEMAS
from martsmith.storage.scratch import own_scratch
from martsmith.storage.suppression import (
    Erased,
    ErasureRule,
    SuppressionList,
    open_table,
)
from martsmith.storage.tables import StoredTable

CHECKPOINT_DIR = "progress"

Sink = Callable[[DataFrame, int], None]


def read_landing_stream(
    spark: SparkSession,
    path: str,
    table: str,
    max_files_per_batch: int | None = None,
    max_file_age: str = "36500d",
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the declared schema of ``table``.

    Spark tracks the name of every file within ``max_file_age`` of the newest and ignores older files. The default is
    effectively unlimited. If files never arrive with old timestamps, a shorter age bounds the memory used for tracking.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        recursiveFileLookup=True, maxFileAge=max_file_age
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamJob(ABC):
    """A job that streams the raw tables named in ``reads`` and stores its tables and checkpoint under ``folder``.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. Writes are idempotent: every
    table records its last committed batch, so the replay only updates tables that do not have it yet.

    If ``suppressed`` is given, those consumers are excluded from every table with an ``erasure`` rule. Consumers added
    to the list later are erased too, even while the job is running. Landing files are never modified.
    """

    reads: ClassVar[Sequence[str]]
    output_mode: ClassVar[str] = "append"
    erasure: ClassVar[Mapping[str, ErasureRule]] = {}

    spark: SparkSession
    folder: str
    suppressed: SuppressionList | None = field(default=None, kw_only=True)

    @property
    def session(self) -> SparkSession:
        """The session in which the job's streams are opened."""
        return self.spark

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the streams before ``foreachBatch``, so that column pruning and filter pushdown apply."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def landed_in(
        self, landing_dir: str, max_files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Open the job's input streams from ``landing_dir``, which has one subdirectory per source table."""
        return [
            read_landing_stream(
                self.session, f"{landing_dir}/{name}", name, max_files_per_batch
            )
            for name in self.reads
        ]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``"5 minutes"``, or ``availableNow`` if omitted."""
        self.erase()
        return self._started(streams, self._run_batch, self.progress_folder(), every)

    def progress_folder(self) -> str:
        return f"{self.folder}/{CHECKPOINT_DIR}"

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    def erased(self) -> Erased | None:
        """Return the currently suppressed consumers, if any."""
        return self.suppressed.now() if self.suppressed else None

    def erase(self) -> None:
        """Erase newly suppressed consumers from the tables. A running job calls this after every micro-batch."""
        if self.suppressed:
            run_concurrently(
                self.spark, [self.table(name).erase for name in self.erasure]
            )

    def stale_folders(self) -> list[str]:
        """List obsolete directories that may hold erased consumers, for a retention job to delete between runs."""
        return [
            path for name in self.erasure for path in self.table(name).unused_folders()
        ]

    def table(self, name: str, partition_by: Sequence[str] = ()) -> StoredTable:
        return open_table(
            self.spark,
            f"{self.folder}/{name}",
            self.suppressed,
            self.erasure.get(name),
            partition_by,
        )

    def _started(
        self,
        streams: Sequence[DataFrame],
        sink: Sink,
        checkpoint: str,
        every: str | None,
    ) -> StreamingQuery:
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(sink)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", checkpoint).start()

    @own_scratch()
    def _run_batch(self, rows: DataFrame, batch: int) -> None:
        self.apply(rows, batch)
        self.erase()
