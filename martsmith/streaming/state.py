"""Stateful streaming jobs that keep per-key state in Spark's RocksDB state store.

A micro-batch reads and writes state only for its own keys, so its cost does not depend on the total number of keys.
State lives on executor disks rather than in memory and is saved in the job's checkpoint, from which a new executor or
a restarted job restores it.

Spark can neither delete from this state nor repartition it. To do either, a new state is built from the landing files
alongside the current one, and the job switches over once both have processed the same files.
"""

import functools
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from martsmith.sessions import create_isolated_session
from martsmith.storage import files
from martsmith.storage.scratch import materialize, own_scratch
from martsmith.streaming.job import CHECKPOINT_DIR, Sink, StreamJob

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
    # Use one state store for both sides of a join instead of four.
    "spark.sql.streaming.join.stateFormatVersion": 3,
    # Spark rejects chained aggregations because a watermark could drop rows between them. These jobs use no watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": False,
}
_CHANGELOG_CHECKPOINTING_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_MAX_CATCH_UP_ATTEMPTS = 5


class StateRebuildError(RuntimeError):
    """Raised when the state cannot be reproduced from the landing files. The current state remains active."""


@dataclass(frozen=True)
class _StateGeneration:
    """A checkpoint subdirectory. Its Spark batch IDs start at 0 and are offset by ``first_batch`` for table writes."""

    name: str = CHECKPOINT_DIR
    first_batch: int = 0


@dataclass(frozen=True)
class StatefulJob(StreamJob):
    """A job whose ``prepare`` aggregates, joins or deduplicates across micro-batches.

    ``state_partitions`` is fixed by the job's first run, or by ``rebuild_state``. It defaults to the session's number
    of shuffle partitions, capped at one per core in local mode.

    If the state contains consumer data, ``consumer_columns`` names the consumer ID column of each stream. Consumers
    who are suppressed when a run starts are filtered out of its input. Their existing state remains until a rebuild.
    """

    consumer_columns: ClassVar[Sequence[str]] = ()

    state_partitions: int | None = field(default=None, kw_only=True)

    @functools.cached_property
    def session(self) -> SparkSession:
        sc = self.spark.sparkContext
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if sc.master.startswith("local"):
            num_partitions = min(num_partitions, sc.defaultParallelism)
        shuffle_settings = {
            "spark.sql.shuffle.partitions": self.state_partitions or num_partitions
        }
        return create_isolated_session(
            self.spark, _STATE_STORE_SETTINGS | shuffle_settings
        )

    def progress_folder(self) -> str:
        return f"{self.folder}/{self._generation().name}"

    def stale_folders(self) -> list[str]:
        active = self._generation().name
        names = files.list_names(self.spark, self.folder)
        stale_dirs = [
            f"{self.folder}/{name}"
            for name in names
            if name.startswith(CHECKPOINT_DIR) and name != active
        ]
        return super().stale_folders() + stale_dirs

    def rebuild_state(
        self,
        landing_dir: str,
        max_files_per_batch: int | None = None,
        **overrides: object,
    ) -> Self:
        """Rebuild a stopped job's state without erased consumers, and return the job instance to use afterwards.

        ``overrides`` sets new field values, such as more ``state_partitions``. The job first processes pending files.
        The replay then writes to no table, so existing rows and keys are unchanged. If it is interrupted or a file is
        missing, the old state remains active. On success, the old checkpoint is listed in ``stale_folders``.
        """
        new_job = replace(self, **overrides)
        old_generation = self._generation()
        name = f"{CHECKPOINT_DIR}-{uuid.uuid4().hex}"
        old_dir = self.progress_folder()
        new_dir = f"{self.folder}/{name}"
        for _ in range(_MAX_CATCH_UP_ATTEMPTS):
            self.catch_up(*self.landed_in(landing_dir, max_files_per_batch))
            replay_streams = new_job.landed_in(landing_dir, max_files_per_batch)
            new_job._started(
                replay_streams, _write_to_noop_sink, new_dir, None
            ).awaitTermination()
            processed_files, replayed_files = (
                _read_checkpointed_file_paths(self.spark, path)
                for path in (old_dir, new_dir)
            )
            if missing_file := processed_files.subtract(replayed_files).first():
                raise StateRebuildError(
                    f"The state holds rows of {missing_file.path}, which is no longer there"
                )
            if replayed_files.subtract(processed_files).isEmpty():
                last_batch_id = max(
                    map(int, files.list_names(self.spark, f"{old_dir}/offsets")),
                    default=0,
                )
                new_generation = _StateGeneration(
                    name, old_generation.first_batch + last_batch_id + 1
                )
                log = self._generations()
                log.write(log.last_number() + 1, asdict(new_generation))
                return new_job
        raise StateRebuildError(
            f"Files keep landing in {landing_dir}; pause them for as long as one run takes"
        )

    def _started(
        self,
        streams: Sequence[DataFrame],
        sink: Sink,
        checkpoint: str,
        every: str | None,
    ) -> StreamingQuery:
        if any(stream.sparkSession is not self.session for stream in streams):
            raise ValueError(
                "Open the streams with the job's landed_in or in its session, which has the state store"
            )
        # Changelogs are compacted into snapshots in the background, and an availableNow run exits too soon for that.
        self.session.conf.set(_CHANGELOG_CHECKPOINTING_SETTING, every is not None)
        if self.consumer_columns and (erased := self.erased()):
            streams = list(
                map(erased.dropped_from_stream, streams, self.consumer_columns)
            )
        return super()._started(streams, sink, checkpoint, every)

    @own_scratch()
    def _run_batch(self, rows: DataFrame, batch: int) -> None:
        """Materialize and process a batch. Evaluation updates state, so it must run once in full, even on replay."""
        super()._run_batch(materialize(rows), self._generation().first_batch + batch)

    def _generation(self) -> _StateGeneration:
        log = self._generations()
        return _StateGeneration(**log.read(log.last_number()))

    def _generations(self) -> files.RecordLog:
        return files.RecordLog(self.spark, f"{self.folder}/generations")


def with_previous_max(max_df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Emit ``(key, old, new)`` whenever a key's running maximum increases. ``old`` is null the first time.

    ``max_df`` is a streaming aggregation in update mode, which emits one row per key in each micro-batch. An
    aggregation cannot expose its previous value, so updates to a key alternate between two slots: one holds the
    current value and the other the previous one. State size per key is constant, regardless of the number of rows.
    """
    parity_df = max_df.groupBy(key_col).agg(
        F.max(value_col).alias(value_col), (count("*") % 2 == 1).alias("odd_turn")
    )
    slots_df = parity_df.groupBy(key_col).agg(
        expr(f"max(if(odd_turn, {value_col}, NULL)) AS odd"),
        expr(f"max(if(odd_turn, NULL, {value_col})) AS even"),
    )
    changed_df = slots_df.where("NOT odd <=> even")
    return changed_df.selectExpr(
        key_col,
        "if(even IS NULL, NULL, least(odd, even)) AS old",
        "greatest(odd, even) AS new",
    )


def _write_to_noop_sink(rows: DataFrame, batch: int) -> None:
    rows.write.save(format="noop", mode="append")


def _read_checkpointed_file_paths(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the ``path`` of each file in the checkpoint's file source logs, which Spark stores as JSON lines."""
    source_logs = [
        f"{checkpoint}/sources/{source_id}"
        for source_id in files.list_names(spark, f"{checkpoint}/sources")
    ]
    return spark.read.json(source_logs, "path string").dropna()
