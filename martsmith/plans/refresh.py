"""Run staging and the mart load as a single resumable pipeline."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from martsmith.concurrency import run_concurrently
from martsmith.operators.reshape import get_session_date
from martsmith.plans.config import Config
from martsmith.plans.load import (
    resolve_load_order,
    prepare_target,
    require_dependants_listed,
    require_staged,
)
from martsmith.plans.stage import stage_feed
from martsmith.storage import files
from martsmith.storage.snapshots import StagingArea
from martsmith.storage.suppression import SuppressionList
from martsmith.storage.warehouse import PendingRelease, PreparedLoad

log = logging.getLogger(__name__)

_STARTED, _FINISHED = "started", "finished"


@dataclass(frozen=True)
class RefreshOutcome:
    """Result of a ``refresh`` call. ``finished`` is false if ``only_stage`` was given."""

    load_date: date
    staged: list[str]
    loaded: list[str]
    finished: bool


@dataclass(frozen=True)
class _Journal:
    """Checkpoint directory that records a run's start, each completed step and its end."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, load_date: date, start_over: bool
    ) -> "_Journal":
        """Resume the latest run if it is incomplete and ``start_over`` is false; otherwise start a new one."""
        runs = files.list_names(spark, root)
        last_run_number = int(runs[-1]) if runs else 0
        journal = cls(spark, f"{root}/{last_run_number:08d}")
        if start_over or not runs or journal.has(_FINISHED):
            journal = cls(spark, f"{root}/{last_run_number + 1:08d}")
        journal.note(_STARTED, load_date=load_date.isoformat())
        return journal

    def details(self, step: str) -> dict:
        return files.read_record(self.spark, f"{self.folder}/{step}.json")

    def has(self, step: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{step}.json")

    def note(self, step: str, **details: object) -> None:
        if not self.has(step):
            files.write_record(self.spark, f"{self.folder}/{step}.json", details)

    def note_load(self, target: str, load: PreparedLoad | None) -> None:
        attempts = self._attempts(target)
        attempts.write(attempts.last_number() + 1, asdict(load) if load else {})

    def loads(self, targets: Sequence[str]) -> list[PreparedLoad]:
        """Return the loads this run has prepared for the given targets."""
        latest_records = (
            attempts.read(attempts.last_number())
            for attempts in map(self._attempts, targets)
        )
        return [PreparedLoad(**record) for record in latest_records if record]

    def forget_loads(self) -> None:
        """Invalidate all prepared loads. Tables share surrogate keys, so rebuilding one requires rebuilding all."""
        for target in files.list_names(self.spark, f"{self.folder}/loads"):
            self.note_load(target, None)

    def _attempts(self, target: str) -> files.RecordLog:
        return files.RecordLog(self.spark, f"{self.folder}/loads/{target}")


def refresh(
    spark: SparkSession,
    config: Config,
    load_date: date | None = None,
    *,
    only_stage: Sequence[str] | None = None,
    start_over: bool = False,
) -> RefreshOutcome:
    """Stage the selected feeds, then load the selected targets, recording each completed step in a journal.

    Targets are published atomically once all are prepared, so readers never see a partial run.

    If the previous run is incomplete, this call resumes it: it reuses that run's load date, skips completed steps
    and runs the rest from scratch. ``start_over`` abandons the incomplete run instead, for example after a correction
    to an already staged feed. ``only_stage`` stages only the given feeds and leaves the run open, for feeds that
    arrive hours before the rest. Targets prepared before an erasure are rebuilt.
    """
    if only_stage is not None:
        config = config.covering(stage=only_stage)
    config.check_secrets()
    batches = list(resolve_load_order(config))
    require_dependants_listed(spark, config)
    journal = _Journal.open(
        spark,
        f"{config.staging_root}/_refresh_runs",
        load_date or get_session_date(spark),
        start_over,
    )
    load_date = date.fromisoformat(journal.details(_STARTED)["load_date"])
    log.info("Refreshing for %s, with the journal %s", load_date, journal.folder)
    staging = StagingArea(spark, config.staging_root)

    def is_staged(name: str) -> bool:
        return journal.has(f"stage-{name}") and staging.is_finished(name, load_date)

    def stage_and_record(name: str) -> None:
        stage_feed(spark, config, name, load_date)
        journal.note(f"stage-{name}")

    feeds_to_stage = [name for name in config.stage if not is_staged(name)]
    erasure_marker = (
        f"erasures-{SuppressionList.of(spark, config.staging_root).version()}"
    )
    loads_intact = all(
        config.warehouse.is_intact(spark, load) for load in journal.loads(config.load)
    )
    if feeds_to_stage or not loads_intact or not journal.has(erasure_marker):
        journal.forget_loads()
    journal.note(erasure_marker)
    run_concurrently(
        spark, (partial(stage_and_record, name) for name in feeds_to_stage)
    )
    if only_stage is not None:
        return RefreshOutcome(load_date, feeds_to_stage, [], finished=False)

    require_staged(spark, config, load_date)
    draft = PendingRelease(
        config.warehouse, {load.table: load for load in journal.loads(config.load)}
    )
    targets_to_load = [
        name
        for batch in batches
        for name in batch
        if config.targets[name].table not in draft.loads
    ]

    def prepare_and_record(name: str) -> None:
        journal.note_load(name, prepare_target(spark, config, name, load_date, draft))

    for batch in batches:
        run_concurrently(
            spark,
            (
                partial(prepare_and_record, name)
                for name in batch
                if name in targets_to_load
            ),
        )
    if draft.loads:
        config.warehouse.publish(spark, list(draft.loads.values()))
    journal.note(_FINISHED)
    log.info("Finished the refresh for %s", load_date)
    return RefreshOutcome(load_date, feeds_to_stage, targets_to_load, finished=True)
