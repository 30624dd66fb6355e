"""The suppression list of erased consumers, and its application to DataFrames, staged feeds and stored tables.

The list stores hashes rather than raw IDs. A guessed ID can still be checked against the hashes, so the list needs
the same access controls as the staging area in which it is stored.

Incrementally loaded tables have a single writer, so no other job may rewrite them. Instead, each table records the
list version it last applied, and its own job applies pending erasures when that version changes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, lit, nullif, sha2, unhex, when

from martsmith.functions.text import ascii_upper, quoted
from martsmith.operators.reshape import LOAD_DATE_COLUMN
from martsmith.operators.skew import lookup_join, stream_lookup_join
from martsmith.storage.scratch import materialize, materialize_counted, own_scratch
from martsmith.storage.snapshots import StagingArea
from martsmith.storage.tables import StoredTable, Commit
from martsmith.storage.upkeep import get_file_stats

_ID_DIGEST_COLUMN = "_id_digest"
_ERASURE_MARKER_KEY = "erased_up_to"


@dataclass(frozen=True, kw_only=True)
class ErasureRule:
    """Delete rows whose ``column`` matches an erased consumer, or set the ID to null if ``keep_rows`` is true.

    Retained rows are also updated with ``resets``, to clear keys and flags that could re-identify the consumer.
    """

    column: str
    keep_rows: bool = False
    resets: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class Erased:
    """A snapshot of the suppression list at one version, unaffected by later additions."""

    version: int
    digests: DataFrame

    def among(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows that belong to a suppressed consumer."""
        return lookup_join(
            df.select("*", _hash_normalized_id(column)),
            self.digests,
            [_ID_DIGEST_COLUMN],
            "left_semi",
        ).drop(_ID_DIGEST_COLUMN)

    def removed_from(self, df: DataFrame, rule: ErasureRule) -> DataFrame:
        suppressed_df = self.digests.withColumn("_erased", lit(True))
        flagged_df = lookup_join(
            df.select("*", _hash_normalized_id(rule.column)),
            suppressed_df,
            [_ID_DIGEST_COLUMN],
        )
        if not rule.keep_rows:
            return flagged_df.where("_erased IS NULL").select(*map(quoted, df.columns))
        reset_values = {
            column.lower(): lit(reset_value)
            for column, reset_value in {**rule.resets, rule.column: None}.items()
        }

        def mask_column(column: str) -> Column:
            value = col(quoted(column))
            return (
                when(col("_erased"), reset_values.get(column.lower(), value))
                .otherwise(value)
                .alias(column)
            )

        return flagged_df.select(*map(mask_column, df.columns))

    def dropped_from_stream(self, stream_df: DataFrame, column: str) -> DataFrame:
        hashed_df = stream_df.select("*", _hash_normalized_id(column))
        return stream_lookup_join(
            hashed_df, self.digests, [_ID_DIGEST_COLUMN], "left_anti"
        ).drop(_ID_DIGEST_COLUMN)

    def remove_from_feed(
        self, staging: StagingArea, feed: str, rule: ErasureRule
    ) -> list[date]:
        """Rewrite partitions that contain a suppressed ID, preserving file counts, and return their load dates."""
        staging.recover(feed)
        affected_dates = []
        for group in staging.by_schema(feed, staging.load_dates(feed)):
            if rule.column.lower() in map(str.lower, group.rows.columns):
                dates_df = (
                    self.among(group.rows, rule.column)
                    .select(LOAD_DATE_COLUMN)
                    .distinct()
                )
                affected_dates += [load_date for (load_date,) in dates_df.collect()]
        for group in staging.by_schema(feed, affected_dates):
            file_counts = dict(
                get_file_stats(group.rows)
                .select(LOAD_DATE_COLUMN, "file_count")
                .collect()
            )
            staging.rewrite(feed, self.removed_from(group.rows, rule), file_counts)
        return sorted(affected_dates)


class SuppressionList(StoredTable):
    """The append-only suppression list. Once created, its version changes only when new IDs are added."""

    @classmethod
    def of(cls, spark: SparkSession, staging_root: str) -> "SuppressionList":
        return cls(spark, f"{staging_root}/_suppressed")

    @own_scratch()
    def add(self, consumer_ids_df: DataFrame) -> None:
        """Add the IDs from a single-column DataFrame, ignoring null and blank values."""
        digests_df = (
            consumer_ids_df.select(_hash_normalized_id(consumer_ids_df.columns[0]))
            .dropna()
            .distinct()
        )
        if self.exists():
            digests_df = digests_df.join(self.read(), _ID_DIGEST_COLUMN, "left_anti")
        new_digests_df, count = materialize_counted(digests_df)
        if count or not self.exists():
            self.append(new_digests_df)

    def now(self) -> Erased | None:
        """Return the current snapshot, or None if no erasure has ever been recorded."""
        latest = self._latest()
        return Erased(latest.number, self._resolved(latest)) if latest.number else None


@dataclass(frozen=True, kw_only=True)
class ErasableTable(StoredTable):
    """A drop-in replacement for ``StoredTable`` that applies the suppression list to every load.

    The first load after the list changes also erases from existing data, which scans the table's ID column once.
    All other loads only join their incoming rows with the list.
    """

    suppressed: SuppressionList
    rule: ErasureRule

    def erase(self) -> bool:
        """Apply pending erasures without waiting for a load, and return whether the table was rewritten.

        Other rows, keys, marks and the last batch ID are preserved. Replaced files then appear in ``unused_folders``.
        """
        return self._erase(self.suppressed.now())

    @own_scratch()
    def _load(
        self,
        commit: Commit,
        rows: DataFrame,
        batch: int | None,
        index: str | None,
        marks: Mapping | None,
        merging: bool = False,
        replacing: DataFrame | None = None,
    ) -> None:
        """Load first and erase afterwards, because a merge cannot match rows whose ID has been set to null."""
        suppression = self.suppressed.now()
        if suppression:
            if merging and replacing is None:
                replacing = rows = materialize(rows)
            if not _has_pending_erasures(commit, suppression):
                marks = dict(marks or {}) | _build_erasure_marker(
                    suppression, commit.number + 1
                )
                if merging and self._is_keyed_by_consumer(commit):
                    replacing = suppression.removed_from(
                        replacing, ErasureRule(column=self.rule.column)
                    )
            rows = suppression.removed_from(rows, self.rule)
        super()._load(commit, rows, batch, index, marks, merging, replacing)
        self._erase(suppression)

    @own_scratch()
    def _erase(self, suppression: Erased | None) -> bool:
        latest = self._latest()
        if not suppression or not _has_pending_erasures(latest, suppression):
            return False
        # Rows superseded by a merge, and their tombstone keys, are still present in the table's files.
        stored_dfs = [self._scan(latest, "data", list(latest.loads))]
        if latest.merges and self._is_keyed_by_consumer(latest):
            stored_dfs.append(self._scan(latest, "dropped", latest.merges))
        updated_commit = replace(
            latest,
            marks=latest.marks | _build_erasure_marker(suppression, latest.number + 1),
        )
        if all(
            suppression.among(
                df.select(quoted(self.rule.column)), self.rule.column
            ).isEmpty()
            for df in stored_dfs
        ):
            self._commit(updated_commit)
            return False
        df = suppression.removed_from(self._resolved(latest), self.rule)
        super()._load(
            replace(updated_commit, loads={}, merges=[]), df, None, None, None
        )
        return True

    def _is_keyed_by_consumer(self, commit: Commit) -> bool:
        return self.rule.column.lower() in map(str.lower, commit.key)


def open_table(
    spark: SparkSession,
    path: str,
    suppression_list: SuppressionList | None,
    rule: ErasureRule | None,
    partition_by: Sequence[str] = (),
) -> StoredTable:
    """Open the table at ``path``, with erasure enabled if both a suppression list and a rule are given."""
    if suppression_list is None or rule is None:
        return StoredTable(spark, path, partition_by)
    return ErasableTable(
        spark, path, partition_by, suppressed=suppression_list, rule=rule
    )


def _build_erasure_marker(suppression: Erased, commit_number: int) -> dict:
    """Build a marker valid for a single commit, so that a load that bypasses the list triggers a rescan."""
    return {_ERASURE_MARKER_KEY: {"list": suppression.version, "commit": commit_number}}


def _has_pending_erasures(commit: Commit, suppression: Erased) -> bool:
    return (
        bool(commit.loads)
        and commit.marks.get(_ERASURE_MARKER_KEY)
        != _build_erasure_marker(suppression, commit.number)[_ERASURE_MARKER_KEY]
    )


def _hash_normalized_id(column: str) -> Column:
    """Hash an ID with SHA-256, ignoring ASCII case and surrounding spaces or non-breaking spaces."""
    normalized_id = ascii_upper(btrim(col(quoted(column)).cast("string"), lit(" \xa0")))
    return unhex(sha2(nullif(normalized_id, lit("")), 256)).alias(_ID_DIGEST_COLUMN)
