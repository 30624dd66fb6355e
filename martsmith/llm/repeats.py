"""Remove substrings that also occur in an earlier document, by merging Burrows-Wheeler transforms.

A single transform of the whole corpus would be shuffled once per merge pass, so suffixes are first partitioned by
anchor (see ``fragments``): suffixes that share a full window have the same anchor, and only they need to be co-located.

1. Each text shard reports its anchors, and is told which of them also occur in other shards.
2. It sends the deduplicated fragments around those anchors to the task that owns the anchor.
3. That task merges the fragments' transforms, and finds the earliest document of each repeated interval.
4. Windows that occur in an earlier document are merged into spans.

Hashes are used only for partitioning; what is removed is decided by comparing bytes. A passage that occurs in a third
of all documents costs one record per shard, and a skewed anchor with many distinct fragments is split by full windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from martsmith.llm import bwt
from martsmith.llm.arrays import (
    to_binary_array,
    change_mask,
    flatten_to_bytes,
    mix64,
    find_run_starts,
)
from martsmith.llm.fragments import Fragmenter, Fragments
from martsmith.llm.frames import wrap_rows_with_key, repartition_if_small, sanitize_text
from martsmith.llm.parcels import (
    lookup_sorted,
    route_messages,
    decode_messages,
    encode_messages,
    estimate_shard_count,
    materialize_with_shuffle_cleanup,
    as_task_function,
    unbatch_messages,
)

_SYMBOLS_PER_MERGE = 1 << 16
_COUNT_BITS = np.uint64(8)
_COUNT_MASK = np.uint64(0xFF)
_SHARED, _CROWDED = 1, 2
# Sentinel sender for messages that hold already resolved spans and only pass through the merge stage.
_RESOLVED = -1
_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i4"), ("start", "<i4"), ("end", "<i4")]
)


def find_duplicate_spans(
    documents: DataFrame,
    min_length: int = 50,
    shard_bytes: int = 4 << 20,
    max_fragments: int = 5000,
) -> DataFrame:
    """Return ``(key, spans)`` for each document that shares a ``min_length``-byte substring with a smaller ``doc_id``.

    Spans are maximal byte ranges ``[start, end)``. ``shard_bytes`` and ``max_fragments``, the threshold above which an
    anchor is split, bound task memory and do not affect the result.
    """
    texts = repartition_if_small(documents).select(
        _key().alias("key"), sanitize_text().cast("binary").alias("text")
    )
    total_bytes = documents.select(F.sum(octet_length("text"))).first()[0] or 0
    search = _DuplicateSpanSearch(
        Fragmenter(min_length),
        estimate_shard_count(documents, total_bytes, shard_bytes),
        max_fragments,
    )

    stride = max(shard_bytes // 16, min_length)
    eligible_texts = texts.where(length("text") >= min_length)
    offset = explode(sequence(lit(0), length("text") - min_length, lit(stride)))
    shards = eligible_texts.select("key.*", "text", offset.alias("offset")).select(
        pmod(xxhash64("doc_id", "text_hash", "offset"), lit(search.shards))
        .cast("int")
        .alias("shard"),
        *("doc_id", "text_hash", "offset"),
        col("text")
        .substr(col("offset") + 1, lit(stride + min_length - 1))
        .alias("text"),
    )

    anchor_counts = route_messages(
        shards.groupBy("shard"), search.announce, search.shards
    )
    shared_anchors = materialize_with_shuffle_cleanup(
        route_messages(
            anchor_counts.groupBy("address"), search.find_shared, search.shards
        )
    )
    fragments = route_messages(
        shards.groupBy("shard").cogroup(shared_anchors.groupBy("address")),
        search.send_shared,
        search.shards,
    )
    duplicate_windows = route_messages(
        fragments.groupBy("address"), search.merge, search.shards
    )
    schema = "doc_id long, text_hash int, spans array<struct<start: int, end: int>>"
    spans = duplicate_windows.groupBy("address").applyInArrow(
        as_task_function(search.gather), schema
    )
    return materialize_with_shuffle_cleanup(
        spans.select(struct("doc_id", "text_hash").alias("key"), "spans")
    )


def strip_duplicate_bytes(
    documents: DataFrame, min_length: int = 50, **limits: int
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` for each row, where ``kept`` is the bytes outside the duplicate spans.

    Substrings are matched against the original input and never cross documents. Repeats within one document are kept.
    A null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated against each other, and a null
    ``doc_id`` sorts last. Empty input returns no rows.
    """
    df = _with_spans(documents.select("doc_id", "text"), min_length, limits)
    text = sanitize_text("row.text").cast("binary")
    return df.select(
        "row.doc_id",
        length(text).cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce(_strip_spans(whole_characters=False), text).alias("kept"),
    )


def deduplicate_substrings(
    documents: DataFrame, min_length: int = 50, **limits: int
) -> DataFrame:
    """Remove duplicate spans from ``text``, dropping rows that become empty as a result.

    A character split by a span boundary is removed too. Rows without duplicates, including null and empty texts, are
    unchanged.
    """
    df = _with_spans(documents, min_length, limits)
    df = df.select(
        "row", _strip_spans(whole_characters=True).cast("string").alias("left")
    )
    df = df.where(col("left").isNull() | (col("left") != ""))
    return df.select(
        col("row").withField("text", coalesce("left", "row.text")).alias("row")
    ).select("row.*")


def _key() -> Column:
    doc_id = coalesce(col("doc_id").cast("long"), lit(np.iinfo(np.int64).max))
    return struct(doc_id.alias("doc_id"), F.hash("text").alias("text_hash"))


def _with_spans(
    documents: DataFrame, min_length: int, limits: dict[str, int]
) -> DataFrame:
    return wrap_rows_with_key(documents, _key()).join(
        find_duplicate_spans(documents, min_length, **limits), "key", "left"
    )


def _strip_spans(whole_characters: bool) -> Column:
    """Return the text with its spans removed. Texts without spans return null and are not sent to Python."""

    def strip_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        stripped_texts = []
        for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
            bounds = [
                0,
                *(
                    bound
                    for span in text_spans or ()
                    for bound in (span["start"], span["end"])
                ),
                None,
            ]
            parts = (
                [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
                if text_spans
                else None
            )
            if parts and whole_characters:
                parts = [part.decode(errors="ignore").encode() for part in parts]
            stripped_texts.append(parts and b"".join(parts))
        return pa.array(stripped_texts, pa.binary())

    text = when(col("spans").isNotNull(), sanitize_text("row.text").cast("binary"))
    return arrow_udf(strip_batch, "binary").asNondeterministic()(text, "spans")


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    fragmenter: Fragmenter
    shards: int
    max_fragments: int

    def announce(self, shard_key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        """Emit each anchor in the shard, with its distinct fragment count packed into the low byte."""
        data, offsets = flatten_to_bytes(texts["text"].combine_chunks())
        fragments = self.fragmenter.cut(data, offsets)
        anchors, inverse, counts = np.unique(
            fragments.anchors >> _COUNT_BITS, return_inverse=True, return_counts=True
        )
        is_repeated = counts[inverse] > 1
        distinct_indices = np.unique(
            self.fragmenter.hashes(data, fragments.where(is_repeated)),
            return_index=True,
        )[1]
        counts = (
            np.bincount(inverse[is_repeated][distinct_indices], minlength=len(anchors))
            .clip(1, _COUNT_MASK)
            .astype(np.uint64)
        )
        return encode_messages(
            anchors << _COUNT_BITS | counts,
            anchors % np.uint64(self.shards),
            shard_key[0].as_py(),
        )

    def find_shared(
        self, address: tuple[pa.Scalar, ...], messages: pa.Table
    ) -> pa.Table:
        """Notify each shard of its anchors that also occur in other shards (``_SHARED``) or are skewed (``_CROWDED``)."""
        packed_counts, senders = decode_messages(messages, "<u8")
        anchors = packed_counts >> _COUNT_BITS
        _, inverse, shard_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        is_skewed = (
            np.bincount(inverse, packed_counts & _COUNT_MASK)[inverse]
            > self.max_fragments
        )
        should_notify = (shard_counts[inverse] > 1) | is_skewed
        states = np.where(is_skewed[should_notify], _CROWDED, _SHARED).astype(np.uint64)
        return encode_messages(
            anchors[should_notify] << _COUNT_BITS | states,
            senders[should_notify],
            address[0].as_py(),
        )

    def send_shared(
        self, shard_key: tuple[pa.Scalar, ...], texts: pa.Table, messages: pa.Table
    ) -> pa.Table:
        """Emit fragments that may contain duplicates. Those in an earlier document of this shard are resolved locally."""
        data, offsets = flatten_to_bytes(texts["text"].combine_chunks())
        fragments = self.fragmenter.cut(data, offsets)
        packed_states = np.sort(decode_messages(messages, "<u8")[0])
        anchors, inverse, counts = np.unique(
            fragments.anchors >> _COUNT_BITS, return_inverse=True, return_counts=True
        )
        states = lookup_sorted(
            anchors, packed_states >> _COUNT_BITS, packed_states & _COUNT_MASK
        )[inverse]
        non_skewed = fragments.where(
            (states == _SHARED) | (states == 0) & (counts[inverse] > 1)
        )

        def deduplicate_locally(
            candidates: Fragments,
        ) -> tuple[Fragments, np.ndarray, np.ndarray]:
            """Return the fragments not in an earlier document of the shard, their records, and the duplicates' spans."""
            records = self._records(candidates, texts, data, offsets)
            group_ids, min_doc_ids = _group_identical_fragments(records)
            is_duplicate = records["doc_id"] > min_doc_ids[group_ids]
            return (
                candidates.where(~is_duplicate),
                records[~is_duplicate],
                self._spans(records[is_duplicate], 0, records["windows"][is_duplicate]),
            )

        skewed, _, skewed_spans = deduplicate_locally(
            fragments.where(states == _CROWDED)
        )
        skewed_windows = self.fragmenter.single_windows(data, skewed)
        outgoing, records, other_spans = deduplicate_locally(
            Fragments(*map(np.concatenate, zip(non_skewed, skewed_windows)))
        )
        shard_id = shard_key[0].as_py()
        resolved_spans = _merge_spans(np.concatenate([skewed_spans, other_spans]))
        return pa.concat_tables(
            [
                encode_messages(
                    records,
                    (outgoing.anchors >> _COUNT_BITS) % np.uint64(self.shards),
                    shard_id,
                ),
                encode_messages(
                    resolved_spans, np.full(len(resolved_spans), shard_id), _RESOLVED
                ),
            ]
        )

    def merge(self, address: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
        """Emit the spans of windows that occur in an earlier document, partitioned by ``doc_id``."""
        messages = unbatch_messages(messages)
        is_resolved = pc.equal(messages["sender"], _RESOLVED)
        records, _ = decode_messages(
            messages.filter(pc.invert(is_resolved)), self._record()
        )
        group_ids, min_doc_ids = _group_identical_fragments(records)
        is_duplicate = records["doc_id"] > min_doc_ids[group_ids]
        distinct_records = records[np.unique(group_ids, return_index=True)[1]]
        is_duplicate_window = (
            self._earliest_documents(distinct_records, min_doc_ids)
            < min_doc_ids[:, None]
        )
        row_indices, window_indices = np.nonzero(
            is_duplicate_window[group_ids] & ~is_duplicate[:, None]
        )
        spans = _merge_spans(
            np.concatenate(
                [
                    decode_messages(messages.filter(is_resolved), _SPAN_DTYPE)[0],
                    self._spans(
                        records[is_duplicate], 0, records["windows"][is_duplicate]
                    ),
                    self._spans(
                        records[["doc_id", "text_hash", "start"]][row_indices],
                        window_indices,
                        1,
                    ),
                ]
            )
        )
        return encode_messages(
            spans,
            mix64(spans["doc_id"].astype(np.uint64)) % np.uint64(self.shards),
            address[0].as_py(),
        )

    def gather(self, messages: pa.Table) -> pa.Table:
        spans = _merge_spans(decode_messages(messages, _SPAN_DTYPE)[0])
        doc_starts = np.flatnonzero(
            change_mask(spans["doc_id"]) | change_mask(spans["text_hash"])
        )
        span_structs = pa.StructArray.from_arrays(
            [spans["start"].copy(), spans["end"].copy()], ["start", "end"]
        )
        span_lists = pa.ListArray.from_arrays(
            np.append(doc_starts, len(spans)).astype(np.int32), span_structs
        )
        return pa.table(
            {
                "doc_id": spans["doc_id"][doc_starts],
                "text_hash": spans["text_hash"][doc_starts],
                "spans": span_lists,
            }
        )

    def _earliest_documents(
        self, fragments: np.ndarray, min_doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the minimum ``doc_id`` per window of each distinct fragment. Those with a unique anchor skip the merge."""
        window_doc_ids = np.repeat(
            min_doc_ids[:, None], self.fragmenter.max_windows, axis=1
        )
        _, anchor_ids, counts = np.unique(
            fragments["anchor"], return_inverse=True, return_counts=True
        )
        rows_to_merge = np.flatnonzero(counts[anchor_ids] > 1)
        rows_to_merge = rows_to_merge[np.argsort(anchor_ids[rows_to_merge])]
        anchor_starts = find_run_starts(anchor_ids[rows_to_merge])
        width = self.fragmenter.max_bytes + 1
        for rows in np.split(
            rows_to_merge,
            anchor_starts[find_run_starts(anchor_starts * width // _SYMBOLS_PER_MERGE)],
        )[1:]:
            rows = rows[np.argsort(min_doc_ids[rows])]
            valid_mask = (
                np.arange(width)
                < (fragments["windows"][rows] + self.fragmenter.length)[:, None]
            )
            owners = np.repeat(min_doc_ids[rows, None], width, axis=1)
            owners[valid_mask] = bwt.find_min_owners(
                fragments["symbols"][rows][valid_mask],
                owners[valid_mask],
                self.fragmenter.length,
            )
            window_doc_ids[rows] = owners[:, : self.fragmenter.max_windows]
        return window_doc_ids

    def _records(
        self,
        fragments: Fragments,
        texts: pa.Table,
        data: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        rows = np.searchsorted(offsets, fragments.starts, "right") - 1
        records = np.empty(len(rows), self._record())
        records["doc_id"], records["text_hash"] = (
            texts["doc_id"].to_numpy()[rows],
            texts["text_hash"].to_numpy()[rows],
        )
        records["start"] = (
            fragments.starts - offsets[rows] + texts["offset"].to_numpy()[rows]
        )
        records["windows"], records["anchor"] = (
            fragments.windows,
            fragments.anchors >> np.uint64(32),
        )
        records["symbols"] = self.fragmenter.symbols(data, fragments)
        return records

    def _record(self) -> np.dtype:
        metadata_fields = [
            ("doc_id", "<i8"),
            ("text_hash", "<i4"),
            ("start", "<i4"),
            ("windows", "<u2"),
            ("anchor", "<u4"),
        ]
        return np.dtype(
            [*metadata_fields, ("symbols", "u1", self.fragmenter.max_bytes + 1)]
        )

    def _spans(
        self,
        records: np.ndarray,
        first_window: np.ndarray | int,
        num_windows: np.ndarray | int,
    ) -> np.ndarray:
        spans = np.empty(len(records), _SPAN_DTYPE)
        spans["doc_id"], spans["text_hash"] = records["doc_id"], records["text_hash"]
        spans["start"] = records["start"] + first_window
        spans["end"] = spans["start"] + num_windows + (self.fragmenter.length - 1)
        return spans


def _group_identical_fragments(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group fragments by anchor and bytes, returning each record's group id and each group's minimum ``doc_id``."""
    anchor_bytes = records["anchor"].copy().view(np.uint8).reshape(-1, 4)
    encoded = to_binary_array(
        np.hstack([anchor_bytes, records["symbols"]]), np.arange(len(records) + 1)
    ).dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, records["doc_id"].copy())
    return group_ids, min_doc_ids


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge each document's overlapping or adjacent spans and return them in sorted order."""
    spans = spans[np.lexsort((spans["start"], spans["text_hash"], spans["doc_id"]))]
    doc_offsets = (
        np.cumsum(change_mask(spans["doc_id"]) | change_mask(spans["text_hash"])) << 32
    )
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    group_starts = np.flatnonzero(
        doc_offsets + spans["start"] > np.append(-1, running_max_end)[:-1]
    )
    merged = spans[group_starts]
    merged["end"] = (
        running_max_end[np.append(group_starts, len(spans))[1:] - 1] & 0xFFFFFFFF
    )
    return merged
