"""Group near-duplicate documents into classes using weighted MinHash over TF-IDF shingles.

1. Exclude exact duplicates and count each shingle's document frequency across the distinct texts.
2. Prune texts whose shared shingles carry too little weight to reach the threshold. Compute a banded signature for
   the rest with improved consistent weighted sampling (ICWS).
3. Build candidate clusters as the connected components of texts that share a band.
4. Split each cluster into classes by exact weighted Jaccard similarity (see ``verification``).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from martsmith.llm import weighted_minhash
from martsmith.llm.arrays import mix64, ranges, iter_slices
from martsmith.llm.frames import (
    wrap_rows_with_key,
    row_key,
    repartition_if_small,
    sanitize_text,
)
from martsmith.llm.parcels import (
    lookup_sorted,
    route_messages,
    decode_messages,
    encode_messages,
    estimate_shard_count,
    materialize_with_shuffle_cleanup,
    as_task_function,
)
from martsmith.llm.verification import SimilarityVerifier, compute_prefix_lengths
from martsmith.llm.weighted_minhash import Shingles
from martsmith.operators.graphs import connected_components
from martsmith.operators.skew import lookup_join
from martsmith.storage.scratch import materialize

_VECTOR_SCHEMA = (
    "doc_id long, total double, typicality double, size long, bands array<long>, features binary, weights binary, "
    "short_prefix long, long_prefix long"
)
# In the shuffle, a shingle is identified by its destination shard and 40 more bits of its hash. Requests pack those
# bits with a count into 6 bytes; replies pack them with the normalized log document frequency as a 24-bit fraction.
_KEY_BITS = np.uint64(40)
_MAX_COUNT = 255
_FRACTION_BITS = np.uint64(24)
_KEY_MASK = np.uint64((1 << 40) - 1)
_FRACTION_MASK = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, weighting and LSH banding settings for near-duplicate detection.

    A shingle's weight is ``(1 + ln tf) * ln(N / groups) / ln N``: standard TF-IDF with each group of near duplicates
    counted once. Near duplicates inflate the frequency of their own shingles, so with raw document frequencies only
    the differences within a large group would carry weight.

    To correct for this, a text's frequencies are divided by its estimated group size: the document frequency of its
    rarest passage of ``passage_shingles`` shingles, measured by the most frequent shingle in the passage. Scattered
    edits leave every passage frequent, so near duplicates keep their weight. A page with a unique passage has a group
    size of one, so its surrounding template is down-weighted.

    With 20 bands of 4 samples, candidate generation misses a pair at similarity 0.8 three times in 100,000.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    passage_shingles: int = 50
    bands: int = 20
    samples_per_band: int = 4


def cluster_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = 4 << 20,
    block_rows: int = 400,
) -> DataFrame:
    """Return ``(doc_id, class_id)`` per row, where ``class_id`` is the minimum id among transitively similar texts.

    A row's ``class_id`` may be its own id. Case and whitespace are ignored, and a text shorter than a shingle counts
    as one shingle. A text without words matches only identical texts, with null treated as empty. Rows that share a
    ``doc_id`` are one document, and a null ``doc_id`` gets a null class. Empty input returns no rows. ``shard_bytes``
    and ``block_rows`` bound the memory used per task.
    """
    texts = repartition_if_small(documents).select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    texts = texts.withColumn("copy", row_key("text"))
    doc_metadata = materialize(
        texts.select("doc_id", "copy", octet_length("text").alias("bytes"))
    )
    canonical_ids = materialize(
        doc_metadata.groupBy("copy").agg(F.min("doc_id").alias("original"))
    )
    doc_metadata = materialize(
        lookup_join(doc_metadata, canonical_ids, ["copy"], "inner")
    )

    vectors = _build_vectors(texts, doc_metadata, config, shard_bytes)
    clusters = connected_components(_build_band_edges(vectors)).toDF(
        "doc_id", "cluster"
    )
    classes = (
        SimilarityVerifier(vectors, config.threshold, block_rows)
        .classes(clusters)
        .toDF("original", "class_id")
    )
    class_id = when(col("doc_id").isNotNull(), coalesce("class_id", "original"))
    return lookup_join(doc_metadata, materialize(classes), ["original"]).select(
        "doc_id", class_id.alias("class_id")
    )


def keep_one_per_class(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one full row per class, choosing the minimum ``doc_id``. All rows with a null id are kept."""
    representative_ids = (
        cluster_near_duplicates(documents, config)
        .where("doc_id = class_id")
        .select(col("doc_id").alias("key"))
    )
    rows = wrap_rows_with_key(documents, col("doc_id").cast("long")).join(
        materialize_with_shuffle_cleanup(representative_ids), "key", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64("row.text"))
    )
    deduplicated = (
        rows.select("row", row_number.alias("place")).where("place = 1").select("row.*")
    )
    return deduplicated.union(documents.where(col("doc_id").isNull()))


def _build_vectors(
    texts: DataFrame,
    doc_metadata: DataFrame,
    config: SimilarityConfig,
    shard_bytes: int,
) -> DataFrame:
    """Compute the signature and shared shingles of each distinct text that could have a near duplicate."""
    total_bytes, num_distinct = doc_metadata.select(
        F.sum("bytes"), count_if(expr("doc_id = original"))
    ).first()
    vectorizer = _TfidfVectorizer(
        config, num_distinct, estimate_shard_count(texts, total_bytes or 0, shard_bytes)
    )
    row_hash = xxhash64("doc_id", "copy")
    shard = pmod(row_hash, lit(vectorizer.shards)).cast("int")
    sharded_texts = texts.where("doc_id IS NOT NULL").select(
        shard.alias("shard"), row_hash.alias("name"), "doc_id", "text"
    )
    exact_duplicates = doc_metadata.where("doc_id <> original").select(
        shard.alias("address"), row_hash.alias("skip")
    )

    counts = route_messages(
        sharded_texts.groupBy("shard").cogroup(exact_duplicates.groupBy("address")),
        vectorizer.count,
        vectorizer.shards,
    )
    frequencies = materialize_with_shuffle_cleanup(
        route_messages(counts.groupBy("address"), vectorizer.total, vectorizer.shards)
    )
    messages = frequencies.unionByName(
        exact_duplicates, allowMissingColumns=True
    ).groupBy("address")
    return materialize_with_shuffle_cleanup(
        sharded_texts.groupBy("shard")
        .cogroup(messages)
        .applyInArrow(as_task_function(vectorizer.weigh), _VECTOR_SCHEMA)
    )


@dataclass(frozen=True)
class _TfidfVectorizer:
    similarity: SimilarityConfig
    documents: int
    shards: int

    def count(
        self, shard: tuple[pa.Scalar, ...], texts: pa.Table, messages: pa.Table
    ) -> pa.Table:
        """Count each shingle's document frequency in the shard. Counts that overflow one byte span several records."""
        _, doc_shingles = self._shingled(texts, messages)
        keys, counts = np.unique(self._keys(doc_shingles), return_counts=True)
        records_per_key = -(-counts // _MAX_COUNT)
        remaining = np.repeat(counts, records_per_key) - _MAX_COUNT * ranges(
            np.zeros_like(records_per_key), records_per_key
        )
        partial_counts = np.minimum(remaining, _MAX_COUNT)
        keys = np.repeat(keys, records_per_key)
        packed = (
            (keys << np.uint64(8) | partial_counts.astype(np.uint64))
            .view(np.uint8)
            .reshape(-1, 8)[:, :6]
        )
        return encode_messages(packed, keys >> _KEY_BITS, shard[0].as_py())

    def total(self, address: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
        """Sum the partial counts and send each shard ``ln df / ln N`` for its shingles that occur in multiple texts."""
        packed, senders = decode_messages(messages, "V6")
        records = (
            np.pad(packed.view(np.uint8).reshape(-1, 6), ((0, 0), (0, 2)))
            .view("<u8")
            .ravel()
        )
        keys = records >> np.uint64(8)
        inverse = np.unique(keys, return_inverse=True)[1]
        frequencies = np.bincount(inverse, records & np.uint64(_MAX_COUNT))[inverse]
        is_shared = frequencies > 1
        log_frequencies = (
            np.minimum(
                np.log(frequencies[is_shared]) / math.log(max(self.documents, 2)), 1
            )
            * _FRACTION_MASK
        )
        return encode_messages(
            keys[is_shared] << _FRACTION_BITS | log_frequencies.astype(np.uint64),
            senders[is_shared],
            address[0].as_py(),
        )

    def weigh(self, texts: pa.Table, messages: pa.Table) -> pa.Table:
        doc_ids, doc_shingles = self._shingled(texts, messages)
        replies, senders = decode_messages(
            messages.filter(pc.is_valid(messages["payload"])), "<u8"
        )
        keys = senders.astype(np.uint64) << _KEY_BITS | replies >> _FRACTION_BITS
        order = np.argsort(keys)
        local_keys, inverse = np.unique(self._keys(doc_shingles), return_inverse=True)
        log_frequencies = lookup_sorted(
            local_keys, keys[order], (replies[order] & _FRACTION_MASK) / _FRACTION_MASK
        )[inverse]
        log_frequencies_by_doc = np.split(
            log_frequencies,
            np.cumsum([len(shingles.different) for shingles in doc_shingles]),
        )
        vectors = [
            self._vector(doc_id, shingles, log_freqs)
            for doc_id, shingles, log_freqs in zip(
                doc_ids, doc_shingles, log_frequencies_by_doc
            )
        ]
        schema_fields = [
            *[
                ("doc_id", pa.int64()),
                ("total", pa.float64()),
                ("typicality", pa.float64()),
                ("size", pa.int64()),
            ],
            *[
                ("bands", pa.list_(pa.int64())),
                ("features", pa.binary()),
                ("weights", pa.binary()),
            ],
            *[("short_prefix", pa.int64()), ("long_prefix", pa.int64())],
        ]
        return pa.Table.from_pylist(
            [vector for vector in vectors if vector], pa.schema(schema_fields)
        )

    def _vector(
        self, doc_id: int, shingles: Shingles, log_frequencies: np.ndarray
    ) -> dict | None:
        config, is_shared, (_, hashes, counts) = (
            self.similarity,
            log_frequencies > 0,
            shingles,
        )

        def can_reach_threshold(weights: np.ndarray) -> bool:
            return weights[is_shared].sum() >= (config.threshold - 1e-6) * weights.sum()

        if not is_shared.any() or not can_reach_threshold(1 + np.log(counts)):
            return None
        log_frequencies_by_position = log_frequencies[
            np.searchsorted(hashes, shingles.in_order)
        ]
        log_group_size = (
            sliding_window_view(
                log_frequencies_by_position,
                min(config.passage_shingles, len(log_frequencies_by_position)),
            )
            .max(axis=1)
            .min()
        )
        idf = np.clip(1 - log_frequencies + log_group_size, 1e-6, 1)
        weights = (1 + np.log(counts)) * idf
        if not can_reach_threshold(weights):
            return None
        signature = weighted_minhash.compute_weighted_minhash(
            hashes, weights, config.bands * config.samples_per_band
        )
        # Each occurrence is a separate feature holding its marginal weight, so the minimum of two shingle weights
        # can be computed as a sum over shared features.
        rarest_first = np.flatnonzero(is_shared)[
            np.argsort(log_frequencies[is_shared], kind="stable")
        ]
        occurrence = ranges(np.ones(len(rarest_first), np.int64), counts[rarest_first])
        shingle_indices = np.repeat(rarest_first, counts[rarest_first])
        marginal_weights = idf[shingle_indices] * np.where(
            occurrence > 1, np.log(occurrence / np.maximum(occurrence - 1, 1)), 1
        )
        return {
            "doc_id": doc_id,
            "total": weights.sum(),
            "typicality": log_frequencies.mean(),
            "size": len(occurrence),
            "bands": weighted_minhash.compute_band_keys(signature, config.bands),
            "features": mix64(
                hashes[shingle_indices] + occurrence.astype(np.uint64)
            ).tobytes(),
            "weights": marginal_weights.astype(np.float32).tobytes(),
        } | compute_prefix_lengths(marginal_weights, weights.sum(), config.threshold)

    def _shingled(
        self, texts: pa.Table, messages: pa.Table
    ) -> tuple[list[int], list[Shingles]]:
        row_hashes = texts["name"].to_numpy()
        unique_indices = np.unique(row_hashes, return_index=True)[1]
        texts = texts.take(
            unique_indices[
                ~np.isin(
                    row_hashes[unique_indices], messages["skip"].drop_null().to_numpy()
                )
            ]
        )
        text_column = texts["text"].combine_chunks()
        shingle_size = self.similarity.words_per_shingle
        chunks = (
            weighted_minhash.extract_shingles(text_column[row_slice], shingle_size)
            for row_slice in iter_slices(text_column, 1 << 20)
        )
        doc_shingles = [shingles for chunk in chunks for shingles in chunk]
        return texts["doc_id"].to_pylist(), doc_shingles

    def _keys(self, doc_shingles: list[Shingles]) -> np.ndarray:
        hashes = np.concatenate(
            [np.zeros(0, np.uint64), *(shingles.different for shingles in doc_shingles)]
        )
        return (hashes >> _KEY_BITS) % np.uint64(
            self.shards
        ) << _KEY_BITS | hashes & _KEY_MASK


def _build_band_edges(vectors: DataFrame) -> DataFrame:
    """Link each document in a band bucket to the bucket's minimum id, which avoids generating all pairs."""
    bucket_members = materialize(
        vectors.select(col("doc_id").alias("a"), explode("bands").alias("band"))
    )
    bucket_min_ids = (
        bucket_members.groupBy("band")
        .agg(F.min("a").alias("b"), F.max("a").alias("greatest"))
        .where("b < greatest")
    )
    return lookup_join(
        bucket_members, materialize(bucket_min_ids.drop("greatest")), ["band"], "inner"
    ).select("a", "b")
