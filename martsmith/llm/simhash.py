"""Find connected components of near-duplicate documents by the SimHash of their word shingles (Charikar, 2002)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martsmith.llm.frames import make_text_udf, repartition_if_small, sanitize_text
from martsmith.llm.gray_index import GrayIndex
from martsmith.operators.graphs import connected_components
from martsmith.operators.skew import lookup_join
from martsmith.storage.scratch import materialize

_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Documents match if their 64-bit fingerprints are within Hamming distance ``max_distance``."""

    words_per_shingle: int = 4
    max_distance: int = 4
    seed: int = 42


def fingerprint(text: Column, settings: SimHash = SimHash()) -> Column:
    """Return the text's SimHash: the bits set in more than half of its shingles' XXH64 hashes, including repeats.

    Only A to Z are lower-cased, and a shingle is its words joined by single spaces. A text shorter than a shingle is
    treated as one shingle. A null text, or one without words, has the fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        fingerprints = [
            _compute_fingerprint(data, settings)
            for data in texts.cast(pa.large_binary()).to_pylist()
        ]
        return {"bits": np.frombuffer(b"".join(fingerprints), "<i8")}

    return make_text_udf(fingerprint_batch, "bits long")(sanitize_text(text))["bits"]


def find_simhash_components(
    documents: DataFrame, settings: SimHash = SimHash(), page_size: int = 1 << 14
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row, labelling each component with its minimum ``doc_id``.

    Texts are hashed in full, and fingerprints are deduplicated before indexing. Texts without words are matched like
    any other. Rows with the same ``doc_id`` are treated independently. A row with a null id still connects other rows
    and takes its component's minimum id, or null if there is none. Empty input returns no rows.
    """
    fingerprint_col = fingerprint(col("text"), settings).alias("fingerprint")
    doc_fingerprints = materialize(
        repartition_if_small(documents).select(
            col("doc_id").cast("long").alias("doc_id"), fingerprint_col
        )
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    edges = GrayIndex.of(
        distinct_fingerprints.select("fingerprint"), settings.max_distance, page_size
    ).spanning_links()
    components = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(distinct_fingerprints.join(components, "fingerprint", "left"))
    min_doc_ids = (
        members.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    labelled_members = lookup_join(
        members.dropna(subset="component"),
        materialize(min_doc_ids),
        ["component"],
        "inner",
    )
    singletons = members.where("component IS NULL").select("fingerprint", "first_id")
    component_lookup = materialize(
        labelled_members.select("fingerprint", "component_id").union(singletons)
    )
    return lookup_join(
        doc_fingerprints, component_lookup, ["fingerprint"], "inner"
    ).select("doc_id", "fingerprint", "component_id")


def _compute_fingerprint(text: bytes, settings: SimHash) -> bytes:
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return bytes(8)
    word_ends = np.flatnonzero(np.frombuffer(normalized + b" ", np.uint8) == ord(" "))
    ends = word_ends[min(settings.words_per_shingle, len(word_ends)) - 1 :]
    starts = np.append(0, word_ends[: len(ends) - 1] + 1)
    bit_counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    seed = settings.seed
    for batch_start in range(0, len(ends), _SHINGLES_PER_BATCH):
        bounds = (
            offsets[batch_start : batch_start + _SHINGLES_PER_BATCH].tolist()
            for offsets in (starts, ends)
        )
        hashes = np.array(
            [digest(normalized[start:end], seed) for start, end in zip(*bounds)], "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(ends)).tobytes()
