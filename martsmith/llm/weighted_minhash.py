"""Word shingling, consistent weighted sampling (Ioffe, 2010) and exact weighted Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martsmith.llm.arrays import (
    Words,
    hashes,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
)

_SHINGLE_BATCH_SIZE = 256
_FEATURE_BATCH_SIZE = 2048
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Shingles(NamedTuple):
    """A text's shingle hashes (``in_order``), its sorted distinct hashes (``different``) and their ``counts``."""

    in_order: np.ndarray
    different: np.ndarray
    counts: np.ndarray


def extract_shingles(texts: pa.Array, words_per_shingle: int) -> list[Shingles]:
    """Return the shingles of each lowercased text. A text shorter than the shingle size yields a single shingle."""
    words = Words.of(pc.utf8_lower(texts))
    # Pad each text so that a short one is covered by the single shingle starting at its first word.
    padding = words_per_shingle - 1
    word_hashes = np.zeros(len(words.ids) + padding * (len(texts) + 1), np.uint64)
    word_hashes[np.arange(len(words.ids)) + padding * words.texts] = hashes(
        words.vocabulary
    )[words.ids]
    shingles = np.zeros(len(word_hashes) - padding, np.uint64)
    for offset in range(words_per_shingle):
        shingles = (
            shingles * _GOLDEN_RATIO_64 + word_hashes[offset : offset + len(shingles)]
        )
    shingles = mix64(shingles)
    sizes = np.where(words.counts > 0, np.maximum(words.counts - padding, 1), 0)
    starts = sizes_to_offsets(words.counts + padding)
    shingles_by_text = (
        shingles[start : start + size] for start, size in zip(starts, sizes)
    )
    return [
        Shingles(text_shingles, *np.unique(text_shingles, return_counts=True))
        for text_shingles in shingles_by_text
    ]


def compute_weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a signature of ``num_hashes`` hashes, each with collision probability equal to the weighted Jaccard."""
    seeds = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64) * _GOLDEN_RATIO_64)[
        :, None
    ]
    lanes = np.arange(num_hashes)
    min_scores = np.full(num_hashes, np.inf, np.float32)
    signature = np.zeros(num_hashes, np.uint64)
    log_weights = np.log(weights).astype(np.float32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        bits = mix64(shingles[batch] ^ seeds)
        uniform = (bits.view(np.uint16) + np.float32(0.5)) * np.float32(2**-16)
        gamma_r = -np.log(uniform[:, 0::4] * uniform[:, 1::4])
        gamma_c = -np.log(uniform[:, 2::4] * uniform[:, 3::4])
        beta = (bits * _GOLDEN_RATIO_64).view(np.uint16)[:, 3::4] * np.float32(2**-16)
        level = np.floor(log_weights[batch] / gamma_r + beta)
        log_score = np.log(gamma_c) - gamma_r * (level - beta + 1)
        best = log_score.argmin(axis=1)
        is_new_min = log_score[lanes, best] < min_scores
        min_scores[is_new_min] = log_score[lanes, best][is_new_min]
        signature[is_new_min] = (
            bits[lanes, best] + level[lanes, best].astype(np.int64).view(np.uint64)
        )[is_new_min]
    return signature


def compute_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    return mix64(mix64(signature).reshape(num_bands, -1).sum(axis=1)).view(np.int64)


def compute_pairwise_jaccard(
    features: np.ndarray, weights: np.ndarray, offsets: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the weighted Jaccard similarity matrix of the sets delimited by ``offsets``.

    For any two sets, one must have weights less than or equal to the other's on all of their shared features.
    """
    _, feature_ids, doc_freqs = np.unique(
        features, return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero(doc_freqs[feature_ids] > 1)
    shared = shared[np.argsort(feature_ids[shared])]
    row_ids = offsets_to_segment_ids(offsets)[shared]
    feature_ids = (np.cumsum(doc_freqs > 1) - 1)[feature_ids[shared]]
    weights = weights[shared]
    overlap = np.zeros((len(totals), len(totals)))
    num_shared_features = int((doc_freqs > 1).sum())
    for start in range(0, num_shared_features, _FEATURE_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(feature_ids, [start, start + _FEATURE_BATCH_SIZE])
        )
        dense = np.zeros(
            (len(totals), min(_FEATURE_BATCH_SIZE, num_shared_features - start))
        )
        dense[row_ids[batch], feature_ids[batch] - start] = weights[batch]
        overlap += dense @ np.sign(dense).T
    overlap = np.minimum(overlap, overlap.T)
    return overlap / (totals[:, None] + totals - overlap)


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest row index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        np.minimum.at(min_labels, labels, min_labels.copy())
        if (min_labels[min_labels] == labels).all():
            return labels
        labels = min_labels[min_labels]
