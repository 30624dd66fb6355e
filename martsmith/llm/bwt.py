"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan (2014) and also computes the longest common prefix (LCP) array, as in Egidi and
Manzini (2017). It reads only the per-shard BWTs and never compares suffixes again.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from martsmith.llm.arrays import change_mask, sizes_to_offsets

# Symbols are byte values plus one, which fits because UTF-8 never uses 0xFF. Each string's terminator is treated as unique.
TERMINATOR = 0


class BwtResult(NamedTuple):
    """The BWT and suffix array: the preceding symbol and text position of each suffix, in sorted order."""

    symbols: np.ndarray
    places: np.ndarray


def compute_bwt(text: np.ndarray) -> BwtResult:
    """Compute the BWT of one shard, sorting its suffixes by prefix doubling."""
    size = len(text)
    is_terminator = text == TERMINATOR
    ranks = np.where(is_terminator, np.arange(size), text.astype(np.int64) + size)
    prefix_length = 1
    while True:
        keys = ranks * (size + 256)
        keys[:-prefix_length] += ranks[prefix_length:]
        suffix_array = np.argsort(keys)
        is_distinct = change_mask(keys[suffix_array])
        if is_distinct.all():
            return BwtResult(text[suffix_array - 1], suffix_array)
        ranks[suffix_array], prefix_length = np.cumsum(is_distinct), 2 * prefix_length


def merge(shards: Sequence[BwtResult], depth: int) -> tuple[BwtResult, np.ndarray]:
    """Merge shard BWTs as if their texts were concatenated, ordering suffixes by their first ``depth`` symbols.

    Also returns the LCP array, capped at ``depth``. Each pass is a stable counting sort of the BWT symbols that makes
    the interleave correct for one more symbol. The pass in which a block boundary first appears between two suffixes
    determines their LCP.
    """
    offsets = sizes_to_offsets([len(shard.symbols) for shard in shards])
    symbols = np.concatenate([shard.symbols for shard in shards])
    positions = np.concatenate(
        [shard.places + offset for shard, offset in zip(shards, offsets)]
    )
    lf_mapping = np.empty(len(symbols), np.intp)
    for shard, offset in zip(shards, offsets):
        lf_mapping[offset + np.argsort(shard.symbols, kind="stable")] = (
            offset + np.arange(len(shard.symbols))
        )
    terminators = lf_mapping[symbols == TERMINATOR]
    is_bucket_start = change_mask(np.sort(symbols))
    is_bucket_start[: len(terminators)] = True

    interleave = np.arange(len(symbols))
    block_ids = np.zeros(len(symbols), np.int32)
    lcp = np.zeros(len(symbols), np.min_scalar_type(depth))
    for _ in range(depth):
        sort_order = np.argsort(symbols.take(interleave), kind="stable")
        interleave = lf_mapping.take(interleave.take(sort_order))
        interleave[: len(terminators)] = terminators
        is_boundary = change_mask(block_ids.take(sort_order)) | is_bucket_start
        block_ids = np.cumsum(is_boundary, dtype=np.int32)
        lcp += ~is_boundary
    return BwtResult(symbols[interleave], positions[interleave]), lcp


def find_min_owners(
    text: np.ndarray, owner_ids: np.ndarray, length: int, num_shards: int = 4
) -> np.ndarray:
    """For each position, return the minimum owner ID over all occurrences of the ``length`` symbols starting there.

    Suffixes that share a prefix of that length form a contiguous interval of the merged BWT.
    """
    string_ends = np.flatnonzero(text == TERMINATOR) + 1
    shard_ends = [
        chunk[-1]
        for chunk in np.array_split(string_ends, min(num_shards, len(string_ends)))
    ]
    merged, lcp = merge(
        [compute_bwt(shard) for shard in np.split(text, shard_ends[:-1])], length
    )
    interval_starts = np.flatnonzero(lcp < length)
    interval_mins = np.minimum.reduceat(owner_ids[merged.places], interval_starts)
    min_owners = np.empty_like(owner_ids)
    min_owners[merged.places] = np.repeat(
        interval_mins, np.diff(interval_starts, append=len(text))
    )
    return min_owners
