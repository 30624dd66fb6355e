"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from martsmith.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    ranges,
    iter_slices,
)
from martsmith.llm.frames import cache_per_worker, repartition_if_small, sanitize_text

# A worker clears its word cache once it exceeds this many bytes. Token ids are unaffected.
_MAX_CACHE_BYTES = 48 << 20
_SLICE_BYTES = 6 << 20
_WORDS_PER_CALL = 256
_PUNCTUATION = b".,;:!?"
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents into ``(doc_id, piece, start, length, ids)`` rows, with ids packed as little-endian uint32.

    Each text is encoded in full, without adding special tokens, and terminated with ``end_id``. A document longer than
    ``capacity`` is split into pieces of that size, with any remainder in the first piece. A null or empty text yields
    only ``end_id``, and duplicate rows each get their own pieces.
    """
    get_encoder = cache_per_worker(
        documents.sparkSession,
        CachingEncoder,
        Path(tokenizer_file).read_text(encoding="utf-8"),
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = get_encoder().encode(batch["text"][row_slice])
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield _build_piece_batch(
                    batch["doc_id"][row_slice],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = repartition_if_small(
        documents.select(
            documents["doc_id"].cast("long").alias("doc_id"),
            sanitize_text().alias("text"),
        )
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class CachingEncoder:
    """Encoder that matches the library's token ids but caches them by word, tokenizing only cache misses.

    Caching requires the byte-level split pattern, which guarantees that no token spans the word boundaries used here.
    Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        spec = json.loads(tokenizer_json)
        self.by_word = _supports_word_splitting(spec)
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self.tokenizer.get_vocab().items():
            self.token_bytes[token_id] = len(token)
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's start offset, with the total length as the last offset."""
        if not self.by_word:
            ids = self._ask(texts.to_pylist())
            return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        if self.words.nbytes + self.ids.nbytes > _MAX_CACHE_BYTES:
            self.forget()
        data, offsets = flatten_to_bytes(texts)
        word_offsets = _word_offsets(data, offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy().astype(np.int64)[
                np.searchsorted(word_offsets, offsets)
            ],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(uncached_words)
        )
        self.words = pa.concat_arrays([self.words, uncached_words])
        self.ids = pa.concat_arrays([self.ids, self._ask_about_words(uncached_words)])
        return self.ids.take(cache_indices)

    def _ask(self, texts: list[str]) -> pa.Array:
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _ask_about_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words, concatenating simple space-prefixed ones to save calls, as no token can span two of them."""
        is_batchable = np.asarray(
            pc.match_substring_regex(words.cast(pa.string()), r"^ [\pL\pN[:punct:]]+$")
        )
        data, offsets = flatten_to_bytes(words.filter(is_batchable))
        batches = to_binary_array(
            data, np.append(offsets[:-1:_WORDS_PER_CALL], offsets[-1])
        ).cast(pa.string())
        ids = self._ask(batches.to_pylist()).flatten()
        token_offsets = np.searchsorted(
            sizes_to_offsets(self.token_bytes[ids.to_numpy()]), offsets
        )
        batched_ids = pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)
        all_ids = pa.concat_arrays(
            [
                batched_ids,
                self._ask(words.filter(~is_batchable).cast(pa.string()).to_pylist()),
            ]
        )
        return all_ids.take(np.argsort(np.argsort(~is_batchable, kind="stable")))


def _supports_word_splitting(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    preserves_added_tokens = all(
        token["content"].isascii()
        and not set(token["content"].encode()) & set(b" \n" + _PUNCTUATION)
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in spec["added_tokens"]
    )
    return (
        spec["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and model["type"] == "BPE"
        and not (
            model["dropout"]
            or model["end_of_word_suffix"]
            or model["continuing_subword_prefix"]
        )
        and preserves_added_tokens
    )


def _word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find word boundaries: between texts, before a whitespace run, and between an ASCII letter and punctuation."""
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary[1:-1] = ((next_bytes == 0x20) | (next_bytes == 0x0A)) & (
        prev_bytes > 0x20
    )
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (prev_bytes >= 0x80))
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 1], _MULTIBYTE_SPACE_BYTES)] + 1
    ] = False
    after_letter = np.flatnonzero(
        (next_bytes < 0x40)
        & (next_bytes > 0x20)
        & ((prev_bytes | 0x20) - np.uint8(ord("a")) < 26)
    )
    is_boundary[
        after_letter[np.isin(next_bytes[after_letter], list(_PUNCTUATION))] + 1
    ] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": to_binary_array(ids.astype("<u4"), sizes_to_offsets(ends - starts)),
        }
    )
