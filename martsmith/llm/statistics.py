"""Exact character, word and repetition counts over full texts, used by the quality operators."""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from martsmith.llm.arrays import (
    Words,
    flatten_to_bytes,
    row_histograms,
    offsets_to_segment_ids,
)

# ASCII characters not listed here are classified as "other", and all non-ASCII characters as "wide".
_CHARS_BY_CLASS = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t\v\f\r",
    "newline": "\n",
    "stop": ".,;:",
    "exclamation": "!?",
    "symbol": "#*$%&|<>",
}
CHAR_CLASSES = [*_CHARS_BY_CLASS, "other", "wide"]


def _classify_byte(byte: int) -> int:
    """Return the character class index of a UTF-8 byte, or ``len(CHAR_CLASSES)`` for a continuation byte."""
    if byte >= 0x80:
        return CHAR_CLASSES.index("wide") if byte >= 0xC0 else len(CHAR_CLASSES)
    return CHAR_CLASSES.index(
        next(
            (name for name, chars in _CHARS_BY_CLASS.items() if chr(byte) in chars),
            "other",
        )
    )


_BYTE_TO_CLASS = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


class TextCounts(NamedTuple):
    words: Words
    characters: np.ndarray
    n_lines: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextCounts":
        words = Words.of(texts)
        data, offsets = flatten_to_bytes(texts)
        char_counts = row_histograms(
            offsets_to_segment_ids(offsets),
            _BYTE_TO_CLASS[data],
            (len(texts), len(CHAR_CLASSES) + 1),
        )[:, :-1]
        line_counts = np.array(
            [_count_lines(text) for text in texts.cast(pa.large_binary()).to_pylist()]
        ).reshape(-1, 2)
        return cls(
            words,
            char_counts,
            line_counts[:, 0],
            line_counts[:, 1],
            _count_repeated_words(words),
        )

    def of_class(self, name: str) -> np.ndarray:
        return self.characters[:, CHAR_CLASSES.index(name)]

    @property
    def word_chars(self) -> np.ndarray:
        return (
            self.characters.sum(axis=1)
            - self.of_class("space")
            - self.of_class("newline")
        )


def _count_lines(text: bytes) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    starts = np.flatnonzero(words.texts[:-2] == words.texts[2:])
    vocab_size = len(words.vocabulary)
    ngram_ids = words.texts[starts] * vocab_size + words.ids[starts]
    ngram_ids = pd.factorize(ngram_ids * vocab_size + words.ids[starts + 1])[0]
    ngram_ids = pd.factorize(ngram_ids * vocab_size + words.ids[starts + 2])[0]
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(3):
        is_repeated[repeated_starts + offset] = True
    return np.bincount(words.texts[is_repeated], minlength=len(words.counts))
