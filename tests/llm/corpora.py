"""Synthetic test corpora. All words are generated from random syllables."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka lo mi nu ta re so vi".split(),
    "bb": "sch ung ber eit zw ör au ch".split(),
    "cc": "ñá qué ción bó lla ez rr í".split(),
}

# Edge cases: null, empty, whitespace only, no letters, wide and combining characters, and special strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "12 + 34 = 46 !",
    "x",
    "İstanbul ΟΔΟΣ Straße é    你好，世界 👩‍👩‍👧 \x00\x1f\x85 ½²",
    "it's we're they've I'm 'll 'l 'r 'v ''s 'S don't'",
    "a <|endoftext|> b<|startoftext|><|endoftext|>. <|ENDOFTEXT|>",
    "a" * 3001,
    "ab" * 700 + "\n\n\n" + " " * 300 + "!?" * 400,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row found left spans place copies size length offset rank score copy original shard text_hash".split()


def prose(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate sentences in which a few short words are frequent and the others rarely repeat."""
    rng = random.Random(f"{seed}{lang}")
    syllables = SYLLABLES[lang]
    words = (
        "".join(
            rng.choices(syllables, k=1 if rng.random() < 0.3 else rng.randint(3, 5))
        )
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list, **columns: list) -> DataFrame:
    """Build a DataFrame with one row per text, numbered from 0 unless ``doc_id`` is given."""
    columns = {"doc_id": range(len(texts)), "text": texts, **columns}
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [dict(zip(columns, values)) for values in zip(*columns.values())],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map('a', 1) AS tags",
    )


def reference_deduplicate_substrings(
    rows: list[tuple[int | None, str | None]], window_size: int
) -> list[bytes]:
    """Remove, by brute force, every byte window that also occurs in a document with a lower ID."""
    texts = [
        ((np.inf if doc_id is None else doc_id), (text or "").encode())
        for doc_id, text in rows
    ]
    min_id_by_window: dict[bytes, float] = {}
    for doc_id, text in sorted(texts):
        for start in range(len(text) - window_size + 1):
            min_id_by_window.setdefault(text[start : start + window_size], doc_id)
    deduplicated = []
    for doc_id, text in texts:
        keep_mask = np.ones(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if min_id_by_window[text[start : start + window_size]] < doc_id:
                keep_mask[start : start + window_size] = False
        deduplicated.append(np.frombuffer(text, np.uint8)[keep_mask].tobytes())
    return deduplicated
