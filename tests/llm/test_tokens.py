import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from martsmith.llm import jobs, packing, token_counts, tokenizing
from martsmith.llm.transducer import Transducer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, to_row_multiset, sample_data

WORD_BPE = jobs.resolve_tokenizer_path("word_bpe_49k.json")
BYTE_BPE = jobs.resolve_tokenizer_path("byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    *"'stremvldSa .,!<|>\n\t1é́  \x85\x1cİΣ你",
    "the",
    "ing",
    "  ",
    "</w>",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map(
    "".join
) | st.text(max_size=30)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1, max_size=20)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def transducer() -> Transducer:
    return Transducer(Path(WORD_BPE).read_text())


@pytest.fixture(scope="module")
def encoder() -> tokenizing.CachingEncoder:
    return tokenizing.CachingEncoder(Path(BYTE_BPE).read_text())


@pytest.fixture(scope="module")
def word_bpe() -> Tokenizer:
    return Tokenizer.from_file(WORD_BPE)


def ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@HYPOTHESIS_SETTINGS
@given(texts=TEXT_LIST_STRATEGY, chunk_size=st.sampled_from([1, 3, 32]))
def test_token_counts_match_reference_tokenizer_for_any_chunk_size(
    transducer, word_bpe, texts, chunk_size
):
    assert token_counts.count_tokens(transducer, texts, chunk_size).tolist() == [
        len(ids(word_bpe, text)) for text in texts
    ]


def test_token_count_handles_edge_cases_long_texts_and_sample_data(spark, word_bpe):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 60_000),
        *(row.text for row in jobs.read(spark, sample_data("sf0.001")).collect()),
    ]
    count_col = token_counts.token_count(spark, col("text"), WORD_BPE)
    counts_df = with_conflicting_columns(documents(spark, texts)).select(
        "doc_id", count_col
    )
    assert dict(counts_df.collect()) == {
        doc_id: len(ids(word_bpe, text)) for doc_id, text in enumerate(texts)
    }
    assert documents(spark, []).select(count_col).collect() == []


@pytest.mark.parametrize("pattern", ["a", "=", "ha", "!?.", "0a"])
def test_long_repeated_pattern_is_counted_in_few_passes(
    transducer, word_bpe, monkeypatch, pattern
):
    texts = [f"the {pattern * 60_001} end", prose(1, 2000)]
    passes = []
    original_run = token_counts._run
    monkeypatch.setattr(
        token_counts, "_run", lambda *args: passes.append(1) or original_run(*args)
    )
    assert token_counts.count_tokens(transducer, texts).tolist() == [
        len(ids(word_bpe, text)) for text in texts
    ]
    assert len(passes) < 30


def test_transducer_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="compile"):
        Transducer(Path(BYTE_BPE).read_text())


@HYPOTHESIS_SETTINGS
@given(texts=TEXT_LIST_STRATEGY)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.by_word
    expected = [ids(encoder.tokenizer, text) for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_pieces_cover_each_document_and_sequences_have_no_gaps(
    spark, encoder, as_if_large
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 7 * seed) for seed in range(70)),
        " a" * 1023,
        " a" * 1024,
        prose(0, 9000),
    ]
    manifest_rows = jobs.build_packing_manifest(
        with_conflicting_columns(documents(spark, texts))
    ).collect()
    for doc_id, text in enumerate(texts):
        expected = np.array([*ids(encoder.tokenizer, text), 2], "<u4")
        pieces = sorted(
            (row for row in manifest_rows if row.doc_id == doc_id),
            key=lambda row: row.piece,
        )
        assert [row.length for row in pieces] == [(len(expected) - 1) % 1024 + 1] + [
            1024
        ] * (len(pieces) - 1)
        assert sum(row.length for row in pieces) == len(expected)
        assert all(
            zlib.crc32(expected[row.start : row.start + row.length]) == row.ids_crc32
            for row in pieces
        )
    sequence_lengths = Counter()
    for row in sorted(manifest_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) <= 1024
        and len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 1024) + 1
    )


def test_sequences_decode_to_original_documents(spark, encoder):
    texts = [prose(seed, 3 + seed) for seed in range(12)]
    pieces_df = tokenizing.tokenize_and_split(
        documents(spark, texts), BYTE_BPE, end_id=50256, capacity=128
    )
    decoded = {}
    for row in packing.sequences(packing.pack_sequences(pieces_df, 128)).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        decoded |= {
            doc_id: encoder.tokenizer.decode(part.tolist())
            for doc_id, part in zip(row.doc_ids, parts)
        }
    assert decoded == dict(enumerate(texts))


def reference_bin_packing(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bin_loads = []
    while large_lengths:
        bin_loads.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if length + bin_loads[-1] <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            bin_loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    return sorted(bin_loads)


@pytest.mark.parametrize("seed", range(30))
def test_histogram_plan_matches_reference_bin_packing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([6, 20, 60])
    lengths = rng.choices(
        rng.choices(range(1, capacity + 1), k=rng.randint(1, 25)), k=200
    )
    bin_loads = defaultdict(int)
    for slots in packing.plan_slots(Counter(lengths), capacity):
        for piece_index in range(slots.count):
            bin_loads[slots.first_sequence + piece_index // slots.each] += slots.length
    assert sorted(bin_loads.values()) == reference_bin_packing(
        lengths, capacity
    ) and set(bin_loads) == set(range(len(bin_loads)))


def test_packing_handles_duplicates_column_conflicts_empty_input_and_invalid_lengths(
    spark,
):
    pieces_df = make_df(
        spark,
        "doc_id long, length int, offset string, rank string, row int",
        [(None, 4, "a", "b", 1)] * 3,
    )
    assert to_row_multiset(packing.pack_sequences(pieces_df, 8)) == {
        (None, 4, "b", 1, *position): 1 for position in [(0, 0), (0, 4), (1, 0)]
    }
    assert jobs.build_packing_manifest(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no length"):
        packing.pack_sequences(make_df(spark, "length int", [(9,), (None,), (1,)]), 8)


def test_duplicate_pieces_are_packed_into_different_sequences(spark):
    pieces_df = spark.range(120).selectExpr("id DIV 3 AS doc_id", "10 AS length")
    assert set(
        to_row_multiset(
            packing.pack_sequences(pieces_df, 100).select("doc_id", "sequence_id")
        ).values()
    ) == {1}
