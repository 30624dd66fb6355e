import hashlib
import os
import random

import numpy as np
import pytest

from martsmith.llm import bwt, jobs, repeats
from martsmith.llm.arrays import sizes_to_offsets, ranges
from martsmith.llm.fragments import Fragmenter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    reference_deduplicate_substrings,
)
from tests.support import to_row_multiset, sample_data


@pytest.mark.parametrize("seed", range(10))
def test_merged_bwt_matches_naive_suffix_sort(seed):
    rng = random.Random(seed)
    shards = [
        b"".join(
            bytes([*rng.choices([1, 2], k=rng.randint(1, 12)), 0]) for _ in range(6)
        )
        for _ in range(3)
    ]
    text = b"".join(shards)
    merged, lcp = bwt.merge(
        [bwt.compute_bwt(np.frombuffer(shard, np.uint8)) for shard in shards], depth=14
    )
    suffixes = sorted((text[pos:].partition(b"\0")[0], pos) for pos in range(len(text)))
    assert merged.places.tolist() == [pos for _, pos in suffixes]
    assert merged.symbols.tolist() == [text[pos - 1] for _, pos in suffixes]
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix([a, b]))
        for (a, _), (b, _) in zip(suffixes, suffixes[1:])
    ]


@pytest.mark.parametrize("length", [8, 13, 50])
def test_each_window_is_in_exactly_one_fragment_and_equal_windows_share_an_anchor(
    length,
):
    texts = [
        text.encode()
        for text in [
            "",
            "short",
            prose(1, 6000),
            "a" * 200,
            "",
            prose(1, 6000)[777:],
            "z" * length,
        ]
    ]
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    fragments = Fragmenter(length).cut(np.frombuffer(data, np.uint8), offsets)
    starts = ranges(fragments.starts, fragments.windows).tolist()
    assert starts == [
        start
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for start in range(doc_start, doc_end - length + 1)
    ]
    window_anchors = set(
        zip(
            (data[start : start + length] for start in starts),
            fragments.anchors.repeat(fragments.windows),
        )
    )
    assert (
        len(window_anchors) == len(dict(window_anchors))
        and fragments.windows.max() <= Fragmenter(length).max_windows
    )


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 3000, "max_fragments": 3}])
def test_deduplicated_bytes_match_brute_force(spark, limits):
    base_text = prose(1, 400, "cc")
    passage = prose(2, 60)
    phrase = prose(3, 30)[:55]
    texts = [
        base_text,
        base_text,
        *(apply_random_edits(base_text, seed, 8) for seed in range(5)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [passage[:49], passage[:50]]
    texts += [f"{prose(seed, 9)} {passage} {passage}" for seed in range(4)]
    texts += [
        f"{prose(seed, 5)}{phrase[seed % 7 : 55 - seed % 5]}{prose(-seed, 5)}"
        for seed in range(40)
    ]
    doc_ids = random.Random(0).sample(range(-20, 200), len(texts))
    rows = [
        *zip(doc_ids, texts),
        (doc_ids[0], base_text),
        (doc_ids[0], passage),
        (None, base_text),
        (None, phrase * 2),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [text for _, text in rows], doc_id=[doc_id for doc_id, _ in rows]
        )
    )
    results = repeats.strip_duplicate_bytes(docs_df, **limits).collect()
    expected = zip(
        (doc_id for doc_id, _ in rows), reference_deduplicate_substrings(rows, 50)
    )
    assert sorted(
        ((row.doc_id, bytes(row.kept)) for row in results), key=repr
    ) == sorted(expected, key=repr)
    assert all(
        a.end < b.start for row in results for a, b in zip(row.spans, row.spans[1:])
    )


def test_sample_data_digests_match_brute_force(spark):
    rows = [
        tuple(row)
        for row in jobs.read(spark, sample_data("sf0.001"))
        .select("doc_id", "text")
        .collect()
    ]
    results_df = jobs.repeated_passages(spark, sample_data("sf0.001")).select(
        "doc_id", "n_removed", "kept_sha256"
    )
    assert to_row_multiset(results_df) == {
        (
            doc_id,
            len(text.encode()) - len(deduplicated),
            hashlib.sha256(deduplicated).hexdigest(),
        ): 1
        for (doc_id, text), deduplicated in zip(
            rows, reference_deduplicate_substrings(rows, 50)
        )
    }


def test_deduplication_preserves_utf8_boundaries_and_columns_and_drops_emptied_rows(
    spark,
):
    passage = prose(4, 30)
    docs_df = with_conflicting_columns(
        documents(
            spark, [f"{passage}é one", f"two {passage}è three", passage, None, ""]
        )
    )
    deduplicated_df = repeats.deduplicate_substrings(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        0: f"{passage}é one",
        1: "two  three",
        3: None,
        4: "",
    }
