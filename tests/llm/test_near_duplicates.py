import itertools
import math
from collections import Counter

import numpy as np
import pytest

from martsmith.llm import near_duplicates, verification, weighted_minhash
from martsmith.llm.arrays import mix64
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import to_row_multiset


def reference_duplicate_clusters(texts: list[str]) -> dict[int, int]:
    words_by_text = {text: text.lower().split() for text in texts}
    shingles_by_text = {
        text: [tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))]
        for text, words in words_by_text.items()
    }
    doc_freq = Counter(
        shingle for shingles in shingles_by_text.values() for shingle in set(shingles)
    )

    def compute_tfidf_weights(shingles: list[tuple]) -> dict[tuple, float]:
        frequencies = [doc_freq[shingle] for shingle in shingles]
        est_cluster_size = min(
            max(frequencies[start : start + 50])
            for start in range(max(len(frequencies) - 49, 1))
        )
        idf = {
            shingle: math.log(
                len(words_by_text) / max(doc_freq[shingle] / est_cluster_size, 1)
            )
            for shingle in shingles
        }
        return {
            shingle: (1 + math.log(n)) * idf[shingle]
            for shingle, n in Counter(shingles).items()
        }

    weights = [compute_tfidf_weights(shingles_by_text[text]) for text in texts]
    labels = list(range(len(texts)))
    for (a, weights_a), (b, weights_b) in itertools.combinations(enumerate(weights), 2):
        overlap = sum(
            min(weights_a[shingle], weights_b[shingle])
            for shingle in weights_a.keys() & weights_b.keys()
        )
        if overlap >= 0.8 * (
            sum(weights_a.values()) + sum(weights_b.values()) - overlap
        ):
            labels = [
                min(labels[a], labels[b]) if label in (labels[a], labels[b]) else label
                for label in labels
            ]
    return dict(enumerate(labels))


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    shingles = mix64(np.arange(700, dtype=np.uint64))
    weights_a = rng.uniform(0.2, 3, 700)
    weights_b = weights_a * rng.uniform(0.5, 1.5, 700)
    collisions = weighted_minhash.compute_weighted_minhash(
        shingles, weights_a, 4000
    ) == weighted_minhash.compute_weighted_minhash(
        shingles[100:], weights_b[100:], 4000
    )
    weights_b[:100] = 0
    assert collisions.mean() == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.025,
    )


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 20_000, "block_rows": 6}])
def test_clusters_match_brute_force_even_when_split_into_blocks(spark, limits):
    base_text = prose(1, 200)
    chain = [prose(2, 200)]
    passage = prose(3, 60)
    for seed in range(12):
        chain.append(apply_random_edits(chain[-1], seed, 3))
    texts = [
        *(apply_random_edits(base_text, seed, 1 + seed % 6) for seed in range(40)),
        *chain[::-1],
        base_text,
        base_text,
        base_text.upper(),
    ]
    texts += [f"{prose(seed, 50)} {passage}" for seed in range(10, 30)]
    texts += [
        f"{passage} {passage}",
        f"{passage} {passage} {passage}",
        "one two",
        "One  two",
        "one three",
    ]
    clusters_df = near_duplicates.cluster_near_duplicates(
        documents(spark, texts), **limits
    )
    expected = reference_duplicate_clusters(texts)
    assert (
        dict(clusters_df.collect()) == expected
        and len({expected[doc_id] for doc_id in range(40, 53)}) == 1
    )


def test_near_duplicates_dominating_the_corpus_form_one_cluster(spark):
    base_text = prose(1, 400)
    texts = [
        base_text,
        *(apply_random_edits(base_text, seed, 3) for seed in range(1000)),
        prose(2, 30_000),
    ]
    clusters_df = near_duplicates.cluster_near_duplicates(
        documents(spark, texts), block_rows=50
    )
    assert to_row_multiset(clusters_df.select("class_id")) == {(0,): 1001, (1001,): 1}


def make_two_near_duplicate_clusters(cluster_size: int) -> list[str]:
    """Return two clusters of texts with a common prefix, so they share LSH bands but miss the similarity threshold."""
    prefix = prose(1, 230)
    base_texts = [f"{prefix} {prose(seed, 70)}" for seed in (2, 3)]
    return [
        apply_random_edits(base_texts[seed // cluster_size], seed, 1)
        for seed in range(2 * cluster_size)
    ]


@pytest.fixture
def verified(monkeypatch) -> list[int]:
    """Record the input row count of each verification pass."""
    original_links = verification.SimilarityVerifier._links
    row_counts = []

    def count_and_verify(verifier, tiles_df):
        row_counts.append(tiles_df.count())
        return original_links(verifier, tiles_df)

    monkeypatch.setattr(verification.SimilarityVerifier, "_links", count_and_verify)
    return row_counts


def test_pages_sharing_only_a_template_are_not_clustered(spark):
    texts = [f"{prose(0, 900)} {prose(seed, 70)}" for seed in range(1, 201)]
    assert (
        near_duplicates.cluster_near_duplicates(documents(spark, texts))
        .where("doc_id <> class_id")
        .isEmpty()
    )


def test_verification_cost_is_linear_for_recrawled_templated_pages(spark, verified):
    num_pages, template = 1000, prose(0, 400)
    texts = [
        f"{template} {prose(1 + doc_id // 2, 70)} fetched{doc_id}"
        for doc_id in range(2 * num_pages)
    ]
    clusters_df = near_duplicates.cluster_near_duplicates(
        documents(spark, texts), block_rows=20
    )
    assert dict(clusters_df.collect()) == {
        doc_id: doc_id - doc_id % 2 for doc_id in range(2 * num_pages)
    }
    assert len(verified) > 1 and sum(verified) < 4 * len(texts)


def test_lower_threshold_finds_duplicates_with_five_percent_of_words_edited(spark):
    base_texts = [prose(seed, 200) for seed in range(40)]
    texts = [
        *base_texts,
        *(apply_random_edits(text, seed, 10) for seed, text in enumerate(base_texts)),
    ]
    relaxed_config = near_duplicates.SimilarityConfig(
        threshold=0.55, bands=40, samples_per_band=3
    )
    clusters_df = near_duplicates.cluster_near_duplicates(
        documents(spark, texts), relaxed_config
    )
    assert dict(clusters_df.collect()) == {doc_id: doc_id % 40 for doc_id in range(80)}


def test_verification_cost_is_linear_for_two_clusters_sharing_bands(spark, verified):
    clusters_df = near_duplicates.cluster_near_duplicates(
        documents(spark, make_two_near_duplicate_clusters(300)), block_rows=20
    )
    assert to_row_multiset(clusters_df.select("class_id")) == {(0,): 300, (300,): 300}
    assert len(verified) > 1 and sum(verified) < 2 * 600


def test_merges_clusters_connected_by_a_transitive_chain(spark):
    texts = make_two_near_duplicate_clusters(25)
    words_a = texts[0].split()
    words_b = texts[-1].split()
    texts += [
        " ".join(words_a[:split_at] + words_b[split_at:])
        for split_at in (285, 270, 255, 240)
    ]
    texts += [apply_random_edits(texts[1], seed, 9) for seed in range(8)]
    clusters_df = near_duplicates.cluster_near_duplicates(
        documents(spark, texts), block_rows=4
    )
    expected = reference_duplicate_clusters(texts)
    assert (
        dict(clusters_df.collect()) == expected
        and expected[49] == 0
        and len(set(expected.values())) > 1
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    base_text = prose(1, 300)
    other_text = prose(2, 300)
    texts = [
        base_text,
        base_text,
        apply_random_edits(base_text, 1, 2),
        other_text,
        None,
        "",
        " ",
        base_text,
        None,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_id=[3, 3, 1, 4, 5, 6, 7, None, None])
    )
    deduplicated_df = near_duplicates.keep_one_per_class(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_row_multiset(deduplicated_df.select("doc_id")) == {
        (1,): 1,
        (4,): 1,
        (5,): 1,
        (7,): 1,
        (None,): 2,
    }
