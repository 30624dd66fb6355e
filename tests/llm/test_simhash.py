import random
import re
import string

import numpy as np
import pytest
import xxhash

from martsmith.llm import simhash
from martsmith.llm.gray_index import GrayIndex, _with_gray_rank
from martsmith.storage.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, to_row_multiset


def reference_fingerprint(text: str | None) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return to_signed_int64(bits)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_close_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    bits = np.array(fingerprints).view(np.uint64)
    return [
        (fingerprints[a], fingerprints[b])
        for a, b in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    ]


def groups(fingerprints: list[int], edges) -> dict[int, set[int]]:
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted([components[a], components[b]], key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def flip_random_bits(rng: random.Random, bits: int, count: int) -> int:
    return to_signed_int64(bits ^ sum(1 << bit for bit in rng.sample(range(64), count)))


def build_index(
    spark, fingerprints: list[int], max_distance: int, page_size: int
) -> GrayIndex:
    return GrayIndex.of(
        materialize(make_df(spark, "fingerprint long", list(zip(fingerprints)))),
        max_distance,
        page_size,
    )


def test_components_match_brute_force_on_duplicates_and_edge_cases(spark, as_if_large):
    near_duplicates = [
        apply_random_edits(prose(0, 400), seed, seed % 5) for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *[prose(1, 30)] * 40,
        prose(1, 30).upper(),
        prose(2, 70_000),
    ]
    texts += ["É é", "a b c", "A\tb\nc d"]
    rows = [
        *enumerate(texts),
        (3, prose(5, 9)),
        (3, prose(5, 9)),
        (None, near_duplicates[0]),
        (None, prose(6, 9)),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = groups(fingerprints, reference_close_pairs(fingerprints, 4))

    def get_min_doc_id(fingerprint: int) -> int | None:
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in components[fingerprint] and doc_id is not None
        ]
        return min(ids, default=None)

    docs_df = documents(
        spark, [text for _, text in rows], doc_id=[doc_id for doc_id, _ in rows]
    )
    actual = to_row_multiset(
        simhash.find_simhash_components(with_conflicting_columns(docs_df), page_size=8)
    )
    expected = [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert sorted(actual.elements(), key=repr) == sorted(expected, key=repr)
    assert max(map(len, components.values())) > 5


@pytest.mark.parametrize(
    ("max_distance", "page_size"), [(4, 7), (4, 5000), (0, 100), (1, 100), (9, 300)]
)
def test_index_components_match_all_pairs_comparison(spark, max_distance, page_size):
    rng = random.Random(max_distance)
    fingerprints = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(to_signed_int64(rng.getrandbits(64)) for _ in range(700)),
    ]
    fingerprints += [
        flip_random_bits(rng, fingerprint, max_distance + rng.randint(0, 1))
        for fingerprint in fingerprints
    ]
    fingerprints += [
        flip_random_bits(rng, fingerprints[9], rng.randint(2, 5)) for _ in range(700)
    ]
    for _ in range(200):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], max_distance))
    fingerprints = sorted(set(fingerprints))
    edges = (
        build_index(spark, fingerprints, max_distance, page_size)
        .spanning_links()
        .collect()
    )
    assert groups(fingerprints, edges) == groups(
        fingerprints, reference_close_pairs(fingerprints, max_distance)
    )


def test_edge_count_is_linear_for_a_clique(spark):
    fingerprints = [
        to_signed_int64(1 << a | 1 << b) for a in range(64) for b in range(a)
    ]
    assert build_index(spark, fingerprints, 4, 4096).spanning_links().count() < 5 * len(
        fingerprints
    )


def test_upper_index_levels_prune_candidate_page_pairs(spark):
    def measure_pairs_per_page(count: int) -> float:
        fingerprints_df = materialize(
            spark.range(count).selectExpr("xxhash64(id) AS fingerprint")
        )
        index = GrayIndex.of(fingerprints_df, 4, 16)
        return index.page_pairs().count() / index.levels[0].count()

    assert measure_pairs_per_page(2_000) < 4 and measure_pairs_per_page(32_000) < 4


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    ranked = (
        _with_gray_rank(spark.range(256).selectExpr("shiftleft(id, 56) AS bits"))
        .orderBy("gray_rank")
        .collect()
    )
    assert {
        ((a.bits ^ b.bits) % 2**64).bit_count() for a, b in zip(ranked, ranked[1:])
    } == {1}
