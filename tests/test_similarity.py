"""Test fuzzy text matching and pair co-occurrence against brute-force pairwise comparison."""

import itertools
import random
import re
import string
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from martsmith.identity.households import find_near_duplicate_addresses
from martsmith.operators import cooccurrence, similarity
from martsmith.operators.similarity import find_similar_text_pairs
from tests.support import make_df, to_row_multiset, sample_data


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        index = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
        text = (
            text[:index]
            + rng.choice(["", "a", "é", "😀"])
            + text[index + rng.randrange(2) :]
        )
    return text


def test_finds_similar_text_pairs_in_small_and_large_blocks(spark, as_if_large):
    rng = random.Random(5)
    # Cover lengths on both sides of the threshold where the signature type changes.
    originals = [
        "".join(rng.choices("abé😀", k=size))
        for size in (0, 1, 3, 12, 30, 31, 32, 33, 34, 35, 36, 90)
    ]
    rows = [("crowded", add_typos(rng, text)) for text in originals for _ in range(14)]
    rows += [
        (f"small{len(text)}", add_typos(rng, text))
        for text in originals
        for _ in range(5)
    ]

    expected = {}
    for (block_a, a), (block_b, b) in itertools.combinations(
        sorted(set(rows), key=lambda row: (len(row[1]), row[1])), 2
    ):
        if (
            block_a == block_b
            and len(b) - len(a) <= 2
            and (distance := edit_distance(a, b)) <= 2
        ):
            expected[block_a, a, b, distance] = 1
    assert (
        to_row_multiset(
            find_similar_text_pairs(
                make_df(spark, "block string, road string", rows), ["block"], "road"
            )
        )
        == expected
    )


def test_long_streets_with_shared_prefix_generate_few_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(1)
    candidate_dfs = []
    find_candidates = similarity._meetings
    prefix = "1 the very long avenue of the first of may at "
    streets = [
        prefix + "".join(rng.choices(string.ascii_lowercase, k=16))
        for _ in range(20_000)
    ]
    typos = [street[:20] + street[21:-3] + "#" + street[-2:] for street in streets[:50]]
    monkeypatch.setattr(
        similarity,
        "_meetings",
        lambda *args: candidate_dfs.append(find_candidates(*args)) or candidate_dfs[0],
    )
    roads_df = make_df(
        spark, "block int, road string", [(0, road) for road in streets + typos]
    )
    pairs_df = find_similar_text_pairs(roads_df, ["block"], "road")
    assert to_row_multiset(pairs_df) == {
        (0, typo, street, 2): 1 for typo, street in zip(typos, streets)
    }
    assert candidate_dfs[0].count() < len(streets)


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_near_duplicate_addresses(spark, odd_data, data):
    data_dir = odd_data if data == "odd" else sample_data("sf0.01")
    documents_by_block = defaultdict(list)
    for document in pq.read_table(f"{data_dir}/address_docs.parquet").to_pylist():
        address = document["address"] or {}
        street = re.sub(
            "[A-Z]",
            lambda match: match[0].lower(),
            (address.get("street") or "").strip(" "),
        )
        if address.get("postcode") is not None and (
            house_number := re.match("[0-9]+", street)
        ):
            documents_by_block[address["postcode"], house_number[0]].append(
                (document["_id"], document["consumer_id"], street)
            )

    expected = {
        (
            id_a,
            id_b,
            edit_distance(a, b),
            consumer_a is not None and consumer_a == consumer_b,
        ): 1
        for documents in documents_by_block.values()
        for (id_a, consumer_a, a), (id_b, consumer_b, b) in itertools.combinations(
            sorted(documents), 2
        )
        if abs(len(a) - len(b)) <= 2 and edit_distance(a, b) in (1, 2)
    }
    assert (
        expected
        and to_row_multiset(find_near_duplicate_addresses(spark, data_dir)) == expected
    )


def test_finds_cooccurring_pairs_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "_TILE_WIDTH", 4)
    rng = random.Random(2)
    groups = {
        group_id: rng.sample(range(40), size)
        for group_id, size in enumerate([40, 25, 25, 9, 9, 3, 2, 2, 1])
    }
    groups_by_item = {
        item: {group_id for group_id, items in groups.items() if item in items}
        for item in range(40)
    }
    expected = {
        (
            a,
            b,
            len(groups_by_item[a] & groups_by_item[b]),
            len(groups_by_item[a]),
            len(groups_by_item[b]),
        ): 1
        for a, b in itertools.combinations(range(40), 2)
        if len(groups_by_item[a] & groups_by_item[b]) > 1
    }
    memberships_df = make_df(
        spark,
        "grp int, item int",
        [(n, item) for n, items in groups.items() for item in items],
    )
    assert (
        to_row_multiset(cooccurrence.find_cooccurring_pairs(memberships_df)) == expected
    )


def test_single_large_group_does_not_cause_pair_explosion(spark):
    """Enumerating all pairs of the 200,000 items in group 0 would produce 20 billion rows."""
    large_group_df = spark.range(200_000).selectExpr("0L AS grp", "id AS item")
    small_groups_df = spark.range(200_000).selectExpr(
        "1 + id div 2 AS grp", "id AS item"
    )
    assert (
        cooccurrence.find_cooccurring_pairs(large_group_df.union(small_groups_df))
        .where("shared = 2")
        .count()
        == 100_000
    )
