"""Test that routing messages through the shard grid gives the same results as direct routing."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from martsmith.llm import near_duplicates, parcels, repeats
from martsmith.llm.parcels import decode_messages, encode_messages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    reference_deduplicate_substrings,
)
from tests.llm.test_near_duplicates import reference_duplicate_clusters


@pytest.fixture(autouse=True)
def over_the_grid(monkeypatch):
    monkeypatch.setattr(parcels, "_MAX_DIRECT_SHARDS", 0)


@pytest.mark.parametrize(("shards", "grid_rows"), [(1, 1), (11, 4), (100, 10)])
def test_all_to_all_routing_delivers_one_batch_per_grid_row_to_each_shard(
    spark, shards, grid_rows
):
    def send_to_all_shards(
        shard_key: tuple[pa.Scalar, ...], table: pa.Table
    ) -> pa.Table:
        return encode_messages(
            1000 * shard_key[0].as_py() + np.arange(shards),
            np.arange(shards),
            shard_key[0].as_py(),
        )

    batches = parcels.route_messages(
        spark.range(shards).groupBy("id"), send_to_all_shards, shards
    ).toArrow()
    assert len(batches) == shards * grid_rows
    for destination in range(shards):
        records, senders = decode_messages(
            batches.filter(batches["address"].to_numpy() == destination), "<i8"
        )
        assert (
            sorted(senders) == list(range(shards))
            and records.tolist() == (1000 * senders + destination).tolist()
        )


def test_substring_deduplication_matches_brute_force(spark):
    base_text = prose(1, 400)
    texts = [
        *[base_text] * 30,
        *(apply_random_edits(base_text, seed, 8) for seed in range(5)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    results = (
        repeats.strip_duplicate_bytes(documents(spark, texts), shard_bytes=5000)
        .orderBy("doc_id")
        .collect()
    )
    assert [bytes(row.kept) for row in results] == reference_deduplicate_substrings(
        list(enumerate(texts)), 50
    )


def test_near_duplicate_clusters_match_brute_force(spark):
    texts = [
        apply_random_edits(prose(seed % 3, 200), seed, 1 + seed % 7)
        for seed in range(30)
    ]
    clusters_df = near_duplicates.cluster_near_duplicates(
        documents(spark, texts), shard_bytes=3000
    )
    assert dict(clusters_df.collect()) == reference_duplicate_clusters(texts)


def test_handles_shards_with_no_outgoing_messages(spark):
    distinct_docs_df = documents(spark, [letter * 50 for letter in "abc"])
    assert repeats.strip_duplicate_bytes(distinct_docs_df).select(
        F.sum(size("spans")), count("*")
    ).first() == (0, 3)
