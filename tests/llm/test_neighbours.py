import numpy as np
import pytest

from martsmith.llm import jobs, neighbours
from tests.support import make_df, sample_data

VECTOR_SCHEMA = (
    "vec_id long, embedding array<double>, score string, rank int, dimensions int"
)


def compute_recall(
    results: list, ids: np.ndarray, vectors: np.ndarray, query_stride: int
) -> float:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(ids))
    index_by_id = {vec_id: row for row, vec_id in enumerate(ids)}
    assert all(
        row.score
        == pytest.approx(
            cosines[index_by_id[row.query_id], index_by_id[row.vec_id]], abs=1e-12
        )
        for row in results
    )
    query_indices = np.flatnonzero(ids % query_stride == 0)
    ground_truth = {
        (ids[row], ids[neighbour])
        for row in query_indices
        for neighbour in np.argsort(-cosines[row])[:5]
    }
    assert len(results) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_recall_on_sample_data(spark):
    rows = jobs.read(spark, sample_data("sf0.1"), "embeddings").collect()
    results = jobs.similar_embeddings(spark, sample_data("sf0.1")).collect()
    assert (
        compute_recall(
            results,
            np.array([row.vec_id for row in rows]),
            np.array([row.embedding for row in rows]),
            50,
        )
        >= 0.95
    )


def test_recall_over_many_blocks_of_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.standard_normal((30, 24)).repeat(50, axis=0)
        + rng.standard_normal((1500, 24)) * 0.4
    )
    vectors_df = make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    results = neighbours.find_nearest_neighbours(
        vectors_df.where("vec_id % 3 = 0"), vectors_df, 5, block_rows=300
    ).collect()
    assert compute_recall(results, np.arange(1500), vectors, 3) >= 0.95


def test_blocks_probed_per_query_stay_bounded_as_cluster_count_grows(
    spark, monkeypatch
):
    original_search = neighbours._search
    probe_counts = []

    def count_and_search(vectors, blocks, k, lsh_config, queries):
        probe_counts.append(
            queries.join(blocks, "region").groupBy().sum("blocks").first()[0]
        )
        return original_search(vectors, blocks, k, lsh_config, queries)

    def measure_blocks_per_query(num_clusters: int) -> float:
        rng = np.random.default_rng(0)
        vectors = rng.standard_normal((num_clusters, 64)).repeat(100, axis=0)
        vectors += 0.2 * rng.standard_normal(vectors.shape)
        vectors_df = make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
        probe_counts.clear()
        results = neighbours.find_nearest_neighbours(
            vectors_df.where("vec_id % 20 = 0"), vectors_df, 5, block_rows=200
        ).collect()
        assert compute_recall(results, np.arange(len(vectors)), vectors, 20) >= 0.95
        return 20 * sum(probe_counts) / len(vectors)

    monkeypatch.setattr(neighbours, "_search", count_and_search)
    assert measure_blocks_per_query(12) < 2.5 and measure_blocks_per_query(48) < 2.5


def test_collision_threshold_selects_few_candidates():
    vectors = np.random.default_rng(0).standard_normal((4000, 64))
    index = neighbours.CollisionIndex(np.arange(4000), vectors, neighbours.LshConfig())
    projections = index.directions @ (vectors[:1] / index.norms[0]).T
    starts, widths = index._windows(projections, np.array([1.0]))
    assert (
        0 in index._colliding(starts[0], widths[0], 1.0)
        and len(index._colliding(starts[0], widths[0], 1.0)) < 200
    )


def test_handles_ties_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 0.0]),
        (3, [1e300, 0.0]),
        (3, [1e300, 0.0]),
        (5, [-1e-300, 0.0]),
        (6, [1.0]),
    ]
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 100)],
    )
    neighbours_df = neighbours.find_nearest_neighbours(
        vectors_df.where("vec_id IN (0, 6) OR vec_id >= 100"), vectors_df, 5
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 3, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 5, -1.0),
    ]
    assert (
        neighbours.find_nearest_neighbours(
            vectors_df.limit(0), vectors_df.limit(0), 5
        ).collect()
        == []
    )
