"""Approximate nearest neighbour search using query-aware LSH with collision counting (Huang et al., 2015).

Each random projection of the unit vectors is stored as a sorted array. A vector collides with a query on a projection
if it falls in a window centred on the query's projected value. Windows widen with the search radius (virtual
rehashing), and vectors that reach the collision threshold are verified by exact cosine similarity.

The index is built per block, and each block holds vectors from a single region. A query first searches its home
region. The resulting radius determines which other regions it probes and the window width used in them.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from martsmith.llm.arrays import change_mask
from martsmith.llm.frames import sample_by_hash
from martsmith.llm.regions import Regions
from martsmith.operators.sizes import get_task_count
from martsmith.operators.skew import lookup_join
from martsmith.storage.scratch import materialize, materialize_counted

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLES_PER_REGION = 16
_INITIAL_RADIUS = 0.25
# Maximum distance between unit vectors. A search that reaches this radius verifies every vector.
_DIAMETER = 2.0


@dataclass(frozen=True)
class LshConfig:
    """Query-aware LSH settings. A window extends ``half_width`` times the radius on each side of the query.

    The collision threshold is ``margin`` standard deviations below the expected count for a vector at exactly the
    search radius. With a margin of 2.5, a neighbour within the radius is missed less than 1% of the time.
    """

    projections: int = 192
    half_width: float = 1.4
    margin: float = 2.5
    seed: int = 0

    @property
    def threshold(self) -> int:
        collision_prob = math.erf(self.half_width / math.sqrt(2))
        return math.floor(
            self.projections * collision_prob
            - self.margin
            * math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    hashing: LshConfig = LshConfig(),
    block_rows: int = 8192,
    sample_rows: int = 20_000,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` nearest neighbours by cosine similarity.

    Both DataFrames must have ``vec_id`` and ``embedding`` columns. All vectors are indexed in blocks of up to roughly
    ``block_rows`` rows, and each is shuffled at most twice regardless of the number of queries. Regions are fitted on
    a sample of ``sample_rows`` vectors, with at most one region per 16 sampled vectors.

    Ties are broken by the smaller id. A query never matches its own id, and if there are fewer than ``k`` candidates
    all of them are returned. Rows with a null id are ignored, as are vectors that are null, zero, or contain a null or
    non-finite value. Only vectors of the same dimension are compared. Duplicate ids count once, with their best score.
    Empty input returns no rows.
    """
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    regions_by_dim = _fit_regions(vectors, k, block_rows, sample_rows)
    vectors, queries = (
        materialize(_assign_regions(df, regions_by_dim)) for df in (vectors, queries)
    )
    blocks = materialize(
        vectors.groupBy("region").agg(ceil(count("*") / block_rows).alias("blocks"))
    )
    search = partial(_search, vectors, blocks, k, hashing)

    home_top_k = materialize(
        _select_top_k(search(queries.withColumn("radius", lit(math.inf))), k)
    )
    radii = home_top_k.where(col("rank") == k).selectExpr(
        "query_id AS vec_id", "sqrt(abs(2 - 2 * score)) AS radius"
    )
    bounded_queries = queries.join(radii, "vec_id", "left").fillna(math.inf, "radius")
    probes, num_probes = materialize_counted(
        _assign_regions(bounded_queries, regions_by_dim)
    )
    return (
        _select_top_k(search(probes).union(home_top_k.drop("rank")), k)
        if num_probes
        else home_top_k
    )


class CollisionIndex:
    """Index of one block's sorted projections. Window membership is tested by position in each sorted array."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, hashing: LshConfig):
        self.ids = ids
        self.vectors = vectors
        self.hashing = hashing
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.directions = np.random.default_rng(hashing.seed).standard_normal(
            (hashing.projections, vectors.shape[1])
        )
        projected = (self.directions @ (vectors / self.norms[:, None]).T).astype(
            np.float32
        )
        order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, order, axis=1)
        self.places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self.places, order, np.arange(len(ids)), axis=1)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return neighbour ids and cosine similarities for each query.

        A query stops once its search radius reaches its k-th best match or its distance bound.
        """
        norms = np.sqrt((queries * queries).sum(axis=1))
        centres = self.directions @ (queries / norms[:, None]).T
        results = [(self.ids[:0], self.norms[:0])] * len(ids)
        active = np.arange(len(ids))
        radii = np.where(np.isinf(bounds), _INITIAL_RADIUS, bounds)
        while len(active):
            starts, widths = self._windows(centres[:, active], radii[active])
            stop_radii = bounds[active]
            for i, query_idx in enumerate(active):
                candidates = self._colliding(starts[i], widths[i], radii[query_idx])
                results[query_idx] = self._verify(
                    candidates[self.ids[candidates] != ids[query_idx]],
                    queries[query_idx],
                    norms[query_idx],
                    k,
                )
                if len(results[query_idx][0]) == k:
                    stop_radii[i] = min(
                        stop_radii[i],
                        math.sqrt(max(0.0, 2 - 2 * results[query_idx][1][-1])),
                    )
            unfinished = (stop_radii > radii[active]) & (radii[active] < _DIAMETER)
            # Double the radius, switching to small steps near the typical distance between unrelated vectors.
            # Cap it at the k-th distance found so far.
            next_radii = np.where(
                radii[active] < 1, 2 * radii[active], radii[active] + 0.2
            )
            radii[active] = np.minimum(stop_radii, next_radii)
            active = active[unfinished]
        return results

    def _windows(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        half_widths = self.hashing.half_width * radii + 1e-5
        starts, ends = (
            np.array(
                [
                    np.searchsorted(values, limits)
                    for values, limits in zip(self.sorted, edges.astype(np.float32))
                ]
            )
            for edges in (centres - half_widths, centres + half_widths)
        )
        return starts.T.astype(self.places.dtype), (ends - starts).T.astype(
            self.places.dtype
        )

    def _colliding(
        self, starts: np.ndarray, widths: np.ndarray, radius: float
    ) -> np.ndarray:
        if radius >= _DIAMETER:
            return np.arange(len(self.ids))
        # Positions before the window start wrap around to large unsigned values, so one comparison checks both bounds.
        in_window = (self.places - starts[:, None] < widths[:, None]).view(np.uint8)
        collisions = in_window.sum(
            axis=0, dtype=np.min_scalar_type(self.hashing.projections)
        )
        return np.flatnonzero(collisions >= self.hashing.threshold)

    def _verify(
        self, rows: np.ndarray, query: np.ndarray, query_norm: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = (self.vectors[rows] * query).sum(axis=1) / (
            self.norms[rows] * query_norm
        )
        order = np.lexsort((self.ids[rows], -scores))
        top_k = order[
            np.sort(np.unique(self.ids[rows][order], return_index=True)[1])[:k]
        ]
        return self.ids[rows[top_k]], scores[top_k]


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_rows = rows.where(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid_rows.select(col("vec_id").cast("long"), "embedding")


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert embeddings of the same dimension to a matrix, scaling each row by a power of two.

    The scaling preserves cosine similarity and keeps squared values within floating-point range.
    """
    vectors = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit_vectors_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group embeddings by dimension and yield each group's row indices and unit vectors."""
    dims = np.asarray(pc.list_value_length(embeddings))
    for dim in np.unique(dims):
        vectors = _to_scaled_matrix(embeddings.filter(pa.array(dims == dim)))
        yield np.flatnonzero(dims == dim), vectors / np.linalg.norm(
            vectors, axis=1, keepdims=True
        )


def _fit_regions(
    vectors: DataFrame, k: int, block_rows: int, sample_rows: int
) -> dict[int, Regions]:
    """Fit regions of about half a block, keyed by dimension. A dimension missing from the sample uses one region."""
    sample = sample_by_hash(vectors, sample_rows, col("vec_id"), col("embedding"))
    num_rows = vectors.count()
    samples_per_region = max(
        _SAMPLES_PER_REGION, len(sample) * block_rows / (2 * max(num_rows, 1))
    )
    samples = (unit_vectors for _, unit_vectors in _unit_vectors_by_dimension(sample))
    return {
        unit_vectors.shape[1]: Regions.fit(
            unit_vectors, math.ceil(len(unit_vectors) / samples_per_region), k
        )
        for unit_vectors in samples
    }


def _assign_regions(rows: DataFrame, regions_by_dim: dict[int, Regions]) -> DataFrame:
    """Assign each row its home ``region``.

    Rows that already have a ``region`` and a ``radius`` are instead emitted once for every other region in range.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, unit_vectors in _unit_vectors_by_dimension(batch["embedding"]):
                regions = regions_by_dim.get(
                    unit_vectors.shape[1], Regions(unit_vectors[:1], 1)
                )
                region_offset = unit_vectors.shape[1] << 32
                if "radius" in batch.schema.names:
                    in_range = (
                        regions.gaps(unit_vectors)
                        <= regions.reach * batch["radius"].to_numpy()[indices, None]
                        + 1e-6
                    )
                    in_range[
                        np.arange(len(indices)),
                        batch["region"].to_numpy()[indices] - region_offset,
                    ] = False
                    routed = batch.drop_columns("region").take(
                        indices[in_range.nonzero()[0]]
                    )
                    region_indices = in_range.nonzero()[1]
                else:
                    routed = batch.take(indices)
                    region_indices = regions.homes(unit_vectors)
                yield routed.append_column(
                    "region", pa.array(region_offset + region_indices)
                )

    return rows.mapInArrow(
        route_batches,
        rows.drop("region").withColumn("region", lit(None).cast("long")).schema,
    )


def _search(
    vectors: DataFrame,
    blocks: DataFrame,
    k: int,
    hashing: LshConfig,
    queries: DataFrame,
) -> DataFrame:
    """Search every block in each query's ``region``. Rows are sorted so that a block's vectors precede its queries."""
    block_vectors = lookup_join(vectors, blocks, ["region"], "inner").withColumn(
        "block", pmod(xxhash64("vec_id"), "blocks")
    )
    block_queries = lookup_join(queries, blocks, ["region"], "inner").selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS block"
    )
    combined = block_vectors.unionByName(block_queries, allowMissingColumns=True).drop(
        "blocks"
    )
    sorted_rows = combined.repartition(
        get_task_count(combined), "region", "block"
    ).sortWithinPartitions("region", "block", "radius")
    return sorted_rows.mapInArrow(
        lambda batches: _search_blocks(batches, k, hashing), _NEIGHBOUR_SCHEMA
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], k: int, hashing: LshConfig
) -> Iterator[pa.RecordBatch]:
    """Build each block's index once, then stream any number of query batches against it."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = batch["region"], batch["block"], pc.is_null(batch["radius"])
        starts = np.flatnonzero(
            np.any([change_mask(np.asarray(key)) for key in keys], axis=0)
        )
        return (
            batch[start:end] for start, end in itertools.pairwise([*starts, len(batch)])
        )

    chunks = itertools.chain.from_iterable(map(split_by_key, batches))
    for _, block in itertools.groupby(
        chunks, key=lambda rows: (rows["region"][0], rows["block"][0])
    ):
        vector_chunks, index = [], None
        for rows in block:
            if rows["radius"].null_count:
                vector_chunks.append(
                    (rows["vec_id"].to_numpy(), _to_scaled_matrix(rows["embedding"]))
                )
            elif vector_chunks:
                index = index or CollisionIndex(
                    *map(np.concatenate, zip(*vector_chunks)), hashing
                )
                query_ids = rows["vec_id"].to_numpy()
                ids, scores = zip(
                    *index.search(
                        query_ids,
                        _to_scaled_matrix(rows["embedding"]),
                        rows["radius"].to_numpy(),
                        k,
                    )
                )
                columns = (
                    np.repeat(query_ids, list(map(len, ids))),
                    np.concatenate(ids),
                    np.concatenate(scores),
                )
                yield pa.record_batch(
                    list(columns), names=["query_id", "vec_id", "score"]
                )


def _select_top_k(found: DataFrame, k: int) -> DataFrame:
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
