"""Verify near-duplicate candidates and group them into exact equivalence classes, using tasks of bounded size.

Each candidate cluster is partitioned into blocks that are each verified together with one representative text, the
pivot, so a group of duplicates takes linear work. Members that join the pivot's class are marked ``settled``. The rest
are compared with every block that could contain a match, so no edge is missed. Three techniques prune the comparisons:

- Prefix filtering (Xiao et al., 2008): two similar texts must overlap in their prefixes, the rarest features of each.
  Only such texts are compared, which skips pages that share nothing but boilerplate.
- Triangle inequality: weighted Jaccard distance is a metric, so texts whose distances to the pivot differ too much
  cannot be similar. Distances are bucketed into rings, and only texts in nearby rings are compared.
- Repivoting: as long as a pivot settles a large enough fraction of a cluster, the rest is verified with a new pivot.

Work is quadratic only for many texts that share prefixes, are roughly equidistant from the pivot and form no large
duplicate group.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bit_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from martsmith.llm import weighted_minhash
from martsmith.llm.arrays import flatten_to_bytes
from martsmith.llm.parcels import materialize_with_shuffle_cleanup
from martsmith.operators.graphs import connected_components
from martsmith.operators.reshape import union_all
from martsmith.operators.skew import join_many_to_many, lookup_join
from martsmith.storage.scratch import materialize, materialize_counted

# ``rings`` and ``reach`` are bitmasks: the rings that contain a text, and those that could contain a similar one.
_LINK_SCHEMA = (
    "a long, b long, settled boolean, peers long, rings long, reach long, split boolean"
)
_DOCUMENT_STAT_COLUMNS = ("size", "typicality")
_MEMBER_COLUMNS = ("doc_id", "cluster", "is_pivot", "split")
_RING_COUNT = 24
# A text with more shared shingles than this counts as more than one row when sizing blocks.
_FEATURES_PER_MEMBER = 2000
_BLOCKS_PER_LIST = 1024
# Stop repivoting when a pivot settles less than this fraction of its cluster, or only one block. Results are unaffected.
_FAIR_SHARE = 0.05


def compute_prefix_lengths(
    weights: np.ndarray, total_weight: float, threshold: float
) -> dict[str, int]:
    """Return the prefix lengths (rarest features first) that must include a feature shared with any similar text.

    The overlap is at least ``threshold`` of the heavier text's total weight, and a larger fraction of the lighter's.
    """
    suffix_sums = np.cumsum(weights[::-1])[::-1]
    overlap_ratios = {
        "long_prefix": threshold,
        "short_prefix": 2 * threshold / (1 + threshold),
    }
    return {
        name: np.count_nonzero(suffix_sums >= (ratio - 1e-5) * total_weight)
        for name, ratio in overlap_ratios.items()
    }


@dataclass(frozen=True)
class SimilarityVerifier:
    """Verifies near-duplicate candidates by exact weighted Jaccard similarity.

    ``vectors`` holds each candidate's weighted features, rarest first. A task processes up to two blocks of them.
    """

    vectors: DataFrame
    threshold: float
    block_rows: int

    def classes(self, clusters: DataFrame) -> DataFrame:
        """Return ``(doc_id, class_id)`` pairs for the cluster members."""
        members = materialize(
            clusters.join(
                self.vectors.select("doc_id", *_DOCUMENT_STAT_COLUMNS), "doc_id"
            )
        )
        members, edges, num_split_members = self._within_blocks(
            members.withColumn("peers", lit(0))
        )
        single_block_classes = edges.where("NOT split").select("a", "b").distinct()
        if not num_split_members:
            return single_block_classes

        edge_dfs = [edges.where("split")]
        while num_split_members:
            members, num_to_repivot = self._with_standing(
                members.where("split"), edges.where("split")
            )
            edge_dfs += self._across_blocks(members)
            if not num_to_repivot:
                break
            remaining = members.where("again AND NOT settled").select(
                "doc_id", "cluster", "peers", *_DOCUMENT_STAT_COLUMNS
            )
            members, edges, num_split_members = self._within_blocks(remaining)
            edge_dfs.append(edges)
        components = connected_components(union_all(edge_dfs).select("a", "b"))
        min_ids = materialize(
            components.groupBy("component").agg(F.min("node").alias("least"))
        )
        return single_block_classes.union(
            lookup_join(components, min_ids, ["component"], "inner").select(
                "node", "least"
            )
        )

    def _within_blocks(self, members: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Return members with block ids, the intra-block edges, and the number of members in multi-block clusters."""
        pivot = F.max(struct("peers", "typicality", "doc_id"))["doc_id"].alias("pivot")
        layouts = materialize(
            members.groupBy("cluster").agg(
                self._block_count(lit(True)).alias("blocks"), pivot
            )
        )
        members = lookup_join(members, layouts, ["cluster"], "inner").withColumn(
            "column", _assign_block_id("blocks")
        )
        members = members.drop("peers").selectExpr(
            "*", "doc_id = pivot AS is_pivot", "blocks > 1 AS split"
        )
        members, num_split_members = materialize_counted(members, "split")
        block_ids = expr(
            "explode(if(is_pivot, sequence(0L, blocks - 1), array(column))) AS column"
        )
        return (
            members,
            self._links(
                members.select(*_MEMBER_COLUMNS, lit(0).alias("row"), block_ids)
            ),
            num_split_members,
        )

    def _with_standing(
        self, members: DataFrame, edges: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return members with their intra-block results, and the number of clusters needing a new pivot (``again``)."""
        member_status = edges.groupBy(col("a").alias("doc_id")).agg(
            *(F.max(name).alias(name) for name in ("settled", "peers")),
            *(bit_or(name).alias(name) for name in ("rings", "reach")),
        )
        members = materialize(members.join(member_status, "doc_id"))
        is_settled = col("settled")
        num_row_blocks = self._block_count(~is_settled)
        has_large_class = (self._block_count(is_settled) > 1) & (
            avg(is_settled.cast("int")) >= _FAIR_SHARE
        )
        cluster_stats = members.groupBy("cluster").agg(
            num_row_blocks.alias("rows"),
            (has_large_class & (num_row_blocks > 1)).alias("again"),
            expr("bit_or(if(settled, rings, 0)) AS settled_rings"),
            expr("bit_or(if(settled, 0, rings)) AS open_rings"),
        )
        cluster_stats, num_to_repivot = materialize_counted(cluster_stats, "again")
        return lookup_join(members, cluster_stats, ["cluster"], "inner"), num_to_repivot

    def _across_blocks(self, members: DataFrame) -> list[DataFrame]:
        """Find edges from unsettled members to settled ones, and to each other unless a new pivot will cover those."""

        def restrict_to_rings(df: DataFrame, ring_mask_sql: str) -> DataFrame:
            return df.withColumn("reach", expr(f"reach & ({ring_mask_sql})")).where(
                "reach <> 0"
            )

        probes = members.where("NOT settled").withColumn(
            "row", _assign_block_id("rows")
        )
        probes, num_probes = materialize_counted(
            restrict_to_rings(probes, "settled_rings | if(again, 0, open_rings)")
        )
        if not num_probes:
            return []
        targets = restrict_to_rings(members.where("settled OR NOT again"), "open_rings")
        probes, targets = (self._with_prefixes(df) for df in (probes, targets))
        tiles = _route_to_candidate_blocks(
            probes, "row", targets, "column"
        ).unionByName(_route_to_candidate_blocks(targets, "column", probes, "row"))
        return [self._links(materialize(tiles.distinct()))]

    def _with_prefixes(self, members: DataFrame) -> DataFrame:
        prefixes = self.vectors.selectExpr(
            "doc_id", "short_prefix", "substr(features, 1, 8 * long_prefix) AS prefix"
        )
        return materialize(members.join(prefixes, "doc_id"))

    def _links(self, tiles: DataFrame) -> DataFrame:
        threshold = self.threshold
        tile_vectors = tiles.join(
            self.vectors.select("doc_id", "total", "features", "weights"), "doc_id"
        )
        grouped = tile_vectors.groupBy("cluster", "row", "column")
        return materialize_with_shuffle_cleanup(
            grouped.applyInArrow(
                lambda tile: _compute_spanning_edges(tile, threshold), _LINK_SCHEMA
            )
        )

    def _block_count(self, condition: Column) -> Column:
        num_features = F.sum(when(condition, col("size")))
        return ceil(
            greatest(count_if(condition), num_features / _FEATURES_PER_MEMBER)
            / self.block_rows
        )


def _assign_block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(block_count_col))


def _build_prefix_index(
    members: DataFrame, ring_mask_col: str, *columns: str | Column
) -> DataFrame:
    ring = expr(
        f"explode(filter(sequence(0, {_RING_COUNT}), ring -> getbit({ring_mask_col}, ring) = 1)) AS ring"
    )
    exploded = members.select("*", ring).selectExpr(
        "*", "explode(sequence(0, length(prefix) DIV 8 - 1)) AS place"
    )
    join_key = expr(
        "xxhash64(substr(prefix, 8 * place + 1, 8), ring) AS feature_in_ring"
    )
    return exploded.select(*columns, join_key, expr("place < short_prefix AS early"))


def _route_to_candidate_blocks(
    probes: DataFrame, probe_block_col: str, targets: DataFrame, target_block_col: str
) -> DataFrame:
    """Replicate each probe once per target block that contains a candidate match.

    A candidate lies in a reachable ring and shares a prefix feature that is in the short prefix of either text.
    """
    span = expr(f"`{target_block_col}` DIV {_BLOCKS_PER_LIST} AS span")
    target_index = _build_prefix_index(targets, "rings", target_block_col, span)
    target_index = target_index.groupBy(
        "feature_in_ring", "span", col("early").alias("early_for_host")
    )
    target_index = materialize(
        target_index.agg(collect_set(target_block_col).alias("blocks"))
    )
    probe_index = materialize(
        _build_prefix_index(probes, "reach", *_MEMBER_COLUMNS, probe_block_col)
    )
    matches = join_many_to_many(probe_index, target_index, ["feature_in_ring"]).where(
        "early OR early_for_host"
    )
    blocks = array_distinct(flatten(collect_list("blocks"))).alias("blocks")
    candidate_blocks = matches.groupBy(*_MEMBER_COLUMNS, probe_block_col, "span").agg(
        blocks
    )
    return candidate_blocks.select(
        *_MEMBER_COLUMNS, probe_block_col, explode("blocks").alias(target_block_col)
    )


def _compute_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Link each member to the minimum id of its class within the tile, with the class size and pivot distance rings."""
    # If several texts share the pivot's id, this sort ensures every tile measures distances from the same one.
    tile = tile.sort_by(
        [(name, "ascending") for name in ("doc_id", "total", "features")]
    )
    doc_ids = tile["doc_id"].to_numpy()
    is_pivot = tile["is_pivot"].to_numpy()
    features, offsets = flatten_to_bytes(tile["features"].combine_chunks())
    weights, _ = flatten_to_bytes(tile["weights"].combine_chunks())
    totals = tile["total"].to_numpy()
    similarity = weighted_minhash.compute_pairwise_jaccard(
        features.view("<u8"), weights.view("<f4"), offsets // 8, totals
    )
    np.fill_diagonal(similarity, 1)
    labels = weighted_minhash.label_connected_components(
        (similarity >= threshold - 1e-6) | (doc_ids == doc_ids[:, None])
    )

    ring = ((1 - similarity[is_pivot.argmax()]) * _RING_COUNT).astype(np.int64)
    search_radius = math.ceil((1 - threshold + 1e-4) * _RING_COUNT)
    return pa.table(
        {
            "a": doc_ids,
            "b": doc_ids[labels],
            "settled": np.isin(labels, labels[is_pivot]),
            "peers": np.bincount(labels)[labels],
            "rings": 1 << ring,
            "reach": (2 << np.minimum(ring + search_radius, _RING_COUNT))
            - (1 << np.maximum(ring - search_radius, 0)),
            "split": tile["split"],
        }
    )
