"""A hierarchical index over Gray-ordered 64-bit fingerprints for finding all pairs within a Hamming distance.

Adjacent fingerprints in Gray order share most of their leading bits. Each node of the tree over that order stores the
bits common to all its descendants as a mask and a pattern (Tang et al., 2015). The search descends pairs of nodes,
counting the bits that are fixed in both and differ, and prunes a pair of subtrees as soon as that count exceeds the
threshold.

Applying only the full distance threshold would prune little near the root. But if the 64 bits are split into
``max_distance + 1`` sectors, every matching pair has a rotation in which the first ``n`` sectors contain fewer than
``n`` differing bits, for every ``n``. The index therefore builds one tree per rotation (the ``turn`` column) and
applies these prefix thresholds. Together, the trees find every matching pair.

The upper levels are DataFrames that Spark builds and joins. Their leaves are pages of bounded size, and the levels
within a page are built by the task that searches it. A dense cluster of fingerprints therefore just fills more pages.
"""

import functools
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from martsmith.operators.keys import with_dense_key
from martsmith.operators.sizes import get_task_count
from martsmith.operators.skew import lookup_join
from martsmith.storage.scratch import materialize

_PAGES_PER_NODE = 16
_CHILDREN_WITHIN_PAGE = 4
_NODE_PAIRS_PER_BATCH = 1 << 13

# Masks and patterns for one tree level. Each row holds the children of one parent.
_Level = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class GrayIndex:
    """``levels`` holds ``(turn, node, in_all, in_any)`` from leaf pages to roots. Pages also have ``members``."""

    levels: list[DataFrame]
    max_distance: int

    @classmethod
    def of(
        cls, fingerprints: DataFrame, max_distance: int, page_size: int
    ) -> "GrayIndex":
        """Build an index from a materialized DataFrame whose ``fingerprint`` column is unique and non-null."""
        if not 0 <= max_distance < 64:
            raise ValueError(
                f"Fingerprints of 64 bits cannot be linked at a distance of {max_distance}"
            )
        count = fingerprints.count()
        rotations = posexplode(lit(_sector_starts(max_distance))).alias("turn", "shift")
        rotated = fingerprints.select("fingerprint", rotations).selectExpr(
            "turn",
            "shiftleft(fingerprint, shift) | shiftrightunsigned(fingerprint, 64 - shift) AS bits",
        )
        ranked = with_dense_key(
            _with_gray_rank(rotated), "place", ["turn", "gray_rank"]
        )
        pages = ranked.groupBy(
            "turn", expr(f"(place - 1 - turn * {count}L) DIV {page_size} AS node")
        ).agg(
            bit_and("bits").alias("in_all"),
            bit_or("bits").alias("in_any"),
            sort_array(collect_list(struct("place", "bits")))["bits"].alias("members"),
        )
        levels = [materialize(pages)]
        while page_size * _PAGES_PER_NODE ** (len(levels) - 1) < count:
            parents = levels[-1].groupBy(
                "turn", expr(f"node DIV {_PAGES_PER_NODE} AS node")
            )
            bit_aggs = bit_and("in_all").alias("in_all"), bit_or("in_any").alias(
                "in_any"
            )
            levels.append(materialize(parents.agg(*bit_aggs)))
        return cls(levels, max_distance)

    def page_pairs(self) -> DataFrame:
        """Return candidate page pairs ``(turn, a, b)``, with ``a <= b``, that may contain matching fingerprints."""
        pairs = self.levels[-1].selectExpr("turn", "node AS a", "node AS b")
        diff_bits = expr("(all_a & ~any_b) | (all_b & ~any_a)")
        masks = lit(_sector_prefix_masks(self.max_distance).view(np.int64).tolist())[
            col("turn")
        ]
        checks = (
            bit_count(diff_bits.bitwiseAND(masks[limit])) <= limit
            for limit in range(self.max_distance + 1)
        )
        is_candidate = functools.reduce(operator.and_, checks)
        for level in reversed(self.levels[:-1]):
            for side in "ab":
                children = level.selectExpr(
                    "turn", f"node DIV {_PAGES_PER_NODE}", "node", "in_all", "in_any"
                )
                children = children.toDF(
                    "turn", side, "child", f"all_{side}", f"any_{side}"
                )
                pairs = (
                    lookup_join(pairs, children, ["turn", side], "inner")
                    .drop(side)
                    .withColumnRenamed("child", side)
                )
            pairs = materialize(
                pairs.where(is_candidate).where("a <= b").select("turn", "a", "b")
            )
        return pairs

    def spanning_links(self) -> DataFrame:
        """Return edges ``(a, b)`` that preserve the connected components without listing every matching pair."""
        pairs = self.page_pairs()
        max_distance = self.max_distance
        for side in "ab":
            pages = self.levels[0].selectExpr(
                "turn", f"node AS {side}", f"members AS members_{side}"
            )
            pairs = lookup_join(pairs, pages, ["turn", side], "inner")

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rotation, *pages in zip(
                    batch["turn"].to_pylist(), batch["members_a"], batch["members_b"]
                ):
                    left, right = (
                        page.values.to_numpy().view(np.uint64) for page in pages
                    )
                    yield _find_page_edges(left, right, rotation, max_distance)

        return pairs.repartition(get_task_count(pairs), "turn", "a", "b").mapInArrow(
            find_edges, "a long, b long"
        )


def _with_gray_rank(df: DataFrame) -> DataFrame:
    """Add the rank of ``bits`` in the reflected Gray code. The code is cyclic, so a signed rank is safe to sort by."""
    df = df.withColumn("gray_rank", col("bits"))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "gray_rank", expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        )
    return df


def _sector_starts(max_distance: int) -> list[int]:
    return [64 * sector // (max_distance + 1) for sector in range(max_distance + 1)]


def _sector_prefix_masks(max_distance: int) -> np.ndarray:
    """Return each rotation's prefix masks. Mask ``n`` covers ``n + 1`` sectors and allows ``n`` differing bits."""
    starts = _sector_starts(max_distance)
    widths = (sorted((end - start) % 64 or 64 for end in starts) for start in starts)
    return np.array(
        [
            [2**64 - 2 ** (64 - width) for width in prefix_widths]
            for prefix_widths in widths
        ],
        np.uint64,
    )


def _find_page_edges(
    left: np.ndarray, right: np.ndarray, rotation: int, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the matching pairs between two pages, or within a page if it is passed twice."""
    same_page = left[0] == right[0]
    members, offset = (
        (left, 0) if same_page else (np.concatenate([left, right]), len(left))
    )
    roots = np.arange(len(members))
    for a, b in _find_close_pairs(
        left, right, _sector_prefix_masks(max_distance)[rotation], same_page
    ):
        _union_sets(roots, a, b + offset)
    shift = _sector_starts(max_distance)[rotation]
    members = (members >> np.uint64(shift) | members << np.uint64(-shift % 64)).view(
        np.int64
    )
    non_roots = np.flatnonzero(roots != np.arange(len(members)))
    return pa.record_batch({"a": members[non_roots], "b": members[roots[non_roots]]})


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, prefix_masks: np.ndarray, same_page: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within every prefix threshold. Depth-first traversal keeps memory use low."""
    depth = 1
    while _CHILDREN_WITHIN_PAGE**depth < max(len(left), len(right)):
        depth += 1
    trees = _build_page_tree(left, depth), _build_page_tree(right, depth)
    stack = [(depth - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        (masks_a, patterns_a), (masks_b, patterns_b) = (tree[level] for tree in trees)
        diff_bits = (
            (patterns_a[a, :, None] ^ patterns_b[b, None, :])
            & masks_a[a, :, None]
            & masks_b[b, None, :]
        )
        candidates = np.flatnonzero(np.bitwise_count(diff_bits) < len(prefix_masks))
        for limit, prefix_mask in enumerate(prefix_masks[:-1]):
            candidates = candidates[
                np.bitwise_count(diff_bits.ravel()[candidates] & prefix_mask) <= limit
            ]
        parent, child_a, child_b = np.unravel_index(candidates, diff_bits.shape)
        a, b = (
            a[parent] * _CHILDREN_WITHIN_PAGE + child_a,
            b[parent] * _CHILDREN_WITHIN_PAGE + child_b,
        )
        width = _CHILDREN_WITHIN_PAGE**level
        is_valid = (
            (a * width < len(left)) & (b * width < len(right)) & ((a <= b) | ~same_page)
        )
        a, b = a[is_valid], b[is_valid]
        if level == 0:
            yield a, b
        else:
            batches = (
                slice(start, start + _NODE_PAIRS_PER_BATCH)
                for start in range(0, len(a), _NODE_PAIRS_PER_BATCH)
            )
            stack += [(level - 1, a[batch], b[batch]) for batch in batches]


def _build_page_tree(members: np.ndarray, depth: int) -> list[_Level]:
    """Build a page's tree bottom-up, padding each level with its last node to fill the final parent."""
    levels, and_bits, or_bits = [], members, members
    for _ in range(depth):
        pad = (0, -len(and_bits) % _CHILDREN_WITHIN_PAGE)
        and_bits, or_bits = (
            np.pad(bits, pad, "edge").reshape(-1, _CHILDREN_WITHIN_PAGE)
            for bits in (and_bits, or_bits)
        )
        levels.append((~(and_bits ^ or_bits), and_bits))
        and_bits, or_bits = np.bitwise_and.reduce(
            and_bits, axis=1
        ), np.bitwise_or.reduce(or_bits, axis=1)
    return levels


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each element to the smallest member of its set."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
