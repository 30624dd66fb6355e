"""Split an integer key into ranges to partition a table for parallel reads."""

import itertools
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from martsmith.operators.sketches import build_partial_sketches

# The quantile sketch is exact up to this many rows, and has a rank error of about 0.02% beyond that.
_SKETCH_SIZE = 16_384

# Count at most this many buckets per pass, until no span exceeds a quarter of the target row count per range.
_PARTS_PER_PASS = 128
_SPANS_PER_RANGE = 4


class KeySpan(NamedTuple):
    low: int
    high: int
    rows: int


def compute_equal_width_split_points(low: int, high: int, num_ranges: int) -> list[int]:
    """Return the inclusive upper bound of every range but the last, for ranges of equal width."""
    return sorted({low + (high - low) * i // num_ranges for i in range(1, num_ranges)})


def compute_quantile_split_points(
    df: DataFrame, key_col: str, num_ranges: int
) -> list[int]:
    """Return the inclusive upper bound of every range but the last, for ranges with roughly equal row counts.

    Uses a single pass with a fixed-size KLL sketch. Unlike floating-point quantiles, the sketch preserves all 64 bits
    of a key.
    """
    ranks = ", ".join(f"{i / num_ranges!r}d" for i in range(1, num_ranges + 1))
    partial_sketches = build_partial_sketches(
        df,
        f"kll_sketch_agg_bigint(CAST({key_col} AS bigint), {_SKETCH_SIZE}) AS sketch",
    )
    merged_sketch = partial_sketches.selectExpr(
        f"kll_merge_agg_bigint(sketch, {_SKETCH_SIZE}) AS sketch"
    )
    quantiles_sql = f"kll_sketch_get_quantile_bigint(sketch, array({ranks}))"
    upper_bounds = merged_sketch.selectExpr(
        f"CASE WHEN kll_sketch_get_n_bigint(sketch) > 0 THEN {quantiles_sql} END"
    ).first()[0]
    return sorted(set(upper_bounds or []))[:-1]


def compute_histogram_split_points(
    fetch_spans: Callable[[list[tuple[int, int]] | None], list[KeySpan]],
    num_ranges: int,
) -> list[int]:
    """Approximate ``compute_quantile_split_points`` using grouped row counts.

    ``fetch_spans`` returns the key span of each bucket, or of all keys when passed ``None``. Oversized spans are split
    into equal-width buckets and recounted. Each span shrinks to its actual minimum and maximum key, so a gap in the
    IDs costs one pass regardless of its width.
    """
    spans = fetch_spans(None)
    total_rows = sum(span.rows for span in spans)
    while oversized := [
        span
        for span in spans
        if span.rows * num_ranges * _SPANS_PER_RANGE > total_rows
        and span.low < span.high
    ]:
        oversized, buckets = sorted(oversized)[: _PARTS_PER_PASS // 2], []
        for low, high, _ in oversized:
            upper_bounds = [
                *compute_equal_width_split_points(
                    low, high, _PARTS_PER_PASS // len(oversized)
                ),
                high,
            ]
            buckets += zip([low, *(bound + 1 for bound in upper_bounds)], upper_bounds)
        spans = [span for span in spans if span not in oversized] + fetch_spans(buckets)
    cumulative_counts = dict(
        zip(
            (span.high for span in sorted(spans)),
            itertools.accumulate(span.rows for span in sorted(spans)),
        )
    )
    target_counts = [
        total_rows * i / num_ranges for i in range(1, num_ranges + 1) if total_rows
    ]
    nearest_bounds = {
        min(cumulative_counts, key=lambda bound: abs(cumulative_counts[bound] - target))
        for target in target_counts
    }
    return sorted(nearest_bounds)[:-1]


def build_range_predicates(key_col: str, split_points: Sequence[int]) -> list[str]:
    """Build SQL predicates so each row matches exactly one. Outer ranges are unbounded; the first includes nulls."""
    if not split_points:
        return ["1 = 1"]
    inner_predicates = [
        f"{key_col} > {low} AND {key_col} <= {high}"
        for low, high in zip(split_points, split_points[1:])
    ]
    return [
        f"({key_col} <= {split_points[0]} OR {key_col} IS NULL)",
        *inner_predicates,
        f"{key_col} > {split_points[-1]}",
    ]
