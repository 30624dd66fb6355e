"""Detect periodic runs of words using string synchronising sets (Kempa and Kociumaka, 2019).

At each scale ``tau`` of 4, 8, 16 and so on, a position is synchronising if, among the ``tau + 1`` consecutive windows
of ``tau`` words starting there, the first or the last has the minimum hash. This depends only on a context of
``2 * tau`` words, so every repetition of a period selects the same few positions, and the distance to the next position
with the same context is a candidate period. Each scale covers periods above ``tau`` and up to ``2 * tau``, and
candidates are verified by comparing words.

Windows with a much shorter period would all tie, so they are excluded from the selection. These highly periodic regions
are known beforehand: the smallest periods from comparing the text with a shifted copy, the others from finer scales.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, when

from martsmith.llm.arrays import Words, mix64, sizes_to_offsets, ranges
from martsmith.llm.frames import make_text_udf, sanitize_text

_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_FINEST_SCALE = 4
# Minimum repeats that guarantee a run contains two synchronising positions with complete contexts.
_MIN_REPEATS = 4
_SENTINEL_HASH = np.uint64(2**64 - 1)


def find_periodic_runs(
    text: Column, min_repeats: int = 4, min_words: int = 6
) -> Column:
    """Return a struct of the text's ``n_words``, its ``runs`` sorted by start and period, and the ``collapsed`` text.

    A run is a maximal sequence of at least ``min_words`` words that repeats its smallest period at least
    ``min_repeats`` times. Runs can overlap and nest. Collapsing drops every word that lies past the first period of any
    run, and joins the rest with single spaces. Words are split on ASCII whitespace and compared exactly.

    Texts of any length are searched in full, for periods of any length, in ``O(n log n)`` time. Null and empty texts
    have no runs and collapse to an empty string. The result depends only on the text, so duplicate rows get equal results.
    """
    if min_repeats < _MIN_REPEATS:
        raise ValueError(
            f"Only periods that repeat at least {_MIN_REPEATS} times are sure to be found"
        )

    def detect_runs(texts: pa.Array) -> dict[str, object]:
        words = Words.of(texts)
        # Give each text a disjoint symbol range so the whole batch can be searched as one sequence.
        symbols = words.texts * len(words.vocabulary) + words.ids
        starts, lengths, periods = _find_all_runs(
            symbols, int(words.counts.max(initial=0))
        )
        selected = np.flatnonzero(
            lengths >= np.maximum(min_words, min_repeats * periods)
        )
        selected = selected[np.lexsort((periods[selected], starts[selected]))]
        starts = starts[selected]
        lengths = lengths[selected]
        periods = periods[selected]
        keep_mask = ~_coverage_mask(starts + periods, starts + lengths, len(symbols))

        def group_by_text(values: pa.Array, text_indices: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(
                sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))),
                values,
            )

        relative_starts = starts - sizes_to_offsets(words.counts)[words.texts[starts]]
        runs = pa.StructArray.from_arrays(
            [relative_starts, lengths, periods], ["start", "length", "period"]
        )
        retained_words = group_by_text(
            words.vocabulary.take(words.ids[keep_mask]), words.texts[keep_mask]
        )
        collapsed = pc.binary_join(
            retained_words, pa.scalar(" ", words.vocabulary.type)
        )
        return {
            "n_words": words.counts,
            "runs": group_by_text(runs, words.texts[starts]),
            "collapsed": collapsed,
        }

    return make_text_udf(detect_runs, _RESULT_SCHEMA)(sanitize_text(text))


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the earliest on a tie), or null if there is none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def find_synchronising_positions(
    window_hashes: np.ndarray, is_periodic: np.ndarray, tau: int
) -> np.ndarray:
    """Return the synchronising positions for ``window_hashes``, excluding the windows flagged in ``is_periodic``."""
    ranks = np.where(is_periodic, _SENTINEL_HASH, window_hashes >> np.uint64(1))
    sliding_min, width = ranks, 1
    while width < tau:
        sliding_min = np.minimum(sliding_min[:-width], sliding_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(ranks[:-tau], ranks[tau:])
    return np.flatnonzero(
        (endpoint_min <= sliding_min[:-1]) & (endpoint_min != _SENTINEL_HASH)
    )


def _find_all_runs(symbols: np.ndarray, max_text_length: int) -> np.ndarray:
    """Return the runs that repeat their period at least four times, as three rows: starts, lengths and periods."""
    runs = _find_short_period_runs(symbols)
    window_hashes = mix64(symbols.astype(np.uint64) + np.uint64(1))
    tau = 1
    while _MIN_REPEATS * (tau + 1) <= max_text_length:
        context_hashes = mix64(
            window_hashes[:-tau] * np.uint64(3) + window_hashes[tau:]
        )
        if tau >= _FINEST_SCALE:
            starts, lengths, _ = runs[
                :, (_MIN_REPEATS * runs[2] <= tau) & (runs[1] >= tau)
            ]
            is_periodic = _coverage_mask(
                starts, starts + lengths - tau + 1, len(window_hashes)
            )
            positions = find_synchronising_positions(window_hashes, is_periodic, tau)
            runs = np.hstack(
                [
                    runs,
                    _verify_run_candidates(
                        symbols,
                        *_find_run_candidates(
                            positions, context_hashes[positions], tau
                        ),
                        tau,
                    ),
                ]
            )
        window_hashes, tau = context_hashes, 2 * tau
    return runs


def _find_short_period_runs(symbols: np.ndarray) -> np.ndarray:
    """Return the runs whose period is too short for the finest scale."""
    runs = np.zeros((3, 0), np.int64)
    for period in range(1, _FINEST_SCALE + 1):
        starts, ends = _find_true_intervals(
            symbols[:-period] == symbols[period:], (_MIN_REPEATS - 1) * period
        )
        lengths = ends + period - starts
        # Deduplicate: a run is also detected at each multiple of its period, with the same bounds.
        is_new = ~np.isin(
            starts * (len(symbols) + 1) + lengths,
            runs[0] * (len(symbols) + 1) + runs[1],
        )
        runs = np.hstack(
            [runs, np.stack([starts, lengths, np.full(len(starts), period)])[:, is_new]]
        )
    return runs


def _find_run_candidates(
    positions: np.ndarray, context_hashes: np.ndarray, tau: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose context next occurs at a distance in ``(tau, 2 * tau]``, and those distances."""
    order = np.argsort(context_hashes, kind="stable")
    positions = positions[order]
    context_hashes = context_hashes[order]
    distances = np.diff(positions)
    candidates = np.flatnonzero(
        (context_hashes[1:] == context_hashes[:-1])
        & (distances > tau)
        & (distances <= 2 * tau)
    )
    candidates = candidates[np.lexsort((positions[candidates], distances[candidates]))]
    return positions[candidates], distances[candidates]


def _verify_run_candidates(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray, tau: int
) -> np.ndarray:
    """Return the verified runs around the candidates, which must be sorted by period and position.

    Within a run, a candidate with its period occurs at least every ``tau`` positions. Candidates are therefore chained,
    and each chain is checked once, from ``tau`` words before its first context to ``tau`` words after its last.
    """
    if not len(positions):
        return np.zeros((3, 0), np.int64)
    breaks = np.flatnonzero((np.diff(periods) != 0) | (np.diff(positions) > tau))
    first = np.append(0, breaks + 1)
    last = np.append(breaks, len(positions) - 1)
    scan_starts = np.maximum(positions[first] - tau, 0)
    scan_sizes = (
        np.minimum(positions[last] + 3 * tau, len(symbols) - periods[first])
        - scan_starts
        + 1
    )
    indices = ranges(scan_starts, scan_sizes)
    shifts = np.repeat(periods[first], scan_sizes)
    matches = symbols[indices] == symbols.take(indices + shifts, mode="clip")
    matches[np.cumsum(scan_sizes) - 1] = False
    starts, ends = _find_true_intervals(matches, (_MIN_REPEATS - 1) * tau)
    runs = np.stack([indices[starts], ends - starts + shifts[starts], shifts[starts]])
    return runs[:, runs[1] >= _MIN_REPEATS * runs[2]]


def _find_true_intervals(
    mask: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each interval of at least ``min_length`` true values."""
    starts, ends = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    long_enough = ends - starts >= min_length
    return starts[long_enough], ends[long_enough]


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    covered = np.zeros(size, bool)
    covered[ranges(starts, ends - starts)] = True
    return covered
