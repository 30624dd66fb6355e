import hashlib
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from martsmith.llm import jobs
from martsmith.llm.periodic_runs import find_periodic_runs, find_synchronising_positions
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_row_multiset


def reference_periodic_runs(
    words: list[str], min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Find (start, length, period) runs by brute force, keeping the smallest period for each span."""
    period_by_span: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = bytes(a == b for a, b in zip(words, words[period:]))
        for match in re.finditer(
            b"\x01{%d,}" % (max(min_words, min_repeats * period) - period), match_mask
        ):
            period_by_span.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(words: list[str]) -> tuple:
    runs = reference_periodic_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed)
        ),
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate nested repeats from a small vocabulary, often truncated near the four-period threshold."""
    if not depth:
        return rng.choices("ab" if rng.random() < 0.7 else "abcdé", k=rng.randint(1, 4))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, rng.randrange(depth))
    ]
    length = len(unit) * rng.choice([1, 3, 4, 4, 4, 5, 9]) + rng.randint(-1, 2)
    return (unit * 12)[:length] + rng.choices("abc", k=rng.randint(0, 2))


def test_report_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [
        " ".join(make_nested_repeats(rng, rng.randint(1, 4))[:900]) for _ in range(600)
    ]
    for period in range(1, 70):
        unit = ["a"] * (period - 1) + ["b"]
        texts += [
            " ".join((unit * 5)[shift : shift + 4 * period - trim])
            for shift in (0, 1)
            for trim in (0, 1)
        ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "a " * 6,
        "a A " * 3,
        "x\ty\n" * 4 + "z " * 4 + "p q " * 4,
    ]
    report_df = jobs.build_periodic_run_report(
        with_conflicting_columns(documents(spark, texts))
    )
    assert to_row_multiset(report_df) == Counter(
        (doc_id, *reference_report(split_words(text)))
        for doc_id, text in enumerate(texts)
    )


def test_finds_very_long_and_very_short_periods_in_long_texts(spark):
    unit = " ".join(f"w{i}" for i in range(50_001))
    texts = [f"begin {' '.join([unit] * 4)} w0 end", "ha " * 300_000]
    runs_df = documents(spark, texts).select(
        "doc_id", find_periodic_runs(col("text")).alias("found")
    )
    assert to_row_multiset(
        runs_df.select("doc_id", "found.runs", "found.collapsed")
    ) == {
        (0, ((1, 200_005, 50_001),), f"begin {unit} end"): 1,
        (1, ((0, 300_000, 1),), "ha"): 1,
    }


def test_stricter_thresholds_return_fewer_runs(spark):
    text = f"{'a b ' * 5}{'c ' * 11}{f'{prose(0, 9)} ' * 6}"
    runs = (
        documents(spark, [text])
        .select(find_periodic_runs(col("text"), 6, 12)["runs"])
        .first()[0]
    )
    assert (
        list(map(tuple, runs))
        == reference_periodic_runs(text.split(), 6, 12)
        == [(21, 54, 9)]
    )
    with pytest.raises(ValueError, match="at least 4"):
        find_periodic_runs(col("text"), min_repeats=3)


def test_synchronising_positions_are_sparse_and_consistent_with_bounded_gaps():
    tau, period = 32, 500
    window_hashes = np.tile(
        np.random.default_rng(0).integers(2**63, size=period, dtype=np.uint64), 6
    )
    positions = find_synchronising_positions(
        window_hashes, np.zeros(len(window_hashes), bool), tau
    )
    assert (
        np.diff(positions).max() <= tau
        and len(positions) < 3 * len(window_hashes) / tau
    )
    assert set(positions[positions < period] + period) == set(
        positions[(positions // period) == 1]
    )
    assert not len(
        find_synchronising_positions(
            window_hashes, np.ones(len(window_hashes), bool), tau
        )
    )
