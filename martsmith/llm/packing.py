"""Bin-pack pieces into sequences by pairing large pieces, then placing the rest with best-fit decreasing.

Pieces of equal length are interchangeable, so packing is planned from the length histogram, one run of identically
packed sequences at a time. The plan is global, but its size is bounded by the capacity, not by the number of pieces.
"""

import itertools
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martsmith.functions.text import quoted
from martsmith.operators.ordered import OrderedGroups, PrecedingSum
from martsmith.storage.scratch import materialize


class Slots(NamedTuple):
    """Placement of ``count`` pieces of one length, with ``each`` pieces per sequence starting at ``offset``.

    Pieces are ranked by ascending length.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    each: int
    offset: int


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, replacing any existing columns with those names.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Ties in ``length`` are broken by
    a row hash to keep reruns deterministic, and duplicate rows each get their own slot. Raises ``ValueError`` if a
    length is null or outside 1 to ``capacity``. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    tiebreaker = xxhash64(
        *(
            quoted(name)
            for name, dtype in pieces.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )
    rows = materialize(
        pieces.select(
            col("length").cast("long"),
            tiebreaker.alias("tie"),
            struct("*").alias("row"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    schema = ", ".join(f"{name} long" for name in Slots._fields)
    slots = pieces.sparkSession.createDataFrame(plan_slots(histogram, capacity), schema)
    ranked = (
        OrderedGroups.of(rows, [], ["length", "tie"])
        .add(rank=PrecedingSum("1L"))
        .rows()
    )
    # Broadcast the plan: it has at most three runs of sequences per length, each with at most one row per length.
    packed = ranked.join(broadcast(slots), "length").where(
        "rank >= first_rank AND rank < first_rank + count"
    )
    # Duplicate pieces have adjacent ranks, so assign ranks round-robin across a run's sequences to spread them out.
    return packed.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) % (count DIV each) AS sequence_id",
        "offset + (rank - first_rank) DIV (count DIV each) * length AS offset",
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into training rows of ``(sequence_id, doc_ids, offsets, ids)``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Compute slot assignments from a histogram of piece lengths."""
    plan = _PackingPlan(histogram, capacity)
    lengths_desc = sorted(histogram, reverse=True)
    _pair_large_pieces(
        plan, [length for length in lengths_desc if 3 * length > capacity]
    )
    for length in lengths_desc:
        _place_best_fit(plan, length)
    return plan.slots


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.left = dict(sorted(histogram.items()))
        self.capacity = capacity
        self.last_ranks = dict(zip(self.left, itertools.accumulate(self.left.values())))
        self.slots: list[Slots] = []
        self.runs_by_gap: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.sequences = 0

    def open(self, num_sequences: int) -> int:
        self.sequences += num_sequences
        return self.sequences - num_sequences

    def place(
        self,
        length: int,
        start_id: int,
        num_sequences: int,
        per_sequence: int,
        gap: int,
    ) -> int:
        """Place ``per_sequence`` pieces in every sequence of a run and return the remaining capacity of each."""
        if num_sequences and per_sequence:
            first_rank = self.last_ranks[length] - self.left[length]
            self.slots.append(
                Slots(
                    length,
                    first_rank,
                    num_sequences * per_sequence,
                    start_id,
                    per_sequence,
                    self.capacity - gap,
                )
            )
            self.left[length] -= num_sequences * per_sequence
        return gap - per_sequence * length

    def leave(self, start_id: int, num_sequences: int, gap: int) -> None:
        if num_sequences and gap:
            self.runs_by_gap[gap].append((start_id, num_sequences))


def _pair_large_pieces(plan: _PackingPlan, lengths_desc: list[int]) -> None:
    """Greedily pair the longest remaining piece with the longest that still fits, which gives a maximum matching.

    These pieces exceed a third of the capacity, so at most two fit in a sequence.
    """
    for length in lengths_desc:
        for paired_length in (
            other
            for other in lengths_desc
            if other <= min(length, plan.capacity - length)
        ):
            num_pairs = (
                plan.left[length] // 2
                if paired_length == length
                else min(plan.left[length], plan.left[paired_length])
            )
            start_id = plan.open(num_pairs)
            gap = plan.place(length, start_id, num_pairs, 1, plan.capacity)
            plan.leave(
                start_id,
                num_pairs,
                plan.place(paired_length, start_id, num_pairs, 1, gap),
            )
        num_unpaired = plan.left[length]
        start_id = plan.open(num_unpaired)
        plan.leave(
            start_id,
            num_unpaired,
            plan.place(length, start_id, num_unpaired, 1, plan.capacity),
        )


def _place_best_fit(plan: _PackingPlan, length: int) -> None:
    """Place the remaining pieces of ``length`` in the smallest gaps that fit, opening new sequences as needed.

    A gap remains the best fit until no more pieces fit in it, so it is filled in a single step.
    """
    for gap in range(length, plan.capacity + 1):
        per_sequence = gap // length
        while plan.left[length] and (plan.runs_by_gap[gap] or gap == plan.capacity):
            num_needed = -(-plan.left[length] // per_sequence)
            start_id, num_sequences = (
                plan.runs_by_gap[gap].pop()
                if plan.runs_by_gap[gap]
                else (plan.open(num_needed), num_needed)
            )
            num_filled = min(num_sequences, plan.left[length] // per_sequence)
            plan.leave(
                start_id,
                num_filled,
                plan.place(length, start_id, num_filled, per_sequence, gap),
            )
            num_partial = int(num_filled < num_sequences and plan.left[length] > 0)
            plan.leave(
                start_id + num_filled,
                num_partial,
                plan.place(
                    length, start_id + num_filled, num_partial, plan.left[length], gap
                ),
            )
            plan.leave(
                start_id + num_filled + num_partial,
                num_sequences - num_filled - num_partial,
                gap,
            )
