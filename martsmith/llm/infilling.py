"""Build fill-in-the-middle (FIM) training texts (Bavarian et al., 2022) using a secondary sort.

Each text is split into chunks of units, keyed by document and output offset. A single
``repartitionAndSortWithinPartitions`` then delivers each document's chunks in output order, so they can be hashed
incrementally. As a round-trip check, the output is split at its sentinels and sorted back into the original order.
A document's chunks are already in the same partition by then, so the second sort needs no extra shuffle.
"""

import hashlib
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, octet_length, split, when, xxhash64

from martsmith.llm.frames import repartition_if_small, sanitize_text

_RESULT_SCHEMA = (
    "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
    "output_sha256 string, restored_sha256 string, output string"
)
_PREFIX, _MIDDLE, _SUFFIX = range(3)
_SECTION_ORDER = {
    "psm": (_PREFIX, _SUFFIX, _MIDDLE),
    "spm": (_SUFFIX, _PREFIX, _MIDDLE),
}


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of documents are transformed, and ``suffix_first_percent`` of those use SPM order.

    Both sampling decisions and both split points are derived from the SHA-256 of ``<seed>:<doc_id>``. ``sentinels``
    mark the start of the prefix, middle and suffix, respectively.
    """

    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        nested = any(a in b for a, b in itertools.permutations(self.sentinels, 2))
        suffixes = (
            sentinel[start:]
            for sentinel in self.sentinels
            for start in range(1, len(sentinel))
        )
        if nested or any(
            sentinel.startswith(suffix)
            for suffix in suffixes
            for sentinel in self.sentinels
        ):
            raise ValueError(
                "Sentinels that can overlap would make the output ambiguous"
            )


class _SplitPlan(NamedTuple):
    """A document's split metadata, emitted as a header record that sorts before its chunks."""

    doc_id: int | None
    n: int
    form: str
    prefix_chars: int | None = None
    middle_chars: int | None = None


def apply_fim_transform(
    documents: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    *,
    with_output: bool = True,
    units_per_chunk: int = 2048,
    partition_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each row's FIM ``output``, its ``form`` (psm, spm or plain), and digests of the output and restored text.

    A unit is a run of ASCII letters or any other single code point. ``n`` is the unit count, and splits fall on unit
    boundaries. ``prefix_chars`` and ``middle_chars`` are null for plain rows. Null text is treated as empty, and
    texts that are empty or contain a sentinel stay plain. Duplicate rows are preserved and get identical results. A
    null ``doc_id`` is hashed as the empty string, and empty input returns no rows. Each task sorts about
    ``partition_bytes`` of text.
    """
    texts = (
        repartition_if_small(documents)
        .select(col("doc_id").cast("long"), sanitize_text().cast("binary"))
        .toDF("doc_id", "text")
    )
    rows = texts.select("*", xxhash64("doc_id", "text")).rdd
    text_bytes = documents.select(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = max(
        math.ceil(text_bytes / partition_bytes), rows.getNumPartitions(), 1
    )

    def split_partition(partition_id: int, rows: Iterable[tuple]) -> Iterator[tuple]:
        # Number duplicates to give them distinct keys across partitions, regardless of row order on a task retry.
        occurrences = Counter()
        for doc_id, text, row_hash in rows:
            occurrences[row_hash] += 1
            for offset, chunk in _split_document(
                doc_id, bytes(text), config, units_per_chunk
            ):
                yield (row_hash, partition_id, occurrences[row_hash], offset), chunk

    def assemble_partition(records: Iterable[tuple]) -> Iterator[tuple]:
        for _, doc_records in itertools.groupby(
            records, key=lambda record: record[0][:-1]
        ):
            yield _assemble_document(
                (chunk for _, chunk in doc_records), config, with_output
            )

    chunks_rdd = rows.mapPartitionsWithIndex(split_partition)
    sorted_rdd = chunks_rdd.repartitionAndSortWithinPartitions(
        num_partitions, lambda key: sum(key[:-1])
    )
    result = documents.sparkSession.createDataFrame(
        sorted_rdd.mapPartitions(assemble_partition), _RESULT_SCHEMA, verifySchema=False
    )
    return result if with_output else result.drop("output")


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from a stored FIM output."""
    sections = split(output, "|".join(map(re.escape, config.sentinels)))
    text = when(form == "plain", output)
    for name, order in _SECTION_ORDER.items():
        text = text.when(
            form == name,
            concat(*(sections[1 + order.index(section)] for section in sorted(order))),
        )
    return text


def _split_document(
    doc_id: int | None, text: bytes, config: InfillingConfig, units_per_chunk: int
) -> Iterator[tuple[int, tuple | bytes]]:
    """Yield the split plan, then the sentinels and chunks in input order, each with its byte offset in the output."""
    data = np.frombuffer(text, np.uint8)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_char_start = data & 0xC0 != 0x80
    is_unit_start = np.append(is_char_start, True)
    is_unit_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    unit_bounds = np.flatnonzero(is_unit_start)
    n_units = len(unit_bounds) - 1
    sentinels = [sentinel.encode() for sentinel in config.sentinels]

    def iter_chunks(first: int, last: int, offset: int) -> Iterator[tuple[int, bytes]]:
        bounds = [
            *unit_bounds[first:last:units_per_chunk].tolist(),
            int(unit_bounds[last]),
        ]
        return (
            (offset + start - bounds[0], text[start:end])
            for start, end in itertools.pairwise(bounds)
        )

    key = f"{config.seed}:{'' if doc_id is None else doc_id}"
    split_a, split_b, fim_hash, spm_hash = np.frombuffer(
        hashlib.sha256(key.encode()).digest(), ">u4"
    )[:4].tolist()
    if (
        not text
        or fim_hash % 100 >= config.percent
        or any(sentinel in text for sentinel in sentinels)
    ):
        yield -1, tuple(_SplitPlan(doc_id, n_units, "plain"))
        yield from iter_chunks(0, n_units, 0)
        return

    form = "spm" if spm_hash % 100 < config.suffix_first_percent else "psm"
    sections = list(
        itertools.pairwise(
            [0, *sorted([split_a % (n_units + 1), split_b % (n_units + 1)]), n_units]
        )
    )
    char_counts = (
        int(np.count_nonzero(is_char_start[unit_bounds[first] : unit_bounds[last]]))
        for first, last in sections[:2]
    )
    yield -1, tuple(_SplitPlan(doc_id, n_units, form, *char_counts))
    sizes = [
        len(sentinel) + int(unit_bounds[last] - unit_bounds[first])
        for sentinel, (first, last) in zip(sentinels, sections)
    ]
    order = _SECTION_ORDER[form]
    for section, (first, last) in enumerate(sections):
        offset = sum(sizes[preceding] for preceding in order[: order.index(section)])
        yield offset, sentinels[section]
        yield from iter_chunks(first, last, offset + len(sentinels[section]))


def _assemble_document(
    chunks: Iterator[tuple | bytes], config: InfillingConfig, with_output: bool
) -> tuple:
    """Build a result row from a split plan and sorted chunks. Restoration uses only the form and the output bytes."""
    plan = _SplitPlan(*next(chunks))
    output_digest = hashlib.sha256()
    restored_digest = hashlib.sha256()
    section_by_sentinel = (
        {}
        if plan.form == "plain"
        else {s.encode(): i for i, s in enumerate(config.sentinels)}
    )
    output, content_chunks, section = [], [], _PREFIX
    for chunk in chunks:
        output_digest.update(chunk)
        output.append(chunk)
        if chunk in section_by_sentinel:
            section = section_by_sentinel[chunk]
        else:
            content_chunks.append((section, len(output), chunk))
    for _, _, chunk in sorted(content_chunks):
        restored_digest.update(chunk)
    text = b"".join(output).decode() if with_output else None
    return *plan, output_digest.hexdigest(), restored_digest.hexdigest(), text
