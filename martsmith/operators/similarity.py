"""Similarity self-join for strings within edit distance 2, avoiding all-pairs comparison in large blocks.

Each string gets signatures such that any two similar strings share at least one. A join on the signatures generates
candidate pairs, which are verified against the full strings, so the result is exact. The scheme is chosen by cost:

- In a small block, all strings share a single signature.
- A short string has one signature per way of deleting up to two characters. Similar strings share a deletion variant.
- A long string is split into chunks and probes with only its three rarest. Two edits leave one of them intact in any
  similar string, shifted by at most two positions. Frequent chunks, such as a common prefix, are not used as probes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martsmith.operators.keys import with_unique_key
from martsmith.operators.reshape import union_all
from martsmith.operators.sizes import materialize_if_expensive, get_task_count
from martsmith.operators.skew import join_many_to_many, lookup_join
from martsmith.storage.scratch import materialize, materialize_counted

_SMALL_BLOCK_THRESHOLD = 24
_SHORT_TEXT_THRESHOLD = 32
_CHUNK_WIDTHS = (2, 4, 8)


def find_similar_text_pairs(
    rows: DataFrame, block: Sequence[str], text: str
) -> DataFrame:
    """Return ``(*block, text_a, text_b, distance)`` once per pair of strings in a block at edit distance 1 or 2.

    ``text_a`` is the shorter string, or the one that sorts first if their lengths are equal.
    """
    texts = materialize_if_expensive(
        rows.selectExpr(*block, f"{text} AS text").distinct()
    )
    blocks = (
        texts.groupBy(*block)
        .count()
        .where("count > 1")
        .selectExpr(*block, f"count > {_SMALL_BLOCK_THRESHOLD} AS crowded")
    )
    texts = lookup_join(texts, blocks, block, "inner").selectExpr(
        f"struct({', '.join(block)}) AS block", "text", "crowded"
    )
    texts, large_block_row_count = materialize_counted(
        with_unique_key(texts, "id"), "crowded"
    )

    candidates = _meetings(texts, large_block_row_count > 0)

    for side in ("a", "b"):
        text_lookup = texts.selectExpr(
            f"id AS id_{side}", f"struct(block, length(text) AS size, text) AS {side}"
        )
        candidates = lookup_join(candidates, text_lookup, [f"id_{side}"], "inner")
    return (
        candidates.where("a.block = b.block")
        .selectExpr(
            "a.block.*",
            "least(a, b).text AS text_a",
            "greatest(a, b).text AS text_b",
            "levenshtein(a.text, b.text, 2) AS distance",
        )
        .where("distance > 0")
    )


def _meetings(texts: DataFrame, any_crowds: bool) -> DataFrame:
    """Return candidate pairs ``(id_a, id_b)`` by joining probe signatures to index signatures."""
    probe_df = index_df = texts.where("NOT crowded").selectExpr(
        "id", "xxhash64(block) AS sign"
    )
    if any_crowds:
        large_block_texts = (
            texts.where("crowded")
            .repartition(get_task_count(texts), "id")
            .selectExpr("*", "length(text) AS size")
        )
        long_texts = large_block_texts.where(f"size > {_SHORT_TEXT_THRESHOLD}")
        shared_signatures = materialize(
            union_all([probe_df, _generate_deletion_variants(large_block_texts)])
        )
        chunk_index = materialize(
            _generate_chunks(long_texts, 2).select("id", "sign").distinct()
        )
        probe_df = union_all(
            [
                shared_signatures,
                materialize(_select_rarest_chunks(long_texts, chunk_index)),
            ]
        )
        index_df = union_all([shared_signatures, chunk_index])
    candidates = join_many_to_many(
        probe_df.toDF("id_a", "sign"), index_df.toDF("id_b", "sign"), ["sign"]
    ).where("id_a < id_b")
    return materialize_if_expensive(candidates.select("id_a", "id_b").distinct())


def _generate_deletion_variants(texts: DataFrame) -> DataFrame:
    """Hash each short string with offsets ``i`` and ``j`` deleted. Repeated or out-of-range offsets have no effect."""
    variant_sql = "concat(substr(text, 1, i), substr(text, i + 2, greatest(j - i - 1, 0)), substr(text, j + 2))"
    return (
        texts.where(f"size <= {_SHORT_TEXT_THRESHOLD} + 2")
        .selectExpr(
            "id",
            "text",
            "size",
            "xxhash64(block) AS seed",
            "explode(sequence(0, size)) AS i",
        )
        .selectExpr("*", "explode(sequence(i, size)) AS j")
        .selectExpr("id", f"xxhash64(seed, {variant_sql}) AS sign")
    )


def _generate_chunks(texts: DataFrame, max_shift: int) -> DataFrame:
    """For each chunk width, hash the substrings that start within ``max_shift`` positions of a chunk's start."""
    start_sql = "chunk * width + shift"
    return (
        texts.selectExpr("*", f"explode(array{_CHUNK_WIDTHS}) AS width")
        .selectExpr(
            "*", f"explode(sequence(0, (size + {max_shift}) div width - 1)) AS chunk"
        )
        .selectExpr("*", f"explode(sequence(-{max_shift}, {max_shift})) AS shift")
        .where(f"{start_sql} BETWEEN 0 AND size - width")
        .selectExpr(
            "id",
            "width",
            f"xxhash64(block, width, chunk, substr(text, {start_sql} + 1, width)) AS sign",
        )
    )


def _select_rarest_chunks(texts: DataFrame, chunk_index: DataFrame) -> DataFrame:
    """Select each string's three rarest chunks, at the width with the lowest total frequency in ``chunk_index``."""
    chunk_counts = lookup_join(
        _generate_chunks(texts, 0),
        chunk_index.groupBy("sign").count(),
        ["sign"],
        "inner",
    )
    rarest_three_sql = (
        "slice(sort_array(collect_list(struct(count, sign))), 1, 3) AS three"
    )
    rarest_by_width = chunk_counts.groupBy("id", "width").agg(expr(rarest_three_sql))
    most_selective_sql = "min_by(three.sign, struct(aggregate(three.count, 0L, (total, n) -> total + n), width)) AS signs"
    return (
        rarest_by_width.groupBy("id")
        .agg(expr(most_selective_sql))
        .selectExpr("id", "explode(signs) AS sign")
    )
