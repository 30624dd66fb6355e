"""Mix sources to target weights with systematic sampling, using only DataFrame operations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from martsmith.llm.frames import draw, wrap_rows_with_key, row_key
from martsmith.operators.ordered import OrderedGroups, PrecedingSum
from martsmith.operators.skew import lookup_join
from martsmith.storage.scratch import materialize, materialize_counted

Weights = Sequence[float] | Mapping[str | None, float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Exact decimals keep the prefix sums, and therefore the sample, independent of the summation order across tasks.
_COPIES = "decimal(18,12)"
_SUMMED_COPIES = "decimal(24,12)"
_ROWS = "decimal(12,0)"


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return the number of copies to sample per row: ``(key, doc_id, source, size, source_size, target, copies)``.

    Sizes are word counts. The budget is ``fraction`` of all words and is split across sources by ``weights``: either a
    mapping by source (unlisted sources get 0) or a sequence cycled over the sources in code point order, nulls last.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.

    Within a source, documents are sorted by size. The cumulative sum of their expected copies, shifted by one random
    offset, gives each document an interval, and it is sampled once per integer in that interval. Its copy count is
    therefore its expected count rounded up or down, and a source misses its target by less than its longest document.

    Null and empty texts have size 0, null is treated as a regular source, and ties in size are broken by a hash.
    Duplicate rows get adjacent intervals and are sampled like any other rows.
    """
    intervals = _assign_sampling_intervals(
        documents, weights, fraction, max_epochs, seed
    )
    rows = intervals.withColumn(
        "twins_before", explode(sequence(lit(0), col("rows") - 1))
    )
    return rows.select(
        "key",
        "doc_id",
        "of.source",
        "size",
        "source_size",
        "target",
        _count_copies().alias("copies"),
    )


def mix(
    documents: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row, with all its columns, as many times as ``plan_mix`` specifies. Empty input returns no rows."""
    intervals = _assign_sampling_intervals(
        documents, weights, fraction, max_epochs, seed
    ).where("floor(start + together) > floor(start)")
    intervals, num_duplicate_keys = materialize_counted(
        intervals.select("key", "rows", "start", "expected"), "rows > 1"
    )
    keyed = wrap_rows_with_key(documents, _key())
    rows = keyed.join(intervals.where("rows = 1"), "key").withColumn(
        "twins_before", lit(0)
    )
    if num_duplicate_keys:
        sort_key = struct(
            xxhash64(col("row").cast("string")), monotonically_increasing_id()
        )
        duplicates = materialize(
            lookup_join(
                keyed, intervals.where("rows > 1"), ["key"], "inner"
            ).withColumn("order", sort_key)
        )
        duplicates = (
            OrderedGroups.of(duplicates, ["key"], ["order"])
            .add(twins_before=PrecedingSum("1L"))
            .rows()
        )
        rows = rows.unionByName(duplicates.drop("order"))
    return rows.select(
        "row", explode(array_repeat(lit(0), _count_copies().cast("int")))
    ).select("row.*")


def _assign_sampling_intervals(
    documents: DataFrame,
    weights: Weights,
    fraction: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Return one row per distinct document, with its row count (``rows``) and its sampling interval's ``start``."""
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = documents.select(
        _key().alias("key"),
        "doc_id",
        struct("source").alias("of"),
        word_count.alias("size"),
    )
    distinct_docs = materialize(
        doc_sizes.groupBy("key", "doc_id", "of", "size").agg(count("*").alias("rows"))
    )
    source_targets = materialize(
        _compute_source_targets(distinct_docs, weights, fraction, max_epochs)
    )

    # All sources share one evenly partitioned global ordering, so a large source is spread across many tasks.
    distinct_docs = lookup_join(
        distinct_docs, source_targets, ["of"], "inner"
    ).withColumns(
        {
            "place": draw("key", lit(seed)),
            "together": (col("rows").cast(_ROWS) * col("expected")).cast(
                _SUMMED_COPIES
            ),
        }
    )
    prefix_sums = (
        OrderedGroups.of(distinct_docs, [], ["of", "size", "place", "key"])
        .add(before=PrecedingSum("together"))
        .rows()
    )
    start = col("before") - col("before_source") + draw("of", lit(seed)).cast(_COPIES)
    return prefix_sums.withColumn("start", start.cast(_SUMMED_COPIES))


def _count_copies() -> Column:
    """Count the integers that fall in a row's sampling interval."""
    start = col("start") + col("twins_before").cast(_ROWS) * col("expected")
    return (floor(start + col("expected")) - floor(start)).cast("long")


def _key() -> Column:
    return row_key("doc_id", "source", "text")


def _compute_source_targets(
    distinct_docs: DataFrame, weights: Weights, fraction: float, max_epochs: float
) -> DataFrame:
    """Compute the target word count per source. The unpartitioned windows cover only source totals, not documents."""
    sources = distinct_docs.groupBy(col("of.source").alias("source")).agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        F.sum("rows").cast(_ROWS).alias("rows"),
    )
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        weight = lit([float(weight) for weight in weights])[source_index % len(weights)]
    sources = sources.select(
        "*",
        weight.alias("weight"),
        (col("source_size") * float(max_epochs)).alias("cap"),
    )

    # Water-filling: sources reach their caps in this order. For each source, capping all preceding ones gives a
    # candidate level (words per unit of weight) for the rest. The true level is the maximum candidate.
    cap_window = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "source")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = coalesce(
        F.sum("cap").over(cap_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0.0),
    )
    remaining_weight = F.sum("weight").over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    budget = fraction * F.sum("source_size").over(full_window)
    levels = sources.withColumn(
        "level", try_divide(budget - capped_words, remaining_weight)
    )
    target = least(
        "cap", col("weight") * coalesce(F.max("level").over(full_window), lit(0.0))
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
        _COPIES
    )
    targets = levels.withColumn("target", target).withColumn(
        "expected", expected_copies
    )
    preceding_window = Window.orderBy("source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    source_offset = coalesce(
        F.sum(col("rows") * col("expected"))
        .over(preceding_window)
        .cast(_SUMMED_COPIES),
        lit(0),
    )
    source_key = struct("source").alias("of")
    return targets.select(
        source_key,
        "source_size",
        "target",
        "expected",
        source_offset.alias("before_source"),
    )
