"""Quality filters that compare each text's character class and word distributions with corpus language profiles."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from martsmith.llm.arrays import Words, row_histograms, iter_slices
from martsmith.llm.frames import make_text_udf, repartition_if_small, sanitize_text
from martsmith.llm.statistics import CHAR_CLASSES, TextCounts

_PUNCTUATION = ".,;:!?\"'()"
_FILTER_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, character_distance double, word_distance double, nearest_lang string"
)


@dataclass(frozen=True)
class FilterThresholds:
    """Quality filter thresholds. Distances are base-2 Jensen-Shannon distances, from 0 to 1.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them
    are in repeated trigrams. Each distance threshold is relaxed by ``noise_allowance`` times the divergence expected
    from sampling noise at the text's length. Word distance is only checked for texts with at least
    ``min_words_for_histogram`` words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.28
    min_words_for_histogram: int = 50
    noise_allowance: float = 2.0

    def base_failed(self, counts: TextCounts) -> np.ndarray:
        n_words = counts.words.counts
        return (n_words < self.min_words) | (
            100 * counts.n_repeat_words > self.max_repeat_percent * n_words
        )

    def widened(
        self, threshold: float, num_bins: int, sample_sizes: np.ndarray
    ) -> np.ndarray:
        return np.sqrt(
            threshold**2
            + self.noise_allowance
            * (num_bins - 1)
            / (8 * np.log(2) * np.maximum(sample_sizes, 1))
        )


@dataclass(frozen=True)
class LanguageProfile:
    """Character class and common word counts for one language. The last word bin counts all other words."""

    lang: str | None
    characters: np.ndarray
    common_words: list[str]
    words: np.ndarray


def build_language_profiles(
    documents: DataFrame,
    thresholds: FilterThresholds = FilterThresholds(),
    num_top_words: int = 24,
) -> list[LanguageProfile]:
    """Build one profile per ``lang`` value, including null, from all of its texts that pass the base rules."""
    texts = repartition_if_small(
        documents.select(
            col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
        )
    )
    counts = texts.mapInArrow(
        lambda batches: _count(batches, thresholds),
        "lang string, kind string, item string, n long",
    )
    counts = counts.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    # Each task emits only its local top-k rows, so a language's full vocabulary is never shuffled to one partition.
    rank = row_number().over(
        Window.partitionBy("lang", "kind").orderBy(desc("n"), "item")
    )
    top_items = counts.withColumn("place", rank).where(
        col("place") <= max(num_top_words, len(CHAR_CLASSES))
    )

    counts_by_lang: dict[str | None, dict[str, dict[str, int]]] = {}
    for lang, kind, item, n, _ in top_items.orderBy("lang", "place").collect():
        counts_by_lang.setdefault(lang, {}).setdefault(kind, {})[item] = n
    profiles = []
    for lang, counts_by_kind in counts_by_lang.items():
        top_words = dict(list(counts_by_kind.get("word", {}).items())[:num_top_words])
        word_counts = np.array(
            [
                *top_words.values(),
                counts_by_kind["total"]["words"] - sum(top_words.values()),
            ]
        )
        profiles.append(
            LanguageProfile(
                lang,
                np.array([counts_by_kind["class"][name] for name in CHAR_CLASSES]),
                list(top_words),
                word_counts,
            )
        )
    return profiles


def verdict(
    text: Column,
    profiles: list[LanguageProfile],
    thresholds: FilterThresholds = FilterThresholds(),
) -> Column:
    """Return a struct of the full text's base counts, its distances to the nearest profile, and a ``kept`` flag.

    A text is kept if it passes the base rules and is within both distance thresholds of any one profile, regardless of
    its own language label. Null and empty texts have no words and fail the base rules. Without profiles, only the base
    rules apply and the distances are null. Ties are broken by language name. Duplicate rows get the same result.
    """
    return make_text_udf(
        lambda texts: _evaluate_filters(texts, profiles, thresholds),
        _FILTER_RESULT_SCHEMA,
    )(sanitize_text(text))


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance between each row of counts and the reference counts."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    return np.sqrt(
        np.maximum(_entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2, 0)
    )


def _entropy(probabilities: np.ndarray) -> np.ndarray:
    return -(
        probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
    ).sum(axis=-1)


def _normalize_vocabulary(words: Words) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION).cast(pa.string())


def _count(
    batches: Iterator[pa.RecordBatch], thresholds: FilterThresholds
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(
                pc.is_in(batch["lang"], pa.array([lang], batch["lang"].type))
            )
            partial_counts = [
                table
                for chunk in iter_slices(texts)
                for table in _compute_profile_counts(texts[chunk], thresholds)
            ]
            if partial_counts:
                totals = pa.concat_tables(partial_counts).group_by(
                    ["kind", "item"], use_threads=False
                )
                totals = totals.aggregate([("n", "sum")])
                totals = totals.add_column(
                    0, "lang", pa.repeat(pa.scalar(lang, pa.string()), totals.num_rows)
                )
                yield from totals.rename_columns(
                    ["lang", "kind", "item", "n"]
                ).to_batches()


def _compute_profile_counts(
    texts: pa.Array, thresholds: FilterThresholds
) -> Iterator[pa.Table]:
    counts = TextCounts.of(texts)
    words = counts.words
    passed = ~thresholds.base_failed(counts)
    if not passed.any():
        return
    word_counts = np.bincount(
        words.ids[passed[words.texts]], minlength=len(words.vocabulary)
    )
    for kind, items, n in (
        ("class", pa.array(CHAR_CLASSES), counts.characters[passed].sum(axis=0)),
        ("total", pa.array(["words"]), [word_counts.sum()]),
        (
            "word",
            _normalize_vocabulary(words).filter(word_counts > 0),
            word_counts[word_counts > 0],
        ),
    ):
        yield pa.table({"kind": pa.repeat(kind, len(items)), "item": items, "n": n})


def _evaluate_filters(
    texts: pa.Array, profiles: list[LanguageProfile], thresholds: FilterThresholds
) -> dict[str, object]:
    counts = TextCounts.of(texts)
    words = counts.words
    base_failed = thresholds.base_failed(counts)
    base_metrics = {
        "n_words": words.counts,
        "word_chars": counts.word_chars,
        "n_symbols": counts.of_class("symbol"),
        "n_dup_lines": counts.n_dup_lines,
        "n_repeat_words": counts.n_repeat_words,
        "base_failed": base_failed,
    }
    if not profiles:
        null_metrics = dict.fromkeys(
            ("character_distance", "word_distance", "nearest_lang"), [None] * len(texts)
        )
        return base_metrics | null_metrics | {"kept": ~base_failed}

    vocabulary = _normalize_vocabulary(words)
    char_threshold = thresholds.widened(
        thresholds.max_character_distance,
        len(CHAR_CLASSES),
        counts.characters.sum(axis=1),
    )
    skip_word_check = words.counts < thresholds.min_words_for_histogram
    char_distances = []
    word_distances = []
    matches_any_profile = np.zeros(len(texts), bool)
    for profile in profiles:
        num_bins = len(profile.words)
        word_bins = (
            pc.index_in(vocabulary, pa.array(profile.common_words, pa.string()))
            .fill_null(num_bins - 1)
            .to_numpy()
        )
        word_distances.append(
            jensen_shannon_distance(
                row_histograms(
                    words.texts, word_bins[words.ids], (len(texts), num_bins)
                ),
                profile.words,
            )
        )
        char_distances.append(
            jensen_shannon_distance(counts.characters, profile.characters)
        )
        passes_word_check = skip_word_check | (
            word_distances[-1]
            <= thresholds.widened(thresholds.max_word_distance, num_bins, words.counts)
        )
        matches_any_profile |= passes_word_check & (
            char_distances[-1] <= char_threshold
        )
    nearest = (np.array(char_distances) + np.array(word_distances)).argmin(axis=0)
    row_ids = np.arange(len(texts))
    return base_metrics | {
        "kept": matches_any_profile & ~base_failed,
        "character_distance": np.array(char_distances)[nearest, row_ids],
        "word_distance": np.array(word_distances)[nearest, row_ids],
        "nearest_lang": [profiles[index].lang for index in nearest],
    }
