"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. One binary n-gram classifier per bit separates languages with that bit set from the rest,
and loss-weighted decoding (Escalera, Pujol and Radeva, 2008) picks the codeword nearest to the classifiers' margins.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, expr, lit, struct

from martsmith.llm.arrays import sigmoid, iter_slices
from martsmith.llm.frames import (
    draw,
    make_text_udf,
    repartition_if_small,
    sanitize_text,
)
from martsmith.storage.scratch import materialize, own_scratch

UNDETERMINED = "und"

_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_BUCKETS_PER_BLOCK = 1 << 12
# For n-grams of 2, 3 and 4 bytes: the mask that extracts them from a 32-bit word, and their hash multiplier.
_NGRAM_HASH_PARAMS = (
    (0xFFFF, 0x9E3779B1),
    (0xFFFFFF, 0x85EBCA77),
    (0xFFFFFFFF, 0xC2B2AE3D),
)
_WINDOW_BYTES = 1 << 16
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
# Pseudocount added to a text's n-gram count when averaging evidence, so short texts get small margins.
_NEUTRAL_NGRAMS = 12
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    Matrices have one column per bit. ``log_ratios`` has one row per n-gram bucket, and the others one per language.
    ``typical`` holds each language's centroid: the mean evidence of its texts, locating its codeword in evidence space.
    """

    languages: list[str]
    code: np.ndarray
    log_ratios: np.ndarray
    typical: np.ndarray
    slopes: np.ndarray
    intercepts: np.ndarray
    trust: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the mean n-gram log-likelihood ratio for each text and bit."""
        scores = np.zeros((len(texts), self.code.shape[1]))
        for row, text in zip(scores, _to_lowercase_bytes(texts)):
            ngram_count = _NEUTRAL_NGRAMS
            for buckets in _iter_ngram_buckets(text):
                row += np.ones(len(buckets), np.float32) @ self.log_ratios.take(
                    buckets, axis=0
                )
                ngram_count += len(buckets)
            row /= ngram_count
        return scores

    def losses(self, evidence: np.ndarray) -> np.ndarray:
        """Return the exponential loss for each text and language codeword, weighting bits by their accuracy."""
        margins = np.clip(evidence * self.slopes + self.intercepts, -30, 30) / 2
        return (
            np.exp(-margins) @ (self.trust * (self.code > 0)).T
            + np.exp(margins) @ (self.trust * (self.code < 0)).T
        )

    def leads(self, evidence: np.ndarray, predicted: np.ndarray) -> np.ndarray:
        """Return each text's normalized margin: 1 at the predicted language's centroid, 0 halfway to any other.

        Losses cannot detect ambiguity: the classifiers saturate even when a language has only a slight majority.
        """
        leads = np.ones(len(evidence))
        for language in np.unique(predicted):
            deltas = self.typical - self.typical[language]
            mask = predicted == language
            projections = (
                (evidence[mask] - self.typical[language])
                @ deltas.T
                / np.maximum((deltas * deltas).sum(axis=1), 1e-12)
            )
            leads[mask] = 1 - 2 * projections.max(axis=1)
        return leads

    def predict(self, texts: pa.Array, min_lead: float) -> dict[str, np.ndarray]:
        scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        labels = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        lead = np.zeros(len(texts))
        if scorable.any():
            evidence = self.evidence(texts.filter(scorable))
            weights = self.losses(evidence) ** -2
            predicted = weights.argmax(axis=1)
            labels[scorable] = np.array(self.languages, object)[predicted]
            score[scorable], lead[scorable] = weights.max(axis=1) / weights.sum(
                axis=1
            ), self.leads(evidence, predicted)
        return {
            "lang_pred": labels,
            "score": score,
            "ambiguous": scorable & (lead < min_lead),
        }


@own_scratch()
def fit(labelled: DataFrame, calibration_rows: int = 2000) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    N-grams are counted over all rows. Each bit's slope and intercept and the decoding weights are fitted on a balanced
    stratified sample of at most ``calibration_rows`` times the number of languages. Model size depends on the number
    of languages, not rows. Only the model is collected to the driver; the n-gram counts stay on the cluster.
    """
    examples = repartition_if_small(
        labelled.select(
            sanitize_text().alias("text"), col("lang").cast("string").alias("lang")
        )
    )
    examples = examples.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts_df = examples.mapInArrow(_count_ngrams, "lang string, bucket int, n long")
    counts_df = materialize(
        counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    sum_exprs = (expr(f"sum(if(bucket {op} {_BUCKETS}, n, 0))") for op in "<=")
    totals = sorted(
        counts_df.groupBy("lang")
        .agg(*sum_exprs)
        .toDF("lang", "ngrams", "texts")
        .collect()
    )
    languages = [row.lang for row in totals]

    code = build_codewords(len(languages))
    n_bits = code.shape[1]
    uniform_weights = np.full(code.shape, 1 / n_bits)
    log_ratios, centroids = _fit_classifiers(
        counts_df, {row.lang: row.ngrams for row in totals}, code
    )
    model = LanguageModel(
        languages,
        code,
        log_ratios,
        centroids,
        np.ones(n_bits),
        np.zeros(n_bits),
        uniform_weights,
    )
    if len(languages) < 2:
        return model
    return _calibrate_model(
        model, examples, {row.lang: row.texts for row in totals}, calibration_rows
    )


def detect_language(
    text: Column, model: LanguageModel, min_lead: float = 0.25
) -> Column:
    """Return ``struct(lang_pred, score, ambiguous)``, computed over the full text regardless of length.

    ``score`` is the normalized confidence in the predicted language. ``ambiguous`` is true when the margin (0 at a tie
    with another language, 1 at the predicted language's centroid) is below ``min_lead``, as with mixed-language texts
    and unknown scripts. Ties are broken alphabetically. The result is ``und`` with score 0 if the text is null or has
    no letters, or if the model had no training examples. Duplicate rows get identical predictions.
    """
    schema = "lang_pred string, score double, ambiguous boolean"
    predict_udf = make_text_udf(lambda texts: model.predict(texts, min_lead), schema)
    return predict_udf(sanitize_text(text))


def filter_identified_languages(
    documents: DataFrame, model: LanguageModel
) -> DataFrame:
    """Drop rows with an undetermined or ambiguous language, and fill null ``lang`` values with the prediction."""
    scored = repartition_if_small(documents).select(
        struct("*").alias("row"), detect_language(col("text"), model).alias("found")
    )
    identified = scored.where((col("found.score") > 0) & ~col("found.ambiguous"))
    labelled_row = col("row").withField("lang", coalesce("row.lang", "found.lang_pred"))
    return identified.select(labelled_row.alias("row")).select("row.*")


def build_codewords(n_languages: int) -> np.ndarray:
    """Return a -1/+1 code matrix: exhaustive for a few languages, otherwise the best-separated random candidate."""
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, max(2, 2 ** (n_languages - 1)))
        return np.where(splits >> np.arange(n_languages)[:, None] & 1, 1.0, -1.0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_splits = np.broadcast_to(
        (np.arange(n_languages) % 2 * 2.0 - 1)[:, None], (200, n_languages, n_bits)
    )
    candidates = np.random.default_rng(0).permuted(balanced_splits, axis=1)
    return min(
        candidates,
        key=lambda code: (code @ code.T - 2 * n_bits * np.eye(n_languages)).max(),
    )


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()


def _iter_ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield hash buckets for the byte n-grams of the text's words, one window at a time."""
    letters = b" " + b" ".join(text.translate(_LETTERS_ONLY_TABLE).split()) + b"   "
    words = np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,))
    for start in range(0, len(words), _WINDOW_BYTES):
        window = words[start : start + _WINDOW_BYTES].copy()
        hashes = [
            (window & np.uint32(mask)) * np.uint32(multiplier)
            for mask, multiplier in _NGRAM_HASH_PARAMS
        ]
        yield np.concatenate(hashes) >> np.uint32(32 - _BUCKET_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language and bucket. An extra bucket at index ``_BUCKETS`` holds the number of texts."""
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(_BUCKETS + 1, np.int64)
            counts[-1] = len(texts)
            for chunk in iter_slices(texts, 1 << 19):
                buckets = [
                    window
                    for text in _to_lowercase_bytes(texts[chunk])
                    for window in _iter_ngram_buckets(text)
                ]
                counts += np.bincount(np.concatenate(buckets), minlength=len(counts))
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": [language] * len(nonzero),
                    "bucket": nonzero.astype(np.int32),
                    "n": counts[nonzero],
                }
            )


def _fit_classifiers(
    counts_df: DataFrame, ngram_totals: dict[str, int], code: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the model's log ratios and centroids on the executors, one block of buckets per group."""

    def fit_block(key: tuple[pa.Scalar, ...], counts: pa.Table) -> pa.Table:
        rows = pc.index_in(
            counts["lang"], pa.array(list(ngram_totals), pa.string())
        ).to_numpy()
        freqs = np.zeros((len(ngram_totals), _BUCKETS_PER_BLOCK))
        totals = np.array(list(ngram_totals.values()))
        freqs[rows, counts["bucket"].to_numpy() % _BUCKETS_PER_BLOCK] = (
            counts["n"].to_numpy() / totals[rows]
        )
        ratios = _compute_log_ratios(freqs, code)
        record = {
            "block": key[0].as_py(),
            "ratios": ratios.tobytes(),
            "typical": (freqs @ ratios).tobytes(),
        }
        return pa.Table.from_pylist([record])

    blocks = counts_df.where(col("bucket") < _BUCKETS).selectExpr(
        "*", f"bucket DIV {_BUCKETS_PER_BLOCK} AS block"
    )
    fitted_blocks = blocks.groupBy("block").applyInArrow(
        fit_block, "block long, ratios binary, typical binary"
    )
    n_bits = code.shape[1]
    log_ratios = np.zeros(
        (_BUCKETS // _BUCKETS_PER_BLOCK, _BUCKETS_PER_BLOCK * n_bits), np.float32
    )
    centroids = np.zeros(code.shape)
    for block, ratios, partial_centroids in sorted(fitted_blocks.collect()):
        log_ratios[block] = np.frombuffer(ratios, np.float32)
        centroids += np.frombuffer(partial_centroids).reshape(code.shape)
    return log_ratios.reshape(_BUCKETS, n_bits), centroids


def _compute_log_ratios(freqs: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute Naive Bayes log ratios between each bit's two classes, weighting languages equally within a class."""
    class_freqs = [
        freqs.T @ (mask / np.maximum(mask.sum(axis=0), 1))
        for mask in (code > 0, code < 0)
    ]
    smoothing = 0.1 / _BUCKETS
    return np.log((class_freqs[0] + smoothing) / (class_freqs[1] + smoothing)).astype(
        np.float32
    )


def _calibrate_model(
    model: LanguageModel, examples: DataFrame, text_counts: dict[str, float], limit: int
) -> LanguageModel:
    evidence_udf = make_text_udf(
        lambda texts: {"evidence": list(model.evidence(texts))},
        "evidence array<double>",
    )
    fractions = create_map(
        *(
            lit(value)
            for lang, count in text_counts.items()
            for value in (lang, limit / count)
        )
    )
    sample_df = examples.where(draw("text") < fractions[col("lang")])
    sample_df = sample_df.select(
        "lang",
        draw("text").alias("draw"),
        evidence_udf("text")["evidence"].alias("evidence"),
    ).distinct()
    sample = sample_df.orderBy("draw", "lang").limit(limit * len(text_counts)).toArrow()
    if not sample.num_rows:
        return model
    evidence = (
        pc.list_flatten(sample["evidence"]).to_numpy().reshape(sample.num_rows, -1)
    )
    labels = pc.index_in(sample["lang"], pa.array(model.languages)).to_numpy()
    targets = model.code[labels]
    slopes, intercepts = np.array(
        [_fit_platt_scaling(*bit_data) for bit_data in zip(evidence.T, targets.T)]
    ).T

    n_correct = np.ones(model.code.shape)
    np.add.at(n_correct, labels, (evidence * slopes + intercepts) * targets > 0)
    return replace(
        model,
        slopes=slopes,
        intercepts=intercepts,
        trust=n_correct / n_correct.sum(axis=1, keepdims=True),
    )


def _fit_platt_scaling(evidence: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic slope and intercept with damped Newton steps, starting from the uncalibrated classifier."""
    features = np.column_stack([evidence, np.ones(len(evidence))])
    initial_params = np.array([1.0, 0.0])
    ridge = np.diag([0.02, 1.0])
    params = initial_params.copy()
    for _ in range(40):
        probs = sigmoid(features @ params)
        gradient = features.T @ (probs - (targets > 0)) + ridge @ (
            params - initial_params
        )
        params -= 0.5 * np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + ridge, gradient
        )
    return params
