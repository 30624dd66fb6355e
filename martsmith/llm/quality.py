"""A quality classifier trained by positive-unlabelled (PU) learning on trusted documents and unlabelled text.

The class prior, the fraction of good documents in the unlabelled text, comes from best bin estimation on a
trusted-versus-unlabelled classifier (Garg et al., 2021). The scorer then minimises the non-negative unbiased risk
(Kiryo et al., 2017).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from martsmith.llm.arrays import Adam, sigmoid
from martsmith.llm.frames import draw, make_text_udf, sample_by_hash, sanitize_text
from martsmith.llm.statistics import TextCounts

_TRAINING_STEPS = 400
_NUM_FOLDS = 3
# Features measure how far each statistic lies beyond these thresholds, in standard deviations from the trusted mean.
_KNOTS = (1.0, 2.5)


@dataclass(frozen=True)
class QualityModel:
    prior: float
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return sigmoid(
            _build_design_matrix(statistics, self.centre, self.scale) @ self.weights
        )


def fit(
    documents: DataFrame,
    trusted: DataFrame,
    max_rows: int = 10_000,
    prior: float | None = None,
) -> QualityModel:
    """Train with all documents as unlabelled examples and those whose ``doc_id`` is in ``trusted`` as positives.

    At most ``max_rows`` of each kind are sampled, by the hash of their id. ``prior`` is the fraction of good documents,
    and is estimated unless given. Without trusted documents there is nothing to train on, and every text with at least
    one word scores 0.5.
    """
    statistics_udf = make_text_udf(
        lambda texts: {"values": list(compute_text_statistics(texts))},
        "values array<double>",
    )
    num_statistics = compute_text_statistics(pa.array([""])).shape[1]
    doc_id = col("doc_id")
    texts = documents.select("doc_id", "text")

    def sample_statistics(df: DataFrame) -> np.ndarray:
        sampled = sample_by_hash(
            df, max_rows, doc_id, statistics_udf(sanitize_text())["values"]
        )
        return pc.list_flatten(sampled).to_numpy().reshape(-1, num_statistics)

    # The broadcast holds at most max_rows ids.
    trusted_ids = (
        trusted.select("doc_id").distinct().orderBy(draw(doc_id)).limit(max_rows)
    )
    return fit_statistics(
        sample_statistics(texts.join(broadcast(trusted_ids), "doc_id", "left_semi")),
        sample_statistics(texts),
        prior,
    )


def fit_statistics(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
) -> QualityModel:
    if not len(trusted) or not len(unlabelled):
        num_statistics = trusted.shape[1]
        return QualityModel(
            0.5,
            np.zeros(num_statistics),
            np.ones(num_statistics),
            np.zeros(2 * len(_KNOTS) * num_statistics + 1),
        )
    centre = trusted.mean(axis=0)
    scale = trusted.std(axis=0) + 0.01
    positive_features = _build_design_matrix(trusted, centre, scale)
    unlabelled_features = _build_design_matrix(unlabelled, centre, scale)
    prior = (
        estimate_prior(positive_features, unlabelled_features)
        if prior is None
        else prior
    )
    return QualityModel(
        prior,
        centre,
        scale,
        _minimise_risk(positive_features, unlabelled_features, prior),
    )


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score the full text from 0 to 1, higher if it is more likely to be good. Null and wordless texts score 0.

    Duplicate rows get the same score.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        statistics = compute_text_statistics(texts)
        return {"score": np.where(statistics[:, 0] > 0, model.scores(statistics), 0.0)}

    return make_text_udf(score_batch, "score double")(sanitize_text(text))["score"]


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute each text's word count, mean word and line lengths, and repetition and character class ratios."""
    counts = TextCounts.of(texts)
    n_words = np.maximum(counts.words.counts, 1)
    n_lines = np.maximum(counts.n_lines, 1)
    return np.column_stack(
        [
            np.log1p(counts.words.counts),
            np.log1p(counts.word_chars / n_words),
            np.log1p(n_words / n_lines),
            counts.n_dup_lines / n_lines,
            counts.n_repeat_words / n_words,
            np.sqrt(
                counts.characters
                / np.maximum(counts.characters.sum(axis=1, keepdims=True), 1)
            ),
        ]
    )


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior as the ratio of the unlabelled to the positive fraction in the top-scoring bin."""
    if min(len(positives), len(unlabelled)) < 2 * _NUM_FOLDS:
        return 0.5
    scores = [np.zeros(len(positives)), np.zeros(len(unlabelled))]
    for fold in range(_NUM_FOLDS):
        holdout = [
            np.arange(len(features)) % _NUM_FOLDS == fold
            for features in (positives, unlabelled)
        ]
        weights = _fit_logistic_regression(
            positives[~holdout[0]], unlabelled[~holdout[1]]
        )
        scores[0][holdout[0]], scores[1][holdout[1]] = (
            positives[holdout[0]] @ weights,
            unlabelled[holdout[1]] @ weights,
        )
    thresholds = np.sort(scores[0])
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(np.sort(group_scores), thresholds) / len(group_scores)
        for group_scores in scores
    )
    uncertainty = sum(
        np.sqrt(np.log(40) / (2 * len(group_scores))) for group_scores in scores
    )
    best_index = ((unlabelled_tail + uncertainty) / positive_tail).argmin()
    return float(
        np.clip(unlabelled_tail[best_index] / positive_tail[best_index], 0.01, 0.99)
    )


def _build_design_matrix(
    statistics: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    z_scores = (statistics - centre) / scale
    hinge_features = [
        np.log1p(np.maximum(sign * z_scores - knot, 0))
        for knot in _KNOTS
        for sign in (1, -1)
    ]
    return np.column_stack([*hinge_features, np.ones(len(statistics))])


def _run_gradient_descent(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    weight_decay: float,
) -> np.ndarray:
    weights = initial_weights.copy()
    decays = np.append(np.full(len(initial_weights) - 1, weight_decay), 0)
    optimiser = Adam([weights])
    for step in range(_TRAINING_STEPS):
        optimiser.step(
            [gradient_fn(weights) + decays * weights],
            0.1 * (1 - step / _TRAINING_STEPS),
        )
    return weights


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression that separates positive from unlabelled examples."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_grad = sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
        return unlabelled_grad - sigmoid(-positives @ weights) @ positives / len(
            positives
        )

    return _run_gradient_descent(
        compute_gradient, np.zeros(positives.shape[1]), 0.003 + 3 / len(positives)
    )


def _minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Minimise ``prior * R(positives as good) + max(0, R(unlabelled as bad) - prior * R(positives as bad))``.

    Uses the sigmoid loss. When the second term would be negative the model is overfitting, so the step performs
    gradient ascent on that term instead.
    """

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_scores = sigmoid(positives @ weights)
        unlabelled_scores = sigmoid(unlabelled @ weights)
        positive_grad = (
            prior
            * (positive_scores * (1 - positive_scores))
            @ positives
            / len(positives)
        )
        negative_grad = (
            unlabelled_scores * (1 - unlabelled_scores)
        ) @ unlabelled / len(unlabelled) - positive_grad
        if unlabelled_scores.mean() < prior * positive_scores.mean():
            return -negative_grad
        return negative_grad - positive_grad

    return _run_gradient_descent(
        compute_gradient,
        _fit_logistic_regression(positives, unlabelled),
        0.0003 + 0.3 / len(positives),
    )
