import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, expr, lit, when

from martsmith.definitions import load_definition
from martsmith.llm import divergence, jobs, quality
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, assert_results_equal, run_sql, sample_data


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_pu_learning_recovers_class_prior_and_unlabelled_negatives(prior):
    rng = np.random.default_rng(1)
    is_positive = rng.random(4000) < prior
    unlabelled = rng.standard_normal((4000, 3)) + np.where(is_positive, 0, 6)[
        :, None
    ] * [1, 0, 0]
    model = quality.fit_statistics(rng.standard_normal((1500, 3)), unlabelled)
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert ((model.scores(unlabelled) >= 0.5) == is_positive).mean() > 0.97


def test_per_class_recall_on_held_out_documents(spark):
    data_dir = sample_data("sf0.01")
    held_out_df = (
        jobs.quality_scores(spark, data_dir)
        .join(jobs.read(spark, data_dir, "labels"), "doc_id")
        .where("held_out")
    )
    recall_by_label = dict(
        held_out_df.groupBy("quality")
        .agg(avg(expr("int(predicted = quality)")))
        .collect()
    )
    assert recall_by_label[0] > 0.85 and recall_by_label[1] > 0.95


@pytest.mark.parametrize("trusted", [0, 1, 30])
def test_scores_edge_case_texts_for_any_number_of_positive_examples(spark, trusted):
    texts = [
        *(prose(seed, 80) for seed in range(40)),
        *EDGE_CASE_TEXTS,
        prose(0, 100_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    model = quality.fit(docs_df, docs_df.where(f"doc_id < {trusted}"))
    scored_df = docs_df.where("doc_id >= 40").select(
        "doc_id", quality.quality_score(col("text"), model).alias("found")
    )
    scores = [row.found for row in scored_df.orderBy("doc_id").collect()]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert trusted or set(scores[3:]) == {0.5}


def test_base_counts_match_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d",
        "a a a a",
        "x\n \nx\n \nx\r\nx",
        "a#b *$ %&|<>",
        (prose(1, 40) + "\n") * 900,
    ]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, list(enumerate(texts))),
        tmp_path / "documents.parquet",
    )
    for data_dir in (str(tmp_path), sample_data("sf0.001")):
        expected = run_sql(data_dir, load_definition("base_quality_counts"))
        assert_results_equal(
            jobs.quality_rule_verdicts(spark, data_dir).select(*expected.column_names),
            expected,
        )


def test_jensen_shannon_distance_is_0_for_equal_and_1_for_disjoint_distributions():
    distances = divergence.jensen_shannon_distance(
        np.array([[2, 6, 0], [0, 0, 5]]), np.array([1, 3, 0])
    )
    assert distances == pytest.approx([0, 1], abs=1e-6)


def test_rejects_texts_matching_no_language_profile_and_ignores_wrong_labels(spark):
    clean_texts = [
        prose(seed, 60 + 20 * seed, lang) for lang in ("aa", "bb") for seed in range(30)
    ]
    keywords = " ".join(f"kalomi{'nu' * n}" for n in range(200))
    low_quality_texts = [
        prose(1, 300).upper(),
        prose(2, 300).replace(" ", "### "),
        keywords,
    ]
    labelled_df = documents(spark, clean_texts, lang=["aa"] * 30 + [None] * 30)
    verdict_col = divergence.verdict(
        col("text"),
        divergence.build_language_profiles(with_conflicting_columns(labelled_df)),
    )
    results_df = documents(
        spark, clean_texts + low_quality_texts + ["too short"], lang=["bb"] * 64
    ).select("doc_id", verdict_col.alias("found"))
    assert [row.found.kept for row in results_df.orderBy("doc_id").collect()] == [
        True
    ] * 60 + [False] * 4


def test_only_base_rules_apply_without_language_profiles(spark):
    assert (
        divergence.build_language_profiles(documents(spark, []))
        == divergence.build_language_profiles(documents(spark, [None, "short"]))
        == []
    )
    result = (
        documents(spark, [prose(1, 50).upper()])
        .select(divergence.verdict(col("text"), []))
        .first()[0]
    )
    assert result.kept and result.character_distance is None


def test_fitted_weights_are_a_local_minimum_of_non_negative_risk():
    rng, prior = np.random.default_rng(2), 0.6
    positives = rng.standard_normal((400, 1))
    unlabelled = rng.standard_normal((900, 1)) + 2.5 * (rng.random((900, 1)) > prior)
    model = quality.fit_statistics(positives, unlabelled, prior)

    def compute_risk(weights: np.ndarray) -> float:
        candidate_model = quality.QualityModel(
            prior, model.centre, model.scale, weights
        )
        positive_mean, unlabelled_mean = (
            sum(candidate_model.scores(features)) / len(features)
            for features in (positives, unlabelled)
        )
        return prior * (1 - positive_mean) + max(
            0, unlabelled_mean - prior * positive_mean
        )

    perturbed_weights = model.weights + 0.1 * rng.standard_normal(
        (50, len(model.weights))
    )
    assert compute_risk(model.weights) < min(
        map(compute_risk, perturbed_weights)
    ) + 0.003 and compute_risk(model.weights) < 0.5 * compute_risk(0 * model.weights)


def test_word_distances_match_jensen_shannon_formula_and_determine_filtering(spark):
    def compute_word_distribution(texts: list[str]) -> dict:
        words = " ".join(texts).replace(".", "").split()
        counts = Counter(word if word in profile.common_words else "" for word in words)
        return {word: count / len(words) for word, count in counts.items()}

    def compute_js_distance(p: dict, q: dict) -> float:
        mixture = {word: (p.get(word, 0) + q.get(word, 0)) / 2 for word in p | q}
        return math.sqrt(
            sum(
                probs[word] * math.log2(probs[word] / mixture[word])
                for probs in (p, q)
                for word in probs
            )
            / 2
        )

    corpus = [prose(seed, 300) for seed in range(30)]
    (profile,) = divergence.build_language_profiles(documents(spark, corpus))
    texts = [
        prose(99, 3000),
        " ".join(word for word in prose(98, 3000).split() if len(word) > 3),
    ]
    results_df = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(divergence.verdict(col("text"), [profile]))
    )
    results = [row[0] for row in results_df.collect()]
    assert [row.word_distance for row in results] == pytest.approx(
        [
            compute_js_distance(
                compute_word_distribution([t]), compute_word_distribution(corpus)
            )
            for t in texts
        ]
    )
    assert [row.kept for row in results] == [True, False]


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    data_dir = sample_data("sf0.001")
    for table, column, wrong_label in [
        ("documents", "lang", lit("zz")),
        ("labels", "quality", 1 - col("quality")),
    ]:
        corrupted_col = when(jobs.held_out(), wrong_label).otherwise(col(column))
        jobs.read(spark, data_dir, table).withColumn(
            column, corrupted_col
        ).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (jobs.document_languages, jobs.quality_scores):
        assert_results_equal(job(spark, str(tmp_path)), job(spark, data_dir).toArrow())
