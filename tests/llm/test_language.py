import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from martsmith.llm import jobs, language
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import sample_data


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    langs = [lang for lang in SYLLABLES for _ in range(20)]
    texts = [prose(seed, 60, lang) for seed, lang in enumerate(langs)]
    return language.fit(
        documents(
            spark, [*texts, "no label", None, "123"], lang=[*langs, None, "dd", "dd"]
        )
    )


def collect_predictions(spark, model, texts: list) -> list:
    predictions_df = documents(spark, texts).select(
        "doc_id", language.detect_language(col("text"), model).alias("found")
    )
    return [row.found for row in predictions_df.orderBy("doc_id").collect()]


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 40])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(languages):
    codewords = language.build_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        ~np.eye(languages, dtype=bool)
    ]
    assert (
        distances.min() >= max(1, codewords.shape[1] // 4)
        and (np.abs(codewords.sum(axis=0)) < languages).all()
    )


def test_accuracy_on_held_out_documents(spark):
    data_dir = sample_data("sf0.01")
    held_out_df = (
        jobs.document_languages(spark, data_dir)
        .join(jobs.read(spark, data_dir), "doc_id")
        .where("held_out")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_prediction_uses_full_text_rather_than_prefix(spark, model):
    (prediction,) = collect_predictions(
        spark, model, [prose(1, 3000, "bb") + " " + prose(2, 40_000, "cc")]
    )
    assert prediction.lang_pred == "cc" and not prediction.ambiguous


def test_texts_without_letters_are_undetermined_and_others_get_a_known_language(
    spark, model
):
    predictions = collect_predictions(spark, model, EDGE_CASE_TEXTS)
    assert model.languages == list(SYLLABLES)
    assert [tuple(row) for row in predictions[:4]] == [("und", 0.0, False)] * 4
    assert all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in predictions[4:]
    )


def test_text_between_two_codewords_is_flagged_ambiguous(model):
    midpoint = (model.code[0] + model.code[1]) / 2
    losses = model.losses(((8 * midpoint - model.intercepts) / model.slopes)[None])[0]
    assert losses[0] == pytest.approx(losses[1], rel=0.05) and losses[2] > losses[0]
    assert model.predict(pa.array(["xyx"]), min_lead=0.9)["ambiguous"][0]


def test_flags_mixed_texts_and_unknown_scripts_but_not_clean_texts(spark, model):
    mixed = [
        f"{prose(seed, 80, 'aa')} {prose(seed, 80, lang)}"
        for seed in range(100, 150)
        for lang in ("bb", "cc")
    ]
    scripts = [
        {letter: base + letter % 24 for letter in range(97, 123)}
        for base in (0x3B1, 0x430, 0x4E00)
    ]
    unknown_script = [
        prose(seed, 80).translate(script) for seed in range(30) for script in scripts
    ]
    clean = [prose(seed, 40, lang) for seed in range(100, 150) for lang in SYLLABLES]
    ambiguous_rates = [
        np.mean([row.ambiguous for row in collect_predictions(spark, model, texts)])
        for texts in (mixed, unknown_script, clean)
    ]
    assert min(ambiguous_rates[:2]) >= 0.9 and ambiguous_rates[2] < 0.02


def test_decoding_matches_weighted_loss_sum_per_codeword(model):
    texts = pa.array(
        [prose(seed, 1 + seed % 4, lang) for seed in range(30) for lang in SYLLABLES]
    )
    predictions = model.predict(texts, min_lead=0)
    for evidence, lang, score in zip(
        model.evidence(texts), predictions["lang_pred"], predictions["score"]
    ):
        margins = [
            value * slope + intercept
            for value, slope, intercept in zip(evidence, model.slopes, model.intercepts)
        ]
        losses = [
            sum(
                weight * math.exp(-bit * margin / 2)
                for bit, weight, margin in zip(codeword, weights, margins)
            )
            for codeword, weights in zip(model.code, model.trust)
        ]
        assert lang == model.languages[losses.index(min(losses))]
        assert score == pytest.approx(
            min(losses) ** -2 / sum(loss**-2 for loss in losses)
        )


def test_blockwise_classifier_weights_match_direct_ngram_counts(spark):
    alphabets = [
        {letter: letter + 300 + 40 * n for letter in range(97, 123)} for n in range(30)
    ]
    texts = {
        f"l{n:02d}": "a " + prose(n, 40).translate(alphabet)
        for n, alphabet in enumerate(alphabets)
    }
    model = language.fit(documents(spark, list(texts.values()), lang=list(texts)))
    lowercased = language._to_lowercase_bytes(pa.array(texts.values()))
    buckets = [
        np.concatenate(list(language._iter_ngram_buckets(text))) for text in lowercased
    ]
    frequencies = np.array(
        [
            np.bincount(bucket_ids, minlength=len(model.log_ratios)) / len(bucket_ids)
            for bucket_ids in buckets
        ]
    )
    smoothing = 0.1 / frequencies.shape[1]
    for bit, log_ratios in zip(model.code.T, model.log_ratios.T):
        expected = np.log(
            (frequencies[bit > 0].mean(axis=0) + smoothing)
            / (frequencies[bit < 0].mean(axis=0) + smoothing)
        )
        assert np.allclose(log_ratios, expected, atol=1e-5)
    assert np.allclose(model.typical, frequencies @ model.log_ratios)
    assert list(
        model.predict(pa.array(texts.values()), min_lead=0)["lang_pred"]
    ) == list(texts)


def test_fit_handles_empty_and_single_language_training_data(spark):
    assert (
        collect_predictions(spark, language.fit(documents(spark, [])), ["words"])[
            0
        ].lang_pred
        == "und"
    )
    single_language_model = language.fit(documents(spark, ["some words"], lang=["aa"]))
    assert tuple(collect_predictions(spark, single_language_model, ["other"])[0]) == (
        "aa",
        1.0,
        False,
    )


def test_filter_preserves_columns_and_duplicates_and_populates_lang(spark, model):
    docs_df = with_conflicting_columns(
        documents(
            spark, [prose(5, 30, "bb")] * 2 + [None, "1 2"], doc_id=[7, 7, 8, None]
        )
    )
    filtered_df = language.filter_identified_languages(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and [(row.doc_id, row.lang) for row in filtered_df.collect()] == [(7, "bb")] * 2
    )
