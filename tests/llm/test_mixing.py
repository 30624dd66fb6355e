import itertools
import math
import random
import re

import pytest
from pyspark.sql.functions import lit, struct

from martsmith.llm import mixing
from martsmith.llm.frames import draw
from martsmith.storage import scratch
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import LARGE_DATA_SETTINGS, to_row_multiset, settings

SOURCES = ["B", "a", "z", "é", "￿", "😀", None]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = rng.choices(SOURCES, [1, 30, 8, 4, 20, 2, 6], k=900)
    texts = [
        (
            rng.choice([None, "", " \t", "a b"])
            if n % 50 == 0
            else "w\n" * rng.randint(1, 60)
        )
        for n in range(900)
    ]
    return with_conflicting_columns(documents(spark, texts, source=sources))


def reference_mixture_targets(sizes: dict, weights: dict) -> dict:
    capped: dict = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped |= newly_capped


def test_source_sizes_are_within_one_document_of_targets(corpus):
    plan = mixing.plan_mix(corpus, (5, 2, 1)).collect()
    word_counts = {
        row.doc_id: len((row.text or "").encode().split()) for row in corpus.collect()
    }
    assert {row.doc_id: row.size for row in plan} == word_counts
    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in SOURCES
    }
    targets = reference_mixture_targets(sizes, dict(zip(SOURCES, [5, 2, 1] * 3)))
    assert any(targets[source] == 3 * sizes[source] for source in SOURCES)
    for source in SOURCES:
        rows, rate = [row for row in plan if row.source == source], targets[
            source
        ] / sizes[source]
        assert all(
            row.target == pytest.approx(targets[source])
            and row.source_size == sizes[source]
            for row in rows
        )
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.size * row.copies for row in rows) - targets[source]) <= 60


def test_sample_depends_on_seed_but_not_partitioning(spark, corpus):
    baseline = to_row_multiset(mixing.plan_mix(corpus, (5, 2, 1)))
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            to_row_multiset(mixing.plan_mix(corpus.repartition(7), (5, 2, 1)))
            == baseline
        )
    assert to_row_multiset(mixing.plan_mix(corpus, (5, 2, 1), seed=1)) != baseline


def test_mix_upsamples_whole_rows_and_drops_unweighted_sources(spark):
    docs_df = documents(
        spark,
        ["a b", "a b", "c d e f"],
        doc_id=[None, None, 2],
        source=[None, None, "s"],
    )
    docs_df = with_conflicting_columns(docs_df)
    mixed_df = mixing.mix(docs_df, {None: 1})
    assert mixed_df.columns == docs_df.columns and to_row_multiset(
        mixed_df.select("doc_id", "text")
    ) == {(None, "a b"): 4}


def test_counts_all_words_in_very_long_text(spark):
    assert to_row_multiset(
        mixing.plan_mix(documents(spark, ["w " * 10**6]), (1,)).select("size", "copies")
    ) == {(10**6, 1): 1}


def test_handles_empty_table_and_empty_texts(spark):
    assert mixing.mix(documents(spark, []), (1,)).collect() == []
    assert to_row_multiset(
        mixing.plan_mix(documents(spark, [None, ""]), (1,)).select("target", "copies")
    ) == {(0.0, 0): 2}


def test_copy_counts_match_reference_prefix_sum(corpus):
    plan_df = mixing.plan_mix(corpus, (5, 2, 1))
    offset = draw(struct("source"), lit(0))
    sort_key = draw("key", lit(0))
    sorted_rows = (
        plan_df.withColumn("offset", offset)
        .orderBy("source", "size", sort_key)
        .collect()
    )
    for _, rows in itertools.groupby(sorted_rows, key=lambda row: row.source):
        for i, row in enumerate(rows):
            start, end = (
                row.offset + row_count * row.target / row.source_size
                for row_count in (i, i + 1)
            )
            assert row.copies == math.floor(end) - math.floor(start)


def test_source_of_identical_rows_is_within_one_document_of_target(spark):
    docs_df = documents(
        spark, ["w " * 10] * 2000, doc_id=[1] * 2000, source=["a", "b"] * 1000
    )
    planned_counts = dict(
        mixing.plan_mix(docs_df, (5, 2)).groupBy("source").sum("copies").collect()
    )
    assert (
        abs(planned_counts["a"] - 2000 * 5 / 7) < 1
        and abs(planned_counts["b"] - 2000 * 2 / 7) < 1
    )
    assert (
        dict(mixing.mix(docs_df, (5, 2)).groupBy("source").count().collect())
        == planned_counts
    )


def test_physical_plans_contain_no_python_udfs(corpus, capsys, monkeypatch):
    def explain_and_write(df):
        df.explain()
        return original_write(df)

    original_write = scratch._written
    monkeypatch.setattr(scratch, "_written", explain_and_write)
    mixing.mix(corpus, (5, 2, 1)).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 4 and not re.search(
        "Python|Arrow|Pandas", plans
    )
