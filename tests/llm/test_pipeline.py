import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from martsmith.storage.scratch import materialize
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, sample_data


def test_each_stage_processes_output_of_previous_stage(spark):
    clean_texts = [
        prose(seed, 150, lang) for lang in ("aa", "bb") for seed in range(20)
    ]
    passage = prose(99, 60)
    dirty_texts = [
        clean_texts[0],
        apply_random_edits(clean_texts[1], 0, 1),
        f"{prose(50, 90)} {passage}",
        f"{passage} {prose(51, 90)}",
        "1 2 3",
    ]
    texts = [
        *clean_texts,
        *dirty_texts,
        *EDGE_CASE_TEXTS,
        clean_texts[2],
        prose(52, 20_000),
    ]
    doc_ids = [*range(len(texts) - 2), 2, None]
    langs = ["aa"] * 20 + ["bb"] * 20 + [None] * (len(texts) - 40)
    sources = [["s", "t", None][i % 3] for i in range(len(texts))]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_id=doc_ids, lang=langs, source=sources)
    )

    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes
        rows_by_stage[name] = docs_df.drop("tags").collect()
    ids_by_stage = {
        name: [row.doc_id for row in rows] for name, rows in rows_by_stage.items()
    }
    assert set(range(44)) <= set(ids_by_stage["identify_languages"]) and not set(
        range(44, 49)
    ) & set(ids_by_stage["identify_languages"])
    copy_counts = [
        ids_by_stage["drop_near_duplicates"].count(doc_id)
        for doc_id in (0, 1, 2, 40, 41, 42, 43, None)
    ]
    assert copy_counts == [1, 1, 1, 0, 0, 1, 1, 1]
    deduplicated = {row.doc_id: row for row in rows_by_stage["cut_repeated_passages"]}
    assert [deduplicated[doc_id].text for doc_id in range(40)] == clean_texts
    assert (
        passage in deduplicated[42].text
        and deduplicated[43].text == f" {prose(51, 90)}"
        and deduplicated[43].n_chars == len(deduplicated[43].text)
    )
    assert set(rows_by_stage["mix_sources"]) <= set(deduplicated.values()) and len(
        set(ids_by_stage["mix_sources"])
    ) < len(ids_by_stage["mix_sources"])
    first_chunks = (
        corpus_pipeline.pack_sequences(spark, docs_df, "").where("piece = 0").collect()
    )
    assert sorted((row.doc_id for row in first_chunks), key=repr) == sorted(
        ids_by_stage["mix_sources"], key=repr
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)] * 2])
def test_empty_or_all_null_input_produces_empty_output(spark, tmp_path, rows):
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and {
        "doc_id",
        "piece",
        "sequence_id",
        "offset",
    } <= set(packed_df.columns)


def test_failed_run_resumes_from_last_completed_stage(spark, tmp_path, monkeypatch):
    def make_stage(name: str, expression: str) -> tuple:
        def apply(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.selectExpr(f"{expression} AS doc_id")

        return name, apply

    def run_pipeline(last_expression: str, data_dir: str = str(tmp_path)) -> int:
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [make_stage("first", "doc_id + 1"), make_stage("last", last_expression)],
        )
        return corpus_pipeline.run(spark, data_dir, f"{tmp_path}/work").first().doc_id

    started_stages = []
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, [(1,)]), tmp_path / "documents.parquet"
    )
    with pytest.raises(PySparkException):
        run_pipeline("if(doc_id = 2, raise_error('lost'), 0)")
    assert run_pipeline("10 * doc_id") == run_pipeline(
        "0"
    ) == 20 and started_stages == ["first", "last", "last"]
    with pytest.raises(ValueError, match="other documents"):
        run_pipeline("0", sample_data("sf0.001"))
