"""Test that every job handles empty tables, edge-case rows and extra columns, returning one row per input row."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martsmith.llm import jobs
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
)
from tests.support import make_arrow_table


def periodic_run_report(spark, data_dir: str):
    return jobs.build_periodic_run_report(jobs.read(spark, data_dir))


PER_DOCUMENT_JOBS = [
    jobs.document_languages,
    jobs.quality_scores,
    jobs.document_token_counts,
    jobs.quality_rule_verdicts,
    jobs.repeated_passages,
    jobs.near_duplicate_classes,
    jobs.source_mix,
    jobs.simhash_components,
    jobs.infilling_digests,
    periodic_run_report,
]
EXTRA_COLUMNS = [
    *CONFLICTING_COLUMNS,
    "held_out",
    "verdict",
    "value",
    "draw",
    "n_tokens",
    "kept",
    "piece",
    "ids",
    "of",
    "x",
    "class_id",
]
EXTRA_COLUMNS += [
    "fingerprint",
    "component_id",
    "n",
    "form",
    "output",
    "runs",
    "top",
    "start",
    "period",
]
DOCUMENT_ROWS = [
    *((doc_id, prose(doc_id, 70), "aa", "s", 1) for doc_id in range(12)),
    *((100 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)),
    *[(3, prose(3, 70), "aa", "s", 1), (None, prose(3, 70)), (None,)],
]
TABLES = {
    "documents": (DOCUMENT_SCHEMA, DOCUMENT_ROWS),
    "labels": (
        "doc_id long, quality int",
        [(0, 1), (0, 1), (2, 1), (3, None), (None, 1), (999, 1), (5, 0)],
    ),
    "pages": (
        "page_id long, url string, html string",
        [(None,), (1, None, ""), *[(2, "u", "<article>a b")] * 2],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(0, [1.0]), (0, [1.0]), (None, [1.0]), (1, [2.0]), (50,)],
    ),
}


def write(data_dir: Path, filled: bool) -> str:
    for name, (schema, rows) in TABLES.items():
        table = make_arrow_table(schema, rows if filled else [])
        for column in EXTRA_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        *PER_DOCUMENT_JOBS,
        jobs.page_texts,
        jobs.packed_sequences,
        jobs.similar_embeddings,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write(tmp_path, filled=False)).collect() == []


@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS)
def test_returns_one_row_per_edge_case_document(spark, tmp_path, job):
    actual_ids = [
        row.doc_id for row in job(spark, write(tmp_path, filled=True)).collect()
    ]
    assert sorted(actual_ids, key=repr) == sorted(
        (row[0] for row in DOCUMENT_ROWS), key=repr
    )


def test_extraction_packing_and_similarity_handle_edge_cases(spark, tmp_path):
    data_dir = write(tmp_path, filled=True)
    assert sorted(row.text for row in jobs.page_texts(spark, data_dir).collect()) == [
        "",
        "",
        "a b",
        "a b",
    ]
    assert jobs.packed_sequences(spark, data_dir).where("piece = 0").count() == len(
        DOCUMENT_ROWS
    )
    assert [
        tuple(row) for row in jobs.similar_embeddings(spark, data_dir).collect()
    ] == [(0, 1, 1, 1.0)]
