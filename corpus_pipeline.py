"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is checkpointed to Parquet before the next begins, so losing an
executor recomputes at most part of one stage. All stages but the last preserve their input columns, regardless of
column names. Texts are processed without truncation, and every stage accepts an empty DataFrame.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from martsmith.llm import jobs, language, mixing, near_duplicates, repeats
from martsmith.storage import files
from martsmith.storage.scratch import new_scratch_path, own_scratch

_COMPLETION_MARKER = "_finished.json"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, and fill in ``lang`` where it is null.

    Null and empty texts are dropped, as are all rows if none has a ``lang`` label. Duplicate rows get the same result.
    """
    return language.filter_identified_languages(docs, language.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Identical rows are deduplicated, null and empty texts form one cluster, and all rows with a null ``doc_id`` are kept.
    """
    return near_duplicates.keep_one_per_class(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, drop documents left empty, and recompute ``n_chars``.

    Null and empty texts are unchanged. Rows sharing a ``doc_id`` are not deduplicated against each other, and a null
    ``doc_id`` sorts last.
    """
    return repeats.deduplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their ``doc_id``.

    Null is a separate source, null and empty texts have zero weight, and duplicate rows are sampled like any others.
    """
    return mixing.mix(docs, jobs.SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each document, including copies, a position in a training sequence.

    A null or empty text becomes one end-of-document token, and chunks of equal length are ordered by hash.
    """
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("cut_repeated_passages", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output to ``<work_dir>/<stage>``.

    A rerun with the same ``work_dir`` skips completed stages. A stage that was interrupted mid-write is retried in
    ``<stage>-2``, and so on.
    """
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    docs = jobs.read(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = _resolve_attempt_dir(spark, f"{work_dir}/{name}")
        if not files.exists(spark, stage_dir):
            with own_scratch():
                stage(spark, docs, sf_dir).write.parquet(stage_dir)
            files.write_record(
                spark, f"{stage_dir}/{_COMPLETION_MARKER}", {"input": sf_dir}
            )
        elif files.read_record(spark, f"{stage_dir}/{_COMPLETION_MARKER}") != {
            "input": sf_dir
        }:
            raise ValueError(
                f"{stage_dir} was made from other documents than those in {sf_dir}"
            )
        docs = spark.read.parquet(stage_dir)
    return docs


def _resolve_attempt_dir(spark: SparkSession, folder: str) -> str:
    attempt_dirs = itertools.chain(
        [folder], (f"{folder}-{attempt}" for attempt in itertools.count(2))
    )
    return next(
        path
        for path in attempt_dirs
        if files.exists(spark, f"{path}/{_COMPLETION_MARKER}")
        or not files.exists(spark, path)
    )
