"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from martsmith.llm import (
    divergence,
    extraction,
    infilling,
    language,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    periodic_runs,
    quality,
    repeats,
    simhash,
    token_counts,
    tokenizing,
)
from martsmith.llm.frames import repartition_if_small

CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 1024
EOD_TOKEN_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Return a predicate for the holdout set: a third of the documents, whose labels must not be used in training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    documents = read(spark, data_dir)
    prediction = language.detect_language(
        col("text"), language.fit(documents.where(~held_out()))
    )
    scored = repartition_if_small(documents).select(
        "doc_id", held_out().alias("held_out"), prediction.alias("found")
    )
    return scored.select("doc_id", "held_out", "found.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using only positive labels outside the holdout set for training."""
    documents = read(spark, data_dir)
    positive_labels = read(spark, data_dir, "labels").where(
        (col("quality") == 1) & ~held_out()
    )
    model = quality.fit(documents.where(~held_out()), positive_labels)
    score = quality.quality_score(col("text"), model)
    scored = repartition_if_small(documents).select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read(spark, data_dir, "pages")
    text = extraction.extract_main_text(
        col("html"), extraction.fit(pages, drawn_by="page_id")
    )
    extracted = repartition_if_small(pages).select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context window."""
    n_tokens = token_counts.token_count(
        spark, col("text"), resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    counts = repartition_if_small(read(spark, data_dir)).select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for minimum length, repetition and similarity to one of the corpus's language profiles."""
    documents = read(spark, data_dir)
    verdict = divergence.verdict(
        col("text"), divergence.build_language_profiles(documents)
    )
    return (
        repartition_if_small(documents)
        .select("doc_id", verdict.alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's spans of 50+ bytes duplicated from an earlier one, and hash the remaining bytes."""
    return repeats.strip_duplicate_bytes(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and mark the document with the smallest ID in each cluster as kept."""
    clusters = near_duplicates.cluster_near_duplicates(read(spark, data_dir))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents' tokens into as few training sequences as possible."""
    return build_packing_manifest(read(spark, data_dir), tokenizer_dir)


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's packed position. Token IDs are replaced with a checksum to avoid shuffling them."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    chunks = tokenizing.tokenize_and_split(
        documents, tokenizer_path, EOD_TOKEN_ID, SEQUENCE_TOKENS
    )
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted source mix the same size as the corpus."""
    plan = mixing.plan_mix(read(spark, data_dir), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose ID is a multiple of 50."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.where("vec_id % 50 = 0"), vectors, k=5
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its connected component of similar fingerprints."""
    components = simhash.find_simhash_components(read(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split metadata, with digests of the output and restored text."""
    return infilling.apply_fim_transform(read(spark, data_dir), with_output=False)


def build_periodic_run_report(documents: DataFrame) -> DataFrame:
    """Report each document's run count and most repeated run, with digests of all runs and of the collapsed text."""
    runs_df = repartition_if_small(documents).select(
        "doc_id", periodic_runs.find_periodic_runs(col("text")).alias("found")
    )
    runs_csv_expr = "array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')"
    return runs_df.select(
        "doc_id",
        "found.*",
        periodic_runs.most_repeated_run(col("found.runs")).alias("top"),
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "top.*",
        "1000 * top.length DIV top.period AS exponent_milli",
        f"sha2({runs_csv_expr}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
