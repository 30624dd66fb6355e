import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from martsmith.llm.infilling import InfillingConfig, apply_fim_transform, restore_text
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_row_multiset

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a <P> b",
    "<M>",
    "<S",
    "<<P<S<M P> >>",
    "@[`{ AZaz",
    "é",
    prose(0, 60_000, "cc"),
]
ROWS = [
    *enumerate(TEXTS[:-1] * 12 + TEXTS, start=-5),
    *[(7, "twice the same")] * 2,
    (None, "no id"),
    (None, None),
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infill(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    hash_values = [
        int(chunk, 16)
        for chunk in re.findall(".{8}", digest(f"1:{'' if doc_id is None else doc_id}"))
    ]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, digest(text), digest(text), text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if hash_values[3] % 100 < 20 else "psm"
    output = (
        f"<S>{suffix}<P>{prefix}<M>{middle}"
        if form == "spm"
        else f"<P>{prefix}<S>{suffix}<M>{middle}"
    )
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        digest(output),
        digest(text),
        output,
    )


def table(spark):
    return with_conflicting_columns(
        documents(
            spark, [text for _, text in ROWS], doc_id=[doc_id for doc_id, _ in ROWS]
        )
    )


@pytest.mark.parametrize("units_per_chunk", [3, 2048])
def test_outputs_and_digests_match_reference(spark, units_per_chunk):
    expected = Counter(reference_infill(*row) for row in ROWS)
    assert (
        to_row_multiset(
            apply_fim_transform(table(spark), units_per_chunk=units_per_chunk)
        )
        == expected
    )
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


def test_round_trip_with_custom_sentinels(spark):
    config = InfillingConfig(
        percent=100,
        suffix_first_percent=50,
        seed=2,
        sentinels=("<|pre|>", "<|mid|>", "<|suf|>"),
    )
    outputs = apply_fim_transform(table(spark), config)
    restored = outputs.select(
        "doc_id", restore_text(col("output"), col("form"), config), "restored_sha256"
    )
    assert to_row_multiset(restored) == Counter(
        (doc_id, text or "", digest(text or "")) for doc_id, text in ROWS
    )


def test_distributes_duplicate_rows_across_partitions(spark):
    outputs = apply_fim_transform(
        documents(spark, ["all the same"] * 400, doc_id=[1] * 400), with_output=False
    )
    partition_sizes = to_row_multiset(outputs.select(spark_partition_id()))
    assert partition_sizes.total() == 400 and max(partition_sizes.values()) < 150


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<S>"), ("##", "<M>", "<S>"), ("", "<M>", "<S>")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="ambiguous"):
        InfillingConfig(sentinels=sentinels)
