"""Exact token counts from a compiled transducer, without materializing the tokens.

Texts are split into fixed-length chunks that are processed in parallel. Each chunk's state map takes an entry state to
an exit state and a token count. A parallel prefix scan then composes the maps of each text.
"""

import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import normalizers

from martsmith.llm.arrays import sizes_to_offsets
from martsmith.llm.frames import cache_per_worker, make_text_udf, sanitize_text
from martsmith.llm.transducer import START_STATE, Transducer

_CHUNK_SIZE = 128
# Number of preceding characters used to predict a chunk's entry state.
_LOOKBACK_LENGTH = 16
# A worker clears its compiled states above this limit to bound memory use. Token counts are unaffected.
_MAX_STATES = 400_000


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Count each text's tokens as the ``tokenizers`` library would, without adding tokens or truncating.

    A special token inside a text counts as one, matching the library's default. Null, empty and blank texts count as 0,
    and duplicate rows get the same count. Empty input yields no rows. The tokenizer file is read on the driver and
    shipped to the executors.
    """
    get_transducer = cache_per_worker(
        spark, Transducer, Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"n": count_tokens(get_transducer(), texts.to_pylist())}

    return make_text_udf(count_batch, "n long")(sanitize_text(text))["n"]


def count_tokens(
    transducer: Transducer, texts: list[str], chunk: int = _CHUNK_SIZE
) -> np.ndarray:
    if len(transducer.states) > _MAX_STATES:
        transducer.forget()
    special_pattern = re.compile(
        "|".join(
            map(re.escape, sorted(transducer.special_strings, key=len, reverse=True))
        )
        or "(?!)"
    )
    plain_texts, special_counts = zip(
        *(special_pattern.subn(" ", text) for text in texts)
    )
    # Pad with at least one space so that the last word terminates and the next text begins in the start state.
    padded_texts = [
        text + " " * (chunk - len(text) % chunk)
        for text in map(_normalize_nfc, plain_texts)
    ]
    chunks = np.frombuffer(
        "".join(padded_texts).encode("utf-32-le"), np.uint32
    ).reshape(-1, chunk)
    suffix_sums = _scan(*_build_state_maps(transducer, chunks))
    return (
        -np.diff(
            suffix_sums[sizes_to_offsets([len(text) // chunk for text in padded_texts])]
        )
        + special_counts
    )


def _normalize_nfc(text: str) -> str:
    return (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )


def _run(
    transducer: Transducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(len(states), np.int64)
    for code_points in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.step(states, code_points)
        counts += emitted
    return states, counts


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Build each chunk's state map over all reachable entry states, as a successor and a token count per entry.

    An entry is a (chunk, state) pair. The table starts with one predicted state per chunk, which is exact after
    whitespace, followed by an end sentinel. Entries are added until every map's outputs are in the domain of the next.
    A long repeating pattern can sustain an unpredicted state, so such states are also evaluated speculatively over an
    exponentially growing lookahead.
    """
    predicted_states, _ = _run(
        transducer, np.full(len(chunks), START_STATE), chunks[:, -_LOOKBACK_LENGTH:]
    )
    predicted_states = np.concatenate([[START_STATE], predicted_states])
    extra_entries: dict[tuple[int, int], int] = {}
    successors, counts = [], []
    chunk_ids = np.arange(len(chunks))
    states = predicted_states[:-1]
    while len(chunk_ids):
        exit_states, emitted = _run(transducer, states, chunks[chunk_ids])
        next_ids, num_known = chunk_ids + 1, len(extra_entries)
        for lane in np.flatnonzero(exit_states != predicted_states[next_ids]).tolist():
            next_ids[lane] = extra_entries.setdefault(
                (int(next_ids[lane]), int(exit_states[lane])),
                len(predicted_states) + len(extra_entries),
            )
        for state, chunk_id in {
            state: chunk_id
            for chunk_id, state in sorted(list(extra_entries)[num_known:])
        }.items():
            for lookahead_id in range(
                chunk_id + 1, min(chunk_id + 2 ** len(counts), len(chunks))
            ):
                extra_entries.setdefault(
                    (lookahead_id, state), len(predicted_states) + len(extra_entries)
                )
        successors.append(next_ids)
        counts.append(emitted)
        chunk_ids, states = (
            np.array(list(extra_entries)[num_known:], np.int64).reshape(-1, 2).T
        )
    end = len(chunks)
    return (
        np.insert(np.concatenate(successors), end, end),
        np.insert(np.concatenate(counts), end, 0),
        end,
    )


def _scan(successors: np.ndarray, counts: np.ndarray, chunks: int) -> np.ndarray:
    """Sum the counts from each entry to the end by pointer jumping, which doubles the span covered on each pass."""
    for _ in range(chunks.bit_length()):
        counts = counts + counts[successors]
        successors = successors[successors]
    return counts
