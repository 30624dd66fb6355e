"""Texts as flat numpy arrays, for the work inside one task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``max_bytes``, which bounds a task's arrays by that plus its longest text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    cuts = [
        *find_run_starts((np.cumsum(sizes) - sizes) // max_bytes).tolist(),
        len(texts),
    ]
    return (slice(first, last) for first, last in zip(cuts, cuts[1:]))


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offset of each text followed by the total."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The parts of ``data`` between consecutive offsets, which count its first axis."""
    width = data.itemsize * int(np.prod(data.shape[1:]))
    buffers = [
        None,
        pa.py_buffer((offsets * width).astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the part that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and size, in a row."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(change_mask(values))


def row_histograms(
    rows: np.ndarray, bins: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(rows * shape[1] + bins, minlength=shape[0] * shape[1]).reshape(
        shape
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit words with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    data, offsets = flatten_to_bytes(strings)
    places = ranges(np.ones(len(strings), np.int64), np.diff(offsets)).astype(np.uint64)
    totals = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(places << np.uint64(8) | data))]
    )
    return totals[offsets[1:]] - totals[offsets[:-1]]


class Words(NamedTuple):
    """The runs between ASCII white space of some texts, as numbers into their vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten()
        owner = pc.list_parent_indices(split).to_numpy()
        encoded = words.dictionary_encode()
        real = pc.binary_length(words).to_numpy() > 0
        ids = encoded.indices.to_numpy()[real].astype(np.int64)
        owner = owner[real]
        return cls(
            encoded.dictionary, ids, owner, np.bincount(owner, minlength=len(texts))
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Gradient steps with Adam's step sizes, applied in place to a list of arrays."""

    def __init__(self, parameters: list[np.ndarray]):
        self.parameters, self.steps = parameters, 0
        self.means = [np.zeros_like(values) for values in parameters]
        self.squares = [np.zeros_like(values) for values in parameters]

    def step(self, gradients: list[np.ndarray], rate: float) -> None:
        self.steps += 1
        rate *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for values, gradient, mean, square in zip(
            self.parameters, gradients, self.means, self.squares
        ):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient * gradient - square)
            values -= rate * mean / (np.sqrt(square) + 1e-8)
