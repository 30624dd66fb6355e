"""Split texts into short overlapping fragments so that identical windows fall in fragments with the same anchor.

Each fixed-length window selects a substring as its anchor based only on its content (the mod-minimizer of Groot
Koerkamp and Pibiri, 2024). Consecutive windows usually share an anchor, and each such run forms a fragment.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from martsmith.llm.arrays import mix64, ranges, find_run_starts

_WINDOWS_PER_BATCH = 1 << 15
_WORD_BYTES = 8


class Fragments(NamedTuple):
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def where(self, selection: np.ndarray) -> "Fragments":
        return Fragments(*(values[selection] for values in self))


@dataclass(frozen=True)
class Fragmenter:
    length: int

    def __post_init__(self) -> None:
        if self.length < _WORD_BYTES:
            raise ValueError(f"Repeats must be at least {_WORD_BYTES} bytes long")

    @property
    def max_windows(self) -> int:
        return (self.length - 6) // 2

    @property
    def max_bytes(self) -> int:
        return self.length + self.max_windows - 1

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> Fragments:
        """Split the texts delimited by ``offsets``. Each window within a single text belongs to exactly one fragment."""
        words = _sliding_uint64_words(data)
        num_windows = max(len(data) - self.length + 1, 0)
        run_starts = [np.zeros(1, np.int64)]
        run_anchors = [np.zeros(1, np.int64)]
        for batch_start in range(0, num_windows, _WINDOWS_PER_BATCH):
            anchors = self._anchor_places(
                words, batch_start, min(_WINDOWS_PER_BATCH, num_windows - batch_start)
            )
            batch_run_starts = find_run_starts(anchors)
            run_starts.append(batch_start + batch_run_starts)
            run_anchors.append(batch_start + anchors[batch_run_starts].astype(np.int64))
        run_starts = np.concatenate(run_starts)
        run_anchors = np.concatenate(run_anchors)
        # Merge runs that were split only by a batch boundary.
        is_new_run = (
            np.append(True, run_anchors[2:] != run_anchors[1:-1]) if num_windows else []
        )
        run_starts = run_starts[1:][is_new_run]
        run_anchors = run_anchors[1:][is_new_run]

        start_limits = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        boundaries = np.sort(
            np.concatenate([run_starts, offsets, start_limits]), kind="stable"
        )
        boundaries = boundaries[find_run_starts(boundaries)]
        is_within_text = (
            boundaries[:-1]
            < start_limits[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
        )
        starts = boundaries[:-1][is_within_text]
        anchor_positions = run_anchors[np.searchsorted(run_starts, starts, "right") - 1]
        return Fragments(
            starts,
            np.diff(boundaries)[is_within_text],
            _hash_substrings(
                words, anchor_positions, self.length - self.max_windows + 1
            ),
        )

    def single_windows(self, data: np.ndarray, fragments: Fragments) -> Fragments:
        """Return one fragment per window, using the whole window as its anchor."""
        starts = ranges(fragments.starts, fragments.windows)
        return Fragments(
            starts,
            np.ones_like(starts),
            _hash_substrings(_sliding_uint64_words(data), starts, self.length),
        )

    def hashes(self, data: np.ndarray, fragments: Fragments) -> np.ndarray:
        words = _sliding_uint64_words(data)
        last_window_starts = fragments.starts + fragments.windows - 1
        return mix64(
            _hash_substrings(words, fragments.starts, self.length)
        ) + _hash_substrings(words, last_window_starts, self.length)

    def symbols(self, data: np.ndarray, fragments: Fragments) -> np.ndarray:
        """Return one row per fragment of its byte values plus one, right-padded with at least one zero."""
        width = self.max_bytes + 1
        padded = np.concatenate([data + np.uint8(1), np.zeros(width, np.uint8)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[fragments.starts]
        rows *= (np.arange(width) < np.arange(self.length - 1, width)[:, None])[
            fragments.windows
        ]
        return rows

    def _anchor_places(
        self, words: np.ndarray, batch_start: int, num_windows: int
    ) -> np.ndarray:
        """Locate each window's anchor: the offset of its minimum-hash t-mer, modulo the number of candidate anchors."""
        tmers_per_window = 2 * self.max_windows
        tmer_bytes = self.length - 2 * self.max_windows + 1
        tmers = words[
            batch_start : batch_start + num_windows + tmers_per_window - 1
        ] << np.uint64(64 - 8 * tmer_bytes)
        tmers = (tmers ^ tmers >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
        minima = (
            tmers & np.uint64(0xFFFFFFFF00000000)
            | np.arange(len(tmers), dtype=np.uint64)
        ).view(np.int64)
        span = 1
        while span < tmers_per_window:
            step = min(span, tmers_per_window - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        positions = minima.astype(np.int32)
        return positions - np.int32(self.max_windows) * (
            positions - np.arange(num_windows, dtype=np.int32) >= self.max_windows
        )


def _sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 that starts at each byte offset."""
    return np.ndarray(
        len(data),
        "<u8",
        np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)]),
        strides=(1,),
    )


def _hash_substrings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - _WORD_BYTES, _WORD_BYTES), length - _WORD_BYTES):
        hashes = mix64(hashes + words[starts + offset])
    return hashes
