"""A word-level BPE tokenizer compiled to a deterministic transducer whose transitions emit token counts.

The tokenization of a prefix is that of a shorter prefix plus one token: the only token ending there that BPE would not
merge with its predecessor. A state therefore only tracks the candidate token start positions, each with its preceding
token and its count relative to the current position. The state space is finite because token length is bounded.

The full automaton is too large to precompute, so transitions are compiled lazily on first use.
"""

import json
import math
from typing import NamedTuple

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

START_STATE = 0

_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CONTRACTION_PREFIXES = {
    word[:length] for word in _CONTRACTIONS for length in range(1, len(word))
}
_CHAR_CLASS_PATTERNS = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\s"}

_CODE_POINT_BITS = 21
_TABLE_BITS = 21
_COUNT_BITS = 12
_UNKNOWN = -1


class TransducerState(NamedTuple):
    """Tokenization state within the current word.

    ``kind`` is the word's character class, or a contraction prefix awaiting the next character.
    ``starts`` holds one flattened triple per candidate token start: the bytes read since that position, the token that
    ends there, and the count there minus the current count. ``closing`` is the count delta if the word ends now.
    """

    kind: str = ""
    starts: tuple = ("", None, 0)
    closing: int = 0


class BpeMergeTable:
    """Lookup table of the tokens a BPE model can produce and which of them can be adjacent."""

    def __init__(self, model: dict):
        self.suffix = model["end_of_word_suffix"] or ""
        pairs = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in model["merges"]
        ]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        alphabet = pre_tokenizers.ByteLevel.alphabet()
        self.tokens = {
            symbol + suffix: (-1, "", "")
            for symbol in alphabet
            for suffix in ("", self.suffix)
        }
        if not self.tokens.keys() <= model["vocab"].keys():
            raise ValueError("The vocabulary must have a token for every byte")
        for rank, (left, right) in enumerate(pairs):
            if (
                left in self.tokens
                and right in self.tokens
                and self.stay_apart(left, right, rank)
            ):
                self.tokens[left + right] = (rank, left, right)
        stems = {token.removesuffix(self.suffix) for token in self.tokens}
        self.prefixes = {
            prefix: prefix
            for stem in stems
            for prefix in (stem[:end] for end in range(len(stem)))
        }
        self.names = {token: token for token in self.tokens}

    def stay_apart(self, left: str, right: str, rank_limit: float = math.inf) -> bool:
        """Check that no merge across the tokens' boundary takes priority, by undoing their merges in reverse order."""
        while self.ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self.tokens[left],
                self.tokens[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False

    def last_token(self, starts: tuple, suffix: str) -> tuple[str, int]:
        """Return the last token and the count delta after consuming ``suffix``."""
        for index in range(0, len(starts), 3):
            token = self.names.get(starts[index] + suffix)
            if token and (
                starts[index + 1] is None or self.stay_apart(starts[index + 1], token)
            ):
                return token, starts[index + 2] + 1
        raise ValueError(
            "The merges must be listed in the order in which their tokens were made"
        )

    def read(self, starts: tuple, symbol: str) -> tuple[tuple, int, int]:
        """Consume one byte and return the new starts, the count delta, and the extra delta if the word ends there."""
        token, emitted = self.last_token(starts, symbol)
        _, emitted_at_end = self.last_token(starts, symbol + self.suffix)
        next_starts = []
        for index in range(0, len(starts), 3):
            if prefix := self.prefixes.get(starts[index] + symbol):
                next_starts += prefix, starts[index + 1], starts[index + 2] - emitted
        return (*next_starts, "", token, 0), emitted, emitted_at_end - emitted


class Transducer:
    """Token counter over NFC-normalized code points. Whitespace resets to ``START_STATE`` and finalizes the count."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _validate_tokenizer_spec(spec)
        self.special_strings = [token["content"] for token in spec["added_tokens"]]
        self.merges = BpeMergeTable(spec["model"])
        self.characters: dict[int, list[tuple[str, str, str]]] = {}
        self.forget()

    def forget(self) -> None:
        self.states, self.numbers = [TransducerState()], {
            TransducerState(): START_STATE
        }
        self.keys, self.values = np.full(1 << _TABLE_BITS, _UNKNOWN), np.zeros(
            1 << _TABLE_BITS, np.int64
        )

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each lane's next state and emitted count, probing two hash slots and compiling on a cache miss."""
        keys = states << _CODE_POINT_BITS | code_points
        slots = (keys * 0x1E3779B97F4A7C15 >> 40) & ((1 << _TABLE_BITS) - 1)
        slots ^= self.keys[slots] != keys
        values = self.values[slots]
        misses = np.flatnonzero(self.keys[slots] != keys)
        if len(misses):
            new_keys, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            compiled = np.array([self._compile(key) for key in new_keys.tolist()])
            target_slots = slots[misses[first_indices]]
            target_slots ^= self.keys[target_slots ^ 1] == _UNKNOWN
            self.keys[target_slots], self.values[target_slots], values[misses] = (
                new_keys,
                compiled,
                compiled[inverse],
            )
        return values >> _COUNT_BITS, (values & ((1 << _COUNT_BITS) - 1)) - (
            1 << _COUNT_BITS - 1
        )

    def _compile(self, key: int) -> int:
        state = self.states[key >> _CODE_POINT_BITS]
        total = 0
        for char_info in self._lower_cased(key & ((1 << _CODE_POINT_BITS) - 1)):
            state, emitted = self._read(state, *char_info)
            total += emitted
        state_id = self.numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
        return (state_id << _COUNT_BITS) + total + (1 << _COUNT_BITS - 1)

    def _read(
        self, state: TransducerState, character: str, char_class: str, symbols: str
    ) -> tuple[TransducerState, int]:
        total = 0
        if state.kind in _CONTRACTION_PREFIXES:
            candidate = state.kind + character
            if candidate in _CONTRACTION_PREFIXES:
                return TransducerState(candidate), 0
            if candidate in _CONTRACTIONS:
                state, total = self._extend(TransducerState(), "", candidate)
                return TransducerState(), total + state.closing
            letters = state.kind[1:]
            state, total = self._extend(TransducerState(), "other", "'")
            if letters:
                apostrophe_token_count = total + state.closing
                state, total = self._extend(TransducerState(), "letter", letters)
                total += apostrophe_token_count
        if char_class != state.kind or char_class == "number":
            state, total = TransducerState(), total + state.closing
            if char_class == "space" or character == "'":
                return (
                    TransducerState("" if char_class == "space" else character),
                    total,
                )
        state, emitted = self._extend(state, char_class, symbols)
        return state, total + emitted

    def _extend(
        self, state: TransducerState, char_class: str, symbols: str
    ) -> tuple[TransducerState, int]:
        starts, total, closing_delta = state.starts, 0, 0
        for symbol in symbols:
            starts, emitted, closing_delta = self.merges.read(starts, symbol)
            total += emitted
        return TransducerState(char_class, starts, closing_delta), total

    def _lower_cased(self, code_point: int) -> list[tuple[str, str, str]]:
        """Lowercase a code point with the library's own tables and return (character, class, byte symbols) tuples."""
        if code_point not in self.characters:
            byte_level = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            self.characters[code_point] = [
                (
                    character,
                    _classify_character(character),
                    byte_level.pre_tokenize_str(character)[0][0],
                )
                for character in normalizers.Lowercase().normalize_str(chr(code_point))
            ]
        return self.characters[code_point]


def _classify_character(character: str) -> str:
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        if not pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(
            character
        ):
            return char_class
    return "other"


def _validate_tokenizer_spec(spec: dict) -> None:
    normalizer_types = [
        step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])
    ]
    split_pattern = (
        (spec["pre_tokenizer"] or {})
        .get("pretokenizers", [{}])[0]
        .get("pattern", {})
        .get("Regex")
    )
    if (
        spec["model"]["type"] != "BPE"
        or normalizer_types != ["NFC", "Replace", "Lowercase"]
        or split_pattern != _WORD_PATTERN
    ):
        raise ValueError(
            "Only lower-casing BPE tokenizers that split text into words and drop white space compile"
        )
