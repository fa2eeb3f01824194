r"""Regex-free pre-tokenisation: split texts into the pre-tokens within which BPE merges apply.

The pre-tokens are the matches of the GPT-2 split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, which also encodes the pattern's lookahead of up to
two code points. Over those classes the pattern is a finite automaton with eight states. Each class
defines a state transition function, and function composition is associative, so a prefix scan finds
the state before every code point of a batch in a logarithmic number of array operations.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfsync.llm.batches import to_binary_array, lengths_to_offsets, get_utf8_buffers

# Character classes. Whitespace is classified by lookahead: before non-whitespace, a space is _LEAD
# and any other whitespace is _LAST. An apostrophe gets a _QUOTE class if it starts a contraction.
_CLASSES = _OTHER, _LETTER, _NUMBER, _WHITE, _LEAD, _LAST, _SHORT_QUOTE, _LONG_QUOTE = (
    range(8)
)
# Added to the class of a text's first code point.
_FIRST = len(_CLASSES)
# Automaton states. The first five mean that the current pre-token ends in that class. The others
# give the exact number of code points it has left to consume.
_STATES = range(8)
_NONE_MORE, _ONE_MORE, _TWO_MORE = _STATES[5:]

# English contraction suffixes that the pattern splits off with their apostrophe.
_SHORT_ENDINGS = ("s", "t", "m", "d")
_LONG_ENDINGS = ("re", "ve", "ll")
# Arrow treats the ASCII separators as whitespace; Unicode, and therefore the pattern, does not.
_SEPARATORS = slice(0x1C, 0x20)
_SURROGATES = slice(0xD800, 0xE000)


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the state after a code point and whether that code point starts a pre-token."""
    if symbol >= _FIRST:
        return _transition(_NONE_MORE, symbol - _FIRST)
    if state in (_ONE_MORE, _TWO_MORE) and symbol == _LETTER:
        return state - 1, False
    if symbol in (_SHORT_QUOTE, _LONG_QUOTE):
        if state in (_OTHER, _LEAD):
            return _OTHER, False
        return (_ONE_MORE if symbol == _SHORT_QUOTE else _TWO_MORE), True
    if symbol == _LAST:
        return _NONE_MORE, True
    is_continuation = symbol != _LEAD and state in (symbol, _LEAD)
    return symbol, not is_continuation


class PreTokeniser:
    """Splits texts using precomputed character class and transition composition tables."""

    def __init__(self):
        self._classes = _build_class_table()
        table = np.array(
            [[_transition(state, symbol) for state in _STATES] for symbol in range(16)]
        )
        self._starts_piece = table[:, :, 1].astype(bool)
        functions = _closure(list(map(tuple, table[:, :, 0].tolist())))
        function_ids = {function: i for i, function in enumerate(functions)}
        self._transitions = np.array(
            [function_ids[tuple(row)] for row in table[:, :, 0]], np.uint8
        )
        self._composed = np.zeros((256, 256), np.uint8)
        self._composed[: len(functions), : len(functions)] = [
            [function_ids[_compose(first, second)] for first in functions]
            for second in functions
        ]
        # A batch starts with a _FIRST symbol, so every prefix composes to a constant function.
        self._outcomes = np.array([function[0] for function in functions], np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens, as slices of the input bytes, and each text's offsets into them."""
        data, offsets = get_utf8_buffers(texts)
        byte_offsets, codes = _decode_code_points(data)
        symbols = self._symbols(codes, np.searchsorted(byte_offsets, offsets))
        states = self._outcomes.take(self._scan(self._transitions.take(symbols)))
        is_boundary = self._starts_piece.take(
            symbols * np.uint8(len(_STATES)) + np.roll(states, 1)
        )
        bounds = np.append(byte_offsets[is_boundary], len(data))
        return to_binary_array(data, bounds), np.searchsorted(bounds, offsets)

    def _symbols(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Classify each code point. Lookahead never crosses a text boundary."""
        is_first = np.zeros(len(codes) + 2, bool)
        is_first[offsets] = True
        symbols = self._classes.take(codes)

        def peek(positions: np.ndarray) -> np.ndarray:
            return np.where(
                is_first[positions], ord(" "), codes.take(positions, mode="clip")
            )

        whitespace = np.flatnonzero(symbols == _WHITE)
        run_ends = whitespace[self._classes.take(peek(whitespace + 1)) != _WHITE]
        symbols[run_ends] = np.where(codes[run_ends] == ord(" "), _LEAD, _LAST)
        quotes = np.flatnonzero(codes == ord("'"))
        second, third = peek(quotes + 1), peek(quotes + 2)
        for suffix in _SHORT_ENDINGS:
            symbols[quotes[second == ord(suffix)]] = _SHORT_QUOTE
        for suffix in _LONG_ENDINGS:
            symbols[quotes[(second == ord(suffix[0])) & (third == ord(suffix[1]))]] = (
                _LONG_QUOTE
            )
        symbols[is_first[: len(codes)]] += _FIRST
        return symbols

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, recurse, then fill the gaps."""
        if len(functions) < 2:
            return functions
        # Two adjacent bytes, read as one uint16, form the pair's index in the composition table.
        pairs = self._scan(
            self._composed.take(functions[: len(functions) & ~1].view("<u2"))
        )
        prefixes = functions.copy()
        prefixes[1::2] = pairs
        shifted = prefixes[1 : (len(functions) - 1) | 1]
        prefixes[2::2] = self._composed.take(shifted.view("<u2"))
        return prefixes


def _decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and value of each code point in valid UTF-8."""
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return np.flatnonzero(data & 0xC0 != 0x80), codes


def _build_class_table() -> np.ndarray:
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    codes[_SURROGATES] = 0
    data = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
    sizes = np.searchsorted([0x80, 0x800, 0x10000], codes, "right") + 1
    characters = to_binary_array(data, lengths_to_offsets(sizes)).cast(
        pa.large_string()
    )
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _WHITE: pc.utf8_is_space,
    }
    classes = np.full(len(codes), _OTHER, np.uint8)
    for char_class, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    classes[_SEPARATORS] = _OTHER
    return classes


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _closure(transitions: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return the closure of ``transitions`` under composition. Its indices fit in one byte."""
    functions = list(dict.fromkeys(transitions))
    for function in functions:
        composed = dict.fromkeys(
            _compose(function, transition) for transition in transitions
        )
        functions += [candidate for candidate in composed if candidate not in functions]
    return functions
