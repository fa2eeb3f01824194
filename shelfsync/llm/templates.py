"""Tokenize texts into templates, replacing numbers, units and names with typed placeholders."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from shelfsync.llm.batches import (
    find_sorted_indices,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)

WORD, NUMBER, UNIT, NAME = range(4)
# Masking modes: use placeholders for numbers and units, for those plus names, or for nothing.
WITHOUT_NAMES, WITH_NAMES, LITERAL = range(3)

# English number words and units of measure, money and time.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
ninety hundred thousand million billion dozen""".split()
)
UNIT_SYMBOLS = (
    """mm cm m km ft yd mi mg g kg lb lbs oz ml l mph kph sec min hr hrs usd eur gbp
percent celsius fahrenheit foot feet inch inches yen""".split()
)
UNIT_NOUNS = (
    """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard
mile gram kilogram ton tonne ounce pound liter litre gallon pint cup dollar cent euro rupee peso
second minute hour day week month year degree""".split()
)

_GAP, _LOWER, _UPPER, _DIGIT, _IDEOGRAPH = range(5)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class Tokens:
    """The tokens of a batch of texts: runs of letters, numbers, and single ideographs.

    All other characters, including punctuation, are separators. Each token has a ``value`` (the
    hash of its lowercase form), a ``kind``, a ``text`` index into the batch, and a code point range
    in that text, ``start`` to ``end``. A name is a token that starts with an uppercase letter
    followed by a lowercase letter and is not a number or unit.
    """

    def __init__(
        self, texts: pa.Array, kind_lookup: tuple[np.ndarray, np.ndarray] | None = None
    ):
        strings = texts.to_pylist()
        code_points = np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), "<u4")
        text_offsets = lengths_to_offsets([len(string) + 1 for string in strings]) + 1
        classes, lowercased = _classify_code_points(code_points)
        caseless = np.where(classes == _UPPER, np.uint8(_LOWER), classes)
        boundaries = (
            np.flatnonzero(
                (caseless[1:] != caseless[:-1]) | (caseless[1:] == _IDEOGRAPH)
            )
            + 1
        )
        start_indices = np.flatnonzero(caseless[boundaries] != _GAP)
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]

        self.offsets = np.searchsorted(starts, text_offsets)
        self.text = offsets_to_row_indices(self.offsets)
        self.start, self.end = (
            starts - text_offsets[self.text],
            ends - text_offsets[self.text],
        )
        self.value = _hash_ranges(lowercased, starts, ends)
        self.kind = np.zeros(len(starts), np.int8)
        self.kind[(classes[starts] == _UPPER) & (classes[starts + 1] == _LOWER)] = NAME
        self.kind[classes[starts] == _DIGIT] = NUMBER
        if kind_lookup:
            hashes, kinds = kind_lookup
            candidates = np.flatnonzero(
                np.isin(self.value >> 48, hashes >> 48, kind="table")
            )
            match_indices = find_sorted_indices(hashes, self.value[candidates])
            self.kind[candidates[match_indices >= 0]] = kinds[
                match_indices[match_indices >= 0]
            ]

    def kinds(self, mode: int) -> np.ndarray:
        """Return token kinds for a mode. Only ``WITH_NAMES`` has names and is case-sensitive."""
        return self.kind if mode == WITH_NAMES else self.kind * (self.kind != NAME)

    def text_hashes(self) -> np.ndarray:
        """Hash each text's full template in ``WITH_NAMES`` mode."""
        positions = (np.arange(len(self.text)) - self.offsets[self.text]).astype(
            np.uint64
        )
        hashes = np.zeros(len(self.offsets) - 1, np.uint64)
        np.add.at(
            hashes,
            self.text,
            splitmix64(self._canonical(WITH_NAMES) + splitmix64(positions + 1)),
        )
        return hashes.view(np.int64)

    def window_hashes(
        self, mode: int, sizes: Sequence[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each size with the template hashes of all sliding windows of that many tokens."""
        canonical = self._canonical(mode)
        hashes = np.full(len(canonical) + 1, 1 + mode, np.uint64)
        for size in range(1, max(sizes, default=0) + 1):
            hashes = hashes[:-1] * _HASH_BASE + canonical[size - 1 :]
            if size in sizes:
                yield size, splitmix64(hashes).view(np.int64)

    def within_text(self, window_starts: np.ndarray, size: int) -> np.ndarray:
        """Return the start indices of the windows that do not cross a text boundary."""
        return window_starts[
            self.text[window_starts] == self.text[window_starts + size - 1]
        ]

    def _canonical(self, mode: int) -> np.ndarray:
        if mode == LITERAL:
            return self.value
        kinds = self.kinds(mode)
        return np.where(kinds == WORD, self.value, kinds.astype(np.uint64))


def typed_words() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the number and unit words, along with their kinds."""
    units = [*UNIT_SYMBOLS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)]
    hashes = Tokens(pa.array(NUMBER_WORDS + units)).value
    order = np.argsort(hashes)
    return (
        hashes[order],
        np.repeat([NUMBER, UNIT], [len(NUMBER_WORDS), len(units)])[order],
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    if category in ("Lu", "Lt"):
        return _UPPER
    return {"L": _LOWER, "M": _LOWER, "N": _DIGIT}.get(category[0], _GAP)


def _classify_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classify and lowercase code points. A period or comma between digits counts as a digit."""
    alphabet = np.append(np.arange(128), np.unique(code_points[code_points >= 128]))
    class_table = np.zeros(alphabet[-1] + 1, np.uint8)
    lower_table = np.zeros(alphabet[-1] + 1, "<u4")
    class_table[alphabet] = [_classify_character(chr(code)) for code in alphabet]
    lower_table[alphabet] = [ord(chr(code).casefold()[0]) for code in alphabet]
    classes = class_table.take(code_points)
    after_digit = np.flatnonzero(classes[:-2] == _DIGIT) + 1
    is_separator = np.isin(code_points[after_digit], [ord("."), ord(",")])
    classes[after_digit[is_separator & (classes[after_digit + 1] == _DIGIT)]] = _DIGIT
    return classes, lower_table.take(code_points)


def _hash_ranges(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each range using prefix sums. Ranges must not start at 0."""
    powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(code_points)))
    prefix_sums = np.cumsum(code_points * powers)
    # Scale every range to the same power of the base so that its hash is position-independent.
    normalized = (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * powers[
        len(code_points) - 1 - starts
    ]
    return splitmix64(normalized * pow(_HASH_BASE_INVERSE, len(code_points), 2**64))
