"""Prefix-free parsing and the corpus suffix ordering derived from it.

See Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (WABI 2018). A rolling hash marks
some windows of a text as triggers, and a phrase runs from one trigger to the end of the next. No
phrase suffix longer than a trigger is a proper prefix of another. Two corpus suffixes can therefore
be ordered by the suffix array of the dictionary of distinct phrases, with ties broken by the
suffix array of the parse that follows. Repeated phrases are sorted only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfsync.llm.batches import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    mark_run_starts,
)

_HASHED_BYTES = 4
# The suffixes that start in a phrase are tracked in a signed 32-bit bitmask.
_MAX_LEAD_BYTES = 31


class PrefixFreeParser:
    """Splits texts so that every ``depth``-byte substring contains a trigger after its first byte.

    A window is a trigger if its minimum rolling hash is at its first or last position. Unlike a
    modulo test, this bounds the length of a phrase's ``lead``, the bytes before its closing
    trigger. Equal ``depth``-byte substrings therefore start in phrases with the same trigger.
    """

    def __init__(self, depth: int):
        if depth < 2 * _HASHED_BYTES:
            raise ValueError(
                f"Matches must be at least {2 * _HASHED_BYTES} bytes long."
            )
        self.depth = depth
        self.max_lead = min((depth - _HASHED_BYTES) // 2, _MAX_LEAD_BYTES)
        self.window = self.max_lead + _HASHED_BYTES
        self.max_sequel = depth - self.window - 1

    def triggers(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each phrase's text index, closing trigger offset in ``data``, and lead length."""
        hashes = _unaligned_view(data, np.uint32) * np.uint32(0x9E3779B1)
        hashes = (hashes ^ hashes >> 15) * np.uint32(0x85EBCA6B)
        minima, span = hashes, 1
        while span <= self.max_lead:
            step = min(span, self.max_lead + 1 - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        starts = np.flatnonzero(
            np.minimum(hashes[: len(minima)], hashes[self.max_lead :]) == minima
        )
        text_idx = offsets_to_row_indices(np.searchsorted(starts, offsets))
        lead_lengths = starts - np.maximum(np.append(0, starts)[:-1], offsets[text_idx])
        in_bounds = (lead_lengths > 0) & (starts + self.window <= offsets[text_idx + 1])
        return text_idx[in_bounds], starts[in_bounds], lead_lengths[in_bounds]

    def trigger_hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return hash_strings(data, starts, self.window)

    def suffix_classes(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        lead_lengths: np.ndarray,
        phrase_idx: np.ndarray,
        suffix_pos: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix sort order and a mask of where the first ``depth`` bytes change.

        Each row of ``data`` is one occurrence of a phrase plus its lookahead, the text that follows
        it. A suffix starts ``suffix_pos`` bytes into row ``phrase_idx`` and has ``depth`` bytes.
        """
        starts = offsets[:-1]
        sizes = lead_lengths + self.window
        dict_ranks = self._dictionary_ranks(
            data, starts, lead_lengths, phrase_idx, suffix_pos
        )
        parse_ranks, prefix_groups = self._parse_ranks(
            data, starts + lead_lengths, np.diff(offsets) - lead_lengths
        )
        order = np.argsort(dict_ranks * len(starts) + parse_ranks[phrase_idx])
        phrase_idx = phrase_idx[order]
        suffix_pos = suffix_pos[order]
        lookahead_sizes = self.depth - sizes[phrase_idx] + suffix_pos
        return order, mark_run_starts(
            dict_ranks[order], prefix_groups[lookahead_sizes, parse_ranks[phrase_idx]]
        )

    def _dictionary_ranks(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lead_lengths: np.ndarray,
        phrase_idx: np.ndarray,
        suffix_pos: np.ndarray,
    ) -> np.ndarray:
        """Rank each phrase suffix in the dictionary's suffix array. Equal suffixes share a rank."""
        width = self.max_lead + self.window
        entry_ids, unique_idx = _factorize_rows(
            _substring_matrix(data, starts, lead_lengths + self.window, width)
        )
        positions = concat_ranges(0, lead_lengths[unique_idx])
        suffix_starts = (
            np.repeat(starts[unique_idx], lead_lengths[unique_idx]) + positions
        )
        suffix_sizes = (
            np.repeat(lead_lengths[unique_idx], lead_lengths[unique_idx])
            + self.window
            - positions
        )
        ranks = _dense_ranks(
            _substring_matrix(data, suffix_starts, suffix_sizes, width)
        )
        return ranks[
            lengths_to_offsets(lead_lengths[unique_idx])[entry_ids][phrase_idx]
            + suffix_pos
        ]

    def _parse_ranks(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rank byte ranges in the suffix array of the parse, sorted up to the match length.

        Each range is parsed from the trigger it starts with, and its last phrase ends where the
        range does. Also returns a lookup table in which ``[n, rank]`` is equal for ranks that share
        the trigger and the next n bytes.
        """
        range_ids, unique_idx = _factorize_rows(
            _substring_matrix(data, starts, sizes, self.depth - 1)
        )
        starts = starts[unique_idx]
        sizes = sizes[unique_idx]
        range_data = data[concat_ranges(starts, sizes)]
        offsets = lengths_to_offsets(sizes)
        phrase_starts = np.sort(
            np.append(offsets[:-1], self.triggers(range_data, offsets)[1])
        )
        bounds = np.searchsorted(phrase_starts, offsets)
        phrase_ends = np.roll(phrase_starts, -1) + self.window
        phrase_ends[bounds[1:] - 1] = offsets[1:]
        parse = _dense_ranks(
            _substring_matrix(
                range_data, phrase_starts, phrase_ends - phrase_starts, self.depth - 1
            )
        )
        range_ranks = _suffix_ranks(parse, bounds)[bounds[:-1]]
        _, first_idx, ranks = np.unique(
            range_ranks, return_index=True, return_inverse=True
        )

        sorted_rows = _substring_matrix(
            data, starts[first_idx], sizes[first_idx], self.depth
        )
        mismatches = sorted_rows[1:] != sorted_rows[:-1]
        mismatches[:, -1] = True
        lcp_after_trigger = np.append(0, mismatches.argmax(axis=1)) - self.window
        return ranks[range_ids], np.cumsum(
            lcp_after_trigger < np.arange(self.max_sequel + 1)[:, None], axis=1
        )


def _suffix_ranks(parse: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the dense rank of every suffix of each row of phrase ranks by prefix doubling."""
    remaining = offsets[1:][offsets_to_row_indices(offsets)] - np.arange(len(parse))
    ranks, sorted_depth = parse, 1
    while sorted_depth < remaining.max():
        next_ranks = np.where(
            remaining > sorted_depth, np.roll(ranks, -sorted_depth) + 1, 0
        )
        _, ranks = np.unique(ranks * (len(parse) + 1) + next_ranks, return_inverse=True)
        sorted_depth *= 2
    return ranks


def hash_strings(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Return a signed 64-bit hash of the ``size`` bytes at each start offset."""
    words = _unaligned_view(data, np.uint64 if size >= 8 else np.uint32)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (
        *range(0, size - words.itemsize, words.itemsize),
        size - words.itemsize,
    ):
        hashes = splitmix64(hashes + words[starts + offset])
    return hashes.view(np.int64)


def _unaligned_view(data: np.ndarray, dtype: type) -> np.ndarray:
    """Return a zero-copy view of the ``dtype`` value starting at each byte offset."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, data, strides=1) if count else np.zeros(0, dtype)


def _substring_matrix(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Return a zero-padded matrix with one substring per row."""
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows *= np.tri(width + 1, width, -1, np.uint8).take(sizes, axis=0)
    return rows


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode byte rows, returning each row's code and one row index per code."""
    strings = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
    )
    codes = strings.dictionary_encode().indices.to_numpy()
    unique_idx = np.zeros(codes.max() + 1, np.int64)
    unique_idx[codes] = np.arange(len(rows))
    return codes, unique_idx


def _dense_ranks(rows: np.ndarray) -> np.ndarray:
    """Return the dense lexicographic rank of each row of bytes.

    Presorting on the first eight bytes as an integer leaves the rows nearly sorted, so the final
    merge sort is fast.
    """
    words = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view("<u8")
    order = np.argsort(words[:, 0].byteswap())
    strings = words.take(order, axis=0).view(f"S{8 * words.shape[1]}").ravel()
    order = order[np.argsort(strings, kind="stable")]
    ranks = np.empty(len(rows), np.int64)
    ranks[order] = mark_run_starts(*words.take(order, axis=0).T).cumsum() - 1
    return ranks
