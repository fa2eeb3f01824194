"""Helpers for Arrow batches as flat NumPy arrays, with ``offsets`` marking the row boundaries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about a dozen times the size of the text, so tasks process it in chunks.
PORTION_BYTES = 2 * 2**20


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding the first row, is below ``limit``."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
    return (
        slice(int(start), int(end)) for start, end in pairwise([*starts, len(sizes)])
    )


def text_chunks(texts: pa.Array, limit: int = PORTION_BYTES) -> Iterator[slice]:
    return chunks(pc.binary_length(texts).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = PORTION_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches with about ``limit`` bytes of ``text`` each."""
    return (
        batch[rows] for batch in batches for rows in text_chunks(batch["text"], limit)
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the text bytes, along with the row offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's elements in double precision. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a byte array and its offsets as an Arrow binary array without copying."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted, non-empty array, or -1 if it is missing."""
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
