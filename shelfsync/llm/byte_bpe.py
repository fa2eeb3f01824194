"""Byte-level BPE encoding and decoding with a pretrained vocabulary in tiktoken format.

Both run in a single pass without a shuffle. To encode, a task pre-tokenises a batch of texts into
pieces (see ``pretokens``), applies BPE merges to the uncached pieces, and gathers the token ids.
"""

from __future__ import annotations

import heapq
import os
from base64 import b64decode
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from shelfsync.llm.batches import (
    to_binary_array,
    to_list_array,
    chunks,
    find_sorted_indices,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_batches,
    concat_ranges,
    get_utf8_buffers,
)
from shelfsync.llm.corpus import select_with_doc_id, select_texts, use_small_batches
from shelfsync.llm.pretokens import PreTokeniser

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

_NO_MERGE = np.iinfo(np.int32).max
# Pieces up to this length use a vectorised O(n^2) merge; longer ones use a per-piece heap.
_MATRIX_BYTES = 48
_TEXT_BYTES_PER_BATCH = 2**21
_TOKENS_PER_BATCH = 2**18


def encode_documents(
    docs: DataFrame, vocabulary_path: str | None = None, with_offsets: bool = False
) -> DataFrame:
    """Tokenise each text and return ``doc_id`` and ``token_ids``, without special tokens.

    ``with_offsets`` adds ``token_starts``, the byte offset of each token in the text. Null or empty
    texts have no tokens, and duplicate rows are preserved. Ties between pairs in a piece are merged
    leftmost first. ``vocabulary_path`` points to a rank file; see ``read_vocabulary``.
    """
    use_small_batches(docs.sparkSession)
    schema = (
        "doc_id bigint, token_ids array<int>"
        + ", token_starts array<int>" * with_offsets
    )
    encode = partial(_encode_batches, read_vocabulary(vocabulary_path), with_offsets)
    return select_texts(docs).mapInArrow(encode, schema)


def decode_documents(
    tokens: DataFrame, vocabulary_path: str | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Decode ``token_ids`` and return ``doc_id``, the ``carry`` expressions and ``decoded``.

    ``decoded`` is binary because a partial token sequence may end mid-character. It is null if the
    list is null or contains a null or out-of-vocabulary id.
    """
    use_small_batches(tokens.sparkSession)
    df = select_with_doc_id(tokens, *carry, "token_ids AS _ids")
    schema = StructType([*df.schema.fields[:-1], StructField("decoded", BinaryType())])
    return df.mapInArrow(
        partial(_decode_batches, read_vocabulary(vocabulary_path)), schema
    )


def read_vocabulary(path: str | None = None) -> bytes:
    """Read a rank file (by default from ``TOKENIZER_DIR``) to ship to executors with the job."""
    if not (path or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Name a rank file, or set TOKENIZER_DIR to find {DEFAULT_VOCABULARY}."
        )
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()


class Vocabulary:
    """BPE vocabulary parsed from a rank file. Ranks are token ids, and lower ranks merge first."""

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        by_id = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array(map(by_id.get, range(max(by_id) + 1)), pa.large_binary())
        self.sizes = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        self.byte_ids = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        n_unknown = np.diff(
            lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[offsets]
        )
        data, byte_offsets = get_utf8_buffers(tokens)
        is_decodable = pc.and_(id_lists.is_valid(), n_unknown == 0)
        return pc.if_else(
            is_decodable, to_binary_array(data, byte_offsets[offsets]), None
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each token pair, or ``_NO_MERGE`` if there is none."""
        pair_keys, ids = self._pairs
        return ids[
            find_sorted_indices(
                pair_keys, left.astype(np.int64) * len(self.tokens) + right
            )
        ]

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge lookup table: the sorted keys of all mergeable token pairs and their merged ids."""
        data, offsets = get_utf8_buffers(self.tokens)
        n_splits = np.maximum(self.sizes - 1, 0)
        merged_ids = offsets_to_row_indices(lengths_to_offsets(n_splits))
        splits = concat_ranges(offsets[:-1] + 1, n_splits)

        def lookup_ids(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            parts = to_binary_array(
                data[concat_ranges(starts, ends - starts)],
                lengths_to_offsets(ends - starts),
            )
            return (
                pc.index_in(parts, self.tokens)
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)
            )

        left = lookup_ids(offsets[merged_ids], splits)
        right = lookup_ids(splits, offsets[merged_ids + 1])
        pair_keys = np.where(
            (left < 0) | (right < 0), -1, left * len(self.tokens) + right
        )
        pair_keys, first_indices = np.unique(
            np.append(pair_keys, -1), return_index=True
        )
        return pair_keys, np.append(
            np.append(merged_ids, 0)[first_indices], _NO_MERGE
        ).astype(np.int32)


class Encoder:
    """Batch BPE encoder that caches token ids for up to ``cache_bytes`` bytes of pieces.

    The cache is seeded with the vocabulary, mapping each token to its own id. Entries are never
    evicted, since frequent pieces tend to appear early.
    """

    def __init__(self, vocabulary: Vocabulary, cache_bytes: int = 2**21):
        self._vocabulary = vocabulary
        self._cache_bytes = cache_bytes
        self._splitter = PreTokeniser()
        self._ids = np.flatnonzero(vocabulary.sizes).astype(np.int32)
        self._pieces = vocabulary.tokens.take(self._ids)
        self._lengths = np.ones(len(self._ids), np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and their row offsets."""
        pieces, offsets = self._splitter.split(texts)
        n_cached = len(self._pieces)
        entries = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        new_ids, new_lengths = self._merge(entries.dictionary[n_cached:])
        ids = np.append(self._ids, new_ids)
        lengths = np.append(self._lengths, new_lengths)
        starts = lengths_to_offsets(lengths)
        indices = entries.indices.to_numpy()[n_cached:]

        n_to_cache = (
            np.searchsorted(
                get_utf8_buffers(entries.dictionary)[1], self._cache_bytes, "right"
            )
            - 1
        )
        if n_to_cache > n_cached:
            self._pieces, self._lengths = (
                entries.dictionary[:n_to_cache],
                lengths[:n_to_cache],
            )
            self._ids = ids[: starts[n_to_cache]]
        counts = lengths.take(indices)
        return (
            ids.take(concat_ranges(starts.take(indices), counts)),
            lengths_to_offsets(counts)[offsets],
        )

    def _merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the flattened token ids and the token count per piece.

        Pieces with the same token count are stacked into a matrix for one vectorised merge step.
        Rows that merge a pair move to the next matrix, one column narrower; the rest are done.
        """
        data, offsets = get_utf8_buffers(pieces)
        sizes = np.diff(offsets)
        flat_ids = self._vocabulary.byte_ids.take(data)
        lengths = sizes.copy()
        max_width = min(sizes.max(initial=1), _MATRIX_BYTES)
        pair_ranks = self._vocabulary.merged(flat_ids[:-1], flat_ids[1:])
        rows = np.zeros(0, np.int64)
        tokens = np.zeros((0, max_width), np.int32)
        ranks = tokens[:, 1:]
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(sizes == width)
            positions = offsets[new_rows, None] + np.arange(width)
            rows = np.append(rows, new_rows)
            tokens = np.vstack([tokens, flat_ids[positions]])
            ranks = np.vstack([ranks, pair_ranks[positions[:, :-1]]])
            done = (ranks == _NO_MERGE).all(axis=1)
            flat_ids[offsets[rows[done], None] + np.arange(width)] = tokens[done]
            lengths[rows[done]] = width
            if width > 1:
                rows, (tokens, ranks) = rows[~done], self._merge_best(
                    tokens[~done], ranks[~done]
                )
        for row in np.flatnonzero(sizes > _MATRIX_BYTES):
            ids = _merge_long_piece(pieces[row].as_py(), self._vocabulary.ranks)
            flat_ids[offsets[row] : offsets[row] + len(ids)], lengths[row] = ids, len(
                ids
            )
        return flat_ids[concat_ranges(offsets[:-1], lengths)], lengths

    def _merge_best(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row and update the ranks of the adjacent pairs."""
        (n_rows, width), best_pos = ranks.shape, ranks.argmin(axis=1)
        rows = np.arange(n_rows)
        keep_mask = np.arange(width) != best_pos[:, None]
        merged = np.where(
            np.arange(width) < best_pos[:, None], tokens[:, :-1], tokens[:, 1:]
        )
        merged[rows, best_pos] = ranks[rows, best_pos]
        ranks = ranks[keep_mask].reshape(n_rows, width - 1)
        for affected, pair_pos in (
            (rows[best_pos > 0], best_pos - 1),
            (rows[best_pos < width - 1], best_pos),
        ):
            left = pair_pos[affected]
            ranks[affected, left] = self._vocabulary.merged(
                merged[affected, left], merged[affected, left + 1]
            )
        return merged, ranks


def _merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge in O(n log n) using a heap of pairs and a linked list of tokens keyed by offset."""
    size = len(piece)
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = []

    def push_pair(start: int) -> None:
        if start >= 0 and ends[start] < size:
            end = ends[ends[start]]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        if (middle := ends[start]) and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]


def _encode_batches(
    rank_file: bytes, with_offsets: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(rank_file)
    encoder = Encoder(vocabulary)
    for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
        ids, offsets = encoder.encode(batch["text"])
        columns = {"doc_id": batch["doc_id"], "token_ids": to_list_array(ids, offsets)}
        if with_offsets:
            starts = lengths_to_offsets(vocabulary.sizes.take(ids))
            relative_starts = (
                starts[:-1] - starts[offsets][offsets_to_row_indices(offsets)]
            )
            columns["token_starts"] = to_list_array(
                relative_starts.astype(np.int32), offsets
            )
        yield pa.record_batch(columns)


def _decode_batches(
    rank_file: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(rank_file)
    for batch in batches:
        for rows in chunks(
            batch["_ids"].value_lengths().fill_null(0).to_numpy(), _TOKENS_PER_BATCH
        ):
            decoded = vocabulary.decode(batch[rows]["_ids"]).cast(pa.binary())
            yield batch[rows].drop_columns("_ids").append_column("decoded", decoded)
