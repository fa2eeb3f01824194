"""Batched byte-level BPE tokenisation with a pretrained vocabulary in tiktoken format."""

from __future__ import annotations

from base64 import b64decode
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from shelfsync.llm.batches import lengths_to_offsets, concat_ranges, get_utf8_buffers
from shelfsync.llm.byte_bpe import Encoder, Vocabulary

# GPT-2 pre-tokenisation pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# tiktoken may take quadratic time or overflow the stack on longer words. ``Encoder`` produces the
# same ids without either problem.
_LONG_WORD = 1024

_SPACE = ord(" ")
_MAY_END_SPACE = np.zeros(256, bool)
_MAY_END_SPACE[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = True


class SubwordTokeniser:
    """Tokenises each distinct word in a batch once. ``end`` is the first unused token id."""

    def __init__(self, vocabulary: bytes):
        self._vocabulary = vocabulary
        entries = map(bytes.split, vocabulary.splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in entries}
        self.end = max(ranks.values()) + 1
        self._sizes = np.zeros(self.end, np.int64)
        self._sizes[list(ranks.values())] = list(map(len, ranks))
        self._bpe = tiktoken.Encoding(
            "subwords", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        return self.encode_words(*_words(texts))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        words, offsets = _words(texts)
        _, _, lengths = self._encode_each(words.dictionary)
        return np.diff(lengths_to_offsets(lengths[words.indices.to_numpy()])[offsets])

    def encode_words(
        self, words: pa.DictionaryArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but for texts already split into words with their leading spaces."""
        ids, starts, lengths = self._encode_each(words.dictionary)
        word_idx = words.indices.to_numpy()
        lengths = lengths[word_idx]
        return (
            ids[concat_ranges(starts[word_idx], lengths)],
            lengths_to_offsets(lengths)[offsets],
        )

    def _encode_each(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with each word's start offset and token count."""
        sizes = pc.binary_length(words).to_numpy()
        trimmed_sizes = pc.binary_length(pc.utf8_rtrim_whitespace(words)).to_numpy()
        has_leading_space = pc.starts_with(words, " ").to_numpy(zero_copy_only=False)
        # No token crosses the boundary between such words, so they can be tokenised as one text.
        is_batchable = (
            has_leading_space & (trimmed_sizes == sizes) & (sizes <= _LONG_WORD)
        )
        data, bounds = get_utf8_buffers(words.filter(is_batchable))
        ids = self._bpe.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
        batched_lengths = np.diff(
            np.searchsorted(lengths_to_offsets(self._sizes[ids]), bounds)
        )
        fallback_tokens = [
            self._encode_one(word) for word in words.filter(~is_batchable).to_pylist()
        ]
        order = np.argsort(~is_batchable, kind="stable")
        starts, lengths = np.empty((2, len(words)), np.int64)
        lengths[order] = np.append(
            batched_lengths, [len(tokens) for tokens in fallback_tokens]
        )
        starts[order] = lengths_to_offsets(lengths[order])[:-1]
        fallback_ids = np.array(
            [token for tokens in fallback_tokens for token in tokens], np.int32
        )
        return np.append(ids.astype(np.int32), fallback_ids), starts, lengths

    def _encode_one(self, word: str) -> list[int]:
        if len(word) <= _LONG_WORD:
            return self._bpe.encode_ordinary(word)
        return self._for_long_words.encode(pa.array([word]))[0].tolist()

    @cached_property
    def _for_long_words(self) -> Encoder:
        return Encoder(Vocabulary(self._vocabulary))


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space whose preceding byte cannot end a whitespace character.

    This is safe because ``SPLIT_PATTERN`` also splits at those positions.
    """
    data, offsets = get_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data == _SPACE)
    is_boundary[spaces[~_MAY_END_SPACE[data[spaces - 1]]]] = is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(bounds, offsets)
