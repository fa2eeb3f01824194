"""Language identification using prediction by partial matching (PPM).

Each language has a byte context tree, and a text is assigned the language whose tree encodes it in
the fewest bits. See Teahan, "Text Classification and Segmentation Using Minimum Cross-Entropy"
(RIAO 2000). Escapes follow method C with full exclusion, and scoring never updates a tree.

Texts are lower-cased first, and each run of non-letter ASCII characters is collapsed to one space.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.batches import (
    find_sorted_indices,
    lengths_to_offsets,
    split_batches,
    row_sums,
    text_chunks,
    get_utf8_buffers,
)
from shelfsync.llm.corpus import (
    sanitize_utf8,
    select_texts,
    training_sample,
    use_small_batches,
)
from shelfsync.operators.frames import summarize

UNDETERMINED = "und"

_SPACE = ord(" ")
_BYTE_NORMALISATION = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)
_HAS_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class _ContextLevel:
    """Statistics for one context length. An n-gram packs a context and its next byte in an int."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        length: int,
        lower_level: _ContextLevel | None,
    ):
        self.mask = 256 ** (length + 1) - 1
        self.grams, ngram_indices = np.unique(ngrams & self.mask, return_inverse=True)
        self.counts = np.bincount(ngram_indices, counts)
        self.contexts, context_indices = np.unique(self.grams >> 8, return_inverse=True)
        self.totals = np.bincount(context_indices, self.counts)
        self.branches = np.bincount(context_indices)
        # Total count of each context's symbols at the next lower order, excluded after an escape.
        self.excluded = np.zeros(len(self.contexts))
        if lower_level:
            lower_counts = lower_level.counts[
                find_sorted_indices(lower_level.grams, self.grams & lower_level.mask)
            ]
            self.excluded = np.bincount(context_indices, lower_counts)


class ContextTree:
    """A static PPM model for one language, built from counts of ``order + 1``-byte n-grams."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.order, self._levels = order, []
        for length in range(order + 1):
            self._levels.append(
                _ContextLevel(
                    ngrams, counts, length, self._levels[-1] if length else None
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_total = excluded_branches = np.zeros(len(ngrams))
        for level in reversed(self._levels):
            suffixes = ngrams[pending] & level.mask
            node = find_sorted_indices(level.contexts, suffixes >> 8)
            leaf = find_sorted_indices(level.grams, suffixes)
            seen, escapes = node >= 0, leaf < 0
            branches = seen * (level.branches[node] - excluded_branches)
            total = seen * (level.totals[node] - excluded_total) + branches
            weight = np.where(escapes, branches, level.counts[leaf])
            # An escape costs zero bits if the context is unseen or all its symbols are excluded.
            bits[pending] += np.log2(np.maximum(total, 1) / np.maximum(weight, 1))
            excluded_total = (seen * level.excluded[node])[escapes]
            excluded_branches = (seen * level.branches[node])[escapes]
            pending = pending[escapes]
        bits[pending] += np.log2(256 - excluded_branches)
        return bits


def fit_language_models(
    docs: DataFrame, order: int = 3, docs_per_language: int = 1000
) -> dict[str, ContextTree]:
    """Build a tree with contexts of up to ``order`` bytes for each value of ``lang``.

    Each tree is fitted on a sample of at most ``docs_per_language`` documents and stores all of its
    n-grams. Rows with a null ``lang`` or no letters are ignored; duplicate rows are counted each
    time.
    """
    if not 0 <= order <= 6:
        raise ValueError("Contexts can be 0 to 6 bytes long.")
    use_small_batches(docs.sparkSession)
    labelled_docs = select_texts(docs, "lang").where("lang IS NOT NULL")
    sample = training_sample(labelled_docs, "doc_id", docs_per_language, "lang")
    counts = sample.where(F.col("text").rlike(_HAS_LETTER)).mapInArrow(
        partial(_count_ngrams, order), "lang string, gram bigint, n bigint"
    )
    totals = summarize(counts, "lang", "gram", n="sum(n)").toArrow().to_pandas()
    return {
        lang: ContextTree(rows["gram"].to_numpy(), rows["n"].to_numpy(), order)
        for lang, rows in totals.groupby("lang")
    }


def detect_language(column: str, models: Mapping[str, ContextTree]) -> Column:
    """Return a language prediction struct for each text, using only the text and no shuffle.

    ``lang_pred`` is the language with the shortest code length, with ties broken by name.
    ``score`` is its posterior probability under uniform priors, and ``bits_per_byte`` measures
    absolute goodness of fit. Text that is null or has no letters is labelled ``und``, with score
    0 and null ``bits_per_byte``, as is every text if ``models`` is empty.
    """

    def predict(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_predict_batch(batch[chunk], models) for chunk in text_chunks(batch)]
        )

    sanitized_text = F.when(
        F.col(column).rlike(_HAS_LETTER), F.expr(sanitize_utf8(column))
    ).otherwise("")
    return F.arrow_udf(predict, _PREDICTION_SCHEMA)(sanitized_text)


def filter_known_languages(
    docs: DataFrame,
    models: Mapping[str, ContextTree],
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows whose text matches one of the language models, unchanged.

    By default a row is dropped if its text has no letters, if the best language is less likely than
    all others combined, or if the best model encodes the text in more than its original size.
    """
    prediction = detect_language("text", models)
    is_known_language = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] <= max_bits_per_byte
    )
    return docs.where("doc_id IS NOT NULL").where(is_known_language)


def _extract_ngrams(batch: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per normalised byte, and text offsets. Texts are left-padded with spaces."""
    data, offsets = get_utf8_buffers(pc.utf8_lower(batch))
    data = _BYTE_NORMALISATION[data]
    after_letter = np.append(False, data != _SPACE)
    after_letter[offsets] = False
    keep_mask = (data != _SPACE) | after_letter[:-1]
    data = data[keep_mask].astype(np.int64)
    offsets = lengths_to_offsets(keep_mask)[offsets]
    ngrams = data.copy()
    for lag in range(1, order + 1):
        ngrams[lag:] |= data[:-lag] << 8 * lag
    for position in range(order):
        indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        padding = int.from_bytes(b" " * (order - position) + bytes(position + 1))
        ngrams[indices] = ngrams[indices] % 256 ** (position + 1) + padding
    return ngrams, offsets


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for lang in pc.unique(batch["lang"]):
            ngrams, _ = _extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            )
            ngrams, counts = np.unique(ngrams, return_counts=True)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )


def _predict_batch(
    batch: pa.Array, models: Mapping[str, ContextTree]
) -> pa.StructArray:
    languages = sorted(models)
    ngrams, offsets = _extract_ngrams(
        batch, max((model.order for model in models.values()), default=0)
    )
    # The models are static, so each distinct n-gram's code length is looked up only once.
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    bits = np.zeros((max(len(languages), 1), len(batch)))
    for row, lang in enumerate(languages):
        bits[row] = row_sums(
            models[lang].code_lengths(unique_ngrams).take(indices), offsets
        )
    n_bytes = np.diff(offsets)
    min_bits = bits.min(axis=0)
    is_unknown = (n_bytes == 0) | (not languages)
    predictions = {
        "lang_pred": pa.array([UNDETERMINED, *languages]).take(
            ~is_unknown * (bits.argmin(axis=0) + 1)
        ),
        "score": pa.array(~is_unknown / np.exp2(min_bits - bits).sum(axis=0)),
        "bits_per_byte": pa.array(min_bits / np.maximum(n_bytes, 1), mask=is_unknown),
    }
    return pa.record_batch(predictions).to_struct_array()
