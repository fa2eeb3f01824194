"""Score documents with language models trained on the corpus itself.

Both models split text into words on ASCII whitespace and lowercase A-Z. The attention model (see
``attention``) predicts the subwords of those words. A word-level unigram model with add-one
smoothing provides a baseline score.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.attention import AttentionModel, ModelConfig
from shelfsync.llm.batches import (
    PORTION_BYTES,
    to_list_array,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
    row_sums,
    mark_run_starts,
)
from shelfsync.llm.byte_bpe import read_vocabulary
from shelfsync.llm.corpus import materialize, select_texts
from shelfsync.llm.subwords import SubwordTokeniser
from shelfsync.operators.frames import project, summarize
from shelfsync.storage.store import Store

_MAX_COMMON_WORD_LENGTH = 64
# A parameter vector is as large as a shard's text, so each task aggregates many shards into one.
_SHARDS_PER_TASK = 32
_ENCODED_SCHEMA = "shard int, ids binary, offsets binary"
_SCORED_SCHEMA = (
    "doc_id bigint, held_out boolean, n_words bigint, n_subwords bigint, score double,"
    " n_common bigint, common_sum double, rare array<string>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the attention model.

    All training documents are hash-partitioned into shards of about ``shard_words`` words, with
    no limit on the shard count. In each epoch, every shard trains a local copy of the current
    model and the results are averaged. The learning ``rate`` decays linearly over the ``epochs``.
    """

    shape: ModelConfig = ModelConfig()
    shard_words: int = 100_000
    epochs: int = 4
    rate: float = 0.02


def score_documents(
    docs: DataFrame,
    held_out: str = "false",
    training: TrainingConfig = TrainingConfig(),
    vocabulary: str | None = None,
    common_words: int = 200_000,
    store_dir: str | None = None,
) -> DataFrame:
    """Train on rows where the SQL predicate ``held_out`` is not true, then score all rows.

    Returns one row per ``doc_id`` with ``held_out``, ``n_tokens`` (words plus one end token),
    ``n_known`` (tokens seen in training), ``train_tokens``, the log10 probabilities ``base_score``
    and ``score``, and ``n_subwords`` (the number of predictions in ``score``). Null or blank text
    yields only the end token. Training rows are not deduplicated. If the training set is empty,
    ``base_score`` is 0 and all subwords are equally likely.

    Counts and subwords for the ``common_words`` most frequent words (ties broken alphabetically)
    are shipped to the tasks. Only the remaining words are tokenised there and shuffled to join
    with their counts, which avoids partition skew from frequent words.

    Parameters are checkpointed after each epoch. Pass the ``store_dir`` of an interrupted run on
    the same input to resume after its last completed epoch.
    """
    docs = select_texts(docs, f"coalesce({held_out}, false) AS held_out")
    train_docs = docs.filter("NOT held_out")
    ranks = read_vocabulary(vocabulary)
    partial_counts = train_docs.select("text").mapInArrow(
        _count_words, "word string, n bigint"
    )
    word_counts = materialize(summarize(partial_counts, "word", n="sum(n)"))
    n_words, n_distinct = word_counts.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()
    n_end_tokens = train_docs.count()
    model = AttentionModel(
        np.append(_subword_counts(word_counts, ranks), n_end_tokens), training.shape
    )
    model.parameters = _fit_model(
        model, train_docs, n_words, ranks, training, store_dir
    )

    short_words = word_counts.filter(f"octet_length(word) <= {_MAX_COMMON_WORD_LENGTH}")
    common_counts = (
        short_words.orderBy(F.desc("n"), "word").limit(common_words).toArrow()
    )
    lexicon = _Lexicon(common_counts, SubwordTokeniser(ranks))
    scored = materialize(
        docs.mapInArrow(partial(_score_batches, model, ranks, lexicon), _SCORED_SCHEMA)
    )
    rare_stats = project(scored, "doc_id", word="explode(rare)").join(
        word_counts, "word"
    )
    rare_stats = summarize(
        rare_stats, "doc_id", n_rare="count(*)", rare_sum="sum(log10(n + 1))"
    )
    agg_exprs = {
        name: f"max({name})"
        for name in scored.columns
        if name not in ("doc_id", "rare")
    }
    deduplicated = summarize(scored, "doc_id", copies="count(*)", **agg_exprs)
    smoothed_total = n_words + n_end_tokens + n_distinct + (n_end_tokens > 0) + 1
    return project(
        deduplicated.join(rare_stats, "doc_id", "left"),
        "doc_id",
        "held_out",
        n_tokens="n_words + 1",
        n_known=f"n_common + coalesce(n_rare div copies, 0) + {int(n_end_tokens > 0)}",
        train_tokens=f"{n_words + n_end_tokens}L",
        base_score=f"common_sum + coalesce(rare_sum / copies, 0) + {log10(n_end_tokens + 1)}D"
        f" - (n_words + 1) * {log10(smoothed_total)}D",
        score="score",
        n_subwords="n_subwords",
    )


class _Lexicon:
    """Lookup table of common words with their subword IDs and add-one smoothed log counts."""

    def __init__(self, common_counts: pa.Table, tokeniser: SubwordTokeniser):
        self._words = common_counts["word"].combine_chunks()
        self._ids, self._lengths = _encode_distinct_words(tokeniser, self._words)
        self.log_counts = np.append(np.log10(common_counts["n"].to_numpy() + 1), 0)

    def read(
        self,
        tokeniser: SubwordTokeniser,
        words: pa.DictionaryArray,
        offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's lexicon index (-1 if rare), plus IDs and offsets as in ``_encode``."""
        lexicon_indices = (
            pc.index_in(words.dictionary, self._words).fill_null(-1).to_numpy()
        )
        is_rare = lexicon_indices < 0
        word_indices = words.indices.to_numpy()
        rare_ids, rare_lengths = _encode_distinct_words(
            tokeniser, words.dictionary.filter(is_rare)
        )
        ids = np.append(self._ids, rare_ids)
        lengths = np.append(self._lengths, rare_lengths)
        encoding_indices = np.where(
            is_rare, len(self._words) + is_rare.cumsum() - 1, lexicon_indices
        )
        starts = lengths_to_offsets(lengths)[encoding_indices].take(word_indices)
        lengths = lengths[encoding_indices].take(word_indices)
        return (
            lexicon_indices.take(word_indices),
            ids.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths)[offsets],
        )


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded words and return them with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(is_nonempty)[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    return (
        words if is_nonempty.all() else words.filter(is_nonempty)
    ).dictionary_encode(), offsets


def _encode(
    tokeniser: SubwordTokeniser, words: pa.DictionaryArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    space_prefixed = pc.binary_replace_slice(words.dictionary, 0, 0, " ")
    return tokeniser.encode_words(
        pa.DictionaryArray.from_arrays(words.indices, space_prefixed), offsets
    )


def _encode_distinct_words(
    tokeniser: SubwordTokeniser, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated subword IDs of distinct words and the subword count per word."""
    indices = np.arange(len(words) + 1)
    ids, offsets = _encode(
        tokeniser, pa.DictionaryArray.from_arrays(indices[:-1], words), indices
    )
    return ids, np.diff(offsets).astype(np.int32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 16 * 2**20):
        words, _ = _words(batch["text"])
        counts = np.bincount(words.indices.to_numpy())
        yield pa.record_batch({"word": words.dictionary, "n": counts})


def _subword_counts(word_counts: DataFrame, ranks: bytes) -> np.ndarray:
    """Compute subword frequencies in the training set from its word counts."""

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokeniser = SubwordTokeniser(ranks)
        totals = np.zeros(tokeniser.end)
        for batch in batches:
            ids, lengths = _encode_distinct_words(tokeniser, batch["word"])
            totals += np.bincount(
                ids, np.repeat(batch["n"].to_numpy(), lengths), tokeniser.end
            )
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    totals = summarize(
        word_counts.mapInArrow(count_subwords, "id bigint, n double"), "id", n="sum(n)"
    ).toArrow()
    return np.bincount(
        totals["id"].to_numpy(), totals["n"].to_numpy(), SubwordTokeniser(ranks).end
    )


def _fit_model(
    model: AttentionModel,
    train_docs: DataFrame,
    n_words: int,
    ranks: bytes,
    training: TrainingConfig,
    store_dir: str | None = None,
) -> np.ndarray:
    """Train with local Adam and parameter averaging, collecting only the average to the driver."""
    n_shards = ceil(n_words / training.shard_words) or 1
    n_cores = train_docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_shards, n_cores * ceil(n_shards / (n_cores * _SHARDS_PER_TASK)))
    sharded = project(
        train_docs,
        "doc_id",
        "text",
        shard=f"int(pmod(xxhash64(doc_id, 3), {n_shards}))",
    )
    partitioned = sharded.repartitionById(n_tasks, F.col("shard") % n_tasks)
    partitioned = partitioned.sortWithinPartitions("shard", F.xxhash64("doc_id"))
    store = Store(train_docs.sparkSession, store_dir, "language_model")
    id_type = np.min_scalar_type(SubwordTokeniser(ranks).end)
    encoded = partitioned.mapInArrow(
        partial(_encode_shards, ranks, id_type), _ENCODED_SCHEMA
    )
    encoded.persist(StorageLevel.DISK_ONLY)
    try:
        for epoch in range(training.epochs):
            rate = training.rate * (1 - epoch / training.epochs)
            train_partition = partial(_improve, model, id_type, rate, epoch)
            partial_sums = encoded.mapInArrow(
                train_partition, "tokens bigint, weighted array<double>"
            )
            exploded = partial_sums.selectExpr(
                "tokens", "posexplode(weighted) AS (cell, value)"
            )
            means = summarize(exploded, "cell", mean="float(sum(value) / sum(tokens))")
            means = store.publish(f"epochs/{epoch}", means)
            averaged_params = means.toArrow().sort_by("cell")["mean"].to_numpy()
            if len(averaged_params):
                model.parameters = averaged_params
    finally:
        encoded.unpersist()
    return model.parameters


def _encode_shards(
    ranks: bytes, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each chunk of a shard as one row of subword IDs, for reuse across epochs."""
    tokeniser = SubwordTokeniser(ranks)
    for shard in _iter_shards(batches):
        for batch in _rebatch_shard(shard):
            ids, offsets = _encode(tokeniser, *_words(batch["text"]))
            packed = {
                "ids": [ids.astype(id_type).tobytes()],
                "offsets": [offsets.tobytes()],
            }
            yield pa.record_batch({"shard": batch["shard"][:1], **packed})


def _improve(
    model: AttentionModel,
    id_type: np.dtype,
    rate: float,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a model copy per shard and yield the sum of parameters, weighted by token count."""
    weighted_sum = np.zeros(len(model.parameters))
    total_tokens = 0
    for shard in _iter_shards(batches):
        local_model, shard_tokens = copy(model), 0
        for chunk in (row for batch in shard for row in batch.to_pylist()):
            ids = np.frombuffer(chunk["ids"], id_type)
            offsets = np.frombuffer(chunk["offsets"], np.int64)
            local_model.parameters = local_model.trained(ids, offsets, rate, seed)
            shard_tokens += len(ids) + len(offsets) - 1
        weighted_sum += shard_tokens * local_model.parameters.astype(np.float64)
        total_tokens += shard_tokens
    if total_tokens:
        yield pa.record_batch({"tokens": [total_tokens], "weighted": [weighted_sum]})


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Lazily group consecutive rows by shard."""
    runs = (
        batch[int(start) : int(end)]
        for batch in batches
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(batch["shard"].to_numpy())), len(batch)]
        )
    )
    return (group for _, group in groupby(runs, lambda run: run["shard"][0].as_py()))


def _rebatch_shard(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer a shard one chunk at a time, with boundaries independent of the task's other shards."""
    buffer, offset = [], 0
    for batch in shard:
        end_offsets = (
            offset
            + pc.binary_length(batch["text"]).to_numpy().cumsum()
            + np.arange(len(batch))
        )
        split_points = np.flatnonzero(
            np.diff(end_offsets // PORTION_BYTES, prepend=(offset - 1) // PORTION_BYTES)
        )
        for i, (start, end) in enumerate(
            pairwise([0, *split_points.tolist(), len(batch)])
        ):
            if i and any(map(len, buffer)):
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
        offset = end_offsets[-1] + 1
    yield pa.concat_batches(buffer)


def _score_batches(
    model: AttentionModel,
    ranks: bytes,
    lexicon: _Lexicon,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokeniser = SubwordTokeniser(ranks)
    for batch in split_batches(batches, 4 * 2**20):
        words, offsets = _words(batch["text"])
        lexicon_indices, ids, id_offsets = lexicon.read(tokeniser, words, offsets)
        rare_offsets = lengths_to_offsets(lexicon_indices < 0)[offsets]
        columns = {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_words": np.diff(offsets),
            "n_subwords": np.diff(id_offsets) + 1,
            "score": model.log10_probabilities(ids, id_offsets),
            "n_common": np.diff(offsets - rare_offsets),
            "common_sum": row_sums(lexicon.log_counts.take(lexicon_indices), offsets),
            "rare": to_list_array(
                words.filter(lexicon_indices < 0).dictionary_decode(), rare_offsets
            ),
        }
        yield pa.record_batch(columns)
