"""Pack documents into training batches, minimising padding for a given number of length buckets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfsync.functions.sql import array
from shelfsync.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_batches,
    concat_ranges,
    get_utf8_buffers,
)
from shelfsync.llm.byte_bpe import Vocabulary, read_vocabulary
from shelfsync.llm.corpus import materialize, select_texts, use_small_batches
from shelfsync.llm.subwords import SubwordTokeniser
from shelfsync.operators.frames import project, summarize
from shelfsync.operators.ordering import number_rows

_SHARD_TOKENS = 2**21
_SEQUENCE_COLUMNS = ("doc_id", "token_start", "n_tokens")
_SEQUENCE_HASH = "xxhash64(doc_id, token_start)"


def pack_documents(
    docs: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 32_768,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenise each document once and pack all tokens into padded batches.

    Runs ``token_sequences``, ``plan_batches`` and ``fill_batches`` in that order.
    """
    sequences = materialize(token_sequences(docs, max_length, vocabulary))
    return fill_batches(plan_batches(sequences, buckets, batch_tokens), vocabulary)


def token_sequences(
    docs: DataFrame, max_length: int = 2048, vocabulary: str | None = None
) -> DataFrame:
    """Tokenise each document, add an end token and split into sequences of up to ``max_length``.

    Returns ``doc_id``, ``token_start``, ``n_tokens`` and binary ``tokens`` (two bytes per token if
    the vocabulary fits). Nothing is truncated, and null or empty text yields only the end token.
    ``vocabulary`` is the path to a rank file; see ``read_vocabulary``.
    """
    if max_length < 1:
        raise ValueError("A sequence must hold a token.")
    use_small_batches(docs.sparkSession)
    return select_texts(docs).mapInArrow(
        partial(_split_sequences, read_vocabulary(vocabulary), max_length),
        "doc_id bigint, token_start bigint, n_tokens bigint, tokens binary",
    )


def plan_batches(
    sequences: DataFrame, buckets: int = 16, batch_tokens: int = 32_768
) -> DataFrame:
    """Assign each sequence to a row of a padded batch.

    ``sequences`` is scanned three times, so materialize it first.

    Bucket lengths are chosen from the histogram of all sequence lengths. Each bucket is
    hash-partitioned into shards of about ``_SHARD_TOKENS``. Within a shard, sequences are taken in
    hash order to fill batches of at most ``batch_tokens``, including padding, so only the last
    batch can be partial.

    Adds ``bucket``, ``padded_length``, ``shard``, ``batch_id`` and ``slot`` (the row in the batch).
    Indices are zero-based, and none of these depend on partitioning. Sequences are deduplicated.
    """
    distinct_sequences = materialize(sequences.select(*_SEQUENCE_COLUMNS).distinct())
    histogram = (
        distinct_sequences.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    )
    lengths, counts = (column.to_numpy() for column in histogram.columns)
    if lengths.max(initial=0) > batch_tokens or buckets < 1:
        raise ValueError(
            "There must be a bucket, and a batch must hold the longest sequence."
        )
    bucket_lengths = optimal_buckets(lengths, counts, buckets)
    bucket_counts = np.diff(
        lengths_to_offsets(counts)[
            np.searchsorted(lengths, np.append(0, bucket_lengths), "right")
        ]
    )
    shard_counts = -(
        -bucket_counts * bucket_lengths // max(_SHARD_TOKENS, 8 * batch_tokens)
    )
    first_shard = f"{_bigint_array_sql(lengths_to_offsets(shard_counts))}[bucket]"
    rows_per_batch = f"({batch_tokens} div padded_length)"
    assignment_exprs = {
        "bucket": f"size(filter({_bigint_array_sql(bucket_lengths)}, longest -> longest < n_tokens))",
        "padded_length": f"{_bigint_array_sql(bucket_lengths)}[bucket]",
        "shard": f"{first_shard} + pmod({_SEQUENCE_HASH}, {_bigint_array_sql(shard_counts)}[bucket])",
    }

    shard_sizes = summarize(
        project(distinct_sequences, **assignment_exprs),
        "shard",
        "padded_length",
        n="count(*)",
    )
    batches = project(
        shard_sizes, "shard", no=f"explode(sequence(0, (n - 1) div {rows_per_batch}))"
    )
    numbered = number_rows(batches, ["shard", "no"], "rank", materialize)
    shard_offsets = summarize(numbered, "shard", first_batch="min(rank) - 1")

    # The shard is computed from each sequence's own columns, so tokens are shuffled only here.
    n_tasks = max(
        int(shard_counts.sum()) // 4,
        sequences.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = project(sequences, "*", **assignment_exprs).repartition(
        n_tasks, "shard"
    )
    shard_window = f"OVER (PARTITION BY shard ORDER BY {_SEQUENCE_HASH}, {', '.join(_SEQUENCE_COLUMNS)})"
    rank_exprs = {
        "place": f"dense_rank() {shard_window} - 1",
        "copy": f"row_number() {shard_window}",
    }
    ranked = project(
        partitioned, "*", **rank_exprs, first_copy=f"rank() {shard_window}"
    )
    return project(
        ranked.filter("copy = first_copy").join(shard_offsets, "shard"),
        *partitioned.columns,
        batch_id=f"first_batch + place div {rows_per_batch}",
        slot=f"place % {rows_per_batch}",
    )


def fill_batches(plan: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Build the planned batches: ``batch_id``, ``padded_length`` and the ``input_ids`` matrix.

    Rows are padded with the end token. ``doc_ids``, ``token_starts`` and ``lengths`` record each
    row's source and unpadded length. ``vocabulary`` must match the one used for the sequences.
    """
    sorted_rows = (
        "sort_array(collect_list(struct(slot, doc_id, token_start, n_tokens, tokens)))"
    )
    packed = project(
        summarize(plan, "shard", "batch_id", "padded_length", rows=sorted_rows),
        "batch_id",
        "padded_length",
        doc_ids="rows.doc_id",
        token_starts="rows.token_start",
        lengths="rows.n_tokens",
        tokens="rows.tokens",
    )
    schema = f"{packed.drop('tokens').schema.toDDL()}, input_ids array<array<int>>"
    end_token_id = len(Vocabulary(read_vocabulary(vocabulary)).tokens)
    return packed.mapInArrow(partial(_pad_batches, end_token_id), schema)


def optimal_buckets(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Return the bucket lengths that minimise padding for a histogram; ties use the lower split.

    Uses dynamic programming: ``cost[j]`` is the padded size of the j shortest lengths with the
    buckets added so far. The optimal start of the last bucket is non-decreasing in j, so divide
    and conquer solves each additional bucket in O(n log n).
    """
    prefix_counts = lengths_to_offsets(counts)
    n_lengths = len(lengths)
    cost = np.append(0, lengths * prefix_counts[1:])
    backpointers = []
    for _ in range(min(buckets, n_lengths) - 1):
        next_cost, best_start = np.zeros((2, n_lengths + 1), np.int64)
        stack = [(1, n_lengths, 0, n_lengths - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                totals = cost[candidates] + lengths[end - 1] * (
                    prefix_counts[end] - prefix_counts[candidates]
                )
                next_cost[end], best_start[end] = (
                    totals.min(),
                    min_start + totals.argmin(),
                )
                stack.append((low, end - 1, min_start, best_start[end]))
                stack.append((end + 1, high, best_start[end], max_start))
        cost = next_cost
        backpointers.append(best_start)
    bucket_ends = [n_lengths]
    for best_start in reversed(backpointers):
        bucket_ends.append(best_start[bucket_ends[-1]])
    return np.array(
        [lengths[end - 1] for end in reversed(bucket_ends) if end], np.int64
    )


def _bigint_array_sql(values: Iterable[int]) -> str:
    return f"CAST({array(map(str, values))} AS array<bigint>)"


def _token_dtype(end: int) -> np.dtype:
    return np.dtype("<u2" if end < 2**16 else "<u4")


def _split_sequences(
    vocabulary: bytes, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokeniser = SubwordTokeniser(vocabulary)
    for batch in split_batches(batches, 4 * 2**20):
        ids, offsets = tokeniser.encode(batch["text"])
        ids = np.insert(
            ids.astype(_token_dtype(tokeniser.end)), offsets[1:], tokeniser.end
        )
        doc_lengths = np.diff(offsets) + 1
        sequence_counts = -(-doc_lengths // max_length)
        doc_indices = offsets_to_row_indices(lengths_to_offsets(sequence_counts))
        starts = concat_ranges(0, sequence_counts) * max_length
        lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
        sequences = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "token_start": starts,
            "n_tokens": lengths,
            "tokens": to_binary_array(
                ids, lengths_to_offsets(lengths) * ids.itemsize
            ).cast(pa.binary()),
        }
        yield pa.record_batch(sequences)


def _pad_batches(
    end: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch_offsets = lengths_to_offsets(batch["lengths"].value_lengths().to_numpy())
        row_offsets = lengths_to_offsets(
            batch["padded_length"].to_numpy()[offsets_to_row_indices(batch_offsets)]
        )
        padded_ids = np.full(row_offsets[-1], end, np.int32)
        tokens = get_utf8_buffers(batch["tokens"].flatten())[0].view(_token_dtype(end))
        padded_ids[
            concat_ranges(row_offsets[:-1], batch["lengths"].flatten().to_numpy())
        ] = tokens
        input_ids = to_list_array(to_list_array(padded_ids, row_offsets), batch_offsets)
        yield batch.drop_columns("tokens").append_column("input_ids", input_ids)
