"""Exact substring deduplication: remove passages that occur in an earlier document.

Follows the rule in Lee et al., "Deduplicating Training Data Makes Language Models Better" (ACL
2022); the suffix order comes from a prefix-free parse (see ``prefix_free``). Matching suffixes
start in phrases with the same closing trigger, so the suffix array can be partitioned into
independent buckets, keyed by the ``lane`` column:

1. Parse all texts and count the triggers. Skip single-phrase buckets, which cannot contain a match.
2. Shuffle the remaining phrases by bucket, sort their suffixes, and find the runs of matches.
   Hashes are only used for bucketing; suffixes are compared on their bytes.
3. Merge the byte ranges covered by the later documents' suffixes, and remove them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.functions.sql import let, struct
from shelfsync.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
    mark_run_starts,
    get_utf8_buffers,
)
from shelfsync.llm.corpus import (
    select_with_doc_id,
    materialize,
    apply_bloom_filter,
    use_small_batches,
)
from shelfsync.llm.prefix_free import PrefixFreeParser, hash_strings
from shelfsync.operators.frames import project, summarize, union_all

_PHRASES_PER_SHARD = 500_000
_PHRASES_PER_BATCH = 10_000
_MAX_HOT_TRIGGERS = 500_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_TRIGGER_COUNTS_SCHEMA = "shard bigint, triggers array<bigint>, counts array<int>, doc_ids array<bigint>, nos array<int>"
_SHARED_PHRASE_SCHEMA = "doc_id bigint, no int, hot_trigger bigint, uses bigint"
# ``suffixes`` has bit n set if the suffix n bytes into the phrase is to be sorted in this bucket.
# If only one bit is set, ``echoes`` may list all start offsets of that suffix in the same document.
_PHRASE_SCHEMA = (
    "lane bigint, doc_id bigint, start int, lead tinyint, suffixes int, bytes binary,"
    " echoes array<int>"
)
_BYTE_RANGE_SCHEMA = "doc_id bigint, start int, end int"
# Sentinel ``lead`` for a phrase whose suffixes are known duplicates; its ``bytes`` are empty.
_NO_LEAD = 0


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, hot_threshold: int = 2_000, waves: int = 2
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, and matches are found on the original input. A match never
    crosses a document boundary, and substrings repeated only within one document are kept.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges
    (``start`` inclusive, ``end`` exclusive) and the ``kept`` bytes, which may be cut mid-character.
    Null texts are treated as empty, and nothing is removed from texts shorter than ``min_bytes``.
    Duplicate rows count as one document: they get the same result and do not match each other.

    To limit skew, the suffixes of a trigger that closes more than ``hot_threshold`` phrases are
    spread across many buckets. Buckets are sorted in ``waves`` passes, which divides peak shuffle
    disk usage by that number. Neither setting changes the result.
    """
    docs = select_with_doc_id(docs, "binary(coalesce(text, '')) AS text")
    use_small_batches(docs.sparkSession)
    with _enable_shuffle_cleanup(docs.sparkSession):
        parser = PrefixFreeParser(min_bytes)
        shared_phrases = materialize(_find_shared_phrases(docs, parser, hot_threshold))
        removed_ranges = materialize(
            _merge_byte_ranges(
                _find_duplicate_ranges(docs, shared_phrases, parser, waves)
            )
        )
    prev_end = "coalesce(get(removed, at - 1).`end`, 0)"
    gaps = f"transform(removed, (run, at) -> substring(data, {prev_end} + 1, run.start - {prev_end}))"
    tail = "substring(data, element_at(removed, -1).`end` + 1)"
    deduped_text = let(
        "data",
        "text",
        f"binary(array_join(cast({gaps} AS array<string>), '')) || {tail}",
    )
    return project(
        docs.join(removed_ranges, "doc_id", "left"),
        "doc_id",
        n_bytes="bigint(length(text))",
        removed="coalesce(removed, array())",
        kept=f"if(removed IS NULL, text, {deduped_text})",
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files once its table is written, to limit disk usage."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _find_shared_phrases(
    docs: DataFrame, parser: PrefixFreeParser, hot_threshold: int
) -> DataFrame:
    """Return the ``doc_id`` and index of each phrase whose trigger also closes another phrase."""
    total_bytes = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = 2 * total_bytes // (parser.max_lead * _PHRASES_PER_SHARD) + 1
    partial_counts = docs.mapInArrow(
        partial(_preaggregate_triggers, parser, shards), _TRIGGER_COUNTS_SCHEMA
    )

    def aggregate_shard(shard_counts: pa.Table) -> pa.Table:
        return _count_triggers(shard_counts, hot_threshold)

    return partial_counts.groupBy("shard").applyInArrow(
        aggregate_shard, _SHARED_PHRASE_SCHEMA
    )


def _preaggregate_triggers(
    parser: PrefixFreeParser, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the triggers in each batch and pack its phrases into one row per shard.

    One representative phrase carries the batch's count for each trigger. The others are known to
    be shared, so they get a count of 0 and are sharded by ``doc_id`` to avoid hot-trigger skew.
    """
    for batch in split_batches(batches, 4 * 2**20):
        data, offsets = get_utf8_buffers(batch["text"])
        text_idx, starts, _ = parser.triggers(data, offsets)
        triggers = parser.trigger_hashes(data, starts)
        phrase_idx = np.arange(len(starts))
        trigger_order = np.argsort(triggers)
        run_starts = np.flatnonzero(mark_run_starts(triggers[trigger_order]))
        counts = np.zeros(len(starts), np.int32)
        counts[trigger_order[run_starts]] = np.diff(run_starts, append=len(starts))
        doc_ids = batch["doc_id"].to_numpy()[text_idx]
        shard_ids = np.where(counts > 0, triggers, doc_ids) % shards
        shard_ids = shard_ids.astype(np.min_scalar_type(shards))
        order = np.argsort(shard_ids, kind="stable")
        bounds = np.append(
            np.flatnonzero(mark_run_starts(shard_ids[order])), len(order)
        )
        phrase_numbers = (
            phrase_idx - np.searchsorted(starts, offsets)[text_idx]
        ).astype(np.int32)
        list_columns = {
            "triggers": triggers,
            "counts": counts,
            "doc_ids": doc_ids,
            "nos": phrase_numbers,
        }
        yield pa.record_batch(
            {"shard": shard_ids[order[bounds[:-1]]].astype(np.int64)}
            | {
                name: to_list_array(values[order], bounds)
                for name, values in list_columns.items()
            }
        )


def _count_triggers(shard_counts: pa.Table, hot_threshold: int) -> pa.Table:
    triggers, counts, doc_ids, phrase_numbers = (
        shard_counts[name].combine_chunks().flatten().to_numpy()
        for name in ("triggers", "counts", "doc_ids", "nos")
    )
    order = np.argsort(triggers)
    is_run_start = mark_run_starts(triggers[order])
    totals = np.add.reduceat(
        counts[order], np.flatnonzero(is_run_start), dtype=np.int64
    )[is_run_start.cumsum() - 1]
    is_shared = (totals > 1) | (counts[order] == 0)
    rows = order[is_shared]
    null_mask = ~(is_run_start & (totals > hot_threshold))[is_shared]
    input_order = np.argsort(rows)
    phrases = {
        "doc_id": doc_ids[rows],
        "no": phrase_numbers[rows],
        "hot_trigger": pa.array(triggers[rows], mask=null_mask),
        "uses": pa.array(totals[is_shared], mask=null_mask),
    }
    return pa.table(phrases).take(input_order)


def _find_duplicate_ranges(
    docs: DataFrame, shared_phrases: DataFrame, parser: PrefixFreeParser, waves: int
) -> DataFrame:
    """Return the byte ranges, possibly overlapping, that duplicate text in an earlier document."""
    hot_triggers = shared_phrases.filter("hot_trigger IS NOT NULL").orderBy(
        F.desc("uses"), "hot_trigger"
    )
    hot_hashes = (
        hot_triggers.limit(_MAX_HOT_TRIGGERS).toArrow()["hot_trigger"].to_numpy()
    )
    phrases_by_doc = summarize(shared_phrases, "doc_id", nos="collect_list(no)")
    candidate_docs = materialize(
        apply_bloom_filter(docs, shared_phrases, "doc_id").join(
            phrases_by_doc, "doc_id"
        )
    )
    wave_ranges = []
    for wave in range(waves):
        phrases = candidate_docs.mapInArrow(
            partial(_extract_phrases, parser, hot_hashes, wave, waves), _PHRASE_SCHEMA
        )
        buckets = phrases.repartition("lane").sortWithinPartitions("lane")
        wave_ranges.append(
            materialize(
                buckets.mapInArrow(
                    partial(_deduplicate_buckets, parser), _BYTE_RANGE_SCHEMA
                )
            )
        )
    return union_all(wave_ranges)


def _extract_phrases(
    parser: PrefixFreeParser,
    hot: np.ndarray,
    wave: int,
    waves: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract the shared phrases for one pass, each with its lookahead bytes."""
    for batch in split_batches(batches, 2**19):
        data, offsets = get_utf8_buffers(batch["text"])
        text_idx, starts, lead_lengths = parser.triggers(data, offsets)
        first_idx = np.searchsorted(starts, offsets)[
            batch["nos"].value_parent_indices().to_numpy()
        ]
        shared_idx = first_idx + batch["nos"].flatten().to_numpy()
        shared_idx = shared_idx[shared_idx < len(starts)]
        triggers = parser.trigger_hashes(data, starts[shared_idx])
        selected_idx = shared_idx[triggers % waves == wave]
        triggers = triggers[triggers % waves == wave]
        text_idx = text_idx[selected_idx]
        starts = starts[selected_idx]
        lead_lengths = lead_lengths[selected_idx]
        phrase_starts = starts - lead_lengths
        sizes = (
            np.minimum(starts + parser.depth - 1, offsets[text_idx + 1]) - phrase_starts
        )
        buffers = [
            lengths_to_offsets(sizes).astype(np.int32),
            data[concat_ranges(phrase_starts, sizes)],
        ]
        phrases = {
            "lane": triggers,
            "doc_id": batch["doc_id"].to_numpy()[text_idx],
            "start": (phrase_starts - offsets[text_idx]).astype(np.int32),
            "lead": lead_lengths.astype(np.int8),
            "suffixes": ((1 << np.maximum(sizes - parser.depth + 1, 0)) - 1).astype(
                np.int32
            ),
            "bytes": pa.Array.from_buffers(
                pa.binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
            ),
            "echoes": pa.nulls(len(sizes), pa.list_(pa.int32())),
        }
        is_hot = np.isin(triggers, hot)
        has_suffix = sizes >= parser.depth
        yield pa.record_batch(phrases).filter(has_suffix & ~is_hot)
        if (has_suffix & is_hot).any():
            yield from _redistribute_hot_phrases(
                parser, pa.record_batch(phrases).filter(has_suffix & is_hot)
            )


def _redistribute_hot_phrases(
    parser: PrefixFreeParser, phrases: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Deduplicate hot phrases locally, then bucket each remaining suffix by its own hash."""
    phrase_idx, suffix_pos, group_ids, is_duplicate = _ordered_suffixes(parser, phrases)
    duplicate_bits = _pack_bits(
        phrase_idx[is_duplicate], suffix_pos[is_duplicate], len(phrases)
    )
    resolved = _replace_columns(
        phrases,
        lane=phrases["doc_id"],
        lead=np.full(len(phrases), _NO_LEAD),
        suffixes=duplicate_bits,
        bytes=pa.repeat(b"", len(phrases)),
    )
    yield resolved.filter(duplicate_bits != 0)
    phrase_idx = phrase_idx[~is_duplicate]
    suffix_pos = suffix_pos[~is_duplicate]
    run_starts = np.flatnonzero(mark_run_starts(group_ids[~is_duplicate]))
    occurrences = to_list_array(
        phrases["start"].to_numpy()[phrase_idx] + suffix_pos,
        np.append(run_starts, len(phrase_idx)),
    )
    phrase_idx = phrase_idx[run_starts]
    suffix_pos = suffix_pos[run_starts]
    data, offsets = get_utf8_buffers(phrases["bytes"])
    bucket_ids = hash_strings(data, offsets[phrase_idx] + suffix_pos, parser.depth)
    yield _replace_columns(
        phrases.take(phrase_idx),
        lane=bucket_ids,
        suffixes=1 << suffix_pos,
        echoes=occurrences,
    )


def _deduplicate_buckets(
    parser: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate byte ranges, processing a few buckets at a time.

    Only the non-duplicate suffixes of an incomplete bucket are carried over to the next chunk.
    """
    pending, num_carried = [], 0
    for batch in batches:
        is_resolved = batch["lead"].to_numpy() == _NO_LEAD
        yield _suffix_byte_ranges(
            parser, batch.filter(is_resolved), batch["suffixes"].to_numpy()[is_resolved]
        )
        pending.append(batch.filter(~is_resolved))
        if sum(map(len, pending)) >= max(_PHRASES_PER_BATCH, 2 * num_carried):
            phrases = pa.concat_batches(pending)
            duplicate_bits = _repeated_suffixes(parser, phrases)
            yield _suffix_byte_ranges(parser, phrases, duplicate_bits)
            bucket_ids = phrases["lane"].to_numpy()
            remaining_bits = phrases["suffixes"].to_numpy() & ~duplicate_bits
            pending = [
                _replace_columns(phrases, suffixes=remaining_bits).filter(
                    (bucket_ids == bucket_ids[-1]) & (remaining_bits != 0)
                )
            ]
            num_carried = len(pending[0])
    if sum(map(len, pending)):
        phrases = pa.concat_batches(pending)
        yield _suffix_byte_ranges(parser, phrases, _repeated_suffixes(parser, phrases))


def _ordered_suffixes(
    parser: PrefixFreeParser, phrases: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Sort the suffixes and group the ones that match.

    Returns each suffix's phrase index, position in the phrase, group id, and whether it also
    occurs in an earlier document.
    """
    phrase_idx, suffix_pos = _find_set_bits(phrases["suffixes"].to_numpy())
    lead_lengths = phrases["lead"].to_numpy().astype(np.int64)
    order, is_run_start = parser.suffix_classes(
        *get_utf8_buffers(phrases["bytes"]), lead_lengths, phrase_idx, suffix_pos
    )
    phrase_idx = phrase_idx[order]
    group_ids = is_run_start.cumsum() - 1
    doc_ids = phrases["doc_id"].to_numpy()[phrase_idx]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))
    return phrase_idx, suffix_pos[order], group_ids, doc_ids > min_doc_ids[group_ids]


def _repeated_suffixes(parser: PrefixFreeParser, phrases: pa.RecordBatch) -> np.ndarray:
    """Return a bitmask per phrase of the suffixes that also occur under a smaller ``doc_id``."""
    phrase_idx, suffix_pos, _, is_duplicate = _ordered_suffixes(parser, phrases)
    return _pack_bits(phrase_idx[is_duplicate], suffix_pos[is_duplicate], len(phrases))


def _suffix_byte_ranges(
    parser: PrefixFreeParser, phrases: pa.RecordBatch, suffix_bits: np.ndarray
) -> pa.RecordBatch:
    """Return the byte ranges of the flagged suffixes. Suffixes of one phrase always overlap."""
    phrases = phrases.filter(suffix_bits != 0)
    suffix_bits = suffix_bits[suffix_bits != 0]
    lowest_bit = np.frexp(suffix_bits & -suffix_bits)[1] - 1
    highest_bit = np.frexp(suffix_bits)[1] - 1
    starts = phrases["start"].to_numpy()
    occurrences = phrases["echoes"].flatten().to_numpy()
    rows = np.append(np.arange(len(phrases)), phrases["echoes"].value_parent_indices())
    ranges = {
        "doc_id": phrases["doc_id"].take(rows),
        "start": np.append(starts + lowest_bit, occurrences),
        "end": np.append(starts + highest_bit, occurrences) + parser.depth,
    }
    return pa.record_batch(ranges)


def _pack_bits(rows: np.ndarray, bits: np.ndarray, num_rows: int) -> np.ndarray:
    return np.bincount(rows, 1 << bits, num_rows).astype(np.int32)


def _find_set_bits(bitmasks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bit position of every set bit."""
    bits = np.flatnonzero(
        np.unpackbits(bitmasks.astype("<i4").view(np.uint8), bitorder="little") > 0
    )
    return bits >> 5, bits & 31


def _replace_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    values = [columns.get(name, batch[name]) for name in batch.schema.names]
    return pa.record_batch(values, names=batch.schema.names).cast(batch.schema)


def _merge_byte_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent byte ranges within each document."""
    window_spec = (
        "PARTITION BY doc_id ORDER BY start, `end` ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    with_prev_end = project(
        ranges, "*", before=f"max(`end`) OVER ({window_spec} 1 PRECEDING)"
    )
    with_run_id = project(
        with_prev_end,
        "*",
        run=f"count_if(start > before) OVER ({window_spec} CURRENT ROW)",
    )
    merged = summarize(
        with_run_id, "doc_id", "run", first="min(start)", last="max(`end`)"
    )
    range_struct = struct(start="first", end="last")
    return summarize(
        merged, "doc_id", removed=f"sort_array(collect_list({range_struct}))"
    )
