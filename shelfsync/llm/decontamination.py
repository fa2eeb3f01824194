"""Detect benchmark items in documents, including variants with different numbers, names or units.

Both sides are converted to templates (see ``templates``) and joined on token window hashes.
Templates alone cannot distinguish "Ann gives Bob ... Ann has" from "Ann gives Bob ... Bob has", so
each alignment must fill its slots consistently: one item value maps to one document value.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfsync.functions.sql import literal, struct
from shelfsync.llm.batches import to_list_array, split_batches
from shelfsync.llm.corpus import (
    select_with_doc_id,
    materialize,
    select_texts,
    use_small_batches,
)
from shelfsync.llm.templates import (
    LITERAL,
    NAME,
    WITH_NAMES,
    WITHOUT_NAMES,
    WORD,
    Tokens,
    typed_words,
)
from shelfsync.operators.dedup import keep_first
from shelfsync.operators.frames import project, summarize
from shelfsync.operators.lookup import join_lookup

_FILTER_BITS = 2**26
_WINDOW_SCHEMA = (
    "doc_id bigint, template bigint, first bigint, n_tokens bigint, start bigint, end bigint,"
    " fillers array<bigint>, kinds array<tinyint>"
)
_ITEM_WINDOW_SCHEMA = f"{_WINDOW_SCHEMA}, family bigint, reading tinyint"
_ALIGNMENT_KEY = ("doc_id", "passage", "shift")


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document to a benchmark item.

    Each window has ``window`` tokens. If fewer than a third are fixed words, the template would
    match any numeric sequence, so numbers and units must match literally. A shorter item forms a
    single window. Items below ``min_tokens`` are indistinguishable from ordinary text, so they must
    also match literally and are reported separately. An alignment is accepted if its fraction of
    consistent slots or of verbatim tokens reaches ``min_consistency``. A document's alignments must
    cover at least ``enough_tokens`` tokens or a ``min_coverage`` fraction of the item.

    ``instructions`` lists boilerplate that is not a leak, such as a prompt shared by all items. It
    is stripped from the items. Any other shared text is searched for, however many items share it.
    """

    window: int = 8
    min_tokens: int = 5
    min_consistency: float = 0.9
    min_coverage: float = 0.6
    enough_tokens: int = 20
    instructions: Sequence[str] = ()

    def is_enough(self) -> str:
        """Return a SQL predicate that requires sufficient ``coverage`` or ``matched`` tokens."""
        return f"coverage >= {self.min_coverage} OR matched >= {self.enough_tokens}"


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, the item's token ``coverage``, the ``changed_slots``
    count, the ``start`` and ``end`` code point offsets spanning the matches, and an ``is_short``
    flag. A passage shared by ``n_items`` items is also evaluated on its own and reported once,
    under the shortest of them. Matching ignores case and punctuation. Items are deduplicated by
    text, keeping the smallest id. Null and empty texts never match, duplicate rows count once, and
    thresholds are inclusive.
    """
    use_small_batches(docs.sparkSession)
    text_expr = "text"
    for instruction in matching.instructions:
        text_expr = f"replace({text_expr}, {literal(instruction)}, ' ')"
    items = select_texts(project(benchmark, text=text_expr, doc_id="item_id"))
    items = summarize(items, "text", doc_id="min(doc_id)")
    item_windows = materialize(
        items.mapInArrow(partial(_item_windows, matching), _ITEM_WINDOW_SCHEMA)
    )
    sizes = dict(
        summarize(item_windows, "reading", sizes="collect_set(size(kinds))").collect()
    )
    scan = partial(
        _document_windows,
        _build_template_bitmap(item_windows),
        sizes,
        matching.min_tokens,
    )
    candidates = materialize(
        select_texts(docs).mapInArrow(scan, _WINDOW_SCHEMA).drop("kinds", "n_tokens")
    )
    aligned = _align_tokens(
        candidates, materialize(_benchmark_windows(item_windows)), matching
    )
    covered_tokens = summarize(
        _filter_consistent_alignments(aligned, matching.min_consistency),
        "doc_id",
        "passage",
        "place",
        "n_tokens",
        changed="bool_and(original != filler)",
        start="min(start)",
        end="max(`end`)",
    )
    match_stats = summarize(
        covered_tokens,
        "doc_id",
        "passage",
        "n_tokens",
        matched="count(*)",
        coverage="count(*) / n_tokens",
        changed_slots="count_if(changed)",
        start="min(start)",
        end="max(`end`)",
    )
    leaks = project(
        match_stats.filter(matching.is_enough()),
        *("doc_id", "passage.item_id", "coverage", "changed_slots", "start", "`end`"),
        n_items="passage.n_items",
        is_short=f"n_tokens < {matching.min_tokens}",
    )
    return keep_first(
        leaks, ["doc_id", "item_id", "n_items"], "coverage DESC, start, `end`"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Aggregate the ``find_leaks`` results for every input row, including clean documents.

    Returns ``doc_id``, a ``contaminated`` flag, the sorted matching ``item_ids``,
    ``shared_passages`` as (``item_id``, ``n_items``) structs, the maximum ``coverage``, the total
    ``changed_slots`` across items, and ``short_item_ids``, which do not count as contamination.
    """
    leaks_by_doc = summarize(
        find_leaks(docs, benchmark, matching),
        "doc_id",
        item_ids="sort_array(collect_list(item_id) FILTER (WHERE n_items = 1 AND NOT is_short))",
        shared="collect_list(struct(item_id, n_items)) FILTER (WHERE n_items > 1 AND NOT is_short)",
        coverage="max(coverage) FILTER (WHERE NOT is_short)",
        changed_slots="sum(changed_slots) FILTER (WHERE n_items = 1)",
        short_item_ids="sort_array(collect_list(item_id) FILTER (WHERE is_short))",
    )
    return project(
        select_with_doc_id(docs).join(leaks_by_doc, "doc_id", "left"),
        "doc_id",
        contaminated="coverage IS NOT NULL",
        item_ids="coalesce(item_ids, array())",
        shared_passages="coalesce(sort_array(shared), array())",
        coverage="coalesce(coverage, 0)",
        changed_slots="coalesce(changed_slots, 0)",
        short_item_ids="coalesce(short_item_ids, array())",
    )


def _benchmark_windows(item_windows: DataFrame) -> DataFrame:
    """Return the windows of each distinct passage, with their token positions in ``places``.

    Items that differ only in numbers, units and names form a family. A window's ``level`` is the
    number of families containing it. An item has one passage per level, made up of its windows at
    that level or higher. A document's overlap with an item lies entirely within the passage at the
    level of the rarest matched window, so ``is_telling`` is set only for windows at the passage's
    own level. Passages are deduplicated, so a document containing only text common to a thousand
    items joins to one passage instead of a thousand items.
    """
    family_counts = summarize(
        item_windows, "template", holders="count(DISTINCT family)"
    )
    with_counts = materialize(join_lookup(item_windows, family_counts, ["template"]))
    levels = project(with_counts, "doc_id", level="holders").distinct()
    windows = with_counts.join(levels, "doc_id").filter("holders >= level")
    sorted_parts = (
        "sort_array(collect_list(struct(first, xxhash64(template, fillers) AS tokens)))"
    )
    relative_parts = (
        "transform(parts, part -> struct(part.first - parts[0].first, part.tokens))"
    )
    passages = summarize(windows, "doc_id", "level", "n_tokens", parts=sorted_parts)
    distinct_passages = summarize(
        project(passages, "*", content=f"xxhash64({relative_parts})"),
        "content",
        "level",
        doc_id="min(struct(n_tokens, doc_id)).doc_id",
        n_items="count(*)",
    )
    return project(
        windows.join(distinct_passages, ["doc_id", "level"]),
        "template",
        "kinds",
        "n_tokens",
        family="xxhash64(family, level)",
        passage=struct("level", "n_items", item_id="doc_id"),
        places="sequence(first, first + size(kinds) - 1)",
        item_first="first",
        originals="fillers",
        is_telling="holders = level",
    )


def _candidate_matches(
    candidates: DataFrame, passage_windows: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return each ``template`` shared by a document and a ``family`` that it could match.

    An item's coverage never exceeds its family's, so this prefilter has no false negatives. It
    avoids joining a document to every item of a large family when they only share a phrase.
    """
    family_windows = summarize(
        passage_windows,
        "family",
        "template",
        "places",
        "n_tokens",
        is_telling="bool_or(is_telling)",
    )
    overlaps = summarize(
        candidates.join(materialize(family_windows), "template"),
        "doc_id",
        "family",
        is_telling="bool_or(is_telling)",
        matched=_count_distinct_positions("places"),
        coverage=f"{_count_distinct_positions('places')} / max(n_tokens)",
        templates="collect_set(template)",
    )
    family_matches = overlaps.filter("is_telling").filter(matching.is_enough())
    return project(family_matches, "doc_id", "family", template="explode(templates)")


def _count_distinct_positions(column: str) -> str:
    return f"size(array_distinct(flatten(collect_set({column}))))"


def _align_tokens(
    candidates: DataFrame, passage_windows: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Align each item token (``original``) with the candidate document's token (``filler``)."""
    doc_windows = _candidate_matches(candidates, passage_windows, matching).join(
        candidates, ["doc_id", "template"]
    )
    matched = doc_windows.join(passage_windows, ["family", "template"])
    tokens = matched.repartition("doc_id", "passage").selectExpr(
        "*", "first - item_first AS shift", "posexplode(kinds) AS (at, kind)"
    )
    return summarize(
        project(tokens, "*", place="item_first + at"),
        *_ALIGNMENT_KEY,
        "place",
        "kind",
        "n_tokens",
        original="min(originals[at])",
        filler="min(fillers[at])",
        start="min(start)",
        end="max(`end`)",
    )


def _filter_consistent_alignments(
    aligned: DataFrame, min_consistency: float
) -> DataFrame:
    """Keep alignments that have consistent slots or are near-verbatim copies.

    A slot is inconsistent if its original first mapped to a different filler, or if it is a name
    whose filler first replaced a different name. Distinct numbers or units may share a filler.
    """
    partition_by = f"PARTITION BY {', '.join(_ALIGNMENT_KEY)}"
    same_filler = (
        f"filler = first(filler) OVER ({partition_by}, kind, original ORDER BY place)"
    )
    same_original = (
        f"original = first(original) OVER ({partition_by}, kind, filler ORDER BY place)"
    )
    flagged = project(
        aligned, "*", agrees=f"{same_filler} AND (kind != {NAME} OR {same_original})"
    )
    scored = project(
        flagged,
        "*",
        agreeing=f"coalesce(avg(if(kind = {WORD}, NULL, int(agrees))) OVER ({partition_by}), 1)",
        verbatim=f"avg(int(filler = original)) OVER ({partition_by})",
    )
    return scored.filter(f"greatest(agreeing, verbatim) >= {min_consistency}")


def _build_template_bitmap(item_windows: DataFrame) -> np.ndarray:
    """Build a fixed-size Bloom filter of the item templates. Rare false positives are possible."""
    bit_index = f"pmod(template, {_FILTER_BITS})"
    bit_masks = project(
        item_windows,
        cell=f"{bit_index} div 64",
        bit=f"shiftleft(1L, int({bit_index} % 64))",
    )
    nonzero_words = summarize(bit_masks, "cell", bits="bit_or(bit)").toArrow()
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _item_windows(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lexicon = typed_words()
    sizes = range(1, matching.window + 1)
    for batch in split_batches(batches):
        tokens = Tokens(batch["text"], lexicon)
        item_window_sizes = np.minimum(np.diff(tokens.offsets), matching.window)[
            tokens.text
        ]
        families = tokens.text_hashes()[tokens.text]
        for mode in (WITHOUT_NAMES, WITH_NAMES, LITERAL):
            word_cumsum = np.append(0, np.cumsum(tokens.kinds(mode) == WORD))
            for size, hashes in tokens.window_hashes(mode, sizes):
                starts = tokens.within_text(
                    np.flatnonzero(item_window_sizes[: len(hashes)] == size), size
                )
                has_enough_words = (
                    3 * (word_cumsum[starts + size] - word_cumsum[starts]) >= size
                )
                has_enough_words &= size >= matching.min_tokens
                starts = starts[
                    ~has_enough_words if mode == LITERAL else has_enough_words
                ]
                windows = _build_window_batch(batch, tokens, mode, size, hashes, starts)
                windows = windows.append_column("family", pa.array(families[starts]))
                modes = np.full(len(starts), mode, np.int8)
                yield windows.append_column("reading", pa.array(modes))


def _document_windows(
    bitmap: np.ndarray,
    sizes: Mapping[int, Sequence[int]],
    min_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    lexicon = typed_words()
    for batch in split_batches(batches, 2**19):
        tokens = Tokens(batch["text"], lexicon)
        for mode in sizes:
            for size, hashes in tokens.window_hashes(mode, sizes[mode]):
                bit_indices = hashes & _FILTER_BITS - 1
                hits = np.flatnonzero(
                    bitmap.take(bit_indices >> 6) >> (bit_indices & 63) & 1
                )
                starts = tokens.within_text(hits, size)
                if size < min_tokens:
                    # A short item may be a common word, so keep only its first match per document.
                    occurrences = np.column_stack([tokens.text[starts], hashes[starts]])
                    starts = starts[
                        np.unique(occurrences, axis=0, return_index=True)[1]
                    ]
                yield _build_window_batch(batch, tokens, mode, size, hashes, starts)


def _build_window_batch(
    batch: pa.RecordBatch,
    tokens: Tokens,
    mode: int,
    size: int,
    hashes: np.ndarray,
    starts: np.ndarray,
) -> pa.RecordBatch:
    row_indices = tokens.text[starts]
    token_indices = (starts[:, None] + np.arange(size)).ravel()
    offsets = np.arange(len(starts) + 1) * size
    columns = {
        "doc_id": batch["doc_id"].take(row_indices),
        "template": hashes[starts],
        "first": starts - tokens.offsets[row_indices],
        "n_tokens": np.diff(tokens.offsets)[row_indices],
        "start": tokens.start[starts],
        "end": tokens.end[starts + size - 1],
        "fillers": to_list_array(tokens.value[token_indices].view(np.int64), offsets),
        "kinds": to_list_array(tokens.kinds(mode)[token_indices], offsets),
    }
    return pa.record_batch(columns)
