"""Document fingerprints based on closed syncmers, using only built-in Spark functions.

A k-mer (k bytes of UTF-8) is a closed syncmer if its smallest s-mer, by hash, is its first or its
last. Selection depends only on the k-mer itself, so a passage yields the same anchors at any
position, and any k - s consecutive k-mers include at least one syncmer. See Edgar,
"Syncmers are more sensitive than minimizers for selecting conserved k-mers" (PeerJ 2021).

An anchor is a 64-bit integer: the k-mer's hash in the upper 32 bits, its byte offset in the lower.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.sql import let, when
from shelfsync.llm.corpus import (
    select_with_doc_id,
    materialize,
    apply_bloom_filter,
    select_texts,
)
from shelfsync.operators.frames import project, size_in_bytes, summarize
from shelfsync.operators.ordering import number_rows

KMER_BYTES = 24
SMER_BYTES = 7

# Anchors are context-free, so scanning a long text in overlapping chunks gives the same result.
_CHUNK_BYTES = 8192
_OFFSET_MASK = 2**32 - 1
_OTHER_SIDE = 2**31
_IS_REPEAT = "shiftright(anchor, 32) <=> shiftright(get({}, at - 1), 32)"
_FIRST_OCCURRENCES = (
    f"filter(sorted, (anchor, at) -> NOT {_IS_REPEAT.format('sorted')})"
)

_BYTES_PER_TASK = 16 * 2**20
_BLOCK_WINDOW = "OVER (PARTITION BY block ORDER BY is_guest, doc_id, text)"


def anchors(column: str, k: int = KMER_BYTES, s: int = SMER_BYTES) -> Column:
    """Return the anchors of each text, ordered by position.

    A first or last s-mer that ties for the minimum counts as the minimum. A text too short to
    contain a syncmer gets one anchor for the whole text. Null is treated as an empty string.
    """
    if not 0 < s < k - 1:
        raise ValueError("A k-mer must hold at least three s-mers.")
    chunk = f"substring(data, base + 1, {_CHUNK_BYTES + k - 1})"
    chunk_offsets = f"if(length(data) < {k}, array(), sequence(0, length(data) - {k}, {_CHUNK_BYTES}))"
    anchors_sql = f"flatten(transform({chunk_offsets}, base -> {let('piece', chunk, _chunk_anchors(k, s))}))"
    return F.expr(
        let(
            "data",
            f"binary(coalesce({column}, ''))",
            _with_fallback_anchor(anchors_sql),
        )
    )


def spliced_anchors(
    head: str,
    head_anchors: str,
    tail: str,
    tail_anchors: str,
    k: int = KMER_BYTES,
    s: int = SMER_BYTES,
) -> Column:
    """Return the ``anchors`` of ``head`` concatenated with ``tail``, scanning only the boundary.

    Both must be non-null prefixes of texts with known anchors, ``head_anchors`` and
    ``tail_anchors``. The boundary region extends 2k bytes to each side, which covers any text too
    short to contain a syncmer.
    """
    head_length = f"octet_length({head})"
    offset = f"(anchor & {_OFFSET_MASK})"
    before = f"filter({head_anchors}, anchor -> {offset} < base)"
    is_past_boundary = f"{offset} >= {2 * k} AND {offset} <= octet_length({tail}) - {k}"
    after = f"transform(filter({tail_anchors}, anchor -> {is_past_boundary}), anchor -> anchor + {head_length})"
    chunk = f"substring(data, base + 1, {head_length} - base + {3 * k - 1})"
    boundary = let(
        "piece", chunk, f"if(length(piece) < {k}, array(), {_chunk_anchors(k, s)})"
    )
    anchors_sql = let(
        "base",
        f"greatest({head_length} - {2 * k}, 0)",
        f"concat({before}, {boundary}, {after})",
    )
    return F.expr(
        let("data", f"binary({head} || {tail})", _with_fallback_anchor(anchors_sql))
    )


def signature(anchor_column: str) -> Column:
    """Encode the anchor hashes, in order, as base64. Equal texts have equal signatures."""
    hex_hashes = f"transform({anchor_column}, each -> lpad(hex(shiftrightunsigned(each, 32)), 8, '0'))"
    return F.expr(rf"replace(base64(unhex(array_join({hex_hashes}, ''))), '\r\n')")


def anchor_similarity(left: str, right: str, drift: float = 0.05) -> Column:
    """Return the fraction of k-mers that two anchor columns share at aligned positions (0 to 1).

    A k-mer's position is that of its first occurrence. The texts are aligned on the lower median
    shift of their shared k-mers. Because small edits shift the text after them, positions match
    within a tolerance of 64 bytes plus the fraction ``drift`` of the longer text.
    """
    left_unique, right_unique = (
        let("sorted", f"sort_array({side})", _FIRST_OCCURRENCES)
        for side in (left, right)
    )
    # Flag the right text's offsets so that a shared k-mer's left anchor sorts before its right one.
    merged = f"sort_array(concat({left_unique}, transform({right_unique}, anchor -> anchor | {_OTHER_SIDE})))"
    shift = when(
        _IS_REPEAT.format("merged"), f"anchor - {_OTHER_SIDE} - merged[at - 1]"
    )
    shifts = f"sort_array(array_compact(transform(merged, (anchor, at) -> {shift})))"
    last_offsets = ", ".join(
        f"element_at({side}, -1) & {_OFFSET_MASK}" for side in (left, right)
    )
    median = "shifts[shiftright(size(shifts) - 1, 1)]"
    is_aligned = f"abs(shift - {median}) <= 64 + {drift}D * greatest({last_offsets})"
    similarity = (
        f"size(filter(shifts, shift -> {is_aligned})) / (size(merged) - size(shifts))"
    )
    return F.expr(let("merged", merged, let("shifts", shifts, similarity)))


def fingerprint_documents(
    docs: DataFrame, k: int = KMER_BYTES, s: int = SMER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``anchors`` and a ``fingerprint`` string for each row, without a shuffle.

    See ``anchors`` for ties and for short, empty and null texts. Duplicate rows are preserved.
    """
    anchors_df = select_with_doc_id(docs, "text").select(
        "doc_id", anchors("text", k, s).alias("anchors")
    )
    return anchors_df.withColumn("fingerprint", signature("anchors"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Compare each document with the next by ``doc_id``, and the last with the first.

    Returns ``doc_id``, ``text``, ``anchors``, ``fingerprint``, ``next_text``, ``next_anchors`` and
    the pair's ``anchor_similarity`` as ``near_next``. Rows without an id are dropped, and the rest
    are deduplicated by id, keeping the minimum text. A single document is compared with itself.
    """
    is_duplicate = (
        f"struct(is_guest, doc_id) <=> lag(struct(is_guest, doc_id)) {_BLOCK_WINDOW}"
    )
    deduplicated = project(
        _assign_overlapping_blocks(select_texts(docs)), "*", is_repeat=is_duplicate
    ).filter("NOT is_repeat")
    lead_columns = {
        f"next_{name}": f"lead({name}) {_BLOCK_WINDOW}" for name in ("text", "anchors")
    }
    paired = project(
        deduplicated.withColumn("anchors", anchors("text")), "*", **lead_columns
    )
    return paired.filter("NOT is_guest").select(
        "doc_id",
        "text",
        "anchors",
        signature("anchors").alias("fingerprint"),
        "next_text",
        "next_anchors",
        anchor_similarity("anchors", "next_anchors").alias("near_next"),
    )


def compare_with_version(
    fingerprints: DataFrame, version_anchors: Column, name: str
) -> DataFrame:
    """Add a version's ``<name>_fingerprint`` and its similarity to ``anchors``, ``near_<name>``."""
    anchor_column = f"{name}_anchors"
    new_columns = {
        f"{name}_fingerprint": signature(anchor_column),
        f"near_{name}": anchor_similarity("anchors", anchor_column),
    }
    return (
        fingerprints.withColumn(anchor_column, version_anchors)
        .withColumns(new_columns)
        .drop(anchor_column)
    )


def align_anchors(
    fingerprints: DataFrame, pairs: DataFrame, k: int = KMER_BYTES, min_anchors: int = 2
) -> DataFrame:
    """Find the spans shared by document pairs (``doc_id``, ``other_id``) using only their anchors.

    The n-th occurrence of a k-mer in one document is matched with its n-th occurrence in the other,
    which avoids join fan-out. Matches are grouped by their ``shift`` from the first document to the
    other. Each row has the match count ``n_anchors`` and the first document's byte range, ``start``
    to ``end``.
    """
    pairs = pairs.select("doc_id", "other_id").distinct()
    fingerprints = project(fingerprints, "anchors", owner="doc_id").dropDuplicates(
        ["owner"]
    )

    def get_kmer_occurrences(id_column: str, offset_alias: str) -> DataFrame:
        joined = project(pairs, "*", owner=id_column).join(fingerprints, "owner")
        exploded = project(joined, "doc_id", "other_id", anchor="explode(anchors)")
        kmers = project(exploded, "*", kmer="shiftright(anchor, 32)")
        occurrence = (
            "row_number() OVER (PARTITION BY doc_id, other_id, kmer ORDER BY anchor)"
        )
        offset_column = {offset_alias: f"anchor & {_OFFSET_MASK}"}
        return project(
            kmers, "doc_id", "other_id", "kmer", use=occurrence, **offset_column
        )

    matches = get_kmer_occurrences("doc_id", "here").join(
        get_kmer_occurrences("other_id", "there"), ["doc_id", "other_id", "kmer", "use"]
    )
    aligned = summarize(
        project(matches, "*", shift="there - here"),
        "doc_id",
        "other_id",
        "shift",
        start="min(here)",
        end=f"max(here) + {k}",
        n_anchors="count(*)",
    )
    return aligned.filter(f"n_anchors >= {min_anchors}")


def _assign_overlapping_blocks(docs: DataFrame) -> DataFrame:
    """Group documents into blocks of up to 256 ids, appending the next block's first document."""
    block_docs = project(docs, "*", block="shiftright(doc_id, 8)", is_guest="false")
    first_ids = summarize(block_docs, "block", doc_id="min(doc_id)")
    ranked = number_rows(first_ids, ["block"], "rank", materialize)
    num_blocks = max(ranked.count(), 1)
    next_ranks = project(ranked, "block", rank=f"rank % {num_blocks} + 1")
    overlap_ids = materialize(
        ranked.drop("block").join(next_ranks, "rank").drop("rank")
    )
    overlap_docs = project(
        apply_bloom_filter(docs, overlap_ids, "doc_id").join(overlap_ids, "doc_id"),
        "*",
        is_guest="true",
    )
    # An explicit count stops Spark from coalescing small partitions that are costly to fingerprint.
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min(size_in_bytes(docs) // _BYTES_PER_TASK, num_blocks), shuffle_partitions
    )
    return block_docs.unionByName(overlap_docs).repartition(num_partitions, "block")


def _pack_anchor(kmer: str, offset: str) -> str:
    return f"shiftleft(xxhash64({kmer}), 32) | ({offset})"


def _with_fallback_anchor(anchors_sql: str) -> str:
    return let(
        "found",
        anchors_sql,
        f"if(size(found) > 0, found, array({_pack_anchor('data', '0')}))",
    )


def _chunk_anchors(k: int, s: int) -> str:
    """Build SQL for the anchors of the chunk ``piece``, which starts at byte offset ``base``."""
    starts = f"sequence(1, length(piece) - {s - 1})"
    smers = f"transform({starts}, at -> hash(substring(piece, at, {s})))"
    first_smers = f"slice(smers, 1, size(smers) - {k - s})"
    last_smers = f"slice(smers, {k - s + 1}, size(smers))"
    edge_minima = f"zip_with({first_smers}, {last_smers}, (first, last) -> if(first < last, first, last))"
    # Short-circuit: most k-mers are ruled out by one of their first few inner s-mers.
    position_sql = "at"
    for step in range(k - s - 1, 0, -1):
        position_sql = f"if(smers[at + {step}] < edge, -1, {position_sql})"
    syncmer_positions = (
        f"array_remove(transform({edge_minima}, (edge, at) -> {position_sql}), -1)"
    )
    anchor = _pack_anchor(f"substring(piece, at + 1, {k})", "base + at")
    return let("smers", smers, f"transform({syncmer_positions}, at -> {anchor})")
