"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002)."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from shelfsync.functions.sql import let, literal
from shelfsync.llm.corpus import materialize, salted_join, select_texts
from shelfsync.llm.hamming import find_spanning_edges
from shelfsync.operators.components import connected_components
from shelfsync.operators.frames import project, summarize

_WHITESPACE_CONTROLS = "\t\n\v\f\r"
_TRANSLATE_ARGS = f"{literal(ascii_uppercase + _WHITESPACE_CONTROLS)}, {literal(ascii_lowercase + ' ' * len(_WHITESPACE_CONTROLS))}"
_WORDS = f"array_remove(split(translate(text, {_TRANSLATE_ARGS}), ' '), '')"


def simhash(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return one row per ``doc_id`` with its 64-bit SimHash ``fingerprint``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles, duplicates included, so a tie leaves it unset. A text with
    too few words forms a single shingle; a null or blank text has fingerprint 0.
    """
    words = ", ".join(f"get(words, at + {offset})" for offset in range(shingle_words))
    last_start = f"greatest(size(words) - {shingle_words}, 0)"
    starts = f"if(size(words) = 0, array(), sequence(0, {last_start}))"
    hashes = let(
        "words", _WORDS, f"transform({starts}, at -> xxhash64(concat_ws(' ', {words})))"
    )
    shingles = project(select_texts(docs), "doc_id", h=f"explode_outer({hashes})")
    # Each sum packs two bit counters, one per 32-bit half. Shingles are aggregated map-side.
    sums = {
        f"ones_{bit}": f"sum(shiftright(h, {bit}) & {2**32 + 1})" for bit in range(32)
    }
    majority_bits = [
        f"if((shiftright(ones_{bit % 32}, {bit - bit % 32}) & {2**32 - 1}) * 2 > n,"
        f" shiftleft(1L, {bit}), 0L)"
        for bit in range(64)
    ]
    bit_counts = summarize(shingles, "doc_id", n="count(h)", **sums)
    return project(bit_counts, "doc_id", fingerprint=" | ".join(majority_bits))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``max_distance``.

    Returns one row per ``doc_id``, even for duplicate input rows, with its ``fingerprint`` and
    ``component_id``, the smallest ``doc_id`` in its group. Null and blank texts form one group.
    Fingerprints are deduplicated first, so exact copies add nothing to the search cost.
    """
    fingerprints = materialize(simhash(docs, shingle_words))
    nodes = materialize(summarize(fingerprints, "fingerprint", node="min(doc_id)"))
    spanning_edges = find_spanning_edges(nodes, max_distance)
    roots = connected_components(spanning_edges, lambda _, edges: materialize(edges))
    groups = project(
        nodes.join(roots, "node", "left"),
        "fingerprint",
        component_id="coalesce(root, node)",
    )
    members = salted_join(fingerprints, groups, ["fingerprint"])
    return members.select("doc_id", "fingerprint", "component_id")
