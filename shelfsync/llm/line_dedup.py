"""Removing repeated runs of lines across a corpus, with built-in functions only.

The rule is that of C4 (Raffel et al., JMLR 2020): of equal three-line windows, one stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsync.functions.sql import let, literal, struct
from shelfsync.llm.corpus import select_with_doc_id, materialize, salted_join
from shelfsync.operators.frames import project, summarize

_LINES = r"split(text, '\n')"
_PADDING = literal(" \t\r\v\f")
# Two independent 64-bit hashes, since one would collide among the windows of a large corpus.
_WINDOW_KEY = ("hash_a", "hash_b")


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = 3, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove every line that lies in a later occurrence of a window of consecutive lines.

    Windows overlap. They are ordered by ``doc_id`` and then by line, so a document may also repeat
    itself, and they are judged on the input. Lines compare without their outer white space. Blank
    lines are not counted in a window, and go only if they lie between its lines.

    Returns a row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and
    ``removed``, the merged runs of lines (``first`` to ``last``, from 0). A null text stays null.
    It and the empty text have no lines, and a text with too few for a window is left as it is.
    Repeated rows are one document: they get the same result and do not remove each other. The
    columns named in ``carry`` are passed on.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    docs = select_with_doc_id(docs, "text", *carry)
    removed = materialize(
        _merge_line_ranges(
            _find_duplicate_windows(materialize(_hash_windows(docs, window_lines)))
        )
    )
    covered = "flatten(transform(removed, run -> sequence(run.first, run.last)))"
    kept = f"transform(array_except(sequence(0, size(lines) - 1), {covered}), no -> lines[no])"
    return project(
        docs.join(removed, "doc_id", "left"),
        "doc_id",
        *carry,
        text=rf"if(removed IS NULL, text, array_join({let('lines', _LINES, kept)}, '\n'))",
        n_lines=r"if(text != '', 1L + octet_length(text) - octet_length(replace(text, '\n')), 0L)",
        n_removed="coalesce(aggregate(removed, 0L, (n, run) -> n + run.last - run.first + 1), 0L)",
        removed="coalesce(removed, array())",
    )


def _hash_windows(docs: DataFrame, size: int) -> DataFrame:
    """The hashes of every window, with the numbers of its first and last line."""
    numbered = struct(no="no", line=f"btrim(line, {_PADDING})")
    filled = f"filter(transform({_LINES}, (line, no) -> {numbered}), entry -> entry.line != '')"
    content = ", ".join(f"lines[at + {step}].line" for step in range(size))
    window = struct(
        hash_a=f"xxhash64({content})",
        hash_b=f"xxhash64(1, {content})",
        first="lines[at].no",
        last=f"lines[at + {size - 1}].no",
    )
    starts = f"if(size(lines) < {size}, array(), sequence(0, size(lines) - {size}))"
    windows = let("lines", filled, f"transform({starts}, at -> {window})")
    return docs.selectExpr("doc_id", f"inline({windows})")


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    counted = summarize(
        windows, *_WINDOW_KEY, earliest="min(struct(doc_id, first))", n="count(*)"
    )
    repeated = materialize(counted.filter("n > 1").drop("n"))
    return salted_join(windows, repeated, _WINDOW_KEY).filter(
        "struct(doc_id, first) != earliest"
    )


def _merge_line_ranges(windows: DataFrame) -> DataFrame:
    """Per document, merge windows that overlap or touch. Later windows also end later."""
    listed = summarize(
        windows, "doc_id", runs="sort_array(collect_list(struct(first, last)))"
    )
    opening = "filter(runs, (run, at) -> coalesce(run.first > get(runs, at - 1).last + 1, true))"
    closing = "filter(runs, (run, at) -> coalesce(get(runs, at + 1).first > run.last + 1, true))"
    merged = struct(first="head.first", last="tail.last")
    return project(
        listed,
        "doc_id",
        removed=f"zip_with({opening}, {closing}, (head, tail) -> {merged})",
    )
