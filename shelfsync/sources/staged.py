"""Filter and deduplicate staged streams, which span extractions and may contain invalid keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfsync.functions.sql import literal
from shelfsync.functions.text import is_valid_key
from shelfsync.functions.times import instant
from shelfsync.operators.dedup import keep_first
from shelfsync.operators.frames import project, summarize, union_all
from shelfsync.sources.streams import Stream

# For each key, prefer the latest extraction, then the first record to arrive within it.
CURRENT_ROW_ORDERING = "extract_id DESC, src_seq"


def get_current_rows(stream: Stream, staged: DataFrame) -> DataFrame:
    """Return the current row for each valid key."""
    return keep_first(
        staged.filter(is_valid_key(*stream.key)), stream.key, CURRENT_ROW_ORDERING
    )


def rows_per_extraction(stream: Stream, staged: DataFrame) -> DataFrame:
    """Deduplicate within each extraction, keeping the first row to arrive for each valid key."""
    return keep_first(
        staged.filter(is_valid_key(*stream.key)), [*stream.key, "extract_id"], "src_seq"
    )


def get_latest_extraction(staged: DataFrame) -> DataFrame:
    """Return the latest extraction's rows. Its ID is collected first for predicate pushdown."""
    return staged.filter(
        f"extract_id = {literal(staged.selectExpr('max(extract_id)').first()[0])}"
    )


def replication_value_expr(stream: Stream) -> str:
    """Return the timestamp expression used to compare a staged row with its stream's bookmark."""
    column = stream.replication_column
    return instant(column) if column in stream.staged_as_text else column


def _union_string_keys(tables: Mapping[Stream, DataFrame]) -> DataFrame:
    return union_all(
        project(
            df,
            stream_name=literal(stream.name),
            key1=f"string({stream.key[0]})",
            key2=f"string({stream.key[1]})" if stream.key[1:] else "''",
            extract_id="extract_id",
            src_seq="src_seq",
        )
        for stream, df in tables.items()
    )


def get_key_history_stats(
    deduplicated: Mapping[Stream, DataFrame], staged: Mapping[Stream, DataFrame]
) -> DataFrame:
    """For each deduplicated row, return its key's highest ``src_seq`` and staged record count."""
    join_keys = ["stream_name", "key1", "key2"]
    aggs = {"last_src_seq": "max(src_seq)", "records": "count(DISTINCT src_seq)"}
    return _union_string_keys(deduplicated).join(
        summarize(_union_string_keys(staged), *join_keys, **aggs), join_keys
    )
