"""Track each stream's bookmark (high-water mark) and compute its next extraction range."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from shelfsync.extract.platform import (
    LINKED_SOURCES,
    FLOW_KEY,
    SOURCE_STATE,
    PlatformTree,
)
from shelfsync.functions import json
from shelfsync.functions.sql import (
    TEXT,
    TIMESTAMP,
    array,
    case_by_key,
    first_matching_label,
    literal,
    null,
    is_in_null_safe,
    when,
)
from shelfsync.functions.times import (
    format_timestamp_micros,
    instant,
    utc_midnight,
    utc_date,
    parse_date_prefix,
)
from shelfsync.operators.frames import project, summarize, union_all
from shelfsync.operators.ordering import PRECEDING_ROWS, CUMULATIVE_ROWS
from shelfsync.settings import Settings
from shelfsync.sources.staged import replication_value_expr
from shelfsync.sources.staged_tables import DAY_COLUMN
from shelfsync.sources.streams import STREAMS, Stream
from shelfsync.storage.keyed_table import KeyedTable
from shelfsync.storage.store import Store

_BOOKMARK_FIELDS = {"replication_key": TEXT, "replication_key_value": TEXT}
_DATE_SETTINGS = {"config": {"start_date": TEXT, "end_date": TEXT}}


def collect_by_stream(stream_bookmarks: DataFrame, column: str) -> dict[str, str]:
    """Collect a column's non-null values by stream name. Expects one row per stream."""
    rows = stream_bookmarks.selectExpr("stream_name", column).collect()
    return {stream_name: value for stream_name, value in rows if value is not None}


def _valid_timestamp_or_null(text_expr: str) -> str:
    return when(f"{instant(text_expr)} IS NOT NULL", text_expr)


def _string_array(values: list[str]) -> str:
    return f"CAST({array(map(literal, values))} AS array<string>)"


def _get_lookback_start(stream: Stream, settings: Settings) -> str | None:
    if stream.look_back_days is None:
        return None
    return (settings.run_time - timedelta(days=stream.look_back_days)).isoformat()


def normalized(
    platform: PlatformTree, replication_keys: Mapping[str, str]
) -> DataFrame:
    """Return one normalized row per bookmark in each flow's latest state.

    Legacy states store a scalar where newer ones store an object. A scalar is assigned its
    stream's replication key, or treated as empty if the stream has none.
    """
    states = platform.latest_replies(SOURCE_STATE)
    entries = project(
        states, *FLOW_KEY, bookmarks=json.get_field("doc", "bookmarks")
    ).selectExpr(*FLOW_KEY, f"inline({json.object_entries('bookmarks')})")
    stream_names = _string_array(list(replication_keys))
    key_names = _string_array(list(replication_keys.values()))
    parsed = project(
        entries,
        *FLOW_KEY,
        "value",
        stream_name=json.text("key"),
        stated=json.parse("value", _BOOKMARK_FIELDS),
        known_key=f"try_element_at(map_from_arrays({stream_names}, {key_names}), {json.text('key')})",
    )
    is_scalar = "stated IS NULL AND value != '' AND known_key IS NOT NULL"
    return project(
        parsed,
        *FLOW_KEY,
        "stream_name",
        form=first_matching_label(
            {"object": "stated IS NOT NULL", "scalar": is_scalar}, otherwise="empty"
        ),
        replication_key=f"if({is_scalar}, known_key, {json.text('stated.replication_key')})",
        replication_key_value=json.text(
            f"if({is_scalar}, value, stated.replication_key_value)"
        ),
    )


def compute_extract_ranges(
    platform: PlatformTree, replication_keys: Mapping[str, str], settings: Settings
) -> DataFrame:
    """Compute the next extraction range for each flow and incremental stream.

    Bounds are inclusive timestamp strings. The lower bound is the bookmark, falling back to the
    connector's start date and then to the start of the stream's lookback window.
    """
    sources = platform.latest_replies(LINKED_SOURCES)
    connectors = f"array_compact({json.parse_object_or_array('doc', _DATE_SETTINGS)})"
    stream_configs = project(
        sources, *FLOW_KEY, config=f"get({connectors}, 0).config"
    ).selectExpr(
        *FLOW_KEY,
        f"{_valid_timestamp_or_null('config.start_date')} AS start_date",
        f"{_valid_timestamp_or_null('config.end_date')} AS end_date",
        f"explode({_string_array(list(replication_keys))}) AS stream_name",
    )
    join_keys = [*FLOW_KEY, "stream_name"]
    bookmarks = project(
        normalized(platform, replication_keys),
        *join_keys,
        bookmark=_valid_timestamp_or_null("replication_key_value"),
    )
    lookback_starts = {
        stream.name: literal(_get_lookback_start(stream, settings))
        for stream in STREAMS
    }
    start_candidates = {
        "bookmark": "bookmark",
        "start_date": "start_date",
        "look_back": case_by_key("stream_name", lookback_starts),
    }
    is_unbounded = is_in_null_safe(
        "stream_name", [s.name for s in STREAMS if not s.takes_end_date]
    )
    return project(
        stream_configs.join(bookmarks, join_keys, "left"),
        *join_keys,
        origin=first_matching_label(
            {name: f"{expr} IS NOT NULL" for name, expr in start_candidates.items()},
            "none",
        ),
        lower_text=f"coalesce({', '.join(start_candidates.values())})",
        upper_text=when(f"NOT {is_unbounded}", "end_date"),
    )


def explode_report_days(ranges: DataFrame, settings: Settings) -> DataFrame:
    """Explode daily report ranges into one row per day. The bookmark's day is read again."""
    key_columns = (*FLOW_KEY, "stream_name")
    date_ranges = project(
        ranges.filter(
            is_in_null_safe("stream_name", [s.name for s in STREAMS if s.daily_report])
        ),
        *key_columns,
        first_day=parse_date_prefix("lower_text"),
        last_day=f"coalesce({parse_date_prefix('upper_text')}, {literal(settings.run_time.date())})",
    )
    day_offsets = when(
        "first_day <= last_day", "sequence(0, datediff(last_day, first_day))"
    )
    return project(
        date_ranges.selectExpr("*", f"explode({day_offsets}) AS days_in"),
        *key_columns,
        report_day="date_add(first_day, days_in)",
        day_no="days_in + 1",
        total_days="datediff(last_day, first_day) + 1",
    )


def filter_to_range(
    stream: Stream, staged: DataFrame, bookmark: str | None, settings: Settings
) -> DataFrame:
    """Filter staged rows to those between the stream's bookmark and the end date, inclusive.

    Daily reports are filtered by whole days. The bounds are constant-folded, which enables data
    skipping. If ``DAY_COLUMN`` is present, partitions are pruned regardless of the replication
    column's type.
    """
    start_candidates = (
        bookmark,
        settings.start_date,
        _get_lookback_start(stream, settings),
    )
    lower = f"coalesce({', '.join(_valid_timestamp_or_null(literal(start)) for start in start_candidates)})"
    upper = _valid_timestamp_or_null(
        literal(settings.end_date if stream.takes_end_date else None)
    )
    replication_value = replication_value_expr(stream)
    if stream.daily_report:
        lower_predicate = (
            f"{replication_value} >= {utc_midnight(parse_date_prefix(lower))}"
        )
        upper_predicate = f"{replication_value} < {utc_midnight(f'date_add({parse_date_prefix(upper)}, 1)')}"
    else:
        lower_predicate = f"{replication_value} >= {instant(lower)}"
        upper_predicate = f"{replication_value} <= {instant(upper)}"
    if DAY_COLUMN in staged.columns:
        first_day, last_day = (
            (
                parse_date_prefix(bound)
                if stream.daily_report
                else utc_date(instant(bound))
            )
            for bound in (lower, upper)
        )
        staged = staged.filter(
            f"coalesce({DAY_COLUMN} >= {first_day} AND {DAY_COLUMN} <= {last_day}, true)"
        )
    return staged.filter(
        f"{replication_value} IS NOT NULL"
        f" AND ({lower} IS NULL OR {lower_predicate}) AND ({upper} IS NULL OR {upper_predicate})"
    )


def get_replication_values(tables: Mapping[Stream, DataFrame]) -> DataFrame:
    """Union the staged streams, keeping only lineage columns and the replication ``value``."""
    return union_all(
        project(
            staged,
            f"{literal(stream.name)} AS stream_name",
            "extract_id",
            "src_seq",
            value=replication_value_expr(stream),
        )
        for stream, staged in tables.items()
    )


def compute_progress(replication_values: DataFrame) -> DataFrame:
    """Compute each stream's bookmark before (``previous``) and after each extraction."""
    extractions = summarize(
        replication_values,
        "stream_name",
        "extract_id",
        records="count(DISTINCT src_seq)",
        newest="max(value)",
    )
    window_spec = "PARTITION BY stream_name ORDER BY extract_id"
    return project(
        extractions,
        "stream_name",
        "extract_id",
        "records",
        previous=f"max(newest) OVER ({window_spec} {PRECEDING_ROWS})",
        bookmark=f"max(newest) OVER ({window_spec} {CUMULATIVE_ROWS})",
    )


def with_late_arrivals(progress: DataFrame, replication_values: DataFrame) -> DataFrame:
    """Add a count of late-arriving records to the output of ``compute_progress``.

    A record is late if a read starting at the previous bookmark would have missed it.
    """
    join_keys = ["stream_name", "extract_id"]
    late_records = replication_values.join(progress, join_keys).filter(
        "value < previous"
    )
    counts = summarize(late_records, *join_keys, behind="count(DISTINCT src_seq)")
    return project(
        progress.join(counts, join_keys, "left"),
        *progress.columns,
        behind="coalesce(behind, 0)",
    )


def aggregate_bookmark(
    stream: Stream, records: DataFrame, /, **aggregations: str
) -> DataFrame:
    """Aggregate typed records into one row with their bookmark and any extra ``aggregations``."""
    return project(
        records,
        stream_name=literal(stream.name),
        replication_key=f"string({literal(stream.replication_key)})",
        bookmark=f"max({stream.replication_column or null(TIMESTAMP)})",
        **aggregations,
    )


def aggregate_staged_bookmark(stream: Stream, staged: DataFrame) -> DataFrame:
    """Apply ``aggregate_bookmark`` to a staged table, which may store timestamps as strings."""
    if not (column := stream.replication_column):
        # A stream without a replication column has no bookmark, so skip the scan.
        return aggregate_bookmark(stream, staged.limit(0))
    return aggregate_bookmark(
        stream, project(staged, **{column: replication_value_expr(stream)})
    )


def is_before_bookmark(stream: Stream, bookmark: str) -> str:
    """Build a predicate for typed records changed before the bookmark (its day, for daily reports).

    ``bookmark`` is a SQL expression for a timestamp string. The predicate is always false for
    streams bookmarked by creation time, since their older records can still change.
    """
    if not stream.is_read_by_change:
        return "false"
    bookmark_ts = instant(bookmark)
    cutoff = utc_midnight(utc_date(bookmark_ts)) if stream.daily_report else bookmark_ts
    return f"coalesce(change_date < {cutoff}, false)"


def furthest(bookmarks: DataFrame) -> DataFrame:
    """Return one row per stream with its latest ``bookmark``."""
    aggregations = {
        "replication_key": "max(replication_key)",
        "bookmark": "max(bookmark)",
    }
    return summarize(bookmarks, "stream_name", **aggregations)


def parse_bookmarks(stream_bookmarks: DataFrame) -> DataFrame:
    """Parse the ``stream_bookmarks`` input table's values as timestamps, for incremental streams only."""
    replication_keys = {
        stream.name: literal(stream.replication_key) for stream in STREAMS
    }
    return project(
        stream_bookmarks,
        "stream_name",
        replication_key=case_by_key("stream_name", replication_keys),
        bookmark=instant("replication_key_value"),
    ).filter("replication_key IS NOT NULL")


def bookmark_table(store: Store) -> KeyedTable:
    """Return the store's bookmark table, in which bookmarks only move forward."""
    return store.table("bookmarks", ["stream_name"], combine=furthest)


def merge_with_stored(bookmarks: DataFrame, store: Store) -> DataFrame:
    """Return the later of the input and stored bookmarks for each stream."""
    table = bookmark_table(store)
    return furthest(
        union_all([bookmarks, table.read()]) if table.labels() else bookmarks
    )


def collect_as_strings(bookmarks: DataFrame) -> dict[str, str]:
    """Collect typed bookmarks as timestamp strings, omitting streams without a bookmark."""
    return collect_by_stream(bookmarks, format_timestamp_micros("bookmark"))


def get_start_bookmarks(stream_bookmarks: DataFrame, store: Store) -> dict[str, str]:
    """Return each stream's input bookmark string, or its stored bookmark if that is later."""
    candidates = project(
        stream_bookmarks, "stream_name", text="replication_key_value", is_given="true"
    )
    if (table := bookmark_table(store)).labels():
        stored = project(
            table.read(), "stream_name", text=format_timestamp_micros("bookmark")
        )
        candidates = union_all([candidates, stored])
    latest_expr = f"max_by(text, struct({instant('text')}, is_given))"
    return collect_by_stream(
        summarize(candidates, "stream_name", text=latest_expr), "text"
    )
