"""Jobs that manage bookmarks and plan time ranges for incremental extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync.extract import bookmarks
from shelfsync.extract.platform import FLOW_KEY, PlatformTree
from shelfsync.functions.sql import case_by_key, literal
from shelfsync.functions.times import instant
from shelfsync.operators.frames import project
from shelfsync.settings import TRIAL_SETTINGS, Settings
from shelfsync.sources.staged_tables import StagedTables
from shelfsync.sources.streams import STAGED_STREAMS
from shelfsync.sources.tables import read_table
from shelfsync.storage.store import Store, open_store

_INCREMENTAL_STREAMS = [
    stream for stream in STAGED_STREAMS if stream.replication_column
]


def _load_platform_and_keys(
    store: Store, data_dir: str
) -> tuple[PlatformTree, dict[str, str]]:
    platform = PlatformTree(
        read_table(store.spark, data_dir, "platform_responses"), store
    )
    input_bookmarks = read_table(store.spark, data_dir, "stream_bookmarks")
    return platform, bookmarks.collect_by_stream(input_bookmarks, "replication_key")


def normalize_bookmarks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Normalize every tenant's state, including legacy scalar bookmarks, into one bookmark table."""
    store = open_store(spark, store_dir, "normalize_bookmarks", settings)
    return store.publish(
        "bookmarks", bookmarks.normalized(*_load_platform_and_keys(store, data_dir))
    )


def plan_extract_ranges(
    spark: SparkSession, data_dir: str, settings: Settings = TRIAL_SETTINGS
) -> DataFrame:
    """Compute the time range of the next extraction for each tenant and stream."""
    return project(
        bookmarks.compute_extract_ranges(
            *_load_platform_and_keys(Store(spark, None), data_dir), settings
        ),
        *FLOW_KEY,
        "stream_name",
        "origin",
        lower_bound=instant("lower_text"),
        upper_bound=instant("upper_text"),
    )


def plan_report_days(
    spark: SparkSession, data_dir: str, settings: Settings = TRIAL_SETTINGS
) -> DataFrame:
    """Explode each tenant's pending report ranges into days, as the source serves one day at a time."""
    ranges = bookmarks.compute_extract_ranges(
        *_load_platform_and_keys(Store(spark, None), data_dir), settings
    )
    return bookmarks.explode_report_days(ranges, settings)


def incremental_slice(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Select the staged records that changed between their stream's bookmark and the end date.

    Uses the bookmark from ``stream_bookmarks`` or from the store, whichever is later.
    Products and purchase orders are excluded: they are bookmarked by creation time, so filtering
    would miss later updates. The sync drops their unchanged records instead.
    """
    store = Store(spark, store_dir)
    start_bookmarks = bookmarks.get_start_bookmarks(
        read_table(spark, data_dir, "stream_bookmarks"), store
    )
    read_by_day = StagedTables(store, data_dir).by_day
    slices = {
        stream: bookmarks.filter_to_range(
            stream, read_by_day(stream), start_bookmarks.get(stream.name), settings
        )
        for stream in _INCREMENTAL_STREAMS
        if stream.is_read_by_change
    }
    records = bookmarks.get_replication_values(slices)
    return project(records, "stream_name", "src_seq", change_date="value").distinct()


def advance_bookmarks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Recompute each stream's bookmark after every extraction and count late-arriving records."""
    store = open_store(spark, store_dir, "advance_bookmarks", settings)
    tables = {
        stream: read_table(spark, data_dir, stream.name)
        for stream in _INCREMENTAL_STREAMS
    }
    replication_values = bookmarks.get_replication_values(tables)
    progress = store.publish("progress", bookmarks.compute_progress(replication_values))
    replication_key_expr = case_by_key(
        "stream_name",
        {s.name: literal(s.replication_key) for s in _INCREMENTAL_STREAMS},
    )
    latest_bookmarks = bookmarks.furthest(
        project(progress, "*", replication_key=replication_key_expr)
    )
    bookmarks.bookmark_table(store).merge(store.run_label, latest_bookmarks)
    return bookmarks.with_late_arrivals(progress, replication_values)
