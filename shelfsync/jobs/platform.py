"""Load the integration platform's tenants, flows, connectors and jobs, and report on their health."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfsync.extract import bookmarks
from shelfsync.extract import platform as tree
from shelfsync.extract.platform import PlatformTree, PlatformStream
from shelfsync.extract.platform_tables import PlatformTableLoader
from shelfsync.functions.sql import literal
from shelfsync.operators.frames import project, summarize, union_all
from shelfsync.parallel import for_each
from shelfsync.reports import job_health
from shelfsync.settings import TRIAL_SETTINGS, Settings
from shelfsync.sources.csv_files import write_csv
from shelfsync.sources.tables import read_table
from shelfsync.storage.store import Store, open_store

_CONTEXT_COLUMNS = ("stream_name", "tenant_id", "flow_id")


def _load_platform_with_job_outcomes(
    spark: SparkSession, data_dir: str
) -> PlatformTree:
    responses = read_table(spark, data_dir, "platform_responses")
    return PlatformTree(responses, Store(spark, None), [job_health.JOB_OUTCOMES])


def _load_job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_platform_with_job_outcomes(spark, data_dir).table(
        job_health.JOB_OUTCOMES
    )


def _merge(
    store: Store, data_dir: str, settings: Settings, streams: Sequence[PlatformStream]
) -> dict[PlatformStream, DataFrame]:
    return PlatformTableLoader(store, data_dir, streams, settings).merge()


def _union_streams(
    tables: Mapping[PlatformStream, DataFrame], *columns: str
) -> DataFrame:
    """Union the streams into one DataFrame, filling missing context columns with empty strings."""
    tagged_dfs = (
        project(df, "*", stream_name=literal(s.name)) for s, df in tables.items()
    )
    return (
        union_all(tagged_dfs)
        .select(*_CONTEXT_COLUMNS, *columns)
        .fillna("", list(_CONTEXT_COLUMNS))
    )


def extract_platform_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
    responses: DataFrame | None = None,
) -> DataFrame:
    """Merge all nine platform streams for all tenants into their tables.

    Reads ``responses`` (default: the response log) and parses only those this store hasn't processed.
    Returns the landed, successful and reachable response counts and the table size per stream.
    """
    store = open_store(spark, store_dir, "extract_platform", settings)
    loader = PlatformTableLoader(
        store, data_dir, tree.PLATFORM_STREAMS, settings, responses
    )
    tables = loader.merge()
    raw_responses = (
        read_table(spark, data_dir, "platform_responses")
        if responses is None
        else responses
    )
    response_counts = summarize(raw_responses, "stream_name", replies="count(*)")
    response_counts = response_counts.join(
        loader.whole_tree.reply_counts(), "stream_name", "left"
    )
    row_counts = union_all(
        project(df, stream_name=literal(stream.name), records="count(*)")
        for stream, df in tables.items()
    )
    return (
        row_counts.join(response_counts, "stream_name", "left")
        .select(*response_counts.columns, "records")
        .fillna(0)
    )


def extract_platform_next_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
    responses: DataFrame | None = None,
) -> DataFrame:
    """Merge newly landed platform responses into the nine tables and report on each flow's jobs.

    Returns, per tenant and flow, the job count (``jobs``), the latest start time before
    (``previous``) and after (``bookmark``) the merge, and counts of new jobs, new jobs that started
    before the bookmark (``late_jobs``) and status changes. Late-arriving jobs are never dropped.
    """
    store = open_store(spark, store_dir, "extract_platform_next", settings)
    loader = PlatformTableLoader(
        store, data_dir, tree.PLATFORM_STREAMS, settings, responses
    )
    loader.merge()
    return loader.job_progress()


def extract_tenants(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """List tenants with the first and last extraction in which each appeared."""
    store = open_store(spark, store_dir, "extract_tenants", settings)
    return _merge(store, data_dir, settings, [tree.TENANTS])[tree.TENANTS]


def extract_flows(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge the supported flows and each tenant's linked flows into their tables."""
    store = open_store(spark, store_dir, "extract_flows", settings)
    tables = _merge(store, data_dir, settings, [tree.FLOWS, tree.LINKED_FLOWS])
    fields = ("name", "description", "type", "version", "taps", "targets")
    return _union_streams(tables, "response_seq", *fields)


def extract_tenant_documents(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Load each tenant's latest config and field mapping, and each flow's latest state."""
    store = open_store(spark, store_dir, "extract_tenant_documents", settings)
    streams = [tree.TENANT_CONFIG, tree.TENANT_MAPPING, tree.SOURCE_STATE]
    tables = _merge(store, data_dir, settings, streams)
    return _union_streams(tables, "response_seq", "document", "members")


def extract_linked_connectors(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge each flow's source and target connectors into their tables and export them as CSV."""
    store = open_store(spark, store_dir, "extract_linked_connectors", settings)
    tables = _merge(
        store, data_dir, settings, [tree.LINKED_SOURCES, tree.LINKED_TARGETS]
    )

    def export_csv(stream: PlatformStream) -> None:
        path = store.path(f"exports/{stream.name}.csv")
        store.folders.write_once(path, partial(write_csv, tables[stream]))

    for_each(spark, tables, export_csv)
    return _union_streams(tables, "connector", "response_seq", *tree.SOURCE_FIELDS)


def extract_job_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge all tenants' jobs into one table with the latest state of each job."""
    store = open_store(spark, store_dir, "extract_job_history", settings)
    jobs = _merge(store, data_dir, settings, [tree.JOBS])[tree.JOBS]
    return jobs.select(*tree.JOBS.key, "response_seq", *tree.JOB_FIELDS)


def job_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily job volume, failures and run time per source connector."""
    return job_health.compute_daily_job_health(_load_job_outcomes(spark, data_dir))


def job_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages (consecutive failed jobs) per tenant and flow, with their recovery times."""
    return job_health.find_failure_streaks(_load_job_outcomes(spark, data_dir))


def approx_job_duration_percentiles(
    spark: SparkSession, data_dir: str, schedule: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Estimate job duration percentiles per connector and count jobs that overrun ``schedule``."""
    return job_health.compute_duration_percentiles(
        _load_job_outcomes(spark, data_dir), schedule
    )


def stale_bookmarks(
    spark: SparkSession, data_dir: str, tolerance: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find streams whose bookmark has stopped advancing even though their flow's jobs complete."""
    platform = _load_platform_with_job_outcomes(spark, data_dir)
    replication_keys = bookmarks.collect_by_stream(
        read_table(spark, data_dir, "stream_bookmarks"), "replication_key"
    )
    normalized_bookmarks = bookmarks.normalized(platform, replication_keys)
    return job_health.find_stale_bookmarks(
        normalized_bookmarks, platform.table(job_health.JOB_OUTCOMES), tolerance
    )
