"""Jobs that stage commerce streams from landed API responses and audit those responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfsync.extract import audit, bookmarks, verdicts
from shelfsync.extract.replies import COMMERCE_CALL_KEY, get_latest_responses
from shelfsync.extract.staging import ResponseStager, filter_responses, stage
from shelfsync.functions.sql import literal
from shelfsync.functions.text import is_valid_key
from shelfsync.operators.frames import project, summarize, union_all
from shelfsync.parallel import for_each, run_concurrently
from shelfsync.settings import TRIAL_SETTINGS, Settings
from shelfsync.sources import streams
from shelfsync.sources.staged_tables import StagedTables
from shelfsync.sources.streams import Stream
from shelfsync.sources.tables import read_optional, read_table
from shelfsync.storage.store import Store, open_store


def _stage_stream(
    stream: Stream,
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    store_dir: str | None,
) -> DataFrame:
    store = open_store(spark, store_dir, f"extract_{stream.name}", settings)
    responses = filter_responses(
        [stream], read_table(spark, data_dir, "commerce_responses")
    )
    latest_responses = get_latest_responses(
        responses, COMMERCE_CALL_KEY, partial(store.publish, "superseded")
    )
    return stage(store, stream, latest_responses, settings)


def extract_commerce_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Stage the landed responses of all nine commerce streams, then advance their bookmarks.

    Records are appended to the store's staged tables for the sync to read. A late-arriving page or
    detail response corrects the affected rows. Failed and malformed responses are quarantined.
    Returns each stream's record count for this run and its bookmark.
    """
    store = open_store(spark, store_dir, "extract_commerce", settings)
    stager = ResponseStager(StagedTables(store, data_dir), streams.STREAMS, settings)
    records_by_stream = for_each(spark, streams.STREAMS, stager.extract)

    def build_report() -> DataFrame:
        count_exprs = {
            "records": "count(*)",
            "extractions": "count(DISTINCT extract_id)",
        }
        metrics = (
            bookmarks.aggregate_bookmark(*pair, **count_exprs)
            for pair in records_by_stream.items()
        )
        return union_all(metrics).repartition(1)

    append_tasks = (partial(stager.append, *pair) for pair in records_by_stream.items())
    report, *_ = run_concurrently(
        spark, partial(store.publish, "report", build_report), *append_tasks
    )
    input_bookmarks = bookmarks.parse_bookmarks(
        read_optional(spark, data_dir, "stream_bookmarks")
    )
    bookmark_table = bookmarks.bookmark_table(store)
    bookmark_table.merge(
        store.run_label, bookmarks.furthest(union_all([report, input_bookmarks]))
    )
    stager.finish()
    return report.select("stream_name", "records", "extractions").join(
        bookmark_table.read(), "stream_name"
    )


def extract_next_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Incrementally append newly landed records to the staged tables, resuming from the bookmarks.

    Changes older than their extraction's starting bookmark are skipped. The bookmark then
    advances, but not past an extraction with a missing page. A late-arriving page or detail
    response corrects the affected rows. Returns, per stream, the skipped and appended record
    counts, new and replaced key counts, table size, and previous and current bookmarks.
    """
    store = open_store(spark, store_dir, "extract_next", settings)
    tables = StagedTables(store, data_dir)
    input_bookmarks = bookmarks.parse_bookmarks(
        read_optional(spark, data_dir, "stream_bookmarks")
    )
    # For rows appended to the store, rely on the stored bookmarks, which may have been held back.
    seed_tables = {
        s: read_optional(spark, data_dir, s.name) for s in streams.STAGED_STREAMS
    }
    seed_bookmarks = union_all(
        [
            input_bookmarks,
            *(
                bookmarks.aggregate_staged_bookmark(*pair)
                for pair in seed_tables.items()
            ),
        ]
    )
    prev_bookmarks = store.publish(
        "previous", lambda: bookmarks.merge_with_stored(seed_bookmarks, store)
    )
    stager = ResponseStager(
        tables,
        streams.STAGED_STREAMS,
        settings,
        starts=bookmarks.collect_as_strings(prev_bookmarks),
    )

    def append_stream(stream: Stream) -> DataFrame:
        records = stager.extract(stream)
        if stream.is_read_by_change:
            records = stager.with_starts(stream, records)
        flagged_df = project(
            records, "*", behind=bookmarks.is_before_bookmark(stream, "start")
        )
        batch_id = stager.append(stream, flagged_df.filter("NOT behind"))
        counts = [
            project(flagged_df, skipped="count_if(behind)"),
            *_compute_batch_metrics(tables, stream, batch_id),
        ]
        return project(union_all(counts), "*", stream_name=literal(stream.name))

    metric_dfs = list(for_each(spark, streams.STAGED_STREAMS, append_stream).values())
    metric_dfs += [
        bookmarks.aggregate_staged_bookmark(*pair) for pair in stager.trusted().items()
    ]
    count_columns = ("skipped", "appended", "new_keys", "replaced_keys", "records")
    report = summarize(
        union_all([project(prev_bookmarks, "*", previous="bookmark"), *metric_dfs]),
        "stream_name",
        previous="max(previous)",
        **{name: f"sum({name})" for name in count_columns},
        bookmark="max(bookmark)",
        replication_key="max(replication_key)",
    )
    report = store.publish("report", report.filter("records IS NOT NULL"))
    bookmarks.bookmark_table(store).merge(store.run_label, bookmarks.furthest(report))
    stager.finish()
    return report.drop("replication_key")


def _compute_batch_metrics(
    tables: StagedTables, stream: Stream, batch_id: int
) -> list[DataFrame]:
    """Return single-row DataFrames whose column sums are a staged table's metrics for a batch."""
    existing_df = tables.read(stream, batch_id - 1)
    batch_df = tables.log(stream).read(batch_id - 1, batch_id)
    valid_df = batch_df.filter(f"NOT retracted AND {is_valid_key(*stream.key)}")
    batch_keys = valid_df.select(*stream.key).distinct()
    replaced_keys = (
        existing_df.select(*stream.key)
        .join(batch_keys, list(stream.key), "left_semi")
        .distinct()
    )
    appended_expr = "count_if(NOT retracted)"
    return [
        project(existing_df, records="count(DISTINCT src_seq)"),
        project(
            batch_df,
            appended=appended_expr,
            records=f"{appended_expr} - count_if(retracted)",
        ),
        project(batch_keys, new_keys="count(*)"),
        project(replaced_keys, new_keys="-count(*)", replaced_keys="count(*)"),
    ]


def extract_suppliers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Stage supplier companies."""
    return _stage_stream(streams.SUPPLIERS, spark, data_dir, settings, store_dir)


def extract_supplier_agreements(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Stage active supplier agreements with their lead times and terms."""
    return _stage_stream(streams.AGREEMENTS, spark, data_dir, settings, store_dir)


def extract_product_links(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Stage product-to-agreement links, using per-product calls if the list call was rejected."""
    return _stage_stream(streams.LINKS, spark, data_dir, settings, store_dir)


def extract_products(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Stage products with their per-warehouse stock levels."""
    products = _stage_stream(streams.PRODUCTS, spark, data_dir, settings, store_dir)
    return products.drop("response_seq", "item_no")


def extract_availability(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Stage stock per product in the configured warehouses."""
    return _stage_stream(streams.AVAILABILITY, spark, data_dir, settings, store_dir)


def extract_customer_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Stage customer orders with the order lines from their detail responses."""
    return _stage_stream(
        streams.CUSTOMER_ORDERS, spark, data_dir, settings, store_dir
    ).drop("has_detail")


def extract_purchase_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Stage purchase orders, merged with their details and flattened."""
    return _stage_stream(streams.PURCHASE_ORDERS, spark, data_dir, settings, store_dir)


def extract_report_headers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Stage the daily report of order headers."""
    return _stage_stream(streams.REPORT_HEADERS, spark, data_dir, settings, store_dir)


def extract_report_rows(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Stage the daily report of order lines."""
    return _stage_stream(streams.REPORT_ROWS, spark, data_dir, settings, store_dir)


def unwrap_responses(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Write all landed commerce and platform records as raw JSON, partitioned by stream."""
    store = open_store(spark, store_dir, "unwrap_responses", settings)
    records = audit.extract_raw_records(
        read_table(spark, data_dir, "commerce_responses"),
        read_table(spark, data_dir, "platform_responses"),
        store,
    )
    return store.publish("records", records, ["stream_name"])


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the logged responses of all three systems as ok, tolerated, skip, retry or fatal."""
    return union_all(
        verdicts.classify(log_spec, read_table(spark, data_dir, log_spec.table))
        for log_spec in verdicts.RESPONSE_LOG_SPECS
    )


def calls_to_repeat(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Write the calls that ended in a transient failure, with the details needed to retry them."""
    retryable_calls = union_all(
        verdicts.find_retryable_calls(
            log_spec, read_table(spark, data_dir, log_spec.table)
        )
        for log_spec in verdicts.RESPONSE_LOG_SPECS
    )
    published_df = open_store(spark, store_dir, "calls_to_repeat", settings).publish(
        "calls", retryable_calls
    )
    return published_df.select(
        "side", "last_seq", "subject", "http_status", "attempts", "exhausted"
    )


def daily_extract_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    days: int = 14,
) -> DataFrame:
    """Count landed pages and records per report and day, for ``days`` days up to the run date."""
    responses = read_table(spark, data_dir, "commerce_responses")
    return audit.compute_daily_counts(responses, settings.run_time.date(), days)


def paging_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Check paginated list responses for missing pages, which would make a bookmark unreliable."""
    calls = audit.summarize_list_calls(
        read_table(spark, data_dir, "commerce_responses")
    )
    store = open_store(spark, store_dir, "paging_audit", settings)
    return audit.find_listing_gaps(store.publish("calls", calls))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source's response fields to detect additions, removals and type changes."""
    responses = read_table(spark, data_dir, "commerce_responses")
    return audit.profile_fields(responses, Store(spark, None))
