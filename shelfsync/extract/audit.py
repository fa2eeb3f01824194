"""Audit landed responses: raw records, pagination completeness, daily volumes and field types."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from shelfsync.extract.platform import LIST_STREAMS
from shelfsync.extract.replies import (
    COMMERCE_CALL_KEY,
    IS_VALID_RESPONSE,
    PLATFORM_CALL_KEY,
    explode_records,
    get_latest_responses,
    parse_valid_documents,
    page_elements,
)
from shelfsync.functions import json
from shelfsync.functions.sql import (
    INTEGER,
    TEXT,
    case_by_key,
    is_in,
    literal,
    struct,
    when,
)
from shelfsync.operators.frames import literal_frame, project, summarize, union_all
from shelfsync.operators.lookup import join_lookup
from shelfsync.sources.streams import STREAMS
from shelfsync.storage.store import Store

_LISTING_KEY = ("extract_id", "stream_name", "report_day")
_TYPE_COUNTS = {
    "strings": "string",
    "numbers": "number",
    "flags": "flag",
    "nested": "nested",
    "null_values": "null",
}


def _extract_commerce_objects(responses: DataFrame, store: Store) -> DataFrame:
    list_responses = responses.filter("call_kind IN ('list', 'fallback')")
    pages = get_latest_responses(
        list_responses, COMMERCE_CALL_KEY, partial(store.publish, "superseded/commerce")
    )
    elements = explode_records(parse_valid_documents(pages), page_elements("doc"))
    return elements.filter(json.is_object("record"))


def _extract_platform_objects(responses: DataFrame, store: Store) -> DataFrame:
    list_responses = responses.filter(
        is_in("stream_name", (stream.name for stream in LIST_STREAMS))
    )
    pages = get_latest_responses(
        list_responses, PLATFORM_CALL_KEY, partial(store.publish, "superseded/platform")
    )
    elements = explode_records(
        parse_valid_documents(pages), json.array_elements(json.ensure_array("doc"))
    )
    return elements.filter(json.is_object("record"))


def extract_raw_records(
    commerce_responses: DataFrame, platform_responses: DataFrame, store: Store
) -> DataFrame:
    """Return all commerce and platform records as JSON strings, including undeclared fields."""
    records_by_source = {
        "commerce": _extract_commerce_objects(commerce_responses, store),
        "platform": _extract_platform_objects(platform_responses, store),
    }
    return union_all(
        project(
            records,
            f"{literal(source)} AS side",
            "response_seq",
            "item_no",
            "stream_name",
            record_json=json.text("record"),
            field_count=json.member_count("record"),
        )
        for source, records in records_by_source.items()
    )


def profile_fields(responses: DataFrame, store: Store) -> DataFrame:
    """Count values of each JSON type, and missing values, per stream and top-level field."""
    # Append one null-key sentinel entry per record so the aggregation also yields the record count.
    entries = f"array_append({json.object_entries('record')}, NULL)"
    fields = _extract_commerce_objects(responses, store).selectExpr(
        "stream_name", f"inline({entries})"
    )
    counts = summarize(
        project(fields, "stream_name", "key", kind=json.kind("value")),
        "stream_name",
        "key",
        seen="count(*)",
        **{
            column: f"count_if(kind = {literal(json_type)})"
            for column, json_type in _TYPE_COUNTS.items()
        },
    )
    return project(
        counts,
        "stream_name",
        f"{json.text('key')} AS field",
        *_TYPE_COUNTS,
        absent="max(seen) OVER (PARTITION BY stream_name) - seen",
    ).filter("field IS NOT NULL")


def summarize_list_calls(responses: DataFrame) -> DataFrame:
    """Summarize each list call's latest response; ``records`` is null if it has no valid page.

    Response bodies are reduced to counts map-side, so they are never shuffled.
    """
    pages = project(
        responses.filter("call_kind = 'list'"),
        "*",
        doc=when(IS_VALID_RESPONSE, json.to_document("body")),
    )
    # A schema with only a placeholder field validates each element without copying its data.
    parse_exprs = {
        s.name: json.parse_objects("doc", {"_": TEXT}, s.list_key) for s in STREAMS
    }
    page_stats = project(
        pages,
        *COMMERCE_CALL_KEY,
        "response_seq",
        "http_status",
        is_good="doc IS NOT NULL",
        records=f"array_size(array_compact({case_by_key('stream_name', parse_exprs)}))",
        paging=json.parse("doc", {"paginationInfo": {"totalPages": TEXT}}),
    )
    total_pages = json.cast_value("paging.paginationInfo.totalPages", INTEGER)
    return get_latest_attempts(project(page_stats, "*", total_pages=total_pages))


def get_latest_attempts(pages: DataFrame) -> DataFrame:
    """Return one row per call with its latest status, ``is_good``, ``records`` and ``total_pages``."""
    return summarize(
        pages,
        *COMMERCE_CALL_KEY,
        first_seq="min(response_seq)",
        http_status="max_by(http_status, response_seq)",
        is_good="max_by(is_good, response_seq)",
        records="max_by(records, response_seq)",
        total_pages=f"max_by({when('records IS NOT NULL', 'total_pages')}, response_seq)",
    )


def compute_daily_counts(
    responses: DataFrame, end_date: date, num_days: int
) -> DataFrame:
    """Count pages, records and extractions per report stream and day, with zeros for empty days."""
    stream_names = [stream.name for stream in STREAMS if stream.daily_report]
    dates = [end_date - timedelta(days=offset) for offset in range(num_days)]
    key_columns = ["stream_name", "report_day"]
    report_filter = responses.stream_name.isin(
        stream_names
    ) & responses.report_day.between(dates[-1], end_date)
    counts = summarize(
        summarize_list_calls(responses.filter(report_filter)).filter("is_good"),
        *key_columns,
        pages="count(*)",
        records="sum(records)",
        extractions="count(DISTINCT extract_id)",
    )
    date_spine = literal_frame(
        responses.sparkSession,
        key_columns,
        ((name, day) for name in stream_names for day in dates),
    )
    return date_spine.join(counts, key_columns, "left").fillna(0)


def find_listing_gaps(calls: DataFrame) -> DataFrame:
    """Count each listing's expected pages, missing pages and HTTP 400s beyond its last page.

    ``calls`` has one row per list call, as returned by ``summarize_list_calls``.
    """
    calls = project(
        calls, "*", listing=struct(*_LISTING_KEY), present="records IS NOT NULL"
    )
    listings = summarize(
        calls,
        "listing",
        first_seq="min(first_seq)",
        expected_pages="coalesce(max(total_pages), max(page_no), 0)",
        records="coalesce(sum(records), 0)",
    )
    # The first gap is either page 1 or directly after a requested page, so only check those.
    candidate_pages = calls.selectExpr(
        "listing",
        """inline(array(
            named_struct('page', bigint(page_no), 'present', present, 'refused', http_status = 400),
            named_struct('page', page_no + 1L, 'present', false, 'refused', false),
            named_struct('page', 1L, 'present', false, 'refused', false)))""",
    )
    pages = summarize(
        candidate_pages,
        "listing",
        "page",
        present="bool_or(present)",
        refusals="count_if(refused)",
    )
    is_expected = "page BETWEEN 1 AND expected_pages"
    gaps = summarize(
        join_lookup(pages, listings, ["listing"], "inner"),
        *listings.columns,
        found=f"count_if(present AND {is_expected})",
        first_missing=f"min(page) FILTER (WHERE NOT present AND {is_expected})",
        drift_pages="sum(if(page > expected_pages, refusals, 0))",
    )
    return gaps.selectExpr(
        "first_seq",
        "listing.*",
        "expected_pages",
        "greatest(expected_pages, 0) - found AS missing_pages",
        "first_missing",
        "drift_pages",
        "records",
    )


def find_first_incomplete_extracts(gaps: DataFrame) -> dict[str, int]:
    """Map each stream with missing pages in ``find_listing_gaps`` to its first incomplete extraction."""
    incomplete_extracts = summarize(
        gaps.filter("missing_pages > 0"), "stream_name", first="min(extract_id)"
    )
    return dict(incomplete_extracts.collect())
