"""Platform API record extraction, bookmarks, response classification and job health metrics."""

from datetime import date, timedelta
from itertools import groupby

from tests.model import commerce
from tests.model.commerce import get_final_replies, parse_valid_replies
from tests.model.values import (
    RUN_TIME,
    RawJsonNumber,
    get_nested,
    distinct,
    dump,
    first_non_null,
    group_by,
    enumerate_object_or_array,
    moment,
    number,
    pick,
    text,
    format_utc_timestamp,
)

CALL = ("extract_id", "stream_name", "tenant_id", "flow_id")
PER_FLOW_STREAMS = ("linked_sources", "linked_targets", "source_state", "jobs")
LOOKBACK_DAYS = {
    "customer_orders": 730,
    "reports_order_headers": 365,
    "reports_order_rows": 365,
}


def _good(tables, stream):
    replies = [
        reply
        for reply in tables["platform_responses"]
        if reply["stream_name"] == stream
    ]
    return parse_valid_replies(get_final_replies(replies, CALL))


def _listed_tenants(tables):
    return {
        (reply["extract_id"], text(element))
        for reply in _good(tables, "tenants")
        if isinstance(reply["doc"], list)
        for element in reply["doc"]
        if isinstance(element, (str, RawJsonNumber))
    }


def _flow_id(record):
    return text(first_non_null(record.get("id"), record.get("flow_id")))


def _reached(tables, stream):
    valid_replies = _good(tables, stream)
    if stream in ("tenants", "flows"):
        return valid_replies
    if stream not in PER_FLOW_STREAMS:
        tenant_keys = _listed_tenants(tables)
        return [
            r for r in valid_replies if (r["extract_id"], r["tenant_id"]) in tenant_keys
        ]
    flow_keys = {
        (reply["extract_id"], reply["tenant_id"], _flow_id(record))
        for reply, record in _get_reply_items(tables, "linked_flows")
        if _flow_id(record) is not None
    }
    return [
        r
        for r in valid_replies
        if (r["extract_id"], r["tenant_id"], r["flow_id"]) in flow_keys
    ]


def _get_reply_items(tables, stream):
    return [
        (reply, item)
        for reply in _reached(tables, stream)
        for _, item in enumerate_object_or_array(reply["doc"])
    ]


def _keep_last_per_key(rows, *key):
    return [
        group[-1]
        for key_values, group in group_by(rows, *key).items()
        if None not in key_values
    ]


def _get_reply_context(reply):
    stream = reply["stream_name"]
    return pick(reply, "stream_name response_seq") | {
        "tenant_id": "" if stream == "flows" else reply["tenant_id"],
        "flow_id": reply["flow_id"] if stream in PER_FLOW_STREAMS else "",
    }


def _parse_text_fields(record, names, **aliases):
    field_by_column = {name: name for name in names.split()} | aliases
    return {column: text(record.get(name)) for column, name in field_by_column.items()}


def extract_tenants(tables):
    tenant_rows = [
        {"tenant_id": tenant, "at": extract_id}
        for extract_id, tenant in _listed_tenants(tables)
    ]
    return [
        {
            "tenant_id": tenant,
            "first_extract_id": min(row["at"] for row in rows),
            "last_extract_id": max(row["at"] for row in rows),
            "extractions": len(rows),
        }
        for (tenant,), rows in group_by(tenant_rows, "tenant_id").items()
    ]


def extract_flows(tables):
    rows = [
        _get_reply_context(reply)
        | _parse_text_fields(record, "name description type taps targets")
        | _parse_text_fields(record if stream == "linked_flows" else {}, "version")
        | {"flow_id": _flow_id(record)}
        for stream in ("flows", "linked_flows")
        for reply, record in _get_reply_items(tables, stream)
    ]
    return _keep_last_per_key(rows, "stream_name", "tenant_id", "flow_id")


def extract_tenant_documents(tables):
    rows = []
    for stream in ("tenant_config", "tenant_mapping", "source_state"):
        for reply in _reached(tables, stream):
            document = get_nested(
                reply["doc"], *["platform_metadata"][: stream == "tenant_config"]
            )
            member_count = len(document) if isinstance(document, (dict, list)) else None
            rows.append(
                _get_reply_context(reply)
                | {"document": text(document), "members": member_count}
            )
    return _keep_last_per_key(rows, "stream_name", "tenant_id", "flow_id")


def extract_linked_connectors(tables):
    common_fields = "domain label type category connection_name connector_props"
    source_fields = """connect_ui_params config_fetched default_import_scheduler
        default_export_scheduler"""
    rows = [
        _get_reply_context(reply)
        | _parse_text_fields(
            record,
            common_fields,
            connector=key,
            is_forked="isForked",
            field_map="fieldMap",
        )
        | _parse_text_fields(
            record if key == "tap" else {},
            source_fields,
            forked_field_map="forkedFieldMap",
            is_reconnecting="isReconnecting",
        )
        for stream, key in (("linked_sources", "tap"), ("linked_targets", "target"))
        for reply, record in _get_reply_items(tables, stream)
    ]
    return _keep_last_per_key(rows, "stream_name", "tenant_id", "flow_id", "connector")


def extract_job_history(tables):
    text_fields = """job_id job_name env_id s3_root tap target status scheduled_job sync_type
        streaming_job message error duration task_type task_region launch_type task_definition
        resources_usage status_timestamp data_sizes metrics tap_install_uri"""
    rows = [
        pick(reply, "tenant_id flow_id response_seq")
        | _parse_text_fields(record, text_fields)
        | {name: moment(record.get(name)) for name in ("start_time", "last_updated")}
        for reply, record in _get_reply_items(tables, "jobs")
    ]
    return _keep_last_per_key(rows, "tenant_id", "flow_id", "job_id")


def extract_platform_run(tables):
    stream_rows = extract_flows(tables) + extract_tenant_documents(tables)
    records = group_by(stream_rows + extract_linked_connectors(tables), "stream_name")
    records["tenants",], records["jobs",] = extract_tenants(
        tables
    ), extract_job_history(tables)
    replies = group_by(tables["platform_responses"], "stream_name")
    streams = (
        "tenants",
        "flows",
        "tenant_config",
        "tenant_mapping",
        "linked_flows",
        *PER_FLOW_STREAMS,
    )
    return [
        {
            "stream_name": stream,
            "replies": len(replies[stream,]),
            "good_replies": len(_good(tables, stream)),
            "reached_replies": len(_reached(tables, stream)),
            "records": len(records[stream,]),
        }
        for stream in streams
    ]


def extract_platform_next_run(tables, previous_replies=()):
    """Summarize job changes per flow between a run on ``previous_replies`` and a run on all replies."""
    key_columns, rows = ("tenant_id", "flow_id"), []
    previous_jobs = group_by(
        extract_job_history({"platform_responses": previous_replies}), *key_columns
    )
    for flow_key, jobs in group_by(extract_job_history(tables), *key_columns).items():
        previous_statuses = {
            job["job_id"]: job["status"] for job in previous_jobs[flow_key]
        }
        previous_bookmark = max(
            filter(None, (job["start_time"] for job in previous_jobs[flow_key])),
            default=None,
        )
        start_times = [previous_bookmark, *(job["start_time"] for job in jobs)]
        new_start_times = [
            job["start_time"] for job in jobs if job["job_id"] not in previous_statuses
        ]
        changed_jobs = [
            job
            for job in jobs
            if previous_statuses.get(job["job_id"], job["status"]) != job["status"]
        ]
        rows.append(
            dict(zip(key_columns, flow_key))
            | {
                "jobs": len(jobs),
                "new_jobs": len(new_start_times),
                "status_changes": len(changed_jobs),
            }
            | {
                "previous": previous_bookmark,
                "bookmark": max(filter(None, start_times), default=None),
            }
            | {
                "late_jobs": sum(
                    start < previous_bookmark
                    for start in new_start_times
                    if start and previous_bookmark
                )
            }
        )
    return rows


def _get_bookmark_values(tables, column):
    rows = tables["stream_bookmarks"]
    return {row["stream_name"]: row[column] for row in rows if row[column] is not None}


def normalize_bookmarks(tables):
    replication_keys = _get_bookmark_values(tables, "replication_key")
    rows = []
    for state in _keep_last_per_key(
        _reached(tables, "source_state"), "tenant_id", "flow_id"
    ):
        bookmarks = get_nested(state["doc"], "bookmarks")
        for stream, bookmark in (
            bookmarks.items() if isinstance(bookmarks, dict) else ()
        ):
            if isinstance(bookmark, dict):
                bookmark_format = "object"
            elif bookmark not in (None, "") and stream in replication_keys:
                bookmark_format = "scalar"
                bookmark = {
                    "replication_key": replication_keys[stream],
                    "replication_key_value": bookmark,
                }
            else:
                bookmark_format, bookmark = "empty", {}
            rows.append(
                pick(state, "tenant_id flow_id")
                | {"stream_name": stream, "form": bookmark_format}
                | _parse_text_fields(bookmark, "replication_key replication_key_value")
            )
    return rows


def _get_lookback_start(stream):
    return (
        format_utc_timestamp(RUN_TIME - timedelta(LOOKBACK_DAYS[stream]))
        if stream in LOOKBACK_DAYS
        else None
    )


def _iter_extract_ranges(tables):
    bookmarks = group_by(
        normalize_bookmarks(tables), "tenant_id", "flow_id", "stream_name"
    )
    for reply in _keep_last_per_key(
        _reached(tables, "linked_sources"), "tenant_id", "flow_id"
    ):
        config = next(
            (item.get("config") for _, item in enumerate_object_or_array(reply["doc"])),
            None,
        )
        for stream in _get_bookmark_values(tables, "replication_key"):
            key = pick(reply, "tenant_id flow_id") | {"stream_name": stream}
            start_candidates = [
                ("bookmark", row["replication_key_value"])
                for row in bookmarks[tuple(key.values())]
            ]
            start_candidates += [
                ("start_date", get_nested(config, "start_date")),
                ("look_back", _get_lookback_start(stream)),
            ]
            origin, lower_bound = next(
                (start for start in start_candidates if moment(start[1])),
                ("none", None),
            )
            upper_bound = (
                None
                if stream == "product_availability"
                else get_nested(config, "end_date")
            )
            yield key, origin, lower_bound, upper_bound if moment(upper_bound) else None


def plan_extract_ranges(tables):
    return [
        key
        | {
            "origin": origin,
            "lower_bound": moment(lower_bound),
            "upper_bound": moment(upper_bound),
        }
        for key, origin, lower_bound, upper_bound in _iter_extract_ranges(tables)
    ]


def _parse_date(timestamp_str):
    return date.fromisoformat(timestamp_str[:10])


def plan_report_days(tables):
    rows = []
    for key, _, lower_bound, upper_bound in _iter_extract_ranges(tables):
        if key["stream_name"].startswith("reports_"):
            total_days = (
                _parse_date(upper_bound or "2025-07-14") - _parse_date(lower_bound)
            ).days + 1
            for offset in range(total_days):
                day = _parse_date(lower_bound) + timedelta(offset)
                rows.append(
                    key
                    | {
                        "report_day": day,
                        "day_no": offset + 1,
                        "total_days": total_days,
                    }
                )
    return rows


def incremental_slice(tables):
    bookmarks = _get_bookmark_values(tables, "replication_key_value")
    end = "2025-06-30T12:00:00Z"

    def is_in_extract_range(stream, change_date):
        start = (
            bookmarks[stream]
            if moment(bookmarks.get(stream))
            else _get_lookback_start(stream)
        )
        if stream == "reports_order_rows":
            return _parse_date(start) <= change_date.date() <= _parse_date(end)
        if stream == "customer_orders":
            return moment(start) <= change_date <= moment(end)
        return start is None or moment(start) <= change_date

    return [
        {"stream_name": stream, "src_seq": row["src_seq"], "change_date": change_date}
        for stream in ("product_availability", "customer_orders", "reports_order_rows")
        for row in distinct(tables[stream])
        if (change_date := moment(row["change_date"]))
        and is_in_extract_range(stream, change_date)
    ]


def advance_bookmarks(tables):
    rows = []
    for stream, (_, column) in commerce.EXTRACTORS.items():
        if column is None or stream not in tables:
            continue
        bookmark = None
        for (extract_id,), records in sorted(
            group_by(distinct(tables[stream]), "extract_id").items()
        ):
            timestamps = [
                timestamp for record in records if (timestamp := moment(record[column]))
            ]
            previous_bookmark, bookmark = bookmark, max(
                filter(None, [bookmark, *timestamps]), default=None
            )
            rows.append(
                {
                    "stream_name": stream,
                    "extract_id": extract_id,
                    "records": len(records),
                    "previous": previous_bookmark,
                    "bookmark": bookmark,
                    "behind": (
                        sum(timestamp < previous_bookmark for timestamp in timestamps)
                        if previous_bookmark
                        else 0
                    ),
                }
            )
    return rows


def unwrap_responses(tables):
    commerce_records = commerce.page_records(tables)
    records = [
        ("commerce", reply, metadata["item_no"], record)
        for reply, metadata, record in commerce_records
    ]
    records += [
        ("platform", reply, item_no, record)
        for stream in (
            "flows",
            "linked_flows",
            "linked_sources",
            "linked_targets",
            "jobs",
        )
        for reply in _good(tables, stream)
        for item_no, record in enumerate_object_or_array(reply["doc"])
    ]
    return [
        pick(reply, "response_seq stream_name")
        | {
            "side": side,
            "item_no": item_no,
            "record_json": dump(record),
            "field_count": len(record),
        }
        for side, reply, item_no, record in records
    ]


def verdict(side, reply):
    status = reply["http_status"]
    body = reply["body"] or ""
    if side == "target":
        request = (reply["http_method"], reply["entity"])
        allow_not_found = request in (
            ("POST", "receiptLines"),
            ("PATCH", "supplierProducts"),
        )
        if status == 404 and (allow_not_found or reply["http_method"] == "DELETE"):
            return "tolerated"
        if status == 409 or status == 400 and "is not a valid address" in body:
            return "tolerated"
        return "ok" if status in (200, 201, 204) else "retry"
    if status is None or status == 429 or status >= 500:
        return "retry"
    if side == "platform" and status in (400, 404):
        return "skip"
    body_lower = body.lower()
    is_deadlock = "deadlock" in body_lower and "rerun the transaction" in body_lower
    is_timeout = "timeout" in body_lower and (
        "expired" in body_lower or "execution" in body_lower
    )
    if status == 400 and (is_deadlock or is_timeout):
        return "retry"
    return "fatal" if status >= 400 else "ok"


_LOGS = (
    ("commerce", "commerce_responses", "response_seq", commerce.CALL_KEY, 8),
    ("platform", "platform_responses", "response_seq", CALL, None),
    (
        "target",
        "target_replies",
        "reply_seq",
        ("entity", "remote_id", "http_method"),
        10,
    ),
)


def classify_responses(tables):
    return [
        {
            "side": side,
            "seq": r[seq_column],
            "http_status": r["http_status"],
            "verdict": verdict(side, r),
        }
        for side, table, seq_column, _, _ in _LOGS
        for r in tables[table]
    ]


def calls_to_repeat(tables):
    rows = []
    for side, table, seq_column, call_key, max_attempts in _LOGS:
        for replies in group_by(tables[table], *call_key).values():
            latest_reply = max(replies, key=lambda reply: reply[seq_column])
            if (
                verdict(side, latest_reply) == "retry"
                and latest_reply.get("http_method") != "GET"
            ):
                rows.append(
                    {
                        "side": side,
                        "last_seq": latest_reply[seq_column],
                        "subject": latest_reply.get(
                            "stream_name", latest_reply.get("entity")
                        ),
                        "http_status": latest_reply["http_status"],
                        "attempts": len(replies),
                        "exhausted": max_attempts and len(replies) >= max_attempts,
                    }
                )
    return rows


def _has_failed(job):
    return (job["status"] or "").endswith("_FAILED")


def job_health_daily(tables):
    jobs = [
        job | {"tap": job["tap"] or "", "day": job["start_time"].date()}
        for job in extract_job_history(tables)
        if job["start_time"]
    ]
    rows = []
    for (tap, day), daily_jobs in group_by(jobs, "tap", "day").items():
        completed = sum(job["status"] == "COMPLETED" for job in daily_jobs)
        failed = sum(map(_has_failed, daily_jobs))
        durations = [
            seconds
            for job in daily_jobs
            if (seconds := number(job["duration"])) is not None
        ]
        rows.append(
            {
                "tap": tap,
                "job_day": day,
                "jobs": len(daily_jobs),
                "tenants": len({job["tenant_id"] for job in daily_jobs}),
                "completed": completed,
                "failed": failed,
                "failure_rate": (
                    failed / (completed + failed) if completed + failed else None
                ),
                "total_seconds": sum(durations),
                "max_seconds": max(durations, default=None),
            }
        )
    return rows


def compute_failure_streaks(job_history):
    finished_jobs = [
        job for job in job_history if _has_failed(job) or job["status"] == "COMPLETED"
    ]
    rows = []
    for jobs in group_by(
        (j for j in finished_jobs if j["start_time"]), "tenant_id", "flow_id"
    ).values():
        jobs.sort(key=lambda job: (job["start_time"], job["job_id"]))
        streaks = [list(streak) for _, streak in groupby(jobs, _has_failed)]
        for streak, next_streak in zip(streaks, [*streaks[1:], None]):
            if _has_failed(streak[0]) and len(streak) > 1:
                rows.append(
                    pick(streak[0], "tenant_id flow_id")
                    | {
                        "first_job_id": streak[0]["job_id"],
                        "started": streak[0]["start_time"],
                        "failures": len(streak),
                        "last_status": streak[-1]["status"],
                        "recovered": next_streak and next_streak[0]["start_time"],
                    }
                )
    return rows


def job_failure_streaks(tables):
    return compute_failure_streaks(extract_job_history(tables))


def stale_bookmarks(tables):
    started_jobs = [job for job in extract_job_history(tables) if job["start_time"]]
    completed_jobs = [job for job in started_jobs if job["status"] == "COMPLETED"]
    jobs_by_flow = group_by(completed_jobs, "tenant_id", "flow_id")
    rows = []
    for bookmark_row in normalize_bookmarks(tables):
        start_times = [
            job["start_time"]
            for job in jobs_by_flow[bookmark_row["tenant_id"], bookmark_row["flow_id"]]
        ]
        bookmark = moment(bookmark_row["replication_key_value"])
        if (
            bookmark
            and start_times
            and max(start_times) - bookmark > timedelta(hours=24)
        ):
            rows.append(
                pick(bookmark_row, "tenant_id flow_id stream_name")
                | {
                    "bookmark": bookmark,
                    "last_success": max(start_times),
                    "lag_hours": (max(start_times) - bookmark) // timedelta(hours=1),
                    "completed_since": sum(start > bookmark for start in start_times),
                }
            )
    return rows
