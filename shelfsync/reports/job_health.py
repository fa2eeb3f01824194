"""Health metrics for the platform's sync jobs, computed from the job history of all tenants."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame

from shelfsync.extract.platform import JOBS, FLOW_KEY
from shelfsync.functions.numbers import number, total
from shelfsync.functions.sql import when
from shelfsync.functions.times import instant, utc_date
from shelfsync.operators.frames import project, summarize
from shelfsync.operators.lookup import join_lookup
from shelfsync.operators.ordering import PRECEDING_ROWS

# The job stream, pruned so that only the fields these reports need are parsed.
_FIELDS = ("tap", "status", "start_time", "duration")
JOB_OUTCOMES = replace(JOBS, fields={name: JOBS.fields[name] for name in _FIELDS})

_MICROS_PER_HOUR = 3_600_000_000
_TIME_BUCKET_SECONDS = 600


def _outcomes(jobs: DataFrame) -> DataFrame:
    return project(
        jobs,
        *FLOW_KEY,
        "job_id",
        "status",
        "start_time",
        tap="coalesce(tap, '')",
        seconds=number("duration"),
        is_completed="status <=> 'COMPLETED'",
        is_failed="coalesce(endswith(status, '_FAILED'), false)",
    )


def compute_daily_job_health(jobs: DataFrame) -> DataFrame:
    """Aggregate job counts, failures and run time per source connector and day."""
    started_jobs = _outcomes(jobs).filter("start_time IS NOT NULL")
    return summarize(
        project(started_jobs, "*", job_day=utc_date("start_time")),
        "tap",
        "job_day",
        jobs="count(*)",
        tenants="count(DISTINCT tenant_id)",
        completed="count_if(is_completed)",
        failed="count_if(is_failed)",
        failure_rate="try_divide(count_if(is_failed), count_if(is_failed OR is_completed))",
        total_seconds=total("seconds"),
        max_seconds="max(seconds)",
    )


def compute_duration_percentiles(
    jobs: DataFrame, schedule_interval: timedelta
) -> DataFrame:
    """Compute approximate duration percentiles and overrun counts of completed jobs per connector."""
    completed_jobs = _outcomes(jobs).filter("is_completed AND seconds IS NOT NULL")
    duration_stats = summarize(
        completed_jobs,
        "tap",
        jobs="count(*)",
        overruns=f"count_if(seconds > {int(schedule_interval.total_seconds())})",
        marks="percentile_approx(double(seconds), array(0.5, 0.9, 0.99), 10000)",
    )
    percentiles = {"p50": "marks[0]", "p90": "marks[1]", "p99": "marks[2]"}
    return project(duration_stats, "tap", "jobs", "overruns", **percentiles)


def find_failure_streaks(jobs: DataFrame) -> DataFrame:
    """Return streaks of two or more consecutive failed jobs per flow, with their recovery times.

    Jobs may be heavily skewed toward one flow, so they are sorted only within short time buckets
    (``slice``). Each bucket is split into segments (``piece``) that end at a completed job or at
    the bucket boundary. Only a bucket's first and last segments can belong to a longer streak, so
    only those are merged across buckets.
    """
    partition_cols = ", ".join(FLOW_KEY)
    finished_jobs = _outcomes(jobs).filter(
        "start_time IS NOT NULL AND (is_completed OR is_failed)"
    )
    bucketed_jobs = project(
        finished_jobs,
        "*",
        slice=f"floor(unix_seconds(start_time) / {_TIME_BUCKET_SECONDS})",
    )
    bucket_window = f"PARTITION BY {partition_cols}, slice ORDER BY start_time, job_id {PRECEDING_ROWS}"
    failure_expr = when("is_failed", "struct(start_time, job_id, status)")
    segments = summarize(
        project(
            bucketed_jobs, "*", piece=f"count_if(is_completed) OVER ({bucket_window})"
        ),
        *FLOW_KEY,
        "slice",
        "piece",
        failures="count_if(is_failed)",
        first=f"min({failure_expr})",
        last=f"max({failure_expr})",
        recovered=f"max({when('is_completed', 'start_time')})",
    )
    tagged_segments = project(
        segments, "*", inside=when("piece > 0 AND recovered IS NOT NULL", "slice")
    )
    merge_window = (
        f"PARTITION BY {partition_cols}, inside ORDER BY slice, piece {PRECEDING_ROWS}"
    )
    streaks = summarize(
        project(tagged_segments, "*", streak=f"count(recovered) OVER ({merge_window})"),
        *FLOW_KEY,
        "inside",
        "streak",
        first_job_id="min(first).job_id",
        started="min(first).start_time",
        failures="sum(failures)",
        last_status="max(last).status",
        recovered="max(recovered)",
    )
    return streaks.filter("failures >= 2").drop("inside", "streak")


def find_stale_bookmarks(
    bookmarks: DataFrame, jobs: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return bookmarks that lag their flow's last completed job by more than ``tolerance``."""
    parsed_bookmarks = project(
        bookmarks, *FLOW_KEY, "stream_name", bookmark=instant("replication_key_value")
    )
    completed_jobs = _outcomes(jobs).filter("is_completed")
    successes = summarize(completed_jobs, *FLOW_KEY, "start_time", n="count(*)")
    later_successes = join_lookup(
        successes, parsed_bookmarks, FLOW_KEY, "inner"
    ).filter("start_time > bookmark")
    lagging_bookmarks = summarize(
        later_successes,
        *parsed_bookmarks.columns,
        last_success="max(start_time)",
        completed_since="sum(n)",
    )
    lag_micros = "unix_micros(last_success) - unix_micros(bookmark)"
    return lagging_bookmarks.filter(
        f"{lag_micros} > {tolerance // timedelta(microseconds=1)}"
    ).selectExpr(
        *parsed_bookmarks.columns,
        "last_success",
        f"({lag_micros}) div {_MICROS_PER_HOUR} AS lag_hours",
        "completed_since",
    )
