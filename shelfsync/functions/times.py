"""Expressions for timestamps and dates. Dates are in UTC regardless of the session time zone."""

from __future__ import annotations

SECONDS_PER_DAY = 86400

_LOCAL_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_OFFSET = r"(Z|[+-]\d\d:\d\d)"


def instant(text: str) -> str:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if partial or invalid."""
    return (
        rf"try_cast(CASE WHEN {text} RLIKE r'^{_LOCAL_TIME}{_OFFSET}\z' THEN {text}"
        rf" WHEN {text} RLIKE r'^{_LOCAL_TIME}\z' THEN concat({text}, 'Z') END AS timestamp)"
    )


def truncate_to_second(timestamp: str) -> str:
    """Drop fractional seconds, which the target does not store."""
    return f"timestamp_seconds(unix_seconds({timestamp}))"


def _format_utc_datetime(timestamp: str) -> str:
    utc = f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"replace(string({utc}), ' ', 'T')"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp with second precision, like ``2025-01-05T09:00:00Z``."""
    return f"concat({_format_utc_datetime(timestamp)}, 'Z')"


def format_timestamp_micros(timestamp: str) -> str:
    """Format a timestamp with microsecond precision, like ``2025-01-05T09:00:00.500000Z``."""
    micros = f"lpad(string(pmod(unix_micros({timestamp}), 1000000)), 6, '0')"
    return f"concat({_format_utc_datetime(timestamp)}, '.', {micros}, 'Z')"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def utc_midnight(date: str) -> str:
    """Return the timestamp at the start of the given UTC date."""
    return f"timestamp_seconds(unix_date({date}) * {SECONDS_PER_DAY}L)"


def parse_date_prefix(text: str) -> str:
    """Parse the date part of a timestamp string, ignoring the offset as the source's reports do."""
    return f"try_cast(left({text}, 10) AS date)"
