"""Classify API responses as ok, tolerated, skip, retry or fatal."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfsync.extract.replies import COMMERCE_CALL_KEY, PLATFORM_CALL_KEY
from shelfsync.functions.sql import first_matching_label, literal
from shelfsync.functions.text import contains_ignore_case
from shelfsync.operators.frames import project, summarize

_IS_TRANSIENT_ERROR = "http_status IS NULL OR http_status = 429 OR http_status >= 500"
_IS_HTTP_ERROR = "http_status >= 400"

# The commerce system reports transient database errors as HTTP 400 with these messages.
_IS_DATABASE_BUSY = f"""http_status = 400 AND (
    {contains_ignore_case("body", "deadlock")} AND {contains_ignore_case("body", "rerun the transaction")}
    OR {contains_ignore_case("body", "timeout")}
       AND ({contains_ignore_case("body", "expired")} OR {contains_ignore_case("body", "execution")}))"""

# Non-retryable errors from the target that should not fail the run.
_IS_TOLERATED_ERROR = """http_status = 409
    OR http_status = 400 AND contains(body, 'is not a valid address')
    OR http_status = 404 AND (
        http_method = 'DELETE'
        OR http_method = 'POST' AND entity = 'receiptLines'
        OR http_method = 'PATCH' AND entity = 'supplierProducts')"""


@dataclass(frozen=True)
class ResponseLogSpec:
    """Describes the response log and retry policy of one of the three systems.

    Attributes:
        seq: The column that orders responses.
        call: The key columns shared by all attempts of a call.
        subject: The column that identifies the requested stream or entity.
        repeatable: SQL predicate selecting the attempts of calls that can be retried.
        max_attempts: Maximum attempts per call, or None for no limit.
    """

    name: str
    table: str
    seq: str
    call: tuple[str, ...]
    subject: str
    verdict: str
    repeatable: str = "true"
    max_attempts: int | None = None


COMMERCE = ResponseLogSpec(
    "commerce",
    "commerce_responses",
    seq="response_seq",
    call=COMMERCE_CALL_KEY,
    subject="stream_name",
    verdict=first_matching_label(
        {
            "retry": f"{_IS_TRANSIENT_ERROR} OR {_IS_DATABASE_BUSY}",
            "fatal": _IS_HTTP_ERROR,
        },
        "ok",
    ),
    max_attempts=8,
)
PLATFORM = ResponseLogSpec(
    "platform",
    "platform_responses",
    seq="response_seq",
    call=PLATFORM_CALL_KEY,
    subject="stream_name",
    verdict=first_matching_label(
        {
            "retry": _IS_TRANSIENT_ERROR,
            "skip": "http_status IN (400, 404)",
            "fatal": _IS_HTTP_ERROR,
        },
        "ok",
    ),
)
TARGET = ResponseLogSpec(
    "target",
    "target_replies",
    seq="reply_seq",
    call=("entity", "remote_id", "http_method"),
    subject="entity",
    verdict=first_matching_label(
        {"ok": "http_status IN (200, 201, 204)", "tolerated": _IS_TOLERATED_ERROR},
        "retry",
    ),
    repeatable="http_method != 'GET'",
    max_attempts=10,
)
RESPONSE_LOG_SPECS = (COMMERCE, PLATFORM, TARGET)


def classify(spec: ResponseLogSpec, responses: DataFrame) -> DataFrame:
    """Classify each response using the spec's ``verdict`` expression."""
    side_column = f"{literal(spec.name)} AS side"
    return project(
        responses,
        side_column,
        f"{spec.seq} AS seq",
        "http_status",
        verdict=spec.verdict,
    )


def find_retryable_calls(spec: ResponseLogSpec, responses: DataFrame) -> DataFrame:
    """Return the calls whose latest response is retryable, with all their parameters."""
    classified = project(
        responses.filter(spec.repeatable),
        *spec.call,
        spec.seq,
        "http_status",
        retry=f"{spec.verdict} = 'retry'",
    )
    calls = summarize(
        classified,
        *spec.call,
        last_seq=f"max({spec.seq})",
        http_status=f"max_by(http_status, {spec.seq})",
        attempts="count(*)",
        retry=f"max_by(retry, {spec.seq})",
    )
    return project(
        calls.filter("retry").drop("retry"),
        "*",
        side=literal(spec.name),
        subject=spec.subject,
        exhausted=f"attempts >= {literal(spec.max_attempts)}",
    )
