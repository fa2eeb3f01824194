"""Select the latest logged response for each API call and parse pages into records."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from shelfsync.functions import json
from shelfsync.functions.sql import case_by_key, first_matching_label, when
from shelfsync.operators.dedup import keep_first
from shelfsync.operators.frames import (
    with_columns,
    project,
    repartition_if_small,
    union_all,
)
from shelfsync.sources.streams import STREAMS

# Columns that uniquely identify an API call. Retries of a call share the same key.
COMMERCE_CALL_KEY = (
    "extract_id",
    "stream_name",
    "call_kind",
    "record_key",
    "report_day",
    "page_no",
)
PLATFORM_CALL_KEY = ("extract_id", "stream_name", "tenant_id", "flow_id")

IS_VALID_RESPONSE = f"(http_status <=> 200 AND {json.is_valid('body')})"
OUTCOME = first_matching_label(
    {"failed": "NOT http_status <=> 200", "good": json.is_valid("body")},
    otherwise="malformed",
)


def get_latest_responses(
    responses: DataFrame,
    call_key: Sequence[str],
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the latest response per call, with its ``outcome``: good, malformed or failed.

    The few superseded attempts are found without reading bodies. ``materialize`` writes their
    sequence numbers and reads them back, so Spark knows their size and can broadcast them if
    they are small enough.
    """
    attempt = f"row_number() OVER (PARTITION BY {', '.join(call_key)} ORDER BY response_seq DESC)"
    superseded = project(responses, "response_seq", attempt=attempt).filter(
        "attempt > 1"
    )
    latest = repartition_if_small(responses).join(
        materialize(superseded.drop("attempt")), "response_seq", "left_anti"
    )
    return project(latest, "*", outcome=OUTCOME)


def get_new_latest_responses(
    responses: DataFrame,
    existing: DataFrame,
    call_key: Sequence[str],
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate to each call's latest response, omitting it if ``existing`` has it or a newer one.

    As in ``get_latest_responses``, only keys and sequence numbers are shuffled, plus the bodies
    of any duplicates.
    """
    inputs = {"true": responses, "false": existing}
    attempts = union_all(
        project(inputs[is_new], *call_key, "response_seq", is_new=is_new)
        for is_new in inputs
    )
    window = (
        f"OVER (PARTITION BY {', '.join(call_key)} ORDER BY response_seq DESC, is_new)"
    )
    ranked = project(
        attempts,
        "*",
        attempt=f"row_number() {window}",
        is_copy=f"response_seq = first(response_seq) {window} AND first(is_new) {window}",
    )
    redundant = materialize(
        ranked.filter("is_new AND attempt > 1").select("response_seq", "is_copy")
    )
    latest = repartition_if_small(responses).join(
        redundant, "response_seq", "left_anti"
    )
    if (duplicate_seqs := redundant.filter("is_copy")).isEmpty():
        return latest
    duplicates = responses.join(duplicate_seqs, "response_seq", "left_semi")
    return latest.unionByName(keep_first(duplicates, ["response_seq"], "fetched_at"))


def parse_bodies(
    responses: DataFrame, schemas: Mapping[str, tuple[str, json.Schema]]
) -> DataFrame:
    """Validate and parse response bodies in one pass, adding an ``outcome`` column.

    ``schemas`` maps each output column to a condition and the schema expected when it holds.
    Bodies that fully match their schema, as nearly all do, are parsed into that column. Only the
    rest are validated separately and, if valid, kept as the JSON value ``doc``.
    """
    document = when("http_status = 200", json.to_document("body"))
    parse_exprs = {
        name: when(condition, json.parse_strict("doc", schema))
        for name, (condition, schema) in schemas.items()
    }
    parsed = project(
        project(responses.drop("outcome"), "*", doc=document), "*", **parse_exprs
    )
    matches_schema = " OR ".join(f"{name} IS NOT NULL" for name in schemas)
    # The generator blocks predicate pushdown, so filtering on the outcome does not reparse bodies.
    outcome = f"explode_outer(array(if({matches_schema}, 'good', {OUTCOME})))"
    validated = project(parsed, "*", outcome=outcome)
    return with_columns(
        validated, doc=when(f"outcome = 'good' AND NOT ({matches_schema})", "doc")
    )


def parse_valid_documents(responses: DataFrame) -> DataFrame:
    """Return valid responses, each with its body as the JSON value ``doc``."""
    return project(
        responses.filter("outcome = 'good'"), "*", doc=json.to_document("body")
    )


def explode_records(pages: DataFrame, array_expr: str) -> DataFrame:
    """Return one row per non-null element of ``array_expr``, as ``item_no`` and ``record``."""
    exploded = pages.selectExpr(
        "*", f"posexplode_outer({array_expr}) AS (item_no, record)"
    )
    return exploded.filter("record IS NOT NULL")


def page_elements(doc: str) -> str:
    """Return an expression for a commerce page's elements; null if its stream's array is absent."""
    return case_by_key(
        "stream_name", {s.name: json.array_elements(doc, s.list_key) for s in STREAMS}
    )
