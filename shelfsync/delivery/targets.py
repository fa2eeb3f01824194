"""Read the target's responses and determine which requests they confirm."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shelfsync.delivery.outbox import HTTP_METHOD
from shelfsync.functions import json
from shelfsync.functions.sql import INTEGER, TEXT, let, literal, when
from shelfsync.operators.dedup import keep_first
from shelfsync.operators.frames import with_columns, empty_frame, project
from shelfsync.operators.ordering import assign_unused_ids
from shelfsync.plans.entities import Entity
from shelfsync.sources.tables import COLUMNS, schema_of
from shelfsync.storage.folders import FileSystemClient
from shelfsync.storage.store import Store

# Takes an entity, its stored requests and its snapshot. Returns at most one response per request
# with RESPONSE_COLUMNS, or raises ResponsesPendingError. A run interrupted before persisting the
# responses calls the target again on restart.
Target = Callable[[Entity, DataFrame, DataFrame], DataFrame]

REQUEST_KEY = ("remote_id", "http_method")
RESPONSE_COLUMNS = (*REQUEST_KEY, "http_status", "created_id")

_IS_SUCCESS = "http_status BETWEEN 200 AND 299"
_ID_IN_BODY = let(
    "doc", json.try_to_document("body"), json.parse("doc", {"data": {"id": TEXT}})
)
CREATED_ID = when(
    f"http_method = 'POST' AND {_IS_SUCCESS}",
    let("given", f"{_ID_IN_BODY}.data.id", json.cast_value("given", INTEGER)),
)

# True if the target is now in the requested state. A DELETE that returns 404 counts as confirmed.
IS_CONFIRMED = f"""coalesce(CASE http_method
    WHEN 'POST' THEN created_id IS NOT NULL
    WHEN 'PATCH' THEN http_status = 200
    WHEN 'DELETE' THEN {_IS_SUCCESS} OR http_status = 404 END, false)"""


class ResponsesPendingError(Exception):
    """The sender has not finished processing an entity's requests yet."""


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response to each write request in the ``target_replies`` log."""
    writes = responses.filter("http_method != 'GET' AND remote_id IS NOT NULL")
    latest = keep_first(writes, ["entity", *REQUEST_KEY], "reply_seq DESC")
    return project(latest, "entity", *REQUEST_KEY, "http_status", created_id=CREATED_ID)


def get_deleted_keys(responses: DataFrame) -> DataFrame:
    """Return the entity and key of each deletion that the target has confirmed."""
    latest = get_latest_responses(responses.filter("http_method = 'DELETE'"))
    return latest.filter(IS_CONFIRMED).select("entity", "remote_id")


def get_unread_responses(
    responses: DataFrame, entity: Entity, store: Store
) -> DataFrame:
    """Return the entity's responses past the read offset saved by the store's earlier runs."""
    entity_responses = responses.filter(f"entity = {literal(entity.name)}")
    offset = store.mark(_read_offset_key(entity))
    return (
        entity_responses
        if offset is None
        else entity_responses.filter(f"reply_seq > {offset}")
    )


def make_log_target(responses: DataFrame, store: Store) -> Target:
    """Create a target whose sender appends responses to a log with the ``target_replies`` schema.

    Entries that were in the log when an earlier run read it predate this run's requests, so they
    are skipped.
    """

    @cache
    def get_latest_offset(offset: int | None) -> int | None:
        unread = (
            responses if offset is None else responses.filter(f"reply_seq > {offset}")
        )
        return unread.selectExpr("max(reply_seq)").first()[0]

    def fetch_responses(
        entity: Entity, requests: DataFrame, snapshot: DataFrame
    ) -> DataFrame:
        store.advance_mark(
            _read_offset_key(entity),
            get_latest_offset(store.mark(_read_offset_key(entity))),
        )
        return get_latest_responses(get_unread_responses(responses, entity, store))

    return fetch_responses


def make_run_log_target(responses: DataFrame, run_id: int) -> Target:
    """Create a target whose sender logs responses to ``run_replies`` with the requesting run's ID."""

    def fetch_responses(
        entity: Entity, requests: DataFrame, snapshot: DataFrame
    ) -> DataFrame:
        return get_latest_responses(
            responses.filter(f"run_id = {run_id} AND entity = {literal(entity.name)}")
        )

    return fetch_responses


def _read_offset_key(entity: Entity) -> str:
    return f"replies_read/{entity.name}"


def make_folder_target(spark: SparkSession, folder: str) -> Target:
    """Create a target whose sender processes the outbox asynchronously.

    After finishing an entity, the sender moves its responses, which use the ``target_replies``
    schema, to ``<folder>/<entity>``.
    """

    def fetch_responses(
        entity: Entity, requests: DataFrame, snapshot: DataFrame
    ) -> DataFrame:
        path = f"{folder}/{entity.name}"
        if FileSystemClient(spark, folder).exists(path):
            return get_latest_responses(
                spark.read.schema(schema_of("target_replies")).parquet(path)
            )
        if requests.isEmpty():
            return get_latest_responses(empty_frame(spark, COLUMNS["target_replies"]))
        raise ResponsesPendingError(entity.name)

    return fetch_responses


def confirm_all(entity: Entity, requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Confirm every request and assign new IDs locally, for a target that is bulk loaded."""
    max_id = snapshot.selectExpr("coalesce(max(target_id), 0)").first()[0]
    requests_with_ids = assign_unused_ids(
        requests.select(*REQUEST_KEY), REQUEST_KEY, "new_id", above=max_id
    )
    created_id = when("http_method = 'POST'", "new_id")
    return project(
        requests_with_ids, *REQUEST_KEY, http_status="200", created_id=created_id
    )


def with_confirmation(changes: DataFrame, responses: DataFrame) -> DataFrame:
    """Add a ``confirmed`` flag to each change and set ``target_id`` for confirmed creates."""
    requested = project(changes, "*", http_method=HTTP_METHOD)
    return with_columns(
        requested.join(responses.select(*RESPONSE_COLUMNS), list(REQUEST_KEY), "left"),
        confirmed=IS_CONFIRMED,
        target_id="if(op = 'create', created_id, target_id)",
    ).drop("created_id")
