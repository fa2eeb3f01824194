"""Comparing mapped records with a snapshot. A key that is merely absent is never a delete."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.functions import json
from shelfsync.functions.sql import (
    TEXT,
    first_matching_label,
    literal,
    null,
    struct,
    when,
)
from shelfsync.functions.times import truncate_to_second
from shelfsync.operators.frames import with_columns, project
from shelfsync.plans.entities import Entity
from shelfsync.settings import Settings

HAS_UNRESOLVED_PARENT = "startswith(reason, 'unresolved')"
KIND_OF_REASON = first_matching_label(
    {
        "unchanged": "reason IS NULL",
        "echoes": "reason = 'echo'",
        "unresolved": HAS_UNRESOLVED_PARENT,
    },
    otherwise="rejects",
)

_MAPPING_DEFAULTS = {"item_no": "0", "cancelled": "false", "reason": null(TEXT)}


def resolve_parent_ids(rows: DataFrame, parent: Entity, ids: DataFrame) -> DataFrame:
    """Add the parent's id at the target for each row's parent key; null if it has none.

    If ``ids`` has ``since`` and ``until``, each id holds only for the extractions in that span.
    """
    span = [name for name in ("since", "until") if name in ids.columns]
    lookup = project(ids, *span, _parent="remote_id", **{parent.id_column: "target_id"})
    # As in ``look_up``: a parent may be hot, and a join on a snapshot's buckets is never split.
    match = f"{parent.key_column} = _parent AND xxhash64({parent.key_column}) = xxhash64(_parent)"
    if span:
        match += " AND coalesce(extract_id >= since, true) AND coalesce(extract_id < until, true)"
    return rows.join(lookup, F.expr(match), "left").drop("_parent", *span)


def build_candidates(
    entity: Entity,
    mapped: DataFrame,
    ids_of: Callable[[Entity], DataFrame],
    per_extraction: bool = False,
) -> DataFrame:
    """Link mapped records to their parents and check their required values.

    ``reason`` is null for a record that can be sent; otherwise it says why it cannot. Each key
    has at most one such record, or one ``per_extraction``.
    """
    given = mapped.columns
    rows = project(
        mapped, "*", **{k: v for k, v in _MAPPING_DEFAULTS.items() if k not in given}
    )
    for parent in entity.parents:
        rows = resolve_parent_ids(rows, parent, ids_of(parent))
    required = [name for name in entity.compared if name in entity.resource.required]
    faults = {
        **{
            f"missing_{name}": f"{name} IS NULL"
            for name in required
            if name != entity.sticky_time
        },
        **{f"unresolved_{p.noun}": f"{p.id_column} IS NULL" for p in entity.parents},
    }
    rows = with_columns(
        rows, reason=f"coalesce(reason, {first_matching_label(faults)})"
    )
    if "item_no" not in given:
        return rows
    # Rivals for a key are rows of one order, so this window never holds more than one document.
    rivals = (
        "PARTITION BY remote_id, extract_id"
        if per_extraction
        else "PARTITION BY remote_id"
    )
    is_repeat = f"row_number() OVER ({rivals} ORDER BY reason IS NOT NULL, src_seq, item_no) > 1"
    return with_columns(
        rows,
        reason=f"coalesce(reason, {first_matching_label({'repeated_key': is_repeat})})",
    )


def stored_columns(entity: Entity) -> list[str]:
    """What a comparison needs of a record's snapshot row."""
    owner = [entity.owner.id_column] if entity.owner else []
    return ["target_id", "created_in", *owner, *entity.compared]


def join_snapshot(entity: Entity, rows: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add each record's snapshot row as the struct ``stored``; null for an unknown key."""
    stored = struct(*stored_columns(entity))
    return rows.join(project(snapshot, "remote_id", stored=stored), "remote_id", "left")


def resolve_sticky_time(entity: Entity, given: str, settings: Settings) -> str:
    """The entity's sticky time: as given, else as stored, else the run time."""
    stored = truncate_to_second(f"stored.{entity.sticky_time}")
    return f"coalesce({given}, {stored}, {literal(settings.run_time)})"


def has_changed_sql(entity: Entity, before: str) -> str:
    """Whether any compared value differs from the one in the struct; null equals null."""
    return (
        "("
        + " OR ".join(f"NOT {name} <=> {before}.{name}" for name in entity.compared)
        + ")"
    )


def action_sql(entity: Entity, known: str, changed: str, old_owner: str) -> str:
    """What a record calls for, given whether the target holds it and how."""
    moved = f"{old_owner} != {entity.owner.id_column}" if entity.owner else "false"
    return f"""CASE
        WHEN reason IS NOT NULL THEN 'rejected'
        WHEN cancelled THEN if({known}, 'delete', 'ignored')
        WHEN NOT ({known}) THEN if({entity.creatable}, 'create', 'ignored')
        WHEN {moved} THEN 'recreate'
        WHEN {changed} THEN 'update'
        ELSE 'unchanged' END"""


def compare(entity: Entity, joined: DataFrame, settings: Settings) -> DataFrame:
    """Give each candidate with a ``stored`` row, or a null one, its ``action`` and ``target_id``.

    One that is marked to ``resend`` counts as changed.
    """
    if entity.sticky_time:
        time = entity.sticky_time
        joined = with_columns(
            joined, **{time: resolve_sticky_time(entity, time, settings)}
        )
    old_owner = f"stored.{entity.owner.id_column}" if entity.owner else "NULL"
    changed = has_changed_sql(entity, "stored") + " OR resend" * (
        "resend" in joined.columns
    )
    return project(
        joined,
        "*",
        action=action_sql(entity, "stored IS NOT NULL", changed, old_owner),
        target_id="stored.target_id",
        created_in="stored.created_in",
    )


def explode_operations(compared: DataFrame) -> DataFrame:
    """One row per delete, create or update (``op``), and one without an op for other records.

    ``kind`` names the folder of a plan in which the row belongs.
    """
    operations = """CASE
        WHEN action = 'recreate' THEN array('delete', 'create')
        WHEN action IN ('delete', 'create', 'update') THEN array(action) END"""
    rows = compared.selectExpr("*", f"explode_outer({operations}) AS op").drop(
        "action", "stored"
    )
    return project(rows, "*", kind=f"if(op IS NOT NULL, 'changes', {KIND_OF_REASON})")


def with_operations(compared: DataFrame) -> DataFrame:
    """As ``exploded``. Only updates and deletes have a ``target_id``."""
    return with_columns(
        explode_operations(compared),
        target_id=when("op != 'create'", "target_id"),
        created_in="if(op = 'create', extract_id, created_in)",
    )


def fingerprint(entity: Entity) -> str:
    """A signature of a record's key and compared values that no separator or null can confuse."""
    return f"sha2({json.write(struct('remote_id', *entity.compared))}, 256)"
