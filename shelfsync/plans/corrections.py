"""Reconcile a snapshot when a row arrives late, after newer rows for its key were synced.

The key's full history is replayed from the start of the sync. Sent changes cannot be rolled back,
so the replayed state is compared with the snapshot and only the difference is sent to the target.
Records keep their ids wherever the target allows it, because other records may reference them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from shelfsync.functions.sql import TEXT, null
from shelfsync.operators.frames import with_columns, project, summarize
from shelfsync.operators.lookup import join_lookup
from shelfsync.operators.merge import delete_keys, upsert
from shelfsync.operators.ordering import assign_unused_ids
from shelfsync.plans import diff, history
from shelfsync.plans.entities import Entity


def replayed_state(baseline: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply replayed changes to the baseline. ``extract_id`` is from each record's last change."""
    remaining = delete_keys(baseline, changes.filter("op = 'delete'"), ["remote_id"])
    existing = remaining.withColumnRenamed("changed_in", "extract_id")
    return upsert(existing, history.surviving_rows(changes), ["remote_id"]).drop(
        "op", "kind"
    )


def plan_corrections(
    entity: Entity,
    keys: DataFrame,
    replayed: DataFrame,
    snapshot: DataFrame,
    max_id: int,
    owner_corrections: DataFrame | None = None,
) -> DataFrame:
    """Build the plan that brings the snapshot records for ``keys`` to their ``replayed`` state.

    A record missing from the replay is deleted. A record that needs no request still gets a row,
    with a null ``op``. Creates get ids above ``max_id``. If the entity's owner was also replayed,
    pass its plan as ``owner_corrections`` to remap records to their owner's final id.
    """
    desired_state = replayed.withColumnRenamed("target_id", "replayed_id")
    df = with_columns(
        keys.join(desired_state, "remote_id", "left"),
        cancelled="replayed_id IS NULL",
        reason=null(TEXT),
    )
    df = diff.join_snapshot(
        entity, assign_unused_ids(df, ["remote_id"], "new_id", max_id), snapshot
    )
    owner_column = entity.owner.id_column if entity.owner else None
    if owner_corrections is not None:
        owner_ids = project(
            retained_records(owner_corrections),
            "target_id",
            **{owner_column: "replayed_id"},
        )
        df = join_lookup(
            df,
            summarize(owner_ids, owner_column, owner_id="min(target_id)"),
            [owner_column],
        )
        # If the owner no longer exists, keep the owner id that the record was sent with.
        df = with_columns(
            df,
            **{
                owner_column: f"coalesce(owner_id, stored.{owner_column}, {owner_column})"
            },
        )
    action = diff.action_sql(
        replace(entity, creatable="true"),
        known="stored IS NOT NULL",
        changed=diff.has_changed_sql(entity, "stored"),
        old_owner=f"stored.{owner_column}" if owner_column else "NULL",
    )
    compared = project(df, "*", action=action, target_id="stored.target_id")
    plan = with_columns(
        diff.explode_operations(compared),
        target_id="if(op = 'create', new_id, target_id)",
    )
    return plan.drop("new_id", "owner_id")


def retained_records(corrections: DataFrame) -> DataFrame:
    """Return the rows of a correction plan that remain in the snapshot after it is applied."""
    return corrections.filter("NOT cancelled AND NOT op <=> 'delete'")
