"""Integrity checks across snapshots, and between snapshots and the target system."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfsync.extract.replies import IS_VALID_RESPONSE, explode_records
from shelfsync.functions import json
from shelfsync.functions.numbers import or_zero, total
from shelfsync.functions.sql import (
    INTEGER,
    NUMBER_SUM,
    TEXT,
    case_by_key,
    first_matching_label,
    literal,
    when,
)
from shelfsync.operators.dedup import keep_first
from shelfsync.operators.frames import with_columns, project, summarize, union_all
from shelfsync.operators.lookup import join_lookup
from shelfsync.plans.changes import union_by_entity
from shelfsync.plans.entities import (
    BUY_ORDER_LINES,
    BUY_ORDERS,
    ENTITIES,
    RECEIPT_LINES,
    Entity,
)
from shelfsync.plans.snapshots import filter_entity_rows, parse_stored_value


def latest_target_records(responses: DataFrame) -> DataFrame:
    """Return the latest ``remote_id`` for each ``target_id`` in the target's GET responses."""
    pages = project(
        responses.filter(f"http_method = 'GET' AND {IS_VALID_RESPONSE}"),
        "entity",
        "reply_seq",
        doc=json.to_document("body"),
    )
    resource_schema = {"id": TEXT, "attributes": {"remoteIdMap": TEXT}}
    records = project(
        explode_records(
            pages, json.parse_objects("doc", resource_schema, under="data")
        ),
        "entity",
        "reply_seq",
        "item_no",
        target_id=json.cast_value("record.id", INTEGER),
        first_key=f"get({json.object_entries('record.attributes.remoteIdMap')}, 0).value",
    ).filter("target_id IS NOT NULL")
    latest = keep_first(
        records, ["entity", "target_id"], "reply_seq DESC, item_no DESC"
    )
    return project(latest, "entity", "target_id", remote_id=json.text("first_key"))


def with_target_id_counts(target_records: DataFrame) -> DataFrame:
    """Add ``holders``, the number of target IDs that share the row's entity and ``remote_id``."""
    join_keys = ["entity", "remote_id"]
    duplicate_counts = summarize(target_records, *join_keys, holders="count(*)").filter(
        "holders > 1"
    )
    return project(
        join_lookup(target_records, duplicate_counts, join_keys),
        *target_records.columns,
        holders=when("remote_id IS NOT NULL", "coalesce(holders, 1)"),
    )


def find_target_mismatches(
    snapshots: DataFrame, target_records: DataFrame
) -> DataFrame:
    """Return keys that do not appear in the target exactly once with the snapshot's ID."""
    join_keys = ["entity", "remote_id"]
    stored_ids = project(snapshots, *join_keys, stored_id="target_id")
    key_stats = summarize(
        join_lookup(
            target_records.filter("remote_id IS NOT NULL"), stored_ids, join_keys
        ).unionByName(stored_ids, True),
        *join_keys,
        stored_id="max(stored_id)",
        held="count(target_id)",
        matches="count_if(target_id = stored_id)",
        stray_id="min(target_id) FILTER (WHERE NOT target_id <=> stored_id)",
    )
    mismatch_conditions = {
        "missing_in_target": "held = 0",
        "missing_in_snapshot": "stored_id IS NULL",
        "wrong_id": "matches = 0",
        "duplicated": "held > 1",
    }
    classified = key_stats.selectExpr(
        *join_keys,
        f"{first_matching_label(mismatch_conditions)} AS finding",
        "stored_id",
        "held",
        "stray_id",
    )
    return classified.filter("finding IS NOT NULL")


def plan_repairs(snapshots: DataFrame, target_records: DataFrame) -> DataFrame:
    """Assign an ``action`` to each repairable mismatch, for entities present in ``target_records``."""
    target_entities = target_records.select("entity").distinct()
    mismatches = join_lookup(
        find_target_mismatches(snapshots, target_records),
        target_entities,
        ["entity"],
        "left_semi",
    )
    actions = {
        "missing_in_target": "removed",
        "missing_in_snapshot": "adopted",
        "wrong_id": "renumbered",
    }
    action_expr = case_by_key(
        "finding", {finding: literal(name) for finding, name in actions.items()}
    )
    repairs = project(
        mismatches, "entity", "remote_id", "stored_id", "stray_id", action=action_expr
    )
    return repairs.filter("action IS NOT NULL")


def apply_repairs(snapshots: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply ``plan_repairs`` output to string-typed snapshots, adding ``action`` and ``is_changed``."""
    repaired = with_columns(
        snapshots.join(repairs.drop("stored_id"), ["entity", "remote_id"], "full"),
        target_id="coalesce(stray_id, target_id)",
        is_changed="action IS NOT NULL",
        action="coalesce(action, 'kept')",
    ).drop("stray_id")
    renumbered = repairs.filter("action = 'renumbered'")
    for parent in dict.fromkeys(
        parent for entity in ENTITIES for parent in entity.parents
    ):
        foreign_key = parent.id_column
        id_mapping = summarize(
            filter_entity_rows(parent, renumbered),
            "stored_id",
            moved_to="min(stray_id)",
        )
        repaired = with_columns(
            join_lookup(
                repaired,
                id_mapping.withColumnRenamed("stored_id", foreign_key),
                [foreign_key],
            ),
            is_changed="is_changed OR moved_to IS NOT NULL",
            **{foreign_key: f"coalesce(moved_to, {foreign_key})"},
        ).drop("moved_to")
    return repaired


def surplus_ids(snapshots: DataFrame, target_records: DataFrame) -> DataFrame:
    """Return target records whose ID differs from the snapshot's ID (``kept_id``) for that key."""
    stored_ids = project(snapshots, "entity", "remote_id", kept_id="target_id")
    return target_records.join(stored_ids, ["entity", "remote_id"]).filter(
        "target_id != kept_id"
    )


def find_orphans(snapshots: DataFrame) -> DataFrame:
    """Return foreign key references that are null or match no record of the parent entity."""
    stack_args = ", ".join(
        f"{literal(child.name)}, {literal(parent.name)}, {parent.id_column}"
        for child in ENTITIES
        for parent in child.parents
    )
    foreign_key_count = sum(len(child.parents) for child in ENTITIES)
    parent_refs = snapshots.selectExpr(
        "*",
        f"stack({foreign_key_count}, {stack_args}) AS (child_entity, parent_entity, parent_id)",
    ).filter("entity = child_entity")
    parents = project(snapshots, parent_entity="entity", parent_id="target_id")
    orphans = parent_refs.join(parents, ["parent_entity", "parent_id"], "left_anti")
    return orphans.select(
        "entity", "remote_id", "parent_entity", "target_id", "parent_id"
    )


def with_parent_keys(
    entity: Entity, get_snapshot: Callable[[Entity], DataFrame]
) -> DataFrame:
    """Return an entity's snapshot records with their parent IDs resolved to source keys."""
    records = get_snapshot(entity)
    for parent in entity.parents:
        key_aliases = {parent.id_column: "target_id", parent.key_column: "remote_id"}
        records = records.join(
            project(get_snapshot(parent), **key_aliases), parent.id_column, "left"
        )
    parent_keys = (parent.key_column for parent in entity.parents)
    return union_by_entity({entity: records}, "remote_id", "target_id", *parent_keys)


def cascade_deletes(
    buy_orders: DataFrame, get_snapshot: Callable[[Entity], DataFrame]
) -> DataFrame:
    """Return the buy orders to delete, along with their dependent snapshot lines and receipts.

    ``buy_orders`` must contain ``remote_id``, ``target_id`` and ``cause``.
    """
    deletes = project(
        buy_orders, "remote_id", "target_id", "cause", purchase_number="remote_id"
    )
    deletes_by_entity = {BUY_ORDERS: deletes}
    for child in (BUY_ORDER_LINES, RECEIPT_LINES):
        foreign_key = child.owner.id_column
        owners = project(
            deletes, "purchase_number", "cause", **{foreign_key: "target_id"}
        ).distinct()
        deletes = deletes_by_entity[child] = get_snapshot(child).join(
            owners, foreign_key
        )
    return union_all(
        df.selectExpr(
            "purchase_number",
            f"{literal(entity.name)} AS entity",
            "remote_id",
            "target_id",
            f"{depth} AS depth",
            "cause",
        )
        for depth, (entity, df) in enumerate(deletes_by_entity.items())
    )


def find_unbalanced_buy_orders(snapshots: DataFrame) -> DataFrame:
    """Return stored buy orders whose lines don't sum to the total, or with an over-received line."""
    quantity = or_zero(parse_stored_value("quantity"))
    receipts = summarize(
        filter_entity_rows(RECEIPT_LINES, snapshots),
        "buy_order_line_id",
        got=total(quantity),
    )
    lines = project(
        filter_entity_rows(BUY_ORDER_LINES, snapshots),
        "buy_order_id",
        buy_order_line_id="target_id",
        asked=quantity,
        value=parse_stored_value("subtotal_value"),
    )
    aggregations = {
        "line_count": "count(*)",
        "lines_value": total("value"),
        "ordered": total("asked"),
        "received": total("got"),
        "over_received": f"count_if({or_zero('got')} > asked)",
    }
    line_totals = summarize(
        join_lookup(lines, receipts, ["buy_order_line_id"]),
        "buy_order_id",
        **aggregations,
    )
    orders = project(
        filter_entity_rows(BUY_ORDERS, snapshots),
        "remote_id",
        buy_order_id="target_id",
        total_value=or_zero(parse_stored_value("total_value")),
    )
    orders_with_totals = project(
        join_lookup(orders, line_totals, ["buy_order_id"]),
        "remote_id",
        "total_value",
        **{name: or_zero(name) for name in aggregations},
    )
    return orders_with_totals.selectExpr(
        "remote_id",
        "total_value",
        "line_count",
        "lines_value",
        f"CAST(total_value - lines_value AS {NUMBER_SUM}) AS gap",
        "ordered",
        "received",
        "over_received",
    ).filter("gap != 0 OR over_received > 0")
