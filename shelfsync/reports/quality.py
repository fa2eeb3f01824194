"""Data quality reports on which records the sync rejects, skips or modifies, and why."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfsync.functions import json
from shelfsync.functions.casts import parse_as
from shelfsync.functions.numbers import parse_amount, truncate
from shelfsync.functions.sql import (
    array,
    case_by_key,
    first_matching_label,
    is_in,
    literal,
    struct,
    when,
)
from shelfsync.functions.text import (
    clean_name,
    is_valid_key,
    loose_flag,
    non_empty,
    normalize_nulls,
    strict_flag,
)
from shelfsync.functions.times import instant, format_timestamp
from shelfsync.operators.dedup import keep_first
from shelfsync.operators.frames import project, summarize, union_all
from shelfsync.plans.entities import (
    BUY_ORDER_LINES,
    BUY_ORDERS,
    ENTITIES,
    PRODUCTS,
    SUPPLIER_PRODUCTS,
    SUPPLIERS,
    Entity,
)
from shelfsync.plans.mappings import LINK_IS_ACTIVE, LINK_NAME
from shelfsync.plans.order_lines import IS_FREIGHT, ORDER_ITEM_SCHEMA
from shelfsync.plans.purchases import parse_purchase_orders
from shelfsync.plans.resources import validation_errors_sql
from shelfsync.plans.snapshots import filter_entity_rows
from shelfsync.settings import Settings
from shelfsync.sources import streams
from shelfsync.sources.staged import CURRENT_ROW_ORDERING, get_current_rows
from shelfsync.sources.streams import Stream
from shelfsync.sources.tables import SNAPSHOT_IDS, SNAPSHOT_VALUES

# Per stream: (rejection reason, expression that must be non-null for a record to be synced).
_REQUIRED_FIELD_CHECKS = {
    streams.PRODUCTS: ("missing_name", clean_name("product_name")),
    streams.AGREEMENTS: ("missing_name", clean_name("name")),
    streams.LINKS: ("missing_name", LINK_NAME),
    streams.CUSTOMER_ORDERS: ("bad_date", instant("order_date")),
    streams.PURCHASE_ORDERS: ("bad_date", instant("create_date")),
}


def apply_cleaning_rules(products: DataFrame) -> DataFrame:
    """Return the output of each cleaning rule for every product record."""
    rounded_cost = when("cost IS NOT NULL", parse_amount("cost"))
    return project(
        products,
        "src_seq",
        amount=rounded_cost,
        amount_or_zero=parse_amount("cost"),
        whole_amount=truncate(rounded_cost),
        loose_flag=loose_flag("enabled"),
        strict_flag=strict_flag("enabled"),
        created_text=format_timestamp(instant("create_date")),
        code=non_empty("manufacturer_product_number"),
    ).distinct()


def find_rejected_records(tables: Mapping[Stream, DataFrame]) -> DataFrame:
    """Return, in full, records with an invalid key and current rows without a valid name or date."""

    def validate_stream(stream: Stream, staged: DataFrame) -> DataFrame:
        missing_reason, required_expr = _REQUIRED_FIELD_CHECKS[stream]
        has_valid_key = is_valid_key(*stream.key)
        reason = first_matching_label(
            {
                "bad_key": f"NOT {has_valid_key}",
                missing_reason: f"{required_expr} IS NULL",
            }
        )
        return project(
            staged,
            f"{literal(stream.name)} AS stream_name",
            "src_seq",
            "extract_id",
            reason=reason,
            # Serialize the payload only for rejected rows to keep the shuffle small.
            record=when(f"{reason} IS NOT NULL", json.write(struct(*stream.fields))),
            key=when(
                has_valid_key, array(f"string({key_col})" for key_col in stream.key)
            ),
            keyless_seq=when(f"NOT {has_valid_key}", "src_seq"),
        )

    validated = union_all(
        validate_stream(stream, staged) for stream, staged in tables.items()
    )
    deduplicated = keep_first(
        validated, ["stream_name", "key", "keyless_seq"], CURRENT_ROW_ORDERING
    )
    return deduplicated.filter("reason IS NOT NULL").drop("key", "keyless_seq")


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Cast the seven entities' snapshot records and add target validation errors as ``problems``."""
    id_exprs = {name: name for name in SNAPSHOT_IDS}
    raw_exprs = {
        **id_exprs,
        **{name: normalize_nulls(name) for name in SNAPSHOT_VALUES},
    }
    typed_exprs = {
        **id_exprs,
        **{
            name: parse_as(raw_exprs[name], dtype)
            for name, dtype in SNAPSHOT_VALUES.items()
        },
    }

    def build_errors_expr(entity: Entity) -> str:
        fields = entity.compared + entity.parent_ids
        return validation_errors_sql(
            entity.resource, {name: raw_exprs[name] for name in fields}, typed_exprs
        )

    error_exprs = {entity.name: build_errors_expr(entity) for entity in ENTITIES}
    entity_rows = snapshots.filter(is_in("entity", error_exprs))
    return project(
        entity_rows,
        "entity",
        "remote_id",
        **typed_exprs,
        problems=case_by_key("entity", error_exprs),
    )


def _parent_refs_expr(entity: str, parent_keys: Mapping[Entity, str]) -> str:
    """Build a SQL array of a record's parent references from their key expressions."""
    return array(
        struct(
            entity=literal(entity),
            parent_entity=literal(parent.name),
            parent_key=f"string({key})",
        )
        for parent, key in parent_keys.items()
    )


def _get_link_parent_refs(links: DataFrame) -> DataFrame:
    parent_keys = {PRODUCTS: "product_number", SUPPLIERS: "supplier_agreement_number"}
    active_links = get_current_rows(streams.LINKS, links).filter(LINK_IS_ACTIVE)
    return active_links.selectExpr(
        "src_seq", f"inline({_parent_refs_expr(SUPPLIER_PRODUCTS.name, parent_keys)})"
    )


def _get_sales_parent_refs(customer_orders: DataFrame) -> DataFrame:
    item_schema = {name: ORDER_ITEM_SCHEMA[name] for name in ("supply_mode", "product")}
    items = get_current_rows(streams.CUSTOMER_ORDERS, customer_orders).selectExpr(
        "src_seq", f"explode({json.items('order_rows', item_schema)}) AS item"
    )
    line_refs = _parent_refs_expr(
        "sellOrderLines", {PRODUCTS: "item.product.product_number"}
    )
    return items.filter(f"NOT {IS_FREIGHT}").selectExpr(
        "src_seq", f"inline({line_refs})"
    )


def _get_purchase_parent_refs(
    purchase_orders: DataFrame, settings: Settings
) -> DataFrame:
    current_orders = get_current_rows(streams.PURCHASE_ORDERS, purchase_orders)
    purchases = parse_purchase_orders(
        current_orders, settings, ["product_number"]
    ).filter("echo_in IS NULL")
    order_refs = _parent_refs_expr(
        BUY_ORDERS.name, {SUPPLIERS: "supplier_agreement_number"}
    )
    line_keys = {BUY_ORDERS: "purchase_number", PRODUCTS: "item.product_number"}
    line_refs = f"flatten(transform(items, item -> {_parent_refs_expr(BUY_ORDER_LINES.name, line_keys)}))"
    parent_refs = f"if(cancelled, {order_refs}, concat({order_refs}, {line_refs}))"
    return purchases.selectExpr("src_seq", f"inline({parent_refs})")


def find_missing_parents(
    links: DataFrame,
    customer_orders: DataFrame,
    purchase_orders: DataFrame,
    snapshots: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return parents that current rows reference but snapshots lack, with blocked record counts."""
    parent_refs = union_all(
        [
            _get_link_parent_refs(links),
            _get_sales_parent_refs(customer_orders),
            _get_purchase_parent_refs(purchase_orders, settings),
        ]
    )
    join_keys = ["parent_entity", "parent_key"]
    counts = summarize(
        parent_refs.filter(is_valid_key("parent_key")),
        "entity",
        *join_keys,
        blocked="count(*)",
        first_src_seq="min(src_seq)",
    )
    existing_parents = project(
        snapshots, parent_entity="entity", parent_key="remote_id"
    )
    return counts.join(existing_parents, join_keys, "left_anti").select(counts.columns)


def find_echoed_orders(
    purchase_orders: DataFrame, snapshots: DataFrame, settings: Settings
) -> DataFrame:
    """Return current purchase orders that originated in the target, flagging any synced back to it."""
    current_orders = get_current_rows(streams.PURCHASE_ORDERS, purchase_orders)
    echoed_orders = parse_purchase_orders(
        current_orders, settings, ["position"]
    ).filter("echo_in IS NOT NULL")
    sent_orders = project(
        filter_entity_rows(BUY_ORDERS, snapshots),
        "target_id",
        purchase_number="remote_id",
    )
    return project(
        echoed_orders.join(sent_orders, "purchase_number", "left"),
        "purchase_number",
        matched_in="echo_in",
        item_count="size(items)",
        already_sent="target_id IS NOT NULL",
    )


def summarize_update_causes(entity: Entity, diff: DataFrame) -> DataFrame:
    """Count the planned updates that change each compared field of the entity, by kind of change."""
    change_conditions = {
        name: f"NOT {name} <=> stored.{name}" for name in entity.compared
    }
    is_single_change = (
        " + ".join(f"int({is_changed})" for is_changed in change_conditions.values())
        + " = 1"
    )
    field_stats = array(
        struct(
            entity=literal(entity.name),
            field=literal(name),
            updates=f"count_if({is_changed})",
            sole_cause=f"count_if({is_changed} AND {is_single_change})",
            filled=f"count_if({is_changed} AND stored.{name} IS NULL)",
            cleared=f"count_if({is_changed} AND {name} IS NULL)",
        )
        for name, is_changed in change_conditions.items()
    )
    totals = summarize(diff.filter("action = 'update'"), fields=field_stats)
    return totals.selectExpr("inline(fields)")
