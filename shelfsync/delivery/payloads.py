"""Serialize records to the JSON attributes that the target expects."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsync.functions import json
from shelfsync.functions.sql import TIMESTAMP, camel_case, literal, struct, when
from shelfsync.functions.text import composite_key
from shelfsync.functions.times import format_timestamp
from shelfsync.operators.frames import project, summarize, union_all
from shelfsync.plans import order_lines, resources
from shelfsync.plans.resources import LINE_LIST, Resource, validate_records
from shelfsync.settings import Settings

ATTRIBUTE_NAMES = "array_join(sort_array(json_object_keys(attributes)), ',')"
_LINE_FIELDS = ("quantity", "subtotal_value", "product_id")


def _attribute_expr(name: str, sql_type: str) -> str:
    if sql_type == LINE_LIST:
        line = struct(**{camel_case(field): f"line.{field}" for field in _LINE_FIELDS})
        return f"transform({name}, line -> {line})"
    return format_timestamp(name) if sql_type == TIMESTAMP else name


def with_attributes(df: DataFrame, resource: Resource, settings: Settings) -> DataFrame:
    """Add ``attributes`` (non-null resource fields as JSON) and ``problems`` (validation errors)."""
    validated = validate_records(df, resource)
    columns = validated.columns
    attribute_exprs = {
        camel_case(name): _attribute_expr(name, sql_type)
        for name, sql_type in resource.fields.items()
        if name in columns
    }
    is_create = "op = 'create'" if "op" in columns else "true"
    for name, default in resource.create_defaults.items():
        attribute_exprs.setdefault(camel_case(name), when(is_create, literal(default)))
    if resource.stamped:
        attribute_exprs["remoteDataSyncedToDate"] = format_timestamp(
            literal(settings.run_time)
        )
    return project(validated, "*", attributes=json.write(struct(**attribute_exprs)))


def payloads(
    df: DataFrame,
    entity: str,
    resource: Resource,
    settings: Settings,
    *extra_columns: str,
) -> DataFrame:
    """Build one payload per row, labeled with the target's name for the entity."""
    serialized = with_attributes(df, resource, settings)
    return serialized.selectExpr(
        f"{literal(entity)} AS entity",
        "remote_id",
        *extra_columns,
        "attributes",
        "problems",
    )


def split_sell_orders(
    orders: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Build separate payloads for each sell order header and each of its lines."""
    headers = project(orders, "*", sell_order_id="remote_id")
    lines = order_lines.lines(orders, products)
    return union_all(
        [
            payloads(
                headers, "sellOrders", resources.SELL_ORDER, settings, "sell_order_id"
            ),
            payloads(
                lines,
                "sellOrderLines",
                resources.SELL_ORDER_LINE,
                settings,
                "sell_order_id",
            ),
        ]
    )


def compositions(
    parts: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Build one payload per assembled product and part.

    ``parts`` is a bill of materials with ``composed_product``, ``part_product`` and ``quantity``;
    quantities of duplicate parts are summed. Products missing from the target and non-integer
    quantities are reported in the payload's ``problems``.
    """
    key_columns = ("composed_product", "part_product")
    valid_parts = parts.filter("NOT composed_product <=> part_product")
    df = project(
        summarize(valid_parts, *key_columns, part_quantity="sum(quantity)"),
        "*",
        remote_id=composite_key("_", *key_columns),
    )
    for join_key in key_columns:
        id_lookup = project(
            products, **{join_key: "remote_id", f"{join_key}_id": "target_id"}
        )
        df = df.join(id_lookup, join_key, "left")
    resource = resources.PRODUCT_COMPOSITION
    return payloads(df, "productCompositions", resource, settings, *resource.required)
