"""Write the planner's buy orders back to the source system as purchase orders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfsync.functions import json
from shelfsync.functions.casts import convert
from shelfsync.functions.sql import (
    NUMBER,
    TEXT,
    TIMESTAMP,
    first_matching_label,
    literal,
    null,
    struct,
    when,
)
from shelfsync.functions.times import utc_midnight, format_timestamp
from shelfsync.operators.dedup import keep_first
from shelfsync.operators.frames import project, summarize
from shelfsync.operators.lookup import join_lookup
from shelfsync.plans.entities import PRODUCTS, SUPPLIERS, Entity
from shelfsync.settings import Settings
from shelfsync.sources.staged import CURRENT_ROW_ORDERING, get_current_rows
from shelfsync.sources.streams import PURCHASE_ORDERS

_POSITION_STEP = 10
_PURCHASE_UNIT_FIELDS = {
    "product_number": TEXT,
    "purchase_data_purchase_unit": {"quantity": NUMBER, "unit": TEXT},
    "purchase_data_product_unit": {"quantity": NUMBER, "unit": TEXT, "currency": TEXT},
}


def _find_unexported_orders(
    buy_orders: DataFrame, purchase_orders: DataFrame, echo_marker: str
) -> DataFrame:
    """Return open buy orders that match no purchase order by number or by echo marker and ID."""
    reference_text = "lower(concat_ws(' | ', external_order_number, reference))"
    id_pattern = literal(rf"\Q{echo_marker.lower()}\E\W?(\d+)")
    exported_ids = project(
        purchase_orders,
        id=f"explode(regexp_extract_all({reference_text}, {id_pattern}))",
    )
    return (
        buy_orders.filter("completed IS NULL")
        .join(
            project(purchase_orders, remote_id="purchase_number").distinct(),
            "remote_id",
            "anti",
        )
        .join(
            project(exported_ids, target_id="try_cast(id AS bigint)").distinct(),
            "target_id",
            "anti",
        )
    )


def _get_latest_purchase_units(purchases: DataFrame) -> DataFrame:
    """Return the most recently used purchase units per supplier agreement and product."""
    items = purchases.selectExpr(
        "*",
        f"posexplode({json.items('purchase_rows', _PURCHASE_UNIT_FIELDS)}) AS (item_no, item)",
    )
    purchase_unit = "item.purchase_data_purchase_unit"
    product_unit = "item.purchase_data_product_unit"
    packs = project(
        items.filter(f"{purchase_unit}.quantity > 0 AND {product_unit}.quantity > 0"),
        "supplier_key",
        "extract_id",
        "src_seq",
        "item_no",
        product_key="item.product_number",
        pack=struct(
            size=f"try_cast({product_unit}.quantity / {purchase_unit}.quantity AS {NUMBER})",
            purchase_unit=f"{purchase_unit}.unit",
            product_unit=f"{product_unit}.unit",
            currency=f"{product_unit}.currency",
        ),
    )
    key_columns = ["supplier_key", "product_key"]
    return keep_first(packs, key_columns, f"{CURRENT_ROW_ORDERING}, item_no").select(
        *key_columns, "pack"
    )


def _format_optional_timestamp(df: DataFrame, column: str) -> str:
    """Format a date, timestamp or string column for the source API, or return NULL if absent."""
    sql_type = dict(df.dtypes).get(column)
    if sql_type is None:
        return null(TEXT)
    return format_timestamp(
        utc_midnight(column)
        if sql_type == "date"
        else convert(column, sql_type, TIMESTAMP)
    )


def _aggregate_order_rows(
    orders: DataFrame,
    lines: DataFrame,
    get_snapshot: Callable[[Entity], DataFrame],
    purchases: DataFrame,
) -> DataFrame:
    products = project(
        get_snapshot(PRODUCTS), product_id="target_id", product_key="remote_id"
    )
    lines = (
        lines.filter("NOT quantity <=> 0")
        .join(orders.select("buy_order_id", "supplier_key"), "buy_order_id")
        .join(products, "product_id", "left")
    )
    product_quantity = f"try_cast(quantity * coalesce(pack.size, 1) AS {NUMBER})"
    row_expr = struct(
        line_id="target_id",
        productNumber="product_key",
        purchaseDataPurchaseUnit=struct("quantity", unit="pack.purchase_unit"),
        purchaseDataProductUnit=struct(
            quantity=product_quantity,
            unit="pack.product_unit",
            unitPrice=f"bround(try_divide(subtotal_value, {product_quantity}), 6)",
            currency="pack.currency",
        ),
        expectedDeliveryDate=_format_optional_timestamp(
            lines, "expected_delivery_date"
        ),
    )
    return summarize(
        join_lookup(
            lines,
            _get_latest_purchase_units(purchases),
            ["supplier_key", "product_key"],
        ),
        "buy_order_id",
        rows=f"sort_array(collect_list({row_expr}))",
        unknown_products="count_if(product_key IS NULL)",
        bad_quantities="count_if(quantity IS NULL OR quantity < 0)",
    )


def _request_body_expr(echo_marker: str) -> str:
    """Build the expression for an order's JSON request body, with row positions in steps of ten."""
    supplier = struct(
        supplierNumber="supplier_number",
        supplierAgreementNumber="supplier_agreement_number",
    )
    notes = literal(f"Created by {echo_marker}")
    header_fields = ("warehouse", "reference", "requestedDeliveryDate")
    header = struct(*header_fields, supplier=supplier, notes=notes)
    unit_fields = ("purchaseDataPurchaseUnit", "purchaseDataProductUnit")
    row_fields = ("productNumber", *unit_fields, "expectedDeliveryDate")
    row_expr = struct(
        position=f"(no + 1) * {_POSITION_STEP}",
        **{field: f"line.{field}" for field in row_fields},
    )
    return json.write(
        struct(header=header, rows=f"transform(rows, (line, no) -> {row_expr})")
    )


def build_purchase_requests(
    buy_orders: DataFrame,
    lines: DataFrame,
    get_snapshot: Callable[[Entity], DataFrame],
    purchase_orders: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build a purchase order creation request for each open buy order missing from the source.

    The reference combines the echo marker and the buy order ID. This prevents the sync from
    sending the order back to the planner, and this job from creating duplicates. Supplier number,
    warehouse and pack sizes come from the supplier agreement's latest purchases. An order that
    cannot be exported in full gets a ``problem`` instead of a payload.
    """
    current_rows = get_current_rows(PURCHASE_ORDERS, purchase_orders)
    purchases = project(
        current_rows, "*", supplier_key="string(supplier_agreement_number)"
    )
    supplier_defaults = keep_first(
        purchases.filter("supplier_number != ''"),
        ["supplier_key"],
        CURRENT_ROW_ORDERING,
    )
    suppliers = project(
        get_snapshot(SUPPLIERS), supplier_id="target_id", supplier_key="remote_id"
    )
    orders = (
        _find_unexported_orders(buy_orders, purchase_orders, settings.echo_marker)
        .withColumnRenamed("target_id", "buy_order_id")
        .join(suppliers, "supplier_id", "left")
    )
    supplier_defaults = supplier_defaults.select(
        "supplier_key", "supplier_number", "warehouse"
    )
    enriched_orders = join_lookup(orders, supplier_defaults, ["supplier_key"])
    problem_conditions = {
        "unresolved_supplier": "supplier_key IS NULL",
        "no_lines": "rows IS NULL",
        "unresolved_product": "unknown_products > 0",
        "bad_quantity": "bad_quantities > 0",
    }
    request_data = project(
        enriched_orders.join(
            _aggregate_order_rows(orders, lines, get_snapshot, purchases),
            "buy_order_id",
            "left",
        ),
        "buy_order_id",
        "supplier_number",
        "rows",
        supplier_agreement_number="try_cast(supplier_key AS bigint)",
        warehouse=f"coalesce(warehouse, {literal(next(iter(settings.warehouses), None))})",
        reference=f"concat({literal(settings.echo_marker)}, '-', string(buy_order_id))",
        requestedDeliveryDate=_format_optional_timestamp(
            buy_orders, "requested_delivery_date"
        ),
        line_count="coalesce(array_size(rows), 0)",
        problem=first_matching_label(problem_conditions),
    )
    return project(
        request_data,
        "*",
        http_method="'POST'",
        uri="'/PurchaseOrders'",
        payload=when("problem IS NULL", _request_body_expr(settings.echo_marker)),
    ).drop("rows", "requestedDeliveryDate")
