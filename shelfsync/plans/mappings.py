"""Source-to-target mappings for each entity.

Each mapping returns the lineage columns (``extract_id``, ``src_seq``), ``remote_id``, the mapped
values and the parents' source keys. Where applicable, it adds ``item_no``, ``cancelled`` and a
``reason`` for excluding the row from the sync.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsync.functions import json
from shelfsync.functions.numbers import (
    parse_amount,
    round_to_cents,
    lead_time_days,
    line_value,
    lines_total,
    net_price,
    or_zero,
    truncate,
    within_limit_or_zero,
)
from shelfsync.functions.sql import (
    NUMBER,
    TEXT,
    first_matching_label,
    literal,
    is_in_null_safe,
    when,
)
from shelfsync.functions.text import (
    clean_code,
    clean_name,
    composite_key,
    in_warehouses,
    is_valid_key,
    loose_flag,
    non_blank,
    trim_whitespace,
)
from shelfsync.functions.times import instant, truncate_to_second
from shelfsync.operators.frames import project
from shelfsync.plans.purchases import COMPLETED
from shelfsync.settings import Settings

ORIGIN_COLUMNS = ("extract_id", "src_seq")

# The target's length limits for barcodes and other codes.
_MAX_EAN_LENGTH = 50
_MAX_CODE_LENGTH = 100

# Source statuses that mark a customer order as fulfilled.
_FULFILLED_STATUSES = ("Delivered", "Invoiced", "Completed", "FullyDelivered")

_ECHO = {"echo": "echo_in IS NOT NULL"}

AGREEMENT_LEAD_DAYS = lead_time_days(
    "manufacturing_lead_time", "transport_lead_time", "customs_lead_time"
)
LINK_KEY = composite_key("_", "product_number", "supplier_agreement_number")
LINK_NAME = clean_name(
    f"coalesce({non_blank('supplier_product_name')}, supplier_agreement_name)"
)
LINK_IS_ACTIVE = f"NOT {loose_flag('inactive', ['true'])}"


def line_key(order_key: str) -> str:
    """Build SQL for the composite key of an order ``item``. A missing position defaults to 0."""
    return composite_key("-", order_key, or_zero("item.position"))


def listed_stock(warehouses: Sequence[str]) -> str:
    """Build SQL to sum whole units of stock across warehouses. Only the total is clamped at 0."""
    entries = json.items(
        "warehouse_stock", {"warehouse": TEXT, "available_balance": NUMBER}
    )
    units = when(
        in_warehouses("entry.warehouse", warehouses),
        truncate("entry.available_balance"),
    )
    return f"greatest(aggregate({entries}, 0L, (stock, entry) -> stock + {or_zero(units)}), 0)"


def products(rows: DataFrame, settings: Settings) -> DataFrame:
    """Map products, using cost as the price and summing stock over the configured warehouses."""
    created_at = truncate_to_second(instant("create_date"))
    return project(
        rows,
        *ORIGIN_COLUMNS,
        remote_id="product_number",
        name=clean_name("product_name"),
        ean_code=clean_code("gtin_number_list", _MAX_EAN_LENGTH),
        article_code=clean_code("manufacturer_product_number", _MAX_CODE_LENGTH),
        price=f"greatest({parse_amount('cost')}, 0)",
        status=f"if({loose_flag('enabled')}, 'enabled', 'disabled')",
        stock_level=within_limit_or_zero(listed_stock(settings.warehouses)),
        unlimited_stock="false",
        created_at_remote=created_at,
        updated_at=created_at,
    )


def suppliers(agreements: DataFrame, settings: Settings) -> DataFrame:
    """Map agreements to suppliers. The target has one supplier per agreement, not per company."""
    return project(
        agreements,
        *ORIGIN_COLUMNS,
        remote_id="string(supplier_agreement_number)",
        name=clean_name("name"),
        delivery_time=AGREEMENT_LEAD_DAYS,
        updated_at=literal(settings.run_time),
    )


def supplier_products(links: DataFrame, settings: Settings) -> DataFrame:
    """Map active supplier links, priced net of VAT. Lead time falls back to the agreement's."""
    agreement_lead_days = lead_time_days(
        "supplier_agreement_production_leadtime_hours",
        "supplier_agreement_transport_leadtime_hours",
    )
    return project(
        links.filter(LINK_IS_ACTIVE),
        *ORIGIN_COLUMNS,
        remote_id=LINK_KEY,
        product_key="product_number",
        supplier_key="string(supplier_agreement_number)",
        name=LINK_NAME,
        sku_code=clean_code("supplier_product_number", _MAX_CODE_LENGTH),
        price=f"greatest({within_limit_or_zero(net_price('price', 'vat_percent'))}, 0)",
        delivery_time=f"coalesce({lead_time_days('manufacturing_lead_time_hour')}, {agreement_lead_days})",
        updated_at=literal(settings.run_time),
    )


def sell_orders(orders: DataFrame, settings: Settings) -> DataFrame:
    """Map customer orders using the source total. Cancellations require a change timestamp."""
    changed_at = truncate_to_second(instant("change_date"))
    status = trim_whitespace("order_status")
    return project(
        orders,
        *ORIGIN_COLUMNS,
        *(name for name in ("order_rows", "resend") if name in orders.columns),
        remote_id="order_number",
        placed=truncate_to_second(instant("order_date")),
        total_value=parse_amount("total_price"),
        completed=when(is_in_null_safe(status, _FULFILLED_STATUSES), changed_at),
        updated_at=changed_at,
        cancelled=f"{status} <=> 'Cancelled' AND {changed_at} IS NOT NULL",
    )


def buy_orders(purchases: DataFrame, settings: Settings) -> DataFrame:
    """Map purchase orders. The total includes all items, even those not synced as lines."""
    return project(
        purchases,
        *ORIGIN_COLUMNS,
        "placed",
        "cancelled",
        remote_id="purchase_number",
        supplier_key="string(supplier_agreement_number)",
        total_value=within_limit_or_zero(
            lines_total("items.purchase_data_product_unit")
        ),
        completed=COMPLETED,
        updated_at="placed",
        reason=first_matching_label(_ECHO),
    )


def _active_items(purchases: DataFrame) -> DataFrame:
    active_orders = purchases.filter("NOT cancelled")
    exploded = active_orders.selectExpr(
        "*", "posexplode_outer(items) AS (item_no, item)"
    )
    return exploded.filter("item_no IS NOT NULL")


def buy_order_lines(purchases: DataFrame, settings: Settings) -> DataFrame:
    """Map purchase items. Quantities use purchase units (e.g. boxes); subtotals use product units."""
    return project(
        _active_items(purchases),
        *ORIGIN_COLUMNS,
        "item_no",
        remote_id=line_key("purchase_number"),
        buy_order_key="purchase_number",
        product_key="item.product_number",
        quantity=within_limit_or_zero(
            truncate("item.purchase_data_purchase_unit.quantity")
        ),
        subtotal_value=within_limit_or_zero(
            round_to_cents(line_value("item.purchase_data_product_unit"))
        ),
        updated_at=truncate_to_second(
            "coalesce(item.expected_delivery_date, item.status_change_date)"
        ),
        reason=first_matching_label(
            _ECHO | {"missing_product": f"NOT {is_valid_key('item.product_number')}"}
        ),
    )


def receipt_lines(purchases: DataFrame, settings: Settings) -> DataFrame:
    """Map received orders to receipts, one per line with at least one whole unit received."""
    quantity = within_limit_or_zero(
        truncate("item.purchase_data_purchase_unit.received_quantity")
    )
    items = _active_items(purchases.filter("received"))
    return project(
        items.filter(f"{is_valid_key('item.product_number')} AND {quantity} > 0"),
        *ORIGIN_COLUMNS,
        "item_no",
        remote_id=f"concat('RL-', {line_key('purchase_number')})",
        buy_order_line_key=line_key("purchase_number"),
        quantity=quantity,
        occurred=truncate_to_second("coalesce(item.status_change_date, shipped)"),
        reason=first_matching_label(_ECHO),
    )
