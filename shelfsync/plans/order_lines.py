"""Extract sell order lines from the JSON nested in each source order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsync.functions import json
from shelfsync.functions.numbers import round_to_cents, or_zero, truncate
from shelfsync.functions.sql import (
    INTEGER,
    MONEY_SUM,
    NUMBER,
    TEXT,
    first_matching_label,
    struct,
    when,
)
from shelfsync.functions.text import non_empty
from shelfsync.operators.frames import project, summarize
from shelfsync.plans import mappings
from shelfsync.plans.diff import resolve_parent_ids
from shelfsync.plans.entities import PRODUCTS
from shelfsync.settings import Settings
from shelfsync.sources.staged import get_current_rows
from shelfsync.sources.streams import CUSTOMER_ORDERS

ORDER_ITEM_SCHEMA = {
    "position": INTEGER,
    "supply_mode": TEXT,
    "product": {"product_number": TEXT},
    "sales_data": {"quantity": NUMBER, "unit_price": NUMBER},
}
IS_FREIGHT = "item.supply_mode <=> 'Freight'"
LINES = "sellOrderLines"

# Why an item from ``explode_order_items`` was dropped. Null for freight, which is always excluded.
_DROP_REASON = when(
    f"item IS NOT NULL AND NOT is_line AND NOT {IS_FREIGHT}",
    first_matching_label(
        {
            "missing_product": "product_key IS NULL",
            "unresolved_product": "product_id IS NULL",
        },
        otherwise="repeated_key",
    ),
)


def dated_orders(customer_orders: DataFrame, settings: Settings) -> DataFrame:
    """Return current sell orders with a valid order date, including cancelled orders."""
    orders = mappings.sell_orders(
        get_current_rows(CUSTOMER_ORDERS, customer_orders), settings
    )
    return orders.filter("placed IS NOT NULL")


def ordered_products(orders: DataFrame) -> DataFrame:
    """Return the ``product_key`` of every order item."""
    items = json.items("order_rows", {"product": ORDER_ITEM_SCHEMA["product"]})
    return project(orders, product_key=f"explode({items}.product.product_number)")


def explode_order_items(
    orders: DataFrame, products: DataFrame, per_extraction: bool = False
) -> DataFrame:
    """Explode orders into one row per ``item``, keeping a single row for orders without items.

    ``is_line`` flags the items to sync: non-freight items whose product exists in the target,
    deduplicated by keeping the first per line key (within each extraction if ``per_extraction``
    is set). The result is partitioned by ``order_stem``, so grouping by it and the order columns
    needs no further shuffle.
    """
    items = json.items("order_rows", ORDER_ITEM_SCHEMA)
    quantity = or_zero(truncate("item.sales_data.quantity"))
    price = or_zero("item.sales_data.unit_price")
    items_df = project(
        orders.selectExpr("*", f"posexplode_outer({items}) AS (line_no, item)"),
        "*",
        # Line keys can only collide within a stem, e.g. order "A" at position -1 and "A-" at 1.
        order_stem="trim(TRAILING '-' FROM remote_id)",
        line_key=mappings.line_key("remote_id"),
        product_key=when(f"NOT {IS_FREIGHT}", non_empty("item.product.product_number")),
        quantity=quantity,
        subtotal_value=round_to_cents(
            f"CAST({quantity} AS {NUMBER}) * {price}", MONEY_SUM
        ),
    )
    resolved_df = resolve_parent_ids(items_df, PRODUCTS, products).repartition(
        "order_stem"
    )
    partition_cols = (
        "order_stem, line_key, extract_id" if per_extraction else "order_stem, line_key"
    )
    dedup_window = (
        f"PARTITION BY {partition_cols} ORDER BY product_id IS NULL, src_seq, line_no"
    )
    is_line = f"product_id IS NOT NULL AND row_number() OVER ({dedup_window}) = 1"
    return project(resolved_df, "*", is_line=is_line)


def lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per valid sell order line."""
    return project(
        explode_order_items(orders, products).filter("is_line"),
        "line_key AS remote_id",
        "remote_id AS sell_order_id",
        "product_id",
        "quantity",
        "subtotal_value",
    )


def dropped_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per dropped non-freight item, with the ``reason``."""
    items = project(
        explode_order_items(orders, products),
        "line_key",
        "product_key",
        reason=_DROP_REASON,
    )
    return items.filter("reason IS NOT NULL")


def with_lines(
    orders: DataFrame, products: DataFrame, per_extraction: bool = False
) -> DataFrame:
    """Replace ``order_rows`` with two arrays in source order, either of which may be empty.

    ``order_lines`` contains the lines to sync, and ``dropped_lines`` the rejected items.
    """
    line_struct = struct(
        "line_no", line=struct("quantity", "subtotal_value", "product_id")
    )
    dropped_struct = when(
        f"{_DROP_REASON} IS NOT NULL",
        struct("line_no", "line_key", reason=_DROP_REASON),
    )
    return summarize(
        explode_order_items(orders, products, per_extraction),
        "order_stem",
        *(name for name in orders.columns if name != "order_rows"),
        order_lines=f"sort_array(collect_list({when('is_line', line_struct)})).line",
        dropped_lines=f"sort_array(collect_list({dropped_struct}))",
    ).drop("order_stem")
