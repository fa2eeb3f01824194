"""Whether the source agrees with itself where it states the same fact twice."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsync.functions import json
from shelfsync.functions.numbers import round_to_cents, line_value, or_zero, truncate
from shelfsync.functions.sql import MONEY_SUM, first_matching_label
from shelfsync.functions.text import in_warehouses, is_valid_key
from shelfsync.operators.dedup import keep_first
from shelfsync.operators.frames import project, summarize
from shelfsync.plans.mappings import listed_stock
from shelfsync.plans.order_lines import (
    IS_FREIGHT,
    ORDER_ITEM_SCHEMA,
    explode_order_items,
)
from shelfsync.reports.demand import ORDER_LINE_KEY, latest_line_states
from shelfsync.settings import Settings
from shelfsync.sources import streams
from shelfsync.sources.staged import get_current_rows


def find_stock_mismatches(
    products: DataFrame, availability: DataFrame, settings: Settings
) -> DataFrame:
    """Products whose stock in the product list is not that of their latest availability rows."""
    listed = project(
        get_current_rows(streams.PRODUCTS, products),
        "product_number",
        listed_stock=listed_stock(settings.warehouses),
    )
    counted = f"{is_valid_key('product_number')} AND {in_warehouses('warehouse', settings.warehouses)}"
    latest = keep_first(
        availability.filter(counted),
        streams.AVAILABILITY.key,
        "change_date DESC, src_seq DESC",
    )
    units = f"greatest(sum({truncate('available_balance_now')}), 0)"
    reported = summarize(latest, "product_number", reported_stock=units)
    both = listed.join(reported, "product_number", "full")
    differing = both.filter("NOT listed_stock <=> reported_stock")
    return project(differing, "*", difference="listed_stock - reported_stock")


def find_sell_order_total_mismatches(
    orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Sell orders whose total is not the lines that the target gets plus freight."""
    freight = f"sum({line_value('item.sales_data')}) FILTER (WHERE {IS_FREIGHT})"
    sums = summarize(
        explode_order_items(orders, products),
        "order_stem",
        "remote_id",
        "total_value",
        lines_value=round_to_cents(
            or_zero("sum(subtotal_value) FILTER (WHERE is_line)"), MONEY_SUM
        ),
        freight_value=round_to_cents(or_zero(freight), MONEY_SUM),
        lost_items=f"int(count_if(line_no IS NOT NULL AND NOT is_line AND NOT {IS_FREIGHT}))",
    )
    return sums.selectExpr(
        "remote_id AS order_number",
        "total_value",
        "lines_value",
        "freight_value",
        f"CAST(total_value - lines_value - freight_value AS {MONEY_SUM}) AS gap",
        "lost_items",
    ).filter("gap != 0")


def find_report_line_mismatches(
    report_rows: DataFrame, customer_orders: DataFrame
) -> DataFrame:
    """Order lines that the daily report and the order's detail don't both give, or give unlike."""
    reported = project(
        latest_line_states(report_rows),
        *ORDER_LINE_KEY,
        in_report="true",
        report_product="product_number",
        report_quantity="quantity",
    )
    items = get_current_rows(streams.CUSTOMER_ORDERS, customer_orders).selectExpr(
        "order_number",
        f"posexplode({json.items('order_rows', ORDER_ITEM_SCHEMA)}) AS (item_no, item)",
    )
    detailed = project(
        items,
        "order_number",
        "item_no",
        row_position=or_zero("item.position"),
        detail_product="item.product.product_number",
        detail_quantity="item.sales_data.quantity",
    )
    findings = {
        "only_in_report": "item_no IS NULL",
        "only_in_detail": "in_report IS NULL",
        "product_differs": "NOT report_product <=> detail_product",
        "quantity_differs": "NOT report_quantity <=> detail_quantity",
    }
    both = reported.join(
        keep_first(detailed, ORDER_LINE_KEY, "item_no"), list(ORDER_LINE_KEY), "full"
    )
    return both.selectExpr(
        *ORDER_LINE_KEY,
        f"{first_matching_label(findings)} AS finding",
        "report_product",
        "detail_product",
        "report_quantity",
        "detail_quantity",
    ).filter("finding IS NOT NULL")
