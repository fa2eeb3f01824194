"""Product demand, days of cover and forecasts, derived from the order line change report."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from shelfsync.functions.numbers import or_zero, total
from shelfsync.functions.sql import NUMBER_SUM, array, literal, is_in_null_safe
from shelfsync.functions.text import is_valid_key, trim_whitespace
from shelfsync.functions.times import utc_date
from shelfsync.operators.frames import with_columns, project, summarize
from shelfsync.plans import mappings
from shelfsync.plans.purchases import parse_purchase_orders
from shelfsync.settings import Settings
from shelfsync.sources import streams
from shelfsync.sources.staged import get_current_rows

ORDER_LINE_KEY = ("order_number", "row_position")
TRAILING_DAYS = 28

# Candidate weekly decay factors for exponential smoothing. A backtest selects the best one.
_DECAY_FACTORS = (0.6, 0.8, 0.9, 0.95)


def latest_line_states(line_changes: DataFrame) -> DataFrame:
    """Return the latest state of each order line, with its ``first_change`` timestamp."""
    valid_changes = line_changes.filter(is_valid_key("order_number"))
    lines = with_columns(valid_changes, row_position=or_zero("row_position"))
    state = "struct(change_date, src_seq, order_row_status, product_number, quantity, warehouse)"
    latest = summarize(
        lines, *ORDER_LINE_KEY, state=f"max({state})", first_change="min(change_date)"
    )
    return latest.selectExpr(*ORDER_LINE_KEY, "state.*", "first_change")


def sold_lines(line_changes: DataFrame) -> DataFrame:
    """Return non-cancelled product lines, with the UTC date first seen as ``demand_day``."""
    is_sale = f"NOT {trim_whitespace('order_row_status')} <=> 'Cancelled' AND {is_valid_key('product_number')}"
    return project(
        latest_line_states(line_changes).filter(is_sale),
        "*",
        demand_day=utc_date("first_change"),
    )


def daily_demand(line_changes: DataFrame) -> DataFrame:
    """Aggregate lines, orders and units by product and day, with a rolling 28-day unit total."""
    daily_totals = summarize(
        sold_lines(line_changes),
        "product_number",
        "demand_day",
        order_lines="count(*)",
        order_count="count(DISTINCT order_number)",
        units=total("quantity"),
    )
    # Each window partition has at most one row per day, so best sellers do not cause skew.
    rolling_sum = f"""sum(units) OVER (PARTITION BY product_number ORDER BY unix_date(demand_day)
        RANGE BETWEEN {TRAILING_DAYS - 1} PRECEDING AND CURRENT ROW)"""
    return project(daily_totals, "*", units_28d=f"CAST({rolling_sum} AS {NUMBER_SUM})")


def _units_on_order(purchase_orders: DataFrame, settings: Settings) -> DataFrame:
    purchases = parse_purchase_orders(
        get_current_rows(streams.PURCHASE_ORDERS, purchase_orders),
        settings,
        ["row_status", "product_number", "purchase_data_product_unit"],
    )
    pending_orders = purchases.filter(
        is_in_null_safe("status", ["Ordered", "PartiallyReceived"])
    )
    items = pending_orders.selectExpr("inline_outer(items)").filter(
        "row_status = 'Ordered'"
    )
    return summarize(
        items, "product_number", on_order=total("purchase_data_product_unit.quantity")
    )


def days_of_cover(
    products: DataFrame,
    line_changes: DataFrame,
    purchase_orders: DataFrame,
    settings: Settings,
    end_date: date,
) -> DataFrame:
    """Compute days of cover per enabled product from sales in the 28 days through ``end_date``."""
    mapped_df = mappings.products(
        get_current_rows(streams.PRODUCTS, products), settings
    )
    stock = mapped_df.filter("name IS NOT NULL AND status = 'enabled'").selectExpr(
        "remote_id AS product_number", "stock_level"
    )
    start_date = end_date - timedelta(days=TRAILING_DAYS - 1)
    in_date_range = f"demand_day BETWEEN {literal(start_date)} AND {literal(end_date)}"
    sales = summarize(
        sold_lines(line_changes).filter(in_date_range),
        "product_number",
        units_sold=total("quantity"),
    )
    supply = stock.join(
        _units_on_order(purchase_orders, settings), "product_number", "left"
    )

    def cover_days_sql(units: str) -> str:
        return f"if(units_sold > 0, double({units}) * {TRAILING_DAYS} / double(units_sold), NULL)"

    return project(
        supply.join(sales, "product_number", "left"),
        "product_number",
        "stock_level",
        units_sold=or_zero("units_sold"),
        on_order=or_zero("on_order"),
        cover_days=cover_days_sql("stock_level"),
        cover_days_with_orders=cover_days_sql(f"stock_level + {or_zero('on_order')}"),
    )


def weekly_forecast(
    line_changes: DataFrame,
    first_week: date,
    horizon: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return forecast and actual weekly units for each product with sales before ``first_week``.

    The model applies exponential smoothing to ``ln(1 + weekly units)``, treating weeks without
    sales as zero. The log transform keeps a rare bulk order from inflating a slow mover's forecast
    for months. The decay factor is selected by backtesting on a holdout of the ``horizon`` weeks
    before ``first_week``. ``materialize`` stores the per-product aggregates that both the backtest
    and the result read.
    """
    week_offset = f"floor(datediff(demand_day, {literal(first_week)}) / 7)"
    lines = project(
        sold_lines(line_changes), "product_number", "quantity", week=week_offset
    )
    weekly_totals = summarize(lines, "product_number", "week", units=total("quantity"))
    sales = project(
        weekly_totals.filter(f"week < {horizon}"),
        "*",
        size="ln(1 + double(greatest(units, 0)))",
    )

    def smoothed_levels_sql(origin: int) -> str:
        age = f"{origin} - 1 - week"
        weighted_terms = (
            f"size * (1 - {decay}) * pow({decay}, {age})" for decay in _DECAY_FACTORS
        )
        return array(
            or_zero(f"sum({term}) FILTER (WHERE week < {origin})")
            for term in weighted_terms
        )

    product_stats = summarize(
        sales,
        "product_number",
        first_sold="min(week)",
        level=smoothed_levels_sql(0),
        earlier_level=smoothed_levels_sql(-horizon),
        held_out=or_zero(
            f"sum(size) FILTER (WHERE week BETWEEN {-horizon} AND -1) / {horizon}"
        ),
        actual=array(
            total(f"if(week = {step}, units, NULL)") for step in range(horizon)
        ),
    )
    product_stats = materialize(product_stats.filter("first_sold < 0"))
    decay_indices = range(len(_DECAY_FACTORS))
    mse = product_stats.selectExpr(
        *(
            or_zero(f"round(avg(pow(earlier_level[{i}] - held_out, 2)), 9)")
            for i in decay_indices
        )
    ).first()
    best_index = min(decay_indices, key=lambda i: (mse[i], -i))
    return project(
        product_stats.selectExpr("*", "posexplode(actual) AS (ahead, actual_units)"),
        "product_number",
        f"date_add({literal(first_week)}, 7 * ahead) AS week_start",
        "actual_units",
        forecast_units=f"expm1(level[{best_index}])",
    )
