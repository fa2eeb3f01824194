"""Stockout periods and the demand received during them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfsync.functions.numbers import or_zero, total
from shelfsync.functions.sql import when
from shelfsync.functions.text import in_warehouses, is_valid_key
from shelfsync.functions.times import utc_date
from shelfsync.operators.frames import project, summarize, union_all
from shelfsync.operators.ordering import PRECEDING_ROWS
from shelfsync.reports.demand import sold_lines
from shelfsync.settings import Settings

_STOCK_KEY = ("product_number", "warehouse")


def find_stockout_periods(
    availability: DataFrame,
    report_rows: DataFrame,
    settings: Settings,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one row per continuous period of zero or negative stock, with the demand during it.

    Stock changes and order lines form one timeline per product and warehouse, and each event is
    tagged with the preceding in-stock and out-of-stock timestamps. To avoid skew, the window is
    partitioned by day and seeded with the state from prior days, so a best seller's full history
    never lands in a single task. ``materialize`` persists the timeline, which is read twice.
    """
    events = materialize(_build_stock_timeline(availability, report_rows, settings))
    partition_cols = ", ".join(_STOCK_KEY)
    state_exprs = {
        "last_in": when("balance > 0", "time"),
        "last_out": when("balance <= 0", "time"),
    }
    daily_state = summarize(
        events,
        *_STOCK_KEY,
        "day",
        **{name: f"max({expr})" for name, expr in state_exprs.items()},
    )
    prior_days_window = (
        f"OVER (PARTITION BY {partition_cols} ORDER BY day {PRECEDING_ROWS})"
    )
    opening_state = project(
        daily_state,
        *_STOCK_KEY,
        "day",
        **{n: f"max({n}) {prior_days_window}" for n in state_exprs},
    )
    # On timestamp ties, stock changes sort before demand.
    intraday_window = f"OVER (PARTITION BY {partition_cols}, day ORDER BY time, balance IS NULL {PRECEDING_ROWS})"
    events_with_state = project(
        events.join(opening_state, [*_STOCK_KEY, "day"]),
        *events.columns,
        **{
            name: f"greatest({name}, max({expr}) {intraday_window})"
            for name, expr in state_exprs.items()
        },
    )
    was_out_of_stock = "last_out IS NOT NULL AND coalesce(last_out > last_in, true)"
    periods = summarize(
        events_with_state.filter(f"balance <= 0 OR {was_out_of_stock}"),
        *_STOCK_KEY,
        "last_in",
        out_from="min(time)",
        back_at=f"max({state_exprs['last_in']})",
        lowest_balance="min(balance)",
        order_lines=or_zero("sum(order_lines)"),
        units=total("units"),
    )
    return periods.drop("last_in")


def _build_stock_timeline(
    availability: DataFrame, report_rows: DataFrame, settings: Settings
) -> DataFrame:
    """Union stock changes and demand, with at most one row of each per stock key and ``time``."""
    warehouse_filter = in_warehouses("warehouse", settings.warehouses)
    valid_rows = availability.filter(
        f"{is_valid_key('product_number')} AND {warehouse_filter}"
    ).dropna(subset=["change_date", "available_balance_now"])
    changes = summarize(
        project(valid_rows, "*", time="change_date"),
        *_STOCK_KEY,
        "time",
        balance="max_by(available_balance_now, src_seq)",
    )
    lines = project(
        sold_lines(report_rows).filter(warehouse_filter), "*", time="first_change"
    )
    demand = summarize(
        lines, *_STOCK_KEY, "time", order_lines="count(*)", units=total("quantity")
    )
    return project(union_all([changes, demand]), "*", day=utc_date("time"))
