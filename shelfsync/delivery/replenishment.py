"""Select suppliers, compute reorder quantities and build purchase orders for the source system."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shelfsync.functions import json
from shelfsync.functions.sql import MONEY, literal, struct, when
from shelfsync.operators.dedup import keep_first
from shelfsync.operators.frames import project, summarize
from shelfsync.plans import mappings
from shelfsync.reports.demand import TRAILING_DAYS
from shelfsync.settings import Settings
from shelfsync.sources.staged import get_current_rows
from shelfsync.sources.streams import LINKS

AGREEMENT_KEY = "supplier_agreement_number"

_POSITION_STEP = 10
_MICROS_PER_UNIT = 1_000_000


def select_best_offers(links: DataFrame, settings: Settings) -> DataFrame:
    """Select each product's cheapest active link with a lead time; the lowest agreement wins ties."""
    mapped = mappings.supplier_products(get_current_rows(LINKS, links), settings)
    offers = project(
        mapped.filter("price > 0 AND delivery_time IS NOT NULL"),
        "product_key AS product_number",
        f"bigint(supplier_key) AS {AGREEMENT_KEY}",
        "delivery_time",
        unit_price=f"CAST(price AS {MONEY})",
    )
    return keep_first(offers, ["product_number"], f"unit_price, {AGREEMENT_KEY}")


def order_rows(
    stock_cover: DataFrame, offers: DataFrame, settings: Settings
) -> DataFrame:
    """Build an order row for each product whose supply won't cover its lead time plus four weeks.

    Rows with the same agreement form one order. Its reference contains the echo marker, so the
    order is recognized as an echo when it is read back from the source.
    """
    today = settings.run_time.date()
    delivery_date = f"date_add({literal(today)}, int(delivery_time))"
    shortfalls = project(
        stock_cover.filter("units_sold > 0").join(offers, "product_number"),
        "*",
        quantity=_shortfall_expr(),
        expected_delivery_date=when(
            f"delivery_time <= {(date.max - today).days}", delivery_date
        ),
    )
    window = f"PARTITION BY {AGREEMENT_KEY}"
    return project(
        shortfalls.filter("quantity > 0"),
        "product_number",
        AGREEMENT_KEY,
        f"{_POSITION_STEP}L * row_number() OVER ({window} ORDER BY product_number) AS row_position",
        "quantity",
        "unit_price",
        "expected_delivery_date",
        requested_delivery_date=f"max(expected_delivery_date) OVER ({window})",
        reference=f"concat({literal(settings.echo_marker)}, '-', string({AGREEMENT_KEY}))",
    )


def build_order_requests(order_rows: DataFrame) -> DataFrame:
    """Build one purchase order POST request per agreement from ``order_rows`` output."""
    row = struct(
        position="row_position",
        productNumber="product_number",
        purchaseDataProductUnit=struct("quantity", unitPrice="unit_price"),
        expectedDeliveryDate=_format_midnight("expected_delivery_date"),
    )
    header = struct(
        "reference",
        supplier=struct(supplierAgreementNumber=AGREEMENT_KEY),
        requestedDeliveryDate=_format_midnight("requested_delivery_date"),
    )
    sorted_rows = f"sort_array(collect_list({row}))"
    return project(
        summarize(
            order_rows,
            AGREEMENT_KEY,
            "reference",
            "requested_delivery_date",
            rows=sorted_rows,
        ),
        AGREEMENT_KEY,
        http_method="'POST'",
        uri="'/PurchaseOrders'",
        payload=json.write(struct(header=header, rows="rows")),
    )


def _format_midnight(date_expr: str) -> str:
    return f"concat(string({date_expr}), 'T00:00:00Z')"


def _shortfall_expr() -> str:
    """Return a SQL expression for daily sales times the days to cover, minus supply, rounded up.

    Decimal multiplication and division lose precision, so this uses integer millionths. Daily
    sales are split into whole units and a remainder to stay within the 38-digit precision limit.
    """
    divisor = TRAILING_DAYS * _MICROS_PER_UNIT

    def floor_units(micros: str, precision: int) -> str:
        return f"CAST(({micros} - pmod({micros}, {divisor})) / {divisor} AS decimal({precision},0))"

    sold = f"CAST(units_sold * {_MICROS_PER_UNIT} AS decimal(28,0))"
    supply = f"CAST((stock_level + on_order) * {_MICROS_PER_UNIT} AS decimal(29,0))"
    days = f"CAST(delivery_time + {TRAILING_DAYS} AS decimal(19,0))"
    net_supply = f"({TRAILING_DAYS} * {supply} - pmod({sold}, {divisor}) * {days})"
    return f"CAST({floor_units(sold, 22)} * {days} - {floor_units(net_supply, 28)} AS decimal(38,0))"
