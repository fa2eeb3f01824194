"""Purchase order parsing shared by the three purchasing entities and the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsync.functions import json
from shelfsync.functions.sql import (
    INTEGER,
    NUMBER,
    TEXT,
    TIMESTAMP,
    first_matching_label,
    when,
)
from shelfsync.functions.text import loose_flag, contains_ignore_case, trim_whitespace
from shelfsync.functions.times import instant, truncate_to_second
from shelfsync.operators.frames import project
from shelfsync.settings import Settings

PURCHASE_ITEM_SCHEMA = {
    "position": INTEGER,
    "row_status": TEXT,
    "status_change_date": TIMESTAMP,
    "product_number": TEXT,
    "purchase_data_purchase_unit": {"quantity": NUMBER, "received_quantity": NUMBER},
    "purchase_data_product_unit": {"quantity": NUMBER, "unit_price": NUMBER},
    "expected_delivery_date": TIMESTAMP,
}

# The completion time of a received and closed order is its latest item status change.
COMPLETED = when(
    "status = 'Received' AND NOT is_open",
    truncate_to_second("array_max(items.status_change_date)"),
)


def parse_purchase_orders(
    orders: DataFrame, settings: Settings, item_fields: Sequence[str]
) -> DataFrame:
    """Return typed purchase orders, parsing only ``item_fields`` for their ``items``.

    ``echo_in`` identifies which columns contain the target's marker. It is null unless the order
    originated in the target.
    """
    marker_in_number, marker_in_reference = (
        contains_ignore_case(column, settings.echo_marker)
        for column in ("external_order_number", "reference")
    )
    echo_conditions = {
        "both": f"{marker_in_number} AND {marker_in_reference}",
        "external_order_number": marker_in_number,
        "reference": marker_in_reference,
    }
    return project(
        orders,
        "purchase_number",
        "extract_id",
        "src_seq",
        "supplier_agreement_number",
        "is_open",
        status=trim_whitespace("status"),
        cancelled=f"{trim_whitespace('status')} <=> 'Cancelled'",
        received=loose_flag("is_received", ("true", "1")),
        placed=truncate_to_second(instant("create_date")),
        shipped=instant("shipped_date"),
        echo_in=first_matching_label(echo_conditions),
        items=json.items(
            "purchase_rows", {name: PURCHASE_ITEM_SCHEMA[name] for name in item_fields}
        ),
    )
