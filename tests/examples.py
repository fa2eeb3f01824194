"""Factories for synthetic input rows, which are valid unless a test overrides their fields."""

import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import count

from shelfsync.settings import EXAMPLE_SETTINGS

MORNING = "2025-06-02T08:00:00Z"
_LANDED_AT = datetime(2025, 7, 13, tzinfo=UTC)
_sequence = count(1)


def settings_for_entities(*entities):
    """Return settings that enable syncing for the given entities only."""
    all_entities = (
        "products",
        "suppliers",
        "supplier_products",
        "sell_orders",
        "buy_orders",
    )
    return {f"sync_{name}": name in entities for name in all_entities}


PRODUCTS_ONLY = settings_for_entities("products")


def day(number, **overrides):
    """Return the example settings with the run time advanced by `number` days."""
    return replace(
        EXAMPLE_SETTINGS,
        run_time=EXAMPLE_SETTINGS.run_time + timedelta(days=number),
        **overrides,
    )


def _make_staged_row(defaults, overrides):
    return {"src_seq": next(_sequence), "extract_id": 1, **defaults, **overrides}


def make_product(number, **overrides):
    return _make_staged_row(
        {"product_number": number, "product_name": "Mug", "enabled": "true"}, overrides
    )


def make_agreement(number, **overrides):
    return _make_staged_row(
        {"supplier_agreement_number": number, "name": "Potters"}, overrides
    )


def make_link(product_number, agreement_number, **overrides):
    key = {
        "product_number": product_number,
        "supplier_agreement_number": agreement_number,
    }
    return _make_staged_row({**key, "supplier_product_name": "Mug"}, overrides)


def order(number, **overrides):
    timestamps = {"order_date": MORNING, "change_date": MORNING}
    return _make_staged_row(
        {"order_number": number, "total_price": "10", **timestamps}, overrides
    )


def make_purchase_order(number, agreement_number, product_number, **overrides):
    """Build a received purchase order for two boxes of twelve units."""
    line_item = {
        "position": 10,
        "productNumber": product_number,
        "purchaseDataPurchaseUnit": {
            "quantity": 2,
            "receivedQuantity": 2,
            "unit": "BOX",
        },
        "purchaseDataProductUnit": {"quantity": 24, "unitPrice": 1.5, "unit": "PCS"},
    }
    defaults = {
        "purchase_number": number,
        "supplier_agreement_number": agreement_number,
        "create_date": MORNING,
        "is_received": "true",
        "purchase_rows": json.dumps([line_item]),
    }
    return _make_staged_row(defaults, overrides)


def make_snapshot_row(entity, remote_id, target_id, **values):
    return {"entity": entity, "remote_id": remote_id, "target_id": target_id, **values}


def make_response(stream_name, body, **overrides):
    """Build a landed source or target API response, serializing a non-string body as JSON."""
    return {
        "response_seq": next(_sequence),
        "extract_id": 1,
        "stream_name": stream_name,
        "call_kind": "list",
        "fetched_at": _LANDED_AT,
        "http_status": 200,
        "body": body if isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def make_target_reply(entity, remote_id, http_method, http_status, new_id=None):
    request = {"entity": entity, "remote_id": remote_id, "http_method": http_method}
    response = {
        "http_status": http_status,
        "body": json.dumps({"data": {"id": new_id}}),
    }
    return {
        "reply_seq": next(_sequence),
        "replied_at": _LANDED_AT,
        **request,
        **response,
    }
