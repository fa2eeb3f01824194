"""Value parsing, normalization and row helpers for the reference model."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, time
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

RUN_TIME = datetime(2025, 7, 14, tzinfo=UTC)
WAREHOUSES = ("MAIN", "NORTH", "SOUTH")
MAX_AMOUNT = Fraction("9999999.99")


class RawJsonNumber:
    """A JSON number that preserves its original text."""

    def __init__(self, text):
        self.text = text


class InvalidJson:
    """Sentinel for input that cannot be parsed as JSON."""


def _reject_json_constant(constant):
    raise ValueError(constant)


def load(text):
    try:
        return json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=_reject_json_constant,
        )
    except (TypeError, ValueError):
        return InvalidJson


def dump(value):
    if isinstance(value, RawJsonNumber):
        return value.text
    if isinstance(value, dict):
        return "{" + ",".join(f"{dump(k)}:{dump(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(dump, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def get_nested(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def text(value):
    return value if value is None or isinstance(value, str) else dump(value)


def number(value):
    if isinstance(value, Fraction):
        return value
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text(value) or ""):
        return None
    parsed = Decimal(text(value)).quantize(
        Decimal("0.000001"), ROUND_HALF_UP, Context(prec=99)
    )
    return Fraction(parsed) if abs(parsed) < 10**12 else None


def whole(value):
    if not re.fullmatch(r"-?[0-9]+(\.0+)?", text(value) or ""):
        return None
    parsed = int(Fraction(text(value)))
    return parsed if -(2**63) <= parsed < 2**63 else None


def flag(value):
    return value if isinstance(value, bool) else None


def moment(value):
    if isinstance(value, datetime):
        return value
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    if not isinstance(value, str) or not re.fullmatch(pattern, value, re.ASCII):
        return None
    try:
        parsed = datetime.fromisoformat(value)
    except ValueError:
        return None
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def second(value):
    timestamp = moment(value)
    return timestamp and timestamp.replace(microsecond=0)


def format_utc_timestamp(timestamp):
    return timestamp and timestamp.replace(microsecond=0, tzinfo=None).isoformat() + "Z"


def start_of_day(day):
    return day and datetime.combine(day, time(), UTC)


def round_to_cents(value):
    return round(Fraction(value), 2)


def valid_amount_or_zero(value):
    return 0 if value is None or value > MAX_AMOUNT else value


def trim(value):
    return value and value.strip(" \t\r\n")


def are_valid_keys(*keys):
    return all(key not in (None, "", "nan") for key in keys)


def first_non_null(*values):
    return next((value for value in values if value is not None), None)


def enumerate_objects(value):
    """Return (index, object) pairs for the objects in a JSON array."""
    elements = enumerate(value) if isinstance(value, list) else ()
    return [
        (index, element) for index, element in elements if isinstance(element, dict)
    ]


def enumerate_object_or_array(value):
    return enumerate_objects([value] if isinstance(value, dict) else value)


def items(json_text):
    return [item for _, item in enumerate_object_or_array(load(json_text))]


def pick(row, names):
    return {name: row.get(name) for name in names.split()}


def group_by(rows, *names):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in names)].append(row)
    return groups


def distinct(rows):
    return list({row["src_seq"]: row for row in rows}.values())


STREAM_KEYS = {
    "products": ["product_number"],
    "supplier_agreements": ["supplier_agreement_number"],
    "product_supplier_agreements": ["product_number", "supplier_agreement_number"],
    "product_availability": ["product_number", "warehouse"],
    "customer_orders": ["order_number"],
    "purchase_orders": ["purchase_number"],
    "reports_order_rows": ["order_number", "row_position"],
}


def current(tables, stream):
    """Return the first row from each valid key's latest extraction, in arrival order."""
    latest_rows = [
        min(rows, key=lambda row: (-row["extract_id"], row["src_seq"]))
        for key, rows in group_by(tables[stream], *STREAM_KEYS[stream]).items()
        if are_valid_keys(*key)
    ]
    return sorted(latest_rows, key=lambda row: row["src_seq"])
