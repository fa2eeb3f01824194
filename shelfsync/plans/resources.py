"""Schemas and row validation for the ten resource types that the target accepts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from shelfsync.functions.casts import convert
from shelfsync.functions.sql import (
    BOOLEAN,
    INTEGER,
    MONEY,
    MONEY_SUM,
    NUMBER,
    TEXT,
    TEXT_LIST,
    TIMESTAMP,
    array,
    first_matching_label,
    literal,
    null,
    struct,
    when,
)
from shelfsync.operators.frames import with_columns

LINE_LIST = (
    f"array<struct<quantity:{INTEGER},subtotal_value:{MONEY_SUM},product_id:{INTEGER}>>"
)


@dataclass(frozen=True, eq=False)
class Resource:
    """The schema of a target resource: snake_case field names and their SQL types.

    Attributes:
        stamped: Whether payloads include the timestamp up to which the source was synced.
        create_defaults: Default values used on create for fields with no source column.
    """

    required: Mapping[str, str]
    optional: Mapping[str, str]
    stamped: bool = True
    create_defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def fields(self) -> dict[str, str]:
        return {**self.required, **self.optional}


# These schemas mirror the target's API, which expects most ids as strings.

PRODUCT = Resource(
    required={"name": TEXT, "stock_level": INTEGER},
    optional={
        "remote_id": TEXT,
        "sku_code": TEXT,
        "ean_code": TEXT,
        "article_code": TEXT,
        "status": TEXT,
        "price": MONEY,
        "minimum_stock": INTEGER,
        "unlimited_stock": BOOLEAN,
        "assembled": BOOLEAN,
        "not_being_bought": BOOLEAN,
        "created_at_remote": TIMESTAMP,
    },
    create_defaults={"unlimited_stock": False},
)
PRODUCT_COMPOSITION = Resource(
    required={
        "composed_product_id": TEXT,
        "part_product_id": TEXT,
        "part_quantity": INTEGER,
    },
    optional={"remote_id": TEXT},
)
SUPPLIER = Resource(
    required={"name": TEXT, "remote_id": TEXT},
    optional={
        "emails": TEXT_LIST,
        "ignored": BOOLEAN,
        "delivery_time": INTEGER,
        "fixed_costs": MONEY,
        "user_replenishment_period": INTEGER,
    },
)
SUPPLIER_PRODUCT = Resource(
    required={"name": TEXT, "remote_id": TEXT, "product_id": TEXT, "supplier_id": TEXT},
    optional={
        "sku_code": TEXT,
        "article_code": TEXT,
        "status": TEXT,
        "ean_code": TEXT,
        "price": MONEY,
        "weight": NUMBER,
        "volume": NUMBER,
        "lot_size": INTEGER,
        "minimum_purchase_quantity": INTEGER,
        "delivery_time": INTEGER,
        "free_stock": INTEGER,
        "preferred": BOOLEAN,
    },
)
SELL_ORDER = Resource(
    required={"total_value": MONEY, "placed": TIMESTAMP},
    optional={"remote_id": TEXT, "completed": TIMESTAMP},
)
SELL_ORDER_WITH_LINES = Resource(
    required={**SELL_ORDER.required, "order_lines": LINE_LIST},
    optional=SELL_ORDER.optional,
)
SELL_ORDER_LINE = Resource(
    required={"quantity": INTEGER, "subtotal_value": MONEY_SUM, "product_id": TEXT},
    optional={"remote_id": TEXT, "sell_order_id": TEXT},
    stamped=False,
)
BUY_ORDER = Resource(
    required={
        "remote_id": TEXT,
        "supplier_id": TEXT,
        "placed": TIMESTAMP,
        "total_value": MONEY,
    },
    optional={"completed": TIMESTAMP, "expected_delivery_date": TIMESTAMP},
)
BUY_ORDER_LINE = Resource(
    required={
        "quantity": INTEGER,
        "subtotal_value": MONEY,
        "buy_order_id": INTEGER,
        "product_id": INTEGER,
    },
    optional={"remote_id": TEXT, "expected_delivery_date": TIMESTAMP},
)
RECEIPT_LINE = Resource(
    required={"occurred": TIMESTAMP, "quantity": INTEGER, "buy_order_line_id": TEXT},
    optional={"remote_id": TEXT},
)


def validation_errors_sql(
    resource: Resource, raw: Mapping[str, str], parsed: Mapping[str, str]
) -> str:
    """Build a SQL array of errors (``field``, ``problem``, ``value``) from raw and parsed fields."""
    errors = []
    for name, value in raw.items():
        checks = {"wrong_type": f"{value} IS NOT NULL AND {parsed[name]} IS NULL"}
        if name in resource.required:
            checks["missing"] = f"{value} IS NULL"
        error = struct(
            field=literal(name),
            problem=first_matching_label(checks),
            value=f"string({value})",
        )
        errors.append(when(" OR ".join(checks.values()), error))
    return f"array_compact({array(errors)})"


def validate_records(df: DataFrame, resource: Resource) -> DataFrame:
    """Cast fields to the resource's schema and list each row's validation errors in ``problems``.

    Optional fields may be absent. Other columns are unchanged, and no rows are dropped.
    """
    raw, parsed = _raw_and_parsed_fields(df, resource)
    return with_columns(
        df, **parsed, problems=validation_errors_sql(resource, raw, parsed)
    )


def first_error_sql(df: DataFrame, resource: Resource) -> str:
    """Build SQL for a row's first error code, such as ``missing_name``, or null if it is valid."""
    errors = validation_errors_sql(resource, *_raw_and_parsed_fields(df, resource))
    return f"get(transform({errors}, found -> found.problem || '_' || found.field), 0)"


def _raw_and_parsed_fields(
    df: DataFrame, resource: Resource
) -> tuple[dict[str, str], dict[str, str]]:
    dtypes = dict(df.dtypes)
    fields = {
        name: sql_type
        for name, sql_type in resource.fields.items()
        if name in dtypes or name in resource.required
    }
    raw = {
        name: name if name in dtypes else null(sql_type)
        for name, sql_type in fields.items()
    }
    parsed = {
        name: convert(raw[name], dtypes.get(name, sql_type), sql_type)
        for name, sql_type in fields.items()
    }
    return raw, parsed
