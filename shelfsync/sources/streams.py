"""Definitions of the commerce system's nine streams: keys, schemas and API response structure."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from shelfsync.functions.sql import (
    BOOLEAN,
    INTEGER,
    NUMBER,
    TEXT,
    TIMESTAMP,
    camel_case,
)


@dataclass(frozen=True, eq=False)
class Stream:
    """The schema and replication settings of a source stream.

    Attributes:
        key: The columns that identify a record across extractions.
        fields: Column names and types after extraction.
        aliases: File names that other extractors use for the stream.
        list_key: The response field that holds a page's records; None if pages are bare arrays.
        replication_column: The timestamp column used for incremental extraction, if any.
        staged_as_text: Typed fields that staged tables store as raw source strings.
        look_back_days: The lookback window for the initial load when no start date is set.
        takes_end_date: Whether the source supports an end date filter.
        daily_report: Whether the source serves the stream one day at a time.
    """

    name: str
    key: tuple[str, ...]
    fields: Mapping[str, str]
    aliases: tuple[str, ...] = ()
    list_key: str | None = None
    replication_column: str | None = None
    staged_as_text: tuple[str, ...] = ()
    look_back_days: int | None = None
    takes_end_date: bool = True
    daily_report: bool = False

    @property
    def replication_key(self) -> str | None:
        """The replication column's name in the source, as stored in bookmarks."""
        return camel_case(self.replication_column) if self.replication_column else None

    @property
    def is_read_by_change(self) -> bool:
        """Whether the bookmark tracks change dates. Creation date bookmarks miss updates."""
        return self.replication_column == "change_date"

    @property
    def staged_columns(self) -> dict[str, str]:
        """The staged table schema: arrival sequence, extraction ID, then the stream's fields."""
        text_overrides = dict.fromkeys(self.staged_as_text, TEXT)
        return {
            "src_seq": INTEGER,
            "extract_id": INTEGER,
            **self.fields,
            **text_overrides,
        }


# The fields below mirror the source API, converted to snake_case.

SUPPLIERS = Stream(
    "suppliers",
    key=("supplier_number",),
    list_key="SupplierList",
    fields={
        "supplier_number": TEXT,
        "name": TEXT,
        "short_name": TEXT,
        "organization_number": TEXT,
        "address1": TEXT,
        "address2": TEXT,
        "address3": TEXT,
        "postal_code": TEXT,
        "city": TEXT,
        "state": TEXT,
        "country_id": TEXT,
        "company_phone": TEXT,
        "rating": TEXT,
        "manual_rating": TEXT,
    },
)

AGREEMENTS = Stream(
    "supplier_agreements",
    aliases=("supplierAgreements",),
    key=("supplier_agreement_number",),
    list_key="SupplierAgreementList",
    staged_as_text=("valid_from", "valid_to"),
    fields={
        "supplier_agreement_number": INTEGER,
        "name": TEXT,
        "active": BOOLEAN,
        "currency_id": TEXT,
        "manufacturing_lead_time": NUMBER,
        "transport_lead_time": NUMBER,
        "customs_lead_time": NUMBER,
        "payment_terms": TEXT,
        "delivery_method": TEXT,
        "incoterms": TEXT,
        "valid_from": TIMESTAMP,
        "valid_to": TIMESTAMP,
        "orderer_address1": TEXT,
        "orderer_postal_code": TEXT,
        "orderer_city": TEXT,
        "orderer_country_id": TEXT,
        "make_automatic_purchase": BOOLEAN,
        "capacity": INTEGER,
    },
)

LINKS = Stream(
    "product_supplier_agreements",
    aliases=("productSupplierAgreements",),
    key=("product_number", "supplier_agreement_number"),
    list_key="productSupplierAgreementList",
    staged_as_text=("inactive",),
    fields={
        "product_number": TEXT,
        "supplier_agreement_number": INTEGER,
        "supplier_agreement_name": TEXT,
        "supplier_name": TEXT,
        "supplier_agreement_currency_id": TEXT,
        "supplier_product_number": TEXT,
        "supplier_product_name": TEXT,
        "price": NUMBER,
        "vat_percent": NUMBER,
        "manufacturing_lead_time_hour": NUMBER,
        "supplier_agreement_production_leadtime_hours": INTEGER,
        "supplier_agreement_transport_leadtime_hours": INTEGER,
        "inactive": BOOLEAN,
        "statistical_number": TEXT,
        "country": TEXT,
        "product_unit_id": TEXT,
        "use_other_purchase_unit": BOOLEAN,
        "purchase_product_unit": TEXT,
        "quantity_per_purchase_product_unit": NUMBER,
    },
)

PRODUCTS = Stream(
    "products",
    key=("product_number",),
    replication_column="create_date",
    staged_as_text=("create_date", "cost", "enabled"),
    fields={
        "product_number": TEXT,
        "product_name": TEXT,
        "create_date": TIMESTAMP,
        "product_unit": TEXT,
        "cost": NUMBER,
        "currency": TEXT,
        "country_of_origin": TEXT,
        "supply_mode": TEXT,
        "manufacturer": TEXT,
        "manufacturer_product_number": TEXT,
        "gtin_number_list": TEXT,
        "enabled": BOOLEAN,
        "statistical_category1": TEXT,
        "statistical_category2": TEXT,
        "statistical_category3": TEXT,
        "company_group": TEXT,
        "financial_category": TEXT,
        "warehouse_stock": TEXT,
    },
)

AVAILABILITY = Stream(
    "product_availability",
    key=("product_number", "warehouse"),
    list_key="productAvailabilityList",
    replication_column="change_date",
    takes_end_date=False,
    fields={
        "product_number": TEXT,
        "warehouse": TEXT,
        "warehouse_name": TEXT,
        "physical_balance": NUMBER,
        "available_balance_now": NUMBER,
        "blocked_balance": NUMBER,
        "ordered_quantity": NUMBER,
        "next_receiving_date": TIMESTAMP,
        "quantity_on_next_receiving": NUMBER,
        "total_expected_receiving_from_purchase": NUMBER,
        "total_expected_receiving_from_warehouse_transfer": NUMBER,
        "total_expected_receiving_from_return": NUMBER,
        "change_date": TIMESTAMP,
    },
)

CUSTOMER_ORDERS = Stream(
    "customer_orders",
    aliases=("customerOrders", "sellOrders"),
    key=("order_number",),
    replication_column="change_date",
    staged_as_text=(
        "order_date",
        "asked_delivery_date",
        "sla_date",
        "total_price",
        "change_date",
    ),
    look_back_days=730,
    fields={
        "order_number": TEXT,
        "order_number_external": TEXT,
        "order_type": TEXT,
        "order_status": TEXT,
        "order_date": TIMESTAMP,
        "asked_delivery_date": TIMESTAMP,
        "sla_date": TIMESTAMP,
        "customer_number": TEXT,
        "customer_name": TEXT,
        "total_price": NUMBER,
        "change_date": TIMESTAMP,
        "order_rows": TEXT,
    },
)

PURCHASE_ORDERS = Stream(
    "purchase_orders",
    aliases=("purchaseOrders", "buyOrders"),
    key=("purchase_number",),
    list_key="purchaseOrderList",
    replication_column="create_date",
    staged_as_text=(
        "create_date",
        "is_received",
        "shipped_date",
        "requested_delivery_date",
    ),
    fields={
        "purchase_number": TEXT,
        "status": TEXT,
        "create_date": TIMESTAMP,
        "warehouse": TEXT,
        "is_open": BOOLEAN,
        "is_received": BOOLEAN,
        "external_order_number": TEXT,
        "supplier_order_number": TEXT,
        "shipped_date": TIMESTAMP,
        "supplier_number": TEXT,
        "supplier_name": TEXT,
        "supplier_agreement_number": INTEGER,
        "supplier_agreement": TEXT,
        "payment_terms": TEXT,
        "delivery_method": TEXT,
        "delivery_method_name": TEXT,
        "transport_condition": TEXT,
        "forwarder": TEXT,
        "reference": TEXT,
        "notes": TEXT,
        "requested_delivery_date": TIMESTAMP,
        "delivery_address_name1": TEXT,
        "delivery_address_name2": TEXT,
        "delivery_address_address1": TEXT,
        "delivery_address_postal_code": TEXT,
        "delivery_address_city": TEXT,
        "delivery_address_country_code": TEXT,
        "buyer_contact_name": TEXT,
        "buyer_contact_email": TEXT,
        "purchase_rows": TEXT,
        "shipments": TEXT,
    },
)

REPORT_HEADERS = Stream(
    "reports_order_headers",
    key=("order_number",),
    list_key="orderHeaderList",
    replication_column="change_date",
    look_back_days=365,
    daily_report=True,
    fields={
        "order_number": TEXT,
        "order_number_external": TEXT,
        "order_type": TEXT,
        "order_status": TEXT,
        "order_date": TIMESTAMP,
        "customer_number": TEXT,
        "customer_name": TEXT,
        "total_price": NUMBER,
        "currency": TEXT,
        "warehouse": TEXT,
        "change_date": TIMESTAMP,
    },
)

REPORT_ROWS = Stream(
    "reports_order_rows",
    key=("order_number", "row_position"),
    list_key="orderRowList",
    replication_column="change_date",
    look_back_days=365,
    daily_report=True,
    fields={
        "order_number": TEXT,
        "row_position": INTEGER,
        "order_row_status": TEXT,
        "product_number": TEXT,
        "product_name": TEXT,
        "supplier_product_number": TEXT,
        "quantity": NUMBER,
        "unit_price": NUMBER,
        "vat_percent": NUMBER,
        "currency": TEXT,
        "warehouse": TEXT,
        "expected_delivery_date": TIMESTAMP,
        "change_date": TIMESTAMP,
    },
)

STREAMS = (
    SUPPLIERS,
    AGREEMENTS,
    LINKS,
    PRODUCTS,
    AVAILABILITY,
    CUSTOMER_ORDERS,
    PURCHASE_ORDERS,
    REPORT_HEADERS,
    REPORT_ROWS,
)

# The streams whose history is kept as staged tables for the sync and the reports.
STAGED_STREAMS = tuple(
    stream for stream in STREAMS if stream not in (SUPPLIERS, REPORT_HEADERS)
)
