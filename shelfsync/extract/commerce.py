"""Extract the nine commerce streams from the output of ``replies.get_latest_responses``.

Every record carries the lineage columns ``extract_id``, ``response_seq`` and ``item_no``, which
identify its extraction and arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfsync.extract.replies import COMMERCE_CALL_KEY, explode_records, parse_bodies
from shelfsync.functions import json
from shelfsync.functions.casts import convert
from shelfsync.functions.numbers import or_zero
from shelfsync.functions.sql import (
    BOOLEAN,
    INTEGER,
    NUMBER,
    TEXT,
    camel_case,
    case_by_key,
    literal,
    struct,
    when,
)
from shelfsync.functions.text import in_warehouses, non_empty
from shelfsync.functions.times import utc_midnight
from shelfsync.operators.dedup import keep_first
from shelfsync.operators.frames import with_columns, project, summarize, union_all
from shelfsync.operators.lookup import join_lookup
from shelfsync.settings import Settings
from shelfsync.sources import streams
from shelfsync.sources.streams import Stream
from shelfsync.sources.tables import COLUMNS

LINEAGE_COLUMNS = ("response_seq", "item_no", "extract_id")

# JSON paths of purchase order columns in the detail response's header. Columns not listed here
# are read from the header field of the same name.
_PURCHASE_DETAIL_PATHS = {
    "supplier_number": ("supplier", "supplierNumber"),
    "supplier_name": ("supplier", "supplierName"),
    "supplier_agreement_number": ("supplier", "supplierAgreementNumber"),
    "supplier_agreement": ("supplier", "supplierAgreement"),
    "payment_terms": ("supplier", "paymentTerms"),
    "delivery_method": ("supplier", "deliveryMethod"),
    "delivery_method_name": ("supplier", "deliveryMethodName"),
    "transport_condition": ("supplier", "transportCondition"),
    "forwarder": ("supplier", "forwarder"),
    "delivery_address_name1": ("deliveryAddress", "name1"),
    "delivery_address_name2": ("deliveryAddress", "name2"),
    "delivery_address_address1": ("deliveryAddress", "address1"),
    "delivery_address_postal_code": ("deliveryAddress", "postalCode"),
    "delivery_address_city": ("deliveryAddress", "city"),
    "delivery_address_country_code": ("deliveryAddress", "countryCode"),
    "buyer_contact_name": ("buyerContact", "name"),
    "buyer_contact_email": ("buyerContact", "email"),
}
_SHARED_PURCHASE_FIELDS = (
    "purchase_number",
    "status",
    "create_date",
    "warehouse",
    "external_order_number",
    "supplier_order_number",
    "shipped_date",
    "supplier_number",
    "supplier_name",
)
_SUMMARY_FLAG_DEFAULTS = {"is_open": "true", "is_received": "false"}
_PRODUCT_GROUPS = {"company_group": TEXT, "financial_category": TEXT}


def _omit_columns(columns: json.Schema, *names: str) -> dict:
    return {name: sql_type for name, sql_type in columns.items() if name not in names}


_PURCHASE_HEADER_FIELDS = _omit_columns(
    streams.PURCHASE_ORDERS.fields,
    *_SUMMARY_FLAG_DEFAULTS,
    "purchase_rows",
    "shipments",
)
_PURCHASE_HEADER_PATHS = {
    name: _PURCHASE_DETAIL_PATHS.get(name, (camel_case(name),))
    for name in _PURCHASE_HEADER_FIELDS
}
_REPORT_FIELD_ALIASES = {"row_position": "position"}
_PARTS = ("page", "detail")
_PAGINATION_SCHEMA = {"paginationInfo": {"totalPages": TEXT}}

# Record schemas of list pages that differ from their stream's schema.
_LISTING_FIELDS = {
    streams.PRODUCTS: {
        **_omit_columns(streams.PRODUCTS.fields, "warehouse_stock", *_PRODUCT_GROUPS),
        "product_groups_and_categories": _PRODUCT_GROUPS,
        "warehouse": TEXT,
        "available_balance": NUMBER,
    },
    streams.CUSTOMER_ORDERS: _omit_columns(
        streams.CUSTOMER_ORDERS.fields, "order_rows"
    ),
    streams.PURCHASE_ORDERS: dict.fromkeys(
        [*_SHARED_PURCHASE_FIELDS, *_SUMMARY_FLAG_DEFAULTS], TEXT
    ),
    streams.REPORT_ROWS: {
        _REPORT_FIELD_ALIASES.get(name, name): dtype
        for name, dtype in streams.REPORT_ROWS.fields.items()
    },
}


def _get_listing_fields(stream: Stream) -> json.Schema:
    return _LISTING_FIELDS.get(stream, stream.fields)


def _purchase_detail_schema() -> json.Schema:
    header: dict = {}
    for *parents, field in _PURCHASE_HEADER_PATHS.values():
        (header.setdefault(parents[0], {}) if parents else header)[field] = TEXT
    return {"header": header, "rows": TEXT, "shipments": TEXT}


class _ParseSpec(NamedTuple):
    """The output type, expected ``body`` schema and SQL expressions for parsing a page or detail.

    ``regular`` is a template applied to a body that matches the schema; ``irregular`` is the
    fallback expression, which reads any other body from ``doc``.
    """

    shape: str | json.Schema | list
    body: json.Schema | list
    regular: str
    irregular: str

    def value(self, parsed: str, condition: str = "true") -> str:
        return f"coalesce({self.regular.replace('{}', parsed)}, {when(condition, self.irregular)})"


def _parts(stream: Stream) -> dict[str, _ParseSpec]:
    """Return the parse specs for a stream's list page and, if it has one, its detail response."""
    fields = json.schema_for_columns(_get_listing_fields(stream))
    list_key = stream.list_key
    body, page = (
        ({list_key: [fields], **_PAGINATION_SCHEMA}, f"{{}}.{list_key}")
        if list_key
        else ([fields], "{}")
    )
    specs = {
        "page": _ParseSpec(
            [fields],
            body,
            page,
            json.parse_objects_individually("doc", fields, list_key),
        )
    }
    if stream is streams.CUSTOMER_ORDERS:
        rows = json.get_field("doc", "orderRows")
        specs["detail"] = _ParseSpec(TEXT, {"orderRows": TEXT}, "{}.orderRows", rows)
    if stream is streams.PURCHASE_ORDERS:
        schema = _purchase_detail_schema()
        is_non_empty_object = r"""body RLIKE r'^\s*\{\s*"'"""
        parsed = when(is_non_empty_object, json.parse("doc", schema))
        specs["detail"] = _ParseSpec(
            schema, schema, when(is_non_empty_object, "{}"), parsed
        )
    return specs


# Output schema of ``parse_responses`` when all streams are selected.
PARSED_COLUMNS = {
    **_omit_columns(COLUMNS["commerce_responses"], "fetched_at"),
    "outcome": TEXT,
    "total_pages": TEXT,
    **{
        f"{stream.name}_{part}": json.to_sql_type(spec.shape)
        for stream in streams.STREAMS
        for part, spec in _parts(stream).items()
    },
}


def parse_responses(
    replies: DataFrame, selected_streams: Sequence[Stream]
) -> DataFrame:
    """Add ``outcome`` to the latest responses and replace valid bodies with their declared fields.

    The extractors in this module accept the result in place of raw responses, without reparsing.
    """
    schemas, parts = {}, {}
    for stream in selected_streams:
        for part, spec in _parts(stream).items():
            name = f"{stream.name}_{part}"
            is_detail = part == "detail"
            condition = f"stream_name = '{stream.name}' AND (call_kind = 'detail') = {is_detail}"
            schemas[name], parts[name] = (condition, spec.body), spec.value(
                name, condition
            )
    paginated_bodies = [
        *(f"{s.name}_page" for s in selected_streams if s.list_key),
        json.parse("doc", _PAGINATION_SCHEMA),
    ]
    total_pages = ", ".join(
        f"{body}.paginationInfo.totalPages" for body in paginated_bodies
    )
    return project(
        parse_bodies(replies, schemas),
        *COMMERCE_CALL_KEY,
        "response_seq",
        "http_status",
        "outcome",
        body=when("outcome != 'good'", "body"),
        total_pages=when("call_kind = 'list'", f"coalesce({total_pages})"),
        **parts,
    )


def get_page_sizes(parsed: DataFrame, selected_streams: Sequence[Stream]) -> DataFrame:
    """Return parsed list responses with record counts, as ``audit.get_latest_attempts`` expects."""
    sizes = {
        stream.name: f"array_size(array_compact({stream.name}_page))"
        for stream in selected_streams
    }
    return with_columns(
        parsed.filter("call_kind = 'list'"),
        is_good="outcome = 'good'",
        records=case_by_key("stream_name", sizes),
        total_pages=json.cast_value("total_pages", INTEGER),
    )


def _filter_responses(replies: DataFrame, stream: Stream, call_kind: str) -> DataFrame:
    """Filter responses by stream and call kind, dropping the parsed columns of other streams."""
    other_streams = (other.name for other in streams.STREAMS if other is not stream)
    excluded_columns = {f"{name}_{part}" for name in other_streams for part in _PARTS}
    filtered = replies.filter(
        f"stream_name = {literal(stream.name)} AND call_kind = {literal(call_kind)}"
    )
    return project(
        filtered, *(name for name in replies.columns if name not in excluded_columns)
    )


def _with_part(replies: DataFrame, stream: Stream, part: str) -> DataFrame:
    """Return valid responses with a parsed ``page`` or ``detail`` column."""
    if (column := f"{stream.name}_{part}") in replies.columns:
        return replies.filter("outcome = 'good'").withColumnRenamed(column, part)
    spec = _parts(stream)[part]
    valid = parse_bodies(replies, {"parsed": ("true", spec.body)}).filter(
        "outcome = 'good'"
    )
    return project(valid, "*", **{part: spec.value("parsed")})


def _explode_pages(pages: DataFrame, stream: Stream) -> DataFrame:
    return explode_records(_with_part(pages, stream, "page"), "page")


def _extract_typed_records(
    pages: DataFrame, stream: Stream, kept: Sequence[str] = ()
) -> DataFrame:
    typed_columns = json.cast_columns("record", _get_listing_fields(stream))
    return project(
        _explode_pages(pages, stream), *LINEAGE_COLUMNS, *kept, **typed_columns
    )


def extract_listed_keys(replies: DataFrame, stream: Stream) -> DataFrame:
    """Return each listed ``record_key`` with its extraction and page. Requires a string key."""
    key = json.text(f"record.{camel_case(stream.key[0])}")
    records = _explode_pages(_filter_responses(replies, stream, "list"), stream)
    return project(records, "extract_id", "response_seq", record_key=key).filter(
        "record_key != ''"
    )


def _or_empty(text: str) -> str:
    return f"coalesce({text}, '')"


def _array_text(value: str) -> str:
    return when(json.is_array(value), json.text(value))


def suppliers(replies: DataFrame, settings: Settings) -> DataFrame:
    """Extract supplier companies, including duplicates and records with missing keys."""
    stream = streams.SUPPLIERS
    return _extract_typed_records(_filter_responses(replies, stream, "list"), stream)


def agreements(replies: DataFrame, settings: Settings) -> DataFrame:
    """Extract active supplier agreements."""
    stream = streams.AGREEMENTS
    return _extract_typed_records(
        _filter_responses(replies, stream, "list"), stream
    ).filter("active")


def availability(replies: DataFrame, settings: Settings) -> DataFrame:
    """Extract stock per product in each of the configured warehouses."""
    stream = streams.AVAILABILITY
    records = _extract_typed_records(_filter_responses(replies, stream, "list"), stream)
    keyed = with_columns(records, **{name: _or_empty(name) for name in stream.key})
    return keyed.filter(in_warehouses("warehouse", settings.warehouses))


def _extract_daily_report(replies: DataFrame, stream: Stream) -> DataFrame:
    """Extract a daily report, defaulting ``change_date`` to midnight UTC on the report day."""
    columns = json.cast_columns("record", _get_listing_fields(stream))
    is_date_missing = f"{_or_empty('record.changeDate')} = ''"
    columns["change_date"] = (
        f"if({is_date_missing}, {utc_midnight('report_day')}, {columns['change_date']})"
    )
    return project(
        _explode_pages(_filter_responses(replies, stream, "list"), stream),
        *LINEAGE_COLUMNS,
        "report_day",
        **{
            name: columns[_REPORT_FIELD_ALIASES.get(name, name)]
            for name in stream.fields
        },
    )


def report_headers(replies: DataFrame, settings: Settings) -> DataFrame:
    """Extract the daily report of order headers."""
    headers = _extract_daily_report(replies, streams.REPORT_HEADERS)
    return with_columns(headers, customer_number=_or_empty("customer_number"))


def report_rows(replies: DataFrame, settings: Settings) -> DataFrame:
    """Extract the daily report of order lines."""
    return _extract_daily_report(replies, streams.REPORT_ROWS)


def products(replies: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate per-warehouse records into one row per extraction and product.

    Attributes come from the product's first record; ``warehouse_stock`` lists the stock of every
    record in arrival order.
    """
    stream = streams.PRODUCTS
    records = _extract_typed_records(_filter_responses(replies, stream, "list"), stream)
    attributes = struct(
        *_omit_columns(
            stream.fields, "product_number", "warehouse_stock", *_PRODUCT_GROUPS
        ),
        **{name: f"product_groups_and_categories.{name}" for name in _PRODUCT_GROUPS},
    )
    stock = struct(
        warehouse=_or_empty("warehouse"), available_balance=or_zero("available_balance")
    )
    sort_key = struct("response_seq", "item_no")
    aggregated = summarize(
        records.filter("product_number != ''"),
        "extract_id",
        "product_number",
        arrival=f"min({sort_key})",
        attributes=f"min_by({attributes}, {sort_key})",
        entries=f"sort_array(collect_list({struct(arrival=sort_key, stock=stock)}))",
    )
    output_columns = ("arrival.*", "extract_id", "product_number", "attributes.*")
    return project(aggregated, *output_columns, warehouse_stock="entries.stock")


def find_required_fallbacks(replies: DataFrame) -> DataFrame:
    """Return fallback link responses for listed products where the full listing got HTTP 400."""
    rejected = _filter_responses(replies, streams.LINKS, "list").filter(
        "http_status = 400"
    )
    pages = _filter_responses(replies, streams.PRODUCTS, "list")
    affected = join_lookup(
        pages, rejected.select("extract_id").distinct(), ["extract_id"], "left_semi"
    )
    keys = extract_listed_keys(affected, streams.PRODUCTS).drop("response_seq")
    fallbacks = _filter_responses(replies, streams.LINKS, "fallback")
    return join_lookup(
        fallbacks, keys.distinct(), ["extract_id", "record_key"], "left_semi"
    )


def links(
    replies: DataFrame, settings: Settings, fallbacks: DataFrame | None = None
) -> DataFrame:
    """Extract product-to-agreement links from the full listing and per-product fallback calls.

    Pass ``fallbacks`` to reuse an existing result of ``find_required_fallbacks``.
    """
    stream = streams.LINKS
    fallbacks = find_required_fallbacks(replies) if fallbacks is None else fallbacks
    pages = union_all([_filter_responses(replies, stream, "list"), fallbacks])
    return _extract_typed_records(pages, stream, kept=["call_kind"])


def _with_details(summaries: DataFrame, details: DataFrame) -> DataFrame:
    """Left join each order's latest detail. Dedup and join share one shuffle of parsed rows."""
    join_keys = ["extract_id", "record_key"]
    return summaries.join(
        keep_first(details, join_keys, "detail_seq DESC"), join_keys, "left"
    )


def extract_order_summaries(replies: DataFrame) -> DataFrame:
    """Extract customer order summaries from the list pages, without order lines."""
    stream = streams.CUSTOMER_ORDERS
    summaries = _extract_typed_records(
        _filter_responses(replies, stream, "list"), stream
    )
    keyed = summaries.filter("order_number != ''")
    return with_columns(keyed, customer_number=_or_empty("customer_number"))


def extract_order_details(replies: DataFrame) -> DataFrame:
    """Extract ``order_rows`` from valid detail responses as JSON text, or null if not an array."""
    stream = streams.CUSTOMER_ORDERS
    return project(
        _with_part(_filter_responses(replies, stream, "detail"), stream, "detail"),
        "extract_id",
        "record_key",
        detail_seq="response_seq",
        order_rows=_array_text("detail"),
    )


def customer_orders(replies: DataFrame, settings: Settings) -> DataFrame:
    """Join order summaries to their order lines. Orders whose detail call failed have no lines."""
    summaries = extract_order_summaries(replies)
    details = extract_order_details(replies)
    return project(
        _with_details(project(summaries, "*", record_key="order_number"), details),
        *summaries.columns,
        order_rows="coalesce(order_rows, '[]')",
        row_count=or_zero("json_array_length(order_rows)"),
        has_detail="order_rows IS NOT NULL",
    )


def _extract_purchase_details(replies: DataFrame) -> DataFrame:
    """Extract valid purchase details with a flat, untyped JSON header (null for empty details)."""
    stream = streams.PURCHASE_ORDERS
    paths = _PURCHASE_HEADER_PATHS.items()
    header = struct(
        **{name: ".".join(("detail.header", *path)) for name, path in paths}
    )
    return project(
        _with_part(_filter_responses(replies, stream, "detail"), stream, "detail"),
        "extract_id",
        "record_key",
        detail_seq="response_seq",
        header=when("detail IS NOT NULL", header),
        purchase_rows=_array_text("detail.rows"),
        shipments=_array_text("detail.shipments"),
    )


def purchase_orders(replies: DataFrame, settings: Settings) -> DataFrame:
    """Join purchase summaries for the configured warehouses to their details.

    Detail values take precedence unless they are missing or empty. ``is_open`` and
    ``is_received`` come only from the summaries.
    """
    stream = streams.PURCHASE_ORDERS
    warehouse_filter = in_warehouses(json.text("record.warehouse"), settings.warehouses)
    summaries = project(
        _explode_pages(_filter_responses(replies, stream, "list"), stream).filter(
            warehouse_filter
        ),
        *LINEAGE_COLUMNS,
        "record",
        record_key=json.text("record.purchaseNumber"),
    ).filter("record_key != ''")
    shared_columns = {
        name: f"coalesce({non_empty(f'header.{name}')}, record.{camel_case(name)})"
        for name in _SHARED_PURCHASE_FIELDS
    }
    joined = _with_details(summaries, _extract_purchase_details(replies))
    return project(
        project(joined, "*", **shared_columns),
        *LINEAGE_COLUMNS,
        has_detail="header IS NOT NULL",
        **{
            name: json.cast_value(name, _PURCHASE_HEADER_FIELDS[name])
            for name in shared_columns
        },
        **{
            name: f"coalesce({json.cast_value(f'record.{camel_case(name)}', BOOLEAN)}, {default})"
            for name, default in _SUMMARY_FLAG_DEFAULTS.items()
        },
        **{
            name: json.cast_value(f"header.{name}", sql_type)
            for name, sql_type in _omit_columns(
                _PURCHASE_HEADER_FIELDS, *shared_columns
            ).items()
        },
        purchase_rows="coalesce(purchase_rows, '[]')",
        shipments="coalesce(shipments, '[]')",
        row_count=or_zero("json_array_length(purchase_rows)"),
    )


EXTRACTORS: dict[Stream, Callable[[DataFrame, Settings], DataFrame]] = {
    streams.SUPPLIERS: suppliers,
    streams.AGREEMENTS: agreements,
    streams.LINKS: links,
    streams.PRODUCTS: products,
    streams.AVAILABILITY: availability,
    streams.CUSTOMER_ORDERS: customer_orders,
    streams.PURCHASE_ORDERS: purchase_orders,
    streams.REPORT_HEADERS: report_headers,
    streams.REPORT_ROWS: report_rows,
}


def to_staged_schema(stream: Stream, extracted: DataFrame) -> DataFrame:
    """Cast an extracted stream to its staged schema, with lineage columns replacing ``src_seq``."""
    if stream is streams.PRODUCTS:
        entry = struct(
            warehouse="entry.warehouse", availableBalance="entry.available_balance"
        )
        renamed = f"transform(warehouse_stock, entry -> {entry})"
        extracted = with_columns(extracted, warehouse_stock=renamed)
    source_types = dict(extracted.dtypes)
    staged_types = stream.staged_columns
    columns = {
        name: convert(name, source_types[name], staged_types[name])
        for name in stream.fields
    }
    return project(extracted, *LINEAGE_COLUMNS, **columns)
