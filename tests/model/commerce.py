"""Commerce API record extraction and response audits."""

from collections import Counter
from datetime import date

from tests.model.values import (
    STREAM_KEYS,
    WAREHOUSES,
    InvalidJson,
    RawJsonNumber,
    get_nested,
    distinct,
    dump,
    first_non_null,
    flag,
    group_by,
    load,
    start_of_day,
    moment,
    number,
    enumerate_objects,
    pick,
    text,
    are_valid_keys,
    whole,
)

CALL_KEY = (
    "extract_id",
    "stream_name",
    "call_kind",
    "record_key",
    "report_day",
    "page_no",
)
LIST_KEYS = {
    "suppliers": ["SupplierList"],
    "supplier_agreements": ["SupplierAgreementList"],
    "product_supplier_agreements": ["productSupplierAgreementList"],
    "products": [],
    "product_availability": ["productAvailabilityList"],
    "customer_orders": [],
    "purchase_orders": ["purchaseOrderList"],
    "reports_order_headers": ["orderHeaderList"],
    "reports_order_rows": ["orderRowList"],
}


def get_final_replies(replies, call):
    latest_replies = (
        max(rows, key=lambda r: r["response_seq"])
        for rows in group_by(replies, *call).values()
    )
    return sorted(latest_replies, key=lambda reply: reply["response_seq"])


def parse_valid_replies(replies):
    parsed = ({**r, "doc": load(r["body"])} for r in replies if r["http_status"] == 200)
    return sorted(
        (r for r in parsed if r["doc"] is not InvalidJson),
        key=lambda r: r["response_seq"],
    )


def _filter_replies(replies, stream, kind):
    return [r for r in replies if (r["stream_name"], r["call_kind"]) == (stream, kind)]


def _good(tables, stream, kind="list"):
    return parse_valid_replies(
        get_final_replies(
            _filter_replies(tables["commerce_responses"], stream, kind), CALL_KEY
        )
    )


def page(reply):
    return get_nested(reply["doc"], *LIST_KEYS.get(reply["stream_name"], [None]))


def _iter_records(replies):
    for reply in replies:
        for item_no, record in enumerate_objects(page(reply)):
            yield reply, {
                **pick(reply, "response_seq extract_id"),
                "item_no": item_no,
            }, record


def _to_camel_case(name):
    return name[0] + name.title().replace("_", "")[1:]


def _read(record, **fields_by_type):
    parsers = {
        "texts": text,
        "numbers": number,
        "wholes": whole,
        "flags": flag,
        "times": moment,
    }
    return {
        name: parsers[field_type](get_nested(record, _to_camel_case(name)))
        for field_type, names in fields_by_type.items()
        for name in names.split()
    }


def extract_suppliers(tables):
    text_fields = """supplier_number name short_name organization_number address1 address2 address3
        postal_code city state country_id company_phone rating manual_rating"""
    return [
        metadata | _read(r, texts=text_fields)
        for _, metadata, r in _iter_records(_good(tables, "suppliers"))
    ]


def extract_supplier_agreements(tables):
    fields = {
        "texts": """name currency_id payment_terms delivery_method incoterms orderer_address1
            orderer_postal_code orderer_city orderer_country_id""",
        "wholes": "supplier_agreement_number capacity",
        "numbers": "manufacturing_lead_time transport_lead_time customs_lead_time",
        "flags": "active make_automatic_purchase",
        "times": "valid_from valid_to",
    }
    records = _iter_records(_good(tables, "supplier_agreements"))
    return [
        metadata | _read(r, **fields)
        for _, metadata, r in records
        if r.get("active") is True
    ]


def extract_product_links(tables):
    stream = "product_supplier_agreements"
    list_replies = get_final_replies(
        _filter_replies(tables["commerce_responses"], stream, "list"), CALL_KEY
    )
    rejected_extract_ids = {
        reply["extract_id"] for reply in list_replies if reply["http_status"] == 400
    }
    product_keys = {
        (row["extract_id"], row["product_number"]) for row in extract_products(tables)
    }
    fallback_replies = [
        reply
        for reply in _good(tables, stream, "fallback")
        if reply["extract_id"] in rejected_extract_ids
        and (reply["extract_id"], reply["record_key"]) in product_keys
    ]
    fields = {
        "texts": """product_number supplier_agreement_name supplier_name
            supplier_agreement_currency_id supplier_product_number supplier_product_name
            statistical_number country product_unit_id purchase_product_unit""",
        "wholes": """supplier_agreement_number supplier_agreement_production_leadtime_hours
            supplier_agreement_transport_leadtime_hours""",
        "numbers": """price vat_percent manufacturing_lead_time_hour
            quantity_per_purchase_product_unit""",
        "flags": "inactive use_other_purchase_unit",
    }
    return [
        metadata | pick(reply, "call_kind") | _read(record, **fields)
        for reply, metadata, record in _iter_records(
            _good(tables, stream) + fallback_replies
        )
    ]


def extract_products(tables):
    text_fields = """product_number product_name product_unit currency country_of_origin supply_mode
        manufacturer manufacturer_product_number gtin_number_list statistical_category1
        statistical_category2 statistical_category3"""
    products = {}
    for _, metadata, record in _iter_records(_good(tables, "products")):
        row = _read(
            record,
            texts=text_fields,
            numbers="cost",
            flags="enabled",
            times="create_date",
        )
        groups = record.get("productGroupsAndCategories")
        row |= _read(groups, texts="company_group financial_category")
        row |= {"extract_id": metadata["extract_id"], "warehouse_stock": []}
        if row["product_number"]:
            product = products.setdefault(
                (metadata["extract_id"], row["product_number"]), row
            )
            product["warehouse_stock"].append(
                {
                    "warehouse": text(record.get("warehouse")) or "",
                    "available_balance": number(record.get("availableBalance")) or 0,
                }
            )
    return list(products.values())


def extract_availability(tables):
    fields = {
        "texts": "product_number warehouse warehouse_name",
        "numbers": """physical_balance available_balance_now blocked_balance ordered_quantity
            quantity_on_next_receiving total_expected_receiving_from_purchase
            total_expected_receiving_from_warehouse_transfer
            total_expected_receiving_from_return""",
        "times": "next_receiving_date change_date",
    }
    records = _iter_records(_good(tables, "product_availability"))
    rows = [metadata | _read(record, **fields) for _, metadata, record in records]
    in_scope_rows = [row for row in rows if row["warehouse"] in WAREHOUSES]
    return [
        row | {"product_number": row["product_number"] or ""} for row in in_scope_rows
    ]


def _get_details_by_key(tables, stream):
    return {
        (r["extract_id"], r["record_key"]): r["doc"]
        for r in _good(tables, stream, "detail")
    }


def _list_or_empty(value):
    return value if isinstance(value, list) else []


def _parse_order_header(record):
    text_fields = (
        "order_number order_number_external order_type order_status customer_name"
    )
    header = _read(
        record, texts=text_fields, times="order_date change_date", numbers="total_price"
    )
    return header | {"customer_number": text(record.get("customerNumber")) or ""}


def extract_customer_orders(tables):
    details = _get_details_by_key(tables, "customer_orders")
    orders = []
    for _, metadata, record in _iter_records(_good(tables, "customer_orders")):
        order = (
            metadata
            | _parse_order_header(record)
            | _read(record, times="asked_delivery_date sla_date")
        )
        rows = _list_or_empty(
            get_nested(
                details.get((metadata["extract_id"], order["order_number"])),
                "orderRows",
            )
        )
        if order["order_number"]:
            orders.append(order | {"order_rows": dump(rows), "row_count": len(rows)})
    return orders


def _parse_purchase_order(summary, detail):
    header = get_nested(detail, "header")
    supplier = get_nested(header, "supplier")
    shared_fields = """purchase_number status warehouse external_order_number supplier_order_number
        supplier_number supplier_name"""
    coalesced = {}
    for name in map(
        _to_camel_case, [*shared_fields.split(), "create_date", "shipped_date"]
    ):
        value = get_nested(
            supplier if name in ("supplierNumber", "supplierName") else header, name
        )
        coalesced[name] = summary.get(name) if value in (None, "") else value
    agreement_fields = """supplier_agreement payment_terms delivery_method delivery_method_name
        transport_condition forwarder"""
    address_fields = "name1 name2 address1 postal_code city country_code"
    nested_fields = {"delivery_address": address_fields, "buyer_contact": "name email"}
    return {
        **_read(coalesced, texts=shared_fields, times="create_date shipped_date"),
        **_read(supplier, texts=agreement_fields, wholes="supplier_agreement_number"),
        **_read(header, texts="reference notes", times="requested_delivery_date"),
        **{
            f"{parent}_{name}": value
            for parent, names in nested_fields.items()
            for name, value in _read(
                get_nested(header, _to_camel_case(parent)), texts=names
            ).items()
        },
        "has_detail": isinstance(detail, dict) and bool(detail),
        "is_open": summary.get("isOpen") is not False,
        "is_received": summary.get("isReceived") is True,
        "purchase_rows": dump(_list_or_empty(get_nested(detail, "rows"))),
        "shipments": dump(_list_or_empty(get_nested(detail, "shipments"))),
        "row_count": len(_list_or_empty(get_nested(detail, "rows"))),
    }


def extract_purchase_orders(tables):
    details = _get_details_by_key(tables, "purchase_orders")
    return [
        metadata
        | _parse_purchase_order(
            summary,
            details.get((metadata["extract_id"], text(summary["purchaseNumber"]))),
        )
        for _, metadata, summary in _iter_records(_good(tables, "purchase_orders"))
        if text(summary.get("purchaseNumber"))
        and summary.get("warehouse") in WAREHOUSES
    ]


def _parse_report_dates(reply, record):
    is_date_missing = record.get("changeDate") in (None, "")
    change_date = (
        start_of_day(reply["report_day"])
        if is_date_missing
        else moment(record["changeDate"])
    )
    return {"report_day": reply["report_day"], "change_date": change_date}


def extract_report_headers(tables):
    return [
        metadata
        | _parse_order_header(r)
        | _read(r, texts="currency warehouse")
        | _parse_report_dates(reply, r)
        for reply, metadata, r in _iter_records(_good(tables, "reports_order_headers"))
    ]


def _parse_report_rows(replies):
    fields = {
        "texts": """order_number order_row_status product_number product_name
            supplier_product_number currency warehouse""",
        "numbers": "quantity unit_price vat_percent",
        "times": "expected_delivery_date",
    }
    return [
        metadata
        | _read(r, **fields)
        | _parse_report_dates(reply, r)
        | {"row_position": whole(r.get("position"))}
        for reply, metadata, r in _iter_records(replies)
    ]


def extract_report_rows(tables):
    return _parse_report_rows(_good(tables, "reports_order_rows"))


EXTRACTORS = {
    "suppliers": (extract_suppliers, None),
    "supplier_agreements": (extract_supplier_agreements, None),
    "product_supplier_agreements": (extract_product_links, None),
    "products": (extract_products, "create_date"),
    "product_availability": (extract_availability, "change_date"),
    "customer_orders": (extract_customer_orders, "change_date"),
    "purchase_orders": (extract_purchase_orders, "create_date"),
    "reports_order_headers": (extract_report_headers, "change_date"),
    "reports_order_rows": (extract_report_rows, "change_date"),
}


def extract_commerce_run(tables):
    input_bookmarks = {
        r["stream_name"]: r["replication_key_value"] for r in tables["stream_bookmarks"]
    }
    report = []
    for name, (extract, column) in EXTRACTORS.items():
        rows = extract(tables)
        timestamps = (
            [moment(input_bookmarks.get(name)), *(row[column] for row in rows)]
            if column
            else []
        )
        report.append(
            {
                "stream_name": name,
                "records": len(rows),
                "extractions": len({row["extract_id"] for row in rows}),
                "replication_key": column and _to_camel_case(column),
                "bookmark": max(filter(None, timestamps), default=None),
            }
        )
    return report


def get_input_bookmarks(tables):
    rows = (
        row for row in tables["stream_bookmarks"] if EXTRACTORS[row["stream_name"]][1]
    )
    return {row["stream_name"]: moment(row["replication_key_value"]) for row in rows}


def trusted(tables, stream, rows):
    """Return rows from extractions that precede the stream's first extraction with missing pages."""
    list_replies = _filter_replies(tables["commerce_responses"], stream, "list")
    audit_rows = paging_audit({"commerce_responses": list_replies})
    incomplete_extract_ids = [
        audit_row["extract_id"]
        for audit_row in audit_rows
        if audit_row["missing_pages"]
    ]
    return [
        row
        for row in rows
        if all(row["extract_id"] < extract_id for extract_id in incomplete_extract_ids)
    ]


def extract_next_run(tables):
    report = []
    for name, key_columns in STREAM_KEYS.items():
        (extract, column), existing_rows = EXTRACTORS[name], distinct(tables[name])
        timestamps = [
            get_input_bookmarks(tables).get(name),
            *(moment(row.get(column)) for row in existing_rows),
        ]
        start = previous_bookmark = max(filter(None, timestamps), default=None)
        if previous_bookmark and name == "reports_order_rows":
            start = start_of_day(previous_bookmark.date())
        extracted_rows = extract(tables)
        batch_rows = [
            row
            for row in extracted_rows
            if not start or (row.get("change_date") or start) >= start
        ]
        timestamps += [row.get(column) for row in trusted(tables, name, batch_rows)]
        batch_keys = {
            k for k in group_by(batch_rows, *key_columns) if are_valid_keys(*k)
        }
        existing_keys = set(group_by(existing_rows, *key_columns))
        report.append(
            {
                "stream_name": name,
                "previous": previous_bookmark,
                "skipped": len(extracted_rows) - len(batch_rows),
                "appended": len(batch_rows),
                "new_keys": len(batch_keys - existing_keys),
                "replaced_keys": len(batch_keys & existing_keys),
                "records": len(existing_rows) + len(batch_rows),
                "bookmark": max(filter(None, timestamps), default=None),
            }
        )
    return report


def page_records(tables):
    pages = [
        r
        for r in tables["commerce_responses"]
        if r["call_kind"] in ("list", "fallback")
    ]
    return list(_iter_records(parse_valid_replies(get_final_replies(pages, CALL_KEY))))


def schema_drift(tables):
    type_labels = {
        str: "strings",
        RawJsonNumber: "numbers",
        bool: "flags",
        type(None): "null_values",
    }
    record_counts = Counter()
    type_counts_by_field = {}
    for reply, _, record in page_records(tables):
        record_counts[reply["stream_name"]] += 1
        for name, value in record.items():
            type_counts = type_counts_by_field.setdefault(
                (reply["stream_name"], name), Counter()
            )
            type_counts[type_labels.get(type(value), "nested")] += 1
    return [
        {
            "stream_name": stream,
            "field": name,
            "absent": record_counts[stream] - type_counts.total(),
        }
        | {label: type_counts[label] for label in (*type_labels.values(), "nested")}
        for (stream, name), type_counts in type_counts_by_field.items()
    ]


def daily_extract_counts(tables):
    rows = []
    for stream in ("reports_order_headers", "reports_order_rows"):
        pages_by_day = group_by(_good(tables, stream), "report_day")
        for day in (date(2025, 7, day_of_month) for day_of_month in range(1, 15)):
            pages = pages_by_day[day,]
            rows.append(
                {
                    "stream_name": stream,
                    "report_day": day,
                    "pages": len(pages),
                    "records": len(list(_iter_records(pages))),
                    "extractions": len({reply["extract_id"] for reply in pages}),
                }
            )
    return rows


def paging_audit(tables):
    list_replies = [
        reply for reply in tables["commerce_responses"] if reply["call_kind"] == "list"
    ]
    rows = []
    for replies in group_by(
        list_replies, "extract_id", "stream_name", "report_day"
    ).values():
        final_replies = get_final_replies(replies, CALL_KEY)
        valid_replies = [
            reply
            for reply in parse_valid_replies(final_replies)
            if isinstance(page(reply), list)
        ]
        reported_page_counts = {
            whole(get_nested(r["doc"], "paginationInfo", "totalPages"))
            for r in valid_replies
        } - {None}
        paginated_replies = [
            reply for reply in final_replies if reply["page_no"] is not None
        ]
        expected_page_count = max(
            reported_page_counts
            or [reply["page_no"] for reply in paginated_replies]
            or [0]
        )
        expected_pages = range(1, expected_page_count + 1)
        received_pages = {
            reply["page_no"]
            for reply in valid_replies
            if (reply["page_no"] or 0) in expected_pages
        }
        rows.append(
            pick(replies[0], "extract_id stream_name report_day")
            | {
                "first_seq": min(reply["response_seq"] for reply in replies),
                "expected_pages": expected_page_count,
                "missing_pages": len(expected_pages) - len(received_pages),
                "first_missing": next(
                    (
                        page_no
                        for page_no in expected_pages
                        if page_no not in received_pages
                    ),
                    None,
                ),
                "drift_pages": sum(
                    reply["page_no"] > expected_page_count
                    and reply["http_status"] == 400
                    for reply in paginated_replies
                ),
                "records": len(list(_iter_records(valid_replies))),
            }
        )
    return rows


def stream_extract_report_rows(tables):
    pages = parse_valid_replies(
        _filter_replies(tables["commerce_responses"], "reports_order_rows", "list")
    )
    valid_rows = [
        r
        for r in _parse_report_rows(pages)
        if r["change_date"] and are_valid_keys(r["order_number"])
    ]
    columns = """order_number response_seq order_row_status product_number quantity unit_price
        warehouse change_date"""
    latest_by_key = {}
    for row in sorted(valid_rows, key=lambda row: row["change_date"]):
        position = first_non_null(row["row_position"], 0)
        latest_by_key[row["order_number"], position] = pick(row, columns) | {
            "row_position": position
        }
    return list(latest_by_key.values())


def stream_order_details(tables):
    replies = tables["commerce_responses"]
    orders = {}
    for _, metadata, record in _iter_records(
        parse_valid_replies(_filter_replies(replies, "customer_orders", "list"))
    ):
        order = pick(
            metadata | _parse_order_header(record),
            "extract_id order_number order_status total_price",
        )
        if order["order_number"]:
            key = (metadata["extract_id"], order["order_number"])
            orders[key] = order | {"detail_seq": None, "row_count": 0}
    for reply in parse_valid_replies(
        _filter_replies(replies, "customer_orders", "detail")
    ):
        rows = get_nested(reply["doc"], "orderRows")
        key = (reply["extract_id"], reply["record_key"])
        if isinstance(rows, list) and key in orders:
            orders[key] |= {"detail_seq": reply["response_seq"], "row_count": len(rows)}
    return list(orders.values())
