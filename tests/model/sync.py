"""Reference model of the sync, processing one record and one extraction at a time."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from itertools import count

from tests.model.commerce import EXTRACTORS, get_input_bookmarks, trusted
from tests.model.platform import verdict
from tests.model.values import (
    STREAM_KEYS,
    RUN_TIME,
    WAREHOUSES,
    RawJsonNumber,
    round_to_cents,
    current,
    get_nested,
    distinct,
    dump,
    first_non_null,
    group_by,
    items,
    valid_amount_or_zero,
    load,
    moment,
    number,
    pick,
    second,
    text,
    trim,
    are_valid_keys,
    whole,
    format_utc_timestamp,
)

COMPARED_FIELDS = {
    "products": "name ean_code article_code price status stock_level",
    "suppliers": "name delivery_time",
    "supplierProducts": "name sku_code price delivery_time",
    "sellOrders": "placed total_value completed",
    "buyOrders": "placed total_value completed",
    "buyOrderLines": "quantity subtotal_value",
    "receiptLines": "quantity occurred",
}
PARENTS = {
    "supplierProducts": {"product_id": "products", "supplier_id": "suppliers"},
    "buyOrders": {"supplier_id": "suppliers"},
    "buyOrderLines": {"buy_order_id": "buyOrders", "product_id": "products"},
    "receiptLines": {"buy_order_line_id": "buyOrderLines"},
}
OWNER_ID_COLUMNS = {
    "buyOrders": "supplier_id",
    "buyOrderLines": "buy_order_id",
    "receiptLines": "buy_order_line_id",
}
STREAMS = {
    "products": "products",
    "suppliers": "supplier_agreements",
    "supplierProducts": "product_supplier_agreements",
    "sellOrders": "customer_orders",
    **dict.fromkeys(OWNER_ID_COLUMNS, "purchase_orders"),
}
HTTP_METHODS = {"delete": "DELETE", "create": "POST", "update": "PATCH"}
COUNT_FIELDS = ("stock_level", "delivery_time", "quantity")
AMOUNT_FIELDS = ("price", "total_value", "subtotal_value")
TIMESTAMP_FIELDS = ("placed", "completed", "occurred", "updated_at")


def cleared(row):
    key_fields = pick(row, "entity remote_id")
    return {
        k: None if v in ("", "nan", "None", "NoneZ") else v for k, v in row.items()
    } | key_fields


def snapshots(tables):
    state = defaultdict(dict)
    for row in map(cleared, tables["entity_snapshots"]):
        row |= {name: number(row[name]) for name in COUNT_FIELDS + AMOUNT_FIELDS}
        state[row["entity"]][row["remote_id"]] = row | {
            name: moment(row[name]) for name in TIMESTAMP_FIELDS
        }
    return state


def _id(state, entity, key):
    return get_nested(state[entity], key, "target_id")


def clean_name(value):
    return (value or "").replace("\r", "")[:255] or None


def link_name(link):
    product_name = link["supplier_product_name"]
    return clean_name(
        product_name if trim(product_name) else link["supplier_agreement_name"]
    )


def _clean_code(value, max_length):
    return value[:max_length] if trim(value) else None


def _hours_to_days(*hours):
    total = sum(part or 0 for part in hours)
    return round(Fraction(total, 24)) if total > 0 else None


def stated_days(agreement):
    stages = ("manufacturing", "transport", "customs")
    return _hours_to_days(*(agreement[f"{stage}_lead_time"] for stage in stages))


def _matches_any(value, *words):
    return (value or "").lower() in words


def is_active(link):
    return not _matches_any(link["inactive"], "true")


def get_stock_level(product):
    entries = [
        e for e in items(product["warehouse_stock"]) if e.get("warehouse") in WAREHOUSES
    ]
    return max(
        sum(int(number(entry.get("availableBalance")) or 0) for entry in entries), 0
    )


def find_echo_fields(order):
    fields = ("external_order_number", "reference")
    return [field for field in fields if "restockbot" in (order[field] or "").lower()]


def get_number_or_zero(item, *path):
    return number(get_nested(item, *path)) or 0


def get_line_value(item, block):
    return get_number_or_zero(item, block, "quantity") * get_number_or_zero(
        item, block, "unitPrice"
    )


def get_completion_time(order):
    if trim(order["status"]) != "Received" or order["is_open"] is not False:
        return None
    timestamps = (
        second(item.get("statusChangeDate")) for item in items(order["purchase_rows"])
    )
    return max(filter(None, timestamps), default=None)


def _line_key(order_number, item):
    return f"{order_number}-{whole(item.get('position')) or 0}"


def build_order_lines(order, state):
    lines = {}
    for item in items(order["order_rows"]):
        product = text(get_nested(item, "product", "productNumber"))
        if (
            item.get("supplyMode") != "Freight"
            and product
            and product in state["products"]
        ):
            quantity = int(get_number_or_zero(item, "salesData", "quantity"))
            line = {
                "quantity": quantity,
                "subtotal_value": round_to_cents(
                    quantity * get_number_or_zero(item, "salesData", "unitPrice")
                ),
                "product_id": _id(state, "products", product),
            }
            lines.setdefault(_line_key(order["order_number"], item), line)
    return lines


def _products(tables, state):
    for row in current(tables, "products"):
        values = {
            "name": clean_name(row["product_name"]),
            "ean_code": _clean_code(row["gtin_number_list"], 50),
            "article_code": _clean_code(row["manufacturer_product_number"], 100),
            "price": max(round_to_cents(valid_amount_or_zero(number(row["cost"]))), 0),
            "status": (
                "enabled"
                if _matches_any(row["enabled"], "true", "1", "yes")
                else "disabled"
            ),
            "stock_level": valid_amount_or_zero(get_stock_level(row)),
            "unlimited_stock": False,
            "created_at_remote": second(row["create_date"]),
        }
        yield row["product_number"], values


def _map_suppliers(tables, state):
    for row in current(tables, "supplier_agreements"):
        values = {"name": clean_name(row["name"]), "delivery_time": stated_days(row)}
        yield str(row["supplier_agreement_number"]), values


def _map_supplier_products(tables, state):
    for row in filter(is_active, current(tables, "product_supplier_agreements")):
        product = row["product_number"]
        agreement = str(row["supplier_agreement_number"])
        net_price = (row["price"] or 0) / (
            1 + Fraction(max(row["vat_percent"] or 0, 0), 100)
        )
        stages = ("production", "transport")
        agreement_days = _hours_to_days(
            *(row[f"supplier_agreement_{stage}_leadtime_hours"] for stage in stages)
        )
        values = {
            "product_id": _id(state, "products", product),
            "supplier_id": _id(state, "suppliers", agreement),
            "name": link_name(row),
            "sku_code": _clean_code(row["supplier_product_number"], 100),
            "price": max(valid_amount_or_zero(round_to_cents(net_price)), 0),
            "delivery_time": first_non_null(
                _hours_to_days(row["manufacturing_lead_time_hour"]), agreement_days
            ),
        }
        yield f"{product}_{agreement}", values


def _map_sell_orders(tables, state):
    for row in current(tables, "customer_orders"):
        status = trim(row["order_status"])
        changed_at = second(row["change_date"])
        is_completed = status in (
            "Delivered",
            "Invoiced",
            "Completed",
            "FullyDelivered",
        )
        values = {
            "placed": second(row["order_date"]),
            "total_value": round_to_cents(
                valid_amount_or_zero(number(row["total_price"]))
            ),
            "completed": changed_at if is_completed else None,
            "cancelled": status == "Cancelled" and changed_at is not None,
            "lines": build_order_lines(row, state),
            "items": items(row["order_rows"]),
        }
        yield row["order_number"], values | {
            "order_lines": list(values["lines"].values())
        }


def _get_purchase_metadata(row):
    return {"echo": bool(find_echo_fields(row)), "source": row["purchase_number"]}


def _map_buy_orders(tables, state):
    for row in current(tables, "purchase_orders"):
        total = sum(
            get_line_value(item, "purchaseDataProductUnit")
            for item in items(row["purchase_rows"])
        )
        values = {
            "supplier_id": _id(
                state, "suppliers", text(row["supplier_agreement_number"])
            ),
            "placed": second(row["create_date"]),
            "total_value": (
                valid_amount_or_zero(round_to_cents(total)) if total > -(10**16) else 0
            ),
            "completed": get_completion_time(row),
            "cancelled": trim(row["status"]) == "Cancelled",
        }
        yield row["purchase_number"], values | _get_purchase_metadata(row)


def _iter_purchase_items(tables):
    for row in current(tables, "purchase_orders"):
        if trim(row["status"]) != "Cancelled":
            for item in items(row["purchase_rows"]):
                key = _line_key(row["purchase_number"], item)
                yield row, item, key, text(item.get("productNumber"))


def _map_buy_order_lines(tables, state):
    for row, item, key, product in _iter_purchase_items(tables):
        dates = (
            second(item.get(name))
            for name in ("expectedDeliveryDate", "statusChangeDate")
        )
        values = {
            "buy_order_id": _id(state, "buyOrders", row["purchase_number"]),
            "product_id": _id(state, "products", product),
            "quantity": valid_amount_or_zero(
                int(get_number_or_zero(item, "purchaseDataPurchaseUnit", "quantity"))
            ),
            "subtotal_value": valid_amount_or_zero(
                round_to_cents(get_line_value(item, "purchaseDataProductUnit"))
            ),
            "updated_at": first_non_null(*dates),
        }
        yield key, values | {
            "missing_product": not are_valid_keys(product)
        } | _get_purchase_metadata(row)


def _map_receipt_lines(tables, state):
    for row, item, key, product in _iter_purchase_items(tables):
        stored_timestamp = get_nested(state["receiptLines"], f"RL-{key}", "occurred")
        timestamps = (
            item.get("statusChangeDate"),
            row["shipped_date"],
            stored_timestamp,
            RUN_TIME,
        )
        values = {
            "buy_order_line_id": _id(state, "buyOrderLines", key),
            "quantity": int(
                get_number_or_zero(item, "purchaseDataPurchaseUnit", "receivedQuantity")
            ),
            "occurred": first_non_null(*map(second, timestamps)),
        }
        is_received = _matches_any(row["is_received"], "true", "1")
        if (
            is_received
            and are_valid_keys(product)
            and 1 <= values["quantity"] <= 9999999
        ):
            yield f"RL-{key}", values | _get_purchase_metadata(row)


MAPPINGS = {
    "products": _products,
    "suppliers": _map_suppliers,
    "supplierProducts": _map_supplier_products,
    "sellOrders": _map_sell_orders,
    "buyOrders": _map_buy_orders,
    "buyOrderLines": _map_buy_order_lines,
    "receiptLines": _map_receipt_lines,
}


def _validate_records(entity, tables, state):
    """Yield each mapped record's key, values and first rejection reason (None if valid)."""
    seen_keys = set()
    for key, values in MAPPINGS[entity](tables, state):
        reasons = [
            reason for reason in ("echo", "missing_product") if values.get(reason)
        ]
        reasons += [
            f"missing_{name}"
            for name in ("name", "placed")
            if not values.get(name, True)
        ]
        unresolved_columns = (
            column for column in PARENTS.get(entity, ()) if values[column] is None
        )
        reasons += [
            f"unresolved_{column.removesuffix('_id')}" for column in unresolved_columns
        ]
        reasons += ["repeated_key"] * (key in seen_keys)
        if not reasons:
            seen_keys.add(key)
        yield key, values, first_non_null(*reasons)


def accepted(entity, tables, state):
    return {
        key: values
        for key, values, reason in _validate_records(entity, tables, state)
        if not reason
    }


def differing(entity, values, stored):
    return [
        name for name in COMPARED_FIELDS[entity].split() if values[name] != stored[name]
    ]


def plan(entity, tables, state):
    """Return the entity's planned changes in arrival order."""
    changes = []
    for key, values in accepted(entity, tables, state).items():
        stored = state[entity].get(key)
        owner_column = OWNER_ID_COLUMNS.get(entity)
        if values.get("cancelled"):
            ops = ["delete"] if stored else []
        elif not stored:
            ops = [] if values.get("status") == "disabled" else ["create"]
        elif owner_column and stored[owner_column] not in (None, values[owner_column]):
            ops = ["delete", "create"]
        else:
            ops = ["update"] if differing(entity, values, stored) else []
        for op in ops:
            target_id = None if op == "create" else stored["target_id"]
            changes.append(
                values
                | {"entity": entity, "remote_id": key, "op": op, "target_id": target_id}
            )
    return changes


def plan_all(tables, state=None):
    state = snapshots(tables) if state is None else state
    return [change for entity in MAPPINGS for change in plan(entity, tables, state)]


def _fields(entity):
    return " ".join(["remote_id", *PARENTS.get(entity, ()), COMPARED_FIELDS[entity]])


def _make_plan_model(entity, extra_columns=""):
    columns = f"op target_id {_fields(entity)} {extra_columns}"
    return lambda tables: [
        pick(c, columns) for c in plan(entity, tables, snapshots(tables))
    ]


sync_products = _make_plan_model("products")
sync_suppliers = _make_plan_model("suppliers")
sync_supplier_products = _make_plan_model("supplierProducts")
sync_sell_orders = _make_plan_model("sellOrders")
sync_buy_orders = _make_plan_model("buyOrders")
sync_buy_order_lines = _make_plan_model("buyOrderLines", "updated_at")
sync_receipt_lines = _make_plan_model("receiptLines")


def stream_delivery_status(tables):
    rows = []
    replies_by_request = group_by(
        tables["target_replies"], "entity", "remote_id", "http_method"
    )
    for (_, key, method), replies in replies_by_request.items():
        if key is None or method not in HTTP_METHODS.values():
            continue
        latest_reply = max(replies, key=lambda reply: reply["reply_seq"])
        status = latest_reply["http_status"]
        is_success = status in range(200, 300)
        is_create = is_success and method == "POST"
        created_id = (
            whole(get_nested(load(latest_reply["body"]), "data", "id"))
            if is_create
            else None
        )
        is_deleted = is_success or status == 404
        confirmed_by_method = {
            "POST": created_id is not None,
            "PATCH": status == 200,
            "DELETE": is_deleted,
        }
        if confirmed_by_method[method]:
            outcome = "confirmed"
        elif verdict("target", latest_reply) != "retry":
            outcome = "unconfirmed"
        else:
            outcome = "failed" if len(replies) >= 10 else "retrying"
        rows.append(
            pick(latest_reply, "entity remote_id http_method http_status")
            | {"attempts": len(replies), "last_seq": latest_reply["reply_seq"]}
            | {"created_id": created_id, "outcome": outcome}
        )
    return rows


def _make_logged_responder(tables):
    confirmed = [
        row for row in stream_delivery_status(tables) if row["outcome"] == "confirmed"
    ]
    responses = {
        (row["entity"], row["remote_id"], row["http_method"]): row for row in confirmed
    }
    return lambda c: responses.get((c["entity"], c["remote_id"], HTTP_METHODS[c["op"]]))


def make_success_responder():
    ids = count(10**15)
    return lambda change: {"http_status": 200, "created_id": next(ids)}


def _sync(entity, tables, state, responder):
    changes = [
        change | {"answer": responder(change)} for change in plan(entity, tables, state)
    ]
    for change in changes:
        if change["answer"] and change["op"] == "delete":
            del state[entity][change["remote_id"]]
        elif change["answer"]:
            target_id = first_non_null(
                change["target_id"], change["answer"]["created_id"]
            )
            state[entity][change["remote_id"]] = change | {"target_id": target_id}
    return changes


def sync_all_entities(tables):
    state = snapshots(tables)
    responder = _make_logged_responder(tables)
    rows = []
    for entity in MAPPINGS:
        changes = _sync(entity, tables, state, responder)
        planned_counts = Counter(change["op"] for change in changes)
        confirmed = [change for change in changes if change["answer"]]
        applied_counts = Counter(
            c["op"] for c in confirmed if c["answer"]["http_status"] != 404
        )
        rows.append(
            {"entity": entity, "snapshot_rows": len(state[entity])}
            | {f"planned_{op}s": planned_counts[op] for op in HTTP_METHODS}
            | {f"{op}d": applied_counts[op] for op in HTTP_METHODS}
        )
    return rows


def _project_changes(changes):
    return [pick(change, "entity remote_id op target_id") for change in changes]


def sync_resume_after_stop(tables):
    state = snapshots(tables)
    responder = _make_logged_responder(tables)
    for entity in MAPPINGS:
        _sync(entity, tables, state, responder)
    return _project_changes(plan_all(tables, state))


def sync_first_load(tables):
    state = defaultdict(dict)
    responder = make_success_responder()
    for entity in MAPPINGS:
        _sync(entity, tables, state, responder)
    records = [record for snapshot in state.values() for record in snapshot.values()]
    keys_by_target_id = {record["target_id"]: record["remote_id"] for record in records}
    parents = ("product", "supplier", "buy_order", "buy_order_line")
    return [
        pick(r, "entity remote_id")
        | {f"{p}_key": keys_by_target_id.get(r.get(f"{p}_id")) for p in parents}
        for r in records
    ]


def _as_text(value):
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, (Fraction, int)):
        return format(Decimal(value.numerator) / value.denominator, "f")
    if isinstance(value, list):
        stock = [
            (e["warehouse"], RawJsonNumber(_as_text(e["available_balance"])))
            for e in value
        ]
        return dump(
            [{"warehouse": code, "availableBalance": units} for code, units in stock]
        )
    return value


def _stage_responses(tables):
    string_columns = ("enabled", "inactive", "is_received", "warehouse_stock")
    return tables | {
        name: [
            row
            | {column: _as_text(row.get(column)) for column in string_columns}
            | {"src_seq": (row.get("response_seq", 0), row.get("item_no", 0))}
            for row in extract(tables)
        ]
        for name, (extract, _) in EXTRACTORS.items()
    }


def sync_from_responses(tables):
    return _project_changes(plan_all(_stage_responses(tables)))


def run_scheduled_sync(tables):
    bookmarks = {}
    for stream in set(STREAMS.values()):
        extract, column = EXTRACTORS[stream]
        timestamps = [
            row.get(column) for row in trusted(tables, stream, extract(tables))
        ]
        timestamps.append(get_input_bookmarks(tables).get(stream))
        bookmarks[stream] = max(filter(None, timestamps), default=None)
    summary = sync_all_entities(_stage_responses(tables))
    return [row | {"bookmark": bookmarks[STREAMS[row["entity"]]]} for row in summary]


def sync_next_run(tables):
    """Model run 2 as a full resync of the latest row for each key."""
    state = snapshots(tables)
    responder = _make_logged_responder(tables)
    for entity in MAPPINGS:
        _sync(entity, tables, state, responder)
    run_replies = [reply for reply in tables["run_replies"] if reply["run_id"] == 2]
    responder = _make_logged_responder({"target_replies": run_replies})
    staged = _stage_responses(tables)
    rows = []
    for entity, stream in STREAMS.items():
        incoming_keys = {
            "_".join(str(row[name]) for name in STREAM_KEYS[stream])
            for row in current(staged, stream)
        }
        previous_rows = [
            row | {"extract_id": -1, "src_seq": (0, 0)}
            for row in current(tables, stream)
        ]
        for change in _sync(
            entity, {stream: previous_rows + staged[stream]}, state, responder
        ):
            target_id = first_non_null(
                change["target_id"], get_nested(change["answer"], "created_id")
            )
            rows.append(
                pick(change, "entity remote_id op")
                | {"target_id": target_id, "confirmed": bool(change["answer"])}
                | {
                    "carried": change.get("source", change["remote_id"])
                    not in incoming_keys
                }
            )
    return rows


def late_reply_effects(tables, earlier_responses, responder):
    """Return the per-key effects of syncing all responses after syncing only ``earlier_responses``."""
    state, rows = snapshots(tables), []
    before = _stage_responses(tables | {"commerce_responses": earlier_responses})
    after = _stage_responses(tables)
    for staged in (before, after):
        changes = [
            c for entity in MAPPINGS for c in _sync(entity, staged, state, responder)
        ]
    sent_counts = Counter(
        (
            STREAMS[change["entity"]],
            change.get("source", change["remote_id"]),
            change["op"],
        )
        for change in changes
    )
    for stream in set(STREAMS.values()):
        old_summaries, new_summaries = (
            _summarize_current_rows(staged, stream) for staged in (before, after)
        )
        columns = ("extract_id", "item_count", "extract_id_before", "item_count_before")
        rows += [
            {"stream_name": stream, "remote_id": key}
            | dict(zip(columns, summary + old_summaries.get(key, (None, None))))
            | {f"{op}s": sent_counts[stream, key, op] for op in HTTP_METHODS}
            for key, summary in new_summaries.items()
        ]
    return rows


def _summarize_current_rows(tables, stream):
    """Map each key to the extract ID and nested item count of its current row."""
    summaries = {}
    for row in current(tables, stream):
        nested = first_non_null(
            *map(row.get, ("warehouse_stock", "order_rows", "purchase_rows"))
        )
        key = "_".join(str(row[name]) for name in STREAM_KEYS[stream])
        summaries[key] = (
            row["extract_id"],
            None if nested is None else len(items(nested)),
        )
    return summaries


def sync_late_replies(tables):
    return late_reply_effects(tables, [], _make_logged_responder(tables))


def snapshots_after(tables, response_batches):
    """Return the snapshots after a full resync as each batch lands, with all requests confirmed."""
    state = snapshots(tables)
    responder = make_success_responder()
    landed_responses = []
    for responses in response_batches:
        landed_responses += responses
        staged = _stage_responses(tables | {"commerce_responses": landed_responses})
        for entity in MAPPINGS:
            _sync(entity, staged, state, responder)
    return state


def sync_backlog(tables):
    state = snapshots(tables)
    responder = _make_logged_responder(tables)
    carried = set()
    waiting = set()
    for entity, stream in STREAMS.items():
        for key, values, reason in _validate_records(entity, tables, state):
            if (reason or "").startswith("unresolved"):
                waiting.add((stream, values.get("source", key)))
        for change in _sync(entity, tables, state, responder):
            has_lines = entity == "sellOrders" and change["op"] != "delete"
            drop_reasons = _find_dropped_lines(change, state) if has_lines else ()
            if not change["answer"] or "unresolved_product" in drop_reasons:
                carried.add((stream, change.get("source", change["remote_id"])))
    summaries = {
        stream: _summarize_current_rows(tables, stream) for stream in STREAMS.values()
    }
    return [
        {
            "stream_name": stream,
            "remote_id": key,
            "extract_id": summaries[stream][key][0],
        }
        | {
            "is_carried": (stream, key) in carried,
            "is_waiting": (stream, key) in waiting,
        }
        for stream, key in carried | waiting
    ]


def _find_dropped_lines(order, state):
    seen_keys = set()
    for item in (
        item for item in order["items"] if item.get("supplyMode") != "Freight"
    ):
        product = text(get_nested(item, "product", "productNumber"))
        key = _line_key("", item)
        if not product or product not in state["products"]:
            yield "unresolved_product" if product else "missing_product"
        elif key in seen_keys:
            yield "repeated_key"
        else:
            seen_keys.add(key)


def held_back_counts(tables):
    state, counts = snapshots(tables), Counter()
    for entity, stream in STREAMS.items():
        bad_key_rows = [
            r
            for r in distinct(tables[stream])
            if not are_valid_keys(*map(r.get, STREAM_KEYS[stream]))
        ]
        counts.update(
            (entity, "bad_key") for _ in bad_key_rows if not entity.endswith("Lines")
        )
        counts.update(
            (entity, reason)
            for _, _, reason in _validate_records(entity, tables, state)
            if reason
        )
    for order in accepted("sellOrders", tables, state).values():
        counts.update(
            ("sellOrderLines", reason) for reason in _find_dropped_lines(order, state)
        )
    kinds = {"echo": "echoes", "unresolved": "unresolved"}
    return [
        {"entity": entity, "reason": reason, "records": record_count}
        | {"kind": kinds.get(reason.split("_")[0], "rejects")}
        for (entity, reason), record_count in counts.items()
    ]


def commit_replies(tables):
    state = snapshots(tables)
    changes = _sync("sellOrders", tables, state, _make_logged_responder(tables))
    outcomes = {
        c["remote_id"]: f"{c['op']}d" if c["answer"] else "pending" for c in changes
    }
    return [
        pick(row, "remote_id target_id placed total_value completed")
        | {"outcome": outcomes.get(key, "kept")}
        for key, row in state["sellOrders"].items()
    ]


def snapshot_delete(tables):
    responder = _make_logged_responder(tables)
    remaining_rows = [
        row
        for row in tables["entity_snapshots"]
        if not responder(row | {"op": "delete"})
    ]
    return [pick(row, "entity remote_id target_id") for row in remaining_rows]


def sell_order_lines(tables):
    return [
        line | {"remote_id": line_key, "sell_order_id": key}
        for key, order in accepted("sellOrders", tables, snapshots(tables)).items()
        for line_key, line in order["lines"].items()
    ]


def nest_sell_order_lines(tables):
    return [
        pick(order, "placed order_lines")
        | {"remote_id": key, "line_count": len(order["lines"])}
        for key, order in accepted("sellOrders", tables, snapshots(tables)).items()
    ]


def _to_json_fields(values, ids_as_text=True):
    fields = {}
    for name, value in values.items():
        if isinstance(value, datetime):
            value = format_utc_timestamp(value)
        elif isinstance(value, list):
            value = [_to_json_fields(line, ids_as_text=False) for line in value]
        elif name.endswith("_id") and ids_as_text:
            value = str(value)
        if value is not None:
            fields[name[0] + name.title().replace("_", "")[1:]] = value
    return fields


def _build_attributes(change, with_lines=True):
    entity = change["entity"]
    columns = (
        f"{_fields(entity)} unlimited_stock created_at_remote"
        + " order_lines" * with_lines
    )
    values = pick(change, columns) | {"remote_data_synced_to_date": RUN_TIME}
    return _to_json_fields(values, ids_as_text=entity != "buyOrderLines")


def _build_payload(attributes):
    return {"attributes": attributes, "attribute_names": ",".join(sorted(attributes))}


def build_payloads(tables):
    upserts = [change for change in plan_all(tables) if change["op"] != "delete"]
    return [
        pick(change, "entity remote_id op") | _build_payload(_build_attributes(change))
        for change in upserts
    ]


def build_split_sell_order_payloads(tables):
    rows = []
    for change in plan("sellOrders", tables, snapshots(tables)):
        if change["op"] != "delete":
            order_ref = {"sell_order_id": change["remote_id"]}
            header_payload = _build_payload(_build_attributes(change, with_lines=False))
            rows.append(pick(change, "entity remote_id") | order_ref | header_payload)
            for key, line in change["lines"].items():
                ids = order_ref | {"remote_id": key}
                rows.append(
                    {"entity": "sellOrderLines"}
                    | ids
                    | _build_payload(_to_json_fields(line | ids))
                )
    return rows


def write_outbox(tables):
    rows = []
    for change in plan_all(tables):
        entity, op = change["entity"], change["op"]
        path = f"/{entity}" if op == "create" else f"/{entity}/{change['target_id']}"
        body = {"data": {"type": entity, "attributes": _build_attributes(change)}}
        rows.append(
            pick(change, "entity remote_id")
            | {
                "http_method": HTTP_METHODS[op],
                "entity_rank": list(MAPPINGS).index(entity) + 1,
                "op_rank": list(HTTP_METHODS).index(op) + 1,
                "uri": f"{path}?accountId=4100&couplingId=77",
                "payload": None if op == "delete" else body,
            }
        )
    rows.sort(key=lambda row: (row["entity_rank"], row["op_rank"]))
    return [row | {"send_no": send_no} for send_no, row in enumerate(rows, start=1)]


def _split_by_extraction(tables, stream):
    by_extraction = sorted(group_by(tables[stream], "extract_id").items())
    return [(extract_id, {stream: rows}) for (extract_id,), rows in by_extraction]


def stream_sync_products(tables):
    state = defaultdict(dict)
    responder = make_success_responder()
    history = {}
    for extract_id, batch in _split_by_extraction(tables, "products"):
        for change in _sync("products", batch, state, responder):
            history_entry = history.setdefault(
                change["remote_id"], {"created_in": extract_id}
            )
            history_entry["changed_in"] = extract_id
    columns = f"remote_id {COMPARED_FIELDS['products']}"
    return [pick(row, columns) | history[key] for key, row in state["products"].items()]


def stream_sync_sell_orders(tables):
    state, responder, seen_keys = snapshots(tables), make_success_responder(), set()
    for _, batch in _split_by_extraction(tables, "customer_orders"):
        seen_keys |= set(accepted("sellOrders", batch, state))
        _sync("sellOrders", batch, state, responder)
    columns = f"remote_id {COMPARED_FIELDS['sellOrders']}"
    return [
        pick(row, columns) | {"seen": key in seen_keys}
        for key, row in state["sellOrders"].items()
    ]


def stream_deliver_sell_orders(tables):
    state = snapshots(tables)
    _sync("sellOrders", tables, state, _make_logged_responder(tables))
    return [
        pick(row, f"target_id {_fields('sellOrders')}")
        for row in state["sellOrders"].values()
    ]


def sync_purchases_sequentially(tables, state):
    responder = make_success_responder()
    return [
        change | {"extract_id": extract_id}
        for extract_id, batch in _split_by_extraction(tables, "purchase_orders")
        for entity in OWNER_ID_COLUMNS
        for change in _sync(entity, batch, state, responder)
    ]


def stream_sync_purchases(tables):
    state = snapshots(tables) | {entity: {} for entity in OWNER_ID_COLUMNS}
    sync_purchases_sequentially(tables, state)
    return [
        pick(row, "entity remote_id supplier_id placed completed quantity occurred")
        | {"amount": row.get("total_value", row.get("subtotal_value"))}
        for entity in OWNER_ID_COLUMNS
        for row in state[entity].values()
    ]


def backfill_replay(tables):
    state = defaultdict(dict)
    responder = make_success_responder()
    rows = []
    for extract_id, batch in _split_by_extraction(tables, "customer_orders"):
        orders = accepted("sellOrders", batch, state).values()
        cancelled_count = sum(order["cancelled"] for order in orders)
        op_counts = Counter(
            change["op"] for change in _sync("sellOrders", batch, state, responder)
        )
        rows.append(
            {f"{op}s": op_counts[op] for op in HTTP_METHODS}
            | {
                "extract_id": extract_id,
                "rejected": len(current(batch, "customer_orders")) - len(orders),
                "unchanged": len(orders)
                - cancelled_count
                - op_counts["create"]
                - op_counts["update"],
                "ignored": cancelled_count - op_counts["delete"],
                "snapshot_rows": len(state["sellOrders"]),
            }
        )
    return rows


def product_history(tables):
    versions_by_key = defaultdict(list)
    for extract_id, batch in _split_by_extraction(tables, "products"):
        for key, values in accepted("products", batch, None).items():
            versions = versions_by_key[key]
            if versions and not differing("products", values, versions[-1]):
                continue
            if versions:
                versions[-1]["to_extract_id"] = extract_id
            versions.append(
                pick(values, COMPARED_FIELDS["products"])
                | {"remote_id": key, "version_no": len(versions) + 1}
                | {"from_extract_id": extract_id, "to_extract_id": None}
            )
    return [version for history in versions_by_key.values() for version in history]


def changed_fields(tables):
    state, rows = snapshots(tables), []
    for entity, fields in COMPARED_FIELDS.items():
        updates = [c for c in plan(entity, tables, state) if c["op"] == "update"]
        pairs = [(change, state[entity][change["remote_id"]]) for change in updates]
        for field in fields.split():
            changed_pairs = [
                (new, old) for new, old in pairs if new[field] != old[field]
            ]
            rows.append(
                {
                    "entity": entity,
                    "field": field,
                    "updates": len(changed_pairs),
                    "sole_cause": sum(
                        len(differing(entity, *pair)) == 1 for pair in changed_pairs
                    ),
                    "filled": sum(old[field] is None for _, old in changed_pairs),
                    "cleared": sum(new[field] is None for new, _ in changed_pairs),
                }
            )
    return rows
