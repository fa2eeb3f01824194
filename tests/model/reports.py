"""Reference implementations of the audit, reconciliation and analytics reports."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from math import ceil
from operator import gt
from statistics import mean, median

from tests.model import sync
from tests.model.sync import (
    AMOUNT_FIELDS,
    COMPARED_FIELDS,
    COUNT_FIELDS,
    PARENTS,
    TIMESTAMP_FIELDS,
    snapshots,
)
from tests.model.values import (
    STREAM_KEYS,
    WAREHOUSES,
    round_to_cents,
    current,
    get_nested,
    distinct,
    group_by,
    items,
    valid_amount_or_zero,
    load,
    moment,
    number,
    enumerate_objects,
    pick,
    second,
    text,
    trim,
    are_valid_keys,
    whole,
    format_utc_timestamp,
)

_LINKS = "product_supplier_agreements"


def clean_staged_values(tables):
    rows = []
    for row in distinct(tables["products"]):
        amount = round_to_cents(valid_amount_or_zero(number(row["cost"])))
        enabled = (row["enabled"] or "").lower()
        rows.append(
            {
                "src_seq": row["src_seq"],
                "amount": None if row["cost"] is None else amount,
                "amount_or_zero": amount,
                "whole_amount": None if row["cost"] is None else int(amount),
                "loose_flag": enabled in ("true", "1", "yes"),
                "strict_flag": {"true": True, "false": False}.get(enabled),
                "created_text": format_utc_timestamp(moment(row["create_date"])),
                "code": row["manufacturer_product_number"] or None,
            }
        )
    return rows


def compact_staged_streams(tables):
    rows = []
    for stream, key_columns in STREAM_KEYS.items():
        versions_by_key = group_by(distinct(tables[stream]), *key_columns)
        for row in current(tables, stream):
            key = tuple(row[name] for name in key_columns)
            rows.append(
                pick(row, "extract_id src_seq")
                | dict(
                    zip(("stream_name", "key1", "key2"), (stream, *map(str, key), ""))
                )
                | {
                    "last_src_seq": max(
                        record["src_seq"] for record in versions_by_key[key]
                    )
                }
                | {"records": len(versions_by_key[key])}
            )
    return rows


def snapshot_key_delta(tables):
    latest_extract_id = max((row["extract_id"] for row in tables[_LINKS]), default=None)
    rows = [
        {
            "remote_id": "_".join(map(str, key)),
            "side": "incoming",
            "src_seq": row["src_seq"],
        }
        for row in distinct(tables[_LINKS])
        if row["extract_id"] == latest_extract_id
        and are_valid_keys(*(key := [row[k] for k in STREAM_KEYS[_LINKS]]))
    ]
    rows += [
        row | {"side": "snapshot"}
        for row in snapshots(tables)["supplierProducts"].values()
    ]
    unmatched = [
        group[0] for group in group_by(rows, "remote_id").values() if len(group) == 1
    ]
    return [pick(row, "remote_id side src_seq target_id") for row in unmatched]


def validate_entity_records(tables):
    optional = (
        "ean_code article_code sku_code status price delivery_time completed".split()
    )
    parsers = dict.fromkeys(COUNT_FIELDS, whole) | dict.fromkeys(AMOUNT_FIELDS, number)
    parsers |= dict.fromkeys(TIMESTAMP_FIELDS, moment)
    rows = []
    for row in map(sync.cleared, tables["entity_snapshots"]):
        for name in (
            *COMPARED_FIELDS.get(row["entity"], "").split(),
            *PARENTS.get(row["entity"], ()),
        ):
            violation = pick(row, "entity remote_id") | {"field": name}
            if row[name] is None and name not in optional:
                rows.append(violation | {"problem": "missing"})
            elif row[name] is not None and parsers.get(name, str)(row[name]) is None:
                rows.append(violation | {"problem": "wrong_type"})
    return rows


def rejected_records(tables):
    checks = {
        "products": ("missing_name", lambda row: sync.clean_name(row["product_name"])),
        "supplier_agreements": (
            "missing_name",
            lambda row: sync.clean_name(row["name"]),
        ),
        _LINKS: ("missing_name", sync.link_name),
        "customer_orders": ("bad_date", lambda row: moment(row["order_date"])),
        "purchase_orders": ("bad_date", lambda row: moment(row["create_date"])),
    }
    rows = []
    for stream, (failure_reason, is_valid) in checks.items():
        invalid_key_rows = [
            r
            for r in distinct(tables[stream])
            if not are_valid_keys(*map(r.get, STREAM_KEYS[stream]))
        ]
        failed_rows = [row for row in current(tables, stream) if not is_valid(row)]
        for reason, rejected in (
            ("bad_key", invalid_key_rows),
            (failure_reason, failed_rows),
        ):
            labels = {"stream_name": stream, "reason": reason}
            rows += [pick(row, "src_seq extract_id") | labels for row in rejected]
    return rows


def _iter_parent_refs(tables):
    for row in filter(sync.is_active, current(tables, _LINKS)):
        yield row, "supplierProducts", "products", row["product_number"]
        yield row, "supplierProducts", "suppliers", row["supplier_agreement_number"]
    for row in current(tables, "customer_orders"):
        for item in items(row["order_rows"]):
            if item.get("supplyMode") != "Freight":
                yield row, "sellOrderLines", "products", get_nested(
                    item, "product", "productNumber"
                )
    for row in current(tables, "purchase_orders"):
        if not sync.find_echo_fields(row):
            yield row, "buyOrders", "suppliers", row["supplier_agreement_number"]
            for item in (
                items(row["purchase_rows"])
                if trim(row["status"]) != "Cancelled"
                else ()
            ):
                yield row, "buyOrderLines", "buyOrders", row["purchase_number"]
                yield row, "buyOrderLines", "products", item.get("productNumber")


def unresolved_references(tables):
    state, blocked = snapshots(tables), {}
    for row, entity, parent, key in _iter_parent_refs(tables):
        if are_valid_keys(text(key)) and text(key) not in state[parent]:
            blocked.setdefault((entity, parent, text(key)), []).append(row["src_seq"])
    return [
        dict(zip(("entity", "parent_entity", "parent_key"), key))
        | {"blocked": len(src_seqs), "first_src_seq": min(src_seqs)}
        for key, src_seqs in blocked.items()
    ]


def echoed_purchase_orders(tables):
    synced_orders = snapshots(tables)["buyOrders"]
    return [
        {
            "purchase_number": row["purchase_number"],
            "matched_in": "both" if len(matched_fields) == 2 else matched_fields[0],
            "item_count": len(items(row["purchase_rows"])),
            "already_sent": row["purchase_number"] in synced_orders,
        }
        for row in current(tables, "purchase_orders")
        if (matched_fields := sync.find_echo_fields(row))
    ]


def rebuild_target_lookup(tables):
    remote_ids = {}
    for response in sorted(
        tables["target_replies"], key=lambda response: response["reply_seq"]
    ):
        if (response["http_method"], response["http_status"]) == ("GET", 200):
            for _, resource in enumerate_objects(
                get_nested(load(response["body"]), "data")
            ):
                id_map = get_nested(resource, "attributes", "remoteIdMap")
                key = (
                    text(next(iter(id_map.values()), None))
                    if isinstance(id_map, dict)
                    else None
                )
                if (target_id := whole(resource.get("id"))) is not None:
                    remote_ids[response["entity"], target_id] = key
    key_counts = Counter(
        (entity, key) for (entity, _), key in remote_ids.items() if key is not None
    )
    return [
        {
            "entity": entity,
            "target_id": target_id,
            "remote_id": key,
            "holders": key_counts.get((entity, key)),
        }
        for (entity, target_id), key in remote_ids.items()
    ]


def reconcile_target(tables):
    target_rows = [
        row for row in rebuild_target_lookup(tables) if row["remote_id"] is not None
    ]
    targets_by_key = group_by(target_rows, "entity", "remote_id")
    stored_ids = {
        (r["entity"], r["remote_id"]): r["target_id"]
        for r in tables["entity_snapshots"]
    }
    rows = []
    for key in {*targets_by_key, *stored_ids}:
        target_ids = {row["target_id"] for row in targets_by_key[key]}
        stored_id = stored_ids.get(key)
        if target_ids == {stored_id}:
            continue
        if not target_ids or stored_id is None:
            finding = "missing_in_snapshot" if target_ids else "missing_in_target"
        else:
            finding = "duplicated" if stored_id in target_ids else "wrong_id"
        rows.append(
            {
                "entity": key[0],
                "remote_id": key[1],
                "finding": finding,
                "stored_id": stored_id,
            }
            | {
                "held": len(target_ids),
                "stray_id": min(target_ids - {stored_id}, default=None),
            }
        )
    return rows


def _get_latest_row(rows):
    min_timestamp = datetime.min.replace(tzinfo=UTC)
    return max(
        rows, key=lambda row: (row["change_date"] or min_timestamp, row["src_seq"])
    )


def stream_latest_availability(tables):
    columns = """product_number warehouse src_seq physical_balance available_balance_now
        next_receiving_date quantity_on_next_receiving change_date"""
    changes = group_by(tables["product_availability"], "product_number", "warehouse")
    return [
        pick(_get_latest_row(rows), columns)
        for (product, warehouse), rows in changes.items()
        if are_valid_keys(product) and warehouse in WAREHOUSES
    ]


def reconcile_stock_sources(tables):
    product_stock = {
        row["product_number"]: sync.get_stock_level(row)
        for row in current(tables, "products")
    }
    reported_stock = {
        product: max(sum(int(row["available_balance_now"] or 0) for row in rows), 0)
        for (product,), rows in group_by(
            stream_latest_availability(tables), "product_number"
        ).items()
    }
    common_keys = product_stock.keys() & reported_stock.keys()
    return [
        {
            "product_number": key,
            "listed_stock": product_stock.get(key),
            "reported_stock": reported_stock.get(key),
            "difference": (
                product_stock[key] - reported_stock[key] if key in common_keys else None
            ),
        }
        for key in {*product_stock, *reported_stock}
        if product_stock.get(key) != reported_stock.get(key)
    ]


def reconcile_sell_order_totals(tables):
    rows = []
    for key, order in sync.accepted("sellOrders", tables, snapshots(tables)).items():
        freight_items = [
            item for item in order["items"] if item.get("supplyMode") == "Freight"
        ]
        subtotals = {
            "lines_value": sum(line["subtotal_value"] for line in order["order_lines"]),
            "freight_value": round_to_cents(
                sum(sync.get_line_value(item, "salesData") for item in freight_items)
            ),
        }
        if discrepancy := order["total_value"] - sum(subtotals.values()):
            dropped_count = (
                len(order["items"]) - len(freight_items) - len(order["lines"])
            )
            mismatch = {
                "order_number": key,
                "gap": discrepancy,
                "lost_items": dropped_count,
            }
            rows.append(pick(order, "total_value") | subtotals | mismatch)
    return rows


def _group_child_lines(state):
    lines_by_order = group_by(state["buyOrderLines"].values(), "buy_order_id")
    return lines_by_order, group_by(state["receiptLines"].values(), "buy_order_line_id")


def _sum_column(rows, name):
    return sum(row[name] or 0 for row in rows)


def reconcile_buy_order_totals(tables):
    state, rows = snapshots(tables), []
    lines_by_order, receipts_by_line = _group_child_lines(state)
    for key, order in state["buyOrders"].items():
        lines = lines_by_order[order["target_id"],]
        received = [
            _sum_column(receipts_by_line[line["target_id"],], "quantity")
            for line in lines
        ]
        row = {
            "remote_id": key,
            "total_value": order["total_value"] or 0,
            "line_count": len(lines),
            "lines_value": _sum_column(lines, "subtotal_value"),
            "gap": (order["total_value"] or 0) - _sum_column(lines, "subtotal_value"),
            "ordered": _sum_column(lines, "quantity"),
            "received": sum(received),
            "over_received": sum(
                map(gt, received, (line["quantity"] or 0 for line in lines))
            ),
        }
        if row["gap"] or row["over_received"]:
            rows.append(row)
    return rows


def recreate_cascade(tables):
    state, rows = snapshots(tables), {}
    lines_by_order, receipts_by_line = _group_child_lines(state)
    for root in sync.plan("buyOrders", tables, state):
        if root["op"] == "delete":
            lines = lines_by_order[root["target_id"],]
            receipts = [
                receipt
                for line in lines
                for receipt in receipts_by_line[line["target_id"],]
            ]
            cause = "cancelled" if root["cancelled"] else "supplier_changed"
            for depth, records in enumerate(([root], lines, receipts)):
                for record in records:
                    rows[root["remote_id"], depth, record["remote_id"]] = pick(
                        record, "entity remote_id target_id"
                    ) | {
                        "purchase_number": root["remote_id"],
                        "depth": depth,
                        "cause": cause,
                    }
    return list(rows.values())


def snapshot_orphans(tables):
    snapshot_keys = {
        (row["entity"], row["target_id"]) for row in tables["entity_snapshots"]
    }
    return [
        pick(row, "entity remote_id target_id")
        | {"parent_entity": parent, "parent_id": row[column]}
        for row in tables["entity_snapshots"]
        for column, parent in PARENTS.get(row["entity"], {}).items()
        if (parent, row[column]) not in snapshot_keys
    ]


def _get_latest_line_states(tables):
    valid_rows = [
        row
        for row in tables["reports_order_rows"]
        if are_valid_keys(row["order_number"])
    ]
    normalized_rows = [
        row | {"row_position": row["row_position"] or 0} for row in valid_rows
    ]
    return {
        key: _get_latest_row(rows)
        | {"first_change": first_change, "demand_day": first_change.date()}
        for key, rows in group_by(
            normalized_rows, "order_number", "row_position"
        ).items()
        for first_change in [min(row["change_date"] for row in rows)]
    }


def reconcile_report_rows(tables):
    report_lines = {
        k: (r["product_number"], r["quantity"])
        for k, r in _get_latest_line_states(tables).items()
    }
    detail_lines = {}
    for order in current(tables, "customer_orders"):
        for item in items(order["order_rows"]):
            product = text(get_nested(item, "product", "productNumber"))
            line = (product, number(get_nested(item, "salesData", "quantity")))
            detail_lines.setdefault(
                (order["order_number"], whole(item.get("position")) or 0), line
            )
    columns = """order_number row_position finding report_product report_quantity detail_product
        detail_quantity"""
    rows = []
    for key in {*report_lines, *detail_lines}:
        report = report_lines.get(key)
        detail = detail_lines.get(key)
        if report == detail:
            continue
        if report and detail:
            finding = (
                "product_differs" if report[0] != detail[0] else "quantity_differs"
            )
        else:
            finding = "only_in_report" if report else "only_in_detail"
        values = (*key, finding, *(report or (None, None)), *(detail or (None, None)))
        rows.append(dict(zip(columns.split(), values)))
    return rows


def daily_product_demand(tables):
    active_lines = [
        line
        for line in _get_latest_line_states(tables).values()
        if trim(line["order_row_status"]) != "Cancelled"
        and are_valid_keys(line["product_number"])
    ]
    by_product = group_by(active_lines, "product_number")
    rows = []
    for (product, day), lines in group_by(
        active_lines, "product_number", "demand_day"
    ).items():
        window_lines = [
            line
            for line in by_product[product,]
            if 0 <= (day - line["demand_day"]).days < 28
        ]
        rows.append(
            {
                "product_number": product,
                "demand_day": day,
                "order_lines": len(lines),
                "order_count": len({line["order_number"] for line in lines}),
                "units": _sum_column(lines, "quantity"),
                "units_28d": _sum_column(window_lines, "quantity"),
            }
        )
    return rows


def stream_daily_report_counts(tables):
    records = [
        row
        | {"report_day": row["change_date"].date(), "warehouse": row["warehouse"] or ""}
        for row in distinct(tables["reports_order_rows"])
    ]
    return [
        pick(rows[0], "report_day warehouse")
        | {
            "records": len(rows),
            "units": _sum_column(rows, "quantity"),
            "cancelled": sum(
                trim(row["order_row_status"]) == "Cancelled" for row in rows
            ),
            "last_change": max(row["change_date"] for row in rows),
        }
        for rows in group_by(records, "report_day", "warehouse").values()
    ]


def stock_cover(tables):
    units_sold, on_order = Counter(), Counter()
    for row in daily_product_demand(tables):
        if date(2025, 6, 9) <= row["demand_day"] <= date(2025, 7, 6):
            units_sold[row["product_number"]] += row["units"]
    for order in current(tables, "purchase_orders"):
        for item in items(order["purchase_rows"]):
            is_open = trim(order["status"]) in ("Ordered", "PartiallyReceived")
            if is_open and item.get("rowStatus") == "Ordered":
                quantity = sync.get_number_or_zero(
                    item, "purchaseDataProductUnit", "quantity"
                )
                on_order[text(item.get("productNumber"))] += quantity

    def compute_cover_days(key, units):
        return float(28 * units / units_sold[key]) if units_sold[key] > 0 else None

    return [
        {
            "product_number": key,
            "stock_level": product["stock_level"],
            "units_sold": units_sold[key],
            "on_order": on_order[key],
            "cover_days": compute_cover_days(key, product["stock_level"]),
            "cover_days_with_orders": compute_cover_days(
                key, product["stock_level"] + on_order[key]
            ),
        }
        for key, product in sync.accepted("products", tables, None).items()
        if product["status"] == "enabled"
    ]


def order_leads(tables):
    orders = []
    for row in current(tables, "purchase_orders"):
        placed_at = second(row["create_date"])
        ended_at = sync.get_completion_time(row)
        if placed_at and row["supplier_agreement_number"] is not None:
            lead_days = (
                (ended_at - placed_at).total_seconds() / 86400
                if ended_at and ended_at >= placed_at
                else None
            )
            orders.append(
                row | {"placed": placed_at, "ended": ended_at, "lead": lead_days}
            )
    return orders


def supplier_delivery_performance(tables):
    key = "supplier_agreement_number"
    stated_lead_times = {
        row[key]: sync.stated_days(row)
        for row in current(tables, "supplier_agreements")
    }
    completed_orders = [
        order for order in order_leads(tables) if order["lead"] is not None
    ]
    rows = []
    for (agreement,), orders in group_by(completed_orders, key).items():
        lead_times, stated_days = [
            order["lead"] for order in orders
        ], stated_lead_times.get(agreement)
        rows.append(
            {
                key: agreement,
                "order_count": len(lead_times),
                "mean_days": mean(lead_times),
                "median_days": median(lead_times),
                "max_days": max(lead_times),
                "stated_days": stated_days,
                "late_orders": (
                    None
                    if stated_days is None
                    else sum(days > stated_days for days in lead_times)
                ),
            }
        )
    return rows


def duplicate_product_groups(tables):
    groups = []
    for row in current(tables, "products"):
        gtins = map(trim, (row["gtin_number_list"] or "").split(","))
        match_keys, members = {gtin for gtin in gtins if gtin.strip("0")}, {
            row["product_number"]
        }
        manufacturer_key = (
            trim(row["manufacturer"]),
            trim(row["manufacturer_product_number"]),
        )
        match_keys |= {manufacturer_key} if all(manufacturer_key) else set()
        for group in [group for group in groups if not group[0].isdisjoint(match_keys)]:
            groups.remove(group)
            match_keys, members = match_keys | group[0], members | group[1]
        groups.append((match_keys, members))
    return [
        {
            "product_number": member,
            "group_key": min(members),
            "group_size": len(members),
        }
        for _, members in groups
        for member in members
        if len(members) > 1
    ]


def repair_snapshots(tables):
    target_entities = {row["entity"] for row in rebuild_target_lookup(tables)}
    parents = {
        column: entity
        for foreign_keys in PARENTS.values()
        for column, entity in foreign_keys.items()
    }
    columns = " ".join(["entity remote_id target_id", *parents])
    rows = {
        (r["entity"], r["remote_id"]): pick(r, columns)
        for r in tables["entity_snapshots"]
    }
    id_mapping = {}
    for mismatch in sorted(
        reconcile_target(tables), key=lambda mismatch: mismatch["stray_id"] or 0
    ):
        key = (mismatch["entity"], mismatch["remote_id"])
        finding = mismatch["finding"]
        if key[0] not in target_entities:
            continue
        if finding == "missing_in_target":
            del rows[key]
        elif finding == "missing_in_snapshot":
            rows[key] = pick(mismatch, columns) | {
                "target_id": mismatch["stray_id"],
                "action": "adopted",
            }
        elif finding == "wrong_id":
            rows[key] |= {"target_id": mismatch["stray_id"], "action": "renumbered"}
            id_mapping.setdefault((key[0], mismatch["stored_id"]), mismatch["stray_id"])
    return [
        {"action": "kept"}
        | row
        | {c: id_mapping.get((parent, row[c]), row[c]) for c, parent in parents.items()}
        for row in rows.values()
    ]


def replenishment_orders(tables):
    best_offers = {}
    today = date(2025, 7, 14)
    rows = []
    for key, link in sync.MAPPINGS["supplierProducts"](tables, snapshots(tables)):
        product, _, agreement = key.rpartition("_")
        if link["price"] > 0 and link["delivery_time"] is not None:
            offer = (link["price"], int(agreement), link["delivery_time"])
            best_offers[product] = min(offer, best_offers.get(product, offer))
    for cover in sorted(stock_cover(tables), key=lambda row: row["product_number"]):
        price, agreement, lead_days = best_offers.get(
            cover["product_number"], (None, None, 0)
        )
        supply = cover["stock_level"] + cover["on_order"]
        quantity = ceil(cover["units_sold"] * (lead_days + 28) / 28 - supply)
        if price and cover["units_sold"] > 0 and quantity > 0:
            delivery_date = (
                today + timedelta(lead_days)
                if lead_days <= (date.max - today).days
                else None
            )
            rows.append(
                pick(cover, "product_number")
                | {
                    "supplier_agreement_number": agreement,
                    "reference": f"restockbot-{agreement}",
                }
                | {
                    "quantity": quantity,
                    "unit_price": price,
                    "expected_delivery_date": delivery_date,
                }
            )
    for order_lines in group_by(rows, "supplier_agreement_number").values():
        latest_delivery = max(
            filter(None, (row["expected_delivery_date"] for row in order_lines)),
            default=None,
        )
        for line_number, row in enumerate(order_lines, start=1):
            row |= {
                "row_position": 10 * line_number,
                "requested_delivery_date": latest_delivery,
            }
    return rows


def stockout_periods(tables):
    key_columns = ("product_number", "warehouse")
    periods = []
    lines = _get_latest_line_states(tables).values()
    active_lines = (
        line for line in lines if trim(line["order_row_status"]) != "Cancelled"
    )
    demand = group_by(active_lines, *key_columns)
    stock_changes = sorted(
        tables["product_availability"], key=lambda row: row["src_seq"]
    )
    for key, rows in group_by(stock_changes, *key_columns).items():
        readings = [(row["change_date"], row["available_balance_now"]) for row in rows]
        in_scope = are_valid_keys(key[0]) and key[1] in WAREHOUSES
        period = None
        for changed_at, balance in sorted(
            dict(r for r in readings if None not in r and in_scope).items()
        ):
            if balance <= 0 and not period:
                period = dict(
                    zip(key_columns, key),
                    out_from=changed_at,
                    back_at=None,
                    lowest_balance=balance,
                )
                periods.append(period)
            elif balance <= 0:
                period["lowest_balance"] = min(period["lowest_balance"], balance)
            elif period:
                period["back_at"], period = changed_at, None
    for period in periods:
        end = period["back_at"] or datetime.max.replace(tzinfo=UTC)
        demand_lines = demand[tuple(period[name] for name in key_columns)]
        stockout_lines = [
            line
            for line in demand_lines
            if period["out_from"] <= line["first_change"] < end
        ]
        period |= {
            "order_lines": len(stockout_lines),
            "units": _sum_column(stockout_lines, "quantity"),
        }
    return periods
