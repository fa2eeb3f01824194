"""Test payloads for resources the sync does not map directly, and write-back to the source."""

import json
from dataclasses import replace
from datetime import UTC, datetime

from shelfsync.delivery.payloads import with_attributes
from shelfsync.jobs import audits, requests
from shelfsync.jobs.inputs import open_change_finder, open_snapshots
from shelfsync.operators.frames import literal_frame
from shelfsync.plans import entities, resources
from shelfsync.settings import EXAMPLE_SETTINGS
from tests.examples import (
    MORNING,
    make_link,
    order,
    make_product,
    make_purchase_order,
    make_snapshot_row,
)
from tests.support import collect_sorted_values, write_tables, read_run_output

SYNC_DATE_ATTRIBUTE = {"remoteDataSyncedToDate": "2025-07-14T00:00:00Z"}


def test_payload_coerces_strings_and_omits_nulls_and_unknown_columns(spark):
    columns = ["remote_id", "name", "emails", "delivery_time", "ignored", "unknown"]
    df = literal_frame(
        spark, columns, [("1", "A", "a@shop.example", "3.0", "TRUE", "x")]
    )
    (row,) = with_attributes(df, resources.SUPPLIER, EXAMPLE_SETTINGS).collect()
    expected = {
        "name": "A",
        "emails": ["a@shop.example"],
        "deliveryTime": 3,
        "ignored": True,
    }
    assert json.loads(row.attributes) == {
        "remoteId": "1",
        **expected,
        **SYNC_DATE_ATTRIBUTE,
    }
    assert row.problems == []


def test_unlimited_stock_defaults_to_false_only_on_create(spark):
    df = literal_frame(
        spark, ["op", "name", "stock_level"], [("create", "A", 1), ("update", "A", 1)]
    )
    created, updated = with_attributes(
        df, resources.PRODUCT, EXAMPLE_SETTINGS
    ).collect()
    assert json.loads(created.attributes)["unlimitedStock"] is False
    assert "unlimitedStock" not in updated.attributes


def test_validation_reports_all_errors_for_record(spark):
    input_df = spark.sql("SELECT '2.5' AS stock_level, 'n/a' AS price")
    validated_df = resources.validate_records(input_df, resources.PRODUCT)
    assert collect_sorted_values(validated_df, "inline(problems)") == [
        ("name", "missing", None),
        ("price", "wrong_type", "n/a"),
        ("stock_level", "wrong_type", "2.5"),
    ]


def test_line_key_collision_resolves_to_first_order(spark, tmp_path):
    def make_line_json(position):
        return json.dumps({"position": position, "product": {"productNumber": "P"}})

    orders = [
        order("A", order_rows=make_line_json(-1)),
        order("A-", order_rows=make_line_json(1)),
    ]
    snapshots = [make_snapshot_row("products", "P", 1)]
    data_dir = write_tables(
        tmp_path, customer_orders=orders, entity_snapshots=snapshots
    )
    lines_df = requests.sell_order_lines(spark, data_dir)
    assert collect_sorted_values(lines_df, "remote_id", "sell_order_id") == [
        ("A--1", "A")
    ]


def test_compositions_require_known_products_and_integer_quantities(
    spark, tmp_path, store_dir
):
    snapshots = [
        make_snapshot_row("products", key, i)
        for i, key in enumerate(["set", "cup", "tea"], start=1)
    ]
    bill_of_materials = [
        ("cup", "1"),
        ("cup", "3"),
        ("tea", "0.5"),
        ("unknown", "1"),
        ("set", "1"),
    ]
    parts_df = literal_frame(
        spark, ["part_product", "units"], bill_of_materials
    ).selectExpr(
        "'set' AS composed_product",
        "part_product",
        "CAST(units AS decimal(18,6)) AS quantity",
    )
    data_dir = write_tables(tmp_path, entity_snapshots=snapshots)
    parts_df.write.parquet(f"{data_dir}/product_parts.parquet")
    (payload,) = requests.build_composition_payloads(
        spark, data_dir, EXAMPLE_SETTINGS, store_dir
    ).collect()
    ids = {"composedProductId": "1", "partProductId": "2", "remoteId": "set_cup"}
    assert json.loads(payload.attributes) == {
        **ids,
        "partQuantity": 4,
        **SYNC_DATE_ATTRIBUTE,
    }
    invalid_df = read_run_output(spark, store_dir, "payloads/valid=false")
    assert collect_sorted_values(invalid_df, "problems[0].field") == [
        "part_product_id",
        "part_quantity",
    ]


def test_planned_order_is_written_back_once_then_detected_as_echo(
    spark, tmp_path, store_dir
):
    line = {"product_id": 1, "quantity": "3", "subtotal_value": "72"}
    snapshots = [
        make_snapshot_row("products", "P", 1),
        make_snapshot_row("suppliers", "5", 2),
        make_snapshot_row("buyOrders", "planned", 30, supplier_id=2),
        make_snapshot_row("buyOrderLines", "a", 40, buy_order_id=30, **line),
        make_snapshot_row("buyOrders", "PO", 31, supplier_id=2),
        make_snapshot_row("buyOrderLines", "b", 41, buy_order_id=31, **line),
        make_snapshot_row("buyOrders", "done", 32, supplier_id=2, completed=MORNING),
        make_snapshot_row("buyOrders", "half known", 33, supplier_id=2),
        make_snapshot_row("buyOrderLines", "c", 42, buy_order_id=33, **line),
        make_snapshot_row(
            "buyOrderLines", "d", 43, buy_order_id=33, **line | {"product_id": 99}
        ),
    ]
    source_orders = [
        make_purchase_order("PO", 5, "P", supplier_number="007", warehouse="NORTH")
    ]
    before_dir = write_tables(
        tmp_path / "before", entity_snapshots=snapshots, purchase_orders=source_orders
    )
    (request,) = requests.purchase_order_write_back(
        spark, before_dir, EXAMPLE_SETTINGS, store_dir
    ).collect()
    assert json.loads(request.payload) == {
        "header": {
            "warehouse": "NORTH",
            "supplier": {"supplierNumber": "007", "supplierAgreementNumber": 5},
            "reference": "restockbot-30",
            "notes": "Created by restockbot",
        },
        "rows": [
            {
                "position": 10,
                "productNumber": "P",
                "purchaseDataPurchaseUnit": {"quantity": 3, "unit": "BOX"},
                "purchaseDataProductUnit": {
                    "quantity": 36,
                    "unit": "PCS",
                    "unitPrice": 2,
                },
            }
        ],
    }
    invalid_df = read_run_output(spark, store_dir, "requests/valid=false")
    assert collect_sorted_values(invalid_df, "buy_order_id", "problem") == [
        (33, "unresolved_product")
    ]

    source_orders.append(
        make_purchase_order("PO-2", 5, "P", reference=request.reference)
    )
    after_dir = write_tables(
        tmp_path / "after", entity_snapshots=snapshots, purchase_orders=source_orders
    )
    assert requests.purchase_order_write_back(spark, after_dir).isEmpty()
    assert collect_sorted_values(
        audits.echoed_purchase_orders(spark, after_dir), "purchase_number"
    ) == ["PO-2"]


def test_write_back_includes_provided_delivery_dates(spark, tmp_path, store):
    snapshots = [
        make_snapshot_row("products", "P", 1),
        make_snapshot_row("suppliers", "5", 2),
        make_snapshot_row("buyOrders", "planned", 30, supplier_id=2),
        make_snapshot_row(
            "buyOrderLines", "a", 40, buy_order_id=30, product_id=1, quantity="3"
        ),
    ]
    data_dir = write_tables(tmp_path, entity_snapshots=snapshots)
    read_snapshot = open_snapshots(store, data_dir).read
    requested_date_expr = "DATE '2025-08-01' AS requested_delivery_date"
    orders_df = read_snapshot(entities.BUY_ORDERS).selectExpr("*", requested_date_expr)
    expected_date_expr = "'2025-08-02T10:00:00+02:00' AS expected_delivery_date"
    lines_df = read_snapshot(entities.BUY_ORDER_LINES).selectExpr(
        "*", expected_date_expr
    )
    requests_df = requests.purchase_order_write_back(
        spark, data_dir, buy_orders=orders_df, lines=lines_df
    )
    body = json.loads(requests_df.first().payload)
    assert body["header"]["requestedDeliveryDate"] == "2025-08-01T00:00:00Z"
    assert body["rows"][0]["expectedDeliveryDate"] == "2025-08-02T08:00:00Z"


def test_replenishment_order_covers_lead_time_plus_four_weeks(
    spark, tmp_path, store_dir
):
    sale = order("O", product_number="P", quantity=10)
    lead_time = {"manufacturing_lead_time_hour": 72}
    data_dir = write_tables(
        tmp_path,
        products=[make_product("P")],
        reports_order_rows=[sale | {"change_date": datetime(2025, 7, 1, tzinfo=UTC)}],
        product_supplier_agreements=[
            make_link("P", i, price=10 - i, **lead_time) for i in (1, 2)
        ],
    )
    requests.replenishment_orders(spark, data_dir, EXAMPLE_SETTINGS, store_dir)
    (payload,) = collect_sorted_values(
        read_run_output(spark, store_dir, "requests"), "payload"
    )
    delivery_date = "2025-07-17T00:00:00Z"
    header = {"reference": "restockbot-2", "supplier": {"supplierAgreementNumber": 2}}
    row = {"position": 10, "productNumber": "P", "expectedDeliveryDate": delivery_date}
    assert json.loads(payload) == {
        "header": header | {"requestedDeliveryDate": delivery_date},
        "rows": [row | {"purchaseDataProductUnit": {"quantity": 12, "unitPrice": 8}}],
    }


def test_change_with_invalid_payload_is_rejected(spark, tmp_path, store):
    strict_resource = resources.Resource(
        required={"name": "string", "colour": "string"}, optional={}
    )
    planner = open_change_finder(
        store, write_tables(tmp_path, products=[make_product("P")]), EXAMPLE_SETTINGS
    )
    plan_df = planner.plan(replace(entities.PRODUCTS, resource=strict_resource))
    assert collect_sorted_values(plan_df, "kind", "op", "reason") == [
        ("rejects", None, "missing_colour")
    ]
