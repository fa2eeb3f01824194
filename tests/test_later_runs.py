"""Multiple runs against one store: no data loss, duplicates or rereads. All data is synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from shelfsync.delivery.run import UnfinishedRunError
from shelfsync.delivery.targets import confirm_all
from shelfsync.delivery.unsynced import UnsyncedRows
from shelfsync.extract.staging import ResponseStager
from shelfsync.jobs import commerce, continuous, incremental, state, sync
from shelfsync.jobs.inputs import read_snapshots, read_staged
from shelfsync.settings import EXAMPLE_SETTINGS
from shelfsync.sources.staged_tables import StagedTables
from shelfsync.sources.streams import CUSTOMER_ORDERS, LINKS, PRODUCTS
from shelfsync.storage.store import Store
from tests.examples import (
    PRODUCTS_ONLY,
    day,
    settings_for_entities,
    order,
    make_product,
    make_purchase_order,
    make_target_reply,
    make_response,
    make_snapshot_row,
)
from tests.support import (
    assert_same_rows,
    load_tables,
    rows_of,
    sample_dir,
    collect_sorted_values,
    write_table,
    write_tables,
    read_run_output,
)


def make_product_page(page_number, **overrides):
    record = {"productNumber": f"P{page_number}", "productName": "Mug", "enabled": True}
    dated_record = record | {"createDate": f"2025-07-0{page_number}T00:00:00Z"}
    return make_response(
        "products", [dated_record], **{"page_no": page_number} | overrides
    )


def test_stale_reply_leaves_new_change_pending(spark, tmp_path, store_dir):
    snapshots = [make_snapshot_row("sellOrders", "O", 5)]
    replies = [make_target_reply("sellOrders", "O", "PATCH", 200)]

    def run_commit(day_number, total_price):
        orders = [order("O", total_price=total_price)]
        tables = {
            "customer_orders": orders,
            "entity_snapshots": snapshots,
            "target_replies": replies,
        }
        data_dir = write_tables(tmp_path / str(day_number), **tables)
        result_df = sync.commit_replies(spark, data_dir, day(day_number), store_dir)
        return collect_sorted_values(result_df, "outcome", "total_value")

    assert run_commit(1, "10") == [("updated", 10)]
    assert run_commit(2, "99") == [("pending", 10)]
    replies.append(make_target_reply("sellOrders", "O", "PATCH", 200))
    assert run_commit(3, "99") == [("updated", 99)]


def test_failed_request_succeeds_in_later_batch(spark, tmp_path, store_dir):
    orders = [order("A"), order("B")]
    replies = [
        make_target_reply("sellOrders", "A", "POST", 500),
        make_target_reply("sellOrders", "C", "POST", 201, 8),
    ]

    def run_delivery():
        data_dir = write_tables(
            tmp_path, customer_orders=orders, target_replies=replies
        )
        snapshot_df = continuous.stream_deliver_sell_orders(
            spark, data_dir, EXAMPLE_SETTINGS, store_dir
        )
        return collect_sorted_values(snapshot_df, "remote_id", "target_id")

    assert run_delivery() == []
    orders.append(order("C", extract_id=2))
    replies.append(make_target_reply("sellOrders", "A", "POST", 201, 7))
    assert run_delivery() == [("A", 7)]


def test_new_run_is_blocked_until_acknowledged_create_is_committed(
    spark, tmp_path, store_dir
):
    write_table(
        tmp_path / "commerce_responses.parquet",
        "commerce_responses",
        [make_product_page(1)],
    )

    def run_sync(day_number):
        settings = day(day_number, **PRODUCTS_ONLY)
        summary_df = sync.run_scheduled_sync(spark, str(tmp_path), settings, store_dir)
        (row,) = collect_sorted_values(
            summary_df.filter("entity = 'products'"), "planned_creates", "bookmark"
        )
        return row

    assert run_sync(1) == (1, None)
    replies_path = Path(
        store_dir, "runs", day(1).run_id, "scheduled_sync/replies/products/0.parquet"
    )
    write_table(
        replies_path,
        "target_replies",
        [make_target_reply("products", "P1", "POST", 201, 9)],
    )
    with pytest.raises(UnfinishedRunError, match=day(1).run_id):
        run_sync(2)
    assert run_sync(1) == (1, datetime(2025, 7, 1, tzinfo=UTC))
    assert run_sync(2) == (0, datetime(2025, 7, 1, tzinfo=UTC))


def test_bookmark_does_not_advance_past_missing_page(spark, tmp_path, store_dir):
    responses = [
        make_product_page(1, extract_id=0),
        make_product_page(1),
        make_product_page(3),
    ]
    responses.append(make_product_page(2, http_status=500))

    def run_sync(day_number):
        data_dir = write_tables(tmp_path, commerce_responses=responses)
        settings = day(day_number, **PRODUCTS_ONLY)
        summary_df = sync.run_scheduled_sync(
            spark, data_dir, settings, store_dir, confirm_all
        )
        (row,) = rows_of(summary_df.filter("entity = 'products'"))
        (parsed_path,) = Path(store_dir, "tables/commerce_replies").glob(
            f"*{settings.run_id}"
        )
        pages = collect_sorted_values(
            spark.read.parquet(str(parsed_path)), "extract_id", "page_no"
        )
        return row["created"], row["bookmark"].day, pages

    assert run_sync(1) == (2, 1, [(0, 1), (1, 1), (1, 2), (1, 3)])
    responses.append(make_product_page(2))
    assert run_sync(2) == (1, 3, [(1, 2)])
    staged_df = read_staged(Store(spark, store_dir), str(tmp_path), EXAMPLE_SETTINGS)[
        PRODUCTS
    ]
    assert collect_sorted_values(staged_df, "product_number") == [
        "P1",
        "P1",
        "P2",
        "P3",
    ]


def test_extract_then_sync_matches_scheduled_run(spark, tmp_path):
    sample_tables = load_tables(sample_dir())
    table_names = ("commerce_responses", "entity_snapshots")
    data_dir = write_tables(
        tmp_path, **{name: sample_tables[name] for name in table_names}
    )
    chained_dir = f"{tmp_path}/chained"
    scheduled_dir = f"{tmp_path}/scheduled"
    commerce.extract_commerce_run(spark, data_dir, EXAMPLE_SETTINGS, chained_dir)
    summary_df = sync.sync_all_entities(
        spark, data_dir, EXAMPLE_SETTINGS, chained_dir, confirm_all
    )
    sync.run_scheduled_sync(
        spark, data_dir, EXAMPLE_SETTINGS, scheduled_dir, confirm_all
    )
    assert collect_sorted_values(
        summary_df.filter("entity = 'products'"), "created + updated > 0"
    ) == [True]
    assert_same_rows(
        *(
            rows_of(read_snapshots(spark, data_dir, root))
            for root in (chained_dir, scheduled_dir)
        )
    )


def test_records_are_appended_once_and_bound_next_incremental_read(
    spark, tmp_path, store
):
    def make_order_response(order_number, extract_id):
        record = {
            "orderNumber": f"O{order_number}",
            "changeDate": f"2025-06-0{order_number}T08:00:00Z",
        }
        return make_response("customer_orders", [record], extract_id=extract_id)

    staged_orders, responses = [order("O2")], [
        make_order_response(1, 2),
        make_order_response(4, 3),
    ]

    def run_extract(day_number):
        data_dir = write_tables(
            tmp_path, customer_orders=staged_orders, commerce_responses=responses
        )
        report_df = commerce.extract_next_run(
            spark, data_dir, day(day_number), store.root
        )
        return collect_sorted_values(
            report_df.filter("records > 0"), "skipped", "appended", "records"
        )

    assert run_extract(1) == [(1, 1, 2)]
    responses += [make_order_response(3, 4), make_order_response(5, 5)]
    assert run_extract(2) == [(1, 1, 3)]
    staged_df = read_staged(store, str(tmp_path), EXAMPLE_SETTINGS)[CUSTOMER_ORDERS]
    assert [row.order_number for row in staged_df.orderBy("src_seq").collect()] == [
        "O2",
        "O4",
        "O5",
    ]
    incremental_df = incremental.incremental_slice(
        spark, str(tmp_path), EXAMPLE_SETTINGS, store.root
    )
    assert [
        timestamp.day
        for timestamp in collect_sorted_values(incremental_df, "change_date")
    ] == [5]


def test_small_run_appends_one_file_and_excludes_fields_of_other_streams(spark, store):
    tables = StagedTables(store, sample_dir())
    ResponseStager(tables, [LINKS], EXAMPLE_SETTINGS).stage(LINKS)
    links_df = tables.extracted(LINKS)
    assert links_df.count() > 1 and len(links_df.inputFiles()) == 1
    assert (
        "products_page" not in spark.read.parquet(store.path("fallback_calls")).columns
    )


def test_record_order_is_preserved_across_large_response_seq_gaps(
    spark, tmp_path, store
):
    pages = [
        make_product_page(2, response_seq=2**63 - 1),
        make_product_page(1, response_seq=-5),
    ]
    data_dir = write_tables(
        tmp_path, commerce_responses=pages, products=[make_product("P0", src_seq=40)]
    )
    tables = StagedTables(store, data_dir)
    ResponseStager(tables, [PRODUCTS], EXAMPLE_SETTINGS).stage(PRODUCTS)
    products_df = tables.extracted(PRODUCTS)
    assert collect_sorted_values(products_df, "product_number", "src_seq") == [
        ("P1", 41),
        ("P2", 42),
    ]


def test_synced_extractions_are_skipped_until_record_is_deleted(
    spark, tmp_path, store_dir
):
    tables = {"products": [make_product("P"), make_product("Q", extract_id=2)]}
    data_dir = write_tables(tmp_path, **tables)
    reader = Store(spark, store_dir, "reader")
    sync.sync_all_entities(
        spark, data_dir, day(1, **PRODUCTS_ONLY), store_dir, confirm_all
    )
    assert (
        UnsyncedRows(StagedTables(reader, data_dir), [PRODUCTS], EXAMPLE_SETTINGS)
        .read()[PRODUCTS]
        .isEmpty()
    )

    delete_replies = [make_target_reply("products", "P", "DELETE", 204)]
    write_table(tmp_path / "target_replies.parquet", "target_replies", delete_replies)
    assert collect_sorted_values(
        state.snapshot_delete(spark, data_dir, day(2), store_dir), "remote_id"
    ) == ["Q"]
    summary_df = sync.sync_all_entities(
        spark, data_dir, day(3, **PRODUCTS_ONLY), store_dir, confirm_all
    )
    assert collect_sorted_values(
        summary_df.filter("created > 0"), "created", "planned_updates"
    ) == [(1, 0)]
    assert state.snapshot_delete(spark, data_dir, day(4), store_dir).count() == 2


def test_summary_updates_snapshot_row_count_incrementally(spark, tmp_path, store):
    snapshots = [make_snapshot_row("suppliers", str(i), i) for i in (1, 2)]
    snapshots += [
        make_snapshot_row("buyOrders", key, i, supplier_id=1)
        for i, key in enumerate("ABCDE")
    ]
    data_dir = write_tables(tmp_path, entity_snapshots=snapshots)
    entity_flags = settings_for_entities("buy_orders")
    sync.sync_all_entities(spark, data_dir, day(1, **entity_flags), store.root)

    orders = [
        make_purchase_order(key, 2, "P") for key in ("A", "B", "C", "new", "refused")
    ]
    replies = [make_target_reply("buyOrders", key, "DELETE", 204) for key in "ABD"]
    replies += [
        make_target_reply("buyOrders", key, "POST", 201, 9) for key in ("A", "C", "new")
    ]
    orders += [make_purchase_order(key, 1, "P", status="Cancelled") for key in "DE"]
    write_tables(
        tmp_path,
        entity_snapshots=snapshots,
        purchase_orders=orders,
        target_replies=replies,
    )
    summary_df = sync.sync_all_entities(
        spark, data_dir, day(2, **entity_flags), store.root
    )
    snapshot_df = read_snapshots(spark, data_dir, store.root).filter(
        "entity = 'buyOrders'"
    )
    assert collect_sorted_values(snapshot_df, "remote_id") == ["A", "C", "E", "new"]
    assert collect_sorted_values(
        summary_df.filter("entity = 'buyOrders'"), "snapshot_rows"
    ) == [4]


def test_sync_after_repair_creates_missing_records_and_updates_adopted_ones(
    spark, tmp_path, store_dir
):
    target_records = [
        {"id": target_id, "attributes": {"remoteIdMap": {"1": "found"}}}
        for target_id in (7, 8)
    ]
    list_reply = make_target_reply("products", None, "GET", 200) | {
        "body": json.dumps({"data": target_records})
    }
    data_dir = write_tables(
        tmp_path,
        products=[make_product("lost"), make_product("found")],
        entity_snapshots=[
            make_snapshot_row("products", "lost", 1),
            make_snapshot_row("suppliers", "unlisted", 1),
        ],
        target_replies=[list_reply],
    )
    repaired_df = state.repair_snapshots(spark, data_dir, EXAMPLE_SETTINGS, store_dir)
    actions = collect_sorted_values(repaired_df, "remote_id", "action")
    assert actions == [("found", "adopted"), ("unlisted", "kept")]
    assert collect_sorted_values(
        read_run_output(spark, store_dir, "surplus_ids"), "target_id", "kept_id"
    ) == [(8, 7)]
    assert collect_sorted_values(
        read_run_output(spark, store_dir, "snapshots/action=removed"), "remote_id"
    ) == ["lost"]
    changes_df = sync.sync_products(spark, data_dir, EXAMPLE_SETTINGS, store_dir)
    assert collect_sorted_values(changes_df, "op", "target_id") == [
        ("create", None),
        ("update", 7),
    ]


def test_every_dropped_line_is_reported(spark, tmp_path, store_dir):
    def make_line_item(position, product_number, **extra_fields):
        return {
            "position": position,
            "product": {"productNumber": product_number},
            **extra_fields,
        }

    items = [
        make_line_item(1, "P"),
        make_line_item(1, "P"),
        make_line_item(2, "unknown"),
        make_line_item(3, "", supplyMode="Freight"),
    ]
    data_dir = write_tables(
        tmp_path,
        customer_orders=[order("O", order_rows=json.dumps(items))],
        purchase_orders=[
            make_purchase_order("ours", 1, "P", reference="restockbot-1"),
            make_purchase_order("", 1, "P"),
        ],
        entity_snapshots=[
            make_snapshot_row("products", "P", 1),
            make_snapshot_row("suppliers", "1", 1),
        ],
    )
    counts_df = sync.held_back_counts(spark, data_dir, EXAMPLE_SETTINGS, store_dir)
    assert collect_sorted_values(counts_df, "entity", "reason", "records") == [
        ("buyOrderLines", "echo", 1),
        ("buyOrders", "bad_key", 1),
        ("buyOrders", "echo", 1),
        ("receiptLines", "echo", 1),
        ("sellOrderLines", "repeated_key", 1),
        ("sellOrderLines", "unresolved_product", 1),
    ]
    dropped_df = read_run_output(
        spark, store_dir, "plans/sellOrders/kind=dropped_lines"
    )
    reasons = collect_sorted_values(dropped_df, "remote_id", "reason")
    assert reasons == [("O-1", "repeated_key"), ("O-2", "unresolved_product")]


def test_explicit_store_dir_requires_settings(spark, store_dir):
    for job in (sync.sync_products, continuous.stream_sync_products):
        with pytest.raises(ValueError, match="settings"):
            job(spark, sample_dir(), store_dir=store_dir)
