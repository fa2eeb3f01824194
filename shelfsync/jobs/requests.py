"""Jobs that build outbound order lines, payloads and requests for planned changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfsync.delivery import outbox, payloads, replenishment, write_back
from shelfsync.jobs.analytics import stock_cover
from shelfsync.jobs.inputs import open_change_finder, open_snapshots
from shelfsync.operators.frames import project, union_all
from shelfsync.operators.ordering import number_rows
from shelfsync.plans import order_lines
from shelfsync.plans.changes import select_changes
from shelfsync.plans.entities import BUY_ORDER_LINES, BUY_ORDERS, PRODUCTS, SELL_ORDERS
from shelfsync.settings import TRIAL_SETTINGS, Settings
from shelfsync.sources.tables import read_table
from shelfsync.storage.store import Store, open_store


def _write_payloads(store: Store, payloads_df: DataFrame) -> DataFrame:
    """Write payloads partitioned by validity and return the valid ones."""
    published_df = store.publish(
        "payloads", project(payloads_df, "*", valid="size(problems) = 0"), ["valid"]
    )
    valid_df = published_df.filter("valid").drop("valid", "problems")
    return project(valid_df, "*", attribute_names=payloads.ATTRIBUTE_NAMES)


def sell_order_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Explode customer orders into sell order lines with the target's product IDs."""
    products = open_snapshots(Store(spark, store_dir), data_dir).read(PRODUCTS)
    orders = order_lines.dated_orders(
        read_table(spark, data_dir, "customer_orders"), settings
    )
    return order_lines.lines(orders, products)


def nest_sell_order_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Nest each sell order's lines in an ordered array, in the format the target expects."""
    products = open_snapshots(Store(spark, store_dir), data_dir).read(PRODUCTS)
    orders = order_lines.dated_orders(
        read_table(spark, data_dir, "customer_orders"), settings
    )
    headers = orders.select("remote_id", "src_seq", "placed", "order_rows")
    nested_orders = order_lines.with_lines(headers, products)
    return project(
        nested_orders,
        "remote_id",
        "placed",
        "order_lines",
        line_count="size(order_lines)",
    )


def build_payloads(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Build the JSON payload of entity attributes for every planned create and update."""
    store = open_store(spark, store_dir, "build_payloads", settings)
    upsert_filter = "kind = 'changes' AND op != 'delete'"
    payloads_df = union_all(
        payloads.payloads(
            plan.filter(upsert_filter), entity.name, entity.resource, settings, "op"
        )
        for entity, plan in open_change_finder(store, data_dir, settings)
        .plan_all()
        .items()
    )
    return _write_payloads(store, payloads_df)


def build_split_sell_order_payloads(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Build sell order payloads in the target's alternative format, with a separate record per line."""
    store = open_store(spark, store_dir, "build_split_sell_order_payloads", settings)
    planner = open_change_finder(store, data_dir, settings, [SELL_ORDERS.stream])
    orders = planner.due(SELL_ORDERS).filter("op != 'delete'")
    payloads_df = payloads.split_sell_orders(
        orders, planner.snapshots.read(PRODUCTS), settings
    )
    return _write_payloads(store, payloads_df)


def build_composition_payloads(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Build payloads listing the parts and quantities of each assembled product.

    ``parts`` is the bill of materials and defaults to the ``product_parts`` table.
    """
    store = open_store(spark, store_dir, "build_composition_payloads", settings)
    parts = read_table(spark, data_dir, "product_parts") if parts is None else parts
    products = open_snapshots(store, data_dir).read(PRODUCTS)
    return _write_payloads(store, payloads.compositions(parts, products, settings))


def write_outbox(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Write all planned changes as requests, partitioned by entity and numbered in send order."""
    store = open_store(spark, store_dir, "write_outbox", settings)
    requests = union_all(
        outbox.requests(entity, select_changes(plan), settings)
        for entity, plan in open_change_finder(store, data_dir, settings)
        .plan_all()
        .items()
    )
    numbered_requests = number_rows(
        requests, outbox.SEND_ORDER, "send_no", partial(store.publish, "sorted")
    )
    request_key = ("entity", "remote_id", "http_method")
    columns = (*request_key, "entity_rank", "op_rank", "send_no", "uri", "payload")
    return store.publish("outbox", numbered_requests.select(*columns), ["entity"])


def purchase_order_write_back(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
    buy_orders: DataFrame | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Convert the planning system's own buy orders to purchase orders, tagged to avoid sync loops.

    ``buy_orders`` and ``lines`` use the snapshot schemas and default to the snapshots themselves.
    They may also include ``requested_delivery_date`` and ``expected_delivery_date`` columns.
    """
    store = open_store(spark, store_dir, "purchase_order_write_back", settings)
    snapshots = open_snapshots(store, data_dir)
    requests = write_back.build_purchase_requests(
        snapshots.read(BUY_ORDERS) if buy_orders is None else buy_orders,
        snapshots.read(BUY_ORDER_LINES) if lines is None else lines,
        snapshots.read,
        read_table(spark, data_dir, "purchase_orders"),
        settings,
    )
    published_df = store.publish(
        "requests", project(requests, "*", valid="problem IS NULL"), ["valid"]
    )
    return published_df.filter("valid").drop("valid", "problem")


def replenishment_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute reorder quantities, select suppliers and write one purchase order per agreement.

    Each product is ordered from its cheapest offer, in a quantity that covers the lead time plus
    four weeks at its recent sales rate. Returns the order lines.
    """
    store = open_store(spark, store_dir, "replenishment_orders", settings)
    links = read_table(spark, data_dir, "product_supplier_agreements")
    stock_cover_df = stock_cover(spark, data_dir, settings)
    offers = replenishment.select_best_offers(links, settings)
    order_rows = store.publish(
        "rows", replenishment.order_rows(stock_cover_df, offers, settings)
    )
    store.publish("requests", replenishment.build_order_requests(order_rows))
    return order_rows
