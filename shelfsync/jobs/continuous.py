"""Backfill entry points for the streaming jobs.

Each function replays the input rows added since its last call through a streaming job and returns
the output table. To read a live landing directory, call the job's ``start`` with ``watch_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync.delivery.targets import Target, confirm_all, make_log_target
from shelfsync.functions.sql import INTEGER, MONEY, NUMBER, is_in
from shelfsync.jobs.inputs import open_snapshots
from shelfsync.operators.frames import with_columns
from shelfsync.plans.entities import BUY_ORDERS, PRODUCTS, SELL_ORDERS, SUPPLIERS
from shelfsync.plans.snapshots import SnapshotStore
from shelfsync.settings import TRIAL_SETTINGS, Settings
from shelfsync.sources.tables import SNAPSHOT_IDS, read_optional, read_table
from shelfsync.storage.store import Store, open_store
from shelfsync.streaming.extraction import OrdersWithDetails, ReportLines
from shelfsync.streaming.live_tables import (
    DailyReportCounts,
    DeliveryStatus,
    LatestAvailability,
)
from shelfsync.streaming.replay import replay
from shelfsync.streaming.sync import DeliveringSync, MirrorSync, ResponseSync


def stream_sync_products(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Build the product snapshot from incoming extractions, writing only changed records."""
    store = open_store(spark, store_dir, "sync_products", settings, continuous=True)
    job = MirrorSync(store, PRODUCTS.stream, SnapshotStore(store), settings)
    products = replay(job, data_dir, "products", by="extract_id")
    return with_columns(
        products.select("remote_id", *PRODUCTS.compared, "created_in", "changed_in"),
        price=f"CAST(price AS {MONEY})",
        stock_level=f"CAST(stock_level AS {INTEGER})",
    )


def stream_sync_sell_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge incoming customer orders, including late corrections, into the sell order snapshot."""
    store = open_store(spark, store_dir, "sync_sell_orders", settings, continuous=True)
    job = MirrorSync(
        store, SELL_ORDERS.stream, open_snapshots(store, data_dir), settings
    )
    orders = replay(job, data_dir, "customer_orders", by="extract_id")
    return orders.join(job.last_seen(), "remote_id", "left").selectExpr(
        "remote_id",
        "placed",
        f"try_cast(total_value AS {NUMBER}) AS total_value",
        "completed",
        "seen_in IS NOT NULL AS seen",
    )


def stream_sync_purchases(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Build buy orders, lines and receipts from one stream, using product and supplier snapshots."""
    store = open_store(spark, store_dir, "sync_purchases", settings, continuous=True)
    seed_snapshots = read_optional(spark, data_dir, "entity_snapshots")
    catalog = seed_snapshots.filter(is_in("entity", [PRODUCTS.name, SUPPLIERS.name]))
    job = MirrorSync(store, BUY_ORDERS.stream, SnapshotStore(store, catalog), settings)
    return replay(job, data_dir, "purchase_orders", by="extract_id").selectExpr(
        "entity",
        "remote_id",
        "target_id",
        "supplier_id",
        "placed",
        "completed",
        f"CAST(quantity AS {INTEGER}) AS quantity",
        f"CAST(coalesce(total_value, subtotal_value) AS {MONEY}) AS amount",
        "occurred",
    )


def stream_deliver_sell_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
    target: Target | None = None,
) -> DataFrame:
    """Send incoming customer orders to the target and commit only the changes it confirms.

    All rows added since the last call form one micro-batch, which also retries unconfirmed changes
    from earlier batches. If ``target`` is omitted, responses come from the rows added to
    ``target_replies`` since the previous batch.
    """
    store = open_store(
        spark, store_dir, "deliver_sell_orders", settings, continuous=True
    )

    def resolve_target(batch_store: Store) -> Target:
        return target or make_log_target(
            read_table(spark, data_dir, "target_replies"), batch_store
        )

    snapshots = open_snapshots(store, data_dir)
    job = DeliveringSync(store, SELL_ORDERS.stream, snapshots, settings, resolve_target)
    orders = replay(job, data_dir, "customer_orders", by="extract_id", instalments=1)
    return orders.select("remote_id", "target_id", *SELL_ORDERS.compared)


def stream_sync_responses(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
    target: Target = confirm_all,
) -> DataFrame:
    """Sync all seven entities from incoming commerce responses and commit the changes.

    Child records are deferred until their parents exist. A late-arriving page or detail response
    corrects records already staged and sent. The default target accepts every request and uses
    locally generated IDs. Returns the snapshot records with their IDs and the extractions that
    created and last changed them; both extractions are null for unmodified pre-existing records.
    """
    store = open_store(spark, store_dir, "sync_responses", settings, continuous=True)
    job = ResponseSync(
        store, data_dir, open_snapshots(store, data_dir), settings, lambda _: target
    )
    records = replay(job, data_dir, "commerce_responses", by="response_seq")
    return records.select(
        "entity", "remote_id", *SNAPSHOT_IDS, "created_in", "changed_in"
    )


def stream_extract_report_rows(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Parse incoming report pages into a table of each order line's latest state."""
    store = open_store(
        spark, store_dir, "extract_report_rows", settings, continuous=True
    )
    job = ReportLines(store, settings)
    lines = replay(job, data_dir, "commerce_responses", by="response_seq")
    state_columns = (
        "order_row_status",
        "product_number",
        "quantity",
        "unit_price",
        "warehouse",
    )
    return lines.select(
        "order_number", "row_position", "response_seq", *state_columns, "change_date"
    )


def stream_order_details(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join incoming customer order summaries with their details, regardless of arrival order."""
    job = OrdersWithDetails(Store(spark, store_dir, "order_details"))
    return replay(job, data_dir, "commerce_responses", by="response_seq").select(
        "extract_id",
        "order_number",
        "order_status",
        "total_price",
        "detail_seq",
        "row_count",
    )


def stream_latest_availability(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest stock per product and warehouse, handling late and duplicate changes."""
    store = open_store(
        spark, store_dir, "latest_availability", settings, continuous=True
    )
    job = LatestAvailability(store, settings)
    return replay(job, data_dir, "product_availability", by="src_seq").select(
        "product_number",
        "warehouse",
        "src_seq",
        "physical_balance",
        "available_balance_now",
        "next_receiving_date",
        "quantity_on_next_receiving",
        "change_date",
    )


def stream_daily_report_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain daily totals of order line changes per warehouse, deduplicating redelivered rows."""
    job = DailyReportCounts(Store(spark, store_dir, "daily_report_counts"))
    return replay(job, data_dir, "reports_order_rows", by="src_seq")


def stream_delivery_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track the delivery status of each request as the target's responses arrive."""
    job = DeliveryStatus(Store(spark, store_dir, "delivery_status"))
    return replay(job, data_dir, "target_replies", by="reply_seq")
