"""Audit jobs that diagnose a sync and detect drift between source, snapshots and target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync.jobs.inputs import open_change_finder, read_snapshots, read_staged
from shelfsync.operators.frames import project, union_all
from shelfsync.parallel import for_each
from shelfsync.plans.entities import BUY_ORDERS, ENTITIES, PRODUCTS
from shelfsync.plans.order_lines import dated_orders
from shelfsync.plans.snapshots import typed_snapshot
from shelfsync.reports import duplicates, integrity, quality, reconcile
from shelfsync.settings import TRIAL_SETTINGS, Settings
from shelfsync.sources.tables import read_table
from shelfsync.storage.store import open_store


def clean_staged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the shared numeric, boolean and timestamp cleaning rules to every product record."""
    return quality.apply_cleaning_rules(read_table(spark, data_dir, "products"))


def validate_entity_records(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Validate snapshot records against the target's constraints and return every violation.

    Writes the typed records partitioned by validity; invalid records list all their violations.
    """
    store = open_store(spark, store_dir, "validate_entity_records", settings)
    records = quality.validate_snapshots(read_snapshots(spark, data_dir, store_dir))
    published_df = store.publish(
        "records", project(records, "*", valid="size(problems) = 0"), ["valid"]
    )
    violations = published_df.filter("NOT valid").selectExpr(
        "entity", "remote_id", "inline(problems)"
    )
    return violations.drop("value")


def rejected_records(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Write the staged records that the sync rejects for an invalid key, name or date."""
    store = open_store(spark, store_dir, "rejected_records", settings)
    rejected_df = quality.find_rejected_records(read_staged(store, data_dir, settings))
    return store.publish("records", rejected_df).drop("record")


def unresolved_references(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """List missing parent records and count the links, orders and lines that each one blocks."""
    return quality.find_missing_parents(
        read_table(spark, data_dir, "product_supplier_agreements"),
        read_table(spark, data_dir, "customer_orders"),
        read_table(spark, data_dir, "purchase_orders"),
        read_snapshots(spark, data_dir, store_dir),
        settings,
    )


def echoed_purchase_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """List the purchase orders that the sync skips because they originated in the target."""
    purchase_orders = read_table(spark, data_dir, "purchase_orders")
    return quality.find_echoed_orders(
        purchase_orders, read_snapshots(spark, data_dir, store_dir), settings
    )


def changed_fields(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Summarize which fields trigger each entity's updates, to explain a run's write volume."""
    store = open_store(spark, store_dir, "changed_fields", settings)
    planner = open_change_finder(store, data_dir, settings)
    planner.share(BUY_ORDERS.stream)
    causes = for_each(
        spark,
        ENTITIES,
        lambda e: quality.summarize_update_causes(e, planner.compare(e)),
    )
    return union_all(causes.values())


def recreate_cascade(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """List the snapshot lines and receipts orphaned by deleting or recreating a buy order."""
    store = open_store(spark, store_dir, "recreate_cascade", settings)
    planner = open_change_finder(store, data_dir, settings, [BUY_ORDERS.stream])
    deleted_orders = project(
        planner.compare(BUY_ORDERS).filter("action IN ('delete', 'recreate')"),
        "remote_id",
        "target_id",
        cause="if(cancelled, 'cancelled', 'supplier_changed')",
    )
    return integrity.cascade_deletes(
        store.publish("deleted_orders", deleted_orders), planner.snapshots.read
    )


def snapshot_orphans(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find orphaned records, whose parent no longer exists in the snapshots."""
    return integrity.find_orphans(read_snapshots(spark, data_dir, store_dir))


def rebuild_target_lookup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Rebuild the lookup from target ID to source key using the target's list responses."""
    store = open_store(spark, store_dir, "rebuild_target_lookup", settings)
    target_records = integrity.latest_target_records(
        read_table(spark, data_dir, "target_replies")
    )
    return store.publish("lookup", integrity.with_target_id_counts(target_records))


def reconcile_target(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find records that are missing, unexpected, duplicated or have a different ID in the target."""
    target_records = integrity.latest_target_records(
        read_table(spark, data_dir, "target_replies")
    )
    return integrity.find_target_mismatches(
        read_snapshots(spark, data_dir, store_dir), target_records
    )


def reconcile_stock_sources(
    spark: SparkSession, data_dir: str, settings: Settings = TRIAL_SETTINGS
) -> DataFrame:
    """Find products whose listed stock does not match their latest availability records."""
    products = read_table(spark, data_dir, "products")
    availability = read_table(spark, data_dir, "product_availability")
    return reconcile.find_stock_mismatches(products, availability, settings)


def reconcile_sell_order_totals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Find sell orders whose total does not match the sum of the lines sent plus freight."""
    products = typed_snapshot(PRODUCTS, read_snapshots(spark, data_dir, store_dir))
    orders = dated_orders(read_table(spark, data_dir, "customer_orders"), settings)
    return reconcile.find_sell_order_total_mismatches(orders, products)


def reconcile_buy_order_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find stored buy orders whose lines don't sum to the total, or whose receipts exceed the order."""
    return integrity.find_unbalanced_buy_orders(
        read_snapshots(spark, data_dir, store_dir)
    )


def reconcile_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that differ between the daily reports and the order details."""
    return reconcile.find_report_line_mismatches(
        read_table(spark, data_dir, "reports_order_rows"),
        read_table(spark, data_dir, "customer_orders"),
    )


def duplicate_product_groups(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Group products that share barcodes or article codes, since duplicates split demand."""
    store = open_store(spark, store_dir, "duplicate_product_groups", settings)
    return duplicates.duplicate_groups(read_table(spark, data_dir, "products"), store)
