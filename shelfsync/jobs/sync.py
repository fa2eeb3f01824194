"""Jobs that plan, send and commit changes to keep the target in sync with the source."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfsync.delivery.landed import LandedResponseSync
from shelfsync.delivery.run import SyncRun
from shelfsync.delivery.targets import (
    ResponsesPendingError,
    Target,
    confirm_all,
    make_run_log_target,
    make_log_target,
)
from shelfsync.delivery.unsynced import UnsyncedRows
from shelfsync.extract import bookmarks
from shelfsync.extract.staging import ResponseStager
from shelfsync.functions.sql import (
    NUMBER,
    TIMESTAMP,
    first_matching_label,
    literal,
    null,
)
from shelfsync.functions.text import composite_key
from shelfsync.jobs.inputs import (
    default_target,
    open_change_finder,
    open_snapshots,
    read_staged,
)
from shelfsync.operators.frames import literal_frame, project, summarize, union_all
from shelfsync.parallel import for_each
from shelfsync.plans import entities, order_lines
from shelfsync.plans.changes import (
    ChangePlanner,
    list_changes,
    select_changes,
    count_unsent_records,
)
from shelfsync.plans.diff import KIND_OF_REASON
from shelfsync.plans.entities import ENTITIES, SYNCED_STREAMS, Entity, is_synced
from shelfsync.plans.snapshots import SnapshotStore
from shelfsync.reports.integrity import with_parent_keys
from shelfsync.settings import TRIAL_SETTINGS, Settings
from shelfsync.sources.staged_tables import StagedTables
from shelfsync.sources.tables import read_table
from shelfsync.storage.store import Store, open_store

_EXTRA_OUTPUT_COLUMNS = {entities.BUY_ORDER_LINES: ["updated_at"]}


def _changes(
    entity: Entity,
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    store_dir: str | None,
) -> DataFrame:
    """Write one entity's plan and return its changes with the values to send to the target."""
    store = open_store(spark, store_dir, f"plan_{entity.name}", settings)
    plan_df = open_change_finder(store, data_dir, settings, [entity.stream]).plan(
        entity
    )
    if entity is entities.BUY_ORDERS:
        # Orders that originated in the target are expected; only their count reveals a problem.
        store.publish("held_back", count_unsent_records({entity: plan_df}))
    value_columns = (
        *entity.parent_ids,
        *entity.compared,
        *_EXTRA_OUTPUT_COLUMNS.get(entity, ()),
    )
    return select_changes(plan_df).select(
        "remote_id", "op", "target_id", *value_columns
    )


def _sync_staged(
    store: Store, data_dir: str, settings: Settings, target: Target | None = None
) -> SyncRun:
    """Sync the staged rows not yet processed by a completed run."""
    target = target or default_target(store, data_dir)
    snapshots = open_snapshots(store, data_dir)
    if settings.foreign_files:
        run = SyncRun(
            store, read_staged(store, data_dir, settings), snapshots, target, settings
        )
        run.run()
        return run
    streams = [stream for stream in SYNCED_STREAMS if is_synced(stream, settings)]
    unsynced = UnsyncedRows(StagedTables(store, data_dir), streams, settings)
    run = SyncRun(
        store, unsynced.read(), snapshots, target, settings, unsynced.is_increment
    )
    run.run()
    if run.is_finished:
        unsynced.finish()
    return run


def _sync_landed(
    store: Store,
    data_dir: str,
    settings: Settings,
    target: Target | None,
    responses: DataFrame | None = None,
) -> LandedResponseSync:
    target = target or default_target(store, data_dir)
    snapshots = open_snapshots(store, data_dir)
    return LandedResponseSync(
        StagedTables(store, data_dir), snapshots, target, settings, responses
    )


def sync_all_entities(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
    target: Target | None = None,
) -> DataFrame:
    """Plan, send and commit all seven entities, parents first, and summarize the run.

    Subsequent runs in the same store are incremental: they plan only keys with staged rows added or
    removed since, regardless of extraction age, plus rows that earlier runs left unfinished.

    If ``target`` is omitted, responses are read from the ``target_replies`` table. If that is also
    missing, the run proceeds as far as the responses a sender has written to its directory allow,
    and must be rerun until it completes.
    """
    store = open_store(spark, store_dir, "sync", settings)
    return _sync_staged(store, data_dir, settings, target).summary()


def sync_backlog(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
    target: Target | None = None,
) -> DataFrame:
    """Complete the ``sync_all_entities`` run and return the source rows left in the backlog.

    ``is_carried`` flags rows carried over to the next run because a change is unconfirmed or a line
    with an unknown product was omitted when sending. ``is_waiting`` flags rows where the row or one
    of its items is missing a parent.
    """
    run = _sync_staged(
        open_store(spark, store_dir, "sync", settings), data_dir, settings, target
    )
    return union_all(
        project(
            backlog.rows(),
            f"{literal(stream.name)} AS stream_name",
            f"{composite_key('_', *stream.key)} AS remote_id",
            "extract_id",
            "is_carried",
            "is_waiting",
        )
        for stream, backlog in run.backlogs.items()
    )


def sync_products(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Plan the products to create or update, with stock summed over the configured warehouses."""
    return _changes(entities.PRODUCTS, spark, data_dir, settings, store_dir)


def sync_suppliers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Plan the suppliers to create or update, one per agreement, with lead time in days."""
    return _changes(entities.SUPPLIERS, spark, data_dir, settings, store_dir)


def sync_supplier_products(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Plan the product-supplier links to create or update, with net price and lead time."""
    return _changes(entities.SUPPLIER_PRODUCTS, spark, data_dir, settings, store_dir)


def sync_sell_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Plan the sell orders to delete, create or update. The written plan embeds their lines."""
    return _changes(entities.SELL_ORDERS, spark, data_dir, settings, store_dir)


def sync_buy_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Plan the buy orders to delete, create, update or recreate; skip target-originated orders."""
    return _changes(entities.BUY_ORDERS, spark, data_dir, settings, store_dir)


def sync_buy_order_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Plan the buy order lines to create, update or recreate under a replaced order."""
    return _changes(entities.BUY_ORDER_LINES, spark, data_dir, settings, store_dir)


def sync_receipt_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Plan the goods receipts to create, update or recreate under a replaced line."""
    return _changes(entities.RECEIPT_LINES, spark, data_dir, settings, store_dir)


def sync_first_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
    target: Target = confirm_all,
) -> DataFrame:
    """Onboard a merchant by loading all entities into an empty target that accepts every request.

    By default, ids are generated locally, for a target that is bulk loaded from the outcomes; pass
    a ``target`` if it assigns its own. Returns the new snapshots with the source keys of each
    record's parents. Raises ``RuntimeError`` if a second run would still have changes to send.
    """
    store = open_store(spark, store_dir, "first_load", settings)
    run = SyncRun(
        store,
        read_staged(store, data_dir, settings),
        SnapshotStore(store),
        target,
        settings,
    )
    run.run()
    if pending_count := run.still_due().count():
        raise RuntimeError(
            f"{pending_count} changes are still due after the first load."
        )
    return union_all(
        with_parent_keys(entity, run.snapshots.read) for entity in ENTITIES
    )


def sync_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
    stop_at: Entity = entities.BUY_ORDERS,
) -> DataFrame:
    """Interrupt a sync between send and commit, resume it, and return the changes still pending.

    The resumed run relies only on state persisted in the store.
    """
    store = open_store(spark, store_dir, "sync", settings)
    target = default_target(store, data_dir)

    def send_or_interrupt(
        entity: Entity, requests_df: DataFrame, snapshot_df: DataFrame
    ) -> DataFrame:
        if entity is stop_at:
            raise ResponsesPendingError(entity.name)
        return target(entity, requests_df, snapshot_df)

    _sync_staged(store, data_dir, settings, send_or_interrupt)
    resumed_run = _sync_staged(
        Store(spark, store.root, "sync", settings.run_id), data_dir, settings
    )
    return resumed_run.still_due()


def sync_from_responses(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Stage landed responses and plan changes for all seven entities without sending them."""
    store = open_store(spark, store_dir, "sync_from_responses", settings)
    tables = StagedTables(store, data_dir)
    for_each(
        spark, SYNCED_STREAMS, ResponseStager(tables, SYNCED_STREAMS, settings).stage
    )
    staged_dfs = UnsyncedRows(tables, SYNCED_STREAMS, settings, delivered=False).read()
    snapshots = open_snapshots(store, data_dir)
    return list_changes(
        ChangePlanner(store, staged_dfs, snapshots, settings, True).plan_all()
    )


def run_scheduled_sync(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
    target: Target | None = None,
) -> DataFrame:
    """Stage landed responses, send and commit their changes, and only then advance the bookmarks.

    Only new responses are parsed, and a bookmark stops before their first extraction with a missing
    page. Target responses are resolved as in ``sync_all_entities``. Returns the run summary with
    the bookmark of each entity's stream, which is null while target responses are pending.
    """
    store = open_store(spark, store_dir, "scheduled_sync", settings)
    run = _sync_landed(store, data_dir, settings, target).run
    if not run.is_finished:
        return project(run.summary(), "*", bookmark=null(TIMESTAMP))
    bookmark_table = bookmarks.bookmark_table(store)
    entity_streams_df = literal_frame(
        spark, ["entity", "stream_name"], ((e.name, e.stream.name) for e in ENTITIES)
    )
    entity_bookmarks_df = entity_streams_df.join(
        bookmark_table.read(), "stream_name"
    ).select("entity", "bookmark")
    return run.summary().join(entity_bookmarks_df, "entity", "left")


def sync_late_replies(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
    target: Target | None = None,
    responses: DataFrame | None = None,
) -> DataFrame:
    """Sync retried pages and detail responses that arrived after their extraction was synced.

    Runs like ``run_scheduled_sync``, on new responses in the log or on the given ``responses``.
    Returns, for every key, the ``extract_id`` and ``item_count`` of its current row, the same
    values as of the last sync, and the resulting ``deletes``, ``creates`` and ``updates``.
    """
    store = open_store(spark, store_dir, "scheduled_sync", settings)
    return _sync_landed(store, data_dir, settings, target, responses).effects()


def sync_next_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
    run_id: int = 2,
) -> DataFrame:
    """Finish syncing the staged tables, then sync newly landed responses as run ``run_id``.

    The second run inherits only the state persisted in the store: snapshots and carried-over rows.
    Its target responses are the ``run_replies`` rows for its id. Returns its changes, with flags
    for whether each came from a carried-over row and whether it was confirmed.
    """
    first_run_store = open_store(spark, store_dir, "sync", settings)
    _sync_staged(first_run_store, data_dir, settings)
    store = Store(spark, first_run_store.root, f"sync_{run_id}", settings.run_id)
    target = make_run_log_target(read_table(spark, data_dir, "run_replies"), run_id)
    return _sync_landed(store, data_dir, settings, target).run.sent()


def held_back_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Plan all entities and count, by reason, the records that a sync would not send.

    Includes the lines of target-originated buy orders and, as ``sellOrderLines``, the non-freight
    items of all dated sell orders that do not produce an order line.
    """
    store = open_store(spark, store_dir, "held_back_counts", settings)
    planner = open_change_finder(store, data_dir, settings)
    orders_df = order_lines.dated_orders(
        planner.staged[entities.SELL_ORDERS.stream], settings
    )
    dropped_df = order_lines.dropped_lines(
        orders_df, planner.snapshots.read(entities.PRODUCTS)
    )
    lines_df = project(
        dropped_df, "reason", entity=literal(order_lines.LINES), kind=KIND_OF_REASON
    )
    line_counts_df = summarize(lines_df, "entity", "kind", "reason", records="count(*)")
    return union_all([count_unsent_records(planner.plan_all()), line_counts_df])


def commit_replies(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Sync only sell orders and return their snapshot with the outcome of each row."""
    entity = entities.SELL_ORDERS
    store = open_store(spark, store_dir, "commit_replies", settings)
    staged_dfs = read_staged(store, data_dir, settings, [entity.stream])
    target = make_log_target(read_table(spark, data_dir, "target_replies"), store)
    snapshots = open_snapshots(store, data_dir)
    run = SyncRun(
        store, staged_dfs, snapshots, target, replace(settings, sync_sell_orders=True)
    )
    run.run()
    outcomes_df = run.outcomes[entity].select("remote_id", "op", "confirmed")
    outcome_conditions = {
        "kept": "op IS NULL",
        "pending": "NOT confirmed",
        "created": "op = 'create'",
    }
    return project(
        run.snapshots.read(entity).join(outcomes_df, "remote_id", "left"),
        "remote_id",
        "target_id",
        outcome=first_matching_label(outcome_conditions, otherwise="updated"),
        placed="placed",
        total_value=f"try_cast(total_value AS {NUMBER})",
        completed="completed",
    )
