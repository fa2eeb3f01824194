"""Table maintenance jobs: stream compaction, snapshot merges and snapshot imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync.delivery.targets import get_deleted_keys, get_unread_responses
from shelfsync.delivery.unsynced import reset_offsets
from shelfsync.functions.sql import literal, is_in_null_safe
from shelfsync.functions.text import is_valid_key
from shelfsync.jobs.inputs import open_snapshots, read_snapshots, read_staged
from shelfsync.operators.frames import project, summarize, union_all
from shelfsync.operators.merge import delete_keys, key_delta
from shelfsync.parallel import for_each
from shelfsync.plans.entities import ENTITIES, SUPPLIER_PRODUCTS, SYNCED_STREAMS, Entity
from shelfsync.plans.mappings import LINK_KEY
from shelfsync.plans.snapshots import SnapshotStore, filter_entity_rows, typed_snapshot
from shelfsync.reports import integrity
from shelfsync.settings import TRIAL_SETTINGS, Settings
from shelfsync.sources.legacy import read_legacy_snapshots
from shelfsync.sources.staged import (
    get_current_rows,
    get_key_history_stats,
    get_latest_extraction,
)
from shelfsync.sources.staged_tables import DAY_COLUMN, StagedTables
from shelfsync.sources.streams import LINKS, STAGED_STREAMS, Stream
from shelfsync.sources.tables import SNAPSHOT_IDS, read_table
from shelfsync.storage.store import open_store


def compact_staged_streams(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Write the current row per key for every staged stream and return per-key history stats."""
    store = open_store(spark, store_dir, "compact_staged_streams", settings)
    staged_dfs = read_staged(store, data_dir, settings, STAGED_STREAMS)

    def compact_stream(stream: Stream) -> DataFrame:
        return store.publish(
            f"{stream.name}.parquet", get_current_rows(stream, staged_dfs[stream])
        )

    return get_key_history_stats(
        for_each(spark, staged_dfs, compact_stream), staged_dfs
    )


def partition_staged_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Copy the staged tables in ``data_dir`` into the store, partitioned for incremental reads.

    Incremental streams are partitioned by UTC day, even if their timestamps are strings, and all
    streams are compacted into full-size files. Subsequent runs copy only new files.
    Returns the ``records`` and ``extractions`` counts per stream and ``change_day``, which is null
    for non-incremental streams and unparseable timestamps.
    """
    store = open_store(spark, store_dir, "partition_staged_tables", settings)
    tables = StagedTables(store, data_dir)

    def import_stream(stream: Stream) -> DataFrame:
        tables.adopt(stream)
        name_expr = f"{literal(stream.name)} AS stream_name"
        return project(
            tables.by_day(stream), name_expr, DAY_COLUMN, "src_seq", "extract_id"
        )

    records_df = union_all(
        for_each(spark, STAGED_STREAMS, import_stream).values()
    ).distinct()
    aggregations = {"records": "count(*)", "extractions": "count(DISTINCT extract_id)"}
    return summarize(records_df, "stream_name", DAY_COLUMN, **aggregations)


def snapshot_delete(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Remove records deleted in the target from the sync's snapshots.

    Responses already processed by a sync or a previous run of this job are skipped, because their
    records may have been recreated since.
    """
    store = open_store(spark, store_dir, "snapshot_delete", settings)
    responses_df = read_table(spark, data_dir, "target_replies")
    max_reply_seq = store.pin(
        "newest", lambda: responses_df.selectExpr("max(reply_seq)").first()[0]
    )
    if (watermark := store.mark("deletes_read")) is not None:
        responses_df = responses_df.filter(f"reply_seq > {watermark}")
    snapshots = open_snapshots(store, data_dir)
    other_entities_df = responses_df.filter(
        f"NOT {is_in_null_safe('entity', (entity.name for entity in ENTITIES))}"
    )
    unread_df = union_all(
        [
            other_entities_df,
            *(get_unread_responses(responses_df, entity, store) for entity in ENTITIES),
        ]
    )
    deleted_df = store.publish("deleted", get_deleted_keys(unread_df))
    snapshot_df = read_snapshots(spark, data_dir, store_dir)
    remaining_df = store.publish(
        "remaining", delete_keys(snapshot_df, deleted_df, ["entity", "remote_id"])
    )
    for_each(
        spark,
        ENTITIES,
        lambda e: snapshots.forget(
            e, filter_entity_rows(e, deleted_df), store.run_label
        ),
    )
    reset_offsets(store, SYNCED_STREAMS)
    store.advance_mark("deletes_read", max_reply_seq)
    return remaining_df.select("entity", "remote_id", "target_id")


def repair_snapshots(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Reconcile the snapshots with the target's record listings.

    Records missing from the target are removed, untracked records are added, and mismatched ids are
    corrected, including in child foreign keys. The next sync then recreates the missing records
    without duplicates. Entities the target did not list are unchanged. Removed rows and duplicate
    target ids are written out separately. Returns every remaining record with its ``action``.
    """
    store = open_store(spark, store_dir, "repair_snapshots", settings)
    snapshots = open_snapshots(store, data_dir)
    snapshot_df = read_snapshots(spark, data_dir, store_dir)
    listing_df = integrity.latest_target_records(
        read_table(spark, data_dir, "target_replies")
    )
    target_df = store.publish("held", listing_df)
    repair_plan_df = store.publish(
        "findings", integrity.plan_repairs(snapshot_df, target_df)
    )
    repaired_df = store.publish(
        "snapshots", integrity.apply_repairs(snapshot_df, repair_plan_df), ["action"]
    )
    removed_df = repaired_df.filter("action = 'removed'")
    remaining_df = repaired_df.filter("action != 'removed'")
    store.publish("surplus_ids", integrity.surplus_ids(remaining_df, target_df))

    def commit_repairs(entity: Entity) -> None:
        changed_df = typed_snapshot(entity, remaining_df.filter("is_changed"))
        snapshots.adopt(
            entity,
            changed_df,
            store.run_label,
            lost=filter_entity_rows(entity, removed_df),
        )

    for_each(spark, ENTITIES, commit_repairs)
    reset_offsets(store, SYNCED_STREAMS)
    return remaining_df.select("entity", "remote_id", "action", *SNAPSHOT_IDS)


def snapshot_key_delta(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the links added or removed in the latest full extraction, relative to the snapshot."""
    latest_df = get_latest_extraction(read_table(spark, data_dir, LINKS.name)).filter(
        is_valid_key(*LINKS.key)
    )
    incoming_df = project(latest_df, "src_seq", remote_id=LINK_KEY).distinct()
    snapshot_df = filter_entity_rows(
        SUPPLIER_PRODUCTS, read_snapshots(spark, data_dir, store_dir)
    )
    delta_df = key_delta(
        snapshot_df.select("remote_id", "target_id"), incoming_df, ["remote_id"]
    )
    return delta_df.select("remote_id", "side", "src_seq", "target_id")


def import_legacy_snapshots(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TRIAL_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Migrate legacy ``<entity>.snapshot.csv`` files into the store's typed snapshots."""
    store = open_store(spark, store_dir, "import_legacy_snapshots", settings)
    legacy_df = read_legacy_snapshots(
        spark, data_dir, {settings.legacy_id_column: "target_id"}
    )
    imported_df = store.publish("snapshots", legacy_df, ["entity"])
    snapshots = SnapshotStore(store)
    for_each(
        spark,
        ENTITIES,
        lambda e: snapshots.adopt(
            e, filter_entity_rows(e, imported_df), store.run_label
        ),
    )
    return imported_df
