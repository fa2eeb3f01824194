"""Shared input helpers for the sync jobs. A missing stream or snapshot table is read as empty."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfsync.delivery.targets import Target, make_folder_target, make_log_target
from shelfsync.plans.changes import ChangePlanner
from shelfsync.plans.entities import SYNCED_STREAMS
from shelfsync.plans.snapshots import SnapshotStore
from shelfsync.settings import Settings
from shelfsync.sources.staged_files import load_staged
from shelfsync.sources.staged_tables import StagedTables
from shelfsync.sources.streams import Stream
from shelfsync.sources.tables import has_table, read_optional, read_table
from shelfsync.storage.store import Store


def read_staged(
    store: Store,
    data_dir: str,
    settings: Settings,
    streams: Sequence[Stream] = SYNCED_STREAMS,
) -> dict[Stream, DataFrame]:
    """Read the staged streams from ``data_dir`` and the store, using their declared schemas."""
    if settings.foreign_files:
        # Derive the ID from the run time so a later run's files count as a later extraction.
        extract_id = int(settings.run_time.timestamp())
        return {s: load_staged(store.spark, data_dir, s, extract_id) for s in streams}
    return {stream: StagedTables(store, data_dir).read(stream) for stream in streams}


def open_snapshots(store: Store, data_dir: str) -> SnapshotStore:
    """Open the snapshot store, seeded from ``entity_snapshots`` in ``data_dir``."""
    return SnapshotStore(
        store, read_optional(store.spark, data_dir, "entity_snapshots")
    )


def read_snapshots(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    """Return string-typed snapshots for read-only jobs, from the store if ``store_dir`` is set."""
    if store_dir is None:
        return read_optional(spark, data_dir, "entity_snapshots")
    return open_snapshots(Store(spark, store_dir), data_dir).as_text()


def default_target(store: Store, data_dir: str) -> Target:
    """Return a target backed by the ``target_replies`` table, or else the run's ``replies`` directory."""
    if has_table(store.spark, data_dir, "target_replies"):
        return make_log_target(
            read_table(store.spark, data_dir, "target_replies"), store
        )
    return make_folder_target(store.spark, store.path("replies"))


def open_change_finder(
    store: Store,
    data_dir: str,
    settings: Settings,
    streams: Sequence[Stream] = SYNCED_STREAMS,
) -> ChangePlanner:
    """Create a ``ChangePlanner`` that compares the staged streams with the store's snapshots."""
    staged = read_staged(store, data_dir, settings, streams)
    return ChangePlanner(store, staged, open_snapshots(store, data_dir), settings)
