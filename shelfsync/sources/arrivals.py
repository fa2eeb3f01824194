"""Incremental reads of the files in a data directory that a consumer has not yet processed.

Rows may arrive out of order, so sequence numbers cannot serve as a watermark. Instead, each run
stores a listing of the tables' files and compares it with the previous run's. Rewritten files count
as new, as do all files modified at or after the oldest new file. Delivery is therefore
at-least-once: rows may be read again, but none are missed.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfsync.functions.sql import is_in, literal
from shelfsync.operators.frames import empty_frame, project, summarize, union_all
from shelfsync.sources.tables import COLUMNS, has_table, read_optional
from shelfsync.storage.store import Store

_LISTING_SCHEMA = "table_name string, path string, length bigint, modified bigint"


class IncrementalReader:
    """Reads the data added to tables since the last completed run of ``consumer``."""

    def __init__(
        self, store: Store, data_dir: str, consumer: str, tables: Sequence[str]
    ):
        self._store = store
        self._data_dir = data_dir
        self._reader = consumer
        self._tables = [
            table for table in tables if has_table(store.spark, data_dir, table)
        ]
        self._number, self._changes = store.pin(
            f"arrivals_{consumer}", self._list_and_compare
        )

    def is_first(self, table: str) -> bool:
        """Return whether this is the consumer's first read of the table, and so a full load."""
        return table not in self._changes

    def read(self, table: str) -> DataFrame:
        """Read rows from new files. Spark prunes the other files by metadata without opening them."""
        return _read_new_rows(self._store.spark, self._data_dir, table, self._changes)

    def finish(self) -> None:
        """Mark these files as processed so later runs skip them. Call after all output is stored."""
        for table in self._tables:
            self._store.set_mark(listing_marker_name(self._reader, table), self._number)

    def _list_and_compare(self) -> tuple[int, dict[str, int | None]]:
        store, listing_id = self._store, time.time_ns()
        if not self._tables:
            return listing_id, {}
        files = _list_table_files(store.spark, self._data_dir, self._tables)
        store.folders.write_once(_listing_path(store, listing_id), files.write.parquet)
        return listing_id, _detect_new_files(
            store, self._reader, self._tables, _read_listing(store, listing_id)
        )


def peek_unread_rows(
    store: Store, data_dir: str, consumer: str, table: str
) -> DataFrame:
    """Return the rows the consumer would read if it ran now, without persisting any state."""
    peek_store = Store(store.spark, store.root, "onlooker")
    min_mtimes = {}
    if has_table(store.spark, data_dir, table):
        min_mtimes = _detect_new_files(
            peek_store,
            consumer,
            [table],
            _list_table_files(store.spark, data_dir, [table]),
        )
    return _read_new_rows(store.spark, data_dir, table, min_mtimes)


def listing_marker_name(consumer: str, table: str) -> str:
    """Return the name of the marker that tracks a consumer's last processed listing of a table."""
    return f"files_read/{consumer}/{table}"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list non-hidden files under a path. Files are opened only if ``content`` is used."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def _list_table_files(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> DataFrame:
    files = union_all(
        project(
            list_files(spark, f"{data_dir}/{table}.parquet"),
            f"{literal(table)} AS table_name",
            "path",
            "length",
            modified="unix_millis(modificationTime)",
        )
        for table in tables
    )
    return files.coalesce(spark.sparkContext.defaultParallelism)


def _detect_new_files(
    store: Store, consumer: str, tables: Sequence[str], files: DataFrame
) -> dict[str, int | None]:
    """Map each previously read table to its oldest new file's mtime, or None if no file is new."""
    markers = {
        table: store.mark(listing_marker_name(consumer, table)) for table in tables
    }
    listing_ids = {
        t: marker
        for t, marker in markers.items()
        if store.folders.exists(_listing_path(store, marker))
    }
    if not listing_ids:
        return {}
    seen_files = union_all(
        _read_listing(store, listing_id).filter(f"table_name = {literal(table)}")
        for table, listing_id in listing_ids.items()
    )
    new_files = files.filter(is_in("table_name", listing_ids)).join(
        seen_files, seen_files.columns, "left_anti"
    )
    return dict.fromkeys(listing_ids) | dict(
        summarize(new_files, "table_name", at="min(modified)").collect()
    )


def _read_new_rows(
    spark: SparkSession, data_dir: str, table: str, min_mtimes: Mapping[str, int | None]
) -> DataFrame:
    if table not in min_mtimes:
        return read_optional(spark, data_dir, table)
    if min_mtimes[table] is None:
        return empty_frame(spark, COLUMNS[table])
    is_new = f"unix_millis(_metadata.file_modification_time) >= {min_mtimes[table]}"
    return read_optional(spark, data_dir, table).filter(is_new)


def _read_listing(store: Store, listing_id: int) -> DataFrame:
    return store.spark.read.schema(_LISTING_SCHEMA).parquet(
        _listing_path(store, listing_id)
    )


def _listing_path(store: Store, listing_id: int | None) -> str:
    return f"{store.root}/listings/{listing_id}"
