"""Track the sync's offsets in the staged tables and read unsynced rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from shelfsync.functions.text import is_valid_key
from shelfsync.operators.frames import empty_frame, project, union_all
from shelfsync.operators.lookup import join_lookup, seek
from shelfsync.parallel import for_each
from shelfsync.settings import Settings
from shelfsync.sources.arrivals import IncrementalReader, listing_marker_name
from shelfsync.sources.staged import get_current_rows
from shelfsync.sources.staged_tables import StagedTables
from shelfsync.sources.streams import CUSTOMER_ORDERS, Stream
from shelfsync.storage.store import Store

_CONSUMER_NAME = "sync"


def _offset_key(stream: Stream) -> str:
    return f"batches_synced/{stream.name}"


def reset_offsets(store: Store, streams: Sequence[Stream]) -> None:
    """Force the next sync to compare all staged rows after snapshots were modified externally."""
    for stream in streams:
        store.set_mark(_offset_key(stream), None)
        store.set_mark(listing_marker_name(_CONSUMER_NAME, stream.name), None)


class UnsyncedRows:
    """Reads the current row of each key with rows added or retracted since the last completed sync.

    Changes are detected from newly appended extraction batches and new files in the data
    directory, never from ``extract_id``, so late-arriving rows are not missed. A new row only
    identifies a changed key. That key's current row is then selected from all its rows, so a late
    row from an old extraction cannot overwrite a newer one, and a retraction restores the
    previous row.

    If ``delivered`` is false, only extracted rows are read and the data directory is ignored.
    """

    def __init__(
        self,
        tables: StagedTables,
        streams: Sequence[Stream],
        settings: Settings,
        delivered: bool = True,
    ):
        store = tables.store
        stream_names = [stream.name for stream in streams]
        self._store = store
        self._tables = tables
        self._streams = streams
        self._settings = settings
        self._arrivals = (
            IncrementalReader(store, tables.data_dir, _CONSUMER_NAME, stream_names)
            if delivered
            else None
        )

        def get_offset_ranges() -> list[tuple[int | None, int]]:
            return [(store.mark(_offset_key(s)), tables.log(s).last()) for s in streams]

        self._batches = dict(
            zip(streams, store.pin("staged_batches", get_offset_ranges), strict=True)
        )

    @property
    def is_increment(self) -> bool:
        """Whether a previous sync has already processed some of the rows."""
        return not all(map(self._is_first, self._streams))

    def read(self) -> dict[Stream, DataFrame]:
        """Return each stream's input rows for a ``SyncRun``.

        Includes new rows without a valid key. Keys with no remaining rows are flagged ``withdrawn``.
        """
        return for_each(self._store.spark, self._streams, self._read)

    def before_and_after(self, stream: Stream) -> tuple[DataFrame, DataFrame]:
        """Return all of a stream's extracted rows as of the previous sync and as of this one."""
        start_offset, end_offset = self._batches[stream]
        return self._tables.extracted(
            stream, start_offset or 0
        ), self._tables.extracted(stream, end_offset)

    def finish(self) -> None:
        """Advance the offsets. Call this after the rows are committed or carried over."""
        for stream, (_, end_offset) in self._batches.items():
            self._store.advance_mark(_offset_key(stream), end_offset)
        if self._arrivals:
            self._arrivals.finish()

    def _is_first(self, stream: Stream) -> bool:
        has_no_synced_files = not self._arrivals or self._arrivals.is_first(stream.name)
        return has_no_synced_files and not self._batches[stream][0]

    def _read(self, stream: Stream) -> DataFrame:
        if self._is_first(stream):
            return self._rows(stream)
        return self._store.publish(
            f"unsynced/{stream.name}", partial(self._touched, stream)
        )

    def _rows(self, stream: Stream, min_extract_id: int | None = None) -> DataFrame:
        read = self._tables.read if self._arrivals else self._tables.extracted
        return read(stream, self._batches[stream][1], min_extract_id).selectExpr(
            *stream.staged_columns
        )

    def _touched(self, stream: Stream) -> DataFrame:
        start_offset, end_offset = self._batches[stream]
        changes = revisions = self._tables.log(stream).read(
            start_offset or 0, end_offset
        )
        if self._arrivals:
            delivered = project(
                self._arrivals.read(stream.name), "*", retracted="false"
            )
            changes = union_all([revisions, delivered])
        min_extract_id, has_retractions = changes.selectExpr(
            "min(extract_id)", "bool_or(retracted)"
        ).first()
        if min_extract_id is None:
            return empty_frame(self._store.spark, stream.staged_columns)

        key_columns = list(stream.key)
        has_key = is_valid_key(*stream.key)
        changed_keys = changes.filter(has_key).select(*key_columns).distinct()
        # Skip earlier extractions: a row older than a new row with the same key cannot be current.
        current_rows = get_current_rows(
            stream,
            join_lookup(
                self._rows(stream, min_extract_id),
                changed_keys,
                key_columns,
                "left_semi",
            ),
        )
        extra_dfs = [
            changes.filter(f"NOT {has_key} AND NOT retracted").select(
                *stream.staged_columns
            )
        ]
        if has_retractions:
            current_rows = self._store.publish(f"recent/{stream.name}", current_rows)
            extra_dfs += self._restored(
                stream, _find_missing_keys(changed_keys, current_rows)
            )
        if (
            has_retractions
            and stream is CUSTOMER_ORDERS
            and self._settings.resend_late_lines
        ):
            current_rows = _flag_orders_with_late_lines(current_rows, revisions)
        return union_all([*extra_dfs, current_rows])

    def _restored(self, stream: Stream, keys: DataFrame) -> list[DataFrame]:
        """Restore each retracted key's previous row, or flag the key ``withdrawn`` if it has none."""
        retracted_keys = self._store.publish(f"emptied/{stream.name}", keys)
        if retracted_keys.isEmpty():
            return []
        restored_rows = get_current_rows(
            stream, seek(self._rows(stream), retracted_keys)
        )
        restored_rows = self._store.publish(f"restored/{stream.name}", restored_rows)
        return [
            restored_rows,
            project(
                _find_missing_keys(retracted_keys, restored_rows), "*", withdrawn="true"
            ),
        ]


def _find_missing_keys(keys: DataFrame, rows: DataFrame) -> DataFrame:
    return keys.join(rows.select(*keys.columns).distinct(), keys.columns, "left_anti")


def _flag_orders_with_late_lines(orders: DataFrame, revisions: DataFrame) -> DataFrame:
    """Set ``resend`` on orders that now have lines and replace a retracted row that had none."""
    join_keys = ["extract_id", *CUSTOMER_ORDERS.key]
    empty_orders = project(
        revisions.filter("retracted AND order_rows = '[]'"), *join_keys, was_bare="true"
    )
    joined = orders.join(empty_orders.distinct(), join_keys, "left")
    return project(joined, *orders.columns, resend="was_bare AND order_rows != '[]'")
