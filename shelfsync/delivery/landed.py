"""End-to-end sync in one run, from landed responses to committed snapshots and updated bookmarks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from shelfsync.delivery.run import SyncRun
from shelfsync.delivery.targets import Target
from shelfsync.delivery.unsynced import UnsyncedRows
from shelfsync.extract import bookmarks
from shelfsync.extract.staging import ResponseStager
from shelfsync.functions import json
from shelfsync.functions.sql import TEXT, literal, null
from shelfsync.functions.text import composite_key
from shelfsync.operators.frames import project, summarize, union_all
from shelfsync.parallel import for_each
from shelfsync.plans.changes import select_changes
from shelfsync.plans.entities import SYNCED_STREAMS, entities_for_stream, is_synced
from shelfsync.plans.mappings import ORIGIN_COLUMNS
from shelfsync.plans.snapshots import SnapshotStore
from shelfsync.settings import Settings
from shelfsync.sources.staged import get_current_rows
from shelfsync.sources.staged_tables import StagedTables
from shelfsync.sources.streams import CUSTOMER_ORDERS, PRODUCTS, PURCHASE_ORDERS, Stream
from shelfsync.sources.tables import read_optional

_ITEM_COLUMNS = {
    PRODUCTS: "warehouse_stock",
    CUSTOMER_ORDERS: "order_rows",
    PURCHASE_ORDERS: "purchase_rows",
}
_OP_COUNTS = {
    f"{op}s": f"count_if(op = '{op}')" for op in ("delete", "create", "update")
}


class LandedResponseSync:
    """Stages responses, syncs the extracted rows not yet synced, then advances the bookmarks.

    ``responses`` holds the landed responses and defaults to the new log files in the data
    directory. If ``run`` is unfinished afterwards, target responses are pending; rerun to resume.
    """

    def __init__(
        self,
        tables: StagedTables,
        snapshots: SnapshotStore,
        target: Target,
        settings: Settings,
        responses: DataFrame | None = None,
    ):
        store = tables.store
        self._streams = [
            stream for stream in SYNCED_STREAMS if is_synced(stream, settings)
        ]
        if not self._streams:
            raise ValueError("Every entity is switched off.")
        stager = ResponseStager(tables, self._streams, settings, responses)
        for_each(store.spark, self._streams, stager.stage)
        self._unsynced = UnsyncedRows(tables, self._streams, settings, delivered=False)
        staged = self._unsynced.read()
        self.run = SyncRun(store, staged, snapshots, target, settings, incremental=True)
        self.run.run()
        if self.run.is_finished:
            input_bookmarks = bookmarks.parse_bookmarks(
                read_optional(store.spark, tables.data_dir, "stream_bookmarks")
            )
            staged_bookmarks = (
                bookmarks.aggregate_staged_bookmark(*pair)
                for pair in stager.trusted().items()
            )
            latest_bookmarks = bookmarks.furthest(
                union_all([input_bookmarks, *staged_bookmarks])
            )
            bookmarks.bookmark_table(store).merge(store.run_label, latest_bookmarks)
            self._unsynced.finish()
            stager.finish()

    def effects(self) -> DataFrame:
        """Return the current state, last synced state and change counts per stream and key."""
        return union_all(map(self._effects, self._streams)).fillna(0, list(_OP_COUNTS))

    def _effects(self, stream: Stream) -> DataFrame:
        before, after = map(
            partial(_summarize_records, stream), self._unsynced.before_and_after(stream)
        )
        previous = project(
            before,
            "remote_id",
            extract_id_before="extract_id",
            item_count_before="item_count",
        )
        plans = (
            self.run.plans[entity]
            for entity in entities_for_stream(stream)
            if entity in self.run.plans
        )
        changes = [project(after.limit(0), *ORIGIN_COLUMNS, op=null(TEXT))]
        changes += [
            select_changes(plan).select(*ORIGIN_COLUMNS, "op") for plan in plans
        ]
        counts = summarize(union_all(changes), *ORIGIN_COLUMNS, **_OP_COUNTS)
        return project(
            after.join(previous, "remote_id", "left").join(
                counts, list(ORIGIN_COLUMNS), "left"
            ),
            f"{literal(stream.name)} AS stream_name",
            "remote_id",
            "extract_id",
            "item_count",
            *previous.columns[1:],
            *_OP_COUNTS,
        )


def _summarize_records(stream: Stream, staged: DataFrame) -> DataFrame:
    items = (
        json.items(_ITEM_COLUMNS[stream], {"position": TEXT})
        if stream in _ITEM_COLUMNS
        else None
    )
    return project(
        get_current_rows(stream, staged),
        *ORIGIN_COLUMNS,
        remote_id=composite_key("_", *stream.key),
        item_count=f"size({items})" if items else null("int"),
    )
