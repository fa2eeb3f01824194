"""Persist source rows that were not fully synced, so they can be retried without re-extraction."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from shelfsync.functions.sql import TEXT, case_by_key, literal
from shelfsync.operators.frames import empty_frame, project, summarize, union_all
from shelfsync.operators.lookup import join_lookup
from shelfsync.operators.merge import delete_keys, upsert
from shelfsync.parallel import run_concurrently
from shelfsync.plans.diff import HAS_UNRESOLVED_PARENT
from shelfsync.plans.entities import Entity, entities_for_stream
from shelfsync.plans.mappings import ORIGIN_COLUMNS
from shelfsync.plans.snapshots import SnapshotStore
from shelfsync.sources.staged import get_current_rows
from shelfsync.sources.streams import Stream
from shelfsync.storage.store import Store

_PARENT_COLUMNS = {"parent_entity": TEXT, "parent_key": TEXT}
_STATUS_FLAGS = ("is_carried", "is_waiting")


class Backlog:
    """Tracks one stream's unfinished rows in three tables.

    * ``carried`` holds rows with an unconfirmed change or a dropped line. The next run plans them.
    * ``waiting`` holds rows with a missing parent. No run plans or rewrites them until it arrives.
    * ``awaited`` is a reverse index from each missing parent to the keys of its waiting rows. Each
      run looks up the parents committed by any job since the previous run.

    Index entries may be stale. This is safe because requeuing a row unnecessarily is a no-op.
    """

    def __init__(self, store: Store, stream: Stream, snapshots: SnapshotStore):
        self._store = store
        self._stream = stream
        self._snapshots = snapshots
        self._parents = list(
            dict.fromkeys(
                p for entity in entities_for_stream(stream) for p in entity.parents
            )
        )
        empty_df = empty_frame(store.spark, stream.staged_columns)
        index_schema = _PARENT_COLUMNS | {
            name: stream.staged_columns[name] for name in stream.key
        }
        self._carried = store.table(f"carried/{stream.name}", ["src_seq"], empty_df)
        self._waiting = store.table(f"waiting/{stream.name}", stream.key, empty_df)
        self._index = store.table(
            f"awaited/{stream.name}",
            list(index_schema),
            empty_frame(store.spark, index_schema),
        )
        self._has_sleepers = self._index.version(before=store.run_label) > 0
        self._answered: DataFrame | None = None
        # Parent snapshot versions, captured just before this run planned the stream.
        self._seen: list[int] = []

    def finished_runs(self) -> set[str]:
        """Return the labels of runs that finished the stream, i.e. wrote their carried rows."""
        return self._carried.labels()

    def awaited_entities(self) -> list[Entity]:
        """Return the entities of other streams that this run must commit before calling ``due``."""
        if not self._has_sleepers:
            return []
        return [parent for parent in self._parents if parent.stream is not self._stream]

    def due(self) -> DataFrame:
        """Return the rows due for retry: carried rows and waiting rows whose parent has arrived."""
        name, key = self._stream.name, self._stream.key
        if tables := list(map(self._snapshots.table, self._parents)):
            self._seen = self._store.pin(
                f"parents_{name}", lambda: [t.version() for t in tables]
            )
        if not self._has_sleepers:
            return self._carried.read()
        self._answered = self._store.publish(f"woken/{name}/index", self._find_answered)

        def build_due_rows() -> DataFrame:
            return upsert(
                self._waiting.matching(self._answered), self._carried.read(), key
            )

        return self._store.publish(f"due/{name}", build_due_rows)

    def added_to(self, incoming: DataFrame) -> DataFrame:
        """Union ``incoming`` with the due backlog rows whose keys it does not contain.

        Those backlog rows are materialized; otherwise every step of the run would rescan
        ``incoming`` to recompute them.
        """
        resumed = delete_keys(self.due(), incoming, self._stream.key)
        if self.finished_runs() - {self._store.run_label}:
            resumed = self._store.publish(f"resumed/{self._stream.name}", resumed)
        return union_all([resumed, incoming])

    def keep(
        self,
        planned: DataFrame,
        plans: Mapping[Entity, DataFrame],
        outcomes: Mapping[Entity, DataFrame],
    ) -> None:
        """Persist the unfinished ``planned`` rows, replacing backlog rows with the same keys."""
        entities = entities_for_stream(self._stream)
        label = self._store.run_label
        unconfirmed = [outcomes[entity].filter("NOT confirmed") for entity in entities]
        is_dropped = f"kind = 'dropped_lines' AND {HAS_UNRESOLVED_PARENT}"
        dropped = [
            plans[entity].filter(is_dropped) for entity in entities if entity.also_needs
        ]
        retries = union_all(df.select(*ORIGIN_COLUMNS) for df in unconfirmed + dropped)
        if not self._parents:
            retry_rows = planned.join(
                retries.distinct(), list(ORIGIN_COLUMNS), "left_semi"
            )
            self._carried.replace(label, self._current(retry_rows))
            return

        # Scan the planned rows once and write all three tables from the small unfinished subset.
        missing = union_all(
            _find_missing_parents(entity, plans[entity]) for entity in entities
        )
        flagged = self._current(
            planned.join(_build_status_flags(retries, missing), list(ORIGIN_COLUMNS))
        )
        unfinished = self._store.publish(f"unfinished/{self._stream.name}", flagged)
        carried, waiting = (
            unfinished.filter(flag).drop(*_STATUS_FLAGS) for flag in _STATUS_FLAGS
        )
        key = self._stream.key
        index_entries = (
            missing.dropna()
            .distinct()
            .join(waiting.select(*ORIGIN_COLUMNS, *key), list(ORIGIN_COLUMNS))
        )
        planned_keys = planned.select(*key).dropna().distinct()
        run_concurrently(
            self._store.spark,
            partial(self._waiting.merge, label, waiting, deletes=planned_keys),
            partial(
                self._index.merge,
                label,
                index_entries.drop(*ORIGIN_COLUMNS),
                deletes=self._answered,
            ),
        )
        for parent, version in zip(self._parents, self._seen, strict=True):
            if not self._has_sleepers:
                # All waiting rows were planned after this run's commit, so it cannot unblock them.
                version = max(version, self._snapshots.table(parent).version_of(label))
            self._store.advance_mark(self._topic(parent), version)
        self._carried.replace(label, carried)

    def rows(self) -> DataFrame:
        """Return the unfinished rows with their ``is_carried`` and ``is_waiting`` flags."""
        columns = (*self._stream.key, *ORIGIN_COLUMNS)
        carried = project(self._carried.read(), *columns, is_carried="true")
        waiting = project(self._waiting.read(), *columns, is_waiting="true")
        return carried.join(waiting, list(columns), "full").fillna(False)

    def _current(self, df: DataFrame) -> DataFrame:
        return get_current_rows(self._stream, df).drop("withdrawn")

    def _topic(self, parent: Entity) -> str:
        return f"parents_seen/{self._stream.name}/{parent.name}"

    def _find_answered(self) -> DataFrame:
        committed = union_all(
            project(
                self._snapshots.table(parent).changed_since(
                    self._store.mark(self._topic(parent))
                ),
                parent_entity=literal(parent.name),
                parent_key="remote_id",
            )
            for parent in self._parents
        )
        return join_lookup(
            self._index.read(), committed, list(_PARENT_COLUMNS), "left_semi"
        )


def _build_status_flags(retries: DataFrame, missing: DataFrame) -> DataFrame:
    """Flag each distinct origin: ``is_carried`` if in ``retries``, ``is_waiting`` if in ``missing``."""
    carried = project(retries, *ORIGIN_COLUMNS, is_carried="true")
    waiting = project(missing, *ORIGIN_COLUMNS, is_waiting="true")
    flag_aggs = {flag: f"bool_or({flag})" for flag in _STATUS_FLAGS}
    return summarize(union_all([carried, waiting]), *ORIGIN_COLUMNS, **flag_aggs)


def _find_missing_parents(entity: Entity, plan: DataFrame) -> DataFrame:
    """Return the origin columns and first missing parent of each unresolved record."""
    by_reason = {f"unresolved_{parent.noun}": parent for parent in entity.parents}
    return project(
        plan.filter("kind = 'unresolved'"),
        *ORIGIN_COLUMNS,
        parent_entity=case_by_key(
            "reason", {reason: literal(p.name) for reason, p in by_reason.items()}
        ),
        parent_key=case_by_key(
            "reason", {reason: p.key_column for reason, p in by_reason.items()}
        ),
    )
