"""Streaming jobs that keep snapshots in sync with incoming staged rows or API responses."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from shelfsync.delivery.landed import LandedResponseSync
from shelfsync.delivery.run import SyncRun
from shelfsync.delivery.targets import ResponsesPendingError, Target
from shelfsync.functions.sql import TEXT
from shelfsync.functions.text import composite_key
from shelfsync.operators.frames import project, summarize, union_all
from shelfsync.operators.lookup import seek
from shelfsync.parallel import for_each, run_concurrently
from shelfsync.plans import corrections, diff, history
from shelfsync.plans.changes import (
    union_by_entity,
    select_changes,
    mapping_input,
    with_embedded_lines,
)
from shelfsync.plans.entities import ENTITIES, Entity, entities_for_stream
from shelfsync.plans.snapshots import SnapshotStore
from shelfsync.settings import Settings
from shelfsync.sources.staged import rows_per_extraction
from shelfsync.sources.staged_tables import StagedTables
from shelfsync.sources.streams import Stream
from shelfsync.storage.batch_log import BatchLog, extraction_span
from shelfsync.storage.store import Store
from shelfsync.streaming.base import StreamJob

Plans = Mapping[Entity, DataFrame]


def _get_max_target_ids(ids: DataFrame) -> DataFrame:
    return summarize(ids, "entity", target_id="max(target_id)")


def _get_accepted_records(plans: Plans) -> DataFrame:
    return union_by_entity(
        plans, "remote_id", "target_id", "extract_id", "accepted"
    ).filter("accepted")


def _get_last_seen_extract_ids(plans: Plans) -> DataFrame:
    return summarize(
        _get_accepted_records(plans), "entity", "remote_id", seen_in="max(extract_id)"
    )


class _SnapshotJob(StreamJob):
    def __init__(
        self,
        store: Store,
        entities: tuple[Entity, ...],
        snapshots: SnapshotStore,
        settings: Settings,
    ):
        super().__init__(store)
        self._entities = entities
        self._snapshots = snapshots
        self._settings = settings

    def table(self) -> DataFrame:
        stored = {entity: self._snapshots.read(entity) for entity in self._entities}
        return union_by_entity(stored, "*")

    def _settings_now(self) -> Settings:
        """Return batch settings, using the current time if live or the run time for a backfill."""
        run_time = datetime.now(UTC) if self.is_live else self._settings.run_time
        return replace(self._settings, run_time=run_time)

    def _run_of(self, batch_id: int) -> Store:
        return Store(self.store.spark, self.store.root, "sync", self.label(batch_id))

    def _require_finished(self, run: SyncRun, batch_id: int) -> None:
        if not run.is_finished:
            raise ResponsesPendingError(
                f"Batch {batch_id} will be taken up again after a restart."
            )


class _StagedJob(_SnapshotJob):
    """Syncs the entities derived from one stream, regardless of row order or batch boundaries.

    The job retains its input history so late rows can be ordered among others with the same key.
    """

    def __init__(
        self, store: Store, stream: Stream, snapshots: SnapshotStore, settings: Settings
    ):
        super().__init__(store, entities_for_stream(stream), snapshots, settings)
        self._stream = stream
        columns = stream.staged_columns | {"stem": TEXT}
        self._history = BatchLog(
            store, f"history/{store.run_label}", columns, sought_by=["stem"]
        )

    def _with_stems(self, rows: DataFrame) -> DataFrame:
        """Add ``stem``, a normalized key that groups rows to replay together.

        Distinct keys can collide: "A" at position -1 and "A-" at position 1 are the same line.
        """
        key = composite_key("_", *self._stream.key)
        return project(rows, "*", stem=f"trim(TRAILING '-' FROM {key})")

    def _remember(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Append a batch to the history log.

        Return its rows and any previously logged rows from its oldest extraction onward.
        """
        extract_range = self.store.pin(
            f"batches/{batch_id}/extractions", partial(extraction_span, batch)
        )
        deduplicate = partial(
            rows_per_extraction, self._stream, self._with_stems(batch)
        )
        batch_no = self._history.append(
            self.label(batch_id), deduplicate, extract_range
        )
        rows = self._history.read(batch_no - 1, batch_no)
        min_extract_id = extract_range[0]
        if min_extract_id is None or not self._history.holds(
            upto=batch_no - 1, since=min_extract_id
        ):
            return rows, None
        return rows, self._history.read(upto=batch_no - 1, since=min_extract_id)


class MirrorSync(_StagedJob):
    """Writes each extraction's changes for a target that accepts all of them, including IDs.

    A batch takes a fixed number of passes regardless of how many extractions it contains, and
    produces the same values as processing them sequentially. Children resolve parent IDs as of the
    same extraction. A key is replayed if it receives a row at or before its latest extraction, and
    the batch's ``corrections`` directory reconciles the target with the result of an in-order run.
    """

    def __init__(
        self, store: Store, stream: Stream, snapshots: SnapshotStore, settings: Settings
    ):
        super().__init__(store, stream, snapshots, settings)
        # Track the highest issued IDs, including deleted records, so IDs are never reused.
        self._issued = store.table(
            f"issued_ids/{stream.name}",
            ["entity"],
            _get_max_target_ids(self.table()),
            _get_max_target_ids,
        )
        self._seen = store.table(f"last_seen/{stream.name}", ["entity", "remote_id"])
        # Snapshot state before the first batch, used as the starting point for replays.
        self._baseline = SnapshotStore(store, name=f"baseline/{store.run_label}")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self._settings = self._settings_now()
        batch_dir = f"batches/{batch_id}"
        label = self.label(batch_id)
        (rows, prior_rows), *_ = run_concurrently(
            self.store.spark,
            partial(self._remember, batch, batch_id),
            *(partial(self._keep_baseline, entity) for entity in self._entities),
        )
        late_keys = (
            None
            if prior_rows is None
            else self._late_stems(rows, prior_rows, batch_dir)
        )
        if late_keys is None or late_keys.isEmpty():
            self._advance(rows, batch_dir, label)
            return
        self._advance(rows.join(late_keys, "stem", "left_anti"), batch_dir, label)
        read_key_history = partial(seek, self._history.read(), late_keys)
        self._replay(
            self.store.publish(f"{batch_dir}/history", read_key_history),
            batch_dir,
            f"{label}-late",
        )

    def last_seen(self) -> DataFrame:
        """Return the latest extraction in which each record appeared, whether or not it changed."""
        return self._seen.read()

    def _keep_baseline(self, entity: Entity) -> None:
        self._baseline.table(entity).merge("start", self._snapshots.read(entity))

    def _late_stems(
        self, rows: DataFrame, prior_rows: DataFrame, batch_dir: str
    ) -> DataFrame:
        min_extract_ids = summarize(rows, "stem", oldest="min(extract_id)")
        overlapping_rows = prior_rows.join(min_extract_ids, "stem").filter(
            "extract_id >= oldest"
        )
        return self.store.publish(
            f"{batch_dir}/late", overlapping_rows.select("stem").distinct()
        )

    def _advance(self, rows: DataFrame, batch_dir: str, label: str) -> None:
        # Persist all plans before updating any snapshot, so a retried batch reuses them instead
        # of comparing children with parents that are already one batch ahead.
        plans = self._write_plans(rows, batch_dir, self._snapshots)

        def commit(entity: Entity) -> None:
            changes = select_changes(plans[entity])
            deletes = changes.filter("op = 'delete'")
            self._snapshots.commit(
                entity, deletes, history.surviving_rows(changes), label
            )

        run_concurrently(
            self.store.spark,
            partial(
                self._issued.merge,
                label,
                _get_max_target_ids(_get_accepted_records(plans)),
            ),
            partial(self._seen.merge, label, _get_last_seen_extract_ids(plans)),
            partial(for_each, self.store.spark, plans, commit),
        )

    def _replay(self, rows: DataFrame, batch_dir: str, label: str) -> None:
        """Replay the affected keys' full history from the baseline and reconcile the snapshots."""
        deduplicated = rows_per_extraction(self._stream, rows)
        plans = self._write_plans(deduplicated, f"{batch_dir}/replayed", self._baseline)
        ids = _get_max_target_ids(
            union_all([self._issued.read(), _get_accepted_records(plans)])
        )
        max_ids = dict(ids.collect())
        correction_plans = {}
        # Include rows superseded by late arrivals: they identify records that may need deleting.
        full_source = mapping_input(self._entities, rows, self._settings)

        def build_corrections(entity: Entity) -> DataFrame:
            keys = (
                entity.mapping(full_source, self._settings)
                .select("remote_id")
                .distinct()
            )
            baseline = self._baseline.named_in(entity, keys)
            replayed = corrections.replayed_state(
                baseline, select_changes(plans[entity])
            )
            stored = self._snapshots.named_in(entity, keys)
            owner_corrections = correction_plans.get(entity.owner)
            max_id = max_ids.get(entity.name) or 0
            return corrections.plan_corrections(
                entity, keys, replayed, stored, max_id, owner_corrections
            )

        def commit(entity: Entity) -> None:
            deletes = correction_plans[entity].filter("op = 'delete'")
            self._snapshots.commit(
                entity,
                deletes,
                corrections.retained_records(correction_plans[entity]),
                label,
            )

        for entity in self._entities:
            name = f"{batch_dir}/corrections/{entity.name}"
            correction_plans[entity] = self.store.publish(
                name, partial(build_corrections, entity), ["kind"]
            )
        corrected = union_by_entity(correction_plans, "remote_id", "target_id")
        run_concurrently(
            self.store.spark,
            partial(
                self._issued.merge,
                label,
                _get_max_target_ids(union_all([ids, corrected])),
            ),
            partial(
                self._seen.merge,
                label,
                _get_last_seen_extract_ids(plans),
                deletes=corrected,
            ),
            partial(for_each, self.store.spark, correction_plans, commit),
        )

    def _write_plans(
        self, rows: DataFrame, output_dir: str, base_snapshots: SnapshotStore
    ) -> Plans:
        source = mapping_input(self._entities, rows, self._settings)
        if len(self._entities) > 1:
            source = self.store.publish(f"{output_dir}/parsed", source)
        max_ids = dict(self._issued.read().collect())
        plans: dict[Entity, DataFrame] = {}
        for entity in self._entities:
            max_id = max_ids.get(entity.name) or 0
            build_plan = partial(
                self._plan, entity, source, base_snapshots, plans, max_id
            )
            plans[entity] = self.store.publish(
                f"{output_dir}/{entity.name}", build_plan, ["kind"]
            )
        return plans

    def _plan(
        self,
        entity: Entity,
        source: DataFrame,
        base_snapshots: SnapshotStore,
        upstream_plans: Plans,
        max_id: int,
    ) -> DataFrame:
        mapped = entity.mapping(source, self._settings)

        def get_parent_ids(parent: Entity) -> DataFrame:
            if parent not in upstream_plans:
                return self._snapshots.covering(parent, mapped, parent.key_column)
            stored = base_snapshots.named_in(parent, mapped, parent.key_column)
            return history.ids_over_time(stored, select_changes(upstream_plans[parent]))

        candidates = diff.build_candidates(
            entity, mapped, get_parent_ids, per_extraction=True
        )
        stored = base_snapshots.named_in(entity, mapped)
        plan = history.plan_in_turn(entity, candidates, stored, max_id, self._settings)
        return with_embedded_lines(
            entity, plan, self._snapshots, source, per_extraction=True
        )


class DeliveringSync(_StagedJob):
    """Executes a complete sync run per batch, for a target that must confirm each request.

    Only the current state of each key in a batch is sent, so late rows never overwrite newer ones.
    Unconfirmed requests are retried with the next batch. ``target_factory`` returns the target for
    a batch's run.
    """

    def __init__(
        self,
        store: Store,
        stream: Stream,
        snapshots: SnapshotStore,
        settings: Settings,
        target_factory: Callable[[Store], Target],
    ):
        super().__init__(store, stream, snapshots, settings)
        self._target_of = target_factory

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        rows, prior_rows = self._remember(batch, batch_id)
        if prior_rows is not None:
            join_keys = list(self._stream.key)
            matching_history = prior_rows.join(
                rows.select(*join_keys), join_keys, "left_semi"
            )
            batch = batch.unionByName(matching_history.drop("batch_no", "stem"))
        store = self._run_of(batch_id)
        settings = self._settings_now()
        staged = {self._stream: batch}
        target = self._target_of(store)
        run = SyncRun(
            store, staged, self._snapshots, target, settings, incremental=True
        )
        run.run()
        self._require_finished(run, batch_id)


class ResponseSync(_SnapshotJob):
    """Converts each batch of commerce responses into committed changes for all entities.

    An extraction may be split across batches at any point. Records that a batch completes or
    supersedes are updated in the staged tables and sent. Children are deferred until their parents
    are committed, and a sell order sent before its detail arrived is resent with its lines.
    """

    def __init__(
        self,
        store: Store,
        data_dir: str,
        snapshots: SnapshotStore,
        settings: Settings,
        target_factory: Callable[[Store], Target],
    ):
        super().__init__(
            store, ENTITIES, snapshots, replace(settings, resend_late_lines=True)
        )
        self._data_dir = data_dir
        self._target_of = target_factory

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        store = self._run_of(batch_id)
        tables = StagedTables(store, self._data_dir)
        target = self._target_of(store)
        response_sync = LandedResponseSync(
            tables, self._snapshots, target, self._settings_now(), batch
        )
        self._require_finished(response_sync.run, batch_id)
