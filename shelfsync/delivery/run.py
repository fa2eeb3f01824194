"""Orchestrate a sync: plan, send and commit each entity in dependency order."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from shelfsync.delivery import outbox
from shelfsync.delivery.backlog import Backlog
from shelfsync.delivery.targets import ResponsesPendingError, Target, with_confirmation
from shelfsync.functions.sql import literal
from shelfsync.operators.frames import literal_frame, project, summarize, union_all
from shelfsync.parallel import for_each, run_with_dependencies
from shelfsync.plans.changes import (
    ChangePlanner,
    union_by_entity,
    list_changes,
    select_changes,
)
from shelfsync.plans.entities import ENTITIES, Entity, is_synced
from shelfsync.plans.mappings import ORIGIN_COLUMNS
from shelfsync.plans.snapshots import SnapshotStore
from shelfsync.settings import Settings
from shelfsync.sources.streams import Stream
from shelfsync.storage.store import Store

_log = logging.getLogger(__name__)

# Store key for each snapshot's version and row count as of the last summary.
_SNAPSHOT_SIZES = "snapshot_sizes"

_PLANNED_CONDITIONS = {
    "planned_deletes": "op = 'delete'",
    "planned_creates": "op = 'create'",
    "planned_updates": "op = 'update'",
}
_OUTCOME_CONDITIONS = {
    "deleted": "op = 'delete' AND confirmed AND http_status != 404",
    "created": "op = 'create' AND confirmed",
    "updated": "op = 'update' AND confirmed",
}


class UnfinishedRunError(Exception):
    """Another run has sent requests for the same entities and has not committed the responses."""


class SyncRun:
    """A single sync of the given staged streams; entities of other streams are unaffected.

    Each step persists its result before the next begins: ``plans``, ``outbox``, ``outcomes``, then
    the snapshot. A restarted run skips completed steps, so it never writes a request twice.
    Source rows with unconfirmed changes or a missing parent are saved for later runs (see
    ``Backlog``). An incoming row supersedes the backlog row with the same key, even if the
    incoming row is ``withdrawn``.
    """

    def __init__(
        self,
        store: Store,
        staged: Mapping[Stream, DataFrame],
        snapshots: SnapshotStore,
        target: Target,
        settings: Settings,
        incremental: bool = False,
    ):
        self.snapshots = snapshots
        self.plans: dict[Entity, DataFrame] = {}
        self.outcomes: dict[Entity, DataFrame] = {}
        self._store = store
        self._target = target
        self._settings = settings
        self._arrived = {s: df for s, df in staged.items() if is_synced(s, settings)}
        self.backlogs = {
            stream: Backlog(store, stream, snapshots) for stream in self._arrived
        }
        self._inputs: dict[Stream, DataFrame] = {}
        self._finder = ChangePlanner(store, {}, snapshots, settings, incremental)
        self._entities = [
            entity for entity in ENTITIES if entity.stream in self._arrived
        ]

    @property
    def is_finished(self) -> bool:
        return len(self.outcomes) == len(self._entities)

    def run(self) -> None:
        """Sync each entity as soon as its dependencies are committed.

        An entity with pending responses stays uncommitted and blocks its dependents. Restarting
        the same run resumes from that point. Until then, other runs are rejected because they
        would send duplicate create requests.
        """
        self._refuse_to_overlap()
        tasks, dependencies = {}, {}
        for entity in self._entities:
            stream = entity.stream
            tasks |= {
                stream: partial(self._open, stream),
                entity: partial(self._sync, entity),
            }
            dependencies[stream] = self.backlogs[stream].awaited_entities()
            dependencies[entity] = [stream, *entity.prerequisites]
        run_with_dependencies(self._store.spark, tasks, dependencies)
        if self.is_finished:
            for_each(self._store.spark, self.backlogs, self._carry_over)

    def summary(self) -> DataFrame:
        """Return each entity's planned and confirmed change counts and its snapshot row count.

        A finished run also persists its summary; the next run uses those row counts as a baseline.
        """
        if not self.is_finished:
            return self._summary()
        versions = self._store.pin(
            "snapshot_versions",
            lambda: [self.snapshots.table(e).version() for e in ENTITIES],
        )
        summary = self._store.publish("summary", self._summary)
        sizes = dict(summary.select("entity", "snapshot_rows").collect())
        baselines = zip(
            versions, (sizes[entity.name] for entity in ENTITIES), strict=True
        )
        self._store.set_mark(_SNAPSHOT_SIZES, list(baselines))
        return summary

    def sent(self) -> DataFrame:
        """Return every sent change with its ``carried`` (from the backlog) and ``confirmed`` flags."""

        def flag_new_rows(entity: Entity) -> DataFrame:
            incoming = project(
                self._arrived[entity.stream], *ORIGIN_COLUMNS, is_new="true"
            ).distinct()
            return self.outcomes[entity].join(incoming, list(ORIGIN_COLUMNS), "left")

        columns = (
            "remote_id",
            "op",
            "target_id",
            "is_new IS NULL AS carried",
            "confirmed",
        )
        return union_by_entity(
            {entity: flag_new_rows(entity) for entity in self.outcomes}, *columns
        )

    def still_due(self) -> DataFrame:
        """Return the changes that another run on the same input would plan now."""
        return list_changes(
            for_each(self._store.spark, self._entities, self._finder.due)
        )

    def _summary(self) -> DataFrame:
        baselines = self._store.mark(_SNAPSHOT_SIZES) or [(0, 0)] * len(ENTITIES)
        sizes = {
            e: self._size(e, *baseline)
            for e, baseline in zip(ENTITIES, baselines, strict=True)
        }
        names = literal_frame(
            self._store.spark, ["entity"], ([entity.name] for entity in ENTITIES)
        )
        metric_dfs = [
            project(
                names,
                "*",
                **dict.fromkeys(_PLANNED_CONDITIONS | _OUTCOME_CONDITIONS, "false"),
                snapshot_rows="0L",
            ),
            union_by_entity(sizes, "snapshot_rows"),
            *(
                project(df, entity=literal(e.name), **_PLANNED_CONDITIONS)
                for e, df in self.plans.items()
            ),
            *(
                project(df, entity=literal(e.name), **_OUTCOME_CONDITIONS)
                for e, df in self.outcomes.items()
            ),
        ]
        counts = {
            name: f"count_if({name})"
            for name in (*_PLANNED_CONDITIONS, *_OUTCOME_CONDITIONS)
        }
        return summarize(
            union_all(metric_dfs),
            "entity",
            **counts,
            snapshot_rows="sum(snapshot_rows)",
        )

    def _size(self, entity: Entity, version: int, row_count: int) -> DataFrame:
        """Return values that sum to the snapshot's size, given its ``row_count`` at ``version``.

        A full recount is only needed without a baseline, or if another writer has changed it since.
        """
        table = self.snapshots.table(entity)
        outcomes = self.outcomes.get(entity)
        if not version or table.version() != version + (outcomes is not None):
            return project(table.read(), snapshot_rows="1L")
        baseline = literal_frame(self._store.spark, ["snapshot_rows"], [[row_count]])
        if outcomes is None:
            return baseline
        exists_after = (
            "bool_or(op = 'create' AND confirmed OR op = 'delete' AND NOT confirmed)"
        )
        row_delta = f"int({exists_after}) - int(bool_or(op = 'delete'))"
        return union_all(
            [baseline, summarize(outcomes, "remote_id", snapshot_rows=row_delta)]
        )

    def _refuse_to_overlap(self) -> None:
        for stream, backlog in self.backlogs.items():
            sender_runs = set(self._store.folders.names(self._senders_folder(stream)))
            if (
                unfinished := sender_runs
                - backlog.finished_runs()
                - {self._store.run_label}
            ):
                raise UnfinishedRunError(
                    f"Start {min(unfinished)} again, with its run time, to end it."
                )

    def _senders_folder(self, stream: Stream) -> str:
        """Return the directory that tracks which runs wrote requests for the stream's entities."""
        return f"{self._store.root}/marks/senders/{stream.name}"

    def _are_committed(self, entities: Iterable[Entity]) -> bool:
        return all(
            entity in self.outcomes or entity not in self._entities
            for entity in entities
        )

    def _open(self, stream: Stream) -> None:
        """Combine the stream's incoming rows with the backlog rows that are due for retry."""
        backlog = self.backlogs[stream]
        if self._are_committed(backlog.awaited_entities()):
            df = self._inputs[stream] = backlog.added_to(self._arrived[stream])
            if "withdrawn" in df.columns:
                df = df.filter("withdrawn IS NULL")
            self._finder.staged[stream] = df
            self._finder.share(stream)

    def _sync(self, entity: Entity) -> None:
        if not (
            entity.stream in self._finder.staged
            and self._are_committed(entity.prerequisites)
        ):
            return
        self.plans[entity] = self._finder.plan(entity)
        changes = select_changes(self.plans[entity])

        def build_requests() -> DataFrame:
            new_requests = outbox.requests(entity, changes, self._settings)
            senders_dir = self._senders_folder(entity.stream)
            self._store.folders.create(f"{senders_dir}/{self._store.run_label}")
            return new_requests

        requests = self._store.publish(f"outbox/{entity.name}", build_requests)

        def deliver() -> DataFrame:
            responses = self._target(entity, requests, self.snapshots.read(entity))
            return with_confirmation(changes, responses)

        try:
            outcomes = self._store.publish(f"outcomes/{entity.name}", deliver)
        except ResponsesPendingError:
            _log.warning(
                "Run %s waits for answers on %s.", self._store.run_label, entity.name
            )
            return
        deletes = outcomes.filter("confirmed AND op = 'delete'")
        upserts = outcomes.filter("confirmed AND op != 'delete'")
        self.snapshots.commit(entity, deletes, upserts, self._store.run_label)
        self.outcomes[entity] = outcomes

    def _carry_over(self, stream: Stream) -> None:
        self.backlogs[stream].keep(self._inputs[stream], self.plans, self.outcomes)
