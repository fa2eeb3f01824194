"""Per-entity snapshots of the records last sent to the target, with their target ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsync.functions.casts import parse_as
from shelfsync.functions.sql import (
    INTEGER,
    MONEY,
    NUMBER,
    NUMBER_SUM,
    TEXT,
    literal,
    null,
)
from shelfsync.functions.text import normalize_nulls
from shelfsync.operators.columns import conform_to_schema, flatten
from shelfsync.operators.frames import empty_frame, project, union_all
from shelfsync.plans.entities import ENTITIES, Entity
from shelfsync.sources.tables import COLUMNS, SNAPSHOT_VALUES
from shelfsync.storage.keyed_table import KeyedTable
from shelfsync.storage.store import Store

# Ids of the extractions that created and last changed a record. Null for imported records.
_HISTORY_COLUMNS = ("created_in", "changed_in")


def _is_numeric(name: str) -> bool:
    return SNAPSHOT_VALUES[name] in (INTEGER, MONEY)


def parse_stored_value(name: str) -> str:
    """Build SQL to parse a snapshot string column. Decimals are kept, even for integer fields."""
    return parse_as(
        normalize_nulls(name), NUMBER if _is_numeric(name) else SNAPSHOT_VALUES[name]
    )


def snapshot_columns(entity: Entity) -> dict[str, str]:
    """Return the column names and SQL types of an entity's snapshot."""
    value_cols = (*entity.compared, *entity.also_stored)
    return {
        "remote_id": TEXT,
        **dict.fromkeys(("target_id", *entity.parent_ids), INTEGER),
        **{
            name: NUMBER_SUM if _is_numeric(name) else SNAPSHOT_VALUES[name]
            for name in value_cols
        },
        **dict.fromkeys(_HISTORY_COLUMNS, INTEGER),
    }


def _as_snapshot(entity: Entity, rows: DataFrame, **overrides: str) -> DataFrame:
    cast_exprs = {
        name: f"CAST({overrides.get(name, name)} AS {sql_type})"
        for name, sql_type in snapshot_columns(entity).items()
    }
    return project(rows, **cast_exprs)


def filter_entity_rows(entity: Entity, exported: DataFrame) -> DataFrame:
    """Filter the string-typed ``entity_snapshots`` table to one entity."""
    return exported.filter(f"entity = {literal(entity.name)}")


def typed_snapshot(entity: Entity, exported: DataFrame) -> DataFrame:
    """Parse an entity's typed snapshot from the string-typed export."""
    parsed_values = {
        name: parse_stored_value(name)
        for name in (*entity.compared, *entity.also_stored)
    }
    null_history = dict.fromkeys(_HISTORY_COLUMNS, null(INTEGER))
    return _as_snapshot(
        entity, filter_entity_rows(entity, exported), **parsed_values, **null_history
    )


class SnapshotStore:
    """Read and write typed entity snapshots in a store.

    Until an entity's first commit, its snapshot is read from the string-typed ``exported`` table.
    Without an export, snapshots start empty, which results in an initial load.
    """

    def __init__(
        self, store: Store, exported: DataFrame | None = None, name: str = "snapshots"
    ):
        self._store = store
        self._name = name
        self._exported = exported
        self._tables: dict[Entity, KeyedTable] = {}

    def read(self, entity: Entity) -> DataFrame:
        """Read the entity's snapshot as of its last commit."""
        return self.table(entity).read()

    def named_in(
        self, entity: Entity, rows: DataFrame, key_column: str = "remote_id"
    ) -> DataFrame:
        """Return the snapshot records whose keys appear in ``key_column`` of ``rows``.

        For a large snapshot, only the matching buckets are read, and they are not shuffled.
        """
        return self.table(entity).matching(project(rows, remote_id=key_column))

    def covering(self, entity: Entity, rows: DataFrame, key_column: str) -> DataFrame:
        """Filter the snapshot with ``named_in`` if it is bucketed, otherwise return it in full."""
        table = self.table(entity)
        return (
            self.named_in(entity, rows, key_column)
            if table.is_bucketed()
            else table.read()
        )

    def as_text(self) -> DataFrame:
        """Union all seven snapshots using the ``entity_snapshots`` schema."""
        columns = COLUMNS["entity_snapshots"]
        snapshots = [
            project(flatten(self.read(e)), "*", entity=literal(e.name))
            for e in ENTITIES
        ]
        return union_all(conform_to_schema(df, columns) for df in snapshots)

    def commit(
        self, entity: Entity, deletes: DataFrame, rows: DataFrame, label: str
    ) -> None:
        """Commit delivered changes: deletes first, then full-row upserts. Idempotent per label."""
        upserts = _as_snapshot(entity, rows, changed_in="extract_id")
        self.table(entity).merge(label, upserts, deletes)

    def adopt(
        self,
        entity: Entity,
        imported: DataFrame,
        label: str,
        lost: DataFrame | None = None,
    ) -> None:
        """Upsert typed records known to exist in the target, and delete the keys in ``lost``."""
        null_history = dict.fromkeys(_HISTORY_COLUMNS, null(INTEGER))
        self.table(entity).merge(
            label, _as_snapshot(entity, imported, **null_history), lost
        )

    def forget(self, entity: Entity, keys: DataFrame, label: str) -> None:
        """Delete records that no longer exist in the target, so that a sync recreates them."""
        self.table(entity).merge(label, deletes=keys)

    def table(self, entity: Entity) -> KeyedTable:
        if entity not in self._tables:
            if self._exported is None:
                seed = empty_frame(self._store.spark, snapshot_columns(entity))
            else:
                seed = typed_snapshot(entity, self._exported)
            name = f"{self._name}/{entity.name}"
            self._tables[entity] = self._store.table(name, ["remote_id"], seed)
        return self._tables[entity]
