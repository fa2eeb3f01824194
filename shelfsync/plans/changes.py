"""Plan a run's changes and write them to storage before anything is sent to the target."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfsync.functions.sql import literal, when
from shelfsync.functions.text import is_valid_key
from shelfsync.operators.frames import with_columns, project, summarize, union_all
from shelfsync.parallel import for_each
from shelfsync.plans import diff
from shelfsync.plans.entities import (
    PRODUCTS,
    SELL_ORDERS,
    Entity,
    entities_for_stream,
    is_synced,
)
from shelfsync.plans.mappings import ORIGIN_COLUMNS
from shelfsync.plans.order_lines import ordered_products, with_lines
from shelfsync.plans.purchases import parse_purchase_orders
from shelfsync.plans.resources import first_error_sql
from shelfsync.plans.snapshots import SnapshotStore
from shelfsync.settings import Settings
from shelfsync.sources.staged import get_current_rows
from shelfsync.sources.streams import Stream
from shelfsync.storage.store import Store


def mapping_input(
    entities: Sequence[Entity], df: DataFrame, settings: Settings
) -> DataFrame:
    """Convert selected rows of a staged stream to the input format of the entities' mappings."""
    item_fields = [name for entity in entities for name in entity.item_fields]
    return parse_purchase_orders(df, settings, item_fields) if item_fields else df


def with_embedded_lines(
    entity: Entity,
    plan: DataFrame,
    snapshots: SnapshotStore,
    incremental_df: DataFrame | None = None,
    per_extraction: bool = False,
) -> DataFrame:
    """Add order lines to sell orders, parsing them only for the orders that will be sent.

    If the plan was built from ``incremental_df``, only the products it references are read.
    """
    if entity is not SELL_ORDERS:
        return plan
    products = snapshots.read(PRODUCTS)
    if incremental_df is not None and snapshots.table(PRODUCTS).is_bucketed():
        products = snapshots.named_in(
            PRODUCTS, ordered_products(incremental_df), "product_key"
        )
    orders = with_columns(
        plan, order_rows=when("op IN ('create', 'update')", "order_rows")
    )
    return with_lines(orders, products, per_extraction)


def _reject_invalid_payloads(entity: Entity, plan: DataFrame) -> DataFrame:
    """Mark creates and updates that fail the target resource's validation as rejects."""
    validation_error = when(
        "op IN ('create', 'update')", first_error_sql(plan, entity.resource)
    )
    return with_columns(
        project(plan, "*", problem=validation_error),
        op=when("problem IS NULL", "op"),
        reason="coalesce(reason, problem)",
        kind="if(problem IS NULL, kind, 'rejects')",
    ).drop("problem")


def _append_dropped_lines(plan: DataFrame) -> DataFrame:
    """Append a row for each line dropped from an order, identified by the line's key."""
    if "dropped_lines" not in plan.columns:
        return plan
    return with_columns(
        plan.selectExpr("*", "explode(array_append(dropped_lines, NULL)) AS dropped"),
        remote_id="coalesce(dropped.line_key, remote_id)",
        item_no="coalesce(dropped.line_no, item_no)",
        op=when("dropped IS NULL", "op"),
        order_lines=when("dropped IS NULL", "order_lines"),
        reason="coalesce(dropped.reason, reason)",
        kind="if(dropped IS NULL, kind, 'dropped_lines')",
    ).drop("dropped", "dropped_lines")


def select_changes(plan: DataFrame) -> DataFrame:
    """Return a plan's deletes, creates and updates, excluding records that will not be sent."""
    return plan.filter("kind = 'changes'")


def union_by_entity(entity_dfs: Mapping[Entity, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns of each entity's DataFrame, with a leading ``entity`` name column."""
    return union_all(
        df.selectExpr(f"{literal(entity.name)} AS entity", *columns)
        for entity, df in entity_dfs.items()
    )


def list_changes(plans: Mapping[Entity, DataFrame]) -> DataFrame:
    """List the changes of several entities, without their payload columns."""
    changes = {entity: select_changes(plan) for entity, plan in plans.items()}
    return union_by_entity(changes, "remote_id", "op", "target_id")


def count_unsent_records(plans: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count each entity's unsent records by ``kind`` and ``reason``."""
    reasons = union_by_entity(plans, "kind", "reason")
    unsent = reasons.filter("reason IS NOT NULL AND kind != 'dropped_lines'")
    return summarize(unsent, "entity", "kind", "reason", records="count(*)")


class ChangePlanner:
    """Plans entity changes by comparing staged streams with the snapshots current at each call.

    A stream whose entities are disabled is treated as empty. Set ``incremental`` when the streams
    contain few of the stored keys: it filters snapshots before joins without changing the result.
    """

    def __init__(
        self,
        store: Store,
        staged: Mapping[Stream, DataFrame],
        snapshots: SnapshotStore,
        settings: Settings,
        incremental: bool = False,
    ):
        self.store = store
        self.staged = {
            stream: df if is_synced(stream, settings) else df.limit(0)
            for stream, df in staged.items()
        }
        self.snapshots = snapshots
        self.settings = settings
        self._incremental = incremental
        self._shared: dict[Stream, DataFrame] = {}

    def share(self, stream: Stream) -> None:
        """Materialize a stream that feeds several entities, to deduplicate and parse it once."""
        if len(entities_for_stream(stream)) > 1 and stream not in self._shared:
            parsed = self._source(stream, entities_for_stream(stream))
            self._shared[stream] = self.store.publish(f"parsed/{stream.name}", parsed)

    def compare(self, entity: Entity) -> DataFrame:
        """Return each current record with its ``action`` and ``stored`` values, without writing."""
        mapped = entity.mapping(self._source(entity.stream, [entity]), self.settings)

        def read_parent_snapshot(parent: Entity) -> DataFrame:
            if self._incremental:
                return self.snapshots.covering(parent, mapped, parent.key_column)
            return self.snapshots.read(parent)

        candidates = diff.build_candidates(entity, mapped, read_parent_snapshot)
        key_filter = mapped if self._incremental else None
        table = self.snapshots.table(entity)
        columns = diff.stored_columns(entity)
        return diff.compare(
            entity,
            table.attach(candidates, "stored", columns, key_filter),
            self.settings,
        )

    def due(self, entity: Entity) -> DataFrame:
        """Return the entity's pending changes without writing a plan."""
        return diff.with_operations(self.compare(entity)).filter("op IS NOT NULL")

    def plan(self, entity: Entity) -> DataFrame:
        """Write the entity's changes, along with each excluded record and its ``reason``.

        A single pass writes the partitions ``kind=changes``, ``rejects``, ``unresolved`` and
        ``echoes``, plus ``dropped_lines`` for sell orders. A row without a valid key is rejected
        only once, in the plan of its stream's first entity.
        """
        return self.store.publish(
            f"plans/{entity.name}", lambda: self._plan(entity), ["kind"]
        )

    def plan_all(self) -> dict[Entity, DataFrame]:
        """Write a plan for every entity of the staged streams."""

        def plan_stream(stream: Stream) -> dict[Entity, DataFrame]:
            self.share(stream)
            return for_each(self.store.spark, entities_for_stream(stream), self.plan)

        stream_plans = for_each(self.store.spark, self.staged, plan_stream).values()
        return {
            entity: plan for plans in stream_plans for entity, plan in plans.items()
        }

    def _source(self, stream: Stream, entities: Sequence[Entity]) -> DataFrame:
        if stream in self._shared:
            return self._shared[stream]
        return mapping_input(
            entities, get_current_rows(stream, self.staged[stream]), self.settings
        )

    def _plan(self, entity: Entity) -> DataFrame:
        diff_df = self.compare(entity).filter("action NOT IN ('unchanged', 'ignored')")
        incremental_df = self.staged[entity.stream] if self._incremental else None
        plan = with_embedded_lines(
            entity, diff.with_operations(diff_df), self.snapshots, incremental_df
        )
        plan = _append_dropped_lines(_reject_invalid_payloads(entity, plan))
        if entity is not entities_for_stream(entity.stream)[0]:
            return plan
        invalid_key_df = self.staged[entity.stream].filter(
            f"NOT {is_valid_key(*entity.stream.key)}"
        )
        rejects = project(
            invalid_key_df, *ORIGIN_COLUMNS, reason="'bad_key'", kind="'rejects'"
        )
        return union_all([plan, rejects.distinct()])
