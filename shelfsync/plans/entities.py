"""Definitions of the seven entities, used for diffing, delivery, commits and audits."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfsync.plans import mappings, resources
from shelfsync.plans.resources import Resource
from shelfsync.settings import Settings
from shelfsync.sources import streams
from shelfsync.sources.streams import Stream


@dataclass(frozen=True, eq=False)
class Entity:
    """A record type that is synced to the target.

    Attributes:
        noun: Prefix of the foreign key columns ``<noun>_key`` and ``<noun>_id`` in child entities.
        switch: Name of the setting that enables syncing this entity.
        compared: Columns used for change detection. A change in any of them triggers an update.
        also_stored: Columns stored in the snapshot but excluded from change detection.
        parents: Entities that must exist in the target before a record can be sent.
        also_needs: Other entities whose ids are referenced in the payload.
        owner: The parent whose foreign key is immutable in the target. A record is deleted and
            recreated when its owner changes.
        creatable: SQL predicate that a new record must satisfy to be created.
        item_fields: Purchase order item fields to parse for the mapping.
        sticky_time: A timestamp column that the source may omit. It falls back to the stored
            value, or the run time for a new record, so that it does not change on every run.
    """

    name: str
    noun: str
    stream: Stream
    switch: str
    mapping: Callable[[DataFrame, Settings], DataFrame]
    resource: Resource
    compared: tuple[str, ...]
    also_stored: tuple[str, ...] = ("updated_at",)
    parents: tuple[Entity, ...] = ()
    also_needs: tuple[Entity, ...] = ()
    owner: Entity | None = None
    creatable: str = "true"
    item_fields: tuple[str, ...] = ()
    sticky_time: str | None = None

    @property
    def key_column(self) -> str:
        return f"{self.noun}_key"

    @property
    def id_column(self) -> str:
        return f"{self.noun}_id"

    @property
    def parent_ids(self) -> tuple[str, ...]:
        return tuple(parent.id_column for parent in self.parents)

    @property
    def prerequisites(self) -> set[Entity]:
        """All entities that must be committed before this one is planned."""
        direct_deps = {*self.parents, *self.also_needs}
        return direct_deps.union(*(entity.prerequisites for entity in direct_deps))

    @property
    def rank(self) -> int:
        """The entity's 1-based position in the delivery order."""
        return ENTITIES.index(self) + 1


PRODUCTS = Entity(
    "products",
    noun="product",
    stream=streams.PRODUCTS,
    switch="sync_products",
    mapping=mappings.products,
    resource=resources.PRODUCT,
    compared=("name", "ean_code", "article_code", "price", "status", "stock_level"),
    also_stored=("unlimited_stock", "updated_at"),
    creatable="status = 'enabled'",
)
SUPPLIERS = Entity(
    "suppliers",
    noun="supplier",
    stream=streams.AGREEMENTS,
    switch="sync_suppliers",
    mapping=mappings.suppliers,
    resource=resources.SUPPLIER,
    compared=("name", "delivery_time"),
)
SUPPLIER_PRODUCTS = Entity(
    "supplierProducts",
    noun="supplier_product",
    stream=streams.LINKS,
    switch="sync_supplier_products",
    mapping=mappings.supplier_products,
    resource=resources.SUPPLIER_PRODUCT,
    compared=("name", "sku_code", "price", "delivery_time"),
    parents=(PRODUCTS, SUPPLIERS),
)
SELL_ORDERS = Entity(
    "sellOrders",
    noun="sell_order",
    stream=streams.CUSTOMER_ORDERS,
    switch="sync_sell_orders",
    mapping=mappings.sell_orders,
    resource=resources.SELL_ORDER_WITH_LINES,
    compared=("placed", "total_value", "completed"),
    also_needs=(PRODUCTS,),
)
BUY_ORDERS = Entity(
    "buyOrders",
    noun="buy_order",
    stream=streams.PURCHASE_ORDERS,
    switch="sync_buy_orders",
    mapping=mappings.buy_orders,
    resource=resources.BUY_ORDER,
    compared=("placed", "total_value", "completed"),
    parents=(SUPPLIERS,),
    owner=SUPPLIERS,
    item_fields=("status_change_date", "purchase_data_product_unit"),
)
BUY_ORDER_LINES = Entity(
    "buyOrderLines",
    noun="buy_order_line",
    stream=streams.PURCHASE_ORDERS,
    switch="sync_buy_orders",
    mapping=mappings.buy_order_lines,
    resource=resources.BUY_ORDER_LINE,
    compared=("quantity", "subtotal_value"),
    parents=(BUY_ORDERS, PRODUCTS),
    owner=BUY_ORDERS,
    item_fields=(
        "position",
        "status_change_date",
        "product_number",
        "purchase_data_purchase_unit",
        "purchase_data_product_unit",
        "expected_delivery_date",
    ),
)
RECEIPT_LINES = Entity(
    "receiptLines",
    noun="receipt_line",
    stream=streams.PURCHASE_ORDERS,
    switch="sync_buy_orders",
    mapping=mappings.receipt_lines,
    resource=resources.RECEIPT_LINE,
    compared=("quantity", "occurred"),
    also_stored=(),
    parents=(BUY_ORDER_LINES,),
    owner=BUY_ORDER_LINES,
    item_fields=(
        "position",
        "status_change_date",
        "product_number",
        "purchase_data_purchase_unit",
    ),
    sticky_time="occurred",
)

# Parents come before their children.
ENTITIES = (
    PRODUCTS,
    SUPPLIERS,
    SUPPLIER_PRODUCTS,
    SELL_ORDERS,
    BUY_ORDERS,
    BUY_ORDER_LINES,
    RECEIPT_LINES,
)
SYNCED_STREAMS = tuple(dict.fromkeys(entity.stream for entity in ENTITIES))


def entities_for_stream(stream: Stream) -> tuple[Entity, ...]:
    """Return the entities mapped from a stream, parents first."""
    return tuple(entity for entity in ENTITIES if entity.stream is stream)


def is_synced(stream: Stream, settings: Settings) -> bool:
    """Return whether sync is enabled for any of the stream's entities."""
    return any(
        getattr(settings, entity.switch) for entity in entities_for_stream(stream)
    )
