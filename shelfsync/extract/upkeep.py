"""Update staged rows when responses arrive after their extraction has been staged.

Rows are rebuilt in *units*, the smallest parts of an extraction that can be built independently:
a product with all its warehouses, or a page for other streams. Only units that depend on a changed
response are rebuilt, and only the rows that differ are written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfsync.extract import commerce
from shelfsync.functions.sql import is_in, literal, struct
from shelfsync.functions.text import is_valid_key
from shelfsync.operators.frames import project, summarize, union_all
from shelfsync.operators.lookup import join_lookup
from shelfsync.settings import Settings
from shelfsync.sources.staged_tables import ARRIVAL_COLUMNS
from shelfsync.sources.streams import (
    CUSTOMER_ORDERS,
    LINKS,
    PRODUCTS,
    PURCHASE_ORDERS,
    Stream,
)

STREAMS_WITH_DETAILS = (CUSTOMER_ORDERS, PURCHASE_ORDERS)

_ORDER_KEY = ["extract_id", "record_key"]
_PAGE_KEY = ["extract_id", "response_seq"]


def affected_units(stream: Stream, current: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the keys of units affected by ``changed`` responses, given the ``current`` ones."""
    if stream is PRODUCTS:
        listed_keys = commerce.extract_listed_keys(changed, stream)
        return project(
            listed_keys, "extract_id", product_number="record_key"
        ).distinct()
    stream_filter = f"stream_name = {literal(stream.name)}"
    pages = [changed.filter(f"{stream_filter} AND call_kind != 'detail'")]
    if stream in STREAMS_WITH_DETAILS:
        order_keys = changed.filter(f"{stream_filter} AND call_kind = 'detail'").select(
            *_ORDER_KEY
        )
        pages.append(
            _semi_join(commerce.extract_listed_keys(current, stream), order_keys)
        )
    if stream is LINKS:
        # Whether a per-product fallback is used depends on the full listing and the product pages.
        dependency_filter = f"{is_in('stream_name', [LINKS.name, PRODUCTS.name])} AND call_kind = 'list'"
        fallbacks = current.filter(f"{stream_filter} AND call_kind = 'fallback'")
        pages.append(
            _semi_join(
                fallbacks, changed.filter(dependency_filter).select("extract_id")
            )
        )
    return union_all(df.select(*_PAGE_KEY) for df in pages).distinct()


def rebuild_records(
    stream: Stream, current: DataFrame, units: DataFrame, settings: Settings
) -> DataFrame:
    """Rebuild the records of the given units, matching a full run over ``current`` responses."""
    if stream in STREAMS_WITH_DETAILS:
        pages = _semi_join(current.filter("call_kind = 'list'"), units)
        order_keys = commerce.extract_listed_keys(pages, stream).select(*_ORDER_KEY)
        details = _semi_join(current.filter("call_kind = 'detail'"), order_keys)
        return commerce.EXTRACTORS[stream](pages.unionByName(details), settings)
    return _semi_join(commerce.EXTRACTORS[stream](current, settings), units)


def compute_revisions(
    stream: Stream,
    existing: DataFrame,
    units: DataFrame,
    rebuilt: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the retractions and inserts that turn the units' ``existing`` rows into ``rebuilt``.

    Inserted rows get a higher ``src_seq`` than all existing rows, and deduplication keeps the
    lowest per key and extraction. To preserve arrival order, an existing row that arrived after an
    inserted row with the same key is retracted and reinserted.

    ``materialize`` writes the diff and reads it back, since four downstream steps reuse it.
    """
    fields = ("extract_id", *ARRIVAL_COLUMNS, *stream.fields)
    existing = existing.select("src_seq", *fields)
    old = project(
        _semi_join(existing, units), "src_seq", *ARRIVAL_COLUMNS, old=struct(*fields)
    )
    joined = old.join(
        project(rebuilt, *ARRIVAL_COLUMNS, new=struct(*fields)),
        list(ARRIVAL_COLUMNS),
        "full",
    )
    diff = materialize(joined.filter("NOT old <=> new"))
    removed = diff.filter("old IS NOT NULL").select("src_seq", "old.*")
    added = diff.filter("new IS NOT NULL").select("new.*")

    group_keys = ["extract_id", *stream.key]
    arrival_order = struct(*ARRIVAL_COLUMNS)
    earliest_added = summarize(
        added.filter(is_valid_key(*stream.key)),
        *group_keys,
        first_added=f"min({arrival_order})",
    )
    later_rows = join_lookup(existing, earliest_added, group_keys, "inner").filter(
        f"{arrival_order} > first_added"
    )
    reinserted = later_rows.drop("first_added").join(
        removed.select("src_seq"), "src_seq", "left_anti"
    )
    return union_all(
        [
            project(removed, "*", retracted="true"),
            project(added, "*", retracted="false"),
            project(reinserted, "*", retracted="explode(array(true, false))"),
        ]
    )


def _semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    return join_lookup(df, keys.distinct(), keys.columns, "left_semi")
