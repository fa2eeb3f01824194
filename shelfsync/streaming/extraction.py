"""Streaming extraction of commerce responses.

A stream cannot tell whether a response is the final one for its call, so every parseable response
is processed and the latest takes precedence.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from shelfsync.extract import bookmarks, commerce
from shelfsync.extract.replies import OUTCOME
from shelfsync.functions.numbers import or_zero
from shelfsync.functions.sql import literal, struct, when
from shelfsync.functions.text import is_valid_key
from shelfsync.operators.dedup import keep_first
from shelfsync.operators.frames import with_columns, project, summarize, union_all
from shelfsync.parallel import run_concurrently
from shelfsync.settings import Settings
from shelfsync.sources.streams import CUSTOMER_ORDERS, REPORT_ROWS
from shelfsync.storage.store import Store
from shelfsync.streaming.base import StreamJob

_ORDER_KEY = ("extract_id", "order_number")


def _get_latest_lines(rows: DataFrame) -> DataFrame:
    return keep_first(
        rows, REPORT_ROWS.key, "change_date DESC, response_seq DESC, item_no DESC"
    )


def _merge_summary_and_detail(rows: DataFrame) -> DataFrame:
    return summarize(rows, *_ORDER_KEY, summary="max(summary)", detail="max(detail)")


class ReportLines(StreamJob):
    """Maintains the latest state of each order line in the daily report."""

    wanted = f"stream_name = {literal(REPORT_ROWS.name)} AND call_kind = 'list'"

    def __init__(self, store: Store, settings: Settings):
        super().__init__(store)
        self._settings = settings
        self._lines = store.table(
            "report_lines", REPORT_ROWS.key, combine=_get_latest_lines
        )
        self._bookmarks = bookmarks.bookmark_table(store)

    def transform(self, stream: DataFrame) -> DataFrame:
        return project(stream, "*", outcome=OUTCOME)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        records = commerce.report_rows(batch, self._settings)
        valid_df = records.filter(
            f"change_date IS NOT NULL AND {is_valid_key('order_number')}"
        )
        latest_df = _get_latest_lines(
            with_columns(valid_df, row_position=or_zero("row_position"))
        )
        malformed_df = batch.filter("outcome = 'malformed'")
        lines, _ = run_concurrently(
            self.store.spark,
            partial(self.store.publish, f"batches/{batch_id}/lines", latest_df),
            partial(
                self.store.publish, f"batches/{batch_id}/malformed_pages", malformed_df
            ),
        )
        self._lines.merge(self.label(batch_id), lines)
        self._bookmarks.merge(
            self.label(batch_id), bookmarks.aggregate_bookmark(REPORT_ROWS, lines)
        )

    def table(self) -> DataFrame:
        return self._lines.read()


class OrdersWithDetails(StreamJob):
    """Joins customer order summaries with their details, regardless of arrival order.

    Both sides are stored in one table row. A stream-stream join would have to keep them in memory
    indefinitely, since a detail may arrive arbitrarily late.
    """

    wanted = f"stream_name = {literal(CUSTOMER_ORDERS.name)}"

    def __init__(self, store: Store):
        super().__init__(store)
        self._orders = store.table(
            "orders_with_details", _ORDER_KEY, combine=_merge_summary_and_detail
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return project(stream, "*", outcome=OUTCOME)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        summaries = commerce.extract_order_summaries(batch)
        details = commerce.extract_order_details(batch)
        # Each struct starts with its log sequence number, so max() selects the latest.
        summary = struct(
            *(name for name in summaries.columns if name not in _ORDER_KEY)
        )
        detail = when("order_rows IS NOT NULL", struct("detail_seq", "order_rows"))
        partial_orders = [
            project(summaries, *_ORDER_KEY, summary=summary),
            project(details, "extract_id", order_number="record_key", detail=detail),
        ]
        self._orders.merge(
            self.label(batch_id), _merge_summary_and_detail(union_all(partial_orders))
        )

    def table(self) -> DataFrame:
        return project(
            self._orders.read().filter("summary IS NOT NULL"),
            *_ORDER_KEY,
            "summary.*",
            "detail.detail_seq",
            order_rows="coalesce(detail.order_rows, '[]')",
            row_count=or_zero("json_array_length(detail.order_rows)"),
        )
