"""Live tables of stock levels, daily order volume and target request status."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsync.delivery.targets import CREATED_ID, IS_CONFIRMED, REQUEST_KEY
from shelfsync.extract.verdicts import TARGET
from shelfsync.functions.numbers import total
from shelfsync.functions.sql import first_matching_label, literal, struct
from shelfsync.functions.text import in_warehouses, is_valid_key, trim_whitespace
from shelfsync.functions.times import utc_date
from shelfsync.operators.frames import project, summarize
from shelfsync.settings import Settings
from shelfsync.sources.streams import AVAILABILITY
from shelfsync.storage.store import Store
from shelfsync.streaming.base import StreamJob

_DAILY_KEY = ("report_day", "warehouse")
_REQUEST_KEY = ("entity", *REQUEST_KEY)


class LatestAvailability(StreamJob):
    """Maintains the latest stock row per product and warehouse, ignoring stale late arrivals.

    This is a streaming aggregation with one state row per key, so state is bounded by catalog size.
    """

    output_mode = "update"

    def __init__(self, store: Store, settings: Settings):
        super().__init__(store)
        self._warehouses = settings.warehouses
        self._stock = store.table("latest_availability", AVAILABILITY.key)

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.filter(is_valid_key("product_number"))
        in_scope_df = valid_df.filter(in_warehouses("warehouse", self._warehouses))
        value_columns = (
            name for name in AVAILABILITY.fields if name not in AVAILABILITY.key
        )
        latest_expr = f"max({struct('change_date', 'src_seq', *value_columns)})"
        latest_df = summarize(in_scope_df, *AVAILABILITY.key, newest=latest_expr)
        return latest_df.select(*AVAILABILITY.key, "newest.*")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        if self._stock.has(self.label(batch_id)):
            # Force evaluation: Spark commits a batch's state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            self._stock.merge(self.label(batch_id), batch)

    def table(self) -> DataFrame:
        return self._stock.read()


def _aggregate_requests(rows: DataFrame) -> DataFrame:
    return summarize(rows, *_REQUEST_KEY, attempts="sum(attempts)", last="max(last)")


class DeliveryStatus(StreamJob):
    """Tracks each request's attempt count and its outcome as of the latest response."""

    def __init__(self, store: Store):
        super().__init__(store)
        self._requests = store.table(
            "delivery_status", _REQUEST_KEY, combine=_aggregate_requests
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        writes = stream.filter("http_method IN ('POST', 'PATCH', 'DELETE')")
        response = struct(
            "reply_seq", "http_status", created_id=CREATED_ID, verdict=TARGET.verdict
        )
        return project(
            writes.filter("remote_id IS NOT NULL"),
            *_REQUEST_KEY,
            attempts="1L",
            last=response,
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self._requests.merge(self.label(batch_id), _aggregate_requests(batch))

    def table(self) -> DataFrame:
        outcomes = {
            "confirmed": IS_CONFIRMED,
            "unconfirmed": "verdict != 'retry'",
            "failed": f"attempts >= {TARGET.max_attempts}",
        }
        return project(
            self._requests.read().select("*", "last.*"),
            *_REQUEST_KEY,
            "attempts",
            "reply_seq AS last_seq",
            "http_status",
            "created_id",
            outcome=first_matching_label(outcomes, otherwise="retrying"),
        )


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    return summarize(
        rows,
        *_DAILY_KEY,
        records="sum(records)",
        units=total("units"),
        cancelled="sum(cancelled)",
        last_change="max(last_change)",
    )


class DailyReportCounts(StreamJob):
    """Aggregates deduplicated order line changes by day and warehouse.

    Duplicates may arrive arbitrarily late, so deduplicating in Spark would require unbounded state.
    Instead, each batch writes its new records to a ledger and is deduplicated against the ledger
    entries that overlap its ``src_seq`` range.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self._totals = store.table(
            "daily_report_counts", _DAILY_KEY, combine=_aggregate_daily_totals
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return project(
            stream,
            "src_seq",
            report_day=utc_date("change_date"),
            warehouse="coalesce(warehouse, '')",
            records="1L",
            units="quantity",
            cancelled=f"bigint({trim_whitespace('order_row_status')} <=> 'Cancelled')",
            last_change="change_date",
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        min_seq, max_seq = batch.selectExpr("min(src_seq)", "max(src_seq)").first()
        seq_range = (min_seq or 0, max_seq or 0)
        entry = f"ledger/{batch_id}_{seq_range[0]}_{seq_range[1]}"
        new_records = self.store.publish(entry, lambda: self._unseen(batch, *seq_range))
        self._totals.merge(self.label(batch_id), _aggregate_daily_totals(new_records))

    def table(self) -> DataFrame:
        return self._totals.read()

    def _unseen(self, batch: DataFrame, min_seq: int, max_seq: int) -> DataFrame:
        ledger_dir = self.store.path("ledger")
        seq_ranges = {
            name: name.split("_")[1:] for name in self.store.folders.names(ledger_dir)
        }
        overlapping_paths = [
            f"{ledger_dir}/{name}"
            for name, (entry_min, entry_max) in seq_ranges.items()
            if int(entry_min) <= max_seq and min_seq <= int(entry_max)
        ]
        if not overlapping_paths:
            return batch.distinct()
        seen = batch.sparkSession.read.schema("src_seq bigint").parquet(
            *overlapping_paths
        )
        seen_in_range = seen.filter(
            f"src_seq BETWEEN {literal(min_seq)} AND {literal(max_seq)}"
        )
        return batch.distinct().join(seen_in_range, "src_seq", "left_anti")
