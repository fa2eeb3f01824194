"""Persistent staged tables that combine rows delivered to a data directory with extracted rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfsync.functions.sql import BOOLEAN, INTEGER, null
from shelfsync.functions.times import utc_date
from shelfsync.operators.frames import project, union_all
from shelfsync.sources.arrivals import IncrementalReader, peek_unread_rows
from shelfsync.sources.staged import replication_value_expr
from shelfsync.sources.streams import Stream
from shelfsync.sources.tables import read_optional
from shelfsync.storage.batch_log import BatchLog, extraction_span
from shelfsync.storage.store import Store

# The position of an extracted row in the API responses.
ARRIVAL_COLUMNS = {"response_seq": INTEGER, "item_no": "int"}
# A row's change date in UTC. This is the partition column for streams replicated by change date.
DAY_COLUMN = "change_day"


def _standing(revisions: DataFrame) -> DataFrame:
    retracted_df = revisions.filter("retracted").select("src_seq")
    return revisions.filter("NOT retracted").join(retracted_df, "src_seq", "left_anti")


def _apply_retractions(revisions: DataFrame) -> DataFrame:
    """Return the active rows, plus any retractions with no matching row in ``revisions``."""
    inserted_df = revisions.filter("NOT retracted").select("src_seq")
    unmatched_df = revisions.filter("retracted").join(
        inserted_df, "src_seq", "left_anti"
    )
    return _standing(revisions).unionByName(unmatched_df)


def _day_columns(stream: Stream) -> dict[str, str]:
    return {DAY_COLUMN: "date"} if stream.is_read_by_change else {}


def _with_day_column(stream: Stream, df: DataFrame) -> DataFrame:
    day_exprs = {
        name: utc_date(replication_value_expr(stream)) for name in _day_columns(stream)
    }
    return project(df, "*", **day_exprs)


class StagedTables:
    """Append-only staged tables. Each run adds one batch per stream to the store.

    The data directory is read-only and stored rows are immutable. To correct a row, a batch appends
    a copy marked ``retracted``, plus its replacement, if any, with a new ``src_seq``.
    """

    def __init__(self, store: Store, data_dir: str):
        self.store = store
        self.data_dir = data_dir

    def read(
        self, stream: Stream, upto: int | None = None, since: int | None = None
    ) -> DataFrame:
        """Read delivered and extracted rows as of batch ``upto``, from extraction ``since`` on."""
        return self.by_day(stream, upto, since).drop(DAY_COLUMN)

    def by_day(
        self, stream: Stream, upto: int | None = None, since: int | None = None
    ) -> DataFrame:
        """Like ``read``, but include ``DAY_COLUMN``, which is null for unpartitioned rows."""
        extracted_df = self.extracted(stream, upto, since).drop(
            *ARRIVAL_COLUMNS, "retracted", "batch_no"
        )
        df = union_all([self._delivered(stream, since), extracted_df])
        return (
            df
            if DAY_COLUMN in df.columns
            else project(df, "*", **{DAY_COLUMN: null("date")})
        )

    def extracted(
        self, stream: Stream, upto: int | None = None, since: int | None = None
    ) -> DataFrame:
        """Return extracted rows that have not been retracted, including ``ARRIVAL_COLUMNS``."""
        batch_log = self.log(stream)
        df = batch_log.read(upto=upto, since=since)
        has_retractions = batch_log.holds(
            upto=upto, since=since, partition="retracted=true"
        )
        return _standing(df) if has_retractions else df

    def log(self, stream: Stream) -> BatchLog:
        """Return the stream's batch log of extracted rows and retractions."""
        day_columns = _day_columns(stream)
        columns = {
            **stream.staged_columns,
            **ARRIVAL_COLUMNS,
            "retracted": BOOLEAN,
            **day_columns,
        }
        name = f"staged/{stream.name}"
        partition_by = ["retracted", *day_columns]
        return BatchLog(
            self.store,
            name,
            columns,
            partition_by,
            _apply_retractions,
            sought_by=stream.key[:1],
        )

    def append(
        self,
        stream: Stream,
        revisions: Callable[[], DataFrame],
        extractions: Sequence[int | None],
    ) -> int:
        """Append this run's batch idempotently and return its number; see ``BatchLog.append``."""
        label = self.store.run_label
        return self.log(stream).append(
            label, lambda: _with_day_column(stream, revisions()), extractions
        )

    def adopt(self, stream: Stream) -> None:
        """Ingest new files from the data directory into the store to enable partition pruning.

        Subsequent reads only use the data directory for files that arrive later.
        """
        reader = IncrementalReader(
            self.store, self.data_dir, f"adopt_{stream.name}", [stream.name]
        )
        new_df = reader.read(stream.name)

        def build_batch() -> DataFrame:
            return _with_day_column(stream, new_df).hint(
                "rebalance", *_day_columns(stream)
            )

        self._adopted(stream).append(
            self.store.run_label, build_batch, extraction_span(new_df)
        )
        reader.finish()

    def _delivered(self, stream: Stream, since: int | None) -> DataFrame:
        since_filter = "true" if since is None else f"extract_id >= {since}"
        if not (ingest_log := self._adopted(stream)).last():
            return read_optional(self.store.spark, self.data_dir, stream.name).filter(
                since_filter
            )
        unread_df = peek_unread_rows(
            self.store, self.data_dir, f"adopt_{stream.name}", stream.name
        )
        return union_all(
            [
                ingest_log.read(since=since).drop("batch_no"),
                unread_df.filter(since_filter),
            ]
        )

    def _adopted(self, stream: Stream) -> BatchLog:
        day_columns = _day_columns(stream)
        name = f"adopted/{stream.name}"
        columns = stream.staged_columns | day_columns
        return BatchLog(
            self.store, name, columns, day_columns, sought_by=stream.key[:1]
        )
