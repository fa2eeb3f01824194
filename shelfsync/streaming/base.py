"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfsync.storage.store import Store


class StreamJob(ABC):
    """Streams one input table and merges it into a store's tables."""

    output_mode = "append"
    # SQL predicate that selects the job's input rows.
    wanted = "true"

    def __init__(self, store: Store):
        self.store = store
        self.is_live = False

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream

    @abstractmethod
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the job's result as of the last merged batch."""

    def label(self, batch_id: int) -> str:
        return f"{self.store.run_label}-{batch_id}"

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as ``"15 minutes"``.

        Without an interval, process all available data and stop. Batches never rewrite the job's
        tables, so call the store's ``compact`` periodically while the stream is stopped.
        """
        self.is_live = every is not None
        writer = (
            self.transform(stream.filter(self.wanted))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.store.path("checkpoint"))
            .foreachBatch(self.merge)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start()
