"""A persistent cache of a stream, updated by upserting later extractions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsync.functions.text import is_valid_key
from shelfsync.operators.dedup import keep_first
from shelfsync.sources.streams import Stream
from shelfsync.storage.store import Store


def merge_into_cache(
    store: Store, stream: Stream, batch_df: DataFrame, label: str
) -> DataFrame:
    """Upsert a batch of staged rows into the stream's cache, once per label, and return the cache.

    The last row to arrive for each key replaces the entire stored row. New columns in the batch
    are added to the cache schema; columns missing from the batch are null in the upserted rows.
    """
    cache = store.table(f"caches/{stream.name}", stream.key)
    cache.merge(
        label,
        keep_first(
            batch_df.filter(is_valid_key(*stream.key)), stream.key, "src_seq DESC"
        ),
    )
    return cache.read()
