"""Delete, upsert and diff existing and incoming rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsync.operators.frames import project, summarize, union_all


def delete_keys(
    existing: DataFrame, keys: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Remove the rows that match the given keys. Unmatched keys are ignored."""
    return existing.join(keys.select(*key_columns), list(key_columns), "left_anti")


def upsert(
    existing: DataFrame, incoming: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert incoming rows (one per key), replacing whole rows and keeping both inputs' columns."""
    return union_all([delete_keys(existing, incoming, key_columns), incoming])


def key_delta(
    existing: DataFrame, incoming: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return rows whose key occurs exactly once in the combined inputs, with their ``side``."""
    combined = union_all(
        [
            project(incoming, "*", side="'incoming'"),
            project(existing, "*", side="'snapshot'"),
        ]
    )
    value_aggregates = {
        name: f"max({name})" for name in combined.columns if name not in key_columns
    }
    return (
        summarize(combined, *key_columns, _rows="count(*)", **value_aggregates)
        .filter("_rows = 1")
        .drop("_rows")
    )
