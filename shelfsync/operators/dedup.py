"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsync.operators.frames import project


def keep_first(df: DataFrame, key_columns: Sequence[str], order_by: str) -> DataFrame:
    """Keep the first row per key in the given SQL sort order. Null key values compare as equal.

    Spark runs this as a window group limit before and after the shuffle. Each task emits one row
    per key, so even a heavily skewed key reaches its reducer as one row per input task. Unlike
    ``min_by`` over a struct, this also lets unused columns be pruned from the scan.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY {order_by})"
    )
    return project(df, "*", _place=row_number).filter("_place = 1").drop("_place")
