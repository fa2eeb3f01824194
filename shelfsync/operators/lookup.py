"""Many-to-one joins that tolerate key skew on the many side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsync.functions.sql import is_in
from shelfsync.operators.frames import project

MOST_PUSHED_KEYS = 1_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that was already grouped or deduplicated by the join key.

    No broadcast hint is used, so Spark broadcasts only if the lookup is small enough. Otherwise
    AQE splits a skewed key across tasks, but only if both sides come directly from a shuffle, and
    a lookup that is already partitioned by the key would skip its shuffle. Adding the key's hash
    to the join key forces that shuffle without changing the result. Key types must match.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    left, right = (project(df, "*", _key_hash=key_hash) for df in (rows, lookup))
    return left.join(right, [*key, "_key_hash"], how).drop("_key_hash")


def seek(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large history table to rows matching the materialized ``keys``. Nulls never match.

    If the first key column has at most ``MOST_PUSHED_KEYS`` distinct values, they are pushed down
    to the scan, which skips row groups and pages using Parquet statistics, dictionaries and Bloom
    filters. More values would match nearly every row group. Either way, a semi-join determines
    the result.
    """
    first_column = keys.columns[0]
    values = [
        row[0]
        for row in keys.select(first_column)
        .distinct()
        .limit(MOST_PUSHED_KEYS + 1)
        .collect()
    ]
    # Malformed UTF-8 is collected as U+FFFD, which would no longer match the original value.
    if len(values) <= MOST_PUSHED_KEYS and not any(
        "\ufffd" in str(value) for value in values
    ):
        rows = rows.filter(is_in(first_column, values or [None]))
    return join_lookup(rows, keys.distinct(), keys.columns, "left_semi")
