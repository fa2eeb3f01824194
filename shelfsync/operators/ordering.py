"""Row numbering and running totals that avoid sorting a whole table or key group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from shelfsync.functions.sql import array
from shelfsync.operators.frames import project, summarize
from shelfsync.operators.lookup import join_lookup

PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# monotonically_increasing_id() is partition index * this stride + row index within the partition.
_PARTITION_STRIDE = 2**33
_ID_BUCKETS = 2**14


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign consecutive row numbers, starting at 1, in the given order.

    Rows are range-partitioned, then sorted and numbered within each partition. ``checkpoint`` must
    write them and read them back, so that a task retry cannot change the range boundaries. One
    count per partition is collected to compute the partition offsets.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = checkpoint(
        project(sorted_df, "*", _place="monotonically_increasing_id()")
    )
    partition_id = f"int(_place div {_PARTITION_STRIDE})"
    sizes = dict(
        project(indexed, range_no=partition_id).groupBy("range_no").count().collect()
    )
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset_sql = f"{array(f'{offset}L' for offset in offsets)}[{partition_id}]"
    return project(
        indexed, "*", **{output_column: f"{offset_sql} + _place % {_PARTITION_STRIDE}"}
    ).drop("_place")


def assign_unused_ids(
    df: DataFrame, key_columns: Sequence[str], output_column: str, above: int
) -> DataFrame:
    """Assign each row, identified by ``key_columns``, a unique id greater than ``above``.

    Rows are hashed into buckets that are numbered independently, with interleaved ids. The ids have
    gaps but depend only on the set of keys, so they are stable across recomputation.
    """
    key_sql = ", ".join(key_columns)
    row_index = f"bigint(row_number() OVER (PARTITION BY _lane ORDER BY {key_sql}) - 1)"
    bucketed = project(df, "*", _lane=f"pmod(xxhash64({key_sql}), {_ID_BUCKETS})")
    numbered = project(
        bucketed,
        "*",
        **{output_column: f"{above + 1}L + {row_index} * {_ID_BUCKETS} + _lane"},
    )
    return numbered.drop("_lane")


def exact_median(
    df: DataFrame, key_columns: Sequence[str], value_column: str, bin_width: int
) -> DataFrame:
    """Compute the exact ``median`` of an integer column per key, averaging two middle values.

    A histogram locates the bins containing the middle ranks, and only the distinct values in those
    bins are ranked. For any key, a task processes at most its bins or ``bin_width`` values.
    """
    partition_by = f"PARTITION BY {', '.join(key_columns)}"
    binned = project(
        df, *key_columns, _value=value_column, _bin=f"{value_column} div {bin_width}"
    )
    counts = summarize(
        binned.filter("_value IS NOT NULL"),
        *key_columns,
        "_bin",
        "_value",
        n="count(*)",
    )
    histogram = project(
        summarize(counts, *key_columns, "_bin", in_bin="sum(n)"),
        "*",
        before=f"sum(in_bin) OVER ({partition_by} ORDER BY _bin) - in_bin",
        low=f"(sum(in_bin) OVER ({partition_by}) + 1) div 2",
        high=f"sum(in_bin) OVER ({partition_by}) div 2 + 1",
    )
    middle_bins = histogram.filter("before < high AND before + in_bin >= low")
    ranked = project(
        join_lookup(counts, middle_bins, [*key_columns, "_bin"], "inner"),
        "*",
        last_rank=f"before + sum(n) OVER ({partition_by}, _bin ORDER BY _value)",
    )
    low, high = (
        f"min(_value) FILTER (WHERE last_rank >= {rank})" for rank in ("low", "high")
    )
    return summarize(ranked, *key_columns, median=f"({low} + {high}) / 2")
