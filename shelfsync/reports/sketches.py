"""Single-pass estimates over the largest stream. Only fixed-size sketches are shuffled."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

from shelfsync.functions.sql import when
from shelfsync.functions.text import is_valid_key
from shelfsync.operators.frames import project, summarize
from shelfsync.operators.ordering import PRECEDING_ROWS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
_BLOCK_BITS = 8

# A frequent-items sketch of this size has a count error below 0.04% of its input rows.
_TRACKED_PRODUCTS = 10_000
_COUNT_TOLERANCE = 0.001


def estimate_distinct_keys(report_rows: DataFrame) -> DataFrame:
    """Estimate distinct order and product counts, both per extraction and cumulatively."""
    keys = {"order_keys": "order_number", "product_keys": "product_number"}
    sketches = summarize(
        report_rows,
        "extract_id",
        row_count="count(*)",
        **{
            name: f"hll_sketch_agg({when(is_valid_key(key), key)}, {_REGISTER_BITS})"
            for name, key in keys.items()
        },
    )
    # Compute the running union at two levels: within a block of extractions, and across blocks.
    sketches_with_block = project(
        sketches, "*", block=f"shiftright(extract_id, {_BLOCK_BITS})"
    )
    block_sketches = summarize(
        sketches_with_block, "block", **{key: f"hll_union_agg({key})" for key in keys}
    )
    prior_blocks_window = f"OVER (ORDER BY block {PRECEDING_ROWS})"
    union_exprs = {
        f"{key}_before": f"hll_union_agg({key}) {prior_blocks_window}" for key in keys
    }
    prior_block_sketches = project(block_sketches, "block", **union_exprs)
    block_window = "OVER (PARTITION BY block ORDER BY extract_id)"
    cumulative_exprs = {
        f"{key}_so_far": f"hll_union(hll_union_agg({key}) {block_window},"
        f" if(hll_sketch_estimate({key}_before) > 0, {key}_before, {key}))"
        for key in keys
    }
    sketch_exprs = {**{name: name for name in keys}, **cumulative_exprs}
    return project(
        sketches_with_block.join(prior_block_sketches, "block"),
        "extract_id",
        "row_count",
        **{
            name: f"hll_sketch_estimate({sketch})"
            for name, sketch in sketch_exprs.items()
        },
    )


def find_frequent_products(report_rows: DataFrame, min_share: float) -> DataFrame:
    """Return products that account for at least ``min_share`` of their warehouse's rows.

    Counts are approximate, so products slightly below the threshold may also be included.
    """
    threshold = min_share - _COUNT_TOLERANCE
    if threshold < _COUNT_TOLERANCE:
        raise ValueError(f"The sketch cannot tell shares below {2 * _COUNT_TOLERANCE}.")
    valid_rows = project(
        report_rows.filter(is_valid_key("product_number")),
        "product_number",
        warehouse="coalesce(warehouse, '')",
    )
    # At most 1 / threshold products can reach the threshold, so k = 2 / threshold covers them all.
    top_k_expr = (
        f"approx_top_k(product_number, {ceil(2 / threshold)}, {_TRACKED_PRODUCTS})"
    )
    warehouse_stats = summarize(
        valid_rows, "warehouse", warehouse_rows="count(*)", top=top_k_expr
    )
    candidates = warehouse_stats.selectExpr(
        "*", "inline(top) AS (product_number, estimated_rows)"
    )
    frequent = candidates.filter(f"estimated_rows >= {threshold}D * warehouse_rows")
    return frequent.select(
        "warehouse", "product_number", "warehouse_rows", "estimated_rows"
    )
