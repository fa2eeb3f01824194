"""Extract the main text of web pages with a decision tree over shallow block features.

See Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (WSDM 2010). The
features are the word count, link density and heading level of a block and both its neighbours, plus
the block's markup zone. The root splits on whether the block has a zone. The no-zone subtree is
trained on all examples with the zone masked, using only the shallow features. The zone subtree is
trained only on hand-labelled blocks, to avoid leakage from labels that were derived from the zone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.functions.sql import struct
from shelfsync.llm.corpus import sanitize_utf8, training_sample
from shelfsync.llm.html_blocks import ARTICLE, BLOCKS_SCHEMA, UNMARKED, split_blocks
from shelfsync.llm.html_labels import LAYOUTS
from shelfsync.operators.frames import project

_NEIGHBOURS = {
    "": "block",
    "previous_": "get(blocks, at - 1)",
    "next_": "get(blocks, at + 1)",
}
_MEASURES = {
    "words": "{0}.words",
    "link_density": "{0}.linked / {0}.words",
    "heading": "{0}.heading",
}
# SQL expression for each feature of ``block``, the element at index ``at`` in ``blocks``.
FEATURES = {
    **{
        prefix + name: f"coalesce({template.format(block)}, 0)"
        for prefix, block in _NEIGHBOURS.items()
        for name, template in _MEASURES.items()
    },
    "zone": "block.zone",
    "has_zone": f"int(block.zone != {UNMARKED})",
}

# A leaf prediction, or (feature, threshold, left, right), where values <= threshold go left.
Tree = bool | tuple[str, float, "Tree", "Tree"]


def example_labels(spark: SparkSession) -> DataFrame:
    """Return the built-in training set: one row per page, with ``blocks`` and their ``labels``."""
    pages = [
        {
            "blocks": [
                {
                    "text": text,
                    "words": words,
                    "linked": linked,
                    "zone": zone,
                    "heading": heading,
                }
                for text, words, linked, heading, zone, _ in rows
            ],
            "labels": [row[-1] for row in rows],
        }
        for rows in LAYOUTS.values()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(pages), f"blocks {BLOCKS_SCHEMA}, labels array<boolean>"
    )


def label_by_markup(pages: DataFrame, max_pages: int = 100) -> DataFrame:
    """Sample up to ``max_pages`` pages and label the blocks of those with article markup.

    This provides corpus-specific training data for classifying pages without such markup. Labels
    are derived from the zones, so the zones are reset to ``UNMARKED`` to avoid label leakage.
    """
    sample = training_sample(pages.select("page_id", "html"), "page_id", max_pages)
    article_pages = sample.select(_blocks()).filter(
        f"array_contains(blocks.zone, {ARTICLE})"
    )
    is_main = f"block.zone = {ARTICLE} AND 3 * block.linked <= 2 * block.words"
    unmarked_block = f"struct(block.text, block.words, block.linked, {UNMARKED} AS zone, block.heading)"
    columns = {"blocks": unmarked_block, "labels": is_main}
    return project(
        article_pages,
        **{
            name: f"transform(blocks, block -> {expr})"
            for name, expr in columns.items()
        },
    )


def fit_block_tree(
    labelled_pages: DataFrame,
    max_depth: int = 8,
    min_leaf: int = 2,
    max_blocks: int = 50_000,
) -> Tree:
    """Fit a decision tree using Gini impurity on at most ``max_blocks`` labelled blocks.

    Ties between splits go to the first feature, then the lowest threshold. A leaf with equal class
    counts predicts main text.
    """
    example = struct(**FEATURES, label="labels[at]")
    examples = labelled_pages.selectExpr(
        f"inline(transform(blocks, (block, at) -> {example}))"
    ).dropna()
    table = examples.orderBy(F.xxhash64(*examples.columns)).limit(max_blocks).toArrow()
    features = np.column_stack([table[name].to_numpy() for name in FEATURES]).astype(
        float
    )
    masked_features = np.where(
        np.isin(list(FEATURES), ["zone", "has_zone"]), 0, features
    )
    labels = table["label"].to_numpy()
    has_zone = table["has_zone"].to_numpy() > 0
    no_zone_tree = grow_tree(masked_features, labels, max_depth, min_leaf)
    if not has_zone.any():
        return no_zone_tree
    zone_tree = grow_tree(features[has_zone], labels[has_zone], max_depth, min_leaf)
    return ("has_zone", 0.5, no_zone_tree, zone_tree)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_chars`` per row, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and main text blocks
    are joined with a space. ``n_blocks`` counts all blocks and ``n_kept`` the main text blocks. Null,
    empty or textless ``html`` yields an empty string. Null ids, null urls and duplicate rows are
    passed through.
    """
    with_blocks = pages.select("page_id", "url", _blocks())
    with_main_blocks = project(
        with_blocks,
        "*",
        kept=f"filter(blocks, (block, at) -> {_tree_to_sql(tree)}).text",
    )
    with_text = project(with_main_blocks, "*", text="array_join(kept, ' ')")
    return project(
        with_text,
        "page_id",
        "url",
        "text",
        n_chars="bigint(length(text))",
        n_blocks="size(blocks)",
        n_kept="size(kept)",
    )


def _blocks() -> Column:
    return F.udf(split_blocks, BLOCKS_SCHEMA, useArrow=True)(
        F.expr(sanitize_utf8("html"))
    ).alias("blocks")


def _tree_to_sql(tree: Tree) -> str:
    if isinstance(tree, bool):
        return str(tree)
    feature, threshold, left, right = tree
    return f"if({FEATURES[feature]} <= {threshold}D, {_tree_to_sql(left)}, {_tree_to_sql(right)})"


def grow_tree(
    examples: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Recursively fit a decision tree to a matrix with one column per entry in ``FEATURES``."""
    n_samples, n_pos = len(labels), int(labels.sum())
    if max_depth == 0 or n_pos in (0, n_samples):
        return 2 * n_pos >= n_samples
    order = np.argsort(examples.T, axis=1)
    values = np.take_along_axis(examples.T, order, axis=1)
    n_left = np.arange(1, n_samples)
    n_left_pos = labels[order].cumsum(axis=1)[:, :-1]
    n_right = n_samples - n_left
    n_right_pos = n_pos - n_left_pos
    # Divide only once so that equally good splits compare as equal in floating point.
    numerator = (
        n_left_pos * (n_left - n_left_pos) * n_right
        + n_right_pos * (n_right - n_right_pos) * n_left
    )
    impurity = numerator / (n_left * n_right)
    impurity[
        (values[:, :-1] == values[:, 1:]) | (np.minimum(n_left, n_right) < min_leaf)
    ] = np.inf
    feature, split_index = np.unravel_index(impurity.argmin(), impurity.shape)
    if np.isinf(impurity[feature, split_index]):
        return 2 * n_pos >= n_samples
    threshold = float(values[feature, split_index : split_index + 2].mean())
    is_left = examples[:, feature] <= threshold
    subtrees = [
        grow_tree(examples[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_left, ~is_left)
    ]
    return (
        subtrees[0]
        if subtrees[0] == subtrees[1]
        else (list(FEATURES)[feature], threshold, *subtrees)
    )
