"""Hard negative mining for contrastive training: other-label rows scoring just below a positive.

The search is exact. Anchors and candidate rows are hash-partitioned into blocks of bounded size,
and each task searches one row block for one anchor block (see ``anchor_tree``). No vectors are
broadcast or collected, and each task emits only its top-k rows per score window.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfsync.functions.sql import struct
from shelfsync.llm.anchor_tree import (
    AnchorTree,
    Points,
    TopKSearch,
    ScoreWindows,
    build_spanning_tree,
)
from shelfsync.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from shelfsync.llm.corpus import materialize
from shelfsync.operators.dedup import keep_first
from shelfsync.operators.frames import project, summarize

_SCORE_LIMIT = 2**62
_TREE_SCHEMA = (
    "vec_id bigint, label string, vector array<bigint>, block int, node int, parent int"
)
_MATCH_SCHEMA = "anchor_id bigint, tag bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Selection criteria and block sizes for hard negative mining.

    Attributes:
        positives: Number of same-label rows paired with each anchor.
        negatives: Number of negatives per anchor-positive pair.
        min_percent: Minimum score of a negative, as a percentage of the positive's score.
        max_percent: Maximum percentage; rows above it are too likely to be unlabelled positives.
        scale: Quantisation factor. A component x becomes ``floor(scale * x)``, so scores are exact.
        anchor_cells: Approximate number of components per anchor block. Does not affect results.
        row_cells: Approximate number of components per row block. Does not affect results.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256
    anchor_cells: int = 2**20
    row_cells: int = 2**23


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: str = "true",
    mining: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Mine training triplets from rows with ``vec_id``, ``embedding`` and ``label`` columns.

    ``is_anchor`` is a SQL predicate that selects the anchors. Rows are scored by inner product with
    the anchor and ranked by descending score, then ascending id. Positives are the top rows with
    the anchor's label, excluding the anchor itself. Negatives are the top rows with a different
    label within a positive's inclusive score window; a positive that scores below zero has none.
    Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped.
    Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping
    the first by label and vector. Raises ``ValueError`` if scores might not fit in 62 bits.
    """
    rows = materialize(_quantise_embeddings(embeddings, is_anchor, mining.scale))
    grid = _BlockGrid(rows, mining)
    unbounded_window = struct(
        tag="0L", low=f"{-_SCORE_LIMIT}L", high=f"{_SCORE_LIMIT}L"
    )
    positive_queries = project(grid.anchors, "*", windows=f"array({unbounded_window})")
    nearest = grid.best(positive_queries, mining.positives, same_label=True)
    positives = materialize(
        project(nearest, "anchor_id", tag="vec_id", positive_score="score")
    )

    def score_bound_sql(percent: int) -> str:
        return f"CAST(positive_score AS decimal(20)) * {percent} * 0.01"

    low = f"ceil({score_bound_sql(mining.min_percent)})"
    high = f"floor({score_bound_sql(mining.max_percent)})"
    window = struct("tag", low=f"bigint({low})", high=f"bigint({high})")
    windows = summarize(positives, "anchor_id", windows=f"collect_list({window})")
    negative_queries = grid.anchors.join(
        windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id", "left"
    )
    negatives = grid.best(negative_queries, mining.negatives, same_label=False)
    return project(
        negatives.join(positives, ["anchor_id", "tag"]),
        "anchor_id",
        positive_id="tag",
        rank="rank",
        negative_id="vec_id",
        positive_score="positive_score",
        negative_score="score",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: str, scale: int
) -> DataFrame:
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    rows = project(
        embeddings.filter(f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"),
        is_anchor=f"coalesce({is_anchor}, false)",
        vec_id="bigint(vec_id)",
        label="string(label)",
        vector=f"transform(embedding, x -> floor({scale} * double(x)))",
    )
    return keep_first(rows, ["vec_id"], "label, vector, is_anchor DESC")


class _BlockGrid:
    """A grid of row blocks by anchor blocks, with one spanning tree per anchor block."""

    def __init__(self, rows: DataFrame, mining: MiningConfig):
        norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
        n_rows, n_anchors, self._width, self._reach = (
            project(rows, "*", norm=norm)
            .selectExpr(
                "count(*)",
                "count_if(is_anchor)",
                "greatest(max(size(vector)), 1)",
                "coalesce(max(norm) * greatest(max(norm) FILTER (WHERE is_anchor), 1), 0)",
            )
            .first()
        )
        if self._reach >= _SCORE_LIMIT:
            raise ValueError(f"Scores may reach {self._reach:.3g}; lower the scale.")
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_cells = n_rows * self._width
        self._anchor_blocks = ceil(n_anchors * self._width / mining.anchor_cells) or 1
        # Split row blocks further to use idle cores, down to 1/16 of the configured block size.
        min_row_blocks = min(
            n_cores // self._anchor_blocks, 16 * n_cells // mining.row_cells
        )
        self._row_blocks = max(ceil(n_cells / mining.row_cells), min_row_blocks, 1)
        self._rows = rows.drop("is_anchor")
        anchors = project(
            rows.filter("is_anchor"),
            *self._rows.columns,
            block=_block_id_sql(self._anchor_blocks),
        )
        build_tree = partial(_build_spanning_tree, self._width)
        trees = anchors.groupBy("block").applyInArrow(
            lambda block: build_tree(block), _TREE_SCHEMA
        )
        self.anchors = materialize(trees)

    def best(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top ``count`` rows and their ``rank`` for each of the anchors' ``windows``."""
        row_blocks = self._row_blocks
        anchor_blocks = self._anchor_blocks
        anchor_tiles = (
            f"explode(sequence(block * {row_blocks}L, (block + 1) * {row_blocks}L - 1))"
        )
        row_tiles = f"explode(sequence(bigint({_block_id_sql(row_blocks)}), {row_blocks * anchor_blocks - 1}L, {row_blocks}L))"
        # Tiles are compute-heavy for their size, so AQE must not coalesce their partitions.
        anchor_groups, candidate_groups = (
            project(df, "*", tile=tiles)
            .repartition(2 * row_blocks * anchor_blocks, "tile")
            .groupBy("tile")
            for df, tiles in ((anchors, anchor_tiles), (self._rows, row_tiles))
        )
        search = partial(
            _search_tile,
            self._width,
            _select_exact_dtype(self._reach),
            count,
            same_label,
        )
        matches = anchor_groups.cogroup(candidate_groups).applyInArrow(
            lambda left, right: search(left, right), _MATCH_SCHEMA
        )
        rank = "row_number() OVER (PARTITION BY anchor_id, tag ORDER BY score DESC, vec_id)"
        return project(matches, "*", rank=rank).filter(f"rank <= {count}")


def _block_id_sql(n_blocks: int) -> str:
    return f"int(pmod(xxhash64(vec_id), {n_blocks}))"


def _select_exact_dtype(max_score: float) -> type:
    """Return the fastest dtype that represents every partial sum of an inner product exactly."""
    return (
        np.float32
        if max_score < 2**23
        else np.float64 if max_score < 2**52 else np.int64
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _build_spanning_tree(width: int, anchors: pa.Table) -> pa.Table:
    anchors = anchors.sort_by("vec_id")
    order, parents = build_spanning_tree(
        _to_matrix(anchors["vector"], width, np.float64)
    )
    nodes = pa.array(np.arange(len(order), dtype=np.int32))
    ordered_anchors = anchors.take(order).append_column("node", nodes)
    return ordered_anchors.append_column("parent", pa.array(parents, pa.int32()))


def _search_tile(
    width: int,
    dtype: type,
    count: int,
    same_label: bool,
    anchors: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    if not (len(anchors) and len(rows)):
        return _build_match_table(*np.zeros((4, 0), np.int64))
    anchors, rows = anchors.sort_by("node"), rows.sort_by("vec_id")
    labels = pa.chunked_array([*anchors["label"].chunks, *rows["label"].chunks])
    label_codes = labels.combine_chunks().dictionary_encode().indices.to_numpy()
    anchor_points, candidate_points = (
        Points(
            table["vec_id"].to_numpy(), codes, _to_matrix(table["vector"], width, dtype)
        )
        for table, codes in zip((anchors, rows), np.split(label_codes, [len(anchors)]))
    )
    window_lists = anchors["windows"].combine_chunks()
    tags, lower_bounds, upper_bounds = (
        field.to_numpy() for field in window_lists.flatten().flatten()
    )
    offsets = lengths_to_offsets(window_lists.value_lengths().fill_null(0).to_numpy())
    tree = AnchorTree(anchor_points, anchors["parent"].to_numpy())
    search = TopKSearch(
        tree, ScoreWindows(offsets, lower_bounds, upper_bounds), count, same_label
    )
    search.offer(candidate_points)
    window_indices = offsets_to_row_indices(lengths_to_offsets(search.filled))
    match_indices = concat_ranges(np.arange(len(tags)) * count, search.filled)
    anchor_ids = anchor_points.ids[offsets_to_row_indices(offsets)[window_indices]]
    return _build_match_table(
        anchor_ids,
        tags[window_indices],
        search.ids.take(match_indices),
        search.scores.take(match_indices),
    )


def _build_match_table(*columns: np.ndarray) -> pa.Table:
    return pa.table(dict(zip(("anchor_id", "tag", "vec_id", "score"), columns)))
