from dataclasses import replace
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from shelfsync.llm.anchor_tree import (
    AnchorTree,
    Points,
    TopKSearch,
    ScoreWindows,
    build_spanning_tree,
)
from shelfsync.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.support import load_sample_rows, with_conflicting_columns


def reference_triplets(rows, is_anchor, mining=MiningConfig()):
    points = {
        vec_id: (label, [floor(mining.scale * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and isfinite(x) for x in vector)
    }
    triplets = []
    for anchor_id in filter(is_anchor, points):
        label, anchor_vector = points[anchor_id]
        scores = {
            vec_id: sum(map(int.__mul__, anchor_vector, vector))
            for vec_id, (_, vector) in points.items()
        }
        ranked_ids = sorted(
            scores.keys() - {anchor_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        negative_ids = [vec_id for vec_id in ranked_ids if points[vec_id][0] != label]
        for positive_id in [
            vec_id for vec_id in ranked_ids if points[vec_id][0] == label
        ][: mining.positives]:
            low, high = (
                p * scores[positive_id]
                for p in (mining.min_percent, mining.max_percent)
            )
            hard_negative_ids = [
                vec_id for vec_id in negative_ids if low <= 100 * scores[vec_id] <= high
            ]
            triplets += [
                (
                    anchor_id,
                    positive_id,
                    rank,
                    vec_id,
                    scores[positive_id],
                    scores[vec_id],
                )
                for rank, vec_id in enumerate(hard_negative_ids[: mining.negatives], 1)
            ]
    return sorted(triplets)


def collect_mined_triplets(spark, rows, anchor_condition="true", mining=MiningConfig()):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    )
    conflicting_df = with_conflicting_columns(embeddings_df).selectExpr(
        "*", "1 AS vector", "1 AS is_anchor", "1 AS tile"
    )
    return sorted(
        map(
            tuple,
            mine_hard_negatives(conflicting_df, anchor_condition, mining).collect(),
        )
    )


def make_clustered_vectors(count, seed, dim=16, spread=0.02):
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(0, 0.25, (5, dim))
    return centroids[rng.integers(5, size=count)] + rng.normal(0, spread, (count, dim))


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(anchor_cells=1000, row_cells=8000)]
)
def test_sample_triplets_match_brute_force(spark, mining):
    rows = [tuple(row.values()) for row in load_sample_rows("embeddings")]
    expected = reference_triplets(rows, lambda vec_id: vec_id % 10 == 0)
    assert collect_mined_triplets(spark, rows, "vec_id % 10 = 0", mining) == expected
    assert len(expected) == 50 * 5 * 10


def test_clustered_anchors_and_duplicate_vectors_match_brute_force(spark):
    vectors = make_clustered_vectors(600, seed=1)
    vectors[::3] = vectors[0]
    rows = [(i - 100, vector.tolist(), i % 4) for i, vector in enumerate(vectors)]
    mining = replace(MiningConfig(), positives=2, negatives=7, row_cells=4000)
    expected = reference_triplets(rows, lambda vec_id: vec_id % 5 == 0, mining)
    assert collect_mined_triplets(spark, rows, "vec_id % 5 = 0", mining) == expected


def test_uses_inclusive_score_bounds_and_handles_edge_case_rows(spark):
    mining = MiningConfig(scale=1)
    rows = [
        (0, [1.0], 0),
        (1, [100.0, 5.0], 0),
        (2, [], 0),
        (3, [-50.0], 0),
        (4, [7.0], 9),
    ]
    rows += [(10 + x, [x + 0.5], 1) for x in (0, 29, 30, 90, 91)] + [(5, [-20.0], 1)]
    rows += [(200, None, 1), (201, [50.0], None), (None, [50.0], 1), rows[1], rows[7]]
    rows += [(300 + i, [50.0, x], 1) for i, x in enumerate([None, nan, inf, -inf])]
    actual = collect_mined_triplets(spark, rows, mining=mining)
    assert actual == reference_triplets(rows, lambda vec_id: True, mining)
    assert [row[1:4] for row in actual if row[0] == 0] == [
        (1, 1, 100),
        (1, 2, 40),
        (2, 1, 10),
    ]


@pytest.mark.parametrize("size", [3e4, 1e9])
def test_large_scores_stay_exact(spark, size):
    rows = [
        (vec_id, [size * (1 - vec_id % 2 / 2), float(vec_id % 7), 1.0], vec_id % 2)
        for vec_id in range(30)
    ]
    mining = MiningConfig(scale=1)
    assert collect_mined_triplets(spark, rows, mining=mining) == reference_triplets(
        rows, lambda vec_id: True, mining
    )


def test_raises_if_scores_would_overflow(spark):
    with pytest.raises(ValueError, match="scale"):
        collect_mined_triplets(spark, [(0, [1e30], 0)])


def test_returns_no_triplets_without_rows_or_anchors(spark):
    assert (
        collect_mined_triplets(spark, [])
        == collect_mined_triplets(spark, [(1, [1.0], 0)], "NULL")
        == []
    )


def test_builds_minimum_spanning_tree_in_topological_order():
    vectors = make_clustered_vectors(60, seed=2)
    order, parents = build_spanning_tree(vectors)
    assert sorted(order) == list(range(60)) and (parents < np.arange(60)).all()
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    components, mst_weight = np.arange(60), 0
    for u, v in zip(*np.unravel_index(distances.argsort(axis=None), distances.shape)):
        if components[u] != components[v]:
            components[components == components[u]] = components[v]
            mst_weight += distances[u, v]
    assert distances[order[1:], order[parents[1:]]].sum() == pytest.approx(mst_weight)


def test_search_prunes_most_inner_products_for_clustered_anchors():
    anchors = np.floor(256 * make_clustered_vectors(200, seed=3, spread=0.005))
    vectors = np.floor(256 * np.random.default_rng(4).normal(0, 0.25, (20_000, 16)))
    order, parents = build_spanning_tree(anchors)
    tree = AnchorTree(Points(-1 - order, np.zeros(200), anchors[order]), parents)
    windows = ScoreWindows(np.arange(201), np.full(200, 15_000), np.full(200, 45_000))
    search = TopKSearch(tree, windows, count=10, same_label=False)
    search.offer(Points(np.arange(len(vectors)), np.ones(len(vectors)), vectors))
    scores = anchors[order] @ vectors.T
    expected_ids = np.argsort(
        np.where(scores <= 45_000, -scores, inf), axis=1, kind="stable"
    )[:, :10]
    assert (search.ids == expected_ids).all()
    assert search.rescored < scores.size / 4
