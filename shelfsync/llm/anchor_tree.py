"""Inner-product range search for many anchors, pruned using a spanning tree of the anchors.

By Cauchy-Schwarz, a row's scores for two anchors differ by at most their distance times the row's
norm. A row's score bounds at a parent anchor therefore bound its score at each child, and the row
is rescored only if those bounds overlap one of the child's score windows. Until then, the bounds
widen with each edge. Pruning works best when anchors are close together and never misses a row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_ROWS_PER_BATCH = 8192
# Pads the bounds to cover floating-point rounding error.
_EPSILON = 1e-9


class Points(NamedTuple):
    """Rows in parallel arrays. Vectors hold whole numbers, in a type that keeps scores exact."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class ScoreWindows(NamedTuple):
    """Inclusive score ranges; ``offsets`` delimits the ranges belonging to each anchor."""

    offsets: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def build_spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a minimum spanning tree; return the traversal order and parent indices into that order.

    The root's parent is -1. Traversal is depth first with the largest subtree last, so at most
    log2(n) visited nodes have unvisited children at any time.
    """
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    num_nodes = len(vectors)
    parents = np.full(num_nodes, -1)
    min_distances = np.full(num_nodes, np.inf)
    unvisited = np.ones(num_nodes, bool)
    visited = [0]
    while len(visited) < num_nodes:
        current = visited[-1]
        unvisited[current], min_distances[current] = False, np.inf
        distances = (
            squared_norms + squared_norms[current] - 2 * (vectors @ vectors[current])
        )
        is_closer = unvisited & (distances < min_distances)
        parents[is_closer], min_distances[is_closer] = current, distances[is_closer]
        visited.append(int(min_distances.argmin()))

    subtree_sizes = [1] * num_nodes
    children = [[] for _ in range(num_nodes)]
    for node in reversed(visited[1:]):
        subtree_sizes[parents[node]] += subtree_sizes[node]
        children[parents[node]].append(node)
    order, stack = [], [0]
    while stack:
        order.append(stack.pop())
        stack += sorted(
            children[order[-1]], key=subtree_sizes.__getitem__, reverse=True
        )
    positions = np.append(np.argsort(order), -1)
    return np.array(order), positions[parents[order]]


class AnchorTree:
    """Anchors in ``build_spanning_tree`` order, with the zero vector as the root's parent."""

    def __init__(self, anchors: Points, parents: np.ndarray):
        self.anchors, self.parents = anchors, parents
        vectors = np.vstack(
            [anchors.vectors, np.zeros_like(anchors.vectors[:1])]
        ).astype(float)
        distances = np.linalg.norm(vectors[:-1] - vectors[parents], axis=1)
        self.edges = distances + _EPSILON * np.linalg.norm(vectors, axis=1).max()
        self.last_children = dict(zip(parents.tolist(), range(len(parents))))


class TopKSearch:
    """Tracks the top ``count`` rows per score window across all rows processed so far.

    A row is eligible for an anchor if it is not the anchor itself and has the same label (or a
    different label, if ``same_label`` is false). Each window's ``ids`` and ``scores`` hold
    ``filled`` rows in descending score order. ``rescored`` counts the inner products computed.
    """

    def __init__(
        self, tree: AnchorTree, windows: ScoreWindows, count: int, same_label: bool
    ):
        self._tree = tree
        self._count = count
        self._same_label = same_label
        self._offsets = windows.offsets
        self._lows = windows.lows.copy()
        self._highs = windows.highs
        self.ids, self.scores = np.zeros((2, len(windows.lows), count), np.int64)
        self.filled = np.zeros(len(windows.lows), np.int64)
        self.rescored = 0

    def offer(self, rows: Points) -> None:
        """Update the top-k results with ``rows``, which must arrive sorted by id."""
        for start in range(0, len(rows.ids), _ROWS_PER_BATCH):
            self._walk(
                Points(*(column[start : start + _ROWS_PER_BATCH] for column in rows))
            )

    def _walk(self, rows: Points) -> None:
        tree = self._tree
        norms = np.linalg.norm(rows.vectors.astype(float), axis=1)
        # For each anchor with unvisited children: the rows' last exact scores and error bounds.
        bounds_by_anchor = {-1: np.zeros((2, len(norms)))}
        for anchor, parent in enumerate(tree.parents.tolist()):
            is_last_child = tree.last_children[parent] == anchor
            centers, margins = bounds = (
                bounds_by_anchor.pop(parent)
                if is_last_child
                else bounds_by_anchor[parent].copy()
            )
            margins += tree.edges[anchor] * norms
            candidates = self._overlapping(
                anchor, rows, centers - margins, centers + margins
            )
            scores = (
                rows.vectors.take(candidates, axis=0) @ tree.anchors.vectors[anchor]
            )
            self.rescored += len(candidates)
            self._keep_best(anchor, rows.ids[candidates], scores.astype(np.int64))
            if anchor in tree.last_children:
                centers[candidates], margins[candidates] = scores, 0
                bounds_by_anchor[anchor] = bounds

    def _overlapping(
        self,
        anchor: int,
        rows: Points,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of eligible rows whose bounds overlap any of the anchor's windows."""
        anchors = self._tree.anchors
        window_slice = slice(*self._offsets[anchor : anchor + 2])
        is_nonempty = self._lows[window_slice] <= self._highs[window_slice]
        lows, highs = (
            limits[window_slice][is_nonempty, None].astype(float)
            for limits in (self._lows, self._highs)
        )
        is_eligible = (rows.labels == anchors.labels[anchor]) == self._same_label
        overlaps = ((upper_bounds >= lows) & (lower_bounds <= highs)).any(axis=0)
        return np.flatnonzero(
            is_eligible & overlaps & (rows.ids != anchors.ids[anchor])
        )

    def _keep_best(self, anchor: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for window in range(*self._offsets[anchor : anchor + 2]):
            low = self._lows[window]
            high = self._highs[window]
            matches = np.flatnonzero((scores >= low) & (scores <= high))
            if len(matches) > self._count:
                threshold = np.partition(scores[matches], -self._count)[-self._count]
                matches = matches[scores[matches] >= threshold]
            if len(matches):
                self._merge(window, ids[matches], scores[matches])

    def _merge(self, window: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge rows into a window's top k; if full, raise its lower bound above the k-th score."""
        num_filled = self.filled[window]
        ids = np.concatenate([self.ids[window, :num_filled], ids])
        scores = np.concatenate([self.scores[window, :num_filled], scores])
        top_k = np.argsort(-scores, kind="stable")[: self._count]
        self.filled[window] = num_filled = len(top_k)
        self.ids[window, :num_filled], self.scores[window, :num_filled] = (
            ids[top_k],
            scores[top_k],
        )
        if num_filled == self._count:
            self._lows[window] = scores[top_k[-1]] + 1
