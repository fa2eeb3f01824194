"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in component size, and the number of edges never grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfsync.operators.frames import project, summarize, union_all
from shelfsync.operators.lookup import join_lookup


def connected_components(
    edges: DataFrame,
    checkpoint: Callable[[str, DataFrame], DataFrame],
    task_memory: int = 500_000,
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest member of its component.

    ``edges`` has the same two columns, with ``root`` less than ``node``. Roots get no output row.
    ``checkpoint`` writes the edges of a named step and reads them back. A task holds at most
    ``task_memory`` nodes at a time, which affects the number of iterations but not the result.
    """
    for iteration in count():
        edges = checkpoint(
            f"{iteration}-merged", _merge_within_tasks(edges, task_memory)
        )
        if _has_converged(edges):
            break
        edges = _small_star(checkpoint(f"{iteration}-shortened", _large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Shorten paths by linking each node to the smallest root of its root."""
    next_roots = project(
        summarize(edges, "node", onward="min(root)"), "node AS root", "onward"
    )
    return project(
        join_lookup(edges, next_roots, ["root"]), "node", root="coalesce(onward, root)"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other roots to its smallest root."""
    min_roots = summarize(edges, "node", least="min(root)")
    other_roots = join_lookup(edges, min_roots, ["node"]).filter("root != least")
    new_edges = [
        project(min_roots, "node", root="least"),
        project(other_roots, node="root", root="least"),
    ]
    return union_all(new_edges).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, is_node)"
    )
    degrees = summarize(
        endpoints, "member", edges="count(*)", is_node="bool_or(is_node)"
    )
    return degrees.filter("is_node AND edges > 1").isEmpty()


def _merge_within_tasks(edges: DataFrame, task_memory: int) -> DataFrame:
    """Run union-find within each partition to reduce the number of iterations."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(member):
            while (parent := parents.get(member, member)) != member:
                parents[member] = parents.get(parent, parent)
                member = parents[member]
            return member

        def flush(schema):
            star_edges = pa.record_batch(
                [list(parents), list(map(find_root, parents))], schema=schema
            )
            parents.clear()
            return star_edges

        for batch in batches:
            for node, root in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
                low, high = sorted((find_root(node), find_root(root)))
                if low != high:
                    parents[high] = low
                if len(parents) >= task_memory:
                    yield flush(batch.schema)
        if parents:
            yield flush(batch.schema)

    rebalanced = edges.select("node", "root").hint("rebalance", "node")
    return rebalanced.mapInArrow(merge_partition, rebalanced.schema)
