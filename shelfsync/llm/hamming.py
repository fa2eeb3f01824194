"""An exact self-join of 64-bit fingerprints by Hamming distance.

Based on the general pigeonhole principle of Qin et al., "GPH: Similarity Search in Hamming
Space" (ICDE 2018). Split the bits into m partitions and assign thresholds, each at least -1,
that sum to ``distance - m + 1``. Any neighbour within ``distance`` of a fingerprint is then within
the threshold in at least one partition. Thresholds are chosen per fingerprint to minimise the
estimated cost, which avoids partitions where its value is a hot key. The estimates only affect
performance and cannot cause missed matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, product
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfsync.llm.batches import chunks, concat_ranges
from shelfsync.llm.corpus import materialize
from shelfsync.operators.frames import with_columns, project, summarize
from shelfsync.operators.lookup import join_lookup

_BITS = 64
_HISTOGRAM_BITS = 11
_MAX_CHUNK_ELEMENTS = 2**20
# Each entry probes the keys within its radius; a radius of -1 marks an index-only entry.
_ENTRY_SCHEMA = (
    "part int, side int, prefix bigint, key bigint, is_indexed boolean, radius int,"
    " node bigint, fingerprint bigint"
)
_CELL_KEY = ("part", "side", "prefix")


def find_spanning_edges(
    prints: DataFrame, distance: int, block_rows: int = 30_000
) -> DataFrame:
    """Return edges (``node``, smaller ``root``) connecting all fingerprints within ``distance``.

    ``prints`` must have unique ``fingerprint`` and ``node`` values, and is scanned several times.
    Each bit partition's index is split into cells by prefix; see ``_route_to_cells``. Oversized
    cells are split further into blocks of about ``block_rows`` indexed entries and as many probe
    entries. Each task emits a spanning forest of its verified matches, so it outputs no more edges
    for a dense cluster than the cluster has nodes.
    """
    total = prints.count()
    # A partition width of about log2(total) bits keeps the number of fingerprints per key low.
    parts = max(2, min(distance + 1, int(_BITS / log2(max(total, 2)))))
    groups = partition_bits(
        _sum_counters(prints, _count_bit_pairs, _BITS**2).reshape(_BITS, _BITS),
        total,
        parts,
    )
    slices = _slices(groups)
    counts = _sum_counters(
        prints, partial(_histograms, slices), len(slices) * 2**_HISTOGRAM_BITS
    )
    estimator = _CandidateEstimator(groups, counts, total, distance)
    prefix_bits = min(ceil(log2(max(2 * total / block_rows, 1))), _BITS // parts // 2)
    route = partial(_route_to_cells, groups, estimator, prefix_bits)
    entries = materialize(
        prints.select("node", "fingerprint").mapInArrow(route, _ENTRY_SCHEMA)
    )

    def probe(block: pa.Table) -> pa.Table:
        return _probe_block(
            block, len(groups[block["part"][0].as_py()]) - prefix_bits, distance
        )

    blocks = _salt_cells(entries, block_rows).groupBy(*_CELL_KEY, "indexed", "probing")
    return blocks.applyInArrow(probe, "node bigint, root bigint")


def partition_bits(pair_counts: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Partition the bits evenly, greedily adding the most correlated bit to each partition.

    ``pair_counts[i, j]`` counts the fingerprints with bits i and j set. This concentrates skew in
    a few partitions that can be skipped when probing. The least correlated bits come last.
    """
    joint = pair_counts / max(total, 1)
    marginal = np.diag(joint)
    stddev = np.sqrt(np.maximum(marginal * (1 - marginal), 1e-12))
    correlation = np.abs(joint - np.outer(marginal, marginal)) / np.outer(
        stddev, stddev
    )
    np.fill_diagonal(correlation, 0)
    unassigned, groups = list(range(len(joint))), []
    for size in map(len, np.array_split(unassigned, parts)):
        group = []
        while len(group) < size:
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds ``[partition, fingerprint]`` by dynamic programming.

    ``costs[partition, t + 1, fingerprint]`` is the cost of threshold t, from -1 to the distance.
    """
    parts, steps, count = costs.shape
    # min_costs[s] is the minimum cost over the partitions so far when their t + 1 values sum to s.
    min_costs, choices = costs[0], []
    for part in range(1, parts):
        options = [
            costs[part, : budget + 1] + min_costs[budget::-1] for budget in range(steps)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(count, steps - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(count)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


class _CandidateEstimator:
    """Estimates candidate counts from exact per-slice histograms, assuming independent slices."""

    def __init__(
        self, groups: list[list[int]], histograms: np.ndarray, total: int, distance: int
    ):
        self._total = total
        self._steps = distance + 1
        self._slices = _slices(groups)
        self._probes = [
            np.cumsum([comb(len(g), t) for t in range(self._steps)]) for g in groups
        ]
        values = np.arange(2**_HISTOGRAM_BITS, dtype=np.uint16)
        probs = histograms / max(total, 1)
        distances = np.bitwise_count(values[:, None] ^ values)
        # [slice, d, value]: the fraction of fingerprints at Hamming distance d from the value.
        self._shares = np.stack(
            [
                probs.reshape(-1, len(values)) @ (distances == d)
                for d in range(self._steps)
            ],
            axis=1,
        )

    def costs(self, prints: np.ndarray) -> np.ndarray:
        """Estimate the costs for ``allocate_thresholds``: candidates to verify plus key lookups."""
        probs = np.zeros((len(self._probes), self._steps, len(prints)))
        probs[:, 0] = 1
        for (part, bits), table in zip(self._slices, self._shares):
            slice_probs, acc = table[:, _extract_bits(prints, bits)], probs[part]
            probs[part] = [
                (acc[: d + 1] * slice_probs[d::-1]).sum(axis=0)
                for d in range(self._steps)
            ]
        costs = self._total * probs.cumsum(axis=1) + np.array(self._probes)[:, :, None]
        return np.pad(costs, ((0, 0), (1, 0), (0, 0)))


def _sum_counters(
    prints: DataFrame, count: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``size`` counters over all fingerprints."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count(batch[0].to_numpy()) for batch in batches), np.zeros(size, np.int64)
        )
        yield pa.record_batch({"slot": np.flatnonzero(counts), "n": counts[counts > 0]})

    counters = prints.select("fingerprint").mapInArrow(
        count_partition, "slot bigint, n bigint"
    )
    totals = summarize(counters, "slot", n="sum(n)").toArrow()
    return np.bincount(totals["slot"].to_numpy(), totals["n"].to_numpy(), size)


def _count_bit_pairs(prints: np.ndarray) -> np.ndarray:
    bits = (prints[:, None] >> np.arange(_BITS) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def _slices(groups: list[list[int]]) -> list[tuple[int, list[int]]]:
    """Split each partition into (partition index, bits) slices narrow enough for a histogram."""
    return [
        (part, bits.tolist())
        for part, group in enumerate(groups)
        for bits in np.array_split(group, ceil(len(group) / _HISTOGRAM_BITS))
    ]


def _histograms(slices: list[tuple[int, list[int]]], prints: np.ndarray) -> np.ndarray:
    values = (_extract_bits(prints, bits) for _, bits in slices)
    return np.concatenate(
        [np.bincount(value, minlength=2**_HISTOGRAM_BITS) for value in values]
    )


def _extract_bits(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    """Pack the given bits of each fingerprint into an integer, least significant bit first."""
    return sum((prints >> bit & 1) << position for position, bit in enumerate(bits))


def _flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    bit_sets = (
        bits for size in range(radius + 1) for bits in combinations(range(width), size)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.int64)


def _route_to_cells(
    groups: list[list[int]],
    estimator: _CandidateEstimator,
    prefix_bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Index each fingerprint in every partition and route it to the cells within its thresholds.

    With a single prefix, a threshold of 1 would need one probe per prefix bit, and prefixes grow
    with the data. Each partition is therefore indexed by two disjoint prefixes (``side``), and the
    pigeonhole principle applies again: any neighbour within t is within ``t // 2`` on the first
    prefix or ``(t - 1) // 2`` on the second. For thresholds up to 1, the index entries double as
    probe entries, so no extra rows are needed.
    """
    for batch in batches:
        nodes = batch["node"].to_numpy()
        prints = batch["fingerprint"].to_numpy()
        thresholds = allocate_thresholds(estimator.costs(prints))
        for part, side in product(range(len(groups)), (0, 1)):
            bits = np.roll(groups[part], side * prefix_bits).tolist()
            threshold = thresholds[part]
            prefixes, keys = np.divmod(
                _extract_bits(prints, bits), 2 ** (len(bits) - prefix_bits)
            )
            prefix_radius = (threshold - side) // 2
            for mask in _flip_masks(prefix_bits, prefix_radius.max(initial=0)).tolist():
                radius = np.where(
                    prefix_radius >= mask.bit_count(), threshold - mask.bit_count(), -1
                )
                rows = np.flatnonzero((radius >= 0) | (mask == 0))
                entries = {
                    "part": np.full(len(rows), part, np.int32),
                    "side": np.full(len(rows), side, np.int32),
                    "prefix": prefixes[rows] ^ mask,
                    "key": keys[rows],
                    "is_indexed": np.full(len(rows), mask == 0),
                    "radius": radius[rows].astype(np.int32),
                    "node": nodes[rows],
                    "fingerprint": prints[rows],
                }
                yield pa.record_batch(entries)


def _salt_cells(entries: DataFrame, block_rows: int) -> DataFrame:
    """Salt each cell so that every index block is paired with every probe block."""
    block_counts = summarize(
        entries,
        *_CELL_KEY,
        n_indexed=f"ceil(count_if(is_indexed) / {block_rows})",
        n_probing=f"ceil(count_if(radius >= 0) / {block_rows})",
    )
    # Materialise the cells so the planner knows their size and can avoid shuffling the entries.
    active_cells = materialize(block_counts.filter("least(n_indexed, n_probing) > 0"))
    with_counts = join_lookup(entries, active_cells, _CELL_KEY, "inner")
    index_salt, probe_salt = (
        f"pmod(xxhash64(node), {n})" for n in ("n_indexed", "n_probing")
    )
    index_blocks = f"if(radius >= 0, sequence(0, n_indexed - 1), array({index_salt}))"
    exploded = project(with_counts, "*", indexed=f"explode({index_blocks})")
    index_salted = with_columns(
        exploded, is_indexed=f"is_indexed AND indexed = {index_salt}"
    )
    probe_blocks = f"if(is_indexed, sequence(0, n_probing - 1), array({probe_salt}))"
    salted = project(index_salted, "*", probing=f"explode({probe_blocks})")
    salted = with_columns(salted, radius=f"if(probing = {probe_salt}, radius, -1)")
    return salted.select(*entries.columns, "indexed", "probing")


def _probe_block(block: pa.Table, key_bits: int, distance: int) -> pa.Table:
    """Probe the keys within each entry's radius and merge verified matches with union-find."""
    keys, radii, prints = (
        block[name].to_numpy() for name in ("key", "radius", "fingerprint")
    )
    nodes, node_indices = np.unique(block["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    for probe_rows, index_rows in _iter_candidate_pairs(
        keys, block["is_indexed"].to_numpy(), radii, key_bits
    ):
        is_match = (
            np.bitwise_count((prints[probe_rows] ^ prints[index_rows]).view(np.uint64))
            <= distance
        )
        roots = _union_trees(
            roots,
            node_indices[probe_rows[is_match]],
            node_indices[index_rows[is_match]],
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "root": nodes[roots[has_parent]]})


def _iter_candidate_pairs(
    keys: np.ndarray, is_indexed: np.ndarray, radii: np.ndarray, key_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs as (probe rows, index rows) in chunks of bounded size."""
    index_rows = np.flatnonzero(is_indexed)
    index_rows = index_rows[np.argsort(keys[index_rows])]
    index_keys = keys[index_rows]
    for radius in np.unique(radii[radii >= 0]):
        masks = _flip_masks(key_bits, radius)
        probe_rows = np.flatnonzero(radii == radius)
        for probe_chunk in chunks(
            np.full(len(probe_rows), len(masks)), _MAX_CHUNK_ELEMENTS
        ):
            query_keys = (keys[probe_rows[probe_chunk], None] ^ masks).ravel()
            starts = np.searchsorted(index_keys, query_keys)
            counts = np.searchsorted(index_keys, query_keys, "right") - starts
            query_rows = np.repeat(probe_rows[probe_chunk], len(masks))
            for chunk in chunks(counts, _MAX_CHUNK_ELEMENTS):
                yield np.repeat(query_rows[chunk], counts[chunk]), index_rows[
                    concat_ranges(starts[chunk], counts[chunk])
                ]


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the node pairs and compress paths so each node points to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
