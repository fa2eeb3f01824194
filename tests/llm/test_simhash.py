import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from shelfsync.llm import hamming
from shelfsync.llm.corpus import materialize
from shelfsync.llm.hamming import (
    allocate_thresholds,
    partition_bits,
    find_spanning_edges,
)
from shelfsync.llm.queries import simhash_groups
from shelfsync.llm.simhash import near_duplicate_groups
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    load_sample_and_edge_case_rows,
    load_sample_rows,
    get_texts_by_id,
)
from tests.support import sample_dir


def fingerprint(text):
    words = text.encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[pos : pos + 4]), 42) for pos in starts], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(fingerprints, max_distance):
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), "u8")
    close_pairs = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return reference_components(fingerprints, ids[close_pairs].tolist())


def test_allocate_thresholds_minimises_cost_under_sum_constraint():
    costs = np.random.default_rng(0).random((3, 6, 40)).cumsum(axis=1)
    for row, actual in enumerate(allocate_thresholds(costs).T):
        candidates = [
            ts for ts in product(range(-1, 5), repeat=3) if sum(ts) == 4 - 3 + 1
        ]
        expected = min(
            candidates, key=lambda ts: costs[range(3), np.add(ts, 1), row].sum()
        )
        assert tuple(actual) == expected


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(1).integers(0, 2, (2000, 64))
    bits[:, [20, 41, 63]] = bits[:, [2]]
    groups = partition_bits(bits.T @ bits, len(bits), 4)
    assert sorted(sum(groups, [])) == list(range(64))
    assert any({2, 20, 41, 63} <= set(group) for group in groups)


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(4, 150), (1, 10_000), (7, 10_000), (12, 99)]
)
def test_spanning_edge_components_match_brute_force(spark, distance, block_rows):
    rng = random.Random(distance)
    centres = [0] * 60 + [rng.getrandbits(64) for _ in range(120)]
    values = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(1500)
    }
    fingerprints = dict(enumerate(values))
    table = {
        "node": list(fingerprints),
        "fingerprint": np.array(list(values), "u8").view("i8"),
    }
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table(table)), distance, block_rows
    ).collect()
    assert reference_components(fingerprints, edges) == brute_force_clusters(
        fingerprints, distance
    )


def test_index_entry_count_is_independent_of_block_size(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(hamming, "materialize", materialize_spy)
    values = np.random.default_rng(2).integers(-(2**63), 2**63, 4_000)
    fingerprints_df = spark.createDataFrame(
        pa.table({"node": range(len(values)), "fingerprint": values})
    )

    def count_entries(block_rows):
        materialized_dfs.clear()
        assert find_spanning_edges(fingerprints_df, 6, block_rows).isEmpty()
        return materialized_dfs[0].count()

    assert count_entries(block_rows=250) == count_entries(block_rows=4_000)


@pytest.mark.parametrize("other_texts", [[], ["one more text of its own"]])
def test_null_blank_and_duplicate_rows_form_one_group(spark, other_texts):
    rows = [
        (1, None),
        (1, None),
        (2, ""),
        (3, " "),
        (None, "no id"),
        *enumerate(other_texts, 4),
    ]
    actual = near_duplicate_groups(make_documents_df(spark, rows)).collect()
    expected = [(1, 1), (2, 1), (3, 1), (4, 4)][: 3 + len(other_texts)]
    assert sorted((row.doc_id, row.component_id) for row in actual) == expected


def test_groups_match_brute_force_on_edge_cases(spark):
    rows = [*load_sample_and_edge_case_rows(), (-3, "Two\x0bShingles tie their\fBITS")]
    rows += [(-4, "É b"), (-5, "é B")]
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in get_texts_by_id(rows).items()
    }
    actual = near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert len(actual) == len(fingerprints)
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == brute_force_clusters(
        fingerprints, 4
    )


def test_job_matches_brute_force(spark):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in load_sample_rows(size="sf0.01")
    }
    assert collect_by_id(simhash_groups(spark, sample_dir("sf0.01"))) == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component_id,
        }
        for doc_id, component_id in brute_force_clusters(fingerprints, 4).items()
    }


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
