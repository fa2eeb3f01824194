from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfsync.llm.merkle import DOCUMENT_FIELDS, Manifest, root_from_proof
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of, collect_sorted_values


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = (row[name] for name in DOCUMENT_FIELDS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_root_and_proofs(nodes, fanout):
    """Return the Merkle root and an inclusion proof for each input node."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, pos in zip(proofs, positions):
            group, slot = groups[pos // fanout], pos % fanout
            proof.append({"slot": slot, "siblings": group[:slot] + group[slot + 1 :]})
        nodes, positions = [digest(*group) for group in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fanout=8):
    sections = defaultdict(list)
    for row in sorted(
        rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r))
    ):
        sections[row["lang"]].append(row)
    names = sorted(sections, key=lambda name: (name is not None, (name or "").encode()))
    trees = [
        build_root_and_proofs(list(map(leaf_of, sections[name])), fanout)
        for name in names
    ]
    root, section_proofs = build_root_and_proofs(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        {"doc_id": row["doc_id"], "section": name, "leaf": leaf_of(row)}
        | {"subroot": subroot, "root": root, "proof": leaf_proof + section_proof}
        for name, (subroot, leaf_proofs), section_proof in zip(
            names, trees, section_proofs
        )
        for row, leaf_proof in zip(sections[name], leaf_proofs)
    ]


def compute_root_from_proof(leaf, proof):
    for step in proof:
        leaf = digest(
            *step["siblings"][: step["slot"]], leaf, *step["siblings"][step["slot"] :]
        )
    return leaf


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)).repartition(
            3
        )
    )


def make_corpus(lang_counts):
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    ids = (i * 7919 % 1009 - 300 for i in range(len(langs)))
    rows = zip(ids, langs)
    return [
        dict(
            zip(DOCUMENT_SCHEMA.names, (doc_id, f"Tëxt {doc_id}", lang, "web", doc_id))
        )
        for doc_id, lang in rows
    ]


@pytest.mark.parametrize("fanout", [3, 8])
def test_proofs_match_reference_merkle_tree(spark, fanout):
    lang_counts = {
        "en": 130,
        None: 9,
        "": 1,
        "-": 2,
        "de": 64,
        "Zu": 8,
        "é": 65,
        "😀": 1,
        "ｱ": 3,
        "b": 1,
    }
    edge_cases = [
        dict.fromkeys(DOCUMENT_SCHEMA.names) | {"doc_id": doc_id, "text": text}
        for doc_id, text in make_edge_case_rows()
    ]
    rows = make_corpus(lang_counts) + edge_cases
    manifest = Manifest(table(spark, rows), fanout=fanout)
    expected = reference_manifest(rows, fanout)
    assert_same_rows(rows_of(manifest.proofs()), expected)
    assert manifest.root() == expected[0]["root"]
    assert dict(
        collect_sorted_values(manifest.subroots(), "section", "n_rows")
    ) == lang_counts | {None: 9 + len(edge_cases)}
    assert collect_sorted_values(manifest.verify(table(spark, rows)), "verified") == [
        True
    ] * len(rows)


def test_verify_fails_only_for_changed_missing_and_conflicting_duplicate_rows(spark):
    rows = make_corpus({"en": 20, "de": 1})
    edits = {
        0: {"text": "Other"},
        1: {"source": None},
        2: {"text": ""},
        20: {"lang": "en"},
    }
    modified_rows = [row | edits.get(i, {}) for i, row in enumerate(rows) if i != 3]
    modified_rows += [rows[4] | {"n_chars": None}, rows[5], rows[6] | {"doc_id": 10**6}]
    result = rows_of(Manifest(table(spark, rows)).verify(table(spark, modified_rows)))
    failed = {row["doc_id"]: row for row in result if not row["verified"]}
    assert len(result) == len(rows)
    assert failed.keys() == {rows[i]["doc_id"] for i in (*edits, 3, 4)}
    assert failed[rows[3]["doc_id"]]["folded_root"] is None
    for i, edit in edits.items():
        failed_row = failed[rows[i]["doc_id"]]
        assert failed_row["folded_root"] == compute_root_from_proof(
            leaf_of(rows[i] | edit), failed_row["proof"]
        )


def test_single_row_root_equals_leaf_hash(spark):
    proofs = Manifest(make_documents_df(spark, ["only"])).proofs()
    (row,) = proofs.selectExpr(
        "*", f"{root_from_proof('leaf', 'proof')} AS folded"
    ).collect()
    assert (row.subroot, row.root, row.folded, row.proof) == (
        row.leaf,
        row.leaf,
        row.leaf,
        [],
    )


def test_empty_input_has_no_root(spark):
    manifest = Manifest(make_documents_df(spark, []))
    assert (
        manifest.root(),
        manifest.verify(make_documents_df(spark, ["new"])).collect(),
    ) == (None, [])


def test_differences_reports_added_removed_changed_and_duplicated_rows(spark):
    a, b, c, d = make_corpus({"en": 3, None: 1})
    null_id_row = a | {"doc_id": None}
    rows = [a, b, c, d, d, null_id_row]
    modified_rows = [
        a,
        a,
        b | {"text": None},
        d,
        d,
        a | {"doc_id": 10**6},
        null_id_row | {"text": ""},
    ]
    manifest = Manifest(table(spark, rows))
    diff_df = manifest.differences(table(spark, modified_rows))
    assert set(
        collect_sorted_values(diff_df, "doc_id", "n_lost", "n_gained", "change")
    ) == {
        (a["doc_id"], 0, 1, "added"),
        (b["doc_id"], 1, 1, "changed"),
        (c["doc_id"], 1, 0, "removed"),
        (10**6, 0, 1, "added"),
        (None, 1, 1, "changed"),
    }
    assert manifest.differences(table(spark, rows[::-1])).isEmpty()


def test_saved_manifest_round_trips_and_rejects_forged_leaf(spark, tmp_path):
    rows = make_corpus({"en": 5, None: 1})
    path = str(tmp_path / "manifest")
    manifest = Manifest(table(spark, rows), fanout=3)
    expected = reference_manifest(rows, 3)
    manifest.save(path)
    assert_same_rows(
        rows_of(Manifest.load(spark, path, expected[0]["root"]).proofs()), expected
    )
    with pytest.raises(FileExistsError):
        manifest.save(path)
    # Simulate tampering by adding a synthetic leaf.
    forged = pa.table({"doc_id": [1], "section": ["en"], "leaf": [digest("forged")]})
    pq.write_table(forged, f"{path}/forged.parquet")
    with pytest.raises(ValueError, match="do not give the root"):
        Manifest.load(spark, path)


def test_empty_manifest_round_trips_and_reports_all_rows_as_added(spark, tmp_path):
    Manifest(make_documents_df(spark, [])).save(f"{tmp_path}/manifest/")
    loaded = Manifest.load(spark, f"{tmp_path}/manifest")
    assert collect_sorted_values(
        loaded.differences(make_documents_df(spark, ["new"])), "change"
    ) == ["added"]
