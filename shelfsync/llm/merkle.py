"""Merkle manifests: a root digest over all rows of a dataset, with an inclusion proof per row.

Each tree level is a single aggregation that pivots a parent's children into one column per slot.
The parent's digest is the hash of those columns concatenated, and omitting one column gives that
child's siblings. Each group has at most ``fanout`` rows, regardless of section size.

All digests are lowercase hex SHA-256 strings. Parents hash that text rather than the raw bytes.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfsync.functions.sql import array, first_matching_label, quoted, struct, when
from shelfsync.llm.corpus import materialize
from shelfsync.operators.frames import with_columns, project, summarize
from shelfsync.operators.lookup import join_lookup
from shelfsync.operators.ordering import number_rows
from shelfsync.storage.folders import FileSystemClient

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_LEAF_SCHEMA = "doc_id bigint, section string, leaf string"
_HEADER_FILE = "_manifest.json"
_EMPTY_PROOF = "CAST(array() AS array<struct<slot: int, siblings: array<string>>>)"


def row_digest(fields: Sequence[str]) -> str:
    """Build SQL that hashes a row's fields, each as ``<UTF-8 length>:<text>`` or ``-`` if null."""
    return f"sha2(concat({', '.join(_length_prefix(quoted(name)) for name in fields)}), 256)"


def root_from_proof(leaf: str, proof: str) -> str:
    """Build SQL that recomputes the root from a leaf and its proof; null if the leaf is null."""
    children_expr = "concat_ws('', array_insert(step.siblings, step.slot + 1, node))"
    root_expr = (
        f"aggregate({proof}, {leaf}, (node, step) -> sha2({children_expr}, 256))"
    )
    return when(f"{leaf} IS NOT NULL", root_expr)


class Manifest:
    """A Merkle tree over all rows of ``docs``, built once and materialized level by level.

    Rows are grouped by ``section`` and become leaves in ``doc_id`` order. Each group of ``fanout``
    consecutive nodes (the last may be smaller) is hashed into a parent until only the section's
    subroot remains. The subroots are combined into the root in the same way, ordered bytewise by
    section.

    Every row is a leaf, including duplicates and rows with a null ID. Null IDs and the null
    section sort first, and ties on ID are broken by leaf digest. Null and empty values have
    different digests. An empty table has no root and no proofs.
    """

    def __init__(
        self,
        docs: DataFrame,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        section: str = "lang",
        fanout: int = 8,
    ):
        self._grow(
            _hash_rows(docs, fields, section=f"string({quoted(section)})"),
            fields,
            fanout,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, root: str | None = None) -> Manifest:
        """Rebuild the tree from a saved manifest's leaves, without reading the dataset.

        Raises ``ValueError`` if the computed root differs from ``root``. This defaults to the
        saved root, which detects corruption. To detect tampering, pass a root stored elsewhere.
        """
        header = json.loads(
            FileSystemClient(spark, path).read_text(f"{path}/{_HEADER_FILE}")
        )
        manifest = cls.__new__(cls)
        manifest._grow(
            spark.read.schema(_LEAF_SCHEMA).parquet(path),
            header["fields"],
            header["fanout"],
        )
        if manifest.root() != (expected := header["root"] if root is None else root):
            raise ValueError(f"The leaves in {path} do not give the root {expected}.")
        return manifest

    def save(self, path: str) -> None:
        """Atomically write the leaves, settings and root to a new directory."""
        fs = FileSystemClient(self._leaves.sparkSession, path)
        if fs.exists(path):
            raise FileExistsError(
                f"{path} exists, and a manifest is never overwritten."
            )
        header = {
            "fields": list(self._fields),
            "fanout": self._fanout,
            "root": self.root(),
        }

        def write(staging_path: str) -> None:
            self._leaves.select("doc_id", "section", "leaf").write.parquet(staging_path)
            fs.write_text(f"{staging_path}/{_HEADER_FILE}", json.dumps(header))

        fs.write_once(fs.uri(path), write)

    def root(self) -> str | None:
        """Return the root digest of the dataset, or ``None`` if it is empty."""
        root_row = self._upper.roots.first()
        return root_row.digest if root_row else None

    def subroots(self) -> DataFrame:
        """Return ``n_rows`` and ``subroot`` per ``section``, to locate where datasets differ."""
        joined = self._sections.join(self._lower.roots, "tree")
        return project(joined, "section", n_rows="width", subroot="digest")

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``section``, ``leaf``, ``subroot``, ``root`` and ``proof`` per leaf.

        A proof has one step per level from leaf to root. Each step holds the node's ``slot`` under
        its parent and the digests of its ``siblings``, left to right. See ``root_from_proof``.
        """
        return self._with_proofs(self._leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the dataset against the manifest.

        Returns the ``proofs`` columns plus ``folded_root``, recomputed from the copy's row with
        that ID and the stored siblings, and ``verified``, whether it equals the root. Missing rows
        have a null ``folded_root``. All rows sharing an ID must match its leaf; rows with a null
        ID are matched by content. Added rows have no proof; use ``differences`` to detect them.
        """
        join_key = "coalesce(string(doc_id), leaf)"
        actual_leaves = project(_hash_rows(docs, self._fields), "leaf", key=join_key)
        digest_bounds = summarize(
            actual_leaves, "key", lowest="min(leaf)", highest="max(leaf)"
        )
        joined = join_lookup(
            project(self._leaves, "*", key=join_key), digest_bounds, ["key"]
        )
        digest_to_verify = "if(lowest = leaf, highest, lowest)"
        proofs = self._with_proofs(
            project(joined, *self._leaves.columns, shown=digest_to_verify), "shown"
        )
        recomputed = project(
            proofs, "* EXCEPT (shown)", folded_root=root_from_proof("shown", "proof")
        )
        return project(recomputed, "*", verified="folded_root <=> root")

    def differences(self, docs: DataFrame) -> DataFrame:
        """Diff a copy of the dataset against the manifest by ID; empty if they match.

        Returns ``doc_id``, the number of leaves missing from the copy (``n_lost``), the number of
        extra rows in it (``n_gained``), and the ``change`` type: added, removed or changed.
        Duplicates are counted individually, and all rows with a null ID are reported together.
        """
        expected = project(self._leaves, "doc_id", "leaf", n="-1")
        actual = _hash_rows(docs, self._fields, n="1")
        deltas = summarize(
            expected.unionByName(actual), "doc_id", "leaf", n="sum(n)"
        ).filter("n != 0")
        count_exprs = {
            "n_lost": "sum(greatest(-n, 0))",
            "n_gained": "sum(greatest(n, 0))",
        }
        change_type = first_matching_label(
            {"added": "n_lost = 0", "removed": "n_gained = 0"}, "changed"
        )
        return project(
            summarize(deltas, "doc_id", **count_exprs), "*", change=change_type
        )

    def _grow(self, leaves: DataFrame, fields: Sequence[str], fanout: int) -> None:
        if fanout < 2:
            raise ValueError("A parent needs room for at least two children.")
        self._fields, self._fanout = fields, fanout
        hashed = materialize(leaves)
        ranked = number_rows(hashed, ["section", "doc_id", "leaf"], "rank", materialize)
        section_sizes = summarize(
            ranked, "section", first_rank="min(rank)", width="count(*)"
        )
        self._sections = with_columns(
            number_rows(section_sizes, ["section"], "tree", materialize),
            tree="tree - 1",
        )
        n_trees, max_width = self._sections.selectExpr(
            "count(*)", "coalesce(max(width), 0)"
        ).first()

        join_key = _length_prefix("section")
        section_offsets = project(
            self._sections, "tree", "first_rank", "width", key=join_key
        )
        joined = join_lookup(
            project(ranked, "*", key=join_key), section_offsets, ["key"], "inner"
        )
        self._leaves = project(
            joined, *hashed.columns, "tree", "width", node="rank - first_rank"
        )
        self._lower = _MerkleForest(
            project(self._leaves, "*", digest="leaf"), max_width, fanout
        )
        subroots = project(
            self._lower.roots, "digest", node="tree", tree="0L", width=f"{n_trees}L"
        )
        self._upper = _MerkleForest(subroots, n_trees, fanout)

    def _with_proofs(self, leaves: DataFrame, *extra_columns: str) -> DataFrame:
        root_proof = project(
            self._upper.roots, "tree", root="digest", proof=_EMPTY_PROOF
        )
        subroots = project(self._lower.roots, subroot="digest", node="tree", tree="0L")
        subroot_proofs = self._upper.with_proofs(subroots, root_proof)
        tree_proofs = project(subroot_proofs, "subroot", "root", "proof", tree="node")
        columns = (
            "doc_id",
            "section",
            "leaf",
            "subroot",
            "root",
            "proof",
            *extra_columns,
        )
        return self._lower.with_proofs(leaves, tree_proofs).select(*columns)


class _MerkleForest:
    """Merkle trees over rows of ``tree``, zero-based ``node``, ``digest`` and ``width`` in nodes.

    A tree reduced to one node propagates it unchanged, so all trees have the same depth.
    """

    def __init__(self, nodes: DataFrame, max_width: int, fanout: int):
        self._fanout = fanout
        self._slots = [f"child{slot}" for slot in range(fanout)]
        self._levels: list[DataFrame] = []
        while not self._levels or fanout ** len(self._levels) < max_width:
            self._levels.append(materialize(self._pivot(nodes)))
            nodes = self._parents(self._levels[-1])
        self.roots = nodes.select("tree", "digest")

    def with_proofs(self, leaves: DataFrame, tree_proofs: DataFrame) -> DataFrame:
        """Join each leaf to its tree's row in ``tree_proofs`` and build its full proof.

        Steps within the tree are prepended to that row's ``proof``. Proofs are built top-down, so
        a long proof is shuffled once per group of sibling leaves rather than once per leaf.
        """
        paths = project(tree_proofs, "*", parent="0L")
        for sibling_groups in reversed(self._levels[1:]):
            first_child = f"parent * {self._fanout}"
            child_indices = f"explode(sequence({first_child}, least({first_child} + {self._fanout}, run_width) - 1))"
            children = project(
                sibling_groups.join(paths, ["tree", "parent"]), "*", node=child_indices
            )
            paths = self._stepped(children).withColumnRenamed("node", "parent")
        sibling_groups = self._levels[0].join(paths, ["tree", "parent"])
        leaves_with_parent = project(leaves, "*", parent=f"node div {self._fanout}")
        return self._stepped(
            leaves_with_parent.join(sibling_groups, ["tree", "parent"])
        )

    def _pivot(self, nodes: DataFrame) -> DataFrame:
        child_exprs = {
            name: f"max(digest) FILTER (WHERE node % {self._fanout} = {slot})"
            for slot, name in enumerate(self._slots)
        }
        nodes_with_parent = project(nodes, "*", parent=f"node div {self._fanout}")
        return summarize(
            nodes_with_parent, "tree", "parent", run_width="max(width)", **child_exprs
        )

    def _parents(self, sibling_groups: DataFrame) -> DataFrame:
        parent_digest = f"sha2(concat_ws('', {', '.join(self._slots)}), 256)"
        return project(
            sibling_groups,
            "tree",
            node="parent",
            width=f"(run_width + {self._fanout - 1}) div {self._fanout}",
            digest=f"if(run_width = 1, child0, {parent_digest})",
        )

    def _stepped(self, children: DataFrame) -> DataFrame:
        """Prepend the step from each ``node`` to its parent to the parent's ``proof``."""
        node_slot = f"int(node % {self._fanout})"
        siblings = array(
            when(f"{node_slot} != {slot}", name)
            for slot, name in enumerate(self._slots)
        )
        step = struct(slot=node_slot, siblings=f"array_compact({siblings})")
        extended = with_columns(
            children, proof=f"if(run_width = 1, proof, concat(array({step}), proof))"
        )
        return extended.drop("parent", "run_width", *self._slots)


def _hash_rows(
    docs: DataFrame, fields: Sequence[str], **extra_columns: str
) -> DataFrame:
    return project(
        docs, doc_id="bigint(doc_id)", **extra_columns, leaf=row_digest(fields)
    )


def _length_prefix(value: str) -> str:
    return f"coalesce(concat(octet_length(string({value})), ':', string({value})), '-')"
