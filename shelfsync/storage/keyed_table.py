"""Keyed upserts and deletes on plain Parquet."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfsync.functions.sql import struct, when
from shelfsync.operators.dedup import keep_first
from shelfsync.operators.frames import (
    with_columns,
    project,
    size_in_bytes,
    summarize,
    union_all,
)
from shelfsync.operators.merge import delete_keys, upsert
from shelfsync.storage import buckets
from shelfsync.storage.folders import FileSystemClient

PATCHES_PER_REWRITE = 8
# Until patches reach this fraction of the base size, compact them without rewriting the table.
_COMPACTION_RATIO = 0.25
_BUCKET_COUNT = "_buckets"


class _Version(NamedTuple):
    number: str
    kind: str
    label: str


class _StorageState(NamedTuple):
    rows: DataFrame
    buckets: int = 1


def _union_numbered_patches(patches: list[DataFrame]) -> DataFrame:
    return union_all(
        project(patch, "*", _patch=str(i)) for i, patch in enumerate(patches)
    )


def _get_upserted_rows(patch: DataFrame) -> DataFrame:
    """Return a patch's rows, excluding tombstones."""
    if "_deleted" not in patch.columns:
        return patch
    return patch.filter("_deleted IS NOT TRUE").drop("_deleted")


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    Each merge adds a version directory. Most contain only the merged rows (a patch), so small
    batches are cheap regardless of table size. The table is rewritten once patches accumulate.
    Readers see only complete versions, and a DataFrame stays valid after later merges.

    A table larger than one input split is bucketed by its key. ``attach`` and ``matching`` then
    shuffle only their input rows and, for small batches, scan only the matching buckets.

    Args:
        seed: The table's contents before the first merge.
        combine: Reduces stored and incoming rows to one per key; must be associative and
            commutative. If omitted, an incoming row replaces the entire stored row. Deleting a
            key resets it: rows from before the delete are never combined with later rows.
        defers_rewrites: Whether merges only compact patches into one and leave full rewrites to
            ``compact``. Suitable for micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: FileSystemClient,
        path: str,
        key: Sequence[str],
        seed: DataFrame | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        defers_rewrites: bool = False,
    ):
        self._spark = spark
        self._folders = folders
        self._path = path
        self._key = list(key)
        self._seed = seed
        self._combine = combine
        self._defers_rewrites = defers_rewrites
        self._opened: dict[_Version, DataFrame] = {}

    def read(self) -> DataFrame:
        """Return the table as of the last completed merge."""
        return self._patched(*self._parts(self._versions()))

    def before(self, label: str) -> DataFrame:
        """Return the table as it was before the merge with this label."""
        prior_versions = self._versions(before=label)
        if prior_versions or self._seed is not None:
            return self._patched(*self._parts(prior_versions))
        return self.read().limit(0)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``rows``."""
        base, patches = self._parts(self._versions())
        keys = rows.select(*self._key)
        matched = [
            patch.join(keys, self._key, "left_semi")
            for patch in self._as_one(base, patches)
        ]
        filtered_base = base._replace(rows=self._narrowed(base, keys))
        return self._patched(
            filtered_base, [self._dealt(patch, base) for patch in matched]
        )

    def attach(
        self,
        rows: DataFrame,
        name: str,
        columns: Sequence[str],
        key_filter: DataFrame | None = None,
    ) -> DataFrame:
        """Left join the stored columns onto ``rows`` as the struct ``name``; null if unmatched.

        The base version and the patches are joined separately, since a union would lose the
        bucketing. If ``rows`` covers only a few of the table's keys, pass ``key_filter`` to prune
        the lookup. It must contain every key in ``rows``.
        """
        if self._combine:
            raise ValueError(
                "The patches of a table that combines rows are no whole rows."
            )
        base, patches = self._parts(self._versions())
        base_df = (
            base.rows
            if key_filter is None
            else self._narrowed(base, key_filter.select(*self._key))
        )
        struct_expr = struct(*columns)
        stored = project(base_df, *self._key, **{name: struct_expr})
        joined = self._dealt(rows, base).join(stored, self._key, "left")
        for patch in self._as_one(base, patches):
            updates = project(
                patch, *self._key, "_deleted", _newer=when("NOT _deleted", struct_expr)
            )
            overrides = {name: f"if(_deleted IS NULL, {name}, _newer)"}
            joined = with_columns(
                joined.join(self._dealt(updates, base), self._key, "left"), **overrides
            )
        return joined.drop("_deleted", "_newer")

    def is_bucketed(self) -> bool:
        return self._parts(self._versions())[0].buckets > 1

    def version(self, before: str | None = None) -> int:
        """Return the latest version number, optionally prior to the label ``before``; 0 if none."""
        return max(
            (int(version.number) for version in self._versions(before)), default=0
        )

    def version_of(self, label: str) -> int:
        """Return the version number produced by the merge with this label; 0 if none."""
        return max(
            (int(v.number) for v in self._versions() if v.label == label), default=0
        )

    def changed_since(self, number: int | None) -> DataFrame:
        """Return rows whose keys were merged after this version, or all rows if rewritten since."""
        newer_versions = [
            version
            for version in self._versions()
            if int(version.number) > (number or 0)
        ]
        if not number or any(version.kind == "full" for version in newer_versions):
            return self.read()
        if not newer_versions:
            return self.read().limit(0)
        rows = _get_upserted_rows(
            self._folded([self._open(version).rows for version in newer_versions])
        )
        return self.matching(rows) if self._combine else rows

    def has(self, label: str) -> bool:
        """Return whether the merge with this label has already been committed."""
        return label in self.labels()

    def labels(self) -> set[str]:
        return {version.label for version in self._versions()}

    def merge(
        self,
        label: str,
        rows: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> None:
        """Delete the keys in ``deletes``, then upsert ``rows``, which must be unique by key.

        The label identifies the run or batch. Merging again with the same label is a no-op.
        """
        versions = self._versions()
        if any(version.label == label for version in versions):
            return
        if not versions:
            initial_df = (
                rows if self._seed is None else self._merged(self._seed, rows, deletes)
            )
            if initial_df is not None:
                self._add_first(label, initial_df)
            return
        base, patches = self._parts(versions)
        if self._combine and rows is None:
            rows = base.rows.limit(0)
        if len(patches) < PATCHES_PER_REWRITE:
            self._add("patch", label, self._patch(rows, deletes))
            return
        base_bytes = size_in_bytes(base.rows)
        patch_bytes = sum(map(size_in_bytes, patches))
        if self._defers_rewrites or patch_bytes < _COMPACTION_RATIO * base_bytes:
            self._add(
                "folded", label, self._folded([*patches, self._patch(rows, deletes)])
            )
        else:
            merged = self._merged(self._patched(base, patches), rows, deletes)
            self._add("full", label, merged, base_bytes + patch_bytes)

    def replace(self, label: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Idempotent per label."""
        if not self.has(label):
            self._add("full", label, rows)

    def compact(self) -> None:
        """Run a deferred full rewrite if the patches have reached the compaction threshold."""
        kinds = [
            version.kind for version in self._versions() if version.kind != "patch"
        ]
        if kinds[-1:] == ["folded"]:
            base, patches = self._parts(self._versions())
            base_bytes = size_in_bytes(base.rows)
            patch_bytes = sum(map(size_in_bytes, patches))
            if patch_bytes >= _COMPACTION_RATIO * base_bytes:
                self._add(
                    "full",
                    "compacted",
                    self._patched(base, patches),
                    base_bytes + patch_bytes,
                )

    def _narrowed(self, base: _StorageState, keys: DataFrame) -> DataFrame:
        if base.buckets == 1:
            return base.rows.join(keys, self._key, "left_semi")
        # Spark does not split skewed tasks in a bucketed join, so deduplicate hot keys first.
        pruned = buckets.prune_buckets(base.rows, keys, base.buckets)
        return pruned.join(self._dealt(keys.distinct(), base), self._key, "left_semi")

    def _dealt(self, rows: DataFrame, base: _StorageState) -> DataFrame:
        """Match the base's bucket count, as Spark would shuffle the side with fewer partitions."""
        partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            rows.repartition(base.buckets, *self._key)
            if 1 < base.buckets < partitions
            else rows
        )

    def _as_one(self, base: _StorageState, patches: list[DataFrame]) -> list[DataFrame]:
        """Compact any patches into one, adding the base columns that delete-only patches lack."""
        return (
            [union_all([base.rows.limit(0), self._folded(patches)])] if patches else []
        )

    def _add_first(self, label: str, content: DataFrame) -> None:
        """Write the first version, then bucket it if needed; its size is unknown until written."""
        written_df = self._open(self._add("full", label, content)).rows
        if (
            buckets.compute_bucket_count(self._spark, size := size_in_bytes(written_df))
            > 1
        ):
            self._add("full", label, written_df, size)

    def _add(
        self, kind: str, label: str, content: DataFrame, size: int = 0
    ) -> _Version:
        version = _Version(f"{self.version() + 1:09d}", kind, label)
        version_dir = self._folder(version)
        num_buckets = buckets.compute_bucket_count(self._spark, size)

        def write_buckets(temp_path: str) -> None:
            buckets.write_bucketed(
                content, self._folders.uri(temp_path), self._key, num_buckets
            )
            self._folders.write_text(f"{temp_path}/{_BUCKET_COUNT}", str(num_buckets))

        self._folders.write_once(
            version_dir, write_buckets if num_buckets > 1 else content.write.parquet
        )
        if num_buckets == 1:
            self._opened[version] = _StorageState(
                self._spark.read.schema(content.schema).parquet(version_dir)
            )
        return version

    def _versions(self, before: str | None = None) -> list[_Version]:
        versions = (
            _Version(*name.split("-", 2)) for name in self._folders.names(self._path)
        )
        return list(takewhile(lambda version: version.label != before, versions))

    def _folder(self, version: _Version) -> str:
        return f"{self._path}/{'-'.join(version)}"

    def _parts(self, versions: list[_Version]) -> tuple[_StorageState, list[DataFrame]]:
        """Return the latest full version and the patches to apply on top of it."""
        if not versions:
            if self._seed is None:
                raise FileNotFoundError(
                    f"Nothing has been merged into {self._path} yet."
                )
            return _StorageState(self._seed), []
        last_full = max(
            i for i, version in enumerate(versions) if version.kind == "full"
        )
        last_compacted = max(
            i for i, version in enumerate(versions) if version.kind != "patch"
        )
        active_versions = [versions[last_full], *versions[last_compacted:]]
        opened = {
            version: self._open(version) for version in dict.fromkeys(active_versions)
        }
        self._opened = dict(opened)
        base, *patches = opened.values()
        return base, [patch.rows for patch in patches]

    def _open(self, version: _Version) -> _StorageState:
        if cached := self._opened.get(version):
            return cached
        version_dir = self._folder(version)
        if not self._folders.exists(f"{version_dir}/{_BUCKET_COUNT}"):
            return _StorageState(self._spark.read.parquet(version_dir))
        num_buckets = int(self._folders.read_text(f"{version_dir}/{_BUCKET_COUNT}"))
        uri = self._folders.uri(version_dir)
        return _StorageState(
            buckets.read_bucketed(self._spark, uri, self._key, num_buckets), num_buckets
        )

    def _merged(
        self, stored: DataFrame, rows: DataFrame | None, deletes: DataFrame | None
    ) -> DataFrame:
        if deletes is not None:
            stored = delete_keys(stored, deletes, self._key)
        if rows is None:
            return stored
        if self._combine:
            return self._combine(union_all([stored, rows]))
        return upsert(stored, rows, self._key)

    def _patch(self, rows: DataFrame | None, deletes: DataFrame | None) -> DataFrame:
        if self._combine and deletes is None:
            # Omitting the _deleted column lets readers skip tombstone handling.
            return rows
        parts = []
        if rows is not None:
            parts.append(project(rows, "*", _deleted="false"))
        if deletes is not None:
            parts.append(project(deletes, *self._key, _deleted="true"))
        return union_all(parts)

    def _folded(self, patches: list[DataFrame]) -> DataFrame:
        """Compact the patches into a single equivalent patch."""
        if self._combine:
            rows, deletes = self._standing(patches)
            return self._patch(self._combine(rows), deletes)
        return keep_first(
            _union_numbered_patches(patches), self._key, "_patch DESC, _deleted"
        ).drop("_patch")

    def _standing(self, patches: list[DataFrame]) -> tuple[DataFrame, DataFrame | None]:
        """Return the patch rows not deleted by a later patch, and the keys deleted by any patch."""
        if not any("_deleted" in patch.columns for patch in patches):
            return union_all(patches), None
        history = _union_numbered_patches(patches)
        deletes = summarize(
            history.filter("_deleted"), *self._key, _deleted_in="max(_patch)"
        )
        rows = _get_upserted_rows(history).join(deletes, self._key, "left")
        rows = rows.filter("_deleted_in IS NULL OR _patch >= _deleted_in")
        return rows.drop("_patch", "_deleted_in"), deletes

    def _patched(self, base: _StorageState, patches: list[DataFrame]) -> DataFrame:
        """Apply patches, re-aggregating only their keys and never shuffling a bucketed base."""
        if not patches:
            return base.rows
        patch_rows = union_all(patches).drop("_deleted")
        if self._combine:
            stored = base.rows.join(
                patch_rows.select(*self._key), self._key, "left_semi"
            )
            upserts = self._merged(stored, *self._standing(patches))
        else:
            upserts = _get_upserted_rows(self._folded(patches))
        return union_all([delete_keys(base.rows, patch_rows, self._key), upserts])
