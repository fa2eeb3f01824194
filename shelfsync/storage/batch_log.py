"""An append-only log of extracted rows, in numbered batches so that readers can track an offset."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfsync.functions.sql import INTEGER, quoted
from shelfsync.operators.frames import empty_frame, project, size_in_bytes
from shelfsync.storage.buckets import get_max_partition_bytes
from shelfsync.storage.store import Store

# Batches per segment at each compaction level. Each level merges the segments of the one below.
COMPACTED_SIZES = (16, 256, 4096)
# Scans can only skip whole Parquet pages, which default to 20,000 rows regardless of row width.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}


class _Segment(NamedTuple):
    """Metadata in a segment's directory name: batch range, extraction range and writer label."""

    first: int
    last: int
    oldest: int | None
    newest: int | None
    label: str

    @classmethod
    def named(cls, name: str) -> _Segment:
        first, last, oldest, newest, label = name.removeprefix("part=").split("_", 4)
        return cls(int(first), int(last), json.loads(oldest), json.loads(newest), label)

    @property
    def name(self) -> str:
        extraction_range = f"{json.dumps(self.oldest)}_{json.dumps(self.newest)}"
        return f"part={self.first:09d}_{self.last:09d}_{extraction_range}_{self.label}"


def extraction_span(rows: DataFrame) -> tuple[int | None, int | None]:
    """Return the minimum and maximum ``extract_id``, or ``(None, None)`` if there are no rows."""
    return tuple(rows.selectExpr("min(extract_id)", "max(extract_id)").first())


def _bloom_filter_options(columns: Sequence[str]) -> dict[str, str]:
    """Return Parquet options for adaptive Bloom filters, sized from 1 kB to 1 MB per row group."""
    options = {"parquet.bloom.filter.adaptive.enabled": "true"}
    for column in columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.candidates.number#{column}"] = "11"
    return options


class BatchLog:
    """A partitioned, single-writer Parquet table in a store.

    Reads select batches in the range ``(after, upto]`` and rows with ``extract_id >= since``.
    Directory names encode both ranges, so other segments are pruned without listing their files.

    Args:
        columns: Column names and types, including ``extract_id``. Reads also return ``batch_no``.
        reconcile_fn: Drops rows that cancel each other out during compaction.
        sought_by: Columns that get a Bloom filter per row group, so that ``lookup.seek`` reads
            only the row groups that contain its keys.
        grouped_by: Clustering columns for wide rows. Files are sorted by these columns and written
            with small pages, so that filters on them can skip most non-matching rows.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        columns: Mapping[str, str],
        partition_by: Sequence[str] = (),
        reconcile_fn: Callable[[DataFrame], DataFrame] | None = None,
        sought_by: Sequence[str] = (),
        grouped_by: Sequence[str] = (),
    ):
        self._spark = store.spark
        self._folders = store.folders
        self._path = f"{store.root}/tables/{name}"
        self._columns = {**columns, "batch_no": INTEGER}
        self._partition_by = list(partition_by)
        self._settle = reconcile_fn
        self._grouped_by = list(grouped_by)
        self._options = _bloom_filter_options(sought_by) | (
            _SMALL_PAGE_OPTIONS if grouped_by else {}
        )

    def batches(self) -> dict[str, int]:
        """Return a mapping from label to 1-based batch number."""
        return {
            segment.label: segment.last
            for segment in self._parts()
            if segment.first == segment.last
        }

    def last(self) -> int:
        """Return the latest batch number, or 0 if there are no batches."""
        return max((segment.last for segment in self._parts()), default=0)

    def append(
        self,
        label: str,
        rows: Callable[[], DataFrame],
        extractions: Sequence[int | None],
    ) -> int:
        """Append a batch and return its number. Idempotent per label.

        ``extractions`` gives inclusive bounds on the rows' ``extract_id``; see ``extraction_span``.
        If the bounds are None, the batch is empty and ``rows`` is not called.
        """
        if (batch_no := self.batches().get(label)) is None:
            batch_no = self.last() + 1
            segment = _Segment(batch_no, batch_no, *extractions, label)
            self._write(
                segment,
                lambda: self._grouped(project(rows(), "*", batch_no=f"{batch_no}L")),
            )
        for size in (size for size in COMPACTED_SIZES if batch_no % size == 0):
            self._compact(batch_no - size, batch_no)
        return batch_no

    def read(
        self, after: int = 0, upto: int | None = None, since: int | None = None
    ) -> DataFrame:
        df = self._scan(self._filled(after, upto, since))
        return df if since is None else df.filter(f"extract_id >= {since}")

    def holds(
        self,
        after: int = 0,
        upto: int | None = None,
        since: int | None = None,
        partition: str = "",
    ) -> bool:
        """Check whether the given range may contain rows, without running a Spark job.

        ``partition`` restricts the check to one top-level partition.
        """
        segments = self._filled(after, upto, since)
        return any(
            self._folders.exists(f"{self._path}/{segment.name}/{partition}")
            for segment in segments
        )

    def _parts(self) -> list[_Segment]:
        return list(map(_Segment.named, self._folders.names(self._path)))

    def _filled(
        self, after: int, upto: int | None, since: int | None = None
    ) -> list[_Segment]:
        """Return the fewest segments that exactly cover the batch range, excluding empty ones."""
        segments, selected = self._parts(), []
        upto = (
            max((segment.last for segment in segments), default=0)
            if upto is None
            else upto
        )
        widest_by_start = {
            segment.first: segment for segment in segments if segment.last <= upto
        }
        while after < upto:
            if after + 1 not in widest_by_start:
                raise FileNotFoundError(
                    f"Batch {after + 1} of {self._path} has expired too early."
                )
            selected.append(widest_by_start[after + 1])
            after = selected[-1].last
        non_empty = [segment for segment in selected if segment.newest is not None]
        return [
            segment for segment in non_empty if since is None or segment.newest >= since
        ]

    def _scan(self, parts: list[_Segment]) -> DataFrame:
        if not parts:
            return empty_frame(self._spark, self._columns)
        schema = ", ".join(
            f"{quoted(name)} {sql_type}" for name, sql_type in self._columns.items()
        )
        reader = self._spark.read.schema(f"{schema}, part string").option(
            "basePath", self._path
        )
        df = reader.parquet(*(f"{self._path}/{segment.name}" for segment in parts))
        return df.selectExpr(*map(quoted, self._columns))

    def _grouped(self, rows: DataFrame) -> DataFrame:
        """Sort by the clustering columns, if any, extending the writer's own partition sort."""
        sort_columns = [*self._partition_by, *self._grouped_by]
        return rows.sortWithinPartitions(*sort_columns) if self._grouped_by else rows

    def _write(self, part: _Segment, rows: Callable[[], DataFrame]) -> None:
        def write_parquet(temp_path: str) -> None:
            writer = rows().write.options(**self._options)
            writer.parquet(temp_path, partitionBy=self._partition_by or None)

        write_fn = self._folders.create if part.newest is None else write_parquet
        self._folders.write_once(f"{self._path}/{part.name}", write_fn)

    def _compact(self, after: int, upto: int) -> None:
        """Compact batches into a new segment of full-size files, unless the files are already large."""
        segments = self._filled(after, upto)
        df = self._scan(segments)
        if segments and 4 * size_in_bytes(df) > len(
            df.inputFiles()
        ) * get_max_partition_bytes(self._spark):
            return

        def merge_segments() -> DataFrame:
            reconciled_df = self._settle(df) if self._settle else df
            rebalanced_df = reconciled_df.hint("rebalance", *self._partition_by)
            sort_columns = [*self._partition_by, "extract_id", *self._grouped_by]
            return rebalanced_df.sortWithinPartitions(*sort_columns)

        min_extract_id = min((segment.oldest for segment in segments), default=None)
        max_extract_id = max((segment.newest for segment in segments), default=None)
        self._write(
            _Segment(after + 1, upto, min_extract_id, max_extract_id, "compacted"),
            merge_segments,
        )
