"""Incrementally load newly landed responses into the platform tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial
from zlib import crc32

from pyspark.sql import DataFrame

from shelfsync.extract import bookmarks, platform
from shelfsync.extract.platform import JOBS, FLOW_KEY, TENANTS, PlatformStream, Tree
from shelfsync.extract.replies import PLATFORM_CALL_KEY
from shelfsync.extract.reply_log import ResponseLog
from shelfsync.functions.sql import literal
from shelfsync.operators.frames import coalesce_to_splits, project, summarize
from shelfsync.operators.merge import delete_keys
from shelfsync.parallel import for_each, run_concurrently
from shelfsync.settings import Settings
from shelfsync.sources.arrivals import IncrementalReader
from shelfsync.storage.keyed_table import KeyedTable
from shelfsync.storage.store import Store

_RESPONSES = "platform_responses"


def _get_latest_start_times(marks: DataFrame) -> DataFrame:
    return summarize(marks, *FLOW_KEY, bookmark="max(bookmark)")


class PlatformTableLoader:
    """Upserts streams into their tables by key for one run, parsing only new responses.

    Any extraction with a new response is merged in full, so a late-arriving parent also loads its
    children. If a new response supersedes a valid one, records that depended only on the old one,
    including children of a removed parent, revert to their latest earlier version or are deleted.
    Only the affected tenants' and flows' history is read, and only the affected rows are written.
    In both cases, the tables match a full load of all responses.

    ``responses`` is the input batch; it defaults to the new response log files in ``data_dir``.
    """

    def __init__(
        self,
        store: Store,
        data_dir: str,
        streams: Sequence[PlatformStream],
        settings: Settings,
        responses: DataFrame | None = None,
    ):
        self._store = store
        self._streams = streams
        self._secrets = settings.keep_credentials
        stream_names = [s.name for s in streams]
        required_streams = platform.with_parents(streams)
        reader_id = f"platform_{crc32(' '.join(sorted(stream_names)).encode()):08x}"
        self._arrivals = IncrementalReader(
            store, data_dir, reader_id, [_RESPONSES] * (responses is None)
        )
        columns = platform.PARSED_COLUMNS
        parsed_names = [stream.name for stream in required_streams]
        self._replies = ResponseLog(
            store,
            "platform_replies",
            PLATFORM_CALL_KEY,
            columns,
            stream_names,
            parsed_names,
        )
        parse = partial(
            platform.parsed_replies,
            streams=required_streams,
            keep_credentials=self._secrets,
        )
        batch = self._arrivals.read(_RESPONSES) if responses is None else responses
        self._replies.take(batch, parse)
        self._job_bookmarks = store.table(
            "platform/job_bookmarks", FLOW_KEY, combine=_get_latest_start_times
        )

    @cached_property
    def whole_tree(self) -> Tree:
        """The platform hierarchy built from all responses ingested so far."""
        materialize = partial(self._store.publish, "all_listed_flows")
        return Tree(self._replies.everything(), materialize, self._secrets)

    def merge(self) -> dict[PlatformStream, DataFrame]:
        """Merge the streams and return their tables. Bookmarks advance after jobs are stored."""
        changed = self._replies.changed
        is_retracted = "superseded AND outcome = 'good'"
        has_retractions = (
            changed is not None and not changed.filter(is_retracted).isEmpty()
        )
        if self._replies.number == 1:
            tree = self.whole_tree
        else:
            materialize = partial(self._store.publish, "listed_flows")
            tree = Tree(self._replies.current, materialize, self._secrets)
        tables = for_each(
            self._store.spark,
            self._streams,
            partial(self._merge, tree, has_retractions),
        )
        self._replies.finish()
        self._arrivals.finish()
        return tables

    def job_progress(self) -> DataFrame:
        """Summarize this run's job and bookmark changes per tenant and flow."""
        label = self._store.run_label
        jobs = self._table(JOBS)
        previous_jobs = project(
            jobs.before(label), *JOBS.key, old_status="status", is_known="true"
        )
        previous_bookmarks = project(
            self._job_bookmarks.before(label), *FLOW_KEY, previous="bookmark"
        )
        joined = jobs.read().join(previous_jobs, list(JOBS.key), "left")
        counts = summarize(
            joined.join(previous_bookmarks, list(FLOW_KEY), "left"),
            *FLOW_KEY,
            jobs="count(*)",
            previous="max(previous)",
            new_jobs="count_if(is_known IS NULL)",
            late_jobs="count_if(is_known IS NULL AND start_time < previous)",
            status_changes="count_if(is_known AND NOT status <=> old_status)",
        )
        return counts.join(self._job_bookmarks.read(), list(FLOW_KEY)).select(
            *FLOW_KEY,
            "jobs",
            "previous",
            "bookmark",
            "new_jobs",
            "late_jobs",
            "status_changes",
        )

    def _table(self, stream: PlatformStream) -> KeyedTable:
        return self._store.table(
            f"platform/{stream.name}", stream.key, combine=stream.latest
        )

    def _merge(
        self, tree: Tree, has_retractions: bool, stream: PlatformStream
    ) -> DataFrame:
        table = self._table(stream)
        label = self._store.run_label
        if table.labels() & self._replies.later_runs():
            table.merge(label, tree.table(stream).limit(0))
        elif has_retractions and table.version(before=label):
            table.merge(label, *self._corrected(stream, tree, table.before(label)))
        else:
            table.merge(label, tree.table(stream))
        if stream is JOBS:
            self._move_bookmarks(table.changed_since(table.version(before=label)))
        merged = coalesce_to_splits(table.read())
        return platform.summarize_tenants(merged) if stream is TENANTS else merged

    def _corrected(
        self, stream: PlatformStream, tree: Tree, stored: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows to upsert and the keys to delete first, if any."""
        prefix = f"corrections/{stream.name}"
        publish = self._store.publish
        recent = stored.filter(f"extract_id >= {self._replies.since}")
        retracted_keys = publish(f"{prefix}/withdrawn", tree.withdrawn(stream, recent))
        if retracted_keys.isEmpty():
            return tree.table(stream), None
        filter_responses = partial(platform.replies_about, stream, retracted_keys)
        responses = self._replies.history(f"{prefix}/fates", filter_responses)
        historical = Tree(
            responses, partial(publish, f"{prefix}/listed_flows"), self._secrets
        ).table(stream)
        restored = historical.join(retracted_keys, list(stream.key), "left_semi")
        unaffected = delete_keys(tree.table(stream), retracted_keys, stream.key)
        return unaffected.unionByName(restored), retracted_keys

    def _move_bookmarks(self, jobs: DataFrame) -> None:
        start_times = project(jobs, *FLOW_KEY, bookmark="start_time")
        label = self._store.run_label
        stream_bookmark = project(
            start_times,
            stream_name=literal(JOBS.name),
            replication_key="'start_time'",
            bookmark="max(bookmark)",
        )
        run_concurrently(
            self._store.spark,
            partial(
                self._job_bookmarks.merge, label, _get_latest_start_times(start_times)
            ),
            partial(
                bookmarks.bookmark_table(self._store).merge, label, stream_bookmark
            ),
        )
