"""Log of parsed API responses, persisted so that each response body is parsed only once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from shelfsync.extract.replies import get_new_latest_responses
from shelfsync.functions.sql import is_in, literal
from shelfsync.operators.frames import coalesce_to_splits, project
from shelfsync.storage.batch_log import BatchLog, extraction_span
from shelfsync.storage.store import Store


class ResponseLog:
    """A run's view of a source system's parsed responses, for the streams that it builds.

    A response is ingested if it is the latest attempt of its call so far, regardless of arrival
    time or its sequence number relative to other calls. Duplicates, and responses that arrive after
    a later attempt of the same call, are ignored. The table is partitioned by ``outcome`` to
    isolate failed and malformed responses. Each stream tracks its own offset, so a run also
    processes batches that other runs parsed but did not commit.

    Attributes:
        number: This run's batch number.
        since: The earliest extraction with a new response, or None if there is none.
        current: The latest response for each call, from that extraction onward.
        changed: Newly added and newly superseded responses; the latter are flagged ``superseded``.
            None if the extractions are entirely new, so no existing rows need updating.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        call: Sequence[str],
        columns: Mapping[str, str],
        streams: Sequence[str],
        required_streams: Sequence[str],
        grouped_by: Sequence[str] = (),
    ):
        """``required_streams`` lists every stream whose responses are needed to build ``streams``.

        ``grouped_by`` lists the columns that readers filter on; see ``BatchLog``.
        """
        self._store = store
        self._name = name
        self._call = call
        self._streams = streams
        self._log = BatchLog(
            store, name, columns, partition_by=["outcome"], grouped_by=grouped_by
        )
        self._is_needed = is_in("stream_name", required_streams)

    def take(
        self, responses: DataFrame, parse: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Parse and persist new responses, then compute the resulting changes."""
        store = self._store
        incoming = responses.filter(self._is_needed)
        extract_range = store.pin("extractions", partial(extraction_span, incoming))

        def parse_new_responses() -> DataFrame:
            existing = self._log.read(since=extract_range[0])
            materialize = partial(store.publish, "superseded")
            return parse(
                get_new_latest_responses(incoming, existing, self._call, materialize)
            )

        self.number = self._log.append(
            store.run_label, parse_new_responses, extract_range
        )
        offset = store.pin(
            "built_up_to",
            lambda: min(store.mark(topic) or 0 for topic in self._topics()),
        )
        pending = self._log.read(offset, self.number)
        is_next_batch = self.number == offset + 1
        if is_next_batch and (
            extract_range[0] is None
            or not self._log.holds(upto=offset, since=extract_range[0])
        ):
            self.since, self.current, self.changed = (
                extract_range[0],
                coalesce_to_splits(pending),
                None,
            )
            return
        self.since = extraction_span(pending.filter(self._is_needed))[0]
        if self.since is None:
            self.current, self.changed = pending.limit(0), None
            return
        versions = self._with_fates("fates", self._taken(self.since))
        self.current = versions.filter("superseded_in IS NULL").drop("superseded_in")
        changed = versions.filter(f"batch_no > {offset} OR superseded_in > {offset}")
        self.changed = project(
            changed, *pending.columns, superseded="superseded_in IS NOT NULL"
        )

    def attempts(self) -> DataFrame:
        """Return all logged responses, superseded or not, for the extractions in ``current``."""
        responses = self._log.read(upto=self.number, since=self.since)
        return responses.filter(
            f"extract_id >= {literal(self.since)} AND {self._is_needed}"
        )

    def everything(self) -> DataFrame:
        """Return the latest response for each call across all extractions."""
        if self.number == 1:
            return self.current
        return self.history("all_fates", lambda responses: responses)

    def history(
        self, name: str, filter_calls: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest response for each selected call across all extractions.

        ``filter_calls`` must keep either all of a call's attempts or none of them.
        """
        versions = self._with_fates(name, filter_calls(self._taken()))
        return versions.filter("superseded_in IS NULL").drop("superseded_in")

    def later_runs(self) -> set[str]:
        """Return the labels of runs that ingested a later batch. Their output covers this run's."""
        return {
            label
            for label, batch_no in self._log.batches().items()
            if batch_no > self.number
        }

    def finish(self) -> None:
        """Commit the stream offsets. Call only after all derived output is persisted."""
        for topic in self._topics():
            self._store.advance_mark(topic, self.number)

    def _topics(self) -> list[str]:
        return [f"{self._name}/{stream}" for stream in self._streams]

    def _taken(self, since: int | None = None) -> DataFrame:
        return coalesce_to_splits(self._log.read(upto=self.number, since=since)).filter(
            self._is_needed
        )

    def _with_fates(self, name: str, responses: DataFrame) -> DataFrame:
        """Add the ``superseded_in`` batch number without shuffling the parsed bodies."""
        window = f"OVER (PARTITION BY {', '.join(self._call)} ORDER BY response_seq)"
        superseded = project(
            responses, "response_seq", superseded_in=f"lead(batch_no) {window}"
        ).dropna()
        return responses.join(
            self._store.publish(name, superseded), "response_seq", "left"
        )
