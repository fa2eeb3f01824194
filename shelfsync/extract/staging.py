"""Write extracted commerce streams to a store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame

from shelfsync.extract import audit, commerce, upkeep
from shelfsync.extract.replies import COMMERCE_CALL_KEY
from shelfsync.extract.reply_log import ResponseLog
from shelfsync.functions.sql import INTEGER, TEXT, case_by_key, is_in, literal, null
from shelfsync.operators.frames import (
    with_columns,
    coalesce_to_splits,
    project,
    summarize,
    union_all,
)
from shelfsync.operators.lookup import join_lookup
from shelfsync.operators.ordering import number_rows
from shelfsync.parallel import run_concurrently
from shelfsync.settings import Settings
from shelfsync.sources.arrivals import IncrementalReader
from shelfsync.sources.staged_tables import ARRIVAL_COLUMNS, StagedTables
from shelfsync.sources.streams import LINKS, PRODUCTS, Stream
from shelfsync.storage.store import Store

_RESPONSES = "commerce_responses"
# Nearly every step filters to a single stream's list pages or detail responses.
_FILTER_COLUMNS = ("stream_name", "call_kind")
_MAX_SEQUENCE = 2**63 - 1


def _with_dependencies(streams: Sequence[Stream]) -> list[Stream]:
    """Add products if links are requested, to identify the fallback calls for a failed listing."""
    return list(dict.fromkeys([*streams, PRODUCTS] if LINKS in streams else streams))


def _stream_names(streams: Sequence[Stream]) -> list[str]:
    return [stream.name for stream in streams]


def filter_responses(streams: Sequence[Stream], responses: DataFrame) -> DataFrame:
    """Return the responses needed to build the given streams."""
    return responses.filter(
        is_in("stream_name", _stream_names(_with_dependencies(streams)))
    )


class ResponseStager:
    """Incrementally loads commerce responses into the staged tables.

    Regardless of batching or arrival order, the tables end up with the same rows as a single run
    over all responses. Each body is parsed once and shared across streams (see ``ResponseLog``).
    Late-arriving responses for an already staged extraction insert, update or delete only the
    affected rows (see ``upkeep``).

    Args:
        responses: Responses to ingest. Defaults to the new files in the data directory's log.
        starts: The start timestamp string that each stream was read from; see ``with_starts``.
    """

    def __init__(
        self,
        tables: StagedTables,
        streams: Sequence[Stream],
        settings: Settings,
        responses: DataFrame | None = None,
        starts: Mapping[str, str] | None = None,
    ):
        self._store, self._tables = tables.store, tables
        self._streams, self._settings = streams, settings
        names = _stream_names(streams)
        required = _with_dependencies(streams)
        # Each set of streams reads different rows of the same files, so it needs its own offset.
        reader_id = f"extract_{crc32(' '.join(sorted(names)).encode()):08x}"
        input_tables = [*names, _RESPONSES] if responses is None else names
        self._arrivals = IncrementalReader(
            self._store, tables.data_dir, reader_id, input_tables
        )
        start = case_by_key(
            "stream_name", {name: literal((starts or {}).get(name)) for name in names}
        )

        def parse(raw_responses: DataFrame) -> DataFrame:
            return project(
                commerce.parse_responses(raw_responses, required),
                "*",
                start=f"string({start})",
            )

        columns = {**commerce.PARSED_COLUMNS, "start": TEXT}
        self._replies = ResponseLog(
            self._store,
            "commerce_replies",
            COMMERCE_CALL_KEY,
            columns,
            names,
            _stream_names(required),
            _FILTER_COLUMNS,
        )
        incoming = self._arrivals.read(_RESPONSES) if responses is None else responses
        self._replies.take(incoming, parse)

    def stage(self, stream: Stream) -> int:
        """Extract a stream, append it to its staged table and return the batch number."""
        return self.append(stream, self.extract(stream))

    def extract(self, stream: Stream) -> DataFrame:
        """Write the stream's new records and any that late-arriving responses may have changed."""
        response_log = self._replies
        if response_log.changed is None:
            return coalesce_to_splits(
                stage(self._store, stream, response_log.current, self._settings)
            )
        records = upkeep.rebuild_records(
            stream, response_log.current, self._units(stream), self._settings
        )
        return coalesce_to_splits(_write_records(self._store, stream, records))

    def with_starts(self, stream: Stream, records: DataFrame) -> DataFrame:
        """Add the ``start`` that was in effect when each record's extraction was first read.

        Late-arriving responses are compared against this value rather than a bookmark that their
        own extraction has already advanced.
        """
        stream_attempts = self._replies.attempts().filter(
            f"stream_name = {literal(stream.name)}"
        )
        starts = summarize(
            stream_attempts, "extract_id", start="min_by(start, batch_no)"
        )
        return join_lookup(records, starts, ["extract_id"])

    def append(self, stream: Stream, records: DataFrame) -> int:
        """Apply extracted records to the staged table and return the batch number."""
        batches = self._tables.log(stream).batches()
        if batches.keys() & {self._store.run_label, *self._replies.later_runs()}:
            return self._tables.append(stream, lambda: records, [None, None])
        rows = commerce.to_staged_schema(stream, records)
        if self._replies.changed is None:
            return self._add(
                stream, project(rows, "*", src_seq=null(INTEGER), retracted="false")
            )
        existing = self._tables.extracted(stream, since=self._replies.since)
        name = f"{stream.name}/{max(batches.values(), default=0)}"
        materialize = partial(self._store.publish, f"differing/{name}")
        revisions = upkeep.compute_revisions(
            stream, existing, self._units(stream), rows, materialize
        )
        return self._add(
            stream,
            coalesce_to_splits(self._store.publish(f"revisions/{name}", revisions)),
        )

    def trusted(self) -> dict[Stream, DataFrame]:
        """Return each stream's staged rows from this run's extractions that can advance its bookmark.

        An extraction with a missing page is excluded, along with all later ones, because the
        bookmark would skip that page's records. Incomplete listings are written separately.
        """
        calls = audit.get_latest_attempts(
            commerce.get_page_sizes(self._replies.current, self._streams)
        )
        gaps = audit.find_listing_gaps(calls).filter("missing_pages > 0")
        first_incomplete = audit.find_first_incomplete_extracts(
            self._store.publish("incomplete_listings", gaps)
        )

        def get_eligible_rows(stream: Stream) -> DataFrame:
            batch_no = self._tables.log(stream).batches()[self._store.run_label]
            since = self._replies.since
            rows = self._tables.extracted(
                stream, 0 if since is None else batch_no, since
            )
            return rows.filter(
                f"coalesce(extract_id < {literal(first_incomplete.get(stream.name))}, true)"
            )

        return {stream: get_eligible_rows(stream) for stream in self._streams}

    def finish(self) -> None:
        """Commit offsets so later runs skip this input. Call only after all output is persisted."""
        self._replies.finish()
        self._arrivals.finish()

    def _units(self, stream: Stream) -> DataFrame:
        find_units = partial(
            upkeep.affected_units, stream, self._replies.current, self._replies.changed
        )
        return self._store.publish(f"affected/{stream.name}", find_units)

    def _add(self, stream: Stream, revisions: DataFrame) -> int:
        """Append revisions, assigning each inserted row an unused ``src_seq`` in arrival order."""
        source_seqs = project(self._arrivals.read(stream.name), taken="src_seq")
        *extract_range, min_response_seq, max_response_seq, stride, max_src_seq = (
            union_all([revisions.select("extract_id", *ARRIVAL_COLUMNS), source_seqs])
            .selectExpr(
                "min(extract_id)",
                "max(extract_id)",
                "coalesce(min(response_seq), 0)",
                "coalesce(max(response_seq), 0)",
                "coalesce(max(item_no) + 1, 0)",
                "greatest(max(taken), 0)",
            )
            .first()
        )
        topic = f"numbers_taken/{stream.name}"
        base_seq = max(max_src_seq, self._store.mark(topic) or 0)
        range_size = (max_response_seq - min_response_seq + 1) * stride
        # Sparse sequence numbers avoid a shuffle; use consecutive ones only if overflow is a risk.
        if base_seq + range_size < _MAX_SEQUENCE // 2:
            position = f"(response_seq - ({min_response_seq})) * {stride} + item_no + 1"
            indexed = project(revisions, "*", place=position)
        else:
            materialize = partial(self._store.publish, f"numbered/{stream.name}")
            indexed = number_rows(
                revisions, list(ARRIVAL_COLUMNS), "place", materialize
            )
            range_size = indexed.count()
        self._store.advance_mark(topic, base_seq + range_size)
        sequenced = with_columns(
            indexed, src_seq=f"if(retracted, src_seq, place + {base_seq})"
        ).drop("place")
        return self._tables.append(stream, lambda: sequenced, extract_range)


def stage(
    store: Store, stream: Stream, responses: DataFrame, settings: Settings
) -> DataFrame:
    """Write a commerce stream and, separately, the records left incomplete by failed calls."""
    if stream is not LINKS:
        return _write_records(
            store, stream, commerce.EXTRACTORS[stream](responses, settings)
        )
    fallbacks = store.publish(
        "fallback_calls", commerce.find_required_fallbacks(responses)
    )
    failed = fallbacks.filter("outcome != 'good'").selectExpr(
        "extract_id", "record_key AS product_number", "http_status", "outcome"
    )
    links, _ = run_concurrently(
        store.spark,
        partial(
            _write_records,
            store,
            stream,
            commerce.links(responses, settings, fallbacks),
        ),
        partial(store.publish, f"incomplete/{stream.name}", failed),
    )
    return links


def _write_records(store: Store, stream: Stream, records: DataFrame) -> DataFrame:
    staged = store.publish(f"staged/{stream.name}", records)
    if stream in upkeep.STREAMS_WITH_DETAILS:
        incomplete = staged.filter("NOT has_detail").select(
            *commerce.LINEAGE_COLUMNS, *stream.key
        )
        store.publish(f"incomplete/{stream.name}", incomplete)
    return staged
