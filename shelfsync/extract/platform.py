"""Extract the nine integration platform streams for all tenants at once.

The streams form a hierarchy: tenants, each tenant's settings and linked flows, and each linked
flow's connectors, state and jobs. A response is used only if it is reachable, meaning that the
same extraction lists its parents.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame

from shelfsync.extract.replies import (
    PLATFORM_CALL_KEY,
    explode_records,
    get_latest_responses,
    parse_valid_documents,
    parse_bodies,
)
from shelfsync.functions import json
from shelfsync.functions.sql import (
    TEXT,
    TIMESTAMP,
    case_by_key,
    is_in,
    let,
    literal,
    is_in_null_safe,
    struct,
    when,
)
from shelfsync.operators.dedup import keep_first
from shelfsync.operators.frames import project, summarize, union_all
from shelfsync.operators.lookup import join_lookup, seek
from shelfsync.sources.tables import COLUMNS
from shelfsync.storage.store import Store

TENANT_KEY = ("tenant_id",)
FLOW_KEY = ("tenant_id", "flow_id")


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


# Mappings from output columns to platform API fields.
FLOW_FIELDS = _identity_mapping("name", "description", "type", "taps", "targets")
CONNECTOR_FIELDS = {
    **_identity_mapping("domain", "label", "type", "category", "connection_name"),
    "is_forked": "isForked",
    "field_map": "fieldMap",
    "connector_props": "connector_props",
}
SOURCE_FIELDS = {
    **CONNECTOR_FIELDS,
    "connect_ui_params": "connect_ui_params",
    "forked_field_map": "forkedFieldMap",
    "config_fetched": "config_fetched",
    "is_reconnecting": "isReconnecting",
    **_identity_mapping("default_import_scheduler", "default_export_scheduler"),
}
JOB_FIELDS = _identity_mapping(
    "job_name",
    "env_id",
    "s3_root",
    "tap",
    "target",
    "status",
    "start_time",
    "last_updated",
    "scheduled_job",
    "sync_type",
    "streaming_job",
    "message",
    "error",
    "duration",
    "task_type",
    "task_region",
    "launch_type",
    "task_definition",
    "resources_usage",
    "status_timestamp",
    "data_sizes",
    "metrics",
    "tap_install_uri",
)
_LINEAGE_COLUMNS = ("extract_id", "response_seq", "item_no")
_TIME_FIELDS = ("start_time", "last_updated")


@dataclass(frozen=True, eq=False)
class PlatformStream(ABC):
    """A stream in the platform hierarchy.

    Attributes:
        context: Parent key columns from the request. They override values in the records.
        own_key: Columns that uniquely identify a record within that context.
        fields: Mapping from output columns to API fields.
        secrets: Sensitive fields, parsed only when credentials are requested.
    """

    name: str
    context: tuple[str, ...]
    own_key: tuple[str, ...] = ()
    fields: Mapping[str, str] = field(default_factory=dict)
    secrets: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> tuple[str, ...]:
        return self.context + self.own_key

    def wanted(self, keep_credentials: bool) -> Mapping[str, str]:
        return {**self.fields, **self.secrets} if keep_credentials else self.fields

    def latest(self, records: DataFrame) -> DataFrame:
        """Return the latest record per key, retaining keys that newer responses omit."""
        return keep_first(records, self.key, "response_seq DESC, item_no DESC")

    @abstractmethod
    def record(self, fields: Mapping[str, str]) -> str | json.Schema:
        """Return the schema of a parsed record."""

    @abstractmethod
    def parse(self, fields: Mapping[str, str]) -> str:
        """Return a SQL expression that parses ``doc`` into an array of records."""

    def key_columns(self) -> dict[str, str]:
        """Return expressions for the key columns read from each ``record``."""
        return {}

    def columns(self, fields: Mapping[str, str]) -> dict[str, str]:
        """Return expressions for the record's non-key columns."""
        return {}


class _IdArrayStream(PlatformStream):
    """A stream whose responses are arrays of string or numeric IDs."""

    def record(self, fields: Mapping[str, str]) -> str:
        return TEXT

    def parse(self, fields: Mapping[str, str]) -> str:
        return json.array_elements("doc")

    def key_columns(self) -> dict[str, str]:
        is_id = is_in_null_safe(json.kind("record"), ["string", "number"])
        return {self.own_key[0]: when(is_id, json.text("record"))}


@dataclass(frozen=True, eq=False)
class _ObjectListStream(PlatformStream):
    """A stream of object lists, with each object keyed by its first non-null ``key_members``."""

    key_members: tuple[str, ...] = ()

    def record(self, fields: Mapping[str, str]) -> json.Schema:
        return dict.fromkeys([*self.key_members, *fields.values()], TEXT)

    def parse(self, fields: Mapping[str, str]) -> str:
        return let(
            "list",
            json.ensure_array("doc"),
            json.parse_objects_individually("list", self.record(fields)),
        )

    def key_columns(self) -> dict[str, str]:
        candidates = ", ".join(f"record.{api_field}" for api_field in self.key_members)
        return {self.own_key[0]: json.text(f"coalesce({candidates})")}

    def columns(self, fields: Mapping[str, str]) -> dict[str, str]:
        return {
            column: json.cast_value(
                f"record.{api_field}", TIMESTAMP if column in _TIME_FIELDS else TEXT
            )
            for column, api_field in fields.items()
        }


class _DocumentStream(PlatformStream):
    """A stream with one record per response. ``document`` is the whole body unless mapped."""

    def record(self, fields: Mapping[str, str]) -> json.Schema:
        return dict.fromkeys(["document", *fields], TEXT)

    def parse(self, fields: Mapping[str, str]) -> str:
        whole_body = json.array_elements("concat('[', doc, ']')") + "[0]"
        field_exprs = {
            column: json.get_field("doc", api_field)
            for column, api_field in fields.items()
        }
        return f"array({struct(**{'document': whole_body, **field_exprs})})"

    def columns(self, fields: Mapping[str, str]) -> dict[str, str]:
        text_columns = {
            column: json.text(f"record.{column}") for column in ("document", *fields)
        }
        return {**text_columns, "members": json.member_count("record.document")}


# The key includes the extraction so the table records when each tenant was listed.
TENANTS = _IdArrayStream("tenants", context=(), own_key=("tenant_id", "extract_id"))
FLOWS = _ObjectListStream(
    "flows",
    context=(),
    own_key=("flow_id",),
    key_members=("id", "flow_id"),
    fields=FLOW_FIELDS,
)
TENANT_CONFIG = _DocumentStream(
    "tenant_config",
    context=TENANT_KEY,
    fields={"document": "platform_metadata"},
    secrets={
        "api_credentials": "apiCredentials",
        "import_credentials": "importCredentials",
    },
)
TENANT_MAPPING = _DocumentStream("tenant_mapping", context=TENANT_KEY)
LINKED_FLOWS = _ObjectListStream(
    "linked_flows",
    context=TENANT_KEY,
    own_key=("flow_id",),
    key_members=("id", "flow_id"),
    fields={**FLOW_FIELDS, "version": "version"},
)
LINKED_SOURCES = _ObjectListStream(
    "linked_sources",
    context=FLOW_KEY,
    own_key=("connector",),
    key_members=("tap",),
    fields=SOURCE_FIELDS,
    secrets={"config": "config"},
)
LINKED_TARGETS = _ObjectListStream(
    "linked_targets",
    context=FLOW_KEY,
    own_key=("connector",),
    key_members=("target",),
    fields=CONNECTOR_FIELDS,
    secrets={"config": "config"},
)
SOURCE_STATE = _DocumentStream("source_state", context=FLOW_KEY)
JOBS = _ObjectListStream(
    "jobs",
    context=FLOW_KEY,
    own_key=("job_id",),
    key_members=("job_id",),
    fields=JOB_FIELDS,
)

PLATFORM_STREAMS = (
    TENANTS,
    FLOWS,
    TENANT_CONFIG,
    TENANT_MAPPING,
    LINKED_FLOWS,
    LINKED_SOURCES,
    LINKED_TARGETS,
    SOURCE_STATE,
    JOBS,
)
LIST_STREAMS = tuple(
    stream for stream in PLATFORM_STREAMS if isinstance(stream, _ObjectListStream)
)

# Output schema of ``parsed_replies`` for all streams. Secrets are null unless requested.
PARSED_COLUMNS = {
    **{
        name: COLUMNS["platform_responses"][name]
        for name in (*PLATFORM_CALL_KEY, "response_seq")
    },
    "outcome": TEXT,
    **{s.name: json.to_sql_type([s.record(s.wanted(True))]) for s in PLATFORM_STREAMS},
}


def with_parents(streams: Sequence[PlatformStream]) -> list[PlatformStream]:
    """Return the given streams plus the parent streams needed to check reachability."""
    return list(dict.fromkeys([TENANTS, LINKED_FLOWS, *streams]))


def replies_about(
    stream: PlatformStream, keys: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return responses that may list ``keys``, plus parent responses to check reachability."""

    def filter_responses(source: PlatformStream) -> DataFrame:
        responses = replies.filter(f"stream_name = {literal(source.name)}")
        lookup_columns = [
            name for name in ("extract_id", *source.context) if name in stream.key
        ]
        return (
            seek(responses, keys.select(*lookup_columns))
            if lookup_columns
            else responses
        )

    parents = (TENANTS, LINKED_FLOWS)[: len(stream.context)]
    return union_all(map(filter_responses, (*parents, stream)))


def parsed_replies(
    replies: DataFrame, streams: Sequence[PlatformStream], keep_credentials: bool
) -> DataFrame:
    """Parse the streams' responses into an ``outcome`` and one record array column per stream.

    Raw bodies are always dropped, even malformed ones, because they may contain credentials.
    """
    schemas, records = {}, {}
    for stream in streams:
        fields = stream.wanted(keep_credentials)
        stream_filter = f"stream_name = {literal(stream.name)}"
        records[stream.name] = when(
            f"{stream_filter} AND doc IS NOT NULL", stream.parse(fields)
        )
        if isinstance(stream, _ObjectListStream):
            schemas[stream.name] = (stream_filter, [stream.record(fields)])
            records[stream.name] = f"coalesce({stream.name}, {records[stream.name]})"
    parsed = parse_bodies(replies.filter(is_in("stream_name", records)), schemas)
    return project(parsed, *PLATFORM_CALL_KEY, "response_seq", "outcome", **records)


class Tree:
    """The platform hierarchy built from the valid responses in ``parsed_replies``.

    ``materialize`` stores the small table of listed flows to avoid recomputing the tree on each
    use.
    """

    def __init__(
        self,
        replies: DataFrame,
        materialize: Callable[[DataFrame], DataFrame],
        keep_credentials: bool,
    ):
        self._keep_credentials = keep_credentials
        self._good = replies.filter("outcome = 'good'")
        flows = self._keyed_records(LINKED_FLOWS).select("extract_id", *FLOW_KEY)
        self.listed_flows = materialize(flows.distinct())

    @cached_property
    def listed_tenants(self) -> DataFrame:
        """The distinct tenants listed in each extraction."""
        return self._keyed_records(TENANTS).select("extract_id", *TENANT_KEY).distinct()

    def table(self, stream: PlatformStream) -> DataFrame:
        """Return the latest record per key for a parsed stream.

        Fields are cast after the shuffle by key, which spreads a large response across partitions.
        """
        return project(
            stream.latest(self._keyed_records(stream)),
            *dict.fromkeys((*stream.key, *_LINEAGE_COLUMNS)),
            **stream.columns(stream.wanted(self._keep_credentials)),
        )

    def withdrawn(self, stream: PlatformStream, stored: DataFrame) -> DataFrame:
        """Return keys of ``stored`` records no longer listed by their own or any newer response.

        Their source response has been superseded or is no longer reachable. The records must come
        from extractions that this tree contains in full.
        """
        key = list(stream.key)
        listed = summarize(
            self._keyed_records(stream), *key, listed_in="max(response_seq)"
        )
        joined = stored.select(*key, "response_seq").join(listed, key, "left")
        return joined.filter("listed_in IS NULL OR listed_in < response_seq").select(
            *key
        )

    def reply_counts(self) -> DataFrame:
        """Count the valid responses per stream and how many of them are reachable."""
        tenants = project(self.listed_tenants, "*", tenant_listed="true")
        flows = project(self.listed_flows, "*", flow_listed="true")
        flagged = join_lookup(self._good, tenants, ["extract_id", *TENANT_KEY])
        flagged = join_lookup(flagged, flows, ["extract_id", *FLOW_KEY])
        conditions = {(): "true", TENANT_KEY: "tenant_listed", FLOW_KEY: "flow_listed"}
        is_reachable = case_by_key(
            "stream_name", {s.name: conditions[s.context] for s in PLATFORM_STREAMS}
        )
        counts = {
            "good_replies": "count(*)",
            "reached_replies": f"count_if({is_reachable})",
        }
        return summarize(flagged, "stream_name", **counts)

    def _reached(self, stream: PlatformStream, df: DataFrame) -> DataFrame:
        """Keep the stream's rows whose parents are listed in the same extraction."""
        if not stream.context:
            return df
        parents = (
            self.listed_tenants if stream.context == TENANT_KEY else self.listed_flows
        )
        return join_lookup(df, parents, ["extract_id", *stream.context], "left_semi")

    def _keyed_records(self, stream: PlatformStream) -> DataFrame:
        """Explode reachable responses into one row per ``record``, dropping null keys."""
        responses = self._good.filter(f"stream_name = {literal(stream.name)}")
        records = explode_records(responses, stream.name)
        keyed = project(
            records,
            *stream.context,
            *_LINEAGE_COLUMNS,
            "record",
            **stream.key_columns(),
        )
        return self._reached(stream, keyed.dropna(subset=list(stream.key)))


class PlatformTree(Tree):
    """A full log's hierarchy, for reporting. One scan covers it and the ``parsed`` streams."""

    def __init__(
        self, responses: DataFrame, store: Store, parsed: Sequence[PlatformStream] = ()
    ):
        latest = get_latest_responses(
            responses, PLATFORM_CALL_KEY, partial(store.publish, "superseded")
        )
        self._documents = parse_valid_documents(latest)
        replies = store.publish(
            "replies", parsed_replies(latest, with_parents(parsed), False)
        )
        super().__init__(
            replies, partial(store.publish, "listed_flows"), keep_credentials=False
        )

    def latest_replies(self, stream: PlatformStream) -> DataFrame:
        """Return the latest reachable response per context, with its full body as ``doc``."""
        valid = self._documents.filter(f"stream_name = {literal(stream.name)}")
        return keep_first(
            self._reached(stream, valid), stream.context, "response_seq DESC"
        )


def summarize_tenants(listings: DataFrame) -> DataFrame:
    """Return each tenant's first and last extraction and the number of extractions listing it."""
    return summarize(
        listings,
        "tenant_id",
        first_extract_id="min(extract_id)",
        last_extract_id="max(extract_id)",
        extractions="count(*)",
    )
