"""Build HTTP requests from planned changes. The caller is responsible for sending them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsync.delivery.payloads import with_attributes
from shelfsync.functions.sql import case_by_key, literal, when
from shelfsync.operators.frames import project
from shelfsync.plans.entities import Entity
from shelfsync.settings import Settings

# Listed in delivery order, so a recreated record's delete precedes its create.
_METHODS = {"delete": "DELETE", "create": "POST", "update": "PATCH"}

HTTP_METHOD = case_by_key(
    "op", {op: literal(method) for op, method in _METHODS.items()}
)
SEND_ORDER = ("entity_rank", "op_rank", "src_seq", "item_no")


def requests(entity: Entity, changes: DataFrame, settings: Settings) -> DataFrame:
    """Build one request per change, including the ``SEND_ORDER`` sort columns."""
    if settings.account_id is None or settings.coupling_id is None:
        raise ValueError("Requests need the settings account_id and coupling_id.")
    query_string = literal(
        f"?accountId={settings.account_id}&couplingId={settings.coupling_id}"
    )
    envelope = literal(f'{{"data":{{"type":"{entity.name}","attributes":')
    return project(
        with_attributes(changes, entity.resource, settings),
        f"{literal(entity.name)} AS entity",
        "remote_id",
        "src_seq",
        "item_no",
        http_method=HTTP_METHOD,
        entity_rank=str(entity.rank),
        op_rank=case_by_key(
            "op", {op: str(rank) for rank, op in enumerate(_METHODS, start=1)}
        ),
        uri=f"concat(concat_ws('/', '', {literal(entity.name)}, string(target_id)), {query_string})",
        payload=when("op != 'delete'", f"concat({envelope}, attributes, '}}}}')"),
    )
