"""Pre-migration snapshots: one ``<entity>.snapshot.csv`` per entity, with only string columns."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from shelfsync.functions.casts import parse_as
from shelfsync.functions.sql import literal
from shelfsync.functions.text import normalize_nulls
from shelfsync.operators.columns import conform_to_schema
from shelfsync.operators.frames import with_columns, empty_frame, project, union_all
from shelfsync.parallel import for_each
from shelfsync.sources.csv_files import read_csv
from shelfsync.sources.tables import COLUMNS, SNAPSHOT_IDS, SNAPSHOT_VALUES
from shelfsync.storage.folders import FileSystemClient

_SUFFIX = ".snapshot.csv"


def legacy_path(directory: str, entity: str) -> str:
    return f"{directory}/{quote(entity, safe='')}{_SUFFIX}"


def read_legacy_snapshots(
    spark: SparkSession, directory: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Read each entity's snapshot file or directory into a single typed DataFrame.

    Snapshots may have different columns, in camelCase or snake_case; ``column_mapping`` renames
    any others, such as the target ID. Missing or empty files yield no rows, and unparseable values
    become null. A record without a target ID raises an error, since it could never be updated.
    """
    columns = COLUMNS["entity_snapshots"]

    def read_snapshot(name: str) -> DataFrame:
        df = conform_to_schema(
            read_csv(spark, f"{directory}/{name}"), columns, column_mapping
        )
        return with_columns(df, entity=literal(unquote(name.removesuffix(_SUFFIX))))

    names = [
        name
        for name in FileSystemClient(spark, directory).names(directory)
        if name.endswith(_SUFFIX)
    ]
    return project(
        union_all(
            [
                empty_frame(spark, columns),
                *for_each(spark, names, read_snapshot).values(),
            ]
        ),
        "entity",
        "coalesce(remote_id, '') AS remote_id",
        "coalesce(target_id, raise_error(concat('No target id for ', entity))) AS target_id",
        *(name for name in SNAPSHOT_IDS if name != "target_id"),
        **{
            name: parse_as(normalize_nulls(name), sql_type)
            for name, sql_type in SNAPSHOT_VALUES.items()
        },
    )
