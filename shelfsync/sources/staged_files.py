"""Load streams staged as CSV or Parquet by external extractors with their own naming schemes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfsync.functions import json
from shelfsync.functions.sql import TEXT, struct
from shelfsync.functions.text import non_empty
from shelfsync.operators.columns import conform_to_schema
from shelfsync.operators.frames import with_columns, empty_frame, union_all
from shelfsync.sources.csv_files import read_csv
from shelfsync.sources.layouts import read_grouped_by_schema
from shelfsync.sources.streams import Stream
from shelfsync.storage.folders import FileSystemClient

_FORMATS = ("parquet", "csv")
_SOURCE_NAMES = {"rows": "purchase_rows", "position": "row_position"}
# Exports without an ``enabled`` column contain only enabled products.
_DEFAULTS = {"enabled": "true"}


def find_staged(
    spark: SparkSession, directory: str, names: Sequence[str]
) -> tuple[str, str] | None:
    """Return the path and format for the first of ``names`` found in the directory, or None.

    Names must match in full, ignoring case. The format is inferred from the file or directory
    extension or, for a directory without one, from the files inside. Hidden files are ignored.
    """
    fs_client = FileSystemClient(spark, directory)
    paths = {
        entry.lower(): f"{directory}/{entry}" for entry in fs_client.names(directory)
    }
    for name in map(str.lower, names):
        part_files = fs_client.names(paths[name]) if name in paths else []
        for file_format in _FORMATS:
            if f"{name}.{file_format}" in paths:
                return paths[f"{name}.{file_format}"], file_format
            if any(f".{file_format}" in part_file.lower() for part_file in part_files):
                return paths[name], file_format
    return None


def load_staged(
    spark: SparkSession, directory: str, stream: Stream, extract_id: int = 0
) -> DataFrame:
    """Load a stream by name, falling back to its aliases, and conform it to its declared schema.

    Returns an empty DataFrame if the stream is not staged. Empty strings become null so that the
    result does not depend on the file format. ``extract_id`` is the default for files without one.
    A missing ``src_seq`` falls back to the row hash, which gives a deterministic order and treats
    identical rows as duplicates.
    """
    columns = stream.staged_columns
    source = find_staged(spark, directory, [stream.name, *stream.aliases])
    if source is None:
        return empty_frame(spark, columns)
    path, file_format = source
    raw_dfs = (
        [read_csv(spark, path)]
        if file_format == "csv"
        else read_grouped_by_schema(spark, path)
    )
    defaults = {**_DEFAULTS, "extract_id": extract_id}
    conformed_dfs = (
        conform_to_schema(df, columns, _SOURCE_NAMES, defaults) for df in raw_dfs
    )
    return with_columns(
        union_all([empty_frame(spark, columns), *conformed_dfs]),
        src_seq=f"coalesce(src_seq, xxhash64({json.write(struct(*stream.fields))}))",
        **{
            name: non_empty(name)
            for name, sql_type in columns.items()
            if sql_type == TEXT
        },
    )
