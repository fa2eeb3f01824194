"""Conform external tables to a declared schema and flatten their columns for export."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfsync.functions.casts import as_text, convert
from shelfsync.functions.sql import literal, quoted
from shelfsync.operators.frames import project


def _folded(name: str) -> str:
    return name.replace("_", "").lower()


def conform_to_schema(
    df: DataFrame,
    schema: Mapping[str, str],
    renames: Mapping[str, str] | None = None,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return exactly the columns in ``schema``, cast to their declared types.

    Names are matched ignoring case and underscores, after applying ``renames`` (source name to
    schema name). Columns that start or end with an underscore are loader metadata and are ignored.
    A missing column is filled with its default, or null; nulls in existing columns stay null.
    """
    normalized_renames = {
        _folded(old): _folded(new) for old, new in (renames or {}).items()
    }
    source_columns = {
        normalized_renames.get(_folded(name), _folded(name)): (quoted(name), sql_type)
        for name, sql_type in df.dtypes
        if not (name.startswith("_") or name.endswith("_"))
    }

    def build_column_sql(name: str, sql_type: str) -> str:
        if _folded(name) in source_columns:
            return convert(*source_columns[_folded(name)], sql_type)
        return f"CAST({literal((defaults or {}).get(name))} AS {sql_type})"

    return project(
        df,
        **{name: build_column_sql(name, sql_type) for name, sql_type in schema.items()},
    )


def flatten(df: DataFrame) -> DataFrame:
    """Convert every column to a string for export to flat files."""
    return project(
        df, **{name: as_text(quoted(name), sql_type) for name, sql_type in df.dtypes}
    )
