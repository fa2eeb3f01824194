"""Test helpers for reading, writing and comparing small tables as lists of dicts."""

import json
import os
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfsync.sources.tables import COLUMNS
from tests.model.values import STREAM_KEYS, InvalidJson, dump, load

LOG_TABLES = (
    "commerce_responses",
    "platform_responses",
    "target_replies",
    "run_replies",
)
TABLES = (*STREAM_KEYS, "entity_snapshots", "stream_bookmarks", *LOG_TABLES)

# JSON string columns that are compared ignoring key order and number formatting.
_PAYLOAD_COLUMNS = ("attributes", "payload")
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,6)": pa.decimal128(18, 6),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_dir(scale_factor="sf0.001"):
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def _to_python_value(value):
    if isinstance(value, Decimal):
        return Fraction(value)
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict):
        return {
            name: _to_python_value(field_value) for name, field_value in value.items()
        }
    return (
        [_to_python_value(element) for element in value]
        if isinstance(value, list)
        else value
    )


def arrow_to_rows(table):
    return _to_python_value(table.to_pylist())


def rows_of(frame):
    return arrow_to_rows(frame.toArrow())


@cache
def load_tables(data_dir):
    return {
        name: arrow_to_rows(pq.read_table(f"{data_dir}/{name}.parquet"))
        for name in TABLES
    }


def _to_arrow_value(value):
    return (
        Decimal(value.numerator) / value.denominator
        if isinstance(value, Fraction)
        else value
    )


def write_table(path, name, rows):
    """Write rows to Parquet using the named input table's schema; omitted columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in COLUMNS[name].items()}
    )
    arrow_rows = [
        {column: _to_arrow_value(value) for column, value in row.items()}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(arrow_rows, schema), path)


def write_tables(data_dir, **tables):
    """Write all input tables to Parquet; omitted tables are written empty."""
    for name in TABLES:
        write_table(Path(data_dir, f"{name}.parquet"), name, tables.get(name, ()))
    return str(data_dir)


def _normalize_for_comparison(value, name=None):
    if name in _PAYLOAD_COLUMNS and isinstance(value, str):
        value = json.loads(value, parse_float=Fraction)
    if (
        isinstance(value, str)
        and value.startswith(("{", "["))
        and load(value) is not InvalidJson
    ):
        return dump(load(value))
    if isinstance(value, dict):
        return tuple(
            (key, _normalize_for_comparison(value[key], key)) for key in sorted(value)
        )
    if isinstance(value, list):
        return tuple(map(_normalize_for_comparison, value))
    if isinstance(value, bool):
        return ("flag", value)
    return float(f"{value * 1.000000123:.10g}") if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    actual_counts = Counter(map(_normalize_for_comparison, actual))
    expected_counts = Counter(map(_normalize_for_comparison, expected))
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if unexpected and missing:
        row = set(unexpected[0])
        closest_match = set(
            max(missing, key=lambda candidate: len(row & set(candidate)))
        )
        detail = f"got {row - closest_match} for {closest_match - row} in {row & closest_match}"
    else:
        detail = (unexpected + missing)[:2]
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} rows unexpected, {len(missing)} missing: {detail}"
        )


def collect_sorted_values(frame, *columns):
    """Collect the selected columns as tuples (scalars for a single column), sorted by row repr."""
    rows = [tuple(row.values()) for row in rows_of(frame.selectExpr(*columns))]
    return [row[0] if len(row) == 1 else row for row in sorted(rows, key=repr)]


def read_run_output(spark, store_dir, name):
    """Read the named output, which must exist in exactly one run in the store."""
    (path,) = Path(store_dir, "runs").glob(f"*/*/{name}")
    return spark.read.parquet(str(path))


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
