"""Cast values, such as strings from CSV files and legacy snapshots, to their declared types."""

from __future__ import annotations

from shelfsync.functions import json
from shelfsync.functions.numbers import round_to_cents, integer, number
from shelfsync.functions.sql import (
    BOOLEAN,
    INTEGER,
    MONEY,
    MONEY_SUM,
    NUMBER,
    TEXT,
    TEXT_LIST,
    TIMESTAMP,
    when,
)
from shelfsync.functions.text import strict_flag
from shelfsync.functions.times import format_timestamp_micros, instant

_PARSERS = {
    TEXT: lambda text: text,
    TEXT_LIST: lambda text: when(f"{text} != ''", f"array({text})"),
    INTEGER: integer,
    NUMBER: number,
    MONEY: lambda text: round_to_cents(number(text)),
    MONEY_SUM: lambda text: round_to_cents(number(text), MONEY_SUM),
    BOOLEAN: strict_flag,
    TIMESTAMP: instant,
}


def parse_as(text: str, sql_type: str) -> str:
    """Parse a string as the given SQL type; null if parsing fails."""
    return _PARSERS[sql_type](text)


def as_text(value: str, sql_type: str) -> str:
    """Serialize a value losslessly to a string: nested types as JSON, timestamps as ISO 8601."""
    if sql_type.startswith(("struct", "array", "map")):
        return json.write(value)
    if sql_type == "timestamp_ntz":
        return f"replace(string({value}), ' ', 'T')"
    return (
        format_timestamp_micros(value) if sql_type == TIMESTAMP else f"string({value})"
    )


def convert(value: str, from_type: str, to_type: str) -> str:
    """Cast a column of any type to ``to_type``; null if the cast would change its meaning."""
    if from_type == to_type:
        return value
    if from_type == TEXT or to_type in (TEXT, INTEGER, TIMESTAMP):
        return parse_as(as_text(value, from_type), to_type)
    if to_type in (MONEY, MONEY_SUM):
        return round_to_cents(value, to_type)
    return f"try_cast({value} AS {to_type})"
