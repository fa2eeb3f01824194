"""Type names, literals and helpers for building SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

TEXT = "string"
INTEGER = "bigint"
NUMBER = "decimal(18,6)"
MONEY = "decimal(18,2)"
BOOLEAN = "boolean"
TIMESTAMP = "timestamp"
TEXT_LIST = "array<string>"
NUMBER_SUM = "decimal(28,6)"
MONEY_SUM = "decimal(28,2)"


def literal(value: str | int | bool | date | datetime | None) -> str:
    """Format a Python value as a SQL literal. All settings used in SQL must go through this."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Spark applies ${...} variable substitution even inside quotes.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007b")
        )
        return f"'{escaped}'"
    return str(value)


def quoted(name: str) -> str:
    """Quote a column name that comes from a file."""
    return "`" + name.replace("`", "``") + "`"


def null(sql_type: str) -> str:
    return f"CAST(NULL AS {sql_type})"


def is_in(value: str, options: Iterable[str | int]) -> str:
    """Build a plain ``IN`` condition, which supports predicate pushdown."""
    return f"{value} IN ({', '.join(map(literal, options))})"


def is_in_null_safe(value: str, options: Iterable[str | int]) -> str:
    """Build an ``IN`` condition that yields false instead of null for a null value."""
    return f"coalesce({is_in(value, options)}, false)"


def when(condition: str, value: str) -> str:
    """Return the value if the condition is true, otherwise null."""
    return f"CASE WHEN {condition} THEN {value} END"


def case_by_key(key: str, branches: Mapping[str, str]) -> str:
    """Build a ``CASE`` that selects the branch matching the key; null if none matches."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {value}" for name, value in branches.items()
    )
    return f"CASE {key} {cases} END"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Return the first label whose condition is true."""
    cases = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {cases} ELSE {literal(otherwise)} END"


def struct(*columns: str, **members: str) -> str:
    """Build a struct from columns, which keep their names, and named expressions."""
    fields = {**{column: column for column in columns}, **members}
    return f"named_struct({', '.join(f'{literal(k)}, {v}' for k, v in fields.items())})"


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def let(name: str, value: str, body: str) -> str:
    """Bind an expensive expression to ``name`` within ``body`` so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def camel_case(name: str) -> str:
    """Convert a snake_case column name to its camelCase JSON field name."""
    head, *rest = name.split("_")
    return head + "".join(word.capitalize() for word in rest)
