"""Expressions for cleaning and validating names, codes, keys and booleans."""

from __future__ import annotations

from collections.abc import Sequence

from shelfsync.functions.sql import case_by_key, is_in, literal, is_in_null_safe, when

WHITE_SPACE = r"' \t\r\n'"
MAX_NAME_LENGTH = 255

# Placeholders that upstream exports write for missing keys and missing stored values.
INVALID_KEY_VALUES = ("", "nan")
NULL_SENTINELS = ("", "nan", "None", "NoneZ")


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return f"btrim({text}, {WHITE_SPACE})"


def non_blank(text: str) -> str:
    """Return the string untrimmed; null if it is empty or only whitespace."""
    return when(f"{trim_whitespace(text)} != ''", text)


def non_empty(text: str) -> str:
    return f"nullif({text}, '')"


def is_valid_key(*keys: str) -> str:
    """Check that no key column is null or a placeholder. The result is never null."""
    conditions = (
        f"{key} IS NOT NULL AND NOT {is_in(f'string({key})', INVALID_KEY_VALUES)}"
        for key in keys
    )
    return f"({' AND '.join(conditions)})"


def composite_key(separator: str, *parts: str) -> str:
    """Concatenate key parts, formatting integers as plain digits; null if any part is null."""
    return (
        "concat("
        + f", {literal(separator)}, ".join(f"string({part})" for part in parts)
        + ")"
    )


def normalize_nulls(text: str) -> str:
    """Replace the null sentinels found in string-only snapshots with null."""
    return when(f"NOT {is_in(text, NULL_SENTINELS)}", text)


def clean_name(text: str) -> str:
    """Remove carriage returns and truncate to the target's length limit; null if empty."""
    return non_empty(rf"left(replace({text}, '\r', ''), {MAX_NAME_LENGTH})")


def clean_code(text: str, max_length: int) -> str:
    """Truncate a code to the target's limit. Whitespace is kept since codes must match exactly."""
    return f"left({non_blank(text)}, {max_length})"


def contains_ignore_case(text: str, substring: str) -> str:
    """Check for a case-insensitive substring match; false for null."""
    return f"coalesce(contains(lower({text}), {literal(substring.lower())}), false)"


def loose_flag(text: str, true_values: Sequence[str] = ("true", "1", "yes")) -> str:
    """Return true if the lowercased string is in ``true_values``, otherwise false."""
    return is_in_null_safe(f"lower({text})", true_values)


def strict_flag(text: str) -> str:
    """Parse ``true`` or ``false`` case-insensitively; null for anything else."""
    return case_by_key(f"lower({text})", {"true": "true", "false": "false"})


def in_warehouses(code: str, warehouses: Sequence[str]) -> str:
    """Check whether the code exactly matches a listed warehouse; an empty list allows all."""
    return is_in(code, warehouses) if warehouses else "true"
