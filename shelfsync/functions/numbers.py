"""Expressions for amounts, counts and lead times. Arithmetic is decimal and rounds half to even."""

from __future__ import annotations

from shelfsync.functions.sql import INTEGER, MONEY, NUMBER, NUMBER_SUM, let, when

# The maximum amount or count that the target accepts.
TARGET_LIMIT = "9999999.99"

# Wide enough to hold the exact product of two numbers and to preserve scale when adding products.
_PRODUCT_TYPE = "decimal(37,12)"


def number(text: str) -> str:
    """Parse plain decimal notation; commas, exponents and surrounding whitespace yield null."""
    return when(rf"{text} RLIKE r'^-?\d+(\.\d+)?\z'", f"try_cast({text} AS {NUMBER})")


def integer(text: str) -> str:
    """Parse an integer: ``12.0`` yields 12 and ``2.5`` yields null."""
    integer_part = f"substring_index({text}, '.', 1)"
    return when(
        rf"{text} RLIKE r'^-?\d+(\.0+)?\z'", f"try_cast({integer_part} AS {INTEGER})"
    )


def or_zero(value: str) -> str:
    return f"coalesce({value}, 0)"


def truncate(value: str) -> str:
    """Truncate toward zero to an integer."""
    return f"CAST({value} AS {INTEGER})"


def round_to_cents(value: str, sql_type: str = MONEY) -> str:
    """Round to two decimal places; null if the result overflows the type."""
    return f"try_cast(bround({value}, 2) AS {sql_type})"


def within_limit_or_zero(value: str) -> str:
    """Replace nulls and values above the target's limit (data entry errors) with zero."""
    return or_zero(let("given", value, when(f"given <= {TARGET_LIMIT}", "given")))


def parse_amount(text: str) -> str:
    """Parse a monetary amount, rounded to cents; zero if null, invalid or above the target limit."""
    return or_zero(round_to_cents(within_limit_or_zero(number(text))))


def total(value: str) -> str:
    """Sum a numeric column; zero if there are no non-null values."""
    return f"CAST({or_zero(f'sum({value})')} AS {NUMBER_SUM})"


def line_value(line: str) -> str:
    """Multiply a line struct's quantity by its unit price; zero if either is null."""
    return or_zero(f"{line}.quantity * {line}.unit_price")


def lines_total(lines: str, sql_type: str = MONEY) -> str:
    """Sum ``line_value`` over an array, rounding only the final total."""
    merge = f"(running, line) -> try_cast(running + {line_value('line')} AS {_PRODUCT_TYPE})"
    return round_to_cents(
        f"aggregate({lines}, CAST(0 AS {_PRODUCT_TYPE}), {merge})", sql_type
    )


def net_price(gross: str, vat_percent: str) -> str:
    """Return the price excluding VAT, rounded to cents. Null or negative rates count as zero."""
    return round_to_cents(
        f"{or_zero(gross)} * 100 / (100 + greatest({vat_percent}, 0))"
    )


def lead_time_days(*hours: str) -> str:
    """Sum the hours (nulls as zero) and round to whole days; null unless the sum is positive."""
    total_hours = (
        "("
        + " + ".join(f"CAST({or_zero(part)} AS decimal(25,6))" for part in hours)
        + ")"
    )
    return when(f"{total_hours} > 0", f"CAST(bround({total_hours} / 24) AS {INTEGER})")
