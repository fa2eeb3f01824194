"""CSV I/O that preserves quotes, backslashes, line breaks and surrounding whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync.operators.columns import flatten

# RFC 4180 quoting. Without an explicit lineSep, Spark would rewrite line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, serializing nested values as JSON."""
    flatten(rows).write.options(**_CSV_OPTIONS, quoteAll=True).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings to preserve leading zeros. Empty strings become null.

    Values may span lines, so files are not splittable; large tables need multiple files.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    df = reader.csv(path)
    uses_crlf = any(name.endswith("\r") for name in df.columns)
    return reader.option("lineSep", "\r\n").csv(path) if uses_crlf else df
