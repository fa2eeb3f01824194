"""Helpers for building DataFrames from named SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.functions.sql import literal, null, quoted


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def project(rows: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Select the ``kept`` expressions, then the ``computed`` ones aliased to their keywords."""
    return rows.selectExpr(*kept, *_alias_expressions(computed))


def with_columns(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in computed.items()}
    )


def summarize(rows: DataFrame, /, *keys: str, **aggregates: str) -> DataFrame:
    """Group by the key columns and compute the named aggregates."""
    return rows.groupBy(*keys).agg(*map(F.expr, _alias_expressions(aggregates)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so it can eliminate joins."""
    return project(
        spark.range(0).limit(0),
        **{name: null(sql_type) for name, sql_type in schema.items()},
    )


def literal_frame(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of literals, such as names a report must list even without data."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS listing({', '.join(columns)})")


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a table that has fewer splits than cores, to parallelize expensive work on it."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_cores) if _count_full_splits(rows) < num_cores else rows


def coalesce_to_splits(rows: DataFrame) -> DataFrame:
    """Coalesce a small table to one partition per split of data instead of one per file.

    Use this to undo ``repartition_if_small`` once the expensive result is written. Otherwise every
    downstream step would run a task, and write a nearly empty file, for each core.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = _count_full_splits(rows) + 1
    return rows.coalesce(num_splits) if num_splits < num_cores else rows


def size_in_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which for a plain scan is the total size of its files."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _count_full_splits(rows: DataFrame) -> int:
    """Estimate how many of Spark's minimum-size file splits the data would fill."""
    min_split_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    )
    return size_in_bytes(rows) // max(min_split_bytes, 1)
