"""Parquet directories in Spark's bucketed layout: one sorted file per hash bucket of a key.

Spark stores bucketing metadata only in its catalog, so a directory is temporarily registered as an
external table while it is written or opened. Dropping the table does not delete its files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.functions.sql import is_in, literal

# Spark's default limit is 100,000 buckets.
_MAX_BUCKETS = 2**16
_FILE_BUCKET_ID_EXPR = r"int(regexp_extract(_metadata.file_name, r'_(\d+)\.', 1))"


def get_max_partition_bytes(spark: SparkSession) -> int:
    """How much of a file one task reads: ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def compute_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return a power-of-two bucket count that fits each bucket in one split, up to the limit."""
    return (
        min(
            1 << ((size_bytes - 1) // get_max_partition_bytes(spark)).bit_length(),
            _MAX_BUCKETS,
        )
        if size_bytes
        else 1
    )


def write_bucketed(
    df: DataFrame, uri: str, key_columns: Sequence[str], num_buckets: int
) -> None:
    with _temp_catalog_table(df.sparkSession) as table_name:
        writer = (
            df.repartition(num_buckets, *key_columns)
            .write.bucketBy(num_buckets, *key_columns)
            .sortBy(*key_columns)
        )
        writer.saveAsTable(table_name, format="parquet", path=uri)


def read_bucketed(
    spark: SparkSession, uri: str, key_columns: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read a directory as a bucketed table, so that joins on the key do not shuffle it."""
    schema_ddl = spark.read.parquet(uri).schema.toDDL()
    key_sql = ", ".join(key_columns)
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet CLUSTERED BY ({key_sql}) SORTED BY ({key_sql})"
            f" INTO {num_buckets} BUCKETS LOCATION {literal(uri)}"
        )
        return spark.table(table_name)


def prune_buckets(
    bucketed_df: DataFrame, keys_df: DataFrame, num_buckets: int
) -> DataFrame:
    """Skip bucket files that no key hashes to, and Parquet pages outside the key range.

    Only the bucket IDs and the min and max of the leading key column are collected to the driver.
    """
    leading_key = keys_df.columns[0]
    bucket_expr = f"pmod(hash({', '.join(keys_df.columns)}), {num_buckets})"
    bucket_ids, *bounds = keys_df.selectExpr(
        f"collect_set({bucket_expr})", f"min({leading_key})", f"max({leading_key})"
    ).first()
    return bucketed_df.filter(is_in(_FILE_BUCKET_ID_EXPR, bucket_ids or [-1])).filter(
        F.col(leading_key).between(*bounds)
    )


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"shelfsync_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
