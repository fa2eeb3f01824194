"""Schemas and readers for input tables, each stored as a ``<table>.parquet`` file or directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfsync.functions.sql import BOOLEAN, INTEGER, MONEY, NUMBER, TEXT, TIMESTAMP
from shelfsync.operators.frames import empty_frame
from shelfsync.sources.streams import STREAMS
from shelfsync.storage.folders import FileSystemClient

SNAPSHOT_IDS = (
    "target_id",
    "product_id",
    "supplier_id",
    "buy_order_id",
    "buy_order_line_id",
)

# Snapshot columns stored as strings, mapped to their logical types.
SNAPSHOT_VALUES = {
    "name": TEXT,
    "ean_code": TEXT,
    "article_code": TEXT,
    "sku_code": TEXT,
    "status": TEXT,
    "unlimited_stock": BOOLEAN,
    "price": MONEY,
    "stock_level": INTEGER,
    "delivery_time": INTEGER,
    "total_value": MONEY,
    "quantity": INTEGER,
    "subtotal_value": MONEY,
    "placed": TIMESTAMP,
    "completed": TIMESTAMP,
    "occurred": TIMESTAMP,
    "updated_at": TIMESTAMP,
}

COLUMNS: dict[str, Mapping[str, str]] = {
    **{stream.name: stream.staged_columns for stream in STREAMS},
    "entity_snapshots": {
        "entity": TEXT,
        "remote_id": TEXT,
        **dict.fromkeys(SNAPSHOT_IDS, INTEGER),
        **dict.fromkeys(SNAPSHOT_VALUES, TEXT),
    },
    "product_parts": {
        "composed_product": TEXT,
        "part_product": TEXT,
        "quantity": NUMBER,
    },
    "stream_bookmarks": {
        "stream_name": TEXT,
        "replication_key": TEXT,
        "replication_key_value": TEXT,
    },
    "commerce_responses": {
        "response_seq": INTEGER,
        "extract_id": INTEGER,
        "stream_name": TEXT,
        "call_kind": TEXT,
        "record_key": TEXT,
        "report_day": "date",
        "page_no": "int",
        "fetched_at": TIMESTAMP,
        "http_status": "int",
        "body": TEXT,
    },
    "platform_responses": {
        "response_seq": INTEGER,
        "extract_id": INTEGER,
        "stream_name": TEXT,
        "tenant_id": TEXT,
        "flow_id": TEXT,
        "fetched_at": TIMESTAMP,
        "http_status": "int",
        "body": TEXT,
    },
    "target_replies": {
        "reply_seq": INTEGER,
        "entity": TEXT,
        "remote_id": TEXT,
        "http_method": TEXT,
        "replied_at": TIMESTAMP,
        "http_status": "int",
        "body": TEXT,
    },
}
COLUMNS["run_replies"] = {
    "reply_seq": INTEGER,
    "run_id": INTEGER,
    **COLUMNS["target_replies"],
}


def schema_of(table: str) -> str:
    return ", ".join(
        f"`{name}` {sql_type}" for name, sql_type in COLUMNS[table].items()
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schema_of(table)).parquet(f"{data_dir}/{table}.parquet")


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    return FileSystemClient(spark, data_dir).exists(f"{data_dir}/{table}.parquet")


def read_optional(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing. ``data_dir`` must exist."""
    if has_table(spark, data_dir, table):
        return read_table(spark, data_dir, table)
    if not FileSystemClient(spark, data_dir).exists(data_dir):
        raise FileNotFoundError(f"There is no folder {data_dir}.")
    return empty_frame(spark, COLUMNS[table])


def watch_table(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's Parquet files as they arrive in a landing directory or its subdirectories.

    ``files_per_batch`` prevents a backlog from being processed as a single micro-batch. The sync
    streams support extractions split across batches, but must then replay any repeated keys.
    """
    reader = spark.readStream.schema(schema_of(table)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
