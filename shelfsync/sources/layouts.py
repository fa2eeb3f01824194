"""Read Parquet files with differing schemas. By default, Spark uses an arbitrary file's schema."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from shelfsync.operators.frames import project, summarize
from shelfsync.sources.arrivals import list_files

# A Parquet file ends with the footer, its 4-byte little-endian length and 4 magic bytes.
_FOOTER_LENGTH_BYTES = ", ".join(
    f"substring(content, {offset}, 1)" for offset in (-5, -6, -7, -8)
)
_FOOTER_EXPR = (
    f"substring(content, -8 - int(conv(hex(concat({_FOOTER_LENGTH_BYTES})), 16, 10)))"
)


def read_grouped_by_schema(spark: SparkSession, path: str) -> list[DataFrame]:
    """Return one DataFrame for each group of files that share a schema.

    Executors read the footers with PyArrow. If only Spark can access the file system, Spark reads
    the files and slices out the footers instead. Only the grouped paths are collected to the
    driver, which has already listed them.
    """
    files_df = list_files(spark, path)
    if (file_count := len(files_df.inputFiles())) < 2:
        return [spark.read.parquet(path)] if file_count else []
    paths_by_schema = _grouped(project(files_df, "path", tail="binary(NULL)"))
    if None in paths_by_schema:
        paths_by_schema = _grouped(project(files_df, "path", tail=_FOOTER_EXPR))
    if len(paths_by_schema) == 1:
        return [spark.read.parquet(path)]
    return [
        spark.read.option("basePath", path).parquet(*paths)
        for paths in paths_by_schema.values()
    ]


def _grouped(files_df: DataFrame) -> dict[str | None, list[str]]:
    """Group paths by schema. Files that have no ``tail`` and cannot be opened are keyed by None."""

    # Nested functions are serialized by value, so executors do not need this package installed.
    def read_schema(path: str, footer_bytes: bytes | None) -> str | None:
        if footer_bytes is not None:
            metadata = pq.read_metadata(pa.BufferReader(footer_bytes))
        else:
            try:
                filesystem, file_path = fs.FileSystem.from_uri(path)
                metadata = pq.read_metadata(file_path, filesystem=filesystem)
            except (OSError, pa.ArrowException):
                return None
        # Drop the first line, which contains the object's memory address.
        return str(metadata.schema).partition("\n")[2]

    def read_batch_schemas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = map(
                read_schema, batch["path"].to_pylist(), batch["tail"].to_pylist()
            )
            yield pa.record_batch(
                {"path": batch["path"], "layout": pa.array(schemas, pa.string())}
            )

    schemas_df = files_df.mapInArrow(read_batch_schemas, "path string, layout string")
    return dict(
        summarize(
            schemas_df, "layout", paths="sort_array(collect_list(path))"
        ).collect()
    )
