"""Backfill a streaming job from a stored table."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from shelfsync.sources.tables import read_table, watch_table
from shelfsync.streaming.base import StreamJob


def replay(
    job: StreamJob, data_dir: str, table: str, by: str, instalments: int = 2
) -> DataFrame:
    """Stream a table's unprocessed rows through the job and return the job's result table.

    Rows are copied unchanged to the landing directory in chunks of ascending ``by``, with equal
    values in the same chunk. The stream stops after each chunk and restarts from its checkpoint,
    as it would under a scheduler. Each chunk's directory name includes its bounds, so a later
    replay can resume from the high-water mark, even if the table has grown. Late-arriving rows at
    or below that mark are ingested first.
    """
    store = job.store
    rows = read_table(store.spark, data_dir, table).filter(job.wanted)
    landing_dir = store.path("landing")

    def ingest_chunk(chunk: DataFrame, lower: int, upper: int) -> None:
        index = len(store.folders.names(landing_dir))
        store.folders.write_once(
            f"{landing_dir}/{index:09d}_{lower}_{upper}", chunk.write.parquet
        )
        process_available()

    def process_available() -> None:
        job.start(watch_table(store.spark, landing_dir, table)).awaitTermination()

    if existing_chunks := store.folders.names(landing_dir):
        process_available()
        high_water_mark = max(int(name.rpartition("_")[2]) for name in existing_chunks)
        # The first column of every table is its sequence number.
        seq_column = rows.columns[0]
        ingested = store.spark.read.schema(rows.schema).parquet(
            landing_dir, recursiveFileLookup=True
        )
        late_rows = rows.filter(f"{by} <= {high_water_mark}").join(
            ingested.select(seq_column), seq_column, "left_anti"
        )
        if bounds := _get_min_max(late_rows, by):
            ingest_chunk(late_rows, *bounds)
        rows = rows.filter(f"{by} > {high_water_mark}")
    if bounds := _get_min_max(rows, by):
        min_value = bounds[0]
        range_size = bounds[1] + 1 - bounds[0]
        split_points = {
            min_value + range_size * i // instalments for i in range(instalments + 1)
        }
        for start, end in pairwise(sorted(split_points)):
            ingest_chunk(
                rows.filter(f"{by} BETWEEN {start} AND {end - 1}"), start, end - 1
            )
    elif not existing_chunks:
        ingest_chunk(rows, -(2**63), -(2**63))
    store.compact()
    return job.table()


def _get_min_max(rows: DataFrame, by: str) -> tuple[int, int] | None:
    min_value, max_value = rows.selectExpr(f"min({by})", f"max({by})").first()
    return None if min_value is None else (min_value, max_value)
