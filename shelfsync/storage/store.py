"""Storage layout for a deployment: per-run outputs and tables shared across runs."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfsync.functions.sql import quoted
from shelfsync.settings import TRIAL_SETTINGS, Settings
from shelfsync.storage.folders import FileSystemClient, new_shared_temp_path
from shelfsync.storage.keyed_table import KeyedTable

# Fixed run ID for streaming jobs, which must find the same checkpoint on every restart.
CONTINUOUS = "continuous"

# Stored with each output, since an empty partitioned output has no files to infer a schema from.
_SCHEMA_FILE = "_schema.json"


class Store:
    """Storage access for a single job run.

    ``runs/<run id>/<job>/`` holds the run's outputs and ``tables/`` holds state shared by all
    runs. If no root is given, the store uses a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        job: str = "job",
        run_id: str = CONTINUOUS,
    ):
        self.spark = spark
        self.root = (root or new_shared_temp_path(spark)).rstrip("/")
        self.folders = FileSystemClient(spark, self.root)
        self.run_label = f"{job}-{run_id}"
        self._run_folder = f"{self.root}/runs/{run_id}/{job}"
        self._is_continuous = run_id == CONTINUOUS
        self._tables: dict[str, KeyedTable] = {}

    def path(self, name: str) -> str:
        """Return the path of the named output for this run."""
        return f"{self._run_folder}/{name}"

    def publish(
        self,
        name: str,
        source: DataFrame | Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a run output unless it already exists, then read it back.

        This makes every job restartable and truncates lineage in a way that survives executor
        loss. ``source`` may be a callable, which is not invoked if the output already exists.
        """
        path = self.path(name)
        if self.folders.exists(path):
            schema = StructType.fromJson(
                json.loads(self.folders.read_text(f"{path}/{_SCHEMA_FILE}"))
            )
            return self._read(path, schema)
        df = source if isinstance(source, DataFrame) else source()

        def write(temp_path: str) -> None:
            df.write.parquet(temp_path, partitionBy=list(partition_by) or None)
            self.folders.write_text(f"{temp_path}/{_SCHEMA_FILE}", df.schema.json())

        self.folders.write_once(path, write)
        return self._read(path, df.schema)

    def pin(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Compute and persist a small JSON value once, so a restart of this run reuses it."""
        path = self.path(f"{name}.json")
        if self.folders.exists(path):
            return json.loads(self.folders.read_text(path))
        text = json.dumps(compute_value())
        self.folders.write_once(
            path, lambda temp_path: self.folders.write_text(temp_path, text)
        )
        return json.loads(text)

    def mark(self, topic: str) -> int | list | None:
        """Return the latest progress marker (e.g. a log offset) set by another run, or None."""
        entries = (
            name.split("_", 2)
            for name in self.folders.names(f"{self.root}/marks/{topic}")
        )
        values = [value for _, value, label in entries if label != self.run_label]
        return json.loads(values[-1]) if values else None

    def set_mark(self, topic: str, value: int | list | None) -> None:
        """Record a progress marker for later runs. Recording the same marker again is a no-op."""
        marker_dir = f"{self.root}/marks/{topic}"
        entry = f"{json.dumps(value)}_{self.run_label}"
        existing_entries = [
            name.partition("_")[2] for name in self.folders.names(marker_dir)
        ]
        if entry not in existing_entries:
            self.folders.create(f"{marker_dir}/{len(existing_entries):09d}_{entry}")

    def advance_mark(self, topic: str, value: int | None) -> None:
        """Record a progress marker if it is ahead of the latest one set by another run."""
        previous = self.mark(topic)
        if value is not None and (previous is None or value > previous):
            self.set_mark(topic, value)

    def _read(self, path: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(path)
        # Spark puts partition columns last, so restore the original column order.
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quoted, schema.names))
        )

    def table(
        self,
        name: str,
        key_columns: Sequence[str],
        seed: DataFrame | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> KeyedTable:
        """Open a table shared by all runs; see ``KeyedTable``."""
        path = f"{self.root}/tables/{name}"
        table = KeyedTable(
            self.spark,
            self.folders,
            path,
            key_columns,
            seed,
            combine,
            self._is_continuous,
        )
        self._tables[name] = table
        return table

    def compact(self) -> None:
        """Compact the tables opened through this store that have accumulated enough patches."""
        for table in self._tables.values():
            table.compact()


def open_store(
    spark: SparkSession,
    root: str | None,
    job: str,
    settings: Settings,
    continuous: bool = False,
) -> Store:
    """Open the store for a job run. A persistent store requires explicit settings."""
    if root and settings is TRIAL_SETTINGS:
        raise ValueError(
            "Pass settings with a store: they name the run and the account."
        )
    return Store(spark, root, job, CONTINUOUS if continuous else settings.run_id)
