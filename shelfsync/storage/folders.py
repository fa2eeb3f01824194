"""File and directory operations on any file system that Spark is configured for."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemClient:
    """A minimal wrapper around the Hadoop ``FileSystem`` that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_text = getattr(
            spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted, non-hidden entries, or an empty list if it is missing."""
        if not self.exists(directory):
            return []
        paths = self._paths_of(self._files.listStatus(self._path(directory)))
        if not len(paths):
            return []
        # Fetch one "{path,path}" string to avoid a Py4J call per entry, as every run adds an entry.
        parent = paths[0].toString().rpartition("/")[0]
        names = f",{self._as_text(paths)[1:-1]}".split(f",{parent}/")
        return sorted(name for name in names[1:] if not name.startswith((".", "_")))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path."""
        return self._files.makeQualified(self._path(path)).toString()

    def create(self, directory: str) -> None:
        self._files.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._files.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def write_once(self, path: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a hidden temporary path, then atomically rename it to ``path``.

        An existing path is therefore always complete and is left unchanged.
        """
        if self.exists(path):
            return
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        try:
            write_fn(temp_path)
            if self.exists(path) or not self._files.rename(
                self._path(temp_path), self._path(path)
            ):
                raise OSError(
                    f"Could not publish {path}; is another run writing to it?"
                )
        except Exception:
            self._files.delete(self._path(temp_path), True)
            raise


def new_shared_temp_path(spark: SparkSession) -> str:
    """A new path that all executors can reach, under ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a shared folder, or name a store."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfsync-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/shelfsync-{uuid4().hex}"
