"""File system operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they work wherever Spark can read and write.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system available to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._fs = self._child("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}")

    @property
    def address(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._child("")).toString()

    @property
    def mounted_path(self) -> str | None:
        """The absolute local path, or None if the folder is only accessible through Hadoop."""
        uri = self._fs.makeQualified(self._child("")).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self, name: str = "") -> bool:
        """Return whether the entry ``name`` exists, or the folder itself if no name is given."""
        return self._fs.exists(self._child(name))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._child(""))

    def touch(self, name: str) -> None:
        """Create an empty file if it does not already exist."""
        self._fs.createNewFile(self._child(name))

    def glob(self, pattern: str) -> list[list[str]]:
        """Return the sorted relative paths matching ``pattern``, each split into components."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        paths = (status.getPath().toString() for status in statuses)
        return sorted(path.split("/")[-1 - pattern.count("/") :] for path in paths)

    @contextmanager
    def new_child(self, prefix: str, keep: bool) -> Iterator[Folder]:
        """Yield a new subfolder, deleted on exit unless the block succeeds and ``keep`` is set."""
        child = Folder(self._spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")
        child.create()
        should_keep = False
        try:
            yield child
            should_keep = keep
        finally:
            if not should_keep:
                self._fs.delete(child._child(""), True)
