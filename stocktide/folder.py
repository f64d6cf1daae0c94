"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob pattern."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def subfolder_names(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        return [
            entry.getPath().getName()
            for entry in self._entries("*")
            if entry.isDirectory()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        entries = self._entries(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def has(self, name: str) -> bool:
        """Check whether an entry exists without listing the directory."""
        return self._files.exists(self._path_type(self._root, name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path_type(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path_type(self._root, f".draft-{uuid4().hex}")
        target = self._path_type(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"another writer has created {target.toString()}")

    def _entries(self, pattern: str) -> Sequence[Any]:
        return self._files.globStatus(self._path_type(self._root, pattern)) or []


class ScratchDirectory(Folder):
    """A randomly named temporary directory under ``parent``, deleted on exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
