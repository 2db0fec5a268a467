"""Directory utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession

NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
"""File stream source options. By default, Spark skips new files whose modification time is over a week old."""


class Folder:
    """A directory on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def full_path(self) -> str:
        """The fully qualified path, which resolves to the same location in a catalog or on another machine."""
        return self._fs.makeQualified(self._to_path(self.path)).toString()

    @property
    def uri(self) -> str:
        """The `full_path` as a percent-encoded URI."""
        return self._fs.makeQualified(self._to_path(self.path)).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        path = self._to_path(self.path)
        return self._fs.exists(path) and self._fs.getFileStatus(path).isDirectory()

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._to_path(self.path))
        )

    def matching(self, pattern: str) -> set[str]:
        """Return the relative paths that match a glob pattern, such as `day=*/part-*`."""
        depth = pattern.count("/") + 1
        matched_paths = (
            status.getPath().toString()
            for status in self._fs.globStatus(self._entry(pattern)) or ()
        )
        return {"/".join(path.split("/")[-depth:]) for path in matched_paths}

    def move(self, names: Collection[str], target: str) -> None:
        """Move entries to another directory on the same file system. The destination paths must not already exist."""
        for name in sorted(names):
            dest_path = self._to_path(f"{target}/{name}")
            self._fs.mkdirs(dest_path.getParent())
            if self._fs.exists(dest_path) or not self._fs.rename(
                self._entry(name), dest_path
            ):
                raise OSError(f"Cannot move {self.path}/{name} to {target}")

    def _entry(self, name: str):
        return self._to_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named subdirectory of `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._made = self._to_path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def discard(self, name: str) -> None:
        """Recursively delete one entry from the temporary directory."""
        self._fs.delete(self._entry(name), True)

    def remove(self) -> None:
        """Delete the temporary directory and its contents."""
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)
