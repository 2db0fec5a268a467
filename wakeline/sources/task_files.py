"""Executor-side I/O on shared storage, for files that Spark's built-in sources would load fully into memory.

Supports mounted filesystems, HDFS and any object store that Arrow supports.
"""

import posixpath
import re
import shutil
from functools import cached_property
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType

CHUNK_BYTES = 1 << 20


class ExecutorFolder:
    """A serialisable directory handle for use in tasks, built from a `Folder.uri`. File names are relative to it."""

    def __init__(self, uri: str):
        self.uri = uri.rstrip("/")

    def uri_of(self, name: str) -> str:
        """Return a file's full URI, for use with `open_file`."""
        return f"{self.uri}/{quote(name, safe='/=')}"

    def holds(self, name: str) -> bool:
        """Return whether the file exists."""
        return self._files.get_file_info(self._path(name)).type != FileType.NotFound

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self._files.open_input_file(self._path(name))

    def stream(self, name: str) -> pa.NativeFile:
        """Open a file for sequential reading."""
        return self._files.open_input_stream(
            self._path(name), compression=None, buffer_size=CHUNK_BYTES
        )

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing. A task may run more than once, so `name` should be unique per attempt."""
        self._files.create_dir(posixpath.dirname(self._path(name)))
        return self._files.open_output_stream(
            self._path(name), compression=None, buffer_size=CHUNK_BYTES
        )

    def save(self, name: str, content: BinaryIO) -> None:
        """Copy a stream of any length to a new file in chunks; see `create`."""
        with self.create(name) as file:
            shutil.copyfileobj(content, file, CHUNK_BYTES)

    def publish(self, temp_name: str, name: str) -> None:
        """Commit a completed file with a single rename, unless a previous task attempt already did."""
        if self.holds(temp_name) or not self.holds(name):
            self._files.create_dir(posixpath.dirname(self._path(name)))
            self._files.move(self._path(temp_name), self._path(name))

    @cached_property
    def _located(self) -> tuple[FileSystem, str]:
        return _resolve_filesystem(self.uri)

    @property
    def _files(self) -> FileSystem:
        return self._located[0]

    def _path(self, name: str) -> str:
        return f"{self._located[1]}/{name}"


def open_file(uri: str) -> pa.NativeFile:
    """Open the file at `uri` for random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
