"""Access shared storage through the Hadoop FileSystem API on the driver and through PyArrow on executors."""

from __future__ import annotations

import errno
import os
import re
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]

# Reads the byte range [begin, end) of a file.
ReadRange = Callable[[str, int, int], bytes]

# Files are streamed in blocks of this size.
BLOCK_BYTES = 1 << 20

_NO_HARD_LINKS = (errno.EPERM, errno.ENOTSUP, errno.ENOSYS)


def connect(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path, for use inside a task."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe=":/@")
    )


def range_reader(root: str) -> ReadRange:
    """Create a byte-range reader for files under ``root``, for use inside a task."""
    fs, base = connect(root)

    def read(path: str, begin: int, end: int) -> bytes:
        with fs.open_input_file(f"{base}/{path}") as file:
            return file.read_at(end - begin, begin)

    return read


class Storage:
    """A folder accessed through Spark's Hadoop FileSystem client. Paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_class(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.root: str = self._fs.makeQualified(self._path_class(root)).toString()

    def names(self, folder: str = ".") -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        path = self._path(folder)
        entries = self._fs.listStatus(path) if self._fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def file_size(self, name: str) -> int | None:
        """Return the file size in bytes, or ``None`` if the path is a folder or does not exist."""
        return (
            self._fs.getFileStatus(self._path(name)).getLen()
            if self._fs.isFile(self._path(name))
            else None
        )

    def create_root(self) -> None:
        self._fs.mkdirs(self._path("."))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return ``False`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            return (
                self._claim(temp_path, self._path(name))
                and self.read_text(name) == text
            )
        finally:
            self._fs.delete(temp_path, False)

    def move(self, name: str, new_name: str) -> None:
        """Move a folder. The destination must not already exist."""
        self._fs.mkdirs(self._path(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._path(name), self._path(new_name)
        ):
            raise OSError(f"cannot move {self.root}/{name} to {new_name}")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._path(name), epoch_millis, -1)

    def _claim(self, temp_path, path) -> bool:
        """Commit a file if absent. Prefer a hard link on local mounts, where rename overwrites (unlike on HDFS)."""
        if self.root.startswith("file:"):
            try:
                os.link(temp_path.toUri().getPath(), path.toUri().getPath())
                return True
            except OSError as error:
                if error.errno not in (errno.EEXIST, *_NO_HARD_LINKS):
                    raise
        return not self._fs.exists(path) and self._fs.rename(temp_path, path)

    def _path(self, name: str):
        return self._path_class(f"{self.root}/{name}")
