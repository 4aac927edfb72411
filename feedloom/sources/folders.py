"""List, read and write folders of raw files on executors.

Spark's ``binaryFile`` source skips hidden and empty files and keeps the whole listing in one process, and Spark's
writers cannot set output file names. Here the listing is a DataFrame, and each task opens the files in its partition.
"""

from __future__ import annotations

import abc
import functools
import hashlib
import itertools
import posixpath
import shutil
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.errors import FeedloomError
from feedloom.operators.columns import schema_with, union_by_name
from feedloom.operators.joins import get_shuffle_partitions, bloom_prefilter
from feedloom.scratch import materialize, materialize_as_table
from feedloom.sources.storage import (
    BLOCK_BYTES,
    Batches,
    ReadRange,
    Storage,
    connect,
    range_reader,
)

_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "mtime": pa.float64(),
        "n_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_ENTRY_SCHEMA = "file_path string, mtime double, n_bytes bigint, is_folder boolean"

# Directory levels to traverse in each listing step. Discovered folders are repartitioned between steps,
# and the sequence repeats until no subfolders remain.
_LISTING_STEPS = (1, 2, 2)
_BATCH_ENTRIES = 10_000
_BATCH_BYTES = 16 << 20


class ReadableFolder(abc.ABC):
    """A collection of files that supports byte-range reads from any executor."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.root = root

    @abc.abstractmethod
    def listing(self) -> DataFrame:
        """List all files recursively, with ``file_path`` (relative to the root), ``mtime`` and ``n_bytes``."""

    @abc.abstractmethod
    def connector(self) -> Callable[[], ReadRange]:
        """Return a factory that tasks call to create a byte-range reader."""

    def with_bodies(self, files: DataFrame) -> DataFrame:
        """Add the contents of each file as a binary ``body`` column. Only the listed files are opened."""
        read = functools.partial(_read_files, self.connector())
        return self._shared_out(files).mapInArrow(
            read, schema_with(files, {"body": "binary"})
        )

    def _shared_out(self, files: DataFrame) -> DataFrame:
        return files.repartition(get_shuffle_partitions(self._spark), "file_path")


class Folder(ReadableFolder):
    """A folder on storage that all executors share."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._storage = Storage(spark, root)
        super().__init__(spark, self._storage.root)

    def listing(self) -> DataFrame:
        if not self._storage.exists("."):
            raise FeedloomError(f"there is no folder {self.root}")
        pending_df = self._spark.sql("SELECT '' AS file_path, true AS is_folder")
        file_dfs = []
        while not file_dfs or not pending_df.isEmpty():
            for levels in _LISTING_STEPS:
                descend = functools.partial(_descend, self.root, levels)
                pending_df = self._shared_out(pending_df).mapInArrow(
                    descend, _ENTRY_SCHEMA
                )
            entries_df = materialize_as_table(pending_df)
            file_dfs.append(entries_df.filter("NOT is_folder").drop("is_folder"))
            pending_df = entries_df.filter("is_folder")
        return union_by_name(file_dfs)

    def connector(self) -> Callable[[], ReadRange]:
        return functools.partial(range_reader, self.root)

    def with_digests(self, files: DataFrame) -> DataFrame:
        """Add the ``sha256`` digest of each file. Supports files of any size."""
        digest = functools.partial(_digest_files, self.root)
        return self._shared_out(files).mapInArrow(
            digest, schema_with(files, {"sha256": "string"})
        )

    def for_copying(self, files: DataFrame) -> DataFrame:
        """Add each file's source URI as ``body``, so :meth:`write` can copy files of any size."""
        return files.withColumn("body", F.concat(F.lit(f"{self.root}/"), "file_path"))

    def write(self, files: DataFrame) -> DataFrame:
        """Eagerly write each row's ``body`` to its ``file_path`` and return the rows without ``body``.

        A binary ``body`` is the file content; a string is the URI of a file to copy. Each file is written
        atomically and overwrites any existing file at that path, so retries are idempotent.
        """
        self._storage.create_root()
        if ("body", "string") in files.dtypes:
            # Repartition: rows holding only a URI look cheap, so Spark would assign them all to one task.
            files = self._shared_out(files)
        return materialize(
            files.mapInArrow(
                functools.partial(_write_files, self.root), files.drop("body").schema
            )
        )


class PackedFolder:
    """A folder stored as a table of ``file_path``, ``mtime`` and ``body``, readable like a :class:`Folder`."""

    def __init__(self, table: DataFrame) -> None:
        self._table = table

    def listing(self) -> DataFrame:
        """List all files. The ``body`` column is included, but is only read if used downstream."""
        return self._table.select(
            "file_path",
            "mtime",
            F.octet_length("body").cast("bigint").alias("n_bytes"),
            "body",
        )

    def with_bodies(self, files: DataFrame) -> DataFrame:
        """Add ``body`` to the listed files if missing. A Bloom filter keeps most other bodies out of the shuffle."""
        if "body" not in files.columns:
            files = materialize_as_table(files.drop("n_bytes"))
            bodies_df = bloom_prefilter(
                self._table.select("file_path", "body"), files, ["file_path"]
            )
            files = files.join(bodies_df, "file_path").withColumn(
                "n_bytes", F.octet_length("body").cast("bigint")
            )
        # Processing bodies is expensive enough to justify a shuffle if the table has too few files to use all cores.
        cores = files.sparkSession.sparkContext.defaultParallelism
        return (
            files.repartition(cores, "file_path")
            if len(self._table.inputFiles()) < cores
            else files
        )

    def with_digests(self, files: DataFrame) -> DataFrame:
        """Add the ``sha256`` digest of each file."""
        return (
            self.with_bodies(files)
            .withColumn("sha256", F.sha2("body", 256))
            .drop("body")
        )

    def for_copying(self, files: DataFrame) -> DataFrame:
        """Add each file's contents as ``body``, so :meth:`Folder.write` can copy it."""
        return self.with_bodies(files)


def _descend(root: str, levels: float, batches: Batches) -> Batches:
    fs, base = connect(root)

    def walk(entry: dict, depth: float) -> Iterator[dict]:
        if not entry["is_folder"] or depth == 0:
            yield entry
            return
        for info in fs.get_file_info(
            pyarrow.fs.FileSelector(posixpath.join(base, entry["file_path"]))
        ):
            child = {
                "file_path": posixpath.join(entry["file_path"], info.base_name),
                "mtime": info.mtime_ns / 10**9 if info.is_file else None,
                "n_bytes": info.size,
                "is_folder": info.type == pyarrow.fs.FileType.Directory,
            }
            if info.is_file or child["is_folder"]:
                yield from walk(child, depth - 1)

    entry_iter = (
        child
        for batch in batches
        for entry in batch.to_pylist()
        for child in walk(entry, levels)
    )
    while entries := list(itertools.islice(entry_iter, _BATCH_ENTRIES)):
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_ARROW_SCHEMA)


def _read_files(connect_to_files: Callable[[], ReadRange], batches: Batches) -> Batches:
    read = connect_to_files()
    for batch in batches:
        bodies, buffered_bytes = [], 0
        for n_read, file in enumerate(
            batch.select(["file_path", "n_bytes"]).to_pylist(), start=1
        ):
            bodies.append(read(file["file_path"], 0, file["n_bytes"]))
            buffered_bytes += len(bodies[-1])
            if buffered_bytes >= _BATCH_BYTES or n_read == batch.num_rows:
                yield batch[n_read - len(bodies) : n_read].append_column(
                    "body", pa.array(bodies, pa.binary())
                )
                bodies, buffered_bytes = [], 0


def _digest_files(root: str, batches: Batches) -> Batches:
    fs, base = connect(root)
    for batch in batches:
        digests = []
        for path in batch["file_path"].to_pylist():
            with fs.open_input_file(f"{base}/{path}") as stream:
                digests.append(hashlib.file_digest(stream, "sha256").hexdigest())
        yield batch.append_column("sha256", pa.array(digests, pa.string()))


def _write_files(root: str, batches: Batches) -> Batches:
    fs, base = connect(root)
    for batch in batches:
        for path, body in zip(batch["file_path"].to_pylist(), batch["body"]):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"{path!r} is not a plain path below the root")
            # Put temporary files in the root, so one left by a killed task is not mistaken for a feed's file.
            _write_atomically(
                fs,
                body,
                draft=f"{base}/.{uuid.uuid4().hex}.draft",
                target=f"{base}/{path}",
            )
        yield batch.drop_columns("body")


def _write_atomically(
    fs: pyarrow.fs.FileSystem, body: pa.Scalar, draft: str, target: str
) -> None:
    stream = fs.open_output_stream(draft, compression=None)
    try:
        with stream:
            _copy_to_stream(body, stream)
        fs.create_dir(posixpath.dirname(target))
        fs.move(draft, target)
    except OSError:
        fs.delete_file(draft)
        raise


def _copy_to_stream(body: pa.Scalar, stream: pa.NativeFile) -> None:
    if isinstance(content := body.as_py(), bytes):
        stream.write(content)
        return
    fs, path = connect(content)
    with fs.open_input_file(path) as source:
        shutil.copyfileobj(source, stream, BLOCK_BYTES)
