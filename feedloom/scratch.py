"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from feedloom.errors import FeedloomError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]

# Stack of open scopes, innermost last. Each entry lists the folders allocated while that scope was innermost.
_scopes: list[list[str]] = []


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder below ``spark.checkpoint.dir``.

    Where the setting is absent, a session on a single machine gets a temporary folder. On a cluster
    the other machines could not see such a folder, so the setting is required there.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None or urlsplit(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise FeedloomError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedloom-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Allocate a unique folder path in shared storage and register it with the current scope, if any."""
    folder = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    if _scopes:
        _scopes[-1].append(folder)
    return folder


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders that this process allocated inside the block.

    Results must be written or collected inside the block. The scope is process-wide, so it also covers
    concurrent jobs on other threads, such as streaming micro-batches.
    """
    _scopes.append([])
    try:
        yield
    finally:
        _remove(spark, _scopes.pop())


@contextlib.contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`materialize_as_table`, and delete only the tables it wrote on exit."""
    folders = []

    def materialize_temp_table(df: DataFrame) -> DataFrame:
        folders.append(new_folder(spark, "table"))
        df.write.parquet(folders[-1], compression="zstd")
        return spark.read.schema(df.schema).parquet(folders[-1])

    try:
        yield materialize_temp_table
    finally:
        _remove(spark, folders)


@contextlib.contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each query instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and return the checkpointed DataFrame."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    Writing is slower than with :func:`materialize`, but readers get column pruning, and the optimizer sees
    the actual size instead of an estimate whose error would compound across loop iterations.
    """
    spark = df.sparkSession
    folder = new_folder(spark, "table")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _remove(spark: SparkSession, folders: list[str]) -> None:
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, folders):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
