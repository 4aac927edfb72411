"""Parquet tables with atomic multi-table commits.

Overwriting a folder deletes the old rows before the new ones exist. Instead, every write goes to a new
folder, ``<root>/<table>/load=<id>``, and a versioned manifest under ``<root>/_releases`` lists the folders
that make up each table. Writing the manifest commits the changes; a run that stops earlier leaves all
tables unchanged. Nothing is ever deleted, so readers of an older release can finish.
"""

from __future__ import annotations

import contextlib
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from feedloom.errors import LayoutError, PublishConflictError
from feedloom.operators.columns import project_columns
from feedloom.scratch import new_folder
from feedloom.sources.storage import Storage

Partition = Sequence[object]


class Warehouse:
    """A single-writer collection of tables under ``root``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self._storage = Storage(spark, root or new_folder(spark, "warehouse"))
        self.root = self._storage.root
        self._number = 0

    def current(self) -> Release:
        """Return the latest release, a consistent snapshot of all tables."""
        self._find_latest()
        manifest = (
            json.loads(self._storage.read_text(_release_file(self._number)))
            if self._number
            else {}
        )
        return Release(
            self.spark,
            self._storage,
            manifest.get("tables", {}),
            manifest.get("marks", {}),
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table."""
        return self.current().read(name)

    @contextlib.contextmanager
    def release(self) -> Iterator[Release]:
        """Stage changes to any number of tables and commit them if the block exits without an error."""
        release = self.current()
        version = self._number + 1
        yield release
        manifest = json.dumps({"tables": release.tables, "marks": release.marks})
        if not self._storage.create_text(_release_file(version), manifest):
            raise PublishConflictError(
                f"release {version} of {self.root} was published by another writer"
            )

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table in a new release and return the stored rows."""
        with self.release() as release:
            return release.replace(name, df, partition_by)

    def compact(self, name: str) -> None:
        """Compact a table fragmented by appends into a single load of well-sized files."""
        with self.release() as release:
            release.replace(
                name,
                release.read(name).hint("rebalance"),
                release.tables[name]["partition_by"],
            )

    def plain_folder(self, name: str) -> str:
        """Return an unpartitioned Parquet folder with exactly the table's rows, rewriting the table if needed."""
        table = self.current().tables[name]
        if len(table["loads"]) != 1 or table["partition_by"]:
            self.publish(name, self.read(name).hint("rebalance"))
        return f"{self.root}/{self.current().tables[name]['loads'][0]['folder']}"

    def unused_folders(self) -> list[str]:
        """List load folders orphaned by overwrites or aborted runs. They may be deleted while no job is running."""
        in_use = {
            load["folder"]
            for table in self.current().tables.values()
            for load in table["loads"]
        }
        folders = (
            f"{name}/{entry}"
            for name in self._storage.names()
            for entry in self._storage.names(name)
        )
        return [
            f"{self.root}/{folder}"
            for folder in folders
            if "/load=" in folder and folder not in in_use
        ]

    def _find_latest(self) -> None:
        """Find the latest release by exponential search. Versions are consecutive, so no listing is needed."""
        step = 1
        while step:
            if self._storage.exists(_release_file(self._number + step)):
                self._number, step = self._number + step, 2 * step
            else:
                step //= 2


class Release:
    """A snapshot of all tables. ``marks`` holds progress checkpoints that are committed atomically with them.

    A table consists of a schema and a list of loads. Each load tracks the output folder of one write and
    which of its partitions have not been overwritten since.
    """

    def __init__(
        self,
        spark: SparkSession,
        storage: Storage,
        tables: dict[str, dict],
        marks: dict,
    ) -> None:
        self.spark = spark
        self._storage = storage
        self.tables = tables
        self.marks = marks

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(
        self, name: str, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to ``partitions``, each given as its partition column values."""
        if name not in self:
            raise KeyError(f"{self._storage.root} has no table {name}")
        loads = self.tables[name]["loads"]
        return self._read(
            name,
            (
                loads
                if partitions is None
                else _filter_partitions(loads, partitions, keep_named=True)
            ),
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        self.tables.pop(name, None)
        return self.append(name, df, partition_by)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df``, matching columns by name, and return the newly stored rows.

        If the table does not exist, it is created with the schema of ``df`` and partitioned by ``partition_by``.
        """
        return self._read(name, [self._add_load(name, df, partition_by)])

    def extend(self, name: str, df: DataFrame) -> DataFrame:
        """:meth:`append` with schema evolution. Columns missing from either side are filled with null."""
        if name in self:
            df = self.read(name).limit(0).unionByName(df, allowMissingColumns=True)
            existing_schema = StructType.fromJson(self.tables[name]["schema"])
            new_fields = (
                StructField(column.name, column.dataType)
                for column in df.schema[len(existing_schema) :]
            )
            self.tables[name]["schema"] = StructType(
                [*existing_schema, *new_fields]
            ).jsonValue()
        return self.append(name, df)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        partitions: Iterable[Partition],
    ) -> None:
        """Drop the given ``partitions`` and append ``df``. No other partition is rewritten."""
        if name in self:
            self.tables[name]["loads"] = _filter_partitions(
                self.tables[name]["loads"], partitions, keep_named=False
            )
        self._add_load(name, df, partition_by)

    def _add_load(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> dict:
        nullable_schema = StructType(
            [StructField(column.name, column.dataType) for column in df.schema]
        ).toNullable()
        new_table = {
            "schema": nullable_schema.jsonValue(),
            "partition_by": list(partition_by),
            "loads": [],
        }
        table = self.tables.setdefault(name, new_table)
        schema = StructType.fromJson(table["schema"])
        partition_by = table["partition_by"]
        if mismatched_columns := sorted(set(df.columns) ^ set(schema.names)):
            raise LayoutError(
                f"the rows and the table {name} differ in the columns: {', '.join(mismatched_columns)}"
            )

        df, folder = df.to(schema), f"{name}/load={uuid.uuid4()}"
        if partition_by:
            # Rebalance to coalesce small partitions into fewer files and split large ones across tasks.
            df = df.hint("rebalance", *partition_by)
        df.write.partitionBy(*partition_by).parquet(f"{self._storage.root}/{folder}")
        partitions = [""]
        for column in partition_by:
            entries = (
                (path, entry)
                for path in partitions
                for entry in self._storage.names(folder + path)
            )
            partitions = [
                f"{path}/{entry}"
                for path, entry in entries
                if entry.startswith(f"{column}=")
            ]
        table["loads"].append(
            {"folder": folder, "partitions": partitions, "whole": True}
        )
        return table["loads"][-1]

    def _read(self, name: str, loads: Iterable[dict]) -> DataFrame:
        root = self._storage.root
        schema = StructType.fromJson(self.tables[name]["schema"])
        paths = [
            f"{root}/{load['folder']}{path}"
            for load in loads
            for path in _load_subpaths(load)
        ]
        reader = self.spark.read.schema(schema).option("basePath", f"{root}/{name}")
        return project_columns(reader.parquet(*paths), schema.names)


def _release_file(version: int) -> str:
    return f"_releases/{version:010d}.json"


def _load_subpaths(load: dict) -> list[str]:
    return [""] if load["whole"] else load["partitions"]


def _filter_partitions(
    loads: Iterable[dict], partitions: Iterable[Partition], keep_named: bool
) -> list[dict]:
    """Restrict each load to the given ``partitions``, or exclude them if ``keep_named`` is false."""
    partition_keys = {tuple(map(str, partition)) for partition in partitions}
    filtered_loads = []
    for load in loads:
        if paths := [
            path
            for path in load["partitions"]
            if (_parse_partition_values(path) in partition_keys) == keep_named
        ]:
            filtered_loads.append(
                load
                | {
                    "partitions": paths,
                    "whole": load["whole"] and paths == load["partitions"],
                }
            )
    return filtered_loads


def _parse_partition_values(path: str) -> tuple[str, ...]:
    return tuple(unquote(segment.partition("=")[2]) for segment in path.split("/")[1:])
