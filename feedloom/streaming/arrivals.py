"""Streaming sources for the writers: replay a stored table or watch a landing folder.

A stream always reads from the same :class:`Inbox` in its warehouse, and each run first stages new data there.
The source recorded in the checkpoint therefore stays the same, however the input changes between runs.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import lookup_join
from feedloom.scratch import materialize_as_table
from feedloom.sources.folders import ReadableFolder
from feedloom.sources.storage import Storage
from feedloom.sources.tables import table_path
from feedloom.sources.transport import RESPONSE_SCHEMA
from feedloom.sources.warehouse import Warehouse

FILE_SCHEMA = "file_path string, mtime double, body binary"
LISTING_SCHEMA = "file_path string, mtime double, n_bytes bigint"
SNAPSHOT_SCHEMA = (
    "row_id bigint, source string, snapshot_date date, landed_at timestamp_ntz, cod_localidad int, id_provincia int, "
    "id_departamento int, categoria string, provincia string, localidad string, nombre string, domicilio string, "
    "cp string, telefono string, mail string, web string, pantallas int, butacas int, espacio_incaa string"
)

# The first column of each table is its row key.
SCHEMAS = {
    "landed_files": FILE_SCHEMA,
    "feed_responses": RESPONSE_SCHEMA,
    "venue_snapshots": SNAPSHOT_SCHEMA,
}

REPLAY_BATCHES = 3

_INPUT_FILE = {
    "input_path": "file_path",
    "input_size": "file_size",
    "input_time": "file_modification_time",
}


class Inbox:
    """Staging area for the stream ``name``. Rows are added in numbered deliveries, each committed atomically."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.spark = warehouse.spark
        self._storage = Storage(warehouse.spark, f"{warehouse.root}/arrivals/{name}")

    def earlier(self, dataset: str = "rows") -> DataFrame | None:
        """Read the ``rows`` or ``receipt`` dataset of all previous deliveries, or return None if there are none."""
        if not self._storage.names("deliveries"):
            return None
        return self.spark.read.parquet(f"{self._storage.root}/deliveries/*/{dataset}")

    def deliver(
        self,
        df: DataFrame,
        batches: int,
        order: Sequence[str] = (),
        receipt: DataFrame | None = None,
    ) -> None:
        """Stage ``df`` in enough files for ``batches`` micro-batches, range-partitioned by ``order`` if given."""
        temp_dir = f"drafts/{uuid.uuid4().hex}"
        rows_storage = Storage(self.spark, f"{self._storage.root}/{temp_dir}/rows")
        if order:
            df.repartitionByRange(
                batches * max(1, df.rdd.getNumPartitions()), *order
            ).write.parquet(rows_storage.root)
            # The file source orders files by modification time, but tasks can finish in any order.
            now_ms = int(time.time() * 1000)
            for index, name in enumerate(_data_files(rows_storage, ".")):
                rows_storage.set_modified(name, now_ms + index)
        else:
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / batches)
            ).parquet(rows_storage.root)
        if receipt is not None:
            receipt.write.parquet(f"{self._storage.root}/{temp_dir}/receipt")
        self._storage.move(
            temp_dir, f"deliveries/{len(self._storage.names('deliveries')) + 1:010d}"
        )

    def stream(self, schema: str, batches: int) -> DataFrame:
        """Stream past and future deliveries of any age, rate-limited so the latest takes ``batches`` micro-batches."""
        latest_files = _data_files(
            self._storage, f"deliveries/{self._storage.names('deliveries')[-1]}/rows"
        )
        options = {
            "maxFileAge": "36500d",
            "maxFilesPerTrigger": math.ceil(len(latest_files) / batches),
        }
        return (
            self.spark.readStream.schema(schema)
            .options(**options)
            .parquet(f"{self._storage.root}/deliveries/*/rows")
        )


def replay(
    inbox: Inbox,
    data_dir: str,
    table: str,
    batches: int,
    *,
    columns: Sequence[str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Stage the rows added to an input table since the last run and stream its ``columns`` (all by default).

    New rows are detected by input file. Their keys are also checked against previously staged rows only if
    an already processed file has changed or been removed, for example by compaction.
    """
    source_df = inbox.spark.read.schema(SCHEMAS[table]).parquet(
        table_path(data_dir, table)
    )
    key = source_df.columns[0]
    metadata_columns = [
        F.col("_metadata")[field].alias(name) for name, field in _INPUT_FILE.items()
    ]
    df = source_df.select(
        *dict.fromkeys([key, *(columns or source_df.columns)]), *metadata_columns
    )
    files = df.select(*_INPUT_FILE).distinct()
    processed_files = inbox.earlier("receipt")
    if processed_files is not None:
        current_files = materialize_as_table(files)
        files = materialize_as_table(current_files.subtract(processed_files))
        df = lookup_join(df, files, list(_INPUT_FILE), "left_semi", stored=True)
        if not processed_files.subtract(current_files).isEmpty():
            df = df.join(inbox.earlier().select(key), key, "left_anti")
    df = df.drop(*_INPUT_FILE)
    if processed_files is None or not files.isEmpty():
        inbox.deliver(df, batches, order, receipt=files)
    return inbox.stream(df.schema.toDDL(), batches).select(
        *columns or source_df.columns
    )


def watch_folder(inbox: Inbox, folder: ReadableFolder, batches: int = 1) -> DataFrame:
    """Stage and stream the listing of new files in ``folder``, including hidden and empty files.

    Files are deduplicated by path, so an overwritten file is not emitted again. Call this again while the stream
    is running to feed it the files that have landed since the previous call.
    """
    files = folder.listing()
    processed_files = inbox.earlier()
    if processed_files is not None:
        files = materialize_as_table(
            files.join(processed_files, "file_path", "left_anti")
        )
    if processed_files is None or not files.isEmpty():
        inbox.deliver(files, batches)
    return inbox.stream(LISTING_SCHEMA, batches)


def _data_files(storage: Storage, folder: str) -> list[str]:
    """List the Spark part files in ``folder``, sorted by partition number."""
    names = [name for name in storage.names(folder) if name.startswith("part-")]
    return sorted(names, key=lambda name: int(name.split("-")[1]))
