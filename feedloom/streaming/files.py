"""Streaming ingestion of snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from feedloom.plans.feed_files import (
    Landing,
    filter_dated_files,
    explode_file_records,
    is_loadable,
    validate_files,
    open_landing,
    rejected_files,
)
from feedloom.plans.feeds import conform_rows
from feedloom.register import VENUE_COLUMNS
from feedloom.scratch import materialize
from feedloom.sources.warehouse import Release, Warehouse
from feedloom.streaming.arrivals import REPLAY_BATCHES, Inbox, replay, watch_folder
from feedloom.streaming.batches import run_available_batches, idempotent_batch_writer

LOADED_TABLE = "loaded_records"
REJECTED_TABLE = "rejected_arrivals"


def loaded_files_writer(
    files: DataFrame, landing: Landing, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that appends the records of valid snapshot files to ``loaded_records``.

    Invalid files go to ``rejected_arrivals`` with the rejection reason. ``files`` streams the file listing of
    ``landing``. Files may be of any size.
    """

    def load_batch(batch_df: DataFrame, release: Release) -> None:
        validated_files = materialize(validate_files(landing, batch_df))
        snapshot_key = ("source", "snapshot_date")
        records = conform_rows(
            explode_file_records(
                validated_files.filter(is_loadable()), "file_path", *snapshot_key
            )
        )
        release.append(
            LOADED_TABLE,
            records.select("file_path", "record_no", *snapshot_key, *VENUE_COLUMNS),
        )
        release.append(REJECTED_TABLE, rejected_files(validated_files))

    return idempotent_batch_writer(
        filter_dated_files(files), warehouse, LOADED_TABLE, load_batch
    )


def stream_load_files(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_root: str | None = None,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Incrementally load each snapshot file exactly once, from ``landing_root`` if set or else ``landed_files``."""
    warehouse = Warehouse(spark, target)
    landing = open_landing(spark, data_dir, landing_root)
    inbox = Inbox(warehouse, LOADED_TABLE)
    files = (
        watch_folder(inbox, landing, batches)
        if landing_root
        else replay(inbox, data_dir, "landed_files", batches)
    )
    run_available_batches(loaded_files_writer(files, landing, warehouse))
    return warehouse.read(LOADED_TABLE)
