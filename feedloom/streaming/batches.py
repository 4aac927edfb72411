"""Exactly-once micro-batch writes to a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import DataStreamWriter

from feedloom.operators.joins import join_on
from feedloom.scratch import materialize
from feedloom.sources.warehouse import Release, Warehouse


def idempotent_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, Release], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` to update tables for each micro-batch.

    The batch ID is committed in the same release as its changes, so a batch that Spark replays after a restart
    is skipped if it was already applied. ``stream_name`` identifies the stream across restarts.
    """

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.current().marks.get(stream_name, -1):
            # A stateful stream must still evaluate the batch to update its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.release() as release:
            process_batch(batch_df, release)
            release.marks[stream_name] = batch_id

    return stream.writeStream.foreachBatch(apply_once).option(
        "checkpointLocation", f"{warehouse.root}/_streams/{stream_name}"
    )


def run_available_batches(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop the stream."""
    writer.trigger(availableNow=True).start().awaitTermination()


def merge_partitions(
    release: Release,
    table: str,
    df: DataFrame,
    partition_by: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions present in ``df`` with ``combine`` applied to their existing and new rows."""
    df = materialize(df)
    affected_partitions = _collect_partitions(df, partition_by)
    if table in release:
        df = release.read(table, affected_partitions).unionByName(df)
    release.replace_partitions(table, combine(df), partition_by, affected_partitions)


def append_and_compact(
    release: Release,
    table: str,
    df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Append ``combine(df)``, and compact the whole table with ``combine`` whenever its row count has doubled."""
    count_key = f"{table}.rows"
    compacted_count_key = f"{table}.compact_rows"
    release.marks[count_key] = (
        release.marks.get(count_key, 0) + release.append(table, combine(df)).count()
    )
    if release.marks[count_key] > 2 * release.marks.setdefault(
        compacted_count_key, release.marks[count_key]
    ):
        release.marks[count_key] = release.marks[compacted_count_key] = release.replace(
            table, combine(release.read(table))
        ).count()


def append_new_rows(
    release: Release, table: str, df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Append and return the distinct rows of ``df`` that are not already in the table."""
    df = materialize(df.distinct())
    if table in release:
        existing_df = release.read(table, _collect_partitions(df, partition_by))
        df = join_on(df, existing_df, df.columns, "left_anti", null_safe=True)
    return release.append(table, df, partition_by)


def _collect_partitions(df: DataFrame, partition_by: Sequence[str]) -> list[Row]:
    return df.select(*partition_by).distinct().collect()
