"""Steps that build date-based snapshot paths and select the latest snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.dates import (
    date_parts,
    day_label,
    epoch_to_timestamp,
    month_label_es,
)
from feedloom.functions.paths import Layout, is_safe_landing_path, snapshot_path
from feedloom.operators.latest import (
    filter_columns_equal,
    join_group_max,
    latest_per_group,
)
from feedloom.operators.summaries import max_by_key
from feedloom.register import DEFAULT_RUN_TIME
from feedloom.sources.tables import read_table


def download_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month folder name, such as ``Abril-2024``, of each logged download."""
    month = month_label_es(F.to_date("fetched_at")).alias("month_label")
    return read_table(spark, data_dir, "feed_responses").select("response_id", month)


def download_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day label, such as ``09-04-2024``, used in each logged download's path."""
    day = day_label(F.to_date("fetched_at")).alias("day_label")
    return read_table(spark, data_dir, "feed_responses").select("response_id", day)


def download_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numeric day, month and year of each logged download."""
    parts = read_table(spark, data_dir, "feed_responses").select(
        "response_id", *date_parts(F.to_date("fetched_at"))
    )
    return parts.toDF("response_id", "day", "month", "year")


def planned_paths(
    spark: SparkSession, data_dir: str, *, run_time: dt.datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each manifest entry's landing path for a run, in both layouts, skipping entries with unsafe paths."""
    portal = F.col("portal")
    source = F.col("source")
    run_date = F.lit(run_time.date())
    paths = (
        snapshot_path(portal, source, run_date, layout).alias(
            f"{layout.name.lower()}_path"
        )
        for layout in Layout
    )
    return (
        read_table(spark, data_dir, "feed_manifest")
        .filter(is_safe_landing_path(portal, source))
        .select("ordinal", *paths)
    )


def file_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modification time of each landed file as a timestamp."""
    modified_at = epoch_to_timestamp(F.col("mtime")).alias("modified_at")
    return read_table(spark, data_dir, "landed_files").select("file_path", modified_at)


def last_fetch_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch timestamp per URL."""
    return max_by_key(
        read_table(spark, data_dir, "feed_responses"),
        ["url"],
        "fetched_at",
        "last_fetched_at",
    )


def rows_with_newest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's snapshot date along with the latest snapshot date for its source."""
    snapshots = read_table(spark, data_dir, "venue_snapshots").select(
        "row_id", "source", "snapshot_date"
    )
    return join_group_max(snapshots, ["source"], "snapshot_date", "newest_date")


def on_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot rows that landed on their download date."""
    snapshots = read_table(spark, data_dir, "venue_snapshots").withColumn(
        "landed_on", F.to_date("landed_at")
    )
    on_time = filter_columns_equal(snapshots, "snapshot_date", "landed_on")
    return on_time.select("row_id", "source", "snapshot_date", "landed_at")


def newest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the latest snapshot for each source."""
    return latest_per_group(
        read_table(spark, data_dir, "venue_snapshots"), ["source"], "snapshot_date"
    )
