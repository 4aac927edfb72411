"""Consolidate a landing folder's snapshots into a single table, directory layout or monthly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.paths import Layout, snapshot_path
from feedloom.operators.joins import lookup_join
from feedloom.operators.latest import last_row_per_key
from feedloom.operators.periods import with_effective_months, explode_month_ends
from feedloom.operators.summaries import sum_columns, group_by_non_null_keys
from feedloom.plans.feed_files import (
    FEED_KEY,
    FILE_ORDER,
    filter_dated_files,
    explode_file_records,
    is_loadable,
    validate_files,
    one_row_per_file,
    open_landing,
    read_bodies,
)
from feedloom.plans.feeds import cast_capacity_columns
from feedloom.plans.reports.cinemas import CINEMA_MEASURES, cinema_measures
from feedloom.register import CINEMA_SOURCE, COMMON_COLUMNS
from feedloom.scratch import materialize, new_folder
from feedloom.sources.csv_files import parse_files
from feedloom.sources.folders import Folder
from feedloom.sources.warehouse import Warehouse

RAW_TABLE = "raw"
MALFORMED_FILES_TABLE = "malformed_files"
MONTHLY_CINEMA_TABLE = "cines_by_month"


def compact_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_root: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Overwrite ``raw`` with all records from well-formed snapshots, as strings in the common schema.

    The table is partitioned by source and month. Files that cannot be parsed are recorded in ``malformed_files``.
    """
    landing = open_landing(spark, data_dir, landing_root)
    metadata_cols = ("file_path", *FEED_KEY, "snapshot_date")
    parsed_df = parse_files(landing, filter_dated_files(landing.listing()), read_bodies)
    files_df = materialize(
        parsed_df.select(
            *metadata_cols, "fault", "records", "records_before", "is_first"
        )
    )
    is_well_formed = F.col("fault").isNull()
    records_df = explode_file_records(
        files_df.filter(is_well_formed), *metadata_cols
    ).withColumn("month", F.trunc("snapshot_date", "month"))
    with Warehouse(spark, target).release() as release:
        release.replace(
            MALFORMED_FILES_TABLE,
            one_row_per_file(files_df)
            .filter(~is_well_formed)
            .select(*metadata_cols, "fault"),
        )
        raw_df = release.replace(
            RAW_TABLE, records_df, partition_by=["source", "month"]
        )
    return raw_df.select(
        "file_path", "record_no", *FEED_KEY, "snapshot_date", *COMMON_COLUMNS
    )


def unify_landing_layouts(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_root: str | None = None,
    new_root: str | None = None,
) -> DataFrame:
    """Copy one snapshot per feed and date to ``new_root`` in the month-name layout, and list the copies.

    If a feed has several files for a date, the most recently modified is copied. The source folder is not modified.
    """
    landing = open_landing(spark, data_dir, landing_root)
    destination = Folder(spark, new_root or new_folder(spark, "landing"))
    files_df = filter_dated_files(landing.listing()).select(*FEED_KEY, *FILE_ORDER)
    latest_df = last_row_per_key(
        files_df,
        [*FEED_KEY, "snapshot_date"],
        FILE_ORDER,
        F.count("*").alias("n_candidates"),
    )
    new_path = snapshot_path(
        F.col("portal"), F.col("source"), F.col("snapshot_date"), Layout.MONTH_NAME
    )
    metadata_cols = ("old_path", "snapshot_date", "n_candidates")
    originals_df = landing.for_copying(latest_df).withColumnRenamed(
        "file_path", "old_path"
    )
    copies_df = destination.with_digests(
        destination.write(
            originals_df.select(new_path.alias("file_path"), *metadata_cols, "body")
        )
    )
    return copies_df.select(
        F.col("file_path").alias("new_path"), *metadata_cols, "sha256"
    )


def backfill_cinema_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_root: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Overwrite ``cines_by_month`` with the cinema summary for every month end since the first snapshot.

    Uses each portal's latest loadable snapshot as of each month end, regardless of its age.
    """
    landing = open_landing(spark, data_dir, landing_root)
    files_df = validate_files(
        landing,
        filter_dated_files(landing.listing()).filter(F.col("source") == CINEMA_SOURCE),
    )
    # Keep one row for a file with no records, because it still supersedes the portal's previous file.
    records_df = explode_file_records(
        files_df.filter(is_loadable()), "portal", *FILE_ORDER, keep_empty=True
    )
    metrics_df = materialize(
        cast_capacity_columns(records_df)
        .groupBy("portal", *FILE_ORDER, "provincia")
        .agg(*cinema_measures())
    )

    # Pre-aggregate portals with the same effective month range before exploding the range into months.
    effective_df = lookup_join(
        metrics_df,
        with_effective_months(metrics_df, ["portal"], FILE_ORDER),
        ["portal", *FILE_ORDER],
        "inner",
    )
    ranges_df = group_by_non_null_keys(
        effective_df, ["first_month", "last_month", "provincia"]
    ).agg(*sum_columns(*CINEMA_MEASURES), F.count("*").alias("n_portals"))
    summary_df = (
        explode_month_ends(ranges_df)
        .groupBy("month_end", "provincia")
        .agg(*sum_columns(*CINEMA_MEASURES, "n_portals"))
    )
    return Warehouse(spark, target).publish(
        MONTHLY_CINEMA_TABLE, summary_df, ["month_end"]
    )
