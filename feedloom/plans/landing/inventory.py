"""File inventory, freshness and retention reports for a landing folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.dates import epoch_to_timestamp
from feedloom.operators.columns import union_by_name
from feedloom.operators.joins import align_measures, lookup_join
from feedloom.operators.latest import filter_columns_equal, join_group_max
from feedloom.operators.ordered import PartitionedSequences
from feedloom.operators.summaries import count_by_key
from feedloom.plans.feed_files import (
    FEED_KEY,
    FILE_ORDER,
    Landing,
    filter_dated_files,
    filter_feed_files,
    is_loadable,
    validate_files,
    open_landing,
)
from feedloom.register import DEFAULT_RUN_TIME, SOURCES
from feedloom.scratch import materialize, materialize_as_table
from feedloom.sources.tables import read_table


def file_inventory(
    spark: SparkSession, data_dir: str, *, landing_root: str | None = None
) -> DataFrame:
    """List every feed file with its modification time and the latest modification time in its feed."""
    files_df = filter_feed_files(
        open_landing(spark, data_dir, landing_root).listing()
    ).drop("body")
    return join_group_max(files_df, FEED_KEY, "mtime", "newest").select(
        "file_path",
        *FEED_KEY,
        "file_name",
        "n_bytes",
        epoch_to_timestamp(F.col("mtime")).alias("modified_at"),
        "snapshot_date",
        epoch_to_timestamp(F.col("newest")).alias("newest_at"),
    )


def latest_snapshot_files(
    spark: SparkSession, data_dir: str, *, landing_root: str | None = None
) -> DataFrame:
    """Return each feed's most recently modified files, including ties, regardless of the dates in their names."""
    files_df = filter_feed_files(
        open_landing(spark, data_dir, landing_root).listing()
    ).select("file_path", *FEED_KEY, "mtime")
    feed_stats_df = (
        count_by_key(files_df, [*FEED_KEY, "mtime"], "n_files")
        .groupBy(*FEED_KEY)
        .agg(
            F.max("mtime").alias("newest"),
            F.sum("n_files").alias("n_candidates"),
            F.max_by("n_files", "mtime").alias("n_tied"),
        )
    )
    latest_df = filter_columns_equal(
        lookup_join(files_df, feed_stats_df, FEED_KEY, "inner"), "mtime", "newest"
    )
    modified_at = epoch_to_timestamp(F.col("mtime")).alias("modified_at")
    return latest_df.select(
        "file_path", *FEED_KEY, modified_at, "n_candidates", "n_tied"
    )


def snapshot_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_root: str | None = None,
    keep_from: dt.date = dt.date(2024, 4, 1),
) -> DataFrame:
    """Build a retention plan that marks which snapshots can ``expire``. No files are deleted.

    A file is retained if a load would select it (``newest``), if it is ``undated``, if it is dated ``keep_from``
    or later (``recent``), or if it is its feed's last file of a month (``monthly``).
    """
    snapshot_date = F.col("snapshot_date")
    files_df = filter_feed_files(
        open_landing(spark, data_dir, landing_root).listing()
    ).select(*FEED_KEY, *FILE_ORDER, "n_bytes")
    monthly_latest_df = (
        files_df.filter(snapshot_date.isNotNull())
        .groupBy(*FEED_KEY, F.trunc(snapshot_date, "month"))
        .agg(F.max(F.struct(*FILE_ORDER))["file_path"].alias("file_path"))
        .select("file_path", F.lit(True).alias("closes_month"))
    )
    decision = (
        F.when(F.col("mtime") == F.col("newest"), "newest")
        .when(snapshot_date.isNull(), "undated")
        .when(snapshot_date >= keep_from, "recent")
        .when(F.col("closes_month"), "monthly")
        .otherwise("expire")
    )
    flagged_df = join_group_max(files_df, FEED_KEY, "mtime", "newest").join(
        monthly_latest_df, "file_path", "left"
    )
    return flagged_df.select(
        "file_path", *FEED_KEY, decision.alias("decision"), "n_bytes"
    )


def unchanged_snapshots(
    spark: SparkSession, data_dir: str, *, landing_root: str | None = None
) -> DataFrame:
    """Find runs of consecutive byte-identical snapshots per feed, and report the redundant storage."""
    landing = open_landing(spark, data_dir, landing_root)
    files_df = landing.with_digests(filter_dated_files(landing.listing()))
    digests_df = materialize(
        files_df.select(*FEED_KEY, *FILE_ORDER, "n_bytes", "sha256")
    )
    run_start_path = F.when(
        ~F.col("sha256").eqNullSafe(F.col("sha256_before")), F.col("file_path")
    )
    sequences = (
        PartitionedSequences.of(digests_df, FEED_KEY, FILE_ORDER)
        .with_last_before("sha256_before", F.col("sha256"))
        .with_last_before("opener_before", run_start_path)
    )
    runs_df = sequences.rows.groupBy(
        F.coalesce(run_start_path, "opener_before").alias("first_path"), *FEED_KEY
    ).agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.count("*").alias("n_files"),
        (F.sum("n_bytes") - F.max("n_bytes")).alias("redundant_bytes"),
    )
    return runs_df.filter(F.col("n_files") > 1)


def feed_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_root: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    stale_after_days: int = 30,
) -> DataFrame:
    """Reconcile the manifest with the landing folder, rating freshness by the age of each feed's latest loadable file."""
    landing = open_landing(spark, data_dir, landing_root)
    listing_df = landing.listing()
    manifest_df = read_table(spark, data_dir, "feed_manifest").filter(
        F.col("source").isin(*SOURCES)
    )
    measure_dfs = [
        count_by_key(manifest_df, FEED_KEY, "n_entries"),
        count_by_key(filter_feed_files(listing_df), FEED_KEY, "n_files"),
        _latest_valid_files(
            landing,
            filter_dated_files(listing_df).select(*FEED_KEY, *FILE_ORDER, "n_bytes"),
        ),
    ]
    age_days = F.datediff(F.lit(run_time.date()), "last_good.snapshot_date")
    status = (
        F.when(F.col("n_entries").isNull(), "unlisted")
        .when(F.col("n_files").isNull(), "never_landed")
        .when(F.col("last_good").isNull(), "unusable")
        .when(age_days > stale_after_days, "stale")
        .otherwise("fresh")
    )
    return align_measures(measure_dfs, FEED_KEY).select(
        *FEED_KEY,
        F.coalesce("n_files", F.lit(0)).alias("n_files"),
        F.col("last_good.file_path").alias("last_good_path"),
        age_days.alias("age_days"),
        status.alias("status"),
    )


def _latest_valid_files(landing: Landing, files_df: DataFrame) -> DataFrame:
    """Validate each feed's files newest first, in batches that grow 8x, until its latest loadable file is found."""
    sort_key = F.struct(*FILE_ORDER)
    window = Window.partitionBy(*FEED_KEY).orderBy(*map(F.desc, FILE_ORDER))
    result_dfs, batch_size = [], 1
    while not result_dfs or not files_df.isEmpty():
        batch_df = files_df.withColumn("age", F.row_number().over(window)).filter(
            F.col("age") <= batch_size
        )
        measures = F.max(F.when(is_loadable(), sort_key)).alias("last_good"), F.min(
            sort_key
        ).alias("reached")
        feeds_df = materialize_as_table(
            validate_files(landing, batch_df).groupBy(*FEED_KEY).agg(*measures)
        )
        result_dfs.append(feeds_df.dropna(subset="last_good").drop("reached"))
        unresolved_df = feeds_df.filter(F.col("last_good").isNull()).drop("last_good")
        older_df = lookup_join(
            files_df, unresolved_df, FEED_KEY, "inner", stored=True
        ).filter(sort_key < F.col("reached"))
        files_df = materialize_as_table(older_df.drop("reached"))
        batch_size = 8 * batch_size
    return union_by_name(result_dfs)
