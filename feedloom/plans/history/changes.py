"""Detect venue changes between consecutive snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.summaries import group_by_non_null_keys
from feedloom.plans.history.timeline import (
    ROW_ORDER,
    SNAPSHOT_KEY,
    VENUE_KEY,
    snapshot_date_window,
    is_added,
    is_removed_next,
    join_snapshot_calendar,
    snapshot_calendar,
    venue_listings,
)
from feedloom.register import CINEMA_COLUMNS, CONTACT_COLUMNS
from feedloom.scratch import materialize
from feedloom.sources.tables import read_table
from feedloom.sources.warehouse import Warehouse

TRACKED_COLUMNS = (
    "categoria",
    "provincia",
    "domicilio",
    "cp",
    *CONTACT_COLUMNS,
    *CINEMA_COLUMNS,
)
VERSIONED_COLUMNS = ("domicilio", *CONTACT_COLUMNS, "pantallas", "butacas")


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff full snapshots into a change feed of ``added``, ``removed`` and ``changed`` venues, with changed columns."""
    listings_df = venue_listings(
        read_table(spark, data_dir, "venue_snapshots"), TRACKED_COLUMNS
    )
    lagged_df = listings_df.withColumn(
        "before",
        F.lag(F.struct(*TRACKED_COLUMNS)).over(snapshot_date_window(*VENUE_KEY)),
    )
    changed_columns = (
        F.when(~F.col(name).eqNullSafe(F.col("before")[name]), name)
        for name in TRACKED_COLUMNS
    )
    upsert_event = F.when(
        is_added(), _build_change_struct("added", "snapshot_date", "previous_date")
    ).when(
        F.struct(*TRACKED_COLUMNS) != F.col("before"),
        _build_change_struct(
            "changed",
            "snapshot_date",
            "previous_date",
            F.concat_ws(",", *changed_columns),
        ),
    )
    delete_event = F.when(
        is_removed_next(), _build_change_struct("removed", "next_date", "snapshot_date")
    )
    return lagged_df.select(
        *VENUE_KEY, F.inline(F.array(upsert_event, delete_event))
    ).filter(F.col("change_kind").isNotNull())


def venue_versions(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite ``venue_versions``, an SCD Type 2 table of venue versions and their validity periods.

    A version ends when the venue changes or is absent. ``valid_to`` is that snapshot's date, or null if still current.
    """
    listings_df = venue_listings(
        read_table(spark, data_dir, "venue_snapshots"), VERSIONED_COLUMNS
    )
    state = F.struct(*VERSIONED_COLUMNS)
    window = snapshot_date_window(*VENUE_KEY)
    versions_df = (
        listings_df.withColumn(
            "opens", is_added() | ~state.eqNullSafe(F.lag(state).over(window))
        )
        .withColumn("version_no", F.count_if("opens").over(window).cast("int"))
        .groupBy(*VENUE_KEY, "version_no", *VERSIONED_COLUMNS)
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_date", "snapshot_date").alias("valid_to"),
        )
        .select(*VENUE_KEY, "version_no", "valid_from", "valid_to", *VERSIONED_COLUMNS)
    )
    return Warehouse(spark, target).publish("venue_versions", versions_df)


def venue_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, temporarily absent and permanently removed venues per snapshot."""
    snapshots_df = read_table(spark, data_dir, "venue_snapshots")
    calendar_df = materialize(snapshot_calendar(snapshots_df))
    listings_df = join_snapshot_calendar(
        snapshots_df.select(*VENUE_KEY, "snapshot_date").dropna().distinct(),
        VENUE_KEY,
        calendar_df,
    )
    is_first_listing = F.col("seen_before").isNull()
    is_last_listing = F.col("seen_after").isNull()
    counts_df = listings_df.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("n_listed"),
        F.count_if(is_first_listing).alias("n_new"),
        F.count_if(is_added() & ~is_first_listing).alias("n_returned"),
        F.count_if(is_removed_next() & ~is_last_listing).alias("n_paused"),
        F.count_if(is_last_listing).alias("n_closed"),
    )
    # Removals were counted at the last listing before the absence, so shift them to the next snapshot.
    lagged_counts = {
        name: F.lag(name, default=0).over(snapshot_date_window("source"))
        for name in ("n_paused", "n_closed")
    }
    return (
        calendar_df.select(*SNAPSHOT_KEY)
        .join(counts_df, list(SNAPSHOT_KEY), "left")
        .fillna(0)
        .withColumns(lagged_counts)
    )


def last_known_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's latest non-null phone, email and website, with the snapshot date of each."""
    measures = [F.max("snapshot_date").alias("last_seen")]
    for name in CONTACT_COLUMNS:
        latest = F.max(F.when(F.col(name).isNotNull(), F.struct(*ROW_ORDER, name)))
        measures += [
            latest[name].alias(name),
            latest["snapshot_date"].alias(f"{name}_date"),
        ]
    return group_by_non_null_keys(
        read_table(spark, data_dir, "venue_snapshots"), VENUE_KEY
    ).agg(*measures)


def _build_change_struct(
    kind: str,
    date_col: str,
    previous_date_col: str,
    changed_columns: Column | None = None,
) -> Column:
    return F.struct(
        F.col(date_col).alias("snapshot_date"),
        F.col(previous_date_col).alias("previous_date"),
        F.lit(kind).alias("change_kind"),
        F.lit(changed_columns).cast("string").alias("changed_columns"),
    )
