"""Helpers for ordering snapshots and tracking which ones contain a venue.

A snapshot is a full extract of one source on one download date. Window functions run only after
deduplicating to one row per key and date, so window partition size is bounded by the number of snapshot dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedloom.operators.joins import lookup_join
from feedloom.operators.latest import last_row_per_key

SNAPSHOT_KEY = ("source", "snapshot_date")

# Rows with a null in any key column are not assigned to a venue.
VENUE_KEY = ("source", "cod_localidad", "nombre")

# Sorts a venue's rows from oldest to most recent.
ROW_ORDER = ("snapshot_date", "row_id")


def snapshot_date_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by snapshot date."""
    return Window.partitionBy(*keys).orderBy("snapshot_date")


def snapshot_calendar(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per snapshot, with the ``previous_date`` and ``next_date`` for the same source."""
    window = snapshot_date_window("source")
    adjacent_dates = {
        "previous_date": F.lag("snapshot_date").over(window),
        "next_date": F.lead("snapshot_date").over(window),
    }
    return snapshots_df.select(*SNAPSHOT_KEY).distinct().withColumns(adjacent_dates)


def join_snapshot_calendar(
    listings_df: DataFrame, keys: Sequence[str], calendar_df: DataFrame
) -> DataFrame:
    """Join the calendar and add each key's ``seen_before`` and ``seen_after``. Expects one row per key and snapshot."""
    window = snapshot_date_window(*keys)
    seen_dates = {
        "seen_before": F.lag("snapshot_date").over(window),
        "seen_after": F.lead("snapshot_date").over(window),
    }
    return lookup_join(listings_df, calendar_df, SNAPSHOT_KEY, "inner").withColumns(
        seen_dates
    )


def venue_listings(snapshots_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return ``value_cols`` from the latest row per venue and snapshot, with dates from :func:`join_snapshot_calendar`."""
    venues_df = snapshots_df.dropna(subset=VENUE_KEY).select(
        *VENUE_KEY, *ROW_ORDER, *value_cols
    )
    listings_df = last_row_per_key(venues_df, [*VENUE_KEY, "snapshot_date"], ["row_id"])
    return join_snapshot_calendar(
        listings_df, VENUE_KEY, snapshot_calendar(snapshots_df)
    )


def is_added() -> Column:
    """Return whether a previous snapshot exists and does not contain the listing's key."""
    return ~F.col("seen_before").eqNullSafe(F.col("previous_date"))


def is_removed_next() -> Column:
    """Return whether a next snapshot exists and does not contain the listing's key."""
    return ~F.col("seen_after").eqNullSafe(F.col("next_date"))
