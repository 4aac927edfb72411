"""Determine which snapshot is in effect at each month end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.dates import month_end, month_index
from feedloom.operators.latest import last_row_per_key


def with_effective_months(
    snapshots: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute the ``first_month`` and ``last_month`` for which a snapshot is its key's latest as of month end.

    ``order_by`` must start with the snapshot date and be unique within each key. A key's last snapshot stays
    effective through the latest snapshot month of any key. Snapshots superseded in the same month are dropped.
    """
    dated_df = snapshots.select(
        *keys, *order_by, month_index(F.col(order_by[0])).alias("first_month")
    )
    max_month = dated_df.agg(F.max("first_month")).first()[0]
    month_end_df = last_row_per_key(dated_df, [*keys, "first_month"], order_by)
    # Each key now has at most one row per month, so window partitions are small even for hot keys.
    next_snapshot_month = F.lead("first_month").over(
        Window.partitionBy(*keys).orderBy("first_month")
    )
    return month_end_df.withColumn(
        "last_month", F.coalesce(next_snapshot_month - 1, F.lit(max_month))
    )


def explode_month_ends(periods_df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``month_end`` from ``first_month`` through ``last_month``."""
    months_df = periods_df.withColumn(
        "month_end", F.explode(F.sequence("first_month", "last_month"))
    )
    return months_df.withColumn("month_end", month_end(F.col("month_end"))).drop(
        "first_month", "last_month"
    )
