"""Dry-run reports that preview the effects of a refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans.feeds import invalid_rows, read_common_rows, filter_valid_rows
from feedloom.plans.reports.counts import aggregate_at_indicator_grains
from feedloom.register import VENUE_COLUMNS
from feedloom.sources.tables import read_table


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every feed value that fails venue table validation, with the rule it violates."""
    return invalid_rows(read_common_rows(spark, data_dir)).select(
        "source", "row_no", F.inline_outer("reasons")
    )


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the venue rows that a refresh would add or remove, with their stored and incoming counts."""
    counts = (
        _union_stored_and_incoming(spark, data_dir)
        .groupBy(*VENUE_COLUMNS)
        .agg(*_side_counts())
    )
    return counts.filter(F.col("n_stored") != F.col("n_incoming"))


def indicator_drift(
    spark: SparkSession, data_dir: str, *, least_move: int = 5, percent: int = 20
) -> DataFrame:
    """Compare the indicator counts of the incoming feeds with the stored counts.

    ``alert`` is set when the absolute change is at least ``least_move`` and the percentage change exceeds ``percent``.
    """
    counts = aggregate_at_indicator_grains(
        _union_stored_and_incoming(spark, data_dir), *_side_counts()
    )
    n_stored = F.col("n_stored")
    delta = F.col("n_incoming") - F.col("n_stored")
    alert = (F.abs(delta) >= least_move) & (F.abs(delta) * 100 > n_stored * percent)
    return counts.withColumns(
        {"relative_change": F.try_divide(delta, n_stored), "alert": alert}
    )


def _union_stored_and_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_df = read_table(spark, data_dir, "stored_venues").select(
        *VENUE_COLUMNS, F.lit(True).alias("is_stored")
    )
    incoming_df = filter_valid_rows(read_common_rows(spark, data_dir)).select(
        *VENUE_COLUMNS, F.lit(False).alias("is_stored")
    )
    return stored_df.unionByName(incoming_df)


def _side_counts() -> list[Column]:
    return [
        F.count_if("is_stored").alias("n_stored"),
        F.count_if(~F.col("is_stored")).alias("n_incoming"),
    ]
