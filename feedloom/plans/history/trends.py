"""Time series aggregations over the snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.numbers import array_median
from feedloom.operators.joins import lookup_join
from feedloom.operators.periods import with_effective_months, explode_month_ends
from feedloom.operators.summaries import (
    sum_columns,
    group_by_non_null_keys,
    count_by_key,
    aggregate_grouping_sets,
    sum_or_zero,
)
from feedloom.plans.history.timeline import (
    SNAPSHOT_KEY,
    VENUE_KEY,
    snapshot_date_window,
)
from feedloom.plans.reports.cinemas import cinema_measures
from feedloom.plans.reports.counts import aggregate_at_indicator_grains
from feedloom.register import CINEMA_SOURCE, CONTACT_COLUMNS
from feedloom.scratch import materialize
from feedloom.sources.tables import read_table
from feedloom.sources.warehouse import Warehouse

TRACKED_COLUMNS = ("provincia", "domicilio", *CONTACT_COLUMNS)
SKETCH_TABLE = "venue_sketches"

# A sketch has 2 ** 14 registers: at most 16 KB, and a standard error below one percent.
_SKETCH_BITS = 14


def month_end_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator counts from each source's latest snapshot as of each month end."""
    snapshots_df = read_table(spark, data_dir, "venue_snapshots")
    counts_df = materialize(
        snapshots_df.groupBy(*SNAPSHOT_KEY, "categoria", "provincia").agg(
            F.count("*").alias("cant_registros")
        )
    )
    effective_df = lookup_join(
        counts_df,
        with_effective_months(counts_df, ["source"], ["snapshot_date"]),
        SNAPSHOT_KEY,
        "inner",
    )
    return aggregate_at_indicator_grains(
        explode_month_ends(effective_df),
        *sum_columns("cant_registros"),
        within=["month_end"],
    )


def cinema_capacity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each province's screen, seat and film-institute venue counts across snapshots."""
    cinemas_df = read_table(spark, data_dir, "venue_snapshots").filter(
        F.col("source") == CINEMA_SOURCE
    )
    window = snapshot_date_window("provincia")
    trend_columns = {
        "previous_date": F.lag("snapshot_date").over(window),
        "pantallas_change": F.col("cant_pantallas")
        - F.lag("cant_pantallas").over(window),
        "butacas_change": F.col("cant_butacas") - F.lag("cant_butacas").over(window),
        "peak_butacas": F.max("cant_butacas").over(window),
    }
    return (
        group_by_non_null_keys(cinemas_df, ["provincia", "snapshot_date"])
        .agg(*cinema_measures())
        .withColumns(trend_columns)
    )


def snapshot_alerts(
    spark: SparkSession, data_dir: str, *, lookback: int = 5, tolerance: float = 0.25
) -> DataFrame:
    """Detect snapshots that are truncated or missing a column.

    Sets ``alert`` when the row count or a tracked column's non-null count deviates from its median
    over the previous ``lookback`` snapshots by more than the relative ``tolerance``.
    """
    counts_df = (
        read_table(spark, data_dir, "venue_snapshots")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("rows"),
            *(F.count(name).alias(name) for name in TRACKED_COLUMNS),
        )
    )
    metrics_df = counts_df.unpivot(list(SNAPSHOT_KEY), None, "metric", "observed")
    recent_values = F.collect_list("observed").over(
        snapshot_date_window("source", "metric").rowsBetween(-lookback, -1)
    )
    exceeds_tolerance = (
        F.abs(F.col("observed") - F.col("baseline")) > F.col("baseline") * tolerance
    )
    baseline_df = metrics_df.withColumn("baseline", recent_values).withColumn(
        "baseline", array_median(F.col("baseline"))
    )
    return baseline_df.withColumn("alert", F.coalesce(exceeds_tolerance, F.lit(False)))


def indicator_forecast(
    spark: SparkSession, data_dir: str, *, days_ahead: int = 30, least_points: int = 3
) -> DataFrame:
    """Forecast each provincial venue count ``days_ahead`` days past its last snapshot using linear regression."""
    series_keys = ["source", "categoria", "provincia"]
    points_df = count_by_key(
        read_table(spark, data_dir, "venue_snapshots"),
        [*series_keys, "snapshot_date"],
        "venues",
    )
    # The sums are exact, so the fit is independent of row order and a constant series has a slope of exactly zero.
    x = F.unix_date("snapshot_date").cast("decimal(10,0)")
    y = F.col("venues")
    n = F.count("*")
    scaled_covariance = n * F.sum(x * y) - F.sum(x) * F.sum(y)
    scaled_variance = n * F.sum(x * x) - F.sum(x) * F.sum(x)
    slope = F.try_divide(
        scaled_covariance.cast("double"), scaled_variance.cast("double")
    )
    days_from_mean = (F.max(x) + days_ahead).cast("double") - F.sum(x).cast(
        "double"
    ) / n
    forecasts_df = points_df.groupBy(*series_keys).agg(
        n.alias("n_points"),
        slope.alias("slope_per_day"),
        F.date_add(F.max("snapshot_date"), days_ahead).alias("forecast_date"),
        (F.sum(y) / n + slope * days_from_mean).alias("forecast"),
    )
    return forecasts_df.filter(F.col("n_points") >= least_points)


def approx_distinct_venues(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Estimate distinct venue counts per province and month, plus all-time counts per province and nationwide.

    The rows are scanned once to build ``venue_sketches``, which stores one HyperLogLog sketch per province and month.
    """
    snapshots_df = read_table(spark, data_dir, "venue_snapshots").dropna(
        subset=[*VENUE_KEY, "provincia"]
    )
    sketches_df = snapshots_df.groupBy(
        "provincia", F.trunc("snapshot_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64(*VENUE_KEY), _SKETCH_BITS).alias("sketch"),
    )
    return combine_sketches(Warehouse(spark, target).publish(SKETCH_TABLE, sketches_df))


def combine_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge any subset of stored sketches into estimates per province and month, per province and overall."""
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0))
    measures = sum_or_zero("n_rows").alias("n_rows"), estimate.alias("approx_venues")
    grains = {"month": ["provincia", "month_start"], "province": ["provincia"]}
    provinces_df = aggregate_grouping_sets(sketches_df, grains, *measures).drop("grain")
    return provinces_df.unionByName(
        sketches_df.agg(*measures), allowMissingColumns=True
    )
