"""Reports on screens, seats and film-institute (INCAA) venues from the cinema feed."""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.constraints import Constraints, Integer
from feedloom.operators.joins import lookup_join
from feedloom.operators.summaries import (
    sum_columns,
    group_by_non_null_keys,
    count_flag,
    pivot_counts,
    aggregate_grouping_sets,
    sum_by_key,
    sum_or_zero,
    value_counts_by_key,
)
from feedloom.plans.feeds import read_cinemas, read_common_rows, cast_capacity_columns
from feedloom.register import CAPACITY_COLUMNS, CINEMA_SOURCE, CINEMA_TABLE, INCAA_YES
from feedloom.sources.warehouse import Warehouse

# Maps each pivot column to the common spelling of the INCAA flag that it counts.
FLAG_COLUMNS = {
    "n_si": "Si",
    "n_si_upper": "SI",
    "n_si_lower": "si",
    "n_no": "No",
    "n_no_upper": "NO",
}

CINEMA_MEASURES = ("cant_pantallas", "cant_butacas", "cant_espacios_incaa")
SEAT_PERCENTAGES = (10, 25, 50, 75, 90, 99)


def cinema_measures() -> list[Column]:
    """Return the aggregate expressions for total screens, total seats and the INCAA venue count."""
    aggregates = (
        sum_or_zero("pantallas"),
        sum_or_zero("butacas"),
        count_flag(F.col("espacio_incaa"), INCAA_YES),
    )
    return [
        aggregate.alias(name) for aggregate, name in zip(aggregates, CINEMA_MEASURES)
    ]


def summarize_cinemas(cinemas: DataFrame) -> DataFrame:
    """Build the cinema table by aggregating the cinema measures per province."""
    return group_by_non_null_keys(cinemas, ["provincia"]).agg(*cinema_measures())


def cinema_summary(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite ``cines`` with screen, seat and INCAA venue totals per province, over all rows of the feed.

    Unparseable screen and seat values are excluded from the sums; their rows are written to ``unreadable_capacity``.
    """
    conformed = read_common_rows(spark, data_dir, [CINEMA_SOURCE])
    capacity_rules = Constraints(dict.fromkeys(CAPACITY_COLUMNS, Integer()))
    invalid_rows = conformed.filter(capacity_rules.refuses(conformed)).select(
        "row_no", "provincia", *CAPACITY_COLUMNS
    )
    with Warehouse(spark, target).release() as release:
        release.replace("unreadable_capacity", invalid_rows)
        return release.replace(
            CINEMA_TABLE, summarize_cinemas(cast_capacity_columns(conformed))
        )


def cinema_insights(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite ``cine_insights`` with a cube of the cinema measures over province, sector and provider."""
    keys = ("provincia", "sector", "fuente")
    subsets = (
        subset
        for size in range(len(keys) + 1)
        for subset in itertools.combinations(keys, size)
    )
    grains = {",".join(subset) or "total": subset for subset in subsets}
    # Pre-aggregate at the finest grain so the eight grouping sets expand those groups, not every cinema row.
    pre_aggregated = (
        read_cinemas(spark, data_dir)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_cines"), *cinema_measures())
    )
    insights = aggregate_grouping_sets(
        pre_aggregated, grains, *sum_columns("n_cines", *CINEMA_MEASURES)
    )
    return Warehouse(spark, target).publish("cine_insights", insights)


def flag_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each spelling of the INCAA flag per province, to show what an exact match on ``Si`` misses."""
    counts = value_counts_by_key(
        read_cinemas(spark, data_dir), ["provincia"], "espacio_incaa", "n_rows"
    )
    with_totals = lookup_join(
        counts,
        sum_by_key(counts, ["provincia"], {"total": "n_rows"}),
        ["provincia"],
        "inner",
    )
    return with_totals.withColumn("share", F.col("n_rows") / F.col("total")).drop(
        "total"
    )


def flag_pivot(
    spark: SparkSession, data_dir: str, *, columns: Mapping[str, str] = FLAG_COLUMNS
) -> DataFrame:
    """Pivot the INCAA flag counts to one row per province and one column per listed spelling."""
    return pivot_counts(
        read_cinemas(spark, data_dir),
        ["provincia"],
        "espacio_incaa",
        columns,
        rest="n_other",
    )


def approx_seat_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate seat percentiles per province and, with ``provincia`` null, for the whole country.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    with_seats = read_cinemas(spark, data_dir).filter(F.col("butacas").isNotNull())
    estimates = F.percentile_approx(
        "butacas", [pct / 100 for pct in SEAT_PERCENTAGES], accuracy
    )
    grains = {"province": ["provincia"], "country": []}
    groups = aggregate_grouping_sets(
        with_seats, grains, F.count("*").alias("n_values"), estimates.alias("estimates")
    )
    percentiles = F.inline(
        F.arrays_zip(F.lit(list(SEAT_PERCENTAGES)), "estimates")
    ).alias("pct", "butacas")
    return groups.select("provincia", "n_values", percentiles).select(
        "provincia", "pct", "n_values", "butacas"
    )
