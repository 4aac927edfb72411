"""Geographic reports on venues by province, department and town."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.numbers import integer_value
from feedloom.operators.joins import align_measures, lookup_join
from feedloom.operators.summaries import (
    group_by_non_null_keys,
    count_by_key,
    aggregate_grouping_sets,
    sum_or_zero,
)
from feedloom.plans.feeds import read_common_rows, cast_capacity_columns
from feedloom.register import CINEMA_SOURCE, CODE_BASE, SOURCES
from feedloom.scratch import materialize
from feedloom.sources.tables import read_table

# Geographic levels from coarsest to finest, with the key columns of each.
LEVELS = {
    "country": (),
    "province": ("id_provincia",),
    "department": ("id_provincia", "id_departamento"),
    "town": ("id_provincia", "id_departamento", "cod_localidad"),
}


def parent_code(code: Column) -> Column:
    """Derive the department code from a town code, or the province code from a department code."""
    return F.floor(code / CODE_BASE).cast("int")


def town_counts(conformed: DataFrame) -> DataFrame:
    """Compute each feed's row count, as ``n_<source>``, and the total ``screens`` per parseable town code."""
    typed = cast_capacity_columns(conformed).withColumn(
        "cod_localidad", integer_value(F.col("cod_localidad"))
    )
    counts = [
        F.count_if(F.col("source") == source).alias(f"n_{source}") for source in SOURCES
    ]
    return group_by_non_null_keys(typed, ["cod_localidad"]).agg(
        *counts, sum_or_zero("pantallas").alias("screens")
    )


def align_province_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the feeds' measures into one row per province, with nulls where a feed lacks the province."""
    capacity_sums = [
        sum_or_zero("pantallas").alias("cant_pantallas"),
        sum_or_zero("butacas").alias("cant_butacas"),
    ]
    measures = [
        group_by_non_null_keys(
            cast_capacity_columns(read_common_rows(spark, data_dir, [source])),
            ["provincia"],
        ).agg(
            F.count("*").alias(f"n_{source}"),
            *(capacity_sums if source == CINEMA_SOURCE else []),
        )
        for source in SOURCES
    ]
    count_columns = (f"n_{source}" for source in SOURCES)
    return align_measures(measures, ["provincia"]).select(
        "provincia", *count_columns, "cant_pantallas", "cant_butacas"
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up venue and distinct category counts by town, department, province and country.

    Each row includes its share of the parent area. A venue with a null code is counted only at the levels above it.
    """
    keys = LEVELS["town"]
    counts = (
        read_table(spark, data_dir, "stored_venues").groupBy(*keys, "categoria").count()
    )
    # Add a zero-count row so the country total is present even when there are no venues.
    counts = counts.unionByName(
        spark.sql("SELECT 0L AS count"), allowMissingColumns=True
    )
    measures = F.sum("count").alias("cant_registros"), F.count_distinct(
        "categoria"
    ).alias("n_categories")
    areas = materialize(
        aggregate_grouping_sets(counts, LEVELS, *measures).withColumnRenamed(
            "grain", "level"
        )
    )

    path = F.array_compact(F.array(*keys))
    non_leaf_areas = areas.filter(F.col("level") != "town")
    parents = non_leaf_areas.select(
        path.alias("parent"), F.col("cant_registros").alias("n_parent")
    )
    children = areas.withColumn(
        "parent", F.when(F.size(path) > 0, F.slice(path, 1, F.size(path) - 1))
    )
    share = (F.col("cant_registros") / F.col("n_parent")).alias("share_of_parent")
    return lookup_join(children, parents, ["parent"], stored=True).select(
        *areas.columns, share
    )


def top_towns(spark: SparkSession, data_dir: str, *, ranks: int = 3) -> DataFrame:
    """Return the top towns by venue count per category and province, including ties, with their rank and share."""
    keys = ["categoria", "provincia"]
    venues = read_table(spark, data_dir, "stored_venues")
    towns = materialize(
        count_by_key(venues, [*keys, "cod_localidad"], "cant_registros")
    )
    # Rank the distinct venue counts instead of the towns: a group of n venues has fewer than sqrt(2n) of them.
    histogram = towns.groupBy(*keys, "cant_registros").count()
    rank_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("cant_registros"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.sum(F.col("cant_registros") * F.col("count")).over(
        Window.partitionBy(*keys)
    )
    ranked = histogram.withColumns(
        {
            "town_rank": F.coalesce(F.sum("count").over(rank_window), F.lit(0)) + 1,
            "share": F.col("cant_registros") / total,
        }
    )
    top_ranks = ranked.filter(F.col("town_rank") <= ranks).withColumn(
        "town_rank", F.col("town_rank").cast("int")
    )
    return lookup_join(
        towns, top_ranks.drop("count"), [*keys, "cant_registros"], "inner"
    )


def towns_without_cinema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towns with a museum or library but no cinema, along with their department's total screen count."""
    department = parent_code(F.col("cod_localidad"))
    towns = town_counts(read_common_rows(spark, data_dir)).withColumn(
        "id_departamento", department
    )
    # A department has at most 1,000 town codes, which bounds the window partition size.
    towns = towns.withColumn(
        "department_screens",
        F.sum("screens").over(Window.partitionBy("id_departamento")),
    )
    return towns.filter(F.col("n_cines") == 0).select(
        "cod_localidad",
        "id_departamento",
        "n_museos",
        "n_bibliotecas",
        "department_screens",
    )
