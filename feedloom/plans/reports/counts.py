"""Record counts per category, province, feed and data provider."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import report_label
from feedloom.operators.ordered import number_rows
from feedloom.operators.summaries import count_by_key, aggregate_grouping_sets
from feedloom.plans.feeds import read_common_rows
from feedloom.register import INDICATOR_TABLE
from feedloom.sources.tables import read_table
from feedloom.sources.warehouse import Warehouse


def aggregate_at_indicator_grains(
    venues: DataFrame, *measures: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per category, with ``provincia`` null, and per category and province.

    Venues with a null province are included only at the category grain. ``measures`` defaults to a row count.
    """
    grains = {
        "category": [*within, "categoria"],
        "province": [*within, "categoria", "provincia"],
    }
    return aggregate_grouping_sets(
        venues, grains, *(measures or [F.count("*").alias("cant_registros")])
    ).drop("grain")


def indicator_label() -> Column:
    """Build the label column for the output of :func:`aggregate_at_indicator_grains`."""
    return report_label(F.col("categoria"), F.col("provincia")).alias("descripcion")


def count_indicators(venues: DataFrame) -> DataFrame:
    """Build the indicator table. Labels are added after aggregation, so groups with the same label are not merged."""
    return aggregate_at_indicator_grains(venues).select(
        indicator_label(), "cant_registros"
    )


def indicators(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite ``indicadores`` with stored venue counts per category and per category and province."""
    venues = read_table(spark, data_dir, "stored_venues")
    return Warehouse(spark, target).publish(INDICATOR_TABLE, count_indicators(venues))


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add line numbers to the indicator counts: categories, then category-province pairs, each ordered by raw keys."""
    counts = aggregate_at_indicator_grains(read_table(spark, data_dir, "stored_venues"))
    lines = counts.withColumn("is_pair", F.col("provincia").isNotNull())
    numbered = number_rows(lines, ["is_pair", "categoria", "provincia"], "line_no")
    return numbered.select(
        "line_no", "categoria", "provincia", indicator_label(), "cant_registros"
    )


def size_by_datasource(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite ``size_by_datasource`` with counts of all feed rows by feed, by data provider and by both."""
    grains = {
        "source": ["source"],
        "fuente": ["fuente"],
        "source_fuente": ["source", "fuente"],
    }
    counts = aggregate_grouping_sets(
        read_common_rows(spark, data_dir), grains, F.count("*").alias("cant_registros")
    )
    return Warehouse(spark, target).publish("size_by_datasource", counts)


def size_by_category(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite ``size_by_category`` with counts of all feed rows per non-null category."""
    counts = count_by_key(
        read_common_rows(spark, data_dir), ["categoria"], "cant_registros"
    )
    return Warehouse(spark, target).publish("size_by_category", counts)
