"""Individual aggregation and labeling steps used to build the cinema and indicator tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import LABEL_PUNCTUATION, key_label, strip_literals
from feedloom.operators.joins import align_measures
from feedloom.operators.ordered import number_rows
from feedloom.operators.summaries import (
    count_by_key,
    count_flag_by_key,
    pivot_counts,
    sum_by_key,
    value_counts_by_key,
)
from feedloom.plans.feeds import read_cinemas
from feedloom.plans.reports.cinemas import FLAG_COLUMNS, summarize_cinemas
from feedloom.plans.reports.counts import aggregate_at_indicator_grains
from feedloom.register import INCAA_YES
from feedloom.sources.tables import read_table


def capacity_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum screens and seats per province, returning 0 if all values are null."""
    sums = {"cant_pantallas": "pantallas", "cant_butacas": "butacas"}
    return sum_by_key(read_cinemas(spark, data_dir), ["provincia"], sums)


def flags_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each spelling of the film-institute (INCAA) flag per ownership sector."""
    return value_counts_by_key(
        read_cinemas(spark, data_dir), ["sector"], "espacio_incaa", "n_rows"
    )


def flag_columns_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the INCAA flag counts to one row per ownership sector and one column per common spelling."""
    return pivot_counts(
        read_cinemas(spark, data_dir), ["sector"], "espacio_incaa", FLAG_COLUMNS
    )


def institute_venues_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count INCAA venues per province, returning null if all flags are null."""
    cinemas = read_cinemas(spark, data_dir)
    return count_flag_by_key(
        cinemas, ["provincia"], "espacio_incaa", INCAA_YES, "cant_espacios_incaa"
    )


def capacity_with_venue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine current cinema capacity with stored venue counts for every province present in either."""
    venue_counts = count_by_key(
        read_table(spark, data_dir, "stored_venues"), ["provincia"], "cant_registros"
    )
    return align_measures(
        [capacity_per_province(spark, data_dir), venue_counts], ["provincia"]
    )


def ordered_cinema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add line numbers to the cinema summary, ordered by province."""
    summary = summarize_cinemas(read_cinemas(spark, data_dir))
    return number_rows(summary, ["provincia"], "line_no").select(
        "line_no", *summary.columns
    )


def venues_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored venues per category."""
    return count_by_key(
        read_table(spark, data_dir, "stored_venues"), ["categoria"], "cant_registros"
    )


def venues_per_category_and_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored venues per category and province, excluding those with a null province."""
    return count_by_key(
        read_table(spark, data_dir, "stored_venues"),
        ["categoria", "provincia"],
        "cant_registros",
    )


def unlabelled_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator counts at both grains with their raw grouping keys."""
    return aggregate_at_indicator_grains(read_table(spark, data_dir, "stored_venues"))


def venue_group_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored venue's category and province, the finest indicator grain, as a single label."""
    label = key_label(F.col("categoria"), F.col("provincia")).alias("label")
    return read_table(spark, data_dir, "stored_venues").select("id", label)


def unpunctuated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip apostrophes and parentheses from each stored venue's category and province, as in report labels."""
    keys = (
        strip_literals(F.col(name), *LABEL_PUNCTUATION).alias(name)
        for name in ("categoria", "provincia")
    )
    return read_table(spark, data_dir, "stored_venues").select("id", *keys)
