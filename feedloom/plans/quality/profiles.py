"""Data profiling: missing values, placeholders, outliers and sampling for manual review."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.contacts import is_valid_email, is_valid_phone, is_valid_website
from feedloom.functions.text import null_if_missing
from feedloom.operators.columns import union_by_name
from feedloom.operators.joins import lookup_join
from feedloom.operators.quantiles import median_by_key
from feedloom.operators.sampling import stratified_sample
from feedloom.operators.summaries import most_frequent, sum_or_zero
from feedloom.plans.feeds import read_cinemas, read_feeds
from feedloom.register import CONTACT_COLUMNS
from feedloom.sources.tables import read_table

NEARLY_UNIQUE_COLUMNS = ("nombre", "domicilio", *CONTACT_COLUMNS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw feeds: null counts, missing-value token counts and value statistics."""
    unpivoted = union_by_name(
        feed.drop("row_no")
        .unpivot([], None, "column_name", "text")
        .withColumn("source", F.lit(source))
        for source, feed in read_feeds(spark, data_dir).items()
    )
    text = F.col("text")
    value = F.col("value")
    count = F.col("count")
    value_counts = (
        unpivoted.groupBy("source", "column_name", "text")
        .count()
        .withColumn("value", null_if_missing(text))
    )
    mode = most_frequent(value, count)
    return value_counts.groupBy("source", "column_name").agg(
        F.sum(count).alias("n_rows"),
        sum_or_zero(F.when(text.isNull(), count)).alias("n_null"),
        sum_or_zero(F.when(text.isNotNull() & value.isNull(), count)).alias("n_token"),
        F.count(value).alias("n_distinct"),
        F.max(F.length(value)).alias("max_length"),
        mode["value"].alias("top_value"),
        mode["count"].alias("top_count"),
    )


def frequent_values(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Detect placeholders: values that make up at least ``share`` of a column that should be nearly unique.

    A single pass builds a frequent-items sketch per source and column, and only the sketches are shuffled. The count
    error is under ``share / 10`` of the column's non-null values, so nothing below ``0.8 * share`` is reported.
    """
    snapshots = read_table(spark, data_dir, "venue_snapshots")
    unpivoted = snapshots.unpivot(
        "source", list(NEARLY_UNIQUE_COLUMNS), "column_name", "value"
    ).dropna()
    error = share / 10
    # The sketch's error is at most 3.5 divided by the number of items that it tracks.
    top_k = F.call_function(
        "approx_top_k",
        F.col("value"),
        F.lit(math.ceil(2 / share)),
        F.lit(math.ceil(3.5 / error)),
    )
    estimates = unpivoted.groupBy("source", "column_name").agg(
        top_k.alias("top"), F.count("*").alias("n_values")
    )
    item = F.inline("top").alias("frequent_value", "approx_count")
    candidates = estimates.select("source", "column_name", item, "n_values")
    return candidates.filter(
        F.col("approx_count") >= F.col("n_values") * (share - error)
    )


def contact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count venues with a valid phone, email or website, and those with none, per category and province."""
    validity_flags = read_table(spark, data_dir, "stored_venues").select(
        "categoria",
        "provincia",
        is_valid_phone(F.col("telefono")).alias("phone"),
        is_valid_email(F.col("mail")).alias("mail"),
        is_valid_website(F.col("web")).alias("web"),
    )
    return validity_flags.groupBy("categoria", "provincia").agg(
        F.count("*").alias("n_venues"),
        *(
            F.count_if(channel).alias(f"n_{channel}")
            for channel in ("phone", "mail", "web")
        ),
        F.count_if(~(F.col("phone") | F.col("mail") | F.col("web"))).alias(
            "n_unreachable"
        ),
    )


def capacity_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 4.0
) -> DataFrame:
    """Find cinemas whose seats per screen are more than ``factor`` times above or below their sector's median."""
    cinemas = read_cinemas(spark, data_dir).select(
        "row_no", "sector", "pantallas", "butacas"
    )
    capacities = cinemas.filter((F.col("pantallas") > 0) & F.col("butacas").isNotNull())
    capacities = capacities.withColumn(
        "seats_per_screen", F.try_divide("butacas", "pantallas")
    )
    medians = median_by_key(capacities, ["sector"], "seats_per_screen", "sector_median")
    ratio = F.col("seats_per_screen")
    median = F.col("sector_median")
    direction = F.when(ratio > median * factor, "high").when(
        ratio < median / factor, "low"
    )
    flagged = lookup_join(
        capacities, medians, ["sector"], "inner", null_safe=True
    ).withColumn("direction", direction)
    return flagged.filter(F.col("direction").isNotNull())


def audit_sample(
    spark: SparkSession, data_dir: str, *, size: int = 5, seed: int = 1
) -> DataFrame:
    """Sample ``size`` venues per category and province for manual review. Deterministic for a given seed."""
    venues = read_table(spark, data_dir, "stored_venues").select(
        "id", "categoria", "provincia", "nombre"
    )
    return stratified_sample(venues, ["categoria", "provincia"], "id", size, seed)
