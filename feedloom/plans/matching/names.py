"""Exact and fuzzy matching of venue names within a town, after normalizing case, accents and punctuation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import fold
from feedloom.operators.columns import with_column_once
from feedloom.operators.joins import lookup_join
from feedloom.operators.similarity import edit_distance_pairs, trigram_pairs
from feedloom.plans.feeds import read_common_rows, filter_valid_rows
from feedloom.register import CONTACT_COLUMNS, SOURCES
from feedloom.scratch import materialize
from feedloom.sources.tables import read_table
from feedloom.sources.warehouse import Warehouse

MERGED_DETAILS = ("provincia", "domicilio", "cp", *CONTACT_COLUMNS)
SURVIVOR_TABLE = "surviving_ids"


def merge_duplicate_venues(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Deduplicate venues by category, town and normalized name, keeping the lowest id.

    Each attribute takes the first non-null value in id order. The table ``surviving_ids`` maps every original id
    to its surviving id. Records with a null town or an empty normalized name are never merged.
    """
    venues = read_table(spark, data_dir, "stored_venues").withColumn(
        "name", fold(F.col("nombre"))
    )
    keyed = venues.withColumn(
        "alone",
        F.when(F.col("cod_localidad").isNull() | (F.col("name") == ""), F.col("id")),
    )
    dedup_keys = ["categoria", "cod_localidad", "name", "alone"]
    first_value_aggs = map(_first_non_null, ("id", "nombre", *MERGED_DETAILS))
    merged = materialize(
        keyed.groupBy(*dedup_keys).agg(
            *first_value_aggs, F.count("*").alias("n_merged")
        )
    )

    survivors = merged.filter(F.col("n_merged") > 1).select(
        *dedup_keys, F.col("id").alias("surviving_id")
    )
    mapped = lookup_join(
        keyed.select("id", *dedup_keys),
        survivors,
        dedup_keys,
        null_safe=True,
        stored=True,
    )
    surviving_ids = mapped.select(
        "id", F.coalesce("surviving_id", "id").alias("surviving_id")
    )
    Warehouse(spark, target).publish(SURVIVOR_TABLE, surviving_ids)
    return merged.select(
        "id", "categoria", "cod_localidad", "nombre", *MERGED_DETAILS, "n_merged"
    )


def similar_venue_names(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """List name pairs in the same town with an edit distance of at most ``max_distance``, for review."""
    names = _count_normalized_names(read_table(spark, data_dir, "stored_venues"))
    return edit_distance_pairs(
        names, ["cod_localidad"], "name", max_distance
    ).selectExpr(
        "left.cod_localidad",
        "left.name AS name_a",
        "right.name AS name_b",
        "distance",
        "left.n AS n_a",
        "right.n AS n_b",
    )


def approx_cross_feed_matches(
    spark: SparkSession, data_dir: str, *, least_similarity: float = 0.75
) -> DataFrame:
    """Match venues in the same town across feeds by the trigram similarity of their names."""
    names = _count_normalized_names(
        filter_valid_rows(read_common_rows(spark, data_dir)), "source"
    ).drop("n")
    pairs = trigram_pairs(
        names, ["cod_localidad"], "name", "source", sorted(SOURCES), least_similarity
    )
    return pairs.selectExpr(
        "left.cod_localidad",
        "left.source AS source_a",
        "left.name AS name_a",
        "right.source AS source_b",
        "right.name AS name_b",
        "similarity",
    )


def _first_non_null(name: str) -> Column:
    return F.min_by(name, F.when(F.col(name).isNotNull(), F.col("id"))).alias(name)


def _count_normalized_names(venues: DataFrame, *keys: str) -> DataFrame:
    """Count venues (``n``) per town and non-empty normalized ``name``, so that duplicates are compared only once."""
    normalized = with_column_once(
        venues.dropna(subset="cod_localidad"), "name", fold(F.col("nombre"))
    )
    return (
        normalized.filter(F.col("name") != "")
        .groupBy("cod_localidad", *keys, "name")
        .agg(F.count("*").alias("n"))
    )
