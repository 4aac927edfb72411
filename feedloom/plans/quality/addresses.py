"""Address parsing and standardization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.addresses import (
    ADDRESS_PARTS,
    split_address,
    standard_street_type,
)
from feedloom.functions.text import ascii_lower, fold
from feedloom.operators.columns import union_by_name, with_column_once
from feedloom.operators.joins import lookup_join
from feedloom.operators.summaries import group_by_non_null_keys, most_frequent
from feedloom.scratch import materialize
from feedloom.sources.tables import read_table

_STREETS = ("street", "corner", "second_corner")


def standardize_addresses(
    spark: SparkSession, data_dir: str, *, table: str = "stored_venues"
) -> DataFrame:
    """Parse venue addresses, using one canonical spelling per street and town. See :func:`standardize`."""
    return standardize(read_table(spark, data_dir, table))


def standardize_address_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize manually entered addresses and fill in missing street types."""
    return standardize(read_table(spark, data_dir, "address_entries"), fill_types=True)


def standardize(addresses: DataFrame, *, fill_types: bool = False) -> DataFrame:
    """Parse every ``domicilio`` into street type, street, number, cross streets, unit and district.

    Each street takes its most frequent spelling in the town, counting both main and cross street occurrences;
    spellings are equivalent if they differ only in case, accents and punctuation. With ``fill_types``, a missing
    street type is filled from the street's other occurrences in the town, unless they conflict: an avenue and a
    lane may share a name. ``standard_address`` holds the reassembled address. All parts are null where the address
    is missing or a placeholder.
    """
    parsed = materialize(
        _parse_address_parts(addresses.select("id", "cod_localidad", "domicilio"))
    )
    street_lookup = materialize(_build_street_lookup(parsed, fill_types))
    for street in _STREETS:
        lookup = street_lookup.withColumnRenamed("key", f"{street}_key")
        standardized_cols = {
            street: F.coalesce("spelling", street),
            f"{street}_type": F.coalesce(f"{street}_type", "type"),
        }
        parsed = lookup_join(
            parsed, lookup, ["cod_localidad", f"{street}_key"], stored=True
        )
        parsed = parsed.withColumns(standardized_cols).drop("spelling", "type")
    street, corner, second_corner = (
        F.when(F.col(name).isNotNull(), F.concat_ws(" ", f"{name}_type", name))
        for name in _STREETS
    )
    cross_streets = F.coalesce(
        F.concat(F.lit("entre "), corner, F.lit(" y "), second_corner),
        F.concat(F.lit("y "), corner),
    )
    formatted = F.concat_ws(
        ", ",
        F.concat_ws(
            " - ", F.concat_ws(" ", street, "number", cross_streets), "district"
        ),
        "unit",
    )
    standard_address = F.when(F.col("street").isNotNull(), formatted).alias(
        "standard_address"
    )
    return parsed.select(
        "id", "cod_localidad", "domicilio", *ADDRESS_PARTS, standard_address
    )


def _parse_address_parts(venues: DataFrame) -> DataFrame:
    split_df = with_column_once(venues, "parts", split_address(F.col("domicilio")))
    parts = {
        name: F.nullif(F.get("parts", position), F.lit(""))
        for position, name in enumerate(ADDRESS_PARTS)
    }
    parts["number"] = F.regexp_replace(ascii_lower(parts["number"]), r"km\.? ?", "km ")
    for street in _STREETS:
        parts[f"{street}_type"] = standard_street_type(parts[f"{street}_type"])
        parts[f"{street}_key"] = F.nullif(fold(parts[street]), F.lit(""))
    return split_df.withColumns(parts).drop("parts")


def _build_street_lookup(parsed: DataFrame, fill_types: bool) -> DataFrame:
    """Return the canonical ``spelling`` and ``type`` only for streets that need one, to keep the lookup small."""
    occurrences = union_by_name(
        parsed.selectExpr(
            "cod_localidad",
            f"{street}_key AS key",
            f"{street} AS spelling",
            f"{street}_type AS type",
        )
        for street in _STREETS
    )
    spellings = group_by_non_null_keys(
        occurrences, ["cod_localidad", "key", "spelling"]
    ).agg(
        F.count("*").alias("n"),
        F.count("type").alias("n_typed"),
        F.min("type").alias("first_type"),
        F.max("type").alias("last_type"),
    )
    should_fill_type = (
        F.lit(fill_types)
        & (F.sum("n_typed") < F.sum("n"))
        & (F.min("first_type") == F.max("last_type"))
    )
    street_lookup = spellings.groupBy("cod_localidad", "key").agg(
        F.when(
            F.count("*") > 1, most_frequent(F.col("spelling"), F.col("n"))["value"]
        ).alias("spelling"),
        F.when(should_fill_type, F.min("first_type")).alias("type"),
    )
    return street_lookup.dropna(how="all", subset=["spelling", "type"])
