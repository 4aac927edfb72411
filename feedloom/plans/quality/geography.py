"""Validate and impute venue geography using other venues in the same town or province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import fold
from feedloom.operators.joins import lookup_join
from feedloom.operators.summaries import (
    most_frequent,
    count_by_key,
    mode_by_key,
    aggregate_grouping_sets,
)
from feedloom.plans.reports.places import parent_code
from feedloom.scratch import materialize
from feedloom.sources.tables import read_table

# Columns that are functionally dependent on the town code.
TOWN_COLUMNS = ("id_provincia", "id_departamento", "provincia", "localidad")


def most_common_town_values(venues: DataFrame) -> DataFrame:
    """Compute the mode of each town column per town code.

    ``<column>_vote`` holds the mode and its count, and ``<column>_voters`` the number of non-null values.
    """
    counts = aggregate_grouping_sets(
        venues,
        {name: ["cod_localidad", name] for name in TOWN_COLUMNS},
        F.count("*").alias("n"),
    )
    return counts.groupBy("cod_localidad").agg(
        *(
            most_frequent(F.col(name), F.col("n")).alias(f"{name}_vote")
            for name in TOWN_COLUMNS
        ),
        *(
            F.sum(F.when(F.col("grain") == name, F.col("n"))).alias(f"{name}_voters")
            for name in TOWN_COLUMNS
        ),
    )


def geography_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geography values that differ from the strict majority among venues with the same town code."""
    venues = read_table(spark, data_dir, "stored_venues").select(
        "id", "cod_localidad", *TOWN_COLUMNS
    )
    conflicts = []
    for name in TOWN_COLUMNS:
        actual, mode = F.col(name), F.col(f"{name}_vote")
        is_conflict = (actual != mode["value"]) & (
            mode["count"] * 2 > F.col(f"{name}_voters")
        )
        details = F.struct(
            F.lit(name).alias("column_name"),
            "cod_localidad",
            actual.cast("string").alias("found_value"),
            mode["value"].cast("string").alias("expected_value"),
            mode["count"].alias("n_expected"),
        )
        conflicts.append(F.when(is_conflict, details))
    with_modes = lookup_join(
        venues, most_common_town_values(venues), ["cod_localidad"], "inner"
    )
    return with_modes.select("id", F.inline(F.array(*conflicts))).filter(
        F.col("column_name").isNotNull()
    )


def fill_missing_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null geography columns with the mode of matching venues. Non-null values are never overwritten.

    A missing town code is imputed by province and town name, and the other columns by town code.
    """
    columns = ["cod_localidad", *TOWN_COLUMNS]
    venues = read_table(spark, data_dir, "stored_venues").select("id", *columns)
    join_keys = ["provincia", "localidad"]
    code_lookup = mode_by_key(venues, join_keys, "cod_localidad", "voted_code")

    null_count = sum(F.col(name).isNull().cast("int") for name in columns)
    with_null_count = venues.withColumn("n_gaps", null_count)
    # Most venues have no nulls, so only the incomplete rows are joined.
    with_codes = lookup_join(
        with_null_count.filter("n_gaps > 0"), code_lookup, join_keys
    )
    with_codes = with_codes.withColumn(
        "cod_localidad", F.coalesce("cod_localidad", "voted_code")
    )
    imputed = lookup_join(
        with_codes, most_common_town_values(venues), ["cod_localidad"]
    )
    imputed = imputed.withColumns(
        {name: F.coalesce(name, f"{name}_vote.value") for name in TOWN_COLUMNS}
    )
    all_venues = with_null_count.filter("n_gaps = 0").unionByName(
        imputed.select(*with_null_count.columns)
    )
    return all_venues.select(
        "id", *columns, (F.col("n_gaps") - null_count).alias("n_filled")
    )


def code_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find venues whose town, department and province codes do not form a consistent hierarchy.

    If two of the three codes are consistent, the third is reported in ``suspect``.
    """
    town = F.col("cod_localidad")
    department = F.col("id_departamento")
    province = F.col("id_provincia")
    # For each code column, whether the other two are consistent with each other.
    others_match = {
        "id_provincia": parent_code(town) == department,
        "id_departamento": parent_code(parent_code(town)) == province,
        "cod_localidad": parent_code(department) == province,
    }
    suspect = F.coalesce(
        *(F.when(condition, name) for name, condition in others_match.items())
    )
    inconsistent = read_table(spark, data_dir, "stored_venues").filter(
        ~F.least(*others_match.values())
    )
    return inconsistent.select(
        "id", town, department, province, suspect.alias("suspect")
    )


def province_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each province name spelling as ``standard``, ``variant`` or ``conflict`` for its province code."""
    venues = read_table(spark, data_dir, "stored_venues")
    spellings = materialize(
        count_by_key(venues, ["id_provincia", "provincia"], "n_rows")
    )
    spelling = F.col("provincia")
    standard = F.col("standard_name")
    top_spelling = most_frequent(spelling, F.col("n_rows"))["value"]
    standard_names = spellings.groupBy("id_provincia").agg(
        top_spelling.alias("standard_name")
    )
    relation = (
        F.when(spelling == standard, "standard")
        .when(fold(spelling) == fold(standard), "variant")
        .otherwise("conflict")
    )
    return lookup_join(spellings, standard_names, ["id_provincia"], "inner").withColumn(
        "relation", relation
    )
