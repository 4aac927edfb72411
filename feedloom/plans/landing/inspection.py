"""Inspect landed files: load validation, header drift detection and column type inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.numbers import TYPE_CHECKS
from feedloom.operators.ordered import PartitionedSequences
from feedloom.plans.feed_files import (
    FEED_KEY,
    FILE_ORDER,
    filter_dated_files,
    filter_feed_files,
    validate_files,
    one_row_per_file,
    open_landing,
)
from feedloom.register import TEXT_HEADERS
from feedloom.scratch import materialize
from feedloom.sources.csv_files import parse_files


def file_load_gate(
    spark: SparkSession, data_dir: str, *, landing_root: str | None = None
) -> DataFrame:
    """Validate each landed file for loading. One invalid record rejects its file without affecting other files."""
    landing = open_landing(spark, data_dir, landing_root)
    validated_df = one_row_per_file(
        validate_files(landing, filter_feed_files(landing.listing()))
    )
    return validated_df.select(
        "file_path", "source", "verdict", "n_records", "missing_headers", "n_invalid"
    )


def header_drift(
    spark: SparkSession, data_dir: str, *, landing_root: str | None = None
) -> DataFrame:
    """Report snapshots with columns added, removed or reordered since the feed's previous well-formed snapshot."""
    landing = open_landing(spark, data_dir, landing_root)
    well_formed_df = one_row_per_file(
        parse_files(landing, filter_dated_files(landing.listing()))
    ).filter(F.col("fault").isNull())
    sequences = PartitionedSequences.of(
        materialize(well_formed_df.select(*FEED_KEY, *FILE_ORDER, "header")),
        FEED_KEY,
        FILE_ORDER,
    )
    lagged_df = sequences.with_last_before(
        "previous", F.struct("file_path", "header")
    ).rows
    current_header = F.col("header")
    previous_header = F.col("previous.header")
    return lagged_df.filter(current_header != previous_header).select(
        "file_path",
        F.col("previous.file_path").alias("previous_path"),
        F.sort_array(F.array_except(current_header, previous_header)).alias("added"),
        F.sort_array(F.array_except(previous_header, current_header)).alias("removed"),
        (
            F.array_intersect(current_header, previous_header)
            != F.array_intersect(previous_header, current_header)
        ).alias("reordered"),
    )


def csv_inferred_types(
    spark: SparkSession, data_dir: str, *, landing_root: str | None = None
) -> DataFrame:
    """Infer the type of every column of every well-formed file from all its values.

    ``read_type`` differs from ``inferred_type`` where phone numbers and postcodes must be read as text.
    """
    landing = open_landing(spark, data_dir, landing_root)
    chunks_df = parse_files(landing, filter_feed_files(landing.listing())).filter(
        F.col("fault").isNull()
    )
    values_df = chunks_df.select(
        "file_path",
        F.size("records").alias("n_records"),
        F.inline(F.transform("header", _column_struct)),
    )
    column_stats_df = values_df.groupBy("file_path", "column_no", "column_name").agg(
        F.sum(F.size("values")).alias("n_values"),
        F.sum(F.col("n_records") - F.size("values")).alias("n_missing"),
        *(
            F.bool_and(F.forall("values", predicate)).alias(type_name)
            for type_name, predicate in TYPE_CHECKS.items()
        ),
    )
    matching_types = (F.when(F.col(type_name), type_name) for type_name in TYPE_CHECKS)
    inferred_type = F.coalesce(
        F.when(F.col("n_values") == 0, "empty"), *matching_types, F.lit("text")
    )
    read_type = F.when(F.col("column_name").isin(*TEXT_HEADERS), "text").otherwise(
        inferred_type
    )
    return column_stats_df.withColumns(
        {"inferred_type": inferred_type, "read_type": read_type}
    ).drop(*TYPE_CHECKS)


def _column_struct(name: Column, position: Column) -> Column:
    values = F.array_compact(
        F.transform("records", lambda record: F.get(record, position))
    )
    return F.struct(
        (position + 1).alias("column_no"),
        name.alias("column_name"),
        values.alias("values"),
    )
