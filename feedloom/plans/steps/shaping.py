"""Steps that transform raw feeds into venue rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.contacts import compose_phone
from feedloom.operators.columns import (
    drop_columns,
    normalize_null_tokens,
    with_null_columns,
    project_columns,
    rename_columns,
    with_load_timestamp,
)
from feedloom.operators.conform import conform_source
from feedloom.plans.feeds import (
    common_rows,
    read_common_rows,
    read_feed,
    read_feeds,
    filter_valid_rows,
)
from feedloom.plans.loading.publishing import with_ids
from feedloom.plans.loading.venues import read_existing_venues
from feedloom.register import (
    COMMON_COLUMNS,
    DEFAULT_RUN_TIME,
    RULES,
    VENUE_COLUMNS,
    feed_spec,
)
from feedloom.sources.warehouse import Warehouse

FEED_ROWS_TABLE = "feed_rows"


def renamed_feed(
    spark: SparkSession, data_dir: str, *, source: str = "museos"
) -> DataFrame:
    """Return a feed with its columns renamed to match the common schema."""
    return rename_columns(
        read_feed(spark, data_dir, source), feed_spec(source).lower_cased().renames
    )


def cinemas_with_empty_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cinema feed with null phone and email columns, as in the venue table."""
    return with_null_columns(read_feed(spark, data_dir, "cines"), ["telefono", "mail"])


def feed_with_nulls(
    spark: SparkSession, data_dir: str, *, source: str = "bibliotecas"
) -> DataFrame:
    """Return a feed with empty strings and tokens such as ``N/A`` normalized to null."""
    feed = read_feed(spark, data_dir, source)
    return normalize_null_tokens(
        feed, [name for name in feed.columns if name != "row_no"]
    )


def feed_in_common_schema(
    spark: SparkSession, data_dir: str, *, source: str = "cines"
) -> DataFrame:
    """Conform a feed to the common schema without changing its values."""
    spec = feed_spec(source).lower_cased()
    return conform_source(
        read_feed(spark, data_dir, source), spec, COMMON_COLUMNS, keep=["row_no"]
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the three feeds in the common schema, before validation."""
    return drop_columns(read_common_rows(spark, data_dir), ["feed_no"])


def joined_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's area code and number along with the combined ``phone``."""
    phone = compose_phone(F.col("cod_area"), F.col("telefono")).alias("phone")
    return read_common_rows(spark, data_dir).select(
        "source", "row_no", "cod_area", "telefono", phone
    )


def museums_without_area_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the museum feed with the area code merged into the phone number and ``cod_area`` dropped."""
    feed = normalize_null_tokens(
        read_feed(spark, data_dir, "museos"), ["cod_area", "telefono"]
    )
    return drop_columns(
        feed.withColumn(
            "telefono", compose_phone(F.col("cod_area"), F.col("telefono"))
        ),
        ["cod_area"],
    )


def accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that satisfy the table's constraints, cast to its column types."""
    return project_columns(
        filter_valid_rows(read_common_rows(spark, data_dir)),
        ["source", "row_no", *RULES.columns],
    )


def venue_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the twelve venue columns from the valid rows, in schema order."""
    return project_columns(
        filter_valid_rows(read_common_rows(spark, data_dir)), VENUE_COLUMNS
    )


def venue_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``id`` that a refresh assigns to each valid row, for tracing a venue back to its feed."""
    return with_ids(filter_valid_rows(read_common_rows(spark, data_dir))).select(
        "id", "source", "row_no"
    )


def rows_with_load_time(
    spark: SparkSession, data_dir: str, *, run_time: dt.datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each feed row's venue name with the run's load timestamp."""
    return with_load_timestamp(
        read_common_rows(spark, data_dir).select("source", "row_no", "nombre"),
        "creado",
        run_time,
    )


def archive_feed_rows(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Append every row of each feed, valid or not, to ``feed_rows`` and return the updated table."""
    with Warehouse(spark, target).release() as release:
        for source, feed in read_feeds(spark, data_dir).items():
            release.append(
                FEED_ROWS_TABLE, drop_columns(common_rows({source: feed}), ["feed_no"])
            )
        return release.read(FEED_ROWS_TABLE)


def published_venues(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Read the full venue table with its declared types from ``target``, falling back to ``stored_venues``."""
    return read_existing_venues(Warehouse(spark, target).current(), data_dir)
