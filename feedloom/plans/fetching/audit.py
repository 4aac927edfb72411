"""Audits for problems that a download's HTTP status does not reveal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.paths import is_safe_landing_path
from feedloom.operators.joins import lookup_join
from feedloom.operators.summaries import group_by_non_null_keys
from feedloom.plans.feed_files import (
    FEED_KEY,
    is_loadable,
    validate_bodies,
    rejection_reason,
)
from feedloom.plans.fetching.downloads import ENTRY_COLUMNS
from feedloom.register import SOURCES
from feedloom.scratch import materialize
from feedloom.sources.tables import read_table
from feedloom.sources.transport import is_success


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manifest before downloading, returning one row per entry and ``problem``.

    Problems are ``unknown_source``, ``unfit_name`` (unsafe folder name), ``no_address`` (missing or invalid URL),
    ``repeated`` (duplicate of an earlier entry) and ``second_url`` (additional URL for the same feed).
    """
    manifest_df = read_table(spark, data_dir, "feed_manifest").select(*ENTRY_COLUMNS)
    urls_df = materialize(
        group_by_non_null_keys(manifest_df, [*FEED_KEY, "url"]).agg(
            F.min("ordinal").alias("first_of_url")
        )
    )
    feeds_df = urls_df.groupBy(*FEED_KEY).agg(
        F.min("first_of_url").alias("first_of_feed")
    )
    checks = {
        "unknown_source": ~F.col("source").isin(*SOURCES),
        "unfit_name": ~is_safe_landing_path(F.col("portal"), F.col("source")),
        "no_address": F.col("url").isNull() | ~F.col("url").rlike("(?i)^https?://[^/]"),
        "repeated": F.col("ordinal") > F.col("first_of_url"),
        "second_url": F.col("first_of_url") > F.col("first_of_feed"),
    }
    problem = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    entries_df = lookup_join(
        lookup_join(manifest_df, urls_df, [*FEED_KEY, "url"], stored=True),
        feeds_df,
        FEED_KEY,
    )
    return entries_df.select(*ENTRY_COLUMNS, problem.alias("problem")).dropna(
        subset="problem"
    )


def unloadable_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List successful downloads that cannot be loaded, such as HTTP 200 error pages, with the rejection reason."""
    manifest_df = read_table(spark, data_dir, "feed_manifest")
    urls_df = (
        manifest_df.filter(F.col("source").isin(*SOURCES))
        .select("url", "source")
        .distinct()
    )
    successes_df = read_table(spark, data_dir, "feed_responses").filter(is_success())
    rejected_df = validate_bodies(
        lookup_join(successes_df, urls_df, ["url"], "inner")
    ).filter(~is_loadable())
    return rejected_df.select(
        "response_id", "url", "fetched_at", "source", rejection_reason()
    ).distinct()
