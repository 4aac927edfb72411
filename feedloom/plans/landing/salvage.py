"""Recover valid records from files that failed load validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import ascii_lower
from feedloom.plans.feed_files import (
    Landing,
    common_headers,
    filter_feed_files,
    explode_file_records,
    is_refused,
    validate_files,
    open_landing,
    headers_for_source,
    rejected_files,
)
from feedloom.plans.feeds import filter_valid_rows
from feedloom.register import VENUE_COLUMNS
from feedloom.scratch import materialize
from feedloom.sources.csv_bodies import align_columns, parse_bodies_leniently
from feedloom.sources.csv_files import parse_files
from feedloom.sources.warehouse import Warehouse

REPORT_TABLE = "salvage_report"


def salvage_files(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_root: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return the valid records of rejected files in the conformed schema, with their original record numbers.

    Tolerates Latin-1 encoding, semicolon delimiters and missing or differently cased headers. Drops overlong and
    invalid records, and everything from the first record with malformed quoting onward. The ``salvage_report``
    table records what was tolerated and what was dropped for each file. Large files are read in chunks.
    """
    landing = open_landing(spark, data_dir, landing_root)
    reparsed_df = materialize(
        parse_files(
            landing, _read_rejected_files(landing), _reparse_files, semicolons=True
        )
    )
    Warehouse(spark, target).publish(REPORT_TABLE, _build_salvage_report(reparsed_df))
    return filter_valid_rows(explode_file_records(reparsed_df, "file_path")).select(
        "file_path", "record_no", *VENUE_COLUMNS
    )


def _read_rejected_files(landing: Landing) -> DataFrame:
    files_df = filter_feed_files(landing.listing())
    metadata_cols = ["file_path", "source", "n_bytes"]
    if "body" not in files_df.columns:
        return materialize(
            rejected_files(validate_files(landing, files_df), metadata_cols)
        )
    # The listing already includes the body, and passing it through is cheaper than joining it back in.
    validated_df = validate_files(
        landing, files_df.withColumn("original", F.col("body"))
    )
    return rejected_files(validated_df, [*metadata_cols, "original"]).withColumnRenamed(
        "original", "body"
    )


def _reparse_files(files: DataFrame) -> DataFrame:
    required_headers = headers_for_source(lambda spec: spec.required)
    raw_header = F.coalesce("header", F.array())
    normalized_header = F.transform(raw_header, ascii_lower)
    missing_headers = F.filter(
        required_headers,
        lambda name: ~F.array_contains(normalized_header, ascii_lower(name)),
    )
    parsed_df = parse_bodies_leniently(files).withColumns(
        {
            "absent_headers": missing_headers,
            "respelled_headers": F.array_except(
                F.array_except(required_headers, raw_header), missing_headers
            ),
            "n_too_long": F.size(F.filter("records", F.isnull)),
            "header": normalized_header,
        }
    )
    return align_columns(parsed_df, F.transform(common_headers(), ascii_lower)).drop(
        "header"
    )


def _build_salvage_report(reparsed_df: DataFrame) -> DataFrame:
    """Count recovered and dropped records per file. Everything after malformed quoting counts as one dropped record."""
    group_cols = [
        "file_path",
        "source",
        "reason",
        "latin1",
        "separator",
        "absent_headers",
        "respelled_headers",
    ]
    counts_df = reparsed_df.withColumn(
        "n_refused", F.size(F.filter("records", is_refused))
    )
    return counts_df.groupBy(*group_cols).agg(
        F.bool_or("cut_off").alias("cut_off"),
        F.sum("n_too_long").alias("n_too_long"),
        F.sum(F.size("records") - F.col("n_refused")).alias("n_recovered"),
        (F.sum("n_refused") + F.count_if("cut_off")).alias("n_dropped"),
    )
