"""Parse CSV files, each with its own header, from a DataFrame with one file ``body`` per row.

Each file remains a single row, with its records in an array, until the caller has validated it. Rejecting
a whole file because of one bad record therefore needs neither a shuffle nor a second read.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.csv_text import (
    detect_separator,
    is_malformed_record,
    split_fields,
    split_records,
)
from feedloom.functions.text import null_if_missing
from feedloom.operators.columns import with_column_once

# File-level parse errors in priority order. If several apply, the first is reported.
PARSE_ERRORS = (
    "not_utf8",
    "bad_quoting",
    "oversized_record",
    "no_header",
    "long_record",
)


def parse_bodies(files: DataFrame) -> DataFrame:
    """Replace ``body`` with ``header``, ``records`` and ``fault``.

    Each record is an array of fields in header order, with null for missing values. ``fault`` is null
    for a well-formed file, otherwise ``not_utf8``, ``bad_quoting``, ``no_header`` or ``long_record``.
    """
    text = _strip_bom().cast("string")
    parsed_df = _parse(
        with_column_once(files, "_is_utf8", F.is_valid_utf8(text)), text, F.lit(",")
    )
    parse_error = (
        F.when(~F.col("_is_utf8"), "not_utf8")
        .when(F.col("cut_off"), "bad_quoting")
        .when(F.col("header").isNull(), "no_header")
        .when(F.exists("records", _has_extra_fields), "long_record")
    )
    return with_column_once(parsed_df, "fault", parse_error).drop("_is_utf8", "cut_off")


def parse_bodies_leniently(files: DataFrame) -> DataFrame:
    """Replace ``body`` with ``header`` and ``records``, parsed on a best-effort basis.

    Invalid UTF-8 falls back to ``latin1``, and the ``separator`` may be a semicolon. Records with more fields
    than the header become null, preserving record positions. ``cut_off`` indicates that parsing stopped at a
    record with malformed quoting. File splits supply their own ``is_utf8`` and ``separator`` columns.
    """
    is_utf8 = (
        F.col("is_utf8")
        if "is_utf8" in files.columns
        else F.is_valid_utf8(_strip_bom().cast("string"))
    )
    with_encoding_df = with_column_once(files, "latin1", ~is_utf8)
    text = F.when(F.col("latin1"), F.decode(_strip_bom(), "ISO-8859-1")).otherwise(
        _strip_bom().cast("string")
    )
    separator = (
        F.col("separator") if "separator" in files.columns else detect_separator(text)
    )
    parsed_df = _parse(
        with_column_once(with_encoding_df, "separator", separator),
        text,
        F.col("separator"),
    )
    return parsed_df.withColumn(
        "records",
        F.transform(
            "records", lambda record: F.when(~_has_extra_fields(record), record)
        ),
    )


def align_columns(df: DataFrame, column_names: Column) -> DataFrame:
    """Select and reorder the fields of each record to match the array ``column_names``.

    Duplicate headers resolve to the first occurrence. Missing columns and missing trailing fields are null.
    """
    positions = F.transform(
        column_names, lambda name: (F.array_position("header", name) - 1).cast("int")
    )
    records = F.transform(
        "records",
        lambda record: F.transform(
            "_positions", lambda position: F.get(record, position)
        ),
    )
    return with_column_once(
        with_column_once(df, "_positions", positions), "records", records
    ).drop("_positions")


def _strip_bom() -> Column:
    body, bom = F.col("body"), F.lit(codecs.BOM_UTF8)
    return F.when(
        F.startswith(body, bom), F.substr(body, F.lit(len(codecs.BOM_UTF8) + 1))
    ).otherwise(body)


def _parse(files: DataFrame, text: Column, separator: Column) -> DataFrame:
    lines_df = with_column_once(files, "_lines", split_records(text, separator)).drop(
        "body"
    )
    last_is_malformed = is_malformed_record(
        F.try_element_at("_lines", F.lit(-1)), separator
    )
    lines_df = with_column_once(
        lines_df, "cut_off", F.coalesce(last_is_malformed, F.lit(False))
    )
    n_complete_lines = F.size("_lines") - F.col("cut_off").cast("int")
    header = F.when(n_complete_lines > 0, split_fields(F.get("_lines", 0), separator))
    records = F.transform(
        F.slice("_lines", 2, F.greatest(n_complete_lines - 1, F.lit(0))),
        lambda line: F.transform(split_fields(line, separator), null_if_missing),
    )
    return with_column_once(
        with_column_once(lines_df, "header", header), "records", records
    ).drop("_lines")


def _has_extra_fields(record: Column) -> Column:
    return F.size(record) > F.size("header")
