"""Build and parse snapshot paths: ``<portal>/<source>/<month folder>/<source>-<date>.csv``."""

from __future__ import annotations

import enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.dates import date_parts, day_label, month_label_es

_MAX_FILE_NAME_BYTES = 255
_DATE_SUFFIX = "-dd-mm-yyyy.csv"


class Layout(enum.Enum):
    """Date formats used in landing paths."""

    MONTH_NAME = "cines/Abril-2024/cines-09-04-2024.csv"
    NUMERIC = "cines/2024-4/cines-9-4-2024.csv"


def snapshot_path(
    portal: Column, source: Column, date: Column, layout: Layout
) -> Column:
    """Build the path of a feed's daily snapshot, relative to the landing root."""
    if layout is Layout.MONTH_NAME:
        folder = month_label_es(date)
        date_label = day_label(date)
    else:
        day_of_month, month, year = (part.cast("string") for part in date_parts(date))
        folder = _joined("-", year, month)
        date_label = _joined("-", day_of_month, month, year)
    return _joined(
        "/",
        portal,
        source,
        folder,
        F.concat(_joined("-", source, date_label), F.lit(".csv")),
    )


def is_safe_landing_path(portal: Column, source: Column) -> Column:
    """Check that both values are valid folder names, preventing path traversal outside the landing root."""
    return _is_folder_name(portal, _MAX_FILE_NAME_BYTES) & _is_folder_name(
        source, _MAX_FILE_NAME_BYTES - len(_DATE_SUFFIX)
    )


def folder_at(path: Column, depth: int) -> Column:
    """Return the folder name at zero-based ``depth`` in a file path, or null if the path is too shallow."""
    segments = F.split(path, "/")
    return F.when(F.size(segments) > depth + 1, F.get(segments, depth))


def file_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def parse_file_name_date(name: Column, source: Column) -> Column:
    """Parse the date from a name matching exactly ``<source>-<day>-<month>-<year>.csv``, or return null."""
    suffix = name.substr(F.length(source) + 1, F.length(name))
    parts = F.split(suffix, "[-.]")
    day, month, year = (F.get(parts, index).try_cast("int") for index in (1, 2, 3))
    is_valid_name = name.startswith(source) & suffix.rlike(
        r"\A-[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\.csv\z"
    )
    timestamp = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(is_valid_name, timestamp.cast("date"))


def _is_folder_name(name: Column, max_bytes: int) -> Column:
    return name.rlike(r"\A(?!\.\.?\z)[^/\x00]+\z") & (F.octet_length(name) <= max_bytes)


def _joined(separator: str, first: Column, *rest: Column) -> Column:
    """Concatenate columns with a separator. Unlike ``concat_ws``, return null if any input is null."""
    return F.concat(
        first, *(column for part in rest for column in (F.lit(separator), part))
    )
