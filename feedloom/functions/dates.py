"""Date helpers for folder names and file timestamps. All are independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names as they appear in snapshot folders.
SPANISH_MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


def date_parts(date: Column) -> tuple[Column, Column, Column]:
    """Split a date into its day, month and year."""
    return F.dayofmonth(date), F.month(date), F.year(date)


def month_label_es(date: Column) -> Column:
    """Format a date as a Spanish month name and year, e.g. ``Abril-2024``."""
    month_name = F.element_at(F.lit(list(SPANISH_MONTHS)), F.month(date))
    return F.concat(month_name, F.lit("-"), F.date_format(date, "yyyy"))


def day_label(date: Column) -> Column:
    """Format a date as ``dd-MM-yyyy``, e.g. ``09-04-2024``."""
    return F.date_format(date, "dd-MM-yyyy")


def month_index(date: Column) -> Column:
    """Return a month index in which consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_end(index: Column) -> Column:
    """Return the last day of the month with the given :func:`month_index`."""
    return F.last_day(
        F.make_date(F.floor(index / 12).cast("int"), F.pmod(index, 12) + 1, F.lit(1))
    )


def timestamp_literal(timestamp: dt.datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Timezone-aware values are converted to UTC first."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(dt.UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a UTC ``timestamp_ntz``, rounded to the nearest microsecond."""
    # Scale the fractional part separately, as scaling the full value as a double would lose precision.
    whole_seconds = F.floor(seconds)
    micros = whole_seconds * 1_000_000 + F.rint((seconds - whole_seconds) * 1e6).cast(
        "bigint"
    )
    return F.timestamp_add(
        "MICROSECOND", micros, timestamp_literal(dt.datetime(1970, 1, 1))
    )
