"""Numeric parsing, type inference and helpers for small numeric arrays."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_value(text: Column) -> Column:
    """Parse text using the rules of a database ``integer`` column, returning null for invalid input.

    A sign, leading zeros, surrounding spaces and a fractional part are allowed. Values are rounded half
    away from zero, and the result must fit in 32 bits.
    """
    is_numeric = text.rlike(r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z")
    return F.when(is_numeric, text.try_cast("decimal(10,0)").try_cast("int"))


def fits_integer(text: Column) -> Column:
    """Check whether untrimmed text is a valid 64-bit integer."""
    return text.rlike(r"\A[+-]?[0-9]+\z") & text.try_cast("bigint").isNotNull()


def fits_float(text: Column) -> Column:
    """Check whether untrimmed text is a decimal number with an optional exponent."""
    return text.rlike(r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z")


def fits_boolean(text: Column) -> Column:
    """Check whether untrimmed text is ``true`` or ``false`` (case-insensitive)."""
    return text.rlike(r"(?i)\A(?:true|false)\z")


# Type inference picks the first type that matches every value in a column, falling back to string.
TYPE_CHECKS = {"integer": fits_integer, "float": fits_float, "boolean": fits_boolean}
SPARK_TYPES = {"integer": "bigint", "float": "double", "boolean": "boolean"}


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>`` from a single literal, as ``lit`` would create one per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def array_median(values: Column) -> Column:
    """Return the median of an array (the mean of the two middle values for even sizes), or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower = F.get(sorted_values, F.shiftright(size - 1, 1))
    upper = F.get(sorted_values, F.shiftright(size, 1))
    return (lower + upper) / 2
