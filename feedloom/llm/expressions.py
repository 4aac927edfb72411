"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace only.
WORD = r"[^\x20\x09-\x0D]+"

# The two halves of a 128-bit hash. A 64-bit hash would produce collisions in a corpus of billions of values.
DIGEST_COLUMNS = ["digest_high", "digest_low"]


def normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space."""
    return F.regexp_replace(text, r"[\x09-\x0D]", " ")


def split_words(text: Column) -> Column:
    """Return all matches of :data:`WORD`. Splitting on a literal character is faster than regex extraction."""
    return F.array_remove(F.split(normalize_whitespace(text), " "), "")


def compute_digest(value: Column) -> list[Column]:
    """Hash a value into the columns named by :data:`DIGEST_COLUMNS`."""
    return [
        F.xxhash64(F.lit(salt), value).alias(name)
        for salt, name in enumerate(DIGEST_COLUMNS)
    ]


def uniform(*values: Column) -> Column:
    """Hash ``values`` to a uniformly distributed number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2.0**52


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def positions(begin: Column, end: Column) -> Column:
    """Return the integers from ``begin`` (inclusive) to ``end`` (exclusive)."""
    return F.when(end > begin, F.sequence(begin, end - 1)).otherwise(F.array())


def window_starts(items: Column, width: int) -> Column:
    """Return the zero-based start index of each sliding window of ``width`` items."""
    return positions(F.lit(0), F.size(items) - (width - 1))


def window(items: Column, start: Column, width: int) -> list[Column]:
    """Get ``width`` consecutive items by index. Inside a lambda, ``slice`` would copy the whole array each time."""
    return [F.get(items, start + offset) for offset in range(width)]
