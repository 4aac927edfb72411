"""String helpers for missing values, labels and comparison keys."""

from __future__ import annotations

import functools
import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values treated as null: the empty string and the default pandas NA tokens.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters stripped from report labels.
LABEL_PUNCTUATION = "'()"

# No character after the Unicode Letterlike Symbols block decomposes to an ASCII letter or digit.
_MAX_FOLDABLE_CODE_POINT = 0x214F


def null_if_missing(value: Column) -> Column:
    """Replace missing-value tokens with null. Placeholders such as ``s/d`` are left unchanged."""
    return F.when(~value.isin(*MISSING_TOKENS), value)


def key_label(*keys: Column) -> Column:
    """Format a grouping key as ``a`` or ``a, b``, skipping nulls."""
    return F.concat_ws(", ", *keys)


def strip_literals(value: Column, *literals: str) -> Column:
    """Remove all occurrences of ``literals``, matched as plain strings rather than regexes."""
    return functools.reduce(
        lambda text, literal: F.replace(text, F.lit(literal)), literals, value
    )


def report_label(*keys: Column) -> Column:
    """Format a grouping key as a report label. Different keys can share a label, so never group by it."""
    return strip_literals(key_label(*keys), *LABEL_PUNCTUATION)


def ascii_lower(value: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def fold(value: Column) -> Column:
    """Normalize text to words of a-z and 0-9 for matching that ignores case, accents and punctuation.

    Equivalent to applying NFD decomposition, removing combining marks, lowercasing, and
    collapsing each run of other characters into a single space between words.
    """
    folded = F.translate(
        F.regexp_replace(value, r"\p{M}+", ""), *_build_accent_fold_map()
    )
    return F.trim(F.regexp_replace(folded, "[^a-z0-9]+", " "))


def undo_double_encoding(value: Column) -> Column:
    """Repair UTF-8 decoded as Latin-1 (mojibake), e.g. ``CÃ³rdoba`` to ``Córdoba``. Return null for other text."""
    maybe_mojibake = value.rlike(r"\A[\x00-\x7F]*+[\x80-\xFF][\x00-\xFF]*+\z")
    return F.when(
        maybe_mojibake,
        F.try_validate_utf8(F.encode(value, "ISO-8859-1").cast("string")),
    )


def ngrams(value: Column, n: int) -> Column:
    """Return all character n-grams, including duplicates. Text shorter than ``n`` produces an empty array."""
    return F.regexp_extract_all(value, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)


def ngram_bitmask(value: Column, n: int) -> Column:
    """Hash n-grams into a 64-bit mask. Hamming distance is a lower bound on the number of differing n-grams."""
    return F.aggregate(
        ngrams(value, n),
        F.lit(0).cast("bigint"),
        lambda mask, ngram: mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash(ngram))
        ),
    )


@functools.cache
def _build_accent_fold_map() -> tuple[str, str]:
    """Map accented and uppercase letters to lowercase ASCII for ``translate``, as Spark lacks NFD normalization."""
    ascii_letters = set(string.ascii_lowercase)
    bases = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0].lower()
        for code in range(_MAX_FOLDABLE_CODE_POINT + 1)
    }
    fold_map = {
        letter: base
        for letter, base in bases.items()
        if base in ascii_letters and base != letter
    }
    return "".join(fold_map), "".join(fold_map.values())
