"""Counts over a whole text from which quality rules are made. All are built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.llm.expressions import (
    WORD,
    let,
    window,
    window_starts,
    normalize_whitespace,
    split_words,
)

# The characters that mark markup, tables and spam rather than prose.
SYMBOL = "[#*$%&|<>]"

REPEAT_WINDOW_WORDS = 8


def n_words(text: Column) -> Column:
    """Count the words."""
    return F.size(split_words(text))


def word_chars(text: Column) -> Column:
    """Count the code points inside words."""
    return F.length(F.replace(normalize_whitespace(text), F.lit(" ")))


def n_symbols(text: Column) -> Column:
    """Count the characters of :data:`SYMBOL`."""
    return F.regexp_count(text, F.lit(SYMBOL))


def n_capitals(text: Column) -> Column:
    """Count the upper-case letters of any script."""
    return F.regexp_count(text, F.lit(r"\p{Lu}"))


def n_dup_lines(text: Column) -> Column:
    """Count the lines that hold a word and equal an earlier line."""
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def n_repeat_words(text: Column) -> Column:
    """Count the words that lie in a run of eight words found twice or more, its first occurrence included."""
    return let(split_words(text), _count_repeated_words)


MEASURES = {
    "n_bytes": F.octet_length,
    "n_words": n_words,
    "word_chars": word_chars,
    "n_symbols": n_symbols,
    "n_capitals": n_capitals,
    "n_lines": lambda text: F.size(F.split(text, "\n")),
    "n_dup_lines": n_dup_lines,
    "n_repeat_words": n_repeat_words,
}


def _count_repeated_words(words: Column) -> Column:
    """Distinct hashes prove that nothing repeats. Only the other texts have their runs spelled out and sorted."""
    starts = window_starts(words, REPEAT_WINDOW_WORDS)

    def run(start: Column) -> Column:
        return F.concat_ws(" ", *window(words, start, REPEAT_WINDOW_WORDS))

    hashes = F.transform(
        starts, lambda start: F.xxhash64(*window(words, start, REPEAT_WINDOW_WORDS))
    )
    runs = F.sort_array(
        F.transform(
            starts,
            lambda start: F.struct(run(start).alias("run"), start.alias("start")),
        )
    )
    repeats = let(let(runs, _repeated_starts), _count_covered_words)
    return F.when(F.size(F.array_distinct(hashes)) == F.size(starts), 0).otherwise(
        repeats
    )


def _repeated_starts(runs: Column) -> Column:
    def has_twin(entry: Column, at: Column) -> Column:
        return (entry["run"] == F.get(runs, at - 1)["run"]) | (
            entry["run"] == F.get(runs, at + 1)["run"]
        )

    return F.sort_array(F.filter(runs, has_twin)["start"])


def _count_covered_words(starts: Column) -> Column:
    whole_run = F.lit(REPEAT_WINDOW_WORDS)
    new_words = F.transform(
        starts, lambda start, at: F.least(start - F.get(starts, at - 1), whole_run)
    )
    return F.aggregate(new_words, F.lit(0), lambda total, count: total + count)
