"""Utilities for merging and removing half-open ``[begin, end)`` spans of a document."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.expressions import let

SPANS_TYPE = "array<struct<begin: int, end: int>>"


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array for each document."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("begin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = F.col("reached").isNull() | (F.col("begin") > F.col("reached"))
    begins = F.sort_array(F.collect_list(F.when(starts_new_span, F.col("begin"))))
    ends = F.array_append(
        F.sort_array(F.collect_list(F.when(starts_new_span, F.col("reached")))),
        F.max("end"),
    )
    return (
        spans.withColumn("reached", F.max("end").over(preceding_window))
        .groupBy(*keys)
        .agg(F.arrays_zip(begins, ends).cast(SPANS_TYPE).alias("spans"))
    )


def spans_or_empty(spans: Column) -> Column:
    """Replace null with an empty array of spans."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of merged spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + (span["end"] - span["begin"]),
    )


def between(
    spans: Column, size: Column, extract: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``extract(begin, end)`` for the gaps before, between and after merged spans."""
    begins = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["begin"], size)
    return F.zip_with(begins, ends, extract)


def replace_byte_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace merged UTF-8 byte spans of ``text`` with ``replacement``, in time linear in the text length."""

    def replace_spans(data: Column) -> Column:
        gaps = between(
            spans,
            F.length(data),
            lambda begin, end: F.substring(data, begin + 1, end - begin),
        )
        return F.array_join(gaps.cast("array<string>"), replacement)

    return let(text.cast("binary"), replace_spans)
