"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import lookup_join
from feedloom.operators.ordered import PartitionedSequences


def median_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per key. Null is treated as a regular key value.

    Spark's ``median`` holds all distinct values of a group in one task's memory. This ranks them across
    tasks and takes the middle value, or the mean of the middle two.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
    )
    values = PartitionedSequences.of(counts_df, keys, [value_col])
    sizes = values.rows.groupBy(*keys).agg(F.sum("_count").alias("_size"))
    ranked = lookup_join(
        values.with_sum_before("_before", F.col("_count")).rows,
        sizes,
        keys,
        "inner",
        null_safe=True,
    )

    def value_at(index: Column) -> Column:
        return F.max(
            F.when(
                index.between(F.col("_before"), F.col("_before") + F.col("_count") - 1),
                F.col(value_col),
            )
        )

    lower = value_at(F.shiftright(F.col("_size") - 1, 1))
    upper = value_at(F.shiftright("_size", 1))
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias(output_col))
