"""Grouped aggregations that exclude rows with null keys.

All use partial aggregation before the shuffle, so low-cardinality or skewed keys add no extra cost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Roll up partial sums and counts into totals, keeping the column names."""
    return [F.sum(name).alias(name) for name in names]


def count_flag(flag: Column, value: str) -> Column:
    """Count the rows in a group where ``flag`` equals ``value``. Return null if all flags are null."""
    return F.sum((flag == value).cast("bigint"))


def most_frequent(value: Column, count: Column) -> Column:
    """Return the non-null value with the highest ``count``, breaking ties by the smallest value.

    The result is a struct of ``value`` and ``count``.
    """
    mode = F.min(
        F.when(
            value.isNotNull(), F.struct((-count).alias("rarity"), value.alias("value"))
        )
    )
    return F.struct(mode["value"].alias("value"), (-mode["rarity"]).alias("count"))


def group_by_non_null_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys``, excluding rows where any key is null."""
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys)).groupBy(
        *keys
    )


def count_by_key(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count the rows for each distinct combination of ``keys``."""
    return group_by_non_null_keys(df, keys).agg(F.count("*").alias(output_col))


def sum_by_key(
    df: DataFrame, keys: Sequence[str], sum_cols: Mapping[str, str]
) -> DataFrame:
    """Sum columns per key. ``sum_cols`` maps each output column name to its input column."""
    return group_by_non_null_keys(df, keys).agg(
        *(sum_or_zero(col).alias(name) for name, col in sum_cols.items())
    )


def max_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the maximum of ``value_col`` per key."""
    return group_by_non_null_keys(df, keys).agg(F.max(value_col).alias(output_col))


def value_counts_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Count the occurrences of each non-null value in ``value_col`` per key."""
    return count_by_key(df, [*keys, value_col], output_col)


def mode_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each key's :func:`most_frequent` value. Unlike Spark's ``mode``, this buffers no values in memory."""
    counts_df = value_counts_by_key(df, keys, value_col, "_count")
    return counts_df.groupBy(*keys).agg(
        most_frequent(F.col(value_col), F.col("_count"))["value"].alias(output_col)
    )


def count_flag_by_key(
    df: DataFrame, keys: Sequence[str], flag_col: str, value: str, output_col: str
) -> DataFrame:
    """Compute :func:`count_flag` per key."""
    return group_by_non_null_keys(df, keys).agg(
        count_flag(F.col(flag_col), value).alias(output_col)
    )


def pivot_counts(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    pivot_values: Mapping[str, str],
    rest: str | None = None,
) -> DataFrame:
    """Pivot value counts into one column per value, using 0 for missing combinations.

    ``pivot_values`` maps each output column name to the value it counts. Names are explicit because values
    that differ only in case would collide as column names. ``rest`` names a column counting all other values.
    """
    counts = [
        F.count_if(F.col(pivot_col) == value).alias(name)
        for name, value in pivot_values.items()
    ]
    if rest:
        counts.append(
            F.count_if(~F.col(pivot_col).isin(*pivot_values.values())).alias(rest)
        )
    return group_by_non_null_keys(df.filter(F.col(pivot_col).isNotNull()), keys).agg(
        *counts
    )


def aggregate_grouping_sets(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate at several grains in one pass. ``grains`` maps each grain name to its grouping keys.

    The output columns are ``grain`` (the grain name), all keys, then the measures. Keys outside a row's
    grain are null. An input row contributes to every grain for which all its keys are non-null.
    """
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))
    grain_labels = [
        F.when(_matches_grouping_set(grain, keys), name)
        for name, grain in grains.items()
    ]
    grouped = df.groupingSets([list(grain) for grain in grains.values()], *keys)
    aggregated_df = grouped.agg(F.grouping_id().alias("_left_out"), *measures)
    labeled_df = aggregated_df.select(
        F.coalesce(*grain_labels).alias("grain"), "*"
    ).drop("_left_out")
    return labeled_df.filter(F.col("grain").isNotNull())


def _matches_grouping_set(grain: Sequence[str], keys: Sequence[str]) -> Column:
    grouping_id = sum(
        1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain
    )
    return F.expr(
        " AND ".join(
            [f"_left_out = {grouping_id}", *(f"`{key}` IS NOT NULL" for key in grain)]
        )
    )
