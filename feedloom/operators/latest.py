"""Select the latest rows per key using aggregation, which reduces hot keys map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import lookup_join
from feedloom.operators.summaries import max_by_key


def join_group_max(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the per-key maximum of ``value_col`` as ``output_col``. Rows with a null key are dropped."""
    return lookup_join(df, max_by_key(df, keys, value_col, output_col), keys, "inner")


def filter_columns_equal(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Keep the rows where two columns are equal. Nulls never match."""
    return df.filter(F.col(left_col) == F.col(right_col))


def latest_per_group(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the rows with the latest ``time_col`` for each key, including ties."""
    return filter_columns_equal(
        join_group_max(df, keys, time_col, "_newest"), time_col, "_newest"
    ).drop("_newest")


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *measures: Column
) -> DataFrame:
    """Deduplicate to the last row per key by ``order_by``, adding ``measures`` aggregated over all the key's rows.

    Null is treated as a regular key value.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    last_row = F.max_by(F.struct(*non_key_cols), F.struct(*order_by)).alias("_last")
    aggregated_df = df.groupBy(*keys).agg(last_row, *measures)
    return aggregated_df.select(
        *keys, "_last.*", *aggregated_df.columns[len(keys) + 1 :]
    )
