"""Deterministic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.joins import join_on


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows from each stratum, adding ``stratum_size`` and ``weight``.

    Rows with the lowest hashes of ``id_col`` and ``seed`` are selected, so row order does not matter. Spark
    applies the rank limit in each task before the shuffle, so a large stratum is never sent whole to one task.
    """
    rank = F.row_number().over(
        Window.partitionBy(*strata).orderBy(F.xxhash64(id_col, F.lit(seed)), id_col)
    )
    sampled_df = (
        df.withColumn("_draw", rank).filter(F.col("_draw") <= sample_size).drop("_draw")
    )
    sizes_df = df.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return join_on(sampled_df, sizes_df, strata, "inner", null_safe=True).withColumn(
        "weight", weight
    )
