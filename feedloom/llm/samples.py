"""Bounded, deterministic sampling for fitting indexes and classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.expressions import uniform


def hash_sample(
    df: DataFrame, key_cols: Sequence[str], sample_size: int, n_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows, out of ``n_rows``, whose unique ``key_cols`` hash lowest, in hash order.

    A prefilter keeps about twice that many, so tasks do not each send ``sample_size`` rows to the final merge.
    """
    key_hash = uniform(*map(F.col, key_cols))
    return (
        df.filter(key_hash * n_rows < 2 * sample_size + 64)
        .orderBy(key_hash, *key_cols)
        .limit(sample_size)
    )
