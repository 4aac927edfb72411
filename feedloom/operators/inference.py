"""Type inference for string columns."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.numbers import SPARK_TYPES, TYPE_CHECKS
from feedloom.operators.columns import quoted


def with_inferred_types(df: DataFrame, keep_as_text: Collection[str] = ()) -> DataFrame:
    """Cast each string column to the first of integer, float and boolean that matches all its non-null values.

    Inference scans the input once. All-null columns remain strings, as do those in ``keep_as_text``,
    such as area codes, whose leading zeros matter.
    """
    str_cols = {
        name: F.col(quoted(name))
        for name, dtype in df.dtypes
        if dtype == "string" and name not in keep_as_text
    }
    if not str_cols:
        return df
    inferred_types = zip(str_cols, df.agg(*map(_infer_type, str_cols.values())).first())
    return df.withColumns(
        {
            name: str_cols[name].cast(SPARK_TYPES[dtype])
            for name, dtype in inferred_types
            if dtype
        }
    )


def _infer_type(text: Column) -> Column:
    type_matches = {
        dtype: F.bool_and(F.when(text.isNotNull(), check(text)))
        for dtype, check in TYPE_CHECKS.items()
    }
    return F.coalesce(
        *(F.when(all_match, dtype) for dtype, all_match in type_matches.items())
    )
