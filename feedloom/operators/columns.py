"""Column-level DataFrame transformations. Name matching is case-sensitive, unlike Spark's default."""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.errors import LayoutError
from feedloom.functions.dates import timestamp_literal
from feedloom.functions.text import MISSING_TOKENS


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    rows: DataFrame, names: Iterable[str], owner: str = "the table"
) -> None:
    """Raise :class:`LayoutError` listing any of ``names`` that are missing from ``rows``."""
    existing_cols = set(rows.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise LayoutError(f"{owner} lacks the columns: {', '.join(missing_cols)}")


def project_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select ``names`` in the given order, raising an error if any are missing."""
    require_columns(rows, names)
    return rows.selectExpr(*map(quoted, names))


def rename_columns(rows: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so two columns can swap names. Missing columns are ignored."""
    return rows.toDF(*(renames.get(name, name) for name in rows.columns))


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop ``names``. Unlike ``DataFrame.drop``, this raises on missing columns to catch typos."""
    require_columns(rows, names)
    return project_columns(rows, [name for name in rows.columns if name not in names])


def with_null_columns(
    rows: DataFrame, names: Iterable[str], data_type: str = "string"
) -> DataFrame:
    """Add or replace the columns in ``names`` with nulls of ``data_type``."""
    return rows.withColumns(dict.fromkeys(names, F.lit(None).cast(data_type)))


def normalize_null_tokens(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace missing-value tokens with null in the given string columns."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return rows.withColumns(
        {
            name: F.expr(f"if({quoted(name)} IN ({tokens}), NULL, {quoted(name)})")
            for name in names
        }
    )


def with_load_timestamp(rows: DataFrame, name: str, run_time: dt.datetime) -> DataFrame:
    """Add the run timestamp as a literal, so it is constant across rows and retries."""
    return rows.withColumn(name, timestamp_literal(run_time))


def with_column_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced downstream.

    Spark inlines a regular column's expression into the filters and lambdas that reference it. Generator
    output is never inlined, so this wraps the expression in a generator that yields exactly one row.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def schema_with(rows: DataFrame, new_cols: Mapping[str, str]) -> StructType:
    """Return the schema of ``rows`` extended with ``new_cols``, a mapping of column name to data type."""
    return rows.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in new_cols.items()}
    ).schema


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns in any order, keeping duplicate rows."""
    return functools.reduce(DataFrame.unionByName, dfs)
