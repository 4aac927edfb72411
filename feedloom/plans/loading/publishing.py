"""Shared load helpers: schema enforcement for the register tables, quarantine and strict mode."""

from __future__ import annotations

import datetime as dt
import functools
import posixpath
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.errors import LoadRejectedError
from feedloom.operators.columns import with_load_timestamp
from feedloom.operators.ordered import number_by_position
from feedloom.plans.feeds import conform_rows, invalid_rows
from feedloom.plans.reports.cinemas import summarize_cinemas
from feedloom.plans.reports.counts import count_indicators
from feedloom.register import CINEMA_TABLE, INDICATOR_TABLE, SCHEMAS, VENUE_TABLE
from feedloom.sources.warehouse import Release

QUARANTINE_TABLE = "quarantine"


class PendingWrite(Protocol):
    """A multi-table write that becomes visible to readers atomically: a warehouse release or a database load."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""


def cast_to_table_schema(table: str, df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select and cast the columns declared in a register table's schema, followed by ``extra_cols``."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in SCHEMAS[table].items()
        ),
        *extra_cols,
    )


def to_venue_rows(df: DataFrame, run_time: dt.datetime, *extra_cols: str) -> DataFrame:
    """Add the load timestamp to conformed rows that have an ``id`` and cast them to the venue table schema."""
    return cast_to_table_schema(
        VENUE_TABLE, with_load_timestamp(df, "creado", run_time), *extra_cols
    )


def with_ids(
    df: DataFrame, first_id: int = 1, without: DataFrame | None = None
) -> DataFrame:
    """Assign feed rows a consecutive ``id`` in load order, excluding the rows in ``without``."""
    return number_by_position(df, ["feed_no"], "row_no", "id", first_id, without)


def quarantine(release: Release, common_df: DataFrame, strict: bool) -> DataFrame:
    """Overwrite the quarantine table with the invalid rows of ``common_df``. With ``strict``, raise if any exist."""
    quarantined = release.replace(QUARANTINE_TABLE, invalid_rows(common_df))
    if strict:
        raise_on_problems(
            quarantined.select("source", "row_no", "reasons"), "rows are invalid"
        )
    return quarantined


def validate_and_conform(
    release: Release, common_df: DataFrame, strict: bool, first_id: int = 1
) -> DataFrame:
    """:func:`quarantine` the invalid rows and return the valid rows, conformed and numbered by :func:`with_ids`.

    Each row is validated only once: the valid rows are derived by excluding the quarantined ones.
    """
    return with_ids(
        conform_rows(common_df),
        first_id,
        without=quarantine(release, common_df, strict),
    )


def replace_register_tables(
    release: PendingWrite, venues: DataFrame, cinemas: DataFrame
) -> None:
    """Overwrite the venue, cinema and indicator tables. Indicators are computed from the newly stored venues."""
    stored_df = release.replace(VENUE_TABLE, venues)
    release.replace(
        CINEMA_TABLE, cast_to_table_schema(CINEMA_TABLE, summarize_cinemas(cinemas))
    )
    release.replace(
        INDICATOR_TABLE,
        cast_to_table_schema(INDICATOR_TABLE, count_indicators(stored_df)),
    )


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, adding the table name as ``tabla`` and filling missing columns with null."""
    tagged_dfs = (
        df.select(F.lit(table).alias("tabla"), "*") for table, df in tables.items()
    )
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )


def raise_on_problems(problems: DataFrame, description: str) -> None:
    """Raise :class:`LoadRejectedError` if the stored ``problems`` report has rows, citing its folder and an example."""
    if example := problems.first():
        folder = posixpath.dirname(problems.inputFiles()[0])
        raise LoadRejectedError(
            f"{problems.count()} {description}, listed in {folder}; one is {example.asDict(recursive=True)}"
        )
