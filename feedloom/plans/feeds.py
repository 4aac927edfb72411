"""Transform the three feeds into venue rows, in the two schemas that most jobs take as input.

*Common* rows have the same string columns for every feed, with null for missing values. *Conformed*
rows have the venue table's data types, with area code and number combined into one phone column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.contacts import compose_phone
from feedloom.functions.numbers import integer_value
from feedloom.operators.columns import (
    normalize_null_tokens,
    rename_columns,
    union_by_name,
    with_column_once,
)
from feedloom.operators.conform import conform_source
from feedloom.register import (
    CAPACITY_COLUMNS,
    CINEMA_SOURCE,
    CODE_COLUMNS,
    COMMON_COLUMNS,
    RULES,
    SOURCES,
    feed_spec,
)
from feedloom.sources.csv_files import data_files, first_header, read_large_csv
from feedloom.sources.folders import Folder
from feedloom.sources.storage import Storage
from feedloom.sources.tables import read_table, table_path

LOAD_ORDER = ("feed_no", "row_no")


def read_feed(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read a raw feed, with ``row_no`` and the lowercased CSV headers as columns.

    Reads the table ``feed_<source>``, falling back to a CSV folder of the same name if the table does not exist.
    """
    name = f"feed_{feed_spec(source).name}"
    storage = Storage(spark, data_dir)
    if storage.exists(name) and not storage.exists(table_path(".", name)):
        return read_feed_csv(Folder(spark, f"{data_dir}/{name}"), source)
    return read_table(spark, data_dir, name)


def read_feeds(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = SOURCES
) -> dict[str, DataFrame]:
    """Read multiple feeds into a dict keyed by source."""
    return {source: read_feed(spark, data_dir, source) for source in sources}


def read_feed_csv(folder: Folder, source: str, *, numbered: bool = False) -> DataFrame:
    """Read a feed from CSV files of any size, using the schema of its table.

    Records are numbered by file path and then by position in the file, unless the files already contain ``row_no``.
    Setting ``numbered`` makes that column required and skips inspecting the first header.
    """
    spec = feed_spec(source)
    files = data_files(folder)
    if numbered or "row_no" in first_header(folder, files):
        feed_df = read_large_csv(
            folder, ["row_no", *spec.required], spec.optional, files=files
        )
    else:
        feed_df = read_large_csv(
            folder, spec.required, spec.optional, files=files, number_as="row_no"
        )
    feed_df = feed_df.withColumn("row_no", F.col("row_no").cast("bigint"))
    return rename_columns(
        feed_df, {header: header.lower() for header in feed_df.columns}
    )


def with_integer_codes(feed_df: DataFrame, source: str) -> DataFrame:
    """Cast a feed table's town, province and department codes to integers. Unparseable values become null."""
    headers = feed_spec(source).lower_cased().headers
    return feed_df.withColumns(
        {headers[name]: integer_value(F.col(headers[name])) for name in CODE_COLUMNS}
    )


def common_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union feeds in the common schema, with their ``source`` and load order columns.

    Raises :class:`~feedloom.errors.LayoutError` if a source is unknown or a feed is missing a required column.
    """
    unioned_df = union_by_name(
        conform_source(
            feed_df, feed_spec(source).lower_cased(), COMMON_COLUMNS, keep=["row_no"]
        ).select(
            F.lit(source).alias("source"),
            F.lit(SOURCES.index(source)).alias("feed_no"),
            "*",
        )
        for source, feed_df in feeds.items()
    )
    return normalize_null_tokens(unioned_df, COMMON_COLUMNS)


def read_common_rows(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Read all feed rows, including invalid ones, in the common schema."""
    return common_rows(read_feeds(spark, data_dir, sources))


def read_cinemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all cinema feed rows, including invalid ones, with screen and seat counts cast to integers."""
    return cast_capacity_columns(read_common_rows(spark, data_dir, [CINEMA_SOURCE]))


def cast_capacity_columns(common_df: DataFrame) -> DataFrame:
    """Cast screen and seat counts to integers. Unparseable values become null."""
    return common_df.withColumns(
        {name: integer_value(F.col(name)) for name in CAPACITY_COLUMNS}
    )


def get_values_to_validate(
    common_values: Mapping[str, Column] | None = None,
) -> dict[str, Column]:
    """Return the string expressions to validate, built from ``common_values`` or, by default, the common columns."""
    values = dict(common_values or {name: F.col(name) for name in COMMON_COLUMNS})
    return values | {"telefono": compose_phone(values["cod_area"], values["telefono"])}


def conform_rows(common_df: DataFrame) -> DataFrame:
    """Convert already validated common rows to the conformed schema."""
    return common_df.withColumns(RULES.coerce(get_values_to_validate())).drop(
        "cod_area"
    )


def filter_valid_rows(common_df: DataFrame) -> DataFrame:
    """Return the common rows that pass venue validation, in the conformed schema."""
    return conform_rows(_filter_by_rejection(common_df, False))


def invalid_rows(common_df: DataFrame) -> DataFrame:
    """Return the common rows that fail venue validation, with their violations in ``reasons``."""
    return _filter_by_rejection(common_df, True).withColumn(
        "reasons", RULES.violations(get_values_to_validate())
    )


def _filter_by_rejection(common_df: DataFrame, rejected: bool) -> DataFrame:
    # A plain filter would be pushed down into every feed and would repeat null normalization in every rule.
    flagged_df = with_column_once(
        common_df, "_refused", RULES.refuses(get_values_to_validate())
    )
    return flagged_df.filter(F.col("_refused") == rejected).drop("_refused")
