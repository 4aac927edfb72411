"""Read CSV files of any size. Columns are resolved by header name and missing values become null."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.errors import LayoutError
from feedloom.operators.columns import with_column_once
from feedloom.operators.inference import with_inferred_types
from feedloom.operators.joins import lookup_join
from feedloom.operators.ordered import allocate_number_ranges
from feedloom.scratch import materialize
from feedloom.sources.csv_bodies import PARSE_ERRORS, align_columns, parse_bodies
from feedloom.sources.csv_pieces import split_files
from feedloom.sources.folders import Folder, PackedFolder, ReadableFolder
from feedloom.sources.storage import Storage

# Target split size. Larger files are divided into splits that are read in parallel.
PIECE_BYTES = 4 << 20

# Non-data files left by Spark writers: success markers, checksums and uncommitted task output.
_METADATA_PATH_PATTERN = r"(?:\A|/)(?:_SUCCESS\z|\.[^/]*\.crc\z|_temporary/)"


def read_csv(
    spark: SparkSession, path: str, keep_as_text: Collection[str] = ()
) -> DataFrame:
    """Read a file, or a folder recursively, inferring types for all columns except ``keep_as_text``.

    All files must have the same headers, in any order. Uses :func:`read_large_csv` and its strict validation.
    """
    storage = Storage(spark, path)
    if (size := storage.file_size(".")) is None:
        folder = Folder(spark, path)
        files = data_files(folder)
    else:
        parent, name = posixpath.split(storage.root)
        folder = Folder(spark, parent)
        files = spark.range(1).select(
            F.lit(name).alias("file_path"), F.lit(size).cast("bigint").alias("n_bytes")
        )
    raw_df = read_large_csv(
        folder, first_header(folder, files), files=files, other_headers=False
    )
    return with_inferred_types(raw_df, keep_as_text)


def read_large_csv(
    folder: ReadableFolder,
    required: Sequence[str],
    optional: Sequence[str] = (),
    *,
    files: DataFrame | None = None,
    other_headers: bool = True,
    number_as: str | None = None,
) -> DataFrame:
    """Read columns by name, as strings, from ``files`` (by default, all :func:`data_files`).

    Each file is read in parallel. A malformed file, such as one with extra fields or an unclosed quote, fails
    the read with an error naming the file. So does a missing ``required`` header, or an unexpected header when
    ``other_headers`` is false. ``number_as`` adds a 1-based row number, ordered by path and position in the file.
    """
    column_names = [*required, *optional]
    parsed_df = _parse_splits(folder, data_files(folder) if files is None else files)
    missing = F.array_except(F.lit(list(required)), F.col("header"))
    extra = (
        F.array().cast("array<string>")
        if other_headers
        else F.array_except(F.col("header"), F.lit(column_names))
    )
    error = F.coalesce(
        "fault",
        _header_error_message("lacks ", missing),
        _header_error_message("also has ", extra),
    )
    failure = F.raise_error(
        F.concat_ws(": ", F.lit("cannot read CSV file"), "file_path", error)
    )
    validated_df = with_column_once(
        parsed_df,
        "records",
        F.when(error.isNull(), F.col("records")).otherwise(failure),
    )

    splits_df = align_columns(validated_df, F.lit(column_names))
    fields = [
        F.col("record")[position].alias(name)
        for position, name in enumerate(column_names)
    ]
    if number_as is None:
        return splits_df.select(F.explode("records").alias("record")).select(*fields)
    split_keys = ["file_path", "start"]
    splits_df = materialize(
        splits_df.select(*split_keys, "records", F.size("records").alias("size"))
    )
    offsets_df = allocate_number_ranges(
        splits_df.drop("records"), split_keys, F.col("size"), "first"
    ).drop("size")
    records_df = lookup_join(splits_df, offsets_df, split_keys, "inner").select(
        "first", F.posexplode("records").alias("place", "record")
    )
    return records_df.select(
        (F.col("first") + F.col("place")).alias(number_as), *fields
    )


def data_files(folder: ReadableFolder) -> DataFrame:
    """Recursively list all files in a folder, excluding only Spark's metadata and temporary files."""
    return folder.listing().filter(~F.col("file_path").rlike(_METADATA_PATH_PATTERN))


def first_header(folder: ReadableFolder, files: DataFrame) -> list[str]:
    """Return the distinct header names of the first file in path order."""
    first_file_df = files.orderBy("file_path").limit(1)
    rows = (
        _parse_splits(folder, first_file_df)
        .filter("start = 0")
        .select("file_path", "header", "fault")
        .collect()
    )
    if not rows:
        raise LayoutError(f"there is no CSV file in {folder.root}")
    if rows[0].header is None or rows[0].fault == "not_utf8":
        raise LayoutError(f"cannot read CSV file: {rows[0].file_path}: {rows[0].fault}")
    return list(dict.fromkeys(rows[0].header))


def parse_files(
    folder: ReadableFolder | PackedFolder,
    files: DataFrame,
    parse: Callable[[DataFrame], DataFrame] = parse_bodies,
    counts: Sequence[str] = (),
    *,
    semicolons: bool = False,
) -> DataFrame:
    """Read ``files`` from a folder listing and apply ``parse`` to convert each ``body`` into ``records``.

    A small file produces one row, without shuffling its contents. A large file produces one row per split, with
    its record offset in ``records_before`` and an ``is_first`` flag. If ``parse`` reports a ``fault``, every row
    carries the file-level error. Likewise, the ``counts`` columns hold totals for the whole file.
    """
    single_split_columns = {
        "records_before": F.lit(0).cast("bigint"),
        "is_first": F.lit(True),
    }
    is_large = F.col("n_bytes") > PIECE_BYTES
    if isinstance(folder, PackedFolder) or files.filter(is_large).isEmpty():
        return parse(folder.with_bodies(files)).withColumns(single_split_columns)

    splits_df = parse(
        split_files(
            files.filter(is_large),
            folder.connector(),
            PIECE_BYTES,
            semicolons=semicolons,
        )
    )
    file_window = Window.partitionBy("file_path")
    file_aggs = {name: F.sum(name).over(file_window) for name in counts}
    if "fault" in splits_df.columns:
        splits_df = splits_df.withColumn("fault", _split_parse_error())
        file_aggs["fault"] = F.min_by(
            "fault", F.array_position(F.lit(list(PARSE_ERRORS)), F.col("fault"))
        ).over(file_window)
    splits_df = materialize(splits_df.drop("is_utf8", "damage"))
    cumulative_window = file_window.orderBy("start")
    summaries_df = splits_df.select(
        "file_path", "start", *file_aggs, F.size("records").alias("size")
    ).select(
        "file_path",
        "start",
        *(value.alias(name) for name, value in file_aggs.items()),
        (F.sum("size").over(cumulative_window) - F.col("size")).alias("records_before"),
        (F.col("start") == 0).alias("is_first"),
    )
    large_df = lookup_join(
        splits_df.drop(*file_aggs), summaries_df, ["file_path", "start"], "inner"
    ).drop("start")
    return (
        parse(folder.with_bodies(files.filter(~is_large)))
        .withColumns(single_split_columns)
        .unionByName(large_df)
    )


def _parse_splits(folder: ReadableFolder, files: DataFrame) -> DataFrame:
    return parse_bodies(split_files(files, folder.connector(), PIECE_BYTES)).withColumn(
        "fault", _split_parse_error()
    )


def _split_parse_error() -> Column:
    return F.coalesce(F.when(~F.col("is_utf8"), "not_utf8"), "damage", "fault")


def _header_error_message(prefix: str, headers: Column) -> Column:
    return F.when(
        F.size(headers) > 0, F.concat(F.lit(prefix), F.array_join(headers, ", "))
    )
