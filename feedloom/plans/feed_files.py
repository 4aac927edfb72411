"""Discover, parse and validate the feed files in a landing folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.paths import parse_file_name_date, file_name, folder_at
from feedloom.operators.columns import with_column_once
from feedloom.operators.conform import SourceSpec
from feedloom.plans.feeds import invalid_rows, get_values_to_validate
from feedloom.register import COMMON_COLUMNS, FEEDS, RULES, SOURCES
from feedloom.sources.csv_bodies import align_columns, parse_bodies
from feedloom.sources.csv_files import parse_files
from feedloom.sources.folders import Folder, PackedFolder, ReadableFolder
from feedloom.sources.tables import read_table

Landing = ReadableFolder | PackedFolder

# A feed is identified by its portal and source.
FEED_KEY = ("portal", "source")
FILE_ORDER = ("snapshot_date", "mtime", "file_path")


def open_landing(
    spark: SparkSession, data_dir: str, landing_root: str | None
) -> Landing:
    """Open ``landing_root`` if given, otherwise the packed folder stored in the ``landed_files`` table."""
    return (
        Folder(spark, landing_root)
        if landing_root
        else PackedFolder(read_table(spark, data_dir, "landed_files"))
    )


def filter_feed_files(listing_df: DataFrame) -> DataFrame:
    """Keep the files at any depth under ``<portal>/<source>/`` for a known source, regardless of file name.

    Adds ``portal``, ``source``, ``file_name`` and, for files matching the snapshot name pattern, ``snapshot_date``.
    """
    path = F.col("file_path")
    path_cols = {
        "portal": folder_at(path, 0),
        "source": folder_at(path, 1),
        "file_name": file_name(path),
    }
    feed_files_df = listing_df.withColumns(path_cols).filter(
        F.col("source").isin(*SOURCES)
    )
    return with_column_once(
        feed_files_df,
        "snapshot_date",
        parse_file_name_date(F.col("file_name"), F.col("source")),
    )


def filter_dated_files(listing_df: DataFrame) -> DataFrame:
    """Keep the feed files whose names encode a valid snapshot date."""
    return filter_feed_files(listing_df).filter(F.col("snapshot_date").isNotNull())


def read_bodies(files: DataFrame) -> DataFrame:
    """Parse each ``body`` using its own header into ``records``, mapped to the common columns by ``source``."""
    return align_columns(parse_bodies(files), common_headers())


def validate_bodies(files: DataFrame) -> DataFrame:
    """Parse and validate each file body. A single invalid record rejects the whole file.

    ``verdict`` is ``malformed``, ``missing_columns``, ``invalid_rows`` or ``ok``. The columns ``fault``,
    ``n_records``, ``missing_headers`` and ``n_invalid`` provide details up to the first failed check.
    """
    return _with_verdict(_check_bodies(files))


def validate_files(landing: Landing, files: DataFrame) -> DataFrame:
    """Validate listed files like :func:`validate_bodies`. Large files are split into chunks that share a verdict."""
    return _with_verdict(
        parse_files(landing, files, _check_bodies, counts=["n_records", "n_invalid"])
    )


def one_row_per_file(parsed_df: DataFrame) -> DataFrame:
    """Keep only the first chunk of each file, for file-level reports."""
    return (
        parsed_df.filter("is_first") if "is_first" in parsed_df.columns else parsed_df
    )


def is_loadable() -> Column:
    """Return whether a file passed validation and can be loaded."""
    return F.col("verdict") == "ok"


def rejection_reason() -> Column:
    """Return the reason a file failed validation, e.g. ``missing_columns: Web``."""
    detail = F.coalesce("fault", "missing_headers", F.col("n_invalid").cast("string"))
    return F.concat_ws(": ", "verdict", detail).alias("reason")


def rejected_files(
    validated_df: DataFrame, columns: Sequence[str] = ("file_path", *FEED_KEY)
) -> DataFrame:
    """Return the files that failed validation, with the rejection ``reason``."""
    return (
        one_row_per_file(validated_df)
        .filter(~is_loadable())
        .select(*columns, rejection_reason())
    )


def invalid_values(validated_df: DataFrame) -> DataFrame:
    """Return each invalid value in files marked ``invalid_rows``, with its file, record, column and violated rule."""
    records_df = explode_file_records(
        validated_df.filter(F.col("verdict") == "invalid_rows"), "file_path"
    )
    # Use inline_outer: with inline, Spark infers a filter and spends exponential time deriving constraints from it.
    return invalid_rows(records_df).select(
        "file_path", "record_no", F.inline_outer("reasons")
    )


def is_refused(record: Column) -> Column:
    """Return whether an element of ``records`` violates the venue table's constraints."""
    return RULES.refuses(get_values_to_validate(record_fields(record)))


def record_fields(record: Column) -> dict[str, Column]:
    """Map the common column names to the fields of an element of ``records``."""
    return {name: record[position] for position, name in enumerate(COMMON_COLUMNS)}


def explode_file_records(
    files: DataFrame, *keep_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Explode ``records`` into common-schema rows, with a 1-based ``record_no`` and the file's ``keep_cols``.

    With ``keep_empty``, a file with no records produces one row with null record fields.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    offset = F.col("records_before") if "records_before" in files.columns else F.lit(0)
    records_df = files.select(
        *keep_cols,
        offset.alias("_before"),
        explode("records").alias("_position", "_record"),
    )
    fields = (
        f"_record[{position}] AS {name}" for position, name in enumerate(COMMON_COLUMNS)
    )
    return records_df.selectExpr(
        *keep_cols, "_before + _position + 1L AS record_no", *fields
    )


def common_headers() -> Column:
    """Return an array of the row's source header for each common column, with null for unmapped columns."""
    return headers_for_source(
        lambda feed: [feed.headers.get(name) for name in COMMON_COLUMNS]
    )


def headers_for_source(
    get_headers: Callable[[SourceSpec], Sequence[str | None]],
) -> Column:
    """Select a literal array of headers based on the row's ``source``."""
    return F.coalesce(
        *(
            F.when(F.col("source") == feed.name, F.lit(list(get_headers(feed))))
            for feed in FEEDS
        )
    )


def _check_bodies(files: DataFrame) -> DataFrame:
    missing_headers = F.array_except(
        headers_for_source(lambda feed: sorted(feed.required)), F.col("header")
    )
    check_cols = {
        "n_records": F.size("records").cast("bigint"),
        "missing_headers": F.array_join(missing_headers, ","),
    }
    n_invalid = F.size(F.filter("records", is_refused)).cast("bigint")
    return with_column_once(
        read_bodies(files).withColumns(check_cols).drop("header"),
        "n_invalid",
        n_invalid,
    )


def _with_verdict(checked_df: DataFrame) -> DataFrame:
    is_well_formed = F.col("fault").isNull()
    has_required_headers = F.col("missing_headers") == ""
    verdict = (
        F.when(~is_well_formed, "malformed")
        .when(~has_required_headers, "missing_columns")
        .when(F.col("n_invalid") > 0, "invalid_rows")
        .otherwise("ok")
    )
    return checked_df.withColumns(
        {
            "verdict": verdict,
            "n_records": F.when(is_well_formed, F.col("n_records")),
            "missing_headers": F.when(
                is_well_formed & ~has_required_headers, F.col("missing_headers")
            ),
            "n_invalid": F.when(
                is_well_formed & has_required_headers, F.col("n_invalid")
            ),
        }
    )
