"""Load modes for the venue table: overwrite, append and upsert."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.joins import join_on, lookup_join
from feedloom.operators.latest import last_row_per_key
from feedloom.plans.feeds import LOAD_ORDER, common_rows, read_feeds, filter_valid_rows
from feedloom.plans.fetching.downloads import open_transport
from feedloom.plans.loading.publishing import (
    validate_and_conform,
    cast_to_table_schema,
    to_venue_rows,
    quarantine,
    with_ids,
)
from feedloom.plans.loading.refresh import download_and_judge, numbered_records
from feedloom.register import DEFAULT_RUN_TIME, SOURCES, VENUE_COLUMNS, VENUE_TABLE
from feedloom.scratch import materialize, new_folder
from feedloom.sources.folders import Folder
from feedloom.sources.tables import read_table
from feedloom.sources.transport import Transport
from feedloom.sources.warehouse import Release, Warehouse

# Feed rows have no identifier, so they are matched to stored venues on this natural key.
MATCH_KEY = ("categoria", "cod_localidad", "nombre")


def read_existing_venues(release: Release, data_dir: str) -> DataFrame:
    """Read the release's venue table, falling back to ``stored_venues`` in ``data_dir`` if it does not exist yet."""
    if VENUE_TABLE in release:
        return cast_to_table_schema(VENUE_TABLE, release.read(VENUE_TABLE))
    return cast_to_table_schema(
        VENUE_TABLE, read_table(release.spark, data_dir, "stored_venues")
    )


def replace_venues(
    feeds: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run_time: dt.datetime,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the venue table with the valid rows of ``feeds`` and return the stored rows."""
    with warehouse.release() as release:
        return release.replace(
            VENUE_TABLE,
            to_venue_rows(
                validate_and_conform(release, common_rows(feeds), strict), run_time
            ),
        )


def append_feeds(
    feeds: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run_time: dt.datetime,
    strict: bool = False,
) -> DataFrame:
    """Append each feed's valid rows in load order, continuing the id sequence, and return the full table."""
    with warehouse.release() as release:
        first_id = _next_id(release.read(VENUE_TABLE)) if VENUE_TABLE in release else 1
        valid_df = validate_and_conform(release, common_rows(feeds), strict, first_id)
        for feed_no in sorted(map(SOURCES.index, feeds)):
            release.extend(
                VENUE_TABLE,
                to_venue_rows(valid_df.filter(F.col("feed_no") == feed_no), run_time),
            )
        return release.read(VENUE_TABLE)


def append_from_manifest(
    manifest: DataFrame,
    transport: Transport,
    landing: Folder,
    warehouse: Warehouse,
    run_time: dt.datetime,
    strict: bool = False,
) -> DataFrame:
    """Download the manifest's feeds to ``landing``, append the records of valid files, and return the full table.

    New rows continue the id sequence and carry ``file_path`` and ``record_no`` for lineage. The append is atomic
    across all files.
    """
    with warehouse.release() as release:
        files = download_and_judge(
            manifest, transport, landing, release, run_time.date(), strict
        )
        first_id = _next_id(release.read(VENUE_TABLE)) if VENUE_TABLE in release else 1
        records = numbered_records(files, "ordinal", "file_path", first_id=first_id)
        release.extend(
            VENUE_TABLE, to_venue_rows(records, run_time, "file_path", "record_no")
        )
        return release.read(VENUE_TABLE)


def merge_venues(
    stored_df: DataFrame, valid_df: DataFrame, run_time: dt.datetime
) -> DataFrame:
    """Upsert valid feed rows into the stored venues, recording the ``action`` taken on each row.

    Feed rows are deduplicated on :data:`MATCH_KEY`, keeping the last in load order. Matched stored rows keep
    their id and load time and are ``updated`` or ``unchanged``. Unmatched feed rows are ``inserted``, and
    unmatched stored rows are retained as ``absent``.
    """
    latest_df = materialize(
        last_row_per_key(
            valid_df.select(*LOAD_ORDER, *VENUE_COLUMNS), MATCH_KEY, LOAD_ORDER
        )
    )
    value_cols = [name for name in VENUE_COLUMNS if name not in MATCH_KEY]
    values = F.struct(*value_cols)
    incoming = F.col("incoming")
    joined = lookup_join(
        stored_df,
        latest_df.select(*MATCH_KEY, values.alias("incoming")),
        MATCH_KEY,
        null_safe=True,
        stored=True,
    )
    action = (
        F.when(incoming.isNull(), "absent")
        .when(incoming == values, "unchanged")
        .otherwise("updated")
    )
    existing_df = joined.withColumns(
        {"action": action}
        | {name: F.coalesce(incoming, values)[name] for name in value_cols}
    )

    unmatched_df = join_on(
        latest_df,
        stored_df.select(*MATCH_KEY).distinct(),
        MATCH_KEY,
        "left_anti",
        null_safe=True,
    )
    inserted_df = to_venue_rows(
        with_ids(materialize(unmatched_df), _next_id(stored_df)), run_time
    )
    return inserted_df.withColumn("action", F.lit("inserted")).unionByName(
        existing_df.drop("incoming")
    )


def unified_venues(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Overwrite ``espacios_culturales`` with the three feeds, conformed, validated and numbered from 1.

    Invalid rows go to ``quarantine`` with their rejection reasons. With ``strict``, any invalid row fails the load.
    """
    return replace_venues(
        read_feeds(spark, data_dir), Warehouse(spark, target), run_time, strict
    )


def append_venues(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Append the feeds to the venue table, seeding it from ``stored_venues`` if it does not exist."""
    return append_feeds(
        read_feeds(spark, data_dir),
        _ensure_venue_table(Warehouse(spark, target), data_dir),
        run_time,
        strict,
    )


def append_downloads(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_root: str | None = None,
    target: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
    online: bool = False,
) -> DataFrame:
    """Download the feeds in ``feed_manifest`` and append them to the venue table with record-level lineage.

    A missing venue table is seeded from ``stored_venues``. Rows are not deduplicated, so a rerun appends them again.
    """
    manifest = read_table(spark, data_dir, "feed_manifest")
    transport = open_transport(spark, data_dir, online)
    landing = Folder(spark, landing_root or new_folder(spark, "landing"))
    warehouse = _ensure_venue_table(Warehouse(spark, target), data_dir)
    return append_from_manifest(
        manifest, transport, landing, warehouse, run_time, strict
    )


def upsert_venues(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Upsert the feeds into the venue table, preserving the ids of existing venues.

    A missing venue table is seeded from ``stored_venues``. Returns the merged table with the
    ``action`` taken on each row. The upsert is idempotent.
    """
    common_df = common_rows(read_feeds(spark, data_dir))
    with Warehouse(spark, target).release() as release:
        quarantine(release, common_df, strict)
        merged = materialize(
            merge_venues(
                read_existing_venues(release, data_dir),
                filter_valid_rows(common_df),
                run_time,
            )
        )
        release.replace(VENUE_TABLE, merged.drop("action"))
    return merged


def _ensure_venue_table(warehouse: Warehouse, data_dir: str) -> Warehouse:
    if VENUE_TABLE not in warehouse.current():
        warehouse.publish(
            VENUE_TABLE, read_existing_venues(warehouse.current(), data_dir)
        )
    return warehouse


def _next_id(venues: DataFrame) -> int:
    return venues.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] + 1
