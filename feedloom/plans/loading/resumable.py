"""A checkpointed refresh that can resume after any interruption without reprocessing staged feeds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.columns import union_by_name
from feedloom.plans.feeds import (
    LOAD_ORDER,
    common_rows,
    invalid_rows,
    read_feeds,
    filter_valid_rows,
)
from feedloom.plans.loading.publishing import (
    QUARANTINE_TABLE,
    to_venue_rows,
    replace_register_tables,
    with_ids,
)
from feedloom.register import (
    CINEMA_COLUMNS,
    CINEMA_SOURCE,
    DEFAULT_RUN_TIME,
    VENUE_COLUMNS,
    VENUE_TABLE,
)
from feedloom.sources.warehouse import Warehouse

_FINISHED_RUNS = "staged_refreshes"
_RUN_TIME = "run_time"


def refresh_in_stages(
    feeds: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run_time: dt.datetime,
    on_staged: Callable[[str], None] = lambda source: None,
) -> None:
    """Validate and stage the feeds one by one, then atomically overwrite the three register tables.

    If an incomplete run exists, it is resumed: staged feeds are skipped and its original timestamp overrides
    ``run_time``. Readers see the old tables until the final commit. ``on_staged`` is called with each feed's
    name once that feed is staged.
    """
    run_no = warehouse.current().marks.get(_FINISHED_RUNS, 0) + 1
    staging = Warehouse(warehouse.spark, f"{warehouse.root}/_runs/{run_no}")
    run_time = dt.datetime.fromisoformat(
        staging.current().marks.get(_RUN_TIME, run_time.isoformat())
    )
    for source, feed_df in feeds.items():
        if source in staging.current():
            continue
        common_df = common_rows({source: feed_df})
        with staging.release() as stage:
            stage.replace(
                source,
                filter_valid_rows(common_df).select(
                    "source", *LOAD_ORDER, *VENUE_COLUMNS, *CINEMA_COLUMNS
                ),
            )
            stage.replace(f"{source}_invalid", invalid_rows(common_df))
            stage.marks[_RUN_TIME] = run_time.isoformat()
        on_staged(source)

    staged = staging.current()
    valid_df = union_by_name(staged.read(source) for source in feeds)
    cinemas = valid_df.filter(F.col("source") == CINEMA_SOURCE)
    with warehouse.release() as release:
        release.replace(
            QUARANTINE_TABLE,
            union_by_name(staged.read(f"{source}_invalid") for source in feeds),
        )
        replace_register_tables(
            release, to_venue_rows(with_ids(valid_df), run_time), cinemas
        )
        release.marks[_FINISHED_RUNS] = run_no


def id_ranges(venues: DataFrame) -> DataFrame:
    """Return the row count and the minimum and maximum id for each venue category."""
    return venues.groupBy("categoria").agg(
        F.count("*").alias("cant_registros"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def resumable_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Start or resume a refresh of the register tables from the feed tables, and summarize the new venue table."""
    warehouse = Warehouse(spark, target)
    refresh_in_stages(read_feeds(spark, data_dir), warehouse, run_time)
    return id_ranges(warehouse.read(VENUE_TABLE))
