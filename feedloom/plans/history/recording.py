"""Write the current feeds to the snapshot history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.columns import with_load_timestamp
from feedloom.operators.summaries import sum_or_zero
from feedloom.plans.feeds import common_rows, read_feeds
from feedloom.plans.history.timeline import SNAPSHOT_KEY
from feedloom.plans.loading.publishing import validate_and_conform
from feedloom.register import DEFAULT_RUN_TIME
from feedloom.sources.tables import read_table
from feedloom.sources.warehouse import Warehouse

HISTORY_TABLE = "venue_snapshots"


def write_snapshots(
    feeds: Mapping[str, DataFrame], warehouse: Warehouse, run_time: dt.datetime
) -> DataFrame:
    """Write each feed's valid rows as its snapshot for the run date, and return the full history.

    Only the partitions for those feeds and that date are overwritten. Row IDs continue from the
    maximum ID in the retained snapshots, so rerunning with the same feeds is idempotent.
    """
    run_date = run_time.date()
    with warehouse.release() as release:
        history_df = release.read(HISTORY_TABLE)
        retained_df = history_df.filter(
            ~(F.col("source").isin(*feeds) & (F.col("snapshot_date") == run_date))
        )
        max_row_id = retained_df.agg(F.coalesce(F.max("row_id"), F.lit(0))).first()[0]
        conformed_df = validate_and_conform(
            release, common_rows(feeds), strict=False, first_id=max_row_id + 1
        )
        snapshots_df = with_load_timestamp(conformed_df, "landed_at", run_time)
        snapshots_df = snapshots_df.withColumns(
            {"row_id": F.col("id"), "snapshot_date": F.lit(run_date)}
        )
        partitions = [(source, run_date) for source in feeds]
        release.replace_partitions(
            HISTORY_TABLE,
            snapshots_df.select(*history_df.columns),
            SNAPSHOT_KEY,
            partitions,
        )
        return release.read(HISTORY_TABLE)


def record_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Add the current feeds to the history and summarize every snapshot. A rerun overwrites that date's snapshots.

    If the target has no history table, it is seeded from the one in ``data_dir``.
    """
    warehouse = Warehouse(spark, target)
    if HISTORY_TABLE not in warehouse.current():
        warehouse.publish(
            HISTORY_TABLE, read_table(spark, data_dir, HISTORY_TABLE), SNAPSHOT_KEY
        )
    # Partition paths do not distinguish empty strings from nulls. Sources are never null, so restore the empty string.
    history_df = write_snapshots(
        read_feeds(spark, data_dir), warehouse, run_time
    ).fillna({"source": ""})
    return history_df.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("nombre").alias("n_names"),
        F.count("telefono").alias("n_phones"),
        sum_or_zero("butacas").alias("cant_butacas"),
    )
