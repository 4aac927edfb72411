"""Publishing the register tables to the Spark catalog."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans.feeds import common_rows, read_feeds, cast_capacity_columns
from feedloom.plans.loading.publishing import (
    validate_and_conform,
    to_venue_rows,
    replace_register_tables,
    union_tables,
)
from feedloom.register import CINEMA_SOURCE, DEFAULT_RUN_TIME, SCHEMAS
from feedloom.sources.catalog_tables import catalog_name, register_external_tables
from feedloom.sources.warehouse import Warehouse


def refresh_catalog(
    feeds: Mapping[str, DataFrame],
    warehouse: Warehouse,
    namespace: str,
    run_time: dt.datetime,
    strict: bool = False,
    on_written: Callable[[], None] = lambda: None,
) -> None:
    """Overwrite the three register tables from ``feeds``, then expose them as external tables in ``namespace``.

    Invalid rows go to ``quarantine``; as in the cinema summary, they still count in ``cines``. ``on_written`` runs
    after all data is written and before publishing. A failure up to that point leaves the catalog entries and
    published folders unchanged.
    """
    common_df = common_rows(feeds)
    with warehouse.release() as release:
        venues = to_venue_rows(
            validate_and_conform(release, common_df, strict), run_time
        )
        replace_register_tables(
            release,
            venues,
            cast_capacity_columns(common_df.filter(F.col("source") == CINEMA_SOURCE)),
        )
        on_written()
    register_external_tables(warehouse, namespace, SCHEMAS)


def publish_to_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    target: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Publish the register tables so that consumers see only the current load, by catalog name or by path.

    If ``namespace`` is omitted, a unique one is generated so that a trial run never replaces production entries.
    Returns the union of the three tables read back through the catalog, with the table name in ``tabla``.
    """
    namespace = namespace or f"register_{uuid.uuid4().hex}"
    refresh_catalog(
        read_feeds(spark, data_dir),
        Warehouse(spark, target),
        namespace,
        run_time,
        strict,
    )
    return union_tables(
        {table: spark.table(catalog_name(namespace, table)) for table in SCHEMAS}
    )
