"""Test tables registered in the catalog by reading them with plain Spark, without this library."""

import datetime as dt
import uuid

import pytest

from feedloom.errors import FeedloomError
from feedloom.plans.loading.cataloguing import refresh_catalog
from feedloom.register import INDICATOR_TABLE, VENUE_TABLE
from feedloom.sources.catalog_tables import register_external_tables
from tests.support import collect_sorted
from tests.worked_example import INDICATORS, VENUES, build_feed_tables

RUN_TIME = dt.datetime(2024, 4, 9)


@pytest.fixture
def namespace():
    return f"test_{uuid.uuid4().hex}"


def read_table_by_name_and_path(spark, table_name):
    location = (
        spark.sql(f"DESCRIBE EXTENDED {table_name}")
        .filter("col_name = 'Location'")
        .first()
        .data_type
    )
    assert collect_sorted(spark.read.parquet(location)) == collect_sorted(
        spark.table(table_name)
    )
    return collect_sorted(spark.table(table_name))


def test_reads_by_name_and_path_return_only_last_completed_load(
    spark, frame, warehouse, namespace
):
    warehouse.publish(VENUE_TABLE, frame("id bigint", [(99,)]))
    register_external_tables(warehouse, namespace, [VENUE_TABLE])
    with pytest.raises(ZeroDivisionError):
        refresh_catalog(
            build_feed_tables(spark),
            warehouse,
            namespace,
            RUN_TIME,
            on_written=lambda: 1 / 0,
        )
    assert read_table_by_name_and_path(spark, f"{namespace}.{VENUE_TABLE}") == [(99,)]

    for run_time in (dt.datetime(2020, 1, 1), RUN_TIME):
        refresh_catalog(build_feed_tables(spark), warehouse, namespace, run_time)
        assert read_table_by_name_and_path(spark, f"{namespace}.{VENUE_TABLE}") == [
            (*venue, run_time) for venue in VENUES
        ]
    assert (
        read_table_by_name_and_path(spark, f"{namespace}.{INDICATOR_TABLE}")
        == INDICATORS
    )


def test_appended_table_is_compacted_into_one_directory(
    spark, frame, warehouse, namespace
):
    with warehouse.release() as release:
        release.append("t", frame("a int", [(1,)]))
        release.extend("t", frame("b int, a int", [(3, 2)]))
        release.extend("t", frame("a int", [(4,)]))
    register_external_tables(warehouse, namespace, ["t"])
    assert read_table_by_name_and_path(spark, f"{namespace}.t") == [
        (1, None),
        (2, 3),
        (4, None),
    ]


def test_managed_table_is_not_overwritten(spark, frame, warehouse, namespace):
    spark.sql(f"CREATE DATABASE {namespace}")
    frame("n int", [(1,)]).write.saveAsTable(f"{namespace}.t")
    warehouse.publish("t", frame("other int", [(2,)]))
    with pytest.raises(FeedloomError, match="not an external table"):
        register_external_tables(warehouse, namespace, ["t"])
    assert collect_sorted(spark.table(f"{namespace}.t")) == [(1,)]
