"""End-to-end load tests covering published tables, load reports, interruptions and reruns."""

import datetime as dt
import io
import urllib.error
import urllib.response
import uuid

import pytest

from feedloom.errors import LayoutError, LoadRejectedError
from feedloom.plans.loading.resumable import refresh_in_stages
from feedloom.plans.loading.venues import (
    replace_venues,
    unified_venues,
    upsert_venues,
)
from feedloom.register import CINEMA_TABLE, INDICATOR_TABLE, VENUE_TABLE
from feedloom.sources.warehouse import Warehouse
from tests.support import collect_sorted, write_files
from tests.worked_example import (
    CINEMAS,
    FEED_TEXTS,
    INDICATORS,
    VENUES,
    build_feed_tables,
)

RUN_TIME = dt.datetime(2024, 4, 9, 15, 30)
MANIFEST_SCHEMA = "ordinal bigint, portal string, source string, url string"


def assert_store_matches_example(store):
    assert collect_sorted(store.read(VENUE_TABLE)) == [
        (*venue, RUN_TIME) for venue in VENUES
    ]
    assert collect_sorted(store.read(CINEMA_TABLE)) == CINEMAS
    assert collect_sorted(store.read(INDICATOR_TABLE)) == INDICATORS


@pytest.fixture
def entries(tmp_path):
    """Return manifest entries whose URLs point to local files containing the example feeds."""
    site_dir = write_files(
        tmp_path / "site",
        [(source, 0, text.encode()) for source, text in FEED_TEXTS.items()],
    )
    return [
        (ordinal, "p", source, f"file://{site_dir}/{source}")
        for ordinal, source in enumerate(FEED_TEXTS)
    ]


def test_invalid_rows_are_quarantined_or_fail_a_strict_load(spark, warehouse):
    feed_texts = dict(reversed(FEED_TEXTS.items())) | {
        "cines": FEED_TEXTS["cines"] + "s/d,,,Cines,,,NA,,,,,,,\n"
    }
    feeds = build_feed_tables(spark, feed_texts)
    with pytest.raises(LoadRejectedError, match="not_integer"):
        replace_venues(feeds, warehouse, RUN_TIME, strict=True)
    assert VENUE_TABLE not in warehouse.current()

    assert collect_sorted(replace_venues(feeds, warehouse, RUN_TIME)) == [
        (*venue, RUN_TIME) for venue in VENUES
    ]
    assert collect_sorted(
        warehouse.read("quarantine").selectExpr("source", "row_no", "inline(reasons)")
    ) == [
        ("cines", 6, "cod_localidad", "not_integer", "s/d"),
        ("cines", 6, "nombre", "required", None),
    ]


def test_rejects_feed_with_missing_columns_or_unknown_source(spark, warehouse):
    cinemas_df = build_feed_tables(spark)["cines"]
    with pytest.raises(LayoutError, match="cines lacks the columns: web"):
        replace_venues({"cines": cinemas_df.drop("web")}, warehouse, RUN_TIME)
    with pytest.raises(LayoutError, match="unknown source 'teatros'"):
        replace_venues({"teatros": cinemas_df}, warehouse, RUN_TIME)


def test_interrupted_refresh_publishes_nothing_and_resumes_from_staged_data(
    spark, frame, warehouse
):
    def interrupt(source):
        raise InterruptedError

    warehouse.publish(VENUE_TABLE, frame("id bigint", [(99,)]))
    with pytest.raises(InterruptedError):
        refresh_in_stages(
            build_feed_tables(spark), warehouse, RUN_TIME, on_staged=interrupt
        )
    assert collect_sorted(warehouse.read(VENUE_TABLE)) == [(99,)]

    staged_sources = []
    refresh_in_stages(
        build_feed_tables(spark),
        Warehouse(spark, warehouse.root),
        dt.datetime.now(),
        on_staged=staged_sources.append,
    )
    assert staged_sources == ["cines", "bibliotecas"]
    assert_store_matches_example(warehouse)

    refresh_in_stages(
        {"museos": build_feed_tables(spark)["museos"].filter("row_no = 1")},
        warehouse,
        RUN_TIME,
    )
    assert collect_sorted(warehouse.read(VENUE_TABLE)) == [(*VENUES[0], RUN_TIME)]


def test_feed_jobs_read_csv_files_without_row_numbers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("feedloom.sources.csv_files.PIECE_BYTES", 100)
    header, *cinema_lines = FEED_TEXTS["cines"].encode().splitlines(keepends=True)
    files = [
        (f"feed_{source}/today.csv", 0, FEED_TEXTS[source].encode())
        for source in ("museos", "bibliotecas")
    ]
    parts = enumerate([cinema_lines[:3], cinema_lines[3:]])
    files += [
        (f"feed_cines/{index}.csv", 0, b"".join([header, *part]))
        for index, part in parts
    ]
    venues_df = unified_venues(spark, write_files(tmp_path, files), run_time=RUN_TIME)
    assert collect_sorted(venues_df) == [(*venue, RUN_TIME) for venue in VENUES]
