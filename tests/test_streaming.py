"""Check that streaming jobs process rows exactly once, regardless of restarts, batching, or arrival order."""

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest

from feedloom.catalog import jobs
from feedloom.sources import csv_files
from feedloom.streaming.batches import append_and_compact
from feedloom.streaming.files import stream_load_files
from feedloom.streaming.responses import stream_cinema_summary
from feedloom.streaming.snapshots import stream_indicators
from tests.support import collect_sorted, make_arrow_table, write_files, write_tables
from tests.worked_example import FEED_TEXTS

STREAMING_JOBS = [name for name in jobs() if name.startswith("stream_")]
STREAMED_TABLES = ["landed_files", "feed_responses", "venue_snapshots"]
A_MONTH_AGO = time.time() - 31 * 86400


def test_file_stream_loads_each_new_file_once(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "PIECE_BYTES", 1000)
    body = FEED_TEXTS["cines"].encode()
    large_body = body + body.split(b"\n", 1)[1] * 39
    # The files are synthetic, and the two museum files are intentionally malformed.
    valid_folders = ["p/cines/2024-4", "p/cines/_old", "p/cines/.bak", "_q/cines"]
    file_batches = [
        [
            *(
                (f"{folder}/cines-9-4-2024.csv", 1.7e9, body)
                for folder in valid_folders
            ),
            ("p/cines/notes.txt", 1.7e9, body),
        ],
        [
            ("año 1/cines/cines-1-1-2020.csv", 1e9, large_body),
            ("p/museos/museos-9-4-2024.csv", 1.7e9, b'"' + large_body),
            ("p/museos/museos-8-4-2024.csv", 1.7e9, b""),
        ],
    ]
    for files in [[], *file_batches, []]:
        root = write_files(tmp_path / "landing", files)
        loaded_df = stream_load_files(
            spark, "unused", landing_root=root, target=warehouse.root, batches=1
        )
    counts_df = loaded_df.groupBy("file_path").agg({"record_no": "max", "*": "count"})
    expected = [(f"{folder}/cines-9-4-2024.csv", 5, 5) for folder in valid_folders] + [
        (file_batches[1][0][0], 200, 200)
    ]
    assert collect_sorted(counts_df) == sorted(expected)
    rejected_df = warehouse.read("rejected_arrivals").select("source", "reason")
    assert collect_sorted(rejected_df) == [
        ("museos", "malformed: bad_quoting"),
        ("museos", "malformed: no_header"),
    ]


def test_newer_download_retracts_provinces_and_flags_and_stale_download_is_ignored(
    spark, warehouse, tmp_path
):
    header = FEED_TEXTS["cines"].split("\n")[0]
    manifest_rows = [(1, "p", "cines", "a"), (2, "q", "cines", "b")]
    manifest = make_arrow_table(
        "ordinal bigint, portal string, source string, url string", manifest_rows
    )
    schema = "response_id bigint, url string, fetched_at timestamp_ntz, http_status int, body binary"
    responses = []

    def ingest_and_summarize(*downloads):
        for url, day, cinemas in downloads:
            records = (
                f"1,1,1,Cines,{province},Town,Name,,,,1,{seats},{flag},"
                for province, seats, flag in cinemas
            )
            responses.append(
                (
                    len(responses),
                    url,
                    dt.datetime(2024, 4, day),
                    200,
                    "\n".join([header, *records]).encode(),
                )
            )
        folder = write_tables(
            tmp_path,
            {
                "feed_manifest": manifest,
                "feed_responses": make_arrow_table(schema, responses),
            },
        )
        return collect_sorted(
            stream_cinema_summary(spark, folder, target=warehouse.root, batches=1)
        )

    initial_downloads = ("a", 2, [("Salta", 100, "Si"), ("Jujuy", 50, "No")]), (
        "b",
        2,
        [("Salta", 7, "")],
    )
    assert ingest_and_summarize(*initial_downloads) == [
        ("Jujuy", 1, 50, 0),
        ("Salta", 2, 107, 1),
    ]
    assert ingest_and_summarize(
        ("a", 3, [("Salta", 90, "")]), ("b", 1, [("Chaco", 5, "Si")])
    ) == [("Salta", 2, 97, None)]
    assert ingest_and_summarize(("b", 4, [])) == [("Salta", 1, 90, None)]


def test_appended_changes_are_compacted_only_when_table_size_doubles(spark, warehouse):
    row_counts = []
    for batch_df in [spark.range(10), *[spark.range(4)] * 4]:
        with warehouse.release() as release:
            append_and_compact(release, "t", batch_df, lambda df: df.distinct())
        row_counts.append(warehouse.read("t").count())
    assert row_counts == [10, 14, 18, 10, 14]
