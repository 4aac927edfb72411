import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from feedloom.errors import FeedloomError, LayoutError, PublishConflictError
from feedloom.scratch import (
    materialize_as_table,
    new_folder,
    passing_tables,
    scratch_scope,
    shared_folder,
)
from feedloom.sources.folders import Folder
from feedloom.sources.storage import Storage
from feedloom.sources.warehouse import Warehouse
from tests.support import read_files, collect_sorted, write_files

NOTE_SCHEMA = "id bigint, note string, made timestamp_ntz"


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    assert (
        new_folder(spark, "x")
        .removeprefix("file:")
        .startswith(spark.conf.get("spark.checkpoint.dir"))
    )


def test_scratch_scope_removes_only_its_own_folders(spark, warehouse):
    scratch = Storage(spark, shared_folder(spark))
    existing_df = materialize_as_table(spark.range(2))
    names_before = set(scratch.names())
    with pytest.raises(InterruptedError), scratch_scope(spark):
        warehouse.publish("t", materialize_as_table(existing_df))
        assert len(set(scratch.names()) - names_before) == 1
        raise InterruptedError
    assert set(scratch.names()) <= names_before
    assert (
        collect_sorted(warehouse.read("t"))
        == collect_sorted(existing_df)
        == [(0,), (1,)]
    )


def test_temporary_tables_are_removed_on_error_without_affecting_others(spark):
    scratch = Storage(spark, shared_folder(spark))
    names_before = set(scratch.names())
    with pytest.raises(InterruptedError), passing_tables(spark) as materialize_temp:
        retained_df = materialize_as_table(materialize_temp(spark.range(2)))
        assert len(set(scratch.names()) - names_before) == 2
        raise InterruptedError
    assert len(set(scratch.names()) - names_before) == 1
    assert collect_sorted(retained_df) == [(0,), (1,)]


def test_exactly_one_concurrent_writer_creates_each_file(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        created = list(
            pool.map(
                lambda writer: storage.create_text(str(writer // 8), str(writer)),
                range(160),
            )
        )
    assert sum(created) == 20
    assert read_files(tmp_path) == {
        str(writer // 8): str(writer).encode()
        for writer in range(160)
        if created[writer]
    }


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(FeedloomError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_release_leaves_tables_unchanged(frame, warehouse):
    warehouse.publish("a", frame("n int", [(1,)]))
    with pytest.raises(RuntimeError), warehouse.release() as release:
        release.append("a", frame("n int", [(2,)]))
        release.replace("b", frame("n int", [(3,)]))
        raise RuntimeError
    assert collect_sorted(warehouse.read("a")) == [(1,)]
    assert "b" not in warehouse.current()


def test_old_table_version_remains_readable_after_overwrite(spark, frame, warehouse):
    old_df = warehouse.publish("a", frame("n int", [(1,)]))
    warehouse.publish("a", old_df.selectExpr("n + 1 AS n"))
    assert (
        collect_sorted(old_df),
        collect_sorted(Warehouse(spark, warehouse.root).read("a")),
    ) == ([(1,)], [(2,)])
    assert collect_sorted(spark.read.parquet(*warehouse.unused_folders())) == [(1,)]


def test_append_matches_columns_by_name(frame, warehouse):
    with warehouse.release() as release:
        release.append("t", frame("a int, b int", [(1, 2)]))
        release.append("t", frame("b int, a int", [(2, 1)]))
        with pytest.raises(LayoutError, match="b, c"):
            release.append("t", frame("a int, c int", [(1, 2)]))
    assert collect_sorted(warehouse.read("t")) == [(1, 2), (1, 2)]


def test_compact_merges_releases_into_one_file(spark, frame, warehouse):
    for n in range(5):
        with warehouse.release() as release:
            release.append("t", frame("n int", [(n,)]))
    Warehouse(spark, warehouse.root).compact("t")
    assert collect_sorted(warehouse.read("t")) == [(n,) for n in range(5)]
    assert (len(warehouse.read("t").inputFiles()), len(warehouse.unused_folders())) == (
        1,
        5,
    )


def test_replace_partitions_preserves_files_of_other_partitions(frame, warehouse):
    schema = "part string, n int"
    before_df = warehouse.publish(
        "t", frame(schema, [("a/b=*", 1), ("007", 2), ("gone", 3)]), ["part"]
    )
    with warehouse.release() as release:
        release.replace_partitions(
            "t", frame(schema, [("a/b=*", 9)]), ["part"], [("a/b=*",), ("gone",)]
        )
    after_df = warehouse.read("t")
    assert collect_sorted(after_df) == [("007", 2), ("a/b=*", 9)]
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1


def test_second_concurrent_commit_raises_publish_conflict(spark, frame, warehouse):
    with pytest.raises(PublishConflictError), warehouse.release() as release:
        release.replace("t", frame("n int", [(1,)]))
        Warehouse(spark, warehouse.root).publish("t", frame("n int", [(2,)]))
    assert collect_sorted(warehouse.read("t")) == [(2,)]


def test_listing_includes_hidden_empty_and_nested_files(spark, tmp_path):
    files = [
        (".top", 1.5, b""),
        ("p/s/_LISTO", 2.0, b"x"),
        ("p/s/a/b/año 100%/c.csv.gz", 1714439000.125, b"not gzip"),
    ]
    folder = Folder(spark, write_files(tmp_path, files))
    expected = [(path, mtime, len(body), body) for path, mtime, body in files]
    assert collect_sorted(folder.with_bodies(folder.listing())) == expected


def test_write_overwrites_files_and_leaves_no_temp_files(spark, frame, tmp_path):
    folder = Folder(
        spark,
        write_files(tmp_path, [("p/old.csv", 0, b"old"), ("p/same.csv", 0, b"first")]),
    )
    folder.write(
        frame(
            "file_path string, body binary",
            [("p/same.csv", b"\xff\r\n"), ("q/empty.gz", b"")],
        )
    )
    assert read_files(tmp_path) == {
        "p/old.csv": b"old",
        "p/same.csv": b"\xff\r\n",
        "q/empty.gz": b"",
    }


def test_failed_write_preserves_old_file_and_leaves_no_temp_files(
    spark, frame, tmp_path
):
    folder = Folder(spark, write_files(tmp_path, [("p/a.csv", 0, b"old")]))
    with pytest.raises(PySparkException, match="absent"):
        folder.write(
            frame(
                "file_path string, body string", [("p/a.csv", f"{folder.root}/absent")]
            )
        )
    assert read_files(tmp_path) == {"p/a.csv": b"old"}


def test_write_rejects_path_traversal(spark, frame, tmp_path):
    with pytest.raises(PySparkException, match="not a plain path"):
        Folder(spark, str(tmp_path / "root")).write(
            frame("file_path string, body binary", [("../escaped", b"x")])
        )
    assert read_files(tmp_path) == {}
