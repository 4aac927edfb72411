"""Test the side outputs that jobs write in addition to their returned result."""

from feedloom.plans.landing.consolidation import (
    compact_snapshots,
    unify_landing_layouts,
)
from feedloom.plans.landing.salvage import salvage_files
from feedloom.plans.matching.names import merge_duplicate_venues
from feedloom.plans.reports.cinemas import cinema_summary
from tests.support import read_files, collect_sorted, write_files
from tests.worked_example import FEED_TEXTS


def test_raw_table_is_partitioned_by_source_and_month_and_overwritten(
    spark, warehouse, tmp_path
):
    files = [
        ("p/cines/cines-9-4-2024.csv", 0, FEED_TEXTS["cines"].encode()),
        ("p/cines/cines-1-5-2024.csv", 0, b'"'),
    ]
    root = write_files(tmp_path / "landing", files)
    for _ in range(2):
        raw_df = compact_snapshots(
            spark, "unused", landing_root=root, target=warehouse.root
        )
    assert raw_df.count() == 5
    assert all(
        "/source=cines/month=2024-04-01/" in path for path in raw_df.inputFiles()
    )
    assert collect_sorted(
        warehouse.read("malformed_files").select("file_path", "fault")
    ) == [(files[1][0], "bad_quoting")]


def test_unify_layouts_resumes_partial_migration_and_preserves_old_root(
    spark, tmp_path
):
    files = [
        ("p/cines/2024-4/cines-9-4-2024.csv", 2, b"newer"),
        ("p/cines/Abril-2024/cines-09-04-2024.csv", 1, b"older"),
        ("p/cines/2023-9/cines-1-9-2023.csv", 1, b"\xff"),
    ]
    old_root = write_files(tmp_path / "old", files)
    new_root = write_files(
        tmp_path / "new", [("p/cines/Abril-2024/cines-09-04-2024.csv", 3, b"newer")]
    )
    unify_landing_layouts(spark, "unused", landing_root=old_root, new_root=new_root)
    assert read_files(old_root) == {path: body for path, _, body in files}
    assert read_files(new_root) == {
        "p/cines/Abril-2024/cines-09-04-2024.csv": b"newer",
        "p/cines/Septiembre-2023/cines-01-09-2023.csv": b"\xff",
    }


def test_salvage_report_records_tolerated_issues_and_dropped_rows(
    spark, warehouse, tmp_path
):
    # This file intentionally combines every kind of corruption.
    body = 'CATEGORIA;nombre\nCines;Ñandú\nCines;a;b\nCines;\nCines;"cut'.encode(
        "latin-1"
    )
    root = write_files(tmp_path / "landing", [("p/cines/x", 0, body)])
    salvaged_df = salvage_files(
        spark, "unused", landing_root=root, target=warehouse.root
    )
    assert collect_sorted(salvaged_df.select("record_no", "nombre")) == [(1, "Ñandú")]
    report = warehouse.read("salvage_report").first()
    assert (report.latin1, report.separator, report.cut_off) == (True, ";", True)
    assert report.respelled_headers == ["categoria"]
    assert (
        report.n_recovered,
        report.n_too_long,
        report.n_dropped,
        len(report.absent_headers),
    ) == (1, 1, 3, 11)
