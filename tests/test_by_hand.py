"""Test jobs on small tables against hand-computed results. All venues and files are synthetic."""

import datetime as dt

import pytest

from feedloom.catalog import jobs
from feedloom.register import feed_spec
from feedloom.streaming.arrivals import FILE_SCHEMA, SNAPSHOT_SCHEMA
from tests.odd_tables import VENUE_SCHEMA
from tests.support import sort_rows, collect_sorted, make_arrow_table, write_tables

JAN = dt.date(2024, 1, 10)
FEB = dt.date(2024, 2, 29)
APR = dt.date(2024, 4, 1)
MAY = dt.date(2024, 5, 2)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables and return the selected output columns as sorted tuples."""

    def run_job(job_name, columns, **tables):
        return collect_sorted(
            jobs()[job_name](spark, write_tables(tmp_path, tables)).select(
                columns.split()
            )
        )

    return run_job


def table(schema, rows, **defaults):
    """Build an Arrow table from dicts, with a 1-based ID in the first column and ``defaults`` or null for missing fields."""
    names = [column.split()[0] for column in schema.split(",")][1:]
    return make_arrow_table(
        schema,
        [
            (row_id, *map((defaults | row).get, names))
            for row_id, row in enumerate(rows, start=1)
        ],
    )


def make_snapshots(*rows):
    records = (
        {"snapshot_date": day, "nombre": name, **dict(*overrides)}
        for day, name, *overrides in rows
    )
    return table(
        SNAPSHOT_SCHEMA,
        records,
        source="cines",
        cod_localidad=1,
        landed_at=dt.datetime(2024, 6, 1),
    )


def venues(columns, *rows):
    records = (dict(zip(columns.split(), row)) for row in rows)
    return table(
        f"id bigint, {VENUE_SCHEMA}, creado timestamp_ntz",
        records,
        categoria="Cines",
        nombre="Sala",
    )


def make_files(*rows):
    return make_arrow_table(FILE_SCHEMA, rows)


HISTORY = make_snapshots(
    (JAN, "Stays", {"mail": "overruled by the later row"}),
    (JAN, "Stays"),
    (JAN, "Pauses", {"web": "w"}),
    (JAN, "Closes"),
    (FEB, "Stays", {"cp": "1"}),
    (FEB, None),
    (FEB, "No town", {"cod_localidad": None}),
    (APR, "Stays", {"mail": "m", "categoria": "Cines", "cp": "1"}),
    (APR, "Pauses", {"web": "w"}),
    (APR, "Opens"),
    (MAY, "Stays", {"source": "museos"}),
)


def test_snapshot_changes(run):
    columns = "snapshot_date previous_date nombre change_kind changed_columns"
    assert run("snapshot_changes", columns, venue_snapshots=HISTORY) == [
        (FEB, JAN, "Closes", "removed", None),
        (FEB, JAN, "Pauses", "removed", None),
        (FEB, JAN, "Stays", "changed", "cp"),
        (APR, FEB, "Opens", "added", None),
        (APR, FEB, "Pauses", "added", None),
        (APR, FEB, "Stays", "changed", "categoria,mail"),
    ]


def test_venue_versions(run):
    assert run(
        "venue_versions",
        "source nombre version_no valid_from valid_to mail web",
        venue_snapshots=HISTORY,
    ) == [
        ("cines", "Closes", 1, JAN, FEB, None, None),
        ("cines", "Opens", 1, APR, None, None, None),
        ("cines", "Pauses", 1, JAN, FEB, None, "w"),
        ("cines", "Pauses", 2, APR, None, None, "w"),
        ("cines", "Stays", 1, JAN, APR, None, None),
        ("cines", "Stays", 2, APR, None, "m", None),
        ("museos", "Stays", 1, MAY, None, None, None),
    ]


def test_venue_churn(run):
    columns = "source snapshot_date n_listed n_new n_returned n_paused n_closed"
    assert run("venue_churn", columns, venue_snapshots=HISTORY) == [
        ("cines", JAN, 3, 3, 0, 0, 0),
        ("cines", FEB, 1, 0, 0, 1, 1),
        ("cines", APR, 3, 1, 1, 0, 0),
        ("museos", MAY, 1, 1, 0, 0, 0),
    ]


def test_venue_lineage_links_only_unambiguous_name_and_address_changes(run):
    rows = [
        (JAN, "A", "Sol 1"),
        (FEB, "B", "Sol 1"),
        (APR, "B", "Mar 2"),
        (JAN, "X", "Luz 3"),
        (JAN, "Y", "Luz 3"),
    ]
    rows += [(FEB, "Z", "Luz 3"), (FEB, "A", None), (APR, "X", "Paz 4")]
    history = make_snapshots(
        *((day, name, {"domicilio": address}) for day, name, address in rows)
    )
    assert run(
        "venue_lineage",
        "nombre domicilio lineage_id n_identities first_seen",
        venue_snapshots=history,
    ) == [
        ("A", "Sol 1", 1, 3, JAN),
        ("B", "Mar 2", 1, 3, APR),
        ("B", "Sol 1", 1, 3, FEB),
        ("X", "Luz 3", 4, 1, JAN),
        ("X", "Paz 4", 8, 1, APR),
        ("Y", "Luz 3", 5, 1, JAN),
        ("Z", "Luz 3", 6, 1, FEB),
    ]


def test_month_end_indicators_forward_fill_months_without_snapshots(run):
    cinema = {"categoria": "C"}
    museum = {"source": "museos", "categoria": "M"}
    history = make_snapshots(
        (JAN, "a", cinema | {"provincia": "Sur"}),
        (JAN, "a", cinema),
        (FEB, "b", museum),
        (FEB, "a", cinema),
        (APR, "a"),
    )
    assert run(
        "month_end_indicators",
        "month_end categoria provincia cant_registros",
        venue_snapshots=history,
    ) == [
        (dt.date(2024, 1, 31), "C", None, 2),
        (dt.date(2024, 1, 31), "C", "Sur", 1),
        (FEB, "C", None, 1),
        (FEB, "M", None, 1),
        (dt.date(2024, 3, 31), "C", None, 1),
        (dt.date(2024, 3, 31), "M", None, 1),
        (dt.date(2024, 4, 30), "M", None, 1),
    ]


def test_snapshot_alerts_use_median_of_previous_five_snapshots_as_baseline(run):
    sizes = [4, 5, 1, 8, 2, 3, 3]
    history = make_snapshots(
        *(
            (dt.date(2024, 1, day), "a")
            for day, size in enumerate(sizes, start=1)
            for _ in range(size)
        )
    )
    alerts = run(
        "snapshot_alerts",
        "metric snapshot_date observed baseline alert",
        venue_snapshots=history,
    )
    assert [row[2:] for row in alerts if row[0] == "rows"] == [
        (4, None, False),
        (5, 4.0, False),
        (1, 4.5, True),
        (8, 4.0, True),
        (2, 4.5, True),
        (3, 4.0, False),
        (3, 3.0, False),
    ]
    assert [row[2:] for row in alerts if row[0] == "mail"] == [
        (0, None, False),
        *[(0, 0.0, False)] * 6,
    ]


def test_header_drift(run):
    bodies = [
        b"a,b\n",
        b'\xef\xbb\xbf"a",b\r\n',
        b'x,"never closed',
        b"b,a,c",
        b"b,A,c,b",
    ]
    paths = [f"p/cines/cines-{day}-1-2024.csv" for day in (1, 2, 3, 9, 10)]
    unrelated_files = [
        ("p/cines/notes", 9, b"z"),
        ("q/cines/cines-5-1-2024.csv", 1, b"z"),
    ]
    landed_files = make_files(*zip(paths, [5, 4, 3, 2, 1], bodies), *unrelated_files)
    assert run(
        "header_drift",
        "file_path previous_path added removed reordered",
        landed_files=landed_files,
    ) == [
        (paths[4], paths[3], ["A"], ["a"], False),
        (paths[3], paths[1], ["c"], [], True),
    ]


def test_snapshot_retention(run):
    decisions = [
        ("p/cines/cines-1-1-2024.csv", 1, "expire"),
        ("p/cines/cines-2-1-2024.csv", 9, "newest"),
        ("p/cines/a/cines-29-2-2024.csv", 3, "monthly"),
        ("p/cines/b/cines-29-02-2024.csv", 2, "expire"),
        ("p/cines/cines-30-2-2024.csv", 1, "undated"),
        ("p/cines/cines-1-4-2024.csv", 1, "recent"),
        ("p/cines/.tied", 9, "newest"),
    ]
    landed_files = make_files(
        *((path, mtime, b"") for path, mtime, _ in decisions), ("p/teatros/x", 99, b"")
    )
    assert run(
        "snapshot_retention", "file_path decision", landed_files=landed_files
    ) == sorted(row[::2] for row in decisions)


def test_backfill_cinema_summary(run):
    def make_csv(*cinemas):
        records = (
            f",,,Cines,{province},,Sala,,,,{measures}" for province, measures in cinemas
        )
        return "\n".join([",".join(feed_spec("cines").required), *records]).encode()

    landed_files = make_files(
        ("p/cines/cines-5-1-2024.csv", 9, make_csv(("Sur", "9,9,Si"))),
        ("p/cines/cines-31-1-2024.csv", 1, make_csv(("Sur", "1,,"), ("", "7,7,Si"))),
        ("p/cines/cines-1-2-2024.csv", 1, make_csv(("Sur", "unreadable,1,Si"))),
        (
            "q/cines/cines-1-3-2024.csv",
            1,
            make_csv(("Sur", "2,50,Si"), ("Sur", "2,50,Si"), ("Norte", ",,SI")),
        ),
    )
    columns = (
        "month_end provincia cant_pantallas cant_butacas cant_espacios_incaa n_portals"
    )
    assert run("backfill_cinema_summary", columns, landed_files=landed_files) == [
        (dt.date(2024, 1, 31), "Sur", 1, 0, None, 1),
        (FEB, "Sur", 1, 0, None, 1),
        (dt.date(2024, 3, 31), "Norte", 0, 0, 0, 1),
        (dt.date(2024, 3, 31), "Sur", 5, 100, 2, 2),
    ]


def test_fill_missing_geography(run):
    columns = "cod_localidad id_provincia provincia localidad"
    stored_venues = venues(
        columns,
        (20, 2, "Sur", "Centro"),
        (10, 1, "Sur", "Centro"),
        (10, 3, "sur", None),
        (None, None, "Sur", "Centro"),
        (None, 7, None, "Centro"),
        (10, None, None, None),
    )
    assert run(
        "fill_missing_geography",
        f"id {columns} id_departamento n_filled",
        stored_venues=stored_venues,
    ) == [
        (1, 20, 2, "Sur", "Centro", None, 0),
        (2, 10, 1, "Sur", "Centro", None, 0),
        (3, 10, 3, "sur", "Centro", None, 1),
        (4, 10, 1, "Sur", "Centro", None, 2),
        (5, None, 7, None, "Centro", None, 0),
        (6, 10, 1, "Sur", "Centro", None, 3),
    ]


def test_geography_rollup(run):
    code_columns = "id_provincia id_departamento cod_localidad"
    rows = (
        (1, 11, 111, "A"),
        (1, 11, None, "a"),
        (1, None, 111, "A"),
        (None, 11, 111, "B"),
    )
    columns = f"level {code_columns} cant_registros n_categories share_of_parent"
    assert run(
        "geography_rollup",
        columns,
        stored_venues=venues(f"{code_columns} categoria", *rows),
    ) == sort_rows(
        [
            ("country", None, None, None, 4, 3, None),
            ("province", 1, None, None, 3, 2, 3 / 4),
            ("department", 1, 11, None, 2, 2, 2 / 3),
            ("town", 1, 11, 111, 1, 1, 1 / 2),
        ]
    )


def test_top_towns_include_ties_and_leave_rank_gaps(run):
    towns = [1, 1, 1, 2, 2, 3, 3, 4, 4, 5, None]
    stored_venues = venues(
        "provincia cod_localidad", *(("Sur", town) for town in towns), (None, 1)
    )
    assert run(
        "top_towns",
        "provincia cod_localidad cant_registros town_rank share",
        stored_venues=stored_venues,
    ) == [
        ("Sur", 1, 3, 1, 0.3),
        ("Sur", 2, 2, 2, 0.2),
        ("Sur", 3, 2, 2, 0.2),
        ("Sur", 4, 2, 2, 0.2),
    ]
