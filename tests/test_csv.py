"""Test the CSV readers on edge cases and malformed input, using Python's csv module as the reference."""

import csv
import io
import itertools
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedloom.plans.feeds import read_feed_csv, with_integer_codes
from feedloom.register import feed_spec
from feedloom.sources import csv_files, csv_pieces
from feedloom.sources.csv_bodies import (
    align_columns,
    parse_bodies,
    parse_bodies_leniently,
)
from feedloom.sources.csv_files import parse_files, read_csv, read_large_csv
from feedloom.sources.folders import Folder
from tests.support import sort_rows, collect_sorted, write_files


def parse_csv_in_python(body):
    try:
        lines = io.StringIO(body.decode("utf-8-sig"), newline="")
        records = [record for record in csv.reader(lines, strict=True) if record]
    except UnicodeDecodeError:
        return "not_utf8"
    except csv.Error:
        return "bad_quoting"
    if not records:
        return "no_header"
    if any(len(record) > len(records[0]) for record in records):
        return "long_record"
    return records[0], [
        [field if field not in ("", "NA") else None for field in record]
        for record in records[1:]
    ]


def test_parse_bodies_matches_python_csv_on_random_input(frame):
    rng = random.Random(1)
    tokens = [
        b",",
        b",",
        b'"',
        b'""',
        b'","',
        b"\n",
        b"\r",
        b"\r\n",
        b"a",
        b" ",
        b"NA",
        b"\\",
        b"\0",
        "🎭 ".encode(),
    ]
    prefixes = [b"", b"a,b,c\n", b"a,b,c\n", b'\xef\xbb\xbf"a",b\n', b"\xf1"]
    bodies = [
        rng.choice(prefixes) + b"".join(rng.choices(tokens, k=rng.randrange(10)))
        for _ in range(4000)
    ]
    parsed_rows = (
        parse_bodies(frame("n int, body binary", enumerate(bodies)))
        .orderBy("n")
        .collect()
    )
    assert [row.fault or (row.header, row.records) for row in parsed_rows] == [
        parse_csv_in_python(body) for body in bodies
    ]


def test_large_field_with_escaped_quotes_is_not_truncated(frame):
    note = 'a "b",\n' * 100_000
    body = 'note\n"' + note.replace('"', '""') + '"\n'
    assert parse_bodies(frame("body binary", [(body.encode(),)])).first().records == [
        [note]
    ]


def test_align_columns_matches_by_name_and_uses_first_duplicate(frame):
    parsed_df = parse_bodies(frame("body binary", [(b"b,a,b,A\n1,2,3,4\n5",)]))
    assert align_columns(parsed_df, F.lit(["a", "b", "c"])).first().records == [
        ["2", "1", None],
        [None, "5", None],
    ]


def test_lenient_parsing_keeps_null_placeholders_for_dropped_records(frame):
    body = '\na;b\n"ñ;";1,2\n1;2;3\nx\n"y"z;1\n4;5'.encode("latin-1")
    row = parse_bodies_leniently(frame("body binary", [(body,)])).first()
    assert (row.latin1, row.separator, row.cut_off, row.records) == (
        True,
        ";",
        True,
        [["ñ;", "1,2"], None, ["x"]],
    )


@pytest.mark.parametrize("piece_bytes", [23, 400, 1 << 20])
def test_large_files_are_split_only_at_record_boundaries(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(csv_files, "PIECE_BYTES", piece_bytes)
    rng = random.Random(2)
    tokens = [
        ",",
        '"',
        '"\n"',
        "\n",
        "\r\n",
        "\r",
        "0410",
        " ",
        "\\",
        "ñ",
        "\n1,2,3\n" * 9,
    ]
    rows = [
        (
            str(n),
            *("".join(rng.choices(tokens, k=rng.randrange(4))) or None for _ in "ab"),
        )
        for n in range(300)
    ]

    def make_csv(header, records, line_ending):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_ending).writerows([header, *records])
        return buffer.getvalue().encode()

    files = {
        "one.csv": b"\xef\xbb\xbf\n"
        + make_csv(["n", "a", "b"], rows[:100], "\r\n")
        + b'300,5" disc,x\n301',
        "deep/two.csv": make_csv(
            ["b", "a", "n"], [row[::-1] for row in rows[100:200]], "\r"
        ),
        "three.csv": make_csv(
            ["x\ny", "n", "a", "b"], [("", *row) for row in rows[200:]], "\n"
        ),
        "header.csv": b"n,a",
        "_SUCCESS": b"",
    }
    folder = Folder(
        spark,
        write_files(tmp_path, [(path, 0, content) for path, content in files.items()]),
    )
    expected = sort_rows([*rows, ("300", '5" disc', "x"), ("301", None, None)])
    assert collect_sorted(read_large_csv(folder, ["n", "a"], ["b"])) == expected


@pytest.mark.parametrize(
    ("body", "problem"),
    [
        (b"a,b\n1,2\n1,2,\n", "long_record"),
        (b'a,b\n1,"2\n3,4\n', "bad_quoting"),
        (b"a\n1\n", "lacks b"),
    ],
)
def test_invalid_large_file_raises_even_on_count(
    spark, tmp_path, monkeypatch, body, problem
):
    monkeypatch.setattr(csv_files, "PIECE_BYTES", 4)
    folder = Folder(spark, write_files(tmp_path, [("feed.csv", 0, body)]))
    with pytest.raises(PySparkException, match=f"feed.csv: {problem}"):
        read_large_csv(folder, ["a", "b"]).count()


def test_read_feed_csv_matches_feed_table_schema(spark, tmp_path):
    body = (
        ",".join(["row_no", *feed_spec("museos").required])
        + "\n7,06.0,s/d,,Museos,,,Uno,,0410,011\n"
    )
    folder = Folder(spark, write_files(tmp_path, [("museos.csv", 0, body.encode())]))
    feed_df = with_integer_codes(read_feed_csv(folder, "museos"), "museos")
    selected_df = feed_df.select(
        "row_no", "cod_loc", "idprovincia", "cp", "cod_area", "fuente"
    )
    assert collect_sorted(selected_df) == [(7, 6, None, "0410", "011", None)]


def test_schema_inference_preserves_quotes_newlines_and_leading_zeros_in_text_columns(
    spark, tmp_path
):
    path = write_files(
        tmp_path,
        [("feed.csv", 0, b'n,code,name\n01,011,"El ""Dos"",\nSur"\nN/A,0221\n')],
    )
    assert collect_sorted(read_csv(spark, path, keep_as_text=["code"])) == [
        (None, "0221", None),
        (1, "011", 'El "Dos",\nSur'),
    ]


@pytest.mark.parametrize(
    ("body", "problem"),
    [
        (b"a,b\n3,4,LOST\n", "long_record"),
        (b'a,b\n1,"2\n3,4\n', "bad_quoting"),
        (b"b,a,c\n", "also has c"),
        (b"", "no_header"),
    ],
)
def test_schema_inference_raises_instead_of_dropping_data(
    spark, tmp_path, body, problem
):
    path = write_files(tmp_path, [("a.csv", 0, b"a,b\n1,2"), ("b.csv", 0, body)])
    with pytest.raises(PySparkException, match=f"b.csv: {problem}"):
        read_csv(spark, path)


def test_reads_all_data_files_regardless_of_name(spark, tmp_path):
    names = ["f.csv", "G.CSV", "_h.csv", ".old/i.txt"]
    metadata_files = [
        (name, 0, b"\xff") for name in ("_SUCCESS", ".f.csv.crc", "_temporary/0/part")
    ]
    path = write_files(
        tmp_path,
        [*((name, 0, f"name\n{name}".encode()) for name in names), *metadata_files],
    )
    assert collect_sorted(read_csv(spark, path)) == sorted(zip(names))
    assert collect_sorted(read_csv(spark, f"{path}/G.CSV")) == [("G.CSV",)]


@pytest.mark.parametrize("piece_bytes", [1, 7])
def test_chunked_parsing_matches_whole_file_parsing_for_malformed_files(
    spark, tmp_path, monkeypatch, piece_bytes
):
    rng = random.Random(piece_bytes)
    tokens = [
        b",",
        b";",
        b'"',
        b'""',
        b',"a\nb",',
        b';"c;\r"\n',
        b"\n",
        b"\n",
        b"\r\n",
        b"aaaaa",
        "🎭".encode(),
    ]
    prefixes = [b"", b"a,b,c\n", b"a;b;c\n", b'\xef\xbb\xbf\n\n"a",b,c\n']
    suffixes = [b"", b"", b"\n", b"\xf1\xa1\xa1\xa1\xa1\xa1"]
    payloads = (
        b"".join(rng.choices(tokens, k=rng.randrange(12))) for _ in itertools.count()
    )
    bodies = [
        rng.choice(prefixes) + next(payloads) + rng.choice(suffixes) for _ in range(400)
    ]
    folder = Folder(
        spark,
        write_files(tmp_path, [(str(n), 0, body) for n, body in enumerate(bodies)]),
    )
    files_df = folder.listing()

    def collect_results(parser, **options):
        results_by_path = {}
        for row in (
            parse_files(folder, files_df, parser, **options)
            .orderBy("records_before")
            .collect()
        ):
            records, truncated, *_ = results_by_path.get(row.file_path, ([], False))
            error = row.asDict().get("fault")
            merged = (
                records + row.records,
                truncated or row.asDict().get("cut_off"),
                row.header,
            )
            results_by_path[row.file_path] = ([], False, error) if error else merged
        return results_by_path

    whole_file_results = collect_results(parse_bodies), collect_results(
        parse_bodies_leniently
    )
    monkeypatch.setattr(csv_files, "PIECE_BYTES", piece_bytes)
    assert collect_results(parse_bodies) == whole_file_results[0]
    assert (
        collect_results(parse_bodies_leniently, semicolons=True)
        == whole_file_results[1]
    )


def test_chunk_size_is_bounded_for_malformed_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_pieces, "LONGEST_RECORD_BYTES", 50_000)
    records = b"1,2\n" * 10_000
    bodies = {
        "clean": b"a,b\n" + records,
        "never closed": b'a,b\n1,"2\n' + records,
        "closed badly": b"a,b\n" + records + b'1,"2\n' + records + b'"x\n' + records,
        "open header": b'"a,b\n' + records,
        "one endless line": b"a" * 100_000,
    }
    folder = Folder(
        spark, write_files(tmp_path, [(name, 0, body) for name, body in bodies.items()])
    )
    chunks_df = csv_pieces.split_files(folder.listing(), folder.connector(), 1000)
    file_stats = collect_sorted(
        chunks_df.groupBy("file_path").agg(F.max("damage"), F.max(F.length("body")))
    )
    assert [error for _, error, _ in file_stats] == [
        None,
        "bad_quoting",
        "bad_quoting",
        "oversized_record",
        "bad_quoting",
    ]
    assert max(max_chunk_bytes for *_, max_chunk_bytes in file_stats) < 1020
