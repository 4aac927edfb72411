"""Helpers for building small test inputs and comparing results."""

import contextlib
import io
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema, rows):
    fields = [column.split() for column in schema.split(",")]
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    return pa.table(columns)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder, tables):
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_files(root, files):
    """Write ``(file_path, mtime, body)`` rows as files under ``root``."""
    root.mkdir(parents=True, exist_ok=True)
    for file_path, mtime, body in files:
        path = root / file_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body)
        os.utime(path, (mtime, mtime))
    return str(root)


def read_files(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def collect_sorted(df):
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sort_rows(to_tuples(df.toArrow()))


def run_sql(folder, query):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, folder, query):
    actual = df.toArrow()
    expected = run_sql(folder, query)
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sort_rows(to_tuples(actual)), sort_rows(to_tuples(expected))
    ):
        approx_row = tuple(
            pytest.approx(value, abs=1e-7) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} != {expected_row}"


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _columns(table):
    return [
        (field.name, "list" if pa.types.is_list(field.type) else field.type)
        for field in table.schema
    ]
