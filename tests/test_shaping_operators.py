import pytest
from pyspark.sql import functions as F

from feedloom.errors import LayoutError
from feedloom.operators.columns import (
    drop_columns,
    with_null_columns,
    project_columns,
    rename_columns,
)
from feedloom.operators.conform import SourceSpec, conform_source
from feedloom.operators.constraints import Constraints, Integer, Varchar
from feedloom.operators.inference import with_inferred_types
from feedloom.operators.summaries import (
    count_flag_by_key,
    pivot_counts,
    aggregate_grouping_sets,
    sum_by_key,
)
from tests.support import collect_sorted


def test_renames_are_simultaneous_and_case_sensitive(frame):
    df = frame("a int, b int, Cp int", [(1, 2, 3)])
    assert rename_columns(df, {"a": "b", "b": "a", "CP": "cp"}).first().asDict() == {
        "b": 1,
        "a": 2,
        "Cp": 3,
    }


@pytest.mark.parametrize("operator", [project_columns, drop_columns])
def test_missing_column_is_named_in_error(frame, operator):
    with pytest.raises(LayoutError, match="web"):
        operator(frame("a int, Web int", []), ["a", "web"])


def test_with_null_columns_overwrites_existing_values(frame):
    assert collect_sorted(
        with_null_columns(frame("a int, b string", [(1, "x")]), ["b", "c"])
    ) == [(1, None, None)]


def test_conform_source_ignores_undeclared_columns(frame):
    spec = SourceSpec(
        "halls", required=("Dir.",), optional=("note",), renames={"Dir.": "address"}
    )
    feed_df = frame(
        "address string, phone string, d string", [("stray", "123", "Sol 1")]
    ).withColumnRenamed("d", "Dir.")
    assert collect_sorted(
        conform_source(feed_df, spec, ["address", "phone", "note"])
    ) == [("Sol 1", None, None)]


def test_constraints_report_all_violations_and_allow_truncating_only_spaces(frame):
    constraints = Constraints({"n": Integer(), "t": Varchar(3, required=True)})
    df = frame(
        "id int, n string, t string",
        [(1, "1.5", "ñ🎭a  "), (2, "x", None), (3, None, "abc\t")],
    )
    validated_df = df.select(
        "id", constraints.refuses(df), *constraints.coerce(df).values()
    )
    assert collect_sorted(validated_df) == [
        (1, False, 2, "ñ🎭a"),
        (2, True, None, None),
        (3, True, None, "abc"),
    ]
    assert collect_sorted(df.select("id", F.inline(constraints.violations(df)))) == [
        (2, "n", "not_integer", "x"),
        (2, "t", "required", None),
        (3, "t", "too_long", "abc\t"),
    ]


def test_types_are_inferred_from_all_values(frame):
    schema = "i string, f string, b string, t string, e string, code string"
    df = frame(
        schema,
        [
            ("1", "1", "TRUE", "1", None, "011"),
            (None, "9" * 20, "false", "x", None, "0221"),
        ],
    )
    typed_df = with_inferred_types(df, keep_as_text=["code"])
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "string",
    ]


def test_sum_by_key_drops_null_keys_and_defaults_to_zero(frame):
    df = frame(
        "k string, v int",
        [("a", 2_000_000_000), ("a", 2_000_000_000), ("b", None), (None, 1)],
    )
    assert collect_sorted(sum_by_key(df, ["k"], {"total": "v"})) == [
        ("a", 4_000_000_000),
        ("b", 0),
    ]


def test_flag_count_is_zero_for_other_flags_and_null_for_all_null_flags(frame):
    df = frame(
        "k string, f string", [("a", "Si"), ("a", "SI"), ("b", "No"), ("c", None)]
    )
    assert collect_sorted(count_flag_by_key(df, ["k"], "f", "Si", "n")) == [
        ("a", 1),
        ("b", 0),
        ("c", None),
    ]
    pivoted_df = pivot_counts(df, ["k"], "f", {"si": "Si", "upper": "SI"}, "rest")
    assert collect_sorted(pivoted_df) == [("a", 1, 1, 0), ("b", 0, 0, 1)]


def test_row_is_counted_in_each_grouping_set_with_non_null_keys(frame):
    df = frame("a string, b string", [("x", "y"), ("x", None), (None, "y")])
    assert collect_sorted(
        aggregate_grouping_sets(
            df, {"a": ["a"], "b": ["b"], "both": ["b", "a"]}, F.count("*")
        )
    ) == [
        ("a", "x", None, 2),
        ("b", None, "y", 2),
        ("both", "x", "y", 1),
    ]
