"""Contract tests for all document operators: empty input, extra columns, query plans and parity with plain SQL."""

import re
import runpy
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from feedloom.definitions import definition
from feedloom.errors import LayoutError
from feedloom.llm import queries
from feedloom.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from feedloom.llm.packing import pack_documents
from feedloom.llm.quality_classifier import classify_quality
from feedloom.llm.quality_rules import drop_low_quality, judge_quality
from feedloom.llm.secret_scan import find_secrets, redact_secrets
from feedloom.llm.sentence_pieces import encode_documents
from feedloom.llm.sharding import assign_shards, build_uniform_layout
from feedloom.llm.simhash import drop_near_duplicates, simhash_groups
from feedloom.llm.substring_dedup import remove_repeated_substrings
from feedloom.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    CLASHING_NAMES,
    SCHEMA,
    make_docs_df,
    make_documents,
    edge_case_documents,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    make_df,
    get_query_plan,
    make_arrow_table,
    write_tables,
)

# These operators pass their input columns through. The others return a report.
DOCUMENT_OPERATORS = {
    "assign_shards": lambda docs: assign_shards(docs, build_uniform_layout(3)),
    "judge_quality": lambda docs: judge_quality(docs, report=["n_words"]).drop(
        "rejected_by"
    ),
    "drop_low_quality": drop_low_quality,
    "remove_repeated_substrings": remove_repeated_substrings,
    "find_secrets": find_secrets,
    "redact_secrets": redact_secrets,
    "drop_near_duplicates": drop_near_duplicates,
    "remove_repeated_lines": remove_repeated_lines,
    "drop_repeated_lines": drop_repeated_lines,
}
OPERATORS = DOCUMENT_OPERATORS | {
    "pack_documents": lambda docs: pack_documents(
        docs, vocabulary_path(queries.PACKING_TOKENIZER_FILE), 1
    ),
    "encode_documents": lambda docs: encode_documents(
        docs, vocabulary_path(queries.PIECE_MODEL_FILE)
    ),
    "simhash_groups": simhash_groups,
    "classify_quality": lambda docs: classify_quality(
        docs, labels(docs.sparkSession)
    ).select("doc_id", "kept"),
}


def labels(spark):
    return with_clashing_columns(
        make_df(spark, "doc_id bigint, quality int", [(2, 0), (7, 0), (8, 1), (11, 1)])
    )


def values(table, columns):
    return sorted(map(repr, table.select(columns).to_pylist()))


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected operators concurrently. The input with extra columns exercises the non-broadcast paths."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = {
        "odd": make_docs_df(spark, edge_case_documents()),
        "crowded": with_clashing_columns(
            make_docs_df(no_broadcast_session, edge_case_documents())
        ),
        "empty": make_docs_df(spark, []),
    }

    def run_operator(name):
        return {kind: OPERATORS[name](docs).toArrow() for kind, docs in inputs.items()}

    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_operator, name) for name in selected}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_with_expected_columns(results, name):
    result = results[name].result()
    assert (result["empty"].num_rows, result["empty"].column_names) == (
        0,
        result["odd"].column_names,
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(results, name):
    baseline, with_extras = (
        results[name].result()[kind] for kind in ("odd", "crowded")
    )
    assert values(with_extras, baseline.column_names) == values(
        baseline, baseline.column_names
    )
    passthrough_columns = (
        [column for column in CLASHING_NAMES if column not in baseline.column_names]
        if name in DOCUMENT_OPERATORS
        else []
    )
    assert sorted(with_extras.column_names) == sorted(
        [*baseline.column_names, *passthrough_columns]
    )
    assert all(
        set(with_extras[column].to_pylist()) == {f"my {column}"}
        for column in passthrough_columns
    )


def test_only_doc_id_and_text_are_required(spark):
    docs = make_docs_df(spark, make_documents(["a\nb\nc", "a\nb\nc\nd"]))
    assert drop_repeated_lines(docs.select("text", "doc_id")).orderBy(
        "doc_id"
    ).collect() == [("a\nb\nc", 0), ("d", 1)]
    with pytest.raises(LayoutError, match="lacks the columns: text"):
        drop_repeated_lines(docs.drop("text"))


@pytest.mark.parametrize(
    "name",
    [
        "judge_quality",
        "find_secrets",
        "redact_secrets",
        "remove_repeated_lines",
        "assign_shards",
    ],
)
def test_native_operators_run_entirely_in_jvm(spark, monkeypatch, name):
    docs = spark.range(50).selectExpr("id AS doc_id", "repeat('a line\n', id) AS text")
    plans, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_query_plan(writer._df))
        or write_parquet(writer, path),
    )
    plans.append(get_query_plan(OPERATORS[name](docs)))
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop|SinglePartition",
        "".join(plans),
    )


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.deduplicated_lines]
)
def test_query_matches_reference_sql(spark, data_dir, tmp_path, query):
    edge_cases = make_arrow_table(
        SCHEMA, make_documents(text for _, text, *_ in edge_case_documents())
    )
    for input_dir in (data_dir, write_tables(tmp_path, {"documents": edge_cases})):
        assert_matches_sql(
            query(spark, input_dir), input_dir, definition(query.__name__)
        )


def test_cli_runs_query_with_options(spark, data_dir, tmp_path, monkeypatch):
    output = str(tmp_path / "shards")
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "document_shards", data_dir, "--n-shards", "3", "--output", output],
    )
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("feedloom.llm", run_name="__main__")
    assert spark.read.parquet(output).select("shard").distinct().count() == 3
