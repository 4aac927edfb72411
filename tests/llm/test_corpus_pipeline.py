import collections

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from feedloom.llm.queries import PACKING_TOKENIZER_FILE
from feedloom.llm.vocabularies import vocabulary_path
from feedloom.scratch import materialize_as_table
from tests.llm.corpus import (
    SCHEMA,
    make_docs_df,
    make_documents,
    edge_case_documents,
    generate_text,
    records,
    with_clashing_columns,
)
from tests.support import collect_sorted, make_arrow_table, write_tables

SHARED = generate_text("shared", 36)
ORIGINAL = generate_text("original", 2000, words_per_line=2000)

# The credential and the low-quality texts are synthetic test data.
TEXTS = [
    f"{SHARED}\n{generate_text(0, 50)}",
    "too short",
    generate_text(2, 60).upper(),
    f"{generate_text(3, 48)}\n{SHARED}",
    SHARED,
    ORIGINAL,
    f"{ORIGINAL} postscript",
    f"{generate_text(7, 40)} password=madeup123 {generate_text(8, 10)}",
]
CLEANED = {
    0: TEXTS[0],
    3: generate_text(3, 48),
    5: ORIGINAL,
    7: TEXTS[7].replace("password=madeup123", "[REDACTED]"),
}


def stage_results(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_as_table(stage(spark, docs, "unused"))
        yield docs


def test_each_stage_cleans_documents_and_preserves_schema(spark):
    docs = make_docs_df(spark, make_documents(TEXTS))
    *filtered, _ = stage_results(spark, docs)
    assert all(result.dtypes == docs.dtypes for result in filtered)
    doc_ids_by_stage = [
        [row[0] for row in collect_sorted(result)] for result in filtered
    ]
    assert doc_ids_by_stage == [
        [0, 3, 4, 5, 6, 7],
        [0, 3, 5, 6, 7],
        [0, 3, 5, 7],
        [0, 3, 5, 7],
    ]
    assert collect_sorted(filtered[-1]) == [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in CLEANED.items()
    ]


def test_pipeline_packs_exactly_the_cleaned_texts(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, {"documents": make_arrow_table(SCHEMA, make_documents(TEXTS))}
    )
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_TOKENIZER_FILE))
    tokens_by_doc = collections.defaultdict(list)
    for segment in records(corpus_pipeline.run(spark, input_dir).orderBy("start")):
        tokens_by_doc[segment["doc_id"]] += np.frombuffer(
            segment["ids"], "<u4"
        ).tolist()
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in CLEANED.items()
    }


def test_all_stages_handle_edge_case_rows_with_extra_columns(spark):
    clashing_df = with_clashing_columns(make_docs_df(spark, edge_case_documents()))
    # Parquet cannot hold two columns whose names differ only in case.
    docs = clashing_df.toDF(
        *(name.replace("TEXT", "queue_text") for name in clashing_df.columns)
    )
    *filtered, segments = stage_results(spark, docs)
    assert all(result.columns == docs.columns for result in filtered)
    assert [
        row[0] for row in collect_sorted(segments.filter("start = 0").select("doc_id"))
    ] == [None, -5, 6, 8, 9, 10, 10, 11]


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(tmp_path, {"documents": make_arrow_table(SCHEMA, [])})
    ).isEmpty()
