"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_df, to_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that collide with the operators' own columns or require quoting.
CLASHING_NAMES = [
    "doc",
    "variant",
    "content",
    "given_0",
    "node",
    "spans",
    "begin",
    "end",
    "offset",
    "data",
    "blob",
    "ticket",
    "queue",
    "shard",
    "position",
    "kept",
    "n_words",
    "n_lines",
    "first",
    "ids",
    "label",
    "TEXT",
    "a.b",
    "c`d",
]

_SYLLABLES = [
    "an",
    "ber",
    "cho",
    "del",
    "es",
    "fün",
    "gra",
    "hi",
    "ión",
    "ka",
    "lo",
    "mu",
    "ne",
    "or",
    "pa",
    "ti",
]


def generate_text(seed, n_words, words_per_line=12):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def make_document(doc_id, text, source="web", lang="en"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def edge_case_documents():
    return [
        make_document(-5, generate_text("negative", 60)),
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\n\r\n \x0b\x0c"),
        make_document(4, "one"),
        make_document(5, "ÀÉ Two WORDS 😀 \x00 ▁ 漢字"),
        make_document(6, generate_text("long", 30_000)),
        make_document(7, "x" * 20_000),
        (8, generate_text("no metadata", 70), None, None, None),
        make_document(9, generate_text("twice", 80)),
        make_document(9, generate_text("twice", 80)),
        make_document(10, generate_text("one id", 60)),
        make_document(10, generate_text("two texts", 60)),
        make_document(11, generate_text("tie", 90)),
        make_document(12, generate_text("tie", 90)),
        make_document(None, generate_text("tie", 90)),
        make_document(None, generate_text("no id", 60)),
        (None, None, None, None, None),
    ]


def make_docs_df(spark, rows, partitions=3):
    return make_df(spark, SCHEMA, rows).repartition(partitions)


def with_clashing_columns(df):
    return df.select("*", *(F.lit(f"my {name}").alias(name) for name in CLASHING_NAMES))


def sample_documents(data_dir):
    return to_tuples(pq.read_table(os.path.join(data_dir, "documents.parquet")))


def records(df):
    return df.toArrow().to_pylist()


def connected_components(n_nodes, edges):
    parent = list(range(n_nodes))

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return [find(node) for node in range(n_nodes)]
