"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. All stages except the last preserve the documents
schema and keep ``n_chars`` in sync with the text. Each result is materialized as Parquet in the shared
directory, so losing an executor only requires recomputing tasks from one stage.

Edge cases are handled as documented by each operator. Null and empty texts are dropped in the first stage,
duplicate rows in the third, and empty input produces empty output. Extra columns pass through regardless of name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm.line_dedup import drop_repeated_lines
from feedloom.llm.packing import pack_documents
from feedloom.llm.quality_rules import drop_low_quality
from feedloom.llm.queries import PACKING_EOS_ID, PACKING_TOKENIZER_FILE, with_checksums
from feedloom.llm.secret_scan import redact_secrets
from feedloom.llm.simhash import drop_near_duplicates
from feedloom.llm.vocabularies import vocabulary_path
from feedloom.scratch import materialize_as_table
from feedloom.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into pieces packed into 2048-token sequences."""
    return with_checksums(
        pack_documents(docs, vocabulary_path(PACKING_TOKENIZER_FILE), PACKING_EOS_ID)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir`` and return the packed sequence pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
