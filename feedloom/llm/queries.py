"""Queries that run each corpus operator on the full tables of a data directory, with compact, verifiable output.

Where an operator returns texts or ids, these queries return their sizes and digests. The ``.sql`` file of
the same name, if present, contains the equivalent plain SQL query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.embedding_dedup import cluster_embeddings
from feedloom.llm.line_dedup import remove_repeated_lines
from feedloom.llm.packing import pack_documents
from feedloom.llm.quality_classifier import classify_quality
from feedloom.llm.quality_rules import BASE_RULES as BASE_QUALITY_RULES
from feedloom.llm.quality_rules import judge_quality
from feedloom.llm.secret_scan import BASE_RULES as BASE_SECRET_RULES
from feedloom.llm.secret_scan import find_secrets
from feedloom.llm.sentence_pieces import encode_documents
from feedloom.llm.sharding import assign_shards, build_uniform_layout
from feedloom.llm.simhash import simhash_groups
from feedloom.llm.spans import total_span_length
from feedloom.llm.substring_dedup import remove_repeated_substrings
from feedloom.llm.vocabularies import vocabulary_path
from feedloom.sources.tables import read_table
from feedloom.sources.warehouse import Warehouse

N_SHARDS = 16

PIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_EOS_ID = 1


def document_shards(
    spark: SparkSession, data_dir: str, *, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign each document to a shard by id, and report its assignment after adding one more shard."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    digests = {
        "size": F.length(text_bytes).cast("bigint") + 1,
        "text_crc32": F.crc32(text_bytes),
    }
    docs = read_table(spark, data_dir, "documents").withColumns(digests)
    return assign_shards(
        docs,
        build_uniform_layout(n_shards),
        next_layout=build_uniform_layout(n_shards + 1),
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.col("next_shard").alias("grown_shard"),
        "region",
        "rack",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings into connected components, linking pairs with cosine similarity of at least 0.9."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = judge_quality(
        read_table(spark, data_dir, "documents"), report=report
    )
    base_failed = F.greatest(
        *(
            rule.rejects({name: F.col(name) for name in report})
            for rule in BASE_QUALITY_RULES
        )
    )
    return evaluated_df.select(
        "doc_id", *report, base_failed.alias("base_failed"), "kept"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once, and summarize the result for each document."""
    n_removed = total_span_length(F.col("removed_spans"))
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences that each match the source mixture of the corpus."""
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    pieces_df = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path, PACKING_EOS_ID
    )
    return with_checksums(pieces_df).drop("ids")


def with_checksums(df: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Count and list the secrets in each document. With a ``ledger`` directory, skip previously scanned texts."""
    base_kinds = [rule.kind for rule in BASE_SECRET_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        formatted = F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(
        read_table(spark, data_dir, "documents"), Warehouse(spark, ledger)
    ).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the SentencePiece model and decode it again."""
    model_path = vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir)
    return encode_documents(
        read_table(spark, data_dir, "documents"), model_path, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components, linking SimHash fingerprints within Hamming distance 4."""
    groups_df = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train the quality classifier on the labelled documents and score all documents."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and return each document's remaining text."""
    deduplicated_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select("doc_id", "n_lines", "n_removed_lines", "text")
