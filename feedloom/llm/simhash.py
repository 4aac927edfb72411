"""Near-duplicate clustering using SimHash fingerprints and vantage-point trees.

Texts are scanned once to compute fingerprints. The fingerprints are then deduplicated, and
:mod:`feedloom.llm.hamming_search` finds all pairs within the maximum Hamming distance.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import Batches, slice_batches
from feedloom.llm.documents import (
    KEY,
    attach_results,
    key_to_doc_id,
    restore_columns,
    to_working_table,
)
from feedloom.llm.groups import with_cluster_representatives
from feedloom.llm.hamming_search import SAMPLE_ROWS, SHARD_ROWS, find_hamming_edges
from feedloom.operators.joins import lookup_join
from feedloom.scratch import materialize_as_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15
_SLICE_BYTES = 8 << 20


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    shard_rows: int = SHARD_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id`` of each row.

    Fingerprints that differ in at most ``max_distance`` bits are connected. ``component_id`` is the minimum
    document id in the connected component, and is null only if no document in the component has an id.

    Texts with no words, including null and empty texts, have fingerprint 0 and are clustered like any others.
    Long texts are never truncated. Duplicate rows each get the same result.
    """
    fingerprints = _compute_fingerprints(to_working_table(docs), shingle_words)
    clusters = _cluster_fingerprints(
        fingerprints, max_distance, shard_rows, sample_rows
    )
    duplicates = clusters.filter(
        (F.col("copies") > 1) | (F.col("leader") != F.col("first"))
    ).select("node", "leader")
    representative = F.coalesce(F.col("leader.doc"), F.col("doc"))
    return lookup_join(fingerprints, duplicates, ["node"]).select(
        key_to_doc_id(F.col("doc")).alias("doc_id"),
        F.col("node").alias("fingerprint"),
        key_to_doc_id(representative).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    shard_rows: int = SHARD_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`simhash_groups` cluster, choosing one with the minimum id."""
    working_df = to_working_table(docs)
    clusters = _cluster_fingerprints(
        _compute_fingerprints(working_df, shingle_words),
        max_distance,
        shard_rows,
        sample_rows,
    )
    representatives = clusters.filter(F.col("leader") == F.col("first")).select(
        "leader.*"
    )
    return restore_columns(
        attach_results(
            working_df.dropDuplicates(KEY), representatives, KEY, "left_semi"
        ),
        docs,
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of ASCII-lowercased text: set each bit that is set in over half its word shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, offset, None) for offset in range(width))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    n_shingles = len(words) - width + 1 if words else 0
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        batch_hashes = np.fromiter(
            hashes, "<u8", min(_SHINGLES_PER_BATCH, n_shingles - start)
        )
        bit_counts += (
            np.unpackbits(batch_hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _compute_fingerprints(working_df: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "content", _SLICE_BYTES):
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["content"]
            ]
            yield batch.select(KEY).append_column(
                "node", pa.array(fingerprints, pa.int64())
            )

    texts = working_df.select(*KEY, F.col("content").cast("binary"))
    return materialize_as_table(
        texts.mapInArrow(fingerprint_batches, "doc bigint, variant bigint, node bigint")
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_rows: int, sample_rows: int
) -> DataFrame:
    fingerprint_counts = fingerprints.groupBy("node").agg(
        F.min(F.struct(*KEY)).alias("first"), F.count("*").alias("copies")
    )
    nodes = materialize_as_table(fingerprint_counts)
    return with_cluster_representatives(
        nodes,
        find_hamming_edges(nodes.select("node"), max_distance, shard_rows, sample_rows),
    )
