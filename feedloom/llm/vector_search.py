"""Fit a multi-index to a table of vectors and tune the number of cells that a search probes."""

from __future__ import annotations

import dataclasses
import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import Batches, repeat_indices
from feedloom.llm.expressions import DIGEST_COLUMNS
from feedloom.llm.multi_index import (
    MultiIndex,
    pairwise_cosine_similarity,
    rotate_randomly,
    unit,
)
from feedloom.llm.samples import hash_sample

# Target number of vectors per grid cell, subject to a maximum number of codewords per codebook.
CELL_ROWS = 8
MAX_CODEBOOK_SIZE = 4096

# Number of sampled vectors used as brute-force queries to measure recall, and as candidate dense cluster centres.
QUERY_ROWS = 1024

# Minimum number of query vectors near a centre to form a dense cluster.
_MIN_DENSE_CLUSTER_SIZE = 8

# Prevents rounding error from including a vector that lies just outside a dense cluster.
_EPSILON = 1e-9


@dataclasses.dataclass(frozen=True)
class SearchPlan:
    """A fitted index, the number of cells to probe per vector, and the recall measured against brute force.

    A *dense cluster* contains all vectors within half the threshold angle of one of the ``centres``. By the triangle
    inequality any two of them match, so a large group of near duplicates is counted without pairwise comparison.
    """

    index: MultiIndex
    n_visits: int
    recall: float
    centres: np.ndarray
    threshold: float

    def crowd_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's dense cluster, or -1 if it has none."""
        min_similarity = np.full(
            (len(vectors), 1), _dense_cluster_threshold(self.threshold)
        )
        return np.hstack([min_similarity, vectors @ self.centres.T]).argmax(axis=1) - 1


def plan_search(
    vectors: DataFrame, threshold: float, target_recall: float, sample_rows: int
) -> SearchPlan | None:
    """Fit an index to at most ``sample_rows`` distinct ``vectors`` of the most common dimension.

    The probe count is increased until two sets of pairs reach ``target_recall``. The first pairs sampled vectors
    with their farthest true neighbours, found by brute force over all rows. The second pairs them with copies
    rotated exactly to the threshold. This is the worst case, so it also covers rare pairs missing from the sample.

    Return None if ``vectors`` is empty.
    """
    dimension_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    most_common = dimension_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return None
    dimension, n_rows = most_common
    same_dimension_df = vectors.filter(F.size("vector") == dimension)
    sample_table = (
        hash_sample(same_dimension_df, DIGEST_COLUMNS, sample_rows, n_rows)
        .select("node", "vector")
        .toArrow()
    )
    sample = unit(to_scaled_matrix(sample_table["vector"], dimension))
    # Hold the queries out of codebook training, or they would lie closer to their cells than other vectors do.
    n_queries = min(QUERY_ROWS, len(sample) // 2)
    queries = sample[: max(1, n_queries)]
    training = sample[n_queries:]

    centres = _find_dense_cluster_centres(queries, threshold)
    is_unclustered = (training @ centres.T <= _dense_cluster_threshold(threshold)).all(
        axis=1
    )
    codebook_size = min(MAX_CODEBOOK_SIZE, math.ceil(math.sqrt(n_rows / CELL_ROWS)))
    index = MultiIndex.fit(
        np.vstack([centres, training[is_unclustered]]), codebook_size
    )

    search = functools.partial(
        _farthest_neighbours,
        queries,
        sample_table["node"].to_numpy()[: len(queries)],
        threshold,
    )
    candidates = same_dimension_df.select("node", "vector").mapInArrow(
        search, "query bigint, cosine double, vector array<double>"
    )
    ground_truth = (
        candidates.groupBy("query")
        .agg(F.min_by("vector", "cosine").alias("vector"))
        .toArrow()
    )
    ground_truth_recalls = index.recalls(
        queries[ground_truth["query"].to_numpy()],
        unit(to_scaled_matrix(ground_truth["vector"], dimension)),
    )
    worst_case_recalls = index.recalls(queries, rotate_randomly(queries, threshold))
    recalls = enumerate(map(min, ground_truth_recalls, worst_case_recalls), start=1)
    n_probes, recall = next(
        (n_probes, recall) for n_probes, recall in recalls if recall >= target_recall
    )
    return SearchPlan(index, n_probes, recall, centres, threshold)


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Stack vectors as the rows of a float64 matrix, truncated or zero-padded to ``dimension``.

    Each row is scaled by a power of two, which preserves cosines and prevents overflow or underflow when squaring.
    """
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    if (lengths == dimension).all():
        matrix = values.astype(np.float64).reshape(-1, dimension)
    else:
        (row, column), matrix = repeat_indices(lengths), np.zeros(
            (len(lengths), dimension)
        )
        matrix[row[column < dimension], column[column < dimension]] = values[
            column < dimension
        ]
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _dense_cluster_threshold(threshold: float) -> float:
    return math.sqrt((1 + threshold) / 2) + _EPSILON


def _find_dense_cluster_centres(vectors: np.ndarray, threshold: float) -> np.ndarray:
    is_close = vectors @ vectors.T > _dense_cluster_threshold(threshold)
    centres = []
    while (cluster_sizes := is_close.sum(axis=1)).max() >= _MIN_DENSE_CLUSTER_SIZE:
        members = is_close[cluster_sizes.argmax()].copy()
        centres.append(vectors[members].mean(axis=0))
        is_close[members], is_close[:, members] = False, False
    return unit(np.reshape(centres, (-1, vectors.shape[1])))


def _farthest_neighbours(
    queries: np.ndarray, nodes: np.ndarray, threshold: float, batches: Batches
) -> Batches:
    """Scan a partition in blocks and yield each query's least similar neighbour that meets ``threshold``."""
    min_similarity = np.full(len(queries), np.inf)
    neighbours = np.zeros_like(queries)
    for block in (
        batch.slice(start, QUERY_ROWS)
        for batch in batches
        for start in range(0, len(batch), QUERY_ROWS)
    ):
        vectors = to_scaled_matrix(block["vector"], queries.shape[1])
        similarity = pairwise_cosine_similarity(queries, vectors)
        similarity[
            (similarity < threshold) | (nodes[:, None] == block["node"].to_numpy())
        ] = np.inf
        is_farther = similarity.min(axis=1) < min_similarity
        min_similarity[is_farther] = similarity[is_farther].min(axis=1)
        neighbours[is_farther] = vectors[similarity[is_farther].argmin(axis=1)]
    matched_queries = np.flatnonzero(np.isfinite(min_similarity))
    vectors = pa.array(list(neighbours[matched_queries]), pa.list_(pa.float64()))
    yield pa.record_batch(
        {
            "query": matched_queries,
            "cosine": min_similarity[matched_queries],
            "vector": vectors,
        }
    )
