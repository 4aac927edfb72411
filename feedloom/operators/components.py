"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import lookup_join, salted_join
from feedloom.scratch import materialize_as_table

EDGES_PER_TASK = 100_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component`` (the component's minimum node ID) and the component's ``size``.

    ``edges`` has bigint columns ``a`` and ``b``. The graph is contracted iteratively: each task labels the
    local components of a bounded share of the edges, regardless of degree skew. Each node is assigned by hash
    to one of its local components (``piece``), and the edges between those form the next graph. Every iteration
    removes a steady fraction of the nodes, so the iteration count is logarithmic in the graph size rather
    than proportional to its diameter.
    """
    mappings: list[DataFrame] = []
    for seed in itertools.count():
        edges = materialize_as_table(
            edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        labels = edges.repartition(n_tasks, "a", "b").mapInArrow(
            _label_local_components, "node bigint, piece bigint"
        )
        selected_label = F.min_by("piece", F.xxhash64("piece", F.lit(seed))).alias(
            "piece"
        )
        mappings.append(
            materialize_as_table(labels.groupBy("node").agg(selected_label))
        )
        if n_tasks == 1:
            break
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter(F.col("a") != F.col("b"))

    assignments = mappings.pop()
    for mapping_df in reversed(mappings):
        assignments = materialize_as_table(
            _relabel_nodes(mapping_df, "piece", assignments)
        )
    components = assignments.groupBy("piece").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(assignments, components, ["piece"], "inner").drop("piece")


def union_edges(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge a 2 x N array of ``edges`` into a union-find forest where each node points to its tree's minimum."""
    roots = roots.copy()
    while True:
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
        if not edges.size:
            return roots
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their component labels, leaving unlabeled nodes unchanged."""
    joined_df = salted_join(
        df,
        labels.select(F.col("node").alias(column), F.col("piece").alias("_joined")),
        [column],
    )
    return joined_df.withColumn(column, F.coalesce("_joined", column)).drop("_joined")


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each connected component within one partition with its minimum node ID."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, indices = np.unique(
        np.concatenate(edge_arrays, axis=1).ravel(), return_inverse=True
    )
    yield pa.record_batch(
        {
            "node": nodes,
            "piece": nodes[union_edges(np.arange(len(nodes)), indices.reshape(2, -1))],
        }
    )
