"""Cluster embeddings by cosine similarity using an inverted multi-index.

Each distinct vector is assigned to its nearest grid cell and, as a query, probes the nearby cells. It is compared
in double precision with the candidates assigned to those cells. Neighbouring cells form a *tile*, so a
vector is shuffled once per tile rather than once per cell, and large tiles are split into blocks. Tasks
return edge counts and a spanning forest instead of the matching pairs.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.arrays import Batches, sizes_to_offsets, run_starts
from feedloom.llm.documents import alias_extra_columns
from feedloom.llm.expressions import DIGEST_COLUMNS, compute_digest
from feedloom.llm.groups import with_cluster_representatives
from feedloom.llm.multi_index import pairwise_cosine_similarity, unit
from feedloom.llm.vector_search import (
    CELL_ROWS,
    SearchPlan,
    to_scaled_matrix,
    plan_search,
)
from feedloom.operators.components import union_edges
from feedloom.operators.joins import lookup_join
from feedloom.scratch import materialize_as_table

THRESHOLD = 0.9
TARGET_RECALL = 0.97

# Maximum number of vectors used to train the codebooks. All vectors are still indexed.
SAMPLE_ROWS = 1 << 14

# Approximate limit on the number of rows per side (queries and candidates) that a task compares.
BLOCK_ROWS = 1 << 14

_COMPARISONS_PER_BATCH = 1 << 20
_INDEX_ROWS = 1024
_TILE_KEY = ["length", "tile"]


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    *,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Match rows whose ``embedding`` cosine similarity is at least ``threshold`` and find the connected components.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of matching rows), ``component_id`` (lowest
    ID in the component), ``kept`` (whether the row has that ID) and ``sampled_recall`` (recall against brute force).
    There are no false positives, and a pair exactly at the threshold is found with probability near ``target_recall``.

    Null, empty and zero vectors never match, nor do vectors with null or non-finite elements or of different
    dimensions. Otherwise, identical vectors always match, including duplicate rows. Rows with a null ID match
    normally but are never kept. Extra columns are ignored, and empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError(
            "the threshold and the target recall must lie above 0 and at most at 1"
        )
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    valid_vector = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), vector
    )
    df = alias_extra_columns(embeddings, ["vec_id", "embedding"]).select(
        F.col("vec_id").cast("bigint"), valid_vector.alias("vector")
    )
    df = df.select("*", *compute_digest(F.col("vector")))
    distinct_vectors = materialize_as_table(
        df.filter(F.col("vector").isNotNull())
        .groupBy(*DIGEST_COLUMNS)
        .agg(
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    plan = plan_search(distinct_vectors, threshold, target_recall, sample_rows)
    if plan is None:
        matches = distinct_vectors.selectExpr("node", "copies AS links", "node AS root")
    else:
        matches = _find_similarity_edges(
            distinct_vectors.select("node", "copies", "vector"), plan, block_rows
        )
    edges = matches.filter(F.col("node") != F.col("root")).selectExpr(
        "node AS a", "root AS b"
    )
    clusters = (
        with_cluster_representatives(distinct_vectors.drop("vector"), edges)
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .select(
            *DIGEST_COLUMNS,
            "leader",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    component_id = F.coalesce("leader", "vec_id")
    return lookup_join(
        df.drop("vector"), clusters.filter(F.col("n_links") > 0), DIGEST_COLUMNS
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
        F.lit(plan.recall if plan else 1.0).alias("sampled_recall"),
    )


def _find_similarity_edges(
    vectors: DataFrame, plan: SearchPlan, block_rows: int
) -> DataFrame:
    """Return partial edge counts (``links``) and a local ``root`` by ``node``. Each edge counts once per endpoint."""
    cells_per_tile = min(plan.index.side, max(1, block_rows // (2 * CELL_ROWS)))
    schema = f"{vectors.schema.toDDL()}, home int, visits array<array<int>>, crowd int"
    indexed = materialize_as_table(
        vectors.mapInArrow(
            functools.partial(_assign_cells, plan, cells_per_tile), schema
        )
    )

    clique_members = indexed.filter(F.col("crowd") >= 0)
    cliques = clique_members.groupBy("crowd").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    # Safe to broadcast: there is one row per centre in the plan, and the centres come from a fixed-size sample.
    clique_edges = clique_members.join(F.broadcast(cliques), "crowd").selectExpr(
        "node", "size - copies AS links", "root"
    )

    def verify(block: pa.Table) -> pa.Table:
        return _verify_block(block, plan.threshold)

    blocks = _blocks(indexed, cells_per_tile, block_rows).groupBy(
        *_TILE_KEY, "shelf", "resident_block", "visitor_block"
    )
    return materialize_as_table(
        blocks.applyInArrow(verify, "node bigint, links bigint, root bigint").union(
            clique_edges
        )
    )


def _assign_cells(plan: SearchPlan, cells_per_tile: int, batches: Batches) -> Batches:
    """Add ``home`` (nearest cell), ``visits`` (probed cells grouped by tile) and ``crowd`` (clique ID, or -1)."""
    for batch in (
        full_batch.slice(i, _INDEX_ROWS)
        for full_batch in batches
        for i in range(0, len(full_batch), _INDEX_ROWS)
    ):
        vectors = unit(to_scaled_matrix(batch["vector"], plan.index.dimension))
        nearest = plan.index.nearest_cells(vectors, plan.n_visits).astype(np.int32)
        cells = np.sort(nearest, axis=1)
        is_tile_start = np.diff(cells // cells_per_tile, axis=1, prepend=-1) != 0
        cells_by_tile = pa.ListArray.from_arrays(
            np.append(np.flatnonzero(is_tile_start), cells.size), cells.ravel()
        )
        probes = pa.ListArray.from_arrays(
            sizes_to_offsets(is_tile_start.sum(axis=1)), cells_by_tile
        )
        has_index_dimension = (
            pc.list_value_length(batch["vector"]).to_numpy() == plan.index.dimension
        )
        clique_ids = np.where(has_index_dimension, plan.crowd_of(vectors), -1).astype(
            np.int32
        )
        new_columns = {"home": nearest[:, 0], "visits": probes, "crowd": clique_ids}
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | new_columns
        )


def _blocks(indexed: DataFrame, cells_per_tile: int, block_rows: int) -> DataFrame:
    """Build blocks that cover each query-candidate pair in a tile once, skipping pairs in the same clique.

    Each tile has one candidate partition (``shelf``) per clique (``crowd``). Within a partition, both the
    candidates (``resident_block``) and the queries (``visitor_block``) are hashed into blocks.
    """

    def get_tile(cell: Column) -> Column:
        return F.floor(cell / cells_per_tile)

    def hash_to_block(side: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(f"{side}_blocks"))

    def explode_blocks(side: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(f"{side}_blocks") - 1))

    indexed = indexed.withColumn("length", F.size("vector"))
    candidates = indexed.withColumn("cells", F.flatten("visits")).drop("visits")
    candidates = candidates.withColumns(
        {"tile": get_tile(F.col("home")), "shelf": F.col("crowd")}
    )
    queries = indexed.withColumn("cells", F.explode("visits")).drop("visits")
    queries = queries.withColumn("tile", get_tile(F.col("cells")[0]))

    candidate_count = F.count_if(get_tile(F.col("home")) == F.col("tile"))
    query_count = F.sum("visitors").over(Window.partitionBy(*_TILE_KEY)) - F.expr(
        "if(crowd >= 0, visitors, 0)"
    )
    block_counts = materialize_as_table(
        queries.groupBy(*_TILE_KEY, "crowd")
        .agg(
            F.ceil(candidate_count / block_rows).alias("resident_blocks"),
            F.count("*").alias("visitors"),
        )
        .withColumn("visitor_blocks", F.ceil(query_count / block_rows))
        .filter("resident_blocks > 0 AND visitor_blocks > 0")
        .select(
            *_TILE_KEY,
            F.col("crowd").alias("shelf"),
            "resident_blocks",
            "visitor_blocks",
        )
    )
    candidates = (
        lookup_join(
            candidates, block_counts, [*_TILE_KEY, "shelf"], "inner", stored=True
        )
        .withColumns(
            {"resident": F.lit(True), "resident_block": hash_to_block("resident")}
        )
        .withColumn("visitor_block", explode_blocks("visitor"))
    )
    queries = (
        lookup_join(queries, block_counts, _TILE_KEY, "inner", stored=True)
        .filter("crowd < 0 OR crowd != shelf")
        .withColumns(
            {"resident": F.lit(False), "visitor_block": hash_to_block("visitor")}
        )
        .withColumn("resident_block", explode_blocks("resident"))
    )
    return candidates.unionByName(queries).drop(
        "crowd", "resident_blocks", "visitor_blocks"
    )


def _verify_block(block: pa.Table, threshold: float) -> pa.Table:
    """Compute edge counts and connected components for one block.

    A match always counts for the query. It also counts for the candidate, unless the candidate probes the
    query's assigned cell, in which case the reverse comparison counts it.
    """
    nodes, node_idx = np.unique(block["node"].to_numpy(), return_inverse=True)
    row_counts = block["copies"].to_numpy()
    assigned_cells = block["home"].to_numpy()
    cells = block["cells"].combine_chunks()
    row_idx = cells.value_parent_indices().to_numpy()
    cell_ids = cells.flatten().to_numpy().astype(np.int64)
    is_candidate = block["resident"].to_numpy()
    candidate_probes = np.sort(
        np.append(
            (row_idx << 32 | cell_ids)[is_candidate[row_idx]], np.iinfo(np.int64).max
        )
    )

    vectors = to_scaled_matrix(block["vector"], block["length"][0].as_py())
    edge_counts = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    for queries, candidates in _iter_candidate_batches(
        row_idx[~is_candidate[row_idx]],
        cell_ids[~is_candidate[row_idx]],
        np.flatnonzero(is_candidate),
        assigned_cells,
    ):
        is_match = (
            pairwise_cosine_similarity(vectors[queries], vectors[candidates])
            >= threshold
        ) & (node_idx[queries, None] != node_idx[candidates])
        if is_match.any():
            query_idx, candidate_idx = np.nonzero(is_match)
            query_idx = queries[query_idx]
            candidate_idx = candidates[candidate_idx]
            reverse_probes = candidate_idx << 32 | assigned_cells[query_idx]
            is_one_way = (
                candidate_probes[candidate_probes.searchsorted(reverse_probes)]
                != reverse_probes
            )
            np.add.at(edge_counts, node_idx[query_idx], row_counts[candidate_idx])
            np.add.at(
                edge_counts,
                node_idx[candidate_idx[is_one_way]],
                row_counts[query_idx[is_one_way]],
            )
            root = union_edges(
                root, np.stack([node_idx[query_idx], node_idx[candidate_idx]])
            )
    has_edges = (edge_counts > 0) | (root != np.arange(len(nodes)))
    return pa.table(
        {
            "node": nodes[has_edges],
            "links": edge_counts[has_edges],
            "root": nodes[root[has_edges]],
        }
    )


def _iter_candidate_batches(
    queries: np.ndarray,
    probed_cells: np.ndarray,
    candidates: np.ndarray,
    assigned_cells: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of the queries that probe each cell, paired with that cell's candidates."""
    order = np.argsort(probed_cells)
    queries = queries[order]
    probed_cells = probed_cells[order]
    candidates = candidates[np.argsort(assigned_cells[candidates])]
    for start, end in itertools.pairwise(
        [*run_starts(assigned_cells[candidates]), len(candidates)]
    ):
        cell = assigned_cells[candidates[start]]
        cell_queries = queries[
            probed_cells.searchsorted(cell) : probed_cells.searchsorted(cell, "right")
        ]
        batch_size = max(1, _COMPARISONS_PER_BATCH // (end - start))
        yield from (
            (cell_queries[i : i + batch_size], candidates[start:end])
            for i in range(0, len(cell_queries), batch_size)
        )
