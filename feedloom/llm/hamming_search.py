"""Distributed Hamming-distance search over fingerprints using vantage-point trees.

Root trees, fitted on a sample, route fingerprints to shards that overlap at their boundaries. Oversized shards are
split recursively by subtrees, each fitted in a task on a sample of that shard, so the number of shards is not
limited by the size of any one sample. Each task then builds the rest of the tree for its shard and returns a
spanning forest of the pairs found by exact search. Sampling affects only load balance, never the result.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import Batches
from feedloom.llm.expressions import uniform
from feedloom.llm.samples import hash_sample
from feedloom.llm.vantage_tree import (
    ShardRoutingTree,
    HammingView,
    cluster_close_points,
    build_views,
)
from feedloom.operators.columns import union_by_name
from feedloom.operators.joins import lookup_join, get_shuffle_partitions
from feedloom.scratch import materialize_as_table

# Target number of fingerprints per shard. A task receives at most about four times this many.
SHARD_ROWS = 1 << 18

# Approximate maximum sample size for fitting each tree or subtree.
SAMPLE_ROWS = 1 << 15

_MIN_SHARD_ROWS = 1024

# Sample points per shard: the minimum, and the number beyond which a larger sample stops helping.
_MIN_SAMPLE_POINTS = 8
_SUFFICIENT_SAMPLE_POINTS = 64

_SHARD_KEY = ["mask", "rest", "shard"]
_ASSIGNMENT_SCHEMA = "mask bigint, rest bigint, shard bigint, node bigint"
_SUBTREES_SCHEMA = (
    "mask bigint, rest bigint, shard bigint, size bigint, trees array<binary>"
)


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, shard_rows: int, sample_rows: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that transitively connect all distinct fingerprints within ``max_distance``."""

    def search_tile(tile: pa.Table) -> pa.Table:
        points = np.unique(_to_uint64(tile["node"]))
        roots = points[
            cluster_close_points(
                points, _get_shard_view(tile, max_distance), max_distance
            )
        ]
        return pa.table(
            {
                "a": roots[roots != points].view(np.int64),
                "b": points[roots != points].view(np.int64),
            }
        )

    tiles = assign_tiles(nodes, max_distance, shard_rows, sample_rows)
    return tiles.groupBy(*_SHARD_KEY, "tile").applyInArrow(
        search_tile, "a bigint, b bigint"
    )


def assign_tiles(
    nodes: DataFrame, max_distance: int, shard_rows: int, sample_rows: int
) -> DataFrame:
    """Assign each ``node`` to bounded-size tiles so that every close pair shares one. Most shards are a single tile."""
    views = build_views(max_distance)
    n_nodes = nodes.count()
    rows_per_task = max(
        _MIN_SHARD_ROWS,
        len(views) * n_nodes // get_shuffle_partitions(nodes.sparkSession),
    )
    partitioner = _TilePartitioner(
        max_distance, min(shard_rows, rows_per_task), sample_rows
    )
    sample = _to_uint64(
        hash_sample(nodes, ["node"], sample_rows, n_nodes).toArrow()["node"]
    )
    root_trees = [partitioner.fit(view, sample, n_nodes) for view in views]
    return union_by_name(
        partitioner.tiles(
            nodes.mapInArrow(
                functools.partial(_route_to_shards, root_trees, 0), _ASSIGNMENT_SCHEMA
            )
        )
    )


@dataclasses.dataclass(frozen=True)
class _TilePartitioner:
    max_distance: int
    shard_rows: int
    sample_rows: int

    def fit(
        self, view: HammingView, sample: np.ndarray, n_rows: int
    ) -> ShardRoutingTree:
        points_per_shard = max(
            _MIN_SAMPLE_POINTS, self.shard_rows * len(sample) / max(1, n_rows)
        )
        return ShardRoutingTree.fit(
            view, sample, points_per_shard, most_shards=self.sample_rows
        )

    def tiles(self, assignments: DataFrame) -> Iterator[DataFrame]:
        """Yield task-sized tiles one tree level at a time. Every child shard is smaller than its parent."""
        while True:
            sizes = assignments.groupBy(*_SHARD_KEY).agg(F.count("*").alias("size"))
            oversized_shards = materialize_as_table(
                sizes.filter(F.col("size") > 4 * self.shard_rows)
            )
            if oversized_shards.isEmpty():
                yield assignments.withColumn("tile", F.lit(0))
                return
            yield lookup_join(
                assignments, oversized_shards, _SHARD_KEY, "left_anti", stored=True
            ).withColumn("tile", F.lit(0))

            rows_to_split = materialize_as_table(
                lookup_join(
                    assignments, oversized_shards, _SHARD_KEY, "inner", stored=True
                )
            )
            sample_size = F.least(
                F.col("size") / self.shard_rows * _SUFFICIENT_SAMPLE_POINTS,
                F.lit(self.sample_rows),
            )
            samples = rows_to_split.filter(
                uniform(F.col("shard"), F.col("node")) * F.col("size") < sample_size
            ).groupBy(*_SHARD_KEY)
            subtrees = materialize_as_table(
                samples.applyInArrow(
                    lambda sample: self._subtrees(sample), _SUBTREES_SCHEMA
                )
            )
            yield self._in_pairs_of_blocks(
                lookup_join(
                    rows_to_split,
                    subtrees.select(*_SHARD_KEY),
                    _SHARD_KEY,
                    "left_anti",
                    stored=True,
                )
            )
            assignments = materialize_as_table(self._descend(rows_to_split, subtrees))

    def _subtrees(self, sample: pa.Table) -> pa.Table:
        """Fit subtrees on a shard's view, falling back to its successor views. Return no row if it cannot be split."""
        points = np.sort(_to_uint64(sample["node"]))
        size = sample["size"][0].as_py()
        view = _get_shard_view(sample, self.max_distance)
        trees = [self.fit(view, points, size)]
        if not trees[0].splits:
            trees = [
                self.fit(successor, points, size)
                for successor in view.successors(points, self.max_distance)
            ]
        serialized = pa.array(
            [[tree.to_bytes() for tree in trees]], pa.list_(pa.binary())
        )
        row = sample.select([*_SHARD_KEY, "size"])[:1].append_column(
            "trees", serialized
        )
        return row if trees and all(tree.splits for tree in trees) else row[:0]

    def _descend(self, rows_to_split: DataFrame, subtrees: DataFrame) -> DataFrame:
        """Route each block of an oversized shard through a replica of that shard's subtrees."""

        def route_block(block: pa.Table, subtree: pa.Table) -> pa.Table:
            if not (len(block) and len(subtree)):
                return pa.table(
                    dict.fromkeys([*_SHARD_KEY, "node"], pa.array([], pa.int64()))
                )
            trees = [
                ShardRoutingTree.from_bytes(serialized)
                for serialized in subtree["trees"][0].as_py()
            ]
            batches = block.combine_chunks().to_batches()
            return pa.Table.from_batches(
                _route_to_shards(trees, subtree["shard"][0].as_py(), batches)
            )

        n_blocks, block_id = self._blocks()
        blocks = rows_to_split.withColumn("block", block_id).groupBy(
            *_SHARD_KEY, "block"
        )
        replicas = subtrees.withColumn(
            "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
        ).groupBy(*_SHARD_KEY, "block")
        return blocks.cogroup(replicas).applyInArrow(route_block, _ASSIGNMENT_SCHEMA)

    def _in_pairs_of_blocks(self, rows_to_split: DataFrame) -> DataFrame:
        """Hash-partition shards too dense for any tree to split into blocks, with one tile per pair of blocks."""
        n_blocks, block_id = self._blocks()
        other_ids = F.array_remove(F.sequence(F.lit(0), n_blocks - 1), block_id)
        tile_ids = F.transform(
            other_ids,
            lambda other_id: F.least(block_id, other_id) * n_blocks
            + F.greatest(block_id, other_id),
        )
        return rows_to_split.select(
            *_SHARD_KEY, "node", F.explode(tile_ids).alias("tile")
        )

    def _blocks(self) -> tuple[Column, Column]:
        n_blocks = F.ceil(F.col("size") / (2 * self.shard_rows))
        return n_blocks, F.pmod(F.xxhash64("node"), n_blocks)


def _route_to_shards(
    trees: Sequence[ShardRoutingTree], parent: int, batches: Batches
) -> Batches:
    """Route fingerprints to shards keyed by a hash of their tree path. Colliding shards are just searched together."""
    for batch in filter(len, batches):
        for tree in trees:
            leaves, points = zip(*tree.route(_to_uint64(batch["node"])))
            shard_ids = np.array(
                [xxhash.xxh64_intdigest(b"%d/%d" % (parent, leaf)) for leaf in leaves],
                np.uint64,
            )
            shard = np.repeat(shard_ids, [len(leaf_points) for leaf_points in points])
            columns = (
                np.full_like(shard, tree.view.mask),
                np.full_like(shard, tree.view.rest),
                shard,
                np.hstack(points),
            )
            yield pa.record_batch(
                [column.view(np.int64) for column in columns],
                names=[*_SHARD_KEY, "node"],
            )


def _get_shard_view(shard: pa.Table, max_distance: int) -> HammingView:
    mask, rest = (_to_uint64(shard[name][:1])[0] for name in ("mask", "rest"))
    return dataclasses.replace(build_views(max_distance)[0], mask=mask, rest=rest)


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
