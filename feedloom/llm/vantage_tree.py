"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

Each node partitions its points by distance to a vantage point. By the triangle inequality, these distances differ
by at most ``radius`` for two points within ``radius`` of each other. The far branch holds the points beyond a
boundary, and the near branch those up to the boundary plus ``radius``. Every close pair therefore shares a
branch, and no cross-branch comparisons are needed.
"""

from __future__ import annotations

import dataclasses
import heapq
import itertools
from collections.abc import Iterator

import numpy as np

from feedloom.operators.components import union_edges

_LEAF_POINTS = 192
_COMPARISONS_PER_BATCH = 1 << 20

# A split must leave at most this fraction of a node's pairs to compare.
_SPLIT_THRESHOLD = 0.98

# Each successor view searches all points, so together they must leave at most this fraction of the pairs, estimated
# on a sample of _TRIAL_POINTS. Within a task, they pay off only for nodes larger than _MIN_POINTS_FOR_SUCCESSORS.
_SUCCESSOR_THRESHOLD = 0.25
_TRIAL_POINTS = 256
_MIN_POINTS_FOR_SUCCESSORS = 2048

_ALL_BITS = 2**64 - 1


@dataclasses.dataclass(frozen=True)
class HammingView:
    """Hamming distance restricted to the bits in ``mask``, with a search ``radius``. ``rest`` holds the unused bits."""

    mask: np.uint64
    radius: int
    rest: np.uint64

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & self.mask)

    def branches(
        self, points: np.ndarray, vantage: np.uint64, boundary: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for the near and far branches. Points up to ``radius`` beyond the boundary are in both."""
        distances = self.distances(points, vantage)
        return distances <= boundary + self.radius, distances > boundary

    def best_split(
        self, points: np.ndarray, tries: int
    ) -> tuple[np.uint64, int] | None:
        """Return the sampled vantage point and boundary that leave the fewest pairs, or None if none prunes enough."""
        min_pairs = _SPLIT_THRESHOLD * len(points) ** 2
        best = None
        for vantage in np.random.default_rng(len(points)).choice(points, tries):
            cumulative_counts = np.cumsum(
                np.bincount(
                    self.distances(points, vantage), minlength=65 + self.radius
                ),
                dtype=float,
            )
            pair_counts = (
                cumulative_counts[self.radius :] ** 2
                + (len(points) - cumulative_counts[:65]) ** 2
            )
            if pair_counts.min() < min_pairs:
                min_pairs = pair_counts.min()
                best = (vantage, int(pair_counts.argmin()))
        return best

    def successors(self, points: np.ndarray, max_distance: int) -> list[HammingView]:
        """Return views over the unused bits for points this view cannot separate, if they prune enough pairs."""
        views = build_views(max_distance, int(self.rest))
        sample = np.random.default_rng(len(points)).choice(points, _TRIAL_POINTS)
        remaining_fraction = sum(
            np.mean(view.distances(sample[:, None], sample) <= view.radius)
            for view in views
        )
        return views if remaining_fraction < _SUCCESSOR_THRESHOLD else []


def build_views(max_distance: int, bits: int = _ALL_BITS) -> list[HammingView]:
    """Partition ``bits`` into views so that any pair within ``max_distance`` is within the radius of at least one.

    Distances between unrelated 64-bit fingerprints have low variance, so a tree on all bits would send most points
    down both branches. On a third of the bits, a search to distance 4 or 5 needs a radius of only 1.
    """
    n_views = max_distance // 2 + 1
    bit_values = [1 << bit for bit in range(64) if bits >> bit & 1]
    masks = (sum(bit_values[view_index::n_views]) for view_index in range(n_views))
    return [
        HammingView(np.uint64(mask), max_distance // n_views, np.uint64(bits - mask))
        for mask in masks
    ]


@dataclasses.dataclass(frozen=True)
class ShardRoutingTree:
    """The top levels of a vantage-point tree, used to route points to shards.

    ``splits`` maps each internal node to its vantage point, boundary and children. Leaf nodes are shards.
    """

    view: HammingView
    splits: dict[int, tuple[np.uint64, int, tuple[int, int]]]

    @classmethod
    def fit(
        cls,
        view: HammingView,
        sample: np.ndarray,
        shard_points: float,
        most_shards: int,
    ) -> ShardRoutingTree:
        """Split the largest shard until none exceeds ``shard_points`` sample points, up to ``most_shards`` shards."""
        splits = {}
        node_ids = itertools.count(1)
        shard_heap = [(-len(sample), 0, sample)]
        while (
            shard_heap
            and -shard_heap[0][0] > shard_points
            and len(splits) + 1 < most_shards
        ):
            _, node, points = heapq.heappop(shard_heap)
            if split := view.best_split(points, tries=8):
                children = next(node_ids), next(node_ids)
                splits[node] = (*split, children)
                for child, in_branch in zip(children, view.branches(points, *split)):
                    heapq.heappush(
                        shard_heap, (-int(in_branch.sum()), child, points[in_branch])
                    )
        return cls(view, splits)

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a table: the view, followed by five integers per split."""
        values = [self.view.mask, self.view.radius, self.view.rest]
        for node, (vantage, boundary, children) in self.splits.items():
            values += [node, vantage, boundary, *children]
        return np.array(values, "<u8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> ShardRoutingTree:
        """Deserialize a tree written by :meth:`to_bytes`."""
        (mask, radius, unused_bits), values = np.split(np.frombuffer(data, "<u8"), [3])
        splits = {
            node: (np.uint64(vantage), boundary, (near, far))
            for node, vantage, boundary, near, far in values.reshape(-1, 5).tolist()
        }
        return cls(HammingView(mask, int(radius), unused_bits), splits)

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Route ``points`` through the tree, yielding the id and points of each shard they reach."""
        stack = [(0, points)]
        while stack:
            node, points = stack.pop()
            if node not in self.splits:
                yield node, points
                continue
            *split, children = self.splits[node]
            branches = zip(children, self.view.branches(points, *split))
            stack += [
                (child, points[in_branch])
                for child, in_branch in branches
                if in_branch.any()
            ]


def cluster_close_points(
    points: np.ndarray, view: HammingView, max_distance: int
) -> np.ndarray:
    """Label each point with the minimum index in its connected component.

    Edges are the pairs within ``max_distance`` that are also close in ``view``.
    """
    roots = np.arange(len(points))
    edge_buffer = []
    buffer_size = 0
    for edges in _iter_close_pairs(points, view, max_distance):
        edge_buffer.append(edges)
        buffer_size += edges.size
        if buffer_size > _COMPARISONS_PER_BATCH:
            roots = union_edges(roots, np.hstack(edge_buffer))
            edge_buffer = []
            buffer_size = 0
    return union_edges(roots, np.hstack(edge_buffer)) if edge_buffer else roots


def _iter_close_pairs(
    points: np.ndarray, view: HammingView, max_distance: int
) -> Iterator[np.ndarray]:
    stack = [(view, np.arange(len(points)))]
    while stack:
        view, indices = stack.pop()
        values = points[indices]
        if len(indices) > _LEAF_POINTS and (split := view.best_split(values, tries=3)):
            stack += [
                (view, indices[in_branch])
                for in_branch in view.branches(values, *split)
            ]
            continue
        if len(indices) > _MIN_POINTS_FOR_SUCCESSORS and (
            successors := view.successors(values, max_distance)
        ):
            stack += [(successor, indices) for successor in successors]
            continue
        batch_size = max(1, _COMPARISONS_PER_BATCH // max(1, len(values)))
        for start in range(0, len(values), batch_size):
            is_close = (
                np.bitwise_count(
                    values[start : start + batch_size, None] ^ values[start:]
                )
                <= max_distance
            )
            if np.count_nonzero(is_close) > len(is_close):
                yield indices[start + np.array(np.nonzero(np.triu(is_close, 1)))]
