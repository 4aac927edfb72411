"""Inverted multi-index with one codebook for each half of a unit vector and one cell per codeword pair."""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Iterator

import numpy as np

_KMEANS_ITERATIONS = 12
_ROWS_PER_BATCH = 1024


@dataclasses.dataclass(frozen=True)
class MultiIndex:
    """Index in which cell ``i * side + j`` pairs codeword ``i`` of ``first`` with codeword ``j`` of ``second``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, side: int) -> MultiIndex:
        """Train the codebooks by running k-means independently on each half of the sampled unit vectors."""
        return cls(
            *(
                _kmeans(subvectors, min(side, len(sample)))
                for subvectors in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def side(self) -> int:
        return len(self.first)

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells in order of increasing distance, using the multi-sequence algorithm.

        The distance to a cell is the sum of the distances to its two codewords. With both codebooks sorted by
        distance, each grid row is visited from left to right, so the next cell is the nearest one on the frontier.
        """
        subspaces = zip(np.array_split(vectors, 2, axis=1), (self.first, self.second))
        distances = [
            _squared_distances(subvectors, codebook)
            for subvectors, codebook in subspaces
        ]
        row_codes, column_codes = (
            np.argsort(distance, axis=1, kind="stable") for distance in distances
        )
        row_costs, column_costs = (np.sort(distance, axis=1) for distance in distances)
        column_costs = np.pad(column_costs, [(0, 0), (0, 1)], constant_values=np.inf)
        vector_idx = np.arange(len(vectors))
        next_column = np.zeros_like(row_codes)
        frontier = row_costs + column_costs[:, :1]
        n_active_rows = 1
        for _ in range(self.side**2):
            row = frontier[:, :n_active_rows].argmin(axis=1)
            column = next_column[vector_idx, row]
            yield row_codes[vector_idx, row] * self.side + column_codes[
                vector_idx, column
            ]
            next_column[vector_idx, row] = column + 1
            frontier[vector_idx, row] = (
                row_costs[vector_idx, row] + column_costs[vector_idx, column + 1]
            )
            n_active_rows = max(n_active_rows, row.max(initial=0) + 2)

    def nearest_cells(self, vectors: np.ndarray, n_cells: int) -> np.ndarray:
        """Return the ``n_cells`` nearest cells for each vector, closest first."""
        return np.column_stack(list(itertools.islice(self.traverse(vectors), n_cells)))

    def recalls(self, a: np.ndarray, b: np.ndarray) -> Iterator[float]:
        """Yield recall at 1, 2, ... probes: the fraction of pairs where one vector probes the other's nearest cell."""
        found, nearest = np.zeros(len(a), bool), None
        for cells_a, cells_b in zip(self.traverse(a), self.traverse(b)):
            nearest = nearest or (cells_a, cells_b)
            found |= (cells_a == nearest[1]) | (cells_b == nearest[0])
            yield float(found.mean()) if len(a) else 1.0


def pairwise_cosine_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the cosine similarity between each row of ``a`` and each row of ``b``."""
    return (
        a
        @ b.T
        / np.sqrt(np.outer(np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)))
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors, leaving zero vectors unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def rotate_randomly(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each unit vector in a random direction so that its cosine similarity to the original is ``cosine``."""
    noise = np.random.default_rng(0).standard_normal(vectors.shape)
    orthogonal = unit(noise - np.einsum("ij,ij->i", noise, vectors)[:, None] * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each vector's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T


def _kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        batches = (
            points[start : start + _ROWS_PER_BATCH]
            for start in range(0, len(points), _ROWS_PER_BATCH)
        )
        nearest = np.concatenate(
            [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=n_clusters)
        np.add.at(sums, nearest, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
