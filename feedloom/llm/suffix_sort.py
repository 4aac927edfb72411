"""Hash-based suffix sorting and repeated substring detection.

Binary search over polynomial prefix hashes finds the longest common prefix (LCP) of two suffixes, and the next
byte determines their order. Each mergesort comparison therefore takes logarithmic time, regardless of how much
text the suffixes share. Because hashes can collide, all results are verified against the actual bytes, and
the computation is retried with a different base after a collision.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

import numpy as np

from feedloom.llm.arrays import repeat_indices


class HashCollisionError(Exception):
    """Raised when two different strings have the same hash."""


def hash_base(seed: int) -> int:
    """Pick an odd base for polynomial hashes modulo ``2**64``."""
    return int(np.random.default_rng(seed).integers(1 << 64, dtype=np.uint64)) | 1


def powers_of(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` positive powers of ``base`` modulo ``2**64``."""
    return np.cumprod(np.full(count, base, np.uint64))


class SuffixArray:
    """The sorted ``order`` of the rows of ``symbols``, within consecutive groups of ``group_sizes`` rows.

    Each row encodes the start of a suffix as byte values plus 1, zero-padded past the end of the text. ``shared``
    is the LCP array: ``shared[i]`` is the LCP length of the ``i``-th sorted row and its predecessor in the group.
    """

    def __init__(self, symbols: np.ndarray, group_sizes: np.ndarray, base: int) -> None:
        self._symbols = symbols
        self._width = symbols.shape[1]
        self._sizes = np.count_nonzero(symbols, axis=1)
        self._prefixes = np.zeros((len(symbols), self._width + 1), np.uint64)
        np.cumsum(
            symbols * powers_of(base, self._width), axis=1, out=self._prefixes[:, 1:]
        )

        group_ids, positions = repeat_indices(group_sizes)
        self.order = self._mergesort(positions, group_sizes[group_ids])
        non_first = np.flatnonzero(positions)
        self.shared = np.zeros(len(symbols), np.int64)
        self.shared[non_first] = self.verified_extension(
            self.order[non_first - 1], self.order[non_first]
        )
        if not self._in_order(self.order[non_first - 1], self.order[non_first]).all():
            raise HashCollisionError

    def verified_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP lengths of rows ``a`` and ``b``, comparing their bytes to detect hash collisions."""
        lcp = self._extension(a, b)
        mismatches = self._symbols[a] != self._symbols[b]
        if (mismatches.any(axis=1) & (mismatches.argmax(axis=1) < lcp)).any():
            raise HashCollisionError
        return np.minimum(lcp, self._sizes[a])

    def _extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        hashes = self._prefixes.ravel()
        lcp = np.full(len(a), self._width)
        a = a * (self._width + 1)
        b = b * (self._width + 1)
        unequal = np.flatnonzero(hashes[a + lcp] != hashes[b + lcp])
        a = a[unequal]
        b = b[unequal]
        match_length = np.zeros(len(unequal), np.int64)
        for bit in reversed(range(self._width.bit_length() if len(unequal) else 0)):
            probe_length = np.minimum(match_length + (1 << bit), self._width)
            match_length = np.where(
                hashes[a + probe_length] == hashes[b + probe_length],
                probe_length,
                match_length,
            )
        lcp[unequal] = match_length
        return lcp

    def _in_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mismatch_index = np.minimum(self._extension(a, b), self._width - 1)
        return self._symbols[a, mismatch_index] <= self._symbols[b, mismatch_index]

    def _mergesort(self, positions: np.ndarray, group_size: np.ndarray) -> np.ndarray:
        """Run a bottom-up mergesort on all groups at once, binary searching for each row's rank in its sibling run."""
        order, run_length = np.arange(len(positions)), 1
        while run_length < group_size.max(initial=0):
            sibling_offset = (positions & -run_length) ^ run_length
            indices = np.flatnonzero(sibling_offset < group_size)
            rows = order[indices]
            in_right_run = (positions[indices] & run_length) > 0
            sibling_start = indices - positions[indices] + sibling_offset[indices]
            low = np.zeros(len(indices), np.int64)
            high = np.minimum(run_length, group_size[indices] - sibling_offset[indices])
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                current = rows[active]
                pivot = order[sibling_start[active] + middle]
                is_right = in_right_run[active]
                pivot_first = (
                    self._in_order(
                        np.where(is_right, pivot, current),
                        np.where(is_right, current, pivot),
                    )
                    == is_right
                )
                low[active[pivot_first]], high[active[~pivot_first]] = (
                    middle[pivot_first] + 1,
                    middle[~pivot_first],
                )
            order[indices] = -1
            order[indices - run_length * in_right_run + low] = rows
            if (order < 0).any():
                raise HashCollisionError
            run_length *= 2
        return order


def longest_repeats(
    suffixes: np.ndarray,
    reversed_prefixes: np.ndarray,
    group_sizes: np.ndarray,
    min_length: int,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeats of at least ``min_length`` bytes extend to the left and right of each position.

    ``suffixes`` holds the text starting at each position, and ``reversed_prefixes`` the preceding text, reversed.
    A repeat aligns two positions in the same group. Both extents are 0 for positions with no repeat.
    """
    for base in bases or map(hash_base, itertools.count()):
        try:
            return _compute_repeat_extents(
                SuffixArray(suffixes, group_sizes, base),
                SuffixArray(reversed_prefixes, group_sizes, base),
                min_length,
            )
        except HashCollisionError:
            continue
    raise HashCollisionError


def _compute_repeat_extents(
    forward: SuffixArray, backward: SuffixArray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute extents per forward LCP interval, where neighbours in backward order have the longest left match."""
    n_rows = len(forward.order)
    backward_rank = np.argsort(backward.order)
    left = np.zeros(n_rows, np.int64)
    right = np.zeros(n_rows, np.int64)
    for right_lcp in np.unique(forward.shared[forward.shared > 0]):
        interval_ids = np.cumsum(forward.shared < right_lcp)
        is_branching = np.zeros(n_rows + 1, bool)
        is_branching[interval_ids[forward.shared == right_lcp]] = True
        member_indices = np.flatnonzero(is_branching[interval_ids])
        rows = forward.order[member_indices]
        interval_ids = interval_ids[member_indices]
        rows = rows[np.argsort(interval_ids * n_rows + backward_rank[rows])]
        pair_starts = np.flatnonzero(interval_ids[1:] == interval_ids[:-1])
        left_lcp = backward.verified_extension(rows[pair_starts], rows[pair_starts + 1])
        pair_starts = pair_starts[left_lcp + right_lcp >= min_length]
        left_lcp = left_lcp[left_lcp + right_lcp >= min_length]
        for matched_rows in (rows[pair_starts], rows[pair_starts + 1]):
            left[matched_rows], right[matched_rows] = (
                np.maximum(left[matched_rows], left_lcp),
                right_lcp,
            )
    return left, right
