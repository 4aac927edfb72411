"""Vectorized byte-pair encoding (BPE) merges, applied in rounds to a flattened batch of words."""

from __future__ import annotations

import dataclasses
import heapq
from collections.abc import Mapping

import numpy as np

from feedloom.llm.arrays import sizes_to_offsets

# Each merge in a word takes one round, so the cost is quadratic in word length. Words with more symbols than this
# use a heap instead, which applies the same merges in the same order.
MAX_WORD_LENGTH = 256

_NO_MERGE_RANK = 1 << 30
_REMOVED_ID = -1


@dataclasses.dataclass(frozen=True)
class MergeTable:
    """Lookup table from sorted ID-pair ``keys`` to the ``merged`` ID and its ``rank``. Lower ranks merge first."""

    keys: np.ndarray
    merged: np.ndarray
    rank: np.ndarray

    @classmethod
    def of(cls, pieces: Mapping[str, int], scores: np.ndarray) -> MergeTable:
        """Build a table of all pairs whose concatenation is a piece, ranked by its score. Equal scores share a rank."""
        pairs = sorted(
            (pieces[piece[:split]] << 32 | pieces[piece[split:]], merged)
            for piece, merged in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        )
        keys, merged = np.array(
            [*pairs, (np.iinfo(np.int64).max, 0)], np.int64
        ).T.copy()
        rank = np.unique(-scores, return_inverse=True)[1][merged]
        rank[-1] = _NO_MERGE_RANK
        return cls(keys, merged.astype(np.int32), rank)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges within each word delimited by ``offsets``. Return the IDs and their offsets."""
        sizes = np.diff(offsets)
        result = np.full(len(symbols), _REMOVED_ID, np.int32)
        output_idx = np.flatnonzero(np.repeat(sizes <= MAX_WORD_LENGTH, sizes))
        self._merge_in_rounds(
            symbols[output_idx], sizes[sizes <= MAX_WORD_LENGTH], output_idx, result
        )
        for word_idx in np.flatnonzero(sizes > MAX_WORD_LENGTH):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            result[span] = self._merge_long_word(symbols[span])
        return (
            result[result != _REMOVED_ID],
            sizes_to_offsets(result != _REMOVED_ID)[offsets],
        )

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        sizes: np.ndarray,
        output_idx: np.ndarray,
        result: np.ndarray,
    ) -> None:
        """Merge each word's best-ranked pair per round, moving finished words from the working arrays to ``result``."""
        sentinel_idx = len(self.keys) - 1
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(sizes) - 1] = True
        pair_idx = np.where(
            is_last, sentinel_idx, self._find(symbols, np.roll(symbols, -1))
        )
        while len(sizes):
            # Pack the position into the low bits so that one minimum per word finds the leftmost best-ranked pair.
            best = np.minimum.reduceat(
                self.rank[pair_idx] << 32 | np.arange(len(pair_idx)),
                sizes_to_offsets(sizes)[:-1],
            )
            can_merge = best >> 32 < _NO_MERGE_RANK
            pos = best[can_merge] & 0xFFFFFFFF
            is_active = np.repeat(can_merge, sizes)
            finished = np.flatnonzero(~is_active)
            result[output_idx[finished]] = symbols[finished]

            symbols[pos], is_last[pos], is_active[pos + 1] = (
                self.merged[pair_idx[pos]],
                is_last[pos + 1],
                False,
            )
            pair_idx[pos] = np.where(
                is_last[pos],
                sentinel_idx,
                self._find(symbols[pos], symbols.take(pos + 2, mode="clip")),
            )
            prev_pos = pos[~is_last[pos - 1]] - 1
            pair_idx[prev_pos] = self._find(symbols[prev_pos], symbols[prev_pos + 1])

            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            pair_idx = pair_idx[active]
            is_last = is_last[active]
            output_idx = output_idx[active]
            sizes = sizes[can_merge] - 1

    def _merge_long_word(self, word: np.ndarray) -> list[int]:
        symbols = [*word.tolist(), _REMOVED_ID]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(word)))
        heap: list[tuple[int, int, int, int]] = []

        def get_pair_key(pos: int) -> int:
            return symbols[pos] << 32 | symbols[next_pos[pos]]

        def push_candidate(pos: int) -> None:
            pair_idx = self.keys.searchsorted(key := get_pair_key(pos))
            if self.keys[pair_idx] == key:
                heapq.heappush(
                    heap,
                    (int(self.rank[pair_idx]), pos, key, int(self.merged[pair_idx])),
                )

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            _, pos, key, merged = heapq.heappop(heap)
            if get_pair_key(pos) == key:
                symbols[pos], symbols[next_pos[pos]] = merged, _REMOVED_ID
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(pos)
                if pos:
                    push_candidate(prev_pos[pos])
        return symbols[:-1]

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's table index. Unknown pairs map to the trailing sentinel entry, which never merges."""
        keys = left.astype(np.int64) << 32 | right
        pair_idx = self.keys.searchsorted(keys)
        return np.where(
            self.keys[pair_idx] == keys, pair_idx, len(self.keys) - 1
        ).astype(np.int32)
