"""Minimizer sampling to reduce the number of suffixes to sort without missing any repeats.

Each fixed-length window has an *anchor* (its minimizer): the leftmost substring with the smallest hash.
Identical windows have the same anchor at the same offset, so every repeat aligns two anchors and only
suffixes starting at anchors need sorting. Consecutive windows usually share an anchor, forming a *segment*.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedloom.llm.suffix_sort import hash_base, powers_of

# Number of windows per chunk, chosen so the arrays fit in the CPU cache.
_CHUNK_WINDOWS = 1 << 16
_POSITION_BITS = np.uint64((1 << 24) - 1)


class Segmenter:
    """Split texts into segments using windows of ``length`` bytes and anchors of ``anchor_length`` bytes."""

    def __init__(self, length: int, anchor_length: int, seed: int) -> None:
        self._length = length
        self._anchor_length = anchor_length
        base = hash_base(seed)
        self._powers = powers_of(base, _CHUNK_WINDOWS + length)
        self._inverse_powers = powers_of(
            pow(base, -1, 1 << 64), _CHUNK_WINDOWS + length
        ) * np.uint64(base)

    def segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield batches of segments for the texts delimited by ``offsets``. Each window is in exactly one segment.

        Each segment has a ``text`` index, a ``start`` offset in that text, a ``size``, a ``lead`` (bytes before
        the anchor) and an ``anchor`` hash. Periodic text produces runs of identical segments. Only the first is
        emitted, with ``reach`` set to the number of bytes the run covers. For other segments, ``reach`` is 0.
        """
        for start in range(0, len(data) - self._length + 1, _CHUNK_WINDOWS):
            yield self._segments_of(
                data[start : start + _CHUNK_WINDOWS + self._length - 1], offsets - start
            )

    def _segments_of(
        self, chunk: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        hashes = self._rolling_hashes(chunk)
        sort_keys = (hashes & ~_POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(sort_keys, self._length - self._anchor_length + 1)

        is_boundary = np.ones(len(minimizers) + 1, bool)
        is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        text_bounds = np.concatenate([offsets, offsets - self._length + 1])
        is_boundary[
            text_bounds[(text_bounds >= 0) & (text_bounds < len(minimizers))]
        ] = True
        bounds = np.flatnonzero(is_boundary)
        text_idx = offsets.searchsorted(bounds[:-1], "right") - 1
        in_text = bounds[:-1] + self._length <= offsets[text_idx + 1]
        text_idx = text_idx[in_text]
        start = bounds[:-1][in_text]
        size = np.diff(bounds)[in_text] + self._length - 1
        anchor_pos = (minimizers[start] & _POSITION_BITS).astype(np.int64)
        anchor_hash = hashes[anchor_pos]

        first = np.flatnonzero(
            ~self._copies_previous(chunk, text_idx, start, size, anchor_hash)
        )
        last = np.append(first, len(start))[1:] - 1
        return {
            "text": text_idx[first],
            "start": (start - offsets[text_idx])[first].astype(np.int32),
            "size": size[first].astype(np.int32),
            "lead": (anchor_pos - start)[first].astype(np.int32),
            "reach": np.where(
                last > first, start[last] + size[last] - start[first], 0
            ).astype(np.int32),
            "anchor": anchor_hash[first].view(np.int64),
        }

    def _rolling_hashes(self, chunk: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * self._powers[: len(chunk)], out=prefix_sums[1:])
        shifted_hashes = (
            prefix_sums[self._anchor_length :] - prefix_sums[: -self._anchor_length]
        )
        return shifted_hashes * self._inverse_powers[: len(shifted_hashes)]

    def _copies_previous(
        self,
        chunk: np.ndarray,
        text_idx: np.ndarray,
        start: np.ndarray,
        size: np.ndarray,
        anchor_hash: np.ndarray,
    ) -> np.ndarray:
        """Flag segments that are identical to the previous segment.

        A segment is shorter than two windows, so comparing its first and last windows covers every byte.
        """
        windows = sliding_window_view(chunk, self._length)
        matches = np.flatnonzero(
            (anchor_hash[1:] == anchor_hash[:-1])
            & (size[1:] == size[:-1])
            & (text_idx[1:] == text_idx[:-1])
        )
        for window_start in (start, start + size - self._length):
            matches = matches[
                (
                    windows[window_start[matches]] == windows[window_start[matches + 1]]
                ).all(axis=1)
            ]
        is_duplicate = np.zeros(len(start), bool)
        is_duplicate[matches + 1] = True
        return is_duplicate


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
