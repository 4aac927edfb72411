"""Closed-form deficit round-robin scheduling of token queues, which can start at any window.

Each round fills one window. Queues are visited in order: each is credited its share of the remaining
capacity, emits as many whole tokens as its credit covers, and carries the fraction into the next round as
its deficit. The last queue takes all remaining capacity, so every window is full.

Credits are additive, so after any number of rounds a queue's emitted token count is a quotient and its
deficit is the remainder. A task can therefore start at any window with exactly the deficits that a
sequential pass over all earlier windows would produce, without waiting for other tasks.

When a queue is exhausted, a new *phase* begins, in which the remaining queues share the whole window.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np


@dataclasses.dataclass(frozen=True)
class WeightedRoundRobin:
    """A token schedule. ``amounts[phase, queue]`` is both the queue's token count and its weight in that phase."""

    amounts: np.ndarray
    window: int

    @classmethod
    def plan(
        cls, sizes: Sequence[int], weights: Sequence[Fraction | float], window: int
    ) -> WeightedRoundRobin:
        """Schedule queues of ``sizes`` tokens in proportion to ``weights``. Zero-weight queues are served last."""
        queues = [(size, Fraction(weight)) for size, weight in zip(sizes, weights)]
        finish_times = sorted({size / weight for size, weight in queues if weight})
        emitted = [
            [min(size, math.floor(time * weight)) for size, weight in queues]
            for time in [0, *finish_times]
        ]
        amounts = np.diff(np.array([*emitted, sizes], np.int64), axis=0)
        return cls(amounts[amounts.any(axis=1)], window)

    def sent_before(
        self, queue: int, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens emitted before each of ``windows`` by ``queue`` and by all preceding queues combined."""
        phase_starts = np.cumsum(self.amounts, axis=0) - self.amounts
        total_emitted = np.minimum(windows * self.window, self.amounts.sum())
        phase = np.searchsorted(phase_starts.sum(axis=1), total_emitted, "right") - 1
        capacity = phase_emitted = total_emitted - phase_starts.sum(axis=1)[phase]
        for i in range(queue):
            capacity = capacity - self._share(capacity, phase, i)
        preceding_tokens = (
            phase_starts[:, :queue].sum(axis=1)[phase] + phase_emitted - capacity
        )
        return (
            phase_starts[phase, queue] + self._share(capacity, phase, queue),
            preceding_tokens,
        )

    def window_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Return the window index for each token position in ``queue`` by inverting the share calculation."""
        phase_starts = np.cumsum(self.amounts, axis=0) - self.amounts
        phase = np.searchsorted(phase_starts[:, queue], positions, "right") - 1
        emitted = positions - phase_starts[phase, queue] + 1
        capacity = -_exact_mul_div(
            -emitted, self._weight_from(queue)[phase], self.amounts[phase, queue]
        )
        for i in reversed(range(queue)):
            capacity = (
                _exact_mul_div(
                    capacity - 1,
                    self._weight_from(i)[phase],
                    self._weight_from(i + 1)[phase],
                )
                + 1
            )
        return (phase_starts.sum(axis=1)[phase] + capacity - 1) // self.window

    def _share(self, capacity: np.ndarray, phase: np.ndarray, queue: int) -> np.ndarray:
        return _exact_mul_div(
            capacity,
            self.amounts[phase, queue],
            np.maximum(self._weight_from(queue), 1)[phase],
        )

    def _weight_from(self, queue: int) -> np.ndarray:
        return self.amounts[:, queue:].sum(axis=1)


def _exact_mul_div(
    value: np.ndarray, numerator: np.ndarray, denominator: np.ndarray
) -> np.ndarray:
    """Compute ``value * numerator // denominator`` exactly, even if the product overflows 64 bits.

    The residual of a floating-point estimate is small, so wraparound integer arithmetic computes it correctly.
    """
    estimate = (value * (numerator / denominator)).astype(np.int64)
    return estimate + (value * numerator - estimate * denominator) // denominator
