"""Moving between Arrow batches and flat NumPy arrays inside tasks."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def slice_batches(batches: Batches, column: str, n_bytes: int) -> Batches:
    """Cut batches so that ``column`` holds about ``n_bytes`` in each slice, or one value that is longer."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        cuts = run_starts(sizes_to_offsets(sizes)[:-1] // n_bytes)
        for begin, end in itertools.pairwise([*cuts, len(sizes)]):
            yield batch.slice(begin, end - begin)
            # Workers outlive their tasks, and Arrow's allocator would hold its peak while later stages need it.
            pa.default_memory_pool().release_unused()


def flatten_binary(
    values: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View texts or byte strings as one array of ``dtype``, with the offsets between them."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Undo :func:`flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Give the boundaries of consecutive stretches with these sizes, from 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Find where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])
    )


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """List each index ``counts[index]`` times, and number its repeats from 0."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - sizes_to_offsets(counts)[owner]
