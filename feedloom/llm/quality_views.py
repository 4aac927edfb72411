"""Two disjoint feature views of a document: text content, and page metadata and layout."""

from __future__ import annotations

import math
import operator
import zlib

import numpy as np
import pyarrow as pa

_PAIR_BUCKETS = 192
_NAME_BUCKETS = 32
_KNOTS = 8

# Typical range of each numeric page feature, in the order used by ``page_features``.
_PAGE_RANGES = np.array(
    [(3, 12), (0, 7), (2, 9), (2, 9), (0, 1), (3, 13), (1, 2), (0, 1)], float
)

CONTENT_SIZE = _PAIR_BUCKETS + 8
PAGE_SIZE = 2 * _NAME_BUCKETS + _KNOTS * len(_PAGE_RANGES)

# Character class of each byte: 1 lowercase, 2 uppercase, 3 digit, 4 whitespace, 5 non-ASCII, 0 other.
_KIND_OF_BYTE = np.select(
    [
        [predicate(bytes([byte])) for byte in range(256)]
        for predicate in (bytes.islower, bytes.isupper, bytes.isdigit, bytes.isspace)
    ],
    [1, 2, 3, 4],
    np.where(np.arange(256) < 128, 0, 5),
)


def content_features(text: bytes) -> np.ndarray:
    """Extract hashed byte bigram, character class and word repetition features from the full text."""
    data = np.frombuffer(text, np.uint8)
    words = text.split()
    bigram_hashes = (data[:-1].astype(np.uint32) << 8 | data[1:]) * np.uint32(
        2654435761
    )
    bigram_counts = np.bincount(
        (bigram_hashes >> 16) * _PAIR_BUCKETS >> 16, minlength=_PAIR_BUCKETS
    )
    class_counts = np.bincount(_KIND_OF_BYTE, np.bincount(data, minlength=256))
    diversity = math.log(1 + len(set(words))) / math.log(2 + len(words))
    repeat_rate = sum(map(operator.eq, words, words[1:])) / max(1, len(words))
    return np.concatenate(
        [
            np.sqrt(np.concatenate([bigram_counts, class_counts]) / max(1, len(data))),
            [diversity, repeat_rate],
        ]
    )


def page_features(
    text: bytes, source: str | None, lang: str | None, n_chars: int
) -> np.ndarray:
    """Extract non-lexical page features: source, language, size, layout and compression ratio.

    Numeric features are encoded in a linear spline basis, so a linear model can weight each part of their range.
    """
    line_lengths = np.array([len(line) for line in text.split(b"\n")])
    numeric_features = [
        math.log1p(max(0, n_chars)),
        math.log(len(line_lengths)),
        math.log1p(len(text) / len(line_lengths)),
        math.log1p(line_lengths.max()),
        np.count_nonzero(line_lengths < 30) / len(line_lengths),
        len(text) / (text.count(b" ") + len(line_lengths)),
        len(text) / max(1, n_chars),
        len(pa.compress(text, "zstd")) / max(1, len(text)),
    ]
    low, high = _PAGE_RANGES.T
    positions = np.clip((numeric_features - low) / (high - low), 0, 1) * (_KNOTS - 1)
    one_hot = np.zeros((2, _NAME_BUCKETS))
    for row, category in zip(one_hot, (source, lang)):
        row[zlib.crc32((category or "").encode()) % _NAME_BUCKETS] = 1
    return np.concatenate(
        [one_hot, np.maximum(0, 1 - np.abs(positions[:, None] - np.arange(_KNOTS)))],
        axis=None,
    )
