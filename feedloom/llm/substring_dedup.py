"""Exact substring deduplication: use suffix sorting to remove every long byte string that repeats in a corpus.

Only suffixes at anchors are sorted, which still finds all repeats (see :mod:`feedloom.llm.anchors`). In each pass:

1. Count the anchor hashes. An anchor that occurs once cannot be in a repeat, so its text is not shuffled.
2. Repartition the segments around the remaining anchors so that each anchor goes to one task.
3. Sort the suffixes in each task and find repeats from the sorted order (see :mod:`feedloom.llm.suffix_sort`).

A skewed anchor that is too frequent for one task is salted across several. Each task reports its local repeats
and forwards one copy of each distinct segment to the next pass, which uses longer anchors to separate them. Once
an anchor covers a whole window, each pass keeps a small fraction of its copies until they all fit in one task.
"""

from __future__ import annotations

import contextlib
import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.anchors import Segmenter
from feedloom.llm.arrays import Batches, flatten_binary, run_starts
from feedloom.llm.documents import (
    KEY,
    attach_results,
    join_results,
    restore_columns,
    update_text,
    to_working_table,
)
from feedloom.llm.expressions import let
from feedloom.llm.spans import replace_byte_spans, merge_spans, spans_or_empty
from feedloom.llm.suffix_sort import longest_repeats
from feedloom.scratch import materialize_as_table

MIN_REPEAT_BYTES = 200

# An anchor with more segments than this is salted across multiple tasks.
GROUP_ROWS = 2048

# Longer texts are processed in overlapping blocks of this size.
BLOCK_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SORT_ROWS = 8192
_BLOCK_KEY = [*KEY, "offset"]
_SEGMENTS_SCHEMA = "doc bigint, variant bigint, offset int, start int, size int, lead int, reach int, anchor bigint"
_MATCHES_SCHEMA = "doc bigint, variant bigint, begin int, end int, data binary"


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    *,
    group_rows: int = GROUP_ROWS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once in ``docs``.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries, and are all detected on the original input. Two columns are added: ``removed_spans``, the
    maximal removed byte ranges, and ``kept_bytes``, the exact remaining bytes. ``text`` and ``n_chars`` are
    updated, with U+FFFD replacing any partially removed character.

    No rows are dropped. Null, empty and short texts are unchanged. Duplicate rows count as repeats of each other.
    ``group_rows`` and ``block_bytes`` bound per-task memory and do not affect the result.
    """
    working_df = to_working_table(docs)
    spans = F.col("spans")
    working_df = attach_results(
        working_df,
        find_repeated_spans(working_df, length, group_rows, block_bytes),
        KEY,
    )
    deduplicated_text = F.when(spans.isNull(), F.col("content")).otherwise(
        replace_byte_spans(F.col("content"), spans)
    )
    working_df = working_df.withColumns(
        {
            "removed_spans": spans_or_empty(spans),
            "kept_bytes": deduplicated_text.cast("binary"),
        }
    )
    working_df = update_text(
        working_df,
        spans.isNotNull(),
        F.make_valid_utf8(F.col("kept_bytes").cast("string")),
    )
    return restore_columns(working_df, docs, "removed_spans", "kept_bytes")


def find_repeated_spans(
    working_df: DataFrame, length: int, group_rows: int, block_bytes: int
) -> DataFrame:
    """Return the merged ``spans`` of repeated substrings for each document in the working table that has any."""
    if length < 1 or group_rows < 2 or block_bytes < 1:
        raise ValueError(
            "length and block_bytes must be at least 1, and group_rows at least 2"
        )
    data = F.col("content").cast("binary")
    offset = F.explode(
        F.sequence(F.lit(0), F.length("data") - length, F.lit(block_bytes))
    )
    blocks = (
        working_df.select(*KEY, data.alias("data"))
        .filter(F.length("data") >= length)
        .withColumn("offset", offset)
        .withColumn(
            "data", F.substring("data", F.col("offset") + 1, block_bytes + length - 1)
        )
    )
    span_dfs = []
    anchor_lengths = itertools.chain(
        [max(1, length // 3), length - length // 12], itertools.repeat(length)
    )
    for seed, anchor_length in enumerate(anchor_lengths):
        with _eager_shuffle_cleanup(working_df.sparkSession):
            matches = materialize_as_table(
                _sort_pass(blocks, length, anchor_length, seed, group_rows)
            )
        span_dfs.append(matches.filter(F.col("end").isNotNull()).drop("data"))
        blocks = matches.filter(F.col("end").isNull()).select(
            *KEY, F.col("begin").alias("offset"), "data"
        )
        if blocks.isEmpty():
            break
    return merge_spans(functools.reduce(DataFrame.unionByName, span_dfs), KEY)


@contextlib.contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a result is materialized instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _sort_pass(
    blocks: DataFrame, length: int, anchor_length: int, seed: int, group_rows: int
) -> DataFrame:
    """Return repeated spans, plus rows with a null ``end`` for segments that need another pass."""
    segments = blocks.mapInArrow(
        functools.partial(_find_segments, length, anchor_length, seed), _SEGMENTS_SCHEMA
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(F.when(F.col("reach") > 0, 2).otherwise(1)).alias("count")
    )
    repeated_anchors = anchor_counts.filter(F.col("count") > 1).select(
        "anchor", F.ceil(F.col("count") / group_rows).alias("parts")
    )
    segment_set = F.collect_set(
        F.struct("start", "size", "lead", "reach", "anchor", "parts")
    ).alias("segments")
    candidates = (
        join_results(segments, repeated_anchors, ["anchor"], "inner")
        .groupBy(*_BLOCK_KEY)
        .agg(segment_set)
    )

    def extract_segments(data: Column) -> Column:
        def with_bytes(segment: Column) -> Column:
            begin = (F.col("offset") + segment["start"]).alias("begin")
            segment_data = F.substring(
                data, segment["start"] + 1, segment["size"]
            ).alias("data")
            return F.struct(
                begin,
                segment_data,
                *(
                    segment[name].alias(name)
                    for name in ("lead", "reach", "anchor", "parts")
                ),
            )

        # Duplicate rows share a key, and their blocks can differ in length in later passes.
        in_bounds_segments = F.filter(
            "segments",
            lambda segment: segment["start"] + segment["size"] <= F.length(data),
        )
        return F.transform(in_bounds_segments, with_bytes)

    return (
        blocks.join(candidates.hint("merge"), _BLOCK_KEY)
        .select(*KEY, F.inline(let(F.col("data"), extract_segments)))
        .repartition("anchor", F.pmod(F.xxhash64(*KEY, "begin"), F.col("parts")))
        .sortWithinPartitions("anchor")
        .mapInArrow(
            functools.partial(_sort_segments, length, anchor_length), _MATCHES_SCHEMA
        )
    )


def _find_segments(
    length: int, anchor_length: int, seed: int, batches: Batches
) -> Batches:
    segmenter = Segmenter(length, anchor_length, seed)
    for batch in batches:
        for segments in segmenter.segments(*flatten_binary(batch["data"])):
            block_indices = segments.pop("text")
            yield pa.record_batch(
                {name: batch[name].take(block_indices) for name in _BLOCK_KEY}
                | segments
            )


def _sort_segments(length: int, anchor_length: int, batches: Batches) -> Batches:
    for batch in _rebatch_by_anchor(batches):
        data, offsets = flatten_binary(batch["data"])
        begin, lead, reach = (
            batch[name].to_numpy() for name in ("begin", "lead", "reach")
        )
        anchor_offsets = offsets[:-1] + lead
        suffixes = _build_suffix_matrix(
            data, anchor_offsets, offsets[1:] - anchor_offsets, length
        )
        reversed_prefixes = _build_suffix_matrix(
            data[::-1], len(data) - anchor_offsets, lead, max(1, length - anchor_length)
        )
        group_sizes = np.diff(run_starts(batch["anchor"].to_numpy()), append=len(batch))
        left, right = longest_repeats(suffixes, reversed_prefixes, group_sizes, length)
        yield _build_match_batch(
            batch, begin=begin + lead - left, end=begin + lead + right
        ).filter(right > 0)
        yield _build_match_batch(batch, begin=begin, end=begin + reach).filter(
            reach > 0
        )

        salted = batch.filter(batch["parts"].to_numpy() > 1)
        distinct = salted.take(
            np.unique(salted["data"].dictionary_encode().indices, return_index=True)[1]
        )
        yield _build_match_batch(
            distinct, begin=distinct["begin"], data=distinct["data"]
        )


def _rebatch_by_anchor(batches: Batches) -> Batches:
    """Regroup rows sorted by anchor into small batches. Only salted anchors may be split across batches."""
    buffer = None
    for batch in batches:
        for start in range(0, len(batch), _SORT_ROWS):
            chunk = batch.slice(start, _SORT_ROWS)
            buffer = chunk if buffer is None else pa.concat_batches([buffer, chunk])
            if len(buffer) >= _SORT_ROWS:
                split_index = (
                    len(buffer)
                    if buffer["parts"][-1].as_py() > 1
                    else run_starts(buffer["anchor"].to_numpy())[-1]
                )
                if split_index:
                    yield buffer.slice(0, split_index)
                buffer = buffer.slice(split_index)
    if buffer:
        yield buffer


def _build_suffix_matrix(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    rows = (
        sliding_window_view(np.pad(data, (0, width)), width)[starts].astype(np.uint16)
        + 1
    )
    return rows * (np.arange(width, dtype=np.int32) < sizes.astype(np.int32)[:, None])


def _build_match_batch(
    segments: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    types = {
        "doc": pa.int64(),
        "variant": pa.int64(),
        "begin": pa.int32(),
        "end": pa.int32(),
        "data": pa.binary(),
    }
    columns |= {name: segments[name] for name in KEY}
    return pa.record_batch(
        {name: columns.get(name, pa.nulls(len(segments))) for name in types}
    ).cast(pa.schema(types))
