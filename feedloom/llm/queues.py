"""Order rows and compute offsets within a few very large groups, without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.numbers import integer_array
from feedloom.llm.arrays import sizes_to_offsets
from feedloom.llm.documents import KEY, join_results
from feedloom.llm.expressions import uniform
from feedloom.operators.joins import lookup_join, get_shuffle_partitions
from feedloom.operators.ordered import PartitionedSequences, allocate_number_ranges

_RANGES_PER_PARTITION = 8


def assign_queue_offsets(
    df: DataFrame,
    queue_col: str,
    shares: Sequence[float],
    size: Column,
    output_col: str,
    seed: int,
) -> DataFrame:
    """Add the exclusive prefix sum of ``size`` within each queue, with documents in a seeded random order.

    ``queue_col`` indexes into ``shares``, each queue's expected fraction of the workload. A queue is split into
    a proportional number of ranges, each summed by one task. The order does not depend on the range boundaries.
    """
    target_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    n_ranges = np.maximum(1, np.ceil(np.multiply(shares, target_ranges))).astype(
        np.int64
    )
    first_range = sizes_to_offsets(n_ranges)
    sort_key = uniform(F.lit(seed), *KEY)
    range_id = integer_array(first_range)[F.col(queue_col)] + F.floor(
        sort_key * integer_array(n_ranges)[F.col(queue_col)]
    )
    df = df.withColumns({"ticket": sort_key, "stretch": range_id})

    # Safe to collect at any data size: at most a few ranges per shuffle partition, plus one per queue.
    range_totals = dict(df.groupBy("stretch").agg(F.sum(size)).collect())
    global_offsets = sizes_to_offsets(
        [range_totals.get(i, 0) for i in range(first_range[-1])]
    )
    range_offsets = global_offsets[:-1] - np.repeat(
        global_offsets[first_range[:-1]], n_ranges
    )
    window = (
        Window.partitionBy("stretch")
        .orderBy("ticket", *KEY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = integer_array(range_offsets)[F.col("stretch")] + F.coalesce(
        F.sum(size).over(window), F.lit(0)
    )
    return df.withColumn(output_col, offset).drop("ticket", "stretch")


def interleave(
    df: DataFrame,
    key_col: str,
    group_col: str,
    size_col: str,
    output_col: str,
    seed: int,
) -> DataFrame:
    """Interleave any number of groups proportionally into one queue and add the exclusive prefix sum of ``size_col``.

    Within a group, documents are identified by the materialized ``key_col`` and put in a seeded random order. Each
    is scheduled at its offset in the group divided by the group's size, so the group furthest behind goes next.
    """
    projected_df = df.select(
        key_col, group_col, size_col, *KEY, uniform(F.lit(seed), *KEY).alias("ticket")
    )
    offsets_df = (
        PartitionedSequences.of(projected_df, [group_col], ["ticket", *KEY, key_col])
        .with_sum_before("ahead", F.col(size_col))
        .rows
    )
    totals_df = projected_df.groupBy(group_col).agg(F.sum(size_col).alias("total"))
    # Add per-group jitter within a document; otherwise all single-document groups would be scheduled at once.
    virtual_time = (
        F.col("ahead") + uniform(F.lit(seed), F.col(group_col)) * F.col(size_col)
    ) / F.col("total")
    scheduled_df = lookup_join(
        offsets_df, totals_df, [group_col], null_safe=True
    ).select(key_col, group_col, size_col, "ahead", virtual_time.alias("due"))
    interleaved_df = allocate_number_ranges(
        scheduled_df, ["due", group_col, "ahead"], F.col(size_col), output_col, start=0
    )
    return join_results(
        df, interleaved_df.select(key_col, output_col), [key_col], "inner"
    )
