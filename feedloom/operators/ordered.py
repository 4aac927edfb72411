"""Order-dependent operations that avoid sorting an entire table or key in a single task.

A window sends all rows of a key to one task. These operators instead split the rows into evenly sized
range partitions, process each independently, and carry a small aggregate from each partition to the next.
"""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedloom.functions.numbers import integer_array
from feedloom.operators.joins import join_on
from feedloom.scratch import materialize

_RANGE = "_range"

# Positions that differ only in this many low-order bits form a block, which is numbered by a single task.
BLOCK_BITS = 16


@dataclasses.dataclass(frozen=True)
class PartitionedSequences:
    """Ordered rows per key, range-partitioned so that a large key can span multiple partitions."""

    ranged: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> PartitionedSequences:
        """Range-partition ``df``. ``order_by`` must uniquely identify each row within a key."""
        return cls(_partition_by_range(df, [*keys, *order_by]), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.ranged.drop(_RANGE)

    def with_sum_before(self, output_col: str, value: Column) -> PartitionedSequences:
        """Add the running sum of ``value`` over the key's preceding rows, or 0 for its first row."""
        return self._with_earlier(
            output_col,
            value,
            F.sum,
            lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
        )

    def with_last_before(self, output_col: str, value: Column) -> PartitionedSequences:
        """Add the last non-null ``value`` from the key's preceding rows, or null if there is none."""
        sortable_value = F.when(
            value.isNotNull(), F.struct(*self.order, value.alias("_value"))
        )
        return self._with_earlier(
            output_col, sortable_value, F.max, lambda a, b: F.coalesce(a, b)["_value"]
        )

    def _with_earlier(
        self,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> PartitionedSequences:
        partition_cols = [*self.keys, _RANGE]
        # Only a range's first key can continue from an earlier range, so at most one row per range remains.
        carryover_df = (
            self.ranged.groupBy(*partition_cols)
            .agg(aggregate(value).alias("_carried"))
            .withColumn(
                "_carried",
                aggregate(F.col("_carried")).over(
                    _preceding_rows_window(self.keys, [_RANGE])
                ),
            )
            .filter(F.col("_carried").isNotNull())
        )
        local_agg = aggregate(value).over(
            _preceding_rows_window(partition_cols, self.order)
        )
        joined_df = join_on(
            self.ranged,
            F.broadcast(carryover_df),
            partition_cols,
            "left",
            null_safe=True,
        )
        result_df = joined_df.withColumn(
            output_col, combine(local_agg, F.col("_carried"))
        ).drop("_carried")
        return dataclasses.replace(self, ranged=result_df)


def allocate_number_ranges(
    df: DataFrame, order_by: Sequence[str], size: Column, id_col: str, start: int = 1
) -> DataFrame:
    """Allocate ``size`` consecutive numbers to each row, sorted by ``order_by``, and add the first as ``id_col``."""
    partitioned_df = _partition_by_range(df, order_by)
    totals = dict(partitioned_df.groupBy(_RANGE).agg(F.sum(size)).collect())
    offsets = itertools.accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=start
    )
    local_offset = F.coalesce(
        F.sum(size).over(_preceding_rows_window([_RANGE], order_by)), F.lit(0)
    )
    return partitioned_df.withColumn(
        id_col, integer_array(offsets)[F.col(_RANGE)] + local_offset
    ).drop(_RANGE)


def number_rows(
    df: DataFrame, order_by: Sequence[str], id_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers by ``order_by``, which must uniquely identify each row."""
    return allocate_number_ranges(df, order_by, F.lit(1), id_col, start)


def number_by_position(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    id_col: str,
    start: int = 1,
    without: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive row numbers by ``keys``, then by an integer position that is unique within each key.

    This is :func:`number_rows` for large tables. Only the row counts of blocks of adjacent positions are
    sorted and materialized, and the rows themselves are shuffled once. Rows whose keys and position appear in
    ``without`` are excluded in that same shuffle, where each is canceled by a matching tombstone row.
    """
    block_keys = [*keys, "_block"]
    count = F.col("_count")
    df = df.withColumn("_count", F.lit(1))
    if without is not None:
        df = df.unionByName(
            without.select(*keys, position_col, F.lit(-1).alias("_count")),
            allowMissingColumns=True,
        )
    df = df.withColumn("_block", F.shiftright(position_col, BLOCK_BITS))
    sizes_df = df.groupBy(*block_keys).agg(F.sum(count).alias("_size"))
    offsets_df = allocate_number_ranges(
        sizes_df, block_keys, F.col("_size"), "_first", start
    ).drop("_size")
    block_window = Window.partitionBy(*block_keys).orderBy(position_col, count)
    rank = F.sum(count).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_retained = count + F.lag(count, default=1).over(block_window) == 2
    ranked_df = (
        df.withColumns({"_rank": rank, "_stays": is_retained})
        .filter("_stays")
        .drop("_count", "_stays")
    )
    joined_df = join_on(ranked_df, offsets_df, block_keys, "inner")
    return joined_df.withColumn(id_col, F.col("_first") + F.col("_rank") - 1).drop(
        "_block", "_rank", "_first"
    )


def _partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give every consumer the same partitioning.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(_RANGE, F.spark_partition_id())
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
