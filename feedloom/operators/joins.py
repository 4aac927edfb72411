"""Joins that handle skewed keys.

Adaptive query execution (AQE) only splits a skewed join when both sides come directly from a shuffle. That
excludes the most common case here, joining rows to an aggregate on the same key, so skew is handled explicitly.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from feedloom.functions.numbers import integer_array
from feedloom.scratch import materialize

# Keys with fewer rows than this are not worth salting, regardless of their share of the data.
MIN_HOT_KEY_ROWS = 1000

_BUCKETS_PER_PARTITION = 16
_MIN_BUCKETS = 1024
_SPLITS_PER_PARTITION = 4
_WORD_BYTES = 8

# Maximum number of 64-bit words in a Bloom filter, and the number of bits each key sets within a single word.
_BLOOM_FILTER_WORDS = 1 << 21
_BLOOM_BITS_PER_KEY = 3


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    ``lookup_df`` is materialized first, unless ``stored`` indicates that it already is. If its estimated size
    is within ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and ``df`` is not shuffled.
    Otherwise this falls back to :func:`salted_join`.
    """
    _check_join_type(how)
    lookup_df = lookup_df if stored else materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return join_on(df, F.broadcast(lookup_df), keys, how, null_safe=null_safe)
    return salted_join(df, lookup_df, keys, how, null_safe=null_safe)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Sort-merge join ``df`` to ``lookup_df``, salting each hot key of ``df`` across as many tasks as needed.

    A first pass counts the rows in a fixed number of hash buckets. Rows in a skewed bucket are salted with
    a hash of their values and partition ID, which is stable across task retries and distributes even
    duplicate rows. Lookup rows in that bucket are replicated once per salt value.
    ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    _check_join_type(how)
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_buckets = max(_MIN_BUCKETS, _BUCKETS_PER_PARTITION * n_partitions)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    split_size = max(
        MIN_HOT_KEY_ROWS,
        sum(bucket_sizes.values()) / (_SPLITS_PER_PARTITION * n_partitions),
    )
    if all(size <= split_size for size in bucket_sizes.values()):
        return join_on(df, lookup_df.hint("merge"), keys, how, null_safe=null_safe)

    n_salts = integer_array(
        math.ceil(bucket_sizes.get(index, 1) / split_size) for index in range(n_buckets)
    )[bucket]
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), n_salts)
    )
    # Equal numbers of different types hash differently, so cast the lookup keys to the left side's types.
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return join_on(
        salted_df,
        replicated_df.hint("merge"),
        [*keys, "_salt"],
        how,
        null_safe=null_safe,
    ).drop("_salt")


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df``, without shuffling it, to the rows whose ``keys`` may be in ``keys_df``.

    Use this before a join that would otherwise shuffle wide rows only to discard them. The keys are broadcast
    as a Bloom filter of bounded size, so false positives are possible but false negatives are not.
    """
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    word_index = F.pmod(
        F.shiftright(key_hash, 6 * _BLOOM_BITS_PER_KEY), F.lit(_BLOOM_FILTER_WORDS)
    )
    positions = (
        F.pmod(F.shiftright(key_hash, 6 * i), F.lit(64)).cast("int")
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    mask = functools.reduce(
        lambda acc, x: acc.bitwiseOR(F.call_function("shiftleft", one, x)),
        positions,
        F.lit(0),
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join on keys that have the same name on both sides, preserving the left side's column order.

    With ``null_safe``, null keys match each other.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def align_measures(measure_dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that have one row per key. Measures are null where an input lacks the key."""
    return functools.reduce(
        lambda left, right: left.join(right, list(keys), "full"), measure_dfs
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated uncompressed size of ``df`` is within the session's broadcast threshold."""
    threshold = _get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    row_bytes = sum(
        _estimate_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = F.lit(_WORD_BYTES).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            word_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    else:
        return word_bytes
    return word_bytes + F.coalesce(payload_bytes, F.lit(0))


def _check_join_type(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of the copied side"
        )
