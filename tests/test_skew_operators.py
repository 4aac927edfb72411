"""Check that skew-handling operators match brute-force results and distribute hot keys across partitions."""

import collections
import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from feedloom.operators.components import connected_components
from feedloom.operators.joins import (
    fits_broadcast,
    join_on,
    lookup_join,
    salted_join,
    bloom_prefilter,
)
from feedloom.operators.latest import latest_per_group
from feedloom.operators.ordered import (
    PartitionedSequences,
    allocate_number_ranges,
    number_by_position,
)
from feedloom.operators.quantiles import median_by_key
from tests.support import sort_rows, get_query_plan, collect_sorted


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed():
    """Return skewed (key, order, value) rows. About a third have key 0, and a sixth have a null key."""
    rng = random.Random(1)
    keys = [0] * 200 + [None] * 100 + list(range(1, 301))
    return [
        (rng.choice(keys), order, rng.choice([None, rng.randrange(500)]))
        for order in range(12_000)
    ]


def get_max_partition_fraction(df):
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("how", "null_safe"),
    [("inner", True), ("left", False), ("left_semi", False), ("left_anti", True)],
)
def test_salted_join_matches_unsalted_join(frame, skewed, how, null_safe):
    df = frame("k int, o int, v int", skewed)
    lookup_df = frame("k bigint, w int", [(0, 1), (0, 2), (None, 3), (7, 4)])
    salted_df = salted_join(df, lookup_df, ["k"], how, null_safe=null_safe)
    assert collect_sorted(salted_df) == collect_sorted(
        join_on(df, lookup_df, ["k"], how, null_safe=null_safe)
    )


def test_salted_join_distributes_hot_key(frame, skewed):
    df = frame("k int, o int, v int", skewed)
    assert (
        get_max_partition_fraction(
            salted_join(df, df.groupBy("k").agg(F.max("v")), ["k"])
        )
        < 1 / 3
    )


def test_salted_join_distributes_identical_rows(spark, frame):
    df = spark.range(32_000, numPartitions=32).select(
        F.least("id", F.lit(1)).alias("k")
    )
    joined_df = salted_join(df, frame("k bigint, w int", [(1, 7)]), ["k"], "inner")
    assert joined_df.count() == 31_999 and get_max_partition_fraction(joined_df) < 1 / 3


def test_lookup_join_rejects_full_outer_join(frame):
    with pytest.raises(ValueError, match="full"):
        lookup_join(frame("k int", []), frame("k int", []), ["k"], "full")


def test_lookup_table_is_broadcast_only_within_size_limit(spark):
    df = spark.range(10)
    small_df, large_df = (
        spark.range(12).withColumn("text", F.array(F.repeat(F.lit("x"), n)))
        for n in (10, 1 << 20)
    )
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert "Broadcast" in get_query_plan(lookup_join(df, small_df, ["id"]))
    assert "Broadcast" not in get_query_plan(lookup_join(df, large_df, ["id"]))


def test_latest_per_group_keeps_ties_and_excludes_nulls(frame):
    df = frame(
        "k string, t int, v int",
        [("a", 2, 1), ("a", 2, 2), ("a", 1, 3), ("b", None, 4), (None, 9, 5)],
    )
    assert collect_sorted(latest_per_group(df, ["k"], "t")) == [
        ("a", 2, 1),
        ("a", 2, 2),
    ]


def test_running_aggregates_carry_across_range_partitions(frame, skewed):
    totals = collections.Counter()
    last_matches = {}
    expected = []
    for key, order, value in skewed:
        expected.append((key, order, value, totals[key], last_matches.get(key)))
        totals[key] += value or 0
        if value == 7:
            last_matches[key] = order
    sequences = PartitionedSequences.of(
        frame("k int, o int, v int", skewed), ["k"], ["o"]
    )
    order_if_match = F.when(F.col("v") == 7, F.col("o"))
    result = sequences.with_sum_before("total", F.col("v")).with_last_before(
        "last", order_if_match
    )
    assert collect_sorted(result.rows) == sort_rows(expected)
    assert get_max_partition_fraction(sequences.rows) < 0.2


def test_allocated_number_ranges_are_contiguous(frame):
    sizes = [random.Random(n).randrange(4) for n in range(500)]
    df = frame("o int, n int", enumerate(sizes)).repartition(5)
    allocated_df = allocate_number_ranges(df, ["o"], F.col("n"), "first", start=10)
    assert [first for _, _, first in collect_sorted(allocated_df)] == list(
        itertools.accumulate(sizes, initial=10)
    )[:-1]


def test_sparse_positions_are_numbered_consecutively(frame):
    rng = random.Random(2)
    spans = [2**4, 2**18, 2**62]
    rows = sorted(
        {
            (rng.randrange(3), rng.randrange(-span, span))
            for span in spans
            for _ in range(300)
        }
    )
    numbered_df = number_by_position(
        frame("g int, p bigint", rows).repartition(3), ["g"], "p", "id", start=2**31
    )
    assert collect_sorted(numbered_df) == [
        (*row, number) for number, row in enumerate(rows, start=2**31)
    ]
    df = frame("g int, p bigint", rows)
    excluded_df = frame("g int, p bigint", rows[::2])
    remaining_df = number_by_position(df, ["g"], "p", "id", without=excluded_df)
    assert collect_sorted(remaining_df) == [
        (*row, number) for number, row in enumerate(rows[1::2], start=1)
    ]


def test_medians_are_exact(frame, skewed):
    groups = collections.defaultdict(list)
    for key, _, value in skewed:
        if value is not None:
            groups[key].append(value)
    expected = sort_rows(
        (key, statistics.median(values)) for key, values in groups.items()
    )
    assert (
        collect_sorted(
            median_by_key(frame("k int, o int, v int", skewed), ["k"], "v", "median")
        )
        == expected
    )


@pytest.mark.parametrize("edges_per_task", [400, 100_000])
def test_connected_components_of_chain_star_and_random_graphs(frame, edges_per_task):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(-500, 500)]
        + [(2**62, n) for n in range(1000, 1700)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(250)
    ] * 2
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        components[src] |= components[dst]
        components.update(dict.fromkeys(components[dst], components[src]))
    expected = sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )
    assert (
        collect_sorted(
            connected_components(frame("a bigint, b bigint", edges), edges_per_task)
        )
        == expected
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 10).selectExpr("int(id) AS id")
    candidate_ids = {
        row[0] for row in collect_sorted(bloom_prefilter(df, keys_df, ["id"]))
    }
    assert set(range(0, 200_000, 10)) <= candidate_ids and len(candidate_ids) < 20_100
