import random
import re

import numpy as np
import pytest
import xxhash

from feedloom.llm.hamming_search import find_hamming_edges, assign_tiles
from feedloom.llm.queries import simhash_duplicates
from feedloom.llm.simhash import drop_near_duplicates, fingerprint, simhash_groups
from feedloom.llm.vantage_tree import (
    ShardRoutingTree,
    cluster_close_points,
    build_views,
)
from tests.llm.corpus import (
    make_docs_df,
    make_document,
    connected_components,
    edge_case_documents,
    generate_text,
    sample_documents,
)
from tests.support import sort_rows, collect_sorted


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=4):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return connected_components(len(fingerprints), np.argwhere(adjacency).tolist())


def brute_force_simhash(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [reference_fingerprint(text) for _, text, *_ in rows]
    return sort_rows(
        (row[0], value, rows[root][0])
        for row, value, root in zip(rows, fingerprints, reference_groups(fingerprints))
    )


def scattered_points(max_distance):
    """Generate pairs at and just beyond max_distance, a long chain, and a dense cluster with a third of the points."""
    rng = random.Random(max_distance)

    def flip_bits(value, n_bits, bit_positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))

    points = [rng.getrandbits(64) for _ in range(900)]
    points += [flip_bits(point, max_distance + i % 2) for i, point in enumerate(points)]
    for _ in range(200):
        points.append(flip_bits(points[-1], max_distance))
    return sorted(
        {*points, *(flip_bits(points[0], 7, range(0, 64, 3)) for _ in range(1000))}
    )


def points_matching_in_one_view(n_pairs):
    """Generate pairs at Hamming distances 4 and 5.

    All points are identical in the first view; each pair differs by two or three bits in each other view.
    """
    rng = random.Random(0)
    points = [rng.getrandbits(64) | int(build_views(4)[0].mask) for _ in range(n_pairs)]
    flips = (
        rng.sample(range(1, 64, 3), 2) + rng.sample(range(2, 64, 3), 2 + i % 2)
        for i in range(n_pairs)
    )
    return sorted(
        {
            *points,
            *(
                point ^ sum(1 << bit for bit in bits)
                for point, bits in zip(points, flips)
            ),
        }
    )


def make_nodes_df(frame, points):
    return frame(
        "node bigint", zip(np.array(points, np.uint64).view(np.int64).tolist())
    )


def linked_groups(points, edges):
    index = {value: i for i, value in enumerate(points)}
    return connected_components(
        len(points),
        ((index[a % 2**64], index[b % 2**64]) for a, b in collect_sorted(edges)),
    )


def test_fingerprint_matches_reference():
    short_texts = [
        "",
        " \n",
        "One",
        "a B c",
        "a b c d",
        "a b c d e",
        "À\xa0b\x1cC d\x0be f g",
        "a b c d " * 3,
    ]
    for text in [*short_texts, generate_text(0, 40_000)]:
        assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "shard_rows", "sample_rows"),
    [
        (4, 10**6, 4096),
        (4, 100, 4096),
        (4, 200, 10),
        (4, 50, 40),
        (1, 300, 500),
        (7, 300, 500),
    ],
)
def test_hamming_search_matches_reference_regardless_of_sharding(
    frame, max_distance, shard_rows, sample_rows
):
    points = scattered_points(max_distance)
    edges = find_hamming_edges(
        make_nodes_df(frame, points), max_distance, shard_rows, sample_rows
    )
    assert linked_groups(points, edges) == reference_groups(points, max_distance)


def test_points_identical_in_one_view_are_searched_in_next_view(frame):
    points = points_matching_in_one_view(2500)
    expected = reference_groups(points)
    assert len(set(expected)) < 0.8 * len(points)
    assert (
        cluster_close_points(np.array(points, np.uint64), build_views(4)[0], 4).tolist()
        == expected
    )
    assert (
        linked_groups(
            points, find_hamming_edges(make_nodes_df(frame, points), 4, 100, 500)
        )
        == expected
    )


def test_subtrees_prune_pairs_when_initial_sample_is_too_small(frame):
    points = points_matching_in_one_view(30_000)
    tiles = assign_tiles(
        make_nodes_df(frame, points), 4, shard_rows=100, sample_rows=200
    )
    sizes = np.array(
        collect_sorted(
            tiles.groupBy(*tiles.drop("node").columns).count().select("count")
        )
    )
    assert sizes.max() < 500
    assert (sizes**2).sum() < 0.2 * len(points) ** 2


def test_triangle_inequality_prunes_nearly_all_pairs():
    points = np.random.default_rng(0).integers(1 << 64, size=100_000, dtype=np.uint64)
    tree = ShardRoutingTree.fit(
        build_views(4)[0], points[:20_000], shard_points=40, most_shards=10_000
    )
    assert (
        sum(len(shard) ** 2 for _, shard in tree.route(points))
        < 0.02 * len(points) ** 2
    )


def test_edge_cases_and_large_near_duplicate_group_match_brute_force(spark):
    original = generate_text("original", 150)
    rows = [
        *edge_case_documents(),
        *(make_document(100 + n, f"{original} {n % 150}") for n in range(300)),
    ]
    actual = collect_sorted(simhash_groups(make_docs_df(spark, rows)))
    assert sort_rows(
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ) == brute_force_simhash(rows)


def test_keeps_exactly_one_row_per_group(spark):
    deduped_rows = collect_sorted(
        drop_near_duplicates(make_docs_df(spark, edge_case_documents()))
    )
    assert [row[0] for row in deduped_rows] == [
        None,
        -5,
        1,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
        10,
        11,
    ]
    assert set(deduped_rows) <= set(edge_case_documents())


def test_query_matches_brute_force_on_sample(spark, data_dir):
    groups = brute_force_simhash(sample_documents(data_dir))
    expected = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in groups
    ]
    assert collect_sorted(simhash_duplicates(spark, data_dir)) == expected
