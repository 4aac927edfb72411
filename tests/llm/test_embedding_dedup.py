import math

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm.embedding_dedup import cluster_embeddings
from feedloom.llm.multi_index import MultiIndex, unit
from feedloom.llm.queries import embedding_duplicates
from feedloom.sources.tables import read_table
from tests.llm.corpus import connected_components, with_clashing_columns
from tests.support import collect_sorted

SCHEMA = "vec_id bigint, embedding array<double>"


def make_embeddings_df(spark, vectors):
    table = pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
        }
    )
    return spark.createDataFrame(table).repartition(3)


def vectors_at_similarity(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(vectors):
    unit_vectors = unit(np.asarray(vectors, np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = connected_components(len(vectors), np.argwhere(np.triu(adjacency)).tolist())
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]


def collect_groups(embeddings, **options):
    return collect_sorted(
        cluster_embeddings(embeddings, **options).drop("sampled_recall")
    )


def test_nearest_cells_are_ordered_by_distance():
    vectors = unit(np.random.default_rng(0).standard_normal((200, 7)))
    index = MultiIndex.fit(vectors, side=6)
    centroids = np.array(
        [
            np.concatenate([first, second])
            for first in index.first
            for second in index.second
        ]
    )
    expected = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    assert index.nearest_cells(vectors, 36).tolist() == expected.tolist()


def test_pairs_near_threshold_meet_target_recall_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = unit(rng.standard_normal((3000, 64)))
    neighbours = vectors_at_similarity(
        originals[:1500], 0.902, rng
    ), vectors_at_similarity(originals[1500:], 0.898, rng)
    vectors = np.vstack([originals, *neighbours]).astype(np.float32)
    result = collect_sorted(cluster_embeddings(make_embeddings_df(spark, vectors)))
    actual_links, expected_links = (
        np.array([row[1] for row in rows])
        for rows in (result, brute_force_groups(vectors))
    )
    assert (actual_links <= expected_links).all()
    assert actual_links[:1500].tolist() == actual_links[3000:4500].tolist()
    assert (
        actual_links.sum() >= 0.95 * expected_links.sum()
        and actual_links[::50].sum() >= 0.9 * expected_links[::50].sum()
    )
    assert result[0][-1] >= 0.97


def test_recall_estimated_from_small_sample_matches_actual_recall(spark):
    rng = np.random.default_rng(3)
    originals = unit(rng.standard_normal((10_000, 64)))
    vectors = np.vstack(
        [originals, vectors_at_similarity(originals, 0.901, rng)]
    ).astype(np.float32)
    groups = cluster_embeddings(make_embeddings_df(spark, vectors), sample_rows=800)
    actual_recall, sampled_recall = groups.selectExpr(
        "avg(n_links)", "max(sampled_recall)"
    ).first()
    assert actual_recall == pytest.approx(sampled_recall, abs=0.03)


@pytest.mark.parametrize("block_rows", [40, 1 << 14])
def test_dense_clusters_duplicates_and_chains_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    originals = unit(rng.standard_normal((500, 32)))
    dense_cluster = vectors_at_similarity(
        np.repeat(originals[:1], 500, axis=0), rng.uniform(0.96, 1, (500, 1)), rng
    )
    chain = [originals[1:2]]
    for _ in range(30):
        chain.append(vectors_at_similarity(chain[-1], 0.93, rng))
    duplicates = (
        np.repeat(originals[2:4], 200, axis=0),
        dense_cluster[:9],
        4 * originals[2:9],
    )
    vectors = np.vstack([originals, dense_cluster, *chain, *duplicates]).astype(
        np.float32
    )
    assert collect_groups(
        make_embeddings_df(spark, vectors), target_recall=1.0, block_rows=block_rows
    ) == brute_force_groups(vectors)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, math.inf],
        None,
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [3.0, 4.0]),
        (11, [3e200, 4e200]),
        (12, [3e-200, 4e-200]),
        (None, [3.0, 4.0]),
        (13, [3.0, 4.0, 0.0]),
        (14, [3.0, 4.0, 0.1]),
        (15, [-3.0, -4.0]),
        (15, [-3.0, -4.0]),
        (16, [7.0]),
    ]
    assert collect_groups(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    ) == [
        (None, 3, 10, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (10, 3, 10, True),
        (11, 3, 10, False),
        (12, 3, 10, False),
        (13, 1, 13, True),
        (14, 1, 13, False),
        (15, 1, 15, True),
        (15, 1, 15, True),
        (16, 0, 16, True),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, None)], [(1, 0, 1, True)]),
        (
            [(1, [2.0]), (2, [5.0]), (3, [-1.0])],
            [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
        ),
        (
            [(1, [1.0, 0.0, 0.0, 0.0]), (2, [9.0, 3.0, 3.0, 1.0])],
            [(1, 1, 1, True), (2, 1, 1, False)],
        ),
    ],
    ids=["empty", "nothing usable", "one dimension", "exactly the threshold"],
)
def test_handles_minimal_inputs(spark, rows, expected):
    assert collect_groups(spark.createDataFrame(rows, SCHEMA)) == expected


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    vectors = [
        row[1] for row in collect_sorted(read_table(spark, data_dir, "embeddings"))
    ]
    assert collect_sorted(
        embedding_duplicates(spark, data_dir).drop("sampled_recall")
    ) == brute_force_groups(vectors)
