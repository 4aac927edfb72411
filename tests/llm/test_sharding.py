import collections
import dataclasses
import zlib

import pyarrow.parquet as pq
import pytest

from feedloom.llm.queries import document_shards
from feedloom.llm.sharding import (
    Slot,
    assign_shards,
    build_uniform_layout,
    write_shards,
)
from tests.llm.corpus import (
    make_docs_df,
    edge_case_documents,
    records,
    sample_documents,
)
from tests.support import collect_sorted

N_ROWS = 40_000


@pytest.fixture(scope="module")
def many(spark):
    return spark.range(N_ROWS).selectExpr("id AS doc_id", "'the same text' AS text")


def count_shard_moves(docs, layout, next_layout):
    move_counts = (
        assign_shards(docs, layout, next_layout=next_layout)
        .groupBy("shard", "next_shard")
        .count()
    )
    return {
        (shard, next_shard): count
        for shard, next_shard, count in collect_sorted(move_counts)
    }


def assert_contiguous_positions(assignments):
    positions_by_shard = collections.defaultdict(list)
    for shard, position in assignments:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize("n_shards", [1, 7, 12, 16])
def test_adding_shard_rebalances_evenly_and_moves_rows_only_to_new_shard(
    many, n_shards
):
    move_counts = count_shard_moves(
        many, build_uniform_layout(n_shards), build_uniform_layout(n_shards + 1)
    )
    assert {after for before, after in move_counts if before != after} == {n_shards}
    for shard in range(n_shards + 1):
        size = sum(count for (_, after), count in move_counts.items() if after == shard)
        assert size == pytest.approx(N_ROWS / (n_shards + 1), rel=0.08)


def test_shard_sizes_are_proportional_to_weights(many):
    layout = [
        Slot("north", "a", "1", 0, 1.0),
        Slot("south", "a", "1", 3, 4.0),
        Slot("north", "a", "2", 1, 3.0),
        Slot("north", "b", "1", 2, 2.0),
        Slot("north", "b", "2", None, 5.0),
    ]
    sizes = collect_sorted(
        assign_shards(many, layout).groupBy("shard", "region", "rack").count()
    )
    assert [row[:3] for row in sizes] == [
        (0, "north", "a"),
        (1, "north", "a"),
        (2, "north", "b"),
        (3, "south", "a"),
    ]
    assert [row[3] / N_ROWS for row in sizes] == pytest.approx(
        [0.1, 0.3, 0.2, 0.4], abs=0.01
    )


def test_rebalancing_is_limited_to_reweighted_subtrees(many):
    def get_moves(weights):
        next_layout = [
            dataclasses.replace(slot, weight=weights.get(slot.shard, 1.0))
            for slot in build_uniform_layout(16)
        ]
        return {
            (before, after)
            for before, after in count_shard_moves(
                many, build_uniform_layout(16), next_layout
            )
            if before != after
        }

    intra_rack_moves = get_moves({4: 1.5, 5: 0.5})
    assert intra_rack_moves == {(5, 4), (6, 4), (7, 4), (5, 6), (5, 7)}
    cross_rack_moves = get_moves({0: 1.5, 4: 0.5})
    assert {shard for move in cross_rack_moves for shard in move} == set(range(8))


def test_edge_cases_get_contiguous_positions_regardless_of_partitioning(spark):
    results = [
        collect_sorted(
            assign_shards(
                make_docs_df(spark, edge_case_documents(), n), build_uniform_layout(3)
            )
        )
        for n in (1, 5)
    ]
    assert results[0] == results[1]
    assert len(results[0]) == len(edge_case_documents())
    assert_contiguous_positions(row[-2:] for row in results[0])
    assert len({(row[0], row[-2]) for row in results[0]}) == len(
        {row[0] for row in results[0]}
    )


def test_output_files_contain_contiguous_positions(many, tmp_path):
    write_shards(many, build_uniform_layout(5), str(tmp_path / "shards"))
    paths = tmp_path.glob("shards/*/*/shard=*/*.parquet")
    positions_per_file = [
        pq.ParquetFile(path).read()["position"].to_pylist() for path in paths
    ]
    assert sum(map(len, positions_per_file)) == N_ROWS
    assert all(
        positions == list(range(positions[0], positions[-1] + 1))
        for positions in positions_per_file
    )


@pytest.mark.parametrize(
    "layout",
    [
        [],
        [Slot("r", "a", "1", None)],
        [Slot("r", "a", "1", 0), Slot("r", "a", "2", 0)],
        [Slot("r", "a", "1", 0, 0.0)],
    ],
)
def test_rejects_invalid_layout(many, layout):
    with pytest.raises(ValueError):
        assign_shards(many, layout)


def test_query_returns_shard_metadata_for_every_sample_document(spark, data_dir):
    result = records(document_shards(spark, data_dir))
    texts = {doc_id: text.encode() for doc_id, text, *_ in sample_documents(data_dir)}
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {
        row["doc_id"]: (row["size"], row["text_crc32"]) for row in result
    } == expected
    assert {row["shard"] for row in result} == set(range(16))
    assert all(row["grown_shard"] in (row["shard"], 16) for row in result)
    assert_contiguous_positions((row["shard"], row["slot"]) for row in result)
