import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from feedloom.llm.queries import PIECE_MODEL_FILE, piece_round_trip
from feedloom.llm.sentence_pieces import PieceModel, decode_documents, encode_documents
from feedloom.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    make_docs_df,
    edge_case_documents,
    generate_text,
    sample_documents,
)
from tests.support import sort_rows, collect_sorted


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.load(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def assert_same_as_library(model, library, texts):
    encoded = model.encode(pa.array(["skipped", *texts])[1:], add_end=True)
    expected = [library.encode(text, add_eos=True) for text in texts]
    assert encoded.to_pylist() == expected
    assert model.decode(encoded).to_pylist() == [
        library.decode(ids) for ids in expected
    ]


@settings(deadline=None, max_examples=200, database=None)
@given(texts=st.lists(st.text() | st.text(" ▁\n\rathe.;)-=é漢😀"), max_size=6))
def test_encoding_arbitrary_text_matches_sentencepiece(model, library, texts):
    assert_same_as_library(model, library, texts)


def test_encoding_random_piece_sequences_matches_sentencepiece(model, library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(id_).replace("▁", " ")
        for id_ in range(library.get_piece_size())
    ]
    assert_same_as_library(
        model,
        library,
        [*pieces, *("".join(rng.choices(pieces, k=20)) for _ in range(3000))],
    )


def test_merge_ties_resolve_to_leftmost_pair_for_any_word_length(model, library):
    runs = [
        unit * n
        for unit in (" ", "a", "-", "ab", "\r")
        for n in (*range(1, 40), 255, 256, 257, 3001)
    ]
    assert_same_as_library(
        model,
        library,
        [
            *runs,
            *(f"x{run}the" for run in runs),
            "".join(generate_text(0, 5000).split()),
        ],
    )


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(0)
    space_id = library.piece_to_id("▁")
    word_id = library.piece_to_id("▁the")
    candidate_ids = [
        0,
        1,
        2,
        space_id,
        word_id,
        5000,
        *(3 + byte for byte in b" a\xc3\xa9\xe2\x96\x81\xed\xa0\xff"),
    ]
    for _ in range(500):
        batch = [rng.choices(candidate_ids, k=rng.randint(0, 5)) for _ in range(2)]
        decoded = model.decode(pa.array(batch, pa.list_(pa.int32())))
        assert decoded.to_pylist() == [library.decode(ids) or "" for ids in batch]


def test_edge_cases_round_trip(spark, path, library):
    rows = edge_case_documents()
    encoded = encode_documents(make_docs_df(spark, rows), path)
    assert collect_sorted(encoded) == sort_rows(
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text, *_ in rows
    )
    expected = sort_rows(
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text, *_ in rows
    )
    assert collect_sorted(decode_documents(encoded, path)) == expected


def test_decoding_handles_null_and_unknown_ids(spark, path, library):
    word_id = library.piece_to_id("▁the")
    rows = [(1, None), (2, [word_id, None, word_id]), (3, [word_id, -1, 99_999])]
    encoded = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    assert collect_sorted(decode_documents(encoded, path)) == [
        (1, ""),
        (2, "the the"),
        (3, library.decode([word_id, 0, 0])),
    ]


def test_query_digests_match_sentencepiece(spark, data_dir, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        doc_id: library.encode(text, add_eos=True)
        for doc_id, text, *_ in sample_documents(data_dir)
    }
    assert collect_sorted(piece_round_trip(spark, data_dir)) == sorted(
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))
        for doc_id, ids in encoded.items()
    )
