import collections
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedloom.llm import token_ids
from feedloom.llm.packing import assemble_sequences, pack_documents
from feedloom.llm.queries import PACKING_TOKENIZER_FILE, packed_pieces
from feedloom.llm.round_robin import WeightedRoundRobin
from feedloom.llm.vocabularies import read_vocabulary, vocabulary_path
from tests.llm.corpus import (
    make_docs_df,
    make_document,
    edge_case_documents,
    generate_text,
    records,
    sample_documents,
)
from tests.support import collect_sorted

EOS_ID = 1


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(PACKING_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_ID], "<u4"
    )


def reference_deficit_round_robin(queue_sizes, window_size):
    """Yield the tokens sent per queue in each round of a sequential deficit round-robin."""
    deficits = [0] * len(queue_sizes)
    remaining = sum(queue_sizes)
    while remaining:
        capacity, sent = min(window_size, remaining), []
        remaining -= capacity
        for queue, size in enumerate(queue_sizes):
            n_tokens, deficits[queue] = divmod(
                deficits[queue] + capacity * size, sum(queue_sizes[queue:])
            )
            capacity -= n_tokens
            sent.append(n_tokens)
        yield sent


def assert_sequences_are_full(pieces, sequence_tokens):
    lengths = collections.Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    assert [lengths[sequence_id] for sequence_id in range(len(lengths) - 1)] == [
        sequence_tokens
    ] * (len(lengths) - 1)
    assert 0 < lengths[len(lengths) - 1] <= sequence_tokens


def test_schedule_matches_reference_deficit_round_robin():
    sizes = [3, 1000, 77, 4321, 500]
    schedule = WeightedRoundRobin.plan(sizes, sizes, 64)
    rounds = np.array(list(reference_deficit_round_robin(sizes, 64)))
    for queue, size in enumerate(sizes):
        sent, sent_by_earlier_queues = schedule.sent_before(
            queue, np.arange(len(rounds) + 1)
        )
        assert np.diff(sent).tolist() == rounds[:, queue].tolist()
        assert (
            np.diff(sent_by_earlier_queues).tolist()
            == rounds[:, :queue].sum(axis=1).tolist()
        )
        windows = np.repeat(range(len(rounds)), rounds[:, queue])
        assert schedule.window_of(queue, np.arange(size)).tolist() == windows.tolist()


def test_schedule_is_exact_for_tens_of_trillions_of_tokens():
    sizes = [3 * 10**13 + 1, 10**6 + 3, 7 * 10**12 + 11, 10**9]
    schedule = WeightedRoundRobin.plan(sizes, [0.2, 0.1, 0.7, 0], 2048)
    for queue, size in enumerate(sizes):
        positions = np.array(
            [0, size - 1, *np.random.default_rng(queue).integers(size, size=1000)]
        )
        windows = schedule.window_of(queue, positions)
        assert (schedule.sent_before(queue, windows)[0] <= positions).all()
        assert (positions < schedule.sent_before(queue, windows + 1)[0]).all()
        assert (
            sum(schedule.sent_before(other, windows)[0] for other in range(4))
            == 2048 * windows
        ).all()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_wordwise_tokenizer_matches_reference(name, monkeypatch):
    monkeypatch.setattr(token_ids, "MEMORY_BYTES", 30_000)
    tokenizer_json = read_vocabulary(vocabulary_path(name)).decode()
    rng = random.Random(0)
    tokenizer = token_ids.WordwiseTokenizer(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0 \u0301\x00aΣİé1.,😀漢",
        "'s",
        "'",
        "The",
        "<|endoftext|>",
        "ᄀ",
        "ᅡ",
    ]
    for extra in ([], ["~"], [], []):
        texts = [
            "",
            " ",
            *(
                "".join(rng.choices(fragments + extra, k=rng.randint(1, 30)))
                for _ in range(200)
            ),
        ]
        ids, offsets = tokenizer.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(
    "letters",
    ["abTßéñΣж漢", "abİ\u0958\U0001e4d0ᄀ"],
    ids=["one piece a word", "several pieces"],
)
def test_wordwise_tokenizer_matches_reference_with_trailing_punctuation(
    path, ids_of, letters
):
    tokenizer = token_ids.WordwiseTokenizer(read_vocabulary(path).decode())
    rng = random.Random(0)
    suffixes = [
        "",
        "",
        "",
        ".",
        ",",
        "?!",
        "...",
        ".)",
        ").",
        "'s.",
        ".\u0301",
        "\u0301.",
    ]
    words = [
        "".join(rng.choices(letters, k=rng.randint(1, 7))) + rng.choice(suffixes)
        for _ in range(5000)
    ]
    for n_texts in (100, 0, 100):
        texts = [" ".join(rng.choices(words, k=40)) for _ in range(n_texts)]
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
        assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == [
            ids_of(text)[:-1].tolist() for text in texts
        ]


def test_sequences_follow_mixture_weights_until_source_is_exhausted(spark, path):
    rows = [
        make_document(
            n, generate_text(n, 40 + n % 50), source=["books", "code", "web"][n % 3]
        )
        for n in range(150)
    ]
    mixture = {"books": 0.5, "code": 0.2}
    pieces = records(
        pack_documents(
            make_docs_df(spark, rows),
            path,
            EOS_ID,
            mixture=mixture,
            sequence_tokens=256,
        )
    )
    assert_sequences_are_full(pieces, 256)
    token_counts = collections.defaultdict(collections.Counter)
    for piece in pieces:
        token_counts[piece["source"]][piece["sequence_id"]] += piece["length"]
    books_end = max(token_counts["books"])
    web_end = max(token_counts["web"])
    assert 50 < books_end < web_end < max(token_counts["code"])
    for sequence_id in [*range(books_end), *range(books_end + 1, web_end)]:
        expected = [128, 51.2, 76.8] if sequence_id < books_end else [0, 102.4, 153.6]
        assert [
            token_counts[source][sequence_id] for source in ("books", "code", "web")
        ] == pytest.approx(expected, abs=2)


@pytest.mark.parametrize(
    "n_hot", [0, 1000], ids=["similar sources", "a hot source and a tail"]
)
def test_many_small_sources_are_interleaved_evenly(spark, path, ids_of, n_hot):
    text = generate_text(0, 10)
    small_sources = [None, *(f"site{n}" for n in range(199))]
    rows = [
        make_document(n, text, source=source)
        for n, source in enumerate(small_sources * 9 + ["hot"] * n_hot)
    ]
    rows += rows[: len(small_sources)]
    packed = [
        pack_documents(make_docs_df(spark, rows, n), path, EOS_ID, sequence_tokens=256)
        for n in (1, 4)
    ]
    assert collect_sorted(packed[0]) == collect_sorted(packed[1])
    pieces = records(packed[0])
    tokens_by_source = dict.fromkeys(small_sources, 0)
    doc_tokens = len(ids_of(text))
    assert_sequences_are_full(pieces, 256)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        if piece["source"] in tokens_by_source:
            tokens_by_source[piece["source"]] += piece["length"]
            assert (
                max(tokens_by_source.values()) - min(tokens_by_source.values())
                <= doc_tokens
            )
    assert set(tokens_by_source.values()) == {10 * doc_tokens}


def test_edge_cases_are_packed_losslessly_regardless_of_partitioning(
    spark, path, ids_of
):
    rows = [*edge_case_documents(), make_document(20, "a rare source", source="rare")]
    packed = [
        pack_documents(make_docs_df(spark, rows, n), path, EOS_ID, least_share=1e-6)
        for n in (1, 4)
    ]
    assert collect_sorted(packed[0]) == collect_sorted(packed[1])
    pieces = records(packed[0])
    assert_sequences_are_full(pieces, 2048)
    piece_tokens = (
        (piece, enumerate(np.frombuffer(piece["ids"], "<u4"), piece["start"]))
        for piece in pieces
    )
    expected = collections.Counter(
        (row[0], *token) for row in rows for token in enumerate(ids_of(row[1]))
    )
    assert (
        collections.Counter(
            (piece["doc_id"], *token)
            for piece, tokens in piece_tokens
            for token in tokens
        )
        == expected
    )


def test_assembled_sequences_preserve_token_order_and_are_padded(spark, path, ids_of):
    text = generate_text(0, 30)
    pieces = pack_documents(
        make_docs_df(spark, [make_document(0, text)]), path, EOS_ID, sequence_tokens=16
    )
    sequences = records(
        assemble_sequences(pieces, pad_id=7, sequence_tokens=16).orderBy("sequence_id")
    )
    ids = np.frombuffer(
        b"".join(sequence["ids"] for sequence in sequences), "<u4"
    ).tolist()
    assert ids == [*ids_of(text), *[7] * (-len(ids_of(text)) % 16)]
    assert sum(sequence["n_tokens"] for sequence in sequences) == len(ids_of(text))


def test_query_packs_each_sample_token_exactly_once(spark, data_dir, ids_of):
    ids_by_doc = {
        doc_id: ids_of(text) for doc_id, text, *_ in sample_documents(data_dir)
    }
    pieces = records(packed_pieces(spark, data_dir))
    packed_counts = collections.Counter()
    assert_sequences_are_full(pieces, 2048)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            ids[piece["start"] :][: piece["length"]]
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
