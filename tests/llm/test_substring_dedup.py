import collections
import hashlib
import itertools
import os
import random

import numpy as np
import pytest

from feedloom.llm.anchors import Segmenter
from feedloom.llm.queries import repeated_substrings
from feedloom.llm.substring_dedup import remove_repeated_substrings
from feedloom.llm.suffix_sort import (
    HashCollisionError,
    SuffixArray,
    hash_base,
    longest_repeats,
)
from tests.llm.corpus import (
    make_docs_df,
    make_documents,
    edge_case_documents,
    generate_text,
    sample_documents,
)
from tests.support import sort_rows, collect_sorted


def brute_force_substring_dedup(rows, length):
    texts = [(text or "").encode() for _, text, *_ in rows]
    counts = collections.Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, *_), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removed[i : i + length] = True
        n_spans = int((np.diff(removed.astype(int), prepend=0) == 1).sum())
        yield doc_id, np.frombuffer(text, np.uint8)[~removed].tobytes(), n_spans


def assert_matches_brute_force(spark, rows, length, **limits):
    result = remove_repeated_substrings(make_docs_df(spark, rows), length, **limits)
    actual = collect_sorted(
        result.selectExpr("doc_id", "kept_bytes", "size(removed_spans)")
    )
    assert actual == sort_rows(brute_force_substring_dedup(rows, length))


def test_suffixes_are_sorted_within_groups():
    symbols = np.random.default_rng(0).integers(1, 3, (300, 9), np.uint16)
    sizes = np.array([1, 2, 3, 94, 200])
    suffixes = SuffixArray(symbols, sizes, hash_base(0))
    for start, end in itertools.pairwise([0, *sizes.cumsum()]):
        expected = sorted(symbols[start:end].tolist())
        assert symbols[suffixes.order[start:end]].tolist() == expected
        lcp_lengths = [
            len(os.path.commonprefix(pair)) for pair in itertools.pairwise(expected)
        ]
        assert suffixes.shared[start:end].tolist() == [0, *lcp_lengths]


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1, permutations of the same bytes have the same hash.
    after = np.array([[1, 2, 3, 4], [1, 3, 2, 4], [1, 3, 2, 4]], np.uint16)
    before = np.zeros((3, 1), np.uint16)
    with pytest.raises(HashCollisionError):
        longest_repeats(after, before, np.array([3]), 4, bases=[1])
    assert longest_repeats(after, before, np.array([3]), 4, bases=[1, hash_base(0)])[
        1
    ].tolist() == [0, 4, 4]


def test_periodic_text_yields_few_segments():
    for text in (b"a" * 200_000, b"spam " * 40_000):
        batches = Segmenter(200, 66, seed=0).segments(
            np.frombuffer(text, np.uint8), np.array([0, len(text)])
        )
        assert sum(len(segments["start"]) for segments in batches) < 20


def test_repeats_require_min_length_and_do_not_cross_document_boundaries(spark):
    letters = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=599))
    too_short = letters[:199]
    exact = letters[199:399]
    split_text = letters[399:]
    texts = [
        f"1{too_short}2",
        f"3{too_short}4",
        f"5{exact}6",
        exact,
        split_text[:100],
        split_text[100:],
        split_text,
    ]
    texts += ["z" * 200, "y" * 201]
    docs = make_docs_df(spark, make_documents(texts), partitions=1)
    result = remove_repeated_substrings(docs).drop("removed_spans", "kept_bytes")
    assert collect_sorted(result) == make_documents(
        [*texts[:2], "56", "", *texts[4:8], ""]
    )


def test_splitting_multibyte_character_keeps_exact_bytes_and_valid_text(spark):
    result = remove_repeated_substrings(
        make_docs_df(spark, make_documents(["abcdé", "abcdè"])), 5
    )
    assert collect_sorted(result.select("doc_id", "text", "kept_bytes")) == [
        (0, "\ufffd", b"\xa9"),
        (1, "\ufffd", b"\xa8"),
    ]


@pytest.mark.parametrize("length", [1, 13, 24])
def test_random_texts_with_skewed_anchors_and_small_blocks_match_brute_force(
    spark, length
):
    rng = random.Random(length)
    rows = make_documents(
        "".join(rng.choices(["a", "b", "abab", "é"], k=rng.randint(0, 120)))
        for _ in range(80)
    )
    assert_matches_brute_force(spark, rows, length, group_rows=8, block_bytes=50)


def test_high_frequency_passages_match_brute_force(spark):
    rng = random.Random(0)
    long_passage = generate_text("long", 45)
    short_passage = generate_text("short", 25)[:150]
    suffixes = [generate_text(n, 12) for n in range(2500)]
    overlapping_texts = (
        f"{generate_text(-n, 6)} {rng.choice([long_passage, short_passage])} {rng.choice(suffixes)}"
        for n in range(1, 4501)
    )
    periodic_texts = [f"{generate_text(n, n)} " * (400 // n) for n in (1, 2, 7, 30)]
    assert_matches_brute_force(
        spark,
        make_documents([*overlapping_texts, *periodic_texts]),
        200,
        group_rows=300,
    )


def test_edge_cases_match_brute_force(spark):
    assert_matches_brute_force(spark, edge_case_documents(), 200)


def test_query_returns_digests_of_deduplicated_sample(spark, data_dir):
    rows = sample_documents(data_dir)
    sizes = {doc_id: len(text.encode()) for doc_id, text, *_ in rows}
    assert collect_sorted(repeated_substrings(spark, data_dir)) == sorted(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, n_spans in brute_force_substring_dedup(rows, 200)
    )
