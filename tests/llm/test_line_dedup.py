import random

import pytest

from feedloom.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpus import make_docs_df, make_documents, edge_case_documents
from tests.support import sort_rows, collect_sorted


def brute_force_line_dedup(rows, width=3):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows if row[1]},
        key=lambda row: (row[0] is None, row[0] or 0),
    ):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines) - width + 1):
            window = tuple(lines[start : start + width])
            if window in seen and "".join(window).encode().strip():
                removed.update(range(start, start + width))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = deduped_text, len(lines), len(removed)
    return sort_rows(
        (doc_id, *results.get((doc_id, text), (text, 0, 0)))
        for doc_id, text, *_ in rows
    )


def run_line_dedup(spark, rows, width=3):
    result = remove_repeated_lines(make_docs_df(spark, rows), width)
    return collect_sorted(result.select("doc_id", "text", "n_lines", "n_removed_lines"))


def test_removes_repeated_windows_and_merges_overlapping_spans(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\nc\nd\ny\nb\nc\nd",
        "a\nb\nz\nc\nd",
        "a\nb\nc",
        "k\n\n\n\n\n\nl",
        "m\nm\nm\nm",
    ]
    result = remove_repeated_lines(make_docs_df(spark, make_documents(texts)))
    result = result.selectExpr("doc_id", "text", "n_chars", "string(removed_lines)")
    assert collect_sorted(result) == [
        (0, "a\nb\nc\nd", 7, "[]"),
        (1, "x\ny", 3, "[{1, 5}, {6, 9}]"),
        (2, "a\nb\nz\nc\nd", 9, "[]"),
        (3, "", 0, "[{0, 3}]"),
        (4, "k\n\n\n\n\n\nl", 8, "[]"),
        (5, "m", 1, "[{1, 4}]"),
    ]


@pytest.mark.parametrize("width", [1, 3, 4])
def test_random_lines_match_brute_force(spark, width):
    rng = random.Random(width)
    lines = ["", " ", "a", "a\r", "b", "ab", "ñ", "c d"]
    rows = make_documents(
        "\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in range(200)
    )
    assert run_line_dedup(spark, rows, width) == brute_force_line_dedup(rows, width)


def test_high_frequency_window_is_kept_only_in_first_document(spark):
    rows = make_documents(
        f"own {n}\n" + ("home\nabout\ncontact" if n % 3 == 0 else f"{n}\n{n}.")
        for n in range(9000)
    )
    assert run_line_dedup(spark, rows) == brute_force_line_dedup(rows)


def test_edge_cases_match_brute_force(spark):
    assert run_line_dedup(spark, edge_case_documents()) == brute_force_line_dedup(
        edge_case_documents()
    )


def test_drops_only_documents_with_all_lines_removed(spark):
    docs = make_docs_df(
        spark, make_documents(["a\nb\nc", "a\nb\nc", "a\nb\nc\nd", "", None])
    )
    assert collect_sorted(drop_repeated_lines(docs).select("doc_id", "text")) == [
        (0, "a\nb\nc"),
        (2, "d"),
        (3, ""),
        (4, None),
    ]
