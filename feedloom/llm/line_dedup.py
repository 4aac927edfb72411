"""Removing runs of lines that occur earlier in the corpus, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.documents import (
    KEY,
    attach_results,
    restore_columns,
    update_text,
    to_working_table,
)
from feedloom.llm.expressions import (
    DIGEST_COLUMNS,
    WORD,
    compute_digest,
    let,
    positions,
    window,
    window_starts,
)
from feedloom.llm.spans import between, total_span_length, merge_spans, spans_or_empty
from feedloom.operators.joins import lookup_join
from feedloom.scratch import materialize_as_table

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove from ``docs`` every line that lies in a later occurrence of a window of consecutive lines.

    Lines end at ``\\n`` and are compared exactly. Windows overlap, and occurrences are ordered by ``doc_id``
    and then by line, so a window may repeat within its own document. All are judged on the input, not on
    what is left. ``text`` and ``n_chars`` are brought up to date, and three columns are added: ``n_lines``
    of the input, ``n_removed_lines``, and ``removed_lines``, their merged ranges counted from 0.

    No row is dropped; a document that loses all its lines has the empty text. A null or empty text has no
    lines. Texts shorter than a window, and windows without any word, are left alone. Rows that are equal in
    id and text are one occurrence and get the same result.

    Only digests of windows are shuffled to find repeats, and a window that many documents share is spread
    over many tasks. Texts cross at most one shuffle.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    rows = to_working_table(docs)
    lines = F.split("content", "\n")
    windows = materialize_as_table(
        rows.select(
            *KEY, F.inline(let(lines, lambda of: _build_line_windows(of, window_lines)))
        )
    )

    place = F.struct(*KEY, "begin")
    extremes = windows.groupBy(*DIGEST_COLUMNS).agg(
        F.min(place).alias("first"), F.count("*").alias("occurrences")
    )
    repeated = extremes.filter(F.col("occurrences") > 1).drop("occurrences")
    later = lookup_join(windows, repeated, DIGEST_COLUMNS, "inner").filter(
        place != F.col("first")
    )
    removals = merge_spans(
        later.select(*KEY, "begin", (F.col("begin") + window_lines).alias("end")), KEY
    )

    spans = F.col("spans")
    rows = update_text(
        attach_results(rows, removals, KEY),
        spans.isNotNull(),
        let(lines, lambda of: _remove_line_spans(of, spans)),
    )
    report = {
        "n_lines": F.when(F.col("content") == "", 0)
        .otherwise(F.size(lines))
        .cast("bigint"),
        "n_removed_lines": total_span_length(spans_or_empty(spans)),
        "removed_lines": spans_or_empty(spans),
    }
    return restore_columns(rows.withColumns(report), docs, *report)


def drop_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but add no column, and drop the documents that lose all their lines."""
    cleaned = remove_repeated_lines(to_working_table(docs), window_lines)
    return restore_columns(
        cleaned.filter("n_removed_lines = 0 OR n_removed_lines < n_lines"), docs
    )


def _build_line_windows(lines: Column, width: int) -> Column:
    def entry(text: Column, begin: Column) -> Column:
        return F.when(
            text.rlike(WORD), F.struct(begin.alias("begin"), *compute_digest(text))
        )

    texts = F.transform(
        window_starts(lines, width),
        lambda start: F.concat_ws("\n", *window(lines, start, width)),
    )
    return F.array_compact(F.transform(texts, entry))


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    kept = F.flatten(between(spans, F.size(lines), positions))
    return F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")
