"""Rule-based document quality filtering with cost-based rule ordering, using only built-in functions.

Each rule is profiled on a small sample to measure its runtime and selectivity. The rules are then combined
into one ``CASE`` expression that short-circuits at the first rule to reject a document. The sample affects
only the evaluation order, and therefore the cost: the same documents are kept in any order.
"""

from __future__ import annotations

import dataclasses
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.documents import restore_columns, to_working_table
from feedloom.llm.text_measures import MEASURES
from feedloom.scratch import materialize

SAMPLE_ROWS = 1000

# Timings below this many seconds are noise.
_MIN_SECONDS = 0.005


@dataclasses.dataclass(frozen=True)
class Rule:
    """A named rejection predicate over a document's ``text`` and :data:`MEASURES` columns, keyed by name."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda doc: doc["n_words"] < 20),
    Rule(
        "repeated_phrases",
        lambda doc: 100 * doc["n_repeat_words"] > 30 * doc["n_words"],
    ),
)

RULES = (
    *BASE_RULES,
    Rule("repeated_lines", lambda doc: 100 * doc["n_dup_lines"] > 70 * doc["n_lines"]),
    Rule("symbols", lambda doc: 100 * doc["n_symbols"] > 4 * doc["n_bytes"]),
    Rule("shouting", lambda doc: 100 * doc["n_capitals"] > 30 * doc["n_bytes"]),
    Rule(
        "word_length", lambda doc: F.try_divide(doc["word_chars"], doc["n_words"]) > 25
    ),
)


@dataclasses.dataclass(frozen=True)
class RuleProfile:
    """A rule's runtime on the sample and the ids of the sample rows it rejected."""

    rule: Rule
    seconds: float
    rejected: frozenset[int]


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the measures named in ``report``, ``rejected_by`` and ``kept`` to ``docs``, without a shuffle.

    ``rejected_by`` is the first rule to reject the document in this run's evaluation order. Reported
    measures are computed for every document, so rules reuse them at no extra cost.

    Each row is evaluated independently on its full text, so duplicate rows get the same result. Null and
    empty texts have no words and are too short. A predicate that evaluates to null does not reject the row.
    """
    ordered_rules = order_rules(
        try_rules(docs, rules, report=report, sample_rows=sample_rows)
    )
    measures = _build_measure_columns(report)
    rejected_by = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in ordered_rules:
        rejected_by = rejected_by.when(rule.rejects(measures), rule.name)
    df = _with_measures(to_working_table(docs), report).withColumn(
        "rejected_by", rejected_by
    )
    return restore_columns(
        df.withColumn("kept", F.col("rejected_by").isNull()),
        docs,
        *report,
        "rejected_by",
        "kept",
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, unchanged."""
    evaluated_df = judge_quality(to_working_table(docs), rules, sample_rows=sample_rows)
    return restore_columns(evaluated_df.filter("kept"), docs)


def try_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Profile each rule separately on a random sample of at most ``sample_rows`` documents."""
    texts_df = to_working_table(docs).select("content")
    sample_df = texts_df.sample(
        min(1.0, sample_rows / max(1, texts_df.count())), seed=0
    ).limit(sample_rows)
    indexed_df = materialize(
        _with_measures(sample_df, report).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )

    def profile_filter(condition: Column) -> tuple[float, frozenset[int]]:
        start_time = time.perf_counter()
        rejected = frozenset(
            row.number
            for row in indexed_df.filter(condition).select("number").collect()
        )
        return time.perf_counter() - start_time, rejected

    overhead = min(profile_filter(F.octet_length("content") < 0)[0] for _ in range(2))
    measures = _build_measure_columns(report)
    results = [(rule, *profile_filter(rule.rejects(measures))) for rule in rules]
    return [
        RuleProfile(rule, max(seconds - overhead, _MIN_SECONDS), rejected)
        for rule, seconds, rejected in results
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Order rules greedily by rejections per second, counting only rows that no earlier rule rejected."""
    remaining, rejected_ids, ordered_rules = list(profiles), set(), []
    while remaining:
        best = max(
            remaining,
            key=lambda p: (len(p.rejected - rejected_ids) / p.seconds, -p.seconds),
        )
        remaining.remove(best)
        rejected_ids |= best.rejected
        ordered_rules.append(best.rule)
    return ordered_rules


def _build_measure_columns(precomputed: Sequence[str] = ()) -> dict[str, Column]:
    text = F.col("content")
    exprs = {
        name: measure(text).cast("bigint")
        for name, measure in MEASURES.items()
        if name not in precomputed
    }
    return {"text": text, **exprs, **{name: F.col(name) for name in precomputed}}


def _with_measures(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: MEASURES[name](F.col("content")).cast("bigint") for name in names}
    )
