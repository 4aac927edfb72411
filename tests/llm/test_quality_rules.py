import collections
import random
import re

from pyspark.sql import functions as F

from feedloom.llm.quality_rules import (
    RULES,
    Rule,
    RuleProfile,
    drop_low_quality,
    judge_quality,
    order_rules,
    try_rules,
)
from feedloom.llm.queries import quality_verdicts
from feedloom.sources.tables import read_table
from tests.llm.corpus import (
    make_docs_df,
    make_documents,
    edge_case_documents,
    generate_text,
    sample_documents,
)
from tests.support import sort_rows, collect_sorted

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_metrics(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = collections.Counter(ngrams)
    repeated_positions = {
        i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(start, start + 8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark, data_dir):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "a\n", "#\t", "\n"], k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    rows = [
        *edge_case_documents(),
        *make_documents([*random_texts, "a " * 8, "a " * 9]),
        *sample_documents(data_dir),
    ]
    metrics = judge_quality(make_docs_df(spark, rows), report=METRIC_COLUMNS).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert collect_sorted(metrics) == sort_rows(
        (doc_id, *brute_force_metrics(text)) for doc_id, text, *_ in rows
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    # All of these texts are synthetic test data.
    texts_by_rule = {
        None: generate_text(1, 20),
        "too_short": generate_text(1, 19),
        "repeated_phrases": " ".join(
            [generate_text(2, 30), generate_text(3, 10), generate_text(3, 10)]
        ),
        "repeated_lines": generate_text(4, 100, words_per_line=100) + "\nmenu" * 7,
        "symbols": generate_text(5, 50).replace(" ", " | "),
        "shouting": generate_text(6, 50).upper(),
        "word_length": generate_text(7, 300).replace(" ", ""),
    }
    result = judge_quality(
        make_docs_df(spark, make_documents(texts_by_rule.values()))
    ).select("doc_id", "rejected_by", "kept")
    assert collect_sorted(result) == [
        (doc_id, rule, rule is None) for doc_id, rule in enumerate(texts_by_rule)
    ]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    def make_profile(name, seconds, rejected):
        return RuleProfile(Rule(name, None), seconds, frozenset(rejected))

    profiles = [
        make_profile("slow", 10, range(50)),
        make_profile("idle and slow", 3, []),
        make_profile("redundant", 1, range(9)),
        make_profile("best", 1, range(10)),
        make_profile("narrow", 1, range(60, 65)),
    ]
    assert [rule.name for rule in order_rules(profiles)] == [
        "best",
        "narrow",
        "slow",
        "redundant",
        "idle and slow",
    ]


def test_profiling_measures_cost_and_selectivity_on_bounded_sample(spark):
    docs = make_docs_df(
        spark,
        make_documents(generate_text(n, 5 if n % 2 else 4000) for n in range(200)),
    )
    size_rule = Rule("tiny", lambda doc: doc["n_bytes"] < 100)
    repetition_profile, size_profile = try_rules(
        docs, [RULES[1], size_rule], sample_rows=100
    )
    assert repetition_profile.seconds > size_profile.seconds
    assert not repetition_profile.rejected and 25 < len(size_profile.rejected) < 75


def test_rule_evaluation_short_circuits_on_first_rejection(spark, monkeypatch):
    raising_rule = Rule(
        "fussy",
        lambda doc: F.when(doc["n_bytes"] < 5, F.raise_error("reached")).otherwise(
            False
        ),
    )
    profiles = [
        RuleProfile(raising_rule, 1, frozenset()),
        RuleProfile(RULES[0], 1, frozenset([0])),
    ]
    monkeypatch.setattr(
        "feedloom.llm.quality_rules.try_rules", lambda *_, **__: profiles
    )
    result = judge_quality(
        make_docs_df(spark, make_documents(["tiny", generate_text(0, 50)])),
        [raising_rule, RULES[0]],
    )
    assert collect_sorted(result.select("doc_id", "rejected_by")) == [
        (0, "too_short"),
        (1, None),
    ]


def test_edge_case_filtering_is_independent_of_sample_size(spark):
    expected = sort_rows(
        row for row in edge_case_documents() if brute_force_metrics(row[1])[0] >= 20
    )
    for sample_rows in (0, 100):
        assert (
            collect_sorted(
                drop_low_quality(
                    make_docs_df(spark, edge_case_documents()), sample_rows=sample_rows
                )
            )
            == expected
        )


def test_verdicts_agree_with_sample_labels(spark, data_dir):
    result = quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        collect_sorted(result.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.95
    assert result.filter("base_failed AND kept").isEmpty()
