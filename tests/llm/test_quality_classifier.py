import numpy as np
import pytest

from feedloom.llm import logistic
from feedloom.llm.quality_classifier import (
    classify_quality,
    co_train,
    extract_features,
    score,
)
from feedloom.sources.tables import read_table
from tests.llm.corpus import make_docs_df, edge_case_documents
from tests.support import collect_sorted

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return extract_features(read_table(spark, data_dir, "documents"))


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    return read_table(spark, data_dir, "labels")


def score_holdout(features, model, labels):
    scored = score(features, model).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    return np.array(
        collect_sorted(scored.select("quality", "content_score", "page_score", "score"))
    ).T


def test_per_view_and_combined_scores_predict_holdout_labels(features, labels):
    model = co_train(
        features, labels.filter("doc_id % 2 = 0"), pseudo_labels_per_round=100
    )
    y_true, content_scores, page_scores, combined_scores = score_holdout(
        features, model, labels
    )
    assert np.mean((combined_scores >= 0.5) == y_true) > 0.97
    assert abs(combined_scores.mean() - y_true.mean()) < 0.03
    for scores in (content_scores, page_scores):
        assert np.mean((scores - y_true) ** 2) < 0.8 * y_true.var()
    assert all(200 < count <= 3 * 101 for count in model.n_pseudo_labels.values())


def test_co_training_improves_weaker_view_with_few_labels(features, labels):
    def compute_page_mse(rounds):
        train_labels = labels.filter("doc_id % 2 = 0")
        model = co_train(
            features,
            train_labels,
            max_labelled=100,
            rounds=rounds,
            pseudo_labels_per_round=200,
        )
        y_true, _, page_scores, _ = score_holdout(features, model, labels)
        return np.mean((page_scores - y_true) ** 2)

    assert compute_page_mse(rounds=3) < compute_page_mse(rounds=0)


def test_leave_one_out_scores_approximate_exact_refits():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((80, 5))
    targets = (features[:, 0] + rng.standard_normal(80) > 0).astype(float)
    loo_models = (
        logistic.fit(np.delete(features, i, 0), np.delete(targets, i), 1.0)[0]
        for i in range(80)
    )
    exact_loo = [loo_model(row) for loo_model, row in zip(loo_models, features)]
    model, approx_loo = logistic.fit(features, targets, 1.0)
    assert (
        np.abs(approx_loo - exact_loo).sum()
        < 0.05 * np.abs(model(features) - exact_loo).sum()
    )


def test_edge_case_scores_are_independent_of_partitioning(spark, frame):
    invalid_labels = [(None, 0), (4, None), (8, 0), (8, 1), (99, 1)]
    labels = frame(
        LABEL_SCHEMA, [(1, 0), (7, 0), (6, 1), (9, 1), (9, 1), (11, 1), *invalid_labels]
    )
    first, second = (
        collect_sorted(
            classify_quality(make_docs_df(spark, edge_case_documents(), n), labels)
        )
        for n in (1, 4)
    )
    assert len(first) == len(edge_case_documents())
    assert all(0 < value < 1 for row in first for value in row[1:4])
    assert np.array(first, float) == pytest.approx(np.array(second, float), nan_ok=True)
    assert len({round(row[3], 9) for row in first if row[0] == 9}) == 1


@pytest.mark.parametrize(
    ("given", "side"),
    [([], 0), ([(8, 0), (8, 1), (4, None)], 0), ([(6, 1), (9, 1)], 1), ([(6, 0)], -1)],
)
def test_scores_fall_back_to_prior_with_fewer_than_two_classes(
    spark, frame, given, side
):
    scores = collect_sorted(
        classify_quality(
            make_docs_df(spark, edge_case_documents()), frame(LABEL_SCHEMA, given)
        ).select("score")
    )
    assert {np.sign(value - 0.5) for (value,) in scores} == {side}
