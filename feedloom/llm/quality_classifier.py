"""Score document quality by co-training two classifiers.

One classifier uses text content features and the other uses page metadata. In each round, both score every
unlabelled document, and each one's most confident predictions become pseudo-labels for the other. Finally, both
are calibrated on the ground-truth labels, and a small stacking model combines their calibrated scores.
"""

from __future__ import annotations

import dataclasses
import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm import logistic
from feedloom.llm.arrays import Batches, binary_array, flatten_binary, slice_batches
from feedloom.llm.documents import (
    KEY,
    key_to_doc_id,
    alias_extra_columns,
    to_working_table,
)
from feedloom.llm.quality_views import (
    CONTENT_SIZE,
    PAGE_SIZE,
    content_features,
    page_features,
)
from feedloom.llm.samples import hash_sample
from feedloom.scratch import materialize_as_table

# Maximum number of labelled documents used for training, sampled by hash.
MAX_LABELLED = 8000

ROUNDS = 3

# Maximum number of pseudo-labels a view produces per round, and the minimum confidence each requires.
PSEUDO_LABELS_PER_ROUND = 1000
CONFIDENCE = 0.95

_VIEW_SIZES = {"content": CONTENT_SIZE, "page": PAGE_SIZE}
_PENALTIES = {"content": 0.01, "page": 1.0}
_SLICE_BYTES = 8 << 20
_SCORES_SCHEMA = (
    "doc bigint, variant bigint, content double, page double, combined double"
)


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, the model that combines them, and the pseudo-label count each view received."""

    views: dict[str, logistic.LogisticModel]
    combination: logistic.LogisticModel
    n_pseudo_labels: dict[str, int]

    def log_odds(self, batches: Batches) -> Batches:
        """Compute per-view and combined log-odds for batches of precomputed features."""
        for batch in batches:
            view_scores = {
                view: classifier(_to_feature_matrix(batch, view))
                for view, classifier in self.views.items()
            }
            combined = self.combination(np.column_stack(list(view_scores.values())))
            yield pa.record_batch(
                {name: batch[name] for name in KEY}
                | view_scores
                | {"combined": combined}
            )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    threshold: float = 0.5,
    max_labelled: int = MAX_LABELLED,
    rounds: int = ROUNDS,
    pseudo_labels_per_round: int = PSEUDO_LABELS_PER_ROUND,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Train on ``labels`` (``doc_id`` and a ``quality`` of 0 or 1) and score every row of ``docs``.

    Returns ``doc_id``, the probabilities ``content_score`` and ``page_score``, their combined ``score``, and
    ``kept``, which is true when ``score`` is at least ``threshold``. Labelled documents are scored like any other.

    Null and empty texts are scored as empty pages, and a null source or language is its own category. Features
    cover the full text. Duplicate rows get equal scores and count once in training. Null, conflicting and
    unmatched labels are ignored. With no labels every score is 0.5, and with single-class labels all scores are
    biased towards that class.
    """
    features = extract_features(docs)
    model = co_train(
        features, labels, max_labelled, rounds, pseudo_labels_per_round, confidence
    )
    return score(features, model).withColumn("kept", F.col("score") >= threshold)


def extract_features(docs: DataFrame) -> DataFrame:
    """Compute and materialize both feature views for every document, so later steps never reread the text."""
    input_df = to_working_table(docs).select(
        *KEY,
        F.col("content").cast("binary").alias("text"),
        *(
            F.make_valid_utf8(F.col(name).cast("string")).alias(name)
            for name in ("source", "lang")
        ),
        F.coalesce(F.col("n_chars").try_cast("bigint"), F.length("content")).alias(
            "n_chars"
        ),
    )
    return materialize_as_table(
        input_df.mapInArrow(
            _extract_batch_features,
            "doc bigint, variant bigint, content binary, page binary",
        )
    )


def co_train(
    features: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    rounds: int = ROUNDS,
    pseudo_labels_per_round: int = PSEUDO_LABELS_PER_ROUND,
    confidence: float = CONFIDENCE,
) -> QualityModel:
    """Fit the model. Only the labelled sample and each round's pseudo-labelled rows are collected to the driver."""
    quality = F.col("quality").try_cast("int")
    valid_labels = materialize_as_table(
        alias_extra_columns(labels, ["doc_id", "quality"])
        .filter(F.col("doc_id").isNotNull() & quality.isin(0, 1))
        .groupBy(F.col("doc_id").cast("bigint").alias("doc"))
        .agg(F.min(quality).alias("label"), F.max(quality).alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    examples = materialize_as_table(
        features.select(*KEY).join(valid_labels, "doc").distinct()
    )
    labelled = _collect_features(
        features, hash_sample(examples, KEY, max_labelled, examples.count())
    )
    pseudo_labelled = {view: labelled.slice(0, 0) for view in _VIEW_SIZES}
    model = _fit_quality_model(labelled, pseudo_labelled)

    positive_rate = labelled["label"].to_numpy().sum() / max(1, len(labelled))
    quotas = {
        1: int(np.ceil(pseudo_labels_per_round * positive_rate)),
        0: int(np.ceil(pseudo_labels_per_round * (1 - positive_rate))),
    }
    for _ in range(rounds if 0 < positive_rate < 1 else 0):
        scores = features.mapInArrow(model.log_odds, _SCORES_SCHEMA).join(
            valid_labels, "doc", "left_anti"
        )
        new_examples = _collect_features(
            features, _select_pseudo_labels(scores, pseudo_labelled, quotas, confidence)
        )
        if not len(new_examples):
            break
        for view in _VIEW_SIZES:
            view_examples = new_examples.filter(
                new_examples["pupil"].to_numpy() == view
            ).select(labelled.column_names)
            pseudo_labelled[view] = pa.concat_tables(
                [pseudo_labelled[view], view_examples], promote_options="default"
            )
        model = _fit_quality_model(labelled, pseudo_labelled)
    return model


def score(features: DataFrame, model: QualityModel) -> DataFrame:
    """Apply a model to the output of :func:`extract_features` for any set of documents."""
    output_names = {
        "content": "content_score",
        "page": "page_score",
        "combined": "score",
    }
    probabilities = (
        ((1 + F.tanh(F.col(log_odds) / 2)) / 2).alias(name)
        for log_odds, name in output_names.items()
    )
    return features.mapInArrow(model.log_odds, _SCORES_SCHEMA).select(
        key_to_doc_id(F.col("doc")).alias("doc_id"), *probabilities
    )


def _select_pseudo_labels(
    scores: DataFrame,
    pseudo_labelled: dict[str, pa.Table],
    quotas: dict[int, int],
    confidence: float,
) -> DataFrame:
    """Select new pseudo-labels for each view (``pupil``) from the other view's most confident predictions.

    ``quotas`` follows the class distribution of the labelled data. Texts are deduplicated so that a large group of
    duplicates cannot fill a round.
    """
    first_record = F.min(F.struct("doc", *_VIEW_SIZES)).alias("first")
    unique_texts = materialize_as_table(
        scores.groupBy("variant").agg(first_record).select("variant", "first.*")
    )
    selections = []
    for teacher, student in zip(_VIEW_SIZES, reversed(_VIEW_SIZES)):
        seen = scores.sparkSession.createDataFrame(
            pseudo_labelled[student].select(["variant"])
        )
        unseen = unique_texts.join(F.broadcast(seen), "variant", "left_anti")
        for label, quota in quotas.items():
            margin = F.col(teacher) if label else -F.col(teacher)
            candidates = unseen.filter(
                margin >= np.log(confidence / (1 - confidence))
            ).orderBy(margin.desc(), *KEY)
            selections.append(
                candidates.limit(quota).select(
                    *KEY, F.lit(label).alias("label"), F.lit(student).alias("pupil")
                )
            )
    return functools.reduce(DataFrame.unionByName, selections)


def _collect_features(features: DataFrame, selected_docs: DataFrame) -> pa.Table:
    """Collect the features of ``selected_docs`` to the driver, sorted by key. Callers must bound the row count."""
    selected_features = features.join(F.broadcast(selected_docs), KEY)
    selected_features = selected_features.groupBy(*selected_docs.columns).agg(
        *(F.min(view).alias(view) for view in _VIEW_SIZES)
    )
    return selected_features.toArrow().sort_by([(name, "ascending") for name in KEY])


def _fit_quality_model(
    labelled: pa.Table, pseudo_labelled: dict[str, pa.Table]
) -> QualityModel:
    """Fit each view on true and pseudo-labels, then calibrate on leave-one-out scores of the ``labelled`` rows only."""
    targets = logistic.smooth_labels(labelled["label"].to_numpy())
    classifiers, view_scores = {}, []
    for view, view_examples in pseudo_labelled.items():
        train_set = pa.concat_tables(
            [labelled, view_examples], promote_options="default"
        )
        base_model, loo_log_odds = logistic.fit(
            _to_feature_matrix(train_set, view),
            train_set["label"].to_numpy(),
            _PENALTIES[view],
        )
        loo_log_odds = loo_log_odds[: len(labelled), None]
        calibrator, _ = logistic.fit(loo_log_odds, targets, penalty=1.0)
        classifiers[view] = logistic.LogisticModel(
            calibrator.weights[0] * base_model.weights,
            float(calibrator(np.array([base_model.intercept]))),
        )
        view_scores.append(calibrator(loo_log_odds))
    stacking_model, _ = logistic.fit(np.column_stack(view_scores), targets, penalty=1.0)
    return QualityModel(
        classifiers,
        stacking_model,
        {view: len(view_examples) for view, view_examples in pseudo_labelled.items()},
    )


def _extract_batch_features(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        texts, *metadata = (
            batch[name].to_pylist() for name in ("text", "source", "lang", "n_chars")
        )
        output_batch = batch.select(KEY)
        features = {
            "content": map(content_features, texts),
            "page": map(page_features, texts, *metadata),
        }
        for view, vectors in features.items():
            flat = np.concatenate(list(vectors), dtype=np.float16)
            output_batch = output_batch.append_column(
                view, binary_array(flat, np.arange(0, len(flat) + 1, _VIEW_SIZES[view]))
            )
        yield output_batch


def _to_feature_matrix(rows: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    column = rows[view].combine_chunks() if isinstance(rows, pa.Table) else rows[view]
    return (
        flatten_binary(column, np.float16)[0]
        .reshape(-1, _VIEW_SIZES[view])
        .astype(np.float32)
    )
