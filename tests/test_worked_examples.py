"""Tests for scoring and evaluation against hand-computed results for five samples and two models."""

import numpy as np
import pytest

from sightmill.common.sizing import create_small_df
from sightmill.models.supplied import LinearModel
from sightmill.operators import evaluation
from sightmill.operators.scoring import (
    compute_class_scores,
    classify_with_models,
    with_predictions,
)

# For features [x, y], "first" scores a = x and b = y; "second" scores b = 2.5 and a = x + y.
MODELS = {
    "first": LinearModel(np.eye(2), np.zeros(2), ["a", "b"]),
    "second": LinearModel(
        np.array([[0.0, 0.0], [1.0, 1.0]]), np.array([2.5, 0.0]), ["b", "a"]
    ),
}


@pytest.fixture
def samples(spark):
    rows = zip([1, 2, 3, 4, 5], "aabbb", [[3, 1], [1, 2], [1, 1], [0, 2], [4, 0]])
    return create_small_df(
        spark, rows, "sample_id bigint, label string, features array<float>"
    )


def test_linear_scoring_breaks_ties_by_lowest_class_index(samples):
    rows = classify_with_models(samples, MODELS).orderBy("model", "sample_id").collect()
    assert [(row.prediction, row.predicted_label, row.confidence) for row in rows] == [
        *[(0, "a", 3), (1, "b", 2), (0, "a", 1), (1, "b", 2), (0, "a", 4)],
        *[(1, "a", 4), (1, "a", 3), (0, "b", 2.5), (0, "b", 2.5), (1, "a", 4)],
    ]


def test_precision_recall_and_f1(samples):
    metrics = evaluation.per_class_metrics(MODELS["first"].classify(samples), by=())
    assert sorted(metrics.collect()) == [
        ("a", 2, 3, 1, 1 / 3, 1 / 2, 2 / 5),
        ("b", 3, 2, 1, 1 / 2, 1 / 3, 2 / 5),
    ]


def test_roc_auc_gives_ties_half_weight(samples):
    assert sorted(
        evaluation.roc_auc(compute_class_scores(samples, MODELS)).collect()
    ) == [
        ("first", "a", 2, 3, 3.5 / 6),
        ("first", "b", 3, 2, 2 / 6),
        ("second", "a", 2, 3, 4.5 / 6),
        ("second", "b", 3, 2, 3 / 6),
    ]


def test_model_agreement(samples):
    agreement = evaluation.model_agreement(
        with_predictions(samples, MODELS), list(MODELS)
    )
    assert agreement.collect() == [("first", "second", 3, 2, 0, 2, 1)]


def test_most_confident_error_per_label_pair(samples):
    errors = evaluation.most_confident_errors(MODELS["first"].classify(samples), n=1)
    actual = errors.select(
        "label", "predicted_label", "sample_id", "confidence"
    ).collect()
    assert sorted(actual) == [("a", "b", 2, 2), ("b", "a", 5, 4)]
