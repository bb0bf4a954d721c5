"""Tests for model training, validated with holdout accuracy and MLlib evaluators."""

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc

from sightmill.common.sizing import create_small_df
from sightmill.models import trained
from sightmill.operators import logistic_folds
from sightmill.operators import training as operators
from sightmill.operators.samples import split_samples
from sightmill.plans.training import train_binary_boosting
from sightmill.queries import inputs, samples
from tests.compare import assert_rows, collect_rows


def held_out_accuracy(rows) -> float:
    return np.mean(
        [row.label == row.predicted_label for row in rows if not row.is_train]
    )


def make_labelled_points_df(spark, rows):
    return create_small_df(
        spark, rows, "label string, features array<float>, is_train boolean"
    )


def test_empty_training_set_raises(spark):
    with pytest.raises(ValueError, match="no samples to train on"):
        operators.fit_classifier(
            make_labelled_points_df(spark, []), trained.random_forest()
        )


def test_boosting_curve_and_report_match_mllib(spark, sample_dir, tmp_path):
    samples_df = split_samples(inputs.read_valid_samples(spark, sample_dir)).filter(
        "label IN ('face', 'stairs')"
    )
    classifier, _ = train_binary_boosting(samples_df, ["face", "stairs"], str(tmp_path))
    curve = (
        operators.compute_boosting_curve(samples_df, classifier)
        .orderBy("n_rounds")
        .collect()
    )
    vectors_df = samples_df.withColumn(
        trained.VECTOR_COLUMN, array_to_vector("features")
    )
    for loss_column, split_filter in (
        ("train_loss", "is_train"),
        ("test_loss", "NOT is_train"),
    ):
        indexed_df = classifier.stages.stages[0].transform(
            vectors_df.filter(split_filter)
        )
        deviances = classifier.model.evaluateEachIteration(indexed_df)
        assert [2 * row[loss_column] for row in curve] == pytest.approx(deviances)
    evaluator = MulticlassClassificationEvaluator(
        labelCol="label_index", metricName="accuracy"
    )
    accuracy = evaluator.evaluate(
        classifier.stages.transform(vectors_df.filter("NOT is_train"))
    )
    assert curve[-1].test_accuracy == pytest.approx(accuracy)
    assert spark.read.parquet(f"{tmp_path}/accuracy").first().accuracy == pytest.approx(
        accuracy
    )


def test_boosting_uses_fewer_partitions_than_random_forest(spark, monkeypatch):
    monkeypatch.setattr(
        trained.TrainedClassifier,
        "fit",
        lambda _, df, labels: df.rdd.getNumPartitions(),
    )
    points = spark.range(500_000).selectExpr(
        "string(id % 3) AS label", "array(float(id)) AS features", "true AS is_train"
    )
    gbt = trained.boosted_trees()
    estimators = gbt, trained.one_vs_rest(gbt), trained.random_forest()
    assert [
        operators.fit_classifier(points, estimator) for estimator in estimators
    ] == [12, 12, 31]


def make_overlapping_classes_df(spark, n_rows=300):
    rng = np.random.default_rng(0)
    classes = rng.integers(0, 3, n_rows)
    features = (
        rng.normal(size=(3, 12))[classes] + rng.normal(size=(n_rows, 12))
    ) * np.arange(12) + 3
    rows = [(i, "abc"[classes[i]], features[i].tolist(), i % 3) for i in range(n_rows)]
    rows.append((n_rows, "rare", features[0].tolist(), 0))
    return create_small_df(
        spark, rows, "sample_id long, label string, features array<float>, fold int"
    )


@pytest.mark.parametrize(
    "make",
    [
        trained.logistic_regression,
        lambda: trained.logistic_regression(regParam=0.01),
        lambda: trained.logistic_regression(elasticNetParam=0.0),
        trained.one_vs_rest,
    ],
)
def test_batched_fit_matches_mllib(spark, make):
    df = make_overlapping_classes_df(spark)
    labels = ["a", "b", "c", "rare"]
    models = logistic_folds.fit_fold_models(df, [(make(), 0), (make(), 1)], labels)
    for fold, batched_model in enumerate(models):
        split_df = df.withColumn("is_train", col("fold") != fold)
        mllib_model = operators.fit_classifier(split_df, make(), labels).model
        if hasattr(mllib_model, "models"):
            # MLlib fits no model for a trailing class with no training rows; it is never predicted.
            weights = np.zeros((4, 12))
            intercepts = np.full(4, -np.inf)
            for i, binary_model in enumerate(mllib_model.models):
                weights[i], intercepts[i] = (
                    binary_model.coefficients,
                    binary_model.intercept,
                )
        else:
            weights = mllib_model.coefficientMatrix.toArray()
            intercepts = (
                mllib_model.interceptVector.toArray() + batched_model.intercepts.mean()
            )
        np.testing.assert_allclose(batched_model.weights, weights, rtol=0, atol=1e-8)
        np.testing.assert_allclose(
            batched_model.intercepts, intercepts, rtol=0, atol=1e-8
        )


def test_batched_fit_excludes_unsupported_params_and_estimators(spark):
    for params in (
        {"fitIntercept": False},
        {"standardization": False},
        {"thresholds": [0.1, 0.9]},
    ):
        assert not logistic_folds.supports_batched_fit(
            trained.logistic_regression(**params)
        )
    assert not logistic_folds.supports_batched_fit(
        trained.one_vs_rest(trained.boosted_trees())
    )


def test_validation_fold_is_excluded_from_training_and_may_be_empty(spark):
    unique_labels_df = spark.range(3).select(
        col("id").alias("sample_id"),
        F.hex("id").alias("label"),
        array("id").alias("features"),
    )
    estimators = {"forest": trained.random_forest()}
    rows = operators.cross_validate(unique_labels_df, estimators, n_folds=4).collect()
    assert len(rows) == 4 and sum(row.n_test for row in rows) == 3
    assert {row.accuracy for row in rows} == {0.0, None}


def test_seeded_forest_is_deterministic_across_partitionings(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(operators, "MIN_ROWS_PER_TASK", 200)
    split_df = split_samples(inputs.read_valid_samples(spark, sample_dir))
    baseline_predictions, repartitioned_predictions = (
        operators.fit_classifier(df, trained.random_forest())
        .classify(split_df)
        .drop("features")
        for df in (
            split_df,
            split_df.repartition(7).sortWithinPartitions(desc("sample_id")),
        )
    )
    assert_rows(
        baseline_predictions, collect_rows(repartitioned_predictions), tolerance=0
    )


def test_holdout_rows_do_not_leak_into_training(spark):
    # Holdout rows far outnumber the training rows and have the opposite labels.
    rows = [("a", [0.0], True), ("b", [1.0], True)] * 10
    rows += [("b", [0.0], False), ("a", [1.0], False)] * 200
    points = make_labelled_points_df(spark, rows)
    models = operators.fit_classifiers(points, trained.standard_estimators())
    results = operators.compute_holdout_accuracy(points, models).collect()
    assert [row.n_correct for row in results] == [0, 0, 0]
