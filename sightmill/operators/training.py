"""Fit classifiers on valid samples, evaluate them on held-out rows, and compute model diagnostics."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate, product

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    posexplode,
    when,
    xxhash64,
)

from sightmill.common.sizing import create_small_df
from sightmill.models.trained import VECTOR_COLUMN, TrainedClassifier, random_forest
from sightmill.operators.evaluation import accuracy, accuracy_by_model
from sightmill.operators.logistic_folds import supports_batched_fit, fit_fold_models
from sightmill.operators.samples import (
    assign_folds,
    collect_classes,
    count_labels,
    count_split,
)
from sightmill.operators.scoring import classify_with_models
from sightmill.session import CONCURRENT_JOBS, run_concurrently
from sightmill.storage import cached, materialize

# Cache budget per core, shared by all concurrent fits: 64 MB at 512 features.
CACHED_ROWS_PER_CORE = 16_384
# Fitting makes many passes over the data, so small datasets use smaller partitions for parallelism.
MIN_ROWS_PER_TASK = 2048
MAX_ROWS_PER_TASK = 16_384
SMALL_DATASET_TASKS = 8
# For each boosted tree, a task shuffles histograms of all features (16 MB at the default settings)
# regardless of its row count. At this task count, grow the partitions before adding more tasks.
BOOSTING_TASKS = 12
MAX_BOOSTING_ROWS_PER_TASK = 131_072


def fit_classifiers(
    samples: DataFrame,
    estimators: Mapping[str, Estimator],
    labels: Sequence[str] | None = None,
) -> dict[str, TrainedClassifier]:
    """Fit the estimators on one cached copy of the rows marked ``is_train``.

    By default the label index is built from all samples, so it also covers test-only classes.
    """
    classes = collect_classes(count_split(samples))
    labels = labels or [row.label for row in classes]
    n_rows = sum(row.n_train for row in classes)
    n_partitions = _choose_partition_count(n_rows, estimators.values())
    with _cached_vectors(samples.filter("is_train"), n_partitions) as train_df:
        fit_jobs = [(estimator, train_df) for estimator in estimators.values()]
        return dict(zip(estimators, _fit_all(fit_jobs, labels, n_rows)))


def fit_classifier(
    samples: DataFrame, estimator: Estimator, labels: Sequence[str] | None = None
) -> TrainedClassifier:
    """Fit a single estimator with :func:`fit_classifiers`."""
    return fit_classifiers(samples, {"model": estimator}, labels)["model"]


def compute_holdout_accuracy(
    samples: DataFrame, models: Mapping[str, TrainedClassifier]
) -> DataFrame:
    """Return ``n_test``, ``n_correct`` and ``accuracy`` per model on rows not marked ``is_train``."""
    predictions = classify_with_models(samples.filter(~col("is_train")), models)
    return accuracy_by_model(predictions, list(models)).withColumnRenamed(
        "n_samples", "n_test"
    )


def cross_validate(
    samples: DataFrame,
    estimators: Mapping[str, Estimator],
    n_folds: int = 5,
    key: Sequence[str] = ("sample_id",),
) -> DataFrame:
    """Run k-fold cross-validation and return the accuracy for each model and ``fold``.

    Logistic models are fitted in one batch across all folds and classes; others are fitted per fold.
    """
    spark = samples.sparkSession
    classes = collect_classes(count_labels(samples))
    labels = [row.label for row in classes]
    n_rows = sum(row.n_samples for row in classes)
    trials = list(product(estimators, range(n_folds)))
    n_partitions = _choose_partition_count(n_rows, estimators.values())
    dtype = (
        "float32" if dict(samples.dtypes)["features"] == "array<float>" else "float64"
    )
    with _cached_vectors(
        assign_folds(samples, n_folds, key), n_partitions, "fold"
    ) as vectors:
        features_df = vectors.withColumn(
            "features", vector_to_array(VECTOR_COLUMN, dtype)
        )
        batched_trials = _select_batchable_fits(
            estimators, n_folds, features_df.filter(col("label") == labels[-1])
        )
        unbatched_trials = [trial for trial in trials if trial not in batched_trials]
        batched_jobs = [(estimators[name], fold) for name, fold in batched_trials]
        models = dict(
            zip(batched_trials, fit_fold_models(features_df, batched_jobs, labels))
        )
        unbatched_jobs = [
            (estimators[name], vectors.filter(col("fold") != fold))
            for name, fold in unbatched_trials
        ]
        if unbatched_jobs:
            models.update(
                zip(unbatched_trials, _fit_all(unbatched_jobs, labels, n_rows))
            )

        def predict_fold(fold: int) -> DataFrame:
            fold_models = {name: models[name, fold] for name in estimators}
            return classify_with_models(
                features_df.filter(col("fold") == fold), fold_models
            )

        predictions = reduce(
            DataFrame.union, run_concurrently(spark, predict_fold, range(n_folds))
        )
        groups = create_small_df(spark, trials, "model string, fold int")
        results = materialize(accuracy(predictions, groups.columns, groups))
    n_samples = lit(n_rows).cast("bigint").alias("n_samples")
    n_test = col("n_samples").alias("n_test")
    return results.select("model", "fold", n_samples, n_test, "n_correct", "accuracy")


def compute_feature_importance(
    samples: DataFrame, estimator: Estimator | None = None
) -> DataFrame:
    """Fit a random forest on the training rows and return its impurity-based feature importances."""
    forest = fit_classifier(samples, estimator or random_forest()).model
    importances = enumerate(forest.featureImportances.toArray().tolist())
    return create_small_df(
        samples.sparkSession, importances, "feature_no int, importance double"
    )


def compute_boosting_curve(
    samples: DataFrame, classifier: TrainedClassifier
) -> DataFrame:
    """Compute the log loss and holdout accuracy of a binary GBT model after each boosting round.

    Each tree is applied once, in a single scan; the margins are cumulative sums of the outputs.
    """
    df = samples.withColumn(VECTOR_COLUMN, array_to_vector("features"))
    tree_outputs = []
    for index, (tree, weight) in enumerate(
        zip(classifier.model.trees, classifier.model.treeWeights)
    ):
        df = tree.transform(
            df, {tree.featuresCol: VECTOR_COLUMN, tree.predictionCol: f"tree{index}"}
        )
        tree_outputs.append(col(f"tree{index}") * weight)
    margins = posexplode(array(*accumulate(tree_outputs))).alias("stage", "margin")

    is_train = col("is_train")
    is_positive = col("label") == classifier.labels[1]
    # MLlib gives the positive (second) class the probability 1 / (1 + exp(-2 * margin)).
    log_odds = 2 * when(is_positive, col("margin")).otherwise(-col("margin"))
    loss = greatest(-log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    is_correct = (col("margin") > 0) == is_positive
    return (
        df.select("label", "is_train", margins)
        .groupBy((col("stage") + 1).alias("n_rounds"))
        .agg(
            count("*").alias("n_samples"),
            avg(when(is_train, loss)).alias("train_loss"),
            avg(when(~is_train, loss)).alias("test_loss"),
            avg(when(~is_train, is_correct.cast("int"))).alias("test_accuracy"),
        )
    )


def _select_batchable_fits(
    estimators: Mapping[str, Estimator], n_folds: int, last_class_df: DataFrame
) -> list[tuple[str, int]]:
    """Return the (model name, fold) pairs for which batched fitting matches MLlib's result.

    If the last class occurs in only one fold, MLlib's multinomial fit on the remaining folds
    depends on the partitioning, so that fit falls back to MLlib.
    """
    last_class_folds = {
        row.fold for row in last_class_df.select("fold").distinct().collect()
    }
    return [
        (name, fold)
        for (name, estimator), fold in product(estimators.items(), range(n_folds))
        if supports_batched_fit(estimator)
        and (last_class_folds != {fold} or isinstance(estimator, OneVsRest))
    ]


def _fit_all(
    fit_jobs: Sequence[tuple[Estimator, DataFrame]], labels: Sequence[str], n_rows: int
) -> list[TrainedClassifier]:
    """Fit each estimator on its data: concurrently for small datasets, otherwise sequentially.

    A small fit leaves the cluster idle between its short jobs, so concurrency improves utilization.
    However, MLlib caches a copy of the data per fit, so large fits would evict each other's caches.
    """
    spark = fit_jobs[0][1].sparkSession
    max_cached_copies = (
        CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism // n_rows
    )
    fit_parallelism = max(1, min(max_cached_copies, len(fit_jobs), CONCURRENT_JOBS))
    class_parallelism = max(
        1, min(max_cached_copies // fit_parallelism, CONCURRENT_JOBS)
    )

    def fit(job: tuple[Estimator, DataFrame]) -> TrainedClassifier:
        estimator, train_df = job
        if isinstance(estimator, OneVsRest):
            estimator = estimator.copy().setParallelism(class_parallelism)
        return TrainedClassifier.fit(estimator, train_df, labels)

    return run_concurrently(spark, fit, fit_jobs, fit_parallelism)


def _choose_partition_count(n_rows: int, estimators: Iterable[Estimator]) -> int:
    """Return the number of partitions for the training data shared by these estimators."""
    if not n_rows:
        raise ValueError("there are no samples to train on")
    n_partitions = min(n_rows // MIN_ROWS_PER_TASK, SMALL_DATASET_TASKS)
    n_partitions = max(n_partitions, math.ceil(n_rows / MAX_ROWS_PER_TASK))
    base_estimators = (
        est.getClassifier() if isinstance(est, OneVsRest) else est for est in estimators
    )
    if any(isinstance(est, GBTClassifier) for est in base_estimators):
        return max(
            min(n_partitions, BOOSTING_TASKS),
            math.ceil(n_rows / MAX_BOOSTING_ROWS_PER_TASK),
        )
    return n_partitions


@contextmanager
def _cached_vectors(
    samples: DataFrame, n_partitions: int, *columns: str
) -> Iterator[DataFrame]:
    """Yield the samples as a cached DataFrame of ``label``, MLlib vector and ``columns``.

    A random forest's sampling depends on partitioning and row order. Both are derived here only
    from the row contents and count, so a given seed produces the same model on any cluster.
    """
    df = samples.select(
        "label", "features", *columns, xxhash64(*samples.columns).alias("_lot")
    )
    df = df.repartition(n_partitions, "_lot").sortWithinPartitions("_lot")
    vectors = df.select(
        "label", array_to_vector("features").alias(VECTOR_COLUMN), *columns
    )
    with cached(vectors):
        vectors.count()
        yield vectors
