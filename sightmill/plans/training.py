"""Jobs that train classifiers, save them, and evaluate them on held-out samples."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from sightmill.functions.vectors import FEATURE_DIM
from sightmill.models.trained import (
    TrainedClassifier,
    boosted_trees,
    random_forest,
    standard_estimators,
)
from sightmill.operators.evaluation import (
    accuracy_by_model,
    confusion_matrix,
    confusion_grids_by_model,
)
from sightmill.operators.samples import split_samples
from sightmill.operators.scoring import classify_with_models
from sightmill.operators.training import (
    fit_classifier,
    fit_classifiers,
    compute_holdout_accuracy,
)
from sightmill.plans.extraction import ARCHIVE_VECTOR_KEY, load_archives
from sightmill.session import run_concurrently
from sightmill.storage import list_folder, materialize, replace_table

log = logging.getLogger(__name__)


def train_and_compare(
    archives: DataFrame,
    output_dir: str,
    estimators: Mapping[str, Estimator] | None = None,
    width: int = FEATURE_DIM,
    keep_models: bool = False,
) -> DataFrame:
    """Train several models on one split of the archives' vectors, and return their accuracies.

    Writes ``archive_rejects`` and the tables of :func:`write_evaluation`. With ``keep_models`` it
    also saves the ``models``, for :func:`score_with_saved_models`, and their ``confusion_grids``.
    """
    samples = split_samples(
        load_archives(archives, output_dir, width), ARCHIVE_VECTOR_KEY
    )
    models = fit_classifiers(samples, estimators or standard_estimators())
    accuracy_df = write_evaluation(samples, models, output_dir)
    if keep_models:
        _save_models_and_confusion_grids(samples.sparkSession, models, output_dir)
    n_vectors = lit(samples.count()).cast("bigint")
    return accuracy_df.select(
        "model",
        n_vectors.alias("n_vectors"),
        (n_vectors - col("n_test")).alias("n_train"),
        "n_test",
        "n_correct",
        "accuracy",
    )


def score_with_saved_models(
    samples: DataFrame,
    training_dir: str,
    output_dir: str,
    model_names: Iterable[str] | None = None,
) -> DataFrame:
    """Classify valid samples with the named models saved in ``training_dir`` (all by default).

    Writes and returns ``predictions``: one row per sample and model, with class labels and indices.
    """
    spark = samples.sparkSession
    models = load_models(
        spark, model_names or list_folder(spark, f"{training_dir}/models"), training_dir
    )
    if not models:
        raise FileNotFoundError(f"{training_dir} holds no saved models")
    label_indices = (
        when(col("model") == name, model.label_index())
        for name, model in models.items()
    )
    predictions = classify_with_models(samples, models).select(
        "sample_id",
        "model",
        "label",
        coalesce(*label_indices).alias("label_index"),
        "prediction",
        "predicted_label",
    )
    return replace_table(predictions, f"{output_dir}/predictions")


def train_forest(
    archives: DataFrame, output_dir: str, width: int = FEATURE_DIM
) -> TrainedClassifier:
    """Fit a random forest on 70% of the archive vectors. Writes ``archive_rejects``, ``accuracy``."""
    samples = split_samples(
        load_archives(archives, output_dir, width), ARCHIVE_VECTOR_KEY
    )
    forest = fit_classifier(samples, random_forest())
    _report_accuracy(compute_holdout_accuracy(samples, {"forest": forest}), output_dir)
    return forest


def train_binary_boosting(
    samples: DataFrame, classes: Sequence[str], output_dir: str
) -> tuple[TrainedClassifier, DataFrame]:
    """Fit a binary GBT classifier on pre-split samples and return it with the scored samples.

    The samples are scored once; the ``accuracy`` table is computed from the same predictions.
    """
    if len(set(classes)) != 2:
        raise ValueError(
            "boosted trees take two classes; wrap them in one_vs_rest for more"
        )
    classifier = fit_classifier(samples, boosted_trees(), classes)
    scored_df = materialize(classifier.classify(samples).drop("features"))
    test_df = scored_df.filter(~col("is_train")).withColumn(
        "model", lit("boosted_trees")
    )
    accuracy_df = accuracy_by_model(test_df, ["boosted_trees"])
    _report_accuracy(accuracy_df.withColumnRenamed("n_samples", "n_test"), output_dir)
    return classifier, scored_df


def write_evaluation(
    samples: DataFrame, models: Mapping[str, TrainedClassifier], output_dir: str
) -> DataFrame:
    """Write ``test_predictions``, ``confusion`` and ``accuracy``, and return the accuracy table."""
    test_df = samples.filter(~col("is_train")).drop("is_train")
    predictions = replace_table(
        classify_with_models(test_df, models), f"{output_dir}/test_predictions"
    )
    replace_table(confusion_matrix(predictions), f"{output_dir}/confusion")
    accuracy_df = accuracy_by_model(predictions, list(models))
    return _report_accuracy(
        accuracy_df.withColumnRenamed("n_samples", "n_test"), output_dir
    )


def save_models(
    spark: SparkSession, models: Mapping[str, TrainedClassifier], output_dir: str
) -> None:
    """Save each model and its label index to ``models/NAME``."""
    run_concurrently(
        spark, lambda name: models[name].save(f"{output_dir}/models/{name}"), models
    )


def load_models(
    spark: SparkSession, model_names: Iterable[str], output_dir: str
) -> dict[str, TrainedClassifier]:
    """Load the named models written by :func:`save_models`."""

    def load(name: str) -> tuple[str, TrainedClassifier]:
        return name, TrainedClassifier.load(f"{output_dir}/models/{name}")

    return dict(run_concurrently(spark, load, model_names))


def _save_models_and_confusion_grids(
    spark: SparkSession, models: Mapping[str, TrainedClassifier], output_dir: str
) -> None:
    save_models(spark, models, output_dir)
    classes = next(iter(models.values())).labels
    predictions = spark.read.parquet(f"{output_dir}/test_predictions")
    replace_table(
        confusion_grids_by_model(predictions, list(models), classes),
        f"{output_dir}/confusion_grids",
    )


def _report_accuracy(accuracy_df: DataFrame, output_dir: str) -> DataFrame:
    report = replace_table(accuracy_df, f"{output_dir}/accuracy")
    if log.isEnabledFor(logging.INFO):
        for row in report.collect():
            log.info(
                "%s: %d of %d held-out samples right",
                row.model,
                row.n_correct,
                row.n_test,
            )
    return report
