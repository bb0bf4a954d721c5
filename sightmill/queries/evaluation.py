"""Queries that evaluate the pretrained models against the labels of the valid samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sightmill.common.sizing import create_small_df
from sightmill.operators import evaluation
from sightmill.operators.samples import filter_valid_samples
from sightmill.operators.scoring import (
    compute_class_scores,
    classify_with_models,
    with_predictions,
)
from sightmill.queries import inputs
from sightmill.queries.scoring import PREDICTIONS_SQL
from sightmill.sources.folders import CLASS_FOLDERS
from sightmill.sources.tables import read_table

_OUTCOMES_SQL = f"""{PREDICTIONS_SQL},
outcomes AS (
    SELECT sample_id, collection, model, label, predicted_label, probability,
           label = predicted_label AS is_right
    FROM predictions JOIN valid USING (sample_id)
)"""


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each model."""
    models = inputs.models(spark, data_dir)
    predictions = classify_with_models(
        inputs.read_valid_samples(spark, data_dir), models
    )
    return evaluation.accuracy_by_model(predictions, list(models))


MODEL_ACCURACY_SQL = f"""
WITH {_OUTCOMES_SQL}
SELECT model, count(is_right) AS n_samples, count(*) FILTER (is_right) AS n_correct,
       avg(is_right::INT) AS accuracy
FROM (SELECT DISTINCT model FROM model_labels) LEFT JOIN outcomes USING (model) GROUP BY model
"""


def accuracy_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy per image collection to show where it underperforms."""
    samples = filter_valid_samples(read_table(spark, data_dir, "feature_samples"))
    predictions = classify_with_models(samples, inputs.models(spark, data_dir))
    return evaluation.accuracy(predictions, by=["model", "collection"])


COLLECTION_ACCURACY_SQL = f"""
WITH {_OUTCOMES_SQL}
SELECT model, collection, count(*) AS n_samples, count(*) FILTER (is_right) AS n_correct,
       avg(is_right::INT) AS accuracy
FROM outcomes GROUP BY model, collection
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each model, including totals."""
    return evaluation.confusion_matrix(_predict_with_all_models(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
WITH {_OUTCOMES_SQL}
SELECT model,
       ['cell', 'actual_total', 'predicted_total', 'grand_total']
           [grouping(label, predicted_label) + 1] AS level,
       coalesce(label, 'All') AS actual, coalesce(predicted_label, 'All') AS predicted,
       count(*) AS n
FROM outcomes GROUP BY model, CUBE (label, predicted_label)
"""


def confusion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's confusion matrix, pivoted for display."""
    predictions = _predict_with_forest(spark, data_dir)
    return evaluation.confusion_grid(predictions, list(CLASS_FOLDERS.values()))


CONFUSION_GRID_SQL = f"""
WITH {_OUTCOMES_SQL}
SELECT coalesce(label, 'All') AS actual, label IS NULL AS is_total,
       count(*) FILTER (predicted_label = 'door') AS door,
       count(*) FILTER (predicted_label = 'face') AS face,
       count(*) FILTER (predicted_label = 'stairs') AS stairs,
       count(*) FILTER (predicted_label = 'pedestrian') AS pedestrian,
       count(*) AS total
FROM outcomes WHERE model = 'forest' GROUP BY ROLLUP (label)
"""


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each model and class."""
    return evaluation.per_class_metrics(_predict_with_all_models(spark, data_dir))


PER_CLASS_METRICS_SQL = f"""
WITH {_OUTCOMES_SQL},
given AS (
    SELECT model, label, count(*) AS n, count(*) FILTER (is_right) AS hits
    FROM outcomes GROUP BY model, label
),
guessed AS (
    SELECT model, predicted_label AS label, count(*) AS n
    FROM outcomes GROUP BY model, predicted_label
)
SELECT model, label, coalesce(given.n, 0) AS n_actual, coalesce(guessed.n, 0) AS n_predicted,
       coalesce(hits, 0) AS n_correct, n_correct / guessed.n AS precision,
       n_correct / given.n AS recall, 2 * n_correct / (n_actual + n_predicted) AS f1
FROM given FULL JOIN guessed USING (model, label)
"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of models agrees, and which is correct when they disagree."""
    models = inputs.models(spark, data_dir)
    predictions = with_predictions(inputs.read_valid_samples(spark, data_dir), models)
    return evaluation.model_agreement(predictions, list(models))


MODEL_AGREEMENT_SQL = f"""
WITH {_OUTCOMES_SQL}
SELECT a.model AS model_a, b.model AS model_b,
       count(*) FILTER (a.predicted_label = b.predicted_label) AS n_agree,
       count(*) FILTER (a.is_right AND b.is_right) AS n_both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS n_only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS n_both_wrong
FROM outcomes a JOIN outcomes b ON a.sample_id = b.sample_id AND a.model < b.model
GROUP BY a.model, b.model
"""


def most_confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's ten highest-confidence errors per (actual, predicted) label pair."""
    errors = evaluation.most_confident_errors(
        _predict_with_forest(spark, data_dir), n=10
    )
    probability = col("confidence").alias("probability")
    return errors.select("label", "predicted_label", "rank", "sample_id", probability)


MOST_CONFIDENT_ERRORS_SQL = f"""
WITH {_OUTCOMES_SQL}
SELECT label, predicted_label,
       row_number() OVER (
           PARTITION BY label, predicted_label ORDER BY probability DESC, sample_id)::INT AS rank,
       sample_id, probability
FROM outcomes WHERE model = 'forest' AND NOT is_right QUALIFY rank <= 10
"""


def roc_auc_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC for each model and class."""
    models = inputs.models(spark, data_dir)
    model_labels = [
        (name, label) for name, model in models.items() for label in model.labels
    ]
    curve_keys = create_small_df(spark, model_labels, "model string, label string")
    return evaluation.roc_auc(
        compute_class_scores(inputs.read_valid_samples(spark, data_dir), models),
        curve_keys,
    )


ROC_AUC_SQL = f"""
WITH {PREDICTIONS_SQL},
ranked AS (
    SELECT model, m.label, valid.label = m.label AS positive,
           rank() OVER (PARTITION BY model, class_index ORDER BY score)
               + (count(*) OVER (PARTITION BY model, class_index, score) - 1) / 2 AS midrank
    FROM scores JOIN model_labels m USING (model, class_index) JOIN valid USING (sample_id)
)
SELECT model, label, count(*) FILTER (positive) AS n_positive,
       count(*) FILTER (NOT positive) AS n_negative,
       (avg(midrank) FILTER (positive) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM model_labels LEFT JOIN ranked USING (model, label) GROUP BY model, label
"""


def _predict_with_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_with_models(
        inputs.read_valid_samples(spark, data_dir), inputs.models(spark, data_dir)
    )


def _predict_with_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_forest(spark, data_dir).classify(
        inputs.read_valid_samples(spark, data_dir)
    )
