"""Queries that score the samples with the pretrained models."""

from pyspark.sql import DataFrame, SparkSession

from sightmill.operators.scoring import classify_with_models, vote
from sightmill.queries import inputs
from sightmill.queries.inputs import SAMPLES_SQL

# CTEs that compute class scores per model and usable sample, then select the top-scoring class.
PREDICTIONS_SQL = f"""RECURSIVE {SAMPLES_SQL},
walk AS (
    SELECT sample_id, unnest((SELECT list(DISTINCT tree_no) FROM forest_nodes)) AS tree_no,
           0 AS node_no
    FROM usable
    UNION ALL
    SELECT sample_id, tree_no, if(vector[feature_no + 1] <= threshold, left_no, right_no)
    FROM walk JOIN forest_nodes USING (tree_no, node_no) JOIN usable USING (sample_id)
    WHERE left_no <> -1
),
leaf_shares AS (
    SELECT sample_id, tree_no, generate_subscripts(class_shares, 1) - 1 AS class_index,
           unnest(class_shares) AS share
    FROM walk JOIN forest_nodes USING (tree_no, node_no) WHERE left_no = -1
),
scores AS (
    SELECT sample_id, 'forest' AS model, class_index, sum(share ORDER BY tree_no) AS score
    FROM leaf_shares GROUP BY sample_id, class_index
    UNION ALL
    SELECT sample_id, w.model, w.class_index, w.intercept + list_dot_product(w.weights, vector)
    FROM (SELECT *, unnest((SELECT list(linear_weights) FROM linear_weights)) AS w FROM usable)
),
predictions AS (
    SELECT sample_id, model, class_index::INT AS prediction, label AS predicted_label, score,
           score / (SELECT count(DISTINCT tree_no) FROM forest_nodes) AS probability
    FROM scores JOIN model_labels USING (model, class_index)
    QUALIFY row_number() OVER (PARTITION BY sample_id, model ORDER BY score DESC, class_index) = 1
)"""


def score_with_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's predicted class index, label and probability per usable sample."""
    scored = inputs.read_forest(spark, data_dir).classify(
        inputs.read_usable_samples(spark, data_dir)
    )
    return scored.drop("label", "features").withColumnRenamed(
        "confidence", "probability"
    )


FOREST_PREDICTIONS_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT sample_id, prediction, predicted_label, probability FROM predictions WHERE model = 'forest'
"""


def score_with_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linear model's predicted class index, label and top score per usable sample."""
    samples = inputs.read_usable_samples(spark, data_dir).drop("label")
    scored = classify_with_models(samples, inputs.read_linear_models(spark, data_dir))
    return scored.withColumnRenamed("confidence", "score")


LINEAR_PREDICTIONS_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT sample_id, model, prediction, predicted_label, score FROM predictions WHERE model <> 'forest'
"""


def preview_predictions(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Return the actual and predicted classes of the first ``n`` valid samples."""
    forest = inputs.read_forest(spark, data_dir)
    first_samples = (
        inputs.read_valid_samples(spark, data_dir).orderBy("sample_id").limit(n)
    )
    indexed = first_samples.withColumn("label_index", forest.label_index())
    return forest.classify(indexed).drop("features", "confidence")


FIRST_PREDICTIONS_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT sample_id, label, class_index AS label_index, prediction, predicted_label
FROM predictions JOIN valid USING (sample_id) LEFT JOIN model_labels USING (model, label)
WHERE model = 'forest' ORDER BY sample_id LIMIT 50
"""


def vote_of_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each usable sample by majority vote, using the forest to break ties."""
    return vote(
        inputs.read_usable_samples(spark, data_dir).drop("label"),
        inputs.models(spark, data_dir),
    )


MAJORITY_VOTE_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT sample_id, predicted_label, count(*)::INT AS n_votes
FROM predictions GROUP BY sample_id, predicted_label
QUALIFY row_number() OVER (
    PARTITION BY sample_id ORDER BY count(*) DESC, bool_or(model = 'forest') DESC) = 1
"""
