"""Verify that every query expressible in SQL matches the equivalent DuckDB result."""

import pytest

from sightmill.queries import evaluation, images, samples, scoring, similarity
from tests.compare import assert_matches_sql

SIZE_DEPENDENT_SQL = {
    samples.index_labels: samples.LABEL_DICTIONARY_SQL,
    samples.prepare_training_table: samples.TRAINING_TABLE_SQL,
    samples.nth_vector_per_class: samples.FIRST_TWO_PER_CLASS_SQL,
    samples.group_vectors_by_class: samples.CLASS_CHUNKS_SQL,
    evaluation.roc_auc_per_class: evaluation.ROC_AUC_SQL,
    similarity.cosine_similarity: similarity.PAIR_COSINES_SQL,
    similarity.within_class_similarity: similarity.WITHIN_CLASS_COSINES_SQL,
    similarity.between_class_similarity: similarity.BETWEEN_CLASS_COSINES_SQL,
    similarity.mean_similarity_by_class_pair: similarity.MEAN_COSINES_SQL,
    similarity.most_similar_to_class_example: similarity.CLOSEST_TO_EXAMPLES_SQL,
    images.convert_to_rgb: images.RGB_FRAMES_SQL,
}
SQL_BY_TRANSFORM = SIZE_DEPENDENT_SQL | {
    images.scan_labelled_images: images.LABELLED_IMAGES_SQL,
    samples.load_feature_table: samples.SAMPLE_STATUS_SQL,
    samples.write_feature_store: samples.VALID_SAMPLES_SQL,
    scoring.score_with_forest: scoring.FOREST_PREDICTIONS_SQL,
    scoring.score_with_linear_models: scoring.LINEAR_PREDICTIONS_SQL,
    scoring.preview_predictions: scoring.FIRST_PREDICTIONS_SQL,
    scoring.vote_of_models: scoring.MAJORITY_VOTE_SQL,
    evaluation.model_accuracy: evaluation.MODEL_ACCURACY_SQL,
    evaluation.accuracy_by_collection: evaluation.COLLECTION_ACCURACY_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.confusion_grid: evaluation.CONFUSION_GRID_SQL,
    evaluation.per_class_metrics: evaluation.PER_CLASS_METRICS_SQL,
    evaluation.model_agreement: evaluation.MODEL_AGREEMENT_SQL,
    evaluation.most_confident_errors: evaluation.MOST_CONFIDENT_ERRORS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_TRANSFORM)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_TRANSFORM[query], data_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", SIZE_DEPENDENT_SQL)
def test_large_table_plan_matches_reference_sql(spark, handmade_dir, query):
    assert_matches_sql(
        query(spark, handmade_dir), SQL_BY_TRANSFORM[query], handmade_dir
    )


@pytest.mark.parametrize(
    "query", [samples.nth_vector_per_class, evaluation.most_confident_errors]
)
def test_top_k_above_window_group_limit_matches_sql(
    spark, handmade_dir, configure, query
):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", "1")
    assert_matches_sql(
        query(spark, handmade_dir), SQL_BY_TRANSFORM[query], handmade_dir
    )
