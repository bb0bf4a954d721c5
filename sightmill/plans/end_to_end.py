"""Resumable end-to-end pipeline from labelled folders to predictions for new images."""

import logging
from collections.abc import Callable, Mapping

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from sightmill.common.rejects import quarantine_rejected_rows
from sightmill.common.sizing import create_small_df
from sightmill.models.networks import Network
from sightmill.models.trained import standard_estimators
from sightmill.operators.image_map import PNG_READER, ImageReader
from sightmill.operators.images import embed_images
from sightmill.operators.samples import split_samples
from sightmill.operators.scoring import UPLOAD_KEY, with_predictions
from sightmill.operators.training import fit_classifiers
from sightmill.plans.extraction import build_feature_store, read_image_store
from sightmill.plans.training import load_models, save_models, write_evaluation
from sightmill.sources.folders import label_from_path
from sightmill.storage import is_committed, replace_table

log = logging.getLogger(__name__)

_PROGRESS_SCHEMA = "run_id string, finished array<string>"
_PREDICTION_SCHEMA = (
    "upload_id bigint, model string, label string, predicted_label string"
)


def folders_to_predictions(
    images: DataFrame,
    uploads: DataFrame,
    class_folders: Mapping[str, str],
    network: Network,
    output_dir: str,
    run_id: str,
    estimators: Mapping[str, Estimator] | None = None,
    reader: ImageReader = PNG_READER,
) -> DataFrame:
    """Build the feature store, train and evaluate models on it, and classify the uploads.

    Writes ``features``, ``models``, ``test_predictions``, ``confusion``, ``accuracy``, two
    quarantine tables and ``predictions``. Returns the predictions, one row per upload and model.
    Rerunning with the same ``run_id`` resumes after the last completed stage. Any other id
    restarts the pipeline, so use a new one when the inputs have changed.
    """
    spark = images.sparkSession
    estimators = estimators or standard_estimators()
    models = {}

    def load_samples() -> DataFrame:
        features_df = read_image_store(spark, output_dir).select(
            "path", "label", "features"
        )
        return split_samples(features_df, ["path"])

    def get_or_load_models() -> dict:
        if not models:
            models.update(load_models(spark, estimators, output_dir))
        return models

    def embed() -> None:
        build_feature_store(images, class_folders, network, output_dir, reader)

    def train() -> None:
        models.update(fit_classifiers(load_samples(), estimators))
        save_models(spark, models, output_dir)

    def evaluate() -> None:
        write_evaluation(load_samples(), get_or_load_models(), output_dir)

    def classify() -> None:
        embeddings = embed_images(uploads, network, reader, UPLOAD_KEY)
        results = with_predictions(embeddings, get_or_load_models()).dropDuplicates(
            UPLOAD_KEY
        )
        predictions = (
            quarantine_rejected_rows(
                results, f"{output_dir}/rejected_uploads", "upload_id", "path"
            )
            .select(
                "upload_id",
                label_from_path(class_folders).alias("label"),
                inline("verdicts"),
            )
            .select("upload_id", "model", "label", "predicted_label")
        )
        replace_table(predictions, f"{output_dir}/predictions")

    stages = {
        "embed": embed,
        "train": train,
        "evaluate": evaluate,
        "classify": classify,
    }
    _run_pending_stages(spark, stages, f"{output_dir}/progress", run_id)
    return spark.read.schema(_PREDICTION_SCHEMA).parquet(f"{output_dir}/predictions")


def _run_pending_stages(
    spark: SparkSession,
    stages: Mapping[str, Callable[[], None]],
    progress_path: str,
    run_id: str,
) -> None:
    """Run the stages that the table at ``progress_path`` does not list as completed for this run."""
    completed_stages = []
    if is_committed(spark, progress_path):
        progress_df = spark.read.schema(_PROGRESS_SCHEMA).parquet(progress_path)
        run_progress = progress_df.filter(col("run_id") == run_id).first()
        completed_stages = run_progress.finished if run_progress else []

    def save_progress() -> None:
        replace_table(
            create_small_df(spark, [(run_id, completed_stages)], _PROGRESS_SCHEMA),
            progress_path,
        )

    save_progress()
    for name, stage in stages.items():
        if name in completed_stages:
            log.info("run %s has already finished stage %s", run_id, name)
        else:
            stage()
            completed_stages.append(name)
            save_progress()
