"""Jobs that classify new images and recorded videos with an existing or newly trained model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    left,
    length,
    lit,
    substring_index,
    try_divide,
    try_element_at,
)

from sightmill.common.rejects import (
    ERROR_COLUMN,
    filter_valid_rows,
    select_rejected_rows,
    quarantine_rejected_rows,
)
from sightmill.functions.columns import nested_literal
from sightmill.functions.vectors import FEATURE_DIM
from sightmill.functions.video_decoders import VideoDecoder
from sightmill.models.classifier import Classifier
from sightmill.models.networks import Network
from sightmill.operators.image_map import PNG_READER, ImageReader
from sightmill.operators.scoring import classify_uploads, classify_videos
from sightmill.plans.training import train_forest
from sightmill.sources.folders import label_from_path
from sightmill.storage import materialize, replace_table


def classify_image_folder(
    uploads: DataFrame,
    class_folders: Mapping[str, str],
    network: Network,
    model: Classifier,
    output_dir: str,
    reader: ImageReader = PNG_READER,
    default_label: str | None = None,
) -> DataFrame:
    """Classify each upload and attach its folder's label, falling back to ``default_label``.

    Writes ``predictions`` and ``rejected_uploads``, and returns the predictions.
    """
    results = classify_uploads(uploads, network, model, reader)
    valid_df = quarantine_rejected_rows(
        results, f"{output_dir}/rejected_uploads", "upload_id", "path"
    )
    expected_label = coalesce(label_from_path(class_folders), lit(default_label))
    return _write_predictions(
        valid_df.withColumn("label", expected_label), model, output_dir
    )


def check_folders_against_label(
    uploads: DataFrame,
    default_label: str,
    network: Network,
    model: Classifier,
    output_dir: str,
    class_folders: Mapping[str, str] | None = None,
    reader: ImageReader = PNG_READER,
) -> DataFrame:
    """Compute the model's accuracy on each flat folder of images against its expected label.

    The label is looked up in ``class_folders`` by the folder's last path segment, falling back to
    ``default_label``. Dotfiles are skipped. Writes ``predictions`` and ``rejected_uploads``.
    """
    file_name = substring_index("path", "/", -1)
    folder = left("path", length("path") - length(file_name) - 1)
    label_map = nested_literal(dict(class_folders or {}), "map<string,string>")
    expected_label = coalesce(
        try_element_at(label_map, substring_index(folder, "/", -1)), lit(default_label)
    )
    results = classify_uploads(
        uploads.filter(~file_name.startswith(".")), network, model, reader
    )
    results = materialize(
        results.withColumns({"folder": folder, "label": expected_label})
    )
    replace_table(
        select_rejected_rows(results, "upload_id", "path"),
        f"{output_dir}/rejected_uploads",
    )
    _write_predictions(filter_valid_rows(results), model, output_dir)

    n_correct = count_if(col("predicted_label") == col("label"))
    return results.groupBy("folder", "label").agg(
        model.label_index().alias("label_index"),
        count("*").alias("n_files"),
        count(ERROR_COLUMN).alias("n_rejected"),
        n_correct.alias("n_correct"),
        try_divide(n_correct, count("*") - count(ERROR_COLUMN)).alias("accuracy"),
    )


def classify_video_folder(
    videos: DataFrame,
    network: Network,
    model: Classifier,
    output_dir: str,
    decoder: VideoDecoder | None = None,
) -> DataFrame:
    """Classify every complete frame of every video.

    Writes ``predictions`` and ``damaged_videos``, and returns the predictions.
    """
    results = classify_videos(
        videos.select("video_id", "path", "content"), network, model, decoder
    )
    frames = quarantine_rejected_rows(
        results, f"{output_dir}/damaged_videos", "video_id", "path"
    )
    predictions = frames.select("video_id", "frame_no", "prediction", "predicted_label")
    return replace_table(predictions, f"{output_dir}/predictions")


def train_and_classify_folder(
    archives: DataFrame,
    uploads: DataFrame,
    class_folders: Mapping[str, str],
    network: Network,
    output_dir: str,
    reader: ImageReader = PNG_READER,
    width: int = FEATURE_DIM,
) -> DataFrame:
    """Run :func:`train_forest` on the archives, then :func:`classify_image_folder` with the model."""
    forest = train_forest(archives, output_dir, width)
    return classify_image_folder(
        uploads, class_folders, network, forest, output_dir, reader
    )


def train_and_classify_videos(
    archives: DataFrame,
    videos: DataFrame,
    network: Network,
    output_dir: str,
    decoder: VideoDecoder | None = None,
    width: int = FEATURE_DIM,
) -> DataFrame:
    """Run :func:`train_forest` on the archives, then :func:`classify_video_folder` with the model."""
    forest = train_forest(archives, output_dir, width)
    return classify_video_folder(videos, network, forest, output_dir, decoder)


def _write_predictions(
    scored_df: DataFrame, model: Classifier, output_dir: str
) -> DataFrame:
    label_cols = "label", model.label_index().alias("label_index")
    predictions = scored_df.select(
        "upload_id", "path", *label_cols, "prediction", "predicted_label"
    )
    return replace_table(predictions, f"{output_dir}/predictions")
