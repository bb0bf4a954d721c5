"""Streaming jobs that backfill from the tables in a data directory and run to completion."""

from pyspark.sql import DataFrame, SparkSession

from sightmill.queries import inputs
from sightmill.storage import new_staging_path
from sightmill.streaming import cameras, files, uploads
from sightmill.streaming.sources import replay_table


def classify_frame_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming camera frames and append one prediction per valid frame."""
    return cameras.classify_frame_stream(
        replay_table(spark, data_dir, "camera_frames"),
        inputs.network(spark, data_dir),
        inputs.read_forest(spark, data_dir),
        new_staging_path(spark, "frame_stream"),
    ).finish()


def stream_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update predicted label counts per camera and minute as frames arrive."""
    return cameras.count_labels_per_minute(
        replay_table(spark, data_dir, "camera_frames"),
        inputs.network(spark, data_dir),
        inputs.read_forest(spark, data_dir),
        new_staging_path(spark, "label_counts"),
    ).finish()


def classify_upload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest prediction for each path as images are uploaded or replaced."""
    return uploads.classify_upload_stream(
        replay_table(spark, data_dir, "new_images"),
        inputs.network(spark, data_dir),
        inputs.read_forest(spark, data_dir),
        new_staging_path(spark, "upload_stream"),
    ).finish()


def stream_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the forest's daily confusion matrix as labelled images arrive."""
    return uploads.count_confusions_per_day(
        replay_table(spark, data_dir, "new_images"),
        inputs.class_folders(spark, data_dir),
        inputs.network(spark, data_dir),
        inputs.read_forest(spark, data_dir),
        new_staging_path(spark, "daily_confusion"),
    ).finish()


def classify_video_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming video files and append one prediction per frame."""
    return files.classify_video_stream(
        replay_table(spark, data_dir, "video_files"),
        inputs.network(spark, data_dir),
        inputs.read_forest(spark, data_dir),
        new_staging_path(spark, "video_stream"),
    ).finish()


def ingest_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest vectors from incoming archives into a single feature store, by class."""
    archives = replay_table(spark, data_dir, "feature_archives")
    return files.ingest_archive_stream(
        archives, new_staging_path(spark, "archive_stream")
    ).finish()
