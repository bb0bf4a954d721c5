"""Queries on recorded videos and on stored camera frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from sightmill.common.rejects import (
    ERROR_COLUMN,
    filter_valid_rows,
    select_rejected_rows,
)
from sightmill.functions.video_decoders import VideoDecoder, decode_recording
from sightmill.operators import videos
from sightmill.operators.scoring import classify_frames, classify_videos
from sightmill.operators.timelines import find_label_runs, get_top_labels
from sightmill.plans.extraction import store_frame_features
from sightmill.queries import inputs
from sightmill.sources.tables import read_table
from sightmill.storage import new_staging_path, replace_table


def extract_video_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of BGR pixels per complete frame; list corrupt files in ``damaged_videos``."""
    files = read_table(spark, data_dir, "video_files")
    corrupt_videos = select_rejected_rows(
        videos.parse_frame_stack_headers(files), "video_id", "path", "n_frames"
    )
    replace_table(
        corrupt_videos, f"{new_staging_path(spark, 'video_frames')}/damaged_videos"
    )
    return filter_valid_rows(
        videos.extract_video_frames(files.select("video_id", "content"))
    )


def extract_compressed_video_frames(
    spark: SparkSession, data_dir: str, decoder: VideoDecoder = decode_recording
) -> DataFrame:
    """Extract frames with ``decoder`` and list corrupt files in ``damaged_videos``.

    The default decoder supports both MP4 and frame stacks.
    """
    files = read_table(spark, data_dir, "video_files").drop("modified_at")
    corrupt_videos = videos.find_corrupt_videos(files, decoder)
    replace_table(
        corrupt_videos, f"{new_staging_path(spark, 'video_frames')}/damaged_videos"
    )
    return filter_valid_rows(videos.extract_video_frames(files.drop("path"), decoder))


def scan_video_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's status and number of complete frames without decoding any frames."""
    metadata = videos.parse_frame_stack_headers(
        read_table(spark, data_dir, "video_files")
    )
    status = coalesce(ERROR_COLUMN, lit("ok")).alias("status")
    return metadata.select("video_id", "path", "n_frames", status)


def embed_video_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every frame and store the features so downstream models can skip decoding."""
    files = inputs.read_media(spark, data_dir, "video_files")
    network = inputs.network(spark, data_dir)
    return store_frame_features(
        files, network, new_staging_path(spark, "frame_features")
    )


def video_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pretrained forest's most frequent frame prediction for each video."""
    files = inputs.read_media(spark, data_dir, "video_files").select(
        "video_id", "content"
    )
    network = inputs.network(spark, data_dir)
    forest = inputs.read_forest(spark, data_dir)
    return get_top_labels(classify_videos(files, network, forest))


def camera_label_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive frames with the same predicted label for each camera."""
    frames = inputs.read_media(spark, data_dir, "camera_frames").drop(
        "captured_at", "received_at"
    )
    network = inputs.network(spark, data_dir)
    forest = inputs.read_forest(spark, data_dir)
    return find_label_runs(filter_valid_rows(classify_frames(frames, network, forest)))
