"""Stateless streaming jobs for video files and feature archives."""

from pyspark.sql import DataFrame, SparkSession

from sightmill.common.rejects import filter_valid_rows, select_rejected_rows
from sightmill.functions.vectors import FEATURE_DIM
from sightmill.functions.video_decoders import VideoDecoder
from sightmill.models.classifier import Classifier
from sightmill.models.networks import Network
from sightmill.operators.scoring import classify_videos
from sightmill.sources.archives import read_archive_vectors
from sightmill.sources.feature_store import CLASS_KEY, class_key
from sightmill.storage import cached
from sightmill.streaming.sinks import (
    StreamJob,
    append_batch,
    read_batches,
    start_stream,
)


def classify_video_stream(
    videos: DataFrame,
    network: Network,
    model: Classifier,
    output: str,
    every: str | None = None,
    decoder: VideoDecoder | None = None,
) -> StreamJob:
    """Append each frame's class to ``predictions`` and corrupt files to ``damaged_videos``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(classify_videos(batch_df, network, model, decoder)) as frames:
            append_batch(
                filter_valid_rows(frames).drop("path"),
                f"{output}/predictions",
                batch_id,
            )
            append_batch(
                select_rejected_rows(frames, "video_id", "path"),
                f"{output}/damaged_videos",
                batch_id,
            )

    query = start_stream(
        videos.select("video_id", "path", "content"), write_batch, output, every
    )
    return StreamJob(query, lambda: read_video_predictions(videos.sparkSession, output))


def read_video_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions written so far by :func:`classify_video_stream`."""
    schema_ddl = (
        "video_id bigint, frame_no bigint, prediction int, predicted_label string"
    )
    return read_batches(spark, f"{output}/predictions", schema_ddl)


def ingest_archive_stream(
    archives: DataFrame, output: str, every: str | None = None, width: int = FEATURE_DIM
) -> StreamJob:
    """Append vectors to ``features``, partitioned by class, and errors to ``archive_rejects``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(read_archive_vectors(batch_df, width)) as entries:
            vectors = (
                filter_valid_rows(entries)
                .drop("path", "member")
                .select("*", class_key())
            )
            append_batch(vectors, f"{output}/features", batch_id, CLASS_KEY)
            rejects = select_rejected_rows(
                entries, "archive_id", "path", "member", "position"
            )
            append_batch(rejects, f"{output}/archive_rejects", batch_id)

    query = start_stream(
        archives.select("archive_id", "path", "content"), write_batch, output, every
    )
    return StreamJob(
        query, lambda: read_ingested_vectors(archives.sparkSession, output)
    )


def read_ingested_vectors(spark: SparkSession, output: str) -> DataFrame:
    """Read the vectors written so far by :func:`ingest_archive_stream`."""
    schema_ddl = (
        "archive_id bigint, label string, position bigint, features array<float>"
    )
    return read_batches(spark, f"{output}/features", schema_ddl)
