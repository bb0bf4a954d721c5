"""Streaming jobs for raw camera frames.

Frames are embedded and classified map-side. Only their keys and labels are shuffled, partitioned
by camera and frame number to avoid skew from a busy camera. There is no watermark, so each frame
is counted exactly once, even if it arrives late or is duplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    month,
    year,
)

from sightmill.common.rejects import filter_valid_rows, select_rejected_rows
from sightmill.models.classifier import Classifier
from sightmill.models.networks import Network
from sightmill.operators.scoring import FRAME_KEY, classify_frames
from sightmill.sources.upsert_table import UpsertTable
from sightmill.storage import cached
from sightmill.streaming.sinks import (
    StreamJob,
    append_batch,
    read_batches,
    start_stream,
)


def classify_frame_stream(
    frames: DataFrame,
    network: Network,
    model: Classifier,
    output: str,
    every: str | None = None,
) -> StreamJob:
    """Append valid frames' classes to ``predictions`` and invalid frames to ``rejected_frames``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_batch(filter_valid_rows(batch_df), f"{output}/predictions", batch_id)
            append_batch(
                select_rejected_rows(batch_df, *FRAME_KEY),
                f"{output}/rejected_frames",
                batch_id,
            )

    query = start_stream(
        classify_frames(frames, network, model), write_batch, output, every
    )
    return StreamJob(query, lambda: read_frame_predictions(frames.sparkSession, output))


def read_frame_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions written so far by :func:`classify_frame_stream`."""
    schema_ddl = (
        "camera_id bigint, frame_no bigint, captured_at timestamp_ntz, prediction int,"
        " predicted_label string"
    )
    return read_batches(spark, f"{output}/predictions", schema_ddl)


def count_labels_per_minute(
    frames: DataFrame,
    network: Network,
    model: Classifier,
    output: str,
    every: str | None = None,
) -> StreamJob:
    """Upsert frame counts per camera, capture minute and predicted label into ``label_counts``."""
    timestamped_frames = frames.filter(col("captured_at").isNotNull())
    # Truncate by rebuilding the timestamp, because date_trunc would apply a time zone conversion.
    timestamp_parts = (
        extract("captured_at") for extract in (year, month, day, hour, minute)
    )
    minute_start = make_timestamp_ntz(*timestamp_parts, lit(0)).alias("minute_start")
    counts = (
        filter_valid_rows(classify_frames(timestamped_frames, network, model))
        .groupBy("camera_id", minute_start, "predicted_label")
        .agg(count("*").alias("n_frames"))
    )
    table = get_label_counts_table(frames.sparkSession, output)
    return StreamJob(start_stream(counts, table.upsert, output, every), table.read)


def get_label_counts_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the upsert table maintained by :func:`count_labels_per_minute`."""
    schema_ddl = "camera_id bigint, minute_start timestamp_ntz, predicted_label string, n_frames bigint"
    key_columns = ["camera_id", "minute_start", "predicted_label"]
    return UpsertTable(spark, f"{output}/label_counts", schema_ddl, key_columns)
