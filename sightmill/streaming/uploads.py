"""Streaming jobs for image uploads. Results are unaffected by arrival order or duplicates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, when

from sightmill.common.rejects import (
    ERROR_COLUMN,
    filter_valid_rows,
    select_rejected_rows,
)
from sightmill.models.classifier import Classifier
from sightmill.models.networks import Network
from sightmill.operators.evaluation import confusion_cells
from sightmill.operators.image_map import PNG_READER, ImageReader
from sightmill.operators.images import embed_images
from sightmill.operators.scoring import UPLOAD_KEY, classify_uploads
from sightmill.sources.folders import filter_labelled_files
from sightmill.sources.upsert_table import UpsertTable
from sightmill.storage import cached
from sightmill.streaming.sinks import StreamJob, append_batch, start_stream


def classify_upload_stream(
    uploads: DataFrame,
    network: Network,
    model: Classifier,
    output: str,
    every: str | None = None,
    reader: ImageReader = PNG_READER,
) -> StreamJob:
    """Maintain ``current_labels``, the predicted label of the latest decodable upload per path.

    The state store holds the latest record per path, so each micro-batch upserts only the
    affected paths and never reads the table. Duplicates cannot change the latest record, so only
    undecodable uploads are tracked by ID; each is written to ``rejected_uploads`` exactly once.
    """
    table = get_current_labels_table(uploads.sparkSession, output)
    classified_df = model.classify(embed_images(uploads, network, reader, UPLOAD_KEY))
    # Group each undecodable upload separately so it is reported without replacing a valid record.
    reject_id = when(col(ERROR_COLUMN).isNotNull(), col("upload_id")).alias("reject_id")
    latest = F.max(
        struct("modified_at", "upload_id", "predicted_label", ERROR_COLUMN)
    ).alias("latest")
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across replays.
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    latest_df = (
        classified_df.withColumn("batch_time", current_timestamp())
        .groupBy("path", reject_id)
        .agg(latest, is_new)
        .select("path", "latest.*", "is_new")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.upsert(filter_valid_rows(batch_df), batch_id)
            rejected_df = select_rejected_rows(
                batch_df.filter("is_new"), "upload_id", "path"
            )
            append_batch(rejected_df, f"{output}/rejected_uploads", batch_id)

    return StreamJob(start_stream(latest_df, write_batch, output, every), table.read)


def get_current_labels_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table maintained by :func:`classify_upload_stream`."""
    schema = "path string, upload_id bigint, modified_at timestamp_ntz, predicted_label string"
    return UpsertTable(spark, f"{output}/current_labels", schema, ["path"])


def count_confusions_per_day(
    uploads: DataFrame,
    class_folders: Mapping[str, str],
    network: Network,
    model: Classifier,
    output: str,
    every: str | None = None,
    reader: ImageReader = PNG_READER,
) -> StreamJob:
    """Maintain ``daily_confusion``, the confusion matrix of labelled uploads per date received."""
    classified_df = classify_uploads(
        filter_labelled_files(uploads, class_folders), network, model, reader
    )
    received_on = col("received_at").cast("date").alias("received_on")
    counts_df = confusion_cells(filter_valid_rows(classified_df), [received_on])
    table = get_daily_confusion_table(uploads.sparkSession, output)
    return StreamJob(start_stream(counts_df, table.upsert, output, every), table.read)


def get_daily_confusion_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table maintained by :func:`count_confusions_per_day`."""
    schema = "received_on date, actual string, predicted string, n bigint"
    key_columns = ["received_on", "actual", "predicted"]
    return UpsertTable(spark, f"{output}/daily_confusion", schema, key_columns)
