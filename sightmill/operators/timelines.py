"""Aggregate per-frame predictions by video or camera."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    min_by,
    struct,
    try_divide,
    when,
)

from sightmill.common.ordering import RANGE_PARTITION_COLUMN, add_range_partition_id

# Sentinel ``zone`` value that groups the partial runs at all partition boundaries for merging.
_BOUNDARY_MARKER = -1


def get_top_labels(frames: DataFrame, source_col: str = "video_id") -> DataFrame:
    """Return the most frequent predicted label per source, breaking ties by lowest code point.

    A source with no predictions in any of its rows gets zero counts and a null label.
    """
    counts = frames.groupBy(source_col, "predicted_label").agg(
        count("predicted_label").alias("n")
    )
    summary = counts.groupBy(source_col).agg(
        F.sum("n").alias("n_frames"),
        min_by("predicted_label", struct(-col("n"), "predicted_label")).alias(
            "top_label"
        ),
        F.max("n").alias("n_top"),
    )
    return summary.withColumn("top_share", try_divide("n_top", "n_frames"))


def find_label_runs(frames: DataFrame, source_col: str = "camera_id") -> DataFrame:
    """Return each source's maximal runs of the same predicted label, in ``frame_no`` order.

    Runs are first computed within evenly sized range partitions, which spreads a skewed source
    across tasks. Only the first and last run of each partition are then grouped and merged.
    """
    partitioned = add_range_partition_id(
        frames.select(source_col, "frame_no", "predicted_label"),
        [source_col],
        ["frame_no"],
    )
    partition_window = Window.partitionBy(source_col, RANGE_PARTITION_COLUMN)
    frame_window = partition_window.orderBy("frame_no")
    partial_runs = (
        _assign_run_ids(
            partitioned, frame_window, _matches_previous_label(frame_window), "piece"
        )
        .groupBy(source_col, RANGE_PARTITION_COLUMN, "piece", "predicted_label")
        .agg(
            F.min("frame_no").alias("first"),
            F.max("frame_no").alias("last"),
            count("*").alias("n"),
        )
    )

    is_first_run = col("piece") == 1
    is_last_run = col("piece") == F.max("piece").over(partition_window)
    merge_key = when(is_first_run | is_last_run, _BOUNDARY_MARKER).otherwise(
        col(RANGE_PARTITION_COLUMN)
    )
    keyed_runs = partial_runs.withColumn("zone", merge_key)
    merge_window = Window.partitionBy(source_col, "zone").orderBy("first")
    return (
        _assign_run_ids(
            keyed_runs,
            merge_window,
            is_first_run & _matches_previous_label(merge_window),
            "run",
        )
        .groupBy(source_col, "zone", "run", "predicted_label")
        .agg(
            F.min("first").alias("first_frame_no"),
            F.max("last").alias("last_frame_no"),
            F.sum("n").alias("n_frames"),
        )
        .select(
            source_col, "first_frame_no", "last_frame_no", "predicted_label", "n_frames"
        )
    )


def _matches_previous_label(window: WindowSpec) -> Column:
    return col("predicted_label").eqNullSafe(lag("predicted_label").over(window))


def _assign_run_ids(
    df: DataFrame, window: WindowSpec, continues_run: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based run id that increments where ``continues_run`` is false."""
    flagged = df.withColumn("_starts", ~continues_run)
    return flagged.withColumn(output_col, count_if("_starts").over(window)).drop(
        "_starts"
    )
