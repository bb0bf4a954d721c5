"""Input tables and their schemas. Each table is a file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_FILE_COLUMNS = "path string, modified_at timestamp_ntz, content binary"

SCHEMAS = {
    "image_files": f"image_id bigint, {_FILE_COLUMNS}",
    "new_images": f"upload_id bigint, {_FILE_COLUMNS}, received_at timestamp_ntz",
    "video_files": f"video_id bigint, {_FILE_COLUMNS}",
    "feature_archives": f"archive_id bigint, {_FILE_COLUMNS}",
    "camera_frames": (
        "camera_id bigint, frame_no bigint, captured_at timestamp_ntz, received_at timestamp_ntz,"
        " height int, width int, pixels binary"
    ),
    "feature_samples": (
        "sample_id bigint, collection string, label string, features array<float>,"
        " extracted_at timestamp_ntz"
    ),
    "sample_pairs": "sample_a bigint, sample_b bigint",
    "class_folders": "folder string, label string",
    "net_filters": "feature_no bigint, bias float, weights array<float>",
    "model_labels": "model string, class_index int, label string",
    "linear_weights": "model string, class_index int, intercept double, weights array<double>",
    "forest_nodes": (
        "tree_no int, node_no int, feature_no bigint, threshold double, left_no int, right_no int,"
        " class_shares array<double>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
