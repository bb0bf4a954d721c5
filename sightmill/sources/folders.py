"""Read folders of files into DataFrames and derive class labels from file paths.

Paths are relative to the input root, in the form ``collection/folder/name``.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    try_element_at,
    url_decode,
    when,
    xxhash64,
)

from sightmill.common.rejects import ERROR_COLUMN
from sightmill.common.sizing import collect_bounded, get_target_partitions
from sightmill.functions.columns import nested_literal
from sightmill.sources.listing import read_file_content, list_files, stage_files
from sightmill.storage import qualify_path

# Default mapping from class folder name to label.
CLASS_FOLDERS = {
    "Doors": "door",
    "Faces": "face",
    "Stairs": "stairs",
    "Pedestrians": "pedestrian",
}
MAX_CLASS_FOLDERS = 100_000

_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"


def load_class_folders(class_folders: DataFrame) -> dict[str, str]:
    """Collect a DataFrame into a mapping from ``folder`` to ``label``."""
    rows = collect_bounded(class_folders, MAX_CLASS_FOLDERS, "class folders")
    return {row.folder: row.label for row in rows}


def label_from_path(
    class_folders: Mapping[str, str], path: Column | str = "path"
) -> Column:
    """Return the label of a non-hidden file directly inside a class folder, or null otherwise."""
    segments = split(path, "/")
    is_eligible = (size(segments) == 3) & ~get(segments, 2).startswith(".")
    label_map = nested_literal(dict(class_folders), "map<string,string>")
    return when(is_eligible, try_element_at(label_map, get(segments, 1)))


def filter_labelled_files(
    files: DataFrame, class_folders: Mapping[str, str]
) -> DataFrame:
    """Add ``label`` and drop unlabelled files. File extension and content are ignored."""
    return files.withColumn("label", label_from_path(class_folders)).filter(
        col("label").isNotNull()
    )


def require_labelled_files(files: DataFrame, class_folders: Mapping[str, str]) -> None:
    """Raise if files exist but none has a label, which suggests an incorrect root."""
    paths = files.select("path")
    if filter_labelled_files(paths, class_folders).isEmpty() and (
        example := paths.first()
    ):
        raise ValueError(
            f"no file lies directly in a class folder; one path is {example.path!r}"
        )


def get_root_name(spark: SparkSession, root: str) -> str:
    """Return the last segment of a folder's absolute path."""
    return qualify_path(spark, root).rstrip("/").rpartition("/")[2]


def prefix_paths(
    prefix: str, files: DataFrame, only_depth: int | None = None
) -> DataFrame:
    """Prepend the folder ``prefix`` to all paths, or only to those with ``only_depth`` segments."""
    path = concat(lit(f"{prefix}/"), "path")
    if only_depth:
        path = when(size(split("path", "/")) == only_depth, path).otherwise(col("path"))
    return files.withColumn("path", path)


def read_files(
    spark: SparkSession, root: str, id_column: str, suffix: str = ""
) -> DataFrame:
    """Read the id, path, mtime and content of files under ``root`` that end in ``suffix``.

    The id is a hash of the path and mtime, so an overwritten file counts as a new upload. Only
    hidden names (those starting with a dot) are skipped.
    """
    files = _scan_files(spark, root, "binaryFile", suffix)
    scanned_files = files.select(
        *_file_metadata_columns(id_column, *_path_and_mtime_columns(spark, root)),
        "content",
    )
    return scanned_files.unionByName(
        _read_skipped_files(spark, root, id_column, suffix)
    )


def read_photos(
    spark: SparkSession, root: str, id_column: str = "image_id"
) -> DataFrame:
    """Like :func:`read_files`, but decode the files in the JVM with Spark's image data source.

    Supports JPEG, PNG, GIF and BMP. Returns ``height``, ``width``, ``pixels`` and ``problem``
    instead of ``content``; pass ``BGR_PIXEL_READER`` to the image operators for this schema.
    """
    metadata_columns = _file_metadata_columns(
        id_column, *_path_and_mtime_columns(spark, root)
    )
    scanned_images = _scan_files(spark, root, "image").select(
        *metadata_columns, *_decoded_image_columns()
    )
    return scanned_images.unionByName(
        decode_photos(_read_skipped_files(spark, root, id_column), id_column)
    )


def decode_photos(files: DataFrame, id_column: str) -> DataFrame:
    """Decode a DataFrame's ``content`` column like :func:`read_photos`, with one row per id.

    The image data source only reads from paths, so the files are first staged in shared storage.
    """
    staging_dir, file_lookup = stage_files(files, id_column)
    file_id = col("_metadata.file_name").cast("bigint").alias(id_column)
    decoded_images = _scan_files(files.sparkSession, staging_dir, "image").select(
        file_id, *_decoded_image_columns()
    )
    empty_files = file_lookup.table.filter("NOT is_staged").withColumn(
        ERROR_COLUMN, lit("no_content")
    )
    photos = file_lookup.attach_unique(decoded_images).unionByName(
        empty_files, allowMissingColumns=True
    )
    return photos.select(
        *files.drop("content").columns, "height", "width", "pixels", ERROR_COLUMN
    )


def _scan_files(
    spark: SparkSession, root: str, source_format: str, suffix: str = ""
) -> DataFrame:
    return spark.read.load(
        root, source_format, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    )


def _read_skipped_files(
    spark: SparkSession, root: str, id_column: str, suffix: str = ""
) -> DataFrame:
    """Read files that Spark's sources skip, such as empty files or a camera's ``_DSC0001.JPG``."""
    scanned_paths = _scan_files(spark, root, "binaryFile", suffix).select(
        _path_and_mtime_columns(spark, root)[0].alias("path")
    )
    listed_files = list_files(spark, root).filter(col("path").endswith(suffix))
    skipped_files = listed_files.join(scanned_paths, "path", "anti")
    return skipped_files.repartition(get_target_partitions(spark), "path").select(
        *_file_metadata_columns(id_column, col("path"), col("modified")),
        read_file_content(spark, root).alias("content"),
    )


def _decoded_image_columns() -> list[Column]:
    return [
        col("image.height"),
        col("image.width"),
        col("image.data").alias("pixels"),
        when(col("image.height") < 0, "unknown_format").alias(ERROR_COLUMN),
    ]


def _path_and_mtime_columns(spark: SparkSession, root: str) -> tuple[Column, Column]:
    """Return columns for a scanned file's path relative to ``root`` and its modification time."""
    # A plus sign is literal in a file URI, so escape it or url_decode would turn it into a space.
    decoded_uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    root_length = len(
        re.sub(_SCHEME_AND_HOST, "", qualify_path(spark, root)).rstrip("/")
    )
    path = substr(
        regexp_replace(decoded_uri, _SCHEME_AND_HOST, ""), lit(root_length + 2)
    )
    return path, col("_metadata.file_modification_time")


def _file_metadata_columns(id_column: str, path: Column, mtime: Column) -> list[Column]:
    """Return columns for a file's id, path and modification time in UTC."""
    return [
        xxhash64(path, mtime).alias(id_column),
        path.alias("path"),
        convert_timezone(None, lit("UTC"), mtime.cast("timestamp_ntz")).alias(
            "modified_at"
        ),
    ]
