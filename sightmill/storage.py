"""Shared storage helpers for table output and intermediate results that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Tasks access storage through Arrow, which does not use Spark's Hadoop credentials or endpoints.
# Pass a configured file system if those are needed; None infers one from the path's scheme.
TaskFileSystem = pyarrow.fs.FileSystem | None

_TABLE_FILE_PATTERN = r"_.*|\.?part-.*|\w+=.*"
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all machines of the cluster see, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="sightmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique staging path in the shared directory."""
    return f"{get_shared_folder(spark)}/sightmill/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so its rows and partitions are stable."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def replace_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet in overwrite mode and return it read back from storage.

    Only a complete or partially written table is overwritten. Any other content raises an error.
    """
    spark = df.sparkSession
    if not is_committed(spark, path):
        require_only_expected_files(spark, path, _TABLE_FILE_PATTERN)
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def require_only_expected_files(
    spark: SparkSession, path: str, allowed_pattern: str
) -> None:
    """Raise if ``path`` contains an entry whose name does not match ``allowed_pattern``."""
    for name in list_folder(spark, path):
        if not re.fullmatch(allowed_pattern, name):
            raise FileExistsError(f"{path} holds {name!r}, which is not earlier output")


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a ``_SUCCESS`` marker from a completed write."""
    file_system, success_marker = _resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    return file_system.exists(success_marker)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute ``path`` with its scheme, so it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


@contextmanager
def publishing(
    qualified_path: str, file_system: TaskFileSystem = None
) -> Iterator[pyarrow.NativeFile]:
    """Open an output stream inside a task, given a path from :func:`qualify_path`.

    Writes to a temporary file and renames it on success, so failed or retried tasks are safe.
    """
    file_system, path = _resolve_arrow_path(qualified_path, file_system)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, path)


def publish_file(
    qualified_path: str, content: bytes, file_system: TaskFileSystem = None
) -> None:
    """Write in-memory ``content`` to a file using :func:`publishing`."""
    with publishing(qualified_path, file_system) as stream:
        stream.write(content)


def open_file(
    qualified_path: str, file_system: TaskFileSystem = None
) -> pyarrow.NativeFile:
    """Open a file for reading inside a task, given a path from :func:`qualify_path`."""
    file_system, path = _resolve_arrow_path(qualified_path, file_system)
    return file_system.open_input_file(path)


def fetch_file(qualified_path: str, file_system: TaskFileSystem = None) -> bytes:
    """Read an entire file using :func:`open_file`."""
    with open_file(qualified_path, file_system) as stream:
        return stream.read()


def fetch_listing(qualified_path: str) -> list[pyarrow.fs.FileInfo]:
    """List a directory non-recursively inside a task, given a path from :func:`qualify_path`."""
    file_system, path = _resolve_arrow_path(qualified_path, None)
    return file_system.get_file_info(pyarrow.fs.FileSelector(path))


def _resolve_arrow_path(
    qualified_path: str, file_system: TaskFileSystem
) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for use in Python workers, which cannot call Hadoop."""
    root, path = re.fullmatch(
        r"([^:/]+:(?://[^/]*)?)(/.*)", qualified_path, re.DOTALL
    ).groups()
    if file_system is not None:
        # Arrow's object stores take the bucket as the first segment of the path.
        bucket = (
            root.partition("//")[2] if file_system.type_name in ("s3", "gcs") else ""
        )
        return file_system, bucket + path
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", root) + quote(path))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark would use to access ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
