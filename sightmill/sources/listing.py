"""Distributed file listing, and file staging for Spark's path-based data sources."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    lit,
    octet_length,
    timestamp_millis,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sightmill.common.joins import LookupTable
from sightmill.common.sizing import create_small_df, get_target_partitions
from sightmill.session import prepare_workers
from sightmill.storage import (
    fetch_file,
    fetch_listing,
    materialize,
    new_staging_path,
    publish_file,
    qualify_path,
    write_new_file,
)

_ENTRY_SCHEMA = "path string, is_folder boolean, modified_ms bigint"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the relative ``path`` and ``modified`` time of each non-hidden file under ``root``.

    Names starting with a dot are hidden. The traversal is breadth-first, with the directories
    at each level distributed across the executors.
    """
    prepare_workers(spark)
    qualified_root = qualify_path(spark, root)
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prefix in (
            prefix for batch in batches for prefix in batch["prefix"].to_pylist()
        ):
            entries = [
                {
                    "path": prefix + entry.base_name,
                    "is_folder": not entry.is_file,
                    "modified_ms": (entry.mtime_ns or 0) // 10**6,
                }
                for entry in fetch_listing(f"{qualified_root}/{prefix}")
                if entry.type
                in (pyarrow.fs.FileType.File, pyarrow.fs.FileType.Directory)
                and not entry.base_name.startswith(".")
            ]
            yield pa.RecordBatch.from_pylist(entries, schema)

    files = create_small_df(spark, [], _ENTRY_SCHEMA)
    pending_dirs = create_small_df(spark, [("",)], "prefix string")
    n_pending = 1
    while n_pending:
        partitioned_dirs = pending_dirs.repartition(
            min(n_pending, get_target_partitions(spark))
        )
        level_entries = materialize(
            partitioned_dirs.mapInArrow(list_entries, _ENTRY_SCHEMA)
        )
        files = files.unionByName(level_entries.where("NOT is_folder"))
        pending_dirs = level_entries.where("is_folder").select(
            concat("path", lit("/")).alias("prefix")
        )
        n_pending = pending_dirs.count()
    return files.select("path", timestamp_millis("modified_ms").alias("modified"))


def read_file_content(
    spark: SparkSession, root: str, path_column: str = "path"
) -> Column:
    """Return a column of file contents, given a column of paths relative to ``root``."""
    qualified_root = qualify_path(spark, root)

    @arrow_udf("binary")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for path in (path for batch in batches for path in batch.to_pylist()):
            yield pa.array([fetch_file(f"{qualified_root}/{path}")], pa.binary())

    return read(path_column)


def stage_files(files: DataFrame, id_column: str) -> tuple[str, LookupTable]:
    """Write each non-empty ``content`` to a new staging directory, using its id as the file name.

    Returns the directory and a lookup table of all rows, with ``is_staged`` replacing ``content``.
    """
    spark = files.sparkSession
    prepare_workers(spark)
    staging_dir = qualify_path(spark, new_staging_path(spark, "staged_files"))
    write_new_file(spark, f"{staging_dir}/_STAGING", b"")
    n_subdirs = get_target_partitions(spark)

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_to_stage = batch.filter(batch["is_staged"])
            for file_id, content in zip(
                rows_to_stage[id_column].to_pylist(), rows_to_stage["content"]
            ):
                publish_file(
                    f"{staging_dir}/{file_id % n_subdirs}/{file_id}", content.as_py()
                )
            yield batch.drop_columns("content")

    flagged_files = files.withColumn(
        "is_staged", zeroifnull(octet_length("content")) > 0
    )
    file_metadata = flagged_files.mapInArrow(
        stage_partition, flagged_files.drop("content").schema
    )
    return staging_dir, LookupTable(
        file_metadata.dropDuplicates([id_column]), id_column
    )
