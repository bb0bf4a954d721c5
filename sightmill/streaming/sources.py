"""Streaming sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from sightmill.sources.tables import SCHEMAS, read_table, table_path
from sightmill.storage import new_staging_path, get_size_bytes

# Per-core limit on the on-disk bytes read in a micro-batch. A single larger file can exceed it.
BATCH_BYTES_PER_CORE = 128 * 2**20


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the schema of ``table_name``."""
    max_bytes = bytes_per_batch or _default_batch_bytes(spark)
    return spark.readStream.load(
        path, "parquet", SCHEMAS[table_name], maxBytesPerTrigger=max_bytes
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    min_batches: int = 3,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a stored table for a backfill. Batch size is capped, so larger tables use more batches.

    The file source cannot split a file across micro-batches. Tables with many small files are
    streamed in place; others are first rewritten as smaller files in the shared staging directory.
    """
    max_bytes = bytes_per_batch or _default_batch_bytes(spark)
    df = read_table(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    n_files = len(df.inputFiles())
    n_batches = max(min_batches, math.ceil(get_size_bytes(spark, path) / max_bytes))
    if n_files < max(n_batches, 2):
        n_files = n_batches * spark.sparkContext.defaultParallelism
        path = new_staging_path(spark, table_name)
        df.repartition(n_files).write.parquet(path)
    # Add half a file of headroom so the byte limit does not narrowly exclude a batch's last file.
    target_bytes = math.ceil(
        get_size_bytes(spark, path) * (1 / min_batches + 0.5 / n_files)
    )
    return read_table_stream(spark, path, table_name, min(max_bytes, target_bytes))


def _default_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
