"""Read corpus tables and checkpoint intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sightmill.sources.tables import table_path
from sightmill.storage import materialize, get_size_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

# Below this size a table has too few row groups to keep every core busy.
_SMALL_TABLE_BYTES = 24 * 2**20
_BYTES_PER_TASK = 2**19
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, repartitioning small tables for parallelism."""
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    size_bytes = get_size_bytes(spark, path)
    n_tasks = min(size_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and size_bytes < _SMALL_TABLE_BYTES
        else df
    )


def store(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its shuffle files.

    Shuffle files would otherwise remain until garbage collection and accumulate in long jobs.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP, None)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        # A DataFrame reads the setting when it is created.
        return materialize(df.select("*"))
    finally:
        if previous_value is None:
            conf.unset(_SHUFFLE_CLEANUP)
        else:
            conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`store` wrapper whose checkpoints are deleted when the block exits normally."""
    checkpoint_paths = []

    def checkpoint_and_track(df: DataFrame) -> DataFrame:
        checkpointed_df = store(df)
        checkpoint_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed_df

    yield checkpoint_and_track
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, checkpoint_paths):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
