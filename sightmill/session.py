"""Session helpers. The library runs on any session; :func:`build_session` is a convenience."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from importlib import resources

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from sightmill.storage import new_staging_path, write_new_file

# Batch sizes and codegen limits tuned for this workload. Existing session values take precedence.
TUNING_DEFAULTS = {
    # Rows hold whole files or long vectors, so Spark's default batch sizes are far too large.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.inMemoryColumnarStorage.batchSize": "512",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    # The 4 MB default would limit each task to 32 photos and scan a small table in a single task.
    "spark.sql.files.openCostInBytes": "512k",
    # The JVM does not JIT-compile larger methods, so their feature loops would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# Static configs that can only be set when the session is created.
STARTUP_SETTINGS = {
    # Every sort, aggregation and broadcast allocates a full memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

CONCURRENT_JOBS = 8

_contexts_with_package = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session using ``STARTUP_SETTINGS``, overridden by ``settings``."""
    builder = SparkSession.builder.appName("sightmill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    tune_session(spark)
    return spark


def tune_session(spark: SparkSession) -> None:
    """Apply any ``TUNING_DEFAULTS`` that are not already set on an existing session."""
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors for use in Python stages, once per SparkContext."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        pending = [(__package__, resources.files(__package__))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                zip_file.writestr(name, entry.read_bytes())
    path = f"{new_staging_path(spark, 'package')}.zip"
    write_new_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)


def run_concurrently(
    spark: SparkSession,
    action: Callable,
    items: Iterable,
    max_workers: int = CONCURRENT_JOBS,
) -> list:
    """Run ``action`` on each item as concurrent Spark jobs and return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
