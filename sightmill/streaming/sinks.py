"""Helpers for starting streaming queries and writing micro-batches idempotently.

On restart, Spark replays the uncommitted micro-batch with the same batch ID and rows.
Each write overwrites a directory named after that ID, so no rows are lost or duplicated.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sightmill.common.sizing import create_small_df
from sightmill.storage import list_folder, replace_table

# Duplicates can arrive arbitrarily late, so state is never evicted and must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed under ``output``.

    ``every`` is the trigger interval (e.g. ``"10 seconds"``). Without it, the query processes
    all available data and stops. ``STATE_SETTINGS`` apply only to this query and do not
    override values already set on the session.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    conf = stream_df.sparkSession.conf
    sc = stream_df.sparkSession.sparkContext
    defaults = dict(STATE_SETTINGS)
    if sc.master.startswith("local"):
        # State partitions are never coalesced, and Spark's default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [key for key in defaults if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, defaults[key])
        return writer.start(checkpointLocation=f"{output}/checkpoint")
    finally:
        for key in unset_keys:
            conf.unset(key)


def append_batch(
    batch_df: DataFrame, path: str, batch_id: int, *partition_by: str
) -> None:
    """Append a micro-batch to a Parquet table partitioned by ``batch``."""
    replace_table(batch_df, f"{path}/batch={batch_id}", *partition_by)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches written by :func:`append_batch`, or return an empty DataFrame if none exist."""
    empty_df = create_small_df(spark, [], schema)
    if not list_folder(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)
