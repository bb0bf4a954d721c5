"""Running Arrow code over texts in batches of bounded size, and adding its results to a table."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sightmill.session import prepare_workers

BATCH_BYTES = 2 * 2**20
# What a row costs beside its text, so that a batch of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 64


def rebatch(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``n_bytes``, measured on the first column.

    That column holds strings or lists and no nulls. A longer row is never cut.
    """
    pending, room = [], n_bytes
    for batch in batches:
        measure = (
            pc.list_value_length
            if pa.types.is_list(batch[0].type)
            else pc.binary_length
        )
        edges = lengths_to_offsets(
            measure(batch[0]).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(edges, edges[start] + room)), len(batch))
            pending.append(batch.slice(start, stop - start))
            room -= edges[stop] - edges[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(pending)
                pending, room = [], n_bytes
    if pending:
        yield pa.concat_batches(pending)


def add_arrow_columns(
    table: DataFrame,
    compute: Callable[[pa.RecordBatch], Mapping],
    fields: str,
    **inputs: Column,
) -> DataFrame:
    """Add the columns declared in ``fields``, which ``compute`` derives from batches of ``inputs``.

    Only the inputs travel to Python, batched by the first of them as in :func:`rebatch`.
    """
    prepare_workers(table.sparkSession)
    record = StructType.fromDDL(fields)
    schema = to_arrow_schema(record)

    @arrow_udf(record)
    def computed(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch(map(pa.RecordBatch.from_struct_array, rows)):
            yield pa.RecordBatch.from_pydict(compute(batch), schema).to_struct_array()

    return expand_struct(table, computed(make_struct(**inputs)))


def expand_struct(table: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns of the same names.

    The struct passes through a generator, which keeps the optimizer from copying a costly
    expression into every filter and column that uses one of its fields.
    """
    name = temp_column_name()
    unpacked = table.withColumn(name, explode(array(record)))
    fields = unpacked.schema[name].dataType.names
    return unpacked.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def make_struct(**fields: Column) -> Column:
    """A struct of the named columns."""
    return struct(*(column.alias(name) for name, column in fields.items()))


def temp_column_name() -> str:
    """A name for a working column that no caller's table has."""
    return f"_{uuid.uuid4().int}"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, ..., start + length - 1`` of all runs, one run after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
