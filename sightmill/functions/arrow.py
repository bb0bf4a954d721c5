"""Vectorized conversions between Arrow list columns and NumPy matrices."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def list_array_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, row_mask: np.ndarray | None = None
) -> np.ndarray:
    """Convert equal-length, non-null lists to matrix rows, optionally filtered by ``row_mask``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    if row_mask is not None and not row_mask.all():
        vectors = vectors.filter(row_mask)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a list column."""
    n_rows, width = matrix.shape
    offsets = pa.array(np.arange(n_rows + 1) * width, pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def ndarrays_to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert arrays of any shape to a list column with one flattened array per row."""
    offsets = pa.array(np.cumsum([0, *(array.size for array in arrays)]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([array.ravel() for array in arrays])
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about ``target_rows`` rows."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= target_rows:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def scatter_with_nulls(values: pa.Array, valid_mask: np.ndarray) -> pa.Array:
    """Place ``values``, in order, where ``valid_mask`` is true, and fill the rest with nulls."""
    if valid_mask.all():
        return values
    return values.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))
