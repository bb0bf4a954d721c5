"""Feature vector validation and cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_size,
    arrow_udf,
    coalesce,
    lit,
)

from sightmill.functions.arrow import list_array_to_matrix
from sightmill.functions.columns import as_column
from sightmill.session import prepare_workers

# Output dimension of ResNet-18's average-pooling layer.
FEATURE_DIM = 512
# Norms are clamped to this minimum so that a zero vector has cosine similarity 0 with any vector.
MIN_NORM = 1e-6

_ROW_BATCH_SIZE = 64


def all_finite(vector: Column | str) -> Column:
    """Check that a non-empty array contains no null, NaN or infinity. Never returns null.

    Spark sorts NaN above infinity, and ``array_contains`` returns null when an array has a null
    and no match. Unlike ``exists`` with a lambda, ``array_max`` and ``array_contains`` both
    support whole-stage code generation.
    """
    infinity = lit(math.inf).cast("float")
    is_finite = (array_max(vector) < infinity) & ~array_contains(vector, -infinity)
    return coalesce(is_finite, lit(False))


def is_valid_vector(vector: Column | str, dim: int = FEATURE_DIM) -> Column:
    """Check that a vector has exactly ``dim`` elements, all finite. Never returns null."""
    return array_size(vector).eqNullSafe(dim) & all_finite(vector)


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute float64 dot products along the last axis, broadcasting over the other axes.

    Each product is computed independently, so equal vectors give bitwise identical results. Rows
    are upcast in small batches so that the copies fit in the CPU cache.
    """
    result = np.empty(np.broadcast_shapes(left.shape, right.shape)[:-1])
    for start in range(0, len(result), _ROW_BATCH_SIZE):
        rows = slice(start, start + _ROW_BATCH_SIZE)
        operands = (
            array if len(array) == 1 else array[rows] for array in (left, right)
        )
        np.vecdot(*operands, dtype=np.float64, out=result[rows])
    return result


def lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, clamped to at least ``MIN_NORM``."""
    return np.maximum(np.sqrt(rowwise_dot(matrix, matrix)), MIN_NORM)


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute the cosine similarity of two array columns.

    The result is null unless both vectors are finite and have the same dimension.
    """
    prepare_workers(SparkSession.active())
    return arrow_udf(_cosine_similarities, "double")(as_column(left), as_column(right))


def _cosine_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    left_dims, right_dims = (
        pc.list_value_length(array).fill_null(0).to_numpy() for array in (left, right)
    )
    result = np.full(len(left), np.nan)
    for dim in np.unique(left_dims[left_dims > 0]):
        mask = (left_dims == dim) & (right_dims == dim)
        a, b = (list_array_to_matrix(array, mask) for array in (left, right))
        with np.errstate(invalid="ignore"):
            result[mask] = rowwise_dot(a, b) / (lengths(a) * lengths(b))
    return pa.array(result, mask=np.isnan(result))
