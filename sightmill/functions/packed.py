"""Lossless compression of vectors into one binary value each, for shuffles and sorts.

Spark keeps arrays uncompressed while sorting, and compresses them only lightly in a shuffle.
A packed vector is about the same size as it is in a Parquet file.
"""

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import BinaryType

from sightmill.functions.arrow import list_array_to_matrix
from sightmill.session import prepare_workers

# The NumPy dtype character code, followed by the element count.
_HEADER = struct.Struct("<cI")


def pack_features(df: DataFrame) -> DataFrame:
    """Pack the ``features`` column of equal-length, non-null vectors, unless already packed."""
    if df.schema["features"].dataType == BinaryType():
        return df
    prepare_workers(df.sparkSession)

    def pack_batches(batches):
        for batch in batches:
            field_index = batch.schema.get_field_index("features")
            yield batch.set_column(
                field_index, "features", pack(list_array_to_matrix(batch["features"]))
            )

    schema = df.withColumn("features", lit(None).cast("binary")).schema
    return df.mapInArrow(pack_batches, schema)


def pack(matrix: np.ndarray) -> pa.BinaryArray:
    """Compress each row separately, using byte stream split encoding followed by zstd."""
    n_rows, width = matrix.shape
    header = _HEADER.pack(matrix.dtype.char.encode(), width)
    codec = pa.Codec("zstd")
    byte_view = (
        np.ascontiguousarray(matrix)
        .view(np.uint8)
        .reshape(n_rows, width, matrix.itemsize)
    )
    compressed_rows = (
        codec.compress(row.T.tobytes(), asbytes=True) for row in byte_view
    )
    return pa.array([header + row for row in compressed_rows], pa.binary())


def unpack(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert packed or unpacked vectors of the same dtype and length to the rows of a matrix."""
    if vectors.type not in (pa.binary(), pa.large_binary()):
        return list_array_to_matrix(vectors)
    rows = vectors.to_pylist()
    codec = pa.Codec("zstd")
    if not rows:
        return np.empty((0, 0), np.float32)
    dtype_char, width = _HEADER.unpack_from(rows[0])
    matrix = np.empty((len(rows), width), dtype_char.decode())
    itemsize = matrix.itemsize
    decompressed = (
        codec.decompress(row[_HEADER.size :], itemsize * width, asbytes=True)
        for row in rows
    )
    byte_planes = np.frombuffer(b"".join(decompressed), np.uint8).reshape(
        len(rows), itemsize, width
    )
    for byte_index in range(itemsize):
        matrix.view(np.uint8)[:, byte_index::itemsize] = byte_planes[:, byte_index]
    return matrix
