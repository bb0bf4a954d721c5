"""Read feature archives: NPZ files with one feature matrix, ``LABEL.npy``, per class.

Archives are parsed on the executors. Each member's header is validated before its data is
parsed, and the data is only interpreted as floats, so pickled objects are never loaded.
"""

import io
import lzma
import math
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    left,
    length,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from sightmill.common.rejects import ERROR_COLUMN
from sightmill.functions.arrow import matrix_to_list_array, scatter_with_nulls
from sightmill.functions.npy import read_npy_header
from sightmill.functions.vectors import FEATURE_DIM, all_finite
from sightmill.session import prepare_workers

# Archive-, member- and row-level error codes. The two EMPTY_* codes are informational.
UNREADABLE_ARCHIVE = "unreadable_archive"
MEMBER_PROBLEMS = ("not_an_array", "unreadable_member", "wrong_type", "wrong_shape")
NOT_FINITE = "not_finite"
EMPTY_ARCHIVE = "empty_archive"
EMPTY_MEMBER = "empty_member"

_NPY_SUFFIX = ".npy"
_ROWS_PER_BATCH = 4096
_ENTRY_SCHEMA = (
    f"member string, position bigint, features array<float>, {ERROR_COLUMN} string"
)
# Exceptions raised by zipfile, its decompressors and NumPy on corrupt input.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class _MemberChunk(NamedTuple):
    """A contiguous range of rows from a member's matrix, or an error code if there are none."""

    member: str | None
    problem: str | None = None
    first_position: int = 0
    vectors: np.ndarray | None = None

    @property
    def n_rows(self) -> int:
        return 1 if self.vectors is None else len(self.vectors)


def read_archives(archives: DataFrame, width: int = FEATURE_DIM) -> DataFrame:
    """Replace ``content`` with ``member``, ``position``, ``features`` and ``problem``.

    Returns one entry per matrix row, plus one for each empty or invalid archive or member.
    """
    prepare_workers(archives.sparkSession)
    passthrough_schema = archives.drop("content").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(_ENTRY_SCHEMA)])

    def unpack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, chunks in _iter_chunk_batches(batch["content"], width):
                source_indices = np.repeat(
                    row_indices, [chunk.n_rows for chunk in chunks]
                )
                passthrough_columns = [
                    batch[name].take(source_indices)
                    for name in passthrough_schema.names
                ]
                yield pa.record_batch(
                    [*passthrough_columns, *_to_arrow_columns(chunks, width)],
                    names=schema.names,
                )

    error_code = coalesce(ERROR_COLUMN, when(~all_finite("features"), NOT_FINITE))
    return archives.mapInArrow(unpack_archives, schema).withColumn(
        ERROR_COLUMN, error_code
    )


def read_archive_vectors(archives: DataFrame, width: int = FEATURE_DIM) -> DataFrame:
    """Return the vector and error entries, with ``label`` derived from the member name."""
    entries = read_archives(archives, width)
    is_empty = coalesce(col(ERROR_COLUMN).isin(EMPTY_ARCHIVE, EMPTY_MEMBER), lit(False))
    label = left("member", length("member") - len(_NPY_SUFFIX))
    return entries.filter(~is_empty).withColumn("label", label)


def summarize_archives(entries: DataFrame, key: str = "archive_id") -> DataFrame:
    """Return each archive's ``readable`` flag and its member and vector counts by status."""
    error_code = col(ERROR_COLUMN)
    is_first_in_member = col("member").isNotNull() & (zeroifnull("position") == 0)
    return entries.groupBy(key).agg(
        (count_if(error_code == UNREADABLE_ARCHIVE) == 0).alias("readable"),
        count_if(is_first_in_member).alias("n_members"),
        count_if(error_code == EMPTY_MEMBER).alias("n_empty_members"),
        count_if(error_code.isin(*MEMBER_PROBLEMS)).alias("n_rejected_members"),
        count_if(error_code.isNull()).alias("n_vectors"),
        count_if(error_code == NOT_FINITE).alias("n_rejected_vectors"),
    )


def _iter_chunk_batches(
    contents: pa.Array, width: int
) -> Iterator[tuple[list[int], list[_MemberChunk]]]:
    """Yield similarly sized batches of archive chunks with their row indices in ``contents``."""
    row_indices, chunks, n_rows = [], [], 0
    for row_index, content in enumerate(contents):
        for chunk in _read_archive(content.as_py(), width):
            row_indices.append(row_index)
            chunks.append(chunk)
            n_rows += chunk.n_rows
            if n_rows >= _ROWS_PER_BATCH:
                yield row_indices, chunks
                row_indices, chunks, n_rows = [], [], 0
    if chunks:
        yield row_indices, chunks


def _to_arrow_columns(chunks: list[_MemberChunk], width: int) -> list[pa.Array]:
    chunk_indices = np.repeat(
        np.arange(len(chunks)), [chunk.n_rows for chunk in chunks]
    )
    members = pa.array([chunk.member for chunk in chunks], pa.string()).take(
        chunk_indices
    )
    error_codes = pa.array([chunk.problem for chunk in chunks], pa.string()).take(
        chunk_indices
    )
    null_mask = np.array([chunk.vectors is None for chunk in chunks])[chunk_indices]
    positions = np.concatenate(
        [chunk.first_position + np.arange(chunk.n_rows) for chunk in chunks]
    )
    matrices = [chunk.vectors for chunk in chunks if chunk.vectors is not None]
    with np.errstate(over="ignore", invalid="ignore"):
        matrix = np.concatenate([np.empty((0, width)), *matrices], dtype=np.float32)
    features = scatter_with_nulls(matrix_to_list_array(matrix), ~null_mask)
    return [members, pa.array(positions, mask=null_mask), features, error_codes]


def _read_archive(content: bytes | None, width: int) -> Iterator[_MemberChunk]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except _CORRUPTION_ERRORS:
        yield _MemberChunk(None, UNREADABLE_ARCHIVE)
        return
    if not archive.infolist():
        yield _MemberChunk(None, EMPTY_ARCHIVE)
    for member in archive.infolist():
        try:
            yield from _read_member(archive, member, width)
        except _CORRUPTION_ERRORS:
            yield _MemberChunk(member.filename, "unreadable_member")


def _read_member(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, width: int
) -> list[_MemberChunk]:
    name = member.filename
    if not name.endswith(_NPY_SUFFIX):
        return [_MemberChunk(name, "not_an_array")]
    data = archive.read(member)
    shape, fortran_order, dtype, data_offset = read_npy_header(data)
    if dtype.kind != "f" or dtype.itemsize not in (4, 8):
        return [_MemberChunk(name, "wrong_type")]
    values = np.frombuffer(data, dtype, math.prod(shape), data_offset)
    if not values.size:
        return [_MemberChunk(name, EMPTY_MEMBER)]
    if shape[1:] != (width,):
        return [_MemberChunk(name, "wrong_shape")]
    matrix = values.reshape(shape, order="F" if fortran_order else "C")
    starts = range(0, len(matrix), _ROWS_PER_BATCH)
    return [
        _MemberChunk(name, None, start, matrix[start : start + _ROWS_PER_BATCH])
        for start in starts
    ]
