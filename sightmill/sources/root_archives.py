"""Read and write one NPZ archive per dataset root, with one matrix per class.

An archive is a single file, so it is written by a single task, which streams sorted rows to
storage without holding a full matrix in memory. Reads are parallelized by row range.
"""

import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    size,
)

from sightmill.common.sizing import get_target_partitions
from sightmill.functions.arrow import matrix_to_list_array, list_array_to_matrix
from sightmill.functions.columns import nested_literal
from sightmill.functions.vectors import FEATURE_DIM
from sightmill.session import prepare_workers
from sightmill.sources.feature_store import class_key
from sightmill.storage import materialize, open_file, publishing, qualify_path

ROWS_PER_READ = 8192

_FEATURE_DTYPE = np.dtype("<f4")
_MANIFEST_SCHEMA = (
    "image_id bigint, root string, label string, archive_name string, position bigint"
)


def write_root_archives(
    files: DataFrame, labels: Sequence[str], archive_dir: str
) -> DataFrame:
    """Write each ``root``'s ``features`` to an archive in ``archive_dir``, overwriting any old one.

    Returns a manifest with the ``archive_name``, ``label`` and ``position`` of each ``image_id``.
    A file with null features has a null position, but its root still gets an archive. ``files``
    should already be materialized.
    """
    spark = files.sparkSession
    prepare_workers(spark)
    qualified_dir = qualify_path(spark, archive_dir)
    assigned_files = files.withColumn(
        "archive_name", concat(class_key("root"), lit(".npz"))
    )
    member_key = ["root", "label", "archive_name"]
    has_vector = col("features").isNotNull()
    vectors = assigned_files.filter(has_vector).select(
        "image_id", *member_key, "features"
    )

    exploded_labels = explode(nested_literal(list(labels), "array<string>")).alias(
        "label"
    )
    members = (
        assigned_files.select("root", "archive_name")
        .distinct()
        .select("*", exploded_labels)
    )
    shape = array(count("*"), F.max(size("features"))).alias("shape")
    headers = members.join(
        vectors.groupBy(*member_key).agg(shape), member_key, "left"
    ).withColumn(
        "shape", coalesce("shape", nested_literal([0, FEATURE_DIM], "array<bigint>"))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, chunks in groupby(
            _split_batches_by_member(batches),
            lambda chunk: chunk["archive_name"][0].as_py(),
        ):
            with (
                publishing(f"{qualified_dir}/{name}") as stream,
                zipfile.ZipFile(stream, "w") as archive,
            ):
                for label, member_chunks in groupby(
                    chunks, lambda chunk: chunk["label"][0].as_py()
                ):
                    yield from _write_member(archive, label, member_chunks)

    manifest = (
        vectors.unionByName(headers, allowMissingColumns=True)
        .repartition(get_target_partitions(spark), "archive_name")
        .sortWithinPartitions(
            "archive_name", "label", col("shape").isNull(), "image_id"
        )
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    files_without_vectors = assigned_files.filter(~has_vector).select(
        "image_id", *member_key
    )
    return materialize(manifest).unionByName(
        files_without_vectors, allowMissingColumns=True
    )


def read_manifest_vectors(manifest: DataFrame, archive_dir: str) -> DataFrame:
    """Add ``features`` read from the archives to a manifest from :func:`write_root_archives`."""
    spark = manifest.sparkSession
    prepare_workers(spark)
    qualified_dir = qualify_path(spark, archive_dir)

    def read_row_range(rows: pa.Table) -> pa.Table:
        (first_row,), positions = rows[:1].to_pylist(), rows["position"].to_numpy()
        start = int(positions.min())
        stop = int(positions.max()) + 1
        with (
            open_file(f"{qualified_dir}/{first_row['archive_name']}") as stream,
            zipfile.ZipFile(stream).open(f"{first_row['label']}.npy") as npy_file,
        ):
            np.lib.format.read_magic(npy_file)
            (_, width), _, dtype = np.lib.format.read_array_header_1_0(npy_file)
            row_bytes = width * dtype.itemsize
            npy_file.seek(npy_file.tell() + start * row_bytes)
            values = np.frombuffer(npy_file.read((stop - start) * row_bytes), dtype)
        vectors = values.reshape(stop - start, width)[positions - start]
        return rows.drop_columns("stretch").append_column(
            "features", matrix_to_list_array(vectors)
        )

    has_position = col("position").isNotNull()
    range_key = ["archive_name", "label", "stretch"]
    rows_with_features = (
        manifest.filter(has_position)
        .withColumn("stretch", floor(col("position") / ROWS_PER_READ))
        .repartition(get_target_partitions(spark), *range_key)
        .groupBy(*range_key)
        .applyInArrow(
            read_row_range, f"{manifest.schema.toDDL()}, features array<float>"
        )
    )
    return rows_with_features.unionByName(
        manifest.filter(~has_position), allowMissingColumns=True
    )


def _split_batches_by_member(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks containing either one header row or vectors from one member."""
    for batch in batches:
        header_indices = np.flatnonzero(batch["shape"].is_valid())
        for start, stop in pairwise(
            np.unique([0, len(batch), *header_indices, *(header_indices + 1)])
        ):
            yield batch[start:stop]


def _write_member(
    archive: zipfile.ZipFile, label: str, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shape = tuple(next(chunks)["shape"][0].as_py())
    n_written = 0
    with archive.open(f"{label}.npy", "w", force_zip64=True) as npy_file:
        header = {"descr": _FEATURE_DTYPE.str, "fortran_order": False, "shape": shape}
        np.lib.format.write_array_header_1_0(npy_file, header)
        for chunk in chunks:
            npy_file.write(
                list_array_to_matrix(chunk["features"]).astype(_FEATURE_DTYPE).tobytes()
            )
            positions = pa.array(n_written + np.arange(len(chunk)))
            n_written += len(chunk)
            yield chunk.drop_columns(["features", "shape"]).append_column(
                "position", positions
            )
