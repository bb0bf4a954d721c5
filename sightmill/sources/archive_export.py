"""Export labelled feature vectors as NPZ archives for use with NumPy-based tools."""

import io
import math
import zipfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import format_string

from sightmill.common.sizing import create_small_df, get_target_partitions
from sightmill.functions.arrow import matrix_to_list_array, list_array_to_matrix
from sightmill.functions.columns import DEFAULT_SEED, hash_randint
from sightmill.session import prepare_workers
from sightmill.storage import (
    TaskFileSystem,
    fetch_file,
    publish_file,
    qualify_path,
    replace_table,
)

VECTORS_PER_ARCHIVE = 8192

_MANIFEST_SCHEMA = (
    "sample_id bigint, archive_name string, label string, position bigint"
)


def export_archives(
    samples: DataFrame,
    output: str,
    vectors_per_archive: int = VECTORS_PER_ARCHIVE,
    file_system: TaskFileSystem = None,
) -> DataFrame:
    """Write valid samples to ``output/archives``, overwriting any previous export.

    Samples are hash-partitioned by id, so archive sizes are balanced regardless of class skew.
    Returns the ``output/manifest`` table, which records each sample's location and stays empty
    until all archives are written. Tasks write the archives through ``file_system``, if given.
    """
    spark = samples.sparkSession
    prepare_workers(spark)
    min_archives = math.ceil(samples.count() / vectors_per_archive)
    n_archives = max(min_archives, spark.sparkContext.defaultParallelism)
    archive_dir = qualify_path(spark, f"{output}/archives")
    replace_table(create_small_df(spark, [], _MANIFEST_SCHEMA), f"{output}/manifest")
    # The directory doubles as a table of archive names; overwriting it deletes the old archives.
    replace_table(
        spark.range(n_archives, numPartitions=1).select(_archive_name("id")),
        archive_dir,
    )

    def write_archive(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("sample_id", "ascending")])
        content, positions = _serialize_archive(rows)
        publish_file(
            f"{archive_dir}/{rows['archive_name'][0].as_py()}", content, file_system
        )
        return rows.drop_columns("features").append_column(
            "position", pa.array(positions)
        )

    archive_name = _archive_name(hash_randint(n_archives, DEFAULT_SEED, "sample_id"))
    assigned_samples = samples.select("sample_id", archive_name, "label", "features")
    manifest = assigned_samples.groupBy("archive_name").applyInArrow(
        write_archive, _MANIFEST_SCHEMA
    )
    return replace_table(manifest, f"{output}/manifest")


def read_export(
    spark: SparkSession, output: str, file_system: TaskFileSystem = None
) -> DataFrame:
    """Return an export's manifest with each sample's ``features`` loaded from its archive.

    The manifest is repartitioned by archive before loading, so the vectors are never shuffled.
    """
    prepare_workers(spark)
    archive_dir = qualify_path(spark, f"{output}/archives")

    def read_archive(rows: pa.Table) -> pa.Table:
        content = fetch_file(
            f"{archive_dir}/{rows['archive_name'][0].as_py()}", file_system
        )
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = {name: np.load(archive.open(name)) for name in archive.namelist()}
        lookup_keys = zip(rows["label"].to_pylist(), rows["position"].to_pylist())
        vectors = np.stack(
            [members[f"{label}.npy"][position] for label, position in lookup_keys]
        )
        return rows.append_column("features", matrix_to_list_array(vectors))

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{output}/manifest")
    by_archive = manifest.repartition(
        get_target_partitions(spark), "archive_name"
    ).groupBy("archive_name")
    return by_archive.applyInArrow(
        read_archive, f"{_MANIFEST_SCHEMA}, features array<float>"
    )


def _archive_name(archive_index: Column | str) -> Column:
    return format_string("features-%06d.npz", archive_index).alias("archive_name")


def _serialize_archive(rows: pa.Table) -> tuple[bytes, np.ndarray]:
    """Return the NPZ bytes and each row's position in its member. Rows must be sorted by label."""
    matrix = list_array_to_matrix(rows["features"]).astype(np.float32, copy=False)
    label_runs = pc.run_end_encode(rows["label"].combine_chunks())
    buffer, positions, start = io.BytesIO(), [], 0
    with zipfile.ZipFile(buffer, "w") as archive:
        for label, end in zip(
            label_runs.values.to_pylist(), label_runs.run_ends.to_pylist()
        ):
            if "\0" in label:
                raise ValueError(
                    f"ZIP readers would cut the label {label!r} at its null character"
                )
            with archive.open(f"{label}.npy", "w") as member:
                np.save(member, matrix[start:end], allow_pickle=False)
            positions.append(np.arange(end - start))
            start = end
    return buffer.getvalue(), np.concatenate(positions)
