"""Tests for reading, validating and writing NPZ archives."""

import os
import zipfile

import numpy as np
import pytest

from sightmill.operators.similarity import SPOT_CHECK_PAIRS
from sightmill.plans.extraction import load_archives
from sightmill.queries import archives, inputs
from sightmill.sources.archive_export import export_archives, read_export
from sightmill.sources.archives import read_archives, summarize_archives
from sightmill.sources.tables import read_table
from tests import brute_force
from tests.builders import make_npy, make_corrupt_variants, make_zip
from tests.compare import assert_rows, collect_rows


def test_scan_feature_archives(spark, data_dir):
    expected = []
    for row in brute_force.table(data_dir, "feature_archives"):
        members = brute_force.read_archive_members(row["content"])
        matrices = [matrix for matrix in (members or {}).values() if matrix is not None]
        is_finite = [
            bool(np.isfinite(vector).all()) for matrix in matrices for vector in matrix
        ]
        counts = {
            "readable": members is not None,
            "n_members": len(members or {}),
            "n_empty_members": sum(not matrix.size for matrix in matrices),
            "n_rejected_members": len(members or {}) - len(matrices),
            "n_vectors": is_finite.count(True),
            "n_rejected_vectors": is_finite.count(False),
        }
        expected.append(row | counts)
    assert_rows(archives.scan_feature_archives(spark, data_dir), expected)


def test_flatten_class_vectors(spark, data_dir):
    expected = brute_force.archive_vectors(data_dir)
    assert_rows(archives.flatten_class_vectors(spark, data_dir), expected, tolerance=0)


def test_archive_similarity_report(spark, data_dir):
    rows = brute_force.archive_vectors(data_dir)
    vectors = {(row["archive_id"], row["label"], row["position"]): row for row in rows}
    report_df = archives.archive_similarity_report(spark, data_dir)
    expected = []
    for archive_id in {row["archive_id"] for row in rows}:
        for a, b in SPOT_CHECK_PAIRS:
            left = vectors.get((archive_id, *a))
            right = vectors.get((archive_id, *b))
            if left and right:
                values = (
                    archive_id,
                    *a,
                    *b,
                    brute_force.pairwise_cosines([left], [right]).item(),
                )
                expected.append(dict(zip(report_df.columns, values)))
    assert_rows(report_df, expected)


def test_rejected_files_members_and_rows_are_reported(spark, handmade_dir, tmp_path):
    load_archives(read_table(spark, handmade_dir, "feature_archives"), str(tmp_path))
    rejects = collect_rows(spark.read.parquet(f"{tmp_path}/archive_rejects"))
    reasons = {
        (row["path"], row["member"], row["position"]): row["problem"] for row in rejects
    }
    n_files, n_members, n_rows = 4, 11, 3
    assert len(rejects) == n_files + n_members + n_rows
    assert reasons["a/9", None, None] == "unreadable_archive"
    assert reasons["a/4", "door.npy", None] == "unreadable_member"
    assert reasons["a/3", "objects.npy", None] == "wrong_type"
    assert reasons["a/3", "narrow.npy", None] == "wrong_shape"
    assert reasons["a/3", "door.npy", 3] == "not_finite"


def test_object_arrays_are_never_unpickled(spark, tmp_path):
    # Unpickling this test payload would create a directory.
    class Payload:
        def __reduce__(self):
            return os.mkdir, (str(tmp_path / "loaded"),)

    content = make_zip({"door.npy": np.array([Payload()], object)})
    entries_df = read_archives(spark.createDataFrame([(content,)], "content binary"))
    assert [row.problem for row in entries_df.collect()] == ["wrong_type"]
    assert not (tmp_path / "loaded").exists()


@pytest.mark.parametrize("compression", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_scan_tolerates_corrupt_archives_and_members(spark, compression):
    member = make_npy(np.ones((2, 2), np.float32))
    contents = make_corrupt_variants(make_zip({"a.npy": member}, compression))
    contents += [
        make_zip({"a.npy": corrupted}, compression)
        for corrupted in make_corrupt_variants(member)
    ]
    files_df = spark.createDataFrame(enumerate(contents), ["archive_id", "content"])
    assert summarize_archives(read_archives(files_df, width=2)).count() == len(contents)


def test_reads_member_spanning_multiple_batches(spark):
    matrix = np.arange(20_000, dtype=np.float32).reshape(-1, 2)
    files_df = spark.createDataFrame(
        [(1, make_zip({"a.npy": matrix}))], ["archive_id", "content"]
    )
    entries_df = read_archives(files_df, width=2)
    assert entries_df.filter("features[0] = 2 * position").count() == len(matrix)
    assert summarize_archives(entries_df).collect() == [
        (1, True, 1, 0, 0, len(matrix), 0)
    ]


def test_write_feature_archives_returns_valid_samples(spark, data_dir):
    exported_df = archives.write_feature_archives(spark, data_dir).drop(
        "archive_name", "position"
    )
    assert_rows(exported_df, brute_force.valid_samples(data_dir), tolerance=0)


def test_export_is_readable_by_numpy_in_sample_id_order(spark, handmade_dir, tmp_path):
    output_dir = tmp_path / "an export + more"
    manifest = collect_rows(
        export_archives(
            inputs.read_valid_samples(spark, handmade_dir), str(output_dir), 20
        )
    )
    valid_rows = brute_force.valid_samples(handmade_dir)
    features = {row["sample_id"]: row["features"] for row in valid_rows}
    members = {}
    for row in sorted(manifest, key=lambda row: row["sample_id"]):
        member = members.setdefault((row["archive_name"], row["label"]), [])
        assert row["position"] == len(member)
        member.append(features.pop(row["sample_id"]))
    assert not features
    for (name, label), vectors in members.items():
        with np.load(output_dir / "archives" / name) as archive:
            np.testing.assert_array_equal(
                archive[label], np.float32(vectors), strict=True
            )


def test_export_rejects_label_with_null_character(spark, tmp_path):
    samples_df = spark.createDataFrame(
        [(1, "door\0", [1.0])], ["sample_id", "label", "features"]
    )
    export_archives(samples_df.replace("door\0", "door"), str(tmp_path))
    with pytest.raises(Exception, match="null character"):
        export_archives(samples_df, str(tmp_path))
    assert read_export(spark, str(tmp_path)).isEmpty()


def test_export_overwrites_previous_output(spark, handmade_dir, tmp_path):
    samples_df = inputs.read_valid_samples(spark, handmade_dir)
    export_archives(samples_df, str(tmp_path), vectors_per_archive=20)
    export_archives(samples_df.filter("label = '01'"), str(tmp_path))
    assert len(list(tmp_path.rglob("*.npz"))) == 1
    assert [row.label for row in read_export(spark, str(tmp_path)).collect()] == ["01"]
