"""Tests for the end-to-end batch jobs: results, auxiliary output tables, and reruns."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from sightmill.models.networks import Network
from sightmill.models.trained import TrainedClassifier, random_forest
from sightmill.plans import classification, end_to_end, extraction, training
from sightmill.queries import inputs, jobs
from sightmill.sources.folders import CLASS_FOLDERS
from sightmill.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def table(spark, handmade_dir):
    return lambda name: read_table(spark, handmade_dir, name)


def load_labelled_image_files(data_dir: str) -> list[dict]:
    return [row for row in brute_force.images(data_dir, "image_files") if row["label"]]


def get_latest_files_by_path(data_dir: str) -> list[dict]:
    uploads = [
        row for row in brute_force.images(data_dir, "new_images") if row["label"]
    ]
    versions = [
        row | {"upload_id": None} for row in load_labelled_image_files(data_dir)
    ]
    versions += sorted(uploads, key=lambda row: row["upload_id"])
    sorted_versions = sorted(versions, key=lambda row: row["modified_at"])
    return list({row["path"]: row for row in sorted_versions}.values())


def get_archive_labels_by_frequency(data_dir: str) -> list[str]:
    counts = Counter(
        sorted(row["label"] for row in brute_force.archive_vectors(data_dir))
    )
    return [label for label, _ in counts.most_common()]


def compute_accuracy(rows) -> float:
    return np.mean([row.label == row.predicted_label for row in rows if row.label])


def make_failing_network() -> Network:
    class FailingNetwork(Network):
        def forward(self, inputs):
            raise RuntimeError("stopped on purpose")

    return FailingNetwork()


def test_build_feature_store(spark, data_dir):
    assert_rows(
        jobs.build_feature_store(spark, data_dir),
        load_labelled_image_files(data_dir),
        1e-6,
    )


def test_rebuild_overwrites_store_and_records_rejects(
    spark, table, handmade_dir, network, tmp_path
):
    images = table("image_files")
    output = str(tmp_path)
    extraction.build_feature_store(images, {"Doors": "earlier"}, network, output)
    extraction.refresh_feature_store(
        table("new_images"), CLASS_FOLDERS, network, output
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        extraction.build_feature_store(
            images, CLASS_FOLDERS, make_failing_network(), output
        )
    extraction.build_feature_store(images, CLASS_FOLDERS, network, output)
    store = extraction.read_image_store(spark, output).drop("upload_id")
    assert_rows(store, load_labelled_image_files(handmade_dir), 1e-6)
    rejects = spark.read.parquet(f"{output}/rejected_images").collect()
    assert sorted(row.path for row in rejects) == [
        f"set/Doors/bad{i}" for i in range(7)
    ]


def test_reading_incomplete_store_raises(spark, tmp_path):
    (tmp_path / "features" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="no finished feature store"):
        extraction.read_image_store(spark, str(tmp_path))


def test_refresh_feature_store(spark, data_dir):
    assert_rows(
        jobs.refresh_feature_store(spark, data_dir),
        get_latest_files_by_path(data_dir),
        1e-6,
    )


@pytest.mark.usefixtures("as_if_large")
def test_refresh_with_changes_above_broadcast_limit(spark, handmade_dir):
    assert_rows(
        jobs.refresh_feature_store(spark, handmade_dir),
        get_latest_files_by_path(handmade_dir),
        1e-6,
    )


def test_refresh_is_order_independent_and_skips_embedding_on_rerun(
    spark, table, handmade_dir, network, tmp_path
):
    uploads = table("new_images")
    output = str(tmp_path)
    extraction.build_feature_store(table("image_files"), CLASS_FOLDERS, network, output)
    with pytest.raises(Exception, match="stopped on purpose"):
        extraction.refresh_feature_store(
            uploads, CLASS_FOLDERS, make_failing_network(), output
        )
    for batch_id in (0, 1, 2):
        batch_df = uploads.filter(f"pmod(upload_id, 3) = {batch_id}")
        extraction.refresh_feature_store(batch_df, CLASS_FOLDERS, network, output)
    store = extraction.refresh_feature_store(
        uploads, CLASS_FOLDERS, make_failing_network(), output
    )
    assert_rows(store.drop("image_id"), get_latest_files_by_path(handmade_dir), 1e-6)
    faces = [
        row for row in get_latest_files_by_path(handmade_dir) if row["label"] == "face"
    ]
    assert_rows(
        extraction.read_image_store(spark, output, "face").drop("image_id"), faces, 1e-6
    )


def test_classify_image_folder(spark, data_dir):
    label_to_index = {
        label: index
        for index, label in enumerate(brute_force.read_forest_labels(data_dir))
    }
    uploads = brute_force.images(data_dir, "new_images")
    expected = [
        row | {"label_index": label_to_index.get(row["label"])} for row in uploads
    ]
    assert_rows(jobs.classify_image_folder(spark, data_dir), expected)


def test_classify_video_folder(spark, data_dir):
    assert_rows(
        jobs.classify_video_folder(spark, data_dir), brute_force.video_frames(data_dir)
    )


def test_saved_predictions_match_confusion_matrices_and_report(spark, table, tmp_path):
    report = training.train_and_compare(
        table("feature_archives"), str(tmp_path)
    ).collect()
    predictions = spark.read.parquet(f"{tmp_path}/test_predictions").collect()
    expected = Counter()
    for row in predictions:
        expected[row.model, "cell", row.label, row.predicted_label] += 1
        expected[row.model, "actual_total", row.label, "All"] += 1
        expected[row.model, "predicted_total", "All", row.predicted_label] += 1
        expected[row.model, "grand_total", "All", "All"] += 1
    confusion_rows = spark.read.parquet(f"{tmp_path}/confusion").collect()
    assert {row[:4]: row.n for row in confusion_rows} == expected
    for result in report:
        model_predictions = [row for row in predictions if row.model == result.model]
        is_correct = [row.label == row.predicted_label for row in model_predictions]
        assert (result.n_test, result.n_correct) == (len(is_correct), sum(is_correct))


def test_train_and_classify_folder(spark, sample_dir):
    result = jobs.train_and_classify_folder(spark, sample_dir)
    assert_rows(
        result.select("upload_id", "label"),
        brute_force.images(sample_dir, "new_images"),
    )
    rows = result.collect()
    labels = get_archive_labels_by_frequency(sample_dir)
    assert all(labels[row.prediction] == row.predicted_label for row in rows)
    assert all(
        row.label_index == (row.label and labels.index(row.label)) for row in rows
    )
    assert compute_accuracy(rows) >= 0.7


def test_train_and_classify_videos(spark, sample_dir):
    frames = brute_force.video_frames(sample_dir)
    reference_labels = {
        (row["video_id"], row["frame_no"]): row["predicted_label"] for row in frames
    }
    rows = jobs.train_and_classify_videos(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(reference_labels)
    labels = get_archive_labels_by_frequency(sample_dir)
    assert all(labels[row.prediction] == row.predicted_label for row in rows)
    assert (
        np.mean([row.predicted_label == reference_labels[row[:2]] for row in rows])
        >= 0.7
    )


def test_training_job_reports_rejected_inputs(spark, table, network, tmp_path):
    classification.train_and_classify_folder(
        table("feature_archives"),
        table("new_images"),
        CLASS_FOLDERS,
        network,
        str(tmp_path),
    )
    for name, n_rows in {
        "rejected_uploads": 8,
        "archive_rejects": 18,
        "accuracy": 1,
    }.items():
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == n_rows


def test_pipeline_resumes_after_last_completed_stage(spark, table, network, tmp_path):
    images = table("image_files")
    uploads = table("new_images")
    failing_predicate = "assert_true(path IS NULL, 'stopped on purpose') IS NULL"

    def run_pipeline(images, uploads, run_id: str):
        estimators = {"forest": random_forest()}
        return end_to_end.folders_to_predictions(
            images, uploads, CLASS_FOLDERS, network, str(tmp_path), run_id, estimators
        )

    with pytest.raises(Exception, match="stopped on purpose"):
        run_pipeline(images, uploads.filter(failing_predicate), "monday")
    resumed = collect_rows(
        run_pipeline(images.filter(failing_predicate), uploads, "monday")
    )
    assert len(TrainedClassifier.load(f"{tmp_path}/models/forest").labels) == 4
    for name in ("accuracy", "confusion", "rejected_images", "rejected_uploads"):
        assert spark.read.parquet(f"{tmp_path}/{name}").count() > 0

    with pytest.raises(Exception, match="stopped on purpose"):
        run_pipeline(images.filter(failing_predicate), uploads, "tuesday")
    assert_rows(run_pipeline(images, uploads, "tuesday"), resumed)


def test_build_without_labelled_files_preserves_existing_store(
    spark, table, network, tmp_path
):
    files = table("image_files")
    n_stored = extraction.build_feature_store(
        files, CLASS_FOLDERS, network, str(tmp_path)
    ).count()
    with pytest.raises(ValueError, match="class folder"):
        extraction.build_feature_store(files, {"Cats": "cat"}, network, str(tmp_path))
    assert extraction.read_image_store(spark, str(tmp_path)).count() == n_stored > 0


def test_class_folders_to_archives(spark, data_dir):
    features = {
        row["image_id"]: row["features"] for row in load_labelled_image_files(data_dir)
    }
    expected, n_stored = [], Counter()
    for file in sorted(
        brute_force.table(data_dir, "image_files"), key=lambda row: row["image_id"]
    ):
        if label := brute_force.label_from_path(data_dir, file["path"]):
            root = file["path"].split("/")[0]
            vector = features.get(file["image_id"])
            is_stored = vector is not None
            entry = {
                "stored": is_stored,
                "position": n_stored[root, label] if is_stored else None,
            }
            expected.append(
                file | entry | {"root": root, "label": label, "features": vector}
            )
            n_stored[root, label] += is_stored
    assert_rows(jobs.class_folders_to_archives(spark, data_dir), expected, 1e-6)


@pytest.mark.usefixtures("as_if_large")
def test_archiving_a_root_overwrites_only_its_archive(
    spark, table, network, tmp_path, monkeypatch
):
    monkeypatch.setattr("sightmill.sources.root_archives.ROWS_PER_READ", 2)

    def build_archive(root: str, folder: str) -> list[dict]:
        path_expr = f"concat('{root}/{folder}/', image_id) AS path"
        files = table("image_files").selectExpr("image_id", path_expr, "content")
        return collect_rows(
            extraction.archive_class_folders(files, CLASS_FOLDERS, network, output)
        )

    output = str(tmp_path)
    build_archive("set", "Doors")
    rows = build_archive("Set", "Doors") + build_archive("set", "Faces")
    assert_rows(spark.read.parquet(f"{output}/manifest"), rows)
    archives = {
        path.name: dict(np.load(path)) for path in (tmp_path / "archives").glob("*.npz")
    }
    stored_rows = [row for row in rows if row["position"] is not None]
    assert sum(
        len(matrix) for archive in archives.values() for matrix in archive.values()
    ) == len(stored_rows)
    for row in stored_rows:
        assert (
            list(archives[row["archive_name"]][row["label"]][row["position"]])
            == row["features"]
        )


def test_check_folders_against_label(spark, data_dir):
    uploads = {
        row["upload_id"]: row["path"]
        for row in brute_force.table(data_dir, "new_images")
    }
    decodable = brute_force.images(data_dir, "new_images")
    predictions = {row["upload_id"]: row["predicted_label"] for row in decodable}
    counts_by_folder = defaultdict(Counter)
    labels = inputs.read_forest(spark, data_dir).labels
    expected = []
    for upload_id, path in uploads.items():
        folder, _, name = path.rpartition("/")
        if not name.startswith("."):
            counts_by_folder[folder][predictions.get(upload_id)] += 1
    for folder, counts in counts_by_folder.items():
        label = CLASS_FOLDERS.get(folder.rpartition("/")[2], "face")
        n_decodable = counts.total() - counts[None]
        expected.append(
            {"folder": folder, "label": label, "label_index": labels.index(label)}
            | {
                "n_files": counts.total(),
                "n_rejected": counts[None],
                "n_correct": counts[label],
            }
            | {"accuracy": counts[label] / n_decodable if n_decodable else None}
        )
    assert_rows(jobs.check_folders_against_label(spark, data_dir), expected)


def test_saved_model_predictions_match_confusion_grids(spark, table, tmp_path):
    output = str(tmp_path)
    training.train_and_compare(table("feature_archives"), output, keep_models=True)
    test_predictions = spark.read.parquet(f"{output}/test_predictions")
    vectors = extraction.load_archives(table("feature_archives"), output)
    held_out = vectors.join(test_predictions, extraction.ARCHIVE_VECTOR_KEY, "semi")
    samples = held_out.withColumnRenamed("position", "sample_id")
    rescored = training.score_with_saved_models(samples, output, output).collect()
    cells = Counter((row.model, row.label, row.predicted_label) for row in rescored)
    cells += Counter((row.model, "All", row.predicted_label) for row in rescored)
    grids = spark.read.parquet(f"{output}/confusion_grids").collect()
    classes = {row.label for row in vectors.collect()}
    assert len(grids) == 3 * (len(classes) + 1)
    for row in grids:
        assert row.counts == {
            name: cells[row.model, row.actual, name] for name in classes
        }
        assert row.total == sum(row.counts.values())
