"""Tests for job execution: scans and shuffles in query plans, task retries, and empty inputs."""

import re

import pyarrow.fs
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sightmill.operators.images import embed_images
from sightmill.operators.samples import group_by_class
from sightmill.operators.scoring import classify_frames
from sightmill.operators.videos import embed_video_frames
from sightmill.plans.extraction import build_feature_store
from sightmill.queries import (
    archives,
    evaluation,
    images,
    inputs,
    jobs,
    samples,
    similarity,
    videos,
)
from sightmill.session import TUNING_DEFAULTS
from sightmill.sources.archive_export import export_archives, read_export
from sightmill.sources.folders import CLASS_FOLDERS, filter_labelled_files
from sightmill.sources.tables import read_table
from tests import brute_force, handmade
from tests.compare import assert_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, data_root) -> str:
    folder = tmp_path_factory.mktemp("empty")
    handmade.write_tables(
        folder, data_root / "sf0.001", **dict.fromkeys(handmade.TABLE_BUILDERS, [])
    )
    return str(folder)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, with each task failing its first attempt after yielding its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.repartition(3).mapInArrow(yield_then_fail, df.schema)


def test_embedding_is_one_python_stage_without_a_shuffle(
    spark, sample_dir, network, plan_of
):
    files = filter_labelled_files(
        read_table(spark, sample_dir, "image_files"), CLASS_FOLDERS
    )
    plan = plan_of(embed_images(files, network))
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan


def test_deduplication_does_not_shuffle_pixels(
    spark, sample_dir, network, forest, plan_of
):
    frames = read_table(spark, sample_dir, "camera_frames")
    plan = plan_of(classify_frames(frames, network, forest), "formatted")
    (shuffle_input,) = re.findall(r"\) Exchange\nInput.*", plan)
    assert "pixels" not in shuffle_input and "features" not in shuffle_input


def test_three_models_are_evaluated_in_one_pruned_scan(spark, sample_dir, plan_of):
    plan = plan_of(evaluation.confusion_matrix(spark, sample_dir), "formatted")
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<label:string,features:array<float>>"
    ]
    assert "PushedFilters: [IsNotNull(label)]" in plan
    assert plan.count(") ArrowEvalPython") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "query", [samples.nth_vector_per_class, evaluation.most_confident_errors]
)
def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir, plan_of, query):
    map_side_plan = plan_of(query(spark, sample_dir)).split("Exchange")[-1]
    assert re.search("WindowGroupLimit.*Partial", map_side_plan)


def test_videos_are_scanned_once_for_embedding(spark, sample_dir, network, plan_of):
    files = read_table(spark, sample_dir, "video_files")
    assert plan_of(embed_video_frames(files, network)).count("FileScan") == 1


def test_decoded_frames_are_not_checkpointed(spark, sample_dir, plan_of):
    plan = plan_of(videos.extract_compressed_video_frames(spark, sample_dir))
    assert "FileScan" in plan and "ExistingRDD" not in plan


def test_only_candidate_duplicate_frames_are_shuffled(spark, sample_dir, plan_of):
    plan = plan_of(images.convert_to_rgb(spark, sample_dir))
    unique_plan, candidate_plan = plan.split("Exchange hashpartitioning")
    assert (
        "LeftAnti" in unique_plan
        and "LeftSemi" in candidate_plan
        and "LeftAnti" not in candidate_plan
    )


@pytest.mark.usefixtures("as_if_large")
def test_group_by_class_shuffles_vectors_once(spark, sample_dir, plan_of, monkeypatch):
    valid_df = inputs.read_valid_samples(spark, sample_dir)
    expected = sorted(group_by_class(valid_df, 50).drop("vectors").collect())
    monkeypatch.setattr("sightmill.operators.samples.MAX_SPANS", 10)
    chunks = group_by_class(valid_df, 50)
    assert plan_of(chunks).count("Exchange") == 1
    assert sorted(chunks.drop("vectors").collect()) == expected


def test_query_does_not_modify_session_config(spark, sample_dir):
    session = spark.newSession()
    initial_conf = session.conf.getAll
    images.embed_images(session, sample_dir).count()
    assert (
        session.conf.getAll == initial_conf
        and not TUNING_DEFAULTS.keys() & initial_conf.keys()
    )


def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, handmade_dir, network, tmp_path
):
    files = fail_first_task_attempt(read_table(spark, handmade_dir, "image_files"))
    store = build_feature_store(files, CLASS_FOLDERS, network, f"{tmp_path}/store")
    expected = [
        row for row in brute_force.images(handmade_dir, "image_files") if row["label"]
    ]
    assert_rows(store.drop("upload_id"), expected, 1e-6)

    export_archives(
        fail_first_task_attempt(inputs.read_valid_samples(spark, handmade_dir)),
        f"{tmp_path}/export",
    )
    exported = read_export(spark, f"{tmp_path}/export").drop("archive_name", "position")
    assert_rows(exported, brute_force.valid_samples(handmade_dir), tolerance=0)


def test_archive_export_uses_custom_file_system(spark, handmade_dir, tmp_path):
    custom_fs = pyarrow.fs.SubTreeFileSystem(
        f"{tmp_path}/elsewhere", pyarrow.fs.LocalFileSystem()
    )
    export_archives(
        inputs.read_valid_samples(spark, handmade_dir),
        f"{tmp_path}/export",
        file_system=custom_fs,
    )
    assert not list(tmp_path.glob("export/archives/*.npz"))
    exported = read_export(spark, f"{tmp_path}/export", custom_fs).drop(
        "archive_name", "position"
    )
    assert_rows(exported, brute_force.valid_samples(handmade_dir), tolerance=0)


@pytest.mark.parametrize(
    "query",
    [
        images.embed_images,
        images.channel_statistics,
        videos.video_label_summary,
        videos.camera_label_runs,
        archives.archive_similarity_report,
        archives.write_feature_archives,
        samples.prepare_training_table,
        samples.group_vectors_by_class,
        samples.write_feature_store,
        evaluation.confusion_matrix,
        similarity.cosine_similarity,
        similarity.mean_similarity_by_class_pair,
        similarity.similarity_quantiles_approx,
        similarity.most_similar_to_class_example,
        similarity.nearest_neighbours_approx,
        similarity.match_new_images_approx,
        jobs.refresh_feature_store,
        jobs.classify_image_folder,
        jobs.class_folders_to_archives,
        jobs.check_folders_against_label,
        images.convert_to_rgb,
        images.decode_lossy_photos,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "query, n_rows, figures",
    [
        (evaluation.model_accuracy, 3, (0, 0, None)),
        (evaluation.model_agreement, 3, (0, 0, 0, 0, 0)),
        (evaluation.confusion_grid, 1, ("All", True, 0, 0, 0, 0, 0)),
        (evaluation.roc_auc_per_class, 12, (0, 0, None)),
    ],
)
def test_reports_return_zero_counts_for_empty_input(
    spark, empty_dir, query, n_rows, figures
):
    rows = query(spark, empty_dir).collect()
    assert [row[-len(figures) :] for row in rows] == [figures] * n_rows
