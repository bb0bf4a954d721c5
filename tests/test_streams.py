"""Verify that streaming jobs match batch results regardless of order, batching and restarts."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from sightmill.common.rejects import filter_valid_rows
from sightmill.models.trained import one_vs_rest
from sightmill.operators.samples import split_samples
from sightmill.operators.scoring import classify_frames
from sightmill.operators.training import fit_classifier
from sightmill.queries import inputs, streams
from sightmill.sources.feature_store import read_feature_store
from sightmill.sources.folders import CLASS_FOLDERS
from sightmill.sources.tables import read_table
from sightmill.streaming import cameras, files, uploads
from sightmill.streaming.sources import replay_table, read_table_stream
from tests.brute_force import archive_vectors, camera_frames, images, video_frames
from tests.compare import assert_rows, collect_rows


def label_counts(data_dir: str) -> list[dict]:
    counts = Counter(
        (
            row["camera_id"],
            captured_at.replace(second=0, microsecond=0),
            row["predicted_label"],
        )
        for row in camera_frames(data_dir)
        if (captured_at := row["captured_at"])
    )
    columns = ["camera_id", "minute_start", "predicted_label", "n_frames"]
    return [dict(zip(columns, [*key, n])) for key, n in counts.items()]


def current_labels(data_dir: str) -> list[dict]:
    rows = images(data_dir, "new_images")
    sorted_rows = sorted(rows, key=lambda row: (row["modified_at"], row["upload_id"]))
    return list({row["path"]: row for row in sorted_rows}.values())


def daily_confusion(data_dir: str) -> list[dict]:
    counts = Counter(
        (row["received_at"].date(), row["label"], row["predicted_label"])
        for row in images(data_dir, "new_images")
        if row["label"]
    )
    columns = ["received_on", "actual", "predicted", "n"]
    return [dict(zip(columns, [*key, n])) for key, n in counts.items()]


def count_confusions(stream, network, model, output):
    return uploads.count_confusions_per_day(
        stream, CLASS_FOLDERS, network, model, output
    )


def ingest_archives(stream, _network, _model, output):
    return files.ingest_archive_stream(stream, output)


BACKFILL_CASES = [
    (streams.classify_frame_stream, camera_frames),
    (streams.stream_label_counts, label_counts),
    (streams.classify_upload_stream, current_labels),
    (streams.stream_confusion_matrix, daily_confusion),
    (streams.classify_video_file_stream, video_frames),
    (streams.ingest_archive_stream, archive_vectors),
]


@pytest.mark.parametrize("query, expected", BACKFILL_CASES)
def test_backfill_matches_batch_result(spark, sample_dir, query, expected):
    original_conf = spark.conf.getAll
    assert_rows(query(spark, sample_dir), expected(sample_dir), tolerance=0)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "start, name, expected, rejects",
    [
        (
            cameras.classify_frame_stream,
            "camera_frames",
            camera_frames,
            {"rejected_frames": 7},
        ),
        (cameras.count_labels_per_minute, "camera_frames", label_counts, {}),
        (
            uploads.classify_upload_stream,
            "new_images",
            current_labels,
            {"rejected_uploads": 8},
        ),
        (count_confusions, "new_images", daily_confusion, {}),
        (
            files.classify_video_stream,
            "video_files",
            video_frames,
            {"damaged_videos": 15},
        ),
        (ingest_archives, "feature_archives", archive_vectors, {"archive_rejects": 18}),
    ],
)
def test_exactly_once_output_after_failure_between_write_and_commit(
    spark,
    handmade_dir,
    network,
    forest,
    tmp_path,
    monkeypatch,
    start,
    name,
    expected,
    rejects,
):
    rows = pq.read_table(f"{handmade_dir}/{name}.parquet")
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def write_input_file(part: int) -> None:
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), input_dir / f"{part}.parquet"
        )

    def run_job():
        stream = read_table_stream(spark, str(input_dir), name, bytes_per_batch=1)
        return start(stream, network, forest, str(tmp_path / "output")).finish()

    def fail_after_second_write(
        writer, write_batch, foreach_batch=DataStreamWriter.foreachBatch
    ):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            assert batch_id != 1, "stopped on purpose"

        return foreach_batch(writer, write_then_fail)

    write_input_file(0)
    write_input_file(1)
    with monkeypatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", fail_after_second_write)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            run_job()
    write_input_file(2)
    assert_rows(run_job(), expected(handmade_dir), tolerance=0)
    for table, n_rows in rejects.items():
        assert spark.read.parquet(f"{tmp_path}/output/{table}").count() == n_rows


def test_trained_model_scores_stream_across_micro_batches(
    spark, handmade_dir, network, tmp_path
):
    samples = split_samples(inputs.read_valid_samples(spark, handmade_dir)).filter(
        "label IN ('door', 'face')"
    )
    model = fit_classifier(samples, one_vs_rest())
    stream = replay_table(spark, handmade_dir, "camera_frames", min_batches=2)
    job = cameras.classify_frame_stream(stream, network, model, str(tmp_path))
    batch_df = classify_frames(
        read_table(spark, handmade_dir, "camera_frames"), network, model
    )
    assert_rows(job.finish(), collect_rows(filter_valid_rows(batch_df)))
    assert sum(progress.numInputRows > 0 for progress in job.query.recentProgress) == 2


def test_multi_file_table_is_streamed_in_place(spark, handmade_dir, tmp_path):
    table_dir = tmp_path / "feature_archives.parquet"
    read_table(spark, handmade_dir, "feature_archives").repartition(4).write.parquet(
        str(table_dir)
    )
    stream = replay_table(spark, str(tmp_path), "feature_archives")
    job = files.ingest_archive_stream(stream, str(tmp_path / "output"))
    assert_rows(job.finish(), archive_vectors(handmade_dir), tolerance=0)
    assert table_dir.name in job.query.lastProgress.sources[0].description
    door_df = read_feature_store(spark, f"{tmp_path}/output/features", "door").drop(
        "batch"
    )
    assert_rows(
        door_df,
        [row for row in archive_vectors(handmade_dir) if row["label"] == "door"],
        0,
    )


def test_empty_stream_produces_empty_tables(spark, network, forest, tmp_path):
    (tmp_path / "arrivals").mkdir()
    stream = read_table_stream(spark, str(tmp_path / "arrivals"), "camera_frames")
    for start in (cameras.classify_frame_stream, cameras.count_labels_per_minute):
        assert (
            start(stream, network, forest, str(tmp_path / start.__name__))
            .finish()
            .isEmpty()
        )


def test_larger_table_increases_batch_count_not_batch_size(spark, tmp_path):
    def get_batch_sizes(n_rows: int) -> list[int]:
        pairs = spark.range(n_rows).selectExpr(
            "xxhash64(id) AS sample_a", "id AS sample_b"
        )
        pairs.coalesce(1).write.parquet(f"{tmp_path}/{n_rows}/sample_pairs.parquet")
        stream = replay_table(spark, f"{tmp_path}/{n_rows}", "sample_pairs", 3, 100_000)
        query = stream.writeStream.format("noop").trigger(availableNow=True).start()
        query.awaitTermination()
        return [progress.numInputRows for progress in query.recentProgress]

    small_sizes = get_batch_sizes(25_000)
    large_sizes = get_batch_sizes(75_000)
    assert (sum(small_sizes), sum(large_sizes)) == (25_000, 75_000)
    assert (
        len(large_sizes) > 2 * len(small_sizes) >= 6 and max(large_sizes) < 100_000 / 8
    )
