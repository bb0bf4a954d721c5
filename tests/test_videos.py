"""Tests for frame extraction, frame embedding, and per-video and per-camera summaries."""

import sys
from collections import Counter
from itertools import groupby
from types import SimpleNamespace

import numpy as np
import pytest

from sightmill.common.rejects import filter_valid_rows, select_rejected_rows
from sightmill.functions.pixels import UnreadableImageError
from sightmill.functions.video_decoders import (
    SeekableDecoder,
    decode_frame_stack,
    decode_recording,
)
from sightmill.operators.image_map import video_files
from sightmill.operators.timelines import find_label_runs, get_top_labels
from sightmill.operators.videos import embed_video_frames, extract_video_frames
from sightmill.queries import videos
from tests import brute_force
from tests.builders import make_npy, make_corrupt_variants, make_video
from tests.compare import assert_rows, collect_rows


def compute_frame_runs(frames: list[dict]) -> list[dict]:
    runs = []
    for _, group in groupby(
        frames, lambda row: (row["camera_id"], row["predicted_label"])
    ):
        run = list(group)
        bounds = {
            "first_frame_no": run[0]["frame_no"],
            "last_frame_no": run[-1]["frame_no"],
        }
        runs.append(run[0] | bounds | {"n_frames": len(run)})
    return runs


def get_decode_status(content: bytes | None) -> str:
    try:
        list(video_files(decode_frame_stack).read(content))
    except UnreadableImageError as error:
        return str(error)
    return "ok"


def make_video_files_df(spark, *contents):
    return spark.createDataFrame(enumerate(contents), "video_id bigint, content binary")


@pytest.mark.parametrize(
    "query", [videos.extract_video_frames, videos.extract_compressed_video_frames]
)
def test_extract_video_frames(spark, data_dir, query):
    assert_rows(query(spark, data_dir), brute_force.video_frames(data_dir))


def test_embed_video_frames(spark, data_dir):
    expected = brute_force.video_frames(data_dir)
    assert_rows(videos.embed_video_frames(spark, data_dir), expected, 1e-6)


def test_scan_video_files_reports_complete_frame_count_and_status(spark, data_dir):
    rows = brute_force.table(data_dir, "video_files")
    rows_with_counts = [
        row | {"n_frames": len(brute_force.decode_frames(row["content"]))}
        for row in rows
    ]
    expected = [
        row | {"status": get_decode_status(row["content"])} for row in rows_with_counts
    ]
    assert_rows(videos.scan_video_files(spark, data_dir), expected)


@pytest.mark.parametrize("decoder", [None, decode_recording])
def test_nonstandard_header_parsing_matches_numpy(spark, decoder):
    # Synthetic headers, some deliberately malformed.
    cases = [
        ("{'descr': '|u1', 'fortran_order': False, 'shape': (10L,2L,2L,3), }", 10),
        ('{"shape":( 10 , 2,2,3 ,),"descr" :"u1",\n"fortran_order":False}', 10),
        ("{'descr': '|u1', 'fortran_order': False, 'shape': (1 0,2, 2, 3), }", 0),
        ("{'descr': '|u1', 'fortran_order': False, 'shape': (010, 2, 2, 3), }", 0),
        ("{'descr': '|u1', 'fortran_order: False, 'shape': (10, 2, 2, 3), }", 0),
        ("{'descr': '|u1', 'fortran_order': 'False', 'shape': (10, 2, 2, 3), }", 0),
    ]
    contents = (
        b"\x93NUMPY\1\0v\0" + f"{header:117}\n".encode() + bytes(120)
        for header, _ in cases
    )
    frames = extract_video_frames(
        make_video_files_df(spark, *contents), decoder
    ).collect()
    expected = {
        (video_id, None if n else "unreadable"): n or 1
        for video_id, (_, n) in enumerate(cases)
    }
    assert Counter((row.video_id, row.problem) for row in frames) == expected


def test_seekable_decoder_splits_long_video_into_frame_ranges(
    spark, network, monkeypatch
):
    monkeypatch.setattr("sightmill.operators.videos.FRAMES_PER_RANGE", 16)

    def decode_range(content: bytes, start: int, stop: int | None):
        offsets = range(0, len(content), 90)[start:stop]
        assert len(offsets) <= 16
        for offset in offsets:
            if offset + 90 > len(content):
                break
            yield np.frombuffer(content, np.uint8, 90, offset).reshape(6, 5, 3)
        if len(content) % 90 and (stop is None or 90 * stop > len(content)):
            raise UnreadableImageError("cut_off")

    overestimating_decoder = SeekableDecoder(
        lambda content: len(content) // 60, decode_range
    )
    recordings = [
        (make_video(100), None),
        (make_video(40, 7), -1),
        (make_video(3, 9), None),
    ]
    npy_df = make_video_files_df(
        spark, *(make_npy(frames)[:end] for frames, end in recordings), None
    )
    raw_df = make_video_files_df(
        spark, *(frames.tobytes()[:end] for frames, end in recordings), None
    )
    expected = collect_rows(embed_video_frames(npy_df, network))
    assert_rows(
        embed_video_frames(raw_df, network, overestimating_decoder),
        expected,
        tolerance=0,
    )


@pytest.mark.parametrize("decoder", [None, decode_recording])
def test_each_corrupt_video_is_reported_once(spark, decoder):
    # Synthetic files, deliberately corrupted.
    valid_npy = make_npy(make_video(3))

    def replace_header_shape(shape: bytes) -> bytes:
        original_shape = b"(3, 6, 5, 3), }"
        return valid_npy.replace(original_shape.ljust(60), (shape + b"}").ljust(60))

    cases = [
        (valid_npy, None),
        (valid_npy[:-1], "cut_off"),
        (valid_npy[:128], "cut_off"),
        (
            replace_header_shape(b"(9999999999999, 2147483647, 2147483647, 3)"),
            "cut_off",
        ),
        (replace_header_shape(b"(3, 99999999999999999999999, 5, 3)"), "cut_off"),
        (valid_npy[:6] + b"\x02\x00\xff\xff\xff\xff" + valid_npy[10:], "unreadable"),
        (valid_npy[:60], "unreadable"),
        (b"\xff" * 200, "unreadable"),
        (make_npy(make_video(0)), "no_frames"),
        (None, "no_content"),
    ]
    frames = extract_video_frames(
        make_video_files_df(spark, *(content for content, _ in cases)), decoder
    )
    expected = [
        (video_id, problem) for video_id, (_, problem) in enumerate(cases) if problem
    ]
    assert sorted(select_rejected_rows(frames, "video_id").collect()) == expected
    assert filter_valid_rows(frames).count() == 5


@pytest.mark.parametrize("decoder", [None, decode_recording])
def test_frames_recovered_from_corrupt_videos_match_numpy(spark, decoder):
    contents = make_corrupt_variants(make_npy(make_video(2, height=2, width=2)))
    frames = filter_valid_rows(
        extract_video_frames(make_video_files_df(spark, *contents), decoder)
    )
    expected = [
        {"video_id": video_id, "frame_no": frame_no, "pixels": frame.tobytes()}
        for video_id, content in enumerate(contents)
        for frame_no, frame in enumerate(brute_force.decode_frames(content))
    ]
    assert_rows(frames.drop("height", "width"), expected)


def test_custom_decoder_matches_default_frames_and_features(spark, network):
    def decode_raw(content: bytes):
        for offset in range(0, len(content), 90):
            if offset + 90 > len(content):
                raise UnreadableImageError("cut_off")
            yield np.frombuffer(content, np.uint8, 90, offset).reshape(6, 5, 3)

    npy_df = make_video_files_df(
        spark, make_npy(make_video(300)), make_npy(make_video(4, 7))[:-1], None
    )
    raw_df = make_video_files_df(
        spark, make_video(300).tobytes(), make_video(4, 7).tobytes()[:-1], None
    )
    frames = filter_valid_rows(extract_video_frames(npy_df))
    assert_rows(
        filter_valid_rows(extract_video_frames(raw_df, decode_raw)),
        collect_rows(frames),
    )
    features = embed_video_frames(npy_df, network)
    assert_rows(
        embed_video_frames(raw_df, network, decode_raw),
        collect_rows(features),
        tolerance=0,
    )


@pytest.mark.parametrize(
    "opens, declared, n_frames, problem",
    [
        (True, 2, 2, None),
        (True, 3, 2, None),
        (True, 5, 2, "cut_off"),
        (False, 0, 0, "unreadable"),
    ],
)
def test_opencv_decoder_stops_at_last_frame(
    monkeypatch, opens, declared, n_frames, problem
):
    read_results = iter([*((True, frame) for frame in make_video(2)), (False, None)])
    release_calls = []
    mock_capture = SimpleNamespace(
        isOpened=lambda: opens,
        get=lambda _: declared,
        read=lambda: next(read_results),
        release=lambda: release_calls.append(True),
    )
    mock_cv2 = SimpleNamespace(
        VideoCapture=lambda *_: mock_capture, CAP_FFMPEG=0, CAP_PROP_FRAME_COUNT=1
    )
    monkeypatch.setitem(sys.modules, "cv2", mock_cv2)
    frames, actual_problem = [], None
    try:
        frames.extend(decode_recording(b"\0\0\0\x18ftyp made up"))
    except UnreadableImageError as error:
        actual_problem = str(error)
    assert (len(frames), actual_problem, release_calls) == (n_frames, problem, [True])


def test_video_label_summary(spark, data_dir):
    expected = []
    for row in brute_force.table(data_dir, "video_files"):
        frames = [
            f
            for f in brute_force.video_frames(data_dir)
            if f["video_id"] == row["video_id"]
        ]
        counts = Counter(sorted(frame["predicted_label"] for frame in frames))
        top_label, n_top = counts.most_common(1)[0] if frames else (None, 0)
        top_share = n_top / len(frames) if frames else None
        summary = {"top_label": top_label, "n_top": n_top, "top_share": top_share}
        expected.append(row | summary | {"n_frames": len(frames)})
    assert_rows(videos.video_label_summary(spark, data_dir), expected)


def test_top_label_breaks_ties_by_lowest_code_point(spark):
    rows = [(1, "b"), (1, "a"), (1, "B"), (1, None), (1, None)]
    frames = spark.createDataFrame(rows, "video_id int, predicted_label string")
    assert get_top_labels(frames).collect() == [(1, 3, "B", 1, 1 / 3)]


def test_camera_label_runs(spark, data_dir):
    expected = compute_frame_runs(brute_force.camera_frames(data_dir))
    assert_rows(videos.camera_label_runs(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("chance_of_change", [0, 0.004, 0.05, 0.9])
def test_label_runs_are_merged_across_partitions(spark, chance_of_change):
    label_changes = np.random.default_rng(0).random(1000) < chance_of_change
    frames = [
        {
            "camera_id": max(0, (i - 700) // 50),
            "frame_no": 3 * i,
            "predicted_label": "ab"[n_changes % 2],
        }
        for i, n_changes in enumerate(label_changes.cumsum())
    ]
    assert_rows(
        find_label_runs(spark.createDataFrame(frames[::-1])), compute_frame_runs(frames)
    )
