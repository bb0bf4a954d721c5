"""A small dataset of edge cases. All data, including the corrupt records, is synthetic."""

import shutil
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import make_npy, make_image, png, make_video, make_zip

MODEL_TABLES = [
    "class_folders",
    "net_filters",
    "model_labels",
    "linear_weights",
    "forest_nodes",
]
CLASSES = ["door", "face", "stairs", "pedestrian"]
FOLDERS = ["Doors", "Faces", "Stairs", "Pedestrians"]
# Labels that are easily conflated, parsed as numbers or paths, or sorted incorrectly in UTF-16.
RARE_LABELS = ["Door", "stairs ", "", "All", "01", "a/b=%"]
RARE_LABELS += ["\xe9", "e\u0301", "\uff5e", "\U0001f6aa"]


def timestamp_at(minutes: float) -> datetime:
    return datetime(2025, 3, 9, 1, 58) + timedelta(minutes=minutes)


def make_class_vectors(class_no: int, n: int, seed: int = 0) -> np.ndarray:
    """Generate ``n`` coarsely quantized vectors around a class centroid."""
    centroid = np.random.default_rng(class_no).exponential(0.6, 512)
    noise = np.random.default_rng([class_no, seed, n]).normal(0, 0.4, (n, 512))
    return (np.round(np.maximum(centroid + noise, 0) * 16) / 16).astype(np.float32)


def make_file_rows(id_column: str, folder: str, contents: list) -> list[dict]:
    return [
        {
            id_column: 2**33 + i,
            "path": f"{folder}/{i}",
            "modified_at": timestamp_at(0),
            "content": content,
        }
        for i, content in enumerate(contents)
    ]


def write_table(folder: Path, table_name: str, rows: list[dict], like: Path) -> None:
    schema = pq.read_schema(like / f"{table_name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table_name}.parquet")


def write_tables(folder: Path, models_from: Path, **overrides: list[dict]) -> None:
    for table_name in MODEL_TABLES:
        shutil.copyfile(
            models_from / f"{table_name}.parquet", folder / f"{table_name}.parquet"
        )
    for table_name, build_rows in TABLE_BUILDERS.items():
        rows = overrides[table_name] if table_name in overrides else build_rows()
        shuffled = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
        write_table(folder, table_name, shuffled, like=models_from)


def feature_samples() -> list[dict]:
    valid_vector = make_class_vectors(0, 1)[0].tolist()
    rows = [
        (label, vector.tolist())
        for class_no, label in enumerate(CLASSES)
        for vector in make_class_vectors(class_no, [300, 40, 30, 30][class_no])
    ]
    rows += zip(RARE_LABELS, make_class_vectors(1, len(RARE_LABELS)).tolist())
    rows += [(None, vector) for vector in make_class_vectors(2, 4).tolist()]
    rows += [("door", valid_vector)] * 200 + [("face", valid_vector)]
    rows += [("face", [0.0] * 512), ("Door", [0.0] * 512)]
    rows += [
        ("door", invalid)
        for invalid in (None, [], valid_vector[:-1], valid_vector + [1.0])
    ] + [(None, None)]
    rows += [
        ("lost", [*valid_vector[:-1], invalid])
        for invalid in (None, np.nan, np.inf, -np.inf)
    ]
    ids = np.random.default_rng(1).permutation(len(rows)) * 2**33 - 2**34
    collections = ["set_main", "set_a", "Set_a", None]
    return [
        {
            "sample_id": int(sample_id),
            "collection": collections[i % 4],
            "label": label,
            "features": features,
            "extracted_at": timestamp_at(i),
        }
        for i, (sample_id, (label, features)) in enumerate(zip(ids, rows))
    ]


def sample_pairs() -> list[dict]:
    ids = [row["sample_id"] for row in feature_samples()]
    pairs = [(ids[0], other_id) for other_id in ids] + [
        (other_id, ids[0]) for other_id in ids[-30:]
    ]
    pairs += [(ids[1], ids[2])] * 3 + [
        (None, ids[1]),
        (ids[1], None),
        (None, None),
        (7, ids[1]),
    ]
    return [{"sample_a": a, "sample_b": b} for a, b in pairs]


def make_corrupt_images() -> list[bytes | None]:
    valid_png = png(make_image(1))
    return [
        None,
        b"",
        b"not an image",
        valid_png[:8],
        valid_png[:20],
        valid_png[:-13],
        valid_png[:-1],
    ]


def image_files() -> list[dict]:
    files = [
        (f"set/{FOLDERS[seed % 4]}/{seed}.png", png(make_image(seed)))
        for seed in range(24)
    ]
    shapes = [(1, 1, 3), (1, 40, 1), (33, 2, 4), (224, 224, 3), (230, 500, 1)]
    files += [(f"set/Faces/{shape}", png(make_image(7, *shape))) for shape in shapes]
    files += [
        (f"set/Doors/bad{i}", corrupt)
        for i, corrupt in enumerate(make_corrupt_images())
    ]
    labelled_paths = [
        "set/Doors/_a.png",
        "set/Doors/100%25 [é].jpg",
        "/Doors/a",
        "set/Doors/",
    ]
    unlabelled_paths = [
        "set/Doors/.a",
        "set/doors/a",
        "set/Doors /a",
        "set/Doors/x/a",
        "Doors/a",
        "a",
        "",
    ]
    files += [(path, png(make_image(3))) for path in labelled_paths + unlabelled_paths]
    return [
        {
            "image_id": 2**33 + i,
            "path": path,
            "modified_at": timestamp_at(100),
            "content": content,
        }
        for i, (path, content) in enumerate(files)
    ]


def new_images() -> list[dict]:
    versions = [(f"new/{FOLDERS[seed % 4]}/{seed}.png", 0) for seed in range(8)]
    versions += [
        ("set/Doors/0.png", 99),
        ("set/Faces/1.png", 100),
        ("set/Stairs/2.png", 101),
    ]
    versions += [("set/Doors/bad0", 0), ("new/Unsorted/a.png", 0), ("new/Doors/.a", 0)]
    versions += [("new/Faces/busy.png", minutes) for minutes in (5, 9, 9, 1, 3)]
    files = [
        (*version, png(make_image(50 + seed))) for seed, version in enumerate(versions)
    ]
    files += [("new/Faces/busy.png", 500, corrupt) for corrupt in make_corrupt_images()]
    files += [("set/Doors/4.png", 500, b""), ("new/Faces/twin.png", 0, files[0][2])]
    rows = [
        {
            "upload_id": i - 3,
            "path": path,
            "modified_at": timestamp_at(minutes),
            "received_at": timestamp_at(600 * (i % 5)),
            "content": content,
        }
        for i, (path, minutes, content) in enumerate(files)
    ]
    return rows + rows[::3] + [rows[1]] * 20


def video_files() -> list[dict]:
    valid_npy = make_npy(make_video(7))
    contents = [
        valid_npy,
        valid_npy,
        make_npy(make_video(600, 5, 2, 3)),
        make_npy(make_video(6, 9), version=(2, 0)),
    ]
    contents += [
        valid_npy + b"trailing" * 30,
        valid_npy[:-1],
        valid_npy[:128],
        valid_npy[:140],
        make_npy(make_video(0)),
    ]
    contents += [
        None,
        b"",
        b"not a video",
        valid_npy[:5],
        valid_npy[:9],
        valid_npy[:100],
    ]
    invalid_arrays = [
        make_video(2).astype(np.int8),
        np.asfortranarray(make_video(2)),
        make_video(2)[0],
        make_video(2)[..., :2],
    ]
    contents += [
        make_npy(array) for array in [*invalid_arrays, np.zeros((2, 0, 4, 3), np.uint8)]
    ]
    return make_file_rows("video_id", "v", contents)


def camera_frames() -> list[dict]:
    def make_frame(camera_id: int, frame_no: int, seed: int, **overrides) -> dict:
        return {
            "camera_id": camera_id,
            "frame_no": frame_no,
            "captured_at": timestamp_at(frame_no % 1000 / 30),
            "received_at": timestamp_at(frame_no % 7),
            "height": 6,
            "width": 5,
            "pixels": make_image(seed, 6, 5).tobytes(),
        } | overrides

    rows = [make_frame(7, 2 * i, seed=i // 9) for i in range(90)]
    rows += [make_frame(2**33, i**8, seed=i) for i in range(20)]
    rows += [
        make_frame(8, 0, 1, captured_at=None),
        make_frame(8, 1, 1, pixels=bytes(90)),
    ]
    invalid_cases = [
        {"height": None},
        {"width": 0, "pixels": b""},
        {"height": -6, "width": -5},
    ]
    invalid_cases += [{"pixels": pixels} for pixels in (None, bytes(89), bytes(120))]
    invalid_cases += [{"height": 2**31 - 1, "width": 2**31 - 1}]
    rows += [
        make_frame(7, 2 * i + 1, 1, **fields) for i, fields in enumerate(invalid_cases)
    ]
    return rows + rows[::4] + [rows[5]] * 60


def feature_archives() -> list[dict]:
    def make_class_members(seed: int) -> dict:
        return {
            f"{name}.npy": make_class_vectors(i, 20 - i, seed)
            for i, name in enumerate(CLASSES)
        }

    corrupt_vectors = make_class_vectors(0, 6).astype(np.float64)
    corrupt_vectors[[0, 2, 3], 5], corrupt_vectors[4] = [np.nan, np.inf, 1e300], 0
    edge_case_members = {
        "door.npy": corrupt_vectors,
        "face.npy": np.asfortranarray(make_class_vectors(1, 3)),
        "stairs.npy": np.zeros((2, 512), ">f4"),
        "deep/Door .npy": make_npy(make_class_vectors(0, 1), version=(2, 0)),
        "none.npy": np.zeros(0),
        "no_rows.npy": np.zeros((0, 512), np.float32),
        "narrow.npy": np.ones((2, 256), np.float32),
        "flat.npy": np.ones(512, np.float32),
        "scalar.npy": np.float32(1),
        "half.npy": np.ones((1, 512), np.float16),
        "whole.npy": np.zeros(0, np.int32),
        "text.npy": np.array(["a"]),
        "objects.npy": np.array([{}], object),
        "short.npy": make_npy(make_class_vectors(0, 2))[:-1],
        "junk.npy": b"junk",
        "notes.txt": make_class_vectors(0, 1),
    }
    valid_zip = make_zip(make_class_members(1))
    contents = [
        valid_zip,
        valid_zip,
        make_zip(make_class_members(2), zipfile.ZIP_DEFLATED),
        make_zip(edge_case_members),
    ]
    contents += [
        valid_zip[:300] + b"?" + valid_zip[301:],
        make_zip({}),
        None,
        b"",
        b"junk",
        valid_zip[:-5],
    ]
    return make_file_rows("archive_id", "a", contents)


TABLE_BUILDERS = {
    build.__name__: build
    for build in (
        feature_samples,
        sample_pairs,
        image_files,
        new_images,
        video_files,
        camera_frames,
        feature_archives,
    )
}
