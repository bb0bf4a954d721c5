"""End-to-end CLI tests, from folders of files on disk to predictions."""

import os
from datetime import datetime

import numpy as np
import pytest

from sightmill.cli import main
from sightmill.operators.image_map import BGR_PIXEL_READER
from sightmill.operators.images import decode_images
from sightmill.sources.folders import read_files, read_photos
from sightmill.sources.tables import read_table
from tests.builders import make_image, png
from tests.compare import assert_rows, collect_rows

COLOURS = {"Reds": (200, 20, 20), "Blues": (20, 20, 200)}


def make_tinted_image(folder: str, seed: int) -> np.ndarray:
    return (make_image(seed) // 8 + np.array(COLOURS[folder])).astype(np.uint8)


def write_files(root, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
        os.utime(root / name, (86_400, 86_400))
    return str(root)


def test_folder_readers_return_same_files_and_pixels(spark, tmp_path, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    files = {
        f"set/Doors/a+b 100%25 {n}.png": png(make_image(n, channels=n))
        for n in (1, 3, 4)
    }
    files |= {"set/Doors/_DSC0001.png": png(make_image(5)), "_old/Doors/empty.png": b""}
    root = write_files(
        tmp_path / "a root+", files | {"notes.txt": b"made up, no image"}
    )
    python_decoded = collect_rows(decode_images(read_files(spark, root, "image_id")))
    assert {row["path"] for row in python_decoded} == {*files, "notes.txt"}
    assert {row["modified_at"] for row in python_decoded} == {datetime(1970, 1, 2)}
    assert_rows(
        decode_images(read_photos(spark, root), BGR_PIXEL_READER), python_decoded
    )


def test_top_level_class_folders_are_fully_ingested(spark, handmade_dir, tmp_path):
    valid_files = {
        name: png(make_image(1))
        for name in ("Doors/a.png", "Doors/_DSC0001.png", "Faces/b.png")
    }
    invalid_files = {"Doors/empty.png": b"", "Doors/.hidden": b"made up"}
    root = write_files(tmp_path / "complete", valid_files | invalid_files)
    network_args = ["--network", f"{handmade_dir}/net_filters.parquet"]

    def read_paths(table: str) -> set[str]:
        rows = spark.read.parquet(f"{tmp_path}/{table}").collect()
        return {row.path.removeprefix("complete/") for row in rows}

    build_store_args = [
        "build-store",
        *network_args,
        "--output",
        f"{tmp_path}/store",
        "--images",
    ]
    main([*build_store_args, root])
    with pytest.raises(ValueError, match="class folder"):
        main([*build_store_args, f"{root}/Doors"])
    assert read_paths("store/features") == set(valid_files)
    assert read_paths("store/rejected_images") == {"Doors/empty.png"}

    main(
        [
            "build-archive",
            "--images",
            root,
            *network_args,
            "--output",
            f"{tmp_path}/packed",
        ]
    )
    (archive,) = (tmp_path / "packed/archives").glob("*.npz")
    class_counts = {label: len(matrix) for label, matrix in np.load(archive).items()}
    assert class_counts == {"door": 2, "face": 1, "stairs": 0, "pedestrian": 0}
    assert read_paths("packed/rejected_images") == {"Doors/empty.png"}


def test_error_message_names_missing_option(capsys):
    with pytest.raises(SystemExit):
        main(["compare", "--output", "anywhere"])
    assert "--archives" in capsys.readouterr().err
