"""Tests for the image operators and queries against a NumPy reference implementation."""

import hashlib

import numpy as np
import pytest

from sightmill.common.rejects import filter_valid_rows, select_rejected_rows
from sightmill.functions.pixels import CHANNEL_NAMES
from sightmill.models.networks import (
    RESNET_POOLING_OUTPUT,
    Network,
    OnnxNetwork,
    PatchNetwork,
)
from sightmill.operators import images as operators
from sightmill.operators.image_map import RGB_PIXEL_READER
from sightmill.queries import images
from sightmill.sources.tables import read_table
from tests import brute_force
from tests.builders import make_onnx_model, make_image, png
from tests.compare import assert_rows, collect_rows


def decodable(data_dir: str) -> list[dict]:
    return brute_force.images(data_dir, "image_files")


@pytest.fixture
def files(spark, handmade_dir):
    return read_table(spark, handmade_dir, "image_files").select("image_id", "content")


def test_decode_images(spark, data_dir):
    expected = []
    for row in brute_force.table(data_dir, "image_files"):
        image = brute_force.decode(row["content"])
        values = [False, None, None, None, None]
        if image is not None:
            values = [
                True,
                *image.shape,
                brute_force.decode_rgb(row["content"]).tobytes(),
            ]
        columns = ["decodable", "height", "width", "n_channels", "pixels"]
        expected.append(row | dict(zip(columns, values)))
    assert_rows(images.decode_images(spark, data_dir), expected)


def test_resize_images(spark, data_dir):
    expected = [
        {
            "image_id": row["image_id"],
            "source_height": row["height"],
            "source_width": row["width"],
            "pixels_sha256": hashlib.sha256(
                brute_force.resize(row["image"]).tobytes()
            ).hexdigest(),
        }
        for row in decodable(data_dir)
    ]
    assert_rows(images.resize_images(spark, data_dir), expected)


def test_images_to_tensors(spark, data_dir):
    rows = decodable(data_dir)
    expected = [
        row | {"tensor": np.moveaxis(row["image"], -1, 0).ravel() / 255} for row in rows
    ]
    assert_rows(images.images_to_tensors(spark, data_dir), expected, 1e-7)


def test_normalize_channels(spark, data_dir):
    rows = decodable(data_dir)
    expected = [
        row | {"tensor": brute_force.normalize(row["image"]).ravel()} for row in rows
    ]
    assert_rows(images.normalize_channels(spark, data_dir), expected, 2e-7)


def test_embed_images(spark, data_dir):
    assert_rows(images.embed_images(spark, data_dir), decodable(data_dir), 1e-6)


def test_channel_statistics(spark, data_dir):
    expected = []
    for label in {row["label"] for row in decodable(data_dir)} - {None}:
        class_images = [
            row["image"].reshape(-1, 3)
            for row in decodable(data_dir)
            if row["label"] == label
        ]
        for channel, values in zip(CHANNEL_NAMES, np.concatenate(class_images).T / 255):
            counts = {"n_images": len(class_images), "n_pixels": len(values)}
            moments = {"mean": values.mean(), "std": values.std()}
            expected.append({"label": label, "channel": channel} | counts | moments)
    assert_rows(images.channel_statistics(spark, data_dir), expected)


def test_converting_to_rgb_twice_restores_original_frames(spark, handmade_dir):
    round_trip_df = operators.convert_to_rgb(images.convert_to_rgb(spark, handmade_dir))
    assert_rows(
        filter_valid_rows(round_trip_df), brute_force.camera_frames(handmade_dir)
    )


def test_stepwise_and_fused_embeddings_match_exactly(files, network):
    resized = operators.resize_images(
        operators.decode_images(files.repartition(5)), RGB_PIXEL_READER
    )
    stepwise = operators.embed_images(resized, network, RGB_PIXEL_READER)
    assert_rows(
        operators.embed_images(files, network), collect_rows(stepwise), tolerance=0
    )


def test_embed_images_handles_partition_with_only_invalid_files(spark, network):
    # Synthetic content that cannot be decoded as an image.
    rows = [(1, None), (2, b"text"), (3, png(make_image(0))[:40])]
    invalid_df = spark.createDataFrame(rows, "id int, content binary").coalesce(1)
    reject_reasons = dict(
        select_rejected_rows(
            operators.embed_images(invalid_df, network), "id"
        ).collect()
    )
    assert reject_reasons == {1: "no_content", 2: "unknown_format", 3: "cut_off"}


def test_embed_images_supports_custom_network(files, handmade_dir):
    class ChannelMeans(Network):
        def forward(self, inputs):
            return inputs.mean(axis=(2, 3))

    expected = [
        row
        | {
            "features": brute_force.normalize(brute_force.resize(row["image"])).mean(
                (1, 2)
            )
        }
        for row in decodable(handmade_dir)
    ]
    assert_rows(
        filter_valid_rows(operators.embed_images(files, ChannelMeans())), expected, 1e-5
    )


@pytest.mark.parametrize(
    "pooled, layer, batch, sign",
    [
        (RESNET_POOLING_OUTPUT, RESNET_POOLING_OUTPUT, None, 1),
        ("long" * 50, "long" * 50, 1, 1),
        ("pooled", "classes", None, -1),
    ],
    ids=["inner_layer", "fixed_batch_and_long_name", "declared_output"],
)
def test_onnx_network_returns_selected_layer_output(
    spark, files, handmade_dir, tmp_path, pooled, layer, batch, sign
):
    filters = np.random.default_rng(0).normal(size=(6, 3))
    (tmp_path / "model.onnx").write_bytes(make_onnx_model(filters, pooled, batch))
    network = OnnxNetwork.from_file(spark, str(tmp_path / "model.onnx"), layer)

    def compute_features(image: np.ndarray) -> np.ndarray:
        tensor = brute_force.normalize(brute_force.resize(image)).reshape(3, -1)
        return sign * np.maximum(filters @ tensor, 0).mean(axis=1)

    expected = [
        row | {"features": compute_features(row["image"])}
        for row in decodable(handmade_dir)
    ]
    assert_rows(
        filter_valid_rows(operators.embed_images(files, network)), expected, 5e-3
    )


def test_patch_network_rejects_non_contiguous_feature_numbers(spark, sample_dir):
    filters = read_table(spark, sample_dir, "net_filters")
    with pytest.raises(ValueError, match="without gaps"):
        PatchNetwork.from_table(filters.filter("feature_no != 3"))
