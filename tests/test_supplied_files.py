"""Tests for queries that read user-supplied files: a JPEG directory or an ONNX model."""

import numpy as np

from sightmill.models.networks import RESNET_POOLING_OUTPUT, OnnxNetwork
from sightmill.plans.extraction import build_feature_store
from sightmill.queries.images import decode_images, decode_lossy_photos
from sightmill.queries.jobs import build_store_with_pretrained_network
from sightmill.sources.folders import CLASS_FOLDERS
from sightmill.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.jpeg_files import encode_jpeg
from tests.onnx_files import model, encode_node, serialize_to_onnx


def test_photo_decoding_matches_image_decoding_for_table_input(spark, data_dir):
    photos = decode_lossy_photos(spark, data_dir).drop("path")
    assert photos.count() == len(brute_force.table(data_dir, "image_files"))
    decodable_df = decode_images(spark, data_dir).filter("decodable")
    assert_rows(
        photos.join(decodable_df.select("image_id"), "image_id"),
        collect_rows(decodable_df),
    )


def test_jpeg_round_trip_preserves_pixels_within_tolerance(
    spark, handmade_dir, tmp_path
):
    files = brute_force.table(handmade_dir, "image_files")
    for file in files:
        image = brute_force.decode_rgb(file["content"])
        # Write undecodable images as deliberately truncated JPEG files.
        content = b"\xff\xd8\xff" if image is None else encode_jpeg(image)
        (tmp_path / f"_DSC{file['image_id']}.jpg").write_bytes(content)
    decoded = decode_lossy_photos(spark, handmade_dir, str(tmp_path)).collect()
    photos_by_id = {int(row.path[4:-4]): row for row in decoded}
    assert len(photos_by_id) == len(files)
    for file in files:
        photo = photos_by_id[file["image_id"]]
        original = brute_force.decode_rgb(file["content"])
        assert photo.decodable == (original is not None)
        if photo.decodable:
            decoded = np.frombuffer(photo.pixels, np.uint8).reshape(
                photo.height, photo.width, 3
            )
            assert decoded.shape == original.shape
            assert np.abs(decoded.astype(int) - original).mean() < 4


def test_onnx_model_features_match_source_network(spark, data_dir, network, tmp_path):
    (tmp_path / "model.onnx").write_bytes(serialize_to_onnx(network))
    store = build_store_with_pretrained_network(
        spark, data_dir, str(tmp_path / "model.onnx")
    )
    expected = [
        row for row in brute_force.images(data_dir, "image_files") if row["label"]
    ]
    assert_rows(store, expected, 1e-4)


def build_random_resnet18() -> bytes:
    """Build an ONNX ResNet-18 (He et al., 2016) with random weights and folded batch norm."""
    rng = np.random.default_rng(0)
    nodes = []
    initializers = {"head": np.zeros((512, 1000))}

    def add_node(op_type: str, *input_names: str, **attributes) -> str:
        nodes.append(
            encode_node(op_type, list(input_names), f"value{len(nodes)}", **attributes)
        )
        return f"value{len(nodes) - 1}"

    def add_conv(
        input_name: str, n_in: int, n_out: int, kernel_size: int, stride: int
    ) -> str:
        weights_name = f"weights{len(initializers)}"
        initializers[weights_name] = (
            rng.standard_normal((n_out, n_in, kernel_size, kernel_size), "f4")
            / kernel_size
            / n_in**0.5
        )
        return add_node(
            "Conv",
            input_name,
            weights_name,
            strides=[stride] * 2,
            pads=[kernel_size // 2] * 4,
        )

    x = add_node("Relu", add_conv("images", 3, 64, 7, 2))
    in_channels = 64
    x = add_node("MaxPool", x, kernel_shape=[3, 3], strides=[2, 2], pads=[1] * 4)
    for out_channels in (64, 64, 128, 128, 256, 256, 512, 512):
        hidden = add_node(
            "Relu",
            add_conv(x, in_channels, out_channels, 3, out_channels // in_channels),
        )
        shortcut = (
            x
            if out_channels == in_channels
            else add_conv(x, in_channels, out_channels, 1, 2)
        )
        x = add_node(
            "Relu",
            add_node(
                "Add", add_conv(hidden, out_channels, out_channels, 3, 1), shortcut
            ),
        )
        in_channels = out_channels
    nodes.append(encode_node("GlobalAveragePool", [x], RESNET_POOLING_OUTPUT))
    flattened = add_node("Flatten", RESNET_POOLING_OUTPUT)
    return model(
        [*nodes, encode_node("MatMul", [flattened, "head"], "scores")], initializers
    )


def test_builds_feature_store_with_full_size_model(spark, data_root, tmp_path):
    (tmp_path / "resnet18.onnx").write_bytes(build_random_resnet18())
    network = OnnxNetwork.from_file(spark, str(tmp_path / "resnet18.onnx"))
    data_dir = str(data_root / "sf0.001")
    files = read_table(spark, data_dir, "image_files")
    store = build_feature_store(files, CLASS_FOLDERS, network, str(tmp_path))
    images = [
        row for row in brute_force.images(data_dir, "image_files") if row["label"]
    ]
    expected = [row | {"features": network.embed([row["image"]])[0]} for row in images]
    assert expected[0]["features"].shape == (512,) and expected[0]["features"].any()
    assert_rows(store.drop("upload_id"), expected, 1e-4)
