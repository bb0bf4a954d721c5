"""Brute-force reference implementations that share no code with the library."""

import io
import struct
import zipfile
import zlib
from fractions import Fraction
from functools import cache
from tokenize import TokenError

import numpy as np
import pyarrow.parquet as pq

MEAN = np.array([0.485, 0.456, 0.406])
STD = np.array([0.229, 0.224, 0.225])


@cache
def table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@cache
def decode(content: bytes | None) -> np.ndarray | None:
    """Decode a PNG without converting its channels, or return None if it is invalid."""
    if not content or content[1:4] != b"PNG" or content[-8:-4] != b"IEND":
        return None
    width, height, _, colour_type = struct.unpack_from(">IIBB", content, 16)
    channels = {0: 1, 2: 3, 6: 4}[colour_type]
    data = b""
    offset = 8
    while offset < len(content):
        size, type_code = struct.unpack_from(">I4s", content, offset)
        data += content[offset + 8 : offset + 8 + size] if type_code == b"IDAT" else b""
        offset += size + 12
    stream = iter(zlib.decompress(data))
    rows = [[0] * ((width + 1) * channels) for _ in range(height + 1)]
    for prev_row, row in zip(rows, rows[1:]):
        type_code = next(stream)
        for x in range(channels, len(row)):
            a, b, c = row[x - channels], prev_row[x], prev_row[x - channels]
            paeth = min((a, b, c), key=lambda value: abs(a + b - c - value))
            row[x] = (next(stream) + [0, a, b, (a + b) // 2, paeth][type_code]) % 256
    return np.array(rows, np.uint8).reshape(height + 1, width + 1, channels)[1:, 1:]


def decode_rgb(content: bytes | None) -> np.ndarray | None:
    image = decode(content)
    if image is None:
        return None
    return image[:, :, [0, 0, 0] if image.shape[2] == 1 else [0, 1, 2]]


@cache
def _resize_weights(n_in: int, n_out: int) -> np.ndarray:
    scale = Fraction(n_in, n_out)
    half = Fraction(1, 2)
    support = max(1, scale)
    weights = np.zeros((n_out, n_in))
    for i in range(n_out):
        centre = (i + half) * scale
        for j in range(
            max(0, int(centre - support) - 1), min(n_in, int(centre + support) + 2)
        ):
            weight = max(0, 1 - abs(j + half - centre) / support) * 2 * max(n_in, n_out)
            assert weight == int(weight)
            weights[i, j] = weight
    return weights


def resize(image: np.ndarray, height: int = 224, width: int = 224) -> np.ndarray:
    for axis, n_out in ((1, width), (0, height)):
        weights = _resize_weights(image.shape[axis], n_out)
        weighted_sums = np.tensordot(image, weights, (axis, 1)).astype(np.int64)
        weight_totals = weights.sum(axis=1).astype(np.int64)
        image = np.moveaxis(
            (2 * weighted_sums + weight_totals) // (2 * weight_totals), -1, axis
        )
    return image.astype(np.uint8)


def normalize(image: np.ndarray) -> np.ndarray:
    return np.moveaxis((image / 255 - MEAN) / STD, -1, 0)


@cache
def _read_filters(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(table(data_dir, "net_filters"), key=lambda row: row["feature_no"])
    return np.array([row["weights"] for row in rows]), np.array(
        [row["bias"] for row in rows]
    )


def embed(data_dir: str, image: np.ndarray) -> np.ndarray:
    weights, biases = _read_filters(data_dir)
    pooled = normalize(resize(image)).reshape(3, 28, 8, 28, 8).mean(axis=(2, 4))
    offsets = range(0, 28, 4)
    patches = [
        pooled[:, y : y + 4, x : x + 4].ravel() for y in offsets for x in offsets
    ]
    return np.mean(
        [np.maximum(0, biases + weights @ patch) for patch in patches], axis=0
    )


def read_forest_labels(data_dir: str) -> list[str]:
    rows = [row for row in table(data_dir, "model_labels") if row["model"] == "forest"]
    return [row["label"] for row in sorted(rows, key=lambda row: row["class_index"])]


def predict(data_dir: str, features: np.ndarray) -> dict:
    nodes = {
        (row["tree_no"], row["node_no"]): row for row in table(data_dir, "forest_nodes")
    }
    scores = 0
    for tree_no in sorted({tree_no for tree_no, _ in nodes}):
        node = nodes[tree_no, 0]
        while node["left_no"] != -1:
            child_key = (
                "left_no"
                if features[node["feature_no"]] <= node["threshold"]
                else "right_no"
            )
            node = nodes[tree_no, node[child_key]]
        scores += np.array(node["class_shares"])
    class_index = int(scores.argmax())
    return {
        "prediction": class_index,
        "predicted_label": read_forest_labels(data_dir)[class_index],
    }


def label_from_path(data_dir: str, path: str) -> str | None:
    labels = {row["folder"]: row["label"] for row in table(data_dir, "class_folders")}
    parts = path.split("/")
    return (
        labels.get(parts[1])
        if len(parts) == 3 and not parts[2].startswith(".")
        else None
    )


def _classify_image(data_dir: str, image: np.ndarray) -> dict:
    features = embed(data_dir, image)
    size = {"height": image.shape[0], "width": image.shape[1]}
    return {"image": image, "features": features} | size | predict(data_dir, features)


@cache
def images(data_dir: str, table_name: str) -> list[dict]:
    """Return deduplicated, decodable image rows with their label, pixels, features and prediction."""
    rows_by_id = {
        row.get("upload_id", row.get("image_id")): row
        for row in table(data_dir, table_name)
    }
    return [
        row
        | _classify_image(data_dir, decode_rgb(row["content"]))
        | {"label": label_from_path(data_dir, row["path"])}
        for row in rows_by_id.values()
        if decode_rgb(row["content"]) is not None
    ]


@cache
def camera_frames(data_dir: str) -> list[dict]:
    """Return distinct valid frames with pixels, features and prediction, sorted by camera and frame."""
    rows_by_key = {
        (row["camera_id"], row["frame_no"]): row
        for row in table(data_dir, "camera_frames")
    }
    frames = []
    for _, row in sorted(rows_by_key.items()):
        height = row["height"] or 0
        width = row["width"] or 0
        pixels = row["pixels"] or b""
        if height > 0 and width > 0 and len(pixels) == 3 * height * width:
            image = np.frombuffer(pixels, np.uint8).reshape(height, width, 3)[
                :, :, ::-1
            ]
            frames.append(row | _classify_image(data_dir, image))
    return frames


def decode_frames(content: bytes | None) -> list[np.ndarray]:
    stream = io.BytesIO(content or b"")
    npy = np.lib.format
    try:
        header_readers = {
            (1, 0): npy.read_array_header_1_0,
            (2, 0): npy.read_array_header_2_0,
        }
        shape, fortran_order, dtype = header_readers[npy.read_magic(stream)](stream)
    except (KeyError, SyntaxError, TokenError, ValueError):
        return []
    if (
        fortran_order
        or dtype != np.uint8
        or len(shape) != 4
        or shape[3] != 3
        or 0 in shape
    ):
        return []
    frame_size = int(np.prod(shape[1:]))
    chunks = (stream.read(frame_size) for _ in range(shape[0]))
    return [
        np.ndarray(shape[1:], np.uint8, chunk)
        for chunk in chunks
        if len(chunk) == frame_size
    ]


@cache
def video_frames(data_dir: str) -> list[dict]:
    return [
        {"video_id": row["video_id"], "frame_no": frame_no, "pixels": frame.tobytes()}
        | _classify_image(data_dir, frame[:, :, ::-1])
        for row in table(data_dir, "video_files")
        for frame_no, frame in enumerate(decode_frames(row["content"]))
    ]


def read_archive_members(content: bytes | None) -> dict | None:
    """Map member names to float32 arrays (None if rejected). Return None for non-ZIP content."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = dict.fromkeys(archive.namelist())
    for name in members:
        try:
            array = np.load(io.BytesIO(archive.read(name)))
        except (ValueError, zipfile.BadZipFile):
            continue
        is_float = array.dtype.name in ("float32", "float64")
        if (
            name.endswith(".npy")
            and is_float
            and (array.size == 0 or array.shape[1:] == (512,))
        ):
            with np.errstate(over="ignore"):
                members[name] = array.astype(np.float32).reshape(-1, 512)
    return members


@cache
def archive_vectors(data_dir: str) -> list[dict]:
    return [
        {
            "archive_id": row["archive_id"],
            "label": name[:-4],
            "position": position,
            "features": vector,
        }
        for row in table(data_dir, "feature_archives")
        for name, matrix in (read_archive_members(row["content"]) or {}).items()
        for position, vector in enumerate([] if matrix is None else matrix)
        if np.isfinite(vector).all()
    ]


@cache
def usable_samples(data_dir: str) -> list[dict]:
    rows = [
        row
        for row in table(data_dir, "feature_samples")
        if len(row["features"] or []) == 512
    ]
    return [row for row in rows if np.isfinite(np.array(row["features"], float)).all()]


def valid_samples(data_dir: str) -> list[dict]:
    return [row for row in usable_samples(data_dir) if row["label"] is not None]


def pairwise_cosines(left: list[dict], right: list[dict]) -> np.ndarray:
    """Return the pairwise cosine similarities between the rows of ``left`` and ``right``."""
    a, b = (
        np.array([row["features"] for row in rows], float) for rows in (left, right)
    )
    norm_a, norm_b = (
        np.maximum(np.linalg.norm(matrix, axis=1), 1e-6) for matrix in (a, b)
    )
    return a @ b.T / np.outer(norm_a, norm_b)


def elastic_net_probabilities(samples: list[dict], l1: float, l2: float) -> np.ndarray:
    """Fit an elastic-net softmax regression and return each sample's true-label probability.

    Runs accelerated proximal gradient descent until the weights converge.
    """
    features = np.array([row["features"] for row in samples], float)
    std = features.std(axis=0, ddof=1)
    scaled = (features - features.mean(axis=0))[:, std > 0] / std[std > 0]
    labels = sorted({row["label"] for row in samples})
    one_hot = np.array(
        [[row["label"] == label for label in labels] for row in samples], float
    )
    step_size = len(scaled) / np.linalg.norm(scaled, 2) ** 2
    design = np.column_stack([scaled, np.ones(len(scaled))])
    params = lookahead = np.vstack(
        [np.zeros((scaled.shape[1], len(labels))), np.log(one_hot.mean(0))]
    )
    for _ in range(50_000):
        exp_logits = np.exp(design @ lookahead)
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        gradient = design.T @ (probabilities - one_hot) / len(design)
        updated = lookahead[:-1] - step_size * (gradient[:-1] + 2 * l2 * lookahead[:-1])
        weights = np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1, 0)
        next_params = np.vstack(
            [weights, lookahead[-1] - 0.2 * gradient[-1] / one_hot.mean(0)]
        )
        if np.abs(next_params - lookahead).max() < 1e-12:
            return (probabilities * one_hot).sum(axis=1)
        params, lookahead = next_params, next_params + 0.95 * (next_params - params)
    raise AssertionError("the descent did not settle")
