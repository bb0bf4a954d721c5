"""Builders for test input files. All content is synthetic."""

import io
import struct
import zipfile
import zlib

import numpy as np


def make_image(
    seed: int, height: int = 12, width: int = 9, channels: int = 3
) -> np.ndarray:
    """Generate a random image with enough colour and structure to produce varied predictions."""
    rng = np.random.default_rng(seed)
    rows, columns = np.mgrid[:height, :width]
    waves = np.sin(
        rows * rng.uniform(0, 2) * (seed % 2) + columns * rng.uniform(0, 1) * (seed % 3)
    )
    values = rng.uniform(0, 255, channels) + 90 * waves[:, :, None]
    return np.clip(values + rng.normal(0, 9, values.shape), 0, 255).astype(np.uint8)


def make_corrupt_variants(content: bytes) -> list[bytes]:
    """Return copies of ``content`` corrupted by truncation or bit flips at each byte offset."""
    bit_flipped = [
        content[:offset] + bytes([byte ^ mask]) + content[offset + 1 :]
        for offset, byte in enumerate(content)
        for mask in (1, 8, 255)
    ]
    return [content[:offset] for offset in range(len(content))] + bit_flipped


def make_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def make_png(
    width: int,
    height: int,
    colour_type: int,
    scanlines: bytes,
    depth: int = 8,
    interlace: int = 0,
) -> bytes:
    """Build a PNG from filtered scanlines, with one tEXt chunk and two IDAT chunks."""
    header = struct.pack(">IIBBBBB", width, height, depth, colour_type, 0, 0, interlace)
    data = zlib.compress(scanlines)
    chunks = [
        (b"IHDR", header),
        (b"tEXt", b"a\0b"),
        (b"IDAT", data[:5]),
        (b"IDAT", data[5:]),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        make_png_chunk(*chunk) for chunk in [*chunks, (b"IEND", b"")]
    )


def png(image: np.ndarray, filters=(0, 1, 2, 3, 4)) -> bytes:
    """Encode an image as PNG, cycling through the given filter types row by row."""
    height, width, channels = image.shape
    padded = np.pad(image.astype(int), ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    neighbours = np.stack([left, up, upper_left])
    paeth = np.choose(
        np.abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
    )
    predictors = [0 * left, left, up, (left + up) // 2, paeth]
    scanlines = b""
    for row in range(height):
        filter_type = filters[row % len(filters)]
        scanlines += (
            bytes([filter_type])
            + (image[row] - predictors[filter_type][row]).astype(np.uint8).tobytes()
        )
    return make_png(width, height, {1: 0, 3: 2, 4: 6}[channels], scanlines)


def make_npy(array: np.ndarray, version=None) -> bytes:
    buffer = io.BytesIO()
    np.lib.format.write_array(buffer, np.asanyarray(array), version)
    return buffer.getvalue()


def make_video(
    n_frames: int, seed: int = 0, height: int = 6, width: int = 5
) -> np.ndarray:
    frames = [
        make_image(seed + frame_no // 3, height, width) for frame_no in range(n_frames)
    ]
    return np.array(frames, np.uint8).reshape(n_frames, height, width, 3)


def make_zip(members: dict, compression: int = zipfile.ZIP_STORED) -> bytes:
    """Build a ZIP archive from a mapping of member names to bytes or arrays."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, member in members.items():
            archive.writestr(
                name, member if isinstance(member, bytes) else make_npy(member)
            )
    return buffer.getvalue()


def make_onnx_model(
    filters: np.ndarray, pool_output: str, batch_size: int | None = None
) -> bytes:
    """Build an ONNX model with a 1x1 convolution, ReLU and global average pooling.

    The pooled tensor is named ``pool_output`` and feeds one final layer.
    """

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_proto(*fields) -> bytes:
        encoded = b""
        for field_no, value in fields:
            if isinstance(value, int):
                encoded += encode_varint(field_no << 3) + encode_varint(value)
            else:
                value = value.encode() if isinstance(value, str) else value
                encoded += (
                    encode_varint(field_no << 3 | 2) + encode_varint(len(value)) + value
                )
        return encoded

    def make_node(op_type: str, inputs: list[str], output: str):
        return 1, encode_proto(
            *((1, name) for name in inputs), (2, output), (4, op_type)
        )

    input_dims = [
        (1, batch_size) if batch_size else (2, "n"),
        (1, 3),
        (1, 224),
        (1, 224),
    ]
    input_shape = encode_proto(*((1, encode_proto(dim)) for dim in input_dims))
    filter_dims = [(1, dim) for dim in (*filters.shape, 1, 1)]
    graph = encode_proto(
        make_node("Conv", ["images", "filters"], "responses"),
        make_node("Relu", ["responses"], "rectified"),
        make_node("GlobalAveragePool", ["rectified"], pool_output),
        make_node("Neg", [pool_output], "classes"),
        (2, "test"),
        (
            5,
            encode_proto(
                *filter_dims,
                (2, 1),
                (8, "filters"),
                (9, filters.astype("<f4").tobytes())
            ),
        ),
        (
            11,
            encode_proto(
                (1, "images"),
                (2, encode_proto((1, encode_proto((1, 1), (2, input_shape))))),
            ),
        ),
        (
            12,
            encode_proto((1, "classes"), (2, encode_proto((1, encode_proto((1, 1)))))),
        ),
    )
    return encode_proto((1, 8), (7, graph), (8, encode_proto((2, 13))))
