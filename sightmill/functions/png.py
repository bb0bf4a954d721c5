"""Decode one PNG file held in a binary column, which Spark's image source cannot read.

Supports 8-bit, non-interlaced greyscale, RGB and RGBA images (https://www.w3.org/TR/png/).
"""

import struct
import sys
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np

from sightmill.functions.pixels import UnreadableImageError

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 6: 4}
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)
# One vectorized step over a diagonal costs about as much as unfiltering this many bytes serially.
_BYTES_PER_DIAGONAL = 32


def decode_png(content: bytes) -> np.ndarray:
    """The pixels as stored: (height, width, 1, 3 or 4 channels)."""
    chunks = list(_iter_chunks(content))
    chunk_type, header = chunks[0]
    if chunk_type != b"IHDR" or len(header) != 13:
        raise UnreadableImageError("corrupt")
    width, height, bit_depth, colour_type, *methods = struct.unpack(">IIBBBBB", header)
    channels = _CHANNELS_BY_COLOUR_TYPE.get(colour_type)
    if bit_depth != 8 or channels is None or any(methods):
        raise UnreadableImageError("unsupported_png")

    n_bytes = height * (1 + width * channels)
    decompressor = zlib.decompressobj()
    compressed = b"".join(data for chunk_type, data in chunks if chunk_type == b"IDAT")
    try:
        raw = decompressor.decompress(compressed, min(n_bytes + 1, sys.maxsize))
    except zlib.error as error:
        raise UnreadableImageError("corrupt") from error
    if not (width and height and len(raw) == n_bytes and decompressor.eof):
        raise UnreadableImageError("corrupt")
    scanlines = np.frombuffer(raw, np.uint8).reshape(height, -1)
    filters = scanlines[:, 0]
    residuals = scanlines[:, 1:].reshape(height, width, channels)
    if filters.max() > _PAETH:
        raise UnreadableImageError("corrupt")
    n_serial_bytes = np.count_nonzero(filters >= _AVERAGE) * width * channels
    if n_serial_bytes > _BYTES_PER_DIAGONAL * (height + width):
        return _unfilter_by_diagonals(filters, residuals)
    return _unfilter(filters, residuals)


def _iter_chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    if not content.startswith(_SIGNATURE):
        raise UnreadableImageError("unknown_format")
    start, chunk_type = len(_SIGNATURE), None
    while chunk_type != b"IEND":
        end = start + 8 + int.from_bytes(content[start : start + 4], "big")
        if end + 4 > len(content):
            raise UnreadableImageError("cut_off")
        if zlib.crc32(content[start + 4 : end]) != int.from_bytes(
            content[end : end + 4], "big"
        ):
            raise UnreadableImageError("corrupt")
        chunk_type = content[start + 4 : start + 8]
        yield chunk_type, content[start + 8 : end]
        start = end + 4


def _unfilter(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters, processing consecutive rows with the same filter together."""
    rows = np.concatenate([np.zeros_like(residuals[:1]), residuals])
    boundaries = (np.flatnonzero(filters[1:] != filters[:-1]) + 2).tolist()
    for start, end in zip([1, *boundaries], [*boundaries, len(rows)]):
        filter_type = filters[start - 1]
        if filter_type == _SUB:
            np.add.accumulate(rows[start:end], axis=1, out=rows[start:end])
        elif filter_type == _UP:
            np.add.accumulate(rows[start - 1 : end], axis=0, out=rows[start - 1 : end])
        elif filter_type in (_AVERAGE, _PAETH):
            predictor = (
                _average_predictor if filter_type == _AVERAGE else _paeth_predictor
            )
            for row in range(start, end):
                _unfilter_serially(predictor, rows[row], rows[row - 1])
    return rows[1:]


def _unfilter_by_diagonals(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse any mix of scanline filters, one anti-diagonal at a time.

    Each pixel depends only on the two preceding anti-diagonals.
    """
    height, width, channels = residuals.shape
    image = np.zeros((channels, height + 1, width + 1), np.uint8)
    pixels = image[:, 1:, 1:].transpose(1, 2, 0)
    pixels[:] = residuals
    # Re-encode unfiltered rows with the Sub filter so that one lookup table covers all rows.
    pixels[filters == _NONE, 1:] = np.diff(residuals[filters == _NONE], axis=1)
    offsets = np.pad(
        (np.maximum(filters, _SUB) - _SUB) * np.intp(512**2) + 256 * 513, (1, 0)
    )
    flat = image.reshape(channels, -1)
    lookup = _build_predictor_table()
    older_diag, newer_diag = np.zeros((2, channels, height + 1), np.intp)
    for diagonal in range(2, height + width + 1):
        first = max(1, diagonal - width)
        last = min(height, diagonal - 1)
        rows = slice(first, last + 1)
        above = slice(first - 1, last)
        left = newer_diag[:, rows]
        up = newer_diag[:, above]
        up_left = older_diag[:, above]
        diag_pixels = flat[
            :, diagonal + first * width : diagonal + last * width + 1 : width
        ]
        deltas = lookup.take(offsets[rows] + (left - up_left) * 512 + up - up_left)
        diag_pixels[:] = older_diag[:, rows] = (
            diag_pixels + deltas + up_left.astype(np.uint8)
        )
        older_diag, newer_diag = newer_diag, older_diag
    return np.ascontiguousarray(pixels)


@cache
def _build_predictor_table() -> np.ndarray:
    """Build a lookup table of Sub, Up, Average and Paeth predictions for each (left, up) pair.

    Both the inputs and the predictions are relative to the upper-left byte.
    """
    left, up = np.indices((512, 512), np.int16) - 256
    d_left = abs(up)
    d_up = abs(left)
    d_up_left = abs(left + up)
    paeth = np.select(
        [d_left <= np.minimum(d_up, d_up_left), d_up <= d_up_left], [left, up]
    )
    return np.stack([left, up, (left + up) >> 1, paeth]).astype(np.uint8).ravel()


def _unfilter_serially(predictor, row: np.ndarray, prev_row: np.ndarray) -> None:
    """Reverse the Average or Paeth filter on one row in place, byte by byte.

    In these filters, each byte depends non-linearly on its left neighbour.
    """
    channels = row.shape[1]
    prev_bytes = prev_row.tobytes()
    decoded = bytearray(channels)
    for residual, up, up_left in zip(
        row.tobytes(), prev_bytes, bytes(channels) + prev_bytes
    ):
        decoded.append((residual + predictor(decoded[-channels], up, up_left)) & 255)
    row[:] = np.frombuffer(decoded, np.uint8, offset=channels).reshape(row.shape)


def _average_predictor(left: int, up: int, _up_left: int) -> int:
    return (left + up) >> 1


def _paeth_predictor(left: int, up: int, up_left: int) -> int:
    d_left = abs(up - up_left)
    d_up = abs(left - up_left)
    d_up_left = abs(left + up - 2 * up_left)
    if d_left <= d_up and d_left <= d_up_left:
        return left
    return up if d_up <= d_up_left else up_left
