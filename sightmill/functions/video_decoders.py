"""Decoder functions that yield the BGR frames of one video file, in order."""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from sightmill.functions.npy import NPY_MAGIC, read_npy_header
from sightmill.functions.pixels import UnreadableImageError

# Yields a new array per frame. For a corrupt or truncated file, it yields the complete frames and
# then raises UnreadableImageError.
VideoDecoder = Callable[[bytes], Iterable[np.ndarray]]

# Absolute and relative tolerance for the frame count, which OpenCV may estimate from the duration.
_COUNT_ERROR_FRAMES, _COUNT_ERROR_SHARE = 2, 0.02


@dataclass(frozen=True)
class SeekableDecoder:
    """A decoder that can seek to any frame, so that one recording can be split across tasks.

    ``count_frames`` may return an estimate. ``decode_range(content, start, stop)`` yields the
    frames in ``[start, stop)``, or through the last frame if ``stop`` is None.
    """

    count_frames: Callable[[bytes], int]
    decode_range: Callable[[bytes, int, int | None], Iterable[np.ndarray]]

    def __call__(self, content: bytes) -> Iterable[np.ndarray]:
        return self.decode_range(content, 0, None)


def decode_recording(content: bytes) -> Iterator[np.ndarray]:
    """Decode an MP4 file or NPY frame stack, detecting the format from its magic bytes."""
    if content.startswith(NPY_MAGIC):
        return decode_frame_stack(content)
    if content[4:8] == b"ftyp":
        return decode_with_opencv(content)
    raise UnreadableImageError("unreadable")


def decode_frame_stack(content: bytes) -> Iterator[np.ndarray]:
    """For NPY files of unsigned bytes with the shape (frames, height, width, 3)."""
    try:
        (n_frames, *shape), fortran_order, dtype, data_offset = read_npy_header(content)
    except ValueError as error:
        raise UnreadableImageError("unreadable") from error
    frame_size = math.prod(shape)
    if fortran_order or dtype != np.uint8 or shape[2:] != [3] or not frame_size:
        raise UnreadableImageError("unreadable")
    for offset in range(data_offset, data_offset + n_frames * frame_size, frame_size):
        if offset + frame_size > len(content):
            raise UnreadableImageError("cut_off")
        yield np.frombuffer(content, np.uint8, frame_size, offset).reshape(shape)


def decode_with_opencv(content: bytes) -> Iterator[np.ndarray]:
    """Decode MP4 and other compressed formats. Requires OpenCV 4.11 or later on the executors."""
    try:
        import cv2
    except ImportError as error:
        raise ImportError(
            "install opencv-python on the executors, or pass a decoder"
        ) from error

    stream = io.BytesIO(content)
    capture = cv2.VideoCapture(stream, cv2.CAP_FFMPEG, [])
    try:
        if not capture.isOpened():
            raise UnreadableImageError("unreadable")
        n_expected = n_remaining = capture.get(cv2.CAP_PROP_FRAME_COUNT)
        while (frame := capture.read()[1]) is not None:
            n_remaining -= 1
            yield frame
        if n_remaining > max(_COUNT_ERROR_FRAMES, _COUNT_ERROR_SHARE * n_expected):
            raise UnreadableImageError("cut_off")
    finally:
        capture.release()
