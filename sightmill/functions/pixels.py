"""Arithmetic on one image, a (height, width, channels) array of byte values."""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Input size (height, width) and RGB mean and standard deviation expected by ImageNet models.
INPUT_SIZE = (224, 224)
CHANNEL_MEAN = (0.485, 0.456, 0.406)
CHANNEL_STD = (0.229, 0.224, 0.225)

CHANNEL_NAMES = ("red", "green", "blue")

_INPUT_ROWS_PER_BAND = 12


class UnreadableImageError(ValueError):
    """The content is corrupt or in a format that the decoder does not support."""


def to_rgb(image: np.ndarray) -> np.ndarray:
    """Convert to three channels, replicating greyscale and dropping alpha without blending."""
    return image[:, :, :3] if image.shape[2] >= 3 else image[:, :, :1].repeat(3, axis=2)


def to_tensor(image: np.ndarray) -> np.ndarray:
    """Convert an image to a channel-first RGB tensor scaled to [0, 1]."""
    return np.ascontiguousarray(to_rgb(image).transpose(2, 0, 1)) / 255


def normalize(tensor: np.ndarray, mean=CHANNEL_MEAN, std=CHANNEL_STD) -> np.ndarray:
    """Normalize a tensor with the given per-channel mean and standard deviation."""
    mean, std = (
        np.asarray(values, tensor.dtype)[:, None, None] for values in (mean, std)
    )
    return (tensor - mean) / std


def resize(image: np.ndarray, size: tuple[int, int] = INPUT_SIZE) -> np.ndarray:
    """The RGB image stretched to ``size`` (height, width), bilinearly and antialiased.

    The width is done first. Each pass rounds the exact weighted mean to a whole number, halves
    up, so the result (whole numbers held as floats) is the same on every machine.
    """
    height, width = size
    width_resized = _resize_rows(to_rgb(image).swapaxes(0, 1), width).swapaxes(0, 1)
    return _resize_rows(width_resized, height)


class _FilterBand(NamedTuple):
    """Adjacent output rows, computed as ``floor((weights @ inputs + offset) / divisor)``."""

    outputs: slice
    inputs: slice
    weights: np.ndarray
    offset: np.ndarray | float
    divisor: np.ndarray | None = None


def _resize_rows(image: np.ndarray, n_out: int) -> np.ndarray:
    rows = np.ascontiguousarray(image, np.float32).reshape(len(image), -1)
    result = np.empty((n_out, rows.shape[1]), np.float32)
    for band in _build_filter_bands(len(image), n_out):
        target = result[band.outputs]
        if band.divisor is None:
            means = np.matmul(band.weights, rows[band.inputs], out=target)
            means += band.offset
        else:
            means = (band.weights @ rows[band.inputs] + band.offset) / band.divisor
        np.floor(means, out=target)
    return result.reshape(n_out, *image.shape[1:])


@lru_cache(maxsize=512)
def _build_filter_bands(n_in: int, n_out: int) -> list[_FilterBand]:
    """Build the triangle filter as the non-zero blocks of its integer weight matrix.

    An exact mean is a multiple of 1/(sum of weights), so adding a bias of a quarter of that step
    does not change how it rounds. Where the float32 error is below the bias, the rounded result
    is exact and the weights can be pre-divided. Otherwise the sums stay integers, in float64.
    """
    support = 2 * max(n_in, n_out)
    input_centres = (2 * np.arange(n_in) + 1) * n_out
    output_centres = (2 * np.arange(n_out) + 1) * n_in
    band_size = max(4, _INPUT_ROWS_PER_BAND * n_out // n_in)
    bands = []
    for start in range(0, n_out, band_size):
        outputs = slice(start, start + band_size)
        centres = output_centres[outputs]
        inputs = slice(
            *np.searchsorted(
                input_centres, [centres[0] - support, centres[-1] + support]
            )
        )
        weights = np.maximum(
            0.0, support - np.abs(input_centres[inputs] - centres[:, None])
        )
        weight_sums = weights.sum(axis=1, keepdims=True)
        bias = 0.25 / float(weight_sums.max())
        max_error = (np.count_nonzero(weights, axis=1).max() + 3) * 256 * 2**-24
        if max_error < bias:
            bands.append(
                _FilterBand(
                    outputs,
                    inputs,
                    (weights / weight_sums).astype(np.float32),
                    0.5 + bias,
                )
            )
        else:
            bands.append(
                _FilterBand(outputs, inputs, weights, weight_sums / 2, weight_sums)
            )
    return bands
