"""Image DataFrame transformations: decode, reorder channels, resize, scale, normalise, embed.

Each takes a ``reader`` that describes how the images are stored, so it works on both encoded
files and the raw pixels returned by another transformation. All other columns pass through, and
errors are recorded in ``problem``. Pixel data is never shuffled.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    octet_length,
    sqrt,
    try_multiply,
    when,
)

from sightmill.common.rejects import ERROR_COLUMN, filter_valid_rows
from sightmill.functions import pixels
from sightmill.functions.arrow import ndarrays_to_list_array, matrix_to_list_array
from sightmill.functions.columns import nested_literal
from sightmill.models.networks import Network
from sightmill.operators.image_map import (
    BGR_PIXEL_READER,
    PNG_READER,
    ImageReader,
    map_images,
)


def validate_frames(frames: DataFrame) -> DataFrame:
    """Set ``problem`` on raw three-channel frames with invalid dimensions or pixel buffers."""
    height, width = col("height"), col("width")
    expected_bytes = try_multiply(height.cast("bigint") * 3, width)
    error_code = (
        when(~((height > 0) & (width > 0)).eqNullSafe(True), "no_size")
        .when(col("pixels").isNull(), "no_content")
        .when(~octet_length("pixels").eqNullSafe(expected_bytes), "wrong_length")
    )
    return frames.withColumn(ERROR_COLUMN, error_code)


def get_image_dimensions(
    images: DataFrame, reader: ImageReader = PNG_READER, repeats_by: Sequence[str] = ()
) -> DataFrame:
    """Fully decode each image to validate it, returning ``height`` and ``width`` but no pixels."""

    def get_dimensions(chunk):
        return zip(*(image.shape[:2] for image in chunk))

    return map_images(
        images, reader, "height int, width int", get_dimensions, repeats_by
    )


def decode_images(
    images: DataFrame, reader: ImageReader = PNG_READER, repeats_by: Sequence[str] = ()
) -> DataFrame:
    """Decode to row-major RGB ``pixels`` with the source ``height``, ``width`` and ``n_channels``."""

    def decode(chunk):
        shapes = zip(*(image.shape for image in chunk))
        return *shapes, [pixels.to_rgb(image).tobytes() for image in chunk]

    result_ddl = "height int, width int, n_channels int, pixels binary"
    return map_images(images, reader, result_ddl, decode, repeats_by)


def convert_to_rgb(frames: DataFrame, repeats_by: Sequence[str] = ()) -> DataFrame:
    """Swap the first and third channels of raw frames, converting BGR to RGB or vice versa."""
    return decode_images(validate_frames(frames), BGR_PIXEL_READER, repeats_by).drop(
        "n_channels"
    )


def resize_images(
    images: DataFrame,
    reader: ImageReader = PNG_READER,
    size: tuple[int, int] = pixels.INPUT_SIZE,
) -> DataFrame:
    """RGB ``pixels`` stretched to ``size`` (height, width), with the old and the new size."""

    def resize(chunk):
        sizes = zip(*((*image.shape[:2], *size) for image in chunk))
        return *sizes, [
            pixels.resize(image, size).astype(np.uint8).tobytes() for image in chunk
        ]

    result_ddl = (
        "source_height int, source_width int, height int, width int, pixels binary"
    )
    return map_images(images, reader, result_ddl, resize, chunk_size=8)


def normalize_channels(
    images: DataFrame,
    reader: ImageReader = PNG_READER,
    mean: Sequence[float] = pixels.CHANNEL_MEAN,
    std: Sequence[float] = pixels.CHANNEL_STD,
) -> DataFrame:
    """Compute a flat, channel-first ``tensor`` of ``(byte / 255 - mean) / std`` without resizing."""

    def normalize(chunk):
        sizes = zip(*(image.shape[:2] for image in chunk))
        tensors = (pixels.to_tensor(image) for image in chunk)
        normalized = [
            pixels.normalize(tensor, mean, std).astype(np.float32) for tensor in tensors
        ]
        return *sizes, ndarrays_to_list_array(normalized)

    return map_images(
        images, reader, "height int, width int, tensor array<float>", normalize
    )


def images_to_tensors(images: DataFrame, reader: ImageReader = PNG_READER) -> DataFrame:
    """Convert each image to a flat, channel-first ``tensor`` scaled to [0, 1] without resizing."""
    return normalize_channels(images, reader, mean=(0, 0, 0), std=(1, 1, 1))


def embed_images(
    images: DataFrame,
    network: Network,
    reader: ImageReader = PNG_READER,
    repeats_by: Sequence[str] = (),
) -> DataFrame:
    """Resize, scale and normalise each image, then extract its ``features`` with ``network``."""

    def embed(chunk):
        return [matrix_to_list_array(network.embed(chunk))]

    return map_images(images, reader, "features array<float>", embed, repeats_by)


def compute_channel_statistics(
    images: DataFrame, reader: ImageReader = PNG_READER
) -> DataFrame:
    """Compute the pixel mean and population standard deviation per label and channel.

    Results are scaled to [0, 1]. Each image is reduced to integer sums in the task that decodes
    it. The sums are aggregated as decimals to avoid overflow and to preserve the small variance
    of a nearly uniform colour.
    """

    def compute_moments(chunk):
        values = (
            pixels.to_rgb(image).reshape(-1, 3).T.astype(np.int64, "C")
            for image in chunk
        )
        n_pixels, sums, sum_squares = zip(
            *((v.shape[1], v.sum(1), np.vecdot(v, v)) for v in values)
        )
        return (
            n_pixels,
            ndarrays_to_list_array(sums),
            ndarrays_to_list_array(sum_squares),
        )

    result_ddl = "n_pixels bigint, sums array<bigint>, squares array<bigint>"
    channels = nested_literal(pixels.CHANNEL_NAMES, "array<string>").alias("channel")
    channel_totals = (
        filter_valid_rows(map_images(images, reader, result_ddl, compute_moments))
        .select("label", "n_pixels", inline(arrays_zip(channels, "sums", "squares")))
        .groupBy("label", "channel")
        .agg(
            count("*").alias("n_images"),
            F.sum("n_pixels").alias("n_pixels"),
            *(
                F.sum(col(name).cast("decimal(20,0)")).alias(name)
                for name in ("sums", "squares")
            ),
        )
    )
    n = col("n_pixels")
    total = col("sums")
    scale = col("n_pixels") * 255.0
    return channel_totals.select(
        "label",
        "channel",
        "n_images",
        "n_pixels",
        (total / scale).alias("mean"),
        (sqrt(n * col("squares") - total * total) / scale).alias("std"),
    )
