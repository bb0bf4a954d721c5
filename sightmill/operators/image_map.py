"""The shared Python stage that runs all image processing.

Decoding, resizing and inference run together inside ``mapInArrow``, in chunks of bounded size.
Only the final result returns to the JVM, e.g. 2 kB of features instead of a 600 kB tensor.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sightmill.common.rejects import ERROR_COLUMN
from sightmill.functions.arrow import scatter_with_nulls
from sightmill.functions.pixels import UnreadableImageError
from sightmill.functions.png import decode_png
from sightmill.functions.video_decoders import SeekableDecoder
from sightmill.session import prepare_workers

IMAGES_PER_CHUNK = 128
PIXEL_BYTES_PER_CHUNK = 4 * 2**20
DEDUP_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class ImageReader:
    """Specifies which columns hold image data and how to decode them.

    ``read`` takes one row's values of ``columns`` and yields greyscale, RGB or RGBA images, raising
    :class:`UnreadableImageError` for invalid content. If a row can hold multiple images,
    ``numbered_as`` names the output column for each image's index within the row.
    """

    columns: tuple[str, ...]
    read: Callable[..., Iterable[np.ndarray]]
    numbered_as: str | None = None


def image_files(decode: Callable[[bytes], np.ndarray]) -> ImageReader:
    """Create a reader for one encoded image per ``content`` value."""
    return ImageReader(
        ("content",), lambda content: [decode(_require_content(content))]
    )


def video_files(decode: Callable[[bytes], Iterable[np.ndarray]]) -> ImageReader:
    """Create a reader for one video per ``content`` value.

    ``decode`` must yield the video's BGR frames in order.
    """

    def read_frames(content: bytes | None) -> Iterator[np.ndarray]:
        frame = None
        for frame in decode(_require_content(content)):
            yield _bgr_to_rgb(frame)
        if frame is None:
            raise UnreadableImageError("no_frames")

    return ImageReader(("content",), read_frames, "frame_no")


def make_video_range_reader(decoder: SeekableDecoder) -> ImageReader:
    """Create a reader for the frames of ``content`` from ``start`` to ``stop``, indexed from 0.

    A truncated file is reported only by its last range, which has no ``stop``.
    """

    def read_frames(
        content: bytes | None, start: int, stop: int | None
    ) -> Iterator[np.ndarray]:
        if not start and stop is None:
            yield from video_files(decoder).read(content)
            return
        try:
            yield from map(_bgr_to_rgb, decoder.decode_range(content, start, stop))
        except UnreadableImageError as error:
            if stop is None or str(error) != "cut_off":
                raise

    return ImageReader(("content", "start", "stop"), read_frames, "frame_no")


def _require_content(content: bytes | None) -> bytes:
    if not content:
        raise UnreadableImageError("no_content")
    return content


def _bgr_to_rgb(image: np.ndarray) -> np.ndarray:
    return image[:, :, [2, 1, 0, 3]] if image.shape[2] == 4 else image[:, :, ::-1]


def _bytes_to_image(height: int, width: int, pixels: bytes) -> np.ndarray:
    return np.frombuffer(pixels, np.uint8).reshape(height, width, -1)


PNG_READER = image_files(decode_png)
RGB_PIXEL_READER = ImageReader(
    ("height", "width", "pixels"), lambda *row: [_bytes_to_image(*row)]
)
BGR_PIXEL_READER = ImageReader(
    ("height", "width", "pixels"), lambda *row: [_bgr_to_rgb(_bytes_to_image(*row))]
)


class _ImageReadResult(NamedTuple):
    """A decoded image, or the reason it could not be read."""

    row: int
    number: int | None
    image: np.ndarray | None
    problem: str | None


def map_images(
    df: DataFrame,
    reader: ImageReader,
    result_ddl: str,
    transform: Callable[[list[np.ndarray]], Sequence],
    dedup_keys: Sequence[str] = (),
    chunk_size: int = IMAGES_PER_CHUNK,
) -> DataFrame:
    """Apply ``transform`` to the images in a batch or streaming DataFrame.

    The image columns are replaced by the columns in ``result_ddl`` plus ``problem``. ``transform``
    takes a list of images and returns one sequence of values per result column. Rows that already
    have an error or fail to decode get null results.

    Rows are deduplicated on ``dedup_keys`` on a best-effort basis as they are read. This avoids
    redundant processing and reduces shuffle volume in the final deduplication downstream.
    """
    prepare_workers(df.sparkSession)
    if ERROR_COLUMN not in df.columns:
        df = df.withColumn(ERROR_COLUMN, lit(None).cast("string"))
    passthrough_schema = df.drop(*reader.columns, ERROR_COLUMN).schema
    index_ddl = f"{reader.numbered_as} bigint, " if reader.numbered_as else ""
    schema = StructType(
        [
            *passthrough_schema,
            *StructType.fromDDL(f"{index_ddl}{result_ddl}, {ERROR_COLUMN} string"),
        ]
    )
    value_types = to_arrow_schema(StructType.fromDDL(result_ddl)).types

    def process_chunk(
        passthrough: pa.RecordBatch, chunk: list[_ImageReadResult]
    ) -> pa.RecordBatch:
        row_indices, image_indices, images, errors = zip(*chunk)
        has_image = np.array([image is not None for image in images])
        values = (
            transform(list(compress(images, has_image)))
            if has_image.any()
            else repeat([])
        )
        arrays = [column.take(pa.array(row_indices)) for column in passthrough.columns]
        arrays += [pa.array(image_indices, pa.int64())] if reader.numbered_as else []
        arrays += [
            scatter_with_nulls(pa.array(*data_and_type), has_image)
            for data_and_type in zip(values, value_types)
        ]
        return pa.record_batch(
            [*arrays, pa.array(errors, pa.string())], names=schema.names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            _drop_recent_duplicates(batches, dedup_keys) if dedup_keys else batches
        ):
            for chunk in _iter_chunks(_read_batch(batch, reader), chunk_size):
                yield process_chunk(batch.select(passthrough_schema.names), chunk)

    return df.mapInArrow(process_partition, schema)


def _drop_recent_duplicates(
    batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Drop rows whose key is in this task's bounded cache of recently seen keys."""
    seen_keys = set()
    for batch in batches:
        if len(seen_keys) > DEDUP_CACHE_SIZE:
            seen_keys.clear()
        is_new = []
        for key in zip(*(batch[name].to_pylist() for name in key_cols)):
            is_new.append(key not in seen_keys)
            seen_keys.add(key)
        yield batch if all(is_new) else batch.filter(is_new)


def _read_batch(
    batch: pa.RecordBatch, reader: ImageReader
) -> Iterator[_ImageReadResult]:
    input_arrays = [batch[name] for name in reader.columns]
    for row_index, upstream_error in enumerate(batch[ERROR_COLUMN].to_pylist()):
        if upstream_error is not None:
            yield _ImageReadResult(row_index, None, None, upstream_error)
            continue
        try:
            for image_index, image in enumerate(
                reader.read(*(array[row_index].as_py() for array in input_arrays))
            ):
                yield _ImageReadResult(row_index, image_index, image, None)
        except UnreadableImageError as error:
            yield _ImageReadResult(row_index, None, None, str(error))


def _iter_chunks(
    results: Iterable[_ImageReadResult], chunk_size: int
) -> Iterator[list[_ImageReadResult]]:
    chunk, n_bytes = [], 0
    for result in results:
        chunk.append(result)
        n_bytes += 0 if result.image is None else result.image.nbytes
        if len(chunk) >= chunk_size or n_bytes >= PIXEL_BYTES_PER_CHUNK:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk
