"""Queries on images and raw frames: listing, decoding, preprocessing and embedding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2

from sightmill.common.rejects import ERROR_COLUMN, filter_valid_rows
from sightmill.common.repeats import transform_and_deduplicate
from sightmill.operators import images
from sightmill.operators.image_map import BGR_PIXEL_READER
from sightmill.operators.scoring import FRAME_KEY
from sightmill.queries import inputs
from sightmill.sources.folders import decode_photos, filter_labelled_files, read_photos
from sightmill.sources.tables import read_table


def scan_labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the class folders with their label and size, without validating content."""
    files = read_table(spark, data_dir, "image_files")
    labelled_files = filter_labelled_files(files, inputs.class_folders(spark, data_dir))
    size = octet_length("content").cast("bigint")
    return labelled_files.select("image_id", "path", "label", size.alias("size_bytes"))


LABELLED_IMAGES_SQL = """
SELECT image_id, path, label, octet_length(content) AS size_bytes
FROM (SELECT *, string_split(path, '/') AS segments FROM image_files)
JOIN class_folders ON folder = segments[2]
WHERE len(segments) = 3 AND NOT starts_with(segments[3], '.')
"""


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each file into its dimensions and RGB pixels, flagging undecodable files."""
    decoded = images.decode_images(_read_image_files(spark, data_dir))
    decodable = col(ERROR_COLUMN).isNull().alias("decodable")
    return decoded.select(
        "image_id", decodable, "height", "width", "n_channels", "pixels"
    )


def decode_lossy_photos(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Decode the JPEG, PNG, GIF and BMP files in ``image_files``, or under ``folder``, to RGB."""
    if folder:
        photos = read_photos(spark, folder)
    else:
        photos = decode_photos(
            inputs.read_media(spark, data_dir, "image_files"), "image_id"
        )
    decodable = col(ERROR_COLUMN).isNull().alias("decodable")
    decoded = images.decode_images(photos, BGR_PIXEL_READER)
    return decoded.select(
        "image_id", "path", decodable, "height", "width", "n_channels", "pixels"
    )


def convert_to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the valid camera frames from BGR to RGB and deduplicate them."""
    frames = read_table(spark, data_dir, "camera_frames").drop(
        "captured_at", "received_at"
    )
    return transform_and_deduplicate(
        frames,
        FRAME_KEY,
        lambda df: filter_valid_rows(images.convert_to_rgb(df, repeats_by=FRAME_KEY)),
    )


RGB_FRAMES_SQL = r"""
SELECT DISTINCT camera_id, frame_no, height, width,
       unhex(regexp_replace(hex(pixels), '(..)(..)(..)', '\3\2\1', 'g')) AS pixels
FROM camera_frames
WHERE height > 0 AND width > 0 AND octet_length(pixels) = 3::HUGEINT * height * width
"""


def resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each image after stretching to 224x224. Use ``images.resize_images`` for the pixels."""
    resized = filter_valid_rows(
        images.resize_images(_read_image_files(spark, data_dir))
    )
    digest = sha2("pixels", 256).alias("pixels_sha256")
    return resized.select("image_id", "source_height", "source_width", digest)


def images_to_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to a channel-first tensor scaled to [0, 1]."""
    return filter_valid_rows(
        images.images_to_tensors(_read_image_files(spark, data_dir))
    )


def normalize_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to a channel-first tensor, normalized as the network expects."""
    return filter_valid_rows(
        images.normalize_channels(_read_image_files(spark, data_dir))
    )


def embed_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each image with the supplied network."""
    network = inputs.network(spark, data_dir)
    return filter_valid_rows(
        images.embed_images(_read_image_files(spark, data_dir), network)
    )


def channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel mean and stddev per class, to check the network's normalization constants."""
    files = inputs.read_media(spark, data_dir, "image_files")
    labelled_files = filter_labelled_files(files, inputs.class_folders(spark, data_dir))
    return images.compute_channel_statistics(labelled_files.select("label", "content"))


def _read_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_media(spark, data_dir, "image_files").select(
        "image_id", "content"
    )
