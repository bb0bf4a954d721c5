"""Jobs that extract validated feature vectors from images, videos, archives and raw samples.

Each job is idempotent: rerunning it after an interruption produces the same rows as a clean run.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split, struct

from sightmill.common.joins import LookupTable
from sightmill.common.rejects import select_rejected_rows, quarantine_rejected_rows
from sightmill.functions.vectors import FEATURE_DIM
from sightmill.functions.video_decoders import VideoDecoder
from sightmill.models.networks import Network
from sightmill.operators.image_map import PNG_READER, ImageReader
from sightmill.operators.images import embed_images, get_image_dimensions
from sightmill.operators.samples import validate_samples
from sightmill.operators.scoring import UPLOAD_KEY
from sightmill.operators.videos import embed_video_frames
from sightmill.sources.archives import read_archive_vectors
from sightmill.sources.feature_store import (
    class_key,
    read_feature_store,
    get_store_upsert_table,
    write_feature_store,
)
from sightmill.sources.folders import filter_labelled_files, require_labelled_files
from sightmill.sources.root_archives import read_manifest_vectors, write_root_archives
from sightmill.storage import is_committed, materialize, replace_table

# Each stored vector has either an image_id (class folder file) or an upload_id (upload).
IMAGE_STORE_SCHEMA = (
    "image_id bigint, upload_id bigint, path string, label string, modified_at timestamp_ntz,"
    " features array<float>"
)
ARCHIVE_VECTOR_KEY = ["archive_id", "label", "position"]


def build_feature_store(
    images: DataFrame,
    class_folders: Mapping[str, str],
    network: Network,
    output_dir: str,
    reader: ImageReader = PNG_READER,
) -> DataFrame:
    """Embed the images in the class folders, write the feature store and read it back.

    Writes ``features``, grouped by class, and ``rejected_images`` without a shuffle. If no input
    file has a label, raises an error rather than overwriting an existing store.
    """
    if is_committed(images.sparkSession, f"{output_dir}/features"):
        require_labelled_files(images, class_folders)
    embeddings = embed_images(
        filter_labelled_files(images, class_folders), network, reader
    )
    vectors = quarantine_rejected_rows(
        embeddings, f"{output_dir}/rejected_images", "image_id", "path"
    )
    return write_feature_store(
        _to_store_schema(vectors, "upload_id"), f"{output_dir}/features"
    )


def archive_class_folders(
    images: DataFrame,
    class_folders: Mapping[str, str],
    network: Network,
    output_dir: str,
    reader: ImageReader = PNG_READER,
) -> DataFrame:
    """Embed the class folders and write one archive per dataset root (the first path segment).

    Writes ``archives``, a ``manifest`` of each file's location, and ``rejected_images``, preserving
    data for other roots. Returns this run's manifest rows with the ``features`` read back.
    """
    labelled_df = filter_labelled_files(images, class_folders).withColumn(
        "root", split("path", "/")[0]
    )
    embeddings = materialize(embed_images(labelled_df, network, reader))
    roots = embeddings.select("root").distinct()
    archive_dir = f"{output_dir}/archives"
    rejected_df = select_rejected_rows(embeddings, "image_id", "root", "path")
    _overwrite_roots(rejected_df, roots, f"{output_dir}/rejected_images")
    manifest = write_root_archives(
        embeddings, sorted(set(class_folders.values())), archive_dir
    )
    _overwrite_roots(manifest, roots, f"{output_dir}/manifest")
    return read_manifest_vectors(manifest, archive_dir)


def refresh_feature_store(
    uploads: DataFrame,
    class_folders: Mapping[str, str],
    network: Network,
    output_dir: str,
    reader: ImageReader = PNG_READER,
) -> DataFrame:
    """Upsert uploads into the store written by :func:`build_feature_store`, and return the store.

    Keeps the latest decodable version of each path. Ties prefer an upload over the stored file,
    then the highest upload id. Versions are compared using only ids and timestamps, and only the
    selected uploads are embedded and written. Rerunning with the same uploads embeds nothing.
    """
    spark = uploads.sparkSession
    store = get_store_upsert_table(
        spark, _require_committed_store(spark, output_dir), IMAGE_STORE_SCHEMA
    )
    labelled_df = filter_labelled_files(uploads, class_folders)
    validated_df = get_image_dimensions(labelled_df, reader, UPLOAD_KEY).dropDuplicates(
        UPLOAD_KEY
    )
    decodable_df = quarantine_rejected_rows(
        validated_df, f"{output_dir}/rejected_uploads", "upload_id", "path"
    )

    # The null upload_id of a stored file sorts below that of any upload.
    version = struct("modified_at", "upload_id")
    incoming_versions = decodable_df.groupBy("path").agg(
        F.max(version).alias("offered")
    )
    stored_versions = store.read().select("path", version.alias("stored"))
    newer_versions = incoming_versions.join(stored_versions, "path", "left").filter(
        "stored IS NULL OR offered > stored"
    )

    upsert_ids = LookupTable(newer_versions.select("offered.upload_id"), "upload_id")
    # If the join has to shuffle the images anyway, deduplicate them in the same shuffle.
    candidates = (
        labelled_df if upsert_ids.is_small else labelled_df.dropDuplicates(UPLOAD_KEY)
    )
    embeddings = embed_images(
        upsert_ids.attach_unique(candidates), network, reader, UPLOAD_KEY
    )
    updates = _to_store_schema(embeddings.dropDuplicates(UPLOAD_KEY), "image_id")
    store.upsert(updates.select("*", class_key()))
    return read_image_store(spark, output_dir)


def read_image_store(
    spark: SparkSession, output_dir: str, label: str | None = None
) -> DataFrame:
    """Read the feature store in ``output_dir``, including upserts, optionally filtered by label."""
    return read_feature_store(
        spark, _require_committed_store(spark, output_dir), label, IMAGE_STORE_SCHEMA
    )


def store_frame_features(
    videos: DataFrame,
    network: Network,
    output_dir: str,
    decoder: VideoDecoder | None = None,
) -> DataFrame:
    """Store an embedding for every frame so that downstream models can skip video decoding.

    Writes ``frame_features`` and ``damaged_videos``, and returns the frame features.
    """
    embeddings = embed_video_frames(
        videos.select("video_id", "path", "content"), network, decoder
    )
    frames = quarantine_rejected_rows(
        embeddings, f"{output_dir}/damaged_videos", "video_id", "path"
    )
    return replace_table(frames.drop("path"), f"{output_dir}/frame_features")


def load_archives(
    archives: DataFrame, output_dir: str, width: int = FEATURE_DIM
) -> DataFrame:
    """Return the valid archive vectors. Invalid files, members and rows go to ``archive_rejects``."""
    entries = read_archive_vectors(
        archives.select("archive_id", "path", "content"), width
    )
    location_cols = "archive_id", "path", "member", "position"
    vectors = quarantine_rejected_rows(
        entries, f"{output_dir}/archive_rejects", *location_cols
    )
    return vectors.select(*ARCHIVE_VECTOR_KEY, "features")


def quarantine_samples(
    samples: DataFrame, output_dir: str, width: int = FEATURE_DIM
) -> DataFrame:
    """Return all samples with their validation ``status``, writing invalid ones to ``quarantine``."""
    validated_df = validate_samples(samples, width)
    replace_table(
        validated_df.filter(col("status") != "ok"), f"{output_dir}/quarantine"
    )
    return validated_df


def _overwrite_roots(df: DataFrame, roots: DataFrame, path: str) -> None:
    """Replace the rows for ``roots`` in the table at ``path`` with ``df``, keeping other roots."""
    spark = df.sparkSession
    if is_committed(spark, path):
        other_roots_df = (
            spark.read.schema(df.schema).parquet(path).join(roots, "root", "anti")
        )
        df = df.unionByName(materialize(other_roots_df))
    replace_table(df, path)


def _require_committed_store(spark: SparkSession, output_dir: str) -> str:
    """Return the feature store path, or raise ``FileNotFoundError`` if it is not committed."""
    path = f"{output_dir}/features"
    if not is_committed(spark, path):
        raise FileNotFoundError(
            f"{path} holds no finished feature store; build it first"
        )
    return path


def _to_store_schema(vectors: DataFrame, null_id_col: str) -> DataFrame:
    df = vectors.withColumn(null_id_col, lit(None).cast("bigint"))
    return df.select(
        "image_id", "upload_id", "path", "label", "modified_at", "features"
    )
