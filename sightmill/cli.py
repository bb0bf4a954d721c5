"""Run the jobs from the command line.

An input path that ends in .parquet is read as a table, any other as a folder of files. A network
is an .onnx file or a table of filters.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count

from sightmill.common.sizing import repartition_small_scan
from sightmill.functions.vectors import FEATURE_DIM
from sightmill.functions.video_decoders import decode_recording
from sightmill.models.networks import (
    RESNET_POOLING_OUTPUT,
    Network,
    OnnxNetwork,
    PatchNetwork,
)
from sightmill.models.trained import TrainedClassifier
from sightmill.operators.image_map import BGR_PIXEL_READER, PNG_READER, ImageReader
from sightmill.operators.samples import filter_usable_samples
from sightmill.plans import classification, end_to_end, extraction, training
from sightmill.session import build_session
from sightmill.sources.archive_export import export_archives
from sightmill.sources.folders import (
    CLASS_FOLDERS,
    prefix_paths,
    read_files,
    read_photos,
    require_labelled_files,
    get_root_name,
)
from sightmill.sources.tables import SCHEMAS
from sightmill.streaming.cameras import classify_frame_stream
from sightmill.streaming.sources import read_table_stream

Arguments = argparse.Namespace


def build_store(spark: SparkSession, args: Arguments) -> DataFrame:
    """Embed labelled image folders into a feature store."""
    images_df, reader = _load_images(spark, args.images, "image_files", "image_id")
    require_labelled_files(images_df, dict(args.classes))
    store_df = extraction.build_feature_store(
        images_df, dict(args.classes), _load_network(spark, args), args.output, reader
    )
    return store_df.groupBy("label").count()


def build_archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Embed the class folders directly below a root into one NPZ archive."""
    images_df, reader = _load_images(
        spark, args.images, "image_files", "image_id", only_depth=None
    )
    require_labelled_files(images_df, dict(args.classes))
    archived_df = extraction.archive_class_folders(
        images_df, dict(args.classes), _load_network(spark, args), args.output, reader
    )
    return archived_df.groupBy("archive_name", "label").agg(
        count("features").alias("count")
    )


def refresh_store(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new and replaced images into the feature store in the output folder."""
    uploads_df, reader = _load_images(spark, args.uploads, "new_images", "upload_id")
    store_df = extraction.refresh_feature_store(
        uploads_df, dict(args.classes), _load_network(spark, args), args.output, reader
    )
    return store_df.groupBy("label").count()


def export_store(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a feature store as NPZ archives with one matrix per class."""
    store_df = extraction.read_image_store(spark, args.store)
    samples_df = store_df.withColumn("sample_id", coalesce("upload_id", "image_id"))
    return export_archives(samples_df, args.output).groupBy("label").count()


def compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train three classifiers on feature archives and save them with accuracies and grids."""
    archives_df = _load_files(
        spark, args.archives, "feature_archives", "archive_id", ".npz"
    )
    return training.train_and_compare(
        archives_df, args.output, width=args.width, keep_models=True
    )


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a forest on feature archives and save it as OUTPUT/models/forest."""
    archives_df = _load_files(
        spark, args.archives, "feature_archives", "archive_id", ".npz"
    )
    forest = training.train_forest(archives_df, args.output, args.width)
    training.save_models(spark, {"forest": forest}, args.output)
    return spark.read.parquet(f"{args.output}/accuracy")


def score_samples(spark: SparkSession, args: Arguments) -> DataFrame:
    """Classify a table of vectors with all the models that compare or train has saved."""
    samples_df = spark.read.schema(SCHEMAS["feature_samples"]).parquet(args.samples)
    usable_df = filter_usable_samples(samples_df, args.width)
    return training.score_with_saved_models(usable_df, args.trained, args.output)


def classify_images(spark: SparkSession, args: Arguments) -> DataFrame:
    """Classify new images with a saved model."""
    uploads_df, reader = _load_images(spark, args.uploads, "new_images", "upload_id")
    network = _load_network(spark, args)
    model = TrainedClassifier.load(args.model)
    return classification.classify_image_folder(
        uploads_df, dict(args.classes), network, model, args.output, reader, args.label
    )


def check_folder(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count how many images of a flat folder a saved model recognises as the expected class."""
    uploads_df, reader = _load_images(
        spark, args.uploads, "new_images", "upload_id", only_depth=None
    )
    network = _load_network(spark, args)
    model = TrainedClassifier.load(args.model)
    return classification.check_folders_against_label(
        uploads_df, args.expect, network, model, args.output, reader=reader
    )


def classify_videos(spark: SparkSession, args: Arguments) -> DataFrame:
    """Classify every frame of recorded videos with a saved model."""
    videos_df = repartition_small_scan(
        _load_files(spark, args.videos, "video_files", "video_id")
    )
    decoder = None if _is_parquet_path(args.videos) else decode_recording
    network = _load_network(spark, args)
    model = TrainedClassifier.load(args.model)
    return classification.classify_video_folder(
        videos_df, network, model, args.output, decoder
    )


def watch_frames(spark: SparkSession, args: Arguments) -> DataFrame:
    """Classify camera frames with a saved model as their Parquet files arrive."""
    frames_df = read_table_stream(spark, args.frames, "camera_frames")
    network = _load_network(spark, args)
    model = TrainedClassifier.load(args.model)
    return classify_frame_stream(
        frames_df, network, model, args.output, args.every
    ).finish()


def run_all(spark: SparkSession, args: Arguments) -> DataFrame:
    """Embed, train, evaluate and classify in one resumable run."""
    if _is_parquet_path(args.images) != _is_parquet_path(args.uploads):
        raise ValueError(
            "--images and --uploads must both be tables or both be folders"
        )
    images_df, reader = _load_images(spark, args.images, "image_files", "image_id")
    require_labelled_files(images_df, dict(args.classes))
    uploads_df, _ = _load_images(spark, args.uploads, "new_images", "upload_id")
    class_folders = dict(args.classes)
    network = _load_network(spark, args)
    return end_to_end.folders_to_predictions(
        images_df,
        uploads_df,
        class_folders,
        network,
        args.output,
        args.run_id,
        reader=reader,
    )


COMMANDS = {
    build_store: ["images", "classes", "network", "layer"],
    build_archive: ["images", "classes", "network", "layer"],
    refresh_store: ["uploads", "classes", "network", "layer"],
    export_store: ["store"],
    compare: ["archives", "width"],
    train: ["archives", "width"],
    score_samples: ["samples", "trained", "width"],
    classify_images: ["uploads", "classes", "label", "network", "layer", "model"],
    check_folder: ["uploads", "expect", "network", "layer", "model"],
    classify_videos: ["videos", "network", "layer", "model"],
    watch_frames: ["frames", "network", "layer", "model", "every"],
    run_all: ["images", "uploads", "classes", "network", "layer", "run-id"],
}
OPTIONS = {
    "images": {
        "help": "labelled images, laid out as FOLDER/NAME or COLLECTION/FOLDER/NAME"
    },
    "uploads": {"help": "new images"},
    "videos": {"help": "recorded videos"},
    "archives": {"help": "NPZ feature archives"},
    "frames": {"help": "the folder in which Parquet files of camera frames arrive"},
    "store": {"help": "the output folder of build-store"},
    "samples": {"help": "a table of feature vectors"},
    "trained": {"help": "the output folder of compare or train"},
    "label": {
        "help": "the class of images that lie in no class folder",
        "default": None,
    },
    "expect": {"help": "the class that all the images should have"},
    "model": {"help": "a saved classifier"},
    "network": {"help": "the network that embeds the images"},
    "output": {"help": "the folder for the job's tables, which replace earlier ones"},
    "run-id": {"help": "the same id resumes a run, another starts over"},
    "layer": {
        "help": "the ONNX value to take as features",
        "default": RESNET_POOLING_OUTPUT,
    },
    "width": {"help": "the length of a vector", "type": int, "default": FEATURE_DIM},
    "every": {
        "help": "keep running at this interval, such as '10 seconds'",
        "default": None,
    },
    "classes": {
        "help": "the class folders",
        "metavar": "FOLDER=LABEL",
        "nargs": "+",
        "type": lambda text: text.split("=", 1),
        "default": CLASS_FOLDERS,
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    parser = argparse.ArgumentParser(prog="sightmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, option_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in [*option_names, "output"]:
            option = OPTIONS[name]
            subparser.add_argument(
                f"--{name}", required="default" not in option, **option
            )
    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(build_session(), args).show(truncate=False)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _load_files(
    spark: SparkSession, path: str, table_name: str, id_column: str, suffix: str = ""
) -> DataFrame:
    if _is_parquet_path(path):
        return spark.read.schema(SCHEMAS[table_name]).parquet(path)
    return read_files(spark, path, id_column, suffix)


def _load_images(
    spark: SparkSession,
    path: str,
    table_name: str,
    id_column: str,
    only_depth: int | None = 2,
) -> tuple[DataFrame, ImageReader]:
    """Load images from a table or a folder. Top-level class folders count as one collection."""
    if _is_parquet_path(path):
        return (
            repartition_small_scan(_load_files(spark, path, table_name, id_column)),
            PNG_READER,
        )
    photos_df = read_photos(spark, path, id_column)
    return (
        prefix_paths(get_root_name(spark, path), photos_df, only_depth),
        BGR_PIXEL_READER,
    )


def _load_network(spark: SparkSession, args: Arguments) -> Network:
    if _is_parquet_path(args.network):
        filters_df = spark.read.schema(SCHEMAS["net_filters"]).parquet(args.network)
        return PatchNetwork.from_table(filters_df)
    return OnnxNetwork.from_file(spark, args.network, args.layer)
