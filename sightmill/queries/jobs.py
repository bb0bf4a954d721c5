"""End-to-end batch jobs that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sightmill.models.networks import OnnxNetwork
from sightmill.plans import classification, end_to_end, extraction, training
from sightmill.queries import inputs
from sightmill.sources.tables import read_table
from sightmill.storage import new_staging_path


def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the labelled images, write them to a feature store by class and read it back."""
    store = extraction.build_feature_store(
        inputs.read_media(spark, data_dir, "image_files"),
        inputs.class_folders(spark, data_dir),
        inputs.network(spark, data_dir),
        new_staging_path(spark, "feature_store"),
    )
    return store.select("image_id", "path", "label", "features")


def build_store_with_pretrained_network(
    spark: SparkSession, data_dir: str, model_file: str
) -> DataFrame:
    """Build the feature store from the average-pooling output of an ONNX ResNet-18 model."""
    store = extraction.build_feature_store(
        inputs.read_media(spark, data_dir, "image_files"),
        inputs.class_folders(spark, data_dir),
        OnnxNetwork.from_file(spark, model_file),
        new_staging_path(spark, "feature_store"),
    )
    return store.select("image_id", "path", "label", "features")


def class_folders_to_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one training archive per dataset root and return each file's status and position."""
    manifest = extraction.archive_class_folders(
        inputs.read_media(spark, data_dir, "image_files"),
        inputs.class_folders(spark, data_dir),
        inputs.network(spark, data_dir),
        new_staging_path(spark, "root_archives"),
    )
    is_stored = manifest["position"].isNotNull().alias("stored")
    return manifest.select(
        "image_id", "root", "label", is_stored, "position", "features"
    )


def refresh_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store from the labelled folders, then upsert new and updated images."""
    folders = inputs.class_folders(spark, data_dir)
    network = inputs.network(spark, data_dir)
    images = inputs.read_media(spark, data_dir, "image_files")
    uploads = inputs.read_media(spark, data_dir, "new_images")
    output_path = new_staging_path(spark, "feature_store")
    extraction.build_feature_store(images, folders, network, output_path)
    store = extraction.refresh_feature_store(uploads, folders, network, output_path)
    return store.select("path", "label", "modified_at", "upload_id", "features")


def classify_image_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the new images with the pretrained forest, returning predicted and actual labels."""
    return classification.classify_image_folder(
        inputs.read_media(spark, data_dir, "new_images"),
        inputs.class_folders(spark, data_dir),
        inputs.network(spark, data_dir),
        inputs.read_forest(spark, data_dir),
        new_staging_path(spark, "image_predictions"),
    )


def check_folders_against_label(
    spark: SparkSession, data_dir: str, label: str = "face"
) -> DataFrame:
    """Evaluate the pretrained forest per upload folder. Unmapped folders default to ``label``."""
    return classification.check_folders_against_label(
        inputs.read_media(spark, data_dir, "new_images"),
        label,
        inputs.network(spark, data_dir),
        inputs.read_forest(spark, data_dir),
        new_staging_path(spark, "folder_check"),
        inputs.class_folders(spark, data_dir),
    )


def classify_video_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every frame of the recorded videos with the pretrained forest."""
    return classification.classify_video_folder(
        inputs.read_media(spark, data_dir, "video_files"),
        inputs.network(spark, data_dir),
        inputs.read_forest(spark, data_dir),
        new_staging_path(spark, "video_predictions"),
    )


def train_and_compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three models on the feature archives and return their test set accuracy."""
    archives = read_table(spark, data_dir, "feature_archives")
    return training.train_and_compare(
        archives, new_staging_path(spark, "model_comparison")
    )


def reuse_compared_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the three compared models, then reload them to classify the usable samples."""
    archives = read_table(spark, data_dir, "feature_archives")
    output_path = new_staging_path(spark, "models")
    training.train_and_compare(archives, output_path, keep_models=True)
    return training.score_with_saved_models(
        inputs.read_usable_samples(spark, data_dir), output_path, output_path
    )


def train_and_classify_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on the feature archives and classify the new images."""
    predictions = classification.train_and_classify_folder(
        read_table(spark, data_dir, "feature_archives"),
        inputs.read_media(spark, data_dir, "new_images"),
        inputs.class_folders(spark, data_dir),
        inputs.network(spark, data_dir),
        new_staging_path(spark, "image_predictions"),
    )
    return predictions.drop("path")


def train_and_classify_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on the feature archives and classify every frame of the recorded videos."""
    return classification.train_and_classify_videos(
        read_table(spark, data_dir, "feature_archives"),
        inputs.read_media(spark, data_dir, "video_files"),
        inputs.network(spark, data_dir),
        new_staging_path(spark, "video_predictions"),
    )


def folders_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the labelled images, train three models on them and classify the new images."""
    return end_to_end.folders_to_predictions(
        inputs.read_media(spark, data_dir, "image_files"),
        inputs.read_media(spark, data_dir, "new_images"),
        inputs.class_folders(spark, data_dir),
        inputs.network(spark, data_dir),
        new_staging_path(spark, "end_to_end"),
        run_id=spark.sparkContext.applicationId,
    )
