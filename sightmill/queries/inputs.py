"""Readers for the shared query inputs in a data directory, and their SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession

from sightmill.common.sizing import repartition_small_scan
from sightmill.models.classifier import Classifier
from sightmill.models.networks import PatchNetwork
from sightmill.models.supplied import (
    Forest,
    LinearModel,
    load_label_dictionaries,
    load_linear_models,
)
from sightmill.operators.samples import filter_usable_samples, filter_valid_samples
from sightmill.sources.folders import load_class_folders
from sightmill.sources.tables import read_table


def read_media(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of files or frames, repartitioning small scans to process pixels in parallel."""
    return repartition_small_scan(read_table(spark, data_dir, table_name))


def read_usable_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples that have a well-formed feature vector, labelled or not."""
    return filter_usable_samples(_read_samples(spark, data_dir))


def read_valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples that have a well-formed feature vector and a label."""
    return filter_valid_samples(_read_samples(spark, data_dir))


def class_folders(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Read the mapping from class folder to label."""
    return load_class_folders(read_table(spark, data_dir, "class_folders"))


def network(spark: SparkSession, data_dir: str) -> PatchNetwork:
    """Load the supplied embedding network."""
    return PatchNetwork.from_table(read_table(spark, data_dir, "net_filters"))


def read_forest(spark: SparkSession, data_dir: str) -> Forest:
    """Load the pretrained forest."""
    labels = _read_label_dictionaries(spark, data_dir)["forest"]
    return Forest.from_table(read_table(spark, data_dir, "forest_nodes"), labels)


def read_linear_models(spark: SparkSession, data_dir: str) -> dict[str, LinearModel]:
    """Load the pretrained linear models, keyed by name."""
    weights = read_table(spark, data_dir, "linear_weights")
    return load_linear_models(weights, _read_label_dictionaries(spark, data_dir))


def models(spark: SparkSession, data_dir: str) -> dict[str, Classifier]:
    """Load all pretrained classifiers, keyed by name, with the forest first."""
    return {
        "forest": read_forest(spark, data_dir),
        **read_linear_models(spark, data_dir),
    }


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_samples").select(
        "sample_id", "label", "features"
    )


def _read_label_dictionaries(
    spark: SparkSession, data_dir: str
) -> dict[str, list[str]]:
    return load_label_dictionaries(read_table(spark, data_dir, "model_labels"))


SAMPLES_SQL = """
usable AS (
    SELECT *, features::DOUBLE[] AS vector
    FROM feature_samples
    WHERE len(features) = 512 AND len(list_filter(features, lambda x: isfinite(x))) = 512
),
valid AS (SELECT * FROM usable WHERE label IS NOT NULL)"""
