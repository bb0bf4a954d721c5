"""Queries that read, validate and write NPZ feature archives."""

from pyspark.sql import DataFrame, SparkSession

from sightmill.common.rejects import filter_valid_rows
from sightmill.operators.similarity import spot_check_archives
from sightmill.queries import inputs
from sightmill.sources.archive_export import export_archives, read_export
from sightmill.sources.archives import (
    read_archive_vectors,
    read_archives,
    summarize_archives,
)
from sightmill.sources.tables import read_table
from sightmill.storage import new_staging_path


def scan_feature_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contents and reject counts of each archive."""
    return summarize_archives(read_archives(_read_archive_table(spark, data_dir)))


def flatten_class_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all archives into one row per valid vector."""
    vectors = filter_valid_rows(
        read_archive_vectors(_read_archive_table(spark, data_dir))
    )
    return vectors.select("archive_id", "label", "position", "features")


def archive_similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-check within- and between-class cosine similarity on each archive's first vectors."""
    return spot_check_archives(flatten_class_vectors(spark, data_dir))


def write_feature_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid samples as archives and read the export back."""
    output_path = new_staging_path(spark, "archive_export")
    export_archives(inputs.read_valid_samples(spark, data_dir), output_path)
    return read_export(spark, output_path)


def _read_archive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_archives").select(
        "archive_id", "content"
    )
