"""Queries that validate, index, split, group and store labelled vectors."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from sightmill.operators import samples
from sightmill.plans.extraction import quarantine_samples
from sightmill.queries import inputs
from sightmill.queries.inputs import SAMPLES_SQL
from sightmill.sources import feature_store
from sightmill.sources.tables import read_table
from sightmill.storage import new_staging_path, replace_table


def load_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's vector length and validation status, quarantining invalid samples."""
    raw_samples = read_table(spark, data_dir, "feature_samples")
    validated = quarantine_samples(
        raw_samples, new_staging_path(spark, "feature_table")
    )
    return validated.select("sample_id", "label", "width", "status")


SAMPLE_STATUS_SQL = """
SELECT sample_id, label, len(features)::INT AS width,
       CASE WHEN features IS NULL THEN 'no_features'
            WHEN len(features) <> 512 THEN 'wrong_width'
            WHEN len(list_filter(features, lambda x: isfinite(x))) < 512 THEN 'not_finite'
            WHEN label IS NULL THEN 'no_label'
            ELSE 'ok' END AS status
FROM feature_samples
"""


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each label to a class index, in descending order of frequency."""
    return samples.index_labels(inputs.read_valid_samples(spark, data_dir))


_DICTIONARY_SQL = f"""{SAMPLES_SQL},
dictionary AS (
    SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INT AS label_index,
           count(*) AS n_samples
    FROM valid GROUP BY label
)"""
LABEL_DICTIONARY_SQL = f"WITH {_DICTIONARY_SQL} SELECT * FROM dictionary"


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the label dictionary and return each sample's label, label index and feature array."""
    valid_samples = inputs.read_valid_samples(spark, data_dir)
    output_path = new_staging_path(spark, "training_table")
    label_dictionary = replace_table(
        samples.index_labels(valid_samples), f"{output_path}/label_dictionary"
    )
    training_table = samples.prepare_training_table(valid_samples, label_dictionary)
    features = vector_to_array("features").alias("features")
    return training_table.select("sample_id", "label", "label_index", features)


TRAINING_TABLE_SQL = f"""
WITH {_DICTIONARY_SQL}
SELECT sample_id, label, label_index, vector AS features FROM valid JOIN dictionary USING (label)
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the valid samples to a 70/30 train/test split."""
    return samples.split_samples(inputs.read_valid_samples(spark, data_dir)).drop(
        "features"
    )


def count_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training and test rows in each class."""
    return samples.count_split(train_test_split(spark, data_dir))


def nth_vector_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two samples of each class by sample ID."""
    first_samples = samples.select_nth_per_class(
        inputs.read_valid_samples(spark, data_dir), positions=[0, 1]
    )
    return first_samples.select("label", "position", "sample_id", "features")


_POSITIONS_SQL = f"""{SAMPLES_SQL},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY sample_id) - 1 AS position FROM valid
)"""
FIRST_TWO_PER_CLASS_SQL = f"""
WITH {_POSITIONS_SQL}
SELECT label, position, sample_id, features FROM placed WHERE position IN (0, 1)
"""


def group_vectors_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each class's vectors into matrices of up to 256 rows, ordered by sample ID."""
    return samples.group_by_class(
        inputs.read_valid_samples(spark, data_dir), chunk_size=256
    )


CLASS_CHUNKS_SQL = f"""
WITH {_POSITIONS_SQL}
SELECT label, position // 256 AS chunk_no, list(sample_id ORDER BY sample_id) AS sample_ids,
       list(features ORDER BY sample_id) AS vectors
FROM placed GROUP BY label, chunk_no
"""


def write_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid samples to a feature store by class and read it back."""
    output_path = new_staging_path(spark, "feature_store")
    return feature_store.write_feature_store(
        inputs.read_valid_samples(spark, data_dir), output_path
    )


VALID_SAMPLES_SQL = f"WITH {SAMPLES_SQL} SELECT sample_id, label, features FROM valid"
