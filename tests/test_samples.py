"""Tests for train/test splits, label indexing, class matrices and the feature store."""

import math
from collections import Counter

import pytest
from pyspark.ml.linalg import DenseVector
from pyspark.sql.functions import col

from sightmill.operators import samples as operators
from sightmill.plans.extraction import quarantine_samples
from sightmill.queries import inputs, samples
from sightmill.sources.feature_store import read_feature_store, write_feature_store
from sightmill.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.handmade import RARE_LABELS


def test_split_covers_all_valid_samples_and_matches_reported_counts(spark, data_dir):
    split_df = samples.train_test_split(spark, data_dir)
    assert_rows(split_df.drop("is_train"), brute_force.valid_samples(data_dir))
    split_sizes = Counter((row.label, row.is_train) for row in split_df.collect())
    counts = samples.count_split_rows(spark, data_dir).collect()
    assert {row.label for row in counts} == {label for label, _ in split_sizes}
    for label, n, n_train, n_test in counts:
        assert (n_train, n_test, n) == (
            split_sizes[label, True],
            split_sizes[label, False],
            n_train + n_test,
        )
        assert abs(n_train - 0.7 * n) <= 2.5 * math.sqrt(n)


def test_split_depends_only_on_key_and_seed(spark):
    ids = spark.range(5000).toDF("sample_id")

    def get_train_ids(df, **options) -> set:
        return set(operators.split_samples(df, **options).filter("is_train").collect())

    assert (
        get_train_ids(ids)
        == get_train_ids(ids.repartition(7))
        != get_train_ids(ids, seed=1)
    )


@pytest.mark.parametrize("step", [1, 10, 2**32])
def test_split_and_folds_are_balanced_for_strided_ids(spark, step):
    n = 40_000
    ids = spark.range(0, n * step, step).toDF("sample_id")
    folds_df = operators.assign_folds(operators.split_samples(ids), 5)
    for row in operators.count_split(folds_df, ["fold"]).collect():
        assert abs(row.n_samples - n / 5) <= 2.5 * math.sqrt(n)
        assert abs(row.n_train - 0.7 * row.n_samples) <= 2.5 * math.sqrt(row.n_samples)


def test_model_class_order_matches_label_index(spark, handmade_dir):
    valid_df = inputs.read_valid_samples(spark, handmade_dir)
    label_index_df = operators.index_labels(valid_df).orderBy("label_index")
    classes = operators.collect_classes(operators.count_labels(valid_df))
    assert classes == label_index_df.drop("label_index").collect()


def test_training_table_has_dense_vectors_and_labels_round_trip(spark, handmade_dir):
    valid_df = inputs.read_valid_samples(spark, handmade_dir)
    label_index_df = operators.index_labels(valid_df)
    training_df = operators.prepare_training_table(valid_df, label_index_df)
    predictions = training_df.withColumnRenamed("label_index", "prediction")
    rows = operators.decode_labels(predictions, label_index_df).collect()
    assert len(rows) == valid_df.count()
    assert all(row.predicted_label == row.label for row in rows)
    assert all(isinstance(row.features, DenseVector) for row in rows)


def test_flattening_class_matrices_restores_samples(spark, handmade_dir):
    chunks = operators.group_by_class(
        inputs.read_valid_samples(spark, handmade_dir), chunk_size=7
    )
    assert_rows(
        operators.flatten_chunks(chunks), brute_force.valid_samples(handmade_dir), 0
    )


def test_quarantine_contains_exactly_the_invalid_rows(spark, handmade_dir, tmp_path):
    status_df = quarantine_samples(
        read_table(spark, handmade_dir, "feature_samples"), str(tmp_path)
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows(
        quarantine_df.drop("features"), collect_rows(status_df.filter("status != 'ok'"))
    )
    assert quarantine_df.select("status").distinct().count() == 4


def test_reading_one_class_prunes_other_partitions(spark, handmade_dir, tmp_path):
    valid_df = inputs.read_valid_samples(spark, handmade_dir)
    write_feature_store(valid_df, str(tmp_path))
    partitions = [path.name.lower() for path in tmp_path.glob("class_key=*")]
    assert len(set(partitions)) == len(RARE_LABELS) + 4 and all(
        map(str.isascii, partitions)
    )

    # Corrupt the face partition so that any read that scans it fails.
    for path in tmp_path.glob("class_key=face_*/*.parquet"):
        path.write_bytes(b"not parquet")
    for label in ["door", *RARE_LABELS]:
        class_df = read_feature_store(
            spark, str(tmp_path), label, valid_df.schema.toDDL()
        )
        assert_rows(class_df, collect_rows(valid_df.filter(col("label") == label)), 0)


def test_write_feature_store_overwrites_all_partitions(
    spark, handmade_dir, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    valid_df = inputs.read_valid_samples(spark, handmade_dir)
    write_feature_store(valid_df, str(tmp_path))
    write_feature_store(valid_df.filter("label = '01'"), str(tmp_path))
    assert [
        row.label for row in read_feature_store(spark, str(tmp_path)).collect()
    ] == ["01"]
