"""Validation, label indexing, train/test splits and per-class ordering for labelled vectors."""

from bisect import bisect
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    arrow_udf,
    asc,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    inline,
    row_number,
    sort_array,
    struct,
    when,
)

from sightmill.common.joins import LookupTable
from sightmill.common.ordering import add_row_number, top_n_per_group
from sightmill.common.sizing import collect_bounded
from sightmill.functions.columns import DEFAULT_SEED, hash_randint, hash_uniform
from sightmill.functions.vectors import FEATURE_DIM, all_finite, is_valid_vector
from sightmill.models.classifier import MAX_CLASSES

TRAIN_FRACTION = 0.7
MAX_SPANS = 200_000


def validate_samples(samples: DataFrame, feature_dim: int = FEATURE_DIM) -> DataFrame:
    """Add ``width`` (the vector dimension) and ``status`` (the first failed check, or ``ok``)."""
    status = (
        when(col("features").isNull(), "no_features")
        .when(array_size("features") != feature_dim, "wrong_width")
        .when(~all_finite("features"), "not_finite")
        .when(col("label").isNull(), "no_label")
        .otherwise("ok")
    )
    return samples.withColumns({"width": array_size("features"), "status": status})


def filter_usable_samples(
    samples: DataFrame, feature_dim: int = FEATURE_DIM
) -> DataFrame:
    """Return the samples that can be scored: those with ``feature_dim`` finite features."""
    return samples.filter(is_valid_vector("features", feature_dim))


def filter_valid_samples(
    samples: DataFrame, feature_dim: int = FEATURE_DIM
) -> DataFrame:
    """Return the usable samples that have a label, as required for training and evaluation."""
    return filter_usable_samples(samples.filter(col("label").isNotNull()), feature_dim)


def split_samples(
    samples: DataFrame,
    key: Sequence[str] = ("sample_id",),
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add an ``is_train`` column that is true with probability ``train_fraction``.

    The split is based on a hash of the key. Unlike with ``randomSplit``, assignments are stable
    when the table is reordered, grows or is recomputed after an executor failure.
    """
    return samples.withColumn("is_train", hash_uniform(seed, *key) < train_fraction)


def assign_folds(
    samples: DataFrame,
    n_folds: int,
    key: Sequence[str] = ("sample_id",),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``fold`` column, from 0 to ``n_folds - 1``, based on a hash of the key."""
    return samples.withColumn("fold", hash_randint(n_folds, seed, *key).cast("int"))


def count_split(
    samples: DataFrame, group_cols: Sequence[str] = ("label",)
) -> DataFrame:
    """Return ``n_samples``, ``n_train`` and ``n_test`` for each group of split samples."""
    return samples.groupBy(*group_cols).agg(
        count("*").alias("n_samples"),
        count_if("is_train").alias("n_train"),
        count_if(~col("is_train")).alias("n_test"),
    )


def count_labels(samples: DataFrame) -> DataFrame:
    """Return ``n_samples`` for each label."""
    return samples.groupBy("label").agg(count("*").alias("n_samples"))


def index_labels(samples: DataFrame) -> DataFrame:
    """Build the label lookup table, indexed by descending frequency and then by code point."""
    indexed = add_row_number(
        count_labels(samples), [], _label_sort_order(), "label_index"
    )
    return indexed.select("label", col("label_index").cast("int"), "n_samples")


def collect_classes(label_counts: DataFrame) -> list[Row]:
    """Collect per-label counts in :func:`index_labels` order, to be stored with a model."""
    return collect_bounded(
        label_counts.orderBy(*_label_sort_order()), MAX_CLASSES, "classes"
    )


def prepare_training_table(samples: DataFrame, label_lookup: DataFrame) -> DataFrame:
    """Add ``label_index`` from ``label_lookup`` and convert ``features`` to MLlib vectors."""
    indexed = LookupTable(label_lookup.select("label", "label_index"), "label").attach(
        samples
    )
    return indexed.withColumn("features", array_to_vector("features"))


def decode_labels(predictions: DataFrame, label_lookup: DataFrame) -> DataFrame:
    """Add ``predicted_label`` by looking up the ``prediction`` index in ``label_lookup``."""
    labels = label_lookup.select("label_index", col("label").alias("predicted_label"))
    return LookupTable(labels, "label_index").attach(
        predictions, "left", on="prediction"
    )


def select_nth_per_class(samples: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Return the samples at the zero-based ``positions`` in each class, by ``sample_id`` order."""
    ranked = top_n_per_group(samples, ["label"], ["sample_id"], max(positions) + 1)
    numbered = ranked.withColumn("position", (col("rank") - 1).cast("bigint")).drop(
        "rank"
    )
    return numbered.filter(col("position").isin(*positions))


def group_by_class(samples: DataFrame, chunk_size: int = 256) -> DataFrame:
    """Group each class, in id order, into rows of ``chunk_size`` ``sample_ids`` and ``vectors``.

    Row numbers are computed on the ids alone to find the boundaries of spans (ranges of whole
    chunks). The vectors are then shuffled only once, by span, and chunked within each span.
    """
    numbered = add_row_number(
        samples.select("label", "sample_id"), ["label"], ["sample_id"]
    )
    span_size = chunk_size * (numbered.count() // (chunk_size * MAX_SPANS) + 1)
    position = col("position")
    boundaries = numbered.filter((position > 0) & (position % span_size == 0))
    boundaries_by_label = defaultdict(list)
    for label, sample_id, _ in sorted(collect_bounded(boundaries, MAX_SPANS, "spans")):
        boundaries_by_label[label].append(sample_id)

    @arrow_udf("bigint")
    def get_span_no(labels: pa.Array, ids: pa.Array) -> pa.Array:
        row_boundaries = (
            boundaries_by_label.get(label, ()) for label in labels.to_pylist()
        )
        return pa.array(list(map(bisect, row_boundaries, ids.to_pylist())), pa.int64())

    offset = (
        row_number().over(Window.partitionBy("label", "span_no").orderBy("sample_id"))
        - 1
    )
    sorted_samples = sort_array(collect_list(struct("sample_id", "features")))
    return (
        samples.select("sample_id", "label", "features")
        .withColumn("span_no", get_span_no("label", "sample_id"))
        .withColumn(
            "chunk_no", floor((col("span_no") * span_size + offset) / chunk_size)
        )
        .groupBy("label", "span_no", "chunk_no")
        .agg(sorted_samples.alias("members"))
        .select(
            "label",
            "chunk_no",
            col("members.sample_id").alias("sample_ids"),
            col("members.features").alias("vectors"),
        )
    )


def flatten_chunks(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per vector; the inverse of :func:`group_by_class`."""
    exploded = inline(arrays_zip("sample_ids", "vectors")).alias(
        "sample_id", "features"
    )
    return chunks.select("label", exploded).select("sample_id", "label", "features")


def _label_sort_order() -> list[Column]:
    return [desc("n_samples"), asc("label")]
