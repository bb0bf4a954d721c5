"""Cosine similarity for selected sample pairs, and within and between classes.

The functions expect usable samples (``sample_id``, ``features``); class-level functions require
valid (labelled) samples. None of them performs a full cross join of the samples.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    count,
    explode,
    first,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from sightmill.common.joins import LookupTable, build_class_pairs
from sightmill.common.ordering import add_row_number
from sightmill.common.sizing import repartition_small_scan
from sightmill.functions.arrow import matrix_to_list_array, list_array_to_matrix
from sightmill.functions.columns import DEFAULT_SEED, hash_randint
from sightmill.functions.vectors import cosine, lengths, rowwise_dot
from sightmill.operators.samples import select_nth_per_class
from sightmill.session import prepare_workers
from sightmill.storage import materialize

# Pairs of (label, position) used to spot-check an archive.
SPOT_CHECK_PAIRS = (
    (("door", 0), ("door", 1)),
    (("face", 0), ("face", 0)),
    (("stairs", 0), ("stairs", 0)),
    (("door", 0), ("face", 0)),
    (("door", 0), ("stairs", 0)),
    (("face", 0), ("stairs", 0)),
)
DRAWS_PER_TASK = 250_000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

ClassPosition = tuple[str, int]


def compute_pair_cosines(pairs: DataFrame, samples: DataFrame) -> DataFrame:
    """Add ``cosine`` to each (``sample_a``, ``sample_b``) pair; null if either sample is missing.

    The scan is filtered to the vectors referenced by ``pairs``.
    """
    pairs = materialize(pairs)
    ids = pairs.select(
        explode(array("sample_a", "sample_b")).alias("sample_id")
    ).distinct()
    filtered = LookupTable(ids, "sample_id").attach_unique(
        samples.select("sample_id", "features")
    )
    vector_lookup = LookupTable(filtered, "sample_id")
    joined = repartition_small_scan(pairs)
    for suffix in ("_a", "_b"):
        joined = vector_lookup.attach(
            joined, "left", on=f"sample{suffix}", suffix=suffix
        )
    return joined.select(
        *pairs.columns, cosine("features_a", "features_b").alias("cosine")
    )


def get_first_sample_per_class(samples: DataFrame) -> DataFrame:
    """Return the sample with the lowest id in each class."""
    return select_nth_per_class(
        samples.select("label", "sample_id", "features"), [0]
    ).drop("position")


def compute_within_class_similarity(samples: DataFrame) -> DataFrame:
    """Compute the cosine similarity between each sample and the first sample of its class."""
    paired = LookupTable(get_first_sample_per_class(samples), "label").attach(
        samples, suffix="_first"
    )
    return paired.select(
        "sample_id",
        "label",
        col("sample_id_first").alias("first_id"),
        cosine("features", "features_first").alias("cosine"),
    )


def compute_between_class_similarity(samples: DataFrame) -> DataFrame:
    """Compute the cosine similarity between the first samples of each pair of distinct classes."""
    pairs = build_class_pairs(get_first_sample_per_class(samples)).filter(
        ~_is_same_class()
    )
    return pairs.select(
        "label_a",
        "label_b",
        col("sample_id_a").alias("sample_a"),
        col("sample_id_b").alias("sample_b"),
        cosine("features_a", "features_b").alias("cosine"),
    )


def compute_mean_similarity(samples: DataFrame) -> DataFrame:
    """Compute the exact mean pairwise cosine similarity for each pair of classes.

    The sum of pairwise cosines between two sets equals the dot product of their unit vector sums,
    so this needs only one scan and one vector per class.
    """
    pairs = build_class_pairs(_sum_unit_vectors(samples))
    products = zip_with("direction_a", "direction_b", lambda a, b: a * b)
    total = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    self_similarity = when(_is_same_class(), col("own_cosines_a")).otherwise(0.0)
    mean = try_divide(
        total - self_similarity, col("n_a").cast("double") * _n_pair_candidates()
    )
    return pairs.select("label_a", "label_b", _n_pairs(), mean.alias("mean_cosine"))


def estimate_similarity_quantiles(
    samples: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.02,
    failure_probability: float = 1e-4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate quantiles of pairwise cosine similarity for each pair of classes.

    Pairs are sampled uniformly from both classes. The sample size comes from the
    Dvoretzky-Kiefer-Wolfowitz inequality, which keeps every quantile within ``rank_error`` with
    probability at least ``1 - failure_probability``. Classes with fewer pairs than the sample size
    are evaluated exhaustively.
    """
    n_draws = math.ceil(math.log(2 / failure_probability) / (2 * rank_error**2))
    numbered = materialize(
        add_row_number(samples.select("label", "sample_id"), ["label"], ["sample_id"])
    )
    pairs = draw_random_pairs(
        numbered.groupBy("label").agg(count("*").alias("n")), n_draws, seed
    )
    for suffix in ("_a", "_b"):
        label_col, id_col, position_col = (
            name + suffix for name in ("label", "sample", "place")
        )
        id_lookup = numbered.toDF(label_col, id_col, position_col).hint("merge")
        pairs = pairs.join(id_lookup, [label_col, position_col]).drop(position_col)

    estimates = percentile_approx("cosine", list(quantiles.values()), accuracy=n_draws)
    return (
        compute_pair_cosines(pairs, samples)
        .groupBy("label_a", "label_b", "n_pairs")
        .agg(*(estimates[index].alias(name) for index, name in enumerate(quantiles)))
    )


def draw_random_pairs(
    class_sizes: DataFrame, n_draws: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``n_draws`` position pairs per pair of classes, given the class sizes ``n``."""
    class_pairs = materialize(
        build_class_pairs(class_sizes).filter(_n_pair_candidates() > 0)
    )
    n_ordered_pairs = col("n_a").cast("double") * _n_pair_candidates()
    sample_size = least(n_ordered_pairs, lit(n_draws)).cast("int")
    (total_draws,) = class_pairs.agg(zeroifnull(F.sum(sample_size))).collect()[0]

    is_exhaustive = n_ordered_pairs <= n_draws
    draw_key = ("label_a", "label_b", "draw")
    pos_a = when(is_exhaustive, floor(col("draw") / _n_pair_candidates()))
    pos_a = pos_a.otherwise(hash_randint(col("n_a"), seed, *draw_key))
    offset = when(is_exhaustive, col("draw") % _n_pair_candidates())
    offset = offset.otherwise(hash_randint(_n_pair_candidates(), seed + 1, *draw_key))
    # Offset from the first position so that a sample is never paired with itself within a class.
    pos_b = (pos_a + 1 + offset) % col("n_b")
    return (
        class_pairs.repartition(total_draws // DRAWS_PER_TASK + 1, "label_a", "label_b")
        .withColumn("draw", explode(sequence(lit(0), sample_size - 1)))
        .select(
            "label_a",
            "label_b",
            _n_pairs(),
            pos_a.alias("place_a"),
            pos_b.alias("place_b"),
        )
    )


def spot_check_archives(
    vectors: DataFrame,
    checks: Sequence[tuple[ClassPosition, ClassPosition]] = SPOT_CHECK_PAIRS,
    key: str = "archive_id",
) -> DataFrame:
    """Compute the cosine similarity of each pair of ``(label, position)`` per archive.

    Pairs with a missing vector are skipped.
    """
    class_positions = sorted(
        {class_position for pair in checks for class_position in pair}
    )
    conditions = {
        (label, position): (col("label") == label) & (col("position") == position)
        for label, position in class_positions
    }
    feature_aggs = [
        first(when(cond, col("features")), ignorenulls=True)
        for cond in conditions.values()
    ]

    def build_fields(class_position: ClassPosition, suffix: str) -> list[Column]:
        return [
            lit(class_position[0]).alias(f"label{suffix}"),
            lit(class_position[1]).cast("bigint").alias(f"position{suffix}"),
            col("picked")[class_positions.index(class_position)].alias(
                f"features{suffix}"
            ),
        ]

    pairs = array(
        *(struct(*build_fields(a, "_a"), *build_fields(b, "_b")) for a, b in checks)
    )
    return (
        vectors.filter(array_contains(array(*conditions.values()), True))
        .groupBy(key)
        .agg(array(*feature_aggs).alias("picked"))
        .select(key, inline(pairs))
        .dropna(subset=["features_a", "features_b"])
        .withColumn("cosine", cosine("features_a", "features_b"))
        .drop("features_a", "features_b")
    )


def _sum_unit_vectors(samples: DataFrame) -> DataFrame:
    """Return each class's size ``n`` and the sums of its unit vectors and their squared norms."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].dictionary_encode()
            codes, matrix = labels.indices.to_numpy(), list_array_to_matrix(
                batch["features"]
            )
            inverse_norms = 1 / lengths(matrix)
            class_masks = (codes == code for code in range(len(labels.dictionary)))
            sums = [
                np.einsum("i,ij->j", inverse_norms[mask], matrix[mask])
                for mask in class_masks
            ]
            columns = {
                "label": labels.dictionary,
                "n": np.bincount(codes),
                "direction": matrix_to_list_array(np.stack(sums)),
                "own_cosines": np.bincount(
                    codes, rowwise_dot(matrix, matrix) * inverse_norms**2
                ),
            }
            yield pa.record_batch(columns)

    prepare_workers(samples.sparkSession)
    partial_sums = samples.select("label", "features").mapInArrow(
        sum_batches,
        "label string, n bigint, direction array<double>, own_cosines double",
    )
    return partial_sums.groupBy("label").agg(
        F.sum("n").alias("n"),
        vector_to_array(Summarizer.sum(array_to_vector("direction"))).alias(
            "direction"
        ),
        F.sum("own_cosines").alias("own_cosines"),
    )


def _is_same_class() -> Column:
    return col("label_a") == col("label_b")


def _n_pair_candidates() -> Column:
    """Return the number of samples in class b that a sample in class a can be paired with."""
    return col("n_b") - _is_same_class().cast("int")


def _n_pairs() -> Column:
    """Return the number of unordered pairs, or null if it overflows a bigint."""
    n_ordered = col("n_a").cast("decimal(19,0)") * _n_pair_candidates()
    return (
        when(_is_same_class(), n_ordered / 2)
        .otherwise(n_ordered)
        .try_cast("bigint")
        .alias("n_pairs")
    )
