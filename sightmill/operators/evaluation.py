"""Evaluation metrics for classifiers.

Unless noted otherwise, each function expects ``label`` and ``predicted_label`` columns and
groups its results by the ``by`` columns. Counts are partially aggregated before the shuffle, so
skewed classes and groups are not a concern.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    equal_null,
    explode,
    grouping,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from sightmill.common.ordering import top_n_per_group, add_exclusive_prefix_sum
from sightmill.common.sizing import create_small_df
from sightmill.functions.columns import nested_literal, sum_where

# Label for the row and column totals in a confusion matrix.
TOTAL_LABEL = "All"


def accuracy(
    predictions: DataFrame,
    by: Sequence[str] = ("model",),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute ``n_samples``, ``n_correct`` and ``accuracy`` per group.

    Every group listed in ``groups`` is included, even if it has no samples.
    """
    outcomes = predictions.select(*by, _is_correct("predicted_label").alias("right"))
    counts = (
        _pad_with_null_rows(outcomes, groups)
        .groupBy(*by)
        .agg(count("right").alias("n_samples"), count_if("right").alias("n_correct"))
    )
    return counts.withColumn("accuracy", try_divide("n_correct", "n_samples"))


def accuracy_by_model(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute :func:`accuracy` per model, including any of ``models`` with no predictions."""
    models_df = create_small_df(predictions.sparkSession, zip(models), "model string")
    return accuracy(predictions, groups=models_df)


def confusion_cells(
    predictions: DataFrame, by: Sequence[Column | str] = ("model",)
) -> DataFrame:
    """Count each observed (``actual``, ``predicted``) pair as ``n``, in batch or streaming mode."""
    label_cols = col("label").alias("actual"), col("predicted_label").alias("predicted")
    return predictions.groupBy(*by, *label_cols).agg(count("*").alias("n"))


def confusion_matrix(
    predictions: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Return the observed cells plus row, column and grand totals, identified by ``level``."""
    axes = ["actual", "predicted"]
    grouping_sets = [[*by, *axes], [*by, "actual"], [*by, "predicted"], [*by]]
    actual_rolled_up, predicted_rolled_up = (grouping(axis) == 1 for axis in axes)
    level = (
        when(actual_rolled_up & predicted_rolled_up, "grand_total")
        .when(predicted_rolled_up, "actual_total")
        .when(actual_rolled_up, "predicted_total")
        .otherwise("cell")
    )
    return (
        confusion_cells(predictions, by)
        .groupingSets(grouping_sets, *by, *axes)
        .agg(level.alias("level"), F.sum("n").alias("n"))
        .select(
            *by,
            "level",
            *(coalesce(axis, lit(TOTAL_LABEL)).alias(axis) for axis in axes),
            "n",
        )
    )


def confusion_grid(predictions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Pivot one model's confusion matrix for display.

    The result has a zero-filled column per class, plus row and column totals.
    """
    class_row = struct(col("actual"), lit(False).alias("is_total"))
    total_row = struct(lit(TOTAL_LABEL).alias("actual"), lit(True).alias("is_total"))
    cells = confusion_cells(predictions, by=())
    exploded_cells = cells.select(inline(array(class_row, total_row)), "predicted", "n")
    total_group = create_small_df(
        cells.sparkSession, [(TOTAL_LABEL, True)], "actual string, is_total boolean"
    )
    return (
        _pad_with_null_rows(exploded_cells, total_group)
        .groupBy("actual", "is_total")
        .agg(
            *(sum_where(col("predicted") == name, "n").alias(name) for name in classes),
            zeroifnull(F.sum("n")).alias("total"),
        )
    )


def confusion_grids_by_model(
    predictions: DataFrame, models: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """Build a zero-filled confusion matrix per model, with a row per class and a totals row.

    ``counts`` is a map keyed by predicted class, because classes such as ``Door`` and ``door``
    would collide as column names.
    """
    class_row = struct(col("actual"), lit(False).alias("is_total"))
    total_row = struct(lit(TOTAL_LABEL).alias("actual"), lit(True).alias("is_total"))
    key_cols = ["model", "actual", "is_total"]
    observed_counts = (
        confusion_cells(predictions, ["model"])
        .select("model", inline(array(class_row, total_row)), "predicted", "n")
        .groupBy(*key_cols, "predicted")
        .agg(F.sum("n").alias("n"))
        .groupBy(*key_cols)
        .agg(map_from_entries(collect_list(struct("predicted", "n"))), F.sum("n"))
        .toDF(*key_cols, "seen", "total")
    )
    row_keys = [*((name, False) for name in classes), (TOTAL_LABEL, True)]
    expected_rows = create_small_df(
        predictions.sparkSession,
        [(model, *row_key) for model in models for row_key in row_keys],
        "model string, actual string, is_total boolean",
    )
    labels = nested_literal(list(classes), "array<string>")
    counts = transform(
        labels, lambda label: coalesce(try_element_at("seen", label), lit(0))
    )
    return expected_rows.join(observed_counts, key_cols, "left").select(
        *key_cols,
        map_from_arrays(labels, counts).alias("counts"),
        zeroifnull("total").alias("total"),
    )


def per_class_metrics(
    predictions: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each actual or predicted label."""
    label = col("label")
    actual = col("actual")
    predicted = col("predicted")
    counts = (
        confusion_cells(predictions, by)
        .withColumn("label", explode(array_distinct(array(actual, predicted))))
        .groupBy(*by, "label")
        .agg(
            sum_where(label == actual, "n").alias("n_actual"),
            sum_where(label == predicted, "n").alias("n_predicted"),
            sum_where(actual == predicted, "n").alias("n_correct"),
        )
    )
    return counts.withColumns(
        {
            "precision": try_divide("n_correct", "n_predicted"),
            "recall": try_divide("n_correct", "n_actual"),
            "f1": 2 * col("n_correct") / (col("n_actual") + col("n_predicted")),
        }
    )


def model_agreement(samples: DataFrame, models: Sequence[str]) -> DataFrame:
    """Count how often each pair of models agrees, and how often both, one or neither is correct.

    Expects ``label`` and ``verdicts`` columns, with ``verdicts`` in the same order as ``models``.
    """
    predicted = {
        name: col("verdicts")[i].predicted_label for i, name in enumerate(models)
    }

    def compare_models(a: str, b: str) -> Column:
        a_correct = _is_correct(predicted[a])
        b_correct = _is_correct(predicted[b])
        return struct(
            lit(a).alias("model_a"),
            lit(b).alias("model_b"),
            count_if(predicted[a] == predicted[b]).alias("n_agree"),
            count_if(a_correct & b_correct).alias("n_both_right"),
            count_if(a_correct & ~b_correct).alias("n_only_a_right"),
            count_if(~a_correct & b_correct).alias("n_only_b_right"),
            count_if(~a_correct & ~b_correct).alias("n_both_wrong"),
        )

    pairs = array(*(compare_models(a, b) for a, b in combinations(sorted(models), 2)))
    return samples.agg(pairs.alias("pairs")).select(inline("pairs"))


def most_confident_errors(
    predictions: DataFrame, n: int = 10, id_col: str = "sample_id"
) -> DataFrame:
    """Rank errors by ``confidence`` and return the top ``n`` per (actual, predicted) pair."""
    misclassified = predictions.filter(~_is_correct("predicted_label"))
    return top_n_per_group(
        misclassified, ["label", "predicted_label"], [desc("confidence"), id_col], n
    )


def roc_auc(scores: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per model and label. Tied scores count as half.

    Expects ``label``, ``model``, ``scored_label`` and ``score`` columns. The Mann-Whitney statistic
    is computed from the number of negatives below each distinct score, which avoids pairwise
    comparison and binning. Every (``model``, ``label``) row in ``groups`` is included, even if it
    has no samples.
    """
    group_cols = ["model", "label"]
    is_positive = col("label") == col("scored_label")
    score_counts = (
        scores.groupBy("model", "scored_label", "score")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
        .withColumnRenamed("scored_label", "label")
    )
    ranked = add_exclusive_prefix_sum(
        score_counts, group_cols, ["score"], col("negatives"), "negatives_below"
    )
    u_statistic = F.sum(
        col("positives") * (col("negatives_below") + col("negatives") / 2)
    )
    n_positive, n_negative = (
        zeroifnull(F.sum(name)) for name in ("positives", "negatives")
    )
    return (
        _pad_with_null_rows(ranked, groups)
        .groupBy(*group_cols)
        .agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            try_divide(u_statistic, n_positive.cast("double") * n_negative).alias(
                "auc"
            ),
        )
    )


def _is_correct(predicted_label: Column | str) -> Column:
    return equal_null("label", predicted_label)


def _pad_with_null_rows(df: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Append a null-padded row per group so empty groups appear without affecting aggregates."""
    return df if groups is None else df.unionByName(groups, allowMissingColumns=True)
