"""Grid-search hyperparameters on one train/test split and flag the most accurate candidate."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from sightmill.common.sizing import create_small_df
from sightmill.models.trained import logistic_regression, random_forest
from sightmill.operators.training import fit_classifiers, compute_holdout_accuracy

_SCORE_SCHEMA = "n_samples bigint, n_test bigint, n_correct bigint, accuracy double"


class Score(NamedTuple):
    """Holdout metrics for a model. ``n_samples`` counts both training and test rows."""

    n_samples: int
    n_test: int
    n_correct: int
    accuracy: float | None


class Trial(NamedTuple):
    """A fitted candidate model and its score."""

    model: Model
    score: Score
    is_best: bool


def evaluate_estimators(
    samples: DataFrame, estimators: Sequence[Estimator]
) -> list[Trial]:
    """Fit each estimator and evaluate them all in one scan. Ties go to the first estimator."""
    classifiers = fit_classifiers(
        samples, {str(index): est for index, est in enumerate(estimators)}
    )
    n_samples = samples.count()
    scores = {
        row.model: Score(n_samples, row.n_test, row.n_correct, row.accuracy)
        for row in compute_holdout_accuracy(samples, classifiers).collect()
    }
    best_name = max(classifiers, key=lambda name: scores[name].n_correct)
    return [
        Trial(classifiers[name].model, scores[name], name == best_name)
        for name in classifiers
    ]


def tune_forest(
    samples: DataFrame,
    tree_counts: Sequence[int] = (10, 30),
    depths: Sequence[int] = (2, 5, 8),
) -> DataFrame:
    """Return holdout accuracy per tree count and depth. Ties go to fewer trees, then lower depth."""
    param_grid = sorted(product(tree_counts, depths))
    forests = [
        random_forest(numTrees=n_trees, maxDepth=depth) for n_trees, depth in param_grid
    ]
    trials = evaluate_estimators(samples, forests)
    rows = [
        (*params, *trial.score, trial.is_best)
        for params, trial in zip(param_grid, trials)
    ]
    schema = f"n_trees int, max_depth int, {_SCORE_SCHEMA}, is_best boolean"
    return create_small_df(samples.sparkSession, rows, schema)


def tune_logistic(
    samples: DataFrame, penalties: Sequence[float] = (0.3, 0.1, 0.03, 0.01)
) -> DataFrame:
    """Return holdout accuracy and nonzero coefficient count per penalty. Ties go to the strongest."""
    penalties = sorted(penalties, reverse=True)
    trials = evaluate_estimators(
        samples, [logistic_regression(regParam=penalty) for penalty in penalties]
    )
    rows = []
    for index, (penalty, trial) in enumerate(zip(penalties, trials)):
        n_nonzero = np.count_nonzero(trial.model.coefficientMatrix.toArray())
        rows.append((index, penalty, *trial.score, n_nonzero, trial.is_best))
    schema = f"candidate int, penalty double, {_SCORE_SCHEMA}, n_nonzero bigint, is_best boolean"
    return create_small_df(samples.sparkSession, rows, schema)
