"""Batched logistic regression training across all cross-validation folds and classes.

If fitted separately, each model would standardise and cache its own copy of the data and scan it
about a dozen times. Here the data is cached once, as matrix blocks, and each Spark job aggregates
the loss and gradient of every model. Only weights and aggregates are transferred between passes.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.sql import DataFrame, Row

from sightmill.functions.arrow import coalesce_batches, list_array_to_matrix
from sightmill.functions.descent import OptimizerGenerator, minimize_lbfgs
from sightmill.models.supplied import LinearModel
from sightmill.session import prepare_workers

ROWS_PER_BLOCK = 512
TASKS_PER_CORE = 2
# Maximum number of weight vectors evaluated per pass, unless a single model has more.
SCORES_PER_PASS = 256

_SUPPORTED_PARAMS = {
    "maxIter",
    "tol",
    "regParam",
    "elasticNetParam",
    "fitIntercept",
    "family",
}


class _Block(NamedTuple):
    features: np.ndarray
    classes: np.ndarray
    folds: np.ndarray


class _FitTask(NamedTuple):
    """A fit with ``fold`` held out: one-vs-rest for class ``target``, or multinomial if None."""

    fold: int
    target: int | None


class _FeatureStats(NamedTuple):
    """Row counts per class, and each feature's mean and sum of squared deviations."""

    counts: np.ndarray
    mean: np.ndarray
    squares: np.ndarray


def supports_batched_fit(estimator: Estimator) -> bool:
    """Check for a multinomial or one-vs-rest logistic regression with only supported params."""
    families = ["multinomial"]
    if type(estimator) is OneVsRest and not estimator.isSet("weightCol"):
        estimator, families = estimator.getClassifier(), ["auto", "binomial"]
    return (
        type(estimator) is LogisticRegression
        and estimator.getFitIntercept()
        and estimator.getFamily() in families
        and all(
            param.name in _SUPPORTED_PARAMS
            for param in estimator.params
            if estimator.isSet(param)
        )
    )


def fit_fold_models(
    df: DataFrame, fit_specs: Sequence[tuple[Estimator, int]], labels: Sequence[str]
) -> list[LinearModel]:
    """Fit a model per (estimator, held-out fold), equivalent to MLlib's fit on the other folds.

    ``df`` must have ``label``, ``features`` and ``fold`` columns, and every estimator must satisfy
    :func:`supports_batched_fit`.
    """
    if not fit_specs:
        return []
    blocks = _build_blocks(df, labels).persist(StorageLevel.MEMORY_AND_DISK)
    n_classes = len(labels)
    try:
        block_stats = blocks.flatMap(
            lambda block: _compute_fold_stats(block, n_classes)
        )
        fold_stats = block_stats.reduceByKey(
            _merge_stats, len({fold for _, fold in fit_specs})
        ).collect()
        optimizers, model_slices = [], []
        for estimator, fold in fit_specs:
            train_stats = _merge_stats(
                *(stats for other_fold, stats in fold_stats if other_fold != fold)
            )
            is_one_vs_rest = isinstance(estimator, OneVsRest)
            classifier = estimator.getClassifier() if is_one_vs_rest else estimator
            targets = range(n_classes) if is_one_vs_rest else [None]
            model_slices.append(slice(len(optimizers), len(optimizers) + len(targets)))
            optimizers += [
                (
                    _FitTask(fold, target),
                    _create_optimizer(classifier, train_stats, target),
                )
                for target in targets
            ]
        # Limit the task count: on every pass, each task makes a Python call and returns all gradients.
        n_partitions = TASKS_PER_CORE * blocks.context.defaultParallelism
        solutions = _run_optimizers(blocks.coalesce(n_partitions), optimizers)
    finally:
        blocks.unpersist()
    coef_matrices = (np.vstack(solutions[model_slice]) for model_slice in model_slices)
    return [
        LinearModel(coefs[:, :-1].copy(), coefs[:, -1], labels)
        for coefs in coef_matrices
    ]


def _build_blocks(df: DataFrame, labels: Sequence[str]) -> RDD:
    prepare_workers(df.sparkSession)
    dtype = np.float32 if dict(df.dtypes)["features"] == "array<float>" else np.float64

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label_array = pa.array(labels)
        for table in coalesce_batches(filter(len, batches), ROWS_PER_BLOCK):
            features = list_array_to_matrix(table["features"]).astype(dtype, copy=False)
            arrays = features, pc.index_in(table["label"], label_array), table["fold"]
            buffers = ([np.asarray(array).tobytes()] for array in arrays)
            yield pa.record_batch(dict(zip(_Block._fields, buffers)))

    def deserialize_block(row: Row) -> _Block:
        classes = np.frombuffer(row.classes, np.int32)
        folds = np.frombuffer(row.folds, np.int32)
        features = np.frombuffer(row.features, dtype).reshape(len(folds), -1)
        return _Block(features, classes, folds)

    schema = "features binary, classes binary, folds binary"
    serialized_df = df.select("label", "features", "fold").mapInArrow(
        serialize_blocks, schema
    )
    return serialized_df.rdd.map(deserialize_block)


def _compute_fold_stats(
    block: _Block, n_classes: int
) -> Iterator[tuple[int, _FeatureStats]]:
    for fold in np.unique(block.folds):
        features = block.features[block.folds == fold].astype(np.float64)
        counts = np.bincount(block.classes[block.folds == fold], minlength=n_classes)
        # Shift by the first row before averaging so constant features have exactly zero variance.
        mean = features[0] + (features - features[0]).mean(axis=0)
        yield int(fold), _FeatureStats(
            counts, mean, np.square(features - mean).sum(axis=0)
        )


def _merge_stats(*partial_stats: _FeatureStats) -> _FeatureStats:
    if not partial_stats:
        raise ValueError("there are no samples to train on")
    counts, means, sum_squares = (np.array(column) for column in zip(*partial_stats))
    sizes = counts.sum(axis=1)
    mean = means[0] + sizes @ (means - means[0]) / sizes.sum()
    return _FeatureStats(
        counts.sum(axis=0),
        mean,
        sum_squares.sum(axis=0) + sizes @ np.square(means - mean),
    )


def _create_optimizer(
    estimator: LogisticRegression, stats: _FeatureStats, target: int | None
) -> OptimizerGenerator:
    """Create an L-BFGS optimiser that standardises features internally.

    The coefficients it yields and returns, and the gradients it receives, are in the original
    feature space. Coefficient matrices have one row per score: the weights, then the intercept.
    """
    n_rows = stats.counts.sum()
    counts = stats.counts if target is None else stats.counts[[target]]
    initial_coefs = np.zeros((len(counts), len(stats.mean) + 1))
    if np.isin(counts, (0, n_rows)).all():
        initial_coefs[:, -1] = np.where(counts, np.inf, -np.inf)
        return initial_coefs
    if target is None:
        log_priors = np.log1p(np.trim_zeros(counts, "b"))
        initial_coefs[: len(log_priors), -1] = log_priors - log_priors.mean()
    else:
        initial_coefs[:, -1] = np.log(counts / (n_rows - counts))
    std = np.sqrt(stats.squares / (n_rows - 1))
    scale = np.divide(1, std, out=np.zeros_like(std), where=std > 0)
    penalty = np.tile([*[estimator.getRegParam()] * len(scale), 0.0], len(counts))
    l1 = penalty * estimator.getElasticNetParam()
    l2 = penalty * (1 - estimator.getElasticNetParam())

    def to_original_space(point: np.ndarray) -> np.ndarray:
        coefs = point.reshape(initial_coefs.shape)
        weights = coefs[:, :-1] * scale
        return np.column_stack([weights, coefs[:, -1] - weights @ stats.mean])

    optimizer = minimize_lbfgs(
        initial_coefs.ravel(), l1, estimator.getMaxIter(), estimator.getTol()
    )
    loss_and_grad = None
    while True:
        try:
            point = optimizer.send(loss_and_grad)
        except StopIteration as stop:
            return to_original_space(stop.value)
        loss, grad_sums = yield to_original_space(point)
        gradient = np.column_stack(
            [
                (grad_sums[:, :-1] - grad_sums[:, -1:] * stats.mean) * scale,
                grad_sums[:, -1],
            ]
        )
        loss_and_grad = (
            loss / n_rows + l2 @ point**2 / 2,
            gradient.ravel() / n_rows + l2 * point,
        )


def _run_optimizers(
    blocks: RDD, optimizers: Sequence[tuple[_FitTask, OptimizerGenerator]]
) -> list[np.ndarray]:
    """Return each optimiser's solution, batching their evaluations into shared data passes."""
    pending = {}
    solutions = [None] * len(optimizers)
    results = dict.fromkeys(range(len(optimizers)))
    while results:
        for i, loss_and_grad in results.items():
            try:
                pending[i] = optimizers[i][1].send(loss_and_grad)
            except StopIteration as stop:
                solutions[i] = stop.value
        n_scores = np.cumsum([len(coefs) for coefs in pending.values()])
        batch_ids = list(pending)[
            : max(1, np.count_nonzero(n_scores <= SCORES_PER_PASS))
        ]
        requests = [(optimizers[i][0], pending.pop(i)) for i in batch_ids]
        results = (
            dict(zip(batch_ids, _compute_losses_and_gradients(blocks, requests)))
            if batch_ids
            else {}
        )
    return solutions


def _compute_losses_and_gradients(
    blocks: RDD, requests: Sequence[tuple[_FitTask, np.ndarray]]
) -> Iterable[tuple[float, np.ndarray]]:
    """Sum the log loss and gradient over the training rows of each (fit task, coefficients) pair."""
    fit_tasks, coef_matrices = zip(*requests)
    split_indices = np.cumsum([len(coefs) for coefs in coef_matrices])[:-1]
    broadcast_coefs = blocks.context.broadcast(np.vstack(coef_matrices))

    def merge_partials(left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], left[1] + right[1]

    def evaluate_block(block: _Block) -> tuple[np.ndarray, np.ndarray]:
        features = block.features.astype(np.float64)
        losses = []
        residuals = []
        margins = (
            broadcast_coefs.value[:, :-1] @ features.T + broadcast_coefs.value[:, -1:]
        )
        for task, task_margins in zip(fit_tasks, np.split(margins, split_indices)):
            loss, residual = _log_loss(task_margins, block.classes, task.target)
            is_train = block.folds != task.fold
            losses.append(loss[is_train].sum())
            residuals.append(np.where(is_train, residual, 0))
        residuals = np.vstack(residuals)
        return np.array(losses), np.column_stack(
            [residuals @ features, residuals.sum(axis=1)]
        )

    losses, gradients = blocks.map(evaluate_block).treeReduce(merge_partials)
    broadcast_coefs.destroy()
    return zip(losses, np.split(gradients, split_indices))


def _log_loss(
    margins: np.ndarray, classes: np.ndarray, target: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sample's log loss and its gradient with respect to ``margins``.

    ``margins`` has one column per sample.
    """
    if target is not None:
        log_normalizer = np.logaddexp(0, margins[0])
        one_hot = (classes == target)[None]
    else:
        max_margin = margins.max(axis=0)
        log_normalizer = max_margin + np.log(np.exp(margins - max_margin).sum(axis=0))
        one_hot = classes == np.arange(len(margins))[:, None]
    return (
        log_normalizer - (margins * one_hot).sum(axis=0),
        np.exp(margins - log_normalizer) - one_hot,
    )
