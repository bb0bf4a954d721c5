"""A factorisation machine with logistic loss. At rank 0 it is plain logistic regression."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from sightmill.functions.columns import DEFAULT_SEED
from sightmill.llm.sparse import SparseRows

_BATCH_ROWS = 32
_FACTOR_INIT_SCALE = 0.02
# Initial AdaGrad accumulator value, which limits updates to features seen in only a few rows.
_STEP_DAMPING = 1.0


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a linear weight and a latent vector per feature.

    The dot product of two latent vectors is the weight of that pairwise feature interaction.
    """

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        targets: np.ndarray,
        n_features: int,
        rank: int,
        row_weights: np.ndarray | None = None,
        n_steps: int = 800,
        learning_rate: float = 0.3,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Fit to target probabilities with AdaGrad.

        Trains for ``n_steps`` mini-batches, rounded up to whole epochs. If ``rows`` is empty, the
        model predicts a margin of 0 for every input.
        """
        rng = np.random.default_rng(seed)
        factors = rng.normal(
            0, _FACTOR_INIT_SCALE * bool(len(rows)), (rank, n_features)
        )
        parameters = np.vstack([np.zeros(n_features), factors]).astype(np.float32)
        model = cls(parameters[0], parameters[1:])
        accumulators = np.full_like(parameters, _STEP_DAMPING)
        row_weights = np.ones(len(rows)) if row_weights is None else row_weights
        n_batches = math.ceil(len(rows) / _BATCH_ROWS)
        for _ in range(math.ceil(n_steps / n_batches) if n_batches else 0):
            for indices in np.array_split(rng.permutation(len(rows)), n_batches):
                batch = rows.take(indices)
                feature_ids, grads = model._gradient(
                    batch, targets[indices], row_weights[indices]
                )
                for param, accumulator, grad in zip(parameters, accumulators, grads):
                    accumulator[feature_ids] = sum_squares = (
                        accumulator[feature_ids] + grad**2
                    )
                    param[feature_ids] -= learning_rate * grad / np.sqrt(sum_squares)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self.margins(rows))

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the margins, plus the factor terms and row sums needed for the gradient.

        Pairwise interactions are summed as ``(sum(terms)**2 - sum(terms**2)) / 2``.
        """
        terms = self.factors.take(rows.columns, axis=1) * rows.values
        sums = rows.row_sums(terms)
        interactions = (sums**2 - rows.row_sums(terms**2)).sum(
            axis=0, dtype=np.float64
        ) / 2
        return (
            rows.row_sums(self.weights[rows.columns] * rows.values) + interactions,
            terms,
            sums,
        )

    def _gradient(
        self, rows: SparseRows, targets: np.ndarray, row_weights: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the active feature ids and the loss gradients for their weights and factors."""
        margins, terms, sums = self._forward(rows)
        lengths = np.diff(rows.offsets)
        weight_grad = (
            np.repeat((_sigmoid(margins) - targets) * row_weights, lengths)
            * rows.values
        )
        factor_grads = weight_grad * (np.repeat(sums, lengths, axis=1) - terms)
        feature_ids, inverse = np.unique(rows.columns, return_inverse=True)
        return feature_ids, [
            np.bincount(inverse, grad) for grad in (weight_grad, *factor_grads)
        ]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
