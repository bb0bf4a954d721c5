"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the table count per dish, so that count
is sampled directly, reseating all of a dish's customers at once. The arrangements of ``c``
customers at ``t`` tables have total weight ``S(c, t)``, a generalised Stirling number, and opening
table ``j + 1`` has weight ``base_weight + j * weight_step``.
"""

from functools import lru_cache

import numpy as np

# Above this many customers per dish, sample from an asymptotic approximation instead.
MAX_EXACT_CUSTOMERS = 512

_WEIGHT_BATCH_SIZE = 2**20
_BISECTION_STEPS = 50
# Minimum relative difference between the variance and mean of the sampled distribution.
_POISSON_APPROX_THRESHOLD = 1e-4


def sample_table_counts(
    n_customers: np.ndarray,
    n_tables: np.ndarray,
    base_weight: np.ndarray,
    weight_step: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a new table count for each dish, between 1 and its ``n_customers``."""
    samples = np.ones(len(n_customers), np.int64)
    for width in 2 ** np.arange(1, MAX_EXACT_CUSTOMERS.bit_length()):
        bucket = np.flatnonzero((n_customers > width // 2) & (n_customers <= width))
        for batch in np.array_split(
            bucket, len(bucket) * width // _WEIGHT_BATCH_SIZE + 1
        ):
            log_weights = _log_stirling(discount)[n_customers[batch], 1 : width + 1]
            new_table_weights = base_weight[batch, None] + weight_step[
                batch, None
            ] * np.arange(1, width)
            log_weights[:, 1:] += np.log(new_table_weights).cumsum(axis=1)
            samples[batch] = 1 + (
                log_weights + rng.gumbel(size=log_weights.shape)
            ).argmax(axis=1)
    use_approx = n_customers > MAX_EXACT_CUSTOMERS
    weight = base_weight[use_approx] + weight_step[use_approx] * n_tables[use_approx]
    samples[use_approx] = 1 + _sample_saddle_point_tables(
        n_customers[use_approx] - 1, weight, discount, rng
    )
    return samples


@lru_cache(maxsize=4)
def _log_stirling(discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)`` by recurrence: each new customer opens a table or joins one."""
    table = np.full((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf)
    table[1, 1] = 0
    for c in range(1, MAX_EXACT_CUSTOMERS):
        table[c + 1, 1 : c + 1] = table[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        table[c + 1, 1:] = np.logaddexp(table[c + 1, 1:], table[c, :-1])
    return table


def _sample_saddle_point_tables(
    n_customers: np.ndarray,
    weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts using the saddle-point approximation of their mean and variance.

    Table sizes have the generating function ``1 - (1 - z) ** discount``. The saddle point ``z``,
    where the expected sizes sum to ``n_customers``, is found by bisection on the logit scale. If
    most customers open a new table, the number joining existing tables is sampled instead.
    """
    log_target = np.log(n_customers / weight)
    low = np.full(len(log_target), -100.0)
    high = np.full(len(log_target), 100 / (1 - discount))
    for _ in range(_BISECTION_STEPS):
        logit = (low + high) / 2
        log_z = -np.logaddexp(0, -logit)
        log_1m_z = -np.logaddexp(0, logit)
        too_high = log_z - (1 - discount) * log_1m_z > log_target
        low = np.where(too_high, low, logit)
        high = np.where(too_high, logit, high)
    mean = weight / discount * -np.expm1(discount * log_1m_z)
    variance_deficit = n_customers * np.exp(log_1m_z) / (1 - discount * np.exp(log_z))
    n_trials = np.ceil(
        mean / np.clip(variance_deficit / mean, _POISSON_APPROX_THRESHOLD, 1)
    ).astype(np.int64)
    binomial_samples = rng.binomial(n_trials, mean / n_trials)
    complement_mean = np.maximum(n_customers - mean, _POISSON_APPROX_THRESHOLD)
    dispersion = np.maximum(
        (mean - variance_deficit) / complement_mean - 1, _POISSON_APPROX_THRESHOLD
    )
    gamma_poisson_samples = n_customers - rng.poisson(
        rng.gamma(complement_mean / dispersion, dispersion)
    )
    return np.where(
        mean < complement_mean, binomial_samples, gamma_poisson_samples
    ).clip(0, n_customers)
