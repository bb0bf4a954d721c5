"""A generative model that learns the accuracies and correlations of noisy labelling functions.

Given a document's latent class, each labelling function (LF) fires with a probability that may
also depend on one other LF. These dependencies form the forest with maximum conditional mutual
information, so that correlated LFs are not double-counted. The forest and the probabilities are
learnt by expectation maximisation.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_NUM_ITERATIONS = 100
# Two LFs are treated as independent unless one explains this fraction of the other's entropy.
_MIN_DEPENDENCE = 0.2
# When several models fit the votes equally well, this favours the one closest to majority vote.
_MAJORITY_PRIOR_WEIGHT = 0.02
# Pseudocount per class and parent vote, which smooths an LF towards its per-class fire rate.
_PRIOR_PSEUDOCOUNT = 1.0


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    - ``prior``: the prior probability of class 1;
    - ``parents``: each LF's parent in the dependency forest, or -1 if it has none;
    - ``fire_rates``: firing probabilities, indexed by ``[LF, class, parent fired]``;
    - ``accuracies``: the probability that each LF is correct when it fires;
    - ``dependence``: the mutual information of each pair of LFs, conditioned on the class.
    """

    prior: float
    parents: np.ndarray
    fire_rates: np.ndarray
    accuracies: np.ndarray
    dependence: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        polarity: np.ndarray,
        gold_labels: np.ndarray,
    ) -> Self:
        """Fit the model to distinct rows of ``votes``, weighted by their ``counts`` in the corpus.

        ``polarity`` is the class, 1 or 0, that each LF votes for. ``gold_labels`` holds each row's
        true label, or NaN if unknown. Gold labels anchor the classes, but all of them may be NaN.
        """
        n_positive = votes @ polarity
        n_negative = votes @ (1 - polarity)
        probs = majority = (n_positive > n_negative).astype(float)
        for _ in range(_NUM_ITERATIONS):
            probs = np.where(np.isnan(gold_labels), probs, gold_labels)
            model = cls._estimate(
                votes, np.stack([1 - probs, probs]) * counts, polarity
            )
            probs = (1 - _MAJORITY_PRIOR_WEIGHT) * model.posteriors(
                votes
            ) + _MAJORITY_PRIOR_WEIGHT * majority
        return model

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        parent_fired = np.where(self.parents < 0, 0, votes[:, self.parents])
        rates = self.fire_rates[np.arange(len(self.parents)), :, parent_fired]
        log_likelihoods = np.log(np.where(votes[:, :, None], rates, 1 - rates)).sum(
            axis=1
        )
        log_joint = log_likelihoods + np.log([1 - self.prior, self.prior])
        return np.exp(log_joint[:, 1] - np.logaddexp(log_joint[:, 0], log_joint[:, 1]))

    @classmethod
    def _estimate(
        cls, votes: np.ndarray, counts: np.ndarray, polarity: np.ndarray
    ) -> Self:
        """Run the M-step, given the expected document ``counts`` per class and row of votes."""
        one_hot = np.stack([~votes, votes], axis=2).astype(float)
        # joint[class, i, j, a, b]: the number of documents where LF i votes a and LF j votes b.
        joint = (
            np.einsum("cn,nia,njb->cijab", counts, one_hot, one_hot, optimize=True)
            + 1e-9
        )
        independent = joint.sum(4, keepdims=True) * joint.sum(3, keepdims=True)
        independent /= joint.sum((3, 4), keepdims=True)
        mutual_info = (joint * np.log(joint / independent)).sum((0, 3, 4)) / max(
            counts.sum(), 1
        )
        parents = _maximum_spanning_tree(mutual_info)
        lf_ids = np.arange(votes.shape[1])
        entropy = np.minimum(mutual_info[lf_ids, lf_ids], mutual_info[parents, parents])
        parents[mutual_info[lf_ids, parents] < _MIN_DEPENDENCE * entropy] = -1

        fire_counts = counts @ votes
        base_rates = (fire_counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 1)
        parent_joint = joint[:, lf_ids, parents]
        rates = (
            parent_joint[:, :, 1] + _PRIOR_PSEUDOCOUNT * base_rates[:, :, None]
        ) / (parent_joint.sum(2) + _PRIOR_PSEUDOCOUNT)
        rates[:, parents < 0] = base_rates[:, parents < 0, None]
        accuracies = (fire_counts[polarity, lf_ids] + 0.5) / (
            fire_counts.sum(axis=0) + 1
        )
        prior = (counts[1].sum() + 0.5) / (counts.sum() + 1)
        return cls(prior, parents, rates.transpose(1, 0, 2), accuracies, mutual_info)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree (Prim's algorithm from node 0)."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
