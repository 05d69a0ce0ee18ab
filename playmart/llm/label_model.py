"""A generative model of how noisy labelling functions (LFs) vote given a latent binary label.

Given the label, each LF fires at a rate that may also depend on one other LF, its parent. The parents form trees that
capture as much of the correlation between LFs as possible (Chow and Liu, 1968), so redundant LFs are not counted
twice. Rates, trees and latent labels are estimated jointly by expectation maximisation, using only the number of texts
with each vote pattern. See Ratner et al., "Data Programming" (2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1

# Priors for the fraction of texts with label 1, and for an LF's firing rate under each label.
_PRIOR_SHARE = 0.1
_PRIOR_RATES = np.array([0.005, 0.3])
_ITERATIONS = 200

# The model is always misspecified, so enough unlabelled texts would dominate the fit at the cost of the known labels.
# Cap their total weight at this fraction of the labelled count, or at this many texts, whichever is larger.
_UNLABELLED_SHARE, _UNLABELLED_TEXTS = 0.1, 1000

# Two LFs are dependent if one explains this fraction of the other's entropy. Weaker edges would explain away the label.
_MIN_DEPENDENCE = 0.1


@dataclass(frozen=True)
class LabelModel:
    """``rates[label, lf, parent_vote]`` is the probability that the LF fires. A root's parent is -1."""

    share: float
    parents: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls,
        vote_masks: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray,
        num_lfs: int,
    ) -> LabelModel:
        """Fit to text ``counts`` per vote bitmask and label. Most labels may be ``UNKNOWN``; known ones stay fixed."""
        votes = _unpack_votes(vote_masks, num_lfs)
        is_unlabelled = labels == UNKNOWN
        weight_cap = max(
            _UNLABELLED_SHARE * counts[~is_unlabelled].sum(), _UNLABELLED_TEXTS
        )
        counts = np.where(
            is_unlabelled,
            counts * weight_cap / max(counts[is_unlabelled].sum(), weight_cap),
            counts,
        )
        model = cls(
            _PRIOR_SHARE,
            np.full(num_lfs, -1),
            np.tile(_PRIOR_RATES[:, None, None], (1, num_lfs, 2)),
        )
        for _ in range(_ITERATIONS):
            soft_labels = np.where(is_unlabelled, model.posterior(vote_masks), labels)
            expected_counts = np.stack(
                [counts * (1 - soft_labels), counts * soft_labels]
            )
            joint_counts = np.stack(
                [_pair_counts(votes, label_counts) for label_counts in expected_counts]
            )
            parents = _maximum_spanning_forest(
                _mutual_information(joint_counts[:, :num_lfs, :, :num_lfs]).sum(axis=0)
            )
            not_fired, fired = joint_counts[
                :, np.arange(num_lfs), :, parents
            ].transpose(2, 1, 0, 3)
            rates = (fired + _PRIOR_RATES[:, None, None]) / (not_fired + fired + 1)
            model = cls(
                (expected_counts[1].sum() + _PRIOR_SHARE) / (counts.sum() + 1),
                parents,
                rates,
            )
        return model

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote bitmask."""
        votes = _unpack_votes(vote_masks, len(self.parents))
        rates = self.rates[:, np.arange(len(self.parents)), votes[:, self.parents]]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes[:, :-1], rates, 1 - rates)
        ).sum(axis=2)
        return logistic(
            log_likelihood_1 - log_likelihood_0 + np.log(self.share / (1 - self.share))
        )

    def precisions(self, vote_masks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each LF's estimated precision for label 1, or 0 if it never fires."""
        fired = _unpack_votes(vote_masks, len(self.parents))[:, :-1].T
        return (
            fired
            @ (counts * self.posterior(vote_masks))
            / np.maximum(fired @ counts, 1)
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _unpack_votes(vote_masks: np.ndarray, num_lfs: int) -> np.ndarray:
    """Unpack bitmasks into one column per LF, plus a final all-zero column that serves as the roots' parent."""
    return vote_masks[:, None] >> np.arange(num_lfs + 1) & 1


def _pair_counts(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return pairwise joint counts of texts, indexed by (LF i, vote of i, LF j, vote of j)."""
    num_lfs = votes.shape[1]
    one_hot = np.stack([1.0 - votes, votes], axis=2).reshape(len(votes), 2 * num_lfs)
    return ((one_hot.T * counts) @ one_hot).reshape(num_lfs, 2, num_lfs, 2)


def _mutual_information(joint_counts: np.ndarray) -> np.ndarray:
    """Return, for each label and pair of LFs, the log-likelihood gain from conditioning one on the other."""
    joint_counts = joint_counts + 1e-12
    independent_counts = (
        joint_counts.sum(2, keepdims=True)
        * joint_counts.sum(4, keepdims=True)
        / joint_counts.sum((2, 4), keepdims=True)
    )
    return (joint_counts * np.log(joint_counts / independent_counts)).sum((2, 4))


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of strong edges. The diagonal holds the entropies."""
    is_strong = (
        gains
        > _MIN_DEPENDENCE * np.minimum.outer(gains.diagonal(), gains.diagonal()) + 1
    )
    parents = np.full(len(gains), -1)
    visited = np.arange(len(gains)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, gains * is_strong, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = (
            parent if is_strong[parent, child] else -1
        ), True
    return parents
