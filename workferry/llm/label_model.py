"""Generative label model for noisy, correlated labelling functions (LFs), fitted by EM.

Each LF fires with a probability conditioned on the latent label and on one parent LF. The
dependencies form the tree that maximises conditional mutual information (Chow and Liu, 1968), so
redundant LFs are not double-counted. Fitting requires only the document count for each vote
pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
# Stop once an iteration improves the log-likelihood by less than this. Further iterations would
# only drift between solutions that the data cannot distinguish.
_CONVERGENCE_TOLERANCE = 1.0
# Smoothing strength: pseudo-documents in which an LF fires at its base rate, whatever its parent.
_PSEUDO_COUNT = 1.0


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``rates[label, lf, parent_fired]`` is the probability that the LF fires. ``parents`` holds each
    LF's parent index, or -1 for the root. ``accuracies`` is each LF's rate of agreement with the
    label, and ``correlations`` holds the pairwise LF correlations conditional on the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_neg, log_pos = self.log_joint(votes)
        return sigmoid(log_pos - log_neg)

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and each row of votes."""
        fire_probs = self.rates[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        log_priors = np.log([[1 - self.prior], [self.prior]])
        return log_priors + np.log(np.where(votes, fire_probs, 1 - fire_probs)).sum(
            axis=2
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_label_model(
    votes: np.ndarray, doc_counts: np.ndarray, known_labels: np.ndarray
) -> LabelModel:
    """Fit the model to rows of boolean ``votes``, weighted by ``doc_counts``.

    ``known_labels`` holds each row's label, or NaN if it is unlabelled. A vote is evidence for
    label 1. EM is initialised to favour label 1 for rows with more than one vote and an
    above-average vote count.
    """
    vote_counts = votes.sum(axis=1)
    posterior = sigmoid(
        2
        * (vote_counts - max(1.5, vote_counts @ doc_counts / max(1, doc_counts.sum())))
    )
    log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        posterior = np.where(np.isnan(known_labels), posterior, known_labels)
        model = _maximisation_step(
            votes, doc_counts * np.stack([1 - posterior, posterior])
        )
        log_neg, log_pos = model.log_joint(votes)
        row_log_likelihoods = np.select(
            [known_labels == 0, known_labels == 1],
            [log_neg, log_pos],
            np.logaddexp(log_neg, log_pos),
        )
        if doc_counts @ row_log_likelihoods < log_likelihood + _CONVERGENCE_TOLERANCE:
            break
        posterior = sigmoid(log_pos - log_neg)
        log_likelihood = doc_counts @ row_log_likelihoods
    return model


def _maximisation_step(votes: np.ndarray, expected_counts: np.ndarray) -> LabelModel:
    """Estimate the model from the expected document counts, indexed by ``[label, row]``."""
    indicators = np.stack([~votes, votes]).astype(np.float64)
    total = expected_counts.sum() + 2 * _PSEUDO_COUNT
    # joint[label, a, b, i, j]: fraction of documents with that label where LF i is a and LF j is b.
    weighted = (indicators * expected_counts[:, None, :, None]).swapaxes(2, 3)
    joint = weighted[:, :, None] @ indicators / total + 1e-12
    label_probs = joint.sum(axis=(1, 2), keepdims=True)
    independent = (
        joint.sum(axis=2, keepdims=True)
        * joint.sum(axis=1, keepdims=True)
        / label_probs
    )
    parents = _maximum_spanning_tree(
        (joint * np.log(joint / independent)).sum(axis=(0, 1, 2))
    )
    covariances = (joint - independent)[:, 1, 1].sum(axis=0)
    std_devs = np.sqrt(np.diag(covariances).clip(min=1e-9))

    parent_votes = _parent_votes(votes, parents)
    parent_indicators = np.stack([1 - parent_votes, parent_votes], axis=2)
    support = np.tensordot(expected_counts, parent_indicators, 1)
    fire_counts = np.tensordot(
        expected_counts, parent_indicators * votes[:, :, None], 1
    )
    base_rates = (fire_counts.sum(axis=2, keepdims=True) + 0.5) / (
        support.sum(axis=2, keepdims=True) + 1
    )
    return LabelModel(
        prior=(expected_counts[1].sum() + _PSEUDO_COUNT) / total,
        parents=parents,
        rates=(fire_counts + _PSEUDO_COUNT * base_rates) / (support + _PSEUDO_COUNT),
        accuracies=(
            expected_counts[0] @ indicators[0]
            + expected_counts[1] @ indicators[1]
            + _PSEUDO_COUNT
        )
        / total,
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)).astype(np.intp)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
