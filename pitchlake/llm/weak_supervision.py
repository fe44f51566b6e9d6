"""Derive probabilistic labels from noisy labeling functions (LFs) and train a linear classifier.

See Ratner et al., "Data Programming" (2016), and for the dependence trees Chow and Liu (1968).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pitchlake.llm.arrays import run_start_mask, runs

# Pseudo-counts per class (rows) for an LF abstaining or firing (columns). They break the symmetry
# between the classes and keep every probability above 0.
_PRIOR_VOTES = np.array([[2.0, 0.02], [1.0, 1.0]])

# Weaker correlations are attributed to the latent class, which would otherwise be unidentifiable.
MIN_CORRELATION = 0.4


@dataclass(frozen=True)
class LabelModel:
    """A generative model in which each vote depends on the latent class and at most one other vote.

    ``tables[class, lf, parent_vote, vote]`` is a conditional probability. The ``parents`` form a
    forest of the strongest correlations between LFs, so that redundant LFs are not double-counted.
    ``precisions`` holds each LF's estimated precision, and ``correlations`` the pairwise
    correlations between LFs after conditioning on the class.
    """

    positive_share: float
    parents: np.ndarray
    tables: np.ndarray
    precisions: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of binary votes."""
        lf_indices = np.arange(votes.shape[1])
        likelihoods = self.tables[:, lf_indices, votes[:, self.parents], votes]
        log_likelihood_0, log_likelihood_1 = np.log(likelihoods).sum(axis=2)
        prior_odds = self.positive_share / (1 - self.positive_share)
        return sigmoid(log_likelihood_1 - log_likelihood_0 + np.log(prior_odds))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, num_iterations: int = 50
) -> LabelModel:
    """Fit by expectation maximisation on the distinct rows of ``votes``, weighted by ``counts``.

    ``labels`` holds each row's class, or NaN if it is unlabelled. All rows may be unlabelled.
    """
    posterior = 1 - 0.4 ** votes.sum(axis=1)
    for _ in range(num_iterations):
        posterior = np.where(np.isnan(labels), posterior, labels)
        model = _m_step(votes, np.stack([1 - posterior, posterior]) * counts)
        posterior = model.posterior(votes)
    return model


def fit_logistic_regression(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    targets: np.ndarray,
    num_features: int,
    num_iterations: int = 30,
) -> tuple[float, np.ndarray]:
    """Fit a sparse logistic regression to probabilistic ``targets``; return its bias and weights.

    Example ``row_indices[i]`` has the binary feature ``feature_indices[i]``. Elastic net coordinate
    descent leaves a weight at 0 unless its feature explains more than one example's worth of error.
    """
    l1_penalty, l2_penalty = 1.0, 0.05
    order = np.argsort(feature_indices, kind="stable")
    starts, _ = runs(run_start_mask(feature_indices[order]))
    rows_by_feature = dict(
        zip(
            feature_indices[order][starts].tolist(),
            np.split(row_indices[order], starts[1:]),
        )
    )
    bias = np.log((targets.sum() + 0.1) / (len(targets) - targets.sum() + 1))
    weights, margins = np.zeros(num_features), np.full(len(targets), bias)

    def compute_gradient_and_hessian(rows: np.ndarray | slice) -> tuple[float, float]:
        predictions = sigmoid(margins[rows])
        return (predictions - targets[rows]).sum(), (
            predictions * (1 - predictions)
        ).sum() + 0.1

    for _ in range(num_iterations):
        for feature, rows in rows_by_feature.items():
            gradient, hessian = compute_gradient_and_hessian(rows)
            linear_term = hessian * weights[feature] - gradient
            new_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - l1_penalty, 0)
                / (hessian + l2_penalty)
            )
            if step := min(max(new_weight - weights[feature], -1), 1):
                weights[feature] += step
                margins[rows] += step
        step = np.clip(-np.divide(*compute_gradient_and_hessian(slice(None))), -1, 1)
        bias, margins = bias + step, margins + step
    return float(bias), weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _m_step(votes: np.ndarray, class_counts: np.ndarray) -> LabelModel:
    """Estimate the model given row r of ``votes`` occurs ``class_counts[c, r]`` times in class c."""
    num_lfs = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * num_lfs)
        .astype(float)
    )
    pair_counts = np.stack(
        [one_hot.T @ (one_hot * weights[:, None]) for weights in class_counts]
    )
    pair_counts = pair_counts.reshape(2, num_lfs, 2, num_lfs, 2).transpose(
        0, 1, 3, 2, 4
    )
    prior = (
        _PRIOR_VOTES[:, :, None]
        * _PRIOR_VOTES[:, None, :]
        / _PRIOR_VOTES.sum(1)[:, None, None]
    )
    pair_counts = pair_counts + prior[:, None, None]

    # Axes: class, LF i, LF j, vote of i, vote of j.
    totals = pair_counts.sum(axis=(3, 4), keepdims=True)
    independent_counts = (
        pair_counts.sum(axis=4, keepdims=True)
        * pair_counts.sum(axis=3, keepdims=True)
        / totals
    )
    covariances = (pair_counts - independent_counts)[..., 1, 1].sum(axis=0)
    std_devs = np.sqrt(np.diagonal(covariances).clip(min=1e-12))
    correlations = covariances / np.outer(std_devs, std_devs)

    parents = _maximum_spanning_forest(correlations)
    marginal_counts = pair_counts[:, 0].sum(axis=2)
    joint_counts = pair_counts[:, parents, np.arange(num_lfs)]
    is_root = parents == np.arange(num_lfs)
    joint_counts[:, is_root] = marginal_counts[:, is_root, None]
    return LabelModel(
        positive_share=float(totals[1, 0, 0].sum() / totals[:, 0, 0].sum()),
        parents=parents,
        tables=joint_counts / joint_counts.sum(axis=3, keepdims=True),
        precisions=marginal_counts[1, :, 1] / marginal_counts[:, :, 1].sum(axis=0),
        correlations=correlations,
    )


def _maximum_spanning_forest(correlations: np.ndarray) -> np.ndarray:
    """Return each LF's parent in a maximum spanning tree with weak edges pruned.

    A root is its own parent.
    """
    parents = np.arange(len(correlations))
    visited = parents == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, correlations, -np.inf)
        parent, child = np.unravel_index(np.argmax(cut_weights), cut_weights.shape)
        visited[child] = True
        if cut_weights[parent, child] >= MIN_CORRELATION:
            parents[child] = parent
    return parents
