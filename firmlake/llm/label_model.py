"""A generative label model that turns noisy labelling function (LF) votes into a latent binary label's probability.

Given the label, each LF fires at a rate that may depend on one other LF. These dependencies form the maximum spanning
tree over conditional mutual information (Friedman, Geiger and Goldszmidt, 1997), so correlated LFs are not
double-counted. Rates, tree and labels are estimated jointly by expectation maximisation.
"""

from dataclasses import dataclass

import numpy as np

_EM_ITERATIONS = 40
# Additive smoothing: each rate is estimated with this many extra documents at the LF's prior rate.
_PSEUDO_COUNT = 2.0


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. ``rates[label, lf, v]`` is an LF's firing rate given parent vote v; parent -1 never fires.

    ``accuracies`` holds the probability that an LF is correct when it fires, and ``correlations`` holds the
    correlations between LFs conditional on the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of 0/1 votes."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        return logistic(
            log_likelihood_1 - log_likelihood_0 + np.log(self.prior / (1 - self.prior))
        )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    initial_log_odds: np.ndarray,
) -> LabelModel:
    """Fit a label model to distinct rows of 0/1 votes and their counts. ``labels`` is NaN for unlabelled rows.

    ``initial_log_odds`` is the initial weight of evidence of each LF's vote; its sign gives the label the LF votes for.
    Labelled rows anchor the fit: their total weight is always at least that of the unlabelled rows.
    """
    is_labelled = ~np.isnan(labels)
    if is_labelled.any():
        counts = counts * np.where(
            is_labelled,
            1,
            min(1, counts[is_labelled].sum() / max(counts[~is_labelled].sum(), 1)),
        )
    posterior = logistic(votes @ initial_log_odds - 4)
    for _ in range(_EM_ITERATIONS):
        posterior = np.where(is_labelled, labels, posterior)
        model = _maximization_step(
            votes, counts * np.stack([1 - posterior, posterior]), initial_log_odds
        )
        posterior = model.posterior(votes)
    return model


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _maximization_step(
    votes: np.ndarray, weights: np.ndarray, initial_log_odds: np.ndarray
) -> LabelModel:
    """Run the M-step: estimate the most likely model given each row's weight under each label."""
    one_hot = np.stack([1 - votes, votes], axis=2).astype(float)
    flat = one_hot.reshape(len(votes), 2 * len(initial_log_odds))
    # joint[label, i, a, j, b]: the total weight of the rows in which LF i votes a and LF j votes b.
    joint = np.stack(
        [flat.T * label_weights @ flat for label_weights in weights]
    ).reshape(2, *one_hot.shape[1:] * 2)
    totals = weights.sum(axis=1)
    marginals = np.einsum("yn,nia->yia", weights, one_hot)
    independent_joint = np.einsum(
        "yia,yjb,y->yiajb", marginals, marginals, 1 / np.maximum(totals, 1e-9)
    )
    parents = _maximum_spanning_tree(
        (joint * np.log((joint + 1e-9) / (independent_joint + 1e-9))).sum(
            axis=(0, 2, 4)
        )
    )

    prior_rates = logistic(np.outer([-0.5, 0.5], initial_log_odds) - 4)
    fire_counts = marginals[:, :, 1]
    marginal_rates = (fire_counts + _PSEUDO_COUNT * prior_rates) / (
        totals[:, None] + _PSEUDO_COUNT
    )
    parent_one_hot = np.eye(2)[_parent_votes(votes, parents)]
    parent_counts = np.einsum("yn,niv->yiv", weights, parent_one_hot)
    conditional_fire_counts = np.einsum(
        "yn,niv->yiv", weights, parent_one_hot * votes[..., None]
    )
    rates = (conditional_fire_counts + _PSEUDO_COUNT * marginal_rates[..., None]) / (
        parent_counts + _PSEUDO_COUNT
    )

    precision = (fire_counts[1] + logistic(initial_log_odds)) / (
        fire_counts.sum(axis=0) + 1
    )
    covariance = (joint - independent_joint)[:, :, 1, :, 1].sum(axis=0)
    std_dev = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
    return LabelModel(
        prior=(totals[1] + 0.1) / (totals.sum() + 1),
        parents=parents,
        rates=np.clip(rates, 1e-12, 1 - 1e-12),
        accuracies=np.where(initial_log_odds > 0, precision, 1 - precision),
        correlations=covariance / np.outer(std_dev, std_dev),
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)
