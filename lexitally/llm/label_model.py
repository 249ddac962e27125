"""Generative label model for weak supervision, as in data programming (Ratner et al., 2016).

A latent class determines the probability that each labelling function (LF) fires. LFs can be
correlated, and treating them as independent would double-count evidence. Each LF may therefore also
depend on one parent LF, following the tree of strongest class-conditional dependence (Chow and Liu,
1968). Expectation maximisation (EM) fits the tree and the rates to the histogram of vote patterns.
"""

from dataclasses import dataclass

import numpy as np

UNLABELLED = -1
# Weaker correlations are not modelled, since they could just be agreement caused by the latent class.
MIN_CORRELATION = 0.2

# Pseudo-counts for abstaining and firing in each class. Under this prior, a vote is evidence for class 1.
_PRIOR_COUNTS = np.array([[1.98, 0.02], [1.4, 0.6]])


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model. ``rates[class, LF, parent's vote]`` is the probability that the LF fires.

    Root LFs have parent -1. ``accuracies`` holds the probability of class 1 given that each LF fires,
    and ``correlations`` holds the pairwise LF correlations conditional on the class.
    """

    positive_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vote pattern."""
        log_neg, log_pos = self.log_joint(patterns)
        return sigmoid(log_pos - log_neg)

    def log_joint(self, patterns: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each class and vote pattern."""
        log_priors = np.log([[1 - self.positive_share], [self.positive_share]])
        vote_log_probs = np.log(np.stack([1 - self.rates, self.rates], axis=-1))
        return log_priors + sum(
            vote_log_probs[
                :, lf, patterns >> parent & 1 if parent >= 0 else 0, patterns >> lf & 1
            ]
            for lf, parent in enumerate(self.parents)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(
    patterns: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    num_lfs: int,
    max_iter: int = 300,
) -> LabelModel:
    """Fit the model to ``counts`` documents per vote pattern. Labels other than ``UNLABELLED`` are held fixed.

    EM is sensitive to initialisation: "any vote means class 1" does poorly with noisy LFs, and a
    conservative start does poorly with precise ones. Run both and return the model with the better BIC.
    """
    votes = (patterns[:, None] >> np.arange(num_lfs) & 1).astype(bool)

    def run_em(initial_probs: np.ndarray) -> LabelModel:
        probs = np.where(labels == UNLABELLED, initial_probs, labels)
        for _ in range(max_iter):
            model = _maximisation_step(
                votes, np.stack([counts * (1 - probs), counts * probs])
            )
            prev_probs = probs
            probs = np.where(labels == UNLABELLED, model.posterior(patterns), labels)
            if np.abs(probs - prev_probs).max(initial=0) < 1e-4:
                break
        return model

    def score_model(model: LabelModel) -> float:
        """Return the log likelihood minus the BIC penalty for the two parameters of each dependency."""
        log_neg, log_pos = model.log_joint(patterns)
        log_likelihoods = np.select(
            [labels == 0, labels == 1],
            [log_neg, log_pos],
            np.logaddexp(log_neg, log_pos),
        )
        return counts @ log_likelihoods - (model.parents >= 0).sum() * np.log1p(
            counts.sum()
        )

    vote_counts = votes.sum(axis=1)
    return max(
        map(
            run_em,
            [np.minimum(vote_counts, 1.0), (vote_counts + 0.1) / (vote_counts + 3)],
        ),
        key=score_model,
    )


def _maximisation_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the model from the expected document counts per class and vote pattern."""
    class_counts = weights.sum(axis=1)
    vote_counts = weights @ votes
    both = np.stack([(votes.T * weight) @ votes for weight in weights])
    only_first = vote_counts[:, :, None] - both
    only_second = vote_counts[:, None, :] - both
    neither = class_counts[:, None, None] - both - only_first - only_second
    # Pairwise contingency tables: joint[class, LF i, LF j, vote of i, vote of j]
    joint = (
        np.stack([neither, only_second, only_first, both], axis=-1)
        .reshape(*both.shape, 2, 2)
        .clip(1e-9)
    )
    marginal_i, marginal_j, class_totals = (
        joint.sum(axis=axes, keepdims=True) for axes in (4, 3, (3, 4))
    )
    independent = marginal_i * marginal_j / class_totals
    covariances = (joint - independent)[..., 1, 1].sum(axis=0)
    std_devs = np.sqrt(np.diag(covariances).clip(1e-6))
    correlations = covariances / np.outer(std_devs, std_devs)
    parents = _maximum_spanning_tree(
        (joint * np.log(joint / independent)).sum(axis=(0, 3, 4))
    )
    parents[
        np.abs(correlations[parents, np.arange(len(parents))]) < MIN_CORRELATION
    ] = -1

    outcome_counts = joint[:, parents, np.arange(len(parents))]
    outcome_counts[:, parents < 0] = outcome_counts[:, parents < 0].sum(
        axis=2, keepdims=True
    )
    outcome_counts += _PRIOR_COUNTS[:, None, None, :]
    return LabelModel(
        positive_share=(class_counts[1] + 0.1) / (class_counts.sum() + 1),
        parents=parents,
        rates=outcome_counts[..., 1] / outcome_counts.sum(axis=-1),
        accuracies=(vote_counts[1] + 0.5) / (vote_counts.sum(axis=0) + 1),
        correlations=correlations,
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree, using Prim's algorithm starting from LF 0."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
