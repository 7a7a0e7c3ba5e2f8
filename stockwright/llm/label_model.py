"""A generative label model that combines votes from noisy voters (labeling functions) into probabilistic labels.

Based on Ratner et al., "Data programming" (2016). Given the latent label, each voter depends on one parent
voter in the tree that maximises their mutual information (Chow and Liu, 1968), so correlated voters are not
double-counted. The tree and the probabilities are fitted by expectation maximisation (EM).
"""

from dataclasses import dataclass

import numpy as np

from stockwright.llm.arrays import sigmoid

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-5

# EM initialisation: positives are rare, and a vote is evidence of a positive label.
_INITIAL_PRIOR = 0.02
_INITIAL_ACCURACY = 0.6

# Pseudo-counts, in documents, that smooth a voter towards independence from its parent and from the label, respectively.
_INDEPENDENCE_WEIGHT = 4.0
_IRRELEVANCE_WEIGHT = 1.0


@dataclass(frozen=True)
class LabelModel:
    """``firing[voter, label, parent_vote]`` is the vote probability. The root is its own parent, with ``parent_vote`` 0.

    ``accuracies`` holds each voter's precision (the fraction of its votes on positive documents), and
    ``correlations`` the pairwise conditional mutual information of the voters given the label, in nats.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, num_voters: int
    ) -> "LabelModel":
        """Fit to the counts of each combination of votes and label. Unknown labels are NaN, and all may be unknown."""
        vote_matrix = _unpack_votes(votes, num_voters)
        is_unlabeled = np.isnan(labels)
        posteriors = np.where(
            is_unlabeled,
            1
            - (1 - _INITIAL_PRIOR) * (1 - _INITIAL_ACCURACY) ** vote_matrix.sum(axis=1),
            labels,
        )
        for _ in range(_MAX_ITERATIONS):
            model = cls._most_likely(
                vote_matrix, counts * np.stack([1 - posteriors, posteriors])
            )
            previous = posteriors
            posteriors = np.where(is_unlabeled, model.posterior(votes), labels)
            if np.abs(posteriors - previous).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each combination of votes."""
        voter_ids = np.arange(len(self.parents))
        vote_matrix = _unpack_votes(votes, len(voter_ids))
        vote_probs = self.firing[voter_ids, :, _parent_votes(vote_matrix, self.parents)]
        loglik_negative, loglik_positive = (
            np.log(np.where(vote_matrix[:, :, None], vote_probs, 1 - vote_probs))
            .sum(axis=1)
            .T
        )
        return sigmoid(
            loglik_positive - loglik_negative + np.log(self.prior / (1 - self.prior))
        )

    @classmethod
    def _most_likely(
        cls, vote_matrix: np.ndarray, expected_counts: np.ndarray
    ) -> "LabelModel":
        """Run the M-step: estimate all parameters from the expected document counts by ``(label, combination)``."""
        totals = expected_counts.sum(axis=1)
        vote_counts = (expected_counts @ vote_matrix).T
        marginal_rates = (vote_counts.sum(axis=1, keepdims=True) + 0.5) / (
            totals.sum() + 1
        )
        rates_by_label = (vote_counts + _IRRELEVANCE_WEIGHT * marginal_rates) / (
            totals + _IRRELEVANCE_WEIGHT
        )
        correlations = sum(
            _weighted_mutual_information(vote_matrix, weights)
            for weights in expected_counts
        ) / max(totals.sum(), 1)
        parents = _maximum_spanning_tree(correlations)
        contexts = np.stack(
            [_parent_votes(vote_matrix, parents) == vote for vote in (0, 1)], axis=-1
        )
        context_totals, context_votes = (
            np.einsum("lc,cvp->vlp", expected_counts, mask)
            for mask in (contexts, contexts * vote_matrix[:, :, None])
        )
        return cls(
            prior=(totals[1] + _INITIAL_PRIOR) / (totals.sum() + 1),
            parents=parents,
            firing=(context_votes + _INDEPENDENCE_WEIGHT * rates_by_label[..., None])
            / (context_totals + _INDEPENDENCE_WEIGHT),
            accuracies=(vote_counts[:, 1] + 0.5) / (vote_counts.sum(axis=1) + 1),
            correlations=correlations,
        )


def _unpack_votes(votes: np.ndarray, num_voters: int) -> np.ndarray:
    return votes[:, None] >> np.arange(num_voters) & 1


def _parent_votes(vote_matrix: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return vote_matrix[:, parents] * (parents != np.arange(len(parents)))


def _weighted_mutual_information(
    vote_matrix: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the pairwise mutual information of the voters, scaled by the total weight."""
    mutual_info = np.zeros((vote_matrix.shape[1],) * 2)
    for left in (vote_matrix, 1 - vote_matrix):
        for right in (vote_matrix, 1 - vote_matrix):
            joint = left.T * weights @ right
            expected = np.outer(weights @ left, weights @ right)
            nonzero = (joint > 1e-12) & (expected > 0)
            mutual_info[nonzero] += joint[nonzero] * np.log(
                joint[nonzero] * weights.sum() / expected[nonzero]
            )
    return mutual_info


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    nodes = np.arange(len(weights))
    parents = np.zeros_like(nodes)
    unvisited = nodes > 0
    while unvisited.any():
        node = np.argmax(np.where(unvisited, weights[parents, nodes], -np.inf))
        unvisited[node] = False
        parents[unvisited & (weights[node] > weights[parents, nodes])] = node
    return parents
