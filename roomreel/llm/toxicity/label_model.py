"""A generative model of voter outputs, fitted by expectation maximisation.

Each text is toxic or clean, and each voter fires with a probability conditioned on that class and one other voter.
These dependencies form the tree that explains most of the within-class correlation (Chow and Liu, 1968), so highly
correlated voters count roughly once. The class is latent, except for texts whose label is known.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from roomreel.llm import arrays

# Prior probabilities that a voter fires on the class it votes for, and on the other class.
_PRIOR_RATES = 0.1, 0.001
# Pseudo-count that smooths each probability towards its prior.
_PRIOR_TEXTS = 2.0
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters. Class 0 is clean and class 1 is toxic.

    `rates[class, voter]` holds firing rates, `correlations[voter, voter]` within-class correlations, and
    `chances[class, voter, parent fires]` conditional firing probabilities. The root is its own parent.
    """

    toxic_share: float
    suggests_toxic: np.ndarray
    rates: np.ndarray
    correlations: np.ndarray
    parents: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        suggests_toxic: Sequence[bool],
    ) -> LabelModel:
        """Fit the model to text `counts` grouped by `votes` bitmask and label. Unknown labels are NaN."""
        suggests_toxic = np.array(suggests_toxic)
        fired = _unpack_votes(votes, len(suggests_toxic))
        posterior = arrays.logistic(2 * (fired @ np.where(suggests_toxic, 1, -1)) - 3)
        for _ in range(_MAX_ITERATIONS):
            toxic_probs = np.where(np.isnan(labels), posterior, labels)
            model = cls._most_likely(
                fired, np.array([1 - toxic_probs, toxic_probs]) * counts, suggests_toxic
            )
            previous = posterior
            posterior = model.posterior(votes)
            if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability that it is correct when it fires."""
        clean, toxic = self.rates * [[1 - self.toxic_share], [self.toxic_share]]
        return np.where(self.suggests_toxic, toxic, clean) / (clean + toxic)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each vote bitmask."""
        voter_ids = np.arange(len(self.parents))
        fired = _unpack_votes(votes, len(voter_ids))
        probs = self.chances[:, voter_ids, fired[:, self.parents]]
        clean_loglik, toxic_loglik = np.log(np.where(fired, probs, 1 - probs)).sum(
            axis=2
        )
        return arrays.logistic(
            np.log(self.toxic_share / (1 - self.toxic_share))
            + toxic_loglik
            - clean_loglik
        )

    @classmethod
    def _most_likely(
        cls, fired: np.ndarray, weights: np.ndarray, suggests_toxic: np.ndarray
    ) -> LabelModel:
        """Run the M-step: estimate the parameters from the class membership `weights`."""
        voter_ids = np.arange(fired.shape[1])
        class_sizes = weights.sum(axis=1)
        states = np.array([1 - fired, fired], float)
        # Weighted text counts, indexed by [class, state of i, state of j, i, j].
        joint_counts = np.einsum(
            "cn,ani,bnj->cabij", weights, states, states, optimize=True
        )
        expected = joint_counts.sum(axis=2, keepdims=True) * joint_counts.sum(
            axis=1, keepdims=True
        )
        expected /= np.maximum(class_sizes, 1e-12).reshape(2, 1, 1, 1, 1)
        mutual_info = (
            joint_counts * np.log((joint_counts + 1e-12) / (expected + 1e-12))
        ).sum(axis=(0, 1, 2))
        covariance = (joint_counts - expected)[:, 1, 1].sum(axis=0)
        std = np.sqrt(np.maximum(np.diag(covariance), 1e-12))

        prior = np.where([~suggests_toxic, suggests_toxic], *_PRIOR_RATES)
        rates = (weights @ fired + _PRIOR_TEXTS * prior) / (
            class_sizes[:, None] + _PRIOR_TEXTS
        )
        parents = _maximum_spanning_tree(mutual_info)
        abstain_counts, fire_counts = joint_counts[
            :, :, :, voter_ids, parents
        ].transpose(1, 0, 3, 2)
        probs = (fire_counts + _PRIOR_TEXTS * rates[:, :, None]) / (
            fire_counts + abstain_counts + _PRIOR_TEXTS
        )
        probs[:, 0] = rates[:, 0, None]
        toxic_share = (class_sizes[1] + 0.1 * _PRIOR_TEXTS) / (
            class_sizes.sum() + _PRIOR_TEXTS
        )
        return cls(
            toxic_share,
            suggests_toxic,
            rates,
            covariance / np.outer(std, std),
            parents,
            probs,
        )


def _unpack_votes(votes: np.ndarray, num_voters: int) -> np.ndarray:
    return votes[:, None] >> np.arange(num_voters) & 1


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in a maximum spanning tree rooted at voter 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), int)
    unvisited = np.arange(1, len(weights))
    while len(unvisited):
        next_node = unvisited[weights[unvisited, parents[unvisited]].argmax()]
        unvisited = unvisited[unvisited != next_node]
        parents[
            unvisited[
                weights[unvisited, next_node] > weights[unvisited, parents[unvisited]]
            ]
        ] = next_node
    return parents
