"""A generative model of voter (labeling function) outputs on non-toxic and toxic texts.

Given the latent class, each voter may depend on one other voter. These dependencies form the tree that
maximizes conditional mutual information (Chow and Liu, 1968), so correlated voters are not
double-counted. Expectation-maximization fits the tree and its probability tables to the vote pattern counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.learning import sigmoid

# Per-class pseudocount and prior voter firing rates. This smoothing keeps every probability above zero.
_PRIOR_PSEUDOCOUNT = 1.0
_PRIOR_RATES = (0.01, 0.2)


@dataclass(frozen=True)
class LabelModel:
    """``joint[y, i, a, j, b]`` is the probability of class y with voter i in state a and voter j in state b."""

    joint: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each voter: the fraction of the texts it flags that are toxic."""
        firing_probs = self._single()[:, :, 1]
        return firing_probs[1] / firing_probs.sum(axis=0)

    @property
    def recalls(self) -> np.ndarray:
        """The recall of each voter: the fraction of toxic texts that it flags."""
        toxic_probs = self._single()[1]
        return toxic_probs[:, 1] / toxic_probs.sum(axis=1)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between voters, controlling for the class."""
        firing_probs = self._single()[:, :, 1]
        class_probs = self._classes()[:, None, None]
        covariance = (
            self.joint[:, :, 1, :, 1]
            - firing_probs[:, :, None] * firing_probs[:, None, :] / class_probs
        ).sum(axis=0)
        return covariance / np.sqrt(
            np.outer(covariance.diagonal(), covariance.diagonal())
        )

    @property
    def parents(self) -> dict[int, int]:
        """The parent of each voter in the Chow-Liu tree, excluding the root (voter 0)."""
        independent_joint = np.einsum(
            "yia,yjb,y->yiajb", self._single(), self._single(), 1 / self._classes()
        )
        mutual_information = (
            self.joint * np.log(np.maximum(self.joint, 1e-300) / independent_joint)
        ).sum(axis=(0, 2, 4))
        parents: dict[int, int] = {}
        while unvisited := [
            voter for voter in range(1, len(mutual_information)) if voter not in parents
        ]:
            edges = ((child, parent) for child in unvisited for parent in (0, *parents))
            child, parents[child] = max(edges, key=mutual_information.__getitem__)
        return parents

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each vote bitmask."""
        votes = _votes(vote_masks, self.joint.shape[1])
        marginals = self._single()
        log_likelihood = np.log(marginals[:, 0, votes[:, 0]])
        for child, parent in self.parents.items():
            log_conditionals = np.log(
                self.joint[:, child, :, parent, :] / marginals[:, None, parent, :]
            )
            log_likelihood += log_conditionals[:, votes[:, child], votes[:, parent]]
        return sigmoid(log_likelihood[1] - log_likelihood[0])

    def _single(self) -> np.ndarray:
        return self.joint[:, :, :, 0, :].sum(axis=3)

    def _classes(self) -> np.ndarray:
        return self._single()[:, 0].sum(axis=1)


def fit_label_model(
    vote_masks: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    initial_precisions: Sequence[float],
    steps: int = 50,
) -> LabelModel:
    """Fit the label model to the text ``counts`` per vote bitmask and label. A NaN label means the class is unknown."""
    votes = _votes(vote_masks, len(initial_precisions))
    one_hot_votes = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * len(initial_precisions))
        .astype(float)
    )
    pseudocounts = (
        np.array(
            [
                _independent_vote_joint(len(initial_precisions), rate)
                for rate in _PRIOR_RATES
            ]
        )
        * _PRIOR_PSEUDOCOUNT
    )
    posteriors = 1 - (1 - votes * np.array(initial_precisions)).prod(axis=1)
    for _ in range(steps):
        toxic_probs = np.where(np.isnan(labels), posteriors, labels)
        expected_counts = np.array(
            [
                (one_hot_votes.T * (counts * probs)) @ one_hot_votes
                for probs in (1 - toxic_probs, toxic_probs)
            ]
        )
        model = LabelModel(
            (expected_counts.reshape(pseudocounts.shape) + pseudocounts)
            / (counts.sum() + 2 * _PRIOR_PSEUDOCOUNT)
        )
        posteriors, previous_posteriors = model.posterior(vote_masks), posteriors
        if np.allclose(posteriors, previous_posteriors, atol=1e-4):
            break
    return model


def _votes(vote_masks: np.ndarray, num_voters: int) -> np.ndarray:
    return vote_masks[:, None] >> np.arange(num_voters) & 1


def _independent_vote_joint(num_voters: int, rate: float) -> np.ndarray:
    state_probs = np.array([1 - rate, rate])
    same_voter = np.eye(num_voters)[:, None, :, None]
    return np.where(
        same_voter,
        np.diag(state_probs)[:, None, :],
        np.outer(state_probs, state_probs)[:, None, :],
    )
