"""A generative label model that estimates the accuracy of noisy voters and infers document labels from their votes.

Each voter (labelling function) either votes for a fixed class or abstains. Given the latent class, each voter has its
own firing probability (Dawid and Skene, 1979), which may depend on whether one other voter fired; these dependencies
form a Chow-Liu tree (Chow and Liu, 1968). Expectation-maximisation needs only the count of each vote pattern. Spark
computes the counts over all documents, so the fit uses the full corpus while the size of the collected result is
bounded by the number of voters.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import getbit, lit, when

from tillhouse.llm.logistic import sigmoid, to_probability

MAX_VOTERS = 20

# Smoothing prior: each voter starts with one pseudo-vote that is correct with this probability.
_PRIOR_ACCURACY = 0.8
_MIN_CORRELATION = 0.05
_STRUCTURE_STEPS = 4
_MAX_STEPS = 200
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    `firing[voter, parent fired, true class]` is the probability that a voter fires. Root voters have parent -1.
    `accuracies` holds the fraction of each voter's votes that are correct, and `correlations` holds the correlation of
    each dependent pair conditional on the true class.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: dict[str, float]
    correlations: dict[tuple[str, str], float]

    def posterior(self, votes: Column) -> Column:
        """Return the probability of class 1 given a vote bitmask, where bit `i` is set if voter `i` fired."""
        log_odds = lit(float(np.log(self.prior / (1 - self.prior))))
        for voter, (parent, log_ratios) in enumerate(
            zip(self.parents.tolist(), _log_likelihood_ratios(self.firing))
        ):
            parent_fired = getbit(votes, lit(parent)) if parent >= 0 else 0
            log_odds += lit(log_ratios.tolist())[
                2 * parent_fired + getbit(votes, lit(voter))
            ]
        return to_probability(log_odds)


def vote_pattern(conditions: Sequence[Column]) -> Column:
    """Encode one condition per voter as a vote bitmask. Null counts as an abstention."""
    return sum(
        when(condition, 1 << voter).otherwise(0)
        for voter, condition in enumerate(conditions)
    )


def fit_label_model(
    voters: Mapping[str, int],
    votes_df: DataFrame,
    labelled_df: DataFrame | None = None,
    correlated: bool = False,
) -> LabelModel:
    """Fit a label model to the `votes` of all rows. `voters` maps each name, in bit order, to the class it votes for.

    `labelled_df` optionally provides (`votes`, `label`) for documents with known labels. These are upweighted to match
    the total weight of all other rows, which anchors the latent class to its intended meaning at any corpus size.
    """
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(f"there must be between 1 and {MAX_VOTERS} voters")
    train_df = votes_df.select("votes", lit(-1.0).alias("label"))
    train_df = (
        train_df
        if labelled_df is None
        else train_df.union(labelled_df.select("votes", "label"))
    )
    patterns, labels, counts = (
        np.array(sorted(train_df.groupBy("votes", "label").count().collect()))
        .reshape(-1, 3)
        .T
    )
    fired = (
        patterns.astype(np.int32)[:, None] >> np.arange(len(voters), dtype=np.int32) & 1
    ).astype(np.int8)
    is_labelled = labels >= 0
    weights = np.where(
        is_labelled,
        counts * max(1, counts[~is_labelled].sum() / max(1, counts[is_labelled].sum())),
        counts,
    )

    classes = np.array(list(voters.values()))
    posterior = np.where(
        is_labelled, labels, sigmoid(2.0 * (fired @ (2 * classes - 1)))
    )
    # Learn the dependencies first; otherwise the fit would treat agreement between correlated voters as ground truth.
    for _ in range(_STRUCTURE_STEPS if correlated else 1):
        parents = (
            _dependency_tree(fired, _class_weights(counts, posterior))
            if correlated
            else np.full(len(voters), -1)
        )
        prior, firing_probs, posterior = _expectation_maximisation(
            fired, weights, posterior, is_labelled, classes, parents
        )

    class_weights = _class_weights(counts, posterior)
    names = list(voters)
    vote_counts = fired.T @ class_weights.T + _prior_votes(classes)
    accuracies = vote_counts[np.arange(len(names)), classes] / vote_counts.sum(axis=1)
    correlations = {
        (names[parent], names[voter]): _correlation(
            _joint_counts(fired[:, parent], fired[:, voter], class_weights)
        )
        for voter, parent in enumerate(parents)
        if parent >= 0
    }
    return LabelModel(
        prior,
        parents,
        firing_probs,
        dict(zip(names, accuracies.tolist())),
        correlations,
    )


def _expectation_maximisation(
    fired: np.ndarray,
    weights: np.ndarray,
    posterior: np.ndarray,
    is_labelled: np.ndarray,
    classes: np.ndarray,
    parents: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run EM from `posterior` and return the prior, the firing probabilities and each pattern's class 1 posterior."""
    parent_fired = np.where(parents >= 0, fired[:, parents], 0)
    states = 2 * parent_fired + fired
    voters = np.arange(len(parents))
    for _ in range(_MAX_STEPS):
        class_weights = _class_weights(weights, posterior)
        prior = (class_weights[1].sum() + 1) / (class_weights.sum() + 2)
        counts = np.array(
            [
                _joint_counts(parent_fired[:, voter], fired[:, voter], class_weights)
                for voter in voters
            ]
        )
        marginal_probs = (counts[:, :, 1].sum(axis=1) + _prior_votes(classes)) / (
            class_weights.sum(axis=1) + 2
        )
        firing_probs = (counts[:, :, 1] + marginal_probs[:, None]) / (
            counts.sum(axis=2) + 1
        )
        log_odds = np.log(prior / (1 - prior)) + _log_likelihood_ratios(firing_probs)[
            voters, states
        ].sum(axis=1)
        posterior, prev_posterior = (
            np.where(is_labelled, posterior, sigmoid(log_odds)),
            posterior,
        )
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            break
    return float(prior), firing_probs, posterior


def _log_likelihood_ratios(firing_probs: np.ndarray) -> np.ndarray:
    """Return log-likelihood ratios for class 1, indexed by voter and `2 * parent_fired + fired`."""
    log_likelihoods = np.log(
        np.maximum(np.stack([1 - firing_probs, firing_probs], axis=2), 1e-15)
    )
    return (log_likelihoods[..., 1] - log_likelihoods[..., 0]).reshape(-1, 4)


def _prior_votes(classes: np.ndarray) -> np.ndarray:
    return np.where(
        classes[:, None] == np.arange(2), _PRIOR_ACCURACY, 1 - _PRIOR_ACCURACY
    )


def _class_weights(weights: np.ndarray, posterior: np.ndarray) -> np.ndarray:
    return np.array([weights * (1 - posterior), weights * posterior])


def _joint_counts(
    fired_a: np.ndarray, fired_b: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    """Return expected document counts indexed by [`fired_a`, `fired_b`, true class]."""
    return np.stack(
        [np.bincount(2 * fired_a + fired_b, weights, 4) for weights in class_weights],
        axis=1,
    ).reshape(2, 2, 2)


def _expected_joint_counts(joint: np.ndarray) -> np.ndarray:
    return (
        joint.sum(axis=1, keepdims=True)
        * joint.sum(axis=0, keepdims=True)
        / (joint.sum(axis=(0, 1)) + 1e-9)
    )


def _correlation(joint: np.ndarray) -> float:
    class_totals = joint.sum(axis=(0, 1)) + 1e-9
    variances = [
        (joint.sum(axis=axis).prod(axis=0) / class_totals).sum() for axis in (0, 1)
    ]
    return float(
        (joint - _expected_joint_counts(joint))[1, 1].sum()
        / (np.sqrt(np.prod(variances)) + 1e-9)
    )


def _dependency_tree(fired: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    """Return parents in the forest maximising conditional mutual information, omitting weak or insignificant edges."""
    n_voters = fired.shape[1]
    mutual_info = np.zeros((n_voters, n_voters))
    for i, j in combinations(range(n_voters), 2):
        joint = _joint_counts(fired[:, i], fired[:, j], class_weights) + 1e-9
        if abs(_correlation(joint)) >= _MIN_CORRELATION:
            mutual_info[i, j] = mutual_info[j, i] = (
                joint * np.log(joint / _expected_joint_counts(joint))
            ).sum()
    parents = np.full(n_voters, -1)
    visited = np.arange(n_voters) == 0
    while not visited.all():
        edge_weights = np.where(np.outer(visited, ~visited), mutual_info, -np.inf)
        parent, voter = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        visited[voter] = True
        if mutual_info[parent, voter] > np.log(class_weights.sum() + 2):
            parents[voter] = parent
    return parents
