"""Unsupervised probabilistic record linkage for customer accounts.

Implements the Fellegi-Sunter (1969) model. The u probabilities (field agreement among non-matches) are estimated from
random pairs; the m probabilities (agreement among matches) are fitted to the candidates by expectation maximisation.
Spark compares the pairs and counts the agreement patterns, of which there are at most a few thousand.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    exp,
    get,
    greatest,
    length,
    lit,
    lower,
    when,
)

log = logging.getLogger(__name__)

NAMES = ("first_name", "last_name")
CONTACTS = ("email", "phone")
FIELDS = (*NAMES, *CONTACTS, "country", "birth_date", "birth_country")

MISSING, DIFFERENT, SIMILAR, EQUAL = LEVELS = range(4)

# Prior pseudocounts of matching pairs for each agreement level.
_PRIOR_MATCHES = np.array([0.0, 1.0, 1.0, 8.0])
_PRIOR_NON_MATCHES = 0.5
_FIT_ITERATIONS = 50


def allowed_edits(name: Column) -> Column:
    """Return the maximum edit distance at which a name of equal or shorter length counts as similar to `name`."""
    return (length(name) / 3).cast("int")


def agreement_level(field: str) -> Column:
    """Return the agreement level of `field` between the `one` and `other` structs.

    Names count as similar if their edit distance is at most a third of the longer name's length.
    """
    left = lower(col("one")[field])
    right = lower(col("other")[field])
    level = when(left.isNull() | right.isNull(), MISSING).when(left == right, EQUAL)
    if field in NAMES:
        max_edits = greatest(allowed_edits(left), allowed_edits(right))
        level = level.when(
            call_function("levenshtein", left, right, max_edits) >= 0, SIMILAR
        )
    return level.otherwise(DIFFERENT)


@dataclass(frozen=True)
class LinkageModel:
    """Prior log odds that two random accounts match, and additive match weights per field and agreement level."""

    prior: float
    weights: dict[str, list[float]]

    def probability(self) -> Column:
        """Return the match probability for rows that have an agreement level column for every field."""
        match_weights = (
            get(lit(weights), field) for field, weights in self.weights.items()
        )
        return 1 / (1 + exp(-sum(match_weights, lit(self.prior))))


def fit_linkage(
    candidates: DataFrame, random_pairs: DataFrame, num_accounts: int
) -> LinkageModel:
    """Fit the model to agreement levels. Pairs outside the candidate set are assumed to be non-matches."""
    patterns, pair_counts = _count_patterns(candidates)
    u_probabilities = _estimate_level_probabilities(
        *_count_patterns(random_pairs), _PRIOR_NON_MATCHES
    )
    total_pairs = max(num_accounts * (num_accounts - 1) / 2, 1)

    expected_matches = np.zeros_like(pair_counts)
    prior = np.log(max(num_accounts / 100, 1) / total_pairs)
    for _ in range(_FIT_ITERATIONS):
        weights = np.log(
            _estimate_level_probabilities(patterns, expected_matches, _PRIOR_MATCHES)
            / u_probabilities
        )
        expected_matches = pair_counts / (
            1 + np.exp(-prior - (patterns * weights).sum(axis=(1, 2)))
        )
        prior = np.log(max(expected_matches.sum(), 1) / total_pairs)
    log.info(
        "about %.0f of %.0f candidate pairs match",
        expected_matches.sum(),
        pair_counts.sum(),
    )
    return LinkageModel(float(prior), dict(zip(FIELDS, weights.tolist())))


def _count_patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed agreement patterns, one-hot encoded as (pattern, field, level), and their pair counts."""
    pattern_counts = np.array(
        pairs.groupBy(*FIELDS).count().collect(), dtype=int
    ).reshape(-1, len(FIELDS) + 1)
    return np.eye(len(LEVELS))[pattern_counts[:, :-1]], pattern_counts[:, -1].astype(
        float
    )


def _estimate_level_probabilities(
    patterns: np.ndarray, pair_counts: np.ndarray, smoothing: np.ndarray | float
) -> np.ndarray:
    """Estimate each field's level probabilities over non-null pairs. `MISSING` gets 1 so that it carries no weight."""
    level_counts = np.tensordot(pair_counts, patterns, axes=1) + smoothing
    probabilities = level_counts / level_counts[:, DIFFERENT:].sum(
        axis=1, keepdims=True
    )
    probabilities[:, MISSING] = 1
    return probabilities
