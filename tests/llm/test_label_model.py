"""Test that the label model and logistic regression recover the true parameters of synthetic data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tests.tables import create_df
from tillhouse.llm.label_model import fit_label_model
from tillhouse.llm.logistic import Features, fit_logistic, sigmoid

# Labelling function name -> (class it votes for, firing rate on class 0, firing rate on class 1).
VOTERS = {
    "sharp": (1, 0.02, 0.8),
    "fair": (1, 0.1, 0.6),
    "poor": (1, 0.3, 0.4),
    "no": (0, 0.7, 0.1),
    "nay": (0, 0.5, 0.05),
}
CLASSES = {name: vote for name, (vote, *_) in VOTERS.items()}


def generate_votes() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    true_labels = (rng.random(20_000) < 0.3).astype(int)
    firing_rates = np.array([rates for _, *rates in VOTERS.values()]).T[true_labels]
    return true_labels, rng.random(firing_rates.shape) < firing_rates


def create_votes_df(spark, true_labels, vote_matrix):
    bitmasks = vote_matrix @ (1 << np.arange(vote_matrix.shape[1]))
    return create_df(
        spark,
        "votes int, truth int",
        list(zip(bitmasks.tolist(), true_labels.tolist())),
    )


def test_estimates_accuracies_and_posteriors_without_labels(spark):
    true_labels, vote_matrix = generate_votes()
    votes_df = create_votes_df(spark, true_labels, vote_matrix)
    model = fit_label_model(CLASSES, votes_df, correlated=True)
    expected = {
        name: (true_labels[vote_matrix[:, i]] == vote).mean()
        for i, (name, vote) in enumerate(CLASSES.items())
    }
    assert model.accuracies == pytest.approx(expected, abs=0.02)
    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.correlations == {}
    calibration_df = votes_df.groupBy(model.posterior(col("votes"))).agg(
        avg("truth"), count("*").alias("size")
    )
    assert all(
        abs(posterior - positive_rate) < 0.06
        for posterior, positive_rate, _ in calibration_df.filter("size > 300").collect()
    )


def test_duplicate_voter_is_detected_and_not_double_counted(spark):
    true_labels, vote_matrix = generate_votes()
    votes_df = create_votes_df(
        spark, true_labels, np.column_stack([vote_matrix, vote_matrix[:, 1]])
    )
    model = fit_label_model(CLASSES | {"echo": 1}, votes_df, correlated=True)
    assert max(model.correlations.items(), key=lambda item: item[1]) == (
        ("fair", "echo"),
        pytest.approx(1, abs=0.01),
    )
    baseline_model = fit_label_model(
        CLASSES, create_votes_df(spark, true_labels, vote_matrix)
    )
    posterior_diff = F.abs(
        model.posterior(col("votes")) - baseline_model.posterior(col("votes"))
    )
    assert votes_df.agg(avg(posterior_diff)).first()[0] < 0.02


def test_posterior_follows_votes_without_training_data(spark):
    model = fit_label_model(
        {"yes": 1, "no": 0}, create_df(spark, "votes int", []), correlated=True
    )
    abstain_score, yes_score, no_score = (
        spark.range(1)
        .select([model.posterior(lit(votes)) for votes in range(3)])
        .first()
    )
    assert no_score < abstain_score == pytest.approx(0.5) and yes_score > abstain_score


def test_logistic_regression_recovers_weights_from_soft_labels():
    values = np.random.default_rng(2).normal(size=(500, 3))
    features = Features.of_equal_length(np.indices(values.shape)[1], values, 4)
    weights = fit_logistic(
        features,
        sigmoid(values @ [2.0, -1.0, 0.5]),
        1e-6,
        default=np.array([0, 0, 0, 7.0]),
    )
    assert weights == pytest.approx([2, -1, 0.5, 7], abs=0.01)
