"""Estimate the accuracy of noisy labelling functions from their agreement alone.

Each labelling function votes 1 or -1, or abstains with 0, and has its own accuracy. The
accuracies are fitted by expectation-maximisation (Dawid and Skene, 1979). This needs only the
count of each vote pattern, which Spark aggregates over all rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from basketworks.llm.ftrl import logistic

# Ten functions give at most 59,049 vote patterns, which bounds the rows collected to the driver.
MAX_LABELLING_FUNCTIONS = 10

# Prior accuracy of a labelling function, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTE_COUNT = 10.0
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior and each labelling function's accuracy, excluding abstentions."""

    prior: float
    accuracies: dict[str, float]

    def posterior(self) -> Column:
        """Return P(label = 1 | votes), reading columns named after the labelling functions."""
        weighted_votes = (
            col(name) * _log_odds(accuracy)
            for name, accuracy in self.accuracies.items()
        )
        return 1 / (1 + exp(-sum(weighted_votes, lit(_log_odds(self.prior)))))


def fit_label_model(votes: DataFrame, vote_cols: Sequence[str]) -> LabelModel:
    """Fit the label model on ``vote_cols``. Empty input falls back to the smoothing priors."""
    if len(vote_cols) > MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"At most {MAX_LABELLING_FUNCTIONS} labellers can be combined."
        )
    pattern_rows = votes.groupBy(*vote_cols).count().collect()
    frequency_table = np.array(sorted(pattern_rows), float).reshape(
        -1, len(vote_cols) + 1
    )
    patterns = frequency_table[:, :-1]
    counts = frequency_table[:, -1]
    total_votes = counts @ (patterns != 0)
    prior = 0.5
    accuracies = np.full(len(vote_cols), _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        weights = np.log(accuracies / (1 - accuracies))
        expected_positives = counts * logistic(_log_odds(prior) + patterns @ weights)
        expected_correct = expected_positives @ (patterns > 0) + (
            counts - expected_positives
        ) @ (patterns < 0)
        previous_params = np.append(accuracies, prior)
        accuracies = (expected_correct + _PRIOR_VOTE_COUNT * _PRIOR_ACCURACY) / (
            total_votes + _PRIOR_VOTE_COUNT
        )
        prior = (expected_positives.sum() + 2) / (counts.sum() + 3)
        if np.allclose(
            np.append(accuracies, prior), previous_params, rtol=0, atol=1e-9
        ):
            break
    return LabelModel(float(prior), dict(zip(vote_cols, accuracies.tolist())))


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
