"""Weak supervision from labeler votes, without ground-truth labels (Dawid and Skene, 1979).

Each labeler votes 1 or -1, or abstains with 0. Expectation-maximisation estimates each labeler's
reliability from how often they agree, which gives every example a soft label. A logistic classifier
is then trained on these labels, using the votes and extra features that no labeler uses.

Examples with identical votes and features are equivalent for both models, so Spark aggregates them
into exact counts per pattern. The number of patterns is bounded by the number of labelers and
features, not by the data size.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

# Reliability prior, expressed as pseudo-counts: 8 correct votes out of 10.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 10
_RELIABILITY_RANGE = (0.6, 0.99)
_L2_PENALTY = 5.0
_MAX_STEPS, _TOLERANCE = 500, 1e-7


class VoteClassifier(NamedTuple):
    """Each labeler's estimated reliability, and the classifier's weight for each input column."""

    reliabilities: dict[str, float]
    weights: dict[str, float]
    bias: float

    def probability(self) -> Column:
        """Return the positive-class probability given a row's votes and features."""
        terms = (
            col(name).cast("int") * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.bias))))


def fit_vote_classifier(
    examples: DataFrame,
    labelers: Sequence[str],
    feature_cols: Sequence[str],
    base_rate: float = 0.3,
) -> VoteClassifier:
    """Fit a classifier on examples with one vote column per labeler and boolean feature columns.

    `base_rate` is the prior probability that an example is positive when all labelers abstain.
    With no examples, the classifier falls back to an equally weighted vote.
    """
    input_cols = [*labelers, *feature_cols]
    patterns = sorted(examples.groupBy(*input_cols).count().collect())
    pattern_matrix = np.array(patterns, float).reshape(-1, len(input_cols) + 1)
    votes = pattern_matrix[:, : len(labelers)]
    counts = pattern_matrix[:, -1]

    reliabilities = _estimate_reliabilities(votes, counts)
    features = np.column_stack([pattern_matrix[:, :-1], np.ones(len(pattern_matrix))])
    label_model_weights = np.concatenate(
        [_logit(reliabilities), np.zeros(len(feature_cols)), [_logit(base_rate)]]
    )
    # Examples where all labelers abstain are unlabelled and get zero training weight. Predictions
    # for them rely on the learned feature weights.
    labelled_counts = counts * votes.any(axis=1)
    prior_weights = label_model_weights.copy()
    prior_weights[: len(labelers)] = _logit(_PRIOR_RELIABILITY)
    *weights, bias = _fit_logistic_regression(
        features,
        _sigmoid(features @ label_model_weights),
        labelled_counts,
        prior_weights,
    ).tolist()
    reliability_by_labeler = dict(zip(labelers, reliabilities.tolist()))
    return VoteClassifier(reliability_by_labeler, dict(zip(input_cols, weights)), bias)


def _estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate reliabilities by EM, alternately updating soft labels and labeler accuracies."""
    # Ignore patterns with a single vote, which carry no information about agreement.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        positive_prob = _sigmoid(votes @ _logit(reliabilities))
        expected_correct = (counts * positive_prob) @ (votes > 0) + (
            counts * (1 - positive_prob)
        ) @ (votes < 0)
        accuracy = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ abs(votes) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(accuracy, *_RELIABILITY_RANGE)
        if abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit weights to soft labels by damped Newton steps, with L2 regularisation towards `prior`."""
    weights = prior
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + _L2_PENALTY * (
            weights - prior
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(prior)), gradient)
        weights = weights - step / max(abs(step).max(), 1)
        if abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
