"""Weak supervision from noisy labeler votes (Dawid and Skene, 1979; Ratner et al., 2016).

The label model and the classifier are both fitted on one row per distinct vote pattern and its
count, so their cost does not depend on the number of candidates in the corpus.
"""

from typing import NamedTuple

import numpy as np

from protkin.llm.linear import sigmoid

# Weight of the prior on each rate, as a pseudo-count of candidates.
_PRIOR_STRENGTH = 30
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


class LabelModelParams(NamedTuple):
    """The positive class prior (``share``) and each labeler's true and false positive rates."""

    share: float
    on_true: np.ndarray
    on_false: np.ndarray

    def log_odds(self) -> np.ndarray:
        """Return the positive-class log odds if no labeler fires, then each labeler's weight."""
        abstain_log_ratios = np.log1p(-self.on_true) - np.log1p(-self.on_false)
        bias = np.log(self.share / (1 - self.share)) + abstain_log_ratios.sum()
        return np.append(
            bias, np.log(self.on_true / self.on_false) - abstain_log_ratios
        )

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each vote pattern."""
        weights = self.log_odds()
        return sigmoid(weights[0] + votes @ weights[1:])


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, prior: LabelModelParams
) -> LabelModelParams:
    """Fit the label model by expectation-maximisation, assuming conditionally independent labelers.

    A labeler cannot flip the polarity it has in the ``prior``; at worst it is ignored. Its true
    positive rate is also capped at ten times the prior rate. This prevents a large cluster of
    similar false positives from being learned as the positive class.
    """
    is_positive_labeler = prior.on_true >= prior.on_false
    params = prior

    def estimate_rate(
        weights: np.ndarray, observed: np.ndarray, prior_rate: np.ndarray
    ) -> np.ndarray:
        return (weights @ observed + _PRIOR_STRENGTH * prior_rate) / (
            weights.sum() + _PRIOR_STRENGTH
        )

    for _ in range(_MAX_ITERATIONS):
        posteriors = params.posteriors(votes)
        tpr = np.minimum(
            estimate_rate(counts * posteriors, votes, prior.on_true), 10 * prior.on_true
        )
        fpr = estimate_rate(counts * (1 - posteriors), votes, prior.on_false)
        fpr = np.where(is_positive_labeler == (tpr >= fpr), fpr, tpr)
        params = LabelModelParams(
            float(estimate_rate(counts, posteriors, prior.share)), tpr, fpr
        )
        if np.allclose(params.posteriors(votes), posteriors, rtol=0, atol=_TOLERANCE):
            break
    return params


def fit_soft_label_classifier(
    features: np.ndarray,
    posteriors: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression on soft labels by damped Newton steps; the first weight is the bias.

    Weights are L2-regularised towards ``prior_weights``, which therefore determine the predictions
    for unseen patterns.
    """
    design = np.column_stack([np.ones(len(features)), features])
    weights = prior_weights.copy()
    for _ in range(_MAX_ITERATIONS):
        predicted = sigmoid(design @ weights)
        gradient = (
            design.T @ (counts * (predicted - posteriors)) + weights - prior_weights
        )
        hessian = design.T * (counts * predicted * (1 - predicted)) @ design + np.eye(
            len(prior_weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
