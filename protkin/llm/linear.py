"""Train linear classifiers on sparse feature vectors."""

from collections.abc import Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np

_SVM_EPOCHS = 6
# Additive smoothing applied to per-class feature totals before taking their log ratio.
_SMOOTHING = 0.3


class SparseVector(NamedTuple):
    """A feature vector stored as the unique indices of its non-zero entries and their values."""

    positions: np.ndarray
    values: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_logistic(
    examples: Sequence[SparseVector],
    labels: Sequence[int],
    shape: tuple[int, int],
    epochs: int = 6,
) -> np.ndarray:
    """Fit multinomial logistic regression with SGD. Return weights of shape (features, classes)."""
    weights = np.zeros(shape)
    rng = np.random.default_rng(0)
    for epoch in range(1, epochs + 1):
        for i in rng.permutation(len(examples)):
            positions, values = examples[i]
            error = softmax(values @ weights[positions])
            error[labels[i]] -= 1
            weights[positions] -= 0.3 / epoch * values[:, None] * error
    return weights


def fit_svm(
    examples: Sequence[SparseVector], signs: np.ndarray, num_features: int
) -> np.ndarray:
    """Fit a linear SVM, calibrated so that its margins are log odds.

    Calibration uses Platt scaling, fitted to the margins of a holdout set (every fourth example)
    under an SVM trained on the remaining examples.
    """
    is_holdout = np.arange(len(examples)) % 4 == 3
    split_weights = _train_svm(
        list(compress(examples, ~is_holdout)), signs[~is_holdout], num_features
    )
    holdout = compress(examples, is_holdout)
    margins = signs[is_holdout] * [
        split_weights[positions] @ values for positions, values in holdout
    ]
    scales = np.geomspace(1, 32, 41)[:, None]
    label_smoothing = 1 / (len(examples) / 2 + 2)
    losses = np.logaddexp(0, -scales * margins) + label_smoothing * scales * margins
    return (
        _train_svm(examples, signs, num_features) * scales[losses.sum(axis=1).argmin()]
    )


def _train_svm(
    examples: Sequence[SparseVector], signs: np.ndarray, num_features: int
) -> np.ndarray:
    """Minimize the squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Both classes are weighted equally, regardless of size. Features are scaled by the absolute log
    ratio of their class means (Wang and Manning, 2012), so that a few discriminative features are
    not outweighed by the many that both classes share.
    """
    labels = (signs > 0).astype(int)
    class_counts = np.bincount(signs > 0, minlength=2)
    means = np.full((2, num_features), _SMOOTHING / max(class_counts.min(), 1))
    for (positions, values), label in zip(examples, labels):
        means[label, positions] += values / class_counts[label]
    feature_scales = np.abs(np.log(means[1] / means[0]))
    scaled_examples = [
        (positions, values * feature_scales[positions])
        for positions, values in examples
    ]
    squared_norms = np.array([values @ values for _, values in scaled_examples])
    regularization = (
        (squared_norms.mean() + 1e-9) * class_counts[labels] / len(examples)
    )
    weights = np.zeros(num_features)
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    for _ in range(_SVM_EPOCHS):
        for i in rng.permutation(len(examples)):
            (positions, values), sign = scaled_examples[i], signs[i]
            gradient = (
                sign * (weights[positions] @ values) - 1 + duals[i] * regularization[i]
            )
            if step := max(
                -gradient / (squared_norms[i] + regularization[i]), -duals[i]
            ):
                duals[i] += step
                weights[positions] += step * sign * values
    return weights * feature_scales
