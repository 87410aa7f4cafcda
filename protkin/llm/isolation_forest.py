"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008)."""

import numpy as np

_MAX_DEPTH = 12


def _expected_depth(size: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``size`` points."""
    return (
        2 * (np.log(size - 1) + np.euler_gamma - 1 + 1 / size)
        if size > 2
        else size // 2
    )


class IsolationForest:
    """An ensemble of random trees, each built on up to ``max_samples`` of the ``points``.

    Each split samples a feature according to ``feature_probs`` and a uniform threshold within the
    node's region of the bounding box from ``low`` to ``high``. The box may be wider than the data,
    so a distant outlier reaches an empty leaf even if that feature is constant in the training set.
    """

    def __init__(
        self,
        points: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        feature_probs: np.ndarray,
        num_trees: int = 100,
        max_samples: int = 256,
    ) -> None:
        rng = np.random.default_rng(0)
        sample_size = min(max_samples, len(points))
        # Roots are stored first and siblings are adjacent. A leaf points to itself as its child.
        nodes = [
            (rng.choice(points, sample_size, replace=False), low, high, 0)
            for _ in range(num_trees)
        ]
        node_table = []
        for node_id, (samples, lower, upper, depth) in enumerate(nodes):
            if len(samples) <= 1 or depth == _MAX_DEPTH:
                node_table.append(
                    (0, np.inf, node_id, depth + _expected_depth(len(samples)))
                )
                continue
            feature = rng.choice(len(feature_probs), p=feature_probs)
            threshold = rng.uniform(lower[feature], upper[feature])
            node_table.append((feature, threshold, len(nodes), 0.0))
            is_above = samples[:, feature] > threshold
            feature_mask = np.arange(len(feature_probs)) == feature
            nodes.append(
                (
                    samples[~is_above],
                    lower,
                    np.where(feature_mask, threshold, upper),
                    depth + 1,
                )
            )
            nodes.append(
                (
                    samples[is_above],
                    np.where(feature_mask, threshold, lower),
                    upper,
                    depth + 1,
                )
            )
        self._feature, self._cut, self._child, self._path_length = map(
            np.array, zip(*node_table)
        )
        self._trees = num_trees
        self._usual_length = _expected_depth(sample_size)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores, from near 0 (typical) to 1 (isolated immediately)."""
        nodes = np.tile(np.arange(self._trees), (len(points), 1))
        for _ in range(_MAX_DEPTH):
            values = np.take_along_axis(points, self._feature[nodes], axis=1)
            nodes = self._child[nodes] + (values > self._cut[nodes])
        return 2 ** (-self._path_length[nodes].mean(axis=1) / self._usual_length)
