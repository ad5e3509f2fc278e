"""An isolation forest (Liu, Ting and Zhou, 2008) for features in the range [0, 1].

Split thresholds are drawn from a node's bounding box rather than from the range of its sample. A
feature that is constant in the sample can therefore still isolate a point with a different value.
"""

from collections import deque
from dataclasses import dataclass, replace
from math import log

import numpy as np

_SCORING_BATCH_SIZE = 512


@dataclass(frozen=True)
class IsolationForest:
    """All trees stored as flat node arrays. Siblings are adjacent, and a leaf points to itself."""

    trees: int
    features: np.ndarray
    splits: np.ndarray
    children: np.ndarray
    path_lengths: np.ndarray
    max_depth: int
    usual_length: float = 1.0

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        n_trees: int = 128,
        max_samples: int = 256,
        max_depth: int = 40,
        seed: int = 0,
    ) -> "IsolationForest":
        """Fit each tree on an independent random subsample of the points."""
        rng = np.random.default_rng(seed)
        n_points, n_features = points.shape
        root_bounds = np.array([np.zeros(n_features), np.ones(n_features)])
        samples = (
            points[rng.permutation(n_points)[:max_samples]] for _ in range(n_trees)
        )
        queue = deque((sample, root_bounds, 0) for sample in samples)
        nodes = []
        while queue:
            sample, bounds, depth = queue.popleft()
            if len(sample) == 0 or depth == max_depth:
                nodes.append(
                    (0, np.inf, len(nodes), depth + _average_path_length(len(sample)))
                )
                continue
            feature = rng.integers(n_features)
            threshold = rng.uniform(*bounds[:, feature])
            nodes.append((feature, threshold, len(nodes) + 1 + len(queue), 0.0))
            left = bounds.copy()
            right = bounds.copy()
            is_above = sample[:, feature] > threshold
            left[1, feature] = right[0, feature] = threshold
            queue += [
                (sample[~is_above], left, depth + 1),
                (sample[is_above], right, depth + 1),
            ]
        forest = cls(n_trees, *map(np.array, zip(*nodes)), max_depth)
        if not n_points:
            return forest
        return replace(
            forest, usual_length=float(np.median(forest._mean_lengths(points)))
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: about 0.5 for inliers, up to 1 for points isolated early."""
        return 2 ** -(self._mean_lengths(points) / self.usual_length)

    def _mean_lengths(self, points: np.ndarray) -> np.ndarray:
        lengths = np.empty(len(points))
        for start in range(0, len(points), _SCORING_BATCH_SIZE):
            batch = points[start : start + _SCORING_BATCH_SIZE]
            values = batch.ravel()
            row_offsets = np.arange(0, batch.size, batch.shape[1])[:, None]
            nodes = np.tile(np.arange(self.trees), (len(batch), 1))
            for _ in range(self.max_depth):
                is_above = (
                    values[row_offsets + self.features[nodes]] > self.splits[nodes]
                )
                nodes = self.children[nodes] + is_above
            lengths[start : start + len(batch)] = self.path_lengths[nodes].mean(axis=1)
        return lengths


def _average_path_length(n_points: int) -> float:
    """Return the expected number of splits needed to isolate one point among ``n_points``."""
    if n_points <= 2:
        return max(0, n_points - 1)
    return 2 * (log(n_points - 1) + np.euler_gamma - (n_points - 1) / n_points)
