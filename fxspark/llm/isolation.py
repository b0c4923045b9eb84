"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from typing import NamedTuple

import numpy as np

from fxspark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class IsolationForest(NamedTuple):
    """Array-backed forest, one row per tree. Node 1 is the root; node n has children 2n and 2n + 1.

    A point goes right if its value for the node's feature exceeds the split threshold. Thresholds
    at and below a leaf are infinite, so every traversal reaches the bottom level, where
    `path_lengths` stores the leaf's path length normalized by the average path length.
    """

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, tree_size: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on a random subsample of up to `tree_size` points."""
        rng = np.random.default_rng(seed)
        sample_size = min(tree_size, len(points))
        max_depth = max(sample_size - 1, 0).bit_length()
        shape = trees, 2**max_depth
        forest = cls(np.zeros(shape, np.intp), np.full(shape, np.inf), np.ones(shape))

        def split_node(tree: int, node: int, depth: int, samples: np.ndarray) -> None:
            low = samples.min(axis=0)
            high = samples.max(axis=0)
            candidate_features = np.flatnonzero(low < high)
            if depth == max_depth or not len(candidate_features):
                path_length = (depth + _average_depth(len(samples))) / _average_depth(
                    sample_size
                )
                forest.path_lengths[
                    tree, (node << max_depth - depth) - 2**max_depth
                ] = path_length
                return
            feature = candidate_features[rng.integers(len(candidate_features))]
            threshold = rng.uniform(low[feature], np.nextafter(high[feature], -np.inf))
            forest.features[tree, node], forest.splits[tree, node] = feature, threshold
            right_mask = samples[:, feature] > threshold
            split_node(tree, 2 * node, depth + 1, samples[~right_mask])
            split_node(tree, 2 * node + 1, depth + 1, samples[right_mask])

        for tree in range(trees if sample_size > 1 else 0):
            split_node(tree, 1, 0, rng.choice(points, sample_size, replace=False))
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score: up to about 0.5 for inliers, near 1 for outliers."""
        row_indices = np.arange(len(points))
        num_leaves = self.splits.shape[1]
        total_path_length = np.zeros(len(points))
        for features, splits, path_lengths in zip(*self):
            nodes = np.ones(len(points), np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    points[row_indices, features[nodes]] > splits[nodes]
                )
            total_path_length += path_lengths[nodes - num_leaves]
        return 2 ** (-total_path_length / len(self.splits))


def _average_depth(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of `num_points` points."""
    return float(2 * np.sum(1 / np.arange(2, num_points + 1)))
