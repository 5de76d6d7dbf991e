"""An array-backed isolation forest (Liu, Ting and Zhou, "Isolation forest", ICDM 2008).

Random splits isolate outliers in fewer steps than inliers. The original algorithm treats a point
outside the range of a node's sample like the sample's minimum or maximum, so it cannot detect
outliers far outside the training data. Here such a point exits the path early, with the
probability that a random split would have isolated it had it been in the sample.
"""

from dataclasses import dataclass

import numpy as np

_SAMPLES_PER_TREE = 256
_MAX_DEPTH = 8
_NUM_INTERNAL_NODES = 2**_MAX_DEPTH - 1


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per row of each array; node n has the children 2n+1 and 2n+2."""

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    # Path length assigned to the points that reach each leaf.
    length: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls, points: np.ndarray, num_trees: int = 200, seed: int = 0
    ) -> "IsolationForest":
        """Fit each tree on up to 256 sampled points. With no training data, all scores are equal."""
        rng = np.random.default_rng(seed)
        sample_size = min(_SAMPLES_PER_TREE, len(points))
        internal_shape = (num_trees, _NUM_INTERNAL_NODES)
        forest = cls(
            feature=np.zeros(internal_shape, np.int8),
            split=np.full(internal_shape, np.inf),
            low=np.full(internal_shape, -np.inf),
            high=np.full(internal_shape, np.inf),
            length=np.zeros((num_trees, _NUM_INTERNAL_NODES + 1)),
            usual_length=max(1.0, _average_path_length(sample_size)),
        )
        for tree_idx in range(num_trees):
            forest._grow_tree(
                tree_idx, points[rng.permutation(len(points))[:sample_size]], rng
            )
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. A shorter mean path length gives a higher score."""
        tree_idx = np.arange(len(self.feature))
        row_idx = np.arange(len(points))[:, None]
        node = np.zeros((len(points), len(tree_idx)), np.intp)
        reach_prob = np.ones(node.shape)
        path_length = np.zeros(node.shape)
        for depth in range(1, _MAX_DEPTH + 1):
            value = points[row_idx, self.feature[tree_idx, node]]
            low = self.low[tree_idx, node]
            high = self.high[tree_idx, node]
            overshoot = np.maximum(0, np.maximum(low - value, value - high))
            exit_prob = (
                reach_prob
                * overshoot
                / np.where(overshoot > 0, overshoot + high - low, 1)
            )
            path_length += exit_prob * depth
            reach_prob -= exit_prob
            node = 2 * node + 1 + (value > self.split[tree_idx, node])
        path_length += reach_prob * self.length[tree_idx, node - _NUM_INTERNAL_NODES]
        return 2 ** (-path_length.mean(axis=1) / self.usual_length)

    def _grow_tree(
        self, tree_idx: int, sample: np.ndarray, rng: np.random.Generator
    ) -> None:
        stack = [(0, 0, sample)]
        while stack:
            node, depth, points = stack.pop()
            if depth == _MAX_DEPTH or len(points) <= 1:
                # Nodes without a split route every point to the left child.
                leftmost_leaf = (node + 1) * 2 ** (_MAX_DEPTH - depth) - 1
                self.length[tree_idx, leftmost_leaf - _NUM_INTERNAL_NODES] = (
                    depth + _average_path_length(len(points))
                )
                continue
            feature = rng.integers(points.shape[1])
            values = points[:, feature]
            low, high = values.min(), values.max()
            split = rng.uniform(low, high)
            self.feature[tree_idx, node], self.split[tree_idx, node] = feature, split
            self.low[tree_idx, node], self.high[tree_idx, node] = low, high
            stack.append((2 * node + 1, depth + 1, points[values <= split]))
            stack.append((2 * node + 2, depth + 1, points[values > split]))


def _average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of `num_points` points."""
    return 2 * sum(1 / i for i in range(2, num_points + 1))
