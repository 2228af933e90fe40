"""A random forest of regression trees, grown level by level and vectorised across trees."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hazardcast.models.base import Model
from hazardcast.models.subset_forest import SubsetForest
from hazardcast.models.trees import Bootstrap, LevelSplits

# Training batch size as trees * rows * subsets, large enough to fill the node batches.
_SUBSET_DRAW_BATCH_SIZE = 2**22


class Layer(NamedTuple):
    """The nodes at one depth across all trees. The next layer holds their left, then right children."""

    mean: np.ndarray
    is_cut: np.ndarray
    cut_column: np.ndarray
    cut_threshold: np.ndarray


@dataclass(frozen=True)
class ForestFit:
    """A fitted forest and its feature importances, as shares of the training error reduction."""

    layers: list[Layer]
    importances: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        n_trees = len(self.layers[0].mean)
        node, row = np.divmod(np.arange(n_trees * len(x)), len(x))
        totals = np.zeros(len(x))
        for mean, is_split, feature, threshold in self.layers:
            is_active = is_split[node]
            totals += np.bincount(row, mean[node] * ~is_active, minlength=len(x))
            row = row.compress(is_active)
            split_idx = np.cumsum(is_split)[node.compress(is_active)] - 1
            node = split_idx + len(feature) * (
                x[row, feature[split_idx]] > threshold[split_idx]
            )
        return totals / n_trees


@dataclass(frozen=True)
class Forest(Model):
    """Fully grown trees on bootstrap samples, evaluating every feature and threshold at each node."""

    trees: int = 40
    seed: int = 9

    name = "forest"
    summary = {"importances": "array<double>"}

    def fit(self, x: np.ndarray, y: np.ndarray) -> ForestFit:
        samples, tie_breakers = self._draw(*x.shape)
        # Drop constant features, which cannot be split on. If all are constant, keep the first.
        nonconstant = (
            np.flatnonzero(np.ptp(x, axis=0))
            if np.ptp(x, axis=0).any()
            else np.array([0])
        )
        data = Bootstrap(x[:, nonconstant], y, samples)
        tie_breakers = tie_breakers[:, nonconstant]
        nodes = data.roots
        tree_idx = np.arange(self.trees)
        layers, gains = [], np.zeros(x.shape[1])
        while len(tree_idx):
            level = LevelSplits(data, nodes)
            best_feature = (level.gain * tie_breakers[tree_idx]).argmax(axis=1)
            gain = level.gain[np.arange(len(tree_idx)), best_feature]
            gains += np.bincount(nonconstant[best_feature], gain, minlength=len(gains))
            internal_nodes = np.flatnonzero(gain)
            threshold, nodes = level.split(internal_nodes, best_feature[internal_nodes])
            tree_idx = np.tile(tree_idx[internal_nodes], 2)
            layers.append(
                Layer(
                    level.mean,
                    gain > 0,
                    nonconstant[best_feature[internal_nodes]],
                    threshold,
                )
            )
        return ForestFit(layers, gains / (gains.sum() or 1.0))

    def predict_subsets(
        self, x: np.ndarray, y: np.ndarray, x_test: np.ndarray
    ) -> np.ndarray:
        samples, tie_breakers = self._draw(*x.shape)
        forest = SubsetForest(x, y, x_test)
        trees_per_batch = max(1, _SUBSET_DRAW_BATCH_SIZE // (len(y) * 2 ** x.shape[1]))
        for start in range(0, self.trees, trees_per_batch):
            batch = slice(start, start + trees_per_batch)
            forest.add_trees(samples[batch], tie_breakers[batch])
        return forest.sums() / self.trees

    def _draw(self, n_rows: int, n_features: int) -> tuple[np.ndarray, np.ndarray]:
        """Draw each tree's bootstrap sample and its weights for breaking ties between features."""
        rng = np.random.default_rng(self.seed)
        samples = rng.integers(n_rows, size=(self.trees, n_rows))
        return samples, 1 + 1e-9 * rng.random((self.trees, n_features))
