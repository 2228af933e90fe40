"""The inner step of tree training: find and apply the best splits for a batch of nodes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Columns are scored in blocks of about this many cells so that they fit in the CPU cache.
_BLOCK_CELLS = 8192


class RaggedArray(NamedTuple):
    """One variable-length list per node, each a segment of the shared array ``items``."""

    items: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def packed(cls, items: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Build a ragged array from contiguous segments."""
        return cls(items, np.cumsum(sizes) - sizes, sizes)

    def take(self, nodes: np.ndarray) -> RaggedArray:
        """Return a contiguous copy of the given nodes' segments."""
        sizes = self.sizes[nodes]
        starts = np.cumsum(sizes) - sizes
        item_idx = np.repeat(self.starts[nodes] - starts, sizes) + np.arange(
            sizes.sum()
        )
        return RaggedArray(self.items.take(item_idx), starts, sizes)


class Bootstrap:
    """Bootstrap samples for several trees, with each column presorted.

    A draw is one row in one tree, indexed as ``row * n_trees + tree`` and weighted by how often the
    tree sampled that row. Its ``mass`` stores the weighted label and the weight as the real and
    imaginary parts of a complex number, so that one cumulative sum covers both.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, samples: np.ndarray):
        tree_ids = np.arange(len(samples))
        draws = (samples * len(tree_ids) + tree_ids[:, None]).ravel()
        weight = np.bincount(draws, minlength=samples.size)
        tree, row = np.nonzero(weight.reshape(len(y), len(tree_ids)).T)
        self.roots = RaggedArray.packed(row * len(tree_ids) + tree, np.bincount(tree))
        self.label = np.repeat(y, len(tree_ids))
        self.mass = weight * (self.label + 1j)

        order = np.argsort(x.T, axis=1, kind="stable")
        ranks = np.argsort(order, axis=1) + len(y) * np.arange(x.shape[1])[:, None]
        self.place = (ranks[:, :, None] * len(tree_ids) + tree_ids).reshape(
            x.shape[1], -1
        )
        self.place = self.place.astype(np.uint32)
        self.sorted_draw = (order[:, :, None] * len(tree_ids) + tree_ids).ravel()
        self.sorted_value = np.repeat(np.sort(x.T, axis=1), len(tree_ids))
        self.sorted_mass = self.mass[self.sorted_draw]


class LevelSplits:
    """The ``mean`` label of each node in a batch, and its best squared-error ``gain`` per column."""

    def __init__(self, data: Bootstrap, nodes: RaggedArray):
        ends = nodes.starts + nodes.sizes
        prefix_sums = np.cumulative_sum(
            data.mass.take(nodes.items), include_initial=True
        )
        node_sums = prefix_sums[ends] - prefix_sums[nodes.starts]
        label_changes = np.cumulative_sum(
            np.diff(data.label.take(nodes.items)) != 0, include_initial=True
        )
        impure_idx = np.flatnonzero(
            label_changes[ends - 1] > label_changes[nodes.starts]
        )

        self._data = data
        self._mixed = impure_idx
        self._runs = nodes.take(impure_idx)
        self._places, self._cuts = self._score_cuts(node_sums[impure_idx])
        self._best = np.fmax.reduceat(self._cuts, self._runs.starts, axis=1)
        self.mean = node_sums.real / node_sums.imag
        self.gain = np.zeros((len(node_sums), len(data.place)))
        self.gain[impure_idx] = (self._best / node_sums[impure_idx].imag).T

    def _score_cuts(self, node_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per column, each node's sorted draw positions and the score of a split after each."""
        data, (draws, starts, sizes) = self._data, self._runs
        preceding_sums = np.repeat(np.cumsum(node_sums) - node_sums, sizes)
        label_sum = np.repeat(node_sums.real, sizes)
        weight = np.repeat(node_sums.imag, sizes)
        safe_weight = weight.copy()
        safe_weight[starts + sizes - 1] = np.inf
        key_type = np.min_scalar_type((len(sizes) + len(data.place)) * len(data.mass))
        node_key = np.repeat(
            np.arange(len(sizes), dtype=key_type) * len(data.mass), sizes
        )

        positions = np.empty((len(data.place), len(draws)), np.intp)
        scores = np.empty(positions.shape)
        block_size = 1 + _BLOCK_CELLS // (1 + len(draws))
        for block in (
            slice(start, start + block_size)
            for start in range(0, len(positions), block_size)
        ):
            positions[block] = (
                np.sort(data.place[block].take(draws, axis=1) + node_key) - node_key
            )
            left_sums = (
                np.cumsum(data.sorted_mass.take(positions[block]), axis=1)
                - preceding_sums
            )
            imbalance = left_sums.real * weight - left_sums.imag * label_sum
            scores[block] = imbalance**2 / (
                left_sums.imag * (safe_weight - left_sums.imag)
            )
            values = data.sorted_value.take(positions[block])
            scores[block, :-1] *= values[:, :-1] < values[:, 1:]
        return positions, scores

    def split(
        self, nodes: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, RaggedArray]:
        """Apply each node's best split on its column; return thresholds and left then right children."""
        data = self._data
        segments = np.searchsorted(self._mixed, nodes)
        sizes = self._runs.sizes[segments]
        starts = np.cumsum(sizes) - sizes
        cell_starts = columns * len(self._runs.items) + self._runs.starts[segments]
        cell_idx = np.repeat(cell_starts - starts, sizes) + np.arange(sizes.sum())
        positions = self._places.take(cell_idx)
        best_idx = np.flatnonzero(
            self._cuts.take(cell_idx) == np.repeat(self._best[columns, segments], sizes)
        )
        split_idx = best_idx[np.searchsorted(best_idx, starts)] + 1
        thresholds = (
            data.sorted_value[positions[split_idx - 1]]
            + data.sorted_value[positions[split_idx]]
        ) / 2
        bounds = np.concatenate([starts, split_idx]), np.concatenate(
            [split_idx, starts + sizes]
        )
        return thresholds, RaggedArray(
            data.sorted_draw.take(positions), bounds[0], bounds[1] - bounds[0]
        )
