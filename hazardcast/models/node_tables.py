"""Vectorized split search over similarly sized nodes, stored in a 2D array with one column per node.

A subset search grows millions of nodes of a few rows each. In this layout, sorting and cumulative
sums take a few operations on long arrays, and counts fit in narrow integer types.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np

# A sorting network is faster than a per-column sort once a table reaches this width-to-height ratio.
_NETWORK_ASPECT_RATIO = 128

# Nodes are scored in tables of up to about this many cells so that they fit in the CPU cache.
_TABLE_CELLS = 2**20


@cache
def _build_sorting_network(size: int) -> list[tuple[int, int]]:
    """Return the index pairs that Batcher's odd-even merge sort compares, in order."""
    powers = [2**bit for bit in range((size - 1).bit_length())]
    return [
        (low, low + gap)
        for stage, run_length in enumerate(powers)
        for gap in powers[stage::-1]
        for start in range(gap % run_length, size - gap, 2 * gap)
        for low in range(start, min(start + gap, size - gap))
        if low // (2 * run_length) == (low + gap) // (2 * run_length)
    ]


def sort_each_column(table: np.ndarray) -> np.ndarray:
    """Return a copy of a 2D unsigned integer array with each column sorted."""
    if table.shape[1] < _NETWORK_ASPECT_RATIO * len(table):
        columns = table.T.astype(np.promote_types(table.dtype, np.uint32), order="C")
        return np.sort(columns).T.astype(table.dtype, order="C")
    rows = list(table)
    for low, high in _build_sorting_network(len(rows)):
        rows[low], rows[high] = np.minimum(rows[low], rows[high]), np.maximum(
            rows[low], rows[high]
        )
    return np.array(rows)


def _cumsum_columns(table: np.ndarray) -> np.ndarray:
    """Compute each column's cumulative sum in place, as ``cumsum`` is slow along this axis."""
    for prev_row, row in pairwise(table):
        row += prev_row
    return table


class SplitFinder:
    """Finds the best splits for trees grown on bootstrap ``samples``. Node rows are given as bitsets.

    Each table cell is a bit-packed integer. From the highest bits down, it holds a row's rank in a
    predictor, its bootstrap weight, and its label code, which is the label's index in ``labels``.
    """

    def __init__(self, ranks: np.ndarray, y: np.ndarray, samples: np.ndarray):
        # Small counts are used directly as label codes to avoid a lookup.
        self._are_counts = ((y >= 0) & (y < 2**12) & (y == y.round())).all()
        self.labels = (
            np.arange(y.max() + 1.0) if self._are_counts else np.unique(y) * 1.0
        )
        self.codes = np.searchsorted(self.labels, y)

        weights = np.array(
            [np.bincount(sample, minlength=len(y)) for sample in samples]
        )
        self._code_bits = int(self.codes.max()).bit_length()
        self._low_bits = self._code_bits + int(weights.max()).bit_length()
        cells = (
            ranks.T << self._low_bits
            | (weights << self._code_bits | self.codes)[:, :, None]
        )
        cells = cells.reshape(-1, len(ranks)).astype(np.min_scalar_type(cells.max()))
        self._cells = np.pad(cells, [(1, 0), (0, 0)])

    def rank(self, cells: np.ndarray) -> np.ndarray:
        return cells >> self._low_bits

    def code(self, cells: np.ndarray) -> np.ndarray:
        return cells & (2**self._code_bits - 1)

    def means(self, row_bitsets: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
        """Return each node's mean label."""
        cum_weight, cum_label = self._running_sums(
            self._cells[:, 0].take(self._draws(row_bitsets, tree_ids))
        )
        return cum_label[-1] / cum_weight[-1]

    def best_cuts(
        self, row_bitsets: np.ndarray, tree_ids: np.ndarray, mask: np.ndarray
    ) -> list[np.ndarray]:
        """Return the best split's squared-error gain and adjacent cells per predictor and node.

        Ties go to the lowest split point. Pairs not selected by ``mask`` have zero gain.
        """
        results = [
            np.zeros(mask.shape, dtype) for dtype in (float, *[self._cells.dtype] * 2)
        ]
        n_predictors, n_nodes = mask.shape
        batch_size = 1 + _TABLE_CELLS // (
            n_predictors * int(np.bitwise_count(row_bitsets[:, 0]).sum())
        )
        for batch in (
            slice(start, start + batch_size) for start in range(0, n_nodes, batch_size)
        ):
            cells = self._cells.take(
                self._draws(row_bitsets[:, batch], tree_ids[batch]), axis=0
            )
            pairs = np.flatnonzero(mask[:, batch])
            column = pairs // cells.shape[1]
            node = pairs - column * cells.shape[1]
            table = sort_each_column(
                cells.reshape(len(cells), -1).take(node * n_predictors + column, axis=1)
            )
            flat_idx = column * n_nodes + node
            for result, values in zip(results, self._score(table)):
                result.ravel()[batch.start :][flat_idx] = values
        return results

    def _draws(self, row_bitsets: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
        """Return one column of cell indices per node, padded with index 0, which has zero weight."""
        sizes = np.bitwise_count(row_bitsets).sum(axis=0, dtype=np.intp)
        packed_bytes = row_bitsets.T.astype("<u8", order="C").view(np.uint8)
        nonzero_idx = np.flatnonzero(packed_bytes != 0)
        set_bits = np.flatnonzero(
            np.unpackbits(packed_bytes.take(nonzero_idx), bitorder="little").view(bool)
        )
        set_bits += (8 * (nonzero_idx - np.arange(len(nonzero_idx)))).take(
            set_bits >> 3
        )

        offsets = np.arange(sizes.max(initial=2))[:, None]
        cell_idx = set_bits.take(np.cumsum(sizes) - sizes + offsets, mode="clip")
        cell_idx += (
            1
            + len(self.codes) * tree_ids.astype(np.intp)
            - 64 * len(row_bitsets) * np.arange(len(tree_ids))
        )
        min_size = sizes.min(initial=len(offsets))
        cell_idx[min_size:] *= offsets[min_size:] < sizes
        return cell_idx

    def _running_sums(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return cumulative weights and weighted labels per column, in a dtype that fits their product."""
        weights = (table & (2**self._low_bits - 1)) >> self._code_bits
        cum_weight = _cumsum_columns(
            weights.astype(np.min_scalar_type(len(self.codes)))
        )
        if not self._are_counts:
            return cum_weight.astype(float), _cumsum_columns(
                weights * self.labels.take(self.code(table))
            )
        dtype = np.min_scalar_type(
            -1 - int(cum_weight[-1].max(initial=0)) ** 2 * len(self.labels)
        )
        return cum_weight.astype(dtype), _cumsum_columns(
            (weights * self.code(table)).astype(dtype)
        )

    def _score(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        (cum_weight, cum_label), rank = self._running_sums(table), self.rank(table)
        imbalance = cum_label[:-1] * cum_weight[-1] - cum_weight[:-1] * cum_label[-1]
        imbalance *= rank[:-1] < rank[1:]
        weight_product = cum_weight[:-1] * (cum_weight[-1] - cum_weight[:-1])
        weight_product += weight_product == 0
        scores = imbalance.astype(float)
        scores *= scores
        scores /= weight_product

        best_score = scores.max(axis=0)
        reverse_idx = np.arange(len(scores), 0, -1).astype(
            np.min_scalar_type(len(scores))
        )[:, None]
        best_idx = len(scores) - (
            (scores == best_score).view(np.uint8) * reverse_idx
        ).max(axis=0)
        left_idx = best_idx.astype(np.intp) * len(best_score) + np.arange(
            len(best_score)
        )
        return (
            best_score / cum_weight[-1],
            table.take(left_idx),
            table[1:].take(left_idx),
        )
