"""Joint training of the forests for all predictor subsets.

On the same bootstrap sample, two subsets grow the same node for as long as they agree on its best
predictor, so 511 subsets of nine predictors have only nine distinct roots. Each node is therefore
grown once for a whole family of subsets: those that contain the predictors in the bitmask
``needed`` and none outside ``allowed``. The result is identical to fitting each subset separately.

Nodes are processed from largest to smallest, regardless of depth. Families that reach the same
rows through different splits then fall in the same batch and are deduplicated before scoring.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hazardcast.models.base import decode_subset_masks
from hazardcast.models.node_tables import SplitFinder

# To bound memory, a size bucket is processed early once its row bitsets take this many words.
_BATCH_WORDS = 2**17

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_bitsets(codes: np.ndarray, n_codes: int) -> np.ndarray:
    """Build one bitset per code: a column of 64-bit words that flags the rows with that code."""
    word, bit = np.divmod(np.arange(codes.shape[-1]), 64)
    bitsets = np.zeros((word.max(initial=0) + 1, n_codes), np.uint64)
    np.bitwise_or.at(bitsets, (word, codes), 1 << bit.astype(np.uint64))
    return bitsets


def _split_bitsets(bitsets: np.ndarray, left_mask: np.ndarray) -> np.ndarray:
    """Split each node's bitset by ``left_mask``, returning all left children, then all right ones."""
    children = np.empty((len(bitsets), 2, bitsets.shape[1]), bitsets.dtype)
    np.bitwise_xor(
        bitsets,
        np.bitwise_and(bitsets, left_mask, out=children[:, 0]),
        out=children[:, 1],
    )
    return children.reshape(len(bitsets), -1)


class RankedRows:
    """Index of each predictor's sorted distinct ``values``, with a bitset of the rows ``below`` each."""

    def __init__(self, x: np.ndarray):
        self.ranks = np.array(
            [np.unique_inverse(column).inverse_indices for column in x.T]
        )
        self.stride = 2 ** (1 + int(self.ranks.max(initial=0))).bit_length()
        flat_idx = self.ranks + self.stride * np.arange(x.shape[1])[:, None]
        self.values = np.full(self.stride * x.shape[1], np.inf)
        self.values[flat_idx] = x.T
        value_bitsets = _build_bitsets(flat_idx, len(self.values)).reshape(
            -1, x.shape[1], self.stride
        )
        self.below = (np.cumsum(value_bitsets, axis=2) - value_bitsets).reshape(
            len(value_bitsets), -1
        )
        self.all = self.below[:, [self.stride - 1]]

    def at_most(self, column: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return bitsets of the rows at or below each threshold, using a vectorized binary search."""
        idx, step = column * self.stride, self.stride
        while step := step // 2:
            idx += step * (self.values[step - 1 :].take(idx) <= threshold)
        return self.below.take(idx, axis=1)


class Nodes(NamedTuple):
    """Nodes along the last axis, with bitsets of training ``rows`` and test rows (``visitors``)."""

    rows: np.ndarray
    visitors: np.ndarray
    tree: np.ndarray
    needed: np.ndarray
    allowed: np.ndarray

    @classmethod
    def joined(cls, batches: list[Nodes]) -> Nodes:
        return cls(*(np.concatenate(field, axis=-1) for field in zip(*batches)))

    def part(self, node_slice: slice) -> Nodes:
        return Nodes(*[field[..., node_slice] for field in self])

    def by_size(self, node_idx: np.ndarray) -> Iterator[tuple[int, Nodes]]:
        """Bucket the nodes at ``node_idx`` by row count, rounded down to three significant bits."""
        sizes = np.arange(64 * len(self.rows) + 1)
        rounded = sizes & (-1 << np.maximum(np.frexp(sizes)[1] - 3, 0))
        dtype = np.min_scalar_type(sizes[-1])
        size = rounded.astype(dtype).take(
            np.bitwise_count(self.rows).sum(0, dtype).take(node_idx)
        )
        order = node_idx.take(np.argsort(size, kind="stable"))
        counts = np.bincount(size)
        ends = np.cumsum(counts)
        for size in np.flatnonzero(counts).tolist():
            bucket = order[ends[size] - counts[size] : ends[size]]
            yield size, Nodes(*[field.take(bucket, axis=-1) for field in self])

    def distinct(self) -> tuple[np.ndarray, ...]:
        """Deduplicate nodes, returning their rows, trees, predictor masks and inverse indices.

        The hash only sorts duplicates next to each other. A collision at worst scores a node twice.
        """
        digest = self.tree * _HASH_MULTIPLIER
        n_nodes = len(self.tree)
        for word in self.rows:
            digest = (digest ^ word ^ (word >> 32)) * _HASH_MULTIPLIER
        index_mask = np.uint64(2 ** n_nodes.bit_length() - 1)
        order = (
            np.sort(digest & ~index_mask | np.arange(n_nodes, dtype=np.uint64))
            & index_mask
        )
        order = order.view(np.int64)
        rows = self.rows.take(order, axis=1)
        tree_ids = self.tree.take(order)
        is_new = np.append(
            True, (rows[:, 1:] != rows[:, :-1]).any(0) | (tree_ids[1:] != tree_ids[:-1])
        )
        inverse_idx = np.empty(n_nodes, np.intp)
        first_idx = np.flatnonzero(is_new)
        inverse_idx[order] = np.cumsum(is_new) - 1
        allowed = np.bitwise_or.reduceat(self.allowed.take(order), first_idx)
        return (
            rows.take(first_idx, axis=1),
            tree_ids.take(first_idx),
            allowed,
            inverse_idx,
        )


class SubsetForest:
    """Fits trees to ``x`` and ``y`` and sums their predictions for ``x_test`` per subset family."""

    def __init__(self, x: np.ndarray, y: np.ndarray, x_test: np.ndarray):
        self._seen = RankedRows(x)
        self._y = y
        self._unseen = RankedRows(x_test)
        n_predictors = x.shape[1]
        self._bits = (1 << np.arange(n_predictors)).astype(
            np.min_scalar_type(2**n_predictors - 1)
        )
        # Family IDs are encoded in base 3: each predictor is excluded, optional or required.
        self._digits = decode_subset_masks(
            np.arange(2**n_predictors), n_predictors
        ) @ 3 ** np.arange(n_predictors)
        self._totals = np.zeros((3**n_predictors, len(x_test)))

    def add_trees(self, samples: np.ndarray, predictor_weights: np.ndarray) -> None:
        """Grow a batch of trees for all subsets, expanding only the nodes that a test row reaches."""
        finder = SplitFinder(self._seen.ranks, self._y, samples)
        n_trees = len(samples)
        other_labels = ~_build_bitsets(finder.codes, len(finder.labels))
        in_bag = np.zeros(samples.shape, np.intp)
        np.put_along_axis(in_bag, samples, 1 + np.arange(n_trees)[:, None], axis=1)
        roots = Nodes(
            rows=_build_bitsets(in_bag, 1 + n_trees)[:, 1:],
            visitors=np.repeat(self._unseen.all, n_trees, axis=1),
            tree=np.arange(n_trees, dtype=np.min_scalar_type(n_trees)),
            needed=np.zeros(n_trees, self._bits.dtype),
            allowed=np.full(n_trees, self._bits.sum(), self._bits.dtype),
        )
        batch_size = max(1, _BATCH_WORDS // len(roots.rows))
        pending = defaultdict(list, {len(self._y): [roots]})
        n_pending = Counter({len(self._y): n_trees})
        while pending:
            size = min(
                (size for size in pending if n_pending[size] >= batch_size),
                default=max(pending),
            )
            nodes, n_pending[size] = Nodes.joined(pending.pop(size)), max(
                0, n_pending[size] - batch_size
            )
            if n_pending[size]:
                pending[size].append(nodes.part(slice(batch_size, None)))
            children, label_codes = self._cut(
                nodes.part(slice(batch_size)), finder, predictor_weights
            )
            has_test_rows = (children.visitors != 0).any(axis=0)
            is_impure = (
                children.rows & other_labels.take(label_codes, axis=1) != 0
            ).any(axis=0)
            leaves = np.flatnonzero(has_test_rows & ~is_impure)
            self._record(children, leaves, finder.labels.take(label_codes.take(leaves)))
            for size, bucket in children.by_size(
                np.flatnonzero(has_test_rows & is_impure)
            ):
                pending[size].append(bucket)
                n_pending[size] += len(bucket.tree)

    def sums(self) -> np.ndarray:
        """Sum predictions per non-empty subset and test row, over all families containing the subset."""
        totals = self._totals
        n_predictors = len(self._bits)
        n_rows = self._totals.shape[1]
        for axis in range(n_predictors):
            totals = totals.reshape(2**axis, 3, 3 ** (n_predictors - 1 - axis) * n_rows)
            totals = totals[:, ::2] + totals[:, 1:2]
        return totals.reshape(2**n_predictors, n_rows)[1:]

    def _cut(
        self, nodes: Nodes, finder: SplitFinder, predictor_weights: np.ndarray
    ) -> tuple[Nodes, np.ndarray]:
        """Partition each node's family by the predictor its subsets split on, and apply the splits.

        A subset splits on its best predictor, or ends in a leaf if none has a positive gain. Returns
        all left children, then all right ones, and the code of one label in each.
        """
        rows, tree_ids, predictor_masks, inverse_idx = nodes.distinct()
        bits = self._bits[:, None]
        n_nodes = len(inverse_idx)
        gain, left_cells, right_cells = finder.best_cuts(
            rows, tree_ids, predictor_masks & bits != 0
        )
        gain_mask = ((gain > 0) * bits).sum(axis=0, dtype=bits.dtype).take(inverse_idx)
        leaves = np.flatnonzero(nodes.needed & gain_mask == 0)
        leaf_values = finder.means(
            nodes.rows.take(leaves, axis=1), nodes.tree.take(leaves)
        )
        self._record(
            nodes._replace(allowed=nodes.allowed & ~gain_mask), leaves, leaf_values
        )

        better_mask = self._better(
            gain * predictor_weights.T.take(tree_ids, axis=1)
        ).take(inverse_idx, axis=1)
        splits = np.flatnonzero(
            (nodes.allowed & gain_mask & bits != 0) & (nodes.needed & better_mask == 0)
        )
        column = splits // n_nodes
        node = splits - column * n_nodes
        needed = nodes.needed.take(node) | bits.take(column)
        allowed = nodes.allowed.take(node) & ~better_mask.take(splits)

        cell_idx = column * len(tree_ids) + inverse_idx.take(node)
        boundary_cells = np.array(
            [left_cells.take(cell_idx), right_cells.take(cell_idx)]
        )
        low, high = column * self._seen.stride + finder.rank(boundary_cells).astype(
            np.intp
        )
        threshold = (self._seen.values.take(low) + self._seen.values.take(high)) / 2
        children = Nodes(
            _split_bitsets(
                nodes.rows.take(node, axis=1), self._seen.below.take(high, axis=1)
            ),
            _split_bitsets(
                nodes.visitors.take(node, axis=1),
                self._unseen.at_most(column, threshold),
            ),
            *(
                np.concatenate([field, field])
                for field in (nodes.tree.take(node), needed, allowed)
            ),
        )
        return children, finder.code(boundary_cells).ravel()

    def _better(self, score: np.ndarray) -> np.ndarray:
        """Return a bitmask of higher-scoring predictors per predictor and node; ties go to the first."""
        better_mask = np.zeros(score.shape, self._bits.dtype)
        for column, bit in enumerate(self._bits):
            better_mask[:column] |= (score[column] > score[:column]) * bit
            better_mask[column + 1 :] |= (score[column] >= score[column + 1 :]) * bit
        return better_mask

    def _record(
        self, nodes: Nodes, leaves: np.ndarray, leaf_values: np.ndarray
    ) -> None:
        family_ids = sum(
            self._digits.take(mask.take(leaves))
            for mask in (nodes.needed, nodes.allowed)
        )
        for word, bits in enumerate(nodes.visitors.take(leaves, axis=1)):
            offsets = family_ids * self._totals.shape[1] + 64 * word - 1
            values = leaf_values
            # Each pass updates the test row at each leaf's lowest set bit, then clears that bit.
            while len(remaining := np.flatnonzero(bits != 0)):
                bits = bits.take(remaining)
                offsets = offsets.take(remaining)
                values = values.take(remaining)
                clear_mask = bits - 1
                np.add.at(
                    self._totals.ravel(),
                    offsets + np.bitwise_count(bits ^ clear_mask),
                    values,
                )
                bits &= clear_mask
