"""Vectorized NumPy helpers shared by the operators' tasks.

Ragged sequences are stored in one flat array, with ``offsets`` marking the start of each and the
end of the last, so a whole batch of documents can be processed in a few calls.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive sequences with the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row sizes."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return totals


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of elements that differ from the previous one; the first is always true."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of elements in single-element groups, given a mask of group starts."""
    return is_group_start & np.append(is_group_start[1:], True)[: len(is_group_start)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into an n-gram hash."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, width):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[shift : shift + count]
    return mix64(ngrams)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian uint64, preserving sort order.

    The data is zero-padded, so positions up to ``padding`` past its end can be read too.
    """
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding + 1, ">u8", padded, strides=(1,))


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. The result is sorted."""
    base = row_indices.astype(np.int64) << 32
    order = np.argsort(base + starts)
    sorted_starts = (base + starts)[order]
    max_ends = np.maximum.accumulate((base + ends)[order])
    is_new_span = np.ones(len(sorted_starts), bool)
    is_new_span[1:] = sorted_starts[1:] > max_ends[:-1]
    return (
        sorted_starts[is_new_span] >> 32,
        sorted_starts[is_new_span] & 0xFFFFFFFF,
        max_ends[np.roll(is_new_span, -1)] & 0xFFFFFFFF,
    )


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Convert sorted, disjoint spans to a boolean mask of length ``size``."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def build_span_lists(
    num_rows: int, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Group sorted spans into one list of ``(start, end)`` structs per row."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)


#: The Spark type of :func:`build_span_lists` output. Spans are zero-based and end-exclusive.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
