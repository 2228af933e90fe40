"""Exact cross-document substring deduplication using a distributed suffix array.

Suffixes are range-partitioned by prefix using sampled splitters, and each bucket is sorted with
multikey quicksort. Matches that straddle a splitter are compared across the bucket boundary.

Shuffling every suffix would multiply the corpus size by the match length, so the array is sparse.
Of the suffixes that start in a window, only the *anchor* (minimizer) is shuffled: the one with the
smallest prefix hash. Identical windows have the same anchor, so no match is lost. Each anchor
includes the preceding bytes that its windows need, and two windows are equal if their anchors match
far enough both forwards and backwards. Hashes only select anchors; matches are verified on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from hazardcast.llm import arrays
from hazardcast.llm.buckets import (
    BUCKET_BYTES,
    WindowRuns,
    findings,
    get_removed_spans,
    with_repeats,
)
from hazardcast.llm.documents import with_document_key
from hazardcast.llm.text import TextBuffer, split_batches

#: Length of the prefix used to assign a suffix to a bucket, and therefore the minimum match length.
PREFIX_BYTES = 16

_WINDOW_BATCH_SIZE = 2**18

_RESULT_SCHEMA = f"doc_id long, kept binary, n_bytes long, removed {arrays.SPANS_TYPE}"


def multikey_quicksort(
    blocks: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices that sort the suffixes at ``starts`` by at least ``length`` leading bytes.

    Each partition is split three ways around a pivot's next eight bytes, read from ``blocks`` (see
    :func:`arrays.sliding_uint64`), and only the equal partition advances to the following eight.
    All active partitions are split in the same step, replacing recursion with a vectorised loop.
    """
    order = np.empty(len(starts), np.int64)
    indices = np.arange(len(starts))
    values = blocks[starts].astype(np.uint64)
    sizes = np.array([len(starts)])
    out_offsets = np.array([0])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while len(indices):
        offsets = arrays.sizes_to_offsets(sizes)[:-1]
        a, b, c = values[offsets + (rng.random((3, 1)) * sizes).astype(np.int64)]
        pivots = np.repeat(np.clip(c, np.minimum(a, b), np.maximum(a, b)), sizes)
        masks = (values < pivots, values > pivots, values == pivots)
        n_less, n_greater = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in masks[:2]
        )
        permutation = np.concatenate([np.flatnonzero(mask) for mask in masks])

        out_offsets = np.concatenate(
            [out_offsets, out_offsets + sizes - n_greater, out_offsets + n_less]
        )
        depths = np.concatenate([depths, depths, depths + 8])
        sizes = np.concatenate([n_less, n_greater, sizes - n_less - n_greater])
        is_active = (sizes > 1) & (depths < length)
        is_unsorted = np.repeat(is_active, sizes)

        done = np.flatnonzero(~is_active & (sizes > 0))
        part_idx, position = arrays.ragged_indices(sizes[done])
        order[out_offsets[done][part_idx] + position] = indices[
            permutation[~is_unsorted]
        ]

        permutation = permutation[is_unsorted]
        active_parts = np.flatnonzero(is_active)
        indices = indices[permutation]
        values = values[permutation]
        equal_parts = active_parts[active_parts >= 2 * len(offsets)]
        next_depths = np.repeat(depths[equal_parts], sizes[equal_parts])
        tail = slice(len(indices) - len(next_depths), None)
        values[tail] = blocks[starts[indices[tail]] + next_depths]
        sizes = sizes[active_parts]
        out_offsets = out_offsets[active_parts]
        depths = depths[active_parts]
    return order


def _build_suffix_and_lcp_arrays(
    data: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the suffix sort order and longest common prefix (LCP) array, up to ``length`` bytes."""
    blocks = arrays.sliding_uint64(data, length)
    order = multikey_quicksort(blocks, starts, length)
    sorted_starts = starts[order]
    lcp = np.zeros(len(starts), np.int32)
    matching = np.arange(1, len(starts))
    byte_thresholds = np.uint64(256) ** np.arange(8, dtype=np.uint64)
    for depth in range(0, length, 8):
        diff_bits = (
            blocks[sorted_starts[matching] + depth]
            ^ blocks[sorted_starts[matching - 1] + depth]
        )
        lcp[matching] += 8 - np.searchsorted(byte_thresholds, diff_bits, side="right")
        matching = matching[diff_bits == 0]
    return order, lcp


def _find_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the position of each window's minimum-hash prefix, taking the leftmost on a tie."""
    blocks = arrays.sliding_uint64(data)[: len(data) - 7].astype(np.uint64)
    blocks *= np.uint64(0x9E3779B97F4A7C15)
    hash_keys = (blocks[:-8] ^ (blocks[8:] >> np.uint64(29))) + np.uint64(1)
    hash_keys *= np.uint64(0xBF58476D1CE4E5B9)
    hash_keys &= np.uint64(0xFFFFFFFF00000000)
    hash_keys |= np.arange(len(hash_keys), dtype=np.uint64)
    return arrays.sliding_min(hash_keys, length - PREFIX_BYTES + 1).astype(np.uint32)


def _extract_anchored_suffixes(
    batch: pa.RecordBatch, length: int
) -> Iterator[WindowRuns]:
    """Yield anchors, each with the byte range of the consecutive windows that share it."""
    texts = TextBuffer.of(batch["text"])
    keys = batch["key"].to_numpy()
    start_limits = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
    valid_start_mask = arrays.spans_to_mask(
        len(texts.data), texts.bounds[:-1], start_limits
    )
    for offset in range(0, len(texts.data) - length + 1, _WINDOW_BATCH_SIZE):
        anchors = _find_anchors(
            texts.data[offset : offset + _WINDOW_BATCH_SIZE + length - 1], length
        )
        is_valid = valid_start_mask[offset : offset + len(anchors)]
        is_run_start = arrays.changes(anchors) | arrays.changes(is_valid)
        first = np.flatnonzero(is_run_start & is_valid)
        last = np.flatnonzero(np.roll(is_run_start, -1) & is_valid)
        starts = offset + first
        anchor_offsets = anchors[first] - first
        doc_idx = np.searchsorted(texts.bounds, starts, side="right") - 1
        yield WindowRuns(
            source=texts,
            begins=starts,
            ends=offset + last + length,
            leads=sliding_window_view(texts.data, PREFIX_BYTES)[
                starts + anchor_offsets
            ],
            fields={
                "key": keys[doc_idx],
                "start": starts - texts.bounds[doc_idx],
                "anchor": anchor_offsets,
            },
        )


def _later_document_mask(is_group_start: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a mask of the items whose key is greater than their group's minimum key."""
    return (
        keys
        > np.minimum.reduceat(keys, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )


def _find_duplicate_windows(bucket: pa.RecordBatch, length: int) -> pa.Table:
    """Sort a bucket's suffixes and find the windows that also occur in an earlier document."""
    texts = TextBuffer.of(bucket["text"])
    positions = texts.bounds[:-1] + bucket["anchor"].to_numpy()
    order, lcp = _build_suffix_and_lcp_arrays(texts.data, positions, length)

    # A prefix can only be part of a match if it occurs in two documents or may be in another bucket.
    keys = bucket["key"].to_numpy()[order]
    at_boundary = bucket["at_boundary"].to_numpy(zero_copy_only=False)[order]
    is_new_prefix = lcp < PREFIX_BYTES
    prefix_ids = np.cumsum(is_new_prefix)
    is_candidate = (
        np.bincount(
            prefix_ids, _later_document_mask(is_new_prefix, keys) | at_boundary
        )[prefix_ids]
        > 0
    )
    order, lcp, keys, at_boundary = (
        arr[is_candidate] for arr in (order, lcp, keys, at_boundary)
    )

    positions = positions[order]
    max_lookback = bucket["anchor"].to_numpy()[order]
    min_lookback = length - (texts.bounds[order + 1] - positions)
    doc_offsets = bucket["start"].to_numpy()[order] + max_lookback
    reversed_starts = len(texts.data) - positions - PREFIX_BYTES
    reversed_order, reversed_lcp = _build_suffix_and_lcp_arrays(
        texts.data[::-1], reversed_starts, length
    )
    reversed_rank = np.argsort(reversed_order)

    results = []
    starts = np.zeros(len(order), np.int64)
    ends = np.zeros(len(order), np.int64)
    for lookback in range(length - PREFIX_BYTES + 1):
        windows = np.flatnonzero(
            (min_lookback <= lookback) & (lookback <= max_lookback)
        )
        forward_interval = np.cumsum(lcp < length - lookback)[windows]
        backward_interval = np.cumsum(reversed_lcp < PREFIX_BYTES + lookback)[
            reversed_rank[windows]
        ]
        substring_ids = forward_interval << 32 | backward_interval
        substring_order = np.argsort(substring_ids, kind="stable")
        windows = windows[substring_order]
        is_duplicate = _later_document_mask(
            arrays.changes(substring_ids[substring_order]), keys[windows]
        )

        # All windows of an anchor overlap, so its duplicate windows merge into a single span.
        duplicates = windows[is_duplicate]
        unresolved = windows[~is_duplicate & at_boundary[windows]]
        starts[duplicates] = doc_offsets[duplicates] - lookback
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + length)
        buffer_starts = positions[unresolved] - lookback
        span_starts = doc_offsets[unresolved] - lookback
        window_texts = texts.excerpts(buffer_starts, buffer_starts + length)
        results.append(
            findings(keys[unresolved], span_starts, span_starts + length, window_texts)
        )
    results.append(findings(keys[ends > 0], starts[ends > 0], ends[ends > 0]))
    return pa.concat_tables(results).combine_chunks()


def _remove_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = TextBuffer.of(batch["text"])
        doc_idx, starts, ends = get_removed_spans(batch["repeats"])
        is_removed = arrays.spans_to_mask(
            len(texts.data),
            texts.bounds[doc_idx] + starts,
            texts.bounds[doc_idx] + ends,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "kept": texts.only(~is_removed).column().cast(pa.binary()),
                "n_bytes": np.diff(texts.bounds),
                "removed": arrays.build_span_lists(len(batch), doc_idx, starts, ends),
            }
        )


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in an earlier document.

    Matches never cross document boundaries, and repeats within a single document are kept.
    Duplicates are detected in the original input, not in the text left after removal.

    Returns one row per input row: ``doc_id``, the ``kept`` bytes (removal may split a multi-byte
    character), ``n_bytes`` before removal, and the maximal ``removed`` spans as byte offsets. Null
    and empty texts produce empty bytes, and texts shorter than ``length`` bytes are unchanged. A
    duplicate row or id is treated as a later document, and null ids sort last. Other columns are
    ignored, and empty input produces empty output.
    """
    if length < PREFIX_BYTES:
        raise ValueError(f"A match needs at least {PREFIX_BYTES} bytes")
    extract_fn = partial(_extract_anchored_suffixes, length=length)
    match_fn = partial(_find_duplicate_windows, length=length)
    repeats_df = with_repeats(
        with_document_key(docs),
        extract_fn,
        match_fn,
        ["key"],
        PREFIX_BYTES,
        bucket_bytes,
    )
    return repeats_df.mapInArrow(_remove_bytes, _RESULT_SCHEMA)
