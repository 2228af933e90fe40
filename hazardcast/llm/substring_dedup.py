"""Exact substring deduplication over word windows, using super-k-mer partitioning.

A window's minimiser is its smallest word n-gram hash, so identical windows have the same minimiser.
Most adjacent windows do too, so each such run is shuffled to its minimiser's bucket as one string.
This shuffles each word about three times instead of once per window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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

_MINIMISER_WORDS = 4

# The minimiser never changes in periodic text, so cap run length to allow splitting across buckets.
_MAX_RUN_WINDOWS = 256

# Sorting materializes every candidate window, which uses more memory than an in-place suffix sort.
_BUCKET_BYTES = BUCKET_BYTES // 2

_RESULT_SCHEMA = f"doc_id long, text string, n_words long, n_removed long, removed {arrays.SPANS_TYPE}"


def _extract_super_kmers(batch: pa.RecordBatch, window: int) -> Iterator[WindowRuns]:
    """Yield runs of consecutive windows sharing a minimiser, with words joined by single spaces."""
    words = TextBuffer.of(batch["text"]).words()
    doc_idx, start = arrays.ragged_indices(np.maximum(words.counts - window + 1, 0))
    word_idx = words.bounds[doc_idx] + start
    ngram_size = min(_MINIMISER_WORDS, window)
    minimiser = arrays.sliding_min(
        arrays.ngram_hashes(words.hashes(), ngram_size), window - ngram_size + 1
    )[word_idx]
    is_run_start = arrays.changes(minimiser) | (start % _MAX_RUN_WINDOWS == 0)
    first = np.flatnonzero(is_run_start)
    last = np.flatnonzero(np.roll(is_run_start, -1))
    normalized_text = words.spaced()
    yield WindowRuns(
        source=normalized_text,
        begins=normalized_text.bounds[word_idx[first]],
        ends=normalized_text.bounds[word_idx[last] + window] - 1,
        leads=minimiser[first].view(np.uint8).reshape(-1, 8),
        fields={"key": batch["key"].to_numpy()[doc_idx[first]], "start": start[first]},
    )


def _later_windows(bucket: pa.RecordBatch, window: int) -> pa.Table:
    """Sort a bucket's windows and report duplicates, excluding the first occurrence of each."""
    runs = bucket.sort_by([("key", "ascending"), ("start", "ascending")])
    words = TextBuffer.of(runs["text"]).words()
    run_idx, offsets = arrays.ragged_indices(words.counts - window + 1)
    word_idx = words.bounds[run_idx] + offsets
    keys = runs["key"].to_numpy()
    starts = runs["start"].to_numpy()[run_idx] + offsets

    def get_window_texts(indices: np.ndarray) -> TextBuffer:
        return words.texts.excerpts(
            words.starts[word_idx[indices]], words.ends[word_idx[indices] + window - 1]
        )

    # A window with a unique hash is unique. Sort the rest by text to rule out hash collisions.
    hashes = arrays.ngram_hashes(words.hashes(), window)[word_idx]
    hash_order = np.argsort(hashes)
    candidates = np.sort(
        hash_order[~arrays.singleton_mask(arrays.changes(hashes[hash_order]))]
    )
    ranks = pc.rank(
        get_window_texts(candidates).column(), tiebreaker="dense"
    ).to_numpy()
    duplicates = np.delete(candidates, np.unique(ranks, return_index=True)[1])

    unresolved = runs["at_boundary"].to_numpy(zero_copy_only=False)[run_idx]
    unresolved[duplicates] = False
    span_runs, span_starts, span_ends = arrays.merge_spans(
        run_idx[duplicates], starts[duplicates], starts[duplicates] + window
    )
    unresolved_starts = starts[unresolved]
    return pa.concat_tables(
        [
            findings(keys[span_runs], span_starts, span_ends),
            findings(
                keys[run_idx[unresolved]],
                unresolved_starts,
                unresolved_starts + window,
                get_window_texts(unresolved),
            ),
        ]
    )


def _remove_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TextBuffer.of(batch["text"]).words()
        doc_idx, starts, ends = get_removed_spans(batch["repeats"])
        removed_mask = arrays.spans_to_mask(
            len(words), words.bounds[doc_idx] + starts, words.bounds[doc_idx] + ends
        )
        n_removed = arrays.sums(removed_mask, words.bounds)
        remaining_words = pa.LargeListArray.from_arrays(
            arrays.sizes_to_offsets(words.counts - n_removed),
            words.column().filter(~removed_mask).cast(pa.string()),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.binary_join(remaining_words, " "),
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": arrays.build_span_lists(len(batch), doc_idx, starts, ends),
            }
        )


def remove_repeated_windows(
    docs: DataFrame, window: int = 20, bucket_bytes: int = _BUCKET_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that duplicates an earlier one.

    Words are split on ASCII whitespace and compared exactly. An earlier occurrence starts in an
    earlier document, or at a lower offset in the same one. Duplicates are detected in the original
    input, not in the text left after removal.

    Returns one row per input row: ``doc_id``, ``text`` (remaining words joined by single spaces),
    ``n_words``, ``n_removed`` and the ``removed`` spans as word offsets. Null and empty texts
    produce an empty string, and texts shorter than a window keep all their words. A duplicate row
    or ID is treated as a later document, and null IDs sort last. Other columns are ignored, and
    empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    extract_runs = partial(_extract_super_kmers, window=window)
    find_duplicates = partial(_later_windows, window=window)
    repeats_df = with_repeats(
        with_document_key(docs),
        extract_runs,
        find_duplicates,
        ["key", "start"],
        8,
        bucket_bytes,
    )
    return repeats_df.mapInArrow(_remove_words, _RESULT_SCHEMA)
