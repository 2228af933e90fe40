"""Flat-array representations of texts and their words that avoid a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazardcast.llm.arrays import (
    sizes_to_offsets,
    changes,
    mix64,
    sliding_uint64,
    ragged_indices,
    sums,
)

#: Target bytes of text that a task processes per batch. A longer document gets its own batch.
TEXT_BATCH_BYTES = 2**19


def iter_batch_bounds(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over half-open row ranges that each contain about ``batch_bytes`` bytes of text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return pairwise(
        [*np.flatnonzero(changes(ends // batch_bytes)).tolist(), len(texts)]
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column to bound a task's memory usage."""
    for batch in batches:
        for start, end in iter_batch_bounds(batch["text"], batch_bytes):
            yield batch[start:end]


@dataclass(frozen=True)
class TextBuffer:
    """The concatenated UTF-8 bytes of multiple texts, with their offsets in ``bounds``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def column(self) -> pa.Array:
        """Return the texts as a binary column."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        """Copy possibly overlapping byte ranges into a new buffer using Arrow binary views.

        A view stores a length, followed by either up to 12 inline bytes or a 4-byte prefix, a
        buffer index and an offset.
        """
        views = np.zeros((len(starts), 4), np.int32)
        sizes = ends - starts
        views[:, 0], views[:, 3] = sizes, starts
        view_bytes = views.view(np.uint8)
        inline_idx = np.flatnonzero(sizes <= 12)
        for byte in range(4):
            view_bytes[:, 4 + byte] = self.data.take(starts + byte, mode="clip")
        view_bytes[inline_idx, 4:] = self.data.take(
            starts[inline_idx, None] + np.arange(12), mode="clip"
        )
        buffers = [None, pa.py_buffer(views.ravel()), pa.py_buffer(self.data)]
        return TextBuffer.of(
            pa.Array.from_buffers(pa.binary_view(), len(views), buffers)
        )

    def only(self, mask: np.ndarray) -> TextBuffer:
        """Filter the texts to the bytes selected by ``mask``."""
        return TextBuffer(self.data[mask], sizes_to_offsets(sums(mask, self.bounds)))

    def character_starts(self) -> np.ndarray:
        """Return a mask of the bytes that start a code point."""
        return self.data & 0xC0 != 0x80

    def not_blank(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (0x20 and 0x09 to 0x0D)."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def words(self, mask: np.ndarray | None = None) -> WordSpans:
        """Return the maximal runs of bytes selected by ``mask``; by default, split on ASCII whitespace."""
        mask = self.not_blank() if mask is None else mask
        is_boundary = np.ones(len(mask) + 1, bool)
        np.not_equal(mask[1:], mask[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & mask)
        ends = np.flatnonzero(is_boundary[1:] & mask) + 1
        return WordSpans(self, mask, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in ``texts``. ``bounds`` holds each text's range of word indices."""

    texts: TextBuffer
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def column(self) -> pa.Array:
        """Return all words as a binary column."""
        return TextBuffer(
            self.texts.data[self.inside], sizes_to_offsets(self.ends - self.starts)
        ).column()

    def spaced(self) -> TextBuffer:
        """Return a buffer with one entry per word, each with a single trailing space."""
        bounds = sizes_to_offsets(self.ends - self.starts + 1)
        data = np.full(bounds[-1], 0x20, np.uint8)
        is_word_byte = np.ones(bounds[-1], bool)
        is_word_byte[bounds[1:] - 1] = False
        data[is_word_byte] = self.texts.data[self.inside]
        return TextBuffer(data, bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, stable across batches."""
        lengths = self.ends - self.starts
        blocks = sliding_uint64(self.texts.data)

        def hash_blocks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
            return mix64((blocks[positions] >> unused_bits) ^ mix64(remaining_bytes))

        hashes = hash_blocks(self.starts, lengths)
        word_idx, block_idx = ragged_indices((lengths - 1) // 8)
        offsets = 8 * (block_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes
