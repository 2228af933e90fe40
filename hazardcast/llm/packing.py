"""Sequence packing by shortest-pack-first over the length histogram (Krell et al., 2021).

Documents are split into full-length chunks and a remainder. The packing plan uses only the number
of chunks of each length, so its size depends on the sequence length and not on the corpus. It maps
each chunk's rank within its length to a sequence and offset, and is applied with a join on rank.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardcast.llm import arrays
from hazardcast.llm.documents import with_document_key, materialize_and_release_shuffles
from hazardcast.llm.text import TextBuffer, split_batches
from hazardcast.llm.tokenizer import ENCODE_BATCH_BYTES, broadcast_encoder
from hazardcast.operators.ordering import with_row_number

SEQUENCE_TOKENS = 1024

_CHUNK_SCHEMA = (
    "key long, doc_id long, start long, length long, doc_tokens long, ids binary"
)
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "n_ranks",
    "per_pack",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    Returns one row per chunk: its document's ``key`` and ``doc_id``, its ``start`` offset in the
    document, its ``length``, ``doc_tokens``, and its ``ids`` as little-endian uint32 values. A null
    or empty text produces only ``end_id``. Rows with duplicate or null ids are included. Other
    columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODE_BATCH_BYTES):
            token_ids, offsets = get_encoder().ids(TextBuffer.of(batch["text"]))
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
            token_counts = np.diff(offsets) + 1
            doc_idx, chunk_idx = arrays.ragged_indices(-(-token_counts // capacity))
            lengths = np.minimum(token_counts[doc_idx] - chunk_idx * capacity, capacity)
            chunk_buffer = TextBuffer(
                token_ids.view(np.uint8), 4 * arrays.sizes_to_offsets(lengths)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(doc_idx),
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_idx],
                    "ids": chunk_buffer.column().cast(pa.binary()),
                }
            )

    return (
        with_document_key(docs)
        .select("key", "doc_id", "text")
        .mapInArrow(chunk_batches, _CHUNK_SCHEMA)
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> dict[tuple[int, ...], int]:
    """Return the number of packs for each pattern of chunk lengths, given a length histogram.

    Lengths are placed longest first, each into the shortest packs that have room. Packs with the
    same pattern are handled together, so the running time does not depend on the counts.
    """
    pattern_counts: Counter[tuple[int, ...]] = Counter()
    heap: list[tuple[int, tuple[int, ...]]] = []

    def add_packs(pattern: tuple[int, ...], n_packs: int) -> None:
        if pattern and n_packs:
            if pattern not in pattern_counts:
                heapq.heappush(heap, (sum(pattern), pattern))
            pattern_counts[pattern] += n_packs

    for length, n_unplaced in sorted(histogram.items(), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not suit sequences of {capacity}"
            )
        while n_unplaced and heap and heap[0][0] + length <= capacity:
            _, pattern = heapq.heappop(heap)
            n_packs = pattern_counts.pop(pattern)
            n_placed = min(n_packs, n_unplaced)
            add_packs(pattern, n_packs - n_placed)
            add_packs((*pattern, length), n_placed)
            n_unplaced -= n_placed
        # No existing pack has room for the remaining chunks, so fill new packs one at a time.
        n_packs, remainder = divmod(n_unplaced, capacity // length)
        add_packs((length,) * (capacity // length), n_packs)
        add_packs((length,) * remainder, 1)
    return dict(pattern_counts)


def _places(pattern_counts: Mapping[tuple[int, ...], int]) -> Iterator[tuple[int, ...]]:
    """Yield one row of ``_PLACEMENT_COLUMNS`` for each distinct length in each pattern."""
    rank_offsets: Counter[int] = Counter()
    first_sequence = 0
    for pattern, n_packs in sorted(pattern_counts.items(), reverse=True):
        offset = 0
        for length, group in groupby(pattern):
            per_pack = len(list(group))
            yield length, rank_offsets[
                length
            ] + 1, n_packs * per_pack, per_pack, first_sequence, offset
            rank_offsets[length] += n_packs * per_pack
            offset += length * per_pack
        first_sequence += n_packs


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to the output of :func:`chunk_documents`.

    Sequence ids and the offsets within a sequence start at 0 and leave no gaps. Chunks of equal
    length are ranked by document and start. Ranking uses evenly sized partitions to avoid skew,
    because full-length chunks alone may make up most of the corpus.
    """
    chunks = materialize_and_release_shuffles(chunks)
    histogram = dict(chunks.groupBy("length").count().collect())
    # Each length adds at most three patterns, so the plan size is bounded by the capacity.
    plan = np.array(list(_places(shortest_pack_first(histogram, capacity))), np.int64)
    placements = pa.table(
        list(plan.reshape(-1, len(_PLACEMENT_COLUMNS)).T), _PLACEMENT_COLUMNS
    )
    return (
        with_row_number(chunks, "length", ["key", "start"], "rank")
        .join(F.broadcast(chunks.sparkSession.createDataFrame(placements)), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_ranks")
        .selectExpr(
            *chunks.columns,
            "first_sequence + (rank - first_rank) div per_pack AS sequence_id",
            "first_offset + (rank - first_rank) % per_pack * length AS offset",
        )
    )


def pack_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Return the chunks from :func:`chunk_documents` with their sequence ids and offsets.

    Token ids are excluded from the ranking step and joined back afterwards.
    """
    chunks = materialize_and_release_shuffles(
        chunk_documents(docs, capacity, end_id, tokenizer)
    )
    placements = assign_chunks_to_sequences(
        chunks.select("key", "start", "length"), capacity
    )
    return chunks.join(placements.drop("length"), ["key", "start"]).select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


def pack_sequences(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    pad_id: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack documents into training sequences, chunking them with :func:`chunk_documents`.

    Returns ``sequence_id``, ``n_tokens`` before padding, the padded ``ids`` as little-endian uint32
    values, and ``pieces``, the ordered chunk metadata from which attention masks can be built.
    """
    assigned_chunks = pack_pieces(docs, capacity, end_id, tokenizer)
    chunk_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(chunk_struct)).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(token_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )
