"""Find duplicate text windows in a corpus using range-partitioned buckets.

An operator splits documents into *runs* of consecutive windows, and gives each run a partition key
(``leads``) that identical windows are guaranteed to share. Sampled splitters range-partition the
runs by that key and then by a salt, so buckets stay balanced even with skewed keys. Each bucket
finds its duplicates locally. For a partition key that crosses a bucket boundary, it also emits the
first occurrence of every window, and only those are compared across buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardcast.llm.arrays import changes, merge_spans, mix64
from hazardcast.llm.documents import materialize_and_release_shuffles
from hazardcast.llm.text import TextBuffer, split_batches
from hazardcast.session import get_task_count

#: Target bytes of runs per bucket. A task needs about ten times as much memory.
BUCKET_BYTES = 16 * 2**20

#: Bucket count limit, which keeps the splitters under 50 MB. Beyond it, buckets grow instead.
MAX_BUCKETS = 2**21

#: Maximum number of blocks a task writes at once. More buckets require multiple shuffles, because
#: blocks of only a few runs would not compress.
FAN_OUT = 2048

_SAMPLES_PER_BUCKET = 64
_SAMPLES_PER_TASK = 2**22
_BUCKETS_PER_TASK = 4
_BUFFER_BYTES = 24 * 2**20

_BLOCK_SCHEMA = "bucket int, block binary"
_FINDING_SCHEMA = "key long, start long, end long, window binary"


@dataclass(frozen=True)
class WindowRuns:
    """Runs of consecutive windows, stored as byte ranges ``begins`` to ``ends`` of ``source``.

    ``fields`` are shuffled with each run: its document's ``key``, the ``start`` of its first window
    in that document, and any operator-specific integers. ``leads`` holds the partition keys, one
    row of bytes per run.
    """

    source: TextBuffer
    begins: np.ndarray
    ends: np.ndarray
    leads: np.ndarray
    fields: dict[str, np.ndarray]

    def salts(self) -> np.ndarray:
        return mix64(mix64(self.fields["key"]) + self.fields["start"].astype(np.uint64))

    def routes(self) -> np.ndarray:
        """Return the salted keys for range partitioning: the partition key followed by the salt."""
        return np.hstack([self.leads, self.salts().view(np.uint8).reshape(-1, 8)])


#: Extracts runs from a batch of ``key`` and ``text``.
RunExtractor = Callable[[pa.RecordBatch], Iterator[WindowRuns]]

#: Returns the :func:`findings` for one bucket. A bucket has the runs' fields, their ``text``, and
#: an ``at_boundary`` flag that is set if other buckets may contain the same partition key.
DuplicateFinder = Callable[[pa.RecordBatch], pa.Table]


def findings(
    keys: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    windows: TextBuffer | None = None,
) -> pa.Table:
    """Build a table of confirmed duplicate spans or, given ``windows``, cross-bucket candidates."""
    text = pa.nulls(len(keys)) if windows is None else windows.column()
    spans = {
        "key": keys,
        "start": starts.astype(np.int64),
        "end": ends.astype(np.int64),
    }
    return pa.table({**spans, "window": text.cast(pa.binary())})


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _sample_splitters(
    texts: DataFrame, extract_runs: RunExtractor, bucket_bytes: int
) -> bytes:
    """Sample salted keys about ``bucket_bytes`` of runs apart, sorted and concatenated."""
    bytes_per_sample = np.uint64(max(bucket_bytes // _SAMPLES_PER_BUCKET, 1))

    def sample_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for runs in extract_runs(batch):
                sampled_keys = runs.routes()[
                    mix64(runs.salts()) % bytes_per_sample < runs.ends - runs.begins
                ]
                yield pa.record_batch(
                    {"route": pa.array(map(bytes, sampled_keys), pa.binary())}
                )

    sample = materialize_and_release_shuffles(
        texts.mapInArrow(sample_keys, "route binary")
    )
    sample_size = sample.count()
    step = max(_SAMPLES_PER_BUCKET, sample_size // MAX_BUCKETS + 1)
    index_in_partition = F.monotonically_increasing_id() % 2**33
    splitters = (
        sample.repartitionByRange(sample_size // _SAMPLES_PER_TASK + 1, "route")
        .sortWithinPartitions("route")
        .select("route", index_in_partition.alias("place"))
        .filter(F.col("place") % step == 0)
    )
    return b"".join(sorted(splitters.toArrow()["route"].to_pylist()))


def _assign_buckets(runs: WindowRuns, splitters: bytes) -> pa.Table:
    salted_keys = runs.routes()
    key_width = runs.leads.shape[1]
    boundaries = np.frombuffer(splitters, np.uint8).reshape(-1, salted_keys.shape[1])
    bucket_ids = np.searchsorted(
        _to_byte_strings(boundaries), _to_byte_strings(salted_keys)
    )
    at_boundary = np.zeros(len(bucket_ids), bool)
    if len(boundaries):
        partition_keys = _to_byte_strings(runs.leads)
        boundary_keys = _to_byte_strings(boundaries[:, :key_width])
        for boundary_indices in (bucket_ids - 1, bucket_ids):
            at_boundary |= partition_keys == boundary_keys.take(
                boundary_indices, mode="clip"
            )
    text = runs.source.excerpts(runs.begins, runs.ends).column()
    return pa.table(
        {**runs.fields, "bucket": bucket_ids, "at_boundary": at_boundary, "text": text}
    )


def _serialize_runs(runs: pa.Table) -> bytes:
    integer_columns = [
        field.name for field in runs.schema if pa.types.is_integer(field.type)
    ]
    encodings = dict.fromkeys(integer_columns, "DELTA_BINARY_PACKED") | {
        "text": "DELTA_LENGTH_BYTE_ARRAY"
    }
    block = pa.BufferOutputStream()
    pq.write_table(
        runs,
        block,
        compression="zstd",
        use_dictionary=False,
        column_encoding=encodings,
        write_statistics=False,
        store_schema=False,
    )
    return block.getvalue().to_pybytes()


def _deserialize_blocks(blocks: pa.Array) -> Iterator[pa.Table]:
    for block in blocks:
        yield pq.ParquetFile(block.as_buffer()).read(use_threads=False)


def _build_blocks(
    tables: Iterable[pa.Table], buckets_per_block: int
) -> Iterator[pa.RecordBatch]:
    """Serialize bucketed runs into compressed blocks of ``buckets_per_block`` adjacent buckets."""

    def flush(buffer: list[pa.Table]) -> pa.RecordBatch:
        runs = pa.concat_tables(buffer).combine_chunks()
        buffer.clear()
        block_ids = runs["bucket"].to_numpy() // buckets_per_block
        order = np.argsort(block_ids, kind="stable")
        block_starts = np.flatnonzero(changes(block_ids[order]))
        blocks = [
            _serialize_runs(runs.take(order[start:end]))
            for start, end in pairwise([*block_starts, len(order)])
        ]
        buckets = pa.array(block_ids[order[block_starts]], pa.int32())
        return pa.record_batch(
            {"bucket": buckets, "block": pa.array(blocks, pa.binary())}
        )

    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield flush(buffer)
            buffered_bytes = 0
    if buffer:
        yield flush(buffer)


def _partition_by_bucket(
    texts: DataFrame, extract_runs: RunExtractor, splitters: bytes, num_buckets: int
) -> DataFrame:
    """Return the serialized runs of all texts, partitioned by bucket."""
    spark, buckets_per_block = texts.sparkSession, 1
    num_partitions = min(
        num_buckets,
        max(get_task_count(spark, waves=2), num_buckets // _BUCKETS_PER_TASK),
    )
    while buckets_per_block * FAN_OUT < num_buckets:
        buckets_per_block *= FAN_OUT

    def bucket_runs(
        batches: Iterable[pa.RecordBatch], buckets_per_block: int = buckets_per_block
    ) -> Iterator[pa.RecordBatch]:
        run_batches = (
            runs for batch in split_batches(batches) for runs in extract_runs(batch)
        )
        return _build_blocks(
            (_assign_buckets(runs, splitters) for runs in run_batches),
            buckets_per_block,
        )

    def make_split_blocks_fn(buckets_per_block: int) -> Callable:
        return lambda batches: _build_blocks(
            (t for b in batches for t in _deserialize_blocks(b["block"])),
            buckets_per_block,
        )

    blocks = texts.mapInArrow(bucket_runs, _BLOCK_SCHEMA)
    while buckets_per_block > 1:
        # Derive the target from the source partition id, so task retries route runs the same way.
        target_bucket = (
            F.col("bucket").cast("long") * buckets_per_block
            + F.spark_partition_id() % buckets_per_block
        )
        target_partition = (target_bucket * num_partitions / num_buckets).cast("int")
        buckets_per_block //= FAN_OUT
        blocks = blocks.repartitionById(num_partitions, target_partition).mapInArrow(
            make_split_blocks_fn(buckets_per_block), _BLOCK_SCHEMA
        )
    return blocks.repartitionById(num_partitions, "bucket")


def with_repeats(
    keyed_docs: DataFrame,
    extract_runs: RunExtractor,
    find_duplicates: DuplicateFinder,
    order_by: list[str],
    partition_key_bytes: int,
    bucket_bytes: int,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and duplicate spans (``repeats``) for :func:`get_removed_spans`.

    ``order_by`` lists the columns, from ``key`` and ``start``, that determine the first occurrence.
    """
    texts = keyed_docs.select("key", "text")
    splitters = _sample_splitters(texts, extract_runs, bucket_bytes)
    blocks = _partition_by_bucket(
        texts, extract_runs, splitters, len(splitters) // (partition_key_bytes + 8) + 1
    )

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        runs = pa.concat_tables(_deserialize_blocks(bucket["block"]))
        return find_duplicates(pa.concat_batches(runs.to_batches()))

    bucket_results = materialize_and_release_shuffles(
        blocks.groupBy("bucket").applyInArrow(find_bucket_duplicates, _FINDING_SCHEMA)
    )
    candidates = bucket_results.filter("window IS NOT NULL")
    first_occurrences = candidates.groupBy("window").agg(
        F.min(F.struct(*order_by)).alias("first")
    )
    cross_bucket_duplicates = (
        candidates.join(first_occurrences, "window")
        .filter(F.struct(*order_by) > F.col("first"))
        .drop("first")
    )
    duplicate_spans = (
        bucket_results.filter("window IS NULL")
        .unionByName(cross_bucket_duplicates)
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    )
    return keyed_docs.join(duplicate_spans, "key", "left").select(
        "doc_id", "text", "repeats"
    )


def get_removed_spans(repeats: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each merged span in a :func:`with_repeats` batch."""
    row_indices = np.repeat(
        np.arange(len(repeats)), repeats.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = repeats.flatten().flatten()
    return merge_spans(row_indices, starts.to_numpy(), ends.to_numpy())
