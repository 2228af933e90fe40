"""A self-join on the Jaccard similarity of word n-grams, using MinHash banding (LSH).

Exact duplicates are first collapsed to one representative. Representatives that share a band hash
form a bucket, and only documents in such buckets are read again. Each bucket is split into blocks
of bounded size, and each pair of blocks (a *tile*) is verified on the full n-gram sets with matrix
products. A pair is emitted only in the first band it shares, so pairs are deduplicated without a
shuffle. Bucket size is not capped: a skewed bucket just produces more tiles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardcast.llm import arrays
from hazardcast.llm.components import connected_components
from hazardcast.llm.documents import (
    with_document_key,
    unwrap_documents,
    materialize_and_release_shuffles,
    exclude_keys,
)
from hazardcast.llm.text import TextBuffer, split_batches
from hazardcast.operators.joins import lookup_join
from hazardcast.session import get_task_count

# Minimum n-gram count per document when sizing blocks. This also bounds the documents per block.
_MIN_WEIGHT = 512

_MAX_MATRIX_CELLS = 2**22

_BUCKET_KEYS = ["bucket", "band"]
_ALL_BLOCKS_SQL = "sequence(0, blocks - 1)"

_SIGNATURE_SCHEMA = (
    "key long, doc_id long, digest binary, n_grams long, bands array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and recall settings for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity for two documents to be linked.
        width: Number of words per n-gram. A shorter text is treated as one n-gram.
        ignore_case: Whether to lowercase words, which are split on ASCII whitespace.
        recall: Minimum probability of finding a pair at the threshold; recall is higher above it.
        max_hashes: Maximum number of MinHash values to compute per document.
        block_grams: Approximate number of n-grams per block of a bucket.
    """

    threshold: float = 0.8
    width: int = 5
    ignore_case: bool = True
    recall: float = 0.9999
    max_hashes: int = 320
    block_grams: int = 2**19

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.width > 0):
            raise ValueError(
                "Needs 0 < threshold <= 1, 0 < recall < 1 and a positive width"
            )

    def banding(self) -> tuple[int, int]:
        """Return the bands and rows per band that meet the recall with fewest false positives."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**rows_per_band
            if (1 - collision_prob) ** (
                self.max_hashes // rows_per_band
            ) <= 1 - self.recall:
                min_bands = (
                    math.log1p(-self.recall) / math.log1p(-collision_prob)
                    if collision_prob < 1
                    else 1
                )
                return math.ceil(min_bands), rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


@dataclass(frozen=True)
class _VerifiedPairs:
    """The verified pairs of one tile, as indices into ``keys`` and ``copies``."""

    keys: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


def _hash_ngrams(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all n-grams in order, and each text's offsets into them."""
    words = TextBuffer.of(
        pc.utf8_lower(texts) if similarity.ignore_case else texts
    ).words()
    width = similarity.width
    word_counts = words.counts
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    word_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    ngram_counts = np.maximum(word_counts + padding - width + 1, 0)
    doc_idx, ngram_idx = arrays.ragged_indices(ngram_counts)
    starts = arrays.sizes_to_offsets(word_counts + padding)[doc_idx] + ngram_idx
    return arrays.ngram_hashes(word_hashes, width)[starts], arrays.sizes_to_offsets(
        ngram_counts
    )


def _compute_band_hashes(
    ngrams: np.ndarray, offsets: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Return the first ``bands`` band hashes of each text, one text per row."""
    non_empty = np.diff(offsets) > 0
    values = ngrams.astype(np.uint32) | np.uint32(1)
    starts = offsets[:-1][non_empty]
    permuted = np.empty_like(values)
    minhashes = np.empty((bands * rows, len(starts)), np.uint32)
    seeds = arrays.mix64(np.arange(bands * rows))
    for minhash_row, multiplier in zip(
        minhashes, seeds.astype(np.uint32) | np.uint32(1)
    ):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=minhash_row
        )
    band_hashes = np.zeros((len(non_empty), bands), np.uint64)
    mixed = arrays.mix64(minhashes ^ seeds[:, None])
    band_hashes[non_empty] = mixed.reshape(bands, rows, len(starts)).sum(axis=1).T
    return band_hashes.view(np.int64)


def _compute_signatures(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's band hashes and group exact duplicates.

    ``original`` is the smallest key in the document's group and ``copies`` is the group's size.
    """
    n_bands, rows_per_band = similarity.banding()

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ngrams, ngram_offsets = _hash_ngrams(batch["text"], similarity)
            digests = [
                (
                    hashlib.blake2b(ngrams[start:end], digest_size=16).digest()
                    if end > start
                    else None
                )
                for start, end in pairwise(ngram_offsets.tolist())
            ]
            band_hashes = _compute_band_hashes(
                ngrams, ngram_offsets, n_bands, rows_per_band
            ).ravel()
            band_offsets = np.arange(len(batch) + 1, dtype=np.int32) * n_bands
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "doc_id": batch["doc_id"],
                    "digest": pa.array(digests, pa.binary()),
                    "n_grams": np.diff(ngram_offsets),
                    "bands": pa.ListArray.from_arrays(band_offsets, band_hashes),
                }
            )

    signatures = materialize_and_release_shuffles(
        rows.select("key", "doc_id", "text").mapInArrow(hash_batches, _SIGNATURE_SCHEMA)
    )
    duplicate_groups = (
        signatures.filter("n_grams > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return lookup_join(
        signatures, materialize_and_release_shuffles(duplicate_groups), ["digest"]
    ).withColumns(
        {
            "original": F.coalesce("original", "key"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )


def _block_count(similarity: SimilarityConfig, predicate: str = "true") -> Column:
    """Build an aggregate counting the blocks needed for bucket members matching ``predicate``."""
    weight = f"least(greatest(n_grams, {_MIN_WEIGHT}), {similarity.block_grams})"
    return F.expr(f"ceil(sum(if({predicate}, {weight}, 0)) / {similarity.block_grams})")


def _get_bucket_members(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of buckets with candidate pairs, each assigned to a block.

    ``own`` is the member's block index and ``blocks`` is the number of blocks in its bucket.
    """
    banded = signatures.filter("key = original AND n_grams > 0").selectExpr(
        "key", "copies", "n_grams", "posexplode(bands) AS (band, bucket)"
    )
    # Deduplicate buckets with identical members: only the earliest band has pairs to verify.
    buckets = (
        banded.groupBy(_BUCKET_KEYS)
        .agg(
            F.count("*").alias("size"),
            F.min("key").alias("first"),
            F.bit_xor(F.xxhash64("key")).alias("members"),
            _block_count(similarity).alias("blocks"),
        )
        .filter("size > 1")
        .groupBy("size", "first", "members", "blocks")
        .agg(F.min_by("bucket", "band").alias("bucket"), F.min("band").alias("band"))
        .select(*_BUCKET_KEYS, "blocks")
    )
    members = lookup_join(
        banded, materialize_and_release_shuffles(buckets), _BUCKET_KEYS, "inner"
    )
    return members.selectExpr("*", "pmod(xxhash64(key, band), blocks) AS own")


def _build_tiles(
    rows: DataFrame, members: DataFrame, other_blocks_sql: str
) -> DataFrame:
    """Replicate each member's text to one tile per block in ``other_blocks_sql``.

    The result is partitioned and sorted by tile.
    """
    # Force a sort-merge join: the members grow with the corpus and compress so well that their
    # file size is not a reliable basis for choosing a broadcast join.
    return (
        members.hint("merge")
        .join(rows.select("key", "text"), "key")
        .selectExpr("*", f"explode({other_blocks_sql}) AS other")
        .selectExpr(
            "concat_ws(' ', bucket, band, least(own, other), greatest(own, other)) AS tile",
            "own > other AS second",
            "band",
            "key",
            "copies",
            "text",
        )
        .repartition(get_task_count(rows.sparkSession, waves=2), "tile")
        .sortWithinPartitions("tile", "second")
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into small batches without splitting a tile across batches."""
    pending = []
    for batch in split_batches(batches):
        last_tile_start = batch["tile"].index(batch["tile"][-1]).as_py()
        if last_tile_start or (pending and pending[-1]["tile"][-1] != batch["tile"][0]):
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)


def _pairwise_jaccard(
    ngram_sets: list[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Return the Jaccard similarity matrix between the ``left`` and ``right`` n-gram sets."""
    sizes = np.array([len(ngram_set) for ngram_set in ngram_sets])
    ngrams = np.concatenate(ngram_sets)
    order = np.argsort(ngrams)
    is_first = arrays.changes(ngrams[order])
    is_shared = ~arrays.singleton_mask(is_first)
    row_idx = np.repeat(np.arange(len(ngram_sets)), sizes)[order[is_shared]]
    col_idx = np.cumsum(is_first[is_shared]) - 1

    intersection = np.zeros((len(sizes[left]), len(sizes[right])))
    max_cols = _MAX_MATRIX_CELLS // len(ngram_sets)
    for start, end in pairwise(
        [*np.flatnonzero(arrays.changes(col_idx // max_cols)), len(col_idx)]
    ):
        incidence = np.zeros(
            (len(ngram_sets), col_idx[end - 1] - col_idx[start] + 1), np.float32
        )
        incidence[row_idx[start:end], col_idx[start:end] - col_idx[start]] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)


def _verify_pairs(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[_VerifiedPairs]:
    """Yield each tile's pairs that meet the threshold and share no earlier band."""
    _, rows_per_band = similarity.banding()
    for batch in _rebatch_by_tile(batches):
        keys, copies, band = (
            batch[name].to_numpy() for name in ("key", "copies", "band")
        )
        in_second_block = batch["second"].to_numpy(zero_copy_only=False)
        ngrams, offsets = _hash_ngrams(batch["text"], similarity)
        band_hashes = _compute_band_hashes(ngrams, offsets, band.max(), rows_per_band)
        sorted_ngrams = (np.sort(ngrams[start:end]) for start, end in pairwise(offsets))
        ngram_sets = [
            doc_ngrams[arrays.changes(doc_ngrams)] for doc_ngrams in sorted_ngrams
        ]
        tile_ids = batch["tile"].dictionary_encode().indices.to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(arrays.changes(tile_ids)), len(batch)]
        ):
            _, _, low_block, high_block = batch["tile"][start].as_py().split()
            left_size = end - start - in_second_block[start:end].sum()
            left = slice(left_size)
            right = left if low_block == high_block else slice(left_size, None)
            jaccard = _pairwise_jaccard(ngram_sets[start:end], left, right)
            is_linked = jaccard >= similarity.threshold
            for earlier_band in band_hashes[start:end, : band[start]].T:
                is_linked &= earlier_band[left, None] != earlier_band[right]
            i, j = np.nonzero(np.triu(is_linked, 1) if left is right else is_linked)
            if len(i):
                yield _VerifiedPairs(
                    keys[start:end],
                    copies[start:end],
                    i,
                    j + (right.start or 0),
                    jaccard[i, j],
                )


def _aggregate_links(links: _VerifiedPairs) -> pa.RecordBatch:
    """Reduce a tile's pairs to one row per linked member, with link counts and component root."""
    src = np.append(links.left, links.right)
    dst = np.append(links.right, links.left)
    roots = links.keys.copy()
    while (roots[links.left] != roots[links.right]).any():
        np.minimum.at(roots, src, roots[dst])
    text_counts = np.bincount(src, minlength=len(roots))
    doc_counts = np.bincount(src, links.copies[dst], len(roots)).astype(np.int64)
    columns = {
        "key": links.keys,
        "root": roots,
        "texts": text_counts,
        "documents": doc_counts,
    }
    return pa.record_batch(
        {name: values[text_counts > 0] for name, values in columns.items()}
    )


def _tallies(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return materialize_and_release_shuffles(
        tiles.mapInArrow(
            lambda batches: map(_aggregate_links, _verify_pairs(batches, similarity)),
            "key long, root long, texts long, documents long",
        )
    )


def _resolve_roots(partial_roots: DataFrame) -> DataFrame:
    """Merge ``(key, root)`` edges, mapping each non-root key to its component's smallest key."""
    edges = partial_roots.filter("root < key").selectExpr("key AS high", "root AS low")
    return connected_components(edges).toDF("key", "root")


def _reassign_blocks(
    members: DataFrame, roots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Reassign blocks so that each bucket's largest cluster, flagged ``settled``, comes last.

    The first ``outside`` blocks hold all other members. Buckets with only one cluster are dropped.
    """
    clustered = members.drop("blocks", "own").join(roots, "key", "left")
    clustered = materialize_and_release_shuffles(
        clustered.withColumn("root", F.coalesce("root", "key"))
    )
    largest = clustered.groupBy(*_BUCKET_KEYS, "root").count().groupBy(_BUCKET_KEYS)
    largest = materialize_and_release_shuffles(
        largest.agg(F.expr("max(struct(count, root)).root AS largest"))
    )
    clustered = lookup_join(clustered, largest, _BUCKET_KEYS).selectExpr(
        "*", "root = largest AS settled"
    )
    block_counts = clustered.groupBy(_BUCKET_KEYS).agg(
        _block_count(similarity, "settled").alias("inside"),
        _block_count(similarity, "NOT settled").alias("outside"),
    )
    block_sql = "if(settled, outside + pmod(xxhash64(key), inside), pmod(xxhash64(key), outside)) AS own"
    return lookup_join(
        clustered, block_counts.filter("outside > 0"), _BUCKET_KEYS, "inner"
    ).selectExpr("*", block_sql)


def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into the connected components of the similarity graph.

    Returns one row per input row: ``doc_id``; ``class_id``, the id of the cluster's first document;
    ``n_links`` to other documents, including exact duplicates; ``n_text_links`` to other distinct
    texts; and ``kept``, true for the first document of a cluster. The threshold is inclusive. Null,
    empty and blank texts are never linked. Repeated rows count as exact duplicates. If ids are
    duplicated or null, clusters are identified by row number instead. Other columns are ignored,
    and empty input gives empty output.
    """
    rows = with_document_key(docs)
    signatures = _compute_signatures(rows, similarity)
    tile_stats = _tallies(
        _build_tiles(
            rows, _get_bucket_members(signatures, similarity), _ALL_BLOCKS_SQL
        ),
        similarity,
    )
    link_stats = (
        tile_stats.groupBy("key")
        .agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))
        .join(_resolve_roots(tile_stats), "key", "left")
        .withColumnRenamed("key", "original")
    )
    all_docs = signatures.select("key", "doc_id", "original", "copies")
    return lookup_join(
        all_docs, materialize_and_release_shuffles(link_stats), ["original"]
    ).selectExpr(
        "doc_id",
        "coalesce(root, original) AS class_id",
        "copies - 1 + coalesce(documents, 0) AS n_links",
        "coalesce(texts, 0) AS n_text_links",
        "key = coalesce(root, original) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each :func:`similarity_classes` cluster, with all its columns.

    Link counts are not needed here, so pairs already in the same cluster can be skipped. Each block
    is first compared with itself, which connects most of a large cluster. Only members outside a
    bucket's largest cluster are then compared with the other blocks, so the cost of a large cluster
    is roughly linear.
    """
    rows = with_document_key(docs)
    signatures = _compute_signatures(rows, similarity)
    members = materialize_and_release_shuffles(
        _get_bucket_members(signatures, similarity)
    )
    roots = _resolve_roots(
        _tallies(_build_tiles(rows, members, "array(own)"), similarity)
    )
    if not (multi_block_members := members.filter("blocks > 1")).isEmpty():
        other_blocks_sql = "sequence(0, outside - 1 + if(settled, 0, inside))"
        tiles = _build_tiles(
            rows,
            _reassign_blocks(multi_block_members, roots, similarity),
            other_blocks_sql,
        )
        roots = _resolve_roots(
            roots.union(_tallies(tiles, similarity).select("key", "root"))
        )
    duplicate_keys = (
        signatures.filter("key > original").select("key").union(roots.select("key"))
    )
    return unwrap_documents(exclude_keys(rows, duplicate_keys), docs)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find similar pairs of representatives and map each document to its representative.

    Returns ``(left_id, right_id, jaccard)`` with ``left_id < right_id``, and ``(doc_id,
    representative_id)``. Edge cases are handled as in :func:`similarity_classes`. A cluster of n
    near duplicates can have n * (n - 1) / 2 pairs, so prefer that function unless you need them.
    """

    def to_record_batch(links: _VerifiedPairs) -> pa.RecordBatch:
        left_ids, right_ids = np.sort(
            [links.keys[links.left], links.keys[links.right]], axis=0
        )
        return pa.record_batch(
            {"left_id": left_ids, "right_id": right_ids, "jaccard": links.jaccard}
        )

    rows = with_document_key(docs)
    signatures = _compute_signatures(rows, similarity)
    links = _build_tiles(
        rows, _get_bucket_members(signatures, similarity), _ALL_BLOCKS_SQL
    ).mapInArrow(
        lambda batches: map(to_record_batch, _verify_pairs(batches, similarity)),
        "left_id long, right_id long, jaccard double",
    )
    return links, signatures.selectExpr("doc_id", "original AS representative_id")
