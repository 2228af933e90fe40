"""Queries that run each operator with production settings on the full ``documents`` table.

Where an operator returns texts or token ids, its query returns their digests instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.llm.decontamination import find_contamination
from hazardcast.llm.jaccard import similarity_classes
from hazardcast.llm.licenses import scan_licenses
from hazardcast.llm.packing import chunk_documents, assign_chunks_to_sequences
from hazardcast.llm.repetition import judge_repetition
from hazardcast.llm.secret_scan import scan_secrets
from hazardcast.llm.sharding import assign_shards, shard_for_key
from hazardcast.llm.substring_dedup import remove_repeated_windows
from hazardcast.llm.suffix_dedup import remove_repeated_bytes
from hazardcast.llm.token_counts import count_tokens
from hazardcast.sources.tables import get_table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and any other columns."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (``item_id``, ``text``) that must not leak into the corpus."""
    return spark.read.parquet(get_table_path(data_dir, "benchmark"))


def jump_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    manifest = read_documents(spark, data_dir).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) + 1 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    shard_after_resize = shard_for_key(F.col("doc_id"), shards + 1)
    return assign_shards(manifest, shards).withColumn("grown_shard", shard_after_resize)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link counts."""
    return similarity_classes(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each sentence of each document."""
    return count_tokens(read_documents(spark, data_dir)).drop("name")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and score candidate secrets in each document."""
    return scan_secrets(read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word windows and summarize each document's remaining text."""
    return remove_repeated_windows(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    metrics = judge_repetition(read_documents(spark, data_dir))
    return metrics.select(
        "doc_id", *base_columns, "kept", "repeat_chars", "longest_repeat"
    )


def histogram_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    chunks = chunk_documents(read_documents(spark, data_dir))
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and summarize the remaining text."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


JOBS = (
    repetition_rules,
    jaccard_join,
    substring_dedup,
    suffix_dedup,
    decontamination,
    secret_scan,
    license_scan,
    token_counts,
    histogram_packing,
    jump_shards,
)
