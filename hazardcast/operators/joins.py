"""Joins against lookup tables that are usually small but grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardcast.session import get_task_count

#: Maximum estimated size of a broadcast table.
MAX_BROADCAST_BYTES = 64 * 2**20

# Per-row overhead in a broadcast hash table.
_ROW_OVERHEAD_BYTES = 64

# A key is hot if it accounts for at least 1/N of the rows, so there are at most N hot keys.
_HOT_KEY_INVERSE_SUPPORT = 1000


def _is_broadcastable(df: DataFrame) -> bool:
    row_bytes = f"octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES}"
    (total_bytes,) = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()
    return total_bytes <= MAX_BROADCAST_BYTES


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, including null, using a fixed-size top-k sketch."""
    sketch = f"approx_top_k(xxhash64({', '.join(keys)}), {_HOT_KEY_INVERSE_SUPPORT}, {20 * _HOT_KEY_INVERSE_SUPPORT})"
    n_rows, top_keys = rows.selectExpr("count(*)", sketch).first()
    return [
        key_hash
        for key_hash, count in top_keys
        if count * _HOT_KEY_INVERSE_SUPPORT >= n_rows
    ]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate the size of a materialized table and add a broadcast hint if it is small.

    A larger table falls back to a shuffle join, so use :func:`lookup_join` if keys may be skewed.
    """
    return F.broadcast(df) if _is_broadcastable(df) else df


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table that has one row per join key.

    A small table is broadcast. A large one uses a shuffle join in which the rows of each hot key
    are salted across all tasks, and only the lookup rows for those keys are replicated per salt.
    The salt is a hash of the row, so a retried task sends every row to the same partition.

    Args:
        how: ``left`` keeps unmatched rows, ``inner`` drops them.
        keys_like: A DataFrame with about the same hot keys as ``rows`` that is cheaper to scan.
    """
    if _is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    is_hot = F.xxhash64(*keys).isin(
        _find_hot_key_hashes(rows if keys_like is None else keys_like, keys)
    )
    n_salts = F.when(is_hot, get_task_count(rows.sparkSession, waves=8)).otherwise(1)
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
