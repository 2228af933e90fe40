"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in functions.

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
needed. Going from n to n + 1 shards moves about 1 / (n + 1) of the rows, all to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardcast.operators.ordering import with_row_number

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757

# A key needs about ln(num_shards) jumps. Exceeding this cap (probability < 1e-50) raises an error.
_MAX_JUMPS = 128

_LIMB_BITS = 22
_LIMB_MASK = 2**_LIMB_BITS - 1


def _next_state(state: Column) -> Column:
    """Compute ``state * _MULTIPLIER + 1`` modulo 2**64, using limb arithmetic to avoid overflow."""
    shifts = range(0, 64, _LIMB_BITS)
    limbs = [
        F.shiftrightunsigned(state, shift).bitwiseAND(_LIMB_MASK) for shift in shifts
    ]
    multiplier_limbs = [_MULTIPLIER >> shift & _LIMB_MASK for shift in shifts]
    result, carry = F.lit(0).cast("long"), F.lit(1)
    for i, shift in enumerate(shifts):
        total = sum((limbs[j] * multiplier_limbs[i - j] for j in range(i + 1)), carry)
        result = result.bitwiseOR(F.shiftleft(total.bitwiseAND(_LIMB_MASK), shift))
        carry = F.shiftright(total, _LIMB_BITS)
    return result


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a non-null 64-bit key to a shard ID from 0 to ``num_shards - 1``."""
    if not 0 < num_shards < 2**31:
        raise ValueError("The number of shards must lie between 1 and 2**31 - 1")

    def make_accumulator(state: Column, shard: Column, target: Column) -> Column:
        fields = {"state": state, "shard": shard, "target": target}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(acc: Column, _: Column) -> Column:
        scale = float(2**31) / (F.shiftrightunsigned(acc.state, 33) + 1)
        next_acc = make_accumulator(
            _next_state(acc.state), acc.target, (acc.target + 1) * scale
        )
        return F.when(acc.target < num_shards, next_acc).otherwise(acc)

    def extract_shard(acc: Column) -> Column:
        return F.when(acc.target >= num_shards, acc.shard).otherwise(
            F.raise_error("Too many jumps")
        )

    initial_acc = make_accumulator(_next_state(key), F.lit(0), F.lit(0))
    jumps = F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS)))
    return F.aggregate(jumps, initial_acc, jump, extract_shard).cast("int")


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Map a key of any type to a shard by its string value. All null keys map to the same shard."""
    return jump_hash(F.xxhash64(key.cast("string")), num_shards)


def assign_shards(docs: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a zero-based row number within the shard, ordered by ``key``.

    Row numbers are computed in evenly sized slices, so no task holds an entire shard. Rows with the
    same key, including duplicate rows, get consecutive slots. Null keys sort first in their shard.
    Text content is not parsed. Existing ``shard`` and ``slot`` columns are replaced and all others
    are preserved. Empty input produces empty output.
    """
    input_cols = docs.columns
    added_cols = ("shard", "slot")
    keep_cols = {
        f"_{i}": name
        for i, name in enumerate(input_cols)
        if name.lower() not in added_cols
    }
    stable_key = F.col(f"_{input_cols.index(key)}")
    sharded_df = docs.toDF(*(f"_{i}" for i in range(len(input_cols)))).select(
        *keep_cols,
        shard_for_key(stable_key, num_shards).alias("shard"),
        stable_key.alias("key"),
        F.xxhash64(F.struct("*").cast("string")).alias("tie"),
    )
    numbered_df = with_row_number(sharded_df, "shard", ["key", "tie"], "position")
    result_df = numbered_df.select(*keep_cols, "shard", F.col("position") - 1)
    return result_df.toDF(*keep_cols.values(), *added_cols)


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write :func:`assign_shards` output to a new Parquet directory, partitioned by shard."""
    assign_shards(docs, num_shards, key).write.partitionBy("shard").parquet(output_dir)
