"""64-bit SimHash fingerprints and multi-index Hamming search, using only built-in functions."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import chain, combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Maximum number of features per fingerprint.
MAX_FEATURES = 63


def _apply_carry_save_adders(operands: dict[int, list[str]]) -> dict[int, list[str]]:
    """Reduce every three operands of equal weight to a sum and a carry of twice the weight."""
    outputs = defaultdict(list)
    for weight, inputs in operands.items():
        while len(inputs) >= 3:
            a, b, c, *inputs = inputs
            outputs[weight].append(f"{a} ^ {b} ^ {c}")
            outputs[2 * weight].append(f"({a} & {b}) | (({a} | {b}) & {c})")
        outputs[weight] += inputs
    return dict(outputs)


def with_fingerprint(
    df: DataFrame, features_sql: str, keep_cols: list[str]
) -> DataFrame:
    """Return ``keep_cols`` and the SimHash ``fingerprint`` of an array of 1 to 63 feature hashes.

    Each bit is a majority vote across the features, with ties resolving to 0. A carry-save adder
    tree counts all 64 bit positions at once, and its final carry marks the counts that reached 32.
    Missing features are padded with alternating all-zero and all-one values. Unlike a loop over
    bits, this compiles to straight-line code.
    """
    # The JVM does not JIT-compile methods over 8000 bytes, making them ten times slower. Spark only
    # splits methods at a projection that reads each input twice, so read keep_cols twice as well.
    passthrough_sql = "if(kept IS NULL, NULL, kept) AS kept"
    df = df.selectExpr(*keep_cols, f"{features_sql} AS features").selectExpr(
        f"if(size(features) > 0, struct({', '.join(keep_cols)}), NULL) AS kept",
        "features",
    )
    operands = {
        1: [f"coalesce(get(features, {i}), {-(i % 2)}L)" for i in range(MAX_FEATURES)]
    }
    majority = (MAX_FEATURES + 1) // 2
    while majority not in operands:
        sums = _apply_carry_save_adders(operands)
        operands = {
            weight: [f"w{weight}_{n}" for n in range(len(sums[weight]))]
            for weight in sums
        }
        named_exprs = zip(chain(*sums.values()), chain(*operands.values()))
        df = df.selectExpr(
            passthrough_sql, *(f"{expr} AS {name}" for expr, name in named_exprs)
        )
    return df.selectExpr("kept.*", f"{operands[majority][0]} AS fingerprint")


@dataclass(frozen=True)
class HammingIndex:
    """Finds all fingerprints within ``radius`` bits using equi-joins (Norouzi et al., 2012).

    Two such fingerprints differ by at most ``radius // blocks`` bits in at least one block. The
    index stores every value within that distance of each block, so a probe needs one key per block.
    Fewer, wider blocks produce fewer false positives and suit larger benchmarks, but require more
    index entries.
    """

    radius: int = 7
    blocks: int = 4

    def __post_init__(self) -> None:
        if not (0 <= self.radius < 64 and 2 <= self.blocks <= 64):
            raise ValueError("Needs a radius from 0 to 63, and 2 to 64 blocks")

    def _edges(self) -> list[tuple[int, int]]:
        return list(
            pairwise(64 * block // self.blocks for block in range(self.blocks + 1))
        )

    def _key(self, fingerprint: Column, block: int) -> Column:
        low, high = self._edges()[block]
        bits = F.shiftrightunsigned(fingerprint, low).bitwiseAND(2 ** (high - low) - 1)
        return bits.bitwiseOR(block << -(-64 // self.blocks))

    def probes(self, fingerprint: Column) -> Column:
        """Return the probe-side join keys for a fingerprint, one per block."""
        return F.array(*(self._key(fingerprint, block) for block in range(self.blocks)))

    def _flips(self, block: int) -> list[int]:
        low, high = self._edges()[block]
        flip_counts = range(self.radius // self.blocks + 1)
        bit_sets = (
            bits for n in flip_counts for bits in combinations(range(high - low), n)
        )
        return [sum(1 << bit for bit in bits) for bits in bit_sets]

    def entries(self, fingerprint: Column) -> Column:
        """Return the index-side join keys for a fingerprint."""

        def expand_block_key(block: int) -> Column:
            key = self._key(fingerprint, block)
            return F.transform(
                F.lit(self._flips(block)), lambda mask: key.bitwiseXOR(mask)
            )

        return F.concat(*map(expand_block_key, range(self.blocks)))

    def entry_count(self) -> int:
        """Return the number of keys that :meth:`entries` produces per fingerprint."""
        return sum(len(self._flips(block)) for block in range(self.blocks))

    def within(self, left: Column, right: Column) -> Column:
        """Check whether the Hamming distance between two fingerprints is at most ``radius``."""
        return F.bit_count(left.bitwiseXOR(right)) <= self.radius
