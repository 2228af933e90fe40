"""Deterministic per-unit train/test splits with exact sizes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardcast.operators.fitting import Design
from hazardcast.study import Study


def with_holdout(df: DataFrame, design: Design, study: Study) -> DataFrame:
    """Split each of the design's groups into train and test sets, adding ``side`` and ``fold``.

    Complete rows are ordered by a hash of seed, unit and day, so the split is independent of row
    order, partitioning and other units. The first rows are assigned to ``test`` and the rest to
    ``train``, in equal-sized folds. Rows with a missing value are marked ``unused``.

    The label windows of adjacent days mostly overlap, so a random split leaks and gives optimistic
    scores. Use blocked folds or the backtests for an out-of-time estimate.
    """
    group_keys = ", ".join(design.keys)
    hashed_df = df.selectExpr(
        "*",
        f"{design.complete} AS _complete",
        f"md5(concat_ws('|', '{study.seed}', unit, string(day))) AS _shuffle",
    )
    window_spec = f"PARTITION BY {group_keys}, _complete ORDER BY _shuffle, day"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    test_size = f"(count(*) OVER ({window_spec} {full_frame}) * {study.test_percent} + 99) div 100"
    split_df = hashed_df.selectExpr(
        "*",
        f"""
        CASE
            WHEN NOT _complete THEN 'unused'
            WHEN row_number() OVER ({window_spec}) <= {test_size} THEN 'test'
            ELSE 'train'
        END AS side
        """,
    )
    fold = f"ntile({study.folds}) OVER (PARTITION BY {group_keys}, side ORDER BY _shuffle, day)"
    return split_df.selectExpr(
        *df.columns, "side", f"if(side = 'train', {fold}, NULL) AS fold"
    )


def with_blocked_folds(df: DataFrame, design: Design, num_folds: int) -> DataFrame:
    """Assign each group's complete rows to contiguous folds, ordered by day.

    Groups with fewer than ``num_folds`` complete rows are dropped.
    """
    group_keys = ", ".join(design.keys)
    folds_df = df.filter(design.complete).selectExpr(
        "*",
        f"ntile({num_folds}) OVER (PARTITION BY {group_keys} ORDER BY day) AS fold",
        f"count(*) OVER (PARTITION BY {group_keys}) >= {num_folds} AS _enough",
    )
    return folds_df.filter("_enough").drop("_enough")


def explode_folds(df: DataFrame, num_folds: int, first: int = 1) -> DataFrame:
    """Replicate each row once per fold, with the fold number in ``held_out``."""
    return df.selectExpr("*", f"explode(sequence({first}, {num_folds})) AS held_out")


def explode_cutoffs(df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Replicate each row once per distinct ``cutoff``."""
    cutoff_dates = F.lit(sorted({cutoff.isoformat() for cutoff in cutoffs})).cast(
        "array<date>"
    )
    return df.withColumn("cutoff", F.explode(cutoff_dates))
