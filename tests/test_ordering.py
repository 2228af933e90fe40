"""Tests that the skew-resistant window operators match a single window over each group."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hazardcast.operators.ordering import (
    with_bounded_windows,
    with_row_number,
    with_running_total,
)
from tests.support import assert_same_rows


def unit_window():
    return Window.partitionBy("unit").orderBy("rank")


@pytest.fixture
def rows(spark, configure):
    """Return skewed data (hot key, null key, many small groups) and use many shuffle partitions."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    return spark.range(1500).selectExpr(
        "CASE WHEN id < 900 THEN 'hot' WHEN id < 1200 THEN string(id div 7) END AS unit",
        "xxhash64(id) AS rank",
        "id AS weight",
    )


def test_row_number(rows):
    expected = rows.withColumn("n", F.row_number().over(unit_window()))
    assert_same_rows(with_row_number(rows, "unit", ["rank"], "n"), expected)


def test_running_total(rows):
    expected = rows.withColumn("total", F.sum("weight").over(unit_window()))
    assert_same_rows(
        with_running_total(rows, "unit", ["rank"], "weight", "total"), expected
    )


@pytest.mark.parametrize("block_rows", [3, 10, 64, 10_000])
def test_bounded_windows_across_block_boundaries(rows, block_rows):
    def build_columns(window):
        rolling_sum = F.sum("weight").over(window.rowsBetween(-9, 0))
        return {"recent": rolling_sum, "later": F.lead("weight", 2).over(window)}

    numbered_df = rows.withColumn("n", F.row_number().over(unit_window()))
    result = with_bounded_windows(
        numbered_df, "unit", "n", 9, 2, build_columns, block_rows
    )
    assert_same_rows(result, numbered_df.withColumns(build_columns(unit_window())))
