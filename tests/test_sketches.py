"""Tests that approximate profiles stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from hazardcast.operators import profiling
from hazardcast.plans import profiles
from tests.awkward import awkward_tables


def get_non_null_values(column: str) -> list:
    return [
        row[column]
        for row in awkward_tables()["safety_events"]
        if row.get(column) is not None
    ]


def test_cardinality_counts_empty_strings_and_ignores_nulls(spark, awkward_data):
    rows = profiles.approx_column_cardinality(spark, awkward_data).collect()
    assert len(rows) == 16
    for column, non_null_rows, estimate in rows:
        assert non_null_rows == len(get_non_null_values(column))
        assert estimate == pytest.approx(
            len(set(get_non_null_values(column))), rel=0.02
        )


def test_high_cardinality_estimate_is_within_tolerance(spark):
    df = spark.range(900_000).selectExpr("string(id div 3) AS `it's.odd`")
    [(column, _, estimate)] = profiling.estimate_cardinality(df).collect()
    assert (column, estimate) == ("it's.odd", pytest.approx(300_000, rel=0.03))


def test_frequent_values_match_exact_counts(spark, awkward_data):
    result_pdf = profiles.approx_frequent_values(spark, awkward_data).toPandas()
    assert result_pdf.category_column.nunique() == 4
    for column, group_pdf in result_pdf.groupby("category_column"):
        counts = Counter(get_non_null_values(column))
        estimates = dict(zip(group_pdf.category_value, group_pdf.events_estimate))
        assert set(group_pdf.non_null_rows) == {counts.total()}
        assert {v for v, n in counts.items() if n >= 0.01 * counts.total()} <= set(
            estimates
        )
        assert all(
            counts[v] == n >= 0.005 * counts.total() for v, n in estimates.items()
        )


def test_frequent_values_exclude_long_tail(spark):
    num_rows = 1_000_000
    df = spark.range(num_rows).selectExpr("""
        CASE WHEN id % 100 = 0 THEN 'common' WHEN id % 210 = 1 THEN 'rare' ELSE string(id) END
        AS company
        """)
    [row] = profiling.find_frequent_values(df, ["company"]).collect()
    assert row.category_value == "common"
    assert row.events_estimate == pytest.approx(num_rows / 100, abs=0.001 * num_rows)


def test_describe_is_exact_when_all_values_are_distinct(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = np.random.default_rng(0).normal(1e6, 1, 1002)
    df = spark.createDataFrame(
        [("a", float(value)) for value in values], "g string, v double"
    )
    expected_stats = [values.std(ddof=1), *np.quantile(values, [0, 0.25, 0.5, 0.75, 1])]
    summary = profiling.describe_by_group(df, "g", "v").first()
    assert list(summary[1:]) == pytest.approx(
        [1002, values.mean(), *expected_stats], rel=0, abs=1e-8
    )
