"""Tests for persisting and reviewing the library's forecast runs."""

from datetime import date

import pytest

from hazardcast.plans import forecast_log
from hazardcast.plans.stored_runs import append_forecast, review_stored_runs
from hazardcast.sources.tables import read_table
from tests.support import day, collect_sorted_rows


def make_run_df(spark, *rows):
    schema = "unit string, day date, incidents_next14 long, prediction double"
    return spark.createDataFrame(rows, schema)


def test_duplicate_forecasts_are_retained_and_latest_is_scored(spark, tmp_path):
    store_dir = str(tmp_path)
    unit = 'Fork, "Upper"\n'
    cutoff = date(2018, 5, 30)
    first_run_df = make_run_df(
        spark, (unit, day(0), 2, 3.0), (unit, day(1), 6, 3.0), ("B", day(0), None, 1.0)
    )
    append_forecast(first_run_df, store_dir, 1, "ridge")
    rows_before = set(read_table(spark, store_dir, "forecast_log").collect())
    append_forecast(
        make_run_df(spark, (unit, day(0), 2, 9.0)), store_dir, 2, "forest", cutoff
    )
    append_forecast(
        make_run_df(spark, (unit, day(0), 2, 2.5)), store_dir, 2, "forest", cutoff
    )

    rows_after = read_table(spark, store_dir, "forecast_log").collect()
    assert (
        rows_before < set(rows_after) and len({row.entry_id for row in rows_after}) == 5
    )
    assert collect_sorted_rows(forecast_log.review_runs(spark, store_dir)) == [
        (1, "B", "ridge", None, 1, 0, None, None, None),
        (1, unit, "ridge", None, 2, 2, 2.0, pytest.approx(5**0.5), -0.25),
        (2, unit, "forest", cutoff, 2, 1, 0.5, 0.5, None),
    ]
    comparison_df = forecast_log.compare_forecast_runs(spark, store_dir).filter(
        "run_id = 2"
    )
    assert collect_sorted_rows(comparison_df.select("earlier_run_id", "gap")) == [
        (1, 0.5)
    ]
