"""Tests for cleaning, encoding, panels, windows and splits on small, hand-verifiable inputs."""

from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazardcast.operators.cleaning import clean_reports
from hazardcast.operators.fitting import Design
from hazardcast.operators.panel import build_daily_panel, fill_calendar
from hazardcast.operators.splits import with_blocked_folds, with_holdout
from hazardcast.operators.windows import (
    WindowSum,
    forward_sum,
    trailing_sum,
    with_window_sums,
)
from hazardcast.plans.events import event_indicators
from hazardcast.plans.features import feature_table
from hazardcast.plans.panels import activity_timeline, dense_category_panel
from hazardcast.study import FORECAST_STUDY, Study
from tests.support import (
    day,
    make_event,
    make_table_df,
    collect_sorted_rows,
    write_tables,
)

# Incident counts for one unit, keyed by day offset. Days 3 and 4 are missing.
SERIES = {0: 1, 1: 0, 2: 2, 5: 3, 6: 0, 7: 1}


def make_panel_df(spark, **units):
    rows = [
        (unit, day(n), count)
        for unit, counts in units.items()
        for n, count in counts.items()
    ]
    return spark.createDataFrame(rows, "unit string, day date, incidents bigint")


def column(df, name):
    return [row[name] for row in df.filter("unit = 'A'").orderBy("day").collect()]


def test_comment_source_depends_on_recorded_action(spark):
    cases = [
        ("Action Completed Onsite", "fixed", "call back", "fixed"),
        ("Action Completed Onsite", None, "call back", "None"),
        ("Further Action Necessary", "fixed", "call back", "call back"),
        ("Further Action Necessary", "fixed", None, "None"),
        ("Anything else", "", "call back", ""),
        ("Anything else", None, "call back", "call back"),
        (None, "fixed", None, None),
    ]
    fields = ["immediate_actions_taken", "onsite_detail", "further_action_comments"]
    base_fields = {"company_involved": "Acme", "job_type_observed": "Drilling"}
    rows = [
        make_event(n, "A", None, **base_fields, **dict(zip(fields, c)))
        for n, c in enumerate(cases)
    ]
    cleaned = (
        clean_reports(make_table_df(spark, "safety_events", rows))
        .orderBy("event_id")
        .collect()
    )
    assert [row.comments for row in cleaned] == [case[-1] for case in cases[:-1]]
    assert {(row.company_involved, row.stop_job) for row in cleaned} == {
        ("Other", "No")
    }


def test_study_filters_units_and_event_types(spark):
    rows = [
        make_event(1, "O'Neil", day(0)),
        make_event(2, "O'Neil", day(0), event_type="Minor spill"),
        make_event(3, "Central Support", day(0), event_type="Material Release"),
        make_event(4, "Elsewhere", day(0)),
    ]
    study = Study(
        units=("O'Neil", "Central Support"),
        excluded_units=(),
        excluded_types="[Ss]pill",
    )
    panel_df = build_daily_panel(make_table_df(spark, "safety_events", rows), study)
    assert collect_sorted_rows(panel_df) == [
        ("Central Support", day(0), 0, 1, 0),
        ("O'Neil", day(0), 0, 1, 0),
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"widths": (3, 3)},
        {"widths": ()},
        {"horizon": 0},
        {"folds": 1},
        {"test_percent": 100},
    ],
)
def test_invalid_study_config_is_rejected(change):
    with pytest.raises(ValueError):
        replace(FORECAST_STUDY, **change)


def test_indicator_columns_are_written_with_unique_names(spark, tmp_path):
    kinds = ["incident", "Incident", "Incident ", None]
    rows = [
        make_event(event_id, "A", day(0), kind) for event_id, kind in enumerate(kinds)
    ]
    event_indicators(
        spark, write_tables(tmp_path, safety_events=rows), str(tmp_path / "out")
    )
    indicators_df = spark.read.parquet(str(tmp_path / "out" / "indicators")).drop(
        "revision"
    )
    suffixes = ["Incident", "Incident_", "incident_2"]
    assert indicators_df.columns[1:] == [f"event_kind_{suffix}" for suffix in suffixes]
    assert collect_sorted_rows(indicators_df) == [
        (0, 0, 0, 1),
        (1, 1, 0, 0),
        (2, 0, 1, 0),
        (3, 0, 0, 0),
    ]


@pytest.mark.parametrize("count", [301, pytest.param(10_001, marks=pytest.mark.slow)])
def test_encodes_high_cardinality_categories(spark, tmp_path, count):
    rows = [make_event(i, "A", day(i % 2), f"kind {i:05}") for i in range(count)]
    data_dir = write_tables(tmp_path, safety_events=rows)
    flags_df = event_indicators(spark, data_dir, str(tmp_path / "out"))
    is_valid_encoding = (
        f"length(kind_flags) = {count} AND instr(kind_flags, '1') = event_id + 1"
    )
    assert flags_df.filter(is_valid_encoding).count() == count
    panel_df = dense_category_panel(spark, data_dir, output_dir=str(tmp_path / "out"))
    assert collect_sorted_rows(panel_df) == [
        ("A", day(offset), "event_kind", f"kind {i:05}", int(i % 2 == offset))
        for offset in range(2)
        for i in range(count)
    ]
    for table in ("indicators", "panel"):
        assert (
            len(spark.read.parquet(str(tmp_path / "out" / table)).schema) == count + 2
        )


def test_features_start_after_per_unit_warm_up_period(spark, tmp_path):
    start_offsets = {"A": -9, "B": 5}
    rows = [
        make_event(n, unit, day(start + n))
        for unit, start in start_offsets.items()
        for n in range(5)
    ]
    data_dir = write_tables(tmp_path, safety_events=rows)
    features_df = feature_table(
        spark, data_dir, replace(FORECAST_STUDY, warm_up_days=3)
    )
    expected = [
        ("A", day(-6), 3),
        ("A", day(-5), 3),
        ("B", day(8), 3),
        ("B", day(9), 3),
    ]
    assert (
        collect_sorted_rows(features_df.select("unit", "day", "incidents_prev3"))
        == expected
    )


def test_category_panel_is_written_in_wide_format_with_profile(spark, tmp_path):
    rows = [
        make_event(1, "A", day(0), event_classification="Near miss"),
        make_event(2, "B", day(1), None),
    ]
    data_dir = write_tables(tmp_path, safety_events=rows)
    dense_category_panel(spark, data_dir, output_dir=str(tmp_path / "out"))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out" / "panel"))) == [
        ("A", day(0), 1, 1),
        ("A", day(1), 0, 0),
        ("B", day(0), 0, 0),
        ("B", day(1), 0, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "panel_profile"))
    ) == [
        ("day", 2, "date", 4, 0),
        ("event_classification_Near_miss", 4, "bigint", 4, 0),
        ("event_kind_Incident", 3, "bigint", 4, 0),
        ("unit", 1, "string", 4, 0),
    ]


def test_timeline_files_are_globally_sorted_by_day(
    spark, awkward_data, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    activity_timeline(spark, awkward_data, output_dir=str(tmp_path))
    files = sorted((tmp_path / "timeline").glob("part-*"))
    days = [value for file in files for value in pq.read_table(file)["day"].to_pylist()]
    assert len(files) > 1 and days == sorted(days)


def test_window_sums_are_row_based_and_null_for_incomplete_frames(spark):
    sums = {
        "prev": trailing_sum("incidents", 2),
        "next": forward_sum("incidents", 2),
        "lagged": trailing_sum("incidents", 2, lag=2),
    }
    result = with_window_sums(make_panel_df(spark, A=SERIES, B={3: 50, 4: 60}), sums)
    assert column(result, "prev") == [None, None, 1, 2, 5, 3]
    assert column(result, "next") == [2, 5, 3, 1, None, None]
    assert column(result, "lagged") == [None, None, None, 1, 2, 5]


def test_fill_calendar_uses_global_date_range(spark):
    dense_df = fill_calendar(
        make_panel_df(spark, A=SERIES, B={-1: 9, 8: 9}), ["incidents"]
    )
    assert column(dense_df, "incidents") == [0, 1, 0, 2, 0, 0, 3, 0, 1, 0]
    assert column(dense_df, "gap") == [offset not in SERIES for offset in range(-1, 9)]
    assert column(dense_df, "weekday") == [6, 0, 1, 2, 3, 4, 5, 6, 0, 1]
    assert dense_df.count() == 20


@given(
    st.lists(st.integers(0, 10**12), max_size=12), st.integers(-6, 6), st.integers(0, 5)
)
@settings(max_examples=12, deadline=None)
def test_window_sum_matches_list_slice_sum(spark, counts, start, span):
    end = start + span
    panel_df = make_panel_df(spark, A=dict(enumerate(counts)))
    expected = [
        (
            sum(counts[n + start : n + end + 1])
            if 0 <= n + start and n + end < len(counts)
            else None
        )
        for n in range(len(counts))
    ]
    assert (
        column(
            with_window_sums(panel_df, {"s": WindowSum("incidents", start, end)}), "s"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [
        (1, {None: 1}),
        (11, {None: 3, 1: 3, 2: 3, 3: 2}),
        (15, {None: 3, 1: 4, 2: 4, 3: 4}),
    ],
)
def test_holdout_sizes_are_exact(spark, rows, sizes):
    panel_df = make_panel_df(spark, A={**dict.fromkeys(range(rows), 1), 99: None})
    split_df = with_holdout(panel_df, Design(("day",), "incidents"), FORECAST_STUDY)
    assert Counter(column(split_df.filter("side <> 'unused'"), "fold")) == sizes
    assert column(split_df, "side")[-1] == "unused"


def test_holdout_depends_only_on_seed(spark):
    design = Design(("day",), "incidents")
    counts = dict.fromkeys(range(40), 1)
    single_unit_df = make_panel_df(spark, A=counts)
    multi_unit_df = make_panel_df(spark, B=counts, A=counts).repartition(5)
    folds = column(with_holdout(single_unit_df, design, FORECAST_STUDY), "fold")
    assert folds == column(with_holdout(multi_unit_df, design, FORECAST_STUDY), "fold")
    assert folds != column(
        with_holdout(single_unit_df, design, replace(FORECAST_STUDY, seed=1)), "fold"
    )


def test_blocked_folds_are_contiguous(spark):
    panel_df = make_panel_df(spark, A=dict.fromkeys(range(11), 1), B={0: 1, 1: 1})
    folds_df = with_blocked_folds(panel_df, Design(("day",), "incidents"), 3)
    assert column(folds_df, "fold") == [1] * 4 + [2] * 4 + [3] * 3
    assert folds_df.count() == 11
