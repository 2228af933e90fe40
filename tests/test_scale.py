"""Tests that query plans scale to a large, skewed event log."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hazardcast.operators import joins
from hazardcast.operators.revisions import get_current_events
from hazardcast.plans import (
    backtests,
    events,
    features,
    forecast_log,
    forecasts,
    history,
    pyramid,
    trials,
)
from hazardcast.sources.tables import read_table
from hazardcast.study import SEARCH_STUDY
from tests.support import (
    assert_same_rows,
    day,
    make_event,
    get_final_plan,
    write_tables,
)

SMALL_SEARCH = replace(SEARCH_STUDY, widths=(3,), horizon=2)


@pytest.fixture
def tables_too_large_to_broadcast(configure, monkeypatch):
    """Disable broadcast joins and lower partition size thresholds to simulate large tables."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def largest_task_share(df) -> float:
    sizes = (
        df.select(F.spark_partition_id().alias("task")).toPandas().task.value_counts()
    )
    return sizes.max() / sizes.sum()


def extract_shuffle_keys(plan: str) -> set[str]:
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    return set(re.findall(r"(\w+)#", " ".join(shuffles)))


def test_feature_table_prunes_columns_and_avoids_python_udfs(
    spark, awkward_data, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(features.feature_table(spark, awkward_data))
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == [
        "business_unit",
        "event_occurred_lday",
        "event_kind",
        "event_type",
    ]
    assert "Not(EqualTo(business_unit,Central Support))" in plan
    assert (plan.count("Exchange"), plan.count("Sort [")) == (2, 1)
    assert "partial_count" in plan and "Python" not in plan and "Arrow" not in plan


def test_splitting_and_fitting_add_no_shuffle(spark, awkward_data):
    assert (
        get_final_plan(forecasts.ridge_forecast(spark, awkward_data)).count("Exchange")
        == 2
    )


def test_deduplication_partially_aggregates_before_shuffle(spark, awkward_data):
    plan = get_final_plan(
        get_current_events(read_table(spark, awkward_data, "safety_events"), [])
    )
    assert "partial_max_by" in plan.split("Exchange")[-1]


def test_run_comparison_applies_window_group_limit_before_shuffle(spark, awkward_data):
    plan = get_final_plan(forecast_log.compare_forecast_runs(spark, awkward_data))
    assert re.search(r"WindowGroupLimit .* 2, Partial", plan)


def test_best_trials_avoids_hash_shuffle(spark, awkward_data):
    assert "hashpartitioning" not in get_final_plan(
        trials.best_trials(spark, awkward_data)
    )


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_lookup_join_salts_hot_key_for_large_table(
    spark, tables_too_large_to_broadcast, hot_id
):
    reports_df = spark.range(90_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_id}, id) AS asset_id"
    )
    assets_df = spark.range(80_000).selectExpr("id AS asset_id", "string(id) AS owner")
    joined_df = joins.lookup_join(reports_df, assets_df, ["asset_id"])
    assert "Broadcast" not in get_final_plan(joined_df)
    assert largest_task_share(joined_df) < 0.1
    assert_same_rows(joined_df, reports_df.join(assets_df, "asset_id", "left"))


def test_event_history_avoids_skew_for_single_unit_and_day(
    spark, tables_too_large_to_broadcast
):
    events_df = spark.range(200_000).selectExpr(
        "id AS event_id",
        "1 AS revision",
        "'Hot Basin' AS business_unit",
        "'2018-01-01' AS event_occurred_lday",
        "'Incident' AS event_kind",
        "'Recordable' AS event_classification",
        "TIMESTAMP_NTZ '2018-01-01' AS received_at",
        "CAST(NULL AS timestamp_ntz) AS deleted_date",
    )
    history_df = pyramid.build_event_history(events_df, 100).where(
        "recordables_last100 = least(entry_no, 100)"
    )
    assert history_df.where("entry_no = event_id + 1").count() == 200_000
    assert largest_task_share(history_df) <= 0.2


@pytest.mark.parametrize("reports", [3_000, 12_000])
def test_replay_partition_size_stays_bounded_as_log_grows(
    spark, tmp_path, monkeypatch, reports
):
    event_rows = [make_event(i, "Hot Basin", day(i % 20)) for i in range(reports)]
    data_dir = write_tables(tmp_path, safety_events=event_rows)
    max_partition_sizes = []

    def count_by_day_spy(df, by, original=backtests.count_by_day):
        max_partition_sizes.append(largest_task_share(df) * df.count())
        assert "partial_max_by" in get_final_plan(df).split("Exchange")[-1]
        return original(df, by=by)

    monkeypatch.setattr(backtests, "VIEWS_PER_TASK", 1_500, raising=False)
    monkeypatch.setattr(backtests, "count_by_day", count_by_day_spy)
    settings_before = spark.conf.getAll
    total = 14 * reports // 20
    expected = [
        (cutoff, "Hot Basin", day(19), 0, total, total, None, None)
        for cutoff in backtests.CUTOFFS
    ]
    assert_same_rows(backtests.as_known_replay(spark, data_dir), expected)
    assert max(max_partition_sizes) < 2_000
    assert spark.conf.getAll == settings_before
