"""Jobs that build features, labels and train/test splits from daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardcast.operators.cleaning import clean_reports
from hazardcast.operators.fitting import Design, repartition_for_compute
from hazardcast.operators.panel import build_daily_panel, fill_calendar
from hazardcast.operators.splits import with_holdout
from hazardcast.operators.windows import (
    build_features,
    build_horizon_features,
    filter_from_study_start,
    trailing_sum,
    with_window_sums,
)
from hazardcast.plans.panels import daily_counts, dense_daily_counts
from hazardcast.sources.tables import read_table
from hazardcast.study import FORECAST_STUDY, LAGGED_STUDY, MEASURES, SEARCH_STUDY, Study


def feature_table(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Build trailing-sum features and the future incident count label per unit and active day."""
    return build_features(daily_counts(spark, data_dir, study), study)


def calendar_feature_table(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Build features over calendar days, so a 14-row window is two weeks even for units with gaps."""
    return build_features(dense_daily_counts(spark, data_dir, study).drop("gap"), study)


def lagged_feature_table(
    spark: SparkSession, data_dir: str, study: Study = LAGGED_STUDY, lag: int = 7
) -> DataFrame:
    """Compute calendar-day trailing sums over the fully cleaned log, lagged by ``lag`` days."""
    panel = build_daily_panel(
        clean_reports(read_table(spark, data_dir, "safety_events")), study
    )
    dense_panel = fill_calendar(panel, MEASURES).drop("weekday", "gap")
    lagged_sums = {
        f"{measure}_lag{window_size}": trailing_sum(measure, window_size, lag)
        for measure in MEASURES
        for window_size in study.widths
    }
    return filter_from_study_start(with_window_sums(dense_panel, lagged_sums), study)


def search_feature_table(
    spark: SparkSession, data_dir: str, study: Study = SEARCH_STUDY
) -> DataFrame:
    """Build the predictors for the search once, with a label for each horizon."""
    return build_horizon_features(daily_counts(spark, data_dir, study), study)


def holdout_split(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Assign each unit's labelled days to the test set or to a fold of the training set."""
    split = with_holdout(feature_table(spark, data_dir, study), Design.of(study), study)
    return split.filter("side <> 'unused'").selectExpr("unit", "day", "side", "fold")


def load_model_features(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Return the feature table, partitioned by unit across all cores for model fitting."""
    return build_features(
        repartition_for_compute(daily_counts(spark, data_dir, study)), study
    )


def load_split_features(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Return :func:`load_model_features` with the holdout columns ``side`` and ``fold`` added."""
    return with_holdout(
        load_model_features(spark, data_dir, study), Design.of(study), study
    )
