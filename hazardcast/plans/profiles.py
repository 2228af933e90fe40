"""Jobs that profile the event log and features before modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazardcast.operators import profiling
from hazardcast.plans.features import feature_table, load_model_features
from hazardcast.sources.tables import read_table, get_table_path
from hazardcast.study import FORECAST_STUDY, MEASURES, Study

_RECODED_FIELDS = (
    "business_unit",
    "company_involved",
    "job_type_observed",
    "event_type",
)


def _read_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table without enforcing a schema, so profiles reflect the files' actual columns."""
    return spark.read.parquet(get_table_path(data_dir, table))


def _numeric_columns(study: Study) -> list[str]:
    return [*MEASURES, *study.predictors, study.label]


def column_profile(
    spark: SparkSession, data_dir: str, table: str = "safety_events"
) -> DataFrame:
    """Report the data type and the populated and missing value counts of each column in a table."""
    return profiling.profile_columns(_read_raw_table(spark, data_dir, table))


def approx_column_cardinality(
    spark: SparkSession, data_dir: str, table: str = "safety_events"
) -> DataFrame:
    """Estimate the cardinality of each string column to find candidates for one-hot encoding."""
    return profiling.estimate_cardinality(_read_raw_table(spark, data_dir, table))


def approx_frequent_values(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = _RECODED_FIELDS,
    share: float = 0.01,
) -> DataFrame:
    """Find the frequent values to keep when a column's rare values are recoded as ``Other``."""
    return profiling.find_frequent_values(
        read_table(spark, data_dir, "safety_events"), columns, share
    )


def category_levels(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("business_unit", "event_kind", "event_classification"),
) -> DataFrame:
    """List each column's distinct values and their frequencies, in order of first appearance."""
    events = read_table(spark, data_dir, "safety_events")
    return profiling.levels_by_appearance(
        events, columns, ["received_at", "event_id", "revision"]
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Compute pairwise correlations among the features and the label, per unit."""
    return profiling.compute_correlations(
        load_model_features(spark, data_dir, study), _numeric_columns(study)
    )


def feature_histograms(
    spark: SparkSession, data_dir: str, bins: int = 10, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Compute histograms of each feature and the label, per unit."""
    return profiling.compute_histograms(
        load_model_features(spark, data_dir, study), _numeric_columns(study), bins
    )


def approx_feature_quartiles(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Compute approximate quartiles of each feature across all units, without sorting the panel."""
    features = feature_table(spark, data_dir, study)
    return profiling.approx_quartiles(features, _numeric_columns(study))
