"""Fault tolerance tests: results are unchanged after task retries or shuffle file loss."""

import pytest
from pyspark import TaskContext

from hazardcast.models import Forest
from hazardcast.operators.fitting import Design
from hazardcast.operators.validation import holdout_forecast
from hazardcast.plans import features, forecasts, pyramid
from hazardcast.study import FORECAST_STUDY
from tests.support import collect_sorted_rows


def test_forest_fit_is_deterministic_across_task_retries(spark, awkward_data):
    class FailOnceForest(Forest):
        def fit(self, x, y):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")
            return super().fit(x, y)

    split_df = features.load_split_features(spark, awkward_data, FORECAST_STUDY)
    design = Design.of(FORECAST_STUDY)
    baseline_df, retried_df = (
        holdout_forecast(split_df, design, model)
        for model in (Forest(), FailOnceForest())
    )
    assert collect_sorted_rows(retried_df) == collect_sorted_rows(baseline_df)


@pytest.mark.parametrize(
    "job",
    [
        features.calendar_feature_table,
        forecasts.poisson_forecast,
        pyramid.next_entry_examples,
    ],
    ids=lambda job: job.__name__,
)
def test_result_is_recomputed_after_shuffle_file_loss(spark, awkward_data, job):
    result = job(spark, awkward_data)
    expected = collect_sorted_rows(result.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(result.collect()) == expected
