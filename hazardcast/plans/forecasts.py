"""Jobs that forecast incidents per unit and explain the fitted models.

All models are fitted on the training set of the holdout split. Forecasts cover every day with
complete predictors, including the latest days whose label is still unknown.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.functions.metrics import mae
from hazardcast.models import Forest, LeastSquares, Poisson, Ridge
from hazardcast.operators.fitting import (
    Design,
    apply_coefficients,
    predictor_map_sql,
    fit_models,
)
from hazardcast.operators.pooled import distributed_forest, pooled_forecast
from hazardcast.operators.validation import (
    holdout_forecast,
    compute_feature_importances,
)
from hazardcast.plans.features import load_split_features
from hazardcast.sources.results import append_run, save_table
from hazardcast.study import FORECAST_STUDY, Study
from hazardcast.workspace import get_job_dir, materialize

logger = logging.getLogger(__name__)


def select_forecast_timeline(forecast: DataFrame, study: Study) -> DataFrame:
    """Select the label, reporting activity and prediction for each unit and day."""
    return forecast.selectExpr(
        "unit", "day", "side", study.label, study.activity, "prediction"
    )


def summarise_latest_forecast(forecast: DataFrame, study: Study) -> DataFrame:
    """Return each unit's latest prediction with the test MAE of the model and the baseline."""
    with_test_labels = forecast.selectExpr(
        "*", f"if(side = 'test', {study.label}, NULL) AS held_out"
    )
    return with_test_labels.groupBy("unit").agg(
        F.expr("max(day) AS last_day"),
        F.expr("count_if(side = 'train') AS train_rows"),
        F.expr("count(held_out) AS test_rows"),
        mae(study.baseline, "held_out").alias("baseline_mae"),
        mae("prediction", "held_out").alias("model_mae"),
        F.expr("max_by(prediction, day) AS forecast"),
    )


def _select_predictions(forecast: DataFrame, study: Study) -> DataFrame:
    return forecast.selectExpr("unit", "day", "side", study.label, "prediction")


def incident_forecast(
    spark: SparkSession,
    data_dir: str,
    study: Study = FORECAST_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast with one random forest per unit, and append the run to ``forecasts``."""
    split = load_split_features(spark, data_dir, study)
    forest = Forest(study.trees, study.seed)
    forecast = holdout_forecast(split, Design.of(study), forest, keep=[study.activity])
    job_dir = get_job_dir(spark, "incident_forecast", output_dir)
    return append_run(select_forecast_timeline(forecast, study), f"{job_dir}/forecasts")


def unit_outlook(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Return one row per unit with its latest random forest incident forecast and test errors."""
    split = load_split_features(spark, data_dir, study)
    forest = Forest(study.trees, study.seed)
    forecast = holdout_forecast(split, Design.of(study), forest, keep=[study.baseline])
    return summarise_latest_forecast(forecast, study)


def ridge_forecast(
    spark: SparkSession,
    data_dir: str,
    study: Study = FORECAST_STUDY,
    alpha: float = Ridge.alpha,
) -> DataFrame:
    """Forecast with one ridge model per unit. Fits are exact and cheap; predictions can be negative."""
    split = load_split_features(spark, data_dir, study)
    return _select_predictions(
        holdout_forecast(split, Design.of(study), Ridge(alpha)), study
    )


def poisson_forecast(
    spark: SparkSession,
    data_dir: str,
    study: Study = FORECAST_STUDY,
    max_iterations: int = Poisson.max_iterations,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast with one Poisson regression per unit. Predictions are always non-negative.

    The coefficients are written to ``models``. If a unit's fit does not converge, its ``converged``
    flag is false and a warning is logged.
    """
    design = Design.of(study)
    split = materialize(load_split_features(spark, data_dir, study))
    fitted_models = fit_models(
        split.filter("side = 'train'"), design, Poisson(max_iterations=max_iterations)
    )
    models_path = f"{get_job_dir(spark, 'poisson_forecast', output_dir)}/models"
    models = save_table(fitted_models, models_path)
    if unconverged_count := models.filter("NOT converged").count():
        logger.warning(
            "The Poisson fit of %d units did not converge; see %s",
            unconverged_count,
            models_path,
        )
    return _select_predictions(
        apply_coefficients(split, models, design, log_link=True), study
    )


def pooled_forest_forecast(
    spark: SparkSession,
    data_dir: str,
    study: Study = FORECAST_STUDY,
    max_depth: int = 10,
    max_bins: int = 128,
) -> DataFrame:
    """Forecast with one pooled random forest, which also covers units with little history.

    MLlib limits tree depth to ``max_depth`` (up to 30) and uses up to ``max_bins`` bins per
    predictor to find splits. Training time roughly doubles for every two additional levels.
    """
    split = load_split_features(spark, data_dir, study)
    forest = distributed_forest(study.trees, study.seed, max_depth, max_bins)
    return _select_predictions(pooled_forecast(split, Design.of(study), forest), study)


def linear_coefficients(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Fit a least-squares model per unit and return its intercept and coefficients."""
    design = Design.of(study)
    training_set = load_split_features(spark, data_dir, study).filter("side = 'train'")
    coefficient_map_expr = f"map_concat(map('intercept', intercept), {predictor_map_sql(design, 'slopes')})"
    return fit_models(training_set, design, LeastSquares()).selectExpr(
        "unit", f"explode({coefficient_map_expr}) AS (term, coefficient)", "train_rows"
    )


def feature_importances(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Rank the predictors by feature importance in each unit's random forest."""
    split = load_split_features(spark, data_dir, study)
    return compute_feature_importances(
        split, Design.of(study), Forest(study.trees, study.seed)
    )
