"""Evaluation jobs for the per-unit models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.functions.metrics import mae, r2, rmse
from hazardcast.models import Forest, LeastSquares, model_named
from hazardcast.operators.fitting import Design, repartition_for_compute
from hazardcast.operators.splits import with_blocked_folds
from hazardcast.operators.validation import (
    compare_models,
    cross_validate,
    get_test_predictions,
    holdout_forecast,
    predict_out_of_fold,
    compute_feature_importances,
    build_scorecard,
)
from hazardcast.plans.features import (
    lagged_feature_table,
    load_model_features,
    load_split_features,
)
from hazardcast.sources.results import save_table
from hazardcast.study import (
    ACTIVE_DAYS_STUDY,
    BLOCKED_STUDY,
    FORECAST_STUDY,
    LAGGED_STUDY,
    Study,
)
from hazardcast.workspace import get_job_dir, materialize


def persistence_baseline(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Evaluate the naive baseline (next period equals the previous one) on the test set."""
    test_df = load_split_features(spark, data_dir, study).filter("side = 'test'")
    return test_df.groupBy("unit").agg(
        F.expr("count(*) AS test_rows"),
        mae(study.baseline, study.label).alias("mae"),
        rmse(study.baseline, study.label).alias("rmse"),
        r2(study.baseline, study.label).alias("r2"),
    )


def forecast_scorecard(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Report each forest's cross-validated R-squared and test MAE, along with the baseline MAE."""
    split_df = load_split_features(spark, data_dir, study)
    forest = Forest(study.trees, study.seed)
    return build_scorecard(
        split_df, Design.of(study), forest, study.folds, study.baseline
    )


def measured_vs_predicted(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Return the actual and predicted incident counts for each day in the test set."""
    design = Design.of(study)
    forest = Forest(study.trees, study.seed)
    split_df = load_split_features(spark, data_dir, study)
    forecast_df = holdout_forecast(split_df, design, forest, keep=[study.baseline])
    return get_test_predictions(forecast_df, design, study.baseline)


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = ("naive", "linear", "ridge", "forest"),
    study: Study = FORECAST_STUDY,
) -> DataFrame:
    """Evaluate the named models on the same split and flag the best one for each unit.

    Supported models are ``naive``, ``linear``, ``ridge``, ``poisson`` and ``forest``.
    """
    candidates = {
        name: (
            study.baseline
            if name == "naive"
            else model_named(name, study.trees, study.seed)
        )
        for name in models
    }
    return compare_models(
        load_split_features(spark, data_dir, study), Design.of(study), candidates
    )


def _fold_predictions(folds_df: DataFrame, study: Study) -> DataFrame:
    return predict_out_of_fold(
        folds_df, Design.of(study), Forest(study.trees, study.seed), study.folds
    )


def out_of_fold_forecast(
    spark: SparkSession,
    data_dir: str,
    study: Study = ACTIVE_DAYS_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Generate out-of-fold forest predictions for every training day, and score each unit.

    Also writes ``importances``, from a forest fitted to each unit's full training set.
    """
    split_df = load_split_features(spark, data_dir, study)
    train_df = repartition_for_compute(materialize(split_df.filter("side = 'train'")))
    importances_df = compute_feature_importances(
        train_df, Design.of(study), Forest(study.trees, study.seed)
    )
    save_table(
        importances_df,
        f"{get_job_dir(spark, 'out_of_fold_forecast', output_dir)}/importances",
    )
    return _fold_predictions(train_df, study)


def out_of_fold_by_model(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = ("linear", "ridge"),
    study: Study = ACTIVE_DAYS_STUDY,
) -> DataFrame:
    """Generate each named model's out-of-fold predictions on the same training folds.

    Supported models are ``linear``, ``ridge``, ``poisson`` and ``forest``. ``label_min`` and
    ``label_max`` give each unit's label range over the train and test sets.
    """
    if not models:
        raise ValueError("Name at least one model")
    bounds = {
        f"label_{agg}": f"{agg}({study.label}) OVER (PARTITION BY unit)"
        for agg in ("min", "max")
    }
    labelled_df = load_split_features(spark, data_dir, study).filter("side <> 'unused'")
    with_bounds_df = labelled_df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in bounds.items())
    )
    train_df = repartition_for_compute(
        materialize(with_bounds_df.filter("side = 'train'"))
    )

    def predict_with_model(name: str) -> DataFrame:
        model = model_named(name, study.trees, study.seed)
        predictions_df = predict_out_of_fold(
            train_df, Design.of(study), model, study.folds, list(bounds)
        )
        return predictions_df.select(
            "unit", F.lit(name).alias("model_type"), *predictions_df.columns[1:]
        )

    return reduce(
        lambda acc, df: acc.union(df), map(predict_with_model, dict.fromkeys(models))
    )


def blocked_cv_forecast(
    spark: SparkSession, data_dir: str, study: Study = BLOCKED_STUDY
) -> DataFrame:
    """Run blocked cross-validation on each unit's forest, with less leakage than random folds."""
    features_df = load_model_features(spark, data_dir, study)
    return _fold_predictions(
        with_blocked_folds(features_df, Design.of(study), study.folds), study
    )


def linear_cv_rmse(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Report least-squares train and test RMSE over blocked folds to detect overfitting."""
    design = Design.of(study)
    folds_df = with_blocked_folds(
        load_model_features(spark, data_dir, study), design, study.folds
    )
    return cross_validate(folds_df, design, LeastSquares(), study.folds).drop("cv_r2")


def observation_signal(
    spark: SparkSession, data_dir: str, study: Study = LAGGED_STUDY
) -> DataFrame:
    """Measure how well observations alone explain a unit's incidents in the same week.

    A forest predicts lagged weekly incidents from the day's observations and their lagged weekly
    sum, using blocked cross-validation. This measures association; it is not a forecast.
    """
    width = study.widths[0]
    design = Design(
        ("observations", f"observations_lag{width}"), f"incidents_lag{width}"
    )
    features_df = repartition_for_compute(lagged_feature_table(spark, data_dir, study))
    folds_df = with_blocked_folds(features_df, design, study.folds)
    return cross_validate(
        folds_df, design, Forest(study.trees, study.seed), study.folds
    )
