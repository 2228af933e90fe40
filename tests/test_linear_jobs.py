"""Tests for the least-squares, ridge and Poisson jobs, using brute-force reference fits."""

import logging

import numpy as np
import pytest

from hazardcast.plans import evaluation, forecasts
from hazardcast.plans.features import feature_table
from hazardcast.study import ACTIVE_DAYS_STUDY, FORECAST_STUDY
from tests import brute_force
from tests.brute_force import to_matrix
from tests.support import assert_same_rows, run_sql_to_pandas

PREDICTORS = FORECAST_STUDY.predictors
LABEL = FORECAST_STUDY.label


@pytest.fixture(scope="module")
def features(awkward_data):
    return run_sql_to_pandas(awkward_data, "feature_table").sort_values(["unit", "day"])


@pytest.fixture(scope="module")
def split(features):
    return brute_force.split(features)


def fit_predictor(fit_fn, train_pdf):
    predict = fit_fn(to_matrix(train_pdf, PREDICTORS), to_matrix(train_pdf, LABEL))
    return lambda test_pdf: predict(to_matrix(test_pdf, PREDICTORS))


def test_model_comparison_selects_models_by_name(spark, awkward_data):
    result = evaluation.model_comparison(
        spark, awkward_data, ["poisson", "naive"]
    ).toPandas()
    assert set(result.model_type) == {"poisson", "naive"}
    assert (result.groupby("unit").best.sum() == 1).all()


def test_poisson_forecast_logs_unconverged_units(spark, awkward_data, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        forecasts.poisson_forecast(
            spark, awkward_data, max_iterations=1, output_dir=str(tmp_path)
        )
    num_unconverged = (
        spark.read.parquet(str(tmp_path / "models")).where("NOT converged").count()
    )
    assert (
        num_unconverged and f"{num_unconverged} units did not converge" in caplog.text
    )


def test_out_of_fold_by_model(spark, awkward_data):
    features_pdf = (
        feature_table(spark, awkward_data, ACTIVE_DAYS_STUDY)
        .toPandas()
        .sort_values(["unit", "day"])
    )
    feature_cols = ACTIVE_DAYS_STUDY.predictors
    expected = []
    for unit, unit_pdf in (
        brute_force.split(features_pdf).query("side != 'unused'").groupby("unit")
    ):
        train_pdf, label_range = unit_pdf[unit_pdf.side == "train"], unit_pdf[
            LABEL
        ].agg(["min", "max"]).astype(int)
        for model_name, fit_fn in (
            ("linear", brute_force.least_squares),
            ("ridge", brute_force.ridge),
        ):
            score = brute_force.cv_r2(train_pdf, feature_cols, LABEL, fit_fn)
            for fold, val_pdf in train_pdf.groupby("fold"):
                fold_train_pdf, predictions = train_pdf[train_pdf.fold != fold], [
                    None
                ] * len(val_pdf)
                if len(fold_train_pdf):
                    predict = fit_fn(
                        to_matrix(fold_train_pdf, feature_cols),
                        to_matrix(fold_train_pdf, LABEL),
                    )
                    predictions = predict(to_matrix(val_pdf, feature_cols))
                expected += [
                    (
                        unit,
                        model_name,
                        day,
                        int(fold),
                        int(label),
                        prediction,
                        score,
                        *label_range,
                    )
                    for day, label, prediction in zip(
                        val_pdf.day, val_pdf[LABEL], predictions
                    )
                ]
    assert_same_rows(
        evaluation.out_of_fold_by_model(spark, awkward_data), expected, 1e-6
    )
