"""Tests for the pooled models, which are fitted across all units."""

import json

import numpy as np
import pytest

from hazardcast.operators.fitting import Design
from hazardcast.operators.pooled import (
    class_probabilities,
    distributed_forest,
    fit_binomial,
    pooled_forecast,
)
from hazardcast.plans import pyramid
from hazardcast.study import FORECAST_STUDY
from tests.support import collect_sorted_rows, run_sql_to_pandas

LABEL = FORECAST_STUDY.label
TIERS = ["observation", "minor", "recordable"]


def test_pooled_forest_has_no_test_set_leakage(spark):
    def get_train_predictions(test_value):
        df = spark.range(0, 200, numPartitions=2).selectExpr(
            "if(id < 150, 'train', 'test') AS side",
            f"if(id < 150, id, {test_value}) AS x",
            f"if(id < 150, id div 10, {test_value}) AS y",
        )
        forest = distributed_forest(trees=5, seed=9, max_depth=8, max_bins=64)
        forecast_df = pooled_forecast(df, Design(("x",), "y"), forest)
        return collect_sorted_rows(forecast_df.where("side = 'train'"))

    assert get_train_predictions(0) == get_train_predictions(10**6)


def test_recordable_risk_converges_to_penalised_optimum(spark, awkward_data, tmp_path):
    ratios = run_sql_to_pandas(awkward_data, "severity_ratios").dropna(
        subset="minor_prev45"
    )
    result = pyramid.recordable_risk(
        spark, awkward_data, output_dir=str(tmp_path)
    ).toPandas()
    merged = ratios.merge(result, on=["unit", "day"])
    assert len(merged) == len(ratios) == len(result)
    severity = np.log((merged.recordables_prev45 + 1) / (merged.minor_prev45 + 1))
    exposure = np.log((merged.minor_prev45 + 1) / (merged.observations_prev45 + 1))
    x = np.column_stack([np.ones(len(merged)), severity, exposure])
    assert merged[["severity", "exposure"]].to_numpy() == pytest.approx(x[:, 1:])

    model = json.loads((tmp_path / "model.json").read_text())
    weights = np.array(model["coefficients"])
    probabilities = merged.probability.to_numpy()
    assert model["converged"]
    assert probabilities == pytest.approx(1 / (1 + np.exp(-x @ weights)))
    residuals = merged.recordables - (merged.recordables + merged.minor) * probabilities
    assert x.T @ residuals == pytest.approx(weights, abs=1e-8)


def test_binomial_fit_stays_finite_with_single_class(spark):
    df = spark.range(50).selectExpr("id / 10 AS x", "0 AS hits", "1000000 AS misses")
    fit = fit_binomial(df, ["x"], "hits", "misses")
    assert fit.converged
    assert all(
        0 < probability < 1e-4
        for (probability,) in df.select(fit.probability()).collect()
    )
    assert not fit_binomial(df, ["x"], "hits", "misses", max_iterations=2).converged


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_next_entry_class_is_calibrated_and_informative(spark, request, data):
    data_dir = request.getfixturevalue(data)
    examples = run_sql_to_pandas(data_dir, "next_entry_examples").sort_values(
        "entry_no"
    )
    next_day = examples.groupby("unit").day.shift(-1)
    examples["known"] = next_day.notna() & (next_day.astype(str) <= "2018-06-10")
    result = pyramid.next_entry_class(spark, data_dir).toPandas()
    merged = examples.merge(result, on=["event_id", "unit", "next_tier"])
    assert len(merged) == len(examples) == len(result)
    assert (merged.trained == merged.known).all()

    probability_cols = [f"p_{tier}" for tier in TIERS]
    probabilities = merged[probability_cols].to_numpy()
    train_mask = merged.trained.to_numpy()
    one_hot_labels = merged.next_tier.to_numpy()[:, None] == TIERS
    class_priors = one_hot_labels[train_mask].mean(axis=0)
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert probabilities[train_mask].mean(axis=0) == pytest.approx(
        class_priors, abs=0.001
    )
    feature_cols = [
        "tier",
        "observations_last100",
        "minor_last100",
        "recordables_last100",
    ]
    assert (merged.groupby(feature_cols)[probability_cols].nunique() == 1).all(
        axis=None
    )
    for mask, max_loss_ratio in [(train_mask, 1.0), (~train_mask, 1.1)]:
        losses = [
            -(one_hot_labels * np.log(p))[mask].sum()
            for p in (probabilities, class_priors)
        ]
        assert losses[0] < max_loss_ratio * losses[1]


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], [None, None, None]),
        (["minor"], [0, 1, 0]),
        (["observation", "observation", "observation", "recordable"], [0.75, 0, 0.25]),
    ],
)
def test_unobserved_classes_get_no_probability_mass(spark, labels, expected):
    train_df = spark.createDataFrame(
        [(2.0, y, 5) for y in labels], "x double, y string, n int"
    )
    probabilities = class_probabilities(train_df, ["x"], "y", "n", TIERS)
    result = (
        spark.range(1).selectExpr("2D AS x").select(*probabilities.values()).first()
    )
    assert list(result) == pytest.approx(expected, abs=1e-4)
