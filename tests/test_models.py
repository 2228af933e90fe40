"""Unit tests for the per-group estimators. These run without Spark."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazardcast.models import Forest, LeastSquares, Model, Poisson, Ridge, model_named
from hazardcast.models.node_tables import SplitFinder, sort_each_column
from tests import brute_force


@st.composite
def count_problems(draw, max_width=4):
    """Generate (x, y, x_test) from small integers so ties, constants and collinearity are common."""
    num_rows = draw(st.integers(1, 25))
    num_features = draw(st.integers(1, max_width))
    rng = np.random.default_rng(draw(st.integers(0, 10**6)))
    x = rng.integers(draw(st.integers(1, 9)), size=(num_rows + 6, num_features)).astype(
        float
    )
    y = rng.integers(draw(st.integers(1, 6)), size=num_rows).astype(float)
    return x[:num_rows], y, x[num_rows:]


@given(count_problems(max_width=8))
@settings(deadline=None)
def test_least_squares_returns_minimum_norm_solution(dataset):
    x, y, _ = dataset
    fit = LeastSquares().fit(x, y)
    expected = brute_force.least_squares_coefficients(x, y)
    assert [fit.intercept, *fit.slopes] == pytest.approx(expected, abs=1e-7)


@given(count_problems(max_width=8))
@settings(deadline=None)
def test_ridge_matches_reference_at_any_feature_scale(dataset):
    x, y, x_test = dataset
    expected = pytest.approx(brute_force.ridge(x, y)(x_test), abs=1e-9)
    scale = 10.0 ** np.arange(x.shape[1])
    assert Ridge().fit(x, y).predict(x_test) == expected
    assert Ridge().fit(x * scale, y).predict(x_test * scale) == expected


@pytest.mark.parametrize(
    "model", [LeastSquares(), Ridge()], ids=lambda model: model.name
)
def test_coefficients_are_numerically_stable_for_large_counts(model):
    rng = np.random.default_rng(0)
    x = rng.integers(50, size=(7, 11)).astype(float)
    y = rng.integers(9, size=7).astype(float)
    assert model.fit(x + 1e11, y).slopes == pytest.approx(
        model.fit(x, y).slopes, abs=1e-12
    )


@given(count_problems(), st.sampled_from([1, 1000, 10**8]))
@settings(deadline=None)
def test_poisson_fit_is_a_stationary_point(dataset, magnitude):
    x, y = dataset[0], dataset[1] * magnitude
    fit = Poisson().fit(x, y)
    residuals = y - fit.predict(x)
    assert fit.converged
    assert residuals.sum() == pytest.approx(0, abs=1e-8 * magnitude)
    gradient = (x - x.mean(axis=0)).T @ residuals - fit.slopes * x.var(axis=0)
    assert gradient == pytest.approx(0, abs=1e-7 * magnitude)


def test_poisson_reports_non_convergence_at_max_iterations():
    x = np.arange(20.0)[:, None]
    assert not Poisson(max_iterations=1).fit(x, x[:, 0] ** 2).converged


@given(count_problems(max_width=1), st.integers(0, 99))
@settings(deadline=None)
def test_forest_matches_mean_of_brute_force_trees(dataset, seed):
    x, y, x_test = dataset
    samples = np.random.default_rng(seed).integers(len(y), size=(3, len(y)))
    expected = np.mean(
        [brute_force.tree(x[idx], y[idx])(x_test) for idx in samples], axis=0
    )
    assert Forest(3, seed).fit(x, y).predict(x_test) == pytest.approx(expected)


@pytest.mark.parametrize("seed", range(5))
def test_forest_predictions_and_importances_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    x = rng.integers(3, size=(600, 3)).astype(float)
    y = rng.integers(1000, size=600) + 200 * x[:, 1]
    gains = np.zeros(3)
    samples = np.random.default_rng(seed).integers(len(y), size=(2, len(y)))
    expected = np.mean(
        [brute_force.tree(x[idx], y[idx], gains)(x) for idx in samples], axis=0
    )
    fit = Forest(2, seed).fit(x, y)
    assert fit.predict(x) == pytest.approx(expected)
    assert fit.importances == pytest.approx(gains / gains.sum())


@given(count_problems())
@settings(deadline=None)
def test_forest_predicts_within_label_range_and_ignores_constant_features(dataset):
    x, y, x_test = dataset
    fit = Forest(5).fit(x, y)
    predictions = fit.predict(x_test)
    assert y.min() <= predictions.min() and predictions.max() <= y.max()
    assert fit.importances.min() >= 0
    assert fit.importances.sum() in (0, pytest.approx(1))
    assert not fit.importances[x.std(axis=0) == 0].any()
    assert y.std() > 0 or not fit.importances.any()


@pytest.mark.parametrize(
    "model", [Ridge(), Forest(trees=4)], ids=lambda model: model.name
)
@given(count_problems(max_width=5))
@settings(deadline=None)
def test_predict_subsets_matches_refitting_each_subset(model, dataset):
    expected = Model.predict_subsets(model, *dataset)
    assert model.predict_subsets(*dataset) == pytest.approx(expected, abs=1e-9)


def test_ridge_predict_subsets_avoids_allocating_a_matrix_per_subset():
    rng = np.random.default_rng(3)
    x = rng.poisson(30, size=(41, 12)).astype(float)
    y = rng.poisson(4, 40).astype(float)
    x[:, 2], x[:, 5] = 7, x[:, 4]
    tracemalloc.start()
    try:
        predictions = Ridge().predict_subsets(x[:40], y, x[40:])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4095 * np.eye(12).nbytes / 2
    assert predictions == pytest.approx(
        Model.predict_subsets(Ridge(), x[:40], y, x[40:]), 1e-12
    )


def test_subset_forests_match_refitting_on_large_training_set():
    rng = np.random.default_rng(3)
    x = rng.poisson(30, size=(700, 4)).astype(float)
    y = rng.poisson(4, 500).astype(float)
    dataset = x[:500], y, x[500:]
    expected = Model.predict_subsets(Forest(30), *dataset)
    assert Forest(30).predict_subsets(*dataset) == pytest.approx(expected)


@pytest.mark.parametrize(
    "scale, shift", [(1, 0), (200, 0), (10**6, 0), (1, -5), (0.25, 0)], ids=str
)
@pytest.mark.parametrize("rows, unseen", [(64, 64), (65, 1), (128, 65), (300, 130)])
def test_subset_forests_match_refitting_across_labels_and_row_counts(
    rows, unseen, scale, shift
):
    rng = np.random.default_rng(rows)
    x = rng.poisson([1, 30, 10**4], size=(rows + unseen, 3)) / 4
    dataset = x[:rows], rng.poisson(4, rows) * float(scale) + shift, x[rows:]
    expected = Model.predict_subsets(Forest(5), *dataset)
    assert Forest(5).predict_subsets(*dataset) == pytest.approx(
        expected, rel=1e-12, abs=1e-12
    )


def test_subset_forests_deduplicate_and_batch_split_searches(monkeypatch):
    scored_nodes, batches = [], []

    def spy_best_cuts(self, rows, tree, wanted, original=SplitFinder.best_cuts):
        scored_nodes.extend(zip(tree.tolist(), *rows.tolist()))
        batches.append(wanted)
        return original(self, rows, tree, wanted)

    monkeypatch.setattr(SplitFinder, "best_cuts", spy_best_cuts)
    rng = np.random.default_rng(3)
    x = rng.poisson(30, size=(90, 9)).astype(float)
    y = rng.poisson(4, 60).astype(float)
    Forest(50).predict_subsets(x[:60], y, x[60:])
    assert len(scored_nodes) < 1.02 * len(set(scored_nodes))
    assert np.hstack(batches).mean() < 0.7
    assert len(batches) < 50


def test_subset_forests_use_bounded_memory_on_large_training_set():
    rng = np.random.default_rng(3)
    x = rng.poisson(30, size=(3000, 6)).astype(float)
    y = rng.poisson(4, 2000).astype(float)
    tracemalloc.start()
    try:
        predictions = Forest(6).predict_subsets(x[:2000], y, x[2000:])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 60e6
    assert predictions[-1] == pytest.approx(
        Forest(6).fit(x[:2000], y).predict(x[2000:])
    )


@pytest.mark.parametrize("columns", [3, 3000])
def test_sort_each_column_matches_numpy_for_any_row_count(columns):
    rng = np.random.default_rng(0)
    for num_rows in range(1, 41):
        matrix = rng.integers(50, size=(num_rows, columns), dtype=np.uint16)
        assert (sort_each_column(matrix) == np.sort(matrix, axis=0)).all()


def test_model_lookup_by_name():
    assert model_named("forest", trees=7, seed=1) == Forest(7, 1)
    with pytest.raises(ValueError, match="choose from linear, ridge, poisson, forest"):
        model_named("oracle", trees=7, seed=1)
