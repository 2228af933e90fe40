"""Brute-force reference implementations of the splits and models, independent of the library."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

Predictor = Callable[[np.ndarray], np.ndarray]


def split(df: pd.DataFrame, keys: Sequence[str] = ("unit",)) -> pd.DataFrame:
    """Add ``side`` and ``fold`` columns for a 20% test split and three shuffled training folds."""
    df = df.reset_index(drop=True).assign(side="unused", fold=0)
    for _, group in df.dropna().groupby(list(keys)):
        digests = {
            row.Index: hashlib.md5(f"9|{row.unit}|{row.day}".encode()).hexdigest()
            for row in group.itertuples()
        }
        shuffled = sorted(digests, key=digests.get)
        test_size = math.ceil(len(shuffled) / 5)
        df.loc[shuffled[:test_size], "side"] = "test"
        for fold, indices in enumerate(
            np.array_split(shuffled[test_size:], 3), start=1
        ):
            df.loc[indices, ["side", "fold"]] = "train", fold
    return df


def to_matrix(df: pd.DataFrame, columns: Sequence[str] | str) -> np.ndarray:
    return df[columns if isinstance(columns, str) else list(columns)].to_numpy(float)


def least_squares_coefficients(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    slopes = np.linalg.pinv(x - x.mean(axis=0), rcond=1e-10) @ (y - y.mean())
    return np.array([y.mean() - x.mean(axis=0) @ slopes, *slopes])


def least_squares(x: np.ndarray, y: np.ndarray) -> Predictor:
    intercept, *slopes = least_squares_coefficients(x, y)
    return lambda x_new: intercept + x_new @ slopes


def ridge(x: np.ndarray, y: np.ndarray) -> Predictor:
    """Fit ridge regression as an ordinary least-squares problem augmented with penalty rows."""
    centred = x - x.mean(axis=0)
    penalty = np.diag(np.sqrt(0.5 * (centred**2).sum(axis=0)))
    targets = np.concatenate([y - y.mean(), np.zeros(x.shape[1])])
    slopes = np.linalg.lstsq(np.vstack([centred, penalty]), targets)[0]
    return lambda x_new: y.mean() + (x_new - x.mean(axis=0)) @ slopes


def tree(x: np.ndarray, y: np.ndarray, gains: np.ndarray | None = None) -> Predictor:
    """Fit a regression tree by exhaustive split search, adding per-feature gains to ``gains``."""
    best_gain, best_split = 1e-9, None
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for threshold in (values[1:] + values[:-1]) / 2:
            left = x[:, column] <= threshold
            gain = (
                y.var() * len(y)
                - y[left].var() * left.sum()
                - y[~left].var() * (~left).sum()
            )
            if gain > best_gain + 1e-9:
                best_gain = gain
                best_split = (column, threshold, left)
    if best_split is None:
        return lambda x_new: np.full(len(x_new), y.mean())
    column, threshold, left = best_split
    if gains is not None:
        gains[column] += best_gain
    left_tree = tree(x[left], y[left], gains)
    right_tree = tree(x[~left], y[~left], gains)
    return lambda x_new: np.where(
        x_new[:, column] <= threshold, left_tree(x_new), right_tree(x_new)
    )


def r2(actual: np.ndarray, predicted: np.ndarray) -> float | None:
    if len(set(actual)) < 2:
        return None
    return 1 - ((predicted - actual) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def mean_ignoring_nulls(scores: Sequence[float | None]) -> float | None:
    non_null_scores = [score for score in scores if score is not None]
    return float(np.mean(non_null_scores)) if non_null_scores else None


def cv_r2(
    df: pd.DataFrame, predictors: Sequence[str], label: str, fit=ridge
) -> float | None:
    """Return the mean cross-validated R-squared, skipping folds with constant labels."""
    x = to_matrix(df, predictors)
    y = to_matrix(df, label)
    fold_ids = df["fold"].to_numpy()
    scores = []
    for fold in set(fold_ids):
        held_out = fold_ids == fold
        if len(set(y[held_out])) > 1:
            scores.append(r2(y[held_out], fit(x[~held_out], y[~held_out])(x[held_out])))
    return mean_ignoring_nulls(scores)


def to_python_value(value):
    """Convert a missing pandas value to None to match what Spark returns."""
    return None if pd.isna(value) else value
