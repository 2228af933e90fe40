"""Global models trained on all units at once, with the training data kept distributed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardcast.operators.fitting import Design
from hazardcast.workspace import materialize


def _weighted_sum_sql(weights: Sequence[float], terms: Sequence[str]) -> str:
    return " + ".join(
        f"double('{weight}') * {term}" for weight, term in zip(weights, terms)
    )


def distributed_forest(
    trees: int, seed: int, max_depth: int, max_bins: int
) -> Predictor:
    """Create an MLlib random forest that, like the per-unit ones, uses all features per split."""
    return RandomForestRegressor(
        numTrees=trees,
        seed=seed,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="all",
    )


def pooled_forecast(
    split_df: DataFrame, design: Design, regressor: Predictor
) -> DataFrame:
    """Fit one MLlib regressor on the training rows of all units and add a ``prediction`` column."""
    df = materialize(split_df)
    train_df = df.filter("side = 'train'")
    if train_df.isEmpty():
        return df.selectExpr("*", "double(NULL) AS prediction")
    assembler = VectorAssembler(
        inputCols=list(design.predictors), outputCol="features", handleInvalid="keep"
    )
    pipeline = Pipeline(stages=[assembler, regressor.copy().setLabelCol(design.label)])
    predictions_df = pipeline.fit(train_df).transform(df)
    return predictions_df.selectExpr(
        *df.columns, f"if({design.scorable}, prediction, NULL) AS prediction"
    )


@dataclass(frozen=True)
class BinomialFit:
    """A fitted logistic model; the intercept is the first coefficient."""

    predictors: tuple[str, ...]
    coefficients: tuple[float, ...]
    converged: bool
    iterations: int

    def probability(self) -> Column:
        """Return a column expression for the predicted probability of success."""
        log_odds = _weighted_sum_sql(self.coefficients, ("1", *self.predictors))
        return F.expr(f"1 / (1 + exp(-({log_odds})))")


def fit_binomial(
    df: DataFrame,
    predictors: Sequence[str],
    successes: str,
    failures: str,
    penalty: float = 1.0,
    max_iterations: int = 100,
    tolerance: float = 1e-7,
) -> BinomialFit:
    """Fit a logistic regression on counts, with an L2 penalty on every coefficient.

    MLlib cannot penalise the intercept, which is what keeps this fit finite when one outcome never
    occurs. Each Newton step runs one aggregation that returns a few sums, so materialize ``df``
    first. The step size is halved whenever a step lowers the objective.
    """
    terms = ("1", *predictors)
    train_df = df.filter(f"{successes} + {failures} > 0")

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the penalised log-likelihood, its gradient and negative Hessian at ``weights``."""
        sums = (
            train_df.selectExpr(
                *predictors,
                f"{successes} AS hits",
                f"{successes} + {failures} AS tries",
                f"{_weighted_sum_sql(weights, terms)} AS z",
                "1 / (1 + exp(-z)) AS p",
            )
            .selectExpr(
                "sum(hits * z - tries * (greatest(z, 0) + log1p(exp(-abs(z)))))",
                *(f"sum((hits - tries * p) * {a})" for a in terms),
                *(
                    f"sum(tries * p * (1 - p) * {a} * {b})"
                    for a in terms
                    for b in terms
                ),
            )
            .first()
        )
        (loglik,), grad, neg_hess = np.split(
            np.array([s or 0.0 for s in sums]), [1, 1 + len(terms)]
        )
        return (
            loglik - penalty * weights @ weights / 2,
            grad - penalty * weights,
            neg_hess.reshape(len(terms), -1) + penalty * np.eye(len(terms)),
        )

    weights, step, best_objective = np.zeros(len(terms)), np.zeros(len(terms)), -np.inf
    converged, iterations = False, 0
    while not converged and iterations < max_iterations:
        iterations += 1
        objective, gradient, neg_hessian = evaluate_objective(weights + step)
        if objective < best_objective - 1e-9 * abs(best_objective):
            step = step / 2
            continue
        weights, best_objective = weights + step, objective
        step = np.linalg.solve(neg_hessian, gradient)
        converged = bool(np.abs(step).max() < tolerance)
    return BinomialFit(
        tuple(predictors), tuple((weights + step).tolist()), converged, iterations
    )


def class_probabilities(
    weighted_df: DataFrame,
    predictors: Sequence[str],
    label_col: str,
    weight_col: str,
    classes: Sequence[str],
) -> dict[str, Column]:
    """Fit a multinomial logistic regression and return a probability expression for each class.

    ``weighted_df`` has one row per distinct example with its frequency in ``weight_col``, so the
    solver iterates over far fewer rows than there are examples. A class that never occurs gets
    probability 0, and all probabilities are null if there are no examples.
    """
    weighted_df = materialize(weighted_df.filter(F.col(label_col).isin(*classes)))
    class_counts = dict(weighted_df.groupBy(label_col).sum(weight_col).collect())
    seen_classes = [name for name in classes if name in class_counts]
    if len(seen_classes) < 2:
        return {
            c: F.lit(float(c in seen_classes) if seen_classes else None).cast("double")
            for c in classes
        }

    train_df = VectorAssembler(
        inputCols=list(predictors), outputCol="features"
    ).transform(
        weighted_df.withColumn(
            "class_no", F.array_position(F.lit(seen_classes), F.col(label_col)) - 1
        )
    )
    model = LogisticRegression(
        family="multinomial",
        labelCol="class_no",
        weightCol=weight_col,
        regParam=1 / sum(class_counts.values()),
    ).fit(train_df)
    exp_logits = {
        name: f"exp({_weighted_sum_sql([intercept, *coefficients], ['1', *predictors])})"
        for name, intercept, coefficients in zip(
            seen_classes,
            model.interceptVector.toArray(),
            model.coefficientMatrix.toArray(),
        )
    }
    denominator = " + ".join(exp_logits.values())
    return {
        name: F.expr(f"{exp_logits.get(name, '0')} / ({denominator})")
        for name in classes
    }
