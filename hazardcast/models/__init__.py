"""Estimators that run inside Spark tasks, each on the daily rows of a single unit.

MLlib fits one model per Spark job, which does not scale to thousands of units. These small NumPy
estimators are the per-group step of :mod:`hazardcast.operators.fitting`; counting, features,
splits, folds and scoring all stay in Spark.
"""

from hazardcast.models.base import Model
from hazardcast.models.forest import Forest
from hazardcast.models.linear import LeastSquares, Poisson, Ridge

__all__ = ["Forest", "LeastSquares", "Model", "Poisson", "Ridge", "model_named"]


def model_named(name: str, trees: int, seed: int) -> Model:
    """Look up an estimator by its name in logs and reports. ``trees`` and ``seed`` configure the forest."""
    models = {
        m.name: m for m in (LeastSquares(), Ridge(), Poisson(), Forest(trees, seed))
    }
    if name not in models:
        raise ValueError(f"Unknown model {name!r}; choose from {', '.join(models)}")
    return models[name]
