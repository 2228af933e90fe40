"""Per-row and aggregate forecast error metrics. Aggregates skip rows where either value is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if(abs({column}) < double('inf'), {column}, NULL)")


def absolute_error(predicted: str, actual: str) -> Column:
    """Return the absolute difference between the predicted and actual values."""
    return F.expr(f"abs(double({predicted}) - {actual})")


def mae(predicted: str, actual: str) -> Column:
    """Return the mean absolute error."""
    return F.avg(absolute_error(predicted, actual))


def mse(predicted: str, actual: str) -> Column:
    """Return the mean squared error."""
    error = absolute_error(predicted, actual)
    return F.avg(error * error)


def rmse(predicted: str, actual: str) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(mse(predicted, actual))


def r2(predicted: str, actual: str) -> Column:
    """Return the coefficient of determination (R squared).

    It is negative for a forecast worse than the mean, and null when all actual values are equal.
    It differs from Spark's ``regr_r2``, a squared correlation that ignores bias and sign.
    """
    variance = F.expr(f"var_pop(if({predicted} IS NULL, NULL, {actual}))")
    return 1 - F.try_divide(mse(predicted, actual), variance)
