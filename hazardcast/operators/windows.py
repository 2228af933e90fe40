"""Trailing, lagged and forward window sums over a panel, and the features built from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardcast.operators.panel import UNIT_DAY_WINDOW
from hazardcast.study import MEASURES, Study


class WindowSum(NamedTuple):
    """A sum of a count column between two inclusive row offsets, where 0 is the current row."""

    measure: str
    first: int
    last: int


def trailing_sum(measure: str, width: int, lag: int = 1) -> WindowSum:
    """Define a sum over the ``width`` rows that end ``lag`` rows before the current row."""
    return WindowSum(measure, 1 - width - lag, -lag)


def forward_sum(measure: str, horizon: int) -> WindowSum:
    """Define a sum over the ``horizon`` rows after the current row."""
    return WindowSum(measure, 1, horizon)


def build_trailing_sums(
    measures: Sequence[str], widths: Sequence[int]
) -> dict[str, WindowSum]:
    """Define one trailing sum per measure and window width, named ``<measure>_prev<width>``."""
    return {
        f"{name}_prev{width}": trailing_sum(name, width)
        for name in measures
        for width in widths
    }


def with_window_sums(panel_df: DataFrame, sums: Mapping[str, WindowSum]) -> DataFrame:
    """Add a column for each named window sum. The panel's counts must be non-null.

    Offsets count a unit's rows, not calendar days, and a sum is null if its window is incomplete.
    Every sum is the difference of two running totals, so its cost does not depend on its width,
    and all sums share one shuffle and one sort.
    """
    measures = dict.fromkeys(spec.measure for spec in sums.values())
    cumulative_df = panel_df.selectExpr(
        "*",
        *(
            f"sum({m}) OVER ({UNIT_DAY_WINDOW} ROWS UNBOUNDED PRECEDING) AS {m}_through"
            for m in measures
        ),
    ).selectExpr("*", *(f"{m}_through - {m} AS {m}_before" for m in measures))
    sum_exprs = (
        f"lead({measure}_through, {end}) OVER ({UNIT_DAY_WINDOW})"
        f" - lead({measure}_before, {start}) OVER ({UNIT_DAY_WINDOW}) AS {name}"
        for name, (measure, start, end) in sums.items()
    )
    return cumulative_df.selectExpr(*panel_df.columns, *sum_exprs)


def filter_from_study_start(df: DataFrame, study: Study) -> DataFrame:
    """Drop rows in each unit's warm-up period or, if none is set, before the study's first day.

    Apply this after the window sums, which need the earlier days.
    """
    if study.warm_up_days is None:
        return df.filter(f"day >= DATE '{study.first_day.isoformat()}'")
    with_age_df = df.selectExpr(
        "*", f"datediff(day, min(day) OVER ({UNIT_DAY_WINDOW})) AS _age"
    )
    return with_age_df.filter(f"_age >= {study.warm_up_days}").drop("_age")


def build_features(panel_df: DataFrame, study: Study) -> DataFrame:
    """Add the trailing sums and the label to the panel, then drop rows before the study start."""
    sums = build_trailing_sums(MEASURES, study.widths)
    sums[study.label] = forward_sum("incidents", study.horizon)
    return filter_from_study_start(with_window_sums(panel_df, sums), study)


def build_horizon_features(panel_df: DataFrame, study: Study) -> DataFrame:
    """Build feature rows with a ``label`` for each ``horizon`` from 1 to ``study.horizon``."""
    labels = {
        f"next{h}": forward_sum("incidents", h) for h in range(1, study.horizon + 1)
    }
    wide_df = with_window_sums(
        panel_df, {**build_trailing_sums(MEASURES, study.widths), **labels}
    )
    return (
        filter_from_study_start(wide_df, study)
        .selectExpr("*", f"posexplode(array({', '.join(labels)})) AS (place, label)")
        .selectExpr("unit", "day", "place + 1 AS horizon", *study.predictors, "label")
    )


def with_label_end(features_df: DataFrame, horizon: int) -> DataFrame:
    """Add ``label_end``, the day on which a row's label becomes known."""
    return features_df.selectExpr(
        "*", f"lead(day, {horizon}) OVER ({UNIT_DAY_WINDOW}) AS label_end"
    )


def build_latest_features(panel_df: DataFrame, study: Study) -> DataFrame:
    """Build the features for each unit's latest ``day``, as input to a live forecast.

    ``recent`` holds the panel rows used to compute the features, latest first.
    """
    history = f"sort_array(collect_list(struct(day, {', '.join(MEASURES)})), false)"
    recent = F.expr(
        f"slice({history}, 1, {max(study.widths, default=0) + 1}) AS recent"
    )

    def trailing_sum_sql(measure: str, width: int) -> str:
        sum_expr = (
            f"aggregate(slice(recent.{measure}, 2, {width}), 0L, (a, b) -> a + b)"
        )
        return f"if(size(recent) > {width}, {sum_expr}, NULL) AS {measure}_prev{width}"

    sum_exprs = (
        trailing_sum_sql(measure, width)
        for measure in MEASURES
        for width in study.widths
    )
    latest_df = panel_df.groupBy("unit").agg(F.max("day").alias("day"), recent)
    return latest_df.selectExpr(
        "unit", "day", "weekday(day) AS weekday", *sum_exprs, "recent"
    )
