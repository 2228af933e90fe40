"""Jobs that refit the models as of past cutoff dates. All units and cutoffs run in one stage."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.functions.dates import previous_month_end
from hazardcast.functions.metrics import absolute_error, mae
from hazardcast.models import Forest, model_named
from hazardcast.operators.cleaning import event_day, in_scope
from hazardcast.operators.fitting import Design, fit_predict, repartition_for_compute
from hazardcast.operators.panel import UNIT_DAY_WINDOW, KIND_CONDITIONS, count_by_day
from hazardcast.operators.splits import explode_cutoffs, with_holdout
from hazardcast.operators.validation import holdout_forecast
from hazardcast.operators.windows import build_features, with_label_end
from hazardcast.plans.features import load_model_features
from hazardcast.session import in_waves
from hazardcast.sources.results import append_run
from hazardcast.sources.tables import read_table
from hazardcast.study import FORECAST_STUDY, Study
from hazardcast.workspace import get_job_dir, materialize

CUTOFFS = (date(2018, 5, 30), date(2018, 6, 10))

#: Target number of row snapshots sorted per replay task. Each event log row has one snapshot
#: per cutoff, plus one for the current state.
VIEWS_PER_TASK = 500_000


def _refit_at_cutoffs(
    rows: DataFrame, cutoffs: Sequence[date], study: Study
) -> DataFrame:
    """Split, fit and predict the labelled days up to each cutoff."""
    design = Design.of(study).per("cutoff")
    history_df = explode_cutoffs(rows.filter(design.complete), cutoffs).filter(
        "day <= cutoff"
    )
    split_df = with_holdout(history_df, design, study)
    predictions_df = holdout_forecast(split_df, design, Forest(study.trees, study.seed))
    return predictions_df.selectExpr(
        "cutoff", "unit", "day", "side", study.label, "prediction"
    )


def cutoff_refit(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = CUTOFFS,
    study: Study = FORECAST_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Refit each unit's forest on the days up to each cutoff, and predict those same days.

    Labels come from the full history and may leak data from after the cutoff, so this measures
    model stability, not forecast accuracy. The run is appended to ``refits``.
    """
    refits_df = _refit_at_cutoffs(
        load_model_features(spark, data_dir, study), cutoffs, study
    )
    return append_run(
        refits_df, f"{get_job_dir(spark, 'cutoff_refit', output_dir)}/refits"
    )


def refit_drift(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = CUTOFFS,
    study: Study = FORECAST_STUDY,
) -> DataFrame:
    """Compare each cutoff's predictions and errors with the current model's for the same days.

    A large ``gap`` indicates that a unit's predictions drift as new data arrives.
    """
    features_df = load_model_features(spark, data_dir, study)
    current_df = _refit_at_cutoffs(features_df, [date.max], study).selectExpr(
        "unit", "day", "prediction AS forecast"
    )
    joined_df = _refit_at_cutoffs(features_df, cutoffs, study).join(
        current_df, ["unit", "day"]
    )
    return joined_df.select(
        "cutoff",
        "unit",
        "day",
        study.label,
        joined_df["prediction"].alias("refit"),
        absolute_error("prediction", study.label).alias("refit_error"),
        "forecast",
        absolute_error("forecast", study.label).alias("forecast_error"),
        absolute_error("prediction", "forecast").alias("gap"),
    )


def cutoff_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = CUTOFFS,
    study: Study = FORECAST_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit each unit's forest to the labels known at each cutoff, and predict the days after it.

    The run is appended to ``backtests``.
    """
    features_df = with_label_end(
        load_model_features(spark, data_dir, study), study.horizon
    )
    predictions_df = fit_predict(
        explode_cutoffs(features_df, cutoffs),
        Design.of(study).per("cutoff"),
        Forest(study.trees, study.seed),
        train="label_end <= cutoff",
        score="day > cutoff",
        keep=[study.baseline],
    )
    columns = ["train_rows", study.label, f"{study.baseline} AS baseline", "prediction"]
    return append_run(
        predictions_df.selectExpr("cutoff", "unit", "day", *columns),
        f"{get_job_dir(spark, 'cutoff_backtest', output_dir)}/backtests",
    )


def walk_forward_scorecard(
    spark: SparkSession,
    data_dir: str,
    model: str = "ridge",
    study: Study = FORECAST_STUDY,
) -> DataFrame:
    """Refit at each month end, and compare MAE with the naive baseline over the following month."""
    design = Design.of(study).per("cutoff")
    features_df = (
        with_label_end(load_model_features(spark, data_dir, study), study.horizon)
        .filter(design.complete)
        .withColumn("own_cutoff", previous_month_end("day"))
        .selectExpr("*", "collect_set(own_cutoff) OVER (PARTITION BY unit) AS cutoffs")
        .selectExpr("* EXCEPT (cutoffs)", "explode(cutoffs) AS cutoff")
    )
    train_filter = "label_end <= cutoff"
    score_filter = "own_cutoff = cutoff"
    estimator = model_named(model, study.trees, study.seed)
    filtered_df = features_df.filter(f"{train_filter} OR {score_filter}")
    return (
        fit_predict(
            filtered_df,
            design,
            estimator,
            train_filter,
            score_filter,
            keep=[study.baseline],
        )
        .filter("train_rows > 0")
        .groupBy("unit", "cutoff", "train_rows")
        .agg(
            F.expr("count(*) AS scored_rows"),
            mae("prediction", study.label).alias("model_mae"),
            mae(study.baseline, study.label).alias("baseline_mae"),
        )
    )


def _build_point_in_time_panels(
    events: DataFrame, cutoffs: Sequence[date], study: Study
) -> DataFrame:
    """Return daily report counts as of the start of each ``cutoff`` date.

    A null ``cutoff`` represents the current state. A single shuffle of the event log finds each
    report's latest revision for all cutoffs.
    """
    event_struct = F.struct(
        F.expr("business_unit AS unit"), event_day(study).alias("day"), "event_kind"
    )
    eligible_event = F.when(
        in_scope(events, study) & events["deleted_date"].isNull(), event_struct
    )
    cutoff_filters = {"date(NULL)": "true"}
    cutoff_filters |= {
        f"DATE '{day}'": f"received_at < TIMESTAMP_NTZ '{day}'" for day in cutoffs
    }
    snapshot_exprs = (
        f"struct({cutoff} AS cutoff, max_by(cell, revision) FILTER (WHERE {predicate}) AS cell)"
        for cutoff, predicate in cutoff_filters.items()
    )
    snapshots_df = (
        events.withColumn("cell", eligible_event)
        .groupBy("event_id")
        .agg(F.expr(f"array({', '.join(snapshot_exprs)}) AS views"))
        .selectExpr("inline(views)")
        .select("cutoff", "cell.*")
        .filter("cutoff IS NULL OR day < cutoff")
    )
    panels_df = count_by_day(snapshots_df, by=["cutoff"]).withColumn(
        "weekday", F.weekday("day")
    )
    return panels_df.filter("observations > 0") if study.active_days_only else panels_df


def as_known_replay(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = CUTOFFS,
    study: Study = FORECAST_STUDY,
) -> DataFrame:
    """Forecast from point-in-time snapshots of the event log, and compare with the current log.

    Unlike the other backtests, this excludes reports, updates and deletions that arrived after the
    cutoff. For each cutoff and unit, it returns the forecast for the latest available day, that
    day's original and revised trailing sums, and the actual outcome.
    """
    events = read_table(spark, data_dir, "safety_events")
    estimated_tasks = events.count() * (len(cutoffs) + 1) / VIEWS_PER_TASK
    waves = max(1, math.ceil(estimated_tasks / spark.sparkContext.defaultParallelism))
    with in_waves(spark, waves):
        panels_df = materialize(_build_point_in_time_panels(events, cutoffs, study))
    # Use (cutoff, unit) as a composite key so each snapshot is windowed and fitted independently.
    snapshots_df = panels_df.filter("cutoff IS NOT NULL").selectExpr(
        "struct(cutoff, unit) AS unit", "day", "weekday", *KIND_CONDITIONS
    )
    features_df = build_features(
        repartition_for_compute(snapshots_df, waves=waves), study
    ).selectExpr("*", f"lead(day) OVER ({UNIT_DAY_WINDOW}) IS NULL AS is_latest")
    forest = Forest(study.trees, study.seed)
    horizon = study.horizon
    forecasts_df = fit_predict(
        features_df,
        Design.of(study),
        forest,
        "true",
        "is_latest",
        keep=[study.baseline],
    ).selectExpr("unit.*", "* EXCEPT (unit)")
    history_agg = F.expr("sort_array(collect_list(struct(day, incidents))) AS history")
    current_df = (
        repartition_for_compute(panels_df.filter("cutoff IS NULL"), waves=waves)
        .groupBy("unit")
        .agg(history_agg)
    )

    def build_horizon_sum(counts_expr: str) -> str:
        sum_expr = f"aggregate(slice({counts_expr}, 1, {horizon}), 0L, (a, b) -> a + b)"
        return f"if(size({counts_expr}) >= {horizon}, {sum_expr}, NULL)"

    trailing_sum = build_horizon_sum(
        "reverse(filter(history, entry -> entry.day < day).incidents)"
    )
    forward_sum = build_horizon_sum(
        "filter(history, entry -> entry.day > day).incidents"
    )
    return forecasts_df.join(current_df, "unit", "left").selectExpr(
        "cutoff",
        "unit",
        "day",
        "train_rows",
        f"{study.baseline} AS known_prev{horizon}",
        f"{trailing_sum} AS final_prev{horizon}",
        f"{forward_sum} AS actual",
        "prediction",
    )
