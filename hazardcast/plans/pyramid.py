"""Accident pyramid jobs: many observations, fewer minor incidents, few recordable incidents."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from hazardcast.functions.dates import parse_date
from hazardcast.operators.cleaning import filter_events_in_scope
from hazardcast.operators.ordering import with_bounded_windows, with_row_number
from hazardcast.operators.panel import TIER_CONDITIONS, count_by_day
from hazardcast.operators.pooled import class_probabilities, fit_binomial
from hazardcast.operators.revisions import get_current_events
from hazardcast.operators.windows import build_trailing_sums, with_window_sums
from hazardcast.sources.files import write_small_file
from hazardcast.sources.tables import read_table
from hazardcast.study import FORECAST_STUDY, Study
from hazardcast.workspace import get_job_dir, materialize, materialize_as_parquet

logger = logging.getLogger(__name__)

#: Maps each tier's count column to the label of a single event in that tier.
TIER_NAMES = {
    "observations": "observation",
    "minor": "minor",
    "recordables": "recordable",
}


def severity_ratios(
    spark: SparkSession, data_dir: str, width: int = 45, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Compute each unit's rolling ratios of observations and minor incidents to recordables."""
    tier_counts = count_by_day(
        filter_events_in_scope(read_table(spark, data_dir, "safety_events"), study),
        TIER_CONDITIONS,
    )
    ratio_exprs = (
        f"try_divide({tier}_prev{width}, recordables_prev{width}) AS {tier}_per_recordable"
        for tier in ("observations", "minor")
    )
    return with_window_sums(
        tier_counts, build_trailing_sums(list(TIER_CONDITIONS), [width])
    ).selectExpr("*", *ratio_exprs)


def recordable_risk(
    spark: SparkSession,
    data_dir: str,
    width: int = 45,
    study: Study = FORECAST_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate the probability that an incident is recordable, per unit and day.

    A logistic regression pooled across units uses the two log ratios between adjacent tiers as
    features. Its coefficients and convergence status are logged and written to ``model.json``.
    """
    observations_col, minor_col, recordables_col = (
        f"{tier}_prev{width}" for tier in TIER_CONDITIONS
    )
    features_df = materialize(
        severity_ratios(spark, data_dir, width, study)
        .filter(f"{minor_col} IS NOT NULL")
        .selectExpr(
            "unit",
            "day",
            "minor",
            "recordables",
            f"ln(({recordables_col} + 1) / ({minor_col} + 1)) AS severity",
            f"ln(({minor_col} + 1) / ({observations_col} + 1)) AS exposure",
        )
    )
    model = fit_binomial(
        features_df, ["severity", "exposure"], successes="recordables", failures="minor"
    )
    logger.log(
        logging.INFO if model.converged else logging.WARNING,
        "Recordable risk: %s",
        model,
    )
    job_dir = get_job_dir(spark, "recordable_risk", output_dir)
    write_small_file(spark, f"{job_dir}/model.json", json.dumps(asdict(model)))
    return features_df.select(
        "unit", "day", *model.predictors, model.probability().alias("probability")
    )


def _get_tiered_events(events: DataFrame) -> DataFrame:
    """Return current observations and incidents with a non-null unit and day, adding ``tier``."""
    when_clauses = " ".join(
        f"WHEN {TIER_CONDITIONS[tier]} THEN '{name}'"
        for tier, name in TIER_NAMES.items()
    )
    derived_columns = {
        "unit": events["business_unit"],
        "day": parse_date("event_occurred_lday"),
        "tier": F.expr(f"CASE {when_clauses} END"),
    }
    return get_current_events(
        events.withColumns(derived_columns), [*derived_columns, "received_at"]
    ).filter("unit IS NOT NULL AND day IS NOT NULL AND tier IS NOT NULL")


def build_event_history(events: DataFrame, span: int) -> DataFrame:
    """Per event, count tiers over its unit's last ``span`` events and add the next tier and day.

    The windows span events rather than days, so they use operators that split a unit across tasks.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for tier, name in TIER_NAMES.items():
            running_count = F.expr(f"count_if(tier = '{name}')").over(window)
            columns[f"{tier}_last{span}"] = running_count - F.lag(
                running_count, span, 0
            ).over(window)
        return columns | {
            f"next_{name}": F.lead(name).over(window) for name in ("tier", "day")
        }

    order_by = ["day", "received_at", "event_id"]
    numbered_df = with_row_number(
        _get_tiered_events(events), "unit", order_by, "entry_no"
    )
    entries_df = numbered_df.selectExpr("event_id", "unit", "day", "entry_no", "tier")
    return with_bounded_windows(
        entries_df, "unit", "entry_no", span - 1, 1, build_window_columns
    )


def next_entry_examples(
    spark: SparkSession, data_dir: str, span: int = 100
) -> DataFrame:
    """Build one example per event: trailing tier counts, labelled with the next event's tier."""
    return build_event_history(read_table(spark, data_dir, "safety_events"), span).drop(
        "next_day"
    )


def next_entry_class(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2018, 6, 10),
    span: int = 100,
) -> DataFrame:
    """Predict class probabilities for a unit's next event: observation, minor or recordable.

    A multinomial model pooled across units is trained on events whose next event falls on or before
    the cutoff. Features are the event's own tier and the trailing shares of both incident tiers.
    """
    count_cols = [f"{tier}_last{span}" for tier in TIER_CONDITIONS]
    feature_exprs = {
        "is_minor": "int(tier = 'minor')",
        "is_recordable": "int(tier = 'recordable')",
        "minor_share": f"sqrt(minor_last{span} / ({' + '.join(count_cols)}))",
        "recordable_share": f"sqrt(recordables_last{span} / ({' + '.join(count_cols)}))",
    }
    history = materialize_as_parquet(
        build_event_history(read_table(spark, data_dir, "safety_events"), span)
    )
    examples = history.selectExpr(
        "*",
        f"(next_day <= DATE '{cutoff.isoformat()}') IS TRUE AS trained",
        *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
    )
    train_counts = (
        examples.filter("trained").groupBy(*feature_exprs, "next_tier").count()
    )
    tiers = list(TIER_NAMES.values())
    probabilities = class_probabilities(
        train_counts, list(feature_exprs), "next_tier", "count", tiers
    )
    probability_cols = (
        probability.alias(f"p_{tier}") for tier, probability in probabilities.items()
    )
    return examples.select(
        "event_id", "unit", "trained", "next_tier", *probability_cols
    )
