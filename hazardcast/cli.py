"""Run any job from the command line. Arguments and options are derived from the job's signature."""

from __future__ import annotations

import argparse
import codecs
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.errors import AnalysisException

from hazardcast.plans import (
    backtests,
    evaluation,
    events,
    exports,
    features,
    forecast_log,
    forecasts,
    history,
    panels,
    profiles,
    pyramid,
    refresh,
    search,
    stored_runs,
    trials,
)
from hazardcast.session import build_session
from hazardcast.sources.csv_files import write_csv
from hazardcast.streaming import run, save_ridge_models

JOBS = (
    exports.import_event_log,
    exports.ingest_export,
    exports.forecast_from_export,
    exports.export_event_log,
    exports.export_column_profile,
    exports.extract_daily_counts,
    events.event_days,
    events.clean_events,
    events.cleaning_audit,
    events.event_indicators,
    events.source_extract,
    history.harmonise_sources,
    history.merged_source_counts,
    panels.daily_counts,
    panels.active_day_counts,
    panels.dense_daily_counts,
    panels.dense_category_panel,
    panels.activity_timeline,
    panels.bucketed_daily_counts,
    panels.unit_coverage,
    refresh.refresh_panel,
    refresh.panel_incremental_refresh,
    profiles.column_profile,
    profiles.category_levels,
    profiles.approx_column_cardinality,
    profiles.approx_frequent_values,
    profiles.feature_correlations,
    profiles.feature_histograms,
    profiles.approx_feature_quartiles,
    features.feature_table,
    features.calendar_feature_table,
    features.lagged_feature_table,
    features.search_feature_table,
    features.holdout_split,
    forecasts.incident_forecast,
    forecasts.unit_outlook,
    forecasts.ridge_forecast,
    forecasts.poisson_forecast,
    forecasts.pooled_forest_forecast,
    forecasts.linear_coefficients,
    forecasts.feature_importances,
    evaluation.persistence_baseline,
    evaluation.forecast_scorecard,
    evaluation.measured_vs_predicted,
    evaluation.model_comparison,
    evaluation.out_of_fold_forecast,
    evaluation.out_of_fold_by_model,
    evaluation.blocked_cv_forecast,
    evaluation.linear_cv_rmse,
    evaluation.observation_signal,
    backtests.cutoff_refit,
    backtests.refit_drift,
    backtests.cutoff_backtest,
    backtests.walk_forward_scorecard,
    backtests.as_known_replay,
    search.feature_search,
    search.search_text_log,
    search.feature_search_forest,
    search.resume_search,
    search.search_to_selection,
    search.select_subsets,
    search.best_subset_forecast,
    search.shortlist_forest_search,
    search.forward_selection,
    pyramid.severity_ratios,
    pyramid.recordable_risk,
    pyramid.next_entry_examples,
    pyramid.next_entry_class,
    trials.parse_trial_log,
    trials.summarise_trial_files,
    trials.describe_trials,
    trials.trial_log_ends,
    trials.best_trials,
    trials.export_picked_subsets,
    trials.pending_trials,
    trials.predictor_effects,
    forecast_log.report_backtests,
    forecast_log.forecast_accuracy,
    forecast_log.review_runs,
    forecast_log.compare_forecast_runs,
    forecast_log.settle_forecasts,
    forecast_log.latest_forecast_upsert,
    stored_runs.store_forecast,
    stored_runs.review_stored_runs,
    save_ridge_models,
    run.stream_export_ingest,
    run.stream_daily_counts,
    run.stream_current_events,
    run.stream_late_reports,
    run.stream_live_forecast,
    run.stream_trial_leaderboard,
)


def _get_parameters(target: Callable) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each job or config class parameter except ``spark``."""
    hints = typing.get_type_hints(target)
    parameters = inspect.signature(target).parameters.values()
    return [(p.name, hints[p.name], p.default) for p in parameters if p.name != "spark"]


def _get_argument_options(name: str, param_type: Any) -> dict[str, Any]:
    """Return the argparse options for a parameter. Line endings accept backslash escapes."""
    origin = typing.get_origin(param_type)
    if origin in (types.UnionType, typing.Union):
        return _get_argument_options(name, typing.get_args(param_type)[0])
    if origin in (tuple, Sequence):
        return {
            "nargs": "*",
            **_get_argument_options(name, typing.get_args(param_type)[0]),
        }
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if name.endswith("_ending"):
        return {"type": partial(codecs.decode, encoding="unicode_escape")}
    return {"type": date.fromisoformat if param_type is date else param_type}


def _add_arguments(
    parser: argparse.ArgumentParser, target: Callable, defaults: Any = None
) -> None:
    """Add an argument per parameter, flattening config classes. Required ones are positional."""
    for name, param_type, default in _get_parameters(target):
        default = getattr(defaults, name, default)
        if dataclasses.is_dataclass(param_type):
            _add_arguments(parser, param_type, default)
        elif default is inspect.Parameter.empty:
            parser.add_argument(name, **_get_argument_options(name, param_type))
        else:
            default_text = (
                ", ".join(map(str, default)) if isinstance(default, tuple) else default
            )
            option = "--" + name.replace("_", "-")
            help_text = f"default: {default_text}"
            parser.add_argument(
                option,
                default=default,
                help=help_text,
                **_get_argument_options(name, param_type),
            )


def _values(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    kwargs = {}
    for name, param_type, _ in _get_parameters(target):
        is_config = dataclasses.is_dataclass(param_type)
        kwargs[name] = (
            param_type(**_values(param_type, args))
            if is_config
            else getattr(args, name)
        )
    return kwargs


def build_parser(jobs: Sequence[Callable], program: str) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--to-parquet", metavar="PATH", help="save the result as Parquet"
        )
        output_group.add_argument(
            "--to-csv", metavar="PATH", help="append the result to CSV files"
        )
    return parser


def _run_job(args: argparse.Namespace) -> None:
    kwargs = _values(args.job, args)
    result_df = args.job(build_session(), **kwargs)
    if args.to_parquet:
        result_df.write.parquet(args.to_parquet)
    elif args.to_csv:
        write_csv(result_df, args.to_csv, append=True)
    else:
        result_df.show(truncate=40)


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Callable] = JOBS,
    program: str = "hazardcast",
) -> None:
    """Run the selected job, and save its result or show its first rows."""
    parser = build_parser(jobs, program)
    logging.basicConfig()
    logging.getLogger("hazardcast").setLevel(logging.INFO)
    try:
        _run_job(parser.parse_args(argv))
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"{program}: error: {error}\n")
