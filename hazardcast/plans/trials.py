"""Jobs that parse and analyse the text logs of earlier predictor searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.operators.joins import lookup_join
from hazardcast.operators.profiling import describe_by_group
from hazardcast.operators.search import unfinished_grid
from hazardcast.sources.csv_files import write_csv
from hazardcast.sources.results import save_table
from hazardcast.sources.tables import read_table
from hazardcast.sources.trial_log import parse_trials, read_log_lines, rejected_lines
from hazardcast.study import SEARCH_STUDY, Study
from hazardcast.workspace import get_job_dir, materialize

_TRIAL_COLUMNS = ("line_id", "unit", "model_type", "horizon", "r2", "predictors")


def _read_trial_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_log")


def _read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_trials(_read_trial_log(spark, data_dir).drop("file_name"))


def _read_scored_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_trials(spark, data_dir).filter("r2 IS NOT NULL")


def parse_trial_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse variable-length log lines into typed trials; write the rest to ``rejected_lines``."""
    job_dir = get_job_dir(spark, "parse_trial_log", output_dir)
    save_table(
        rejected_lines(_read_trial_log(spark, data_dir)), f"{job_dir}/rejected_lines"
    )
    return _read_trials(spark, data_dir)


def summarise_trial_files(
    spark: SparkSession, log_path: str, line_ending: str | None = None
) -> DataFrame:
    """Read log files and return the trial count and min/max score per unit, model and horizon."""
    trials = parse_trials(read_log_lines(spark, log_path, line_ending))
    return trials.groupBy("unit", "model_type", "horizon").agg(
        F.expr("count(*) AS trials"),
        F.expr("min(r2) AS r2_min"),
        F.expr("max(r2) AS r2_max"),
    )


def describe_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score statistics per model, plus an overall row with a null ``model_type``."""
    scores = _read_trials(spark, data_dir).selectExpr(
        "explode(array(model_type, NULL)) AS model_type", "r2"
    )
    summary = describe_by_group(scores, "model_type", "r2")
    return summary.toDF(
        "model_type", "trials", *(f"r2_{name}" for name in summary.columns[2:])
    )


def trial_log_ends(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the first and last ``count`` trials, showing where a search started and stopped."""
    trials = _read_trials(spark, data_dir)

    def take_ordered(label: str, ascending: bool) -> DataFrame:
        sorted_trials_expr = f"sort_array(collect_list(struct({', '.join(_TRIAL_COLUMNS)})), {ascending})"
        return (
            trials.orderBy("line_id", ascending=ascending)
            .limit(count)
            .selectExpr(f"posexplode({sorted_trials_expr}) AS (place, trial)")
            .selectExpr(f"'{label}' AS log_end", "place + 1 AS place", "trial.*")
        )

    return take_ordered("head", ascending=True).union(
        take_ordered("tail", ascending=False)
    )


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all top-scoring trials per unit, with the number of such trials in ``tied``."""
    trials = _read_scored_trials(spark, data_dir)
    best_scores = (
        trials.groupBy("unit", "r2")
        .count()
        .groupBy("unit")
        .agg(F.expr("max(r2) AS r2"), F.expr("max_by(count, r2) AS tied"))
    )
    top_trials = lookup_join(
        trials, materialize(best_scores), ["unit", "r2"], how="inner"
    )
    return top_trials.selectExpr(*_TRIAL_COLUMNS, "tied")


def export_picked_subsets(
    spark: SparkSession,
    data_dir: str,
    score: float = 0.48,
    unit: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export trials with a given score, concatenating their nine predictor slots into one column.

    Writes CSV files with a header to ``picked_subsets`` and returns the data read back from them.
    """
    trials = _read_trials(spark, data_dir)
    selected_trials = trials.filter(trials["r2"] == score)
    if unit is not None:
        selected_trials = selected_trials.filter(trials["unit"] == unit)
    slot_expr = "concat('Predictor', k, ' ', coalesce(try_element_at(names, k), 'NaN'))"
    export_df = selected_trials.selectExpr(
        "line_id", "unit", "split(predictors, ',') AS names"
    ).selectExpr(
        "line_id",
        "unit",
        f"array_join(transform(sequence(1, 9), k -> {slot_expr}), '\\n') AS cols",
    )
    path = f"{get_job_dir(spark, 'export_picked_subsets', output_dir)}/picked_subsets"
    return write_csv(export_df, path).read(spark, export_df.schema)


def pending_trials(
    spark: SparkSession, data_dir: str, study: Study = SEARCH_STUDY
) -> DataFrame:
    """List the trials that interrupted searches have not logged, so a restart runs only those."""
    pending = unfinished_grid(
        _read_trials(spark, data_dir), study.predictors, study.horizon
    )
    return pending.selectExpr(
        "unit", "model_type", "horizon", "subset_no", "predictors"
    )


def predictor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare, per unit and model, the mean score of trials with and without each predictor.

    Totals without a predictor are the overall totals minus those with it. Integer and fractional
    parts of the scores are summed separately, so that a large negative outlier cannot cause
    floating-point precision loss in that subtraction.
    """
    group_keys = ["unit", "model_type"]
    agg_exprs = {
        "trials": "count(*)",
        "wholes": "sum(rint(r2))",
        "fractions": "sum(r2 - rint(r2))",
    }
    subset_totals = (
        _read_scored_trials(spark, data_dir)
        .groupBy(*group_keys, "predictors")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
    )
    overall_totals = subset_totals.groupBy(*group_keys).agg(
        *(F.sum(name).alias(f"all_{name}") for name in agg_exprs)
    )
    sum_without_expr = "(all_wholes - wholes) + (all_fractions - fractions)"
    return (
        subset_totals.selectExpr(
            "*", "explode(array_distinct(split(predictors, ','))) AS predictor"
        )
        .groupBy(*group_keys, "predictor")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
        .join(overall_totals, group_keys)
        .selectExpr(
            *group_keys,
            "predictor",
            "trials AS trials_with",
            "all_trials - trials AS trials_without",
            "(wholes + fractions) / trials AS r2_with",
            f"try_divide({sum_without_expr}, trials_without) AS r2_without",
            "r2_with - r2_without AS gain",
        )
    )
