"""Jobs that evaluate the forecasts logged by previous runs.

Errors are always recomputed because the log's ``noted_error`` is entered manually and unreliable.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.functions.dates import parse_date
from hazardcast.functions.metrics import absolute_error, finite_or_null, mae, r2, rmse
from hazardcast.operators.joins import lookup_join
from hazardcast.operators.revisions import get_latest_records
from hazardcast.plans.features import feature_table
from hazardcast.sources.csv_files import CsvFiles
from hazardcast.sources.results import save_table
from hazardcast.sources.stored import MONTH_PARTITION_EXPR, KeyedTable
from hazardcast.sources.tables import SCHEMAS, read_table
from hazardcast.study import FORECAST_STUDY, Study
from hazardcast.workspace import get_job_dir, materialize

# noted_error has two decimal places, so rounding alone explains a difference of up to 0.005.
_NOTED_ERROR_TOLERANCE = 0.006

_RECENCY_COLUMNS = ("run_at", "run_id", "entry_id")


def _normalise_log(forecast_log: DataFrame) -> DataFrame:
    """Rename log columns to match the panel and replace non-finite predictions with null."""
    column_mapping = {
        "business_unit": "unit",
        "date_key": "day",
        "rolling14_forward": "actual",
    }
    return forecast_log.withColumnsRenamed(column_mapping).withColumn(
        "prediction", finite_or_null("prediction")
    )


def _get_valid_entries(forecast_log: DataFrame) -> DataFrame:
    return _normalise_log(forecast_log).filter("unit IS NOT NULL AND day IS NOT NULL")


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the latest entry per run, unit and day, since a run may have been appended twice."""
    projected = entries.selectExpr(
        "unit", "day", *_RECENCY_COLUMNS, "actual", "prediction"
    )
    return get_latest_records(projected, ["run_id", "unit", "day"], by=["entry_id"])


def report_backtests(
    spark: SparkSession, results: CsvFiles, output_dir: str
) -> DataFrame:
    """Read backtest results from CSV files and compare actual and predicted values for each day.

    The files have a header and use the forecast log schema. Rows without a parseable cutoff are
    live forecasts and are excluded. The report is written to ``backtest_report``.
    """
    forecast_log = results.read(spark, SCHEMAS["forecast_log"])
    return save_table(
        compute_backtest_errors(forecast_log), f"{output_dir}/backtest_report"
    )


def compute_backtest_errors(forecast_log: DataFrame) -> DataFrame:
    """Compare actual and predicted values for each forecast log row with a parseable cutoff."""
    derived_columns = {
        "cutoff": parse_date("max_date"),
        "absolute_error": absolute_error("prediction", "actual"),
        "noted_error": finite_or_null("noted_error"),
    }
    return (
        _get_valid_entries(forecast_log)
        .withColumns(derived_columns)
        .filter("cutoff IS NOT NULL")
        .selectExpr(
            "entry_id",
            "run_id",
            "cutoff",
            "unit",
            "day",
            "actual",
            "prediction",
            "absolute_error",
            f"abs(noted_error - absolute_error) > {_NOTED_ERROR_TOLERANCE}D AS noted_error_wrong",
        )
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per run and unit over the days with a logged actual and prediction."""
    entries = _deduplicate_entries(
        _get_valid_entries(read_table(spark, data_dir, "forecast_log"))
    )
    return (
        entries.filter("actual IS NOT NULL AND prediction IS NOT NULL")
        .groupBy("run_id", "unit")
        .agg(
            F.expr("count(*) AS pairs"),
            mae("prediction", "actual").alias("mae"),
            rmse("prediction", "actual").alias("rmse"),
            r2("prediction", "actual").alias("r2"),
        )
    )


def review_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model type, cutoff, row count and error metrics for each logged run and unit."""
    entries = _get_valid_entries(read_table(spark, data_dir, "forecast_log"))
    runs = entries.groupBy("run_id", "unit").agg(
        F.expr("max(model_type) AS model_type"),
        F.max(parse_date("max_date")).alias("cutoff"),
        F.expr("count(*) AS stored_rows"),
    )
    runs_with_metrics = runs.join(
        forecast_accuracy(spark, data_dir), ["run_id", "unit"], "left"
    )
    return runs_with_metrics.fillna({"pairs": 0})


def compare_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two latest forecasts per unit and day, with their errors and absolute difference.

    Each task keeps only its two latest runs per unit and day before the shuffle, which avoids skew
    when many runs forecast the same day.
    """
    entries = _get_valid_entries(read_table(spark, data_dir, "forecast_log"))
    recency_window = "PARTITION BY unit, day ORDER BY run_at DESC, run_id DESC"
    latest_with_previous = (
        _deduplicate_entries(entries.filter("prediction IS NOT NULL"))
        .selectExpr("*", f"row_number() OVER ({recency_window}) AS age")
        .filter("age <= 2")
        .selectExpr(
            "*",
            f"lead(run_id) OVER ({recency_window}) AS earlier_run_id",
            f"lead(prediction) OVER ({recency_window}) AS earlier_prediction",
        )
        .filter("age = 1")
    )
    return latest_with_previous.select(
        "unit",
        "day",
        "run_id",
        "actual",
        "prediction",
        absolute_error("prediction", "actual").alias("absolute_error"),
        "earlier_run_id",
        "earlier_prediction",
        absolute_error("earlier_prediction", "actual").alias("earlier_error"),
        absolute_error("prediction", "earlier_prediction").alias("gap"),
    )


def settle_forecasts(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Reconcile logged forecasts with actual incident counts from the current event log.

    A forecast is ``settled`` once its full horizon has elapsed, ``open`` until then, and
    ``unmatched`` if the event log has no matching unit and day.
    """
    actuals = feature_table(spark, data_dir, study).selectExpr(
        "unit",
        "day",
        f"{study.label} AS actual",
        f"if({study.label} IS NULL, 'open', 'settled') AS status",
    )
    entries = _normalise_log(read_table(spark, data_dir, "forecast_log")).drop("actual")
    return lookup_join(entries, materialize(actuals), ["unit", "day"]).select(
        "entry_id",
        "unit",
        "day",
        "prediction",
        F.expr("coalesce(status, 'unmatched') AS status"),
        "actual",
        absolute_error("prediction", "actual").alias("absolute_error"),
    )


def get_latest_forecasts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that holds the latest forecast for each unit and day."""
    schema = """
        unit string, day date, entry_id bigint, run_id bigint, run_at timestamp_ntz,
        model_type string, prediction double
    """
    return KeyedTable(
        spark,
        path,
        schema,
        ["unit", "day"],
        MONTH_PARTITION_EXPR,
        newest_by=_RECENCY_COLUMNS,
    )


def merge_forecasts(table: KeyedTable, forecast_log: DataFrame) -> None:
    """Upsert log rows into :func:`get_latest_forecasts_table`. Idempotent and order-independent."""
    valid_entries = _get_valid_entries(forecast_log).filter("prediction IS NOT NULL")
    columns = [
        "unit",
        "day",
        "entry_id",
        "run_id",
        "run_at",
        "model_type",
        "prediction",
    ]
    table.upsert(
        get_latest_records(
            valid_entries.selectExpr(*columns), table.keys, by=_RECENCY_COLUMNS
        )
    )


def latest_forecast_upsert(
    spark: SparkSession,
    data_dir: str,
    batch_starts: Sequence[date] = (date(2018, 6, 1),),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the forecast log into the ``latest_forecasts`` table and return its contents.

    Runs are merged in batches, with a new batch starting at each date in ``batch_starts``. If a long
    backfill is interrupted, the completed batches remain stored and readable.
    """
    job_dir = get_job_dir(spark, "latest_forecast_upsert", output_dir)
    table = get_latest_forecasts_table(spark, f"{job_dir}/latest_forecasts")
    remaining = read_table(spark, data_dir, "forecast_log")
    for batch_start in sorted(batch_starts):
        is_before_start = f"run_at < TIMESTAMP_NTZ '{batch_start.isoformat()}'"
        merge_forecasts(table, remaining.filter(is_before_start))
        remaining = remaining.filter(f"NOT {is_before_start}")
    merge_forecasts(table, remaining)
    return table.read().drop("run_at")
