"""Entry points that run each streaming job on the files in a landing directory.

``folder`` holds a job's checkpoint and tables. With an ``interval`` such as ``"5 minutes"``, a job
runs until it is stopped. Without one, it processes the files added since its last run and returns
its result, which suits scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardcast.sources.records import CsvRecordReader
from hazardcast.sources.tables import stream_table
from hazardcast.sources.trial_log import stream_log_lines
from hazardcast.streaming.events import CurrentEvents, DailyCounts, LateReports
from hazardcast.streaming.exports import ExportIngest
from hazardcast.streaming.forecast import LiveForecast
from hazardcast.streaming.trials import TrialLeaderboard
from hazardcast.study import FORECAST_STUDY, Study


def stream_daily_counts(
    spark: SparkSession,
    landing: str,
    folder: str,
    interval: str | None = None,
    study: Study = FORECAST_STUDY,
) -> DataFrame:
    """Update the daily panel of incidents and observations as events arrive."""
    events = stream_table(spark, landing, "safety_events")
    return DailyCounts(spark, folder, study).run(events, interval)


def stream_current_events(
    spark: SparkSession, landing: str, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain the table of current reports from revisions, redeliveries and soft deletes."""
    events = stream_table(spark, landing, "safety_events")
    return CurrentEvents(spark, folder).run(events, interval)


def stream_late_reports(
    spark: SparkSession,
    landing: str,
    folder: str,
    interval: str | None = None,
    max_delay: int = 14,
    study: Study = FORECAST_STUDY,
) -> DataFrame:
    """Record and count the reports and edits that arrive more than ``max_delay`` days late."""
    events = stream_table(spark, landing, "safety_events")
    return LateReports(spark, folder, max_delay, study).run(events, interval)


def stream_live_forecast(
    spark: SparkSession,
    landing: str,
    folder: str,
    models_path: str,
    interval: str | None = None,
    study: Study = FORECAST_STUDY,
) -> DataFrame:
    """Update each unit's latest forecast using the models saved by ``save_ridge_models``."""
    events = stream_table(spark, landing, "safety_events")
    return LiveForecast(spark, folder, models_path, study).run(events, interval)


def stream_export_ingest(
    spark: SparkSession,
    files: CsvRecordReader,
    header_path: str,
    folder: str,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each record of incoming export files exactly once, with audit counts per file."""
    job = ExportIngest(spark, folder, files, header_path)
    return job.run(job.arrivals(), interval)


def stream_trial_leaderboard(
    spark: SparkSession,
    landing: str,
    folder: str,
    interval: str | None = None,
    line_ending: str | None = None,
) -> DataFrame:
    """Stream search logs and track the best predictor subset per unit, model and horizon."""
    lines = stream_log_lines(spark, landing, line_ending)
    return TrialLeaderboard(spark, folder).run(lines, interval)
