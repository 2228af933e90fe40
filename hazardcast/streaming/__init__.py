"""Structured Streaming jobs that incrementally update stored tables.

Reports can arrive months late and edits a year late, and each must still count on its event date.
These jobs therefore set no watermark, so results never depend on arrival order or batch boundaries.
"""

from hazardcast.streaming.events import CurrentEvents, DailyCounts, LateReports
from hazardcast.streaming.exports import ExportIngest
from hazardcast.streaming.forecast import LiveForecast, save_ridge_models
from hazardcast.streaming.job import StreamJob
from hazardcast.streaming.trials import TrialLeaderboard

__all__ = [
    "CurrentEvents",
    "DailyCounts",
    "ExportIngest",
    "LateReports",
    "LiveForecast",
    "StreamJob",
    "TrialLeaderboard",
    "save_ridge_models",
]
