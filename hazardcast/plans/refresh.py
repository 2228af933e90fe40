"""Incremental refresh of a stored daily panel with late-arriving reports, updates and deletes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.operators.cleaning import event_day, in_scope
from hazardcast.operators.panel import KIND_CONDITIONS
from hazardcast.operators.revisions import get_latest_records
from hazardcast.sources.stored import (
    ID_RANGE_PARTITION_EXPR,
    MONTH_PARTITION_EXPR,
    KeyedTable,
)
from hazardcast.sources.tables import read_table
from hazardcast.study import FORECAST_STUDY, Study
from hazardcast.workspace import get_job_dir

_CELL_TYPE = "struct<unit: string, day: date, event_kind: string>"
_COUNT_CONDITIONS = {**KIND_CONDITIONS, "reports": "true"}


class IncrementalPanel:
    """Daily counts of current reports, maintained in two tables under one directory.

    ``reports`` stores each report's latest revision, the panel cell it counts towards and the cell
    it was retracted from. ``panel`` aggregates those deltas. A merge writes the tables in that
    order and first recovers any merge interrupted between the writes, so it is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str, study: Study = FORECAST_STUDY):
        self.study = study
        self.reports = KeyedTable(
            spark,
            f"{folder}/reports",
            f"event_id bigint, revision int, counted {_CELL_TYPE}, withdrawn {_CELL_TYPE}",
            keys=["event_id"],
            partition_by=ID_RANGE_PARTITION_EXPR,
        )
        self.panel = KeyedTable(
            spark,
            f"{folder}/panel",
            "unit string, day date, incidents bigint, observations bigint, reports bigint",
            keys=["unit", "day"],
            partition_by=MONTH_PARTITION_EXPR,
            deleted="reports = 0",
        )

    def merge(self, events: DataFrame) -> int:
        """Merge a batch of event log rows and return the new panel version."""
        self._catch_up()
        self.reports.upsert(self._higher_revisions(events))
        return self._catch_up()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest panel, or its snapshot at ``version``."""
        panel = self.panel.read(as_of=version)
        return panel.selectExpr(
            "unit", "day", "weekday(day) AS weekday", *KIND_CONDITIONS
        )

    def compared_with(self, version: int) -> DataFrame:
        """Return the current panel with each row's ``refresh_status`` relative to ``version``."""
        counts_expr = f"struct({', '.join(KIND_CONDITIONS)})"
        previous_df = self.read(version).selectExpr(
            "unit", "day", f"{counts_expr} AS before"
        )
        return (
            self.read()
            .join(previous_df, ["unit", "day"], "left")
            .selectExpr(
                "* EXCEPT (before)",
                f"""
                CASE
                    WHEN before IS NULL THEN 'inserted'
                    WHEN before = {counts_expr} THEN 'unchanged'
                    ELSE 'updated'
                END AS refresh_status
                """,
            )
        )

    def _higher_revisions(self, events: DataFrame) -> DataFrame:
        """Return the batch's reports that are new or have a higher revision than the stored one."""
        cell_key = F.struct("business_unit", event_day(self.study), "event_kind").cast(
            _CELL_TYPE
        )
        counted_cell = F.when(
            in_scope(events, self.study) & events["deleted_date"].isNull(), cell_key
        )
        incoming_df = events.select(
            "event_id", "revision", counted_cell.alias("counted")
        )
        existing_df = self.reports.read(
            matching=events.select("event_id").distinct()
        ).selectExpr("event_id", "revision AS known_revision", "counted AS withdrawn")
        return (
            get_latest_records(incoming_df, ["event_id"], by=["revision"])
            .join(existing_df, "event_id", "left")
            .filter("known_revision IS NULL OR revision > known_revision")
            .drop("known_revision")
        )

    def _catch_up(self) -> int:
        """Apply the latest ``reports`` batch to ``panel`` if it has not been applied yet."""
        version = self.reports.last_batch()
        if version > self.panel.last_batch():
            deltas = (
                self.reports.changes(version)
                .selectExpr("stack(2, counted, 1, withdrawn, -1) AS (cell, sign)")
                .selectExpr("cell.*", "sign")
                .filter("day IS NOT NULL")
                .groupBy("unit", "day")
                .agg(
                    *(
                        F.expr(f"sum(if({condition}, sign, 0)) AS {name}")
                        for name, condition in _COUNT_CONDITIONS.items()
                    )
                )
            )
            self.panel.accumulate(
                deltas, dict.fromkeys(_COUNT_CONDITIONS, "sum"), version
            )
        return version


def refresh_panel(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    received_from: date | None = None,
    study: Study = FORECAST_STUDY,
) -> DataFrame:
    """Merge the event log into the panel stored in ``folder`` and return the refreshed panel.

    For scheduled runs, set ``received_from`` to the date of the previous run. The merge is
    idempotent, so overlapping ranges are safe.
    """
    events = read_table(spark, data_dir, "safety_events")
    panel = IncrementalPanel(spark, folder, study)
    panel.merge(
        events.filter(_received_since(received_from)) if received_from else events
    )
    return panel.read()


def _received_since(start_date: date) -> Column:
    return F.expr(f"received_at >= TIMESTAMP_NTZ '{start_date.isoformat()}'")


def panel_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    first_load: date = date(2018, 4, 18),
    study: Study = FORECAST_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the panel from events received before ``first_load``, then merge in all later events.

    Returns the refreshed panel, with each row marked inserted, updated or unchanged.
    """
    events = read_table(spark, data_dir, "safety_events")
    panel = IncrementalPanel(
        spark, get_job_dir(spark, "panel_incremental_refresh", output_dir), study
    )
    initial_version = panel.merge(events.filter(~_received_since(first_load)))
    panel.merge(events.filter(_received_since(first_load)))
    return panel.compared_with(initial_version)
