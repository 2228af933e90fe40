"""Streaming jobs that consume the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.functions.dates import parse_date
from hazardcast.operators.cleaning import filter_events_in_scope
from hazardcast.operators.panel import KIND_CONDITIONS, build_daily_panel
from hazardcast.operators.revisions import get_latest_records
from hazardcast.sources.stored import (
    ID_RANGE_PARTITION_EXPR,
    MONTH_PARTITION_EXPR,
    AppendTable,
    KeyedTable,
    hash_partition_expr,
)
from hazardcast.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob
from hazardcast.study import FORECAST_STUDY, Study
from hazardcast.workspace import reused


class DailyCounts(StreamJob):
    """Maintain daily incident and observation counts in the ``panel`` table.

    Streaming state is one row per unit and day. Each batch rewrites the affected month partitions.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str, study: Study = FORECAST_STUDY):
        schema = (
            "unit string, day date, weekday int, incidents bigint, observations bigint"
        )
        table = KeyedTable(
            spark, f"{folder}/panel", schema, ["unit", "day"], MONTH_PARTITION_EXPR
        )
        super().__init__(folder, table)
        self.study = study

    def transform(self, stream: DataFrame) -> DataFrame:
        return build_daily_panel(stream, self.study)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)


class CurrentEvents(StreamJob):
    """Upsert each report's latest revision into ``reports``; the result excludes soft deletes.

    The upsert resolves conflicts by revision, so the streaming query is stateless.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = """
            event_id bigint, revision int, business_unit string, day date,
            event_kind string, event_classification string, deleted boolean
        """
        table = KeyedTable(
            spark,
            f"{folder}/reports",
            schema,
            ["event_id"],
            ID_RANGE_PARTITION_EXPR,
            ["revision"],
            "deleted",
        )
        super().__init__(folder, table)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("day", parse_date("event_occurred_lday")).selectExpr(
            "event_id",
            "revision",
            "business_unit",
            "day",
            "event_kind",
            "event_classification",
            "deleted_date IS NOT NULL AS deleted",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            get_latest_records(batch, ["event_id"], by=["revision"]), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("deleted")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. Partial aggregation
    combines them before the shuffle instead. A row is new if it has appeared in only one batch.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class LateReports(StreamJob):
    """Track late-arriving reports and edits whose event date has already been used in forecasts.

    Each late row is appended once to ``late_rows``, and ``tallies`` holds the counts per unit.
    Duplicates can arrive at any time, so the streaming state retains every revision seen.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: int = 14,
        study: Study = FORECAST_STUDY,
    ):
        stats_schema = """
            unit string, reports bigint, late_reports bigint, late_incidents bigint,
            longest_delay int
        """
        late_schema = "event_id bigint, revision int, unit string, day date, event_kind string, delay int"
        table = KeyedTable(
            spark,
            f"{folder}/tallies",
            stats_schema,
            ["unit"],
            hash_partition_expr("unit"),
        )
        super().__init__(folder, table)
        self.late_rows = AppendTable(spark, f"{folder}/late_rows", late_schema)
        self.is_late = f"delay > {max_delay}"
        self.study = study

    def transform(self, stream: DataFrame) -> DataFrame:
        events = filter_events_in_scope(stream, self.study).selectExpr(
            "event_id",
            "revision",
            "unit",
            "day",
            "event_kind",
            "datediff(date(received_at), day) AS delay",
        )
        return deduplicate_stream(events.filter("day IS NOT NULL"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with reused(batch):
            self.late_rows.append(batch.filter(self.is_late), batch_id)
            unit_stats = batch.groupBy("unit").agg(
                F.expr("count(*) AS reports"),
                F.expr(f"count_if({self.is_late}) AS late_reports"),
                F.expr(
                    f"count_if({self.is_late} AND {KIND_CONDITIONS['incidents']}) AS late_incidents"
                ),
                F.expr("max(delay) AS longest_delay"),
            )
            sum_aggs = dict.fromkeys(
                ("reports", "late_reports", "late_incidents"), "sum"
            )
            self.table.accumulate(
                unit_stats, {**sum_aggs, "longest_delay": "max"}, batch_id
            )
