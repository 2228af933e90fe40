"""Streaming ingestion of export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardcast.sources.export import (
    AUDIT_COUNT_COLUMNS,
    QUARANTINE_SCHEMA,
    WIDE_ROW_SETTINGS,
    ExportLayout,
)
from hazardcast.sources.records import CsvRecordReader
from hazardcast.sources.stored import AppendTable, KeyedTable, hash_partition_expr
from hazardcast.streaming.job import StreamJob
from hazardcast.workspace import reused


class ExportIngest(StreamJob):
    """Append each record exactly once to ``events`` or ``quarantine``, and update ``ledger``.

    Use :meth:`arrivals` as the input stream. The result is ``ledger``, the audit counts per file.
    """

    settings = WIDE_ROW_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        reader: CsvRecordReader,
        header_path: str,
    ):
        self.files = reader
        self.layout = ExportLayout.from_file(spark, header_path)
        events_schema = f"{self.layout.schema}, file_name string"
        audit_schema = "file_name string" + "".join(
            f", {name} bigint" for name in AUDIT_COUNT_COLUMNS
        )
        table = KeyedTable(
            spark,
            f"{folder}/ledger",
            audit_schema,
            ["file_name"],
            hash_partition_expr("file_name"),
        )
        super().__init__(folder, table)
        self.events = AppendTable(spark, f"{folder}/events", events_schema)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def arrivals(self) -> DataFrame:
        """Return a streaming DataFrame of the records in the export files."""
        return self.files.stream(self.table.spark, self.layout.record_ending)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with reused(batch):
            self.events.append(self.layout.load(batch), batch_id)
            self.quarantine.append(self.layout.quarantine(batch), batch_id)
            sum_aggs = dict.fromkeys(AUDIT_COUNT_COLUMNS, "sum")
            self.table.accumulate(self.layout.ledger(batch), sum_aggs, batch_id)
