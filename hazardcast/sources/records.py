"""Read raw CSV records, one per row, so malformed records can be quarantined with their text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazardcast.sources.csv_files import QUOTING
from hazardcast.sources.files import arrivals

#: The record delimiter specified by RFC 4180.
DEFAULT_RECORD_DELIMITER = "\r\n"


@dataclass(frozen=True)
class CsvRecordReader:
    """Splits CSV files into raw records using Spark's text reader or CSV reader.

    By default the text is split at every record delimiter. Large files are split across tasks, and
    a record truncated inside quotes does not affect other records. Fields may contain any line
    break except the delimiter, as in exports that use CRLF between records and a bare LF within
    fields. A file that does not contain the delimiter is read as one record.

    With ``multi_line`` the quote-aware CSV parser is used, so fields may contain any line break.
    However, each file is read by a single task, empty records are not counted, and a record
    truncated inside quotes is merged with the records that follow it.

    Attributes:
        path: A file, directory or glob pattern.
        record_ending: The record delimiter. Defaults to the header file's first line ending.
        multi_line: Use quote-aware parsing, which ignores delimiters inside quoted fields.
        in_parts: Each file is a ``file_name=<name>`` directory of part files with complete records.
    """

    path: str
    record_ending: str | None = None
    multi_line: bool = False
    in_parts: bool = False

    def read(
        self, spark: SparkSession, header_line_sep: str = DEFAULT_RECORD_DELIMITER
    ) -> DataFrame:
        """Read every record as ``file_name`` and ``record_text``, without the record delimiter."""
        return self._records(spark.read, header_line_sep)

    def stream(
        self, spark: SparkSession, header_line_sep: str = DEFAULT_RECORD_DELIMITER
    ) -> DataFrame:
        """Stream records from files as they arrive."""
        return self._records(arrivals(spark), header_line_sep)

    def _records(self, reader, header_line_sep: str) -> DataFrame:
        partition_ddl = ", file_name string" if self.in_parts else ""
        file_name_col = "file_name" if self.in_parts else "_metadata.file_name"
        line_sep = self.record_ending or header_line_sep
        if not self.multi_line:
            lines = reader.schema(f"value string{partition_ddl}").text(
                self.path, lineSep=line_sep
            )
            return lines.selectExpr(file_name_col, "value AS record_text")
        # With a one-field schema, Spark marks multi-field records corrupt and keeps their raw text.
        reader = reader.schema(
            f"only_field string, unparsed string{partition_ddl}"
        ).options(**QUOTING)
        parsed_df = reader.csv(
            self.path,
            multiLine=True,
            lineSep=line_sep,
            columnNameOfCorruptRecord="unparsed",
        )
        quoted_field_expr = (
            """concat('"', replace(coalesce(only_field, ''), '"', '""'), '"')"""
        )
        return parsed_df.selectExpr(
            file_name_col, f"coalesce(unparsed, {quoted_field_expr}) AS record_text"
        )
