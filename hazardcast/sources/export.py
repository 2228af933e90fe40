"""Headerless CSV exports, whose fields are named by position from a separate header file."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.functions.csv_text import ends_in_quotes, fits_in, has_fields
from hazardcast.functions.names import column_names, sql_text
from hazardcast.sources.csv_files import QUOTING
from hazardcast.sources.records import DEFAULT_RECORD_DELIMITER

# Tokens that represent null in exports. "None" is a valid value, not a null token.
NULL_TOKENS = ("", "NULL", "null", "NA", "N/A", "NaN", "nan")

#: Settings for writing all fields of a wide export. Otherwise Spark generates a row conversion
#: method too large for the JVM to JIT-compile, which doubles the runtime.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

QUARANTINE_COLUMNS = ("file_name", "record_text", "reason")
QUARANTINE_SCHEMA = ", ".join(f"{name} string" for name in QUARANTINE_COLUMNS)
AUDIT_COUNT_COLUMNS = ("loaded", "padded", "quarantined", "skipped")


@dataclass(frozen=True)
class ExportLayout:
    """Field names and parsing rules for an export.

    Input DataFrames have ``file_name`` and ``record_text`` columns. Empty records are skipped.
    Records with an unclosed quote or too many fields are quarantined. All others are loaded, with
    short records padded with nulls. Fields are not trimmed or cast.
    """

    names: tuple[str, ...]
    null_tokens: tuple[str, ...] = NULL_TOKENS
    record_ending: str = DEFAULT_RECORD_DELIMITER

    @classmethod
    def from_text(cls, text: str) -> ExportLayout:
        """Parse field names and the record delimiter from a header's first line, ignoring a BOM."""
        names = next(
            csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")), None
        )
        if not names:
            raise ValueError(
                "The export's header is missing or has no names on its first line"
            )
        delimiter_match = re.search(r"\r\n?|\n", text)
        return cls(
            tuple(names),
            record_ending=(
                delimiter_match[0] if delimiter_match else DEFAULT_RECORD_DELIMITER
            ),
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> ExportLayout:
        """Read field names and the record delimiter from a header file."""
        header = spark.read.text(path, wholetext=True).first()
        return cls.from_text(header.value if header else "")

    @property
    def columns(self) -> list[str]:
        """A unique column name per field, even for names that differ only in case."""
        return column_names(
            self.names, reserved=["file_name", "batch_id", "record_text", "reason"]
        )

    @property
    def schema(self) -> str:
        """The DDL schema, with every field as a string column."""
        return ", ".join(f"`{column}` string" for column in self.columns)

    def pick(self, field_mapping: Mapping[str, str]) -> list[str]:
        """Build select expressions from an alias-to-header-name mapping; raise on unknown names."""
        missing = [name for name in field_mapping.values() if name not in self.names]
        if missing:
            raise ValueError(
                f"The export's header lacks the names: {', '.join(missing)}"
            )
        columns = self.columns
        return [
            f"`{columns[self.names.index(name)]}` AS {alias}"
            for alias, name in field_mapping.items()
        ]

    def null_if_missing(self, field: str) -> str:
        """Build a SQL expression that replaces a field's null tokens with null."""
        return f"if({field} IN ({', '.join(map(sql_text, self.null_tokens))}), NULL, {field})"

    def parse(self, records: DataFrame) -> DataFrame:
        """Parse valid records into ``file_name`` and a ``fields`` struct of raw values."""
        fields = F.from_csv("record_text", self.schema, QUOTING).alias("fields")
        return records.filter(self._loads(records["record_text"])).select(
            "file_name", fields
        )

    def load(self, records: DataFrame) -> DataFrame:
        """Parse valid records into one column per field, replacing null tokens with null."""
        return self.parse(records).selectExpr(*self._values(), "file_name")

    def quarantine(self, records: DataFrame) -> DataFrame:
        """Return malformed records with their raw text and rejection reason."""
        text = records["record_text"]
        rejected_df = records.filter(~fits_in(text, len(self.names)))
        return rejected_df.select("file_name", text, self._reason(text))

    def classify(self, records: DataFrame) -> DataFrame:
        """Parse and validate in one pass, for jobs that store valid and malformed records together.

        Returns every non-empty record with its fields, its raw text and, if it is malformed, the
        rejection ``reason``.
        """
        text = records["record_text"]
        fields = F.from_csv(text, self.schema, QUOTING).alias("fields")
        classified_df = records.filter(text != "").select(
            "file_name", text, self._reason(text), fields
        )
        return classified_df.selectExpr(*self._values(), *QUARANTINE_COLUMNS)

    def ledger(self, records: DataFrame) -> DataFrame:
        """Count records by outcome per file; ``padded`` records also count as ``loaded``."""
        text = records["record_text"]
        outcomes = records.withColumn(
            "outcome",
            F.when(text == "", "skipped")
            .when(~fits_in(text, len(self.names)), "quarantined")
            .when(has_fields(text, len(self.names)), "complete")
            .otherwise("padded"),
        )
        return outcomes.groupBy("file_name").agg(
            F.expr("count_if(outcome IN ('complete', 'padded')) AS loaded"),
            *(
                F.expr(f"count_if(outcome = '{name}') AS {name}")
                for name in AUDIT_COUNT_COLUMNS[1:]
            ),
        )

    def _loads(self, text: Column) -> Column:
        return (text != "") & fits_in(text, len(self.names))

    def _reason(self, text: Column) -> Column:
        reason = F.when(ends_in_quotes(text), "unclosed_quote").otherwise(
            "too_many_fields"
        )
        return F.when(~fits_in(text, len(self.names)), reason).alias("reason")

    def _values(self) -> list[str]:
        return [
            f"{self.null_if_missing(f'fields.`{name}`')} AS `{name}`"
            for name in self.columns
        ]
