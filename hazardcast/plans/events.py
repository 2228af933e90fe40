"""Event-level jobs: date parsing, cleaning, one-hot encoding and the analysis extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.functions.dates import parse_date
from hazardcast.operators.cleaning import clean_reports, scope_outcome
from hazardcast.operators.encoding import (
    index_categories,
    find_levels,
    one_hot_string_sql,
    one_hot_encode,
)
from hazardcast.operators.joins import lookup_join
from hazardcast.operators.panel import KIND_CONDITIONS
from hazardcast.operators.revisions import get_current_events
from hazardcast.sources.csv_files import write_csv_with_header_file
from hazardcast.sources.tables import read_table
from hazardcast.study import FORECAST_STUDY, Study
from hazardcast.workspace import get_job_dir

#: Report fields used in the analysis.
ANALYSIS_FIELDS = (
    "business_unit",
    "event_occurred_date",
    "company_involved",
    "operation_or_development",
    "job_type_observed",
    "event_kind",
    "event_classification",
    "event_type",
    "stop_job",
    "immediate_actions_taken",
    "onsite_detail",
    "further_action_comments",
    "rig_involved",
)


def event_days(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse both date columns and flag rows with an unparseable value.

    With ``strict``, an unparseable date fails the job instead.
    """
    date_columns = {
        "local_day": parse_date("event_occurred_lday", strict),
        "occurred_day": parse_date("event_occurred_date", strict),
    }
    return (
        read_table(spark, data_dir, "safety_events")
        .withColumns(date_columns)
        .selectExpr(
            "event_id",
            "revision",
            *date_columns,
            "weekday(local_day) AS weekday",
            """
            (event_occurred_lday IS NOT NULL AND local_day IS NULL)
            OR (event_occurred_date IS NOT NULL AND occurred_day IS NULL) AS unreadable
            """,
        )
    )


def clean_events(
    spark: SparkSession, data_dir: str, own_companies: Sequence[str] = ("Operator",)
) -> DataFrame:
    """Drop incomplete reports, fill missing flags, merge comments and recode the company."""
    events = read_table(spark, data_dir, "safety_events")
    return clean_reports(
        events.selectExpr("event_id", "revision", *ANALYSIS_FIELDS), own_companies
    )


def cleaning_audit(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Count the rows and incidents that each rule excludes from the daily panel, per unit."""
    events = read_table(spark, data_dir, "safety_events")
    return events.groupBy(
        F.expr("business_unit AS unit"), scope_outcome(events, study).alias("outcome")
    ).agg(
        F.expr("count(*) AS events"),
        F.expr(f"count_if({KIND_CONDITIONS['incidents']}) AS incidents"),
    )


def event_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode event kind and classification.

    The encoded table is written to ``indicators``. Its schema depends on the data, so the returned
    DataFrame concatenates each field's indicators into a single bit string.
    """
    flag_aliases = {
        "event_kind": "kind_flags",
        "event_classification": "classification_flags",
    }
    events = read_table(spark, data_dir, "safety_events").filter(
        "business_unit IS NOT NULL"
    )
    levels = find_levels(events, list(flag_aliases))
    key_columns = ["event_id", "revision"]
    indexed = index_categories(
        events.select(*key_columns, *flag_aliases), list(flag_aliases), levels
    )
    job_dir = get_job_dir(spark, "event_indicators", output_dir)
    one_hot_encode(indexed, levels, key_columns).write.parquet(f"{job_dir}/indicators")
    flag_exprs = (
        f"{one_hot_string_sql(column, levels)} AS {alias}"
        for column, alias in flag_aliases.items()
    )
    return indexed.selectExpr(*key_columns, *flag_exprs)


def read_asset_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup from ``asset_id`` to ``asset_unit``, the business unit that currently owns it."""
    assets = read_table(spark, data_dir, "assets")
    return assets.selectExpr("asset_id", "business_unit AS asset_unit")


def source_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the analysis fields and asset owner of each current, non-deleted report.

    Writes headerless CSV files to ``extract`` and the column names to ``extract_header.csv``, and
    returns the data read back from those files.
    """
    events = read_table(spark, data_dir, "safety_events")
    reports = get_current_events(events, [*ANALYSIS_FIELDS, "asset_id"])
    owners = read_asset_owners(spark, data_dir)
    extract = lookup_join(reports, owners, ["asset_id"], keys_like=events).drop(
        "asset_id"
    )
    job_dir = get_job_dir(spark, "source_extract", output_dir)
    files = write_csv_with_header_file(
        extract, f"{job_dir}/extract", f"{job_dir}/extract_header.csv"
    )
    return files.read(spark, extract.schema)
