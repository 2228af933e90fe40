"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazardcast.sources.files import arrivals

SCHEMAS = {
    # One row per delivered report revision. Rows with the same id and revision are duplicates.
    "safety_events": """
        event_id bigint, revision int, business_unit string,
        event_occurred_date string, event_occurred_lday string,
        company_involved string, operation_or_development string, job_type_observed string,
        event_kind string, event_classification string, event_type string,
        stop_job string, immediate_actions_taken string,
        onsite_detail string, further_action_comments string,
        rig_involved string, incident_description string,
        asset_id bigint, distance_ft double, created_by string,
        deleted_date timestamp_ntz, received_at timestamp_ntz
    """,
    # Wells, tanks, rigs and yards, one row per asset_id.
    "assets": """
        asset_id bigint, asset_name string, asset_type string, business_unit string,
        latitude double, longitude double
    """,
    # Reports from a retired reporting system. Rows with the same report_id are duplicates.
    "legacy_reports": """
        report_id bigint, org_unit string, occurred_at timestamp_ntz, type_code string,
        employer string, work_stopped boolean, asset_id bigint, narrative string,
        form_answers array<struct<field_name: string, field_value: string>>
    """,
    "legacy_codes": "type_code string, event_kind string, event_classification string",
    "type_buckets": "event_type string, bucket_name string",
    # An archived CSV export: one row per record, and the text of its header file.
    "export_records": "record_id bigint, file_name string, record_text string",
    "export_header": "file_name string, file_text string",
    # Archived text logs of predictor searches, one row per line.
    "trial_log": "line_id bigint, file_name string, line_text string",
    # Rows appended by previous forecast and backtest runs.
    "forecast_log": """
        entry_id bigint, run_id bigint, run_at timestamp_ntz, model_type string, max_date string,
        business_unit string, date_key date, rolling14_forward bigint,
        prediction double, noted_error double
    """,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and conform it to its declared schema, raising if a column is missing."""
    path = get_table_path(data_dir, name)
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    df = spark.read.parquet(path)
    if missing := [
        column for column in expected_schema.names if column not in df.columns
    ]:
        raise ValueError(f"{path} lacks the columns: {', '.join(missing)}")
    return df if df.schema == expected_schema else df.to(expected_schema)


def stream_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    return arrivals(spark).schema(SCHEMAS[name]).parquet(landing_dir)
