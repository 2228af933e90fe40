"""Jobs that combine the legacy and current event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.functions.dates import parse_date
from hazardcast.operators.joins import broadcast_if_small, lookup_join
from hazardcast.operators.panel import KIND_CONDITIONS, TIER_CONDITIONS, count_by_day
from hazardcast.operators.revisions import get_current_events
from hazardcast.plans.events import read_asset_owners
from hazardcast.sources.tables import read_table

_SHARED_FIELDS = (
    "event_kind",
    "event_classification",
    "event_type",
    "company_involved",
    "stop_job",
    "rig_involved",
    "asset_id",
)

# The legacy form field that asks whether a rig was involved.
_RIG_QUESTION = "q001"


def normalise_current_log(events: DataFrame) -> DataFrame:
    """Map the current log to the common schema."""
    return events.withColumn("day", parse_date("event_occurred_lday")).selectExpr(
        "'current' AS origin",
        "event_id AS source_id",
        "business_unit AS unit",
        "day",
        *_SHARED_FIELDS,
    )


def normalise_legacy_log(reports: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Map the legacy log to the common schema, using null where there is no equivalent."""
    normalised = reports.selectExpr(
        "* EXCEPT (type_code)", "upper(trim(type_code)) AS type_code"
    )
    rig_index_expr = (
        f"int(array_position(form_answers.field_name, '{_RIG_QUESTION}')) - 1"
    )
    return lookup_join(normalised, type_codes, ["type_code"]).selectExpr(
        "'legacy' AS origin",
        "report_id AS source_id",
        "trim(org_unit) AS unit",
        "date(occurred_at) AS day",
        "event_kind",
        "event_classification",
        "string(NULL) AS event_type",
        "employer AS company_involved",
        "CASE work_stopped WHEN true THEN 'Yes' WHEN false THEN 'No' END AS stop_job",
        f"""
        CASE get(form_answers.field_value, {rig_index_expr}) WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' END
        AS rig_involved
        """,
        "asset_id",
    )


def _read_legacy_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise_legacy_log(
        read_table(spark, data_dir, "legacy_reports"),
        read_table(spark, data_dir, "legacy_codes"),
    )


def harmonise_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all rows of both logs, using the current log's column names and category values."""
    current = normalise_current_log(read_table(spark, data_dir, "safety_events"))
    return current.unionByName(_read_legacy_log(spark, data_dir))


def merged_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts across both logs, counting each non-deleted report once.

    A report without a unit is attributed to the owner of its asset. IDs are never compared across
    the logs, because the two systems assign them independently.
    """
    report_columns = ["unit", "day", "event_kind", "event_classification", "asset_id"]
    events = read_table(spark, data_dir, "safety_events")
    group_keys = {
        "unit": events["business_unit"],
        "day": parse_date("event_occurred_lday"),
    }
    current = get_current_events(events.withColumns(group_keys), report_columns)
    legacy = (
        _read_legacy_log(spark, data_dir)
        .selectExpr("source_id", *report_columns)
        .distinct()
    )
    reports = current.selectExpr(*report_columns, "false AS legacy").union(
        legacy.selectExpr(*report_columns, "true AS legacy")
    )
    count_conditions = {
        **KIND_CONDITIONS,
        "recordables": TIER_CONDITIONS["recordables"],
        "legacy_events": "legacy",
    }
    return _count_by_unit_and_day(
        reports, read_asset_owners(spark, data_dir), count_conditions
    )


def _count_by_unit_and_day(
    reports: DataFrame, owners: DataFrame, count_conditions: dict[str, str]
) -> DataFrame:
    """Count reports per unit and day, falling back to the asset owner when the unit is null.

    Reports are pre-aggregated by day to reduce the join input. Rows that already have a unit need
    no lookup, so their join key is salted with a hash to avoid skew on a shared null key.
    """
    keyed_reports = reports.withColumn(
        "asset_id", F.expr("if(unit IS NULL, asset_id, NULL)")
    )
    daily_counts = count_by_day(
        keyed_reports, count_conditions, by=["asset_id"]
    ).withColumn("asset_id", F.expr("if(unit IS NULL, asset_id, xxhash64(unit, day))"))
    return (
        daily_counts.join(broadcast_if_small(owners), "asset_id", "left")
        .withColumn("unit", F.expr("coalesce(unit, asset_unit)"))
        .filter("unit IS NOT NULL")
        .groupBy("unit", "day")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in count_conditions))
    )
