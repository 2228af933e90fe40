"""Jobs that ingest, profile and forecast from the reporting system's CSV export."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from hazardcast.functions.dates import parse_date, parse_timestamp
from hazardcast.models import Forest
from hazardcast.operators.fitting import Design, repartition_for_compute
from hazardcast.operators.panel import build_daily_panel
from hazardcast.operators.splits import with_holdout
from hazardcast.operators.validation import (
    get_test_predictions,
    holdout_forecast,
    rank_importances,
    build_scorecard,
)
from hazardcast.operators.windows import build_features
from hazardcast.plans.events import source_extract
from hazardcast.plans.forecasts import (
    select_forecast_timeline,
    summarise_latest_forecast,
)
from hazardcast.session import temporary_settings
from hazardcast.sources.export import (
    QUARANTINE_COLUMNS,
    WIDE_ROW_SETTINGS,
    ExportLayout,
)
from hazardcast.sources.records import CsvRecordReader
from hazardcast.sources.results import save_table, save_tables
from hazardcast.sources.tables import SCHEMAS, read_table, get_table_path
from hazardcast.study import ALL_TYPES_STUDY, FORECAST_STUDY, Study
from hazardcast.workspace import get_job_dir, materialize, materialize_as_parquet

logger = logging.getLogger(__name__)

#: Maps event log column names to export header names.
EXPORT_NAMES = {
    "event_id": "_id",
    "revision": "_rev",
    "business_unit": "BusinessUnit",
    "unit_code": "businessUnit",
    "event_occurred_date": "eventOccurredDate",
    "event_occurred_lday": "eventOccurredDatelday",
    "company_involved": "companyInvolved",
    "operation_or_development": "operationOrDevelopment",
    "job_type_observed": "jobTypeObserved",
    "event_kind": "event",
    "event_classification": "eventClassification",
    "event_type": "eventType",
    "stop_job": "stopJob",
    "immediate_actions_taken": "immediateActionsTaken",
    "onsite_detail": "actionCompletedOnsiteDetail",
    "further_action_comments": "furtherActionNecessaryComments",
    "rig_involved": "rigInvolved",
    "incident_description": "incidentDescription",
    "asset_id": "assetId",
    "distance_ft": "distanceFt",
    "created_by": "createdBy",
    "deleted_date": "deletedDate",
    "received_at": "receivedAt",
}

_MAIN_COLUMNS = (
    "event_id",
    "revision",
    "business_unit",
    "unit_code",
    "event_occurred_lday",
    "event_kind",
    "event_type",
    "incident_description",
    "rig_involved",
)

# Event log columns that an export may omit, since no count, forecast or search reads them.
_OPTIONAL_COLUMNS = ("incident_description", "asset_id", "distance_ft", "created_by")

# Columns that must be non-null for a row to be loaded into the event log.
_NON_NULL_COLUMNS = ("event_id", "revision", "received_at")


def _select_export_columns(layout: ExportLayout, columns: Iterable[str]) -> list[str]:
    return layout.pick({column: EXPORT_NAMES[column] for column in columns})


def _log_quarantine_counts(quarantine: DataFrame) -> None:
    for reason, record_count in quarantine.groupBy("reason").count().collect():
        logger.warning("%d export records were quarantined: %s", record_count, reason)


def _records(
    spark: SparkSession, files: CsvRecordReader, header_path: str
) -> tuple[DataFrame, ExportLayout]:
    layout = ExportLayout.from_file(spark, header_path)
    return files.read(spark, layout.record_ending), layout


def _split_loaded_and_quarantined(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize classified records once and split them into valid and quarantined rows."""
    rejected_text = F.expr("if(reason IS NULL, NULL, record_text)")
    records = materialize_as_parquet(
        classified.withColumn("record_text", rejected_text)
    )
    valid_records = records.filter("reason IS NULL").drop("record_text", "reason")
    return valid_records, records.filter("reason IS NOT NULL").select(
        *QUARANTINE_COLUMNS
    )


def _try_cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampNTZType):
        return parse_timestamp(field.name)
    return F.col(field.name).try_cast(field.dataType)


def to_event_log(
    records: DataFrame, layout: ExportLayout
) -> tuple[DataFrame, DataFrame]:
    """Convert export records to the event log schema and return ``(events, quarantine)``.

    No value is silently lost. A record with an unparseable number or timestamp is quarantined as
    ``unreadable_<column>``, and one missing its ID, revision or arrival time as ``missing_<column>``.
    Every non-empty input record ends up in exactly one of the two DataFrames.
    """
    schema = StructType.fromDDL(SCHEMAS["safety_events"])
    missing_columns = [
        name for name in _OPTIONAL_COLUMNS if EXPORT_NAMES[name] not in layout.names
    ]
    untyped = layout.classify(records).selectExpr(
        *_select_export_columns(
            layout, (name for name in schema.names if name not in missing_columns)
        ),
        *(f"string(NULL) AS {name}" for name in missing_columns),
        *QUARANTINE_COLUMNS,
    )
    validation_exprs = [
        f"if({name} IS NULL, 'missing_{name}', NULL)" for name in _NON_NULL_COLUMNS
    ] + [
        f"if({name} IS NOT NULL AND typed.{name} IS NULL, 'unreadable_{name}', NULL)"
        for name in schema.names
        if not isinstance(schema[name].dataType, StringType)
    ]
    typed = untyped.withColumn(
        "typed", F.struct(*(_try_cast_field(f).alias(f.name) for f in schema))
    )
    reason_expr = f"coalesce(reason, {', '.join(validation_exprs)}) AS reason"
    events, quarantine = _split_loaded_and_quarantined(
        typed.selectExpr("typed.*", "file_name", "record_text", reason_expr)
    )
    return events.drop("file_name"), quarantine


def import_event_log(
    spark: SparkSession, files: CsvRecordReader, header_path: str, data_dir: str
) -> DataFrame:
    """Build the event log in ``data_dir`` from export files, for use by all other jobs.

    Invalid records are written to the ``quarantine`` table in the same directory.
    """
    events, quarantine = to_event_log(*_records(spark, files, header_path))
    _log_quarantine_counts(
        save_table(quarantine, get_table_path(data_dir, "quarantine"))
    )
    return save_table(events, get_table_path(data_dir, "safety_events"))


def ingest_export(
    spark: SparkSession, files: CsvRecordReader, header_path: str, output_dir: str
) -> DataFrame:
    """Load an export into the ``events`` table and write invalid records to ``quarantine``.

    The table stores every export field as a string. Returns the main columns under their event log
    names. The job fails before writing anything if one of them is missing from the header.
    """
    records, layout = _records(spark, files, header_path)
    output_exprs = _select_export_columns(layout, _MAIN_COLUMNS)
    tables = {"events": layout.load(records), "quarantine": layout.quarantine(records)}
    with temporary_settings(spark, WIDE_ROW_SETTINGS):
        saved_tables = save_tables(tables, output_dir)
    _log_quarantine_counts(saved_tables["quarantine"])
    return saved_tables["events"].selectExpr(*output_exprs)


def forecast_from_export(
    spark: SparkSession,
    files: CsvRecordReader,
    header_path: str,
    output_dir: str,
    study: Study = FORECAST_STUDY,
) -> DataFrame:
    """Run the forecast pipeline on export files and return each unit's errors and latest forecast.

    Writes these tables to ``output_dir``:

    - ``quarantine``, ``unreadable_dates`` and ``missing_dates``: data excluded from the counts;
    - ``scorecard``: cross-validated R-squared, and test errors of the forest and naive baseline;
    - ``measured_vs_predicted``: actual and predicted values for the test set;
    - ``importances``: ranked feature importances;
    - ``timeline``: the forecast for every day, including the latest, unlabelled ones.
    """
    records, layout = _records(spark, files, header_path)
    select_exprs = [
        *_select_export_columns(layout, study.counted_columns),
        *QUARANTINE_COLUMNS,
    ]
    events, quarantine = _split_loaded_and_quarantined(
        layout.classify(records).selectExpr(*select_exprs)
    )
    invalid_date_counts = (
        events.filter(parse_date(study.day_column).isNull())
        .groupBy("file_name", F.col(study.day_column).alias("date_text"))
        .agg(F.expr("count(*) AS records"))
    )

    design = Design.of(study)
    forest = Forest(study.trees, study.seed)
    split = with_holdout(
        build_features(
            repartition_for_compute(build_daily_panel(events, study)), study
        ),
        design,
        study,
    )
    passthrough_columns = ["fold", *design.predictors]
    forecast = materialize(
        holdout_forecast(split, design, forest, passthrough_columns, summarise=True)
    )
    reports = {
        "scorecard": build_scorecard(
            repartition_for_compute(forecast),
            design,
            forest,
            study.folds,
            study.baseline,
        ),
        "importances": rank_importances(
            forecast.filter("importances IS NOT NULL"), design
        ),
        "measured_vs_predicted": get_test_predictions(forecast, design, study.baseline),
        "timeline": select_forecast_timeline(forecast, study),
        "quarantine": quarantine,
        "unreadable_dates": invalid_date_counts.filter("date_text IS NOT NULL"),
        "missing_dates": invalid_date_counts.filter("date_text IS NULL").drop(
            "date_text"
        ),
    }
    _log_quarantine_counts(save_tables(reports, output_dir)["quarantine"])
    return summarise_latest_forecast(forecast, study)


def extract_daily_counts(
    spark: SparkSession,
    data_dir: str,
    study: Study = replace(ALL_TYPES_STUDY, excluded_units=()),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the analysis extract, read it back as a consumer would, and compute daily counts.

    Each non-deleted report of any unit is counted once, whereas panels built from the raw log count
    every delivered row. Only reports with no unit or date are excluded.
    """
    return build_daily_panel(source_extract(spark, data_dir, output_dir), study)


def read_archived_layout(spark: SparkSession, data_dir: str) -> ExportLayout:
    """Read the layout of the export archived in ``data_dir`` from its first header file."""
    headers = read_table(spark, data_dir, "export_header")
    first_header = headers.orderBy("file_name").first()
    return ExportLayout.from_text(first_header.file_text if first_header else "")


def export_event_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the archived export with :func:`to_event_log` and write its ``quarantine`` table."""
    records = read_table(spark, data_dir, "export_records").drop("record_id")
    events, quarantine = to_event_log(records, read_archived_layout(spark, data_dir))
    job_dir = get_job_dir(spark, "export_event_log", output_dir)
    _log_quarantine_counts(save_table(quarantine, f"{job_dir}/quarantine"))
    return events


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and count the non-null values of each column in the archived export.

    A column takes the widest type of all its values: ``empty``, ``integer``, ``decimal`` or ``text``.
    """
    layout = read_archived_layout(spark, data_dir)
    values = (
        layout.parse(read_table(spark, data_dir, "export_records"))
        .selectExpr("posexplode_outer(array(fields.*)) AS (place, value)")
        .filter(f"{layout.null_if_missing('value')} IS NOT NULL")
    )
    type_rank = (
        F.when(values["value"].rlike(r"\A-?\d+\z"), 1)
        .when(values["value"].rlike(r"\A-?\d+\.\d+\z"), 2)
        .otherwise(3)
    )
    column_stats = values.groupBy("place").agg(
        F.max(type_rank).alias("width"), F.expr("count(*) AS filled")
    )
    column_indices = pa.array(range(len(layout.names)), pa.int32())
    header_columns = spark.createDataFrame(
        pa.table({"place": column_indices, "header_name": layout.names})
    )
    return header_columns.join(column_stats, "place", "left").selectExpr(
        "place + 1 AS column_no",
        "header_name",
        "array('empty', 'integer', 'decimal', 'text')[coalesce(width, 0)] AS inferred_type",
        "coalesce(filled, 0) AS non_null_rows",
    )
