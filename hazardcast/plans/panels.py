"""Jobs that aggregate the event log into counts per unit and day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.operators.cleaning import (
    clean_reports,
    event_day,
    in_scope,
    filter_events_in_scope,
)
from hazardcast.operators.encoding import find_levels, build_level_table
from hazardcast.operators.fitting import repartition_for_compute
from hazardcast.operators.joins import lookup_join
from hazardcast.operators.panel import (
    KIND_CONDITIONS,
    count_by_day,
    summarise_coverage,
    build_daily_panel,
    get_date_bounds,
    fill_date_range,
    fill_calendar,
)
from hazardcast.operators.profiling import profile_columns
from hazardcast.sources.results import save_table
from hazardcast.sources.tables import read_table
from hazardcast.study import (
    ACTIVE_DAYS_STUDY,
    ALL_TYPES_STUDY,
    FORECAST_STUDY,
    MEASURES,
    Study,
)
from hazardcast.workspace import get_job_dir, materialize

_ALL_UNITS_STUDY = replace(ALL_TYPES_STUDY, excluded_units=())
_ALL_HAZARDS_STUDY = replace(FORECAST_STUDY, excluded_types=None)


def daily_counts(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Count incidents and observations per unit and local day to build the forecasting panel."""
    return build_daily_panel(read_table(spark, data_dir, "safety_events"), study)


def active_day_counts(
    spark: SparkSession, data_dir: str, study: Study = ACTIVE_DAYS_STUDY
) -> DataFrame:
    """Count events per unit and server day, keeping only days with at least one observation."""
    return daily_counts(spark, data_dir, study)


def dense_daily_counts(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Return daily counts per unit over the log's full date range, zero-filling missing days."""
    return fill_calendar(daily_counts(spark, data_dir, study), MEASURES)


def unit_coverage(
    spark: SparkSession, data_dir: str, study: Study = FORECAST_STUDY
) -> DataFrame:
    """Report each unit's date range and gaps, and how many calendar days its label can span."""
    return summarise_coverage(daily_counts(spark, data_dir, study), study.horizon)


def activity_timeline(
    spark: SparkSession,
    data_dir: str,
    study: Study = _ALL_UNITS_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Build daily observation and incident time series per unit from the fully cleaned log.

    The series are sorted by day and written to ``timeline``.
    """
    panel = build_daily_panel(
        clean_reports(read_table(spark, data_dir, "safety_events")), study
    )
    series = panel.unpivot(["unit", "day"], list(MEASURES), "series", "events")
    job_dir = get_job_dir(spark, "activity_timeline", output_dir)
    return save_table(series.orderBy("day", "unit", "series"), f"{job_dir}/timeline")


def dense_category_panel(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = ("event_kind", "event_classification"),
    study: Study = ALL_TYPES_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Count events for every unit, calendar day and category value.

    Writes ``panel`` in wide format, with one count column per value, and its column profile to
    ``panel_profile``. The result is returned in long format so that its schema is fixed. Values
    that occur only in out-of-scope events are included with zero counts.
    """
    events = read_table(spark, data_dir, "safety_events").filter(
        "business_unit IS NOT NULL"
    )
    in_scope_day = F.when(in_scope(events, study), event_day(study)).alias("day")
    grouped_counts = materialize(
        events.groupBy(
            F.expr("business_unit AS unit"), in_scope_day, *categories
        ).count()
    )
    levels = find_levels(grouped_counts, categories)
    category_keys = ["category_column", "category_value"]
    level_lookup = build_level_table(spark, levels)
    in_scope_counts = grouped_counts.filter("day IS NOT NULL")
    unpivoted = in_scope_counts.unpivot(
        ["unit", "day", "count"], list(categories), *category_keys
    )
    map_entries_expr = (
        "collect_list(struct(place, events)) FILTER (WHERE place IS NOT NULL)"
    )
    sparse_panel = (
        repartition_for_compute(lookup_join(unpivoted, level_lookup, category_keys))
        .groupBy("unit", "day", "place")
        .agg(F.sum("count").alias("events"))
        .groupBy("unit", "day")
        .agg(F.expr(f"map_from_entries({map_entries_expr}) AS counts"))
    )
    dense_panel = fill_date_range(
        sparse_panel, *get_date_bounds(grouped_counts), {"counts": "NULL"}
    )

    pivot_exprs = (
        f"coalesce(counts[{level.place}], 0) AS `{level.name}`" for level in levels
    )
    job_dir = get_job_dir(spark, "dense_category_panel", output_dir)
    wide_panel = save_table(
        dense_panel.selectExpr("unit", "day", *pivot_exprs), f"{job_dir}/panel"
    )
    save_table(profile_columns(wide_panel), f"{job_dir}/panel_profile")
    explode_levels_expr = (
        f"posexplode(array_repeat(0, {len(levels)})) AS (place, blank)"
    )
    long_panel = dense_panel.selectExpr("*", explode_levels_expr).selectExpr(
        "unit", "day", "place", "coalesce(counts[place], blank) AS events"
    )
    return lookup_join(long_panel, level_lookup, ["place"]).select(
        "unit", "day", *category_keys, "events"
    )


def bucketed_daily_counts(
    spark: SparkSession, data_dir: str, study: Study = _ALL_HAZARDS_STUDY
) -> DataFrame:
    """Count observations and incidents per unit, day and hazard group.

    Null or unmapped event types are assigned to the ``other`` group.
    """
    events = read_table(spark, data_dir, "safety_events").filter(
        " OR ".join(KIND_CONDITIONS.values())
    )
    buckets = read_table(spark, data_dir, "type_buckets")
    bucketed = lookup_join(
        filter_events_in_scope(events, study), buckets, ["event_type"]
    )
    count_conditions = {
        name: KIND_CONDITIONS[name] for name in ("observations", "incidents")
    }
    return count_by_day(
        bucketed.fillna({"bucket_name": "other"}), count_conditions, by=["bucket_name"]
    )
