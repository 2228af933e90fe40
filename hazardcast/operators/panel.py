"""Panels: tables with one row per unit and day.

Counting is the only step whose input is as large as the event log. It uses partial aggregation
before the shuffle, and produces at most one row per unit and day regardless of event volume.
That bound lets downstream windows and models partition by unit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardcast.operators.cleaning import filter_events_in_scope
from hazardcast.study import Study
from hazardcast.workspace import materialize

#: SQL window spec over a unit's panel rows, ordered by day.
UNIT_DAY_WINDOW = "PARTITION BY unit ORDER BY day"

#: SQL predicates for the two kinds of report that are counted.
KIND_CONDITIONS = {
    "incidents": "event_kind = 'Incident'",
    "observations": "event_kind = 'Observation'",
}

#: SQL predicates for the accident pyramid tiers, from base to top. Unclassified incidents are minor.
TIER_CONDITIONS = {
    "observations": KIND_CONDITIONS["observations"],
    "minor": f"{KIND_CONDITIONS['incidents']} AND event_classification IS DISTINCT FROM 'Recordable'",
    "recordables": f"{KIND_CONDITIONS['incidents']} AND event_classification = 'Recordable'",
}


def count_by_day(
    events: DataFrame,
    counts: Mapping[str, str] = KIND_CONDITIONS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the events matching each SQL predicate, grouped by ``unit``, ``day`` and ``by``.

    Events with a null day are dropped. The filter runs after the aggregation, because filtering
    first would parse every date twice.
    """
    agg_exprs = [
        F.expr(f"count_if({condition}) AS {name}") for name, condition in counts.items()
    ]
    counts_df = events.groupBy("unit", "day", *by).agg(
        *agg_exprs, F.expr("count(day) > 0 AS dated")
    )
    return counts_df.filter("dated").drop("dated")


def build_daily_panel(events: DataFrame, study: Study) -> DataFrame:
    """Count the study's incidents and observations per unit and day, for batch or streaming input."""
    panel = count_by_day(filter_events_in_scope(events, study))
    if study.active_days_only:
        panel = panel.filter("observations > 0")
    return panel.selectExpr("unit", "day", "weekday(day) AS weekday", *KIND_CONDITIONS)


def fill_calendar(panel: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Fill each unit's missing days with zeros across the panel's full date range."""
    panel = materialize(panel.selectExpr("unit", "day", *measures))
    return fill_date_range(panel, *get_date_bounds(panel), dict.fromkeys(measures, "0"))


def get_date_bounds(df: DataFrame) -> tuple[date | None, date | None]:
    """Return the minimum and maximum ``day``."""
    return tuple(df.selectExpr("min(day)", "max(day)").first())


def fill_date_range(
    panel: DataFrame,
    first_day: date | None,
    last_day: date | None,
    fill_exprs: Mapping[str, str],
) -> DataFrame:
    """Fill each unit's missing days in a date range, using the SQL in ``fill_exprs`` for each measure.

    Each row generates the missing days that follow it, and a unit's first row also those before
    it, which avoids a join to a calendar table. ``gap`` flags the added rows.
    """
    is_first = F.expr(f"row_number() OVER ({UNIT_DAY_WINDOW}) = 1")
    day_before_next = F.expr(f"date_sub(lead(day) OVER ({UNIT_DAY_WINDOW}), 1)")
    spans_df = panel.withColumns(
        {
            "span_start": F.when(is_first, F.lit(first_day)).otherwise(panel["day"]),
            "span_end": F.coalesce(day_before_next, F.lit(last_day)),
        }
    )
    return spans_df.selectExpr(
        "*", "explode(sequence(span_start, span_end)) AS filled"
    ).selectExpr(
        "unit",
        "filled AS day",
        "weekday(filled) AS weekday",
        *(
            f"if(filled = day, {name}, {fill_expr}) AS {name}"
            for name, fill_expr in fill_exprs.items()
        ),
        "filled <> day AS gap",
    )


def summarise_coverage(panel: DataFrame, horizon: int) -> DataFrame:
    """Summarise each unit's date bounds, gaps, totals and longest span of ``horizon`` rows in days."""
    gaps_df = panel.selectExpr(
        "*",
        f"datediff(lead(day) OVER ({UNIT_DAY_WINDOW}), day) - 1 AS gap",
        f"datediff(lead(day, {horizon}) OVER ({UNIT_DAY_WINDOW}), day) AS label_span",
    )
    return gaps_df.groupBy("unit").agg(
        F.expr("min(day) AS first_day"),
        F.expr("max(day) AS last_day"),
        F.expr("count(*) AS active_days"),
        F.expr("coalesce(sum(gap), 0) AS missing_days"),
        F.expr("coalesce(max(gap), 0) AS longest_gap"),
        *(F.expr(f"sum({name}) AS {name}") for name in KIND_CONDITIONS),
        F.expr("max(label_span) AS longest_label_span"),
    )
