"""Row-level filtering and cleaning rules for the event log. None of them requires a shuffle."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardcast.functions.dates import parse_date
from hazardcast.study import Study

REQUIRED_FIELDS = (
    "business_unit",
    "company_involved",
    "job_type_observed",
    "immediate_actions_taken",
)

# Fill values for null flags and comments.
DEFAULTS = {"stop_job": "No", "rig_involved": "No", "comments": "None"}

# Two of the recorded actions have a dedicated comment field.
_COMMENTS_SQL = """
    CASE immediate_actions_taken
        WHEN 'Action Completed Onsite' THEN onsite_detail
        WHEN 'Further Action Necessary' THEN further_action_comments
        ELSE coalesce(onsite_detail, further_action_comments)
    END
"""


def collapse_other(
    column: str, allowed_values: Sequence[str], default: str = "Other"
) -> Column:
    """Replace values that are not in ``allowed_values`` with ``default``."""
    value = F.col(column)
    return F.when(value.isin(*allowed_values), value).otherwise(default)


def clean_reports(
    events: DataFrame, internal_companies: Sequence[str] = ("Operator",)
) -> DataFrame:
    """Drop reports that are missing required fields and normalize the rest.

    The two comment fields merge into ``comments``, ignoring the one that contradicts the recorded
    action. Null flags and comments are filled with defaults, and contractors map to ``Other``.
    """
    cleaned_columns = {
        "company_involved": collapse_other("company_involved", internal_companies),
        "comments": F.expr(_COMMENTS_SQL),
    }
    return (
        events.filter(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))
        .withColumns(cleaned_columns)
        .drop("onsite_detail", "further_action_comments")
        .fillna(DEFAULTS)
    )


def _matches(text: Column, pattern: str) -> Column:
    """Test whether the text contains a regex match, using a faster substring search for plain words."""
    return (
        text.contains(pattern)
        if re.fullmatch(r"[\w ]+", pattern)
        else text.rlike(pattern)
    )


def _scope_rules(events: DataFrame, study: Study) -> dict[str, Column]:
    """Return the predicates that an event must satisfy to be counted, keyed by exclusion reason."""
    unit = events["business_unit"]
    event_type = events["event_type"]
    rules = {
        "no_unit": unit.isNotNull(),
        "excluded_unit": ~unit.isin(*study.excluded_units),
    }
    if study.units:
        rules["excluded_unit"] &= unit.isin(*study.units)
    if study.excluded_types:
        rules["material_release"] = event_type.isNull() | ~_matches(
            event_type, study.excluded_types
        )
    return rules


def in_scope(events: DataFrame, study: Study) -> Column:
    """Test whether the study includes an event's unit and type. A null type is in scope."""
    return reduce(
        lambda left, right: left & right, _scope_rules(events, study).values()
    )


def event_day(study: Study) -> Column:
    """Parse the event date from the study's day column; null if the event has no date."""
    return parse_date(study.day_column, study.strict_dates)


def scope_outcome(events: DataFrame, study: Study) -> Column:
    """Return the first reason for excluding an event from the daily panel, or ``kept``."""
    rules = {**_scope_rules(events, study), "no_day": event_day(study).isNotNull()}
    return F.coalesce(
        *(F.when(~predicate, reason) for reason, predicate in rules.items()),
        F.lit("kept"),
    )


def filter_events_in_scope(events: DataFrame, study: Study) -> DataFrame:
    """Filter events to the study's scope and add ``unit`` and ``day``; the day may be null."""
    keys = {"unit": events["business_unit"], "day": event_day(study)}
    return events.filter(in_scope(events, study)).withColumns(keys)
