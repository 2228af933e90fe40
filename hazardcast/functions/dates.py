"""Parse dates and timestamps from free-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats: yyyy-MM-dd and M/d/yyyy. Year 0000 is rejected.
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_US_DATE_PATTERN = r"\A(\d\d?)/(\d\d?)/((?!0000)\d{4})\z"

# A date, optionally followed by H:mm with optional seconds.
_DATETIME_PATTERN = r"\A([^ T]+)(?:[ T](\d\d?:\d\d(?::\d\d(?:\.\d+)?)?))?\z"


def _parse_date_token(token: Column) -> Column:
    return (
        F.when(token.rlike(_ISO_DATE_PATTERN), token)
        .when(
            token.rlike(_US_DATE_PATTERN),
            F.regexp_replace(token, _US_DATE_PATTERN, "$3-$1-$2"),
        )
        .try_cast("date")
    )


def parse_date(column: str, strict: bool = False) -> Column:
    """Parse the text before the first space as a date, ignoring any time after it.

    Unparseable text returns null, or fails the job if ``strict``. Null stays null in both
    modes. The result is independent of the session's time zone and parser policy.
    """
    parsed_date = _parse_date_token(F.substring_index(column, " ", 1))
    if not strict:
        return parsed_date
    parse_error = F.raise_error(
        F.concat(F.lit(f"Unreadable date in {column}: "), column)
    )
    return F.coalesce(parsed_date, F.when(F.isnotnull(column), parse_error))


def parse_timestamp(column: str) -> Column:
    """Parse an ISO or US date with an optional time (default midnight); return null if invalid."""
    date_part, time_part = (
        F.regexp_extract(column, _DATETIME_PATTERN, group) for group in (1, 2)
    )
    return F.concat(
        _parse_date_token(date_part).cast("string"), F.lit(" "), time_part
    ).try_cast("timestamp_ntz")


def previous_month_end(column: str) -> Column:
    """Return the last day of the previous calendar month."""
    return F.date_sub(F.trunc(column, "month"), 1)
