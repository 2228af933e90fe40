"""Tests for date parsing, error metrics and column name sanitisation."""

import math
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from hazardcast.functions.dates import parse_date, previous_month_end
from hazardcast.functions.metrics import finite_or_null, mae, r2, rmse
from hazardcast.functions.names import column_names, sql_text
from hazardcast.plans.events import event_days
from hazardcast.plans.panels import daily_counts
from hazardcast.study import Study
from tests.support import make_event, write_tables

DAYS = {
    "2018-03-04": date(2018, 3, 4),
    "2018-03-04 23:59:59 +09:00": date(2018, 3, 4),
    "3/4/2018": date(2018, 3, 4),
    "03/04/2018 whatever": date(2018, 3, 4),
    "2/29/2020": date(2020, 2, 29),
    "0001-01-01": date(1, 1, 1),
    "12/31/9999": date(9999, 12, 31),
    "2/29/2018": None,
    "13/1/2018": None,
    "0000-01-01": None,
    "1/1/0000": None,
    "2018-3-4": None,
    "3/4/18": None,
    "2018-03-04T10:00": None,
    "2018-03-04\n": None,
    " 2018-03-04": None,
    "\u0663/4/2018": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_is_independent_of_session_config(spark, configure, ansi):
    configure(
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.legacy.timeParserPolicy": "LEGACY",
        }
    )
    df = spark.createDataFrame([(text,) for text in DAYS], "text string")
    assert dict(df.select("text", parse_date("text")).collect()) == DAYS


def test_strict_mode_rejects_unparseable_dates_but_allows_nulls(spark, tmp_path):
    valid_events = [make_event(1, "A", "3/4/2018"), make_event(2, "A", None)]
    valid_dir = write_tables(tmp_path / "good", safety_events=valid_events)
    invalid_dir = write_tables(
        tmp_path / "bad", safety_events=[*valid_events, make_event(3, "A", "last week")]
    )
    assert len(event_days(spark, valid_dir, strict=True).collect()) == 2
    with pytest.raises(SparkRuntimeException, match="Unreadable date in .*: last week"):
        event_days(spark, invalid_dir, strict=True).collect()
    with pytest.raises(SparkRuntimeException, match="Unreadable date"):
        daily_counts(spark, invalid_dir, Study(strict_dates=True)).collect()


def test_previous_month_end(spark):
    df = spark.createDataFrame([(date(2020, 3, 31),), (date(2018, 1, 1),)], "day date")
    month_ends = [row[0] for row in df.select(previous_month_end("day")).collect()]
    assert month_ends == [date(2020, 2, 29), date(2017, 12, 31)]


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        ([1, 2, 3, 6], [2, 2, 2, 4], [1, math.sqrt(1.5), 4 / 7]),
        ([1, 2, 3], [3, 2, 1], [4 / 3, math.sqrt(8 / 3), -3]),
        ([1, 3, 900, None], [1, 3, None, 5], [0, 0, 1]),
        ([7, 7, 7], [6, 8, 6], [1, 1, None]),
        ([], [], [None, None, None]),
    ],
)
def test_error_metrics(spark, actual, predicted, expected):
    df = spark.createDataFrame(list(zip(predicted, actual)), "p bigint, y bigint")
    scores = df.select(*(metric("p", "y") for metric in (mae, rmse, r2))).first()
    assert list(scores) == pytest.approx(expected)


def test_finite_or_null_replaces_nan_and_infinity_with_null(spark):
    values = [(-1.5,), (math.nan,), (math.inf,), (-math.inf,), (None,)]
    rows = (
        spark.createDataFrame(values, "x double").select(finite_or_null("x")).collect()
    )
    assert [row[0] for row in rows] == [-1.5, None, None, None, None]


def test_column_names_are_deduplicated_case_insensitively():
    raw_names = ["Unit", "unit", "unit_2", "a.b", "a b", "", "day"]
    expected = ["Unit", "unit_2", "unit_2_2", "a_b", "a_b_2", "unnamed", "day_2"]
    assert column_names(raw_names, reserved=["DAY"]) == expected


def test_sql_literals_round_trip_special_characters(spark):
    texts = ["it's", "C:\\new\\", "${system:user.name}", "two\nlines", "100\\%"]
    assert list(spark.range(1).selectExpr(*map(sql_text, texts)).first()) == texts
