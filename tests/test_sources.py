"""Tests for data sources: CSV files, databases, trial logs and shared storage."""

import uuid
from datetime import date
from types import SimpleNamespace

import pytest

from hazardcast.plans import trials
from hazardcast.plans.forecast_log import report_backtests
from hazardcast.workspace import get_job_dir, get_shared_dir
from tests.awkward import awkward_tables

TEXTS = [
    None,
    "",
    " a ",
    '"',
    "a,b",
    "x\ny",
    "x\r\ny",
    "x\ry",
    "\\",
    '\\"',
    "NULL",
    '"\0\u70b9',
]
NOTES_SCHEMA = "id bigint, note string"
SCHEMA = f"{NOTES_SCHEMA}, day date, score double"


@pytest.fixture
def rows(spark):
    values = [
        (n or None, text, date(2018, 1, n + 1), n / 7) for n, text in enumerate(TEXTS)
    ]
    return spark.createDataFrame(values, SCHEMA)


def test_every_trial_log_line_is_parsed_or_quarantined(spark, awkward_data, tmp_path):
    parsed_df = trials.parse_trial_log(spark, awkward_data, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_lines"))
    lines_by_id = {
        row["line_id"]: row["line_text"] for row in awkward_tables()["trial_log"]
    }
    assert sorted(
        row.line_id for row in [*parsed_df.collect(), *rejected_df.collect()]
    ) == sorted(lines_by_id)
    assert all(
        row.line_text == lines_by_id[row.line_id] for row in rejected_df.collect()
    )


def test_subset_export_filters_by_score_and_unit(spark, awkward_data):
    [subset] = trials.export_picked_subsets(
        spark, awkward_data, score=0.2, unit="E"
    ).collect()
    assert subset.cols.split("\n")[:2] == ["Predictor1 weekday", "Predictor2 NaN"]


def test_job_dirs_are_unique_and_under_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or get_shared_dir(spark)
    assert get_job_dir(spark, "job").startswith(shared_dir)
    assert get_job_dir(spark, "job") != get_job_dir(spark, "job")


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=mock_context))
