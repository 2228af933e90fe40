"""Tests that streaming results match batch results across micro-batch splits and restarts."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from hazardcast import streaming
from hazardcast.plans.sql import load_query, with_dependencies
from hazardcast.sources.records import CsvRecordReader
from hazardcast.sources.tables import stream_table
from hazardcast.study import Study
from tests.awkward import awkward_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_event,
    collect_sorted_rows,
    run_sql_to_pandas,
    write_rows,
)


@pytest.fixture(params=["before_last_write", "after_last_write"])
def run_interrupted(monkeypatch, request):
    """Return a runner that fails a micro-batch just before or after its final table commit."""

    def run(job, stream_df):
        def commit_with_failure(table, *args, original=type(job.table)._commit):
            if table is not job.table or request.param == "after_last_write":
                original(table, *args)
            if table is job.table:
                raise InterruptedError("stopped on purpose")

        with monkeypatch.context() as patch:
            patch.setattr(type(job.table), "_commit", commit_with_failure)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job.run(stream_df)

    return run


@pytest.fixture
def replay(spark, tmp_path, run_interrupted):
    """Replay the edge-case events in three batches, each on a new job; the second fails once."""

    def run_batches(job_factory):
        for batch_index in range(3):
            rows = awkward_tables()["safety_events"][batch_index::3]
            write_rows(
                tmp_path / "in" / f"{batch_index}.parquet", "safety_events", rows
            )
            stream_df = stream_table(spark, str(tmp_path / "in"), "safety_events")
            if batch_index == 1:
                run_interrupted(job_factory(spark, str(tmp_path / "job")), stream_df)
            job_factory(spark, str(tmp_path / "job")).run(stream_df)
        return job_factory(spark, str(tmp_path / "job"))

    return run_batches


def test_daily_counts(replay, awkward_data):
    result_df = replay(streaming.DailyCounts).result()
    assert_matches_sql(result_df, awkward_data, load_query("daily_counts"))


def test_running_stream_processes_backlog_in_micro_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hazardcast.sources.files.BATCH_BYTES_PER_TASK", 1)
    event_date = date(2018, 1, 1)
    for i in range(2):
        write_rows(
            tmp_path / "in" / f"{i}.parquet",
            "safety_events",
            [make_event(i, "A", event_date)],
        )
    job = streaming.DailyCounts(spark, str(tmp_path / "job"))
    query = job.start(
        stream_table(spark, str(tmp_path / "in"), "safety_events"), "1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.table.last_batch() == 1
    assert collect_sorted_rows(job.result()) == [("A", event_date, 0, 2, 0)]


def test_stream_rejects_existing_tables_without_checkpoint(spark, tmp_path):
    write_rows(
        tmp_path / "in" / "0.parquet",
        "safety_events",
        [make_event(1, "A", date(2018, 1, 1))],
    )
    job = streaming.DailyCounts(spark, str(tmp_path / "job"))
    for batch_id in range(2):
        job.table.upsert(job.result(), batch_id)
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        job.run(stream_table(spark, str(tmp_path / "in"), "safety_events"))


def test_current_events(replay, awkward_data):
    expected_sql = """
        -- uses: current_events
        SELECT event_id, revision, business_unit, local_day AS day, event_kind, event_classification
        FROM current_events
    """
    result_df = replay(streaming.CurrentEvents).result()
    assert_matches_sql(result_df, awkward_data, with_dependencies(expected_sql))


def test_late_reports(spark, replay, awkward_data):
    settings_before = {
        key: spark.conf.get(key, None) for key in streaming.LateReports.settings
    }
    job = replay(streaming.LateReports)
    events_pdf = run_sql_to_pandas(awkward_data, "counted_events").drop_duplicates(
        ["event_id", "revision"]
    )
    events_pdf["delay"] = [
        (ts.date() - day).days
        for ts, day in zip(events_pdf.received_at, events_pdf.day)
    ]
    late_pdf = events_pdf[events_pdf.delay > 14]
    late_reports = Counter(late_pdf.unit)
    late_incidents = Counter(late_pdf[late_pdf.event_kind == "Incident"].unit)
    expected = [
        (unit, len(delays), late_reports[unit], late_incidents[unit], delays.max())
        for unit, delays in events_pdf.groupby("unit").delay
    ]
    assert_same_rows(job.result(), expected)
    stored_df = job.late_rows.read().select("event_id", "revision")
    assert_same_rows(stored_df, zip(late_pdf.event_id, late_pdf.revision))
    assert {
        key: spark.conf.get(key, None) for key in settings_before
    } == settings_before


def test_live_forecast_handles_late_reports_with_bounded_state(spark, tmp_path):
    landing_dir = tmp_path / "in"
    models_dir = str(tmp_path / "models")
    spark.sql(
        "SELECT 'A' unit, 0.5D intercept, array(0D, 1D, 0D) slopes"
    ).write.parquet(models_dir)
    job = streaming.LiveForecast(
        spark, str(tmp_path / "job"), models_dir, Study(widths=(2,))
    )
    # Per batch: (incident days in January, expected days retained in state, expected prediction).
    batches = [
        ([1, 1, 1, 3, 3, 5, 9], [9, 5, 3], 3.5),
        ([1, 2], [9, 5, 3], 3.5),
        ([5, 7, 7, 7], [9, 7, 5], 5.5),
        ([3, 10], [10, 9, 7], 4.5),
    ]
    for batch_index, (days, expected_days, expected_prediction) in enumerate(batches):
        rows = [
            make_event(10 * batch_index + i, "A", date(2018, 1, day))
            for i, day in enumerate(days)
        ]
        write_rows(landing_dir / f"{batch_index}.parquet", "safety_events", rows)
        job.start(
            stream_table(spark, str(landing_dir), "safety_events")
        ).awaitTermination()
        (state,) = job.table.read().collect()
        assert ([row.day.day for row in state.recent], state.prediction) == (
            expected_days,
            expected_prediction,
        )


def test_export_ingest(spark, tmp_path, run_interrupted):
    # All records, including the malformed ones, are synthetic.
    input_files = {
        "a.csv": '1,"two\nlines"\r\n\r\n2\r\n',
        "b.csv": '3,x\r\n3,x\r\n4,x,extra\r\n5,"cut',
        "c.csv": "\r\n",
    }
    (tmp_path / "header.csv").write_text("id,ID\r\n")
    (tmp_path / "in").mkdir()
    reader = CsvRecordReader(str(tmp_path / "in"))
    job = streaming.ExportIngest(
        spark, str(tmp_path / "job"), reader, str(tmp_path / "header.csv")
    )
    for name, text in input_files.items():
        (tmp_path / "in" / name).write_text(text)
        if name == "b.csv":
            run_interrupted(job, job.arrivals())
        job.run(job.arrivals())
    expected_file_stats = [
        ("a.csv", 2, 1, 0, 1),
        ("b.csv", 2, 0, 2, 0),
        ("c.csv", 0, 0, 0, 1),
    ]
    assert collect_sorted_rows(job.result()) == expected_file_stats
    expected_events = [("1", "two\nlines"), ("2", None), ("3", "x"), ("3", "x")]
    assert collect_sorted_rows(job.events.read().drop("file_name")) == expected_events
    assert collect_sorted_rows(job.quarantine.read().select("record_text")) == [
        ("4,x,extra",),
        ('5,"cut',),
    ]
