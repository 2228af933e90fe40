"""Tests for stored tables and the incremental panel, including recovery from partial writes."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from hazardcast.plans.forecast_log import get_latest_forecasts_table, merge_forecasts
from hazardcast.plans.refresh import IncrementalPanel, refresh_panel
from hazardcast.plans.sql import load_query
from hazardcast.sources import files
from hazardcast.sources.stored import ID_RANGE_PARTITION_EXPR, AppendTable, KeyedTable
from tests.awkward import awkward_tables
from tests.support import (
    assert_same_rows,
    day,
    make_event,
    make_table_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

SCHEMA = "key string, version int, value int"


@pytest.fixture
def table(spark, tmp_path):
    """Return a keyed table partitioned by the first character of the key."""
    path = str(tmp_path / "t")
    return KeyedTable(
        spark, path, SCHEMA, ["key"], "ascii(key)", ["version"], "value IS NULL"
    )


def upsert(table, *rows, batch_id=None):
    table.upsert(table.spark.createDataFrame(list(rows), SCHEMA), batch_id)


def test_upserts_insert_update_and_delete(table):
    assert collect_sorted_rows(table.read()) == []
    upsert(table, ("a", 1, 10), ("b", 2, 20), ("c", 1, 30))
    upsert(table, ("a", 2, 11), ("b", 1, 99), ("c", 3, None), ("d", 1, 40))
    upsert(table)
    upsert(table, ("d", 1, 41))
    upsert(table, ("c", 2, 99))
    assert collect_sorted_rows(table.read()) == [
        ("a", 2, 11),
        ("b", 2, 20),
        ("d", 1, 41),
    ]
    assert collect_sorted_rows(table.read(as_of=0)) == [
        ("a", 1, 10),
        ("b", 2, 20),
        ("c", 1, 30),
    ]
    assert collect_sorted_rows(
        table.read(matching=table.spark.sql("SELECT 'a' AS key"))
    ) == [("a", 2, 11)]
    assert collect_sorted_rows(table.changes(3)) == [("d", 1, 41)]
    assert len(table.folders_in_use()) == 4


def test_upsert_skips_duplicate_batch_and_rejects_batch_id_gap(table):
    upsert(table, ("a", 1, 10), batch_id=0)
    upsert(table, ("a", 2, 99), batch_id=0)
    assert collect_sorted_rows(table.read()) == [("a", 1, 10)]
    with pytest.raises(ValueError, match="lacks the batches from 1 to 4"):
        upsert(table, ("a", 2, 99), batch_id=5)


def test_single_key_upsert_reads_and_rewrites_only_affected_partition(table, tmp_path):
    upsert(table, ("a", 1, 10), ("ab", 1, 15), ("b", 1, 20), ("c", 1, 30))
    files_before = set(tmp_path.rglob("*.parquet"))
    # Corrupt the other partitions so that any attempt to read them fails.
    for path in files_before:
        if path.parent.name != "part=97":
            path.write_bytes(b"unreadable")
    upsert(table, ("a", 2, 11))
    assert [
        path.parent.name for path in set(tmp_path.rglob("*.parquet")) - files_before
    ] == ["part=97"]
    keys_df = table.spark.sql("SELECT explode(array('a', 'ab')) AS key")
    assert collect_sorted_rows(table.read(matching=keys_df)) == [
        ("a", 2, 11),
        ("ab", 1, 15),
    ]


def test_large_partition_merge_is_split_across_tasks(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    table = KeyedTable(
        spark,
        str(tmp_path),
        "event_id bigint, n bigint",
        ["event_id"],
        ID_RANGE_PARTITION_EXPR,
    )
    df = spark.range(20_000).selectExpr("id AS event_id", "1L AS n")
    table.upsert(df)
    table.accumulate(df.filter("event_id % 2 = 1"), {"n": "sum"}, 1)
    (partition_dir,) = table.folders_in_use()
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in Path(partition_dir).glob("*.parquet")
        )
        < 15_000
    )
    assert sorted(table.read().collect()) == [(n, 1 + n % 2) for n in range(20_000)]


def test_version_lookup_needs_few_file_checks_after_many_batches(
    table, tmp_path, monkeypatch
):
    calls = []
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args, original=files.exists: calls.append(args) or original(*args),
    )

    def count_exists_calls(action):
        calls.clear()
        action()
        return len(calls)

    upsert(table, ("a", 1, 10))
    baseline_calls = count_exists_calls(lambda: upsert(table, ("a", 2, 11)))
    versions_dir = tmp_path / "t" / "versions"
    for batch_id in range(2, 5000):
        (versions_dir / f"{batch_id}.json").write_text(
            (versions_dir / "1.json").read_text()
        )
    reopened = replace(table)
    assert count_exists_calls(lambda: upsert(reopened, ("a", 3, 12))) < 60
    assert count_exists_calls(lambda: upsert(reopened, ("a", 4, 13))) == baseline_calls
    assert (reopened.last_batch(), collect_sorted_rows(reopened.read())) == (
        5001,
        [("a", 4, 13)],
    )


def test_read_rejects_changed_partition_expression(table):
    upsert(table, ("a", 1, 10))
    with pytest.raises(ValueError, match="is partitioned by ascii"):
        replace(table, partition_by="length(key)").read()


def test_failed_upsert_leaves_table_usable(table):
    upsert(table, ("a", 1, 10))
    failing_df = table.spark.range(4).selectExpr(
        "string(id) AS key",
        "2 AS version",
        "if(id < 3, 1, raise_error('stopped')) AS value",
    )
    with pytest.raises(SparkRuntimeException):
        table.upsert(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1, 10)]
    upsert(table, ("b", 1, 20))
    assert collect_sorted_rows(table.read()) == [("a", 1, 10), ("b", 1, 20)]


def test_append_is_idempotent_and_ignores_uncommitted_writes(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    spark.range(9).write.parquet(str(tmp_path / "_attempt-stopped"))
    assert collect_sorted_rows(table.read()) == []
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_merge_forecasts_handles_out_of_order_and_duplicate_batches(
    spark, awkward_data, tmp_path
):
    log = awkward_tables()["forecast_log"]
    table = get_latest_forecasts_table(spark, str(tmp_path))
    for batch in (log[500:], log[:200], log[100:500], log[500:]):
        merge_forecasts(table, make_table_df(spark, "forecast_log", batch))
    expected = run_sql(awkward_data, load_query("latest_forecast_upsert"))
    assert_same_rows(table.read().drop("run_at"), expected)


def test_revisions_update_retract_and_restore_counts(spark, tmp_path):
    incremental_panel = IncrementalPanel(spark, str(tmp_path))

    def merge_and_collect(*rows):
        incremental_panel.merge(make_table_df(spark, "safety_events", rows))
        return collect_sorted_rows(incremental_panel.read().drop("weekday"))

    original = make_event(1, "A", day(0))
    revised = make_event(1, "B", day(1), "Observation", revision=2)
    assert merge_and_collect(original, original) == [("A", day(0), 1, 0)]
    assert (
        merge_and_collect(revised)
        == merge_and_collect(revised, original)
        == [("B", day(1), 0, 1)]
    )
    assert (
        merge_and_collect(
            {**revised, "revision": 4, "deleted_date": datetime(2018, 2, 1)}
        )
        == []
    )
    assert merge_and_collect({**original, "revision": 3}) == []
    assert merge_and_collect({**original, "revision": 5}) == [("A", day(0), 1, 0)]


def test_incremental_refresh_reads_only_recently_received_events(spark, tmp_path):
    rows = [
        make_event(1, "A", day(0)),
        make_event(2, "A", day(0), received_at=datetime(2018, 3, 1)),
    ]
    data_dir = write_tables(tmp_path, safety_events=rows)
    panel_dir = str(tmp_path / "panel")
    counts = [
        refresh_panel(spark, data_dir, panel_dir, since).first()
        for since in (day(59), None)
    ]
    assert [row.incidents for row in counts] == [1, 2]


def test_merge_recovers_from_failure_between_table_writes(
    spark, awkward_data, tmp_path, monkeypatch
):
    events = awkward_tables()["safety_events"]
    batches = [
        make_table_df(spark, "safety_events", events[start::3]) for start in range(3)
    ]
    incremental_panel = IncrementalPanel(spark, str(tmp_path))
    incremental_panel.merge(batches[0])

    def fail_panel_write(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental_panel.panel, "accumulate", fail_panel_write)
        incremental_panel.merge(batches[1])
    incremental_panel.merge(batches[2])
    incremental_panel.merge(batches[2])
    expected = run_sql(awkward_data, load_query("panel_incremental_refresh"))
    assert_same_rows(incremental_panel.read(), expected.drop_columns("refresh_status"))
