"""Tests for CSV export ingestion. All records, including the malformed ones, are synthetic."""

import csv
import io
from datetime import datetime
from random import Random

import pytest

from hazardcast.models import Forest
from hazardcast.plans import evaluation, exports, forecasts
from hazardcast.plans.events import source_extract
from hazardcast.plans.exports import (
    export_column_profile,
    forecast_from_export,
    import_event_log,
    ingest_export,
)
from hazardcast.sources.export import NULL_TOKENS, ExportLayout
from hazardcast.sources.records import CsvRecordReader
from hazardcast.sources.tables import read_table
from tests.awkward import awkward_tables
from tests.support import (
    assert_same_rows,
    day,
    make_event,
    make_table_df,
    collect_sorted_rows,
    write_tables,
)

FIELD_NAMES = (
    "BusinessUnit,_id,_rev,businessUnit,distance.ft,event,eventType,"
    "incidentDescription,never filled,eventOccurredDatelday,rigInvolved"
)
HEADER = f"\ufeff{FIELD_NAMES}\r\n,,,\r\n"
TEXT_FRAGMENTS = [
    "a",
    "NA",
    '"',
    ",",
    "\n",
    "\r\n",
    " ",
    "\\",
    "#",
    "\t",
    "\0",
    "\u00e9",
]


def random_record(rng: Random, num_fields: int) -> str:
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 5)))
        for _ in range(num_fields)
    ]
    return ",".join(
        (
            '"' + text.replace('"', '""') + '"'
            if rng.random() < 0.2 or text.startswith('"') or set(text) & set(",\n")
            else text
        )
        for text in texts
    )


def make_records_df(spark, texts):
    rows = [("f.csv", text) for text in texts]
    return spark.createDataFrame(rows, "file_name string, record_text string")


def write(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def read_record_texts(spark, reader: CsvRecordReader) -> list[str]:
    return sorted(row.record_text for row in reader.read(spark).collect())


def test_header_preserves_names_that_differ_only_in_case(spark, tmp_path):
    layout = ExportLayout.from_file(spark, write(tmp_path / "header.csv", HEADER))
    assert ",".join(layout.names) == FIELD_NAMES
    assert layout.columns[:5] == [
        "BusinessUnit",
        "_id",
        "_rev",
        "businessUnit_2",
        "distance_ft",
    ]


def test_empty_header_is_rejected():
    with pytest.raises(ValueError, match="no names"):
        ExportLayout.from_text("\ufeff\r\na,b")


def test_parsed_fields_match_stdlib_csv_reader(spark):
    rng = Random(1)
    texts = [random_record(rng, rng.randint(1, 4)) for _ in range(5000)]
    parsed = [next(csv.reader(io.StringIO(text, newline=""))) for text in texts if text]
    expected = [
        [None if field in NULL_TOKENS else field for field in [*fields, "", ""][:3]]
        for fields in parsed
        if len(fields) <= 3
    ]
    layout = ExportLayout(("a", "b", "c"))
    records_df = make_records_df(spark, texts)
    assert_same_rows(layout.load(records_df).drop("file_name"), expected)
    num_padded = sum(len(fields) < 3 for fields in parsed)
    num_quarantined = len(parsed) - len(expected)
    expected_counts = (
        "f.csv",
        len(expected),
        num_padded,
        num_quarantined,
        texts.count(""),
    )
    assert collect_sorted_rows(layout.ledger(records_df)) == [expected_counts]


def test_null_tokens_are_configurable(spark):
    layout = ExportLayout(("a", "b"), null_tokens=("don't know",))
    assert collect_sorted_rows(
        layout.load(make_records_df(spark, ["NA,don't know"]))
    ) == [("NA", None, "f.csv")]


def test_malformed_records_are_quarantined_with_reason(spark):
    reasons = {
        'a,"open': "unclosed_quote",
        'a,"open""': "unclosed_quote",
        '"': "unclosed_quote",
        "a,b,": "too_many_fields",
        '"a,b",5",c': "too_many_fields",
    }
    records_df = make_records_df(spark, [*reasons, "", 'a,5" pipe', '"a,b,c","x"y'])
    assert (
        dict(
            ExportLayout(("a", "b")).quarantine(records_df).drop("file_name").collect()
        )
        == reasons
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multi_line_parsing_preserves_quoted_line_breaks(spark, tmp_path, ending):
    rng = Random(2)
    texts = [random_record(rng, rng.randint(2, 3)) for _ in range(300)]
    texts[50:52] = [
        'spans,"' + "many,lines\r\n" * 60 + '",and,"then\nanother"',
        '"one ""field"""',
    ]
    write(tmp_path / "in" / "a.csv", ending.join(texts[:150]) + ending)
    write(tmp_path / "in" / "b.csv", ending.join([*texts[150:], '7,"cut\nat the end']))
    reader = CsvRecordReader(str(tmp_path / "in"), ending, multi_line=True)
    assert read_record_texts(spark, reader) == sorted([*texts, '7,"cut\nat the end'])


def test_multi_line_parsing_loads_quoted_record_delimiter(spark, tmp_path):
    reader = CsvRecordReader(
        write(tmp_path / "a.csv", 'A,"x\r\ny"\r\nB\r\nC,1,2\r\n'), multi_line=True
    )
    layout = ExportLayout(("unit", "note"))
    records_df = reader.read(spark)
    assert collect_sorted_rows(layout.load(records_df)) == [
        ("A", "x\r\ny", "a.csv"),
        ("B", None, "a.csv"),
    ]
    assert collect_sorted_rows(layout.quarantine(records_df)) == [
        ("a.csv", "C,1,2", "too_many_fields")
    ]


@pytest.mark.parametrize("split_mib", [8, 17, 128])
def test_records_after_truncated_record_load_at_any_split_size(
    spark, configure, tmp_path, split_mib
):
    configure({"spark.sql.files.maxPartitionBytes": f"{split_mib}m"})
    configure({"spark.sql.files.minPartitionNum": "1"})
    texts = [
        'Cut,0,"never closed',
        *(f"North,{n},1,{'x' * 85}" for n in range(400_000)),
    ]
    reader = CsvRecordReader(write(tmp_path / "export.csv", "\r\n".join(texts)))
    result = ingest_export(
        spark, reader, write(tmp_path / "h.csv", HEADER), str(tmp_path / "out")
    )
    counts_df = result.selectExpr(
        "count(*)", "count(DISTINCT event_id)", "min(business_unit)"
    )
    assert collect_sorted_rows(counts_df) == [(400_000, 400_000, "North")]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert collect_sorted_rows(quarantine_df) == [
        ("export.csv", texts[0], "unclosed_quote")
    ]


def test_truncated_multi_line_record_produces_no_spurious_rows(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "20"})
    texts = ['A,1,"first line\nsecond line\nthird li', 'B,2,"two\nlines"', "C,3"]
    reader = CsvRecordReader(write(tmp_path / "export.csv", "\r\n".join(texts)))
    result = ingest_export(
        spark, reader, write(tmp_path / "h.csv", HEADER), str(tmp_path / "out")
    )
    assert [row[:3] for row in collect_sorted_rows(result)] == [
        ("2", "two\nlines", "B"),
        ("3", None, "C"),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert collect_sorted_rows(quarantine_df) == [
        ("export.csv", texts[0], "unclosed_quote")
    ]


@pytest.mark.parametrize(
    "header, ending", [("a\n", "\n"), ("a\r\n\n", "\r\n"), ("a", "\r\n")]
)
def test_record_delimiter_is_inferred_from_header(header, ending):
    assert ExportLayout.from_text(header).record_ending == ending


def test_explicit_record_delimiter_avoids_shuffle(spark, tmp_path):
    texts = ["", '1,"cut\nof', '2,"two\nlines"']
    reader = CsvRecordReader(
        write(tmp_path / "export.csv", "\r\n".join(texts)), record_ending="\r\n"
    )
    assert read_record_texts(spark, reader) == texts
    assert (
        "Exchange"
        not in reader.read(spark)._jdf.queryExecution().executedPlan().toString()
    )


def test_ingest_writes_all_columns_and_quarantined_records(spark, tmp_path):
    complete_record = 'North,1,2,n-1,3.5,Incident,NULL,"a ""b""\nc",,1/2/2018,None'
    csv_text = "\r\n".join([complete_record, "", "Short,7", "," * 11])
    reader = CsvRecordReader(write(tmp_path / "export.csv", csv_text))
    result = ingest_export(
        spark, reader, write(tmp_path / "h.csv", HEADER), str(tmp_path / "out")
    )
    assert collect_sorted_rows(result) == [
        ("1", "2", "North", "n-1", "1/2/2018", "Incident", None, 'a "b"\nc', "None"),
        ("7", None, "Short", None, None, None, None, None, None),
    ]
    assert len(spark.read.parquet(str(tmp_path / "out" / "events")).columns) == 12
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert collect_sorted_rows(quarantine_df) == [
        ("export.csv", "," * 11, "too_many_fields")
    ]


def test_ingest_fails_before_writing_if_required_column_is_missing(spark, tmp_path):
    reader = CsvRecordReader(write(tmp_path / "export.csv", "North,1"))
    header_path = write(tmp_path / "h.csv", HEADER.replace("eventType", "eventtype"))
    with pytest.raises(ValueError, match="lacks the names: eventType"):
        ingest_export(spark, reader, header_path, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_import_event_log_writes_valid_events_and_quarantines_invalid(spark, tmp_path):
    rows = [
        make_event(
            1,
            "North",
            "1/2/2018",
            onsite_detail='a "b"\nc',
            asset_id=7,
            distance_ft=2.5,
        ),
        make_event(
            2, "Fork, Upper", None, deleted_date=datetime(2018, 3, 1, 9, 30, 15)
        ),
        make_event(3, "North", None, deleted_date=datetime(2018, 4, 5, 7, 5)),
    ]
    raw_rows = [
        *rows[:2],
        {**rows[2], "deleted_date": "4/5/2018 7:05", "received_at": "1/1/2018"},
    ]
    invalid_cases = [
        ("deleted_date", "03-Jan-2018", "unreadable_deleted_date"),
        ("event_id", "a1", "unreadable_event_id"),
        ("event_id", "a2", "unreadable_event_id"),
        ("revision", "1.5", "unreadable_revision"),
        ("received_at", None, "missing_received_at"),
        ("received_at", "2018-01-01 25:00", "unreadable_received_at"),
        ("distance_ft", "about 10", "unreadable_distance_ft"),
    ]
    raw_rows += [{**rows[0], column: value} for column, value, _ in invalid_cases]
    column_map = dict(reversed(exports.EXPORT_NAMES.items()))
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [*([row.get(n) for n in column_map] for row in raw_rows), [], range(30)]
    )
    reader = CsvRecordReader(write(tmp_path / "export.csv", buffer.getvalue()))
    header_path = write(tmp_path / "h.csv", ",".join(column_map.values()))
    data_dir = str(tmp_path / "data")
    import_event_log(spark, reader, header_path, data_dir)

    events_df = read_table(spark, data_dir, "safety_events")
    assert_same_rows(events_df, make_table_df(spark, "safety_events", rows))
    quarantined_rows = spark.read.parquet(f"{data_dir}/quarantine.parquet").collect()
    reasons = sorted(["too_many_fields", *(reason for *_, reason in invalid_cases)])
    assert sorted(row.reason for row in quarantined_rows) == reasons
    assert all(
        f"{row.record_text}\r\n" in buffer.getvalue() for row in quarantined_rows
    )
    assert events_df.count() + len(quarantined_rows) + 1 == reader.read(spark).count()


def test_forecasts_from_export_match_forecasts_from_table(
    spark, awkward_data, tmp_path
):
    buffer = io.StringIO()
    fields = [
        "business_unit",
        "event_occurred_lday",
        "event_kind",
        "event_type",
        "onsite_detail",
    ]
    events = awkward_tables()["safety_events"]
    csv.writer(buffer).writerows(
        [*([row[name] for name in fields] for row in events), "123456"]
    )
    reader = CsvRecordReader(
        write(tmp_path / "export.csv", buffer.getvalue()), multi_line=True
    )
    header_path = write(
        tmp_path / "h.csv", "BusinessUnit,eventOccurredDatelday,event,eventType,note"
    )
    summary_df = forecast_from_export(spark, reader, header_path, str(tmp_path / "out"))

    def read_output(name):
        return spark.read.parquet(str(tmp_path / "out" / name))

    # A CSV export cannot distinguish an empty unit name from null.
    reports = {
        "timeline": forecasts.incident_forecast,
        "importances": forecasts.feature_importances,
        "scorecard": evaluation.forecast_scorecard,
        "measured_vs_predicted": evaluation.measured_vs_predicted,
    }
    for name, job in reports.items():
        assert_same_rows(
            read_output(name), job(spark, awkward_data).filter("unit <> ''")
        )
    latest_by_unit = {
        row[0]: row for row in collect_sorted_rows(read_output("timeline"))
    }
    scores = {row[0]: row[1:5] for row in collect_sorted_rows(read_output("scorecard"))}
    default_scores = (0, 0, None, None)
    expected = [
        (u, row[1], *scores.get(u, default_scores), row[-1])
        for u, row in latest_by_unit.items()
    ]
    assert_same_rows(summary_df, expected)
    assert read_output("quarantine").count() == 1
    invalid_dates = {row.date_text for row in read_output("unreadable_dates").collect()}
    assert {"unknown", "2/29/2018"} <= invalid_dates and None not in invalid_dates
    num_missing = sum(
        row["event_occurred_lday"] in (None, *NULL_TOKENS) for row in events
    )
    assert collect_sorted_rows(read_output("missing_dates")) == [
        ("export.csv", num_missing)
    ]


def test_forecast_from_export_fits_final_forest_once(spark, tmp_path, monkeypatch):
    fit_count = spark.sparkContext.accumulator(0)

    class CountingForest(Forest):
        def fit(self, x, y):
            fit_count.add(1)
            return super().fit(x, y)

    monkeypatch.setattr(exports, "Forest", CountingForest)
    texts = [
        f"North,{day(n)},Incident,Slip" for n in range(120) for _ in range(1 + n % 5)
    ]
    reader = CsvRecordReader(write(tmp_path / "export.csv", "\n".join(texts)))
    header_path = write(
        tmp_path / "h.csv", "BusinessUnit,eventOccurredDatelday,event,eventType\n"
    )
    assert (
        forecast_from_export(spark, reader, header_path, str(tmp_path / "out")).count()
        == 1
    )
    assert fit_count.value == 4


def test_source_extract_round_trips_through_export_reader(
    spark, awkward_data, tmp_path
):
    extract_df = source_extract(spark, awkward_data, str(tmp_path))
    layout = ExportLayout.from_file(spark, str(tmp_path / "extract_header.csv"))
    reader = CsvRecordReader(str(tmp_path / "extract"), multi_line=True)
    loaded_df = layout.load(reader.read(spark, layout.record_ending)).drop("file_name")
    expected = [
        [None if value is None or value in NULL_TOKENS else str(value) for value in row]
        for row in extract_df.collect()
    ]
    assert loaded_df.columns == extract_df.columns
    assert_same_rows(loaded_df, expected)


def test_extract_daily_counts_includes_all_non_null_units(spark, tmp_path):
    units = ["", "Central Support", "N/A", "NA", "null"]
    rows = [
        make_event(event_id, unit, day(0))
        for event_id, unit in enumerate([*units, None])
    ]
    result = exports.extract_daily_counts(
        spark, write_tables(tmp_path, safety_events=rows * 2)
    )
    assert collect_sorted_rows(result) == [(unit, day(0), 0, 1, 0) for unit in units]


def test_single_nonconforming_value_widens_inferred_column_type(spark, tmp_path):
    texts = ["1,-2,3,4,NA", '007,2.50,3.,"4\n"', "", "x,x,x,x,x,x,x", "-0"]
    data_dir = write_tables(
        tmp_path,
        export_header=[
            {"file_name": "h", "file_text": "\ufeffn,N,dot,break,none,unreached\r\n"}
        ],
        export_records=[
            {"record_id": record_id, "file_name": "f", "record_text": text}
            for record_id, text in enumerate(texts)
        ],
    )
    assert collect_sorted_rows(export_column_profile(spark, data_dir)) == [
        (1, "n", "integer", 3),
        (2, "N", "decimal", 2),
        (3, "dot", "text", 2),
        (4, "break", "text", 2),
        (5, "none", "empty", 0),
        (6, "unreached", "empty", 0),
    ]
