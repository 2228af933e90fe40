"""Small test tables covering edge cases. All names, text and malformed records are synthetic."""

from __future__ import annotations

import math
from datetime import datetime, time
from functools import cache
from random import Random

from hazardcast.plans.exports import EXPORT_NAMES
from hazardcast.study import SEARCH_STUDY
from tests.support import day

SKEWED_UNIT = "Hot Basin"

# Unit name -> (day offsets from 1 January 2018, average reports per day).
_UNITS = {
    SKEWED_UNIT: (range(-70, 215), 8),
    "O'Neil Fork, Upper": (range(-60, 200), 2),
    "Ca\u00f1ada/7. \U0001f9ba": ([*range(-50, 40), *range(75, 190)], 2),
    "": (range(-45, 60), 1),
    "Late Opener": (range(120, 210), 2),
    "Early Closer": (range(-80, -5), 1),
    "No Incidents": (range(-50, 45), 1),
    "hot basin ": (range(10, 14), 1),
    "Central Support": (range(-90, 230, 9), 1),
}

# The exact number of labelled rows in each short-history unit.
_SHORT_HISTORIES = (1, 2, 3, 5, 11)

_EDGE_CASE_DATES = (
    None,
    "",
    " 2018-01-05",
    "unknown",
    "2/29/2018",
    "13/45/2018",
    "0000-00-00 00:00:00",
    "0000-01-01",
    "2018-1-5",
    "2018-01-05T10:00",
    "2018-01-05\n",
    "1/5/18",
    "+2018-01-05",
    "\u0662\u0660\u0661\u0668-01-05",
    "2018-02-30",
    "2018-01-05\t10:00",
    "001/5/2018",
)

_TEXTS = (
    None,
    "",
    "None",
    "NULL",
    " padded ",
    'He said "stop", twice',
    "C:\\dir\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "tab\there",
    "\u70b9\u691c \U0001f9ba",
    '"',
    ",",
    "#5",
)

# Source column -> export field name. Some optional fields are omitted.
_EXPORT_FIELDS = {
    **{column: name for column, name in EXPORT_NAMES.items() if column != "created_by"},
    "unused": "never filled",
    "length": "length.ft",
}


@cache
def awkward_tables() -> dict[str, list[dict]]:
    rng = Random(5)
    events = _generate_events(rng)
    header = ",".join(_EXPORT_FIELDS.values())
    return {
        "safety_events": events,
        "assets": _generate_assets(rng),
        "legacy_reports": _generate_legacy_reports(rng),
        "legacy_codes": [
            {
                "type_code": "OB-S",
                "event_kind": "Observation",
                "event_classification": "Safe",
            },
            {
                "type_code": "IN-M",
                "event_kind": "Incident",
                "event_classification": "Recordable",
            },
            {"type_code": "IN-X", "event_kind": "Incident"},
            {"type_code": ""},
        ],
        "type_buckets": [
            {"event_type": "Burn", "bucket_name": "injury"},
            {"event_type": "Material Release", "bucket_name": "spill"},
            {"event_type": "", "bucket_name": "other"},
            {"event_type": "Never Seen", "bucket_name": "unused"},
        ],
        "export_header": [
            {"file_name": "b.csv", "file_text": "wrong,header\n"},
            {"file_name": "a.csv", "file_text": f"\ufeff{header}\r\n,,,\r\n"},
        ],
        "export_records": _generate_export_records(rng, events),
        "trial_log": _generate_trial_log(rng),
        "forecast_log": _generate_forecast_log(rng),
    }


def _random_date_string(rng: Random, day_offset: int) -> str:
    dt = day(day_offset)
    variants = [
        f"{dt}",
        f"{dt} 23:59:59",
        f"{dt.month}/{dt.day}/{dt.year}",
        f"{dt:%m/%d/%Y} 7:05",
    ]
    return rng.choice(variants)


def _make_report(
    rng: Random, event_id: int, unit: str | None, day_offset: int, kind: str | None
) -> dict:
    delay = rng.choice([0, 0, 0, 1, -2, 14, 15, 60])
    return {
        "event_id": event_id,
        "revision": 1,
        "business_unit": unit,
        "event_occurred_date": _random_date_string(rng, day_offset),
        "event_occurred_lday": _random_date_string(rng, day_offset),
        "company_involved": rng.choice(
            ["Operator"] * 6 + ["operator", "Acme", "", None]
        ),
        "operation_or_development": rng.choice(["Operation", None]),
        "job_type_observed": rng.choice(["Drilling"] * 9 + ["", None]),
        "event_kind": kind,
        "event_classification": rng.choice(
            ["Recordable", "recordable", "A. `b`", "", None]
        ),
        "event_type": rng.choice(["Burn", "Driving", "material release", "", None]),
        "stop_job": rng.choice(["Yes", "", None]),
        "immediate_actions_taken": rng.choice(
            ["Action Completed Onsite", "Further Action Necessary"] * 4
            + ["Other", "", None]
        ),
        "onsite_detail": rng.choice(_TEXTS),
        "further_action_comments": rng.choice(_TEXTS),
        "rig_involved": rng.choice(["No", None]),
        "incident_description": rng.choice(_TEXTS),
        "asset_id": rng.choice([1, 1, None, 999, rng.randrange(40)]),
        "distance_ft": rng.choice([None, math.nan, -1.5]),
        "received_at": datetime.combine(
            day(day_offset + delay), time(rng.choice([0, 23]))
        ),
    }


def _generate_events(rng: Random) -> list[dict]:
    reports = []
    for unit, (day_offsets, daily_rate) in _UNITS.items():
        for day_offset in day_offsets:
            incident_prob = (
                0 if unit == "No Incidents" else 0.3 + 0.25 * math.sin(day_offset / 12)
            )
            for _ in range(rng.randint(1, 2 * daily_rate - 1)):
                kind = "Incident" if rng.random() < incident_prob else "Observation"
                reports.append(
                    _make_report(rng, len(reports) - 5, unit, day_offset, kind)
                )

    edge_cases = {
        "business_unit": [None],
        "event_kind": [None, "", "Audit", "incident", "Observation "],
        "event_type": [
            "Material Release",
            "Leak; Material Release - Gas",
            "a\nMaterial Release",
        ],
        "event_occurred_date": _EDGE_CASE_DATES,
        "event_occurred_lday": _EDGE_CASE_DATES,
        "deleted_date": [datetime(2018, 3, 1)],
    }
    revisions = []
    for report in reports:
        for field, values in edge_cases.items():
            if rng.random() < 0.02:
                report[field] = rng.choice(values)
        for revision in range(2, rng.choices([2, 3, 4], [90, 7, 3])[0]):
            new_day_offset = rng.randrange(200)
            edited = _make_report(
                rng, report["event_id"], SKEWED_UNIT, new_day_offset, "Incident"
            )
            deleted_date = rng.choice([None, None, datetime(2018, 5, 1)])
            revisions.append(
                {**edited, "revision": revision, "deleted_date": deleted_date}
            )
    reports[7]["onsite_detail"] = 'long, "quoted"\nline ' * 2000
    reports[8].update(business_unit="Central Support", event_classification="Only Here")

    for num_labelled in _SHORT_HISTORIES:
        for day_offset in range(-45, 14 + num_labelled):
            for kind in ["Observation", *["Incident"] * rng.randrange(3)]:
                reports.append(
                    _make_report(
                        rng, len(reports), f"Short {num_labelled}", day_offset, kind
                    )
                )

    rows = [*reports, *revisions]
    rows += [*rng.sample(rows, 100), *[reports[900]] * 40]
    rng.shuffle(rows)
    return rows


def _generate_assets(rng: Random) -> list[dict]:
    return [
        {
            "asset_id": asset_id,
            "asset_name": rng.choice(_TEXTS),
            "asset_type": rng.choice(
                ["Well", "Well", "Well  ", "well", " Well", "", None]
            ),
            "business_unit": rng.choice([SKEWED_UNIT, "Owner Only", "", None]),
            "latitude": rng.choice([31.5, math.nan, None]),
        }
        for asset_id in range(-2, 40)
    ]


def _generate_legacy_reports(rng: Random) -> list[dict]:
    def make_answer(name: str | None, value: str | None) -> dict:
        return {"field_name": name, "field_value": value}

    answers = [
        None,
        [],
        [None, make_answer(None, "Y"), make_answer("q001", "N")],
        [make_answer("q002", "N"), make_answer("q001", "Y"), make_answer("q001", "N")],
        [make_answer("q001", None), make_answer("q001", "Y")],
        [make_answer("Q001", "Y"), make_answer("q001", "y")],
    ]
    reports = [
        {
            "report_id": report_id,
            "org_unit": rng.choice(
                [SKEWED_UNIT, f"  {SKEWED_UNIT} ", "\tTabbed", "  ", None]
            ),
            "occurred_at": rng.choice(
                [None, *(datetime(2017, 11, n, 23, 59) for n in (1, 5))]
            ),
            "type_code": rng.choice(
                ["OB-S", " ob-s ", "IN-M", "in-x", "ZZ", " ", None]
            ),
            "employer": rng.choice(_TEXTS),
            "work_stopped": rng.choice([True, False, None]),
            "asset_id": rng.choice([None, 999, rng.randrange(40)]),
            "form_answers": rng.choice(answers),
        }
        for report_id in range(300)
    ]
    return [*reports, *reports[:20], *[reports[3]] * 100]


def _generate_export_records(rng: Random, events: list[dict]) -> list[dict]:
    def format_field(value) -> str:
        if value is None:
            return rng.choice(["", "NULL", "null", "NA", '"N/A"', "NaN", "nan", '""'])
        text = str(value)
        needs_quotes = text.startswith('"') or any(char in text for char in ",\r\n")
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def format_record(row: dict) -> str:
        values = {**row, "unit_code": '5" pipe', "length": rng.choice([3, -2.5, None])}
        return ",".join(format_field(values.get(column)) for column in _EXPORT_FIELDS)

    records = [format_record(row) for row in events]
    records += [
        "",
        "",
        " ",
        ",",
        "Cut,7",
        'Cut,8,1,"un, closed',
        'Cut,9,"un\nclosed""',
        '"',
    ]
    records += [
        records[0] + ",",
        records[1] + ",extra",
        "," * (len(_EXPORT_FIELDS) - 1) + '"unclosed',
    ]
    records += [
        'Long,10,1,x,1,Audit,,"' + 'long, ""quoted""\nline ' * 3000 + '",,2018-01-01,No'
    ]
    rng.shuffle(records)
    file_names = ["part 0.csv", "part 0.csv", "a=b/c%20+.csv", "007"]
    return [
        {"record_id": index, "file_name": rng.choice(file_names), "record_text": text}
        for index, text in enumerate(records)
    ] + [{"record_id": -1, "file_name": "blank.csv", "record_text": ""}]


def _generate_trial_log(rng: Random) -> list[dict]:
    prefix = "2018-06-01 10:00:00,123 INFO "

    def make_trial_line() -> str:
        unit = rng.choice(["A", "A", "a ", 'Ca\u00f1ada "6"', "Fork, Upper"])
        score = rng.choice(
            [f"{rng.uniform(-1, 0.5):.2f}"] * 6 + ["0.48", "nan", "-0.00"]
        )
        predictors = rng.sample(SEARCH_STUDY.predictors, rng.randint(1, 9))
        model = rng.choice(["forest", "ridge"])
        horizon = rng.randint(1, 7)
        return f"{prefix},{unit},{model},{score},{horizon},{','.join(predictors)}"

    edge_cases = [
        "A,forest,0.480,2,weekday,weekday",
        "A,forest,1,2,unknown",
        "A,forest,001.0,3,weekday,two\r\nlines",
        "B,linear,-123456789012345.67,1,weekday",
        "B,linear,0.13,1,incidents_prev3",
        "C,linear,nan,1,weekday",
        "D,lone,-0.00,7,weekday",
        "D,linear,0,7,Weekday",
        *(
            f"A,forest,{score},1,weekday"
            for score in ("", "NaN", ".5", "1.", "1e3", "+1", " 1")
        ),
        *(f"A,forest,0.10,{horizon},weekday" for horizon in ("0", "8", "11", "")),
        "A,forest,0.10,1",
        "A,forest,0.10,1,weekday,",
        ",forest,0.10,1,weekday",
        "A,forest,0.10,1," + ",".join("abcdefghij"),
    ]
    lines = [make_trial_line() for _ in range(400)] + [
        f"{prefix},{message}" for message in edge_cases
    ]
    lines += ["", f"{prefix}stopped", ",,E,forest,0.20,1,weekday", *[lines[0]] * 150]
    rng.shuffle(lines)
    return [
        {
            "line_id": 3 * index - 9,
            "file_name": f"search_{index // 400}.log",
            "line_text": text,
        }
        for index, text in enumerate(lines)
    ]


def _generate_forecast_log(rng: Random) -> list[dict]:
    def make_entry(entry_id: int) -> dict:
        run_id = rng.randrange(8)
        actual = rng.randrange(6)
        prediction = rng.randrange(200) / 40
        return {
            "entry_id": entry_id,
            "run_id": run_id,
            "run_at": datetime(2018, 8 - run_id // 2, 1),
            "model_type": rng.choice(["forest", "", None]),
            "max_date": rng.choice(
                ["5/30/2018", "2018-06-10 x", "end of May", "", None]
            ),
            "business_unit": rng.choice(
                [SKEWED_UNIT] * 3 + ["", ' a,"b"\n', "NULL", None]
            ),
            "date_key": rng.choice(
                [None, day(-3), day(5), day(5), day(6), day(40), day(210)]
            ),
            "rolling14_forward": rng.choice([actual, actual, None]) if run_id else 2,
            "prediction": rng.choice(
                [prediction] * 6 + [None, math.nan, math.inf, -math.inf]
            ),
            "noted_error": rng.choice(
                [round(abs(prediction - actual), 2), 9.0, math.inf, None]
            ),
        }

    return [make_entry(entry_id) for entry_id in rng.sample(range(5000), 700)]
