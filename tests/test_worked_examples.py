"""Test reports on small datasets with hand-computed results, covering boundary conditions.

All test data, including the malformed messages, is synthetic.
"""

import json
from datetime import date

import pytest

from tests.messy_snapshot import hash_key, write_snapshot
from tests.support import (
    make_admission,
    assert_same_rows,
    parse_utc,
    make_discharge,
    make_event,
    collect_sorted_rows,
)
from wardflow.plans import gold, ingest, reports, serving

WARDS = [("icu", "ICU", 1), ("icu 2", "ICU", 2), ("surgery", "Surgery", 1)]


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, **tables):
        return collect_sorted_rows(
            plan(spark, write_snapshot(tmp_path, {"dim_department": WARDS, **tables}))
        )

    return run_plan


def feb_timestamp(text):
    return text and parse_utc(f"2025-02-{text}")


def make_stay(key, start, end=None, **overrides):
    """Build a February fact row, defaulting to patient version ``v`` in bed ``b`` of the first ICU."""
    hours = end and (feb_timestamp(end) - feb_timestamp(start)).total_seconds() / 3600
    defaults = {
        "fact_key": key,
        "patient_sk": "v",
        "department_sk": "icu",
        "bed_id": "b",
    }
    times = {
        "admission_time": feb_timestamp(start),
        "discharge_time": feb_timestamp(end),
    }
    derived = {
        "admission_date": feb_timestamp(start).date(),
        "length_of_stay_hours": hours,
    }
    state = {
        "is_currently_admitted": end is None,
        "event_ingestion_time": feb_timestamp(start),
    }
    return defaults | times | derived | state | overrides


def make_patient_version(key, patient="p", start="01", end=None, **overrides):
    validity = {
        "effective_from": feb_timestamp(start),
        "effective_to": feb_timestamp(end),
        "is_current": end is None,
    }
    defaults = {"gender": "Female", "age": 40, "_hash": hash_key("Female", 40)}
    return (
        {"surrogate_key": key, "patient_id": patient} | defaults | validity | overrides
    )


def make_message(seq, received_at="2025-04-01 12:00", **overrides):
    fields = {"patient_id": f"p{seq}", "gender": "f", "age": 40, "department": "ICU"}
    fields |= {"hospital_id": 1, "bed_id": "b", "activity_type": "Admission"}
    return (
        seq,
        json.dumps({**fields, "activity_time": received_at, **overrides}),
        parse_utc(received_at),
    )


def test_bronze_quarantine(run):
    field_overrides = [
        {"patient_id": None},
        {"bed_id": None, "gender": " M"},
        {"hospital_id": "1"},
        {"activity_type": "admission"},
        {"activity_time": "soon"},
        {"activity_time": "2025-04-01 12:00:00.000001"},
        *({"age": age} for age in (0, 111, 1, 110, None)),
    ]
    messages = [
        make_message(seq, **overrides) for seq, overrides in enumerate(field_overrides)
    ]
    messages += [
        (20, '{"patient_id":"p","age":7},"bed_id":"b"', parse_utc("2025-04-01"))
    ] * 2
    assert [
        row[:2] for row in run(ingest.bronze_quarantine, bronze_messages=messages)
    ] == [
        (0, "no_patient"),
        (1, "no_bed"),
        (1, "unknown_gender"),
        (2, "no_ward"),
        (3, "unknown_activity"),
        (4, "no_time"),
        (5, "future_time"),
        (6, "invalid_age"),
        (7, "invalid_age"),
        (20, "unreadable"),
    ]


def test_broker_offset_gaps(run):
    offsets = [
        ("t", 0, 5),
        ("t", 0, 6),
        ("t", 0, 8),
        ("t", 0, 20),
        ("t", 1, 7),
        ("T", 0, 7),
    ]
    records = [
        (n, *offset, None, feb_timestamp(f"0{n}"))
        for n, offset in enumerate(offsets, 1)
    ]
    expected = [
        ("t", 0, 7, 7, 1, feb_timestamp("03")),
        ("t", 0, 9, 19, 11, feb_timestamp("04")),
    ]
    assert run(ingest.broker_offset_gaps, broker_messages=records) == expected


def test_feed_quality_daily(run):
    messages = [
        *[make_message(1)] * 2,
        make_message(2, age=111, gender="X"),
        make_message(3, age=None, activity_time="2025-04-01 12:01"),
        make_message(
            4, "2025-04-02 00:00", patient_id="p1", activity_time="2025-04-01 12:00"
        ),
        (5, "{", parse_utc("2025-04-01 23:59:59.999999")),
    ]
    assert run(ingest.feed_quality_daily, bronze_messages=messages) == [
        (date(2025, 4, 1), None, 1, 1, 1, 0, 1, 0),
        (date(2025, 4, 1), 1, 4, 1, 1, 1, 1, 1),
        (date(2025, 4, 2), 1, 1, 0, 0, 0, 0, 1),
    ]


def test_payload_field_drift(run):
    payloads = [
        '{"age": null, "Age": {"nested": 1}}',
        '{"age": 1, "age": 2}',
        "{}",
        "{ }",
    ]
    payloads += ["[1]", '{"patient_id":"p"},"body_ended":true} garbage']
    messages = [
        (seq, payload, parse_utc("2025-04-01")) for seq, payload in enumerate(payloads)
    ] * 2
    actual = [
        row[1:] for row in run(ingest.payload_field_drift, bronze_messages=messages)
    ]
    assert actual == [("Age", 1, 0.25, False), ("age", 2, 0.5, True)]


def test_arrival_delay_profile(run):
    arrivals = ["11:00", "12:00:07", "12:10:00.9", "12:10:01"]
    events = [
        make_admission(
            seq,
            "p",
            "b",
            "2025-02-01 12:00:00.5",
            received_at=feb_timestamp(f"01 {arrival}"),
        )
        for seq, arrival in enumerate(arrivals)
    ]
    events += [events[0], events[0] | {"seq": 9, "hospital_id": None}]
    expected = [(None, 1, 0, 0, 0, 0), (1, 4, 1, 7, 601, 601)]
    assert run(ingest.arrival_delay_profile, silver_events=events) == expected


def test_silver_reconciliation(run):
    max_event_time = "2025-04-03 10:10:00.0009"
    second_batch_time = "2025-04-04 00:00:00.000001"
    messages = [
        *[make_message(1, "2025-04-04 00:00", activity_time=max_event_time)] * 2,
        make_message(2, second_batch_time, activity_time="2025-04-03 10:00"),
        make_message(3, second_batch_time, activity_time="2025-04-03 10:00:00.000001"),
        make_message(
            4, "2025-04-08 00:00", activity_time=max_event_time, patient_id="p1"
        ),
    ]
    expected = [(1, None, 2, 0, 1, 1), (2, parse_utc("2025-04-03 10:00"), 3, 1, 1, 1)]
    assert run(ingest.silver_reconciliation, bronze_messages=messages) == expected


def test_events_behind_watermark(run):
    events = [
        make_admission(1, "p", "b", "2025-03-01"),
        make_admission(2, "p", "b", "2025-03-09", received_at=parse_utc("2025-03-11")),
        make_admission(
            3,
            "p",
            "b",
            "2025-03-09",
            received_at=parse_utc("2025-03-11 00:00:00.000001"),
        ),
        make_admission(
            4,
            "p",
            "b",
            "2025-03-09 00:00:00.000001",
            received_at=parse_utc("2025-03-21"),
        ),
        make_admission(5, None, "b", "2025-03-20"),
        make_admission(6, "p", "b", "2025-03-19", received_at=parse_utc("2025-03-22")),
    ]
    watermarks = [
        ("patient_flow_gold", parse_utc("2025-03-01")),
        ("other", parse_utc("2030-01-01")),
    ]
    skipped_events = run(
        ingest.events_lost_behind_mark, silver_events=events, job_marks=watermarks
    )
    assert [row[:3] for row in skipped_events] == [
        (1, 1, parse_utc("2025-03-01")),
        (3, 2, parse_utc("2025-03-09")),
    ]


def test_gold_dry_run(run):
    old_key = hash_key("p", feb_timestamp("01"))
    new_key = hash_key("q", feb_timestamp("03"))
    now = parse_utc("2025-03-31")
    changed_facts = run(
        gold.gold_dry_run,
        silver_events=[
            make_discharge(1, "p", "b", "2025-02-02"),
            make_admission(2, "q", "c", "2025-02-03"),
            make_admission(3, "refused", "b", "2025-02-04"),
        ],
        fact_patient_flow=[make_stay(old_key, "01"), make_stay("untouched", "01")],
        open_sessions=[("p", "b", feb_timestamp("01"))],
        bed_state=[("b", "p", feb_timestamp("01"))],
    )
    closed_stay = (
        old_key,
        "v",
        "icu",
        feb_timestamp("01"),
        feb_timestamp("02"),
        date(2025, 2, 1),
        24.0,
        False,
        "b",
    )
    new_stay = (
        new_key,
        hash_key("q", now),
        "icu",
        feb_timestamp("03"),
        None,
        date(2025, 2, 3),
        None,
        True,
        "c",
    )
    assert_same_rows(
        changed_facts, [(*closed_stay, now, False), (*new_stay, now, True)]
    )


def test_fact_rekey_patients(run):
    versions = [
        make_patient_version("old", end="02"),
        make_patient_version("new 1"),
        make_patient_version("new 2"),
    ]
    versions += [
        make_patient_version("orphan", "q", end="02"),
        make_patient_version("nobody", None, end="02"),
    ]
    patient_keys = ["old", "new 1", "orphan", "nobody", "unknown", None]
    facts = [
        make_stay(str(n), "01", patient_sk=key) for n, key in enumerate(patient_keys)
    ]
    tables = {
        "fact_patient_flow": facts,
        "dim_patient": [*versions, make_patient_version("nobody now", None)],
    }
    assert [row[1] for row in run(gold.fact_rekey_patients, **tables)] == [
        "new 2",
        *patient_keys[1:],
    ]


def test_gold_integrity_audit(run):
    open_stays = [
        ("sound", "a"),
        ("roaming", "b"),
        ("roaming", "c"),
        ("one", "d"),
        ("two", "d"),
    ]
    sessions = [*open_stays, ("no fact", "e"), ("no bed", "f")]
    beds = [*open_stays, ("no fact", "e"), ("ghost", "g")]
    violations = run(
        gold.gold_integrity_audit,
        fact_patient_flow=[
            *(make_stay(bed, "01", bed_id=bed) for bed in "abcdf"),
            *[make_stay("twice", "01", "01")] * 2,
            make_stay("whose", "01", "02", patient_sk=None),
            make_stay("where", "01", "02", department_sk="unknown"),
            make_stay("backwards", "01 00:00:00.000001", "01"),
            make_stay("no session", "02", bed_id="a"),
        ],
        dim_patient=[
            make_patient_version("v"),
            make_patient_version("u", end="02"),
            *[make_patient_version("w", "double")] * 2,
        ],
        open_sessions=[(patient, bed, feb_timestamp("01")) for patient, bed in sessions]
        * 2,
        bed_state=[(bed, patient, feb_timestamp("01")) for patient, bed in beds] * 2,
    )
    assert violations == [
        ("bed_with_several_patients", "d"),
        ("bed_without_session", "g"),
        ("fact_without_session", "no session"),
        ("negative_stay", "backwards"),
        ("patient_in_several_beds", "roaming"),
        ("repeated_fact", "twice"),
        ("session_without_bed", "no bed"),
        ("session_without_fact", "no fact"),
        ("several_current_versions", "double"),
        ("unknown_department", "where"),
        ("unknown_patient", "whose"),
    ]


# Version v has two dimension rows and the second ICU has three, so joins fan out their stays.
STAR_WITH_DUPLICATES = {
    "fact_patient_flow": [
        make_stay("1", "01", bed_id="a"),
        make_stay("2", "01", "03 02:00"),
        make_stay("3", "02", bed_id="c", department_sk="icu 2"),
        make_stay("4", "02", "04 03:00", bed_id="d", department_sk="surgery"),
        make_stay("5", "02", bed_id=None, patient_sk="male"),
        make_stay("6", "03", bed_id="e", patient_sk="expired"),
    ],
    "dim_patient": [
        *[make_patient_version("v")] * 2,
        make_patient_version("male", "q", gender="Male"),
        make_patient_version("expired", end="02"),
    ],
    "dim_department": WARDS + WARDS[1:2] * 2,
}


def test_bed_occupancy(run):
    assert run(serving.bed_occupancy, **STAR_WITH_DUPLICATES) == [
        ("Female", 100.0),
        ("Male", None),
    ]


def test_bed_occupancy_by_department(run):
    actual = run(serving.bed_occupancy_by_department, **STAR_WITH_DUPLICATES)
    assert_same_rows(actual, [("ICU", 100 * 8 / 3), ("Surgery", 0.0)])


def test_patient_volume_trend(run):
    feb_1, feb_2 = date(2025, 2, 1), date(2025, 2, 2)
    expected = [(feb_1, "Female", 2), (feb_2, "Female", 2), (feb_2, "Male", 1)]
    assert run(serving.patient_volume_trend, **STAR_WITH_DUPLICATES) == expected


def test_department_inflow(run):
    expected = [("ICU", "Female", 8), ("ICU", "Male", 1), ("Surgery", "Female", 0)]
    assert run(serving.department_inflow, **STAR_WITH_DUPLICATES) == expected


def test_kpi_cube_full_history(run):
    cube = {
        row[:6]: row[6:]
        for row in run(serving.kpi_cube_full_history, **STAR_WITH_DUPLICATES)
    }
    assert len(cube) == 1 + (2 + 2 + 2) + (3 + 3 + 3) + 4
    assert cube[False, False, False, None, None, None] == (6, 4, 5, 1, 50.5)
    assert cube[False, True, False, None, "ICU", None] == (5, 4, 4, 0, 50.0)
    assert cube[True, True, True, 1, "ICU", "Male"] == (1, 1, 0, 0, None)


def test_stays_from_events(run):
    events = [
        make_discharge(1, "p", "b", "2025-02-01"),
        *[make_admission(2, "p", "b", "2025-02-01")] * 2,
        make_admission(3, "p", "b", "2025-02-02"),
        make_discharge(4, "p", "b", "2025-02-03"),
        make_admission(5, "p", "b", "2025-02-03", department=None),
        make_discharge(6, "p", "elsewhere", "2025-02-04"),
    ]
    assert run(reports.stays_from_events, silver_events=events) == [
        (2, "p", "b", "ICU", 1, feb_timestamp("01"), feb_timestamp("03"), 48.0),
        (5, "p", "b", None, 1, feb_timestamp("03"), None, None),
    ]


def test_stay_patient_as_of(run):
    versions = [
        make_patient_version("v", start="02", end="05"),
        make_patient_version("w", start="05", end="07", age=41),
    ]
    facts = [make_stay(day, day) for day in ("01", "02", "05", "07")] + [
        make_stay("x", "03", patient_sk="?")
    ]
    assert run(
        reports.stay_patient_as_of, fact_patient_flow=facts, dim_patient=versions * 2
    ) == [
        ("01", "p", None, None, None, None),
        ("02", "p", "v", "Female", 40, False),
        ("05", "p", "w", "Female", 41, True),
        ("07", "p", None, None, None, None),
        ("x", None, None, None, None, None),
    ]


def test_readmission_rates(run):
    readmission_times = {
        "at once": "02-02",
        "in time": "03-04",
        "too late": "03-04 00:00:00.000001",
    }
    facts = [
        make_stay(patient, "02", "02", patient_sk=patient)
        for patient in readmission_times
    ]
    facts += [
        make_stay(
            f"{patient} again",
            "09",
            patient_sk=patient,
            admission_time=parse_utc(f"2025-{time}"),
        )
        for patient, time in readmission_times.items()
    ]
    facts.append(make_stay("backwards", "01 12:00", "01", patient_sk="in time"))
    versions = [make_patient_version(patient, patient) for patient in readmission_times]
    actual = run(
        reports.readmission_rates, fact_patient_flow=facts * 2, dim_patient=versions
    )
    assert actual == [("ICU", 3, 1, 1 / 3)]


def test_department_transitions(run):
    facts = [
        make_stay("1", "01", "02"),
        make_stay("2", "02", "03", department_sk="surgery"),
        make_stay("3", "03 06:00", "05", department_sk="icu 2"),
        make_stay("4", "04", "04"),
        make_stay("5", "05", department_sk=None),
        make_stay("6", "09", "10"),
    ]
    actual = run(
        reports.department_transitions,
        fact_patient_flow=facts,
        dim_patient=[make_patient_version("v")],
    )
    assert actual == [
        ("ICU", None, 1, 1, 0.5, 24.0),
        ("ICU", "Surgery", 1, 1, 0.5, 0.0),
        ("Surgery", "ICU", 1, 1, 1.0, 6.0),
    ]


def test_open_overstays(run):
    facts = [
        make_stay("at limit", "26 22:00"),
        make_stay("b", "26 21:59:59.9"),
        make_stay("a", "26 21:59:59.9"),
    ]
    facts += [
        make_stay("closed", "01", "28"),
        make_stay("lost", "25", patient_sk=None, department_sk=None),
    ]
    actual = run(
        reports.open_overstays,
        fact_patient_flow=facts,
        dim_patient=[make_patient_version("v")],
    )
    just_over_limit = ("p", 1, "ICU", "b", 50 + 1 / 3600)
    unmatched_stay = ("lost", None, None, None, "b", 96.0, 1)
    assert_same_rows(
        actual, [("a", *just_over_limit, 1), ("b", *just_over_limit, 2), unmatched_stay]
    )


def test_stay_length_percentiles(run):
    lengths = [0.0, 10.0, 20.0, 120.0, -1.0, float("inf"), float("nan"), None]
    facts = [
        make_stay(str(hours), "01", length_of_stay_hours=hours) for hours in lengths
    ]
    actual = run(reports.stay_length_percentiles, fact_patient_flow=facts + facts[:1])
    assert_same_rows(actual, [("ICU", 4, 15.0, 90.0, 117.0, 120.0)])


def test_stay_survival_curve(run):
    facts = [
        make_stay("0", "01", "01 23:59:59.999999"),
        make_stay("1", "01", "02"),
        make_stay("open", "28"),
    ]
    facts += [
        make_stay("3", "01", "04"),
        make_stay("instant", "01", "01"),
        make_stay("backwards", "02", "01"),
    ]
    expected = [("ICU", 0, 5, 2, 0.6), ("ICU", 1, 3, 1, 0.4), ("ICU", 3, 1, 1, 0.0)]
    assert_same_rows(
        run(reports.stay_survival_curve, fact_patient_flow=facts), expected
    )


def test_daily_throughput(run):
    facts = [
        make_stay("a", "01", "07"),
        make_stay("b", "01 23:59:59", "07"),
        make_stay("c", "08"),
    ]
    daily_rows = run(reports.daily_throughput, fact_patient_flow=facts)
    actual = [(day.day, *metrics) for _, _, day, *metrics in daily_rows]
    assert_same_rows(
        actual, [(1, 2, 0, 2, 2 / 7), (7, 0, 2, -2, 2 / 7), (8, 1, 0, 1, 1 / 7)]
    )


def test_ward_daily_census(run):
    facts = [
        make_stay("until midnight", "10 18:00", "12"),
        make_stay("from midnight", "28"),
    ]
    facts += [make_stay("backwards", "06", "05")]
    early_times = {
        "admission_time": parse_utc("2024-12-01"),
        "discharge_time": parse_utc("2025-01-25 01:30"),
    }
    daily_rows = run(
        reports.ward_daily_census,
        fact_patient_flow=[*facts, make_stay("early", "01", **early_times)],
    )
    assert len(daily_rows) == 35
    assert [
        (day.day, *metrics) for _, _, day, *metrics in daily_rows if any(metrics)
    ] == [
        (25, 0, 1.5),
        (10, 1, 6.0),
        (11, 0, 24.0),
        (27, 1, 0.0),
        (28, 1, 24.0),
    ]


def test_ward_peak_occupancy(run):
    facts = [
        make_stay("a", "01", "02"),
        make_stay("handover", "02", "05"),
        make_stay("instant", "03", "03"),
    ]
    facts += [make_stay("b", "04"), make_stay("c", "06", "07")]
    actual = run(reports.ward_peak_occupancy, fact_patient_flow=facts * 2)
    assert actual == [(1, "ICU", 2, feb_timestamp("04"))]


def test_ward_capacity_occupancy(run):
    beds = [*((bed, 1, "ICU") for bed in "abcd"), ("e", 2, "ICU")]
    state = [(bed, patient, feb_timestamp("01")) for bed, patient in ("ap", "aq", "Br")]
    expected = [(1, "ICU", 4, 1, 3, 25.0), (2, "ICU", 1, 0, 1, 0.0)]
    assert (
        run(reports.ward_capacity_occupancy, ward_beds=beds, bed_state=state)
        == expected
    )


def test_department_age_mix(run):
    ages = [0, 1, 9, 10, 110, 111, None]
    facts = [make_stay(str(age), "01", "02", patient_sk=str(age)) for age in ages] + [
        make_stay("open", "01")
    ]
    versions = [make_patient_version(str(age), age=age, end="02") for age in ages]
    assert run(
        reports.department_age_mix, fact_patient_flow=facts, dim_patient=versions * 2
    ) == [
        ("ICU", None, 4, 1, 0.5),
        ("ICU", 0, 2, 0, 0.25),
        ("ICU", 10, 1, 0, 0.125),
        ("ICU", 110, 1, 0, 0.125),
    ]


def test_department_weekly_load(run):
    facts = [
        make_stay("sunday", "02 23:59:59", "03"),
        make_stay("monday", "10 00:59", department_sk="icu 2"),
    ]
    hourly_rows = run(reports.department_weekly_load, fact_patient_flow=facts)
    assert len(hourly_rows) == 168
    assert [row[1:] for row in hourly_rows if any(row[3:])] == [
        (1, 0, 1, 1),
        (7, 23, 1, 0),
    ]


def test_bed_idle_time(run):
    facts = [
        make_stay("1", "01", "02"),
        make_stay("2", "02", "02"),
        make_stay("3", "03", "05"),
        make_stay("4", "04"),
    ]
    facts += [
        make_stay("5", "07", "06"),
        make_stay("6", "08"),
        make_stay("alone", "01", "02", bed_id="c"),
    ]
    expected = [("b", 6, 2, 12.0, 24.0), ("c", 1, 0, None, None)]
    assert run(reports.bed_idle_time, fact_patient_flow=facts * 2) == expected


def test_double_booked_stays(run):
    facts = [
        make_stay("1", "01", "02"),
        make_stay("2", "02"),
        make_stay("3", "02", "09"),
        make_stay("4", "03", "04"),
    ]
    facts += [
        make_stay("instant", "03", "03"),
        make_stay("elsewhere", "03", bed_id="B"),
    ]
    expected = [("3", "b", feb_timestamp("02"), 1), ("4", "b", feb_timestamp("03"), 2)]
    assert run(reports.double_booked_stays, fact_patient_flow=facts * 2) == expected


def test_blocked_beds(run):
    events = [
        make_discharge(1, "p", "blocked", "2025-02-01 23:59:59"),
        *(make_admission(seq, "q", "blocked", "2025-02-04") for seq in (2, 3)),
        make_admission(4, "r", "blocked", "2025-02-03"),
        make_discharge(5, "p", "freed", "2025-02-02"),
        make_admission(6, "q", "freed", "2025-02-03"),
        make_admission(7, "q", "unwanted", "2025-02-02"),
        make_admission(8, "p", "unwanted", "2025-02-03"),
    ]
    state = [
        (bed, "p", feb_timestamp("02")) for bed in ("blocked", "freed", "unwanted")
    ]
    actual = run(reports.blocked_beds, silver_events=events, bed_state=state * 2)
    assert actual == [("blocked", "p", feb_timestamp("02"), 2, feb_timestamp("03"))]


def test_unregistered_beds(run):
    events = [
        make_admission(1, "p", "a", "2025-02-02"),
        make_discharge(2, "p", "b", "2025-02-03"),
    ]
    events += [
        make_admission(3, "p", "c", "2025-02-04"),
        make_event(4, "Transfer", "p", "d", "2025-02-05"),
    ]
    tables = {
        "ward_beds": [("a", 1, "ICU")],
        "bed_state": [("b", "p", feb_timestamp("01"))],
    }
    expected = [
        ("b", feb_timestamp("01"), feb_timestamp("03"), True),
        ("c", feb_timestamp("04"), feb_timestamp("04"), False),
    ]
    assert run(reports.unregistered_beds, silver_events=events, **tables) == expected
