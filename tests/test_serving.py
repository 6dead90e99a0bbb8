"""Tests for KPI definitions, view publishing and end-to-end runs from broker to dashboard."""

import json
from datetime import date

import pytest

from tests.messy_snapshot import write_snapshot
from tests.support import (
    assert_matches_sql,
    parse_utc,
    get_file_mtimes,
    create_df,
    collect_sorted_rows,
    get_sample_snapshot_path,
)
from wardflow import schemas
from wardflow.analytics import kpis
from wardflow.analytics.star import Star
from wardflow.jobs.lakehouse import Lakehouse
from wardflow.jobs.serving import Serving
from wardflow.plans import serving, serving_sql
from wardflow.plans.workspace import generate_database_name
from wardflow.sources.broker import ARCHIVE
from wardflow.sources.snapshot import Snapshot


@pytest.fixture(scope="module")
def star(spark):
    patient_versions = [
        ("at limit", "Male", True),
        ("over limit", "Male", True),
        ("still in", "Female", True),
        ("changed since", "Unknown", False),
    ]
    stay_hours = [50.0, 50.0 + 1 / 3600, None, 10.0]
    fact_rows = [
        (
            key,
            key,
            "ward",
            None,
            None,
            date(2025, 3, 1),
            hours,
            hours is None,
            "bed",
            None,
        )
        for (key, _, _), hours in zip(patient_versions, stay_hours)
    ]
    patient_rows = [
        dict(zip(["surrogate_key", "gender", "is_current"], row))
        for row in patient_versions
    ]
    return Star(
        create_df(spark, schemas.FACT_PATIENT_FLOW, fact_rows),
        create_df(spark, schemas.DIM_PATIENT, patient_rows),
        create_df(spark, schemas.DIM_DEPARTMENT, [("ward", "ICU", 1)]),
    )


def test_overstay_kpi_counts_only_completed_stays_strictly_above_threshold(star):
    assert collect_sorted_rows(kpis.OVERSTAY_PATIENTS.compute(star)) == [
        ("ICU", "Male", 1)
    ]
    assert collect_sorted_rows(kpis.build_overstay_kpi(hours=24).compute(star)) == [
        ("ICU", "Male", 2)
    ]


def test_completed_stays_count_as_zero_and_open_stays_have_null_average(star):
    assert collect_sorted_rows(kpis.PATIENT_DEMOGRAPHICS.compute(star)) == [
        ("Female", 1),
        ("Male", 0),
    ]
    assert ("ICU", "Female", None) in collect_sorted_rows(
        kpis.AVG_TREATMENT_DURATION.compute(star)
    )


def test_kpi_supports_regrouping_and_historical_patient_versions(star):
    hospital_kpi = kpis.BED_TURNOVER_RATE.grouped_by("hospital_id")
    assert collect_sorted_rows(hospital_kpi.compute(star)) == [(1, 3.0)]
    assert collect_sorted_rows(
        hospital_kpi.grouped_by().compute(star, current_only=False)
    ) == [(4.0,)]


def test_publish_rejects_table_name_registered_to_another_location(spark, messy):
    database = generate_database_name()
    Serving(spark, database, Snapshot(spark, messy).gold_tables()).publish()
    views_df = spark.sql(f"SHOW VIEWS IN {database} LIKE 'vw_*'")
    assert {row.viewName for row in views_df.collect()} == {
        kpi.view_name for kpi in kpis.ALL_KPIS
    }
    other_tables = Snapshot(spark, get_sample_snapshot_path("sf0.001")).gold_tables()
    with pytest.raises(ValueError, match="is not a table over"):
        Serving(spark, database, other_tables).publish()


def test_end_to_end_run_is_idempotent(spark, tmp_path):
    source_options = {
        "path": f"{get_sample_snapshot_path('sf0.001')}/broker_messages.parquet"
    }
    lakehouse = Lakehouse(
        spark,
        ARCHIVE,
        source_options,
        str(tmp_path / "St Mary's"),
        generate_database_name(),
    )
    dashboard_rows = collect_sorted_rows(
        lakehouse.run_once(parse_utc("2025-04-21")).dashboard()
    )
    mtimes_before = [
        get_file_mtimes(lakehouse.path(layer)) for layer in ("bronze", "gold")
    ]
    assert (
        dashboard_rows
        and collect_sorted_rows(lakehouse.run_once(parse_utc("2025-04-22")).dashboard())
        == dashboard_rows
    )
    assert [
        get_file_mtimes(lakehouse.path(layer)) for layer in ("bronze", "gold")
    ] == mtimes_before


def test_live_dashboard_reflects_streaming_updates(spark, tmp_path):
    def make_record(
        seq, activity_type, patient_id, bed_id, event_day, arrival_day=None
    ):
        payload = {
            "patient_id": patient_id,
            "bed_id": bed_id,
            "activity_type": activity_type,
            "gender": "F",
        }
        payload |= {
            "department": "ICU",
            "hospital_id": 1,
            "activity_time": f"2025-04-{event_day}T00:00Z",
        }
        return (
            seq,
            "wards",
            0,
            seq,
            json.dumps(payload).encode(),
            parse_utc(f"2025-04-{arrival_day or event_day}"),
        )

    records = [
        make_record(1, "Admission", "first", "b1", 12),
        make_record(2, "Admission", "second", "b2", 14),
        make_record(3, "Admission", "too late", "b3", 13, arrival_day=17),
        make_record(4, "Discharge", "first", "b1", 18),
        make_record(5, "Admission", "third", "b3", 20),
    ]
    snapshot_path = write_snapshot(tmp_path, {"broker_messages": records})
    history_df = serving.end_to_end_live(spark, snapshot_path)
    assert_matches_sql(history_df, snapshot_path, serving_sql.LIVE_DASHBOARD_HISTORY)
    durations_df = history_df.filter(
        "view_name = 'vw_avg_treatment_duration' AND moment = 'finished'"
    )
    expected = [(parse_utc("2025-04-16"), None), (parse_utc("2025-04-20"), 144.0)]
    assert collect_sorted_rows(durations_df, "refreshed_at", "kpi_value") == expected
    assert not spark.streams.active
