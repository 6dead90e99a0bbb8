"""Tests for the gold step's business rules, using hand-written cases."""

from datetime import date

from pyspark.sql import functions as F

from tests.messy_snapshot import hash_key
from tests.support import (
    make_admission,
    parse_utc,
    make_discharge,
    make_event,
    create_df,
    collect_sorted_rows,
)
from wardflow import schemas
from wardflow.functions.keys import patient_key, row_hash, ward_key
from wardflow.operators import dimensions, facts, lifecycle, marks, merges
from wardflow.sources.tables import create_empty_df


def create_events_df(spark, *events):
    return create_df(spark, schemas.SILVER_EVENTS, events)


def test_hash_keys_use_utc_without_trailing_zeros_and_skip_or_replace_nulls(spark):
    row = make_admission(
        1, "p", "b", "2025-02-03 08:30:00.250", age=None, department=None
    )
    keys_df = create_events_df(spark, row).select(
        patient_key("activity_time").alias("stay"),
        row_hash("gender", "age").alias("version"),
        ward_key().alias("ward"),
    )
    assert collect_sorted_rows(keys_df) == [
        (hash_key("p||2025-02-03 08:30:00.25"), hash_key("Female||NA"), hash_key(1))
    ]


def test_selects_only_events_strictly_after_high_watermark(spark):
    watermarks_df = create_df(
        spark, schemas.JOB_WATERMARKS, [("patient_flow_gold", parse_utc("2025-03-01"))]
    )
    batch_df = create_events_df(
        spark,
        make_admission(1, "p", "b", "2025-03-01"),
        make_admission(2, "p", "b", "2025-03-01 00:00:00.000001"),
    )
    assert collect_sorted_rows(
        marks.since_high_water(batch_df, marks.load_high_water(watermarks_df)), "seq"
    ) == [(2,)]
    assert marks.load_high_water(watermarks_df, "another_job") == marks.INITIAL_MARK


def test_scd2_adds_patient_version_only_on_change(spark):
    def apply_scd2(dim_df, age, run_date):
        latest_df = dimensions.latest_per_patient(
            create_events_df(spark, make_admission(1, "p", "b", run_date, age=age))
        )
        changes_df = dimensions.detect_changes(latest_df, dim_df)
        result_df = dimensions.scd2_patient(dim_df, changes_df, parse_utc(run_date))
        return create_df(spark, schemas.DIM_PATIENT, collect_sorted_rows(result_df))

    def collect_versions(dim_df):
        return collect_sorted_rows(dim_df, "age", "effective_to", "is_current")

    initial_df = apply_scd2(
        create_empty_df(spark, schemas.DIM_PATIENT), 40, "2025-03-01"
    )
    assert collect_versions(initial_df) == [(40, None, True)]
    assert collect_sorted_rows(
        apply_scd2(initial_df, 40, "2025-03-02")
    ) == collect_sorted_rows(initial_df)
    updated_df = apply_scd2(initial_df, 41, "2025-03-03")
    assert collect_versions(updated_df) == [
        (40, parse_utc("2025-03-03"), False),
        (41, None, True),
    ]
    same_timestamp_df = apply_scd2(updated_df, 42, "2025-03-03")
    assert collect_versions(same_timestamp_df) == [
        (40, parse_utc("2025-03-03"), False),
        (42, None, True),
    ]


def test_ward_with_null_department_is_inserted_only_once(spark):
    batch_df = create_events_df(
        spark, make_admission(1, "p", "b", "2025-03-01", department=None)
    )
    merged_df = dimensions.merge_departments(
        create_empty_df(spark, schemas.DIM_DEPARTMENT), batch_df
    )
    assert collect_sorted_rows(dimensions.merge_departments(merged_df, batch_df)) == [
        (hash_key(1), None, 1)
    ]


def test_patient_department_upsert_ignores_older_events(spark):
    existing_rows = [
        (patient_id, "Surgery", 2, parse_utc("2025-03-02"))
        for patient_id in ("earlier", "same")
    ]
    batch_df = create_events_df(
        spark,
        make_admission(1, "earlier", "b", "2025-03-01"),
        make_event(2, "Transfer", "same", "b", "2025-03-02", hospital_id=None),
    )
    merged_df = dimensions.upsert_patient_department(
        create_df(spark, schemas.PATIENT_DEPARTMENT_STATE, existing_rows),
        dimensions.latest_per_patient(batch_df),
    )
    assert collect_sorted_rows(merged_df) == [
        existing_rows[0],
        ("same", "ICU", None, parse_utc("2025-03-02")),
    ]


def test_admissions_get_first_applicable_rejection_reason(spark):
    sessions_df = create_df(
        spark, schemas.OPEN_SESSIONS, [("in", "b0", parse_utc("2025-02-01"))]
    )
    beds_df = create_df(
        spark, schemas.BED_STATE, [("b0", "in", parse_utc("2025-02-01"))]
    )
    cases = [
        (make_admission(1, "p1", "b1", "2025-03-02"), "accepted"),
        (make_admission(2, "p1", "b1", "2025-03-02"), "duplicate"),
        (make_admission(3, "in", "b0", "2025-03-02"), "patient_busy"),
        (make_admission(4, "p2", "b0", "2025-03-02"), "bed_busy"),
        (make_admission(5, "p2", "b1", "2025-03-03"), "bed_conflict"),
        (make_admission(6, "p2", "b2", "2025-03-04"), "patient_conflict"),
        (make_admission(7, "p3", "b2", "2025-03-05"), "accepted"),
    ]
    batch_df = create_events_df(
        spark, make_discharge(0, "in", "b0", "2025-03-01"), *(row for row, _ in cases)
    )
    admissions_df, _ = lifecycle.split_by_activity(batch_df)
    decisions_df = lifecycle.admission_decisions(admissions_df, sessions_df, beds_df)
    assert collect_sorted_rows(decisions_df, "seq", "outcome") == [
        (row["seq"], outcome) for row, outcome in cases
    ]
    assert collect_sorted_rows(
        lifecycle.valid_admissions(admissions_df, sessions_df, beds_df), "seq"
    ) == [(1,), (7,)]


def test_first_matching_discharge_closes_stay_and_unmatched_discharges_get_reasons(
    spark,
):
    batch_df = create_events_df(
        spark,
        make_admission(1, "p", "b", "2025-03-02 00:00:00.9"),
        make_discharge(2, "p", "b", "2025-03-02 01:00:00.1"),
        make_discharge(3, "p", "b", "2025-03-03"),
        make_discharge(4, "p", "b", "2025-03-01"),
        make_discharge(5, "p", "other", "2025-03-03"),
        make_discharge(6, "stranger", "b", "2025-03-03"),
        make_discharge(7, "p", None, "2025-03-03"),
    )
    sessions_df = create_empty_df(spark, schemas.OPEN_SESSIONS)
    beds_df = create_empty_df(spark, schemas.BED_STATE)
    movements = lifecycle.apply_batch(batch_df, sessions_df, beds_df)
    closed_df = facts.close_fact_rows(movements.matches, parse_utc("2025-03-31"))
    assert collect_sorted_rows(closed_df, "admission_date", "length_of_stay_hours") == [
        (date(2025, 3, 2), 1.0)
    ]
    assert movements.next_sessions().isEmpty() and movements.next_beds().isEmpty()
    assert dict(
        collect_sorted_rows(
            lifecycle.unmatched_discharges(batch_df, movements), "seq", "reason"
        )
    ) == {
        3: "already_discharged",
        4: "before_admission",
        5: "wrong_bed",
        6: "no_session",
        7: "no_bed",
    }


def test_merge_operations(spark):
    target_df = create_df(
        spark, "key string, value int", [(None, 0), ("a", 1), ("b", 2)]
    )
    source_df = create_df(
        spark, "key string, value int", [(None, 7), ("b", None), ("c", 9)]
    )

    def run_merge(merge_fn):
        result_df = merge_fn(target_df, source_df, ["key"])
        assert result_df.groupBy("key").count().filter(F.col("count") > 1).isEmpty()
        return dict(collect_sorted_rows(result_df))

    assert run_merge(merges.insert_missing) == {None: 0, "a": 1, "b": 2, "c": 9}
    assert run_merge(merges.delete_matching) == {"a": 1}
    assert run_merge(merges.upsert) == {None: 7, "a": 1, "b": None, "c": 9}
    assert run_merge(merges.update_matching) == {None: 0, "a": 1, "b": None}
