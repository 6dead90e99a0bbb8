"""Tests for fault injection rates and the columns each fault type modifies."""

import math
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import collect_sorted_rows, get_sample_snapshot_path
from wardflow.operators.faults import FAULTS, inject_faults
from wardflow.plans import ingest
from wardflow.schemas import EVENT
from wardflow.sources.snapshot import Snapshot


@pytest.fixture
def events(spark, messy):
    return Snapshot(spark, messy).read("silver_events")


def collect_by_seq(df):
    return {row["seq"]: row for row in df.toArrow().to_pylist()}


def test_each_fault_type_affects_about_one_row_in_120(spark):
    counts = Counter(
        collect_sorted_rows(
            ingest.inject_faults(spark, get_sample_snapshot_path("sf0.1")), "fault"
        )
    )
    expected = counts.total() / 120
    assert all(
        abs(counts[(fault_type,)] - expected) < 4 * math.sqrt(expected)
        for fault_type in FAULTS
    )


def test_each_fault_modifies_only_its_target_columns(events, tiny_slices):
    result_df = inject_faults(events, rate=0.9)
    before = collect_by_seq(events)
    after = collect_by_seq(result_df)
    assert before.keys() == after.keys() and result_df.count() == len(before)
    patient_counts = Counter(
        row["patient_id"] for row in [*before.values(), *after.values()]
    )
    admissions = [row for row in before.values() if row["activity_type"] == "Admission"]

    def get_replacement_candidates(event, column):
        earlier_values = {
            row[column]
            for row in admissions
            if row["activity_time"] < event["activity_time"]
        }
        return earlier_values - {None} or {event[column]}

    for seq, new_row in after.items():
        old_row = before[seq]
        future_times = {
            old_row["activity_time"] + timedelta(hours=n) for n in range(1, 73)
        }
        allowed_values = {
            None: {},
            "patient_already_in_bed": {
                "patient_id": get_replacement_candidates(old_row, "patient_id")
            },
            "bed_occupied": {"bed_id": get_replacement_candidates(old_row, "bed_id")},
            "discharge_without_admission": {
                "activity_type": {"Discharge"},
                "patient_id": {
                    patient_id
                    for patient_id, count in patient_counts.items()
                    if count == 1
                },
            },
            "future_time": {"activity_time": future_times},
            "dirty_age": {"age": {-5, 150}},
            "dirty_gender": {"gender": {"M", "F", "Unknown"}},
        }[new_row["fault"]]
        assert all(
            new_row[name] in allowed_values.get(name, {old_row[name]})
            for name in EVENT.names
        ), (old_row, new_row)


def test_faults_depend_on_seed_but_not_row_order(events):
    baseline_rows = collect_sorted_rows(inject_faults(events, rate=0.5))
    assert (
        collect_sorted_rows(inject_faults(events.repartition(7), rate=0.5))
        == baseline_rows
    )
    assert collect_sorted_rows(inject_faults(events, rate=0.5, seed=1)) != baseline_rows


def test_rejects_unknown_fault_types(events):
    with pytest.raises(ValueError, match="kinds must be"):
        inject_faults(events, kinds=["flood"])
