"""Tests for table scan counts and null and duplicate handling in gold runs and dashboards.

All patients, keys and events here are synthetic.
"""

import re
import threading
from collections import Counter

import pytest

from tests.messy_snapshot import hash_key
from tests.support import (
    make_admission,
    assert_same_rows,
    parse_utc,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    get_sample_snapshot_path,
    settings,
)
from wardflow import schemas
from wardflow.analytics import kpis
from wardflow.analytics.star import Star
from wardflow.jobs.gold import read_new_events, run_gold, stage_gold_step
from wardflow.jobs.serving import Serving
from wardflow.operators import dimensions, lifecycle, merges
from wardflow.operators.gold_step import GoldStep
from wardflow.plans.workspace import generate_database_name, create_working_copy
from wardflow.sources.layers import gold_store
from wardflow.sources.snapshot import Snapshot

EARLIER = parse_utc("2025-03-11")
RUN_TIME = parse_utc("2025-03-31")


@pytest.fixture(scope="module")
def after_one_run(spark):
    """Return the silver path and a gold store with two directories per patient table."""
    silver_path, gold_root = create_working_copy(
        Snapshot(spark, get_sample_snapshot_path("sf0.01"))
    )
    run_gold(spark, silver_path, gold_root, EARLIER, received_until=EARLIER)
    return silver_path, gold_store(spark, gold_root)


@pytest.fixture(scope="module")
def scans(spark, after_one_run):
    """Count the scans of each table or intermediate result across the next run's writes."""
    (silver_path, gold), plans, lock = after_one_run, [], threading.Lock()
    full_paths_conf = {"spark.sql.maxMetadataStringLength": "2000"}
    with settings(spark, full_paths_conf), gold.change("next run") as stage:

        def capture_plan_and_stage(name, df, carried=None):
            with lock:
                plans.append(
                    get_final_plan(df if carried is None else df.unionByName(carried))
                )
            return stage(name, df, carried)

        stage_gold_step(
            gold,
            read_new_events(spark, silver_path, EARLIER),
            RUN_TIME,
            capture_plan_and_stage,
        )
    scanned_paths = re.findall(r"FileScan.*?\[file:([^,\]]*)", "".join(plans))
    return Counter(
        [part for part in path.split("/") if "=" not in part][-1]
        for path in scanned_paths
    )


def test_patient_lookup_and_merge_avoid_redundant_scans(scans):
    assert scans["patient_department_state"] <= 2 and scans["dim_patient"] <= 5
    assert scans["current_versions"] == 3 and scans["patient_changes"] == 2


def test_scd2_compares_and_expires_versions_with_nulls_and_duplicates(spark):
    def make_version(patient_id, age, key, effective_from=EARLIER, effective_to=None):
        return (
            patient_id,
            "Female",
            age,
            effective_from,
            effective_to,
            not effective_to,
            hash_key("Female", age or "NA"),
            key,
        )

    unchanged_rows = [
        make_version(None, 40, hash_key(RUN_TIME)),
        *[make_version("ageless", None, "a")] * 2,
    ]
    expiring_rows = [make_version("older", 40, key) for key in ("b", "b", "c")]
    dim_df = create_df(spark, schemas.DIM_PATIENT, unchanged_rows + expiring_rows)
    ages = {None: 40, "ageless": None, "older": 41, "": None}
    events = [
        make_admission(1, patient_id, "b", "2025-03-12", age=age)
        for patient_id, age in ages.items()
    ]
    changes_df = dimensions.detect_changes(
        create_df(spark, schemas.SILVER_EVENTS, events), dim_df
    )

    changed_rows = [
        make_version("older", 40, key, effective_to=RUN_TIME) for key in ("b", "b", "c")
    ] + [
        make_version(None, 40, hash_key(RUN_TIME), RUN_TIME),
        make_version("older", 41, hash_key("older", RUN_TIME), RUN_TIME),
        make_version("", None, hash_key(f"||{RUN_TIME}"), RUN_TIME),
    ]
    full_df = dimensions.scd2_patient(dim_df, changes_df, RUN_TIME)
    assert Counter(collect_sorted_rows(full_df)) == Counter(
        unchanged_rows + changed_rows
    )
    incremental_df = dimensions.scd2_patient(
        dim_df, changes_df, RUN_TIME, keep_others=False
    )
    assert Counter(collect_sorted_rows(incremental_df)) == Counter(changed_rows)


def test_patient_department_upsert_deduplicates_and_handles_nulls(spark):
    unmatched_rows = [(None, None, None, EARLIER), ("absent", "ICU", 1, EARLIER)]
    newer_row = ("ahead", None, 2, RUN_TIME)
    stale_row = ("moved", "Surgery", 2, EARLIER)
    state_df = create_df(
        spark,
        schemas.PATIENT_DEPARTMENT_STATE,
        [*unmatched_rows, newer_row, stale_row] * 2,
    )
    events = [
        make_admission(1, patient_id, "b", "2025-03-12")
        for patient_id in ("", "ahead", "moved")
    ]
    latest_df = create_df(spark, schemas.SILVER_EVENTS, events)

    batch_patient_rows = [
        newer_row,
        *(
            (patient_id, "ICU", 1, parse_utc("2025-03-12"))
            for patient_id in ("", "moved")
        ),
    ]
    full_df = dimensions.upsert_patient_department(state_df, latest_df)
    assert Counter(collect_sorted_rows(full_df)) == Counter(
        unmatched_rows + batch_patient_rows
    )
    incremental_df = dimensions.upsert_patient_department(
        state_df, latest_df, keep_others=False
    )
    assert Counter(collect_sorted_rows(incremental_df)) == Counter(batch_patient_rows)


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_dashboard_scans_each_star_schema_table_once(spark, messy, broadcast_up_to):
    serving = Serving(
        spark, generate_database_name(), Snapshot(spark, messy).gold_tables()
    ).publish()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to}):
        scanned_tables = re.findall(
            r"FileScan parquet [\w.]*\.(\w+)", get_final_plan(serving.dashboard())
        )
    assert sorted(scanned_tables) == [
        "dim_department",
        "dim_patient",
        "fact_patient_flow",
    ]


@pytest.mark.parametrize(
    "kpi", [kpis.BED_TURNOVER_RATE, kpis.AVG_TREATMENT_DURATION, kpis.OVERSTAY_PATIENTS]
)
def test_views_match_plain_join_with_null_keys_and_duplicates(spark, messy, kpi):
    star = Star.read(Snapshot(spark, messy).gold_tables())
    assert_same_rows(
        collect_sorted_rows(star.sql(kpi.query(shared=True))),
        collect_sorted_rows(kpi.compute(star)),
    )


def test_admission_processing_and_inserts_avoid_redundant_scans(scans):
    assert scans["silver_events.parquet"] == 4 and scans["open_sessions"] == 1
    assert scans["fact_patient_flow"] == 2 and scans["dim_department"] == 2


def test_fact_merge_shuffles_each_side_once(spark, messy):
    fact_df = Snapshot(spark, messy).read("fact_patient_flow")
    opened_df = fact_df.filter("is_currently_admitted")
    closed_df = fact_df.filter("NOT is_currently_admitted")
    assert (
        get_final_plan(GoldStep({}, opened_df, closed_df).merge_into(fact_df)).count(
            "Exchange"
        )
        == 2
    )


def test_any_open_session_blocks_readmission_and_null_ids_never_match(spark):
    session_rows = [
        ("in", None, RUN_TIME),
        ("in", None, RUN_TIME),
        ("", "x", None),
        (None, "b2", EARLIER),
    ]
    sessions_df = create_df(spark, schemas.OPEN_SESSIONS, session_rows)
    beds_df = create_df(
        spark, schemas.BED_STATE, [("taken", None, EARLIER), (None, "p", EARLIER)] * 2
    )
    accepted_rows = [
        (4, "p", "b2", RUN_TIME),
        (5, None, "b3", None),
        (6, "q", None, EARLIER),
    ]
    rejected_rows = [
        (1, "in", "b2", None),
        (2, "", "b2", EARLIER),
        (3, "p", "taken", EARLIER),
    ]
    schema = "seq long, patient_id string, bed_id string, admission_time timestamp"
    admissions_df = create_df(spark, schema, (accepted_rows + rejected_rows) * 2)
    assert (
        collect_sorted_rows(
            lifecycle.valid_admissions(admissions_df, sessions_df, beds_df)
        )
        == accepted_rows
    )


def test_merges_preserve_duplicates_and_distinguish_null_from_empty_keys(spark):
    def make_df(*rows):
        return create_df(spark, "value int, key string", rows)

    existing_rows = [(0, None), (0, None), (1, "a"), (1, "a"), (2, "a")]
    new_rows = [(5, ""), (6, "b"), (6, "b")]
    source_df = make_df((3, None), (4, "a"), (4, "a"), *new_rows)
    assert (
        collect_sorted_rows(
            merges.insert_missing(make_df(*existing_rows), source_df, ["key"])
        )
        == existing_rows + new_rows
    )
    assert collect_sorted_rows(
        merges.insert_missing(make_df(), source_df, ["key"])
    ) == collect_sorted_rows(source_df)
    updated_df = merges.update_matching(
        make_df(*existing_rows), make_df((7, None), (8, ""), (9, "a")), ["key"]
    )
    assert collect_sorted_rows(updated_df) == [(0, None)] * 2 + [(9, "a")] * 3
