"""Tests for the broadcast, shuffle and write volume of gold runs and dashboards."""

import re
import threading
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    parse_utc,
    measure_shuffle_bytes,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    settings,
)
from wardflow import schemas
from wardflow.analytics import audit, kpis
from wardflow.analytics.star import Star
from wardflow.functions import keys, sieve
from wardflow.functions.times import timestamp_literal
from wardflow.jobs.gold_maintenance import adopt_gold
from wardflow.jobs.serving import Serving
from wardflow.operators import facts, keyed
from wardflow.operators.gold_step import GoldStep, gold_step
from wardflow.plans.workspace import generate_database_name
from wardflow.sources.layers import STATE_TABLES, gold_store
from wardflow.sources.scratch import store
from wardflow.sources.snapshot import Snapshot
from wardflow.streaming.gold import start_gold

NUM_STAYS = 20_000
RUN_TIME = parse_utc("2025-03-31")
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    """Build a snapshot with one synthetic stay per patient; 1% are open, with a discharge in silver."""
    snapshot = Snapshot(spark, str(tmp_path_factory.mktemp("volume")))
    timestamp_cols = [
        "admission_time",
        "effective_from",
        "occupied_since",
        "activity_time",
    ]
    stays_df = spark.range(0, NUM_STAYS, 1, 2).selectExpr(
        "id AS seq",
        "md5(string(id)) AS patient_id",
        "'bed ' || id % 997 AS bed_id",
        "'Female' AS gender",
        "40 AS age",
        "'ICU' AS department",
        "id % 7 AS hospital_id",
        "true AS is_current",
        "'Discharge' AS activity_type",
        "if(id % 100 = 0, NULL, TIMESTAMP '2025-02-02 00:00:00Z') AS discharge_time",
        *(f"TIMESTAMP '2025-02-01 00:00:00Z' AS {name}" for name in timestamp_cols),
    )
    stays_df = facts.with_fact_columns(stays_df, parse_utc("2025-03-01")).withColumns(
        {
            **dict.fromkeys(
                ["surrogate_key", "patient_sk"], keys.surrogate_key("patient_id")
            ),
            "department_sk": keys.ward_key(),
            "_hash": keys.row_hash("gender", "age"),
        }
    )
    wards_df = stays_df.select(
        *schemas.WARD_KEY, keys.ward_key().alias("surrogate_key")
    ).distinct()
    open_stays_df = stays_df.filter("is_currently_admitted")
    tables = {
        **dict.fromkeys(
            ["fact_patient_flow", "dim_patient", "patient_department_state"], stays_df
        ),
        **dict.fromkeys(["open_sessions", "bed_state"], open_stays_df),
        "dim_department": wards_df,
        "job_marks": stays_df.limit(0),
        "silver_events": open_stays_df.withColumn(
            "activity_time", timestamp_literal(parse_utc("2025-03-05"))
        ),
    }
    for name, df in tables.items():
        snapshot.table(name).append(df)
    return snapshot


@pytest.fixture
def gold(spark, snapshot, tmp_path):
    adopt_gold(spark, snapshot.gold_tables(), str(tmp_path / "gold"))
    return gold_store(spark, str(tmp_path / "gold"))


def run_gold_step(snapshot, **options):
    state = {name: snapshot.read(name) for name in STATE_TABLES}
    return gold_step(state, snapshot.read("silver_events"), RUN_TIME, **options)


def test_bloom_filter_has_bounded_size_and_no_false_negatives(spark):
    num_keys = 2 * sieve.BLOOM_FILTER_WORDS
    df = spark.range(2 * num_keys).selectExpr("id", "nullif(string(id), '7') AS key")
    candidates_df, unmatched_df = keyed.split_by_possible_match(
        df, df.filter(F.col("id") < num_keys), ["key"]
    )
    assert unmatched_df.filter(F.col("id") < num_keys).isEmpty()
    assert (
        num_keys
        <= candidates_df.count()
        == 2 * num_keys - unmatched_df.count()
        < 1.01 * num_keys
    )
    assert (
        spark.sql(sieve.build_bloom_filter_sql("{rows}", ["key"]), rows=df).count()
        <= sieve.BLOOM_FILTER_WORDS
    )


def test_gold_step_does_not_broadcast_patients_beds_or_stays(snapshot):
    plans, lock = [], threading.Lock()

    def capture_plan_and_stage(_name, df):
        with lock:
            plans.append(get_final_plan(df))
        return store(df)

    capture_plan_and_stage(
        "facts",
        run_gold_step(snapshot, stage=capture_plan_and_stage).merge_into(
            snapshot.read("fact_patient_flow")
        ),
    )
    broadcast_joins = re.findall(r"BroadcastHashJoin.*", "".join(plans))
    assert broadcast_joins and all(
        "_word" in join or "hospital_id" in join for join in broadcast_joins
    )


def test_dashboard_views_share_one_join(spark, gold):
    plan = get_final_plan(
        Serving(spark, generate_database_name(), gold).publish().dashboard()
    )
    assert len(re.findall(r"FileScan parquet \S*stored_fact_patient_flow", plan)) == 1
    assert not re.search(r"BroadcastHashJoin.*patient_sk", plan)


def test_shared_join_matches_plain_join_with_duplicate_and_missing_keys(snapshot):
    star = Star.read(snapshot.gold_tables())
    patients_df = star.dim_patient
    wards_df = star.dim_department.filter("hospital_id > 0")
    star = Star(
        star.fact_patient_flow,
        patients_df.union(patients_df).union(
            patients_df.withColumn("gender", F.lit(None))
        ),
        wards_df.union(wards_df).union(wards_df.withColumn("department", F.lit(None))),
    )
    for kpi in (
        kpis.PATIENT_DEMOGRAPHICS,
        kpis.DEPARTMENT_INFLOW,
        kpis.BED_TURNOVER_RATE,
    ):
        assert collect_sorted_rows(
            star.sql(kpi.query(shared=True))
        ) == collect_sorted_rows(kpi.compute(star))


def test_dashboard_shuffles_digests_instead_of_full_keys(spark, gold):
    dashboard_df = Serving(spark, generate_database_name(), gold).publish().dashboard()
    assert measure_shuffle_bytes(spark, dashboard_df.collect) < 200 * NUM_STAYS


def test_micro_batch_does_not_shuffle_unchanged_stays(spark, snapshot, gold):
    def run_stream():
        silver_path = snapshot.table("silver_events").path
        checkpoint_path = f"{gold.root}-checkpoint"
        start_gold(
            spark, silver_path, gold.root, checkpoint_path, run_time=RUN_TIME
        ).awaitTermination()

    assert measure_shuffle_bytes(spark, run_stream) < 40 * NUM_STAYS
    stay_counts_df = (
        gold.tables()["fact_patient_flow"]
        .read()
        .groupBy("length_of_stay_hours")
        .count()
    )
    assert collect_sorted_rows(stay_counts_df) == [
        (768.0, NUM_STAYS // 100),
        (24.0, NUM_STAYS - NUM_STAYS // 100),
    ]


def test_key_packing_round_trips_arbitrary_strings_without_collisions(spark):
    values = [
        "ab" * 32,
        "AB" * 32,
        "ab" * 16,
        "20" * 32,
        " " * 32,
        "é" * 32,
        "g" * 64,
        "",
        None,
    ]
    df = create_df(spark, "key string", [(value,) for value in values])
    packed_df = store(keys.pack_keys(df, ["key"]).distinct())
    assert collect_sorted_rows(
        keys.unpack_keys(packed_df, ["key"])
    ) == collect_sorted_rows(df)


def test_merging_and_writing_new_stays_shuffles_packed_keys(spark, snapshot, tmp_path):
    fact_df = snapshot.read("fact_patient_flow")
    gold = gold_store(spark, str(tmp_path))
    existing_df = fact_df.filter("is_currently_admitted")
    new_df = fact_df.filter("NOT is_currently_admitted")
    with settings(spark, NO_BROADCAST_CONF), gold.change("new stays") as stage:
        merged_df = GoldStep({}, new_df, existing_df).merge_into(existing_df)
        assert (
            measure_shuffle_bytes(spark, lambda: stage("fact_patient_flow", merged_df))
            < 330 * NUM_STAYS
        )
    assert collect_sorted_rows(
        gold.tables()["fact_patient_flow"].read()
    ) == collect_sorted_rows(fact_df)


def test_counts_changes_without_shuffling_full_rows(spark, snapshot):
    fact_df = snapshot.read("fact_patient_flow")
    closed_df = fact_df.withColumn("is_currently_admitted", F.lit(False))
    changes_df = audit.count_table_changes({"stays": fact_df}, {"stays": closed_df})
    assert measure_shuffle_bytes(spark, changes_df.collect) < 80 * NUM_STAYS
    assert collect_sorted_rows(changes_df) == [
        ("stays", NUM_STAYS, NUM_STAYS // 100, NUM_STAYS // 100)
    ]


def test_value_moved_to_another_column_counts_as_change(spark):
    before_df = create_df(
        spark, "a string, b string", [("x", None), ("xy", ""), (None, None)] * 2
    )
    after_df = create_df(
        spark, "a string, b string", [(None, "x"), ("x", "y"), (None, None), ("", None)]
    )
    assert collect_sorted_rows(
        audit.count_table_changes({"t": before_df}, {"t": after_df})
    ) == [("t", 4, 3, 2)]


def test_stored_keys_are_smaller_than_raw_hex_strings(gold):
    parquet_files = Path(gold.root, "fact_patient_flow").rglob("*.parquet")
    assert sum(path.stat().st_size for path in parquet_files) < 90 * NUM_STAYS


def test_adopt_gold_shuffles_full_rows_once_and_only_for_facts(
    spark, snapshot, tmp_path
):
    source_tables = snapshot.gold_tables()
    assert (
        measure_shuffle_bytes(
            spark, lambda: adopt_gold(spark, source_tables, str(tmp_path))
        )
        < 330 * NUM_STAYS
    )


def test_deduplication_preserves_distinct_rows_with_hash_collisions(spark):
    distinct_rows = [(None, None), (None, "x"), ("x", None), ("x", "y")]
    df = create_df(spark, "a string, b string", distinct_rows + distinct_rows[:2] * 2)
    assert collect_sorted_rows(keyed.drop_duplicate_rows(df)) == distinct_rows


def test_preview_does_not_compare_new_stays_with_existing_stays(spark, snapshot):
    fact_df = snapshot.read("fact_patient_flow")
    existing_df = fact_df.filter("is_currently_admitted")
    updates_df = existing_df.withColumn(
        "is_currently_admitted", F.col("fact_key") < "8"
    )
    changed_df = GoldStep({}, fact_df, updates_df).changed_stays(existing_df)
    with settings(spark, NO_BROADCAST_CONF):
        assert measure_shuffle_bytes(spark, changed_df.collect) < 230 * NUM_STAYS
    discharged_count = updates_df.filter("NOT is_currently_admitted").count()
    expected = [(False, discharged_count), (True, NUM_STAYS - NUM_STAYS // 100)]
    assert collect_sorted_rows(changed_df.groupBy("is_new").count()) == expected
