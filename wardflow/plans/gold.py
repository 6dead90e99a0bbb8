"""Plans for end-to-end gold runs and their individual tables and intermediate results."""

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wardflow.analytics import audit
from wardflow.jobs import gold_maintenance
from wardflow.jobs.gold import read_new_events, run_gold
from wardflow.operators import dimensions, lifecycle, marks
from wardflow.operators.gold_step import gold_step
from wardflow.plans.timeline import (
    GOLD_RUN_TIME,
    GOLD_RUN_TIMES,
    REPAIR_TIME,
    SILVER_CUTOFFS,
)
from wardflow.plans.workspace import (
    SimulatedCrash,
    read_pending_batch,
    get_pending_movements,
    read_snapshot_star,
    create_working_copy,
)
from wardflow.sources.layers import STATE_TABLES, gold_store, gold_tables
from wardflow.sources.scratch import materialize, generate_scratch_path
from wardflow.sources.snapshot import Snapshot
from wardflow.streaming.gold import start_gold
from wardflow.streaming.replay import deliver


def gold_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial gold load over all of silver and return the fact table."""
    silver_path = Snapshot(spark, data_dir).table("silver_events").path
    root = generate_scratch_path(spark, "gold")
    run_gold(spark, silver_path, root, GOLD_RUN_TIME)
    return _read_facts(spark, root)


def gold_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge silver events past the high-water mark into existing gold and return the fact table."""
    silver_path, root = create_working_copy(Snapshot(spark, data_dir))
    run_gold(spark, silver_path, root, GOLD_RUN_TIME)
    return _read_facts(spark, root)


def gold_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after three runs, each reading the silver events received so far."""
    silver_path, root = create_working_copy(Snapshot(spark, data_dir))
    for run_time in SILVER_CUTOFFS:
        run_gold(spark, silver_path, root, run_time, received_until=run_time)
    run_gold(spark, silver_path, root, GOLD_RUN_TIME)
    return _read_facts(spark, root)


def gold_run_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row changes per table after a crash between writes, a retry and a rerun."""

    def crash_before_facts(table_name: str) -> None:
        pending_tables.discard(table_name)
        if not pending_tables:
            raise SimulatedCrash

    snapshot = Snapshot(spark, data_dir)
    pending_tables = {"open_sessions", "bed_state"}
    silver_path, root = create_working_copy(snapshot)
    with suppress(SimulatedCrash):
        run_gold(
            spark, silver_path, root, GOLD_RUN_TIME, after_write=crash_before_facts
        )
    run_gold(spark, silver_path, root, GOLD_RUN_TIME)
    run_gold(spark, silver_path, root, GOLD_RUN_TIME + timedelta(days=1))
    after = {name: table.read() for name, table in gold_tables(spark, root).items()}
    return audit.count_table_changes(
        {name: snapshot.read(name) for name in after}, after
    )


def stream_gold_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into gold in three batches and return the fact table.

    The query restarts between batches and does not use the high-water mark.
    """
    snapshot = Snapshot(spark, data_dir)
    _, root = create_working_copy(snapshot, [*STATE_TABLES, "fact_patient_flow"])
    silver_path = generate_scratch_path(spark, "silver")
    checkpoint = generate_scratch_path(spark, "checkpoint")
    for batch_index in deliver(
        snapshot.read("silver_events"), SILVER_CUTOFFS, silver_path
    ):
        query = start_gold(
            spark, silver_path, root, checkpoint, run_time=GOLD_RUN_TIMES[batch_index]
        )
        query.awaitTermination()
    return _read_facts(spark, root)


def gold_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stays the next run would insert or close, without modifying any table."""
    snapshot = Snapshot(spark, data_dir)
    state = {name: snapshot.read(name) for name in STATE_TABLES}
    step = gold_step(state, read_pending_batch(snapshot), GOLD_RUN_TIME)
    return step.changed_stays(snapshot.read("fact_patient_flow"))


def fact_rekey_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey each stay to its patient's current surrogate key and return the fact table."""
    _, root = create_working_copy(
        Snapshot(spark, data_dir), ["fact_patient_flow", "dim_patient"]
    )
    gold_maintenance.rekey_patients(spark, root)
    return _read_facts(spark, root)


def gold_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold by replaying all of silver event by event and return the fact table."""
    silver_path = Snapshot(spark, data_dir).table("silver_events").path
    root = generate_scratch_path(spark, "gold")
    gold_maintenance.rebuild_gold(spark, silver_path, root, GOLD_RUN_TIME)
    return _read_facts(spark, root)


def gold_lifecycle_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile facts, sessions and beds, and return the open stays, flagging restored records."""
    source_tables = Snapshot(spark, data_dir).gold_tables()
    root = generate_scratch_path(spark, "gold")
    gold_maintenance.adopt_gold(spark, source_tables, root, keep_copies=True)
    return gold_maintenance.repair_lifecycle(spark, root, REPAIR_TIME)


def gold_dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient dimension after applying the pending batch's SCD Type 2 changes."""
    snapshot = Snapshot(spark, data_dir)
    existing_df = snapshot.read("dim_patient")
    latest_df = dimensions.latest_per_patient(read_pending_batch(snapshot))
    changes_df = materialize(dimensions.detect_changes(latest_df, existing_df))
    merged_df = dimensions.scd2_patient(
        existing_df.distinct(), changes_df, GOLD_RUN_TIME
    )
    return _write_and_read_back(spark, "dim_patient", merged_df)


def gold_dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department dimension after inserting the pending batch's new departments."""
    snapshot = Snapshot(spark, data_dir)
    existing_df = snapshot.read("dim_department").distinct()
    merged_df = dimensions.merge_departments(existing_df, read_pending_batch(snapshot))
    return _write_and_read_back(spark, "dim_department", merged_df)


def gold_patient_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest department after upserting the pending batch."""
    snapshot = Snapshot(spark, data_dir)
    latest_df = dimensions.latest_per_patient(read_pending_batch(snapshot))
    merged_df = dimensions.upsert_patient_department(
        snapshot.read("patient_department_state"), latest_df
    )
    return _write_and_read_back(spark, "patient_department_state", merged_df)


def gold_admission_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new admission with its outcome: ``accepted`` or a rejection reason."""
    snapshot = Snapshot(spark, data_dir)
    admissions_df, _ = lifecycle.split_by_activity(read_pending_batch(snapshot))
    sessions_df = snapshot.read("open_sessions")
    beds_df = snapshot.read("bed_state")
    return lifecycle.admission_decisions(admissions_df, sessions_df, beds_df)


def gold_discharge_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stays closed by new discharges, with their length of stay."""
    return get_pending_movements(Snapshot(spark, data_dir)).matches.drop(
        "discharge_seq"
    )


def unmatched_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new discharges that match no open stay, with the reason."""
    snapshot = Snapshot(spark, data_dir)
    return lifecycle.unmatched_discharges(
        read_pending_batch(snapshot), get_pending_movements(snapshot)
    )


def gold_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open sessions after applying the pending batch."""
    movements = get_pending_movements(Snapshot(spark, data_dir))
    return _write_and_read_back(spark, "open_sessions", movements.next_sessions())


def gold_bed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupied beds after applying the pending batch."""
    return _write_and_read_back(
        spark, "bed_state", get_pending_movements(Snapshot(spark, data_dir)).next_beds()
    )


def gold_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance only the gold job's high-water mark and return the marks of all jobs."""
    silver_path, root = create_working_copy(Snapshot(spark, data_dir), ["job_marks"])
    store = gold_store(spark, root)
    with store.change("advance the mark") as stage:
        high_water_mark = marks.load_high_water(store.tables()["job_marks"].read())
        if max_timestamp := marks.get_max_timestamp(
            read_new_events(spark, silver_path, high_water_mark)
        ):
            stage("job_marks", marks.build_high_water_row(spark, max_timestamp))
    return store.tables()["job_marks"].read()


def gold_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the lifecycle invariants in the existing gold tables."""
    snapshot = Snapshot(spark, data_dir)
    sessions_df = snapshot.read("open_sessions")
    beds_df = snapshot.read("bed_state")
    return audit.find_integrity_violations(
        read_snapshot_star(spark, data_dir), sessions_df, beds_df
    )


def stays_lost_to_batching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stays per day rejected only because all of silver is processed as one batch."""
    return audit.measure_batching_losses(
        Snapshot(spark, data_dir).read("silver_events")
    )


def _read_facts(spark: SparkSession, root: str) -> DataFrame:
    return gold_tables(spark, root)["fact_patient_flow"].read_or_empty()


def _write_and_read_back(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    store = gold_store(spark, generate_scratch_path(spark, "gold"))
    with store.change(f"store {name}") as stage:
        stage(name, rows)
    return store.tables()[name].read()
