"""KPIs computed directly, through published SQL views, and end to end from the broker."""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardflow.analytics import kpis
from wardflow.analytics.cube import kpi_cube
from wardflow.analytics.star import STAR_TABLES
from wardflow.jobs.gold import run_gold
from wardflow.jobs.gold_maintenance import adopt_gold
from wardflow.jobs.lakehouse import Lakehouse
from wardflow.jobs.serving import Serving
from wardflow.plans import timeline
from wardflow.plans.workspace import (
    LIVE_TRIGGER,
    SimulatedCrash,
    generate_database_name,
    read_snapshot_star,
    create_working_copy,
)
from wardflow.sources.broker import ARCHIVE
from wardflow.sources.layers import GoldTables, gold_store
from wardflow.sources.runs import RunStore
from wardflow.sources.scratch import generate_scratch_path
from wardflow.sources.snapshot import Snapshot
from wardflow.sources.tables import Table
from wardflow.streaming.replay import deliver, get_evenly_spaced_cutoffs


def bed_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open stays as a percentage of distinct beds ever used, by gender."""
    return kpis.BED_OCCUPANCY.compute(read_snapshot_star(spark, data_dir))


def bed_occupancy_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open stays as a percentage of distinct beds ever used, by department."""
    return kpis.BED_OCCUPANCY_BY_DEPARTMENT.compute(read_snapshot_star(spark, data_dir))


def bed_turnover_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of stays per bed used, by gender."""
    return kpis.BED_TURNOVER_RATE.compute(read_snapshot_star(spark, data_dir))


def patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count currently admitted patients by gender."""
    return kpis.PATIENT_DEMOGRAPHICS.compute(read_snapshot_star(spark, data_dir))


def avg_treatment_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average length of completed stays in hours, by department and gender."""
    return kpis.AVG_TREATMENT_DURATION.compute(read_snapshot_star(spark, data_dir))


def patient_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions by date and gender."""
    return kpis.PATIENT_VOLUME_TREND.compute(read_snapshot_star(spark, data_dir))


def department_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count currently admitted patients by department and gender."""
    return kpis.DEPARTMENT_INFLOW.compute(read_snapshot_star(spark, data_dir))


def overstay_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients with a completed stay of over 50 hours, by department and gender."""
    return kpis.OVERSTAY_PATIENTS.compute(read_snapshot_star(spark, data_dir))


def kpi_cube_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all stays into a KPI cube over hospital, department and gender."""
    return kpi_cube(read_snapshot_star(spark, data_dir))


def serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the star schema as a SQL client would, via typed tables over the gold directories."""
    snapshot_gold = Snapshot(spark, data_dir).gold_tables()
    gold_root = generate_scratch_path(spark, "gold")
    adopt_gold(spark, snapshot_gold, gold_root, STAR_TABLES, keep_copies=True)
    serving = Serving(spark, generate_database_name(), gold_store(spark, gold_root))
    serving.publish_tables(generate_scratch_path(spark, "catalog"))
    return serving.star()


def serving_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full dashboard from the seven published KPI views."""
    return _publish_serving_layer(
        spark, Snapshot(spark, data_dir).gold_tables()
    ).dashboard()


def serving_refresh_after_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard from views published before a gold run and refreshed after it."""
    silver_path, gold_root = create_working_copy(Snapshot(spark, data_dir))
    serving = _publish_serving_layer(spark, gold_store(spark, gold_root))
    run_gold(spark, silver_path, gold_root, timeline.GOLD_RUN_TIME)
    serving.refresh()
    return serving.dashboard()


def serving_reads_during_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the dashboard during a gold run, after a simulated crash, and after the retry."""
    silver_path, gold_root = create_working_copy(Snapshot(spark, data_dir))
    serving = _publish_serving_layer(spark, gold_store(spark, gold_root))
    run_time = timeline.GOLD_RUN_TIME
    history_path = generate_scratch_path(spark, "dashboard_history")

    def record_then_crash(table_name: str) -> None:
        if table_name == "dim_patient":
            serving.record_dashboard(history_path, run_time, "running")
            raise SimulatedCrash

    with suppress(SimulatedCrash):
        run_gold(spark, silver_path, gold_root, run_time, after_write=record_then_crash)
        # Only reached if there are no new events, in which case the mid-run callback never fires.
        serving.record_dashboard(history_path, run_time, "running")
    replace(serving, spark=spark.newSession()).record_dashboard(
        history_path, run_time, "crashed"
    )
    run_gold(spark, silver_path, gold_root, run_time)
    serving.refresh()
    return (
        serving.record_dashboard(history_path, run_time, "finished")
        .read()
        .drop("refreshed_at")
    )


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the broker messages through every layer and return the average length of stay."""
    lakehouse = _create_lakehouse(
        spark, Snapshot(spark, data_dir).table("broker_messages").path
    )
    serving = lakehouse.run_once(timeline.END_TO_END_RUN_TIME)
    return serving.read(kpis.AVG_TREATMENT_DURATION.view_name)


def end_to_end_live(
    spark: SparkSession, data_dir: str, refreshes: int = 2
) -> DataFrame:
    """Return the dashboard results recorded at each refresh during streaming ingestion.

    The bronze and silver streams run continuously. Broker messages are replayed in batches, and
    after each batch the gold job runs concurrently with the streams. The views are queried while
    the job is ``running`` and again once it has ``finished``.
    """
    messages = Snapshot(spark, data_dir).read("broker_messages")
    topic_path = generate_scratch_path(spark, "topic")
    history_path = generate_scratch_path(spark, "dashboard_history")
    run_times = get_evenly_spaced_cutoffs(messages, refreshes)
    Table(spark, topic_path, messages.schema).create_if_absent()
    lakehouse = _create_lakehouse(spark, topic_path)

    def record_mid_run(run_time: datetime, table_name: str) -> None:
        if table_name == "dim_patient":
            lakehouse.serving.record_dashboard(history_path, run_time, "running")

    with lakehouse.live(LIVE_TRIGGER) as pipeline:
        for batch_index in deliver(messages, run_times[:-1], topic_path):
            pipeline.catch_up()
            serving = pipeline.refresh(
                run_times[batch_index], partial(record_mid_run, run_times[batch_index])
            )
            history_table = serving.record_dashboard(
                history_path, run_times[batch_index], "finished"
            )
    return history_table.read()


def _publish_serving_layer(spark: SparkSession, gold: RunStore | GoldTables) -> Serving:
    return Serving(spark, generate_database_name(), gold).publish(
        generate_scratch_path(spark, "catalog")
    )


def _create_lakehouse(spark: SparkSession, topic: str) -> Lakehouse:
    root = generate_scratch_path(spark, "lakehouse")
    return Lakehouse(spark, ARCHIVE, {"path": topic}, root, generate_database_name())
