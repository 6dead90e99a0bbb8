"""Incremental load of the gold layer."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.times import timestamp_literal, utc_date
from wardflow.operators import marks
from wardflow.operators.cleaning import with_patient
from wardflow.operators.gold_step import gold_step
from wardflow.operators.keyed import split_by_possible_match
from wardflow.schemas import FACT_LOCATOR
from wardflow.sources import files
from wardflow.sources.layers import (
    BY_ACTIVITY_DATE,
    STATE_TABLES,
    UNVERIFIED_FACTS,
    gold_store,
    silver_events_table,
)
from wardflow.sources.runs import RunStage, RunStore, WriteListener


def run_gold(
    spark: SparkSession,
    silver_path: str,
    gold_root: str,
    run_time: datetime | None = None,
    *,
    received_until: datetime | None = None,
    after_write: WriteListener | None = None,
) -> bool:
    """Merge silver events after the high-water mark into the gold tables under ``gold_root``.

    Missing tables are treated as empty and created. The high-water mark is written last, and only
    then does the run become visible to readers, so a crashed run can be retried. Returns whether
    there were new events; if not, nothing is written.

    ``run_time`` (default: now) timestamps new versions and changed stays. ``received_until``
    excludes later arrivals, so a backlog can be processed in steps. ``after_write`` is called
    after each table is written.
    """
    run_time = run_time or datetime.now(UTC)
    files.require_disjoint_paths(spark, silver=silver_path, gold=gold_root)
    store = gold_store(spark, gold_root, after_write)
    with store.change(f"gold run {run_time}") as stage:
        high_water = marks.load_high_water(store.tables()["job_marks"].read_or_empty())
        batch = read_new_events(spark, silver_path, high_water, received_until)
        next_high_water = marks.get_max_timestamp(batch)
        if next_high_water is not None:
            stage_gold_step(store, batch, run_time, stage)
            stage("job_marks", marks.build_high_water_row(spark, next_high_water))
    return next_high_water is not None


def read_new_events(
    spark: SparkSession,
    silver_path: str,
    high_water: datetime,
    received_until: datetime | None = None,
) -> DataFrame:
    """Read events after ``high_water`` that have a patient, pruning earlier date partitions.

    The file listing is fixed here, so every step of a run sees the same rows while silver grows.
    """
    predicate = F.col(BY_ACTIVITY_DATE.column) >= utc_date(
        timestamp_literal(high_water)
    )
    if received_until:
        predicate &= F.col("received_at") <= timestamp_literal(received_until)
    events = silver_events_table(spark, silver_path).read(predicate)
    return with_patient(marks.since_high_water(events, high_water))


def stage_gold_step(
    store: RunStore, batch: DataFrame, run_time: datetime, stage: RunStage
) -> None:
    """Stage the changes from ``batch`` to the dimension, state and fact tables.

    A stay is looked up in its own admission-date partition and in any partition known to hold an
    imported fact with the same key. No other fact partitions are read or written, and unaffected
    stays in those partitions are copied without a shuffle.
    """
    gold = store.tables()

    def read_patients(name: str, patients: DataFrame) -> DataFrame:
        return gold[name].read_near(patients, ["patient_id"])

    state = {
        name: gold[name].read_or_empty() for name in STATE_TABLES if not gold[name].key
    }
    step = gold_step(state, batch, run_time, stage, read_patients)

    changed = step.opened.select(FACT_LOCATOR.names).union(
        step.closed.select(FACT_LOCATOR.names)
    )
    unverified = gold[UNVERIFIED_FACTS].read_or_empty()
    candidates, _ = split_by_possible_match(changed, unverified, ["fact_key"])
    unverified_matches = unverified.join(
        candidates.hint("merge"), "fact_key", "left_semi"
    )
    existing_facts = gold["fact_patient_flow"].read_partitions_of(
        changed.union(unverified_matches)
    )
    affected_facts, unaffected_facts = step.touches(existing_facts)
    stage(
        "fact_patient_flow", step.merge_into(affected_facts), carried=unaffected_facts
    )
