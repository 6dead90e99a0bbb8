"""Incrementally compute the next gold state from the current state and a batch of events."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.keys import pack_keys, unpack_keys
from wardflow.operators import dimensions, facts, lifecycle
from wardflow.operators.cleaning import with_patient
from wardflow.operators.keyed import split_by_possible_match
from wardflow.operators.merges import upsert
from wardflow.schemas import FACT_KEYS
from wardflow.session import run_in_parallel
from wardflow.sources.scratch import Stage, checkpoint_stage

State = Mapping[str, DataFrame]
# Reads the named table's rows for the given patients. The result may include other rows too.
PatientReader = Callable[[str, DataFrame], DataFrame]


@dataclass(frozen=True)
class GoldStep:
    """Updated open sessions and bed state, keyed by table name, plus the opened and closed stays."""

    state: State
    opened: DataFrame
    closed: DataFrame

    def touches(self, fact: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``fact`` into rows whose key may match an opened or closed stay, and the rest."""
        keys = self.opened.select("fact_key").union(self.closed.select("fact_key"))
        return split_by_possible_match(fact, keys, ["fact_key"])

    def merge_into(self, fact: DataFrame) -> DataFrame:
        """Merge opened and closed stays into ``fact``, either the full table or its affected rows."""
        stays = facts.insert_facts(
            pack_keys(fact, FACT_KEYS), pack_keys(self.opened, FACT_KEYS)
        )
        stays = facts.update_facts(stays, pack_keys(self.closed, ["fact_key"]))
        return unpack_keys(stays, FACT_KEYS)

    def changed_stays(self, fact: DataFrame) -> DataFrame:
        """Return the fact rows this step inserts or closes, with ``is_new`` marking the inserts."""
        candidates, _ = self.touches(fact)
        existing = candidates.distinct().withColumn("is_new", F.lit(False))
        step = replace(self, opened=self.opened.withColumn("is_new", F.lit(True)))
        merged = step.merge_into(existing)
        # Inserted stays always have new keys, so only existing rows need to be compared.
        return merged.filter("is_new").unionByName(
            merged.filter("NOT is_new").subtract(existing)
        )


def gold_step(
    state: State,
    events: DataFrame,
    run_time: datetime,
    stage: Stage = checkpoint_stage,
    read_patients: PatientReader | None = None,
) -> GoldStep:
    """Apply ``events`` to ``state``, which holds both dimensions and the three state tables.

    All outputs are derived from the state before this step. Each updated table and each reused
    intermediate result is passed to ``stage`` once, which checkpoints it by default. In the two
    tables that cover every known patient, only the batch's patients are updated. If
    ``read_patients`` is given, it supplies those rows and ``state`` may omit both tables.

    Joins on patients, beds and stays use sort-merge hints. These tables are much smaller on disk
    than in memory, so Spark would otherwise broadcast them and exhaust driver memory.
    """

    def prefilter_state(table_name: str, patients: DataFrame) -> DataFrame:
        return split_by_possible_match(state[table_name], patients, ["patient_id"])[0]

    batch = with_patient(events)
    (dim_patient, patient_departments), dim_department, movements = run_in_parallel(
        batch.sparkSession,
        lambda: _update_patients(
            read_patients or prefilter_state, batch, run_time, stage
        ),
        lambda: _update_wards(state, batch, stage),
        lambda: lifecycle.apply_batch(
            batch, state["open_sessions"], state["bed_state"], stage
        ),
    )

    def build_new_stays() -> DataFrame:
        stays = facts.open_fact_rows(movements.accepted, run_time)
        return facts.enrich_facts(
            stays, patient_departments, dim_patient, dim_department
        )

    opened, closed, open_sessions, bed_state = run_in_parallel(
        batch.sparkSession,
        lambda: stage("opened", build_new_stays()),
        lambda: stage("closed", facts.close_fact_rows(movements.matches, run_time)),
        lambda: stage("open_sessions", movements.next_sessions()),
        lambda: stage("bed_state", movements.next_beds()),
    )
    return GoldStep(
        {"open_sessions": open_sessions, "bed_state": bed_state}, opened, closed
    )


def _update_patients(
    read_patients: PatientReader, batch: DataFrame, run_time: datetime, stage: Stage
) -> list[DataFrame]:
    """Return SCD2 versions and last wards for the batch's patients, staging only changed rows."""
    latest_events = stage("latest_events", dimensions.latest_per_patient(batch))

    def update_versions() -> DataFrame:
        existing = read_patients("dim_patient", latest_events)
        current = stage("current_versions", dimensions.current_rows(existing))
        changes = stage(
            "patient_changes", dimensions.detect_changes(latest_events, current)
        )
        merged = dimensions.scd2_patient(current, changes, run_time, keep_others=False)
        staged = stage("dim_patient", merged)
        prior_versions = upsert(
            current.hint("merge"), staged.filter("NOT is_current"), ["surrogate_key"]
        )
        return prior_versions.unionByName(dimensions.current_rows(staged))

    def update_last_wards() -> DataFrame:
        table_name = "patient_department_state"
        existing = read_patients(table_name, latest_events)
        return stage(
            table_name,
            dimensions.upsert_patient_department(
                existing, latest_events, keep_others=False
            ),
        )

    return run_in_parallel(batch.sparkSession, update_versions, update_last_wards)


def _update_wards(state: State, batch: DataFrame, stage: Stage) -> DataFrame:
    return stage(
        "dim_department", dimensions.merge_departments(state["dim_department"], batch)
    )
