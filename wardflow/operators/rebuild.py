"""Full rebuild of the star schema from the complete event history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.keys import patient_key, row_hash, ward_key
from wardflow.functions.rules import is_admission
from wardflow.operators.dimensions import TRACKED_ATTRIBUTES
from wardflow.operators.facts import with_fact_columns
from wardflow.operators.history import patient_history
from wardflow.operators.keyed import latest_per_key, drop_null_keys
from wardflow.operators.strict_replay import replay_lifecycle
from wardflow.operators.temporal import asof_join
from wardflow.schemas import DIM_PATIENT, FACT_PATIENT_FLOW, WARD_KEY


def patient_versions(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 patient dimension by event time, excluding zero-duration versions."""
    versions = patient_history(events).filter(
        ~F.equal_null("effective_from", "effective_to")
    )
    keys = {
        "_hash": row_hash(*TRACKED_ATTRIBUTES),
        "surrogate_key": patient_key("effective_from"),
    }
    return versions.withColumns(keys).select(DIM_PATIENT.names)


def stays_with_wards(events: DataFrame) -> DataFrame:
    """Derive stays by strict replay and add the ``department_sk`` of each admission.

    A patient's stays with the same admission time would share a fact key, so only the last is kept.
    """
    dedup_keys = ["patient_id", "admission_time"]
    stays = latest_per_key(replay_lifecycle(events), dedup_keys, ["admission_seq"])
    wards = drop_null_keys(events.filter(is_admission()), WARD_KEY).select(
        F.col("seq").alias("admission_seq"), ward_key().alias("department_sk")
    )
    return stays.join(wards.distinct(), "admission_seq", "left")


def facts_as_of_admission(
    stays: DataFrame, versions: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one fact row per stay, referencing the patient version valid at admission."""
    keys = versions.selectExpr(
        "patient_id", "effective_from", "surrogate_key AS patient_sk"
    )
    time_cols = "admission_time", "effective_from"
    joined = asof_join(
        stays, keys, ["patient_id"], *time_cols, forward=False, inclusive=True
    )
    return with_fact_columns(joined, run_time).select(FACT_PATIENT_FLOW.names)
