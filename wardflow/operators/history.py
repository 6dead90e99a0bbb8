"""Rebuild stays and patient history from the event log, independently of run boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.rules import is_admission, is_discharge
from wardflow.functions.times import stay_hours
from wardflow.operators.dimensions import TRACKED_ATTRIBUTES
from wardflow.operators.keyed import drop_null_keys
from wardflow.operators.lifecycle import stay_events
from wardflow.operators.running import following, previous, sum_before, with_running
from wardflow.schemas import EVENT_ORDER, PATIENT_BED_KEY, WARD_KEY


def stays_from_events(events: DataFrame) -> DataFrame:
    """Sessionize events into stays per (patient, bed). Conflicts between pairs are not checked.

    A pair has an open stay if and only if its last event was an admission. A stay therefore starts
    at each admission not directly preceded by another (including a duplicate), and ends at the next
    discharge.
    """
    timeline = with_running(
        stay_events(events).select(
            *PATIENT_BED_KEY, *WARD_KEY, "activity_type", *EVENT_ORDER
        ),
        PATIENT_BED_KEY,
        EVENT_ORDER,
        was_open=previous(is_admission()),
        discharge_time=following(F.when(is_discharge(), F.col("activity_time"))),
    )
    return timeline.filter(
        is_admission() & ~F.coalesce("was_open", F.lit(False))
    ).select(
        F.col("seq").alias("admission_seq"),
        *PATIENT_BED_KEY,
        "department",
        "hospital_id",
        F.col("activity_time").alias("admission_time"),
        "discharge_time",
        stay_hours("activity_time", "discharge_time").alias("length_of_stay_hours"),
    )


def patient_history(events: DataFrame) -> DataFrame:
    """Build SCD Type 2 history by event time, with a new version for each gender or age change."""
    partition_keys = ["patient_id"]
    attributes = F.struct(*TRACKED_ATTRIBUTES)
    patient_events = drop_null_keys(events, partition_keys).select(
        *partition_keys, *TRACKED_ATTRIBUTES, *EVENT_ORDER
    )
    lagged = with_running(
        patient_events, partition_keys, EVENT_ORDER, before=previous(attributes)
    )
    versions = with_running(
        lagged.filter(~attributes.eqNullSafe(F.col("before"))).drop("before"),
        partition_keys,
        EVENT_ORDER,
        earlier_versions=sum_before(F.lit(1)),
        effective_to=following(F.col("activity_time")),
    )
    return versions.select(
        *partition_keys,
        (F.col("earlier_versions") + 1).alias("version_no"),
        *TRACKED_ATTRIBUTES,
        F.col("activity_time").alias("effective_from"),
        "effective_to",
        F.isnull("effective_to").alias("is_current"),
    )
