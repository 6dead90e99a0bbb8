"""Update the patient and ward dimensions from a batch of events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.functions.keys import patient_key, row_hash, ward_key
from wardflow.functions.times import timestamp_literal
from wardflow.operators.keyed import latest_per_key, lookup
from wardflow.operators.merges import insert_missing

# A change in any of these columns creates a new SCD Type 2 version of the patient.
TRACKED_ATTRIBUTES = ["gender", "age"]


def latest_per_patient(batch: DataFrame) -> DataFrame:
    """Return each patient's latest event of any activity type, with its attributes and ward."""
    events = batch.select(
        "patient_id", *TRACKED_ATTRIBUTES, *schemas.WARD_KEY, *schemas.EVENT_ORDER
    )
    return latest_per_key(events, ["patient_id"], schemas.EVENT_ORDER)


def current_rows(dimension: DataFrame) -> DataFrame:
    return dimension.filter("is_current")


def current_patient_keys(dim_patient: DataFrame) -> DataFrame:
    """Return each patient's current ``patient_sk``, taking the maximum if bad runs left several."""
    by_patient = current_rows(dim_patient).groupBy("patient_id")
    return by_patient.agg(F.max("surrogate_key").alias("patient_sk"))


def detect_changes(latest_events: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Return new or changed patients: those with no current version matching their attributes."""
    incoming = latest_events.select("patient_id", *TRACKED_ATTRIBUTES)
    current = current_rows(dim_patient).select(
        F.col("patient_id").alias("known_id"), "_hash"
    )
    # The hash is wider than the rest of the row, so add it only after the shuffle.
    new_hash = row_hash(*TRACKED_ATTRIBUTES)
    is_unchanged = (F.col("patient_id") == F.col("known_id")) & (
        new_hash == F.col("_hash")
    )
    changed = incoming.join(current.distinct().hint("merge"), is_unchanged, "left_anti")
    return changed.withColumn("_hash", new_hash)


def scd2_patient(
    dim_patient: DataFrame,
    changes: DataFrame,
    run_time: datetime,
    *,
    keep_others: bool = True
) -> DataFrame:
    """Apply an SCD Type 2 merge: expire each changed patient's current versions and add a new one.

    A version from an earlier run with the same run time would have a colliding key and an empty
    validity interval, so it is replaced instead of expired. If ``keep_others`` is false, patients
    not in ``changes`` are omitted.
    """
    run_ts = timestamp_literal(run_time)
    new_versions = changes.withColumns(
        {
            "effective_from": run_ts,
            "effective_to": F.lit(None).cast("timestamp"),
            "is_current": F.lit(True),
            "surrogate_key": patient_key(run_ts),
        }
    )
    changed_patients = changes.select(
        "patient_id", F.lit(True).alias("is_changed")
    ).hint("merge")
    is_changed = F.isnotnull("is_changed")
    should_expire = F.col("is_current") & is_changed
    existing_versions = (
        lookup(
            dim_patient,
            changed_patients,
            ["patient_id"],
            "left" if keep_others else "inner",
        )
        .filter(
            ~F.col("surrogate_key").eqNullSafe(F.when(is_changed, patient_key(run_ts)))
        )
        .withColumns(
            {
                "effective_to": F.when(should_expire, run_ts).otherwise(
                    F.col("effective_to")
                ),
                "is_current": F.col("is_current") & ~should_expire,
            }
        )
    )
    return existing_versions.drop("is_changed").unionByName(new_versions)


def distinct_departments(batch: DataFrame) -> DataFrame:
    """Return the batch's distinct wards with surrogate keys. Spelling is not normalized."""
    wards = (
        batch.select(schemas.WARD_KEY)
        .distinct()
        .withColumn("surrogate_key", ward_key())
    )
    return wards.select(schemas.DIM_DEPARTMENT.names)


def merge_departments(dim_department: DataFrame, batch: DataFrame) -> DataFrame:
    """Add new wards to the insert-only dimension. A ward with a null key column is added only once."""
    return insert_missing(dim_department, distinct_departments(batch), schemas.WARD_KEY)


def upsert_patient_department(
    state: DataFrame, latest_events: DataFrame, *, keep_others: bool = True
) -> DataFrame:
    """Upsert each patient's last known ward. An older event never overwrites a newer stored one.

    ``latest_events`` has one row per patient, as returned by :func:`latest_per_patient`. If
    ``keep_others`` is false, patients not in ``latest_events`` are omitted.
    """
    existing = state.withColumn("is_new", F.lit(False))
    combined = existing.unionByName(
        latest_events.select(state.columns).withColumn("is_new", F.lit(True))
    )
    order_by = ["activity_time", "is_new"]
    merged = latest_per_key(
        combined, ["patient_id"], order_by, has_event=F.max("is_new")
    )
    return (merged if keep_others else merged.filter("has_event")).select(state.columns)
