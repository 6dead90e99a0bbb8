"""Accumulating snapshot fact table: rows are inserted at admission and updated at discharge."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.keys import pack_keys, patient_key, unpack_keys
from wardflow.functions.times import timestamp_literal, stay_hours, utc_date
from wardflow.operators.dimensions import current_patient_keys
from wardflow.operators.keyed import lookup, split_by_possible_match
from wardflow.operators.merges import insert_missing, update_matching
from wardflow.schemas import FACT_LOCATOR, FACT_PATIENT_FLOW, WARD_KEY


def open_fact_rows(admissions: DataFrame, run_time: datetime) -> DataFrame:
    """Build an open stay per accepted admission, with ``patient_id`` instead of dimension keys."""
    stays = admissions.select("patient_id", "bed_id", "admission_time")
    return with_fact_columns(
        stays.withColumn("discharge_time", F.lit(None).cast("timestamp")), run_time
    )


def close_fact_rows(matches: DataFrame, run_time: datetime) -> DataFrame:
    """Build a closed stay per fact key, using the earliest discharge of concurrent bed sessions."""
    by_stay = matches.groupBy("patient_id", "admission_time")
    closed_stays = by_stay.agg(F.min("discharge_time").alias("discharge_time"))
    return with_fact_columns(closed_stays, run_time).drop("patient_id")


def enrich_facts(
    new_stays: DataFrame,
    patient_departments: DataFrame,
    dim_patient: DataFrame,
    dim_department: DataFrame,
) -> DataFrame:
    """Look up the keys of each patient's current version and last known ward (null if unmatched)."""
    wards, _ = split_by_possible_match(
        patient_departments.select("patient_id", *WARD_KEY), new_stays, ["patient_id"]
    )
    versions, _ = split_by_possible_match(dim_patient, new_stays, ["patient_id"])
    patients = wards.join(current_patient_keys(versions), "patient_id", "full")
    ward_keys = dim_department.groupBy(WARD_KEY).agg(
        F.max("surrogate_key").alias("department_sk")
    )
    enriched = lookup(new_stays, patients.hint("merge"), ["patient_id"])
    return lookup(enriched, ward_keys, WARD_KEY).select(FACT_PATIENT_FLOW.names)


def insert_facts(fact: DataFrame, new_stays: DataFrame) -> DataFrame:
    """Insert new stays, skipping any whose ``fact_key`` already exists."""
    return insert_missing(fact, new_stays, ["fact_key"])


def update_facts(fact: DataFrame, closed_stays: DataFrame) -> DataFrame:
    """Update facts with discharge details, ignoring closed stays that have no matching fact."""
    updates = closed_stays.select(
        "fact_key",
        "discharge_time",
        "length_of_stay_hours",
        "is_currently_admitted",
        "event_ingestion_time",
    )
    return update_matching(fact, updates.hint("merge"), ["fact_key"])


def superseded_patient_keys(dim_patient: DataFrame) -> DataFrame:
    """Map each expired ``patient_sk`` to the patient's ``current_sk``, where one exists."""
    expired = dim_patient.filter(~F.col("is_current")).select(
        "surrogate_key", "patient_id"
    )
    joined = lookup(
        expired.distinct(), current_patient_keys(dim_patient), ["patient_id"], "inner"
    )
    return joined.select(
        F.col("surrogate_key").alias("patient_sk"),
        F.col("patient_sk").alias("current_sk"),
    )


def rekey_facts(fact: DataFrame, key_mapping: DataFrame) -> DataFrame:
    """Replace each superseded ``patient_sk`` with the key of the current version."""
    joined = lookup(fact, key_mapping, ["patient_sk"])
    return joined.withColumn("patient_sk", F.coalesce("current_sk", "patient_sk")).drop(
        "current_sk"
    )


def with_patient_id(fact: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Add ``patient_id`` from the patient version each fact references (null if unmatched)."""
    versions = dim_patient.select(
        F.col("surrogate_key").alias("patient_sk"), "patient_id"
    )
    return lookup(fact, versions.distinct(), ["patient_sk"])


def find_unverified_facts(fact: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Return the locator columns of facts whose key cannot be verified against their admission date.

    Any patient id that reproduces the fact key verifies its date, so a short hash is sufficient as
    the join key for patient versions. A hash collision causes at worst a false positive.
    """

    def hash_key(df: DataFrame, key: str) -> DataFrame:
        return df.withColumn(key, F.when(F.isnotnull(key), F.xxhash64(key)))

    versions = hash_key(dim_patient, "surrogate_key").hint("merge")
    joined = with_patient_id(
        pack_keys(hash_key(fact, "patient_sk"), ["fact_key"]), versions
    )
    key_matches = F.col("fact_key").eqNullSafe(patient_key("admission_time"))
    date_matches = F.col("admission_date").eqNullSafe(utc_date("admission_time"))
    unverified = unpack_keys(joined, ["fact_key"]).filter(~(key_matches & date_matches))
    return unverified.select(FACT_LOCATOR.names)


def with_fact_columns(stays: DataFrame, run_time: datetime) -> DataFrame:
    """Add the fact columns derived from a stay's patient id and timestamps."""
    return stays.withColumns(
        {
            "fact_key": patient_key("admission_time"),
            "admission_date": utc_date("admission_time"),
            "length_of_stay_hours": stay_hours("admission_time", "discharge_time"),
            "is_currently_admitted": F.isnull("discharge_time"),
            "event_ingestion_time": timestamp_literal(run_time),
        }
    )
