"""Gold-layer audits: check constraints the tables do not enforce and compare run results."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.analytics.star import Star
from wardflow.functions.times import utc_date
from wardflow.operators.dimensions import current_rows
from wardflow.operators.keyed import anti_join
from wardflow.operators.lifecycle import split_by_activity, valid_admissions
from wardflow.operators.marks import INITIAL_MARK, since_high_water
from wardflow.operators.strict_replay import replay_lifecycle
from wardflow.schemas import OPEN_SESSIONS
from wardflow.sources.tables import create_empty_df


def find_integrity_violations(
    star: Star, sessions: DataFrame, bed_state: DataFrame
) -> DataFrame:
    """Return one row per violated integrity ``rule`` and affected stay, patient or bed."""
    fact = star.fact_patient_flow
    open_stays = fact.filter("is_currently_admitted")
    patient_versions = star.dim_patient.withColumnRenamed("surrogate_key", "patient_sk")
    wards = star.dim_department.withColumnRenamed("surrogate_key", "department_sk")
    beds = bed_state.withColumnRenamed("occupied_since", "admission_time")
    stay_join_keys = ["bed_id", "admission_time"]

    violations_by_subject = {
        "fact_key": {
            "repeated_fact": _find_duplicate_keys(fact, "fact_key"),
            "unknown_patient": anti_join(fact, patient_versions, ["patient_sk"]),
            "unknown_department": anti_join(fact, wards, ["department_sk"]),
            "negative_stay": fact.filter(
                F.col("discharge_time") < F.col("admission_time")
            ),
            "fact_without_session": anti_join(open_stays, sessions, stay_join_keys),
        },
        "patient_id": {
            "several_current_versions": _find_duplicate_keys(
                current_rows(patient_versions), "patient_id"
            ),
            "patient_in_several_beds": _find_keys_with_multiple_values(
                sessions, "patient_id", "bed_id"
            ),
            "session_without_fact": anti_join(sessions, open_stays, stay_join_keys),
            "session_without_bed": anti_join(sessions, beds, OPEN_SESSIONS.names),
        },
        "bed_id": {
            "bed_with_several_patients": _find_keys_with_multiple_values(
                beds, "bed_id", "patient_id"
            ),
            "bed_without_session": anti_join(beds, sessions, OPEN_SESSIONS.names),
        },
    }
    violations = [
        df.select(F.lit(rule).alias("rule"), F.col(subject_col).alias("subject"))
        for subject_col, violations_by_rule in violations_by_subject.items()
        for rule, df in violations_by_rule.items()
    ]
    return reduce(DataFrame.union, violations).filter(F.isnotnull("subject")).distinct()


def measure_batching_losses(events: DataFrame) -> DataFrame:
    """Compare daily stay counts from a single gold batch with an event-by-event replay.

    A run assigns each bed at most once, so larger batches reject more valid admissions. The
    day-over-day growth of ``lost_stays`` indicates how often the gold job needs to run.
    """
    empty_state = create_empty_df(events.sparkSession, OPEN_SESSIONS)
    admissions, _ = split_by_activity(since_high_water(events, INITIAL_MARK))
    batch_stays = valid_admissions(admissions, empty_state, empty_state).withColumn(
        "is_strict", F.lit(False)
    )
    strict_stays = replay_lifecycle(events).withColumnRenamed("admission_seq", "seq")
    is_strict = F.col("is_strict")
    stays = (
        batch_stays.unionByName(
            strict_stays.withColumn("is_strict", F.lit(True)).select(
                batch_stays.columns
            )
        )
        .groupBy("seq", utc_date("admission_time").alias("admission_date"))
        .agg(
            F.bool_or(is_strict).alias("in_strict"),
            F.bool_or(~is_strict).alias("in_batch"),
        )
    )
    return stays.groupBy("admission_date").agg(
        F.count_if("in_strict").alias("strict_stays"),
        F.count_if("in_batch").alias("batch_stays"),
        F.count_if(~F.col("in_batch")).alias("lost_stays"),
    )


def count_table_changes(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's distinct row count in ``after`` and its added and removed row counts.

    Rows are compared by a 128-bit hash of all columns to avoid shuffling full rows.
    """

    def count_changes(table_name: str) -> DataFrame:
        is_new = F.col("_is_new")
        in_before = F.col("_was_there")
        in_after = F.col("_is_there")
        return (
            before[table_name]
            .withColumn("_is_new", F.lit(False))
            .unionByName(after[table_name].withColumn("_is_new", F.lit(True)))
            .groupBy(_hash_columns(before[table_name].columns))
            .agg(
                F.bool_or(~is_new).alias("_was_there"),
                F.bool_or(is_new).alias("_is_there"),
            )
            .agg(
                F.lit(table_name).alias("table_name"),
                F.count_if(in_after).alias("row_count"),
                F.count_if(~in_before).alias("rows_added"),
                F.count_if(~in_after).alias("rows_removed"),
            )
        )

    return reduce(DataFrame.unionByName, map(count_changes, before))


def _hash_columns(columns: Sequence[str]) -> list[Column]:
    """Return two differently seeded hashes, including null flags because xxhash64 skips nulls."""
    null_flags = [F.isnull(name) for name in columns]
    return [
        F.xxhash64(F.lit(seed), *null_flags, *columns).alias(f"_half_{seed}")
        for seed in (1, 2)
    ]


def _find_duplicate_keys(df: DataFrame, key_col: str) -> DataFrame:
    return df.groupBy(key_col).count().filter(F.col("count") > 1)


def _find_keys_with_multiple_values(
    df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return the keys that have more than one distinct non-null value."""
    flagged_keys = df.groupBy(key_col).agg(
        (F.min(value_col) < F.max(value_col)).alias("has_several")
    )
    return flagged_keys.filter("has_several").select(key_col)
