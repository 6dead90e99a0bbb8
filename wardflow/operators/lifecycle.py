"""Stay lifecycle rules: validate a batch's admissions and match its discharges to open stays.

A batch is processed as a set. Admissions are validated against the patient and bed state from
before the batch, so a released bed can only be reassigned in a later batch. Discharges are matched
against both stored and newly accepted stays. :mod:`wardflow.operators.strict_replay` applies the
rules event by event.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions import rules
from wardflow.functions.times import stay_hours
from wardflow.operators.keyed import (
    earliest_per_key,
    flag_matches,
    lookup,
    drop_null_keys,
    anti_join,
    prefiltered_anti_join,
)
from wardflow.operators.temporal import asof_join
from wardflow.schemas import BED_STATE, OPEN_SESSIONS, PATIENT_BED_KEY
from wardflow.sources.scratch import Stage, checkpoint_stage, materialize

_ADMISSION_ORDER = ["admission_time", "seq"]


@dataclass(frozen=True)
class LifecycleChanges:
    """Changes to patient and bed state produced by one batch.

    ``sessions`` holds the stored and newly accepted sessions, each with its matching discharge,
    if any. ``beds`` holds the bed occupancies before those discharges are applied.
    """

    accepted: DataFrame
    sessions: DataFrame
    beds: DataFrame

    @property
    def matches(self) -> DataFrame:
        return self.sessions.filter(F.isnotnull("discharge_time"))

    def next_sessions(self) -> DataFrame:
        return close_sessions(self.sessions)

    def next_beds(self) -> DataFrame:
        return release_beds(self.beds, self.matches)


def apply_batch(
    batch: DataFrame,
    sessions: DataFrame,
    beds: DataFrame,
    stage: Stage = checkpoint_stage,
) -> LifecycleChanges:
    """Validate a batch's admissions against the stored state, then match its discharges."""
    admissions, discharges = split_by_activity(batch)
    accepted = stage("accepted", valid_admissions(admissions, sessions, beds))
    matched = stage(
        "matched", match_discharges(discharges, open_sessions(sessions, accepted))
    )
    return LifecycleChanges(accepted, matched, occupy_beds(beds, accepted))


def stay_events(events: DataFrame) -> DataFrame:
    """Return the admissions and discharges with non-null patient and bed IDs."""
    return drop_null_keys(events, PATIENT_BED_KEY).filter(
        rules.is_admission() | rules.is_discharge()
    )


def split_by_activity(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stay events into admissions (``admission_time``) and discharges (``discharge_time``)."""
    valid = stay_events(events)
    time = F.col("activity_time")
    admissions = valid.filter(rules.is_admission())
    discharges = valid.filter(rules.is_discharge())
    return (
        admissions.select("seq", *PATIENT_BED_KEY, time.alias("admission_time")),
        discharges.select("seq", *PATIENT_BED_KEY, time.alias("discharge_time")),
    )


def dedup_admissions(admissions: DataFrame) -> DataFrame:
    """Deduplicate admissions, keeping the message with the lowest ``seq``."""
    return admissions.groupBy(OPEN_SESSIONS.names).agg(F.min("seq").alias("seq"))


def valid_admissions(
    admissions: DataFrame, sessions: DataFrame, beds: DataFrame
) -> DataFrame:
    """Return the admissions that open a stay, at most one per patient and one per bed."""
    *_, accepted = _apply_admission_checks(admissions, sessions, beds).values()
    return accepted


def admission_decisions(
    admissions: DataFrame, sessions: DataFrame, beds: DataFrame
) -> DataFrame:
    """Label each distinct admission with its ``outcome``: the check it failed, or ``accepted``."""
    admissions = materialize(admissions)
    deduped = dedup_admissions(admissions)
    passed_by_check = {
        "duplicate": deduped,
        **_apply_admission_checks(deduped, sessions, beds),
    }
    stages = [
        stage.withColumn("checks_passed", F.lit(index))
        for index, stage in enumerate([admissions, *passed_by_check.values()])
    ]
    outcome = F.get(F.lit([*passed_by_check, "accepted"]), F.max("checks_passed"))
    by_admission = reduce(DataFrame.unionByName, stages).groupBy(admissions.columns)
    return by_admission.agg(outcome.alias("outcome"))


def state_tables(stays: DataFrame) -> dict[str, DataFrame]:
    """Build the ``open_sessions`` and ``bed_state`` rows for open ``stays``."""
    beds = stays.withColumnRenamed("admission_time", "occupied_since").select(
        BED_STATE.names
    )
    return {"open_sessions": stays.select(OPEN_SESSIONS.names), "bed_state": beds}


def open_sessions(sessions: DataFrame, accepted: DataFrame) -> DataFrame:
    """Deduplicate the stored sessions and add one for each accepted admission."""
    return sessions.distinct().unionByName(state_tables(accepted)["open_sessions"])


def occupy_beds(beds: DataFrame, accepted: DataFrame) -> DataFrame:
    """Deduplicate the stored bed occupancies and add one for each accepted admission."""
    return beds.distinct().unionByName(state_tables(accepted)["bed_state"])


def match_discharges(discharges: DataFrame, sessions: DataFrame) -> DataFrame:
    """Left-join each session to the first discharge at or after admission, by patient and bed."""
    matched = asof_join(
        sessions,
        discharges.withColumnRenamed("seq", "discharge_seq"),
        PATIENT_BED_KEY,
        "admission_time",
        "discharge_time",
        forward=True,
        inclusive=True,
    )
    hours = stay_hours("admission_time", "discharge_time")
    return matched.withColumn("length_of_stay_hours", hours)


def close_sessions(matched: DataFrame) -> DataFrame:
    """Return the sessions that remain open after :func:`match_discharges`."""
    return matched.filter(F.isnull("discharge_time")).select(OPEN_SESSIONS.names)


def release_beds(beds: DataFrame, matches: DataFrame) -> DataFrame:
    """Remove the occupancy of each discharged patient and bed, regardless of ``occupied_since``."""
    return anti_join(beds, matches.hint("merge"), PATIENT_BED_KEY)


def unmatched_discharges(batch: DataFrame, changes: LifecycleChanges) -> DataFrame:
    """Return a batch's distinct discharges that close no session, each with a ``reason``."""
    sessions = changes.sessions
    matched = changes.matches.select(F.col("discharge_seq").alias("seq"))
    discharges = batch.filter(rules.is_discharge()).select(
        "seq", *PATIENT_BED_KEY, "activity_time"
    )
    unmatched = discharges.distinct().join(matched.distinct(), "seq", "left_anti")

    first_admissions = sessions.groupBy(PATIENT_BED_KEY).agg(
        F.min("admission_time").alias("in_bed_since")
    )
    enriched = lookup(
        flag_matches(unmatched, sessions, ["patient_id"], "has_session"),
        first_admissions,
        PATIENT_BED_KEY,
    )
    reason = rules.first_matching_label(
        {
            "no_bed": F.isnull("bed_id"),
            "no_session": ~F.col("has_session"),
            "wrong_bed": F.isnull("in_bed_since"),
            "before_admission": F.col("activity_time") < F.col("in_bed_since"),
        },
        otherwise="already_discharged",
    )
    return enriched.select(*discharges.columns, reason.alias("reason"))


def _apply_admission_checks(
    admissions: DataFrame, sessions: DataFrame, beds: DataFrame
) -> dict[str, DataFrame]:
    """Map each rejection reason, in check order, to the admissions remaining after that check."""
    patient_free = prefiltered_anti_join(admissions, sessions, ["patient_id"])
    bed_free = prefiltered_anti_join(admissions, beds, ["bed_id"])
    first_per_patient = _first_admissions_without_session(bed_free, sessions)
    return {
        "patient_busy": patient_free,
        "bed_busy": prefiltered_anti_join(patient_free, beds, ["bed_id"]),
        "patient_conflict": first_per_patient,
        "bed_conflict": earliest_per_key(
            first_per_patient, ["bed_id"], _ADMISSION_ORDER
        ),
    }


def _first_admissions_without_session(
    admissions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the earliest admission for each patient without an open session.

    Existing sessions sort before all admissions, so one aggregation handles both conditions.
    """
    existing = drop_null_keys(sessions, ["patient_id"]).select(
        "patient_id", F.lit(False).alias("is_new")
    )
    incoming = admissions.withColumn("is_new", F.lit(True))
    candidates = incoming.unionByName(existing, allowMissingColumns=True)
    earliest = earliest_per_key(
        candidates, ["patient_id"], ["is_new", *_ADMISSION_ORDER]
    )
    return earliest.filter("is_new").drop("is_new")
