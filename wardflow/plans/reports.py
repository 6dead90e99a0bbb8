"""Exact reports on stays, wards and beds, and histories rebuilt from the event log."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.analytics import beds, stays, wards
from wardflow.operators import history
from wardflow.operators.strict_replay import replay_lifecycle
from wardflow.plans.timeline import (
    SNAPSHOT_START_DATE,
    SNAPSHOT_END_DATE,
    SNAPSHOT_AS_OF,
)
from wardflow.plans.workspace import read_snapshot_star
from wardflow.sources.snapshot import Snapshot


def stays_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stays for each patient and bed from events in event-time order."""
    return history.stays_from_events(Snapshot(spark, data_dir).read("silver_events"))


def strict_lifecycle_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stays that the gold job would record if it processed one event per run."""
    return replay_lifecycle(Snapshot(spark, data_dir).read("silver_events"))


def patient_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild patient versions by event time, including changes that a gold run collapses."""
    return history.patient_history(Snapshot(spark, data_dir).read("silver_events"))


def stay_patient_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stay to the patient version in effect when the stay was last written."""
    return stays.patient_as_of_last_write(read_snapshot_star(spark, data_dir))


def readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day readmission rate per department."""
    return stays.readmission_rates(read_snapshot_star(spark, data_dir))


def department_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient transitions by discharging department and next admitting department."""
    return stays.department_transitions(read_snapshot_star(spark, data_dir))


def open_overstays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients who are still admitted after more than 50 hours."""
    return stays.find_open_overstays(
        read_snapshot_star(spark, data_dir), SNAPSHOT_AS_OF
    )


def stay_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of length of stay per department."""
    return stays.length_percentiles(read_snapshot_star(spark, data_dir))


def stay_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of patients still admitted after each day of stay, per department."""
    return stays.compute_survival_curve(
        read_snapshot_star(spark, data_dir), SNAPSHOT_AS_OF
    )


def daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily admissions and discharges per ward, with a 7-day moving average."""
    return wards.daily_throughput(read_snapshot_star(spark, data_dir))


def ward_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ward's midnight census and occupied bed hours for every snapshot date."""
    return wards.compute_daily_census(
        read_snapshot_star(spark, data_dir), SNAPSHOT_START_DATE, SNAPSHOT_END_DATE
    )


def ward_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ward's peak occupancy and the time it was first reached."""
    return wards.peak_occupancy(read_snapshot_star(spark, data_dir))


def ward_capacity_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ward's occupancy relative to its registered bed capacity."""
    snapshot = Snapshot(spark, data_dir)
    return wards.compute_capacity_occupancy(
        snapshot.read("ward_beds"), snapshot.read("bed_state")
    )


def department_age_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays by department and 10-year age bucket."""
    return wards.age_mix(read_snapshot_star(spark, data_dir))


def department_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions and discharges by department and hour of the week."""
    return wards.weekly_load(read_snapshot_star(spark, data_dir))


def bed_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bed's stay count and idle time between stays."""
    return beds.idle_time(read_snapshot_star(spark, data_dir))


def double_booked_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays that overlap an earlier stay in the same bed."""
    return beds.double_booked_stays(read_snapshot_star(spark, data_dir))


def blocked_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find beds where a missing discharge event blocks new admissions."""
    snapshot = Snapshot(spark, data_dir)
    return beds.find_blocked_beds(
        snapshot.read("bed_state"), snapshot.read("silver_events")
    )


def unregistered_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find beds that are in use but missing from ``ward_beds``, which defines ward capacity."""
    tables = map(
        Snapshot(spark, data_dir).read, ("ward_beds", "bed_state", "silver_events")
    )
    return beds.find_unregistered_beds(*tables)


def linked_bed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group beds into connected components, using shared patient IDs as edges."""
    return beds.find_connected_beds(Snapshot(spark, data_dir).read("silver_events"))
