"""Bed reports: idle time, double bookings, and blocked, unregistered and connected beds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.analytics.star import Star
from wardflow.analytics.wards import compute_census_changes, has_positive_duration
from wardflow.functions.times import MICROS_PER_HOUR, micros_between
from wardflow.operators.components import connected_components
from wardflow.operators.keyed import lookup, drop_null_keys, semi_join
from wardflow.operators.lifecycle import split_by_activity, stay_events
from wardflow.operators.running import following, sum_after, sum_before, with_running
from wardflow.schemas import PATIENT_BED_KEY
from wardflow.sources.scratch import materialize


def idle_time(star: Star) -> DataFrame:
    """Return each bed's stay count, turnover count and idle hours between consecutive stays."""
    stays = with_running(
        drop_null_keys(
            star.stays("bed_id", "admission_time", "discharge_time"), ["bed_id"]
        ),
        ["bed_id"],
        ["admission_time", "fact_key"],
        next_admission=following(F.col("admission_time")),
    )
    is_turnover = F.col("discharge_time").between(
        F.col("admission_time"), F.col("next_admission")
    )
    idle_hours = F.when(
        is_turnover,
        micros_between("discharge_time", "next_admission") / MICROS_PER_HOUR,
    )
    return stays.groupBy("bed_id").agg(
        F.count("*").alias("stays"),
        F.count(idle_hours).alias("turnovers"),
        F.avg(idle_hours).alias("avg_idle_hours"),
        F.max(idle_hours).alias("max_idle_hours"),
    )


def double_booked_stays(star: Star) -> DataFrame:
    """Return stays that started in an occupied bed, using a sweep line to avoid a self-join."""
    stays = drop_null_keys(
        star.stays("bed_id", "admission_time", "discharge_time"), ["bed_id"]
    )
    running_occupancy = with_running(
        compute_census_changes(
            stays.filter(has_positive_duration()), "fact_key", "bed_id"
        ),
        ["bed_id"],
        ["time", "change", "fact_key"],
        stays_in_bed=sum_before(F.col("change")),
    )
    return running_occupancy.filter(
        (F.col("change") > 0) & (F.col("stays_in_bed") > 0)
    ).select(
        "fact_key", "bed_id", F.col("time").alias("admission_time"), "stays_in_bed"
    )


def find_blocked_beds(bed_state: DataFrame, events: DataFrame) -> DataFrame:
    """Return occupancies with no discharge whose bed has later admissions for other patients.

    Occupancies and admissions are unioned into one timeline to avoid a pairwise join. The count
    for other patients is all later admissions to the bed minus the occupant's own. The first such
    admission directly follows either the occupancy row or one of the occupant's own admissions.
    """
    admissions, discharges = split_by_activity(events)
    last_discharges = discharges.groupBy(PATIENT_BED_KEY).agg(
        F.max("discharge_time").alias("left_at")
    )
    occupancies = materialize(
        lookup(
            drop_null_keys(bed_state, PATIENT_BED_KEY).distinct(),
            last_discharges,
            PATIENT_BED_KEY,
        )
        .filter(F.isnull("left_at") | (F.col("left_at") < F.col("occupied_since")))
        .select(
            *PATIENT_BED_KEY,
            F.col("occupied_since").alias("time"),
            F.lit(True).alias("stored")
        )
    )
    occupied_bed_admissions = (
        semi_join(admissions, occupancies, ["bed_id"])
        .select(
            *PATIENT_BED_KEY,
            F.col("admission_time").alias("time"),
            F.lit(False).alias("stored")
        )
        .distinct()
    )
    is_admission = ~F.col("stored")
    bed_timeline = with_running(
        occupancies.unionByName(occupied_bed_admissions),
        ["bed_id"],
        ["time", "stored", "patient_id"],
        all_later=sum_after(is_admission.cast("int")),
        next=following(F.when(is_admission, F.struct("patient_id", "time"))),
    )
    handover_time = F.when(
        F.col("next.patient_id") != F.col("patient_id"), F.col("next.time")
    )
    patient_timeline = with_running(
        bed_timeline.withColumn("handover", handover_time).drop("next"),
        PATIENT_BED_KEY,
        ["time", "stored"],
        own_later=sum_after(is_admission.cast("int")),
        later_handover=following(F.when(is_admission, F.col("handover"))),
    )
    return patient_timeline.filter(
        F.col("stored") & (F.col("all_later") > F.col("own_later"))
    ).select(
        "bed_id",
        "patient_id",
        F.col("time").alias("occupied_since"),
        (F.col("all_later") - F.col("own_later")).alias("later_admissions"),
        F.coalesce("handover", "later_handover").alias("blocked_since"),
    )


def find_unregistered_beds(
    ward_beds: DataFrame, bed_state: DataFrame, events: DataFrame
) -> DataFrame:
    """Return beds in use that are missing from ``ward_beds`` and therefore from capacity metrics."""
    occupied_beds = bed_state.select(
        "bed_id", F.col("occupied_since").alias("activity_time")
    )
    bed_activity = stay_events(events).unionByName(
        occupied_beds, allowMissingColumns=True
    )
    activity_by_bed = drop_null_keys(bed_activity, ["bed_id"]).groupBy("bed_id")
    return activity_by_bed.agg(
        F.min("activity_time").alias("first_seen_at"),
        F.max("activity_time").alias("last_seen_at"),
        F.bool_or(F.isnull("seq")).alias("is_occupied"),
    ).join(ward_beds, "bed_id", "left_anti")


def find_connected_beds(events: DataFrame) -> DataFrame:
    """Group beds into connected components linked by shared patient IDs.

    A component shows which beds one incorrect record could affect. Each of a patient's beds gets
    an edge only to that patient's minimum bed ID. This yields the same components as linking all
    pairs, with just one edge per bed even for the placeholder patient.
    """
    patient_beds = stay_events(events).select(PATIENT_BED_KEY)
    min_beds = patient_beds.groupBy("patient_id").agg(
        F.min("bed_id").alias("neighbour")
    )
    edges = materialize(
        lookup(patient_beds.distinct(), min_beds, ["patient_id"], "inner")
        .groupBy(F.col("bed_id").alias("node"), "neighbour")
        .agg(F.count("*").alias("patients"))
    )
    self_loop_patients = F.when(F.col("node") == F.col("neighbour"), F.col("patients"))
    nodes = materialize(
        edges.groupBy("node")
        .agg(F.sum(self_loop_patients).alias("patients"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_stats = nodes.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_beds"),
        F.sum("patients").alias("group_patients"),
    )
    return lookup(nodes, component_stats, ["component"], "inner").select(
        F.col("node").alias("bed_id"), "group_id", "group_beds", "group_patients"
    )
