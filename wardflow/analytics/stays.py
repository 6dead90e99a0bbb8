"""Length-of-stay, overstay and readmission analytics."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.analytics.star import Star
from wardflow.functions.rules import OVERSTAY_HOURS, is_valid_stay_length
from wardflow.functions.times import (
    MICROS_PER_HOUR,
    timestamp_literal,
    micros_between,
    add_hours,
    stay_hours,
    whole_days,
)
from wardflow.operators.keyed import drop_null_keys
from wardflow.operators.quantiles import interpolated_percentile, ranked_values
from wardflow.operators.running import following, sum_before, with_running
from wardflow.operators.temporal import asof_join, validity_join
from wardflow.schemas import WARD_KEY
from wardflow.sources.scratch import materialize

READMISSION_HOURS = 720
REPORTED_PERCENTILES = (50, 90, 99)


def length_percentiles(star: Star) -> DataFrame:
    """Compute exact length-of-stay percentiles for completed stays per department."""
    hours = F.col("length_of_stay_hours")
    stays = star.ward_stays("length_of_stay_hours").filter(is_valid_stay_length(hours))
    return (
        ranked_values(stays, ["department"], hours)
        .groupBy("department")
        .agg(
            F.sum("frequency").alias("stays"),
            *(
                interpolated_percentile(p).alias(f"p{p}_hours")
                for p in REPORTED_PERCENTILES
            ),
            F.max("value").alias("max_hours"),
        )
    )


def compute_survival_curve(star: Star, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier fraction of patients still admitted, by department and stay day.

    Open stays are right-censored at ``as_of``; excluding them would understate length of stay.
    """
    duration_micros = micros_between(
        "admission_time", F.coalesce("discharge_time", timestamp_literal(as_of))
    )
    durations = (
        star.ward_stays("admission_time", "discharge_time")
        .filter(duration_micros >= 0)
        .groupBy("department", whole_days(duration_micros).alias("stay_day"))
        .agg(F.count("*").alias("stays"), F.count("discharge_time").alias("discharged"))
    )
    # Each window partition has one row per stay day, regardless of department size.
    department_window = Window.partitionBy("department")
    conditional_survival = 1 - F.col("discharged") / F.col("at_risk")
    return (
        durations.withColumn(
            "at_risk",
            F.sum("stays").over(department_window.orderBy(F.desc("stay_day"))),
        )
        .filter(F.col("discharged") > 0)
        .select("department", "stay_day", "at_risk", "discharged")
        .withColumn(
            "still_in_share",
            F.product(conditional_survival).over(department_window.orderBy("stay_day")),
        )
    )


def find_open_overstays(
    star: Star, as_of: datetime, limit_hours: float = OVERSTAY_HOURS
) -> DataFrame:
    """Return open stays exceeding ``limit_hours`` at ``as_of``, ranked longest first per ward."""
    hours = stay_hours("admission_time", timestamp_literal(as_of))
    overstays = star.stays(
        "patient_sk",
        "department_sk",
        "bed_id",
        "admission_time",
        "is_currently_admitted",
    ).filter(F.col("is_currently_admitted") & (hours > limit_hours))
    enriched = star.with_ward(
        star.with_patient(overstays, ["patient_id"], "left"), "left"
    )
    output_cols = ["fact_key", "patient_id", *WARD_KEY, "bed_id"]
    ranked = with_running(
        enriched.select(*output_cols, "admission_time"),
        WARD_KEY,
        ["admission_time", "fact_key"],
        ahead=sum_before(F.lit(1)),
    )
    ward_rank = F.col("ahead") + 1
    return ranked.select(
        *output_cols, hours.alias("hours_so_far"), ward_rank.alias("ward_rank")
    )


def readmission_rates(star: Star, within_hours: int = READMISSION_HOURS) -> DataFrame:
    """Compute the readmission rate per discharging department, counting admissions to any ward."""
    stays = star.stays(
        "patient_sk", "department_sk", "admission_time", "discharge_time"
    )
    stays = drop_null_keys(star.with_patient(stays, ["patient_id"]), ["patient_id"])
    stays = materialize(stays.drop("fact_key", "patient_sk"))
    discharges = star.with_ward(
        stays.filter(F.col("discharge_time") >= F.col("admission_time"))
    )
    with_next_admission = asof_join(
        discharges.select("patient_id", "department", "discharge_time"),
        stays.select("patient_id", "admission_time"),
        ["patient_id"],
        "discharge_time",
        "admission_time",
        forward=True,
        inclusive=False,
    )
    readmission_count = F.count_if(
        F.col("admission_time") <= add_hours("discharge_time", within_hours)
    )
    return with_next_admission.groupBy("department").agg(
        F.count("*").alias("discharges"),
        readmission_count.alias("readmitted"),
        (readmission_count / F.count("*")).alias("readmission_rate"),
    )


def department_transitions(star: Star) -> DataFrame:
    """Count patient transitions between departments and compute the average gap between stays.

    A transition is a pair of consecutive stays where the first ends by the time the second begins.
    """
    stays = star.stays(
        "patient_sk", "department_sk", "admission_time", "discharge_time"
    )
    stays = drop_null_keys(star.with_patient(stays, ["patient_id"]), ["patient_id"])
    timeline = with_running(
        star.with_ward(stays, "left").drop(
            "patient_sk", "department_sk", "hospital_id"
        ),
        ["patient_id"],
        ["admission_time", "fact_key"],
        next=following(F.struct("admission_time", "department")),
    )
    gap_hours = (
        micros_between("discharge_time", "next.admission_time") / MICROS_PER_HOUR
    )
    origin = F.col("department")
    destination = F.col("next.department")
    transitions = (
        timeline.filter("discharge_time BETWEEN admission_time AND next.admission_time")
        .groupBy(origin.alias("from_department"), destination.alias("to_department"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("patient_id").alias("patients"),
            F.avg(gap_hours).alias("avg_gap_hours"),
        )
    )
    # Each window partition has only one row per destination department.
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_department"))
    return transitions.select(
        *transitions.columns[:-1], share.alias("share"), "avg_gap_hours"
    )


def patient_as_of_last_write(star: Star) -> DataFrame:
    """Join each stay to the patient version that was valid when the stay was last written."""
    stays = star.stays("patient_sk", "event_ingestion_time")
    versions = star.dim_patient.withColumnRenamed("surrogate_key", "version_sk").select(
        "patient_id", "effective_from", "effective_to", "version_sk", "gender", "age"
    )
    joined = validity_join(
        star.with_patient(stays, ["patient_id"], "left"),
        versions,
        ["patient_id"],
        "event_ingestion_time",
        "effective_from",
        "effective_to",
    )
    version_changed = (F.col("version_sk") != F.col("patient_sk")).alias(
        "version_changed"
    )
    return joined.select(
        "fact_key", "patient_id", "version_sk", "gender", "age", version_changed
    )
