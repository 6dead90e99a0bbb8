"""KPI cube over the hospital, department and gender dimensions."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.analytics.star import Star
from wardflow.functions.rules import OVERSTAY_HOURS

_LEVEL_FLAGS = {
    "hospital_id": "by_hospital",
    "department": "by_department",
    "gender": "by_gender",
}


def kpi_cube(star: Star, overstay_hours: float = OVERSTAY_HOURS) -> DataFrame:
    """Aggregate distinct stays over all eight grouping sets, including expired patient versions.

    A plain cube with two distinct counts would expand each stay into 24 rows. Instead, each stay
    emits a row keyed by bed, which holds the additive measures, and each overstay also emits a row
    keyed by patient. These rows are pre-aggregated before the grouping sets expand them, and the
    distinct counts become plain counts.
    """
    dimensions = list(_LEVEL_FLAGS)
    flags = list(_LEVEL_FLAGS.values())
    hours = F.col("length_of_stay_hours")
    stays = star.with_patient(
        star.ward_stays(
            "patient_sk", "bed_id", "is_currently_admitted", "length_of_stay_hours"
        ),
        ["gender"],
    )
    is_bed_values = F.when(hours > overstay_hours, F.lit([True, False])).otherwise(
        F.lit([True])
    )
    is_bed = F.col("is_bed")
    member_key = (
        F.when(is_bed, F.col("bed_id")).otherwise(F.col("patient_sk")).alias("member")
    )
    additive_measures = {
        "stays": F.count_if(is_bed),
        "open_stays": F.count_if(is_bed & F.col("is_currently_admitted")),
        "hours": F.sum(F.when(is_bed, hours)),
        "timed_stays": F.count(F.when(is_bed, hours)),
    }
    pre_aggregated = (
        stays.withColumn("is_bed", F.explode(is_bed_values))
        .groupBy(*dimensions, "is_bed", member_key)
        .agg(*(measure.alias(name) for name, measure in additive_measures.items()))
    )

    grouping_sets = [
        [*group_cols, "is_bed", "member"]
        for size in range(len(dimensions) + 1)
        for group_cols in combinations(dimensions, size)
    ]
    member_totals = pre_aggregated.groupingSets(
        grouping_sets, *dimensions, "is_bed", "member"
    ).agg(
        *((F.grouping(name) == 0).alias(flag) for name, flag in _LEVEL_FLAGS.items()),
        *(F.sum(name).alias(name) for name in additive_measures),
    )
    return member_totals.groupBy(*flags, *dimensions).agg(
        F.sum("stays").alias("stays"),
        F.sum("open_stays").alias("open_stays"),
        F.count(F.when(is_bed, F.col("member"))).alias("beds_used"),
        F.count_if(~is_bed).alias("overstay_count"),
        F.try_divide(F.sum("hours"), F.sum("timed_stays")).alias("avg_hours"),
    )
