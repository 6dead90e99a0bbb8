"""Ward and department occupancy and throughput over time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.analytics.star import Star
from wardflow.functions.rules import age_decade
from wardflow.functions.times import (
    DAYS_PER_WEEK,
    EPOCH,
    HOURS_PER_DAY,
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    to_utc_ntz,
    utc_date,
    whole_days,
)
from wardflow.operators.keyed import flag_matches
from wardflow.operators.running import sum_before, with_running
from wardflow.schemas import WARD_KEY


def has_positive_duration() -> Column:
    """Check whether a stay is open or has a discharge time after its admission time."""
    return F.isnull("discharge_time") | (
        F.col("discharge_time") > F.col("admission_time")
    )


def compute_census_changes(stays: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode stays into (``time``, ``change``) rows: +1 at admission and -1 at discharge."""
    change_structs = [
        F.struct(F.col(time_col).alias("time"), F.lit(change).alias("change"))
        for time_col, change in (("admission_time", 1), ("discharge_time", -1))
    ]
    return stays.select(*columns, F.inline(F.array(*change_structs))).filter(
        F.isnotnull("time")
    )


def compute_capacity_occupancy(ward_beds: DataFrame, bed_state: DataFrame) -> DataFrame:
    """Compute each ward's occupancy relative to its registered bed capacity."""
    total_beds = F.count("*")
    occupied_beds = F.count_if("is_occupied")
    return (
        flag_matches(ward_beds, bed_state, ["bed_id"], "is_occupied")
        .groupBy(WARD_KEY)
        .agg(
            total_beds.alias("beds"),
            occupied_beds.alias("occupied_beds"),
            (total_beds - occupied_beds).alias("free_beds"),
            (100 * occupied_beds / total_beds).alias("occupancy_percent"),
        )
    )


def daily_throughput(star: Star) -> DataFrame:
    """Count daily admissions and discharges per ward, with a 7-day rolling admissions average."""
    changes = compute_census_changes(
        star.ward_stays("admission_time", "discharge_time"), *WARD_KEY
    )
    daily_counts = changes.groupBy(*WARD_KEY, utc_date("time").alias("flow_date")).agg(
        *_count_changes()
    )
    # Each window partition has one row per day, regardless of ward size.
    ward_window = Window.partitionBy(WARD_KEY).orderBy(F.unix_date("flow_date"))
    rolling_window = ward_window.rangeBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    return daily_counts.withColumns(
        {
            "net_change": F.col("admissions") - F.col("discharges"),
            "admissions_7d_avg": F.sum("admissions").over(rolling_window)
            / DAYS_PER_WEEK,
        }
    )


def compute_daily_census(star: Star, first_day: date, last_day: date) -> DataFrame:
    """Compute each ward's end-of-day census and occupied hours for every day in a date range.

    To avoid exploding stays into one row per day, each change is assigned to the day ending at the
    first midnight at or after it, and the census is the running sum of changes. Occupied hours are
    24 per patient at midnight, minus each signed change times the hours elapsed in its day.
    """
    days_in_period = (last_day - first_day).days + 1
    start_micros = (first_day - EPOCH.date()).days * MICROS_PER_DAY
    offset_micros = F.greatest(F.unix_micros("time") - start_micros, F.lit(0))
    affects_census = F.col("lasts") & (offset_micros <= days_in_period * MICROS_PER_DAY)
    day_index = F.when(affects_census, whole_days(offset_micros - 1)).otherwise(0)
    change = F.when(affects_census, F.col("change")).otherwise(0)
    adjustment_micros = (change * (offset_micros - day_index * MICROS_PER_DAY)).cast(
        "decimal(20,0)"
    )

    stays = star.ward_stays("admission_time", "discharge_time")
    daily_changes = (
        compute_census_changes(stays, *WARD_KEY, has_positive_duration().alias("lasts"))
        .groupBy(*WARD_KEY, day_index.alias("day"))
        .agg(
            F.sum(change).alias("change"),
            F.sum(adjustment_micros).alias("missed_micros"),
        )
    )
    census = F.sum("change").over(Window.partitionBy(WARD_KEY).orderBy("day"))
    occupied_micros = census.cast("decimal(20,0)") * MICROS_PER_DAY - F.col(
        "missed_micros"
    )
    return _fill_missing_slots(daily_changes, WARD_KEY, "day", days_in_period).select(
        *WARD_KEY,
        F.date_add(F.lit(first_day), "day").alias("census_date"),
        census.alias("midnight_census"),
        (occupied_micros.cast("double") / MICROS_PER_HOUR).alias("occupied_hours"),
    )


def peak_occupancy(star: Star) -> DataFrame:
    """Return each ward's peak concurrent patient count and the time it was first reached."""
    stays = star.ward_stays("admission_time", "discharge_time").filter(
        has_positive_duration()
    )
    # Discharges sort first on timestamp ties, so back-to-back stays do not count as overlapping.
    running_census = with_running(
        compute_census_changes(stays, *WARD_KEY),
        WARD_KEY,
        ["time", "change"],
        present=sum_before(F.col("change")),
    )
    return (
        running_census.filter(F.col("change") > 0)
        .groupBy(*WARD_KEY, (F.col("present") + 1).alias("patients"))
        .agg(F.min("time").alias("reached_at"))
        .groupBy(WARD_KEY)
        .agg(
            F.max("patients").alias("peak_patients"),
            F.max_by("reached_at", "patients").alias("first_peak_at"),
        )
    )


def weekly_load(star: Star) -> DataFrame:
    """Count admissions and discharges per department for each of the 168 UTC hours of the week."""
    utc_time = to_utc_ntz("time")
    hour_of_week = (F.weekday(utc_time) * HOURS_PER_DAY + F.hour(utc_time)).alias(
        "hour_of_week"
    )
    changes = compute_census_changes(
        star.ward_stays("admission_time", "discharge_time"), "department"
    )
    hourly_counts = changes.groupBy("department", hour_of_week).agg(*_count_changes())
    filled_counts = _fill_missing_slots(
        hourly_counts, ["department"], "hour_of_week", DAYS_PER_WEEK * HOURS_PER_DAY
    )
    return filled_counts.select(
        "department",
        (F.floor(F.col("hour_of_week") / HOURS_PER_DAY) + 1)
        .cast("int")
        .alias("weekday"),
        (F.col("hour_of_week") % HOURS_PER_DAY).alias("hour_of_day"),
        "admissions",
        "discharges",
    )


def age_mix(star: Star) -> DataFrame:
    """Break down each department's stays by age decade, grouping implausible ages under null."""
    stays = star.ward_stays("patient_sk", "is_currently_admitted")
    decade_counts = (
        star.with_patient(stays, ["age"], "left")
        .groupBy("department", age_decade(F.col("age")).alias("age_decade"))
        .agg(
            F.count("*").alias("stays"),
            F.count_if("is_currently_admitted").alias("open_stays"),
        )
    )
    department_total = F.sum("stays").over(Window.partitionBy("department"))
    return decade_counts.withColumn("share", F.col("stays") / department_total)


def _count_changes() -> list[Column]:
    change = F.col("change")
    return [
        F.count_if(change > 0).alias("admissions"),
        F.count_if(change < 0).alias("discharges"),
    ]


def _fill_missing_slots(
    totals: DataFrame, keys: list[str], slot_col: str, num_slots: int
) -> DataFrame:
    """Zero-fill missing time slots. ``totals`` must have at most one row per key and slot."""
    measures = [name for name in totals.columns if name not in (*keys, slot_col)]
    measures_by_slot = F.map_from_entries(
        F.collect_list(F.struct(slot_col, F.struct(*measures)))
    )
    filled_measures = [
        F.coalesce(f"found.{name}", F.lit(0)).alias(name) for name in measures
    ]
    return (
        totals.groupBy(keys)
        .agg(measures_by_slot.alias("by_slot"))
        .withColumn(slot_col, F.explode(F.sequence(F.lit(0), F.lit(num_slots - 1))))
        .select(*keys, slot_col, F.try_element_at("by_slot", slot_col).alias("found"))
        .select(*keys, slot_col, *filled_measures)
    )
