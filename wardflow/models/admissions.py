"""Forecast daily admissions per hospital."""

import json
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.analytics.star import Star
from wardflow.functions.times import DAYS_PER_WEEK
from wardflow.models.effects import fit_effects, with_effect
from wardflow.operators.keyed import drop_null_keys
from wardflow.sources.scratch import materialize

HALF_LIFE_DAYS = 91
HORIZON_DAYS = 7

# Fraction of the peak number of reporting hospitals at which a day counts as fully covered.
_FULL_COVERAGE = 0.25

# Outliers are capped at this many Poisson standard deviations above the weekday median.
_OUTLIER_DEVIATIONS = 4

# Fitted sequentially: network-wide weekly seasonality, then each hospital's deviation from it.
_SEASONAL_FACTORS = (
    {"weekday": ["weekday"]},
    {"hospital_weekday": ["hospital_id", "weekday"]},
)


def daily_admissions(star: Star) -> DataFrame:
    """Count ``admissions`` per hospital and ``admission_date``."""
    stays = drop_null_keys(star.ward_stays("admission_date"), ["hospital_id"])
    return stays.groupBy("hospital_id", "admission_date").agg(
        F.count("*").alias("admissions")
    )


def forecast_admissions(
    daily_counts: DataFrame,
    start_date: date,
    horizon_days: int = HORIZON_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast daily admissions from ``start_date`` for every hospital with earlier admissions.

    The forecast is the hospital's daily mean times a weekday seasonal factor. Both are fitted on
    all earlier days, with weights that halve every ``half_life_days``. Admissions on or after
    ``start_date`` are held out of training and returned alongside the forecast for backtesting.
    """
    day, expected, capped, weight = map(F.col, ("day", "expected", "usual", "weight"))
    # Window partitions hold at most one row per day of the history and forecast horizon.
    by_hospital = Window.partitionBy("hospital_id")
    by_hospital_weekday = Window.partitionBy("hospital_id", "weekday")
    weekday_median = F.median(F.when(day < 0, F.col("admissions"))).over(
        by_hospital_weekday
    )
    upper_bound = weekday_median + _OUTLIER_DEVIATIONS * F.sqrt(weekday_median + 1)
    series = materialize(
        _fill_missing_days(daily_counts, start_date, half_life_days, horizon_days)
        .withColumn("usual", F.when(day < 0, F.least("admissions", upper_bound)))
        .withColumn(
            "expected",
            F.sum(weight * capped).over(by_hospital) / F.sum(weight).over(by_hospital),
        )
    )
    for factors in _SEASONAL_FACTORS:
        history = series.filter(day < 0)
        effects = fit_effects(
            history, factors, weight * (capped - expected), weight * expected
        )
        adjusted = expected * F.greatest(1 + F.col("effect"), F.lit(0.0))
        series = with_effect(series, factors, effects).withColumn("expected", adjusted)
    return series.filter(day >= 0).select(
        "hospital_id",
        F.date_add(F.lit(start_date), day).alias("forecast_date"),
        F.col("admissions").alias("actual_admissions"),
        expected.alias("forecast_admissions"),
    )


def _fill_missing_days(
    daily_counts: DataFrame, start_date: date, half_life: float, horizon_days: int
) -> DataFrame:
    """Return zero-filled admissions per known hospital and ``day`` offset from ``start_date``."""
    day_offset = F.datediff("admission_date", F.lit(start_date)).alias("day")
    daily_counts = materialize(
        daily_counts.select("hospital_id", day_offset, "admissions")
    )
    history = daily_counts.filter(F.col("day") < 0)
    weights = _day_weights(dict(history.groupBy("day").count().collect()), half_life)
    calendar = [
        {"day": day, "weight": weights.get(day)}
        for day in [*weights, *range(horizon_days)]
    ]
    days = F.from_json(
        F.lit(json.dumps(calendar)), "array<struct<day: int, weight: double>>"
    )
    return (
        history.select("hospital_id")
        .distinct()
        .select("hospital_id", F.inline(days))
        .join(daily_counts, ["hospital_id", "day"], "left")
        .fillna({"admissions": 0})
        .withColumn("weekday", F.pmod("day", DAYS_PER_WEEK))
    )


def _day_weights(
    hospitals_reporting: dict[int, int], half_life: float
) -> dict[int, float]:
    """Weight each historical day on which the feed was active by its coverage and recency.

    Gaps of up to a week are treated as days with zero admissions, and longer gaps as feed outages.
    Dates reported by few hospitals are down-weighted, as they say little about the other hospitals.
    """
    if not hospitals_reporting:
        return {}
    threshold = _FULL_COVERAGE * max(hospitals_reporting.values())
    coverage = {
        day: min(1.0, count / threshold) for day, count in hospitals_reporting.items()
    }
    for prev_day, next_day in pairwise(sorted(coverage)):
        if next_day - prev_day <= DAYS_PER_WEEK:
            gap_coverage = min(coverage[prev_day], coverage[next_day])
            coverage |= dict.fromkeys(range(prev_day + 1, next_day), gap_coverage)
    latest_day = max(coverage)
    return {
        day: ratio * 0.5 ** ((latest_day - day) / half_life)
        for day, ratio in coverage.items()
    }
