"""Sketch-based estimates and planning models, validated by error bounds instead of reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.analytics import sketches
from wardflow.jobs.patient_sketches import store_patient_sketches
from wardflow.models import admissions, stay_outcomes
from wardflow.plans.timeline import FORECAST_START_DATE
from wardflow.plans.workspace import read_snapshot_star
from wardflow.sources.scratch import generate_scratch_path
from wardflow.sources.snapshot import Snapshot


def approx_bed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bed occupancy and turnover by gender using approximate distinct counts."""
    return sketches.approx_bed_kpis(read_snapshot_star(spark, data_dir))


def approx_weekly_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week distinct patients per hospital from stored daily sketches."""
    silver_path = Snapshot(spark, data_dir).table("silver_events").path
    sketch_table = store_patient_sketches(
        spark, silver_path, generate_scratch_path(spark, "patient_sketches")
    )
    return sketches.estimate_weekly_patients(sketch_table.read())


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of length of stay per ward."""
    return sketches.approx_stay_quantiles(read_snapshot_star(spark, data_dir))


def frequent_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: patient, bed and hospital IDs with a disproportionate share of events."""
    return sketches.find_frequent_ids(Snapshot(spark, data_dir).read("silver_events"))


def stay_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stay's length from features known at admission, for bed planning."""
    return stay_outcomes.score_stay_lengths(read_snapshot_star(spark, data_dir))


def overstay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stay's risk of exceeding 50 hours from features known at admission."""
    return stay_outcomes.score_overstay_risks(read_snapshot_star(spark, data_dir))


def admission_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily admissions per hospital for the last stored week."""
    daily_counts = admissions.daily_admissions(read_snapshot_star(spark, data_dir))
    return admissions.forecast_admissions(daily_counts, FORECAST_START_DATE)
