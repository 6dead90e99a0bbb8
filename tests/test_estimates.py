"""Tests comparing sketches with exact counts, and models with simple baselines on holdout data."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    get_sample_snapshot_path,
)
from wardflow.analytics import sketches
from wardflow.models import admissions, stay_outcomes
from wardflow.models.effects import fit_effects
from wardflow.plans import estimates
from wardflow.plans.tables_sql import EVENTS, STAYS, WARD_STAYS, WARDS
from wardflow.plans.timeline import FORECAST_START_DATE
from wardflow.plans.workspace import read_snapshot_star

STAY_MODELS = {
    "predicted_hours": (
        stay_outcomes.fit_stay_length,
        stay_outcomes.predict_stay_length,
    ),
    "overstay_risk": (
        stay_outcomes.fit_overstay_risk,
        stay_outcomes.predict_overstay_risk,
    ),
}
IS_LABELLED = "isfinite(length_of_stay_hours) AND length_of_stay_hours >= 0"


@pytest.fixture(params=["messy", "sample"])
def data_dir(request, messy):
    return messy if request.param == "messy" else get_sample_snapshot_path("sf0.1")


def approx_estimate(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_approx_bed_kpis_are_close_to_exact_counts(spark, data_dir):
    counts_sql = """
        SELECT gender, count(bed_id) FILTER (is_currently_admitted),
               count(DISTINCT fact_key), count(DISTINCT bed_id)
        FROM fact_patient_flow JOIN dim_patient ON surrogate_key = patient_sk AND is_current
        GROUP BY gender
    """
    estimated_rows = collect_sorted_rows(estimates.approx_bed_kpis(spark, data_dir))
    for estimated, exact in zip(
        estimated_rows, collect_sorted_rows(run_sql(data_dir, counts_sql)), strict=True
    ):
        _, open_stays, stays, beds, occupancy, turnover = estimated
        assert estimated[:4] == (
            *exact[:2],
            approx_estimate(exact[2]),
            approx_estimate(exact[3]),
        )
        assert (occupancy, turnover) == pytest.approx(
            (100 * open_stays / beds, stays / beds)
        )


def test_approx_weekly_patients_are_close_to_exact_counts(spark, data_dir):
    visits_sql = f"SELECT hospital_id, activity_time::DATE, patient_id FROM {EVENTS}"
    daily_patients = defaultdict(set)
    for hospital_id, day, patient_id in collect_sorted_rows(
        run_sql(data_dir, f"{visits_sql} WHERE patient_id NOTNULL")
    ):
        daily_patients[hospital_id, day].add(patient_id)
    estimated_rows = collect_sorted_rows(
        estimates.approx_weekly_patients(spark, data_dir)
    )
    assert Counter(row[:2] for row in estimated_rows) == Counter(daily_patients.keys())
    for hospital_id, day, daily_count, weekly_count in estimated_rows:
        window = [
            daily_patients.get((hospital_id, day - timedelta(days=n)), set())
            for n in range(7)
        ]
        assert (daily_count, weekly_count) == (
            approx_estimate(len(window[0])),
            approx_estimate(len(set().union(*window))),
        )


def test_approx_stay_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    stays_sql = (
        f"SELECT hospital_id, department, length_of_stay_hours FROM {WARD_STAYS}"
    )
    hours_by_ward = defaultdict(list)
    for *ward, hours in collect_sorted_rows(
        run_sql(data_dir, f"{stays_sql} WHERE {IS_LABELLED}")
    ):
        hours_by_ward[tuple(ward)].append(hours)
    estimated_rows = collect_sorted_rows(
        estimates.approx_stay_quantiles(spark, data_dir)
    )
    assert {row[:2]: row[2] for row in estimated_rows} == {
        key: len(values) for key, values in hours_by_ward.items()
    }
    for hospital_id, department, n, *quantiles in estimated_rows:
        ranked_hours = list(
            enumerate(sorted(hours_by_ward[hospital_id, department]), 1)
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert any(
                x == value and abs(rank - probability * n) <= 0.01 * n + 1
                for rank, x in ranked_hours
            )


def test_frequent_ids_include_all_heavy_hitters_and_exclude_rare_ids(spark, data_dir):
    events = run_sql(data_dir, "FROM silver_events")
    exact_counts = Counter(
        (column, str(value))
        for column in ("patient_id", "bed_id", "hospital_id")
        for value in events[column].drop_null().to_pylist()
    )
    estimated_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(estimates.frequent_event_ids(spark, data_dir))
    }
    error_bound = 0.001 * events.num_rows
    assert {
        key for key, count in exact_counts.items() if count >= 2 * error_bound
    } <= estimated_counts.keys()
    assert all(
        exact_counts[key] >= error_bound >= abs(count - exact_counts[key])
        for key, count in estimated_counts.items()
    )


def test_frequent_ids_are_accurate_when_cardinality_exceeds_sketch_size(spark):
    row_id = F.col("id")
    patient_id = (
        F.when(row_id % 500 == 0, -1).when(row_id % 1100 == 1, -2).otherwise(row_id)
    )
    events_df = spark.range(500_000).select(patient_id.alias("patient_id"))
    [(_, value, count)] = collect_sorted_rows(
        sketches.find_frequent_ids(events_df, ["patient_id"])
    )
    assert value == "-1" and abs(count - 1000) <= 250


def held_out(predictions_df, data_dir):
    """Join labelled stays to their predictions and return (training, holdout) pandas DataFrames."""
    labels_sql = f"""
        SELECT fact_key, department, length_of_stay_hours AS hours
        FROM {STAYS} LEFT JOIN {WARDS} ON surrogate_key = department_sk WHERE {IS_LABELLED}
    """
    stays_pdf = (
        run_sql(data_dir, labels_sql)
        .to_pandas()
        .merge(predictions_df.toPandas(), on="fact_key")
    )
    assert stays_pdf["is_holdout"].equals(
        stays_pdf["fact_key"].str[0].isin(list("0123"))
    )
    stays_pdf["overstays"] = (stays_pdf["hours"] > 50).astype(float)
    return stays_pdf[~stays_pdf["is_holdout"]], stays_pdf[stays_pdf["is_holdout"]]


def predict_department_baseline(train_pdf, holdout_pdf, label_col, statistic):
    per_department = train_pdf.groupby("department")[label_col].agg(statistic)
    return (
        holdout_pdf["department"]
        .map(per_department)
        .fillna(train_pdf[label_col].agg(statistic))
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_stay_length_model_outperforms_department_median(spark, scale):
    data_dir = get_sample_snapshot_path(scale)
    train_pdf, holdout_pdf = held_out(
        estimates.stay_length_model(spark, data_dir), data_dir
    )
    baseline = predict_department_baseline(train_pdf, holdout_pdf, "hours", "median")
    predicted = holdout_pdf["predicted_hours"]
    hours = holdout_pdf["hours"]
    assert (hours - predicted).abs().mean() < (hours - baseline).abs().mean()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_overstay_risk_model_outperforms_department_base_rate(spark, scale):
    data_dir = get_sample_snapshot_path(scale)
    train_pdf, holdout_pdf = held_out(
        estimates.overstay_risk_model(spark, data_dir), data_dir
    )
    baseline = predict_department_baseline(train_pdf, holdout_pdf, "overstays", "mean")
    risk = holdout_pdf["overstay_risk"]
    outcome = holdout_pdf["overstays"]
    assert risk.between(0, 1).all()
    assert ((outcome - risk) ** 2).mean() < ((outcome - baseline) ** 2).mean()


@pytest.mark.parametrize(
    "hours",
    ["if(pmod(hash(fact_key), 2) = 0, 72, hours)", "pmod(hash(fact_key), 200)"],
    ids=["half of all stays are alike", "nothing explains the length"],
)
def test_stay_length_model_matches_median_baseline_with_uninformative_features(
    spark, hours
):
    features_df = stay_outcomes.stay_features(
        read_snapshot_star(spark, get_sample_snapshot_path("sf0.1"))
    )
    features_df = features_df.withColumn("hours", F.expr(hours).cast("double"))
    model = stay_outcomes.fit_stay_length(stay_outcomes.training_stays(features_df))
    stays_pdf = (
        stay_outcomes.predict_stay_length(model, features_df)
        .toPandas()
        .dropna(subset="hours")
    )
    train_pdf = stays_pdf[~stays_pdf["is_holdout"]]
    holdout_pdf = stays_pdf[stays_pdf["is_holdout"]]
    baseline = predict_department_baseline(train_pdf, holdout_pdf, "hours", "median")
    predicted = holdout_pdf["predicted_hours"]
    hours = holdout_pdf["hours"]
    assert (hours - predicted).abs().mean() <= 1.01 * (hours - baseline).abs().mean()


@pytest.mark.parametrize("column", STAY_MODELS)
def test_scores_every_stay_independently_of_holdout_labels_and_row_order(
    spark, messy, column
):
    fit, predict = STAY_MODELS[column]
    features_df = stay_outcomes.stay_features(read_snapshot_star(spark, messy))
    perturbed_labels = F.when(F.col("is_holdout"), 9999.0).otherwise(F.col("hours"))
    scores, perturbed_scores = (
        collect_sorted_rows(
            predict(fit(stay_outcomes.training_stays(stays_df)), stays_df),
            "fact_key",
            column,
        )
        for stays_df in (
            features_df,
            features_df.withColumn("hours", perturbed_labels).repartition(5),
        )
    )
    assert [row[:1] for row in scores] == collect_sorted_rows(
        run_sql(messy, f"SELECT fact_key FROM {STAYS}")
    )
    assert all(np.isfinite(score) and score >= 0 for _, score in scores)
    assert_same_rows(perturbed_scores, scores)


@pytest.mark.parametrize("column", STAY_MODELS)
def test_scores_are_null_when_training_set_is_empty(spark, messy, column):
    fit, predict = STAY_MODELS[column]
    features_df = stay_outcomes.stay_features(read_snapshot_star(spark, messy))
    assert set(
        collect_sorted_rows(predict(fit(features_df.limit(0)), features_df), column)
    ) == {(None,)}


def test_fit_effects_recovers_true_effect_and_ignores_noise_factor(spark):
    df = spark.range(20_000).selectExpr(
        "id % 2 AS real", "id DIV 20 AS useless", "randn(1) AS e"
    )
    residual = F.col("real") - 0.5 + F.col("e")
    effects_df = fit_effects(
        df, {"real": ["real"], "useless": ["useless"]}, residual, F.lit(1.0)
    )
    max_effects = dict(
        collect_sorted_rows(
            effects_df.groupBy("factor").agg(F.max(F.abs("level_effect")))
        )
    )
    assert (
        max_effects["real"] == pytest.approx(0.5, abs=0.05)
        and max_effects["useless"] < 0.05
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_daily_mean_baseline(spark, scale):
    data_dir = get_sample_snapshot_path(scale)
    baseline_sql = f"""
        SELECT hospital_id, day::DATE, count(*) FILTER (admission_date = day),
               count(*) FILTER (admission_date BETWEEN '2025-01-25' AND '2025-02-21') / 28
        FROM {WARD_STAYS}, range(DATE '2025-02-22', DATE '2025-03-01', INTERVAL 1 DAY) week(day)
        WHERE hospital_id IS NOT NULL
        GROUP BY hospital_id, day HAVING min(admission_date) < '2025-02-22'
    """
    baseline_rows = collect_sorted_rows(run_sql(data_dir, baseline_sql))
    forecast_rows = collect_sorted_rows(estimates.admission_forecast(spark, data_dir))
    assert [row[:3] for row in forecast_rows] == [row[:3] for row in baseline_rows]
    squared_errors = [
        sum((row[2] - row[3]) ** 2 for row in rows)
        for rows in (forecast_rows, baseline_rows)
    ]
    assert squared_errors[0] < squared_errors[1]


def test_forecast_has_no_data_leakage_from_forecast_week(spark, messy):
    star = read_snapshot_star(spark, messy)
    history_df = star.fact_patient_flow.where(
        F.col("admission_date") < FORECAST_START_DATE
    )
    full_data_forecast_df, history_only_forecast_df = (
        admissions.forecast_admissions(
            admissions.daily_admissions(input_star), FORECAST_START_DATE
        )
        for input_star in (star, replace(star, fact_patient_flow=history_df))
    )
    forecast_rows = collect_sorted_rows(full_data_forecast_df.drop("actual_admissions"))
    assert forecast_rows and all(
        np.isfinite(row[2]) and row[2] >= 0 for row in forecast_rows
    )
    assert_same_rows(
        collect_sorted_rows(history_only_forecast_df.drop("actual_admissions")),
        forecast_rows,
    )


def test_forecast_does_not_treat_outlier_as_weekly_seasonality(spark):
    outlier_day = FORECAST_START_DATE - timedelta(days=12)
    days = [FORECAST_START_DATE - timedelta(days=n) for n in range(1, 29)]
    rows = [
        (hospital_id, day, 5000 if day == outlier_day else 100)
        for hospital_id in range(3)
        for day in days
    ]
    daily_df = create_df(
        spark, "hospital_id bigint, admission_date date, admissions bigint", rows
    )
    forecast_df = admissions.forecast_admissions(daily_df, FORECAST_START_DATE)
    assert all(
        95 < value < 115
        for (value,) in collect_sorted_rows(forecast_df, "forecast_admissions")
    )


def test_forecast_uses_older_history_but_ignores_outlier_date(spark):
    days = {n: FORECAST_START_DATE - timedelta(days=n) for n in range(1, 57)}
    rows = [
        (hospital_id, day, 100 if n <= 28 else 80)
        for hospital_id in range(40)
        for n, day in days.items()
    ]
    rows.append((0, FORECAST_START_DATE - timedelta(days=70), 1))
    daily_df = create_df(
        spark, "hospital_id bigint, admission_date date, admissions bigint", rows
    )
    forecast_df = admissions.forecast_admissions(daily_df, FORECAST_START_DATE)
    assert all(
        88 < value < 93
        for (value,) in collect_sorted_rows(forecast_df, "forecast_admissions")
    )
