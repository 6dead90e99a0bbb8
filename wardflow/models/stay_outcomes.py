"""Models that predict length of stay and overstay risk at admission.

Both models start from a per-department baseline and adjust it for the ward, the patient's age and
gender, and the time of admission.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.analytics.star import Star
from wardflow.functions.rules import OVERSTAY_HOURS, age_decade, is_valid_stay_length
from wardflow.functions.times import to_utc_ntz
from wardflow.models.effects import Factors, fit_effects, with_effect
from wardflow.operators.keyed import null_safe_join
from wardflow.operators.quantiles import interpolated_percentile, ranked_values
from wardflow.schemas import WARD_KEY
from wardflow.sources.scratch import materialize

FACTORS: Factors = {
    "ward": WARD_KEY,
    "age": ["department", "age_decade"],
    "gender": ["gender"],
    "weekday": ["weekday"],
    "shift": ["shift"],
}

# Fact keys are hashes, so these leading hex digits select a deterministic 25% holdout set.
HOLDOUT_DIGITS = ("0", "1", "2", "3")

_SHIFT_HOURS = 6
_EFFECT_SCALES = (0.0, 0.25, 0.5, 0.75, 1.0)

# Weight of the global baseline, as a number of stays, when smoothing a department's baseline.
_PRIOR_STAYS = 1

# Log stay lengths are rounded to this many decimals (0.1%) before computing the median.
_LOG_HOURS_DECIMALS = 3


@dataclass(frozen=True)
class StayModel:
    """Per-department baselines, a global fallback for unseen departments, and factor effects."""

    baselines: DataFrame
    overall: float | None
    effects: DataFrame
    strength: float = 1.0

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``baseline`` and ``effect`` columns. ``baseline`` is null without training data."""
        baseline_df = _with_baseline(features, self.baselines, self.overall)
        scored = with_effect(baseline_df, FACTORS, self.effects)
        return scored.withColumn("effect", self.strength * F.col("effect"))


def score_stay_lengths(star: Star) -> DataFrame:
    """Train on completed non-holdout stays and return ``predicted_hours`` for every stay."""
    features = materialize(stay_features(star))
    scored = predict_stay_length(fit_stay_length(training_stays(features)), features)
    return scored.select("fact_key", "is_holdout", "predicted_hours")


def score_overstay_risks(star: Star) -> DataFrame:
    """Train on completed non-holdout stays and return ``overstay_risk`` for every stay."""
    features = materialize(stay_features(star))
    scored = predict_overstay_risk(
        fit_overstay_risk(training_stays(features)), features
    )
    return scored.select("fact_key", "is_holdout", "overstay_risk")


def stay_features(star: Star) -> DataFrame:
    """Return each stay's admission-time features, ``is_holdout`` and ``hours`` (null if invalid)."""
    stays = star.stays(
        "patient_sk", "department_sk", "admission_time", "length_of_stay_hours"
    )
    hours = F.col("length_of_stay_hours")
    admission_utc = to_utc_ntz("admission_time")
    return star.with_ward(
        star.with_patient(stays, ["gender", "age"], "left"), "left"
    ).select(
        "fact_key",
        F.substring("fact_key", 1, 1).isin(*HOLDOUT_DIGITS).alias("is_holdout"),
        *WARD_KEY,
        "gender",
        age_decade(F.col("age")).alias("age_decade"),
        F.weekday(admission_utc).alias("weekday"),
        F.floor(F.hour(admission_utc) / _SHIFT_HOURS).alias("shift"),
        F.when(is_valid_stay_length(hours), hours).alias("hours"),
    )


def training_stays(features: DataFrame) -> DataFrame:
    return features.filter(~F.col("is_holdout") & F.isnotnull("hours"))


def fit_stay_length(training: DataFrame) -> StayModel:
    """Fit a model of median log length of stay, since the median minimizes absolute error."""
    log_hours = F.log1p("hours")
    department_stats, global_baseline = _smooth_baselines(
        ranked_values(training, ["department"], F.round(log_hours, _LOG_HOURS_DECIMALS))
        .groupBy("department")
        .agg(
            F.sum("frequency").alias("stays"),
            interpolated_percentile(50).alias("baseline"),
            (F.sum(F.col("value") * F.col("frequency")) / F.sum("frequency")).alias(
                "mean"
            ),
        )
    )
    joined = null_safe_join(training, department_stats, ["department"], "inner")
    effects = fit_effects(joined, FACTORS, log_hours - F.col("mean"), F.lit(1.0))
    model = StayModel(
        department_stats.select("department", "baseline"), global_baseline, effects
    )
    return _tune_effect_scale(
        model, training, lambda effect: F.abs(F.col("hours") - _predicted_hours(effect))
    )


def predict_stay_length(model: StayModel, features: DataFrame) -> DataFrame:
    hours = _predicted_hours(F.col("effect"))
    return model.score(features).select(
        *features.columns, hours.alias("predicted_hours")
    )


def fit_overstay_risk(
    training: DataFrame, limit_hours: float = OVERSTAY_HOURS
) -> StayModel:
    """Fit a model of the overstay rate. As on a logistic curve, effects shrink near 0 and 1."""
    label = (F.col("hours") > limit_hours).cast("double")
    department_stats, global_baseline = _smooth_baselines(
        training.groupBy("department").agg(
            F.count("*").alias("stays"), F.avg(label).alias("baseline")
        )
    )
    baselines = department_stats.select("department", "baseline")
    base_rate = F.col("baseline")
    baseline_df = _with_baseline(training, baselines, global_baseline)
    effects = fit_effects(
        baseline_df, FACTORS, label - base_rate, base_rate * (1 - base_rate)
    )
    model = StayModel(baselines, global_baseline, effects)
    return _tune_effect_scale(
        model, training, lambda effect: (label - _predicted_risk(effect)) ** 2
    )


def predict_overstay_risk(model: StayModel, features: DataFrame) -> DataFrame:
    risk = _predicted_risk(F.col("effect"))
    return model.score(features).select(*features.columns, risk.alias("overstay_risk"))


def _predicted_hours(effect: Column) -> Column:
    return _clip(F.expm1(F.col("baseline") + effect), 0.0, sys.float_info.max)


def _predicted_risk(effect: Column) -> Column:
    base_rate = F.col("baseline")
    return _clip(base_rate + base_rate * (1 - base_rate) * effect, 0.0, 1.0)


def _tune_effect_scale(
    model: StayModel, training: DataFrame, loss_fn: Callable[[Column], Column]
) -> StayModel:
    """Return the model with the effect scale that minimizes training loss.

    Effects are fitted independently and to means. They overcorrect when factors are correlated, or
    when many stays share a standard length at which the median should remain.
    """
    losses = (F.avg(loss_fn(scale * F.col("effect"))) for scale in _EFFECT_SCALES)
    _, best_scale = min(zip(model.score(training).agg(*losses).first(), _EFFECT_SCALES))
    return replace(model, strength=best_scale)


def _clip(value: Column, lower: float, upper: float) -> Column:
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def _smooth_baselines(department_stats: DataFrame) -> tuple[DataFrame, float | None]:
    """Shrink baselines toward the global one to stabilize rare departments (mostly misspellings)."""
    department_stats = materialize(department_stats)
    stay_count = F.col("stays")
    baseline = F.col("baseline")
    (global_baseline,) = department_stats.agg(
        F.sum(stay_count * baseline) / F.sum(stay_count)
    ).first()
    smoothed = (stay_count * baseline + _PRIOR_STAYS * F.lit(global_baseline)) / (
        stay_count + _PRIOR_STAYS
    )
    return department_stats.withColumn("baseline", smoothed), global_baseline


def _with_baseline(
    stays: DataFrame, baselines: DataFrame, global_baseline: float | None
) -> DataFrame:
    joined = null_safe_join(stays, baselines, ["department"], "left")
    return joined.withColumn("baseline", F.coalesce("baseline", F.lit(global_baseline)))
