"""Group effects with empirical Bayes shrinkage, used by every model in this package.

A factor, such as the ward, groups observations into levels. A level's effect is its total residual
divided by its total weight, shrunk towards zero. Shrinkage is stronger for levels with little data
and factors with low between-level variance, so an uninformative factor barely reduces accuracy.
Fitting is a single aggregation, so it is non-iterative, robust to data skew and reproducible.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.keyed import lookup
from wardflow.sources.scratch import materialize

# Maps each factor name to the columns that define its levels.
Factors = Mapping[str, Sequence[str]]


def fit_effects(
    df: DataFrame, factors: Factors, residual: Column, weight: Column
) -> DataFrame:
    """Estimate the ``level_effect`` for each ``factor`` and ``level``.

    Assumes each ``residual`` has a mean of ``weight`` times the effect and variance proportional
    to ``weight``. Use a weight of 1 for a continuous outcome, p(1 - p) for a probability, or the
    expected count for a relative rate.
    """
    factor_levels = [
        F.struct(F.lit(name).alias("factor"), _level(columns).alias("level"))
        for name, columns in factors.items()
    ]
    observations = df.select(
        F.inline(F.array(*factor_levels)),
        residual.alias("residual"),
        weight.alias("weight"),
    )
    residual = F.col("residual")
    weight = F.col("weight")
    level_stats = materialize(
        observations.groupBy("factor", "level")
        .agg(
            F.sum(residual).alias("residual"),
            F.sum(residual**2).alias("squares"),
            F.sum(weight).alias("weight"),
        )
        .filter(weight > 0)
    )
    # Method of moments: with no effect, a level's expected squared total equals its sum of squares.
    between_variance = F.sum((residual**2 - F.col("squares")) / weight) / F.sum(weight)
    factor_variances = level_stats.groupBy("factor").agg(
        F.greatest(between_variance, F.lit(0.0)).alias("signal"),
        (F.sum("squares") / F.sum(weight)).alias("noise"),
    )
    signal = F.col("signal")
    effect = F.try_divide(signal * residual, signal * weight + F.col("noise"))
    joined = level_stats.join(F.broadcast(factor_variances), "factor")
    return materialize(joined.select("factor", "level", effect.alias("level_effect")))


def with_effect(df: DataFrame, factors: Factors, effects: DataFrame) -> DataFrame:
    """Add an ``effect`` column summing the effects of all factors. Unseen levels contribute zero."""
    df = df.withColumn("effect", F.lit(0.0))
    for name, columns in factors.items():
        factor_effects = effects.filter(F.col("factor") == name).drop("factor")
        joined = lookup(
            df.withColumn("level", _level(columns)), factor_effects, ["level"]
        )
        total = F.col("effect") + F.coalesce("level_effect", F.lit(0.0))
        df = joined.withColumn("effect", total).drop("level", "level_effect")
    return df


def _level(columns: Sequence[str]) -> Column:
    return F.xxhash64(*columns, *map(F.isnull, columns))
