"""Exact percentiles per group. Unlike Spark's own, they never hold a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.running import sum_after, sum_before, with_running


def ranked_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a cumulative histogram per group, to aggregate by ``keys`` with the functions below.

    Each distinct ``value`` has its ``frequency``, the number of rows ``below`` it and the group's
    ``total`` row count.
    """
    histogram = df.groupBy(*keys, value.alias("value")).agg(
        F.count("*").alias("frequency")
    )
    frequency = F.col("frequency")
    ranked = with_running(
        histogram,
        keys,
        ["value"],
        below=sum_before(frequency),
        above=sum_after(frequency),
    )
    return ranked.withColumn("total", F.col("below") + frequency + F.col("above")).drop(
        "above"
    )


def discrete_percentile(percent: int) -> Column:
    """Return the smallest value whose cumulative percentage of rows is at least ``percent``."""
    meets_threshold = (F.col("below") + F.col("frequency")) * 100 >= F.col(
        "total"
    ) * percent
    return F.min(F.when(meets_threshold, F.col("value")))


def interpolated_percentile(percent: int) -> Column:
    """Return the continuous percentile, interpolating linearly between the two nearest ranks."""

    def fractional_index(total: Column) -> Column:
        return (total - 1) * percent / 100

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("below") <= index, F.col("value")))

    lower = value_at(F.floor(fractional_index(F.col("total"))))
    upper = value_at(F.ceil(fractional_index(F.col("total"))))
    return lower + (upper - lower) * (fractional_index(F.max("total")) % 1)
