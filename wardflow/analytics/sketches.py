"""Mergeable sketch estimates for metrics that refresh too often to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.analytics.kpis import OPEN_STAYS_WITH_BED_SQL, build_star_join_sql
from wardflow.analytics.star import Star
from wardflow.analytics.stays import REPORTED_PERCENTILES
from wardflow.functions.rules import is_valid_stay_length
from wardflow.functions.times import DAYS_PER_WEEK, utc_date
from wardflow.operators.cleaning import with_patient
from wardflow.schemas import WARD_KEY

# 2**14 HyperLogLog buckets give a standard error of 0.8%; low cardinalities are nearly exact.
HLL_LOG_BUCKETS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

ID_COLUMNS = ("patient_id", "bed_id", "hospital_id")
MIN_FREQUENT_SUPPORT = 0.002

# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def approx_bed_kpis(star: Star) -> DataFrame:
    """Compute bed occupancy and turnover by gender from approximate distinct counts."""
    totals = (
        star.sql(build_star_join_sql(["gender"]))
        .groupBy("gender")
        .agg(
            F.expr(OPEN_STAYS_WITH_BED_SQL).alias("open_with_bed"),
            F.hll_sketch_estimate(_build_distinct_sketch("fact_key")).alias("stays"),
            F.hll_sketch_estimate(_build_distinct_sketch("bed_id")).alias("beds_used"),
        )
    )
    return totals.withColumns(
        {
            "bed_occupancy_percent": F.try_divide(
                100 * F.col("open_with_bed"), "beds_used"
            ),
            "bed_turnover_rate": F.try_divide("stays", "beds_used"),
        }
    )


def approx_stay_quantiles(star: Star) -> DataFrame:
    """Estimate length-of-stay percentiles for completed stays per ward."""
    hours = F.col("length_of_stay_hours")
    probabilities = [percent / 100 for percent in REPORTED_PERCENTILES]
    quantiles = F.percentile_approx(hours, probabilities, QUANTILE_ACCURACY)
    return (
        star.ward_stays("length_of_stay_hours")
        .filter(is_valid_stay_length(hours))
        .groupBy(WARD_KEY)
        .agg(
            F.count("*").alias("stays"),
            *(
                quantiles[i].alias(f"p{p}_hours")
                for i, p in enumerate(REPORTED_PERCENTILES)
            ),
        )
    )


def build_daily_patient_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of distinct ``patients`` per hospital and day."""
    activity_date = utc_date("activity_time").alias("activity_date")
    patient_sketch = _build_distinct_sketch("patient_id").alias("patients")
    return (
        with_patient(events).groupBy("hospital_id", activity_date).agg(patient_sketch)
    )


def estimate_weekly_patients(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct patients per hospital from daily sketches."""
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)))
    daily_estimate = F.when(F.col("days_later") == 0, F.hll_sketch_estimate("patients"))
    return (
        sketches.withColumn("days_later", day_offset)
        .groupBy(
            "hospital_id",
            F.date_add("activity_date", "days_later").alias("activity_date"),
        )
        .agg(
            F.max(daily_estimate).alias("patients_day"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients_7d"),
        )
        .filter(F.isnotnull("patients_day"))
    )


def find_frequent_ids(
    events: DataFrame,
    columns: Sequence[str] = ID_COLUMNS,
    min_support: float = MIN_FREQUENT_SUPPORT,
) -> DataFrame:
    """Find all values that occur in at least a ``min_support`` fraction of rows.

    Values below half that threshold are never returned. A single pass builds a frequent-items
    sketch per column, which avoids shuffling the IDs. A sketch of m items overcounts by at most
    3.5 / m of the rows, and is sized to keep this below a quarter of ``min_support``.
    """

    def build_top_k_exprs(step: str, max_items: float) -> list[Column]:
        function_name = f"approx_top_k_{step}"
        size = F.lit(int(max_items))
        return [
            F.call_function(function_name, F.col(name), size).alias(name)
            for name in columns
        ]

    max_tracked = 16 / min_support
    top_k = 2 / min_support
    return (
        events.select([F.col(name).cast("string") for name in columns])
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.count("*").alias("rows"), *build_top_k_exprs("accumulate", max_tracked))
        .groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("rows"), *build_top_k_exprs("combine", max_tracked))
        .select("rows", *build_top_k_exprs("estimate", top_k))
        .unpivot("rows", list(columns), "id_column", "items")
        .select(
            "rows", "id_column", F.inline("items").alias("id_value", "estimated_rows")
        )
        .filter(
            F.isnotnull("id_value")
            & (F.col("estimated_rows") >= 0.75 * min_support * F.col("rows"))
        )
        .drop("rows")
    )


def _build_distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashed first so empty strings are not skipped."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_LOG_BUCKETS
    )
