"""High-water marks: the latest event time that an incremental job has processed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.times import from_micros, timestamp_literal

# The gold job's key in the high-water mark table, and the default mark for a job's first run.
GOLD_JOB = "patient_flow_gold"
INITIAL_MARK = datetime(1900, 1, 1, tzinfo=UTC)


def get_max_timestamp(df: DataFrame, column: str = "activity_time") -> datetime | None:
    """Return the maximum of ``column`` with microsecond precision, or None if ``df`` is empty."""
    (micros,) = df.agg(F.max(F.unix_micros(column))).first()
    return None if micros is None else from_micros(micros)


def load_high_water(marks: DataFrame, job_name: str = GOLD_JOB) -> datetime:
    """Return a job's stored high-water mark, or ``INITIAL_MARK`` if it has none."""
    job_marks = marks.filter(F.col("job_name") == job_name)
    return get_max_timestamp(job_marks, "last_processed_ts") or INITIAL_MARK


def since_high_water(events: DataFrame, mark: datetime) -> DataFrame:
    """Return the events strictly after ``mark``, using a literal to allow predicate pushdown."""
    return events.filter(F.col("activity_time") > timestamp_literal(mark))


def build_high_water_row(
    spark: SparkSession, mark: datetime, job_name: str = GOLD_JOB
) -> DataFrame:
    """Build a job's row for the high-water mark table."""
    return spark.range(1, numPartitions=1).select(
        F.lit(job_name).alias("job_name"),
        timestamp_literal(mark).alias("last_processed_ts"),
    )
