"""Streaming counts of admissions and discharges per hospital and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.rules import (
    ALLOWED_LATENESS_SECONDS,
    is_admission,
    is_discharge,
)
from wardflow.functions.times import utc_hour_start
from wardflow.operators.merges import upsert
from wardflow.operators.stream_dedup import WATERMARK_TIME, stream_dedup
from wardflow.schemas import BIGINT, EVENT_KEY, TIMESTAMP, schema
from wardflow.sources import files
from wardflow.sources.journal import Journal
from wardflow.sources.scratch import Stage
from wardflow.sources.tables import Partitioning, Table
from wardflow.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    start_merge_stream,
    read_silver_stream,
)

HOURLY_ACTIVITY = schema(
    hospital_id=BIGINT,
    hour_start=TIMESTAMP,
    admissions=BIGINT,
    discharges=BIGINT,
    other_events=BIGINT,
)


def start_hourly_activity(
    spark: SparkSession,
    silver_path: str,
    output_root: str,
    checkpoint: str,
    *,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert hourly counts, including open windows, rewriting only the affected date partitions."""
    files.require_disjoint_paths(
        spark, silver=silver_path, output=output_root, checkpoint=checkpoint
    )
    pace.require_whole_backlog("which events count as late")
    table = _counts_table(spark, output_root)

    def stage_batch(updates: DataFrame, stage: Stage) -> None:
        existing = table.read_partitions_of(updates)
        stage("counts", upsert(existing, updates, ["hospital_id", "hour_start"]))

    counts = aggregate_hourly_counts(
        read_silver_stream(spark, silver_path, pace), lateness_seconds
    )
    journal = Journal(spark, f"{output_root}/journal", {"counts": table})
    return start_merge_stream(counts, journal, stage_batch, checkpoint, pace)


def read_hourly_activity(spark: SparkSession, output_root: str) -> DataFrame:
    return _counts_table(spark, output_root).read_or_empty()


def aggregate_hourly_counts(events: DataFrame, lateness_seconds: int) -> DataFrame:
    """Count distinct events per hospital and hour, evicting windows behind the watermark."""
    dedup_key = ["hospital_id", *EVENT_KEY]
    deduped = stream_dedup(events.select(dedup_key), dedup_key, lateness_seconds)
    hour_start = utc_hour_start("activity_time").alias("hour_start")
    counts = deduped.groupBy(
        F.window(WATERMARK_TIME, "1 hour"), "hospital_id", hour_start
    ).agg(
        F.count_if(is_admission()).alias("admissions"),
        F.count_if(is_discharge()).alias("discharges"),
        (F.count("*") - F.count_if(is_admission() | is_discharge())).alias(
            "other_events"
        ),
    )
    return counts.select(HOURLY_ACTIVITY.names)


def _counts_table(spark: SparkSession, output_root: str) -> Table:
    by_date = Partitioning.by_date_of("hour_start", "activity_date")
    return Table(spark, f"{output_root}/hourly_activity", HOURLY_ACTIVITY, by_date)
