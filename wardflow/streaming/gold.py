"""Update the gold tables from the silver stream instead of a high-water mark."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardflow.jobs.gold import stage_gold_step
from wardflow.operators.cleaning import with_patient
from wardflow.sources import files
from wardflow.sources.layers import gold_store
from wardflow.sources.scratch import Stage
from wardflow.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    start_merge_stream,
    read_silver_stream,
)


def start_gold(
    spark: SparkSession,
    silver_path: str,
    gold_root: str,
    checkpoint: str,
    *,
    run_time: datetime | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Apply the gold step to each silver micro-batch, stamped with ``run_time`` or the current time.

    Progress is tracked by file rather than event time, so late-arriving events are still applied.
    A scheduled batch run would skip them because they fall behind its high-water mark.
    """
    files.require_disjoint_paths(
        spark, silver=silver_path, gold=gold_root, checkpoint=checkpoint
    )
    pace.require_whole_backlog("which admissions are accepted")
    store = gold_store(spark, gold_root)

    def stage_batch(batch_df: DataFrame, stage: Stage) -> None:
        stage_gold_step(store, batch_df, run_time or datetime.now(UTC), stage)

    events = with_patient(read_silver_stream(spark, silver_path, pace))
    return start_merge_stream(events, store, stage_batch, checkpoint, pace)
