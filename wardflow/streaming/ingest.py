"""Streaming ingestion from the broker to bronze, and from bronze to silver."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardflow.functions.rules import ALLOWED_LATENESS_SECONDS
from wardflow.operators.cleaning import clean_events, decode_payload
from wardflow.sources import files
from wardflow.sources.broker import read_broker_stream
from wardflow.sources.layers import bronze_table, declare_silver_table
from wardflow.streaming.runtime import AVAILABLE_NOW_TRIGGER, TriggerConfig, start

_FILES_PER_LIVE_BATCH = 4
_BRONZE_BYTES_PER_FILE = 64 << 20


def start_bronze(
    spark: SparkSession,
    source_format: str,
    source_options: Mapping[str, str],
    bronze_path: str,
    checkpoint: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append every broker message to bronze unvalidated, so it can be reprocessed at any time."""
    files.require_disjoint_paths(spark, bronze=bronze_path, checkpoint=checkpoint)
    options = {**pace.file_options, **source_options}
    messages = read_broker_stream(spark, source_format, options, checkpoint)
    writer = bronze_table(spark, bronze_path).stream_writer(decode_payload(messages))
    return start(spark, writer, checkpoint, pace)


def start_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    *,
    extra_fields: StructType | None = None,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    first_arrival_wins: bool = False,
    files_per_date: int | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Stream deduplicated events from bronze to silver, dropping those that arrive too late.

    The stream can be restarted with more ``extra_fields``. They become new silver columns that are
    null in existing rows. A micro-batch writes at most ``files_per_date`` files per date partition,
    each from one task, regardless of the number of state partitions. The default is a small
    constant for interval triggers, and scales with the average bronze partition size for catch-up
    runs. See :func:`clean_events` for ``first_arrival_wins``.
    """
    files.require_disjoint_paths(
        spark, bronze=bronze_path, silver=silver_path, checkpoint=checkpoint
    )
    pace.require_whole_backlog("which events count as late")
    bronze = bronze_table(spark, bronze_path).stream()
    if files_per_date is None and not pace.interval:
        files_per_date = (
            files.get_avg_partition_bytes(spark, bronze_path) // _BRONZE_BYTES_PER_FILE
            + 1
        )
    events = clean_events(bronze, extra_fields, lateness_seconds, first_arrival_wins)
    silver = declare_silver_table(spark, silver_path, extra_fields)
    writer = silver.stream_writer(events, files_per_date or _FILES_PER_LIVE_BATCH)
    return start(spark, writer, checkpoint, pace)
