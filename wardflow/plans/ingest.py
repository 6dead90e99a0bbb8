"""Plans for broker-to-silver ingestion and its data quality reports."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from wardflow.analytics import feed
from wardflow.jobs import silver
from wardflow.jobs.compaction import TARGET_FILE_BYTES, compact_table
from wardflow.operators import cleaning, faults
from wardflow.operators.marks import load_high_water
from wardflow.plans import timeline
from wardflow.plans.workspace import LIVE_TRIGGER, SimulatedCrash
from wardflow.schemas import STRING, schema
from wardflow.sources.broker import ARCHIVE
from wardflow.sources.layers import bronze_table, silver_events_table, silver_table
from wardflow.sources.scratch import generate_scratch_path
from wardflow.sources.snapshot import Snapshot
from wardflow.streaming.ingest import start_bronze, start_silver
from wardflow.streaming.replay import (
    deliver,
    split_by_arrival_time,
    get_arrival_midpoint,
)
from wardflow.streaming.runtime import AVAILABLE_NOW_TRIGGER, start


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all broker messages, restarting the query halfway, and return the bronze table."""
    messages_df = Snapshot(spark, data_dir).read("broker_messages")
    root = generate_scratch_path(spark, "bronze_ingest")
    topic_path = f"{root}/topic"
    bronze_path = f"{root}/bronze"
    checkpoint = f"{root}/checkpoint"
    for _ in deliver(messages_df, [get_arrival_midpoint(messages_df)], topic_path):
        start_bronze(
            spark, ARCHIVE, {"path": topic_path}, bronze_path, checkpoint
        ).awaitTermination()
    return bronze_table(spark, bronze_path).read()


def bronze_live_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream from the latest offsets, starting halfway through the feed, and return bronze.

    A directory simulates the topic; with ``build_kafka_options`` the same job reads a real broker.
    The backlog is skipped, and the running query ingests later messages regardless of any offset
    gaps between them.
    """
    messages_df = Snapshot(spark, data_dir).read("broker_messages")
    root = generate_scratch_path(spark, "bronze_live_broker")
    topic_path = f"{root}/topic"
    bronze_path = f"{root}/bronze"
    checkpoint = f"{root}/checkpoint"
    batches = deliver(messages_df, [get_arrival_midpoint(messages_df)], topic_path)
    next(batches)
    options = {"path": topic_path, "startingOffsets": "latest"}
    query = start_bronze(
        spark, ARCHIVE, options, bronze_path, checkpoint, pace=LIVE_TRIGGER
    )
    try:
        for _ in batches:
            query.processAllAvailable()
    finally:
        query.stop()
    return bronze_table(spark, bronze_path).read()


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every bronze message into typed event columns, with nulls for unparseable values."""
    bronze_df = Snapshot(spark, data_dir).read("bronze_messages")
    return cleaning.parse_events(bronze_df).select(silver.PARSED_EVENTS_SCHEMA.names)


def silver_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze in three batches, restarting between them, and return the silver table."""
    messages_df = Snapshot(spark, data_dir).read("bronze_messages")
    root = generate_scratch_path(spark, "silver_clean_stream")
    bronze_path = f"{root}/bronze"
    silver_path = f"{root}/silver"
    checkpoint = f"{root}/checkpoint"
    for _ in deliver(messages_df, timeline.BRONZE_CUTOFFS, bronze_path):
        start_silver(spark, bronze_path, silver_path, checkpoint).awaitTermination()
    return silver_table(spark, silver_path).read()


def silver_column_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile silver's columns, inferred from its path, after two writers each add a column."""
    messages_df = Snapshot(spark, data_dir).read("bronze_messages")
    root = generate_scratch_path(spark, "silver_column_discovery")
    paths = bronze_path, silver_path, _ = (
        f"{root}/bronze",
        f"{root}/silver",
        f"{root}/checkpoint",
    )
    extra_fields = (None, schema(admission_source=STRING), schema(note=STRING))
    for batch_index in deliver(messages_df, timeline.BRONZE_CUTOFFS, bronze_path):
        query = start_silver(
            spark,
            *paths,
            extra_fields=extra_fields[batch_index],
            first_arrival_wins=True,
        )
        query.awaitTermination()
    return feed.profile_columns(silver_table(spark, silver_path).read())


def silver_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return silver after streaming three batches and compacting after each of the last two.

    The first compaction is interrupted by a simulated crash and then retried.
    """

    def simulate_crash() -> None:
        raise SimulatedCrash

    root = generate_scratch_path(spark, "silver_compaction")
    source, target = (
        silver_events_table(spark, f"{root}/{name}") for name in ("inbox", "silver")
    )
    events_df = Snapshot(spark, data_dir).read("silver_events")
    for batch_index in deliver(events_df, timeline.SILVER_CUTOFFS, source.path):
        writer = target.stream_writer(source.stream())
        start(
            spark, writer, f"{root}/checkpoint", AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        if batch_index == 1:
            with suppress(SimulatedCrash):
                compact_table(
                    spark, target.path, target_bytes, after_overwrite=simulate_crash
                )
        if batch_index >= 1:
            compact_table(spark, target.path, target_bytes)
    return target.read()


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver backfilled from all of bronze in one batch, so no event is dropped as late."""
    source = Snapshot(spark, data_dir).table("bronze_messages")
    return silver.backfill_silver(
        spark, source.path, generate_scratch_path(spark, "silver_backfill")
    ).read()


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches, the second with a new column, and read with a schema adding another."""
    bronze_df = Snapshot(spark, data_dir).read("bronze_messages")
    path = generate_scratch_path(spark, "silver_schema_evolution")
    extra_fields = schema(admission_source=STRING)
    earlier_df, later_df = split_by_arrival_time(
        bronze_df, [timeline.NEW_FIELD_ADOPTED_AT]
    )
    silver.append_parsed_events(earlier_df, path)
    silver.append_parsed_events(later_df, path, extra_fields)
    return silver.parsed_events_table(
        spark, path, schema(extra_fields, discharge_reason=STRING)
    ).read()


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bronze messages and return one row per message and failure reason."""
    source = Snapshot(spark, data_dir).table("bronze_messages")
    return silver.quarantine_bronze(
        spark, source.path, generate_scratch_path(spark, "quarantine")
    ).read()


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver events with one of six fault types injected into about 5% of them."""
    return faults.inject_faults(Snapshot(spark, data_dir).read("silver_events"))


def broker_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges of broker records that expired before they were consumed."""
    return feed.find_offset_gaps(Snapshot(spark, data_dir).read("broker_messages"))


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that need repair, flagging or deduplication per day and hospital."""
    return feed.compute_daily_quality(Snapshot(spark, data_dir).read("bronze_messages"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift as the daily usage of expected and unexpected JSON payload fields."""
    return feed.compute_field_drift(Snapshot(spark, data_dir).read("bronze_messages"))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival delays per hospital against the ten-minute watermark delay."""
    return feed.compute_arrival_delays(Snapshot(spark, data_dir).read("silver_events"))


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows written, dropped as late and dropped as duplicates per silver stream batch."""
    bronze_df = Snapshot(spark, data_dir).read("bronze_messages")
    return feed.reconcile_silver(bronze_df, timeline.BRONZE_CUTOFFS)


def events_lost_behind_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late events that scheduled gold runs skip because of the high-water mark."""
    snapshot = Snapshot(spark, data_dir)
    high_water_mark = load_high_water(snapshot.read("job_marks"))
    return feed.find_events_behind_watermark(
        snapshot.read("silver_events"), high_water_mark, timeline.SILVER_CUTOFFS
    )
