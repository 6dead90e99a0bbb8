"""Plans for the streaming monitors on silver, each stopped and restarted between batches."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardflow.plans.timeline import SILVER_CUTOFFS
from wardflow.sources.scratch import generate_scratch_path
from wardflow.sources.snapshot import Snapshot
from wardflow.streaming.hourly_activity import (
    read_hourly_activity,
    start_hourly_activity,
)
from wardflow.streaming.overstay_alerts import (
    read_overstay_alerts,
    start_overstay_alerts,
)
from wardflow.streaming.replay import deliver, get_arrival_midpoint
from wardflow.streaming.stay_matching import read_completed_stays, start_stay_matching
from wardflow.streaming.ward_board import (
    read_ward_board,
    register_beds,
    start_ward_board,
)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions, discharges and other events per hospital and hour, excluding late data."""
    output = generate_scratch_path(spark, "hourly_activity")
    _replay_silver(
        Snapshot(spark, data_dir), start_hourly_activity, output, SILVER_CUTOFFS
    )
    return read_hourly_activity(spark, output)


def stream_ward_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupied and free bed counts per ward after processing all events."""
    snapshot = Snapshot(spark, data_dir)
    output = generate_scratch_path(spark, "ward_board")
    register_beds(snapshot.read("ward_beds"), snapshot.read("bed_state"), output)
    _replay_silver(snapshot, start_ward_board, output)
    return read_ward_board(spark, output)


def stream_stay_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each admission to every discharge for the same patient and bed in the next 30 days."""
    output = generate_scratch_path(spark, "stay_matching")
    _replay_silver(Snapshot(spark, data_dir), start_stay_matching, output)
    return read_completed_stays(spark, output)


def stream_overstay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for admissions with no discharge within 50 hours."""
    output = generate_scratch_path(spark, "overstay_alerts")
    _replay_silver(Snapshot(spark, data_dir), start_overstay_alerts, output)
    return read_overstay_alerts(spark, output)


def _replay_silver(
    snapshot: Snapshot,
    start: Callable[[SparkSession, str, str, str], StreamingQuery],
    output: str,
    cutoffs: Sequence[datetime] | None = None,
) -> None:
    """Replay silver in batches (two by default), running the monitor query once per batch."""
    events_df = snapshot.read("silver_events")
    root = generate_scratch_path(snapshot.spark, "monitor")
    for _ in deliver(
        events_df, cutoffs or [get_arrival_midpoint(events_df)], f"{root}/silver"
    ):
        start(
            snapshot.spark, f"{root}/silver", output, f"{root}/checkpoint"
        ).awaitTermination()
