"""Shared plan helpers for reading snapshots and creating isolated output locations."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardflow.analytics.star import Star
from wardflow.jobs.gold import read_new_events
from wardflow.jobs.gold_maintenance import adopt_gold
from wardflow.operators import lifecycle
from wardflow.operators.marks import load_high_water
from wardflow.sources.scratch import generate_scratch_path
from wardflow.sources.snapshot import Snapshot
from wardflow.streaming.runtime import TriggerConfig

# Trigger for streams that keep running throughout a replay.
LIVE_TRIGGER = TriggerConfig(interval="200 milliseconds")


class SimulatedCrash(Exception):
    """Raised to deliberately fail a job and test its recovery."""


def read_snapshot_star(spark: SparkSession, data_dir: str) -> Star:
    return Star.read(Snapshot(spark, data_dir).gold_tables())


def read_pending_batch(snapshot: Snapshot) -> DataFrame:
    """Read the events that the next gold run on the snapshot would process."""
    watermark = load_high_water(snapshot.read("job_marks"))
    return read_new_events(
        snapshot.spark, snapshot.table("silver_events").path, watermark
    )


def get_pending_movements(snapshot: Snapshot) -> lifecycle.LifecycleChanges:
    """Return the stays that the next gold run on the snapshot would open and close."""
    open_sessions = snapshot.read("open_sessions")
    bed_state = snapshot.read("bed_state")
    return lifecycle.apply_batch(read_pending_batch(snapshot), open_sessions, bed_state)


def create_working_copy(
    snapshot: Snapshot, table_names: Sequence[str] | None = None
) -> tuple[str, str]:
    """Create a writable copy of the snapshot's gold tables; return ``(silver_path, gold_root)``."""
    gold_root = generate_scratch_path(snapshot.spark, "gold")
    adopt_gold(snapshot.spark, snapshot.gold_tables(), gold_root, table_names)
    return snapshot.table("silver_events").path, gold_root


def generate_database_name() -> str:
    """Generate a unique database name to isolate each plan's tables and views."""
    return f"wardflow_{uuid.uuid4().hex}"
