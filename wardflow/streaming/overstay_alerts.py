"""Alerts for patients who still occupy their bed after the overstay limit.

The clock is the maximum event time across all events. An admission raises an alert once the clock
passes its deadline, even if no further events arrive for that patient. Late events are never
dropped, so state is stored in date-partitioned tables rather than bounded by a watermark.

The watch list is partitioned by discharge date, with open stays in the null partition, and drops
stays that ended within the limit. A micro-batch reads only the partitions its discharges can affect.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.rules import (
    OVERSTAY_HOURS,
    first_matching_label,
    is_admission,
    is_discharge,
)
from wardflow.functions.times import from_micros, timestamp_literal, add_hours, utc_date
from wardflow.operators.keyed import flag_matches, semi_join
from wardflow.operators.lifecycle import split_by_activity
from wardflow.operators.marks import get_max_timestamp
from wardflow.operators.merges import upsert
from wardflow.operators.temporal import asof_join
from wardflow.schemas import (
    DATE,
    EVENT_KEY,
    OPEN_SESSIONS,
    PATIENT_BED_KEY,
    STRING,
    TIMESTAMP,
    schema,
)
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

# Admission statuses: deadline not yet passed, alert raised, or discharged within the limit.
WAITING = "waiting"
RAISED = "raised"
CLEARED = "cleared"

ALERTS = schema(OPEN_SESSIONS, due_at=TIMESTAMP, resolved_at=TIMESTAMP)
WATCH_LIST = schema(ALERTS, status=STRING, resolved_date=DATE)
DISCHARGE_LOG = schema(patient_id=STRING, bed_id=STRING, discharge_time=TIMESTAMP)
EVENT_TIME_CLOCK = schema(now=TIMESTAMP)


def start_overstay_alerts(
    spark: SparkSession,
    silver_path: str,
    output_root: str,
    checkpoint: str,
    *,
    limit_hours: int = OVERSTAY_HOURS,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Raise and resolve alerts, retracting them if a discharge within the limit arrives late."""
    files.require_disjoint_paths(
        spark, silver=silver_path, output=output_root, checkpoint=checkpoint
    )
    monitor = _OverstayMonitor(spark, output_root, limit_hours)
    tables = {"watch_list": monitor.watch_list, "clock": monitor.clock}
    journal = Journal(spark, f"{output_root}/journal", tables)
    events = read_silver_stream(spark, silver_path, pace).select("seq", *EVENT_KEY)
    return start_merge_stream(events, journal, monitor.stage_batch, checkpoint, pace)


def read_overstay_alerts(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the raised alerts. ``resolved_at`` is the discharge time if the overstay has ended."""
    watch_list = _OverstayMonitor(spark, output_root).watch_list
    return watch_list.read_or_empty(F.col("status") == RAISED).select(ALERTS.names)


@dataclass(frozen=True)
class _OverstayMonitor:
    spark: SparkSession
    root: str
    limit_hours: int = OVERSTAY_HOURS

    @property
    def watch_list(self) -> Table:
        by_date = Partitioning.by_column("resolved_date")
        return Table(self.spark, f"{self.root}/watch_list", WATCH_LIST, by_date)

    @property
    def discharge_log(self) -> Table:
        by_date = Partitioning.by_date_of("discharge_time", "discharge_date")
        return Table(self.spark, f"{self.root}/discharge_log", DISCHARGE_LOG, by_date)

    @property
    def clock(self) -> Table:
        return Table(self.spark, f"{self.root}/clock", EVENT_TIME_CLOCK)

    def stage_batch(self, batch_df: DataFrame, stage: Stage) -> None:
        admissions, discharges = (df.drop("seq") for df in split_by_activity(batch_df))
        first_admission, first_discharge, max_event_time = _get_time_bounds(batch_df)
        now = max(
            get_max_timestamp(self.clock.read_or_empty(), "now") or max_event_time,
            max_event_time,
        )

        # Prune partitions: a stay's end can only move earlier and cannot precede its admission.
        resolved_date = F.col("resolved_date")
        may_change = resolved_date.isNull() | (
            resolved_date >= utc_date(timestamp_literal(first_discharge))
        )
        is_tracked = F.col("status") != CLEARED
        candidates = self.watch_list.read_or_empty(may_change & is_tracked)
        since_first_admission = F.col("discharge_date") >= utc_date(
            timestamp_literal(first_admission)
        )
        logged_discharges = self.discharge_log.read_or_empty(since_first_admission)

        affected = stage(
            "affected",
            _get_affected_admissions(candidates, admissions, discharges, now),
        )
        changes = stage(
            "changes",
            self._assessed(affected, discharges.unionByName(logged_discharges), now),
        )
        # Add a placeholder row per affected partition so it is overwritten even if no rows remain.
        end_times = affected.select("resolved_at").union(
            changes.filter(is_tracked).select("resolved_at")
        )
        affected_dates = end_times.select(
            utc_date("resolved_at").alias("resolved_date")
        ).distinct()
        existing = self.watch_list.read_partitions_of(affected_dates)
        tracked = upsert(existing, changes, OPEN_SESSIONS.names).filter(is_tracked)
        stage(
            "watch_list", tracked.unionByName(affected_dates, allowMissingColumns=True)
        )
        stage(
            "clock",
            self.spark.range(1, numPartitions=1).select(
                timestamp_literal(now).alias("now")
            ),
        )
        # Only the earliest discharge matters, so duplicates appended by a retry are harmless.
        self.discharge_log.append(discharges)

    def _assessed(
        self, admissions: DataFrame, discharges: DataFrame, now: datetime
    ) -> DataFrame:
        matched = asof_join(
            admissions,
            semi_join(discharges, admissions, PATIENT_BED_KEY),
            PATIENT_BED_KEY,
            "admission_time",
            "discharge_time",
            forward=True,
            inclusive=True,
        )
        due_at = add_hours("admission_time", self.limit_hours)
        resolved_at = F.least("resolved_at", "discharge_time")
        status = first_matching_label(
            {CLEARED: resolved_at <= due_at, RAISED: due_at < timestamp_literal(now)},
            otherwise=WAITING,
        )
        alert_columns = {"due_at": due_at, "resolved_at": resolved_at, "status": status}
        alert_columns["resolved_date"] = utc_date(resolved_at)
        return matched.withColumns(alert_columns).select(WATCH_LIST.names)


def _get_time_bounds(batch_df: DataFrame) -> list[datetime]:
    """Return the timestamps of a batch's earliest admission, earliest discharge and latest event.

    If the batch has no admissions or no discharges, that bound defaults to the latest event time.
    """
    micros = F.unix_micros("activity_time")
    min_times = [
        F.min(F.when(predicate, micros))
        for predicate in (is_admission(), is_discharge())
    ]
    bounds = batch_df.agg(
        *(F.coalesce(min_time, F.max(micros)) for min_time in min_times), F.max(micros)
    )
    return [from_micros(bound) for bound in bounds.first()]


def _get_affected_admissions(
    candidates: DataFrame, admissions: DataFrame, discharges: DataFrame, now: datetime
) -> DataFrame:
    """Return new admissions, plus existing ones that match a new discharge or are newly overdue."""
    is_newly_overdue = (F.col("status") == WAITING) & (
        F.col("due_at") < timestamp_literal(now)
    )
    flagged = flag_matches(candidates, discharges, PATIENT_BED_KEY, "has_news")
    to_reevaluate = flagged.filter(F.col("has_news") | is_newly_overdue)
    combined = to_reevaluate.unionByName(admissions, allowMissingColumns=True)
    return combined.groupBy(OPEN_SESSIONS.names).agg(
        F.min("resolved_at").alias("resolved_at")
    )
