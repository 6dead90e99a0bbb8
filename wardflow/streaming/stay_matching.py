"""Emit completed stays as soon as both the admission and discharge events have arrived.

Events can arrive arbitrarily late, so event history is stored in a table rather than in streaming
state. Each micro-batch reads only the date partitions within the maximum stay length of its event
time range, and matches only the patient and bed keys it contains.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.rules import is_admission, is_discharge
from wardflow.functions.times import add_hours, stay_hours, utc_date
from wardflow.operators.keyed import semi_join
from wardflow.operators.lifecycle import stay_events
from wardflow.operators.temporal import range_join
from wardflow.schemas import (
    BIGINT,
    DOUBLE,
    EVENT,
    EVENT_KEY,
    OPEN_SESSIONS,
    PATIENT_BED_KEY,
    TIMESTAMP,
    schema,
)
from wardflow.session import run_in_parallel
from wardflow.sources import files
from wardflow.sources.layers import BY_ACTIVITY_DATE
from wardflow.sources.scratch import release, store
from wardflow.sources.tables import Partitioning, Table
from wardflow.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    start,
    read_silver_stream,
)

MAX_STAY_HOURS = 720

COMPLETED_STAYS = schema(
    OPEN_SESSIONS, discharge_time=TIMESTAMP, length_of_stay_hours=DOUBLE
)
_EVENTS = schema(
    **{name: EVENT[name].dataType for name in EVENT_KEY}, micro_batch=BIGINT
)


def start_stay_matching(
    spark: SparkSession,
    silver_path: str,
    output_root: str,
    checkpoint: str,
    *,
    max_stay_hours: int = MAX_STAY_HOURS,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that appends each completed stay once, regardless of event arrival order."""
    files.require_disjoint_paths(
        spark, silver=silver_path, output=output_root, checkpoint=checkpoint
    )
    events = stay_events(read_silver_stream(spark, silver_path, pace)).select(EVENT_KEY)
    matcher = _StayMatcher(spark, output_root, max_stay_hours)
    return start(
        spark, events.writeStream.foreachBatch(matcher.apply), checkpoint, pace
    )


def read_completed_stays(spark: SparkSession, output_root: str) -> DataFrame:
    return (
        _StayMatcher(spark, output_root)
        .stays.read_or_empty()
        .select(COMPLETED_STAYS.names)
    )


def match_new_stays(
    events: DataFrame, max_stay_hours: int = MAX_STAY_HOURS
) -> DataFrame:
    """Join admissions to discharges for the same patient and bed up to ``max_stay_hours`` later.

    ``events`` must be deduplicated. Only pairs with at least one ``is_new`` event are returned:
    new admissions join to all discharges, and existing admissions join only to new discharges.
    """
    event_time = F.col("activity_time")
    admissions = events.filter(is_admission()).select(
        *PATIENT_BED_KEY, "is_new", event_time.alias("admission_time")
    )
    is_new_key = F.explode(
        F.when(F.col("is_new"), F.lit([True, False])).otherwise(F.lit([True]))
    )
    discharges = events.filter(is_discharge()).select(
        *PATIENT_BED_KEY, is_new_key.alias("is_new"), event_time.alias("discharge_time")
    )
    bounds = F.col("admission_time"), add_hours("admission_time", max_stay_hours)
    pairs = range_join(
        admissions, discharges, [*PATIENT_BED_KEY, "is_new"], *bounds, "discharge_time"
    )
    hours = stay_hours("admission_time", "discharge_time")
    return pairs.withColumn("length_of_stay_hours", hours).select(COMPLETED_STAYS.names)


@dataclass(frozen=True)
class _StayMatcher:
    spark: SparkSession
    root: str
    max_stay_hours: int = MAX_STAY_HOURS

    @property
    def stays(self) -> Table:
        stays_schema = schema(COMPLETED_STAYS, micro_batch=BIGINT)
        partitioning = Partitioning.by_column("micro_batch")
        return Table(
            self.spark, f"{self.root}/completed_stays", stays_schema, partitioning
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the stays completed by a micro-batch and append its new events to the history.

        A replayed batch ignores the events it previously wrote and overwrites its stays partition.
        """

        def with_batch_id(df: DataFrame) -> DataFrame:
            return df.withColumn("micro_batch", F.lit(batch_id))

        staging_table = Table(self.spark, f"{self.root}/inbox", _EVENTS)
        history_table = Table(
            self.spark, f"{self.root}/seen_events", _EVENTS, BY_ACTIVITY_DATE
        )
        staging_table.replace(with_batch_id(batch_df))
        staged_df = staging_table.read()
        first_day, last_day = staged_df.agg(
            F.unix_date(
                utc_date(add_hours(F.min("activity_time"), -self.max_stay_hours))
            ),
            F.unix_date(
                utc_date(add_hours(F.max("activity_time"), self.max_stay_hours))
            ),
        ).first()
        if first_day is None:
            return

        day_col = F.unix_date(F.col(BY_ACTIVITY_DATE.column).cast("date"))
        batch_col = F.col("micro_batch")
        history_df = history_table.read_or_empty(
            day_col.between(first_day, last_day) & (batch_col < batch_id)
        )
        combined_df = semi_join(history_df, staged_df, PATIENT_BED_KEY).unionByName(
            staged_df
        )
        events = store(
            combined_df.groupBy(EVENT_KEY).agg(
                (F.min(batch_col) == batch_id).alias("is_new")
            )
        )
        run_in_parallel(
            self.spark,
            lambda: self.stays.replace(
                with_batch_id(match_new_stays(events, self.max_stay_hours))
            ),
            lambda: history_table.append(with_batch_id(events.filter("is_new"))),
        )
        release(events)
