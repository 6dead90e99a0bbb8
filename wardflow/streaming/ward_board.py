"""Maintain a live board of occupied and free bed counts per ward.

State holds the latest event per bed, so out-of-order and duplicate events do not affect the result.
Each micro-batch upserts only the changed beds and applies the resulting deltas to the ward counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow import schemas
from wardflow.functions.rules import is_admission, is_discharge
from wardflow.operators.keyed import (
    flag_matches,
    latest_per_key,
    drop_null_keys,
    semi_join,
)
from wardflow.schemas import (
    BIGINT,
    BOOLEAN,
    EVENT_ORDER,
    STRING,
    TIMESTAMP,
    WARD_KEY,
    schema,
)
from wardflow.session import run_in_parallel
from wardflow.sources import files
from wardflow.sources.runs import RunStore, RunTable
from wardflow.sources.scratch import Stage
from wardflow.sources.tables import Table
from wardflow.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    start_merge_stream,
    read_silver_stream,
)

# activity_time is null for beds with no events, and the ward key is null for unregistered beds.
BEDS = schema(
    schemas.WARD_BEDS, activity_time=TIMESTAMP, seq=BIGINT, is_occupied=BOOLEAN
)
WARD_BOARD = schema(
    hospital_id=BIGINT,
    department=STRING,
    occupied_beds=BIGINT,
    free_beds=BIGINT,
    last_event_at=TIMESTAMP,
)


def register_beds(ward_beds: DataFrame, bed_state: DataFrame, output_root: str) -> None:
    """Initialize the ward board, or rebuild it after the registered beds change.

    Stop the stream before rebuilding. ``bed_state`` provides the initial occupancy for beds
    with no events yet.
    """
    store = board_store(ward_beds.sparkSession, output_root)
    with store.change("register beds", afresh=store.declared) as stage:
        latest_events = drop_null_keys(
            store.tables()["beds"].read_or_empty(), EVENT_ORDER
        ).drop(*WARD_KEY)
        registered = flag_matches(ward_beds, bed_state, ["bed_id"], "was_occupied")
        is_occupied = F.coalesce("is_occupied", "was_occupied")
        beds = registered.join(latest_events, "bed_id", "full").withColumn(
            "is_occupied", is_occupied
        )
        stage(
            "ward_board", _aggregate_ward_counts(_to_ward_deltas(stage("beds", beds)))
        )


def start_ward_board(
    spark: SparkSession,
    silver_path: str,
    output_root: str,
    checkpoint: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that incrementally updates the board initialized by :func:`register_beds`."""
    files.require_disjoint_paths(
        spark, silver=silver_path, output=output_root, checkpoint=checkpoint
    )
    store = board_store(spark, output_root)
    if not store.tables()["beds"].exists():
        raise ValueError(f"no beds are registered in {output_root}")

    def stage_batch(batch_df: DataFrame, stage: Stage) -> None:
        tables = store.tables()
        bed_updates = stage("moved", _get_bed_updates(tables["beds"].read(), batch_df))
        deltas = _to_ward_deltas(bed_updates).union(
            _to_ward_deltas(bed_updates.select("before.*"), sign=-1)
        )
        affected_wards = semi_join(tables["ward_board"].read(), bed_updates, WARD_KEY)
        run_in_parallel(
            spark,
            lambda: stage("beds", bed_updates),
            lambda: stage(
                "ward_board", _aggregate_ward_counts(affected_wards.unionByName(deltas))
            ),
        )

    bed_events = (
        drop_null_keys(read_silver_stream(spark, silver_path, pace), ["bed_id"])
        .filter(is_admission() | is_discharge())
        .select("bed_id", *EVENT_ORDER, is_admission().alias("is_occupied"))
    )
    return start_merge_stream(bed_events, store, stage_batch, checkpoint, pace)


def read_ward_board(spark: SparkSession, output_root: str) -> DataFrame:
    return board_store(spark, output_root).tables()["ward_board"].read()


def board_store(spark: SparkSession, output_root: str) -> RunStore:
    table_definitions = {
        "beds": RunTable(Table(spark, f"{output_root}/beds", BEDS), ["bed_id"]),
        "ward_board": RunTable(
            Table(spark, f"{output_root}/ward_board", WARD_BOARD), WARD_KEY
        ),
    }
    return RunStore(spark, output_root, table_definitions)


def _get_bed_updates(beds: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the new state of each bed with a newer event, with its stored row as ``before``."""
    before = F.struct("*").alias("before")
    existing_beds = semi_join(beds, batch_df, ["bed_id"]).select(
        "bed_id", *WARD_KEY, before
    )
    latest_events = latest_per_key(batch_df, ["bed_id"], EVENT_ORDER).join(
        existing_beds, "bed_id", "left"
    )
    return latest_events.filter(
        F.struct(*EVENT_ORDER) > F.struct("before.activity_time", "before.seq")
    )


def _to_ward_deltas(beds: DataFrame, sign: int = 1) -> DataFrame:
    """Return each registered bed's contribution to its ward's counts, multiplied by ``sign``."""
    occupied = F.col("is_occupied").cast("long")
    return drop_null_keys(beds, WARD_KEY).select(
        *WARD_KEY,
        (sign * occupied).alias("occupied_beds"),
        (sign * (1 - occupied)).alias("free_beds"),
        F.col("activity_time").alias("last_event_at"),
    )


def _aggregate_ward_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("occupied_beds", "free_beds"))
    return counts.groupBy(WARD_KEY).agg(
        *sum_exprs, F.max("last_event_at").alias("last_event_at")
    )
