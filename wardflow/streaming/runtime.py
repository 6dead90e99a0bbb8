"""Helpers for starting streaming queries and applying micro-batches to tables exactly once."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardflow.session import is_local
from wardflow.sources.journal import Journal
from wardflow.sources.layers import silver_events_table
from wardflow.sources.runs import RunStore
from wardflow.sources.scratch import Stage

# RocksDB keeps streaming state on disk instead of the executor heap, and changelog checkpointing
# uploads only each micro-batch's state changes. Explicit session settings take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    With an ``interval``, such as ``"10 seconds"``, the query runs on a processing-time trigger.
    Without one, it processes the available data and stops, which suits scheduled jobs.
    ``max_batch_bytes`` splits a file backlog into micro-batches of roughly that size. Queries
    whose results depend on batch boundaries reject this option.
    """

    interval: str | None = None
    max_batch_bytes: int | None = None

    @property
    def file_options(self) -> dict[str, str]:
        return (
            {"maxBytesPerTrigger": str(self.max_batch_bytes)}
            if self.max_batch_bytes
            else {}
        )

    def require_whole_backlog(self, affected: str) -> None:
        if self.max_batch_bytes:
            raise ValueError(
                f"max_batch_bytes would change {affected}; take the backlog whole"
            )


AVAILABLE_NOW_TRIGGER = TriggerConfig()


def read_silver_stream(
    spark: SparkSession, silver_path: str, pace: TriggerConfig
) -> DataFrame:
    return silver_events_table(spark, silver_path).stream(**pace.file_options)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, pace: TriggerConfig
) -> StreamingQuery:
    """Start a streaming query, or resume it from the offsets and state in ``checkpoint``."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _stream_start_lock, _use_default_settings(spark, defaults):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_merge_stream(
    stream_df: DataFrame,
    store: Journal | RunStore,
    stage_batch: Callable[[DataFrame, Stage], None],
    checkpoint: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a query that applies each non-empty micro-batch to ``store`` exactly once.

    Spark replays the last micro-batch if the query stopped before committing it. The batch ID
    recorded in ``store`` is used to skip batches that have already been applied.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = (
            spark.sparkContext.getLocalProperty("sql.streaming.queryId") or checkpoint
        )
        with store.change(f"micro-batch {batch_id}", {query_id: batch_id}) as stage:
            # Materialize replayed batches too, because evaluation commits the streaming state.
            staged_df = stage("micro_batch", batch_df)
            if (
                batch_id > store.progress().get(query_id, -1)
                and not staged_df.isEmpty()
            ):
                stage_batch(staged_df, stage)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(spark, writer, checkpoint, pace)


@contextmanager
def _use_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query keeps its startup config."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
