"""Stream deduplication and late-event filtering."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

# The watermark column of deduplicated streams.
WATERMARK_TIME = "watermark_time"

_GROUPS_PER_PARTITION = 8


def stream_dedup(
    events: DataFrame, keys: Sequence[str], lateness_seconds: int
) -> DataFrame:
    """Drop late events and deduplicate on ``keys``, which must include ``activity_time``."""
    watermarked = watermark_late_drop(
        dedup_within_arrow_batch(events, keys), lateness_seconds
    )
    return watermarked.dropDuplicates([*keys, WATERMARK_TIME])


def watermark_late_drop(events: DataFrame, lateness_seconds: int) -> DataFrame:
    """Add a watermark so the next stateful operator drops late events and evicts expired state.

    A new stream's watermark starts at the Unix epoch, which would silently drop events from a
    producer with an unset clock even in the first batch. The watermark column is therefore clamped
    to at least 1 ms after the epoch.
    """
    clamped_time = F.greatest("activity_time", F.timestamp_millis(F.lit(1)))
    timestamped = events.withColumn(WATERMARK_TIME, clamped_time)
    return timestamped.withWatermark(WATERMARK_TIME, f"{lateness_seconds} seconds")


def dedup_within_arrow_batch(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per ``keys`` within each Arrow batch, without state or a shuffle.

    Unlike in a batch query, Spark shuffles every row of a stream before deduplicating, so a
    producer repeating one message would overload a single task. This adds map-side deduplication.
    """
    deduplicate = _make_deduplicator(keys, order_by)
    return df.mapInArrow(lambda batches: map(deduplicate, batches), df.schema)


def dedup_within_micro_batch(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per ``keys``, sorted by ``order_by``, within each micro-batch.

    A stream cannot be sorted, so rows are deduplicated map-side, then hashed into buckets that
    are sorted in Arrow. Each bucket is a fraction of a shuffle partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_GROUPS_PER_PARTITION * num_partitions))
    grouped = dedup_within_arrow_batch(df, keys, order_by).groupBy(bucket)
    deduplicate = _make_deduplicator(keys, order_by)
    arrow_schema = to_arrow_schema(df.schema)
    return grouped.applyInArrow(
        lambda table: deduplicate(table).cast(arrow_schema), df.schema
    )


def _make_deduplicator(keys: Sequence[str], order_by: Sequence[str]) -> Callable:
    """Build a function that keeps the first row per ``keys`` of an Arrow table or record batch."""
    keys, sort_keys = list(keys), [(name, "ascending") for name in order_by]

    def deduplicate(batch):
        batch = batch.sort_by(sort_keys) if sort_keys else batch
        numbered = (
            pa.table(batch)
            .select(keys)
            .append_column("_row", pa.array(np.arange(len(batch))))
        )
        grouped = numbered.group_by(keys, use_threads=False)
        return batch.take(
            grouped.aggregate([("_row", "min")])["_row_min"].combine_chunks()
        )

    return deduplicate
