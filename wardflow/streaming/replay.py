"""Replay a stored table as a stream in its original arrival order."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.times import from_micros, timestamp_literal
from wardflow.sources.tables import Partitioning, Table


def split_by_arrival_time(
    df: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Yield one disjoint batch per inclusive ``received_at`` cutoff, then the remaining rows."""
    for cutoff in cutoffs:
        has_arrived = F.col("received_at") <= timestamp_literal(cutoff)
        yield df.filter(has_arrived)
        df = df.filter(~has_arrived)
    yield df


def deliver(
    df: DataFrame, cutoffs: Sequence[datetime], landing_dir: str
) -> Iterator[int]:
    """Write one batch at a time to ``landing_dir``, yielding its index after each write.

    Each batch is committed as one subdirectory, so a running stream never sees a partial batch.
    """
    for index, batch_df in enumerate(split_by_arrival_time(df, cutoffs)):
        partitioning = Partitioning("delivery", partial(F.lit, index), rebalance=False)
        Table(df.sparkSession, landing_dir, df.schema, partitioning).replace(batch_df)
        yield index


def get_evenly_spaced_cutoffs(df: DataFrame, num_batches: int) -> list[datetime]:
    """Return the end times of ``num_batches`` equal intervals; the last is the latest arrival."""
    arrival_micros = F.unix_micros("received_at")
    first, last = (
        micros or 0
        for micros in df.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    )
    return [
        from_micros(first + (last - first) * (i + 1) // num_batches)
        for i in range(num_batches)
    ]


def get_arrival_midpoint(df: DataFrame) -> datetime:
    """Return the timestamp halfway between the earliest and latest arrival."""
    return get_evenly_spaced_cutoffs(df, 2)[0]
