"""Exact, skew-tolerant running aggregates over ordered groups.

A plain window sorts each group in a single task, which a hot key such as the placeholder patient
or the largest ward would overload. This module detects skewed groups by sampling and range-
partitions them into slices. The window runs per slice, and its result is combined with an offset
computed from the other slices' partial aggregates. Without skew, the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.keyed import null_safe_join
from wardflow.sources.scratch import materialize

# Groups of up to about this many rows are never sliced, as sorting them in one task is faster.
MIN_SLICE_ROWS_SETTING = "spark.wardflow.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000

# Slices are a fraction of a shuffle partition, so hashing distributes them evenly. These constants
# bound the sample, boundaries and partial aggregates by partition count, regardless of row count.
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 20
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

_ROW, _CUTS, _SLICE = "_row_id", "_cuts", "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows preceding or following each row in its group."""

    value: Column
    looks_ahead: bool
    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    merge_near_and_far: Callable[[Column, Column], Column]

    def within(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        # Spark evaluates an unbounded-following frame in quadratic time, so use an
        # unbounded-preceding frame with the sort order reversed instead.
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.over_window(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def previous(value: Column) -> RunningAggregate:
    """Return the last non-null value in the preceding rows."""
    return RunningAggregate(
        value, False, partial(F.last, ignorenulls=True), F.max_by, F.coalesce
    )


def following(value: Column) -> RunningAggregate:
    """Return the first non-null value in the following rows."""
    return replace(previous(value), looks_ahead=True, over_slice=F.min_by)


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, False, F.sum, lambda values, _: F.sum(values), _null_safe_add
    )


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum over the following rows, or 0 if there are none."""
    return replace(sum_before(value), looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over the preceding rows."""
    return RunningAggregate(
        value, False, F.max, lambda values, _: F.max(values), F.greatest
    )


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed within each group sorted ascending by ``order_by``.

    Null keys form their own group. Ties in ``order_by`` are broken in an arbitrary but fixed order,
    so even large runs of identical rows can be sliced. ``df`` is evaluated once, eagerly.
    """
    numbered = materialize(df.withColumn(_ROW, F.monotonically_increasing_id()))
    order_by = [*order_by, _ROW]
    boundaries = _compute_slice_boundaries(numbered, keys, order_by)
    if boundaries is None:
        unsliced = {
            name: agg.merge_near_and_far(agg.within(keys, order_by), F.lit(None))
            for name, agg in aggregates.items()
        }
        return numbered.withColumns(unsliced).drop(_ROW)

    slice_keys = [*keys, _SLICE]
    windowed = _assign_slices(numbered, boundaries, keys, order_by, "left").withColumns(
        {name: agg.within(slice_keys, order_by) for name, agg in aggregates.items()}
    )
    offsets = _compute_slice_offsets(
        _assign_slices(numbered, boundaries, keys, order_by, "inner"),
        keys,
        order_by,
        aggregates,
    )
    merged = {
        name: agg.merge_near_and_far(F.col(name), F.col("_far")[name])
        for name, agg in aggregates.items()
    }
    joined = null_safe_join(windowed, F.broadcast(offsets), slice_keys, "left")
    return joined.withColumns(merged).drop(_ROW, _SLICE, "_far")


def _null_safe_add(near: Column, far: Column) -> Column:
    return F.coalesce(near, F.lit(0)) + F.coalesce(far, F.lit(0))


@dataclass(frozen=True)
class _SliceBoundaries:
    """The sorted positions at which a new slice begins, for each skewed group.

    In total there are at most about ``_SLICES_PER_PARTITION`` boundaries per shuffle partition,
    which keeps the boundaries and the slice offsets small enough to broadcast.
    """

    per_group: DataFrame
    most_in_a_group: int


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> _SliceBoundaries | None:
    conf = df.sparkSession.conf
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    num_partitions = max(int(conf.get(key) or 1) for key in _PARTITION_SETTINGS)
    row_count = df.count()
    slice_rows = max(
        min_slice_rows, row_count // (num_partitions * _SLICES_PER_PARTITION)
    )
    if row_count <= slice_rows:
        return None

    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    per_group = materialize(
        df.sample(stride / slice_rows, seed=0)
        .select(*keys, F.struct(*order_by).alias("_position"), rank.alias("_rank"))
        .filter(F.col("_rank") % stride == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_position")).alias(_CUTS))
    )
    boundary_counts = [count for (count,) in per_group.select(F.size(_CUTS)).collect()]
    return (
        _SliceBoundaries(per_group, max(boundary_counts)) if boundary_counts else None
    )


def _assign_slices(
    df: DataFrame,
    boundaries: _SliceBoundaries,
    keys: Sequence[str],
    order_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Assign each row a slice index: the number of boundaries at or before it, by binary search."""
    df = null_safe_join(df, F.broadcast(boundaries.per_group), keys, how).withColumn(
        _SLICE, F.lit(0)
    )
    for bit in reversed(range(boundaries.most_in_a_group.bit_length())):
        step = 1 << bit
        reaches_boundary = F.get(_CUTS, F.col(_SLICE) + (step - 1)) <= F.struct(
            *order_by
        )
        df = df.withColumn(
            _SLICE, F.col(_SLICE) + F.when(reaches_boundary, step).otherwise(0)
        )
    return df.drop(_CUTS)


def _compute_slice_offsets(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Return a struct per slice with each aggregate over its preceding or following slices."""
    partial_aggs, offsets = [], []
    for name, agg in aggregates.items():
        position = F.when(agg.value.isNotNull(), F.struct(*order_by))
        partial_aggs.append(agg.over_slice(agg.value, position).alias(name))
        offsets.append(
            replace(agg, value=F.col(name)).within(keys, [_SLICE]).alias(name)
        )
    per_slice = sliced.groupBy(*keys, _SLICE).agg(*partial_aggs)
    return per_slice.select(*keys, _SLICE, F.struct(*offsets).alias("_far"))
