"""Temporal joins that avoid a Cartesian product within each join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.keyed import lookup, drop_null_keys, semi_join
from wardflow.operators.running import (
    following,
    max_before,
    previous,
    sum_before,
    with_running,
)
from wardflow.sources.scratch import materialize

# Time is split into aligned blocks of 2**level microseconds. An open-ended period extends to the
# end of the largest block.
_TOP_LEVEL = 62
_OPEN_END = 1 << _TOP_LEVEL

_RANKS_PER_ARRAY = 4096


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    forward: bool,
    inclusive: bool,
) -> DataFrame:
    """Left-join each left row to the right row with the same keys that is nearest in time.

    The match follows the left row if ``forward`` and precedes it otherwise. Equal timestamps match
    only if ``inclusive``. Ties between right rows are broken by their other columns. Null keys and
    timestamps never match. Both sides are unioned into one timeline per key, at the cost of a sort.
    """
    value_cols = [name for name in right.columns if name not in keys]
    right_sorts_last = forward == inclusive
    candidates = drop_null_keys(right, [*keys, right_time]).select(
        *keys,
        F.col(right_time).alias("_time"),
        F.lit(right_sorts_last).alias("_sorts_last"),
        F.struct(*value_cols).alias("_candidate"),
    )
    probes = left.withColumns(
        {"_time": F.col(left_time), "_sorts_last": F.lit(not right_sorts_last)}
    )
    timeline = with_running(
        probes.unionByName(candidates, allowMissingColumns=True),
        keys,
        ["_time", "_sorts_last", "_candidate"],
        _match=(following if forward else previous)(F.col("_candidate")),
    )
    match = F.when(F.col("_time").isNotNull(), F.col("_match"))
    return timeline.filter(F.col("_candidate").isNull()).select(
        *left.columns, *(match[name].alias(name) for name in value_cols)
    )


def range_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    low: Column,
    high: Column,
    time_col: str,
) -> DataFrame:
    """Join distinct left rows to right rows on ``keys``, with ``time_col`` in ``[low, high]``.

    Both bounds are inclusive. Keys, bounds and ``time_col`` must be non-null. A single sort ranks
    the right rows and finds each left row's rank range, followed by an equi-join on rank. The cost
    scales with the input and output sizes, and a hot key is distributed across its ranks.
    """
    value_cols = [name for name in right.columns if name not in keys]
    is_right = F.col("_side") == 0
    rank = F.col("_rank")
    bounds = (
        F.struct(bound.alias("_time"), F.lit(side).alias("_side"))
        for bound, side in ((low, -1), (high, 1))
    )
    combined = left.select("*", F.inline(F.array(*bounds))).unionByName(
        right.withColumns({"_time": F.col(time_col), "_side": F.lit(0)}),
        allowMissingColumns=True,
    )
    timeline = with_running(
        combined, keys, ["_time", "_side"], _rank=sum_before(is_right.cast("int"))
    )

    last_rank = F.col("_last")
    chunk_starts = F.sequence("_first", last_rank, F.lit(_RANKS_PER_ARRAY))
    chunk_ranks = F.sequence(rank, F.least(rank + _RANKS_PER_ARRAY - 1, last_rank))
    probes = (
        timeline.filter(~is_right)
        .groupBy(left.columns)
        .agg(
            F.min_by(rank, "_side").alias("_first"),
            (F.max_by(rank, "_side") - 1).alias("_last"),
        )
        .filter(F.col("_first") <= last_rank)
        .withColumn("_rank", F.explode(chunk_starts))
        .withColumn("_rank", F.explode(chunk_ranks))
    )
    ranked = timeline.filter(is_right).select(*keys, rank, *value_cols)
    return probes.join(ranked.hint("merge"), [*keys, "_rank"]).select(
        *left.columns, *value_cols
    )


def validity_join(
    left: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Left-join each left row to the period with the same keys that is valid at ``time_col``.

    A period covers ``[start, end)`` and is open-ended if ``end`` is null. If periods overlap, the
    one with the latest start is chosen, with ties broken by the greatest of the other columns.

    The match is almost always the most recently started period, or none, which one sorted pass
    finds. A fallback search is needed only if that period has ended while an older one is active.
    """
    value_cols = [
        start,
        *(name for name in periods.columns if name not in (*keys, start, end)),
        end,
    ]
    intervals = drop_null_keys(periods, [*keys, start]).select(
        *keys,
        F.unix_micros(start).alias("_micros"),
        F.coalesce(F.unix_micros(end), F.lit(_OPEN_END)).alias("_until"),
        F.struct(*value_cols).alias("_period"),
    )
    probes = left.withColumns(
        {"_micros": F.unix_micros(time_col), "_is_probe": F.lit(True)}
    )
    timeline = with_running(
        probes.unionByName(intervals, allowMissingColumns=True),
        keys,
        ["_micros", "_is_probe", "_period"],
        _newest=previous(F.col("_period")),
        _newest_until=previous(F.col("_until")),
        _any_until=max_before(F.col("_until")),
    )
    is_latest_active = F.col("_newest_until") > F.col("_micros")
    is_any_active = F.col("_any_until") > F.col("_micros")
    probed = materialize(
        timeline.filter("_is_probe").select(
            *left.columns,
            "_micros",
            F.when(is_latest_active, F.col("_newest")).alias("_period"),
            F.coalesce(is_any_active & ~is_latest_active, F.lit(False)).alias(
                "_needs_search"
            ),
        )
    )
    unresolved = probed.filter("_needs_search").drop("_period")
    fallback = lookup(
        unresolved,
        _max_covering_period(unresolved, intervals, keys),
        [*keys, "_micros"],
    )
    resolved = probed.filter(~F.col("_needs_search")).unionByName(fallback)
    return resolved.select(*left.columns, "_period.*")


def _max_covering_period(
    probes: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the maximum ``_period`` covering each probe timestamp with an equi-join on time blocks.

    As in a segment tree, an interval decomposes into at most two blocks per level and a timestamp
    falls in one block per level, so the cost is linear in the number of intervals and timestamps.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(_TOP_LEVEL))).alias("_level")
    block_keys = [*keys, "_level", "_block"]

    def to_block_index(micros: Column) -> Column:
        return F.call_function("shiftright", micros, F.col("_level"))

    # Of the blocks fully inside an interval, keep only edge blocks whose sibling is not. The rest
    # are covered by their parent blocks.
    first = -to_block_index(-F.col("_micros"))
    last = to_block_index(F.col("_until")) - 1
    edge_blocks = F.array_compact(
        F.array(F.when(first % 2 != 0, first), F.when(last % 2 == 0, last))
    )
    probe_times = probes.select(*keys, "_micros").distinct()
    max_per_block = (
        semi_join(intervals, probe_times, keys)
        .select("*", level)
        .filter(first <= last)
        .withColumn("_block", F.explode(edge_blocks))
        .groupBy(*block_keys)
        .agg(F.max("_period").alias("_period"))
    )
    probe_blocks = probe_times.select("*", level).withColumn(
        "_block", to_block_index(F.col("_micros"))
    )
    # Spark's size estimates ignore rows added by explode, so hint a sort-merge join to prevent a
    # broadcast.
    covering = lookup(probe_blocks, max_per_block.hint("merge"), block_keys, "inner")
    return covering.groupBy(*keys, "_micros").agg(F.max("_period").alias("_period"))
