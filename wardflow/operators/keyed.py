"""Skew-resistant deduplication, lookups and joins by key."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.sieve import build_bloom_probe_sql, build_bloom_filter_sql


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, using partial aggregation before the shuffle.

    ``aggregates`` are computed over all rows of each key in the same pass and added as columns.
    """
    return _extreme_per_key(rows, keys, order_by, F.max, **aggregates)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, using partial aggregation before the shuffle."""
    return _extreme_per_key(rows, keys, order_by, F.min)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a table with one row per key. Null keys never match.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. A plain join would reuse the partitioning of the aggregate that built ``lookup_table``
    and lose that optimization. The null-safe comparison hashes differently, forcing its own shuffle.
    """
    return null_safe_join(rows, drop_null_keys(lookup_table, keys), keys, how)


def split_by_possible_match(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by Bloom filter into those whose ``keys`` may be in ``other``, and the rest.

    Matching is null-safe and does not shuffle ``rows``. Key types must be the same on both sides.
    """
    bloom_filter = F.broadcast(
        other.sparkSession.sql(build_bloom_filter_sql("{other}", keys), other=other)
    )
    might_match = F.expr(build_bloom_probe_sql(keys))
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )


def prefiltered_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run :func:`anti_join` against a large ``other``, shuffling only the rows that may match."""
    candidates, unmatched = split_by_possible_match(rows, other, keys)
    return anti_join(candidates, other.hint("merge"), keys).unionByName(unmatched)


def drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate a stored table, shuffling full rows only when their hash occurs more than once."""
    hashed = rows.withColumn("_row_hash", F.xxhash64(*rows.columns))
    duplicate_hashes = hashed.groupBy("_row_hash").count().filter("count > 1")
    candidates, unique_rows = split_by_possible_match(
        hashed, duplicate_hashes, ["_row_hash"]
    )
    return unique_rows.unionByName(candidates.distinct()).drop("_row_hash")


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``keys``. Unlike ``dropna``, this allows predicate pushdown."""
    return rows.filter(reduce(and_, (F.col(key).isNotNull() for key in keys)))


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that have a match in ``other`` on ``keys``. Null keys never match."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that have no match in ``other`` on ``keys``. Null keys never match."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def flag_matches(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking the rows that match ``other`` on non-null ``keys``."""
    flagged_keys = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup(rows, flagged_keys, keys).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def _extreme_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
    **aggregates: Column,
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in keys and name not in order_by
    ]
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregated = rows.groupBy(*keys).agg(
        agg_fn(F.struct(*order_by, *value_cols)).alias("_picked"), *agg_exprs
    )
    return aggregated.select(*keys, "_picked.*", *aggregates).select(
        *rows.columns, *aggregates
    )
